"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count. Scores propagate to their ancestors, whose totals
are discounted by link density. The highest-scoring container is selected, along with any siblings
that appear to continue the same article.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from meterbook.llm.frames import make_batched_udf, encode_utf8, with_struct_fields
from meterbook.llm.page_tree import (
    ARTICLE_WORDS,
    COMMENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    PROSE_TAGS,
    Element,
    parse_page,
)

FULL_PARAGRAPH_CHARS = 25
# Fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_MARKER_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10

# Tags on which "header" indicates a section or table header rather than the page header.
_INNER_HEADER_TAGS = HEADING_TAGS - {"h1"} | {"thead", "tr", "th"}
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?comments?|\d+ (?:repl(?:y|ies)|responses?)"
    r"|(?:add|leave|post) a (?:comment|reply))(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
_TITLE_SEPARATOR_PATTERN = re.compile(" [|·»–—-] ")

# (block element, text, number of characters inside links)
_Paragraph = tuple[Element, str, int]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``blocks``: the paragraphs, headings and list items of the article in ``html``.

    Blocks are in document order, with HTML entities decoded and whitespace collapsed. Null, empty
    and boilerplate-only pages have no blocks. Malformed markup is repaired much as in a browser, at
    any length and depth. Ties between containers resolve to the first. Each row, including
    duplicates, is processed independently. Other columns pass through, except that an existing
    ``blocks`` column is replaced.
    """
    extract_udf = make_batched_udf(
        lambda html: extract_main_blocks(html.decode(errors="replace")), "array<string>"
    )
    return with_struct_fields(
        pages, "html", struct(extract_udf(encode_utf8("html")).alias("blocks"))
    )


def extract_main_blocks(html: str) -> list[str]:
    """Return the text blocks of a single page's article."""
    page = parse_page(html.removeprefix("\ufeff"))
    elements = page.elements
    headings = list(
        _iter_paragraphs(
            fragment
            for fragment in page.pieces
            if fragment[1].block.tag in HEADING_TAGS
        )
    )
    _aggregate_subtree_stats(elements)
    _mark_comment_sections(elements, headings)
    _mark_boilerplate(elements)
    paragraphs = list(
        _iter_paragraphs(
            fragment for fragment in page.pieces if not fragment[1].dropped
        )
    )
    _propagate_scores(elements, paragraphs)

    article_roots = _select_article_elements(elements)
    content_elements = set()
    for element in elements:
        is_link_list = (
            element.tag in ("div", "section", "ul", "ol")
            and _link_density(element) > 0.75
        )
        if (
            element in article_roots
            or element.parent in content_elements
            and not is_link_list
        ):
            content_elements.add(element)
    article = [
        paragraph for paragraph in paragraphs if paragraph[0] in content_elements
    ]
    return _find_fallback_headline(page.title, headings, article) + [
        text for _, text, _ in article
    ]


def _iter_paragraphs(
    fragments: Iterable[tuple[int, Element, str]],
) -> Iterator[_Paragraph]:
    for (_, block), parts in groupby(
        fragments, lambda fragment: (fragment[0], fragment[1].block)
    ):
        parts = list(parts)
        if text := " ".join("".join(part for _, _, part in parts).split()):
            link_chars = sum(
                len(part.strip()) for _, element, part in parts if element.in_link
            )
            yield block, text, min(link_chars, len(text))


def _aggregate_subtree_stats(elements: list[Element]) -> None:
    """Roll up character counts, landmarks and content markers from each element to its ancestors."""
    for element in reversed(elements[1:]):
        element.parent.all_chars += element.all_chars
        element.parent.landmarks |= element.landmarks
        is_content = element.is_marked and not element.words & BOILERPLATE_WORDS
        element.parent.holds_marked |= element.holds_marked or is_content


def _mark_comment_sections(elements: list[Element], headings: list[_Paragraph]) -> None:
    """Mark reader comments that the markup does not label as such.

    These are containers that start with or directly follow a heading such as "3 Comments", and
    articles nested in an article that already has a paragraph of its own.
    """
    standalone_headings = set()
    for container, text, _ in headings:
        if container.tag != "h1" and _COMMENTS_HEADING_PATTERN.fullmatch(text):
            while (
                container.offset
                and container.parent.offset == container.offset
                and container.parent.tag != "main"
            ):
                container = container.parent
            if "h1" not in container.landmarks:
                container.words |= {"comments"}
            if container.tag in HEADING_TAGS:
                standalone_headings.add(container)

    articles_with_text, comment_parents = set(), set()
    for element in elements[1:]:
        if element in standalone_headings:
            comment_parents.add(element.parent)
        elif element.tag in PARAGRAPH_TAGS:
            comment_parents.discard(element.parent)
            if (
                element.tag == "p"
                and element.article
                and element.all_chars >= FULL_PARAGRAPH_CHARS
            ):
                articles_with_text.add(element.article)
        elif not element.words & ARTICLE_WORDS and "h1" not in element.landmarks:
            is_nested = (
                element.tag == "article"
                and element.parent.article in articles_with_text
            )
            if (
                is_nested
                or element.parent in comment_parents
                and element.block is element
            ):
                element.words |= {"comment"}


def _mark_boilerplate(elements: list[Element]) -> None:
    """Mark hidden and boilerplate elements as dropped.

    Some sites wrap most of the page in a form, or in a div named after its sidebar. Such a wrapper
    is kept if it contains every landmark type on the page, or if no other article is marked.
    Ancestors of ``main`` are also kept, as is an unclosed menu that contains the only article.
    """
    root, *descendants = elements

    def is_page_wrapper(element: Element, is_fallback: bool) -> bool:
        contains_article = (
            element.landmarks >= {"article", "h1"} and element.tag != "aside"
        )
        if "main" in element.landmarks or is_fallback and contains_article:
            return True
        if (
            element.tag in BOILERPLATE_TAGS - {"form"}
            or 2 * element.all_chars <= root.all_chars
        ):
            return False
        shared_landmarks = (
            element.landmarks if element.landmarks == root.landmarks else set()
        )
        if element.words & COMMENT_WORDS:
            return bool(shared_landmarks - {"article"})
        return bool(shared_landmarks) or is_fallback and element.holds_marked

    for is_fallback in (False, True):
        for element in descendants:
            boilerplate_hints = (
                element.words & BOILERPLATE_WORDS | {element.tag} & BOILERPLATE_TAGS
            )
            if element.article or element.tag in _INNER_HEADER_TAGS:
                boilerplate_hints -= {"header"}
            is_boilerplate = bool(boilerplate_hints) and element.tag not in (
                "html",
                "body",
            )
            element.dropped = element.unseen or element.parent.dropped
            element.dropped |= is_boilerplate and not is_page_wrapper(
                element, is_fallback
            )
        if any(element.is_marked and not element.dropped for element in descendants):
            break


def _propagate_scores(elements: list[Element], paragraphs: list[_Paragraph]) -> None:
    for block, text, link_chars in paragraphs:
        comma_count = text.count(",") + text.count("，") + text.count("、")
        score = min(len(text) / FULL_PARAGRAPH_CHARS, 1) * (
            1 + comma_count + min(len(text) // 100, 3)
        )
        block.chars += len(text)
        block.link_chars += link_chars
        block.points_within += score
        block.full_paragraphs += (
            len(text) >= FULL_PARAGRAPH_CHARS and block.tag not in HEADING_TAGS
        )
        container = block.parent.block if block.tag in PARAGRAPH_TAGS else block
        container.has_title |= block.tag == "h1" and not link_chars
        for weight in ANCESTOR_WEIGHTS:
            container.points += weight * score
            if container.parent is None:
                break
            container = container.parent.block
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.points_within += element.points_within
        element.parent.full_paragraphs += element.full_paragraphs


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _paragraph_depth_weight(element: Element) -> float:
    """Return 1 if the element's paragraphs are direct children, decreasing with nesting depth."""
    return element.points / (element.points_within or 1)


def _is_article_with_headline(element: Element) -> bool:
    """Return whether the element is a container with a headline and multiple full paragraphs.

    A single paragraph is not enough, as it may be a summary that precedes the article body.
    """
    is_container = (
        element.tag not in ("", "body") and _paragraph_depth_weight(element) >= 0.5
    )
    return is_container and element.has_title and element.full_paragraphs > 1


def _score_element(element: Element) -> float:
    score = element.points
    if element.is_marked:
        # Keep the boost small enough that a wrapper, with half its child's score, does not outrank it.
        score = 1.5 * score + CONTENT_MARKER_BONUS * bool(
            element.article or _paragraph_depth_weight(element) > 0.75
        )
    elif element.has_title:
        score = 1.5 * score + CONTENT_MARKER_BONUS * _is_article_with_headline(element)
    return score * (1 - _link_density(element))


def _select_article_elements(elements: list[Element]) -> set[Element]:
    candidates = [
        element
        for element in elements
        if element.points and _link_density(element) <= 0.75
    ]
    if not candidates:
        return set()
    best = max(candidates, key=_score_element)
    is_article = best.article is not None
    # Expand a list or section to its enclosing article, and an only child to its wrapper.
    while best.parent and (
        best.parent.article or best.tag in PROSE_TAGS or best.parent.chars == best.chars
    ):
        best = best.parent
    score_threshold = max(
        MIN_SIBLING_SCORE,
        SIBLING_SCORE_RATIO * best.points_within * (1 - _link_density(best)),
    )
    siblings = [element for element in elements if element.parent is best.parent]
    title_offsets = (
        sibling.offset
        for sibling in siblings
        if sibling.has_title and sibling.offset <= best.offset
    )
    article_start = max(title_offsets, default=0)

    def is_continuation(sibling: Element) -> bool:
        same_selector = (sibling.tag, sibling.classes) == (best.tag, best.classes)
        same_selector &= bool(best.classes) or best.tag == "section"
        if not same_selector and sibling.offset < article_start:
            return False
        meets_thresholds = (
            sibling.points_within * (1 - _link_density(sibling)) >= score_threshold
        )
        # Comments and teasers have their own containers, so they are nested deeper than the article.
        meets_thresholds &= _paragraph_depth_weight(
            sibling
        ) >= 0.75 * _paragraph_depth_weight(best)
        same_tag_and_words = (sibling.tag, sibling.words) == (best.tag, best.words)
        if is_article:
            return (
                sibling.tag == "h1"
                and not sibling.link_chars
                or same_tag_and_words
                and meets_thresholds
            )
        is_prose = (
            sibling.tag in PROSE_TAGS or same_selector or sibling.words & ARTICLE_WORDS
        )
        is_prose = (
            is_prose
            or sibling.has_title
            and sibling.full_paragraphs
            and sibling.offset == article_start
        )
        return meets_thresholds or bool(is_prose) and _link_density(sibling) < 0.25

    return {best} | set(filter(is_continuation, siblings))


def _find_fallback_headline(
    title: str, headings: list[_Paragraph], article: list[_Paragraph]
) -> list[str]:
    """If the article has no headline, return a preceding heading that matches the page title."""
    headline = max(_TITLE_SEPARATOR_PATTERN.split(title), key=len)
    if not article or any(
        block.tag == "h1" or text == headline for block, text, _ in article
    ):
        return []
    first_block = article[0][0]
    for block, text, link_chars in headings:
        if (
            text == headline
            and block.offset < first_block.offset
            and not (link_chars or block.unseen)
        ):
            grandparent = block.parent.parent
            in_article_header = (
                grandparent
                and grandparent is first_block.parent
                and grandparent.tag not in ("", "body")
            )
            if in_article_header or not block.dropped:
                return [text]
    return []
