"""Parse HTML into an element tree annotated with role hints from tags and attributes."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML tags grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd td th caption figcaption summary".split()
)
PROSE_TAGS = HEADING_TAGS | set("p pre blockquote ul ol dl table figure".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
NON_TEXT_TAGS = frozenset(
    "template select button svg canvas object audio video".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | PROSE_TAGS
    | BOILERPLATE_TAGS
    | set(
        "html body main article section div center address details fieldset hgroup".split()
    )
    | set("thead tbody tfoot tr hr".split())
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Attribute keywords that indicate reader comments, other boilerplate and article content.
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus feedback replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner
    branding breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright
    dialog disclaimer footer gdpr header login logo masthead menu modal nav navigation newsletter
    notice notification overlay pager pagination popular popup promo recommended related share
    sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Common keyword prefixes and suffixes in compound names such as "leftsidebar" and "cookiebar".
POSITION_WORDS = "bottom global left main page right side site sub top user".split()
CONTAINER_WORDS = (
    "area banner bar block box container form links list section slot unit wrap".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(.*?)(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | \Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" and "comments-open" describe the page, not the element.
_PAGE_STATE_PATTERN = re.compile(
    r"\b(?:(?:has|with|no|tag|category)[-_]\S*|comments[-_](?:open|closed))"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMPOUND_NAME_PATTERN = re.compile(
    "(?:{})?({})(?:{})?".format(
        *map("|".join, (POSITION_WORDS, sorted(BOILERPLATE_WORDS), CONTAINER_WORDS))
    )
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with its attribute tokens (``words``) and ``offset`` in the page text."""

    def __init__(
        self, tag: str, attributes: str, parent: "Element | None", offset: int
    ):
        self.tag = tag
        self.parent = parent
        self.offset = offset
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.words = frozenset()
        self.unseen = tag in NON_TEXT_TAGS
        self.in_link = False
        self.landmarks = {tag} & {"h1", "main", "article"}
        self.classes = ""
        self.all_chars = self.chars = self.link_chars = self.points = (
            self.points_within
        ) = 0
        self.full_paragraphs = 0
        if attributes:
            attrs = {
                key.lower(): value
                for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            self.words = _tokenise_names(
                " ".join(attrs.get(key, "") for key in self._naming(attrs))
            )
            self.classes = attrs.get("class", "").strip("\"' ")
            self.unseen |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
            self.in_link = tag == "a" and "href" in attrs
        if parent:
            self.in_link |= parent.in_link
            self.unseen |= parent.unseen
        self.is_marked = tag in ("article", "main") or bool(self.words & ARTICLE_WORDS)
        self.holds_marked = self.dropped = self.has_title = False

    def _naming(self, attrs: dict[str, str]) -> tuple[str, ...]:
        """Return the names of the attributes that indicate this element's role.

        Attributes that are used for syntax highlighting or repeat the element's text are excluded.
        """
        if self.block.tag == "pre" or self.parent.tag == "code":
            return ()
        if self.tag in HEADING_TAGS:
            return ("class", "role")
        if (
            self.tag in ("div", "section")
            and attrs.get("aria-label", "").count(" ") < 2
        ):
            return ("class", "role", "id", "itemprop", "aria-label")
        return ("class", "role", "id", "itemprop")


@dataclass
class Page:
    """A parsed HTML page.

    ``elements`` lists parents before their children. ``pieces`` holds the text nodes as
    (paragraph index, element, text) tuples.
    """

    elements: list[Element]
    pieces: list[tuple[int, Element, str]]
    title: str


def parse_page(html: str) -> Page:
    """Parse any string into an element tree, repairing malformed HTML much as a browser would."""
    current = Element("", "", None, 0)
    page, open_tags, paragraph_index, position, offset = (
        Page([current], [], ""),
        Counter(),
        0,
        0,
        0,
    )

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1

    for match in _MARKUP_PATTERN.finditer(html):
        if text := _decode_entities(html[position : match.start()]):
            page.pieces.append((paragraph_index, current, text))
            current.all_chars += (length := len(text.strip()))
            offset += length
        position = match.end()
        raw_tag, raw_content, closing_slash, tag, attributes = match.groups()
        if raw_tag and raw_tag.lower() == "title" and not page.title:
            page.title = " ".join(
                _decode_entities(raw_content.partition(">")[2]).split()
            )
        if tag is None:
            continue
        tag = tag.lower()
        paragraph_index += tag in BLOCK_TAGS or tag == "br"
        if closing_slash:
            if open_tags[tag] and tag not in ("body", "html"):
                close_tag(tag)
        elif tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or attributes[-1:] != "/"
        ):
            while tag in BLOCK_TAGS and current.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_tag(current.block.tag)
            current = Element(tag, attributes, current, offset)
            page.elements.append(current)
            open_tags[tag] += 1
    return page


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1_024)
def _tokenise_names(names: str) -> frozenset[str]:
    words = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(_PAGE_STATE_PATTERN.sub("", names))
    }
    return frozenset(
        words
        | {match[1] for match in map(_COMPOUND_NAME_PATTERN.fullmatch, words) if match}
    )
