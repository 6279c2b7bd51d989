"""Synthetic web pages with randomized layouts and their expected article text blocks."""

import random

from tests.llm.support import random_text


def random_sentences(rng: random.Random, min_clauses: int, max_clauses: int) -> str:
    clauses = (
        random_text(rng, rng.randint(4, 14))
        for _ in range(rng.randint(min_clauses, max_clauses))
    )
    return ", ".join(clauses) + "."


def random_page(rng: random.Random, naming: str) -> tuple[str, list[str]]:
    """Return a random HTML page and its expected article blocks.

    ``naming`` sets how page sections are identified: "tags", "classes" or "nothing".
    """

    def render_section(tag: str, class_name: str, content: str) -> str:
        if naming == "nothing":
            return f"<div class=c{rng.randrange(999)}>{content}</div>"
        if naming == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return f"<div class={class_name}>{content}</div>"

    def render_links(count: int) -> str:
        items = (
            f"<li><a href=/x>{random_text(rng, rng.randint(1, 6))}</a>"
            for _ in range(count)
        )
        return f"<ul>{''.join(items)}</ul>"

    def render_comment() -> str:
        return f"<div><a href=/u>{random_text(rng, 1)}</a><p>{random_sentences(rng, 1, 5)}</p></div>"

    blocks, body = [random_text(rng, 5)], ""
    for _ in range(rng.randint(1, 8)):
        blocks.append(random_sentences(rng, 2, 9))
        first_word, rest = blocks[-1].split(" ", 1)
        body += f"<p><a href=/w>{first_word}</a>\n{rest}</p>"
        if rng.random() < 0.3:
            blocks.append(random_text(rng, 4))
            body += rng.choice(["<h2>{}</h2>", "<ul><li>{}</ul>", "<p>{}</p>"]).format(
                blocks[-1]
            )
    body = rng.choice(["{}", "<div>{}</div>"]).format(body)
    main_sections = [
        render_section("article", "post", f"<h1>{blocks[0]}</h1>{body}"),
        render_section(
            "div",
            "comments",
            "".join(render_comment() for _ in range(rng.randrange(12))),
        ),
    ]
    sidebar = render_section(
        "aside",
        "sidebar",
        f"<p>{random_sentences(rng, 1, 6)}</p>{render_links(rng.randrange(8))}",
    )
    main_sections.insert(rng.choice([0, 2]), sidebar)
    sections = [
        render_section(
            "header",
            "header",
            f"<a href=/>Site</a>{render_section('nav', 'menu', render_links(6))}",
        ),
        render_section("div", "notice", f"<p>{random_sentences(rng, 1, 4)}</p>"),
        rng.choice(["{}", "<div>{}</div>", "<main>{}</main>"]).format(
            "".join(main_sections)
        ),
        render_section(
            "footer", "footer", f"<p>{random_sentences(rng, 1, 4)}</p>{render_links(3)}"
        ),
    ]
    return (
        f"<html><head><title>{blocks[0]} | Site</title></head><body>{''.join(sections)}",
        blocks,
    )
