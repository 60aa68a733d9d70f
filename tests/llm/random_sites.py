"""Synthetic test sites, each with a random layout and known article text."""

import random

from tests.llm.samples import random_text

_TAGS = {"menu": "nav", "sidebar": "aside", "footer": "footer", "post": "article"}


def generate_random_site(seed, style, num_pages):
    """Yield (HTML, main text) pairs for one site.

    ``style`` sets how sections are marked up: ``tags`` (semantic tags and class names), ``names``
    (class names only) or ``nothing`` (no semantic hints).
    """
    layout_rng = random.Random(f"plan {seed}")
    text_rng = random.Random(f"text {seed}")
    notice = random_text(layout_rng, 25)
    legal_text = random_text(layout_rng, 30)
    omit_classes, separate_title, wrap_passages, nest_comments = (
        layout_rng.random() < 0.35 for _ in range(4)
    )

    def render_section(role, *content):
        tag = _TAGS.get(role, "div") if style == "tags" else "div"
        class_name = (
            role
            if style != "nothing"
            else random_text(random.Random(f"{seed} {role}"), 1)
        )
        attribute = (
            "" if style == "nothing" and omit_classes else f" class={class_name}"
        )
        return f"<{tag}{attribute}>{''.join(content)}</{tag}>"

    def render_links(num_words):
        items = (
            f"<li><a href=/>{random_text(text_rng, num_words)}</a>"
            for _ in range(text_rng.randint(3, 7))
        )
        return f"<ul>{''.join(items)}</ul>"

    def render_passage(blocks):
        html = []
        for tag in [
            "p",
            *text_rng.choices(["p", "p", "p", "h2", "ul><li", "table><tr><td"], k=3),
        ]:
            blocks.append(
                random_text(text_rng, text_rng.randint(8, 70) if tag == "p" else 4)
            )
            html.append(f"<{tag}>{blocks[-1]}</{tag.partition('>')[0]}>")
        return "".join(html)

    for _ in range(num_pages):
        blocks = [random_text(text_rng, 5)]
        advert = (
            render_section("advert", random_text(text_rng, 8))
            if style != "nothing" and text_rng.random() < 0.5
            else ""
        )
        passages = render_passage(blocks), render_passage(blocks)
        body = advert.join(
            render_section("text", html) if wrap_passages else html for html in passages
        )
        replies = (
            render_section(
                "comment",
                render_section("author", random_text(text_rng, 1)),
                f"<p>{random_text(text_rng, text_rng.randint(5, 50))}",
            )
            for _ in range(text_rng.randint(0, 9))
        )
        comments = render_section("comments", *replies)
        title = f"<h1>{blocks[0]}</h1>"
        post = (
            render_section("lede", title) + render_section("body", body)
            if separate_title
            else title + body
        )
        page = render_section(
            "page",
            render_section("notice", notice),
            render_section("menu", render_links(1)),
            (
                render_section("post", post, comments)
                if nest_comments
                else render_section("post", post) + comments
            ),
            render_section(
                "sidebar",
                "<h3>More</h3>",
                render_links(6),
                f"<p>{random_text(text_rng, 12)}</p>",
            ),
            render_section("footer", f"<p>{legal_text}</p>"),
        )
        yield f"<html><body>{page}</body></html>", "\n\n".join(blocks)
