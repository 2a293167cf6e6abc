"""Synthetic labelled pages in common web layouts, to help an extractor generalize across sites.

Pages consist of filler text structured as articles, menus, notices and comments. As on real
sites, each region is marked by a semantic tag, marked by a class name, or left unmarked.
"""

from __future__ import annotations

import random

from cohortwise.llm.blocks import REGION_KEYWORDS

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur elit sed do tempor ut labore et magna".split()
_SEMANTIC_TAGS = {
    "article": ("article", "main"),
    "header": ("header",),
    "menu": ("nav",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}


class _SyntheticPageBuilder:
    """Builds the HTML for one page and records its main text blocks."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = ("semantic", "classes", "bare")[seed % 3]
        self.uses_tables = self.random.random() < 0.2
        self.main_blocks: list[str] = []

    def maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words).capitalize() + self.maybe(".", 0.9)

    def links(self, max_words: int) -> str:
        count = self.random.randint(2, 6)
        anchors = [f'<a href="/">{self.words(1, max_words)}</a>' for _ in range(count)]
        list_items = "".join(f"<li>{anchor}</li>" for anchor in anchors)
        return self.maybe(f"<ul>{list_items}</ul>", 0.7) or " | ".join(anchors)

    def region(self, name: str, inner_html: str) -> str:
        if name in _SEMANTIC_TAGS and (self.style == "semantic" or name == "form"):
            tag = self.random.choice(_SEMANTIC_TAGS[name])
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = self.random.choice(REGION_KEYWORDS[name].split())
        class_attr = "" if self.style == "bare" else f' class="{class_name}"'
        if self.uses_tables:
            return f"<table><tr><td{class_attr}>{inner_html}</td></tr></table>"
        return f"<div{class_attr}>{inner_html}</div>"

    def blurb(self, name: str, prefix: str = "") -> str:
        text = (
            prefix
            + self.prose(1, 25)
            + self.maybe(f' <a href="/">{self.words(1, 3)}</a>')
        )
        return self.region(name, self.maybe(f"<p>{text}</p>") or text)

    def link_box(self) -> str:
        description = self.maybe(f"<p>{self.prose(5, 40)}</p>", 0.3)
        return self.region(
            "sidebar", f"<h3>{self.words(1, 3)}</h3>{description}{self.links(9)}"
        )

    def form(self) -> str:
        prompt = self.maybe(f"<p>{self.prose(3, 16)}</p>")
        return self.region("form", f"{prompt}<label>{self.words(1, 3)}</label><input>")

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        author = self.maybe(f"<div>{self.words(1, 4)}</div>", 0.7)
        comment_texts = (self.prose(3, 70) for _ in range(self.random.randint(1, 4)))
        thread = "".join(
            f"<{tag}>{author}<p>{text}</p></{tag}>" for text in comment_texts
        )
        return self.region(
            "comments", self.maybe(f"<h2>{self.words(1, 2)}</h2>", 0.8) + thread
        )

    def main(self, tag: str, text: str) -> str:
        """Record and render a main text block, prefixed with its index to be unique on the page."""
        text = f"{len(self.main_blocks)} {text}"
        self.main_blocks.append(text)
        head, space, tail = text.rpartition(" ")
        tail_html = (
            self.maybe(f'<a href="/">{tail}</a>', 0.2 * (len(text) > 40)) or tail
        )
        return f"<{tag}>{head}{space}{tail_html}</{tag}>"

    def body_part(self, paragraph_tag: str) -> str:
        kind = self.random.randrange(16)
        if kind == 0:
            return self.main(self.random.choice(["h2", "h3", "h4"]), self.words(1, 7))
        if kind == 1:
            tag = self.random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self.main('li', self.words(1, 14)) for _ in range(3))}</{tag}>"
        if kind == 2:
            return self.main(
                self.random.choice(["blockquote", "pre"]), self.words(3, 40)
            )
        if kind == 3 and self.style != "bare":
            cells = "".join(self.main("td", self.words(1, 3)) for _ in range(3))
            return f"<table><tr>{cells}</tr></table>"
        if kind in (4, 5) and self.style != "bare":
            return self.random.choice(
                [self.blurb("advert"), self.blurb("notice"), self.form()]
            )
        return self.main(
            paragraph_tag, self.prose(0, self.random.choice([6, 30, 60, 60, 300]))
        )

    def article(self, title: str) -> str:
        heading = self.main("h1", title) if self.random.random() < 0.85 else ""
        tag = self.maybe("p", 0.85) or "div"
        body = self.main(tag, self.prose(8, 80))
        body += "".join(self.body_part(tag) for _ in range(self.random.randint(0, 9)))
        body = self.maybe(f"<section>{body}</section>", 0.3) or body
        boilerplate = self.link_box(), self.comments(), self.blurb("footer")
        tail = "".join(self.maybe(part, 0.25) for part in boilerplate)
        if self.random.random() < 0.15:
            return heading + self.region("article", body + tail)
        heading = self.maybe(self.region("header", heading), 0.3) or heading
        breadcrumbs = self.maybe(self.region("menu", self.links(2)), 0.15)
        return self.region("article", breadcrumbs + heading + body + tail)

    def page(self) -> str:
        title = self.words(2, 11)
        menu = self.region("menu", self.links(2))
        name_tag = self.random.choice(["h1", "div", "p"])
        header = self.region(
            "header", f"<{name_tag}>{self.words(1, 4)}</{name_tag}>{menu}"
        )
        before_article = self.blurb("notice"), self.blurb("advert"), self.link_box()
        after_article = (
            self.comments(),
            self.link_box(),
            self.form(),
            self.blurb("advert"),
        )
        body = (
            (self.maybe(header, 0.7) or menu)
            + "".join(self.maybe(part, 0.4) for part in before_article)
            + (self.article(title) if self.random.random() < 0.95 else "")
            + "".join(self.maybe(part, 0.4) for part in after_article)
            + self.maybe(self.region("footer", self.links(2)))
            + self.blurb("footer", self.maybe("&copy; ", 0.7))
        )
        return f"<title>0 {title}{self.maybe(' - ' + self.words(1, 2))}</title>{body}"

    def fragment(self) -> str:
        """Build a minimal page containing only a few short text blocks."""
        tag = self.random.choice(["p", "p", "div", "body"])
        return "".join(
            self.main(tag, self.prose(0, 25)) for _ in range(self.random.randint(1, 3))
        )


def generate_synthetic_pages(count: int) -> list[tuple[str, str]]:
    """Generate ``count`` deterministic ``(html, main_text)`` pairs."""
    builders = [_SyntheticPageBuilder(seed) for seed in range(count)]
    pages = [
        builder.page() if i % 10 else builder.fragment()
        for i, builder in enumerate(builders)
    ]
    return [
        (html, "\n".join(builder.main_blocks)) for html, builder in zip(pages, builders)
    ]
