"""Synthetic HTML pages with known main text, for training an extractor when no labelled pages are available.

The pages combine common layouts at random. Some use semantic tags, some descriptive class names and
some neither, so that a model has to learn from density and position features as well as from names.
"""

import random
import string

from tillhouse.llm.dom import ATTRIBUTE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "colophon": "footer",
    "sidebar": "aside",
    "signup": "form",
}


def example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [_Page(rng).compose() for _ in range(count)]


class _Page:
    def __init__(self, rng: random.Random) -> None:
        self._rng = rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._named = rng.choice([0, 0.5, 0.9, 1, 1])
        self._vocabulary = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
            for _ in range(40)
        ]
        self._wordiness = rng.choice(
            [2, 10, 40, 80, 80, 200] if self._semantic or self._named else [40, 80, 200]
        )
        self._paragraph = rng.choice(["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br>"])
        self._lines: list[str] = []

    def compose(self) -> tuple[str, str]:
        if self._maybe(0.08):
            return self._fragment(), "\n".join(self._lines)
        middle = self._clutter(0.15, "menu", "advert")
        middle += self._article() if self._maybe(0.95) else ""
        middle += self._clutter(0.2, "signup", "sidebar", "advert") + self._clutter(
            0.4, "comments"
        )
        if self._maybe(0.4):
            middle = self._box("content", middle, "main")
        left = self._clutter(0.15, "sidebar", "menu")
        right = self._clutter(0.4, "sidebar")
        top = (
            self._clutter(0.3, "notice")
            + self._clutter(0.6, "masthead", "menu")
            + self._clutter(0.3, "advert")
        )
        bottom = self._clutter(0.15, "advert", "signup", "comments") + self._clutter(
            0.8, "colophon"
        )
        if not self._semantic and self._maybe(0.2):
            rows = [
                self._filling("masthead"),
                f"{left}<td>{middle}<td>{right}",
                self._filling("colophon"),
            ]
            body = "".join(f"<tr><td>{row}</tr>" for row in rows[self._maybe(0.3) :])
            return f"<table>{body}</table>", "\n".join(self._lines)
        body = (
            top
            + self._wrap(left + middle + right)
            + bottom
            + self._clutter(0.2, "notice")
        )
        return self._wrap(body), "\n".join(self._lines)

    def _maybe(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._rng.choices(self._vocabulary, k=self._rng.randint(1, max_words))
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self._words(max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._maybe(0.3):
            return self._several(lambda: self._link(max_words), 1, 7)
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}', 1, 5)}</ul>"

    def _note(self, max_words: int) -> str:
        return self._rng.choice(["{} ", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(max_words)
        )

    def _box(self, region: str, inner_html: str, tag: str | None = None) -> str:
        """Wrap ``inner_html`` in an element whose tag or class may, at random, identify the page region."""
        tag = tag or _SEMANTIC_TAGS.get(region)
        is_semantic = tag and self._maybe(self._semantic)
        tag = tag if is_semantic else self._rng.choice(["div", "div", "section"])
        has_descriptive_class = self._maybe(self._named * (0.3 if is_semantic else 1))
        class_name = (
            self._rng.choice(ATTRIBUTE_WORDS[region].split())
            if has_descriptive_class
            else self._words(1)
        )
        class_name += self._rng.choice(
            ["", "", "", "", "-inner", "-content" if has_descriptive_class else ""]
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _wrap(self, inner_html: str) -> str:
        wrappers = [
            "{}",
            "<div>{}</div>",
            '<div class="container">{}</div>',
            '<div id="content">{}</div>',
        ]
        misleading_wrappers = [
            '<div class="content-sidebar-wrap">{}</div>',
            "<form>{}</form>",
            "<table><tr><td>{}</table>",
        ]
        return self._rng.choice(
            misleading_wrappers if self._maybe(0.05) else ["{}", *wrappers]
        ).format(inner_html)

    def _clutter(self, probability: float, *regions: str) -> str:
        return "".join(
            self._box(region, self._filling(region))
            for region in regions
            if self._maybe(probability)
        )

    def _filling(self, region: str) -> str:
        heading = f"<h3>{self._words(3)}</h3>" * self._maybe(0.5)
        if self._named == 1 and self._maybe(0.25):
            return self._several(
                lambda: self._note(self._rng.choice([5, 20, 100])), 1, 3
            )
        match region:
            case "menu":
                return self._links()
            case "masthead":
                brand = self._rng.choice(
                    [f"<h1>{self._words(3)}</h1>", self._link(), self._note(8)]
                )
                return brand + self._clutter(0.6, "menu")
            case "colophon":
                return (
                    self._links() * self._maybe(0.4)
                    + self._note(20)
                    + self._link() * self._maybe(0.3)
                )
            case "sidebar":
                teasers = self._several(
                    lambda: f"<article><h4>{self._link(8)}</h4>{self._note(20)}</article>",
                    1,
                    3,
                )
                return (
                    heading
                    + self._note(40) * self._maybe(0.3)
                    + (teasers if self._maybe(0.3) else self._links(8))
                )
            case "notice" | "advert":
                return self._note(30) + self._link() * self._maybe(0.7)
            case "signup":
                return heading + self._note(10) + self._links() * self._maybe(0.4)
            case _:
                return heading + self._several(self._comment, 1, 5)

    def _comment(self) -> str:
        author = self._rng.choice(
            [
                "",
                self._link(2),
                f"<h5>{self._words(2)}</h5>",
                f"<div>{self._words(3)}</div>",
            ]
        )
        body = self._several(lambda: f"<p>{self._words(60)}</p>", 1, 2)
        return self._box(
            "comments",
            author + (self._box("content", body) if self._maybe(0.2) else body),
            "article",
        )

    def _line(self, max_words: int, template: str = "{}") -> str:
        """Generate and record a block of main text. Its line index makes it unique within the page."""
        text = f"{self._words(max_words)} {len(self._lines)}"
        link_text = self._words(6) * self._maybe(0.2)
        self._lines.append(f"{text} {link_text}".strip())
        return template.format(f'{text} <a href="#">{link_text}</a>')

    def _block(self) -> str:
        match self._rng.randrange(22):
            case 0 | 1:
                return self._line(8, "<h2>{}</h2>")
            case 2:
                return (
                    f"<ul>{self._several(lambda: self._line(12, '<li>{}'), 1, 5)}</ul>"
                )
            case 3:
                rows = self._several(
                    lambda: self._line(3, "<tr><td>{}") + self._line(3, "<td>{}"), 1, 3
                )
                return f"<table>{rows}</table>"
            case 4:
                templates = [
                    "<blockquote><p>{}</blockquote>",
                    "<pre>{}</pre>",
                    "<figure><figcaption>{}</figure>",
                ]
                return self._line(30, self._rng.choice(templates))
            case 5:
                return f"<section>{self._several(self._block, 1, 4)}</section>"
            case 6:
                return self._line(
                    self._wordiness, self._rng.choice(["<div>{}</div>", "{}<br>"])
                )
            case _:
                return self._line(self._wordiness, self._paragraph)

    def _interruption(self) -> str:
        """Generate in-article boilerplate that can be identified only by its markup."""
        region = self._rng.choice(
            [
                "advert",
                "advert",
                "sidebar",
                "signup",
                "notice",
                "menu",
                "comments",
                "colophon",
            ]
        )
        if self._named == 1 and self._maybe(0.2):
            return f'<p class="{self._rng.choice(ATTRIBUTE_WORDS[region].split())}">{self._words(30)}</p>'
        return self._clutter(
            self._named == 1 or self._semantic == 1 and region in _SEMANTIC_TAGS, region
        )

    def _article(self) -> str:
        title = self._line(12, "<h1>{}</h1>") if self._maybe(0.85) else ""
        if self._maybe(0.2):
            title = self._box(
                "masthead",
                title + (self._line(12, "<p>{}</p>") if self._maybe(0.4) else ""),
            )
        if self._maybe(0.12):
            section_template = f'<div class="{self._words(1)}">{{}}</div>'
            first_section = section_template.format(title + self._body(4))
            return first_section + self._several(
                lambda: self._clutter(0.7, "advert")
                + section_template.format(self._body(6)),
                1,
                2,
            )
        body = self._body(self._rng.choice([2, 10, 10]))
        if self._named == 1 and self._maybe(0.15):
            return title + body
        return self._box(
            "content",
            title + (self._box("content", body) if self._maybe(0.3) else body),
            "article",
        )

    def _body(self, max_blocks: int) -> str:
        return self._several(
            lambda: self._block() + (self._interruption() if self._maybe(0.1) else ""),
            1,
            max_blocks,
        )

    def _fragment(self) -> str:
        """Generate a page with only main text and no boilerplate."""
        self._wordiness = self._rng.choice([2, 10, 100])
        if self._maybe(0.3):
            return self._line(self._wordiness)
        return self._wrap(
            (self._line(8, "<h1>{}</h1>") if self._maybe(0.4) else "")
            + self._several(self._block, 1, 4)
        )
