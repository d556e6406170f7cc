"""Generate synthetic training pages. A crawl sample may cover few layouts, so its words are reused in random ones."""

import html
import random
from collections.abc import Callable, Sequence

from swipewatch.llm.html_blocks import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    MAIN_TAGS,
    MAIN_WORDS,
)


class LayoutGenerator:
    """Generates random pages whose markup correctly identifies the main content."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._words = [html.escape(word) for word in words] or ["text"]
        self._random = random.Random(seed)

    def page(self) -> str:
        before = self._some(0, 4, self._links, self._links, self._line, self._teaser)
        after = self._some(
            0, 4, self._links, self._line, self._line, self._teaser, self._remarks
        )
        article = self._mark(self._article(), MAIN_TAGS, MAIN_WORDS)
        return "".join(
            [
                *map(self._clutter, before),
                self._neutral(article),
                *map(self._clutter, after),
            ]
        )

    def _article(self) -> str:
        factories = [self._paragraph] * 10 + [
            self._heading,
            self._list,
            self._table,
            self._quotation,
            self._insert,
        ]
        fragments = self._some(1, self._random.choice([3, 10, 25]), *factories)
        headline = self._element(
            self._random.choice(["h1", "h1", "h2"]), self._text(2, 12)
        )
        return self._random.choice([headline] * 3 + [self._paragraph()]) + "".join(
            fragments
        )

    def _paragraph(self) -> str:
        text = self._text(1, self._random.choice([6, 60, 60, 200]))
        text = self._random.choice(
            [text] * 8 + [f"{text} {self._link()}", self._link()]
        )
        return self._neutral(
            self._element(self._random.choice(["p"] * 9 + ["div"]), text)
        )

    def _heading(self) -> str:
        return (
            self._element(f"h{self._random.randint(2, 6)}", self._text(1, 8))
            + self._paragraph()
        )

    def _list(self) -> str:
        list_tag, item_tag = self._random.choice(
            [("ul", "li"), ("ol", "li"), ("dl", "dt"), ("dl", "dd")]
        )
        return self._element(
            list_tag,
            "".join(
                self._some(2, 4, lambda: self._element(item_tag, self._text(1, 15)))
            ),
        )

    def _table(self) -> str:
        cells = self._some(
            2,
            4,
            lambda: self._element(self._random.choice(["td", "th"]), self._text(1, 4)),
        )
        return f"<table><caption>{self._text(1, 8)}</caption><tr>{''.join(cells)}</tr></table>"

    def _quotation(self) -> str:
        return self._element(
            self._random.choice(["blockquote", "pre", "figure", "figcaption"]),
            self._text(3, 40),
        )

    def _insert(self) -> str:
        factory = self._random.choice(
            [self._links, self._line, self._teaser, self._remarks, self._paragraph]
        )
        return self._mark(
            factory(),
            BOILERPLATE_TAGS - {"header", "button"},
            BOILERPLATE_WORDS - {"header"},
        )

    def _links(self) -> str:
        links = self._some(2, 7, self._link)
        return self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def _line(self) -> str:
        return self._element(
            "div", f"{self._text(2, 18)} {self._random.choice(['', self._link()])}"
        )

    def _teaser(self) -> str:
        return self._element(
            f"h{self._random.randint(1, 4)}", self._link()
        ) + self._element("p", self._text(4, 25))

    def _remarks(self) -> str:
        comments = self._some(
            1,
            3,
            lambda: self._element("div", self._link())
            + self._element("p", self._text(3, 80)),
        )
        return "".join(comments)

    def _link(self) -> str:
        return self._element("a", self._text(1, 4))

    def _clutter(self, content: str) -> str:
        """Randomly wrap ``content`` in boilerplate markup, which is optional outside the article."""
        use_markup = self._random.random() < 0.7
        return (
            self._mark(content, BOILERPLATE_TAGS, BOILERPLATE_WORDS)
            if use_markup
            else self._neutral(content)
        )

    def _mark(self, content: str, tags: frozenset[str], words: frozenset[str]) -> str:
        if self._random.random() < 0.5:
            return self._element(self._random.choice(sorted(tags)), content)
        return f'<div class="{self._random.choice(sorted(words))}">{content}</div>'

    def _neutral(self, content: str) -> str:
        """Occasionally wrap ``content`` in a ``<div>`` with a random, non-semantic class name."""
        class_name = "".join(self._random.choices("bcdfghjklmnpqrstvwxz", k=4))
        return (
            f'<div class="{class_name}">{content}</div>'
            if self._random.random() < 0.3
            else content
        )

    def _text(self, least: int, most: int) -> str:
        start = self._random.randrange(len(self._words))
        length = self._random.randint(least, most)
        return " ".join(
            self._words[i % len(self._words)] for i in range(start, start + length)
        )

    def _some(self, least: int, most: int, *factories: Callable[[], str]) -> list[str]:
        return [
            self._random.choice(factories)()
            for _ in range(self._random.randint(least, most))
        ]

    @staticmethod
    def _element(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
