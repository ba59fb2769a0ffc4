"""Synthetic training pages for the block labeller, built from common web page components.

Crawled pages are unlabelled, whereas the main text of a synthetic page is known. Components use
semantic tags, descriptive class names or neither, and are filled with random words, so that the
labeller learns layout and context instead of overfitting to one site or language.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from filmfold.llm.extraction.features import ROLE_WORDS

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
# Each style is (probability of a semantic tag, probability of a descriptive class name).
MARKUP_STYLES = ((1, 1), (1, 0.9), (0.6, 0.9), (0, 1), (0, 0.8), (0, 0))
SECTION_LENGTHS = (1, 1, 1, 2, 2, 3, 3, 5, 5, 8, 12, 30)
NEUTRAL_NAMES = "wrapper container row col box inner block page item".split()
# Typical boilerplate phrases for each component role.
PHRASES = {
    "menu": [
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Next",
        "Skip to content",
    ],
    "footer": [
        "© All rights reserved.",
        "Privacy policy",
        "Terms of use",
        "Copyright 2020",
    ],
    "advert": [
        "Advertisement",
        "Sponsored",
        "Buy now and save 20% on your first order!",
    ],
    "notice": [
        "This site uses cookies. By continuing you accept our cookie policy.",
        "Accept",
    ],
    "form": ["Subscribe to our newsletter", "Your email address", "Sign up", "Search"],
    "related": [
        "Related articles",
        "Read more",
        "Share this",
        "You may also like",
        "Most read",
    ],
    "comments": [
        "Comments",
        "3 comments",
        "Leave a reply",
        "Reply",
        "wrote 2 days ago:",
    ],
}


class SyntheticPageGenerator:
    """Generates a reproducible sequence of labelled HTML pages."""

    def __init__(self, seed: int = 0) -> None:
        self._random = random.Random(seed)
        lengths = self._random.choices(range(2, 10), k=2_000)
        letters = (self._random.choices(string.ascii_lowercase, k=n) for n in lengths)
        self._vocabulary = list(map("".join, letters))
        self._lines: list[str] = []
        self._semantic = self._named = 0.0

    def page(self) -> tuple[str, str]:
        """Generate the next page and return its HTML and main text."""
        self._lines = []
        self._semantic, self._named = self._pick(*MARKUP_STYLES)
        body = (
            self._table_body()
            if not self._semantic and self._chance(0.15)
            else self._body()
        )
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n".join(
            self._lines
        )

    def _table_body(self) -> str:
        def make_cell(role: str, max_words: int) -> str:
            prose = self._pick("", "", "<small>") + self._prose(role, max_words)
            return self._pick(
                "", f"<td>{prose}", f"<td>{prose}", f"<td>{self._links(role, 3)}"
            )

        middle_row = (
            f"{make_cell('menu', 20)}<td>{self._article(0.8)}{make_cell('advert', 40)}"
        )
        return f"<table><tr>{make_cell('menu', 8)}<tr>{middle_row}<tr>{make_cell('footer', 30)}</table>"

    def _body(self) -> str:
        content = self._some((0.2, self._menu), (0.2, self._advert))
        if not self._chance(0.04 * self._semantic):
            content += self._article(0.06)
        content += self._some(
            (0.3, self._related), (0.4, self._comments), (0.15, self._form)
        )
        if self._chance(0.5):
            tag = "main" if self._chance(self._semantic) else "div"
            content = f"<{tag}{self._name('content')}>{content}</{tag}>"
        columns = [
            self._some((0.2, self._sidebar)),
            content,
            self._some((0.35, self._sidebar)),
        ]
        top = self._some(
            (0.3, self._notice),
            (0.5, self._header),
            (0.7, self._menu),
            (0.3, self._advert),
        )
        bottom = self._some(
            (0.15, self._advert), (0.85, self._footer), (0.15, self._notice)
        )
        if self._chance(0.08):
            return content
        if "<h1" in content and self._chance(0.08 * self._named):
            columns[0] += self._some((0.3, self._menu))
            return (
                f'{top}<div{self._misleading_name()}>{"".join(columns)}</div>{bottom}'
            )
        return top + self._wrapped("".join(columns)) + bottom

    def _article(self, unwrapped_prob: float) -> str:
        title = ""
        if self._chance(0.82):
            title = self._kept("h1" if self._chance(0.85) else "h2", 1, 12)
        if self._chance(0.1 * self._named):
            title += (
                f'<div class="{self._role_word("byline")}">{self._words(2, 8)}</div>'
            )
        if title and self._chance(0.15):
            tag = "header" if self._chance(self._semantic) else "div"
            title = (
                f"""<{tag}{self._pick("", ' class="entry-header"')}>{title}</{tag}>"""
            )
        max_words = self._pick(
            *((4, 25, 60, 60, 300) if self._semantic == 1 else (40, 120, 300))
        )
        line_tag = self._pick(*["p"] * 8, "div", "br", "div p")
        sections = [
            "".join(
                self._passage(line_tag, max_words)
                for _ in range(self._pick(*SECTION_LENGTHS))
            )
            for _ in range(self._pick(1, 1, 1, 2, 3))
        ]
        tag = self._pick("", "", "", "", "section", "div")
        body = "".join(
            f"<{tag}>{section}</{tag}>" if tag else section for section in sections
        )
        if self._chance(0.25):
            body = f"<div{self._name('content')}>{body}</div>"
        extras = [(0.15, self._related), (0.12, self._comments)]
        extras += [(0.08, self._footer), (0.15, self._form)]
        body += self._some(*extras) if self._named else ""
        if self._chance(unwrapped_prob):
            return title + body
        tag = (
            "article"
            if self._chance(self._semantic)
            else self._pick("div", "div", "section")
        )
        class_attr = (
            "" if tag == "article" and self._chance(0.6) else self._name("content")
        )
        outer_title, inner_title = (title, "") if self._chance(0.08) else ("", title)
        return f"{outer_title}<{tag}{class_attr}>{inner_title}{body}</{tag}>"

    def _passage(self, line_tag: str, max_words: int) -> str:
        """Generate a paragraph or, occasionally, another article element or inline boilerplate."""
        if self._chance(0.78):
            return self._kept(
                line_tag, 1, self._pick(3, max_words, max_words, max_words, max_words)
            )
        kind = self._pick(
            "heading", "heading", "list", "quote", "pre", "table", "insert", "insert"
        )
        if kind == "heading":
            return self._kept(self._pick("h2", "h3"), 1, 8) + self._kept(
                line_tag, 1, max_words
            )
        if kind == "list":
            return f"<ul>{''.join(self._kept('li', 1, max_words) for _ in self._times(1, 5))}</ul>"
        if kind == "quote":
            return (
                f"<blockquote>{self._kept(self._pick('p', 'br'), 3, 50)}</blockquote>"
            )
        if kind == "pre":
            return self._kept(
                self._pick("pre", "pre code", "figure figcaption", "dl dd"), 2, 40
            )
        if kind == "table":
            rows = (
                self._kept("td", 1, 6) + self._kept("td", 1, 20)
                for _ in self._times(1, 3)
            )
            return f"<table><tr>{'<tr>'.join(rows)}</table>"
        builders = (
            self._advert,
            self._related,
            self._sidebar,
            self._notice,
            self._form,
            self._menu,
        )
        build_boilerplate = self._pick(*builders, self._form, *[self._remark] * 3)
        if not self._named:
            build_boilerplate = self._pick(self._related, self._form)
        return self._kept(line_tag, 1, max_words) + build_boilerplate()

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Record a main text line and return its HTML, which may have a link or unclosed <em>."""
        words = self._words(min_words, max_words).split()
        self._lines.append(" ".join(words))
        # A fully linked line can only be distinguished from a menu inside an <article> element.
        max_linked = (
            len(words)
            if self._semantic == 1 and tag in ("h1", "p")
            else len(words) // 2
        )
        if max_linked and self._chance(0.25):
            n_linked = min(
                self._pick(1, 2, 3, self._random.randint(1, max_linked)), max_linked
            )
            link_start = self._random.randint(0, len(words) - n_linked)
            words[link_start] = f'<a href="/">{words[link_start]}'
            words[link_start + n_linked - 1] += "</a>"
        text = " ".join(words)
        if self._chance(0.12):
            text = self._pick("<b>{}</b>", "<span>{}</span>", "<em>{}").format(text)
        for tag_name in reversed(tag.split()):
            text = (
                f"{text}<br>"
                if tag_name == "br"
                else f"<{tag_name}>{text}</{tag_name}>"
            )
        return text

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _header(self) -> str:
        title_template = self._pick(
            "<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>", "{}"
        )
        slogan = self._some((0.4, lambda: self._prose("menu", 10)), (0.6, self._menu))
        return self._part("header", title_template.format(self._words(1, 4)) + slogan)

    def _footer(self) -> str:
        links = self._some((0.4, lambda: self._links("footer", 3)))
        return self._part("footer", links + self._prose("footer", 40))

    def _sidebar(self) -> str:
        widgets = (
            self._heading("related")
            + self._pick(self._links("related", 8), self._prose("related", 70))
            for _ in self._times(1, 3)
        )
        return self._part("sidebar", "".join(map(self._wrapped, widgets)))

    def _advert(self) -> str:
        link = f'<a href="/">{self._phrase("advert", 15)}</a>'
        return self._part(
            "advert", self._prose("advert", 40) if self._chance(0.7) else link
        )

    def _notice(self) -> str:
        button = self._pick("", "<button>{}</button>", "<a>{}</a>").format(
            self._words(1, 2)
        )
        return self._part("notice", f"{self._prose('notice', 45)} {button}")

    def _remark(self) -> str:
        """Generate a boilerplate line that differs from main text only by its class attribute."""
        role = self._pick(
            "advert", "notice", "related", "byline", "comments", "footer", "hidden"
        )
        tag = self._pick("div", "p", "p")
        return f'<{tag} class="{self._role_word(role)}">{self._words(1, 70)}</{tag}>'

    def _form(self) -> str:
        label = self._prose("form", 50)
        label = self._pick(label, label, f"<label>{self._phrase('form', 9)}</label>")
        button = self._pick("", f"<button>{self._phrase('form', 2)}</button>")
        form = f"<form>{self._heading('form')}{label}<input>{button}</form>"
        return (
            self._part("form", self._prose("form", 25) + form)
            if self._chance(0.3)
            else form
        )

    def _related(self) -> str:
        teasers = self._some((0.3 * self._named, lambda: self._prose("related", 40)))
        links = self._links("related", 9) if not teasers or self._chance(0.6) else ""
        return self._part("related", self._heading("related") + links + teasers)

    def _comments(self) -> str:
        tag = self._pick(
            "div", "div", "li", "p", "article" if self._semantic else "div"
        )
        author = self._pick(
            "", "<b>{}</b> ", '<div><a href="/">{}</a></div>', "<h4>{}</h4>"
        )
        body = self._pick(
            "<p>{}</p>", "{}", f"<div{self._name('content')}><p>{{}}</p></div>"
        )
        template = (
            "{}{}"
            if tag == "p"
            else (author or "{:.0}") + body + self._pick("", "<a>Reply</a>")
        )
        class_attr = self._pick("", self._name("comments"))
        comments = "".join(
            f"<{tag}{class_attr}>{template.format(self._phrase('comments', 3), self._words(2, 90))}</{tag}>"
            for _ in self._times(1, 6)
        )
        comments = f"<ol>{comments}</ol>" if tag == "li" else comments
        return self._part("comments", self._heading("comments") + comments)

    def _part(self, role: str, inner_html: str) -> str:
        if role in SEMANTIC_TAGS and self._chance(self._semantic):
            tag = SEMANTIC_TAGS[role]
            class_attr = self._pick("", "", self._name(role))
        else:
            allow_paragraph = "<" not in inner_html and self._named == 1
            tag = self._pick("div", "div", "p" if allow_paragraph else "section")
            class_attr = self._name(role)
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _name(self, role: str) -> str:
        if not self._chance(self._named):
            return f' class="{self._pick(*NEUTRAL_NAMES)}"'
        template = self._pick(
            "{}", "{}", "{}", "site-{}", "main-{}", "{}-content", "{} box"
        )
        return f' class="{template.format(self._role_word(role))}"'

    def _misleading_name(self) -> str:
        role = self._pick(
            "sidebar", "sidebar", "comments", "advert", "related", "notice"
        )
        return f' class="{self._role_word(role)}-{self._pick(*NEUTRAL_NAMES)}"'

    def _role_word(self, role: str) -> str:
        return self._pick(*ROLE_WORDS[role].split())

    def _links(self, role: str, max_words: int) -> str:
        links = [
            f'<a href="/">{self._phrase(role, max_words)}</a>'
            for _ in self._times(1, 8)
        ]
        if self._chance(0.3):
            return self._pick(" | ", " ", "<br>").join(links)
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def _heading(self, role: str) -> str:
        return f"<h3>{self._phrase(role, 4)}</h3>" if self._chance(0.5) else ""

    def _prose(self, role: str, max_words: int) -> str:
        if self._chance(0.5):
            return self._phrase(role, max_words)
        return "".join(
            f"<p>{self._phrase(role, max_words)}</p>" for _ in self._times(1, 2)
        )

    def _phrase(self, role: str, max_words: int) -> str:
        return (
            self._pick(*PHRASES[role])
            if self._chance(0.25)
            else self._words(1, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._vocabulary, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + (
            "." if self._chance(0.9 if max_words > 12 else 0.4) else ""
        )

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.3):
            inner_html = f'<div class="{self._pick(*NEUTRAL_NAMES)}">{inner_html}</div>'
        return inner_html

    def _some(self, *builders: tuple[float, Callable[[], str]]) -> str:
        """Call each builder with its given probability and join the results in random order."""
        parts = [
            build() for probability, build in builders if self._chance(probability)
        ]
        self._random.shuffle(parts)
        return "".join(parts)

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
