"""Synthetic HTML pages labelled with their main text, for use as fallback training data.

The pages combine common site components in four markup styles: semantic elements, ``div`` elements
with class names, ``div`` elements without them, and flat markup with no structure. The classifier
depends on text length and link density rather than wording, so the words are numbered placeholders.
"""

import random
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import create_local_df

_STYLES = ("semantic", "named", "bare", "flat")


def generate_example_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate pages with ``html`` and ``main_text``, which holds one article block per line."""
    rng = random.Random(seed)
    pages = [
        _PageBuilder(rng, _STYLES[i % len(_STYLES)]).build() for i in range(n_pages)
    ]
    return create_local_df(spark, pages, "html string, main_text string")


class _PageBuilder:
    def __init__(self, rng: random.Random, style: str):
        self._chance, self._style = rng, style
        self._has_hints = style in ("semantic", "named")
        self._clutter = rng.choice([0.0, 0.4, 0.7, 0.9])
        self._block_numbers = count()
        self._main_text: list[str] = []

    def build(self) -> tuple[str, str]:
        before = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._sidebar
        )
        main_html = self._article() + self._some(self._comments)
        if self._style == "semantic" and self._chance.random() < 0.5:
            main_html = f"<main>{main_html}</main>"
        after = self._some(self._sidebar, self._signup, self._advert, self._footer)
        return f"<html><body>{before}{main_html}{after}</body></html>", "\n".join(
            self._main_text
        )

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._chance.random() < self._clutter
        )

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._chance.random())
        return " ".join([f"b{next(self._block_numbers)}"] + ["w"] * (n_words - 1))

    def _part(self, tag: str, css_class: str, content: str) -> str:
        """Render a component in the page's markup style. Some boilerplate has no semantic hints."""
        if self._style == "flat":
            return content if content.startswith("<") else f"<p>{content}</p>"
        if self._style == "bare" or (self._style == "semantic" and not css_class):
            return f"<div>{content}</div>"
        tag = tag if self._style == "semantic" else "div"
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def _outer(self, tag: str, css_class: str, content: str) -> str:
        return self._part(
            tag, css_class if self._chance.random() < 0.8 else "", content
        )

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            self._words(min_words, max_words) for _ in range(self._chance.randint(2, 6))
        )
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{item}</a></li>' for item in items)
            + "</ul>"
        )

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        self._main_text.append(text)
        words = text.split()
        n_linked = self._chance.randint(0, min(len(words) * 3 // 5, 8))
        n_linked *= self._chance.random() < 0.4
        link = f'<a href="/">{" ".join(words[:n_linked])}</a>'
        return f"<{tag}>{link} {' '.join(words[n_linked:])}</{tag}>"

    def _article(self) -> str:
        headline = self._content("h1", 1, 14) if self._chance.random() < 0.8 else ""
        n_sections = self._chance.choice([0, 0, 0, 1, 2, 3])
        sections = "".join(f"<div>{self._section()}</div>" for _ in range(n_sections))
        return self._part("article", "story", headline + (sections or self._section()))

    def _section(self) -> str:
        body = self._content("p", 1 if self._style == "semantic" else 20, 200)
        for _ in range(self._chance.randint(0, 9)):
            draw = self._chance.random()
            if draw < 0.1:
                body += self._content("h2", 1, 9) + self._content("p", 5, 200)
            elif draw < 0.16:
                body += (
                    "<ul>"
                    + "".join(self._content("li", 1, 20) for _ in range(3))
                    + "</ul>"
                )
            elif draw < 0.2:
                body += self._links(1, 10)
            elif draw < 0.28 and self._has_hints:
                body += self._part("aside", "promo", self._words(2, 60))
            else:
                body += self._content("p", 1, 300)
        return body

    def _notice(self) -> str:
        return self._outer(
            "div", "cookie-notice", f'{self._words(6, 40)} <a href="/">w w</a>'
        )

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "p"]) if self._has_hints else "p"
        return self._part("header", "header", f"<{tag}>{self._words(1, 6)}</{tag}>")

    def _menu(self) -> str:
        return self._outer("nav", "menu", self._links(1, 3))

    def _advert(self) -> str:
        return self._outer("div", "ad", self._words(2, 40))

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 4)}</h3><p>{self._words(4, 50)}</p>"
        return self._outer("aside", "sidebar", about + self._links(2, 10))

    def _signup(self) -> str:
        return self._outer("form", "newsletter", f"<p>{self._words(3, 25)}</p><input>")

    def _comments(self) -> str:
        max_words = 400 if self._has_hints else 60
        comments = "".join(
            f"<div><p>{self._words(1, 6)}</p><p>{self._words(2, max_words)}</p></div>"
            for _ in range(self._chance.randint(1, 4))
        )
        return self._part(
            "section", "comments", f"<h3>{self._words(1, 3)}</h3>{comments}"
        )

    def _footer(self) -> str:
        return self._outer("footer", "footer", self._links(1, 3) + self._words(3, 40))
