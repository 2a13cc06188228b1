"""A small synthetic training set of pages and their main text, for when no labelled pages exist.

Each page is an article surrounded by a random selection of common boilerplate. The markup uses
semantic elements, class names, or bare ``div`` elements with no hints. Every fourth article is
split across sibling containers, so some of its text falls outside the top candidate container and
must be classified by its word and link features. Block features do not depend on the actual words,
so the pages use placeholder text.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "content": "article",
    "sidebar": "aside",
    "newsletter": "form",
    "footer": "footer",
}


def generate_sample_pages(
    spark: SparkSession, n_pages: int = 960, seed: int = 0
) -> DataFrame:
    """Generate pages with their ``html`` and expected ``main_text`` (one line per block)."""
    rng = Random(seed)
    styles = ("semantic", "named", "bare")
    pages = [
        _PageBuilder(rng, styles[i % len(styles)]).compose(is_split=i % 4 == 3)
        for i in range(n_pages)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(pages))


class _PageBuilder:
    def __init__(self, rng: Random, style: str) -> None:
        self._random, self._style = rng, style
        self._main_blocks: list[str] = []

    def compose(self, is_split: bool) -> dict[str, str]:
        max_words = 30 if self._style == "bare" else 150
        comments = (f"<div><p>{self._filler(2, max_words)}</p></div>" for _ in range(3))
        sections_above = {
            "header": f"<h2>{self._filler(1, 6)}</h2>",
            "menu": self._links(),
            "cookie": f"<p>{self._filler(5, 30)}</p>",
            "ad": self._filler(1, 25),
        }
        sections_below = {
            "sidebar": f"<h3>{self._filler(1, 3)}</h3>{self._links()}<p>{self._filler(3, 30)}</p>",
            "comments": "".join(comments),
            "replies": "".join(self._signed_reply() for _ in range(3)),
            "teaser": f'<p><a href="/">{self._filler(10, 80)}</a></p>',
            "newsletter": f"<p>{self._filler(3, 15)}</p><input>",
            "footer": f"{self._filler(2, 20)}{self._links()}",
        }
        article = self._split_article() if is_split else self._article()
        html = self._some_of(sections_above) + article + self._some_of(sections_below)
        return {
            "html": f"<body>{html}</body>",
            "main_text": "\n".join(self._main_blocks),
        }

    def _article(self) -> str:
        parts = [self._main("h1", 1, 12)]
        for _ in range(self._random.randint(4 if self._style == "bare" else 0, 12)):
            tag, max_words = self._random.choice(
                [("p", 150), ("p", 80), ("p", 8), ("h2", 8)]
            )
            parts.append(self._main(tag, 1, max_words))
            if self._random.random() < 0.08:
                parts.append(self._part("related", self._links()))
            if self._random.random() < 0.08:
                parts.append(self._part("ad", self._filler(1, 60)))
            if self._style != "bare" and self._random.random() < 0.05:
                parts.append(self._part("sidebar", f"<p>{self._filler(1, 150)}</p>"))
        return self._part("content", "".join(parts))

    def _split_article(self) -> str:
        headline = self._main("h1", 1, self._random.choice([3, 12]))
        sections = {
            "lead": self._main("p", 8, 70) + self._prose(0, 1),
            "text": self._prose(1, 5),
        }
        if self._random.random() < 0.5:
            sections["more"] = self._prose(1, 3)
        if self._random.random() < 0.3:
            headline, sections["lead"] = "", headline + sections["lead"]
        inner_html = "".join(
            f'<div class="{name}">{html}</div>' for name, html in sections.items()
        )
        tag = "main" if self._style == "semantic" else "div"
        return f"<{tag}>{headline}{inner_html}</{tag}>"

    def _prose(self, min_blocks: int, max_blocks: int) -> str:
        lengths = self._random.choices(
            [60, 150], k=self._random.randint(min_blocks, max_blocks)
        )
        return "".join(self._main("p", 31, max_words) for max_words in lengths)

    def _signed_reply(self) -> str:
        return f"<div><b>{self._filler(1, 3)}</b><p>{self._filler(2, 150)}</p></div>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = ["story"] * self._random.randint(min_words, max_words)
        self._main_blocks.append(" ".join(words))
        n_linked = self._random.choice([0, 0, 0, min(len(words) // 2, 6)])
        link_text = " ".join(words[:n_linked])
        plain_text = " ".join(words[n_linked:])
        return f'<{tag}><a href="/">{link_text}</a> {plain_text}</{tag}>'

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(["other"] * self._random.randint(min_words, max_words))

    def _links(self) -> str:
        texts = (self._filler(1, 8) for _ in range(self._random.randint(2, 7)))
        return (
            "<ul>"
            + "".join(f'<li><a href="/">{text}</a></li>' for text in texts)
            + "</ul>"
        )

    def _some_of(self, sections: dict[str, str]) -> str:
        names = self._random.sample(
            list(sections), self._random.randint(0, len(sections))
        )
        return "".join(self._part(name, sections[name]) for name in names)

    def _part(self, name: str, inner_html: str) -> str:
        if self._style == "semantic" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{inner_html}</{_SEMANTIC_TAGS[name]}>"
        attribute = "" if self._style == "bare" else f' class="{name}"'
        return f"<div{attribute}>{inner_html}</div>"
