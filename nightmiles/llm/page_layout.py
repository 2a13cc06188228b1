"""Markup heuristics that classify a page's elements as boilerplate or main content."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "article body center div form main section table tbody td tr".split()
)

# Keywords that commonly mark boilerplate in a class, id or role attribute. The longer ones also
# match as substrings.
_BOILERPLATE_NAME_PATTERN = re.compile(
    "advert|banner|breadcrumb|byline|comment(?!ary)|complementary|consent|contentinfo|cookie|"
    "copyright|dialog|discussion|footer|header|masthead|menu|navbar|navigation|newsletter|notice|"
    "popup|promo|related|sidebar|signup|social|sponsor|subscribe|widget|"
    r"nav\b|\b(?:ads?|alert|aside|foot|legal|meta|replies|reply|share|side|tags)\b"
)
_MAIN_NAME_PATTERN = re.compile(r"\b(?:article|content|entry|main|post|story)\b")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or itself if not inline."""

    tag: str
    parent: Element | None = None
    block: Element | None = None
    names: str = ""
    is_unseen: bool = False
    in_link: bool = False


def extract_attribute_words(attributes: dict[str, str | None]) -> str:
    """Return the lowercased words in an element's class, id and role attributes."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return " ".join(re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)).lower()


class Layout:
    """Classifies ``elements`` (parents first) using ``words``, their direct non-link word counts.

    ``furniture`` holds boilerplate elements such as menus and ads, and ``main`` holds the elements
    of the most likely article. ``prose_tag`` is that article's dominant tag by word count.
    """

    def __init__(self, elements: list[Element], words: Counter[Element]) -> None:
        self._elements = elements
        titles = [element for element in elements if element.tag == "h1"]
        self.furniture = self._inside(self._marked_as_furniture(words, titles))
        content_counts = Counter(
            {e: n for e, n in words.items() if e not in self.furniture}
        )
        totals = self._summed_upwards(content_counts)
        title = next((title for title in titles if title not in self.furniture), None)
        scope = self._scope(title, totals)
        self.main = self._inside([self._body_of(scope, totals), *filter(None, [title])])
        # Keep the headline even if it is inside the article's own header element.
        if scope.parent is not None:
            headlines = self._inside(set(titles) & self._inside([scope]))
            self.furniture -= headlines
            self.main |= headlines
        words_by_tag: Counter[str] = Counter()
        for element, count in content_counts.items():
            words_by_tag[element.block.tag] += count * (element in self.main)
        del words_by_tag["h1"]
        self.prose_tag = (
            "p"
            if 4 * words_by_tag["p"] >= words_by_tag.total()
            else words_by_tag.most_common(1)[0][0]
        )

    def _inside(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _summed_upwards(self, counts: Counter[Element]) -> Counter[Element]:
        totals = Counter(counts)
        for element in reversed(self._elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def _marked_as_furniture(
        self, words: Counter[Element], titles: list[Element]
    ) -> list[Element]:
        """Find elements with boilerplate markup, except wrappers of the headline and article."""
        totals = self._summed_upwards(words)
        n_titles = self._summed_upwards(Counter(titles))
        landmarks = Counter(e for e in self._elements if e.tag in ("article", "main"))
        n_landmarks = self._summed_upwards(landmarks)

        def is_wrapper(element: Element) -> bool:
            has_most_words = (
                element.tag != "header" and 3 * totals[element] > 2 * totals[None]
            )
            return element in n_titles and (element in n_landmarks or has_most_words)

        return [
            element
            for element in self._elements
            if (
                element.tag in _BOILERPLATE_TAGS
                or _BOILERPLATE_NAME_PATTERN.search(element.names)
            )
            and not is_wrapper(element)
        ]

    def _scope(self, title: Element | None, totals: Counter[Element]) -> Element:
        """Return the headline's nearest ancestor that is an article or contains enough words.

        Without a headline, fall back to the longest article, then to the root element.
        """
        if title is None:
            articles = [e for e in self._elements if e.tag == "article" and totals[e]]
            return max(articles, key=totals.get, default=self._elements[0])
        scope = title.parent
        paragraph_parents = {
            e.parent for e in self._elements if e.tag == "p" and totals[e] > 5
        }
        while scope.parent is not None and scope.tag != "article":
            n_body_words = totals[scope] - totals[title]
            is_likely_main = (
                scope in paragraph_parents
                or n_body_words
                and _MAIN_NAME_PATTERN.search(scope.names)
            )
            if n_body_words * (20 if is_likely_main else 5) >= totals[None]:
                break
            scope = scope.parent
        return scope

    def _body_of(self, scope: Element, totals: Counter[Element]) -> Element:
        """Narrow ``scope`` to the container with most of its words until it has ``p`` children."""
        paragraph_parents = {
            e.parent for e in self._elements if e.tag == "p" and totals[e]
        }
        block_parents = {e.parent for e in self._elements if e.block is e and totals[e]}
        sibling_counts = Counter(
            (e.parent, e.tag, e.names) for e in self._elements if totals[e]
        )
        body = scope
        for element in self._elements:
            if (
                element.parent is not body
                or body.tag == "article"
                or body in paragraph_parents
            ):
                continue
            has_similar_siblings = sibling_counts[
                body, element.tag, element.names
            ] > 1 and (element.names or element.tag == "section")
            has_most_words = (
                element in block_parents and 2 * totals[element] > totals[body]
            )
            if (
                element.tag in _CONTAINER_TAGS
                and has_most_words
                and not has_similar_siblings
            ):
                body = element
        return body
