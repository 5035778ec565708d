"""Web pages as trees of elements and text blocks, and their alignment by simple tree matching."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np

# A tag that never ends takes the rest of the page, as in browsers, so that no part is read twice.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track".split())
# An element that opens closes an open one of these kinds.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}}
CLOSES |= {"td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}, "body": {"head"}}
NEVER_TEXT = set("head title nav select button dialog menu".split())
ASIDE_TAGS = set("footer aside form header".split())
# A class or id names an aside if it has one of these words, and otherwise only words that say nothing of the content.
ASIDE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar widget widgets ad ads advert adverts "
    "advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe share "
    "sharing social comment comments reply replies disqus related recommended pagination pager".split()
)
PLAIN_WORDS = set(
    "site page main top bottom left right primary secondary global area bar box block button buttons container content "
    "col column form group holder inner item items links list outer panel post posts section slot thread unit wrap "
    "wrapper".split()
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
TEXT = "#"


@lru_cache(maxsize=10_000)
def element_name(attributes: str) -> str:
    """Classes, id and role of an element, digits left out, so that they are the same on all pages of a host."""
    return re.sub(r"[0-9]+", "", " ".join(x.strip("\"'") for x in NAMES.findall(attributes))).lower()


@lru_cache(maxsize=10_000)
def names_aside(names: str) -> bool:
    """Whether a class or id says menu, advert, comments or the like, and nothing else."""
    parts = ({x for x in re.split(r"[_-]+", name) if x} for name in names.split())
    return any(x & ASIDE_WORDS and x <= ASIDE_WORDS | PLAIN_WORDS for x in parts)


class PageTree:
    """The elements of a page, each after the one around it, and its blocks of text in order.

    ``blocks`` has the element, key and text of each block outside asides; a key stands for the text and the names of all
    elements around it. An element is an aside by its tag or name, unless it holds the page's main element or heading:
    the first main or else article, and the h1 in it or else anywhere.
    """

    def __init__(self, html: str):
        self.tags, self.names, self.parents, self.places = ["html"], [""], [-1], [b""]
        found = self._read(html)
        aside = self._asides()
        self.blocks = []
        for element, text in found:
            if not aside[element]:
                key = blake2b(self.places[element] + text.encode(errors="replace"), digest_size=8).digest()
                self.blocks.append((element, int.from_bytes(key, signed=True), text))

    def _open(self, tag: str, names: str, parent: int) -> int:
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.places.append(blake2b(self.places[parent] + f"{tag} {names}".encode(errors="replace"), digest_size=8).digest())
        return len(self.tags) - 1

    def _read(self, html: str) -> list[tuple[int, str]]:
        blocks, run, at, here, depth = [], [], 0, 0, Counter(["html"])

        def end_block() -> None:
            if text := " ".join(unescape("".join(run)).split()):
                blocks.append((here, text))
            run.clear()

        for found in MARKUP.finditer(html):
            run.append(html[at : found.start()])
            at = found.end()
            closing, tag = found[2], (found[3] or "").lower()
            if tag in INLINE or not tag:
                continue
            if tag in VOID:
                run.append(" ")
                if tag == "hr":
                    end_block()
                continue
            end_block()
            if not closing:
                closes = CLOSES.get(tag, {"p"})
                while here and self.tags[here] in closes:
                    depth[self.tags[here]] -= 1
                    here = self.parents[here]
                here = self._open(tag, element_name(found[4]), here)
                depth[tag] += 1
            elif depth[tag] > (tag == "html"):
                while True:
                    closed, here = self.tags[here], self.parents[here]
                    depth[closed] -= 1
                    if closed == tag:
                        break
        run.append(html[at:])
        end_block()
        return blocks

    def _asides(self) -> list[bool]:
        main = next((self.tags.index(tag) for tag in ("main", "article") if tag in self.tags), 0)
        in_main = [i == main for i in range(len(self.tags))]
        for i, parent in enumerate(self.parents[1:], 1):
            in_main[i] |= in_main[parent]
        headings = [i for i, tag in enumerate(self.tags) if tag == "h1"]
        holds = [False] * len(self.tags)
        for at in [main, *([i for i in headings if in_main[i]] or headings)]:
            while at >= 0 and not holds[at]:
                holds[at], at = True, self.parents[at]
        aside = []
        for i, (tag, names, parent) in enumerate(zip(self.tags, self.names, self.parents, strict=True)):
            named = tag in ASIDE_TAGS or names_aside(names)
            aside.append(tag in NEVER_TEXT or (named and not holds[i]) or (i > 0 and aside[parent]))
        return aside

    def children(self) -> tuple[dict[int, list[int]], dict[int, int]]:
        """For each element with text the elements and blocks in it (blocks as -1, -2, ...), and how many all in all."""
        inside, sizes = defaultdict(list), Counter()
        for i, (element, _, _) in enumerate(self.blocks, 1):
            inside[element].append((-i, -i))
            sizes[-i] = 1
        order = {}
        for element in range(len(self.tags) - 1, -1, -1):
            if element in inside:
                first = max(at for at, _ in inside[element])
                order[element] = [child for _, child in sorted(inside[element], reverse=True)]
                sizes[element] = 1 + sum(sizes[child] for child in order[element])
                if element:
                    inside[self.parents[element]].append((first, element))
        return order, sizes


def best_scores(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The most that all of a can match with each start of b."""
    row = np.zeros(len(b) + 1, np.int64)
    for label, size in zip(a, a_sizes, strict=True):
        row[1:] = np.maximum(row[1:], row[:-1] + np.where(b == label, np.minimum(b_sizes, size), 0))
        np.maximum.accumulate(row, out=row)
    return row


def matched(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of equal labels in order, worth as much as the smaller of their sizes, that are worth the most together.

    Equal starts and ends are paired first. The rest is halved where both halves together match best, so memory grows
    with the lists and not with their product.
    """
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            found.append((m, n))
        if i == m or j == n:
            continue
        if m - i == 1:
            worth = np.where(b[j:n] == a[i], np.minimum(b_sizes[j:n], a_sizes[i]), 0)
            if worth.any():
                found.append((i, j + int(worth.argmax())))
            continue
        half = (i + m) // 2
        before = best_scores(a[i:half], b[j:n], a_sizes[i:half], b_sizes[j:n])
        after = best_scores(a[half:m][::-1], b[j:n][::-1], a_sizes[half:m][::-1], b_sizes[j:n][::-1])[::-1]
        cut = j + int((before + after).argmax())
        todo += [(i, half, j, cut), (half, m, cut, n)]
    return found


def constant_keys(page: PageTree, other: PageTree) -> set[int]:
    """Keys of the blocks that say the same in matched nodes of both pages."""
    (inside, sizes), (other_inside, other_sizes) = page.children(), other.children()
    same, todo = set(), [(0, 0)] if inside and other_inside else []
    codes: dict[tuple[str, str], int] = {}

    def labels(tree: PageTree, nodes: list[int]) -> np.ndarray:
        names = ((TEXT, "") if x < 0 else (tree.tags[x], tree.names[x]) for x in nodes)
        return np.array([codes.setdefault(x, len(codes)) for x in names])

    while todo:
        a, b = todo.pop()
        mine, others = inside[a], other_inside[b]
        worth = np.array([sizes[x] for x in mine]), np.array([other_sizes[x] for x in others])
        for i, j in matched(labels(page, mine), labels(other, others), *worth):
            x, y = mine[i], others[j]
            if x >= 0:
                todo.append((x, y))
            elif page.blocks[-x - 1][1] == other.blocks[-y - 1][1]:
                same.add(page.blocks[-x - 1][1])
    return same
