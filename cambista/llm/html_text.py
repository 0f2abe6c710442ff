"""Main text of web pages by message passing over the tree of elements.

Every element is content or not. Its own signs (kind of element, names in class and id,
length of its text, share of link text) speak for one of the two, and so does its parent:
parts of an article are mostly content, parts of a menu never are. The model is a tree of
two-valued variables with those potentials. One pass from the leaves up and one from the
root down give the exact probability of each element, and the text of likely elements is
the page's main text.

The potentials are smoothed counts over labelled pages. Pages that mark up their article
(``article`` or ``main``) label themselves; to learn what the other signs are worth, each
is counted by itself, so that pages without such elements are understood too.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
#: Signs of one element depend on each other, so none counts for more than this in log-odds.
LIMIT = 2.5
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head title script style template noscript svg math iframe object select textarea button canvas audio video".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr big strike nobr acronym ruby rb rt rp".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                           "hr main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the same group, up to the element that holds the group.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
KINDS = {**dict.fromkeys(("article", "main"), "article"),
         **dict.fromkeys(("nav", "header", "footer", "aside", "form", "dialog", "fieldset", "menu"), "around"),
         **dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "figcaption"), "prose"),
         **dict.fromkeys(("ul", "ol", "li", "dl", "dt", "dd", "table", "tbody", "thead", "tr", "td", "th"), "list"), "a": "link"}
AROUND = re.compile(r"\b(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|side ?bar|aside|"
                    r"widget\w*|comments?|disqus|repl(y|ies)|respond|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
                    r"subscri\w+|newsletter|sign ?up|login|search|share|sharing|social|related|recommended|pagination|pager|toolbar|copyright)\b")
ARTICLE = re.compile(r"\b(article|story|post|entry|content|main|body|text|prose)\b")
_SPLIT = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+")


class Node:
    """An element: its signs, its parent's position, and the text lengths below it."""

    __slots__ = ("tag", "parent", "kind", "name", "around", "own", "length", "linked")

    def __init__(self, tag: str, parent: int, names: str, around: bool) -> None:
        self.tag, self.parent = tag, parent
        words = _SPLIT.sub(" ", names).lower()
        self.kind = KINDS.get(tag, "inline" if tag in INLINE else "other")
        self.name = "around" if words and AROUND.search(words) else "article" if words and ARTICLE.search(words) else "none"
        self.own = self.kind == "around" or self.name == "around"
        self.around = around or self.own
        self.length = self.linked = 0

    def signs(self) -> tuple[tuple[str, object], ...]:
        links = 4 * self.linked // max(1, self.length)
        return (("kind", self.kind), ("name", self.name), ("length", min(5, self.length.bit_length() // 2)), ("links", links))


class Tree(HTMLParser):
    """The elements of a page in page order, and its visible text as ``(element, text)``."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#page", -1, "", False)]
        self.texts: list[tuple[int, str]] = []
        self.open = [0]
        self.places: dict[str, list[int]] = {}  # where in ``open`` each kind of element stands
        self.unseen = 0
        self.feed(html)
        self.close()
        for node in reversed(self.nodes[1:]):
            above = self.nodes[node.parent]
            above.length += node.length
            above.linked += node.length if node.tag == "a" else node.linked

    def _shut(self, at: int) -> None:
        for i in self.open[at:]:
            tag = self.nodes[i].tag
            self.places[tag].pop()
            self.unseen -= tag in UNSEEN
        del self.open[at:]

    def _last(self, tags: Iterable[str]) -> int:
        """Where the innermost open element of these kinds stands, 0 if none is open."""
        return max((places[-1] for t in tags if (places := self.places.get(t))), default=0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data("\n")
            return
        if tag in ENDS_PARAGRAPH:
            if at := self._last(("p",)):
                self._shut(at)
        elif tag in SIBLINGS:
            same, holders = SIBLINGS[tag]
            if (at := self._last(same)) > self._last(holders):
                self._shut(at)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        parent = self.open[-1]
        self.nodes.append(Node(tag, parent, names, self.nodes[parent].around))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(len(self.nodes) - 1)
        self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """``<svg/>`` and what stands inside of drawings is empty; ``<div/>`` is an opening tag in HTML."""
        self.handle_starttag(tag, attrs)
        if tag not in VOID and (tag in UNSEEN or self._last(("svg", "math"))):
            self._shut(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if at := self._last((tag,)):
            self._shut(at)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.texts.append((self.open[-1], data))
            self.nodes[self.open[-1]].length += len(data.strip())


def marked(tree: Tree) -> list[bool] | None:
    """Labels of a page that marks up its article: what is inside it and not around it. Else none."""
    labels = [False]
    for node in tree.nodes[1:]:
        labels.append(not node.own and (node.kind == "article" or labels[node.parent]))
    return labels if any(labels) else None


def outlined(tree: Tree) -> list[bool]:
    """Labels of a page without such marks: parts that are mostly prose, unless they surround articles."""
    prose = [0] * len(tree.nodes)
    for i in range(len(prose) - 1, 0, -1):
        node = tree.nodes[i]
        if not node.around:
            prose[i] = max(prose[i], node.length if node.kind == "prose" else 0)
            prose[node.parent] += prose[i]
    labels = [False]
    for node, length in zip(tree.nodes[1:], prose[1:]):
        labels.append(not node.around and (labels[node.parent] or 2 * length > node.length))
    return labels


def counted(tree: Tree, labels: list[bool]) -> Counter:
    """What a labelled page teaches: how often each sign, and each step from parent to child, stands for content."""
    counts = Counter()
    for node, label in zip(tree.nodes[1:], labels[1:]):
        counts["step", labels[node.parent], node.around, label] += 1
        # Parts of a menu or notice look like lists and prose anywhere; where it stands has decided.
        inner = tree.nodes[node.parent].around
        counts["all", "", "", label] += not inner
        counts.update(("sign", *s, label) for s in node.signs() if not inner or s[0] == "links")
    return counts


class Potentials:
    """Smoothed log-odds of the signs, and log-probabilities of a child given its parent
    and whether the child lies in a part that surrounds articles."""

    def __init__(self, counts: Counter) -> None:
        total = {label: counts["all", "", "", label] for label in (False, True)}
        signs = Counter({((name, value), label): n for (what, name, value, label), n in counts.items() if what == "sign"})
        steps = Counter({key[1:]: n for key, n in counts.items() if key[0] == "step"})
        odds = {s: log((signs[s, True] + 1) / (total[True] + 8)) - log((signs[s, False] + 1) / (total[False] + 8))
                for s in {s for s, _ in signs}}
        self.signs = {s: max(-LIMIT, min(LIMIT, v)) for s, v in odds.items()}
        # A name stands for what elements of that kind stand for, whether the pages seen use it or not.
        for group in ("around", "article"):
            if (("name", group), True) not in signs and (("name", group), False) not in signs:
                self.signs["name", group] = self.signs.get(("kind", group), 0.0)
        self.steps = {}
        for above in (False, True):
            for around in (False, True):
                # What surrounds articles is judged alike inside and outside of one.
                yes, no = (sum(steps[a, around, label] for a in ({above} | {False} if around else {above})) + 0.5 for label in (True, False))
                self.steps[above, around] = (log(no / (yes + no)), log(yes / (yes + no)))

    def marginals(self, tree: Tree) -> list[float]:
        """Probability that each element is content, by one upward and one downward pass."""
        nodes, n = tree.nodes, len(tree.nodes)
        own = [0.0] + [sum(self.signs.get(s, 0.0) for s in node.signs()) for node in nodes[1:]]
        belief = [[0.0, x] for x in own]  # log-potentials of (no, yes) with the messages from below
        up = [(0.0, 0.0)] * n
        for i in range(n - 1, 0, -1):
            node, around = nodes[i], nodes[i].around
            up[i] = tuple(_add(self.steps[above, around][0] + belief[i][0], self.steps[above, around][1] + belief[i][1])
                          for above in (False, True))
            above = belief[node.parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        belief[0][1] = -60.0  # the page as a whole is not its article
        for i in range(1, n):
            above, around = belief[nodes[i].parent], nodes[i].around
            rest = (above[0] - up[i][0], above[1] - up[i][1])
            top = max(rest)
            for label in (0, 1):
                belief[i][label] += _add(rest[0] - top + self.steps[False, around][label], rest[1] - top + self.steps[True, around][label])
        return [1 / (1 + exp(min(60.0, max(-60.0, no - yes)))) for no, yes in belief]


def _add(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high)) if high - low < 40 else high


def main_text(html: str | None, potentials: Potentials) -> str:
    """The main text: blocks in page order, with single spaces within and between them."""
    tree = Tree(html or "")
    likely = potentials.marginals(tree)
    out, block = [], -1
    for at, text in tree.texts:
        inner = at
        while tree.nodes[inner].kind in ("inline", "link"):
            inner = tree.nodes[inner].parent
        keep = likely[at] >= 0.5
        if keep:
            out.append(text if inner == block else " " + text)
        block = inner
    return " ".join("".join(out).split())


def _learned(pages: DataFrame, label: Callable[[Tree], list[bool] | None], most: int) -> Counter:
    """Counts over at most ``most`` different pages, chosen by a hash of their text. Only counts leave the tasks."""
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    chosen = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not chosen:
        return Counter()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html in batch.column(0):
                tree = Tree(html.as_py())
                counts.update(counted(tree, labels) if (labels := label(tree)) else {})
        yield pa.RecordBatch.from_arrays([pa.array(list(map(json.dumps, counts)), pa.string()), pa.array(list(counts.values()), pa.int64())], ["key", "n"])

    sample = hashed.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("html").alias("html")).select("html")
    rows = sample.mapInArrow(run, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    return Counter({tuple(json.loads(r["key"])): r["n"] for r in rows})


def extract_text(pages: DataFrame, labelled: DataFrame | None = None, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Return ``(page_id, url, text)``, one row per input row.

    Input: ``page_id``, ``url`` and ``html``; other columns are ignored whatever their
    names. The model learns from at most ``training_pages`` of ``labelled`` (by default
    ``pages``) that mark up their article; if none does, from pages whose articles are
    taken to be the parts that are mostly prose.

    Null and empty pages, and pages without main text, give an empty text. Repeated rows
    stay repeated.
    """
    source = labelled if labelled is not None else pages
    potentials = Potentials(_learned(source.where("html rlike '(?i)<(article|main)[ >]'"), marked, training_pages)
                            or _learned(source, outlined, training_pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), potentials) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
