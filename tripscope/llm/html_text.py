"""Main text of web pages by a minimum cut between content and boilerplate.

A page falls into blocks of text at its block-level tags. A logistic model gives
each block a cost for either label from its length, links and punctuation; tags,
roles and unmistakable names of the elements around it add to these costs. An element
with a name that only suggests boilerplate adds a smaller cost, shared by its blocks, so that
a longer text in it outweighs the name. Neighbouring blocks, and
blocks in the same element, pay for different labels. The cheapest labelling is
the minimum cut of a graph with a terminal for each label, found by maximum flow.

The model is learnt from at most ``sample_pages`` pages, chosen by a hash of their
id: blocks in elements that declare themselves as article or as navigation, footer
and the like serve as examples.

Character references are decoded, white space inside a block becomes one space,
and the blocks labelled as content are joined by one space in page order. Defined
results: a null or empty page gives an empty text; markup cut off at the end is
dropped; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import record_batch, slices
from tripscope.sources.tables import read_table

SAMPLE_PAGES = 1000
# Cost of giving neighbours in the text, and in the same element, different labels.
ADJACENT, SAME_ELEMENT = 1.0, 1.0
# What an element's own declaration adds to the cost of the other label.
DECLARED = 8.0
# What a boilerplate name adds in all to the cost of keeping the element's blocks.
NAMED = 4.0

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol section table td th tr ul".split())
# Formulas are read as part of the sentence around them.
INLINE |= set("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
# An annotation repeats its formula in another notation, which browsers don't show.
HIDDEN = "script|style|noscript|template|title|svg|annotation|annotation-xml|iframe|textarea"
# These are hidden up to their end tag; without one, only up to the next block or the end of the element around them.
CONTROLS = "button|select|object"
CONTROL_PARTS = {"option", "optgroup", "param", "embed"}
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
CONTENT_ROLES = {"main", "article"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu", "form"}
# Names that leave no doubt, however long the text: reader comments, adverts and requests for consent.
SURE_NAMES = set("comment comments disqus replies respond ad ads advert advertisement adverts adsense sponsored consent gdpr ccpa".split())
HEADER_NAMES = {"header", "masthead"}
OTHER_NAMES = set(
    "banner breadcrumb breadcrumbs cookie cookies footer menu nav navbar navigation newsletter notice "
    "pager pagination popup promo promotion related share sharing sidebar social sponsor subscribe toolbar widget".split()
)
# Words that only say where, whose or what kind of box an element is, as in "site-footer" or "commentlist".
BOX_WORDS = set("area bar block bottom box container global group inner item items left links list main outer page posts primary right secondary section site slot thread top unit user reader visitor wrap wrapper".split())
LONGEST_NAME = 60

# Everything in a tag after its name. A quote without an end is part of an unquoted value, so the tag still ends at its own ">".
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation|annotation-xml)(?=[\s/>]){_REST}(?<=/)>|<(?P<hidden>{HIDDEN})(?=[\s/>]){_REST}>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<control>{CONTROLS})(?=[\s/>]){_REST}>(?:[^<]++|<(?!/?(?P=control)[\s/>]))*+</(?P=control)\s*>"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{_REST})(?:>|\Z)|<[/!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
_WORD = re.compile(r"[a-z]+")
_UNCLOSED = set(CONTROLS.split("|"))


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    link_chars: int
    element: int
    declared: int
    # The outermost element whose name alone marks the block as other, or 0.
    named: int


def _name_pattern(words: set[str]) -> re.Pattern:
    """Names that consist of the words, apart from words for boxes, with or without marks between them."""
    boxes, sought = ("|".join(sorted(w, key=len, reverse=True)) for w in (BOX_WORDS, words))
    return re.compile(rf"(?:{boxes})*(?:{sought})(?:{boxes}|{sought})*")


_SURE, _HEADER, _OTHER = map(_name_pattern, (SURE_NAMES, HEADER_NAMES, OTHER_NAMES))


def _named(names: list[str], pattern: re.Pattern) -> bool:
    return any(pattern.fullmatch(x) for x in names)


def _declared(tag: str, rest: str, outside: int) -> int:
    """What an element says of its text: 1 content, -1 other by its name, -2 other, -3 other whatever is inside, 0 nothing."""
    names, roles = [], set()
    for name, value in _ATTRIBUTE.findall(rest) if "=" in rest else ():
        if name.lower() == "role":
            roles.update(_WORD.findall(value.lower()))
        elif name.lower() in ("class", "id") and tag not in ("body", "main"):
            names += ["".join(_WORD.findall(x)) for x in value.lower().strip("\"'").split() if len(x) <= LONGEST_NAME]
    if outside == -3 or tag in OTHER_TAGS or roles & OTHER_ROLES or _named(names, _SURE):
        return -3
    if tag in CONTENT_TAGS or roles & CONTENT_ROLES:
        return 1
    if outside != 1 and (tag == "header" or _named(names, _HEADER)):
        return -2
    return min(outside, -1) if _named(names, _OTHER) else outside


def blocks(html: str) -> list[Block]:
    """The page's blocks of visible text in order."""
    found: list[Block] = []
    # Open containers: tag, number of the element, what it declares, and the element whose name says so.
    stack, elements = [("", 0, 0, 0)], 0
    parts: list[str] = []
    in_link, link_chars, at = 0, 0, 0
    in_control = False

    def close() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, min(link_chars, len(text)), *stack[-1][1:]))
        parts.clear()
        link_chars = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at and not in_control:
            parts.append(html[at : m.start()])
            if in_link:
                link_chars += m.start() - at
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not m["end"]
        if tag in _UNCLOSED:
            in_control = not m["end"]
        if tag in INLINE or tag in _UNCLOSED or tag in CONTROL_PARTS:
            continue
        in_control = False
        close()
        if tag not in CONTAINERS:
            continue
        if not m["end"]:
            elements += 1
            declared = _declared(tag, m["rest"], stack[-1][2])
            stack.append((tag, elements, declared, (stack[-1][3] or elements) if declared == -1 else 0))
        elif any(tag == t for t, *_ in stack):
            while stack.pop()[0] != tag:
                pass
    if not in_control:
        parts.append(html[at:])
    close()
    return found


def features(block: Block) -> list[float]:
    """What the model knows of a block: a constant, its length, share of links, and share of sentence marks."""
    n = len(block.text)
    marks = sum(map(block.text.count, ".,;:!?"))
    return [1.0, np.log1p(n) / 5, block.link_chars / n, min(1.0, 20 * marks / n), float(block.text[-1] in ".!?:\"'")]


def minimum_cut(to_content: list[float], to_other: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost; True is content.

    ``to_content[i]`` is what labelling i as other costs, ``to_other[i]`` what
    labelling it as content costs, and an edge costs its weight if its ends differ.
    """
    n = len(to_content)
    # Flow straight through a node needs no search; what is left is spare on one side.
    spare = [a - b for a, b in zip(to_content, to_other)]
    graph: list[list[int]] = [[] for _ in range(n)]
    head, room = [], []
    for a, b, weight in edges:
        graph[a].append(len(head))
        graph[b].append(len(head) + 1)
        head += [b, a]
        room += [weight, weight]
    while True:
        level = [0 if s > 1e-12 else -1 for s in spare]
        queue, reached = deque(i for i in range(n) if level[i] == 0), False
        while queue:
            a = queue.popleft()
            for e in graph[a]:
                b = head[e]
                if level[b] < 0 and room[e] > 1e-12:
                    level[b] = level[a] + 1
                    reached = reached or spare[b] < -1e-12
                    queue.append(b)
        if not reached:
            return [x >= 0 for x in level]
        following = [0] * n
        for source in range(n):
            path: list[int] = []
            a = source
            while spare[source] > 1e-12 and level[source] == 0:
                if spare[a] < -1e-12:
                    flow = min([spare[source], -spare[a], *(room[e] for e in path)])
                    spare[source] -= flow
                    spare[a] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, a = [], source
                    continue
                while following[a] < len(graph[a]):
                    e = graph[a][following[a]]
                    if room[e] > 1e-12 and level[head[e]] == level[a] + 1:
                        break
                    following[a] += 1
                if following[a] < len(graph[a]):
                    path.append(e)
                    a = head[e]
                elif path:
                    a = head[path.pop() ^ 1]
                    following[a] += 1
                else:
                    break


def main_text(html: str, weights: list[float]) -> str:
    """The text of the blocks that the minimum cut labels as content."""
    found = blocks(html)
    to_content, to_other, edges, last_in = [], [], [], {}
    sharing = Counter(b.named for b in found)
    for i, b in enumerate(found):
        odds = max(-6.0, min(6.0, sum(w * x for w, x in zip(weights, features(b)))))
        to_content.append(max(0.0, odds) + DECLARED * (b.declared > 0))
        to_other.append(max(0.0, -odds) + (NAMED / sharing[b.named] if b.named else DECLARED * (b.declared < 0)))
        if i:
            edges.append((i - 1, i, ADJACENT))
        if b.element in last_in:
            edges.append((last_in[b.element], i, SAME_ELEMENT))
        last_in[b.element] = i
    return " ".join(b.text for b, kept in zip(found, minimum_cut(to_content, to_other, edges)) if kept)


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, id_col: str = "page_id", html_col: str = "html") -> list[float]:
    """Fit the block model on a bounded sample of pages."""
    schema = pa.schema([("x", pa.list_(pa.float64())), ("y", pa.float64())])

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            declared = [x for html in b.column(0).to_pylist() for x in blocks(html) if x.declared]
            yield record_batch(schema, [features(x) for x in declared], [float(x.declared > 0) for x in declared])

    chosen = pages.where(F.col(html_col).isNotNull()).select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample_pages)
    sample = pages.join(chosen.distinct(), pages[id_col] == chosen["id"], "left_semi").select(F.coalesce(html_col, F.lit("")))
    table = sample.mapInArrow(examples, "x array<double>, y double").toArrow()
    x = np.array(table.column("x").to_pylist(), dtype=float).reshape(-1, 5)
    return fit_logistic(x, table.column("y").to_numpy())


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> list[float]:
    """Weights of a logistic regression by Newton's method, with both classes counting alike."""
    weights = np.zeros(x.shape[1])
    if not 0 < y.sum() < len(y):
        return weights.tolist()
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    ridge = 1e-2 * len(y) * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - ridge @ weights
        weights = weights + np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights.tolist()


def page_texts(pages: DataFrame, sample_pages: int = SAMPLE_PAGES, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Every page's id, ``url`` and main text with its number of characters."""
    weights = learn_weights(pages, sample_pages, id_col, html_col)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = [main_text(html, weights) for html in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["id", "url", "text", "n_chars"])

    raw = pages.select(F.col(id_col).alias("id"), "url", F.coalesce(html_col, F.lit("")).alias("html"))
    return raw.mapInArrow(extract, f"id {raw.schema['id'].dataType.simpleString()}, url string, text string, n_chars long").withColumnRenamed("id", id_col)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return page_texts(read_table(spark, data_dir, "pages"))
