"""Documents that repeat benchmark items, word for word or with a few edits.

An item matches a document if some passage of the document differs from it by at
most ``error_rate`` times its length in inserted, deleted or replaced
characters. Texts are compared in lower case, with every run of characters other
than letters and digits as one space.

An item with an error budget of k is split into k + 1 pieces, one of which must
occur unchanged in any passage that matches. One automaton finds the pieces of
all items in a single pass over a text, and around their hits Myers' bit-parallel
algorithm computes the distance. Items are handled in blocks of ``BLOCK_CHARS``
characters, so workers hold no more than a block, however large the benchmark.

Items under ``min_chars`` characters have no error budget and must occur as whole
words, since ordinary text comes close to them by chance; items in scripts without
spaces between words, such as Chinese, may also occur inside longer runs.

Defined results: null texts, and items without letters or digits, match nothing; repeated documents or items give
repeated results; other columns are ignored or pass through.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.sources.tables import read_table

ERROR_RATE = 0.08
MIN_CHARS = 32
# Scripts written without spaces: Thai to Myanmar, kana, and Chinese characters.
UNSPACED = "\u0e00-\u109f\u3040-\u30ff\u3400-\u9fff"
BLOCK_CHARS = 1_000_000

_OTHER = re.compile(r"[\W_]+")
_UNSPACED = re.compile(f"[{UNSPACED}]")


def normalized(text: str) -> str:
    """Letters and digits in lower case, single spaces between them."""
    return _OTHER.sub(" ", text.lower()).strip()


class Pattern:
    """One item's text, searched with at most ``budget`` errors."""

    def __init__(self, text: str, budget: int):
        self.text, self.budget = text, budget
        self._where: dict[str, int] = defaultdict(int)
        for i, c in enumerate(text):
            self._where[c] |= 1 << i

    def pieces(self) -> Iterator[tuple[int, str]]:
        n = self.budget + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return ((a, self.text[a:b]) for a, b in zip(cuts, cuts[1:]))

    def distance(self, passage: str) -> int:
        """Least edit distance between the item and any part of ``passage``."""
        if self.text in passage:
            return 0
        where, top, every = self._where, 1 << (len(self.text) - 1), (1 << len(self.text)) - 1
        # Bits mark the rows in which the current column grows, or shrinks, by one.
        grows, shrinks, last = every, 0, len(self.text)
        least = last
        for c in passage:
            equal = where.get(c, 0)
            across = (((equal & grows) + grows) ^ grows) | equal
            up = shrinks | (every & ~(across | grows))
            down = grows & across
            if up & top:
                last += 1
            elif down & top:
                last -= 1
                if last < least:
                    least = last
            up, down, equal = up << 1, down << 1, equal | shrinks
            grows = (down | ~(equal | up)) & every
            shrinks = up & equal & every
        return least


def _at_word_ends(text: str, start: int, end: int) -> bool:
    """Whether a passage neither starts nor ends inside a word."""
    return all(
        not 0 < at < len(text) or " " in text[at - 1 : at + 1] or _UNSPACED.search(text, at - 1, at + 1) is not None
        for at in (start, end)
    )


class Matcher:
    """All items of one block."""

    def __init__(self, items: list[tuple], error_rate: float, min_chars: int):
        self._ids = [i for i, _ in items]
        self._patterns = [Pattern(t, int(len(t) * error_rate) if len(t) >= min_chars else 0) for _, t in items]
        self._whole_words = [len(t) < min_chars for _, t in items]
        pieces = defaultdict(list)
        for number, pattern in enumerate(self._patterns):
            for start, piece in pattern.pieces():
                pieces[piece].append((number, start))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, (len(piece), places))
        if pieces:
            self._automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple]:
        """(item id, distance) of every item that the normalized ``text`` repeats."""
        if not self._patterns or not text:
            return
        starts = defaultdict(set)
        for end, (length, places) in self._automaton.iter(text):
            for number, start in places:
                if not self._whole_words[number] or _at_word_ends(text, end + 1 - length, end + 1):
                    starts[number].add(end + 1 - length - start)
        for number, found in starts.items():
            pattern = self._patterns[number]
            least = min(map(pattern.distance, self._passages(text, sorted(found), pattern)))
            if least <= pattern.budget:
                yield self._ids[number], least

    @staticmethod
    def _passages(text: str, starts: list[int], pattern: Pattern) -> Iterator[str]:
        """The parts of the text that can hold a match, given where the item would start; overlapping ones as one."""
        low = high = None
        for start in starts:
            a, b = start - pattern.budget, start + len(pattern.text) + pattern.budget
            if high is not None and a <= high:
                high = b
                continue
            if high is not None:
                yield text[max(0, low) : high]
            low, high = a, b
        yield text[max(0, low) : high]


def _blocks(benchmark: DataFrame, error_rate: float, min_chars: int, item_col: str, text_col: str):
    """One broadcast matcher factory per block of items."""
    items = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    n = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    sc = benchmark.sparkSession.sparkContext
    for i in range(n):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()
        block = tuple((r.item, t) for r in rows if (t := normalized(r.text)))
        yield sc.broadcast((block, error_rate, min_chars))


@lru_cache(maxsize=1)
def _matcher(block: tuple, error_rate: float, min_chars: int) -> Matcher:
    return Matcher(block, error_rate, min_chars)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per document and item that it repeats: ``id_col``, ``item_col``, ``distance``."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item string, distance int"

    def search(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(*block.value)
            for b in slices(batches):
                rows = [(i, *m) for i, t in enumerate(b.column(1).to_pylist()) for m in matcher.matches(normalized(t))]
                if rows:
                    at, found, distance = zip(*rows)
                    yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(at)), pa.array(found, pa.string()), pa.array(distance, pa.int32())], names=["id", "item", "distance"])

        return run

    found = None
    for block in _blocks(benchmark, error_rate, min_chars, item_col, "text"):
        part = texts.mapInArrow(search(block), schema)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("item").cast(benchmark.schema[item_col].dataType).alias(item_col), "distance")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, in one pass and without a shuffle."""
    at = docs.columns.index(text_col)

    def keep(block):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(*block.value)
            for b in slices(batches):
                yield b.filter(pa.array([next(matcher.matches(normalized(t or "")), None) is None for t in b.column(at).to_pylist()], pa.bool_()))

        return run

    for block in _blocks(benchmark, error_rate, min_chars, item_col, "text"):
        docs = docs.mapInArrow(keep(block), docs.schema)
    return docs


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that repeat items of the stored benchmark."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
