"""Quality rules for whole texts: counts, repeated word windows, and compression bands.

A text fails the base rules if it has under 50 words, or if over half of its
words stand in three-word windows that occur at least twice in it. The others
must compress like prose: Zstandard's ratio of the whole text, and those of its
chunks of two fixed sizes, have to lie in a band that depends on the length. Above
the band a text repeats itself; below it holds random or densely encoded data such
as Base64. The chunks find such stretches in texts that are sound as a whole.

Defined results: a null text has no words and fails; repeated rows give repeated
results; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.sources.tables import read_table

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

LEVEL = 3
# From how many bytes on which ratios of size to compressed size are prose. Longer
# texts offer more earlier text to refer to, so they compress better. Base64 reaches
# 1.26 at 1,000 bytes and 1.33 in long texts.
BANDS = [(0, 1.0, 3.0), (1_000, 1.4, 3.5), (10_000, 1.4, 4.5), (100_000, 1.5, 6.0)]
# The same for chunks, by their size. Small ones find short stretches, large ones
# repeats of whole paragraphs.
CHUNK_BANDS = {1024: (1.4, 3.5), 4096: (1.4, 3.5)}
# The part of a text that chunks outside their band may cover.
ODD_PART = 0.25


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    w = np.array([numbers.setdefault(x, len(numbers)) for x in words], dtype=np.int64)
    _, pairs = np.unique(w[:-1] * len(numbers) + w[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + w[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _odd_bytes(data: bytes, size: int, low: float, high: float, compressor: zstandard.ZstdCompressor) -> int:
    """How many bytes lie in chunks outside the band; the last chunk ends with the text."""
    odd = end = 0
    for start in range(0, len(data), size) if len(data) >= size else ():
        start = min(start, len(data) - size)
        if not low <= size / len(compressor.compress(data[start : start + size])) <= high:
            odd += start + size - max(start, end)
            end = start + size
    return odd


def compresses_like_prose(
    data: bytes, compressor: zstandard.ZstdCompressor, bands: list[tuple[int, float, float]] = BANDS, chunk_bands: dict[int, tuple[float, float]] = CHUNK_BANDS
) -> bool:
    """Whether the whole text and most of it in chunks of each size lie in their compression bands."""
    _, low, high = bands[bisect_right(bands, len(data), key=lambda band: band[0]) - 1]
    if not low <= len(data) / len(compressor.compress(data)) <= high:
        return False
    return all(_odd_bytes(data, size, *band, compressor) <= ODD_PART * len(data) for size, band in chunk_bands.items())


def text_quality(
    docs: DataFrame, bands: list[tuple[int, float, float]] = BANDS, id_col: str = "doc_id", text_col: str = "text", chunk_bands: dict[int, tuple[float, float]] = CHUNK_BANDS
) -> DataFrame:
    """Every row's id with its counts, whether it fails the base rules, and whether it is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for b in slices(batches):
            rows = []
            for text in b.column(1).to_pylist():
                data = text.encode()
                words = data.split()
                n, again = len(words), repeated_words(words)
                failed = n < MIN_WORDS or 100 * again > MOST_REPEATED_PERCENT * n
                word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
                kept = not failed and compresses_like_prose(data, compressor, bands, chunk_bands)
                rows.append((n, word_chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), again, failed, kept))
            found = [pa.array(x, pa.int64()) for x in list(zip(*rows))[:5]] + [pa.array(x, pa.bool_()) for x in list(zip(*rows))[5:]]
            yield pa.RecordBatch.from_arrays([b.column(0), *found], names=["id", *counts, "base_failed", "kept"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, base_failed boolean, kept boolean"
    return texts.mapInArrow(measure, schema).withColumnRenamed("id", id_col)


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of every stored document."""
    return text_quality(read_table(spark, data_dir, "documents"))
