"""Removal of byte strings of a given length that occur more than once anywhere.

Equal strings are found by sorting suffixes one bucket at a time. A cover sample
of positions is chosen by content: in every string of ``length`` bytes, the
position of the ``GRAM`` bytes with the least hash. Two equal strings therefore
contain a sampled position at the same offset, and all strings around equal
samples form one bucket. Within a bucket the sampled suffixes are ranked once,
forwards and backwards, and those ranks settle every comparison: strings are
equal if they agree in the rank of what follows the sample and of what precedes it.

Only buckets with two samples or more can hold a repeat. A bit filter of fixed
size marks them, so unique text stays where it is; with more data than the
filter can tell apart, more text is sorted, and results stay the same. Buckets
with more than ``CROWDED`` samples are not gathered at all: their strings are
counted one by one, by hash, in a grouping that combines before it shuffles.

Texts are UTF-8 bytes, and no string crosses a document's end. Defined results:
a null text counts as empty; a repeated row repeats all its strings; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.sources.tables import read_table

LENGTH = 200
GRAM = 40
CROWDED = 20_000
FILTER_BITS = 1 << 28
# Bytes of a text that are sampled in one go, and the bits that hold a place among them.
STRETCH, PLACE_BITS = 1 << 16, 17
ROWS_AT_ONCE = 1 << 14

_PRIMES = (0x2545F4914F6CDD1D, 0x9E3779B97F4A7C15)


class _Rolling:
    """Hashes of all strings of one length in a stretch of text, by sums of weighed bytes."""

    def __init__(self, factor: int, size: int):
        powers = np.full(size + 1, factor, dtype=np.uint64)
        back = np.full(size + 1, pow(factor, -1, 1 << 64), dtype=np.uint64)
        powers[0] = back[0] = 1
        self._powers, self._back = np.cumprod(powers, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)

    def hashes(self, data: np.ndarray, length: int) -> np.ndarray:
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], dtype=np.uint64)])
        found = (sums[length:] - sums[:-length]) * self._back[: len(sums) - length]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))


class Sampler:
    """Splits a text's strings into runs that share their sampled position."""

    def __init__(self, length: int, gram: int, stretch: int = STRETCH):
        self.length, self.gram, self._stretch = length, gram, stretch
        self._grams = _Rolling(_PRIMES[0], stretch + length)

    def runs(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per stretch: its place and bytes, and per run its first string, one past its last, the sampled position and the key."""
        width = self.length - self.gram + 1
        place = np.uint64((1 << PLACE_BITS) - 1)
        for at in range(0, len(data) - self.length + 1, self._stretch):
            piece = data[at : at + self._stretch + self.length - 1]
            grams = self._grams.hashes(piece.astype(np.uint64), self.gram)
            least, span = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
            while 2 * span <= width:
                least, span = np.minimum(least[:-span], least[span:]), 2 * span
            if span < width:
                least = np.minimum(least[: len(grams) - width + 1], least[width - span :])
            sample = (least & place).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], sample[1:] != sample[:-1]]))
            yield at, piece, first, np.append(first[1:], len(sample)), sample[first], grams[sample[first]].view(np.int64)


def _common(rows: np.ndarray) -> np.ndarray:
    """Length of the common start of each row and the one before it; the first has none."""
    same = rows[1:] == rows[:-1]
    return np.concatenate([[-1], np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))])


class _Ranked:
    """Rows of bytes sorted once, which tells the rows with equal first n bytes apart for every n."""

    def __init__(self, key: np.ndarray, rows: np.ndarray):
        padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), dtype=np.uint8)
        padded[:, : rows.shape[1]] = rows
        self._order = np.lexsort([*padded.view(">u8").T[::-1].astype(np.uint64), key])
        self._common = _common(rows[self._order])
        ordered = key[self._order]
        self._common[1:][ordered[1:] != ordered[:-1]] = -1

    def names(self, n: int) -> np.ndarray:
        """A number per row, equal for rows of one key that agree in their first ``n`` bytes."""
        names = np.empty(len(self._order), dtype=np.int64)
        names[self._order] = np.cumsum(self._common < n)
        return names


def repeated_in_buckets(key: np.ndarray, left: np.ndarray, texts: list[bytes], length: int, gram: int) -> np.ndarray:
    """Which strings occur twice: one row per run, one column per offset of the string's start before the sample."""
    reach = length - gram + 1
    after = np.zeros((len(texts), length), dtype=np.uint8)
    before = np.zeros((len(texts), reach), dtype=np.uint8)
    size = np.array([len(t) for t in texts])
    for i, (text, n) in enumerate(zip(texts, left.tolist())):
        data = np.frombuffer(text, dtype=np.uint8)
        after[i, : len(data) - n] = data[n:]
        before[i, :n] = data[:n][::-1]
    follow, precede = _Ranked(key, after), _Ranked(key, before)
    found = np.zeros((len(texts), reach), dtype=bool)
    for r in range(reach):
        here = np.flatnonzero((r <= left) & (left - r + length <= size))
        if len(here) > 1:
            names = precede.names(r)[here] * (len(texts) + 1) + follow.names(length - r)[here]
            _, number, count = np.unique(names, return_inverse=True, return_counts=True)
            found[here, r] = count[number] > 1
    return found


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))


def _filters(keys: DataFrame, crowded: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Bit filters of the keys that occur twice and of the crowded ones, and whether there are any of these."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    marks = (
        keys.groupBy("key")
        .count()
        .where("count > 1")
        .select((bit / 64).cast("int").alias("word"), F.expr(f"shiftleft(1L, int(pmod(key, {FILTER_BITS}) % 64))").alias("mark"), (F.col("count") > crowded).alias("crowded"))
        .groupBy("word")
        .agg(F.bit_or("mark").alias("repeated"), F.coalesce(F.bit_or(F.when(F.col("crowded"), F.col("mark"))), F.lit(0)).alias("crowded"))
        .toArrow()
    )
    found = []
    for name in ("repeated", "crowded"):
        words = np.zeros(FILTER_BITS // 64, dtype=np.int64)
        words[marks.column("word").to_numpy()] = marks.column(name).to_numpy()
        found.append(words)
    return found[0], found[1], bool(found[1].any())


def _marked(words: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key % FILTER_BITS
    return (words[bit >> 6] >> (bit & 63)) & 1 == 1


def repeated_ranges(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowded: int = CROWDED, stretch: int = STRETCH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Byte ranges covered by repeated strings: ``id``, ``text_hash``, ``start``, ``stop``; they may overlap."""
    texts = _texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    sc = docs.sparkSession.sparkContext

    def over_texts(pick: Callable, names: list[str]) -> Callable:
        """Run ``pick`` on every stretch of every text and add the columns it gives to the text's id and hash."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sampler = Sampler(length, gram, stretch)
            for b in slices(batches):
                for i, text in enumerate(b.column(2)):
                    data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                    for found in sampler.runs(data):
                        columns = pick(*found)
                        if len(columns[0]):
                            at = pa.array(np.full(len(columns[0]), i))
                            yield pa.RecordBatch.from_arrays([b.column(0).take(at), b.column(1).take(at), *map(pa.array, columns)], names=["id", "text_hash", *names])

        return run

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(length, gram, stretch)
        for b in slices(batches):
            found = [key for text in b.column(0) for *_, key in sampler.runs(np.frombuffer(text.as_buffer() or b"", dtype=np.uint8))]
            if found:
                yield pa.record_batch({"key": np.concatenate(found)})

    repeated, many, any_crowded = _filters(texts.select("text").mapInArrow(keys, "key long"), crowded)
    shared = sc.broadcast((repeated, many))

    def runs(at, piece, first, stop, sample, key):
        words, crowd = shared.value
        pick = np.flatnonzero(_marked(words, key) & ~_marked(crowd, key))
        text = [piece[a : b + length - 1].tobytes() for a, b in zip(first[pick].tolist(), stop[pick].tolist())]
        return key[pick], at + first[pick], (sample - first)[pick], text

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b], held.schema)])
            key = held.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if whole >= ROWS_AT_ONCE:
                yield from covered(held.slice(0, whole))
                held = held.slice(whole).combine_chunks()
        if held is not None and held.num_rows:
            yield from covered(held)

    def covered(table: pa.Table) -> Iterator[pa.RecordBatch]:
        left = table.column("left").to_numpy()
        found = repeated_in_buckets(table.column("key").to_numpy(), left, table.column("run").to_pylist(), length, gram)
        # In order of the strings' starts, the last offset comes first.
        edge = np.diff(np.pad(found[:, ::-1], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        _, end = np.nonzero(edge == -1)
        start = table.column("start").to_numpy()[row] + left[row] - (found.shape[1] - 1)
        ids = table.select(["id", "text_hash"]).take(pa.array(row)).combine_chunks()
        for b in ids.to_batches():
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(start + begin), pa.array(start + end + length - 1)], names=["id", "text_hash", "start", "stop"])

    columns = f"id {kind}, text_hash long"
    in_buckets = texts.mapInArrow(over_texts(runs, ["key", "start", "left", "run"]), f"{columns}, key long, start long, left long, run binary")
    found = in_buckets.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"{columns}, start long, stop long")
    if any_crowded:
        found = found.unionByName(_crowded_ranges(texts, over_texts, shared, length, stretch, columns))
    return found


def _crowded_ranges(texts: DataFrame, over_texts: Callable, shared, length: int, stretch: int, columns: str) -> DataFrame:
    """Ranges of the repeated strings in crowded buckets, counted string by string."""
    rolling = []

    def strings(at, piece, first, stop, sample, key):
        if not rolling:
            rolling.extend(_Rolling(p, stretch + length) for p in _PRIMES)
        pick = _marked(shared.value[1], key)
        if not pick.any():
            return [np.zeros(0, np.int64)] * 3
        inside = np.repeat(pick, stop - first)
        return [at + np.flatnonzero(inside), *(r.hashes(piece.astype(np.uint64), length)[inside].view(np.int64) for r in rolling)]

    each = texts.mapInArrow(over_texts(strings, ["start", "h1", "h2"]), f"{columns}, start long, h1 long, h2 long")
    # A very common string is spread over parts; a bit mask says in which of them it occurs.
    each = each.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(64)).cast("int"))
    counts = each.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts"))
    used = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda part: F.getbit("parts", part) == 1)
    twice = counts.where("n > 1").select("h1", "h2", F.explode(used).alias("part"))
    return each.join(twice, ["h1", "h2", "part"]).select("id", "text_hash", "start", (F.col("start") + length).alias("stop"))


def without_repeats(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowded: int = CROWDED, stretch: int = STRETCH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's id with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes outside all repeated strings."""
    ranges = (
        repeated_ranges(docs, length, gram, crowded, stretch, id_col, text_col)
        .groupBy(F.col("id").alias("range_id"), F.col("text_hash").alias("range_hash"))
        .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    )
    texts = _texts(docs, id_col, text_col)
    joined = texts.join(ranges.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("range_id")) & (F.col("text_hash") == F.col("range_hash")), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            rows = [_cut(t.as_py(), s.values, e.values) for t, s, e in zip(*b.columns[1:])]
            found = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([b.column(0), *found], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.select("id", "text", "starts", "stops").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _cut(text: bytes, starts: pa.Array | None, stops: pa.Array | None) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs, and what is left of a text without the given ranges."""
    if starts is None:
        return len(text), 0, 0, text
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, starts.to_numpy(), 1)
    np.add.at(change, stops.to_numpy(), -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
    return len(text), len(text) - len(kept), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), kept


def repeat_counts(docs: DataFrame) -> DataFrame:
    """Per document its size, what repeated strings take from it, and a digest of the rest."""
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeat_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long repeated strings from every stored document."""
    return repeat_counts(read_table(spark, data_dir, "documents"))
