"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether over half of its
word shingles have that bit set in their hash. Two fingerprints link if at most
``max_distance`` bits differ, and linked documents form groups.

Links are found by multi-index hashing. Fingerprints are cut into segments, and
two that link differ by few bits in at least one of them, so each fingerprint
looks up every value within that small distance of its own segment, and only
the matches are compared as a whole. Equal fingerprints are looked up once. A
segment value that very many fingerprints share is dealt out in blocks, and a
task passes on a spanning forest of the links it finds rather than all pairs.

Defined results: a text without words has fingerprint zero and links like any
other; a null text counts as empty; null ids never name a group unless all its
ids are null; rows with the same id are one document; other columns are ignored
or pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.llm.components import components, written
from tripscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BITS = 64
# Fingerprints with one segment value that are compared in one go.
BLOCK = 4096
PAIRS_AT_ONCE = 1 << 21

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, A-Z in lower case, as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), len(words)
    if n <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[shingle_words - 1 :])]
    by_byte = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in b.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), found], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(compute, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def lookups(n_segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """(segment, its mask, flipped bits) of every look-up that a fingerprint makes.

    Distances d_i of the segments that add up to at most ``max_distance`` cannot
    all exceed radii that add up to ``max_distance - n_segments + 1``.
    """
    edges = [BITS * i // n_segments for i in range(n_segments + 1)]
    spare = max_distance - n_segments + 1
    found = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = spare // n_segments + (i < spare % n_segments)
        mask = (1 << high) - (1 << low)
        for r in range(radius + 1):
            found += [(i, _signed(mask), _signed(sum(1 << b for b in flips))) for flips in combinations(range(low, high), r)]
    return found


def segments_for(n_fingerprints: int, max_distance: int) -> int:
    """Segments wide enough that few of ``n_fingerprints`` share a value by chance."""
    return min(max_distance + 1, max(2, BITS // (2 + math.ceil(math.log2(n_fingerprints + 2)))))


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value and the smallest value that it is connected to, roots left out."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[: len(a)], at[len(a) :], np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b, label[a], label[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(values))
    return values[moved], values[label[moved]]


def _compare(max_distance: int):
    """Compare looked-up fingerprints with the stored ones of the same key.

    Rows arrive sorted by key, stored ones first, so only the stored
    fingerprints of one key are kept from batch to batch.
    """

    def links(key, stored, value) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        run = np.repeat(np.arange(len(first)), np.diff([*first, len(key)]))
        n_stored = np.add.reduceat(stored, first, dtype=np.int64)
        asks = np.flatnonzero(~stored & (n_stored[run] > 0))
        n = n_stored[run[asks]]
        total = np.cumsum(n)
        start = 0
        while start < len(asks):
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
            some, m = asks[start:stop], n[start:stop]
            left = np.repeat(value[some], m)
            offset = np.arange(len(left)) - np.repeat(np.cumsum(m) - m, m)
            right = value[np.repeat(first[run[some]], m) + offset]
            near = (right < left) & (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance)
            if near.any():
                yield spanning_forest(left[near], right[near])
            start = stop

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))
        for b in batches:
            if not b.num_rows:
                continue
            new = (b.column(0).to_numpy(), b.column(1).to_numpy(zero_copy_only=False), b.column(2).to_numpy())
            key, stored, value = (np.concatenate(x) for x in zip(kept, new))
            for a, c in links(key, stored, value):
                yield pa.record_batch({"a": a, "b": c})
            last = (key == key[-1]) & stored
            kept = (key[last], stored[last], value[last])

    return compare


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, n_segments: int | None = None, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``max_distance`` of each other.

    ``distinct`` should be a stored table without repeats: it is read several times.
    """
    n_segments = n_segments or segments_for(distinct.count(), max_distance)
    masks = F.array(*(F.struct(F.lit(i).alias("segment"), F.lit(m).alias("mask"), F.lit(x).cast("long").alias("flips")) for i, m, x in lookups(n_segments, max_distance)))
    asked = distinct.select("fingerprint", F.inline(masks)).select(
        "fingerprint", "segment", F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flips")).alias("part"), (F.col("flips") == 0).alias("own")
    )
    crowded = written(asked.where("own").groupBy("segment", "part").count().where(F.col("count") > block), "crowded_segments")
    dealt = asked.join(crowded, ["segment", "part"], "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / block).cast("int"))
    stored = dealt.where("own").withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")).withColumn("stored", F.lit(True))
    asking = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("stored", F.lit(False))
    rows = stored.unionByName(asking).select(F.xxhash64("segment", "part", "block").alias("key"), "stored", "fingerprint")
    return rows.repartition("key").sortWithinPartitions("key", F.desc("stored")).mapInArrow(_compare(max_distance), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's ``id``, ``fingerprint`` and ``group``, the smallest id among all documents linked to it."""
    marked = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("group"))
    return marked.join(rooted.join(groups, "root").select("fingerprint", "group"), "fingerprint").select("id", "fingerprint", "group")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the document with the smallest id of each group stays."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    extra = groups.where(~F.col("id").eqNullSafe(F.col("group"))).select("id").distinct()
    return docs.join(extra, docs[id_col].eqNullSafe(extra["id"]), "left_anti")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint in hexadecimal digits and the smallest id of its group."""
    groups = near_duplicate_groups(docs)
    digits = F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("group").alias("component_id"))


def fingerprint_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored documents by near-equal fingerprints."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))
