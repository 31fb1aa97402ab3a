"""Removal of lines that many documents share.

Lines are compared by a key: the line without white space at its ends, A-Z in
lower case. A key of at least ``min_chars`` characters that occurs in at least
``min_docs`` documents keeps its lines only in the document with the largest id.

Lines travel as 128-bit hashes with their document and position, never as text.
Hashes are dealt to partitions by range and sorted there by hash, then document
(largest id first), then position. Each partition streams the lines in this order: the
first document of a hash keeps its lines, and those of all later ones are dropped. A
line that a good part of all documents share would still fill one partition. A sample of the
documents finds such lines, and theirs are dealt by document over all partitions; the first
documents of each partition are then compared once more. What comes back to a
document is a compressed bitmap of the lines it keeps: 64 lines to a number, and
only numbers with a dropped line are stored.

Defined results: a null text counts as one empty line and stays null where text
is returned; a null id counts as the smallest; rows with the same id are one
document; other columns pass through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.components import written
from tripscope.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
# Lines in so many of the documents of a sample, one in SAMPLE_STEP, are spread over all partitions, the commonest ones first.
SAMPLE_STEP, COMMON_DOCS, COMMON_LINES = 16, 20, 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHARED_LINE_COUNTS_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """The hashed keys of all lines that are long enough."""
    split = docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), UPPER, LOWER)
    long_lines = split.withColumn("key", key).where(F.length("key") >= min_chars)
    return long_lines.select("id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def common_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> list:
    """Hashes of the lines that most documents hold, by a sample of them.

    The list only decides how lines are dealt, never which are dropped. Each of its lines
    was met in ``min_docs`` documents or more.
    """
    sampled = docs.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(SAMPLE_STEP)) == 0)
    holders = _hashed_lines(sampled, id_col, text_col, min_chars).groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"))
    return holders.where(F.col("n") >= max(COMMON_DOCS, min_docs)).orderBy(F.desc("n"), "h1").limit(COMMON_LINES).collect()


def sorted_lines(docs: DataFrame, common: list, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Hashed lines by range of their hash and in order, with the place of each document among those that share the line.

    ``nth_doc`` and ``n_docs`` count within a partition; only ``common`` lines are in more than one.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_range = F.floor((F.shiftrightunsigned("h1", 33).cast("double") / (1 << 31)) * partitions).cast("int")
    is_common = F.col("h1").isin([r.h1 for r in common]) & F.col("h2").isin([r.h2 for r in common])
    part = F.when(is_common, F.pmod(F.xxhash64("id"), F.lit(partitions)).cast("int")).otherwise(by_range)
    lines = _hashed_lines(docs, id_col, text_col, min_chars).withColumns({"part": part, "is_common": is_common})
    same_hash = Window.partitionBy("part", "h1", "h2").orderBy(F.desc("id"), "pos")
    # A new document begins where the id differs from that of the line before.
    before = F.struct(F.lag("id").over(same_hash).alias("id"), F.lag(F.lit(True)).over(same_hash).alias("exists"))
    dealt = lines.repartitionById(partitions, "part").withColumn("before", before)
    is_new = ~(F.col("before.exists").isNotNull() & F.col("before.id").eqNullSafe(F.col("id")))
    nth = F.sum(is_new.cast("int")).over(same_hash.rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn("nth_doc", nth).withColumn("n_docs", F.last("nth_doc").over(same_hash.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the documents that lose lines: ``id``, ``text_hash``, ``keep`` and ``n_dropped``.

    ``keep`` maps a number of 64 lines to their bits, 1 for a line that stays; numbers
    without an entry keep all their lines.
    """
    counted = sorted_lines(docs, common_lines(docs, id_col, text_col, min_chars, min_docs), min_chars, id_col, text_col)
    # Of a common line, each partition's first document is undecided until it is compared with the others.
    undecided = F.col("is_common") & (F.col("nth_doc") == 1)
    found = counted.where(undecided | (F.col("nth_doc") > 1) & (F.col("is_common") | (F.col("n_docs") >= min_docs)))
    found = written(found.select("id", "text_hash", "pos", "h1", "h2", undecided.alias("undecided")), "shared_lines")
    firsts = found.where("undecided").withColumn("nth_doc", F.dense_rank().over(Window.partitionBy("h1", "h2").orderBy(F.desc("id"))))
    others = found.where("not undecided").select("id", "text_hash", "pos")
    lost = others.unionByName(firsts.where("nth_doc > 1").select("id", "text_hash", "pos"))

    words = lost.groupBy("id", "text_hash", F.expr("pos div 64").cast("int").alias("word")).agg(F.expr("~bit_or(shiftleft(1L, pos % 64))").alias("bits"))
    return words.groupBy("id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"), F.sum(64 - F.bit_count("bits")).alias("n_dropped")
    )


def _kept(docs: DataFrame, id_col: str, text_col: str, **limits: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its kept text, number of lines and number of dropped lines."""
    bitmaps = keep_bitmaps(docs, id_col=id_col, text_col=text_col, **limits).withColumn(
        "keep", F.expr("transform(sequence(0, array_max(map_keys(keep))), w -> coalesce(try_element_at(keep, w), -1L))")
    )
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("row_id"), _text_hash(text_col).alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash"))
    lines = F.split(F.coalesce(F.col("row").getField(text_col), F.lit("")), "\n")
    is_kept = "filter(lines, (line, i) -> coalesce(shiftright(get(keep, int(i div 64)), i % 64) & 1L, 1L) = 1L)"
    return (
        rows.join(bitmaps.hint("shuffle_hash"), same, "left")
        .withColumn("lines", lines)
        .select(
            "row",
            F.when(F.col("keep").isNull(), F.col("row").getField(text_col)).otherwise(F.array_join(F.expr(is_kept), "\n")).alias("kept"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs``, their texts without the lines that are dropped."""
    kept = _kept(docs, id_col, text_col, min_chars=min_chars, min_docs=min_docs)
    return kept.select(*(F.col("kept").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))


def shared_line_counts(docs: DataFrame) -> DataFrame:
    """Per document its lines, the lines it loses, and a SHA-256 digest of the text it keeps."""
    kept = _kept(docs.select("doc_id", "text"), "doc_id", "text")
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def shared_line_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line removal over every stored document."""
    return shared_line_counts(read_table(spark, data_dir, "documents"))
