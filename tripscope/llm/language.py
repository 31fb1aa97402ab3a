"""Language identification by words first, then by ever shorter letter sequences.

Training counts words, and letter sequences inside words, per language. A known
word of a text scores each language by the logarithm of the word's frequency in
it. An unseen word falls back to its longest letter sequences that training has
met. The language with the highest sum wins, and its score is its share of the
likelihood of all languages.

The model is learnt from about ``docs_per_language`` documents per language (all
if there are fewer), chosen by a hash of their id, and keeps at most ``entries`` words and as many
sequences of each length per language, so its size does not depend on the data
(``None`` keeps all).
Every document is classified as a whole.

Defined results: a text that is null or has no letter gets ``und`` and score 0;
ties go to the language that comes first by name; without any training
documents every text gets ``und``; repeated rows give repeated results; other
columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.llm.components import written
from tripscope.sources.tables import read_table

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 2000
ENTRIES = 30_000
LONGEST_SEQUENCE = 5
HASH_STEPS = 1 << 30
MIN_SCORE = 0.5
# Of four parts of the documents by a checksum of their id, the one held out of training.
PARTS, HELD_OUT_PART = 4, 2


@dataclass
class LanguageModel:
    """For words (first) and sequences of each length, the row of each entry's log frequencies by language."""

    languages: list[str]
    entries: list[dict[str, int]]
    table: np.ndarray


def learn(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, entries: int | None = ENTRIES, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn a model from the rows whose language is known."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    # One row per language. A hash of the id decides, so no language's documents need to be gathered or sorted.
    shares = known.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count("*")).alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(HASH_STEPS)) < F.col("share") * HASH_STEPS)
    words = (
        chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
        .where("entry != ''")
        .groupBy("lang", "entry")
        .count()
    )
    parts = words.select("lang", "count", F.concat(F.lit(" "), "entry", F.lit(" ")).alias("word"), F.explode(F.sequence(F.lit(1), F.lit(LONGEST_SEQUENCE))).alias("n")).where(
        F.length("word") >= F.col("n")
    )
    sequences = (
        parts.select("lang", "n", "count", F.explode(F.expr("transform(sequence(1, length(word) - n + 1), i -> substring(word, i, n))")).alias("entry"))
        .groupBy("lang", "n", "entry")
        .agg(F.sum("count").alias("count"))
    )
    counts = words.select("lang", F.lit(0).alias("n"), "entry", "count").unionByName(sequences)
    if entries is not None:
        counts = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("count"), "entry"))).where(F.col("rank") <= entries)
    counts = written(counts.select("lang", "n", "entry", "count"), "language_counts")
    totals = {(r.lang, r.n): r.total for r in counts.groupBy("lang", "n").agg(F.sum("count").alias("total")).collect()}
    languages = sorted({lang for lang, _ in totals})
    # An entry not met in a language counts as half an occurrence there.
    each = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("count"))), F.lit(0.5)).cast("float").alias(f"c{i}") for i, lang in enumerate(languages)]
    table = counts.groupBy("n", "entry").agg(F.count("*").alias("known_in"), *each).toArrow()
    frequencies = np.stack([table.column(f"c{i}").to_numpy() for i in range(len(languages))], axis=1) if languages else np.zeros((0, 0), np.float32)
    lengths, found = table.column("n").to_numpy(), [{} for _ in range(LONGEST_SEQUENCE + 1)]
    for n in range(LONGEST_SEQUENCE + 1):
        rows = np.flatnonzero(lengths == n)
        frequencies[rows] /= np.array([totals.get((lang, n), 1) for lang in languages], dtype=np.float32)
        found[n] = dict(zip(table.column("entry").take(pa.array(rows)).to_pylist(), rows.tolist()))
    return LanguageModel(languages, found, np.log(frequencies))


class _Scorer(dict):
    """Row numbers, in a table of language scores, of the words met so far."""

    MOST_WORDS = 200_000
    _letters = re.compile(r"[^\W\d_]+")

    def __init__(self, model: LanguageModel):
        super().__init__()
        self._model = model
        self._table = np.zeros((self.MOST_WORDS, len(model.languages)), dtype=np.float32)

    def _score(self, word: str) -> np.ndarray | float:
        known, *sequences = self._model.entries
        row = known.get(word)
        if row is not None:
            return self._model.table[row]
        padded = f" {word} "
        for n in range(LONGEST_SEQUENCE, 0, -1):
            if n == 1:
                padded = word
            rows = [r for i in range(len(padded) - n + 1) if (r := sequences[n - 1].get(padded[i : i + n])) is not None]
            if rows:
                return np.add.reduce(self._model.table[rows]) / len(rows)
        return 0.0

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        self._table[row] = sum(map(self._score, self._letters.findall(word.lower())))
        self[word] = row
        return row

    def classify(self, text: str) -> tuple[str, float]:
        if not self._model.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self) > self.MOST_WORDS:
            self.clear()
        total = np.zeros(len(self._model.languages))
        words = text.split()
        for i in range(0, len(words), 100_000):
            rows = list(map(self.__getitem__, words[i : i + 100_000]))
            total += self._table[rows].sum(axis=0, dtype=float)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self._model.languages[best], float(share[best] / share.sum())


def classify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``lang_pred`` and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for b in slices(batches):
            found = [scorer.classify(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], names=["id", "lang_pred", "score"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(predict, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``min_score``, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for b in slices(batches):
            found = [scorer.classify(t or "") for t in b.column(at).to_pylist()]
            yield b.filter(pa.array([lang != UNKNOWN and score >= min_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the part that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % PARTS == HELD_OUT_PART, F.lit(False))


def learn_and_classify(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then classify all of them."""
    model = learn(docs.where(~is_held_out()))
    return classify(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def learn_and_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every stored document."""
    return learn_and_classify(read_table(spark, data_dir, "documents"))
