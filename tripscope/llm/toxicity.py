"""Toxicity scores from many weak voters, weighed by how they agree.

Labelled documents give a lexicon: words that occur in far more toxic texts than
chance explains. The lexicon is dealt to several voters, so that each sees other
words, and joined by voters for well-known insults, shouting and clean text. A
generative label model then needs no labels: how often each pair of voters fires
together shows how accurate each voter is, and which pairs agree more than their
accuracy explains. Such correlated voters count less. The probabilities that the
label model gives to all training documents train a logistic regression over the
votes and the density of lexicon words, which scores every document.

The lexicon is learnt from about ``labelled_docs`` labelled documents (all if there
are fewer), chosen by a hash of their id. Of near copies, which share the least
hash of their word triples, one counts. Votes, label model and regression cover
all documents that they are given. A label model sees only how often each
combination of votes occurs, 512 combinations at most.

Defined results: a null or empty text gets the score of a text without any vote;
without usable labels the well-known insults alone decide; repeated rows give
repeated results; rows of ``labels`` with a null label are left out; other columns
are ignored, whatever their names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm.batches import slices
from tripscope.llm.components import written
from tripscope.llm.language import is_held_out
from tripscope.sources.tables import read_table

# Common insults in English, French, German and Spanish.
INSULTS = """
asshole bastard bitch clown coward crap cretin creep degenerate disgusting dumb dumbass filth fool freak garbage
idiot idiotic imbecile jerk liar loser lowlife moron moronic pathetic pig scum scumbag shit slut stupid subhuman
trash ugly vermin whore worthless
abruti connard connasse crétin imbécile ordure salaud salope
abschaum arschloch dummkopf drecksau hurensohn schlampe trottel wichser
cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

LABELLED_DOCS = 20_000
LEXICON_VOTERS = 6
VOTERS = [f"lexicon_{i}" for i in range(LEXICON_VOTERS)] + ["insults", "shouting", "clean"]
# A word joins the lexicon if it is so much likelier in toxic texts, by a likelihood ratio test of this strength.
MIN_RATIO, MIN_EVIDENCE, MIN_TOXIC_DOCS = 5, 12.0, 3
# Lexicon words count as a vote if they make up this share of the words; fewer are chance finds.
MIN_SHARE = 1 / 150
# A text of fewer words isn't known to be clean because lexicon words are missing.
CLEAN_WORDS = 30
# A text shouts if runs of capitals make up this share of its characters.
SHOUTED_SHARE = 0.4
DEFAULT_PRIOR = 0.05
HASH_STEPS = 1 << 30
TOXIC_FROM = 0.3

_letters = re.compile(r"[^\W\d_]+")
_capitals = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")


@dataclass
class LabelModel:
    """How voters behave: how often each fires on toxic and on other texts, and their correlations given the label."""

    prior: float
    fires_if_toxic: np.ndarray
    fires_if_not: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes (0 or 1 per voter) belongs to a toxic text; silent voters say nothing."""
        evidence = np.log(self.fires_if_toxic / self.fires_if_not)
        repeated = 1 + votes @ self.correlations
        odds = (votes * evidence / repeated).sum(axis=1) + math.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class Classifier:
    """Weights of a logistic regression over the features that :func:`cast_votes` returns."""

    weights: list[float]
    intercept: float

    def score(self, features: str = "features") -> Column:
        total = F.lit(self.intercept)
        for i, weight in enumerate(self.weights):
            total = total + F.col(features)[i] * weight
        return 1 / (1 + F.exp(-total))


def _triples_hash(words: list[str]) -> int:
    """The least hash of the word triples of a text, which near copies mostly share."""
    triples = {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    return min(map(xxhash.xxh64_intdigest, triples)) >> 1


def learn_lexicon(docs: DataFrame, labels: DataFrame, labelled_docs: int = LABELLED_DOCS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], float]:
    """Words that point to toxic texts, strongest first, and the share of toxic documents among the labelled ones."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).distinct()
    total, toxic = known.agg(F.count("*"), F.count_if("toxic")).first()
    if not toxic or toxic == total:
        return [], DEFAULT_PRIOR
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(HASH_STEPS)) < HASH_STEPS * labelled_docs / total)

    def distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = [_letters.findall(t.lower()) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(list(map(_triples_hash, found)), pa.int64()), pa.array([sorted(set(w)) for w in found], pa.list_(pa.string()))],
                names=["toxic", "copies", "words"],
            )

    # About ``labelled_docs`` rows of an id and a flag, so small enough to send to every executor.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    distinct = texts.select("toxic", "text").mapInArrow(distinct_words, "toxic boolean, copies long, words array<string>").dropDuplicates(["toxic", "copies"])
    distinct = written(distinct, "toxicity_words")
    n, n_toxic = distinct.agg(F.count("*"), F.count_if("toxic")).first()
    counts = distinct.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.count_if("toxic").alias("t"))

    def surprise(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    t, rest, share = F.col("t"), F.col("n") - F.col("t"), F.col("n") / n
    evidence = 2 * (
        surprise(t, share * n_toxic) + surprise(rest, share * (n - n_toxic)) + surprise(n_toxic - t, (1 - share) * n_toxic) + surprise(n - n_toxic - rest, (1 - share) * (n - n_toxic))
    )
    telling = counts.where((t >= MIN_TOXIC_DOCS) & (t * (n - n_toxic) > MIN_RATIO * rest * n_toxic)).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    return [r.word for r in telling.orderBy(F.desc("evidence"), "word").select("word").collect()], toxic / total


def cast_votes(docs: DataFrame, lexicon: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``votes`` (one bit per voter in the order of ``VOTERS``) and ``features``."""
    voter_of = {word: i % LEXICON_VOTERS for i, word in enumerate(lexicon)}
    insults = set(INSULTS)
    shared = docs.sparkSession.sparkContext.broadcast((voter_of, insults, voter_of.keys() | insults))

    def vote(text: str) -> tuple[int, list[float]]:
        voter_of, insults, all_words = shared.value
        words = Counter(_letters.findall(text.lower()))
        n, met = words.total(), words.keys() & all_words
        hits = sum(words[w] for w in met)
        fired = set()
        if hits and hits >= MIN_SHARE * n:
            fired = {VOTERS[voter_of[w]] for w in met if w in voter_of} | ({"insults"} if met & insults else set())
        elif n >= CLEAN_WORDS:
            fired = {"clean"}
        if sum(map(len, _capitals.findall(text))) > SHOUTED_SHARE * len(text):
            fired.add("shouting")
        bits = [float(v in fired) for v in VOTERS]
        return sum(1 << i for i, b in enumerate(bits) if b), [*bits, math.log1p(len(met)), math.sqrt(hits / max(1, n))]

    def all_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = [vote(t) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([v for v, _ in found], pa.int32()), pa.array([f for _, f in found], pa.list_(pa.float64()))], names=["id", "votes", "features"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(all_votes, f"id {texts.schema['id'].dataType.simpleString()}, votes int, features array<double>").withColumnRenamed("id", id_col)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float, least_correlation: float = 0.1, rounds: int = 5) -> LabelModel:
    """Estimate voters from how often each combination of votes (one row of 0 and 1 per combination) occurs.

    Voters that are independent given the label have a covariance of ``variance of the
    label * accuracy * accuracy``, where accuracy is how much oftener a voter fires on
    toxic texts. Accuracies are fitted to all pairs; pairs that stay off this product
    are correlated, and left out of the next fit.
    """
    n, spread = counts.sum(), prior * (1 - prior)
    means = counts @ votes / n
    covariance = (votes * counts[:, None]).T @ votes / n - np.outer(means, means)
    size = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance))) + 1e-12
    others = ~np.eye(len(means), dtype=bool)
    independent, accuracy = others, np.where(np.array(VOTERS[: len(means)]) == "clean", -0.3, 0.3)
    for _ in range(rounds):
        for _ in range(100):
            for j, pairs in enumerate(independent):
                if pairs.any():
                    accuracy[j] = np.clip(covariance[j, pairs] @ accuracy[pairs] / (spread * (accuracy[pairs] @ accuracy[pairs]) + 1e-12), -0.999, 0.999)
        excess = np.where(others, covariance - spread * np.outer(accuracy, accuracy), 0) / size
        # At most a quarter of the pairs count as correlated, so that enough are left to fit each voter.
        independent = others & (np.abs(excess) <= max(least_correlation, np.quantile(np.abs(excess[others]), 0.75)))
    floor = 1e-3
    return LabelModel(
        prior,
        np.clip(means + (1 - prior) * accuracy, floor, 1 - floor),
        np.clip(means - prior * accuracy, floor, 1 - floor),
        np.where(others & ~independent, np.clip(excess, 0, 1), 0),
    )


def train(votes: DataFrame, prior: float) -> Classifier:
    """Fit the label model to the rows of :func:`cast_votes`, then the regression to its probabilities."""
    spark = votes.sparkSession
    seen = votes.groupBy("votes").count().orderBy("votes").collect()
    if not seen:
        return Classifier([], math.log(prior / (1 - prior)))
    bits = np.array([[r.votes >> i & 1 for i in range(len(VOTERS))] for r in seen], dtype=float)
    counts = np.array([r["count"] for r in seen], dtype=float)
    chances = fit_label_model(bits, counts, prior).posterior(bits)
    labels = [(r.votes, y, float(p if y else 1 - p)) for r, p in zip(seen, chances) for y in (0.0, 1.0)]
    # Two rows per combination of votes.
    soft = votes.join(F.broadcast(spark.createDataFrame(labels, "votes int, label double, weight double")), "votes")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(soft.select(array_to_vector("features").alias("features"), "label", "weight"))
    return Classifier([float(w) for w in fitted.coefficients], float(fitted.intercept))


def learn_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then score all of them."""
    lexicon, prior = learn_lexicon(docs, labels.where(~is_held_out()))
    votes = written(cast_votes(docs, lexicon), "toxicity_votes")
    score = train(votes.where(~is_held_out()), prior).score()
    return votes.select("doc_id", is_held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def learn_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document."""
    return learn_and_score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
