"""Toxicity scores: held-out accuracy, recovery of known voters, and defined results for odd rows.

Texts with insults are made up for the tests.
"""

from __future__ import annotations

import zlib

import numpy as np

from tripscope.llm import toxicity
from tripscope.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    truth = {r.doc_id: r.toxic for r in read_table(spark, sf_dir, "labels").collect()}
    english = {r.doc_id for r in read_table(spark, sf_dir, "documents").where("lang = 'en'").select("doc_id").collect()}
    rows = toxicity.learn_and_score_job(spark, sf_dir).collect()
    assert len(rows) == read_table(spark, sf_dir, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth and r.doc_id in english]
    toxic = [p for p, y in held if y]
    assert len(toxic) >= 5 and np.mean(toxic) >= 0.8
    assert np.mean([p for p, y in held if not y]) <= 0.05


def test_label_model_recovers_voters():
    rng = np.random.default_rng(7)
    n, prior = 200_000, 0.2
    label = rng.random(n) < prior
    if_toxic = np.array([0.7, 0.6, 0.5, 0.6, 0.4, 0.5, 0.5])
    if_not = np.array([0.02, 0.05, 0.01, 0.03, 0.02, 0.1, 0.1])
    fired = rng.random((n, 7)) < np.where(label[:, None], if_toxic, if_not)
    # The last voter mostly repeats the one before it.
    fired[:, 6] = np.where(rng.random(n) < 0.8, fired[:, 5], fired[:, 6])
    votes, counts = np.unique(fired, axis=0, return_counts=True)
    model = toxicity.fit_label_model(votes.astype(float), counts.astype(float), prior)
    assert np.allclose(model.fires_if_toxic[:5], if_toxic[:5], atol=0.05)
    assert np.allclose(model.fires_if_not[:5], if_not[:5], atol=0.02)
    assert model.correlations[5, 6] > 0.4
    assert model.correlations[:5, :5].max() < 0.2
    both, alone = np.zeros((2, 7))
    both[5:], alone[5] = 1, 1
    posterior = model.posterior(np.stack([both, alone]))
    independent = toxicity.LabelModel(prior, model.fires_if_toxic, model.fires_if_not, np.zeros((7, 7))).posterior(both[None])
    assert posterior[0] < independent[0]


def test_odd_rows_and_missing_labels(spark, documents):
    plain = "many quiet words about gardens and rivers " * 6
    rows = [(1, f"you stupid worthless clown {plain}"), (2, plain), (3, None), (4, ""), (None, "you stupid idiot"), (1, f"you stupid worthless clown {plain}"), (5, plain * 20_000)]
    rows += [(i, f"{plain} number {i}") for i in range(10, 100)]
    docs = documents(rows).withColumnRenamed("lang", "score").withColumnRenamed("source", "votes")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    found = [tuple(r) for r in toxicity.learn_and_score(docs, none).collect()]
    assert len(found) == len(rows)
    score = {i: s for i, _, s, _ in found}
    assert len({s for i, _, s, _ in found if i == 1}) == 1
    assert score[1] > 0.3 and score[None] > 0.3
    assert score[2] < 0.3 and score[5] < 0.3 and score[3] == score[4] < 0.3


def test_empty_table(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_and_score(documents([]), labels).count() == 0


def test_lexicon_counts_copies_once(spark, documents):
    copies = [(i, "zorple is a word of one copied text") for i in range(50)]
    others = [(100 + i, f"grumf number {i} again {i * 7} words{'x' * i}") for i in range(30)]
    clean = [(200 + i, f"calm number {i} again {i * 7} words{'y' * i}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in copies + others + clean], "doc_id long, toxic int")
    lexicon, _ = toxicity.learn_lexicon(documents(copies + others + clean), labels)
    assert "grumf" in lexicon and "zorple" not in lexicon
