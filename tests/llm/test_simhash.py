"""SimHash groups: equal to comparing every pair, whatever the segments and blocks."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tripscope.llm import simhash
from tripscope.llm.components import components


def _plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(values: dict) -> dict:
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if bin(values[i] ^ values[j]).count("1") <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_fingerprints():
    for text in ["", "One", "a b c", "a b c d", "A b\tc d é", "x " * 50, "The quick brown fox jumps over the lazy dog\xa0again"]:
        assert simhash.fingerprint(text) % (1 << 64) == _plain_fingerprint(text)


@pytest.mark.parametrize(("segments", "block"), [(None, 4096), (2, 4096), (3, 4), (5, 7)])
def test_links_connect_what_all_pairs_connect(spark, segments, block):
    rnd = random.Random(4)
    values = []
    for _ in range(12):
        values.append(rnd.getrandbits(64))
        for _ in range(rnd.randint(0, 14)):
            near = rnd.choice(values)
            for b in rnd.sample(range(64), rnd.randint(1, 6)):
                near ^= 1 << b
            values.append(near)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.root for r in components(simhash.fingerprint_links(table, n_segments=segments, block=block)).collect()}
    want = _plain_groups({v: v % (1 << 64) for v in values})
    assert {v: found.get(v, v) for v in values} == want


def test_documents(documents):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    rows = [(3, None), (2, ""), (9, " \n"), (None, "only this one")]
    for i in range(20, 60, 4):
        text = rnd.choices(words, k=120)
        rows += [(i + 3, " ".join(text)), (i + 1, " ".join(text).upper()), (i + 2, " ".join(text[:-1] + ["new"]))]
    rows.append(rows[-1])
    got = simhash.fingerprint_groups(documents(rows).withColumnRenamed("lang", "group")).collect()
    values = {i: _plain_fingerprint(t or "") for i, t in rows if i is not None}
    want = _plain_groups(values)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {(i, f"{v:016x}", want[i]) for i, v in values.items()}
    kept = simhash.keep_one_per_group(documents(rows))
    assert {r.doc_id for r in kept.collect()} - {None} == set(want.values())


def test_empty_table(documents):
    assert simhash.fingerprint_groups(documents([])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long").orderBy(F.rand(1))
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_spanning_forest():
    node, root = simhash.spanning_forest(np.array([5, 4, 9]), np.array([4, 3, 8]))
    assert dict(zip(node.tolist(), root.tolist())) == {4: 3, 5: 3, 9: 8}
