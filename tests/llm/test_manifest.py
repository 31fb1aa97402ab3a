"""Merkle manifest: equal to a plain walk over small tables, and defined for odd rows."""

from __future__ import annotations

import hashlib
import zlib

from tripscope.llm import manifest
from tripscope.sources.tables import read_table


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold_up(nodes: list[str], place: int) -> tuple[str, list[tuple[str, str]]]:
    """The top of a tree over ``nodes`` and the steps from one place to it."""
    steps = []
    while len(nodes) > 1:
        run = place // 8 * 8
        steps.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        nodes, place = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)], place // 8
    return nodes[0], steps


def brute_force(docs: list) -> list[tuple]:
    by_lang: dict = {}
    for row in docs:
        by_lang.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf_of(row, row.text), row))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda r: r[:3])
    subroots = [fold_up([r[2] for r in by_lang[lang]], 0)[0] for lang in langs]
    out = []
    for i, lang in enumerate(langs):
        leaves = [r[2] for r in by_lang[lang]]
        root, upper = fold_up(subroots, i)
        for place, (_, _, leaf, row) in enumerate(by_lang[lang]):
            proof = fold_up(leaves, place)[1] + upper
            changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and row.text is not None
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text) if changed else row.text
            folded = leaf_of(row, text)
            for before, after in proof:
                folded = digest(before + folded + after)
            out.append((row.doc_id, leaf, subroots[i], root, digest("".join(b + a for b, a in proof)), folded, folded == root))
    return out


def check(docs) -> int:
    found = sorted(map(tuple, manifest.tamper_check(docs).collect()), key=repr)
    assert found == sorted(brute_force(docs.collect()), key=repr)
    return len(found)


def test_stored_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    assert check(docs) == docs.count()
    assert {r.verified for r in manifest.tamper_check(docs).collect()} == {True, False}


def test_odd_rows(spark, documents):
    rows = [(i, f"Text {i}", "en" if i % 3 else "de", "s", i) for i in range(1, 80)]
    rows += [(200, "Alone", "fr", None, None), (201, None, None, "s", 3), (202, "", None, "", 0), (None, "no id", "en", "s", 1)]
    rows += [(5, "Text 5", "en", "s", 5)] * 20 + [(7, "other text of a known id", "en", "s", 7)] + [(300 + i, "x", f"é{i}", "s", 1) for i in range(10)]
    rows += [(400, "Very long text " * 200_000, "Z", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.selectExpr("*", "'clash' AS tree", "'clash' AS rank", "'clash' AS digest", "'clash' AS part")
    assert check(docs) == len(rows)


def test_single_row_and_empty_table(documents):
    assert check(documents([(1, "Alone")])) == 1
    assert check(documents([(1, "One"), (2, "Two")])) == 2
    assert manifest.tamper_check(documents([])).count() == 0
