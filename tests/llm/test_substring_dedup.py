"""Repeated strings: equal to counting every string of the texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tripscope.llm import substring_dedup


def _plain(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def _texts(rnd: random.Random, n: int) -> list[str]:
    letters, shared = "abcdé ", []
    for _ in range(6):
        shared.append("".join(rnd.choices(letters, k=rnd.randint(15, 120))))
    texts = []
    for _ in range(n):
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else "".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(rnd.randint(0, 6))]
        texts.append("".join(parts))
    return texts + ["aaaa" * 40, "ab" * 60, "", texts[0], texts[0]]


@pytest.mark.parametrize(("length", "gram", "crowded", "stretch"), [(20, 5, 20_000, 1 << 16), (20, 5, 3, 1 << 16), (25, 8, 20_000, 50), (20, 20, 5, 64)])
def test_equal_to_counting_every_string(documents, monkeypatch, length, gram, crowded, stretch):
    monkeypatch.setattr(substring_dedup, "ROWS_AT_ONCE", 50)
    texts = _texts(random.Random(length + crowded), 120)
    rows = [*enumerate(texts), (9999, None), (None, texts[1])]
    docs = documents(rows).withColumnRenamed("lang", "start")
    want = _plain([(t or "").encode() for _, t in rows], length)
    got = {r.doc_id: tuple(r)[1:] for r in substring_dedup.without_repeats(docs, length, gram, crowded, stretch).collect()}
    assert {i: (a, b, c, bytes(k)) for i, (a, b, c, k) in got.items()} == {i: w for (i, _), w in zip(rows, want)}


def test_long_stretches_and_rows_repeated_whole(documents):
    """A text longer than the usual stretch, in one piece and with every bucket crowded; two rows alike in id and text."""
    rnd = random.Random(3)
    passage, long = "".join(rnd.choices("abcdefgh ", k=90)), "".join(rnd.choices("xyzuvwrst ", k=substring_dedup.STRETCH + 5000))
    rows = [(1, long + passage), (2, passage + "end"), (3, passage), (4, "twice the same " * 3), (4, "twice the same " * 3)]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.without_repeats(documents(rows), 25, 8, 1, 2 * substring_dedup.STRETCH).collect())
    assert got == sorted((i, *w) for (i, _), w in zip(rows, _plain([t.encode() for _, t in rows], 25)))


def test_production_length_and_empty_table(documents):
    rnd = random.Random(1)
    passage = "".join(rnd.choices("abcdefgh ", k=260))
    rows = [(i, "".join(rnd.choices("xyzuvw ", k=300)) + (passage[i * 10 :] if i < 7 else "")) for i in range(9)]
    want = _plain([t.encode() for _, t in rows], 200)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in substring_dedup.repeat_counts(documents(rows)).collect()}
    assert got == {i: w[:3] for i, w in enumerate(want)} and want[0][1] == 250
    assert substring_dedup.repeat_counts(documents([])).count() == 0
