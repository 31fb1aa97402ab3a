"""Personal data: strict spans equal a plain search; looser spellings join by votes. All data is made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from tripscope.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Scraps that meet, overlap and just miss the formats.
SCRAPS = ["a", "b_", ".", "..", "@", "x@y.com", "@q.de", " ", "-", "  ", "+", "+1 (555)", "0123456", "4111 1111 1111 1111", "49927398716", "1.2.3.4", "256", "12", ".300", "(", ")", "é", "😀", "\n", "007.", "5500-0000-0000-0004"]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, m.start(), m.end()))
    return found


def test_strict_spans_equal_a_plain_search(documents):
    rnd = random.Random(6)
    rows = [(i, "".join(rnd.choices(SCRAPS, k=rnd.randint(0, 25)))) for i in range(1500)]
    rows += [(2000, None), (None, "x@y.com"), (2001, "me@here.org"), (2001, "me@here.org"), (2002, "1 2" * 100_000 + "a@b" + ".c" * 100_000)]
    found = pii.personal_data_counts(documents(rows).withColumnRenamed("lang", "spans")).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t in rows}
    for r in found:
        want = _plain_spans(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[r.doc_id][:200]
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(w[0] == k for w in want) for k in pii.KINDS]
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))


def test_votes_add_likely_spans_only(documents):
    rows = [(i, f"Please write an e-mail to user{i}@mail.example.com or call +1 (555) 010-{1000 + i}.") for i in range(60)]
    rows += [(i, f"serial {4000000000000000 + 7 * i} of part no {i}") for i in range(100, 140)]
    rows += [(200, "My e-mail is jane (at) example (dot) com"), (201, "order 555 010 9999")]
    spans = {r.doc_id: r.spans for r in pii.personal_data_counts(documents(rows)).collect()}
    assert spans[200] == "email:13:40"
    assert spans[201] == ""
    wrong = [i for i in range(100, 140) if not _luhn(str(4000000000000000 + 7 * i))]
    assert wrong and all(spans[i] == "" for i in wrong)


def test_shortened_ipv6_addresses_are_candidates(documents):
    right = ["2001:db8::1", "::1", "fe80::", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1:2:3::5:6:7:8", "1:2:3:4:5:6:7:8"]
    wrong = ["::", "std::min", "1::2::3", "1:2:3:4::5:6:7:8", "::1:2:3:4:5:6:7:8", "12345::1", "::ffff:1.2.3.4", "12:30"]
    rows = [(i, f"The server at {x}, since May.") for i, x in enumerate(right + wrong)]
    loose = [i for i, (kind, strict, *_) in enumerate(pii.SOURCES) if kind == "ip" and not strict]
    found = pii._found_spans(documents(rows), "doc_id", "text").where(F.col("source").isin(loose)).collect()
    assert sorted((r.id, r.span, r.start) for r in found) == [(i, x, 14) for i, x in enumerate(right)]


def test_weights_favour_labelers_that_agree():
    _, weights = pii.labeler_weights([((1, 1, 0), 50), ((-1, -1, 0), 50), ((1, 1, -1), 10), ((-1, -1, 1), 10)])
    assert weights[0] > weights[2] and weights[1] > weights[2]


def test_added_spans_share_no_characters(spark):
    rows = [(1, 9, 0, 5, 0.9, "phone"), (1, 9, 4, 9, 0.8, "card"), (1, 9, 8, 12, 0.6, "ip"), (1, 9, 11, 15, 0.7, "ip"), (2, 9, 4, 9, 0.8, "card"), (2, 9, 4, 9, 0.8, "card"), (2, 9, 5, 9, 0.9, "ip")]
    spans = spark.createDataFrame([(*r, 0) for r in rows], "id long, text_hash long, start long, end long, score double, kind string, strict int")
    kept = sorted((r.id, r.start, r.end, r.kind) for r in pii._without_overlaps(spans).collect())
    assert kept == [(1, 0, 5, "phone"), (1, 11, 15, "ip"), (2, 5, 9, "ip")]


def test_empty_table(documents):
    assert pii.personal_data_counts(documents([])).count() == 0
