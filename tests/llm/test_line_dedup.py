"""Shared lines: equal to a plain statement in SQL, and defined for odd rows."""

from __future__ import annotations

from tests.oracle import assert_same_rows
from tripscope.llm import line_dedup

LINE = "This line is long enough to count."


def test_stored_documents_match_sql(spark, small_dir):
    assert_same_rows(line_dedup.shared_line_counts_job(spark, small_dir), small_dir, line_dedup.SHARED_LINE_COUNTS_SQL)


def test_largest_document_keeps_its_lines(documents):
    rows = [(1, f"a\n{LINE}\nb"), (2, f"  {LINE.upper()}\t\n{LINE}"), (3, f"{LINE}\n{LINE}\nshort"), (4, "short\nshort")]
    docs = documents(rows).withColumnRenamed("lang", "kept").withColumnRenamed("source", "dropped")
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "a\nb", 2: "", 3: f"{LINE}\n{LINE}\nshort", 4: "short\nshort"}


def test_odd_rows(documents):
    many = "\n".join([LINE] * 200 + ["end"])
    rows = [(None, LINE), (1, None), (2, ""), (5, many), (5, many), (5, LINE), (9, f"{LINE}\n")]
    out = sorted(((r.doc_id, r.text) for r in line_dedup.drop_shared_lines(documents(rows)).collect()), key=repr)
    assert out == sorted([(None, ""), (1, None), (2, ""), (5, "end"), (5, "end"), (5, ""), (9, f"{LINE}\n")], key=repr)
    counts = {r.doc_id: (r.n_lines, r.n_dropped) for r in line_dedup.shared_line_counts(documents(rows[:3] + rows[6:])).collect()}
    assert counts == {None: (1, 0), 1: (1, 0), 2: (1, 0), 9: (2, 0)}


def test_line_of_most_documents_is_spread(spark, documents):
    """Lines common enough to be dealt by document give the same result as rare ones."""
    docs = documents([(i, f"{LINE}\nonly in document number {i:06}\n{LINE}\n{LINE} {i % 2}") for i in range(1000)])
    common = line_dedup.common_lines(docs, "doc_id", "text", 20, 3)
    assert len(common) == 3
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept[999] == f"{LINE}\nonly in document number 000999\n{LINE}\n{LINE} 1"
    assert kept[998] == f"only in document number 000998\n{LINE} 0"
    assert all(kept[i] == f"only in document number {i:06}" for i in range(998))


def test_lines_are_streamed_in_order(documents):
    """The sort by hash, document and position is part of the executed plan."""
    plan = line_dedup.sorted_lines(documents([(1, LINE)]), [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort [part" in plan


def test_very_long_text(documents):
    text = "\n".join([f"a line of its own, number {i}" for i in range(20_000)] + [LINE])
    out = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(documents([(1, text), (2, LINE), (3, LINE)])).collect()}
    assert out == {1: text.rsplit("\n", 1)[0], 2: "", 3: LINE}


def test_no_lines_left_and_empty_table(documents):
    assert line_dedup.shared_line_counts(documents([])).count() == 0
