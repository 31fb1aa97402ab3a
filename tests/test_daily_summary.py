"""The daily summary stays equal to a fresh count, whatever stops in between."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tripscope.plans import summaries


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_corrected_dates_match_sql(spark, small_dir):
    assert_same_rows(summaries.update_daily_summary_job(spark, small_dir), small_dir, summaries.UPDATE_DAILY_SUMMARY_SQL)
