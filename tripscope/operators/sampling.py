"""Sampling operators: Bernoulli, by hash of the trip key, and exact-size per stratum.

* :func:`bernoulli` keeps each row independently with probability ``p``.
* :func:`keyed_sample` keeps a row when the MD5 of its trip key text falls in
  the lowest ``p`` share of the hash range, so a trip and its fares are kept
  or dropped together, on any layout, with no shuffle.
* :func:`stratified_sample` draws exactly ``min(k, n_s)`` rows per stratum. A
  per-stratum Bernoulli pre-filter with a generous margin keeps slightly more
  than ``k`` rows; the ``k`` smallest random keys of those survivors are then
  the ``k`` smallest of the whole stratum. A stratum whose pre-filter came up
  short is taken whole instead, so sizes are always exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.schemas import TRIP_KEY

# Default sample share, 0.5 %.
DEFAULT_FRACTION = 0.005
_HASH_SPACE = 2**32


def bernoulli(df: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int | None = None) -> DataFrame:
    """Each row (repeats separately) kept with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def trip_key_text() -> Column:
    """``medallion|hack_license|vendor_id|pickup`` with the pickup as ``yyyy-MM-dd HH:mm:ss``."""
    pickup = F.substring(F.col("pickup_datetime").cast("string"), 1, 19)
    return F.concat_ws("|", F.col("medallion"), F.col("hack_license"), F.col("vendor_id"), pickup)


def keyed_sample(df: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Rows whose trip-key hash is in the lowest ``fraction`` of the range; NULL key parts drop the row.

    The first 8 hex digits of the MD5, read as an unsigned number, must be below
    ``floor(fraction * 2**32)`` (0x0147ae14 for 0.5 %).
    """
    threshold = int(fraction * _HASH_SPACE)
    present = F.lit(True)
    for k in TRIP_KEY:
        present = present & F.col(k).isNotNull()
    prefix = F.conv(F.substring(F.md5(trip_key_text()), 1, 8), 16, 10).cast("bigint")
    return df.where(present & (prefix < F.lit(threshold)))


def stratified_sample(
    df: DataFrame, strata: Sequence[Column], names: Sequence[str], k: int, seed: int = 42, margin_sigmas: float = 6.0
) -> DataFrame:
    """Exactly ``min(k, rows)`` rows drawn uniformly per stratum, with the stratum columns appended."""
    u = "_u"
    keyed = df.select("*", *[s.alias(n) for s, n in zip(strata, names)], F.rand(seed).alias(u))
    tags = [f"_stratum_{i}" for i in range(len(names))]

    def match() -> Column:
        cond = F.lit(True)
        for n, t in zip(names, tags):
            cond = cond & F.col(n).eqNullSafe(F.col(t))
        return cond

    sizes = keyed.groupBy(*[F.col(n).alias(t) for n, t in zip(names, tags)]).agg(F.count(F.lit(1)).alias("_n"))
    target = float(k) + margin_sigmas * (float(k) ** 0.5) + 10.0
    rates = sizes.withColumn("_p", F.least(F.lit(1.0), F.lit(target) / F.col("_n")))
    pre = keyed.join(rates, match()).where(F.col(u) < F.col("_p"))
    kept_tags = [f"_kept_{t}" for t in tags]
    kept = pre.groupBy(*[F.col(t).alias(kt) for t, kt in zip(tags, kept_tags)]).agg(F.count(F.lit(1)).alias("_kept"))
    same = F.lit(True)
    for t, kt in zip(tags, kept_tags):
        same = same & F.col(t).eqNullSafe(F.col(kt))
    thresholds = rates.join(kept, same, "left").select(
        *tags,
        F.when(F.coalesce(F.col("_kept"), F.lit(0)) >= F.least(F.lit(k), F.col("_n")), F.col("_p"))
        .otherwise(F.lit(1.0))
        .alias("_thr"),
    )
    candidates = keyed.join(thresholds, match()).where(F.col(u) < F.col("_thr"))
    order = Window.partitionBy(*names).orderBy(F.col(u))
    picked = candidates.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return picked.select(*df.columns, *names)
