"""The trip history as it was at any time: every value of a trip key, and when it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope import workspace
from tripscope.plans import landing as landed_jobs
from tripscope.schemas import TRIP_COLUMNS, TRIP_FIELDS, TRIP_KEY, TRIP_SCHEMA
from tripscope.sources import landing, sinks, tables

VERSION_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType())])


def history_versions(trips: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per value that a trip key has had, with the period in which it held.

    The stored value holds from the start (``valid_from`` null); each delivery with rows of the key
    sets it anew, by the same order as the merge of landed trips. Equal values in a row form one version. Rows are
    first reduced to one per key and delivery, so a trip delivered very often stays small.
    """
    no_text, no_time = F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")
    rows = trips.select(*TRIP_COLUMNS, no_time.alias("landed_at"), no_text.alias("shard"), F.lit(None).cast("bigint").alias("line_no")).unionByName(
        landed.select(*TRIP_COLUMNS, "landed_at", "shard", "line_no")
    )
    present = rows.where(" AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY))
    value = F.struct(*TRIP_COLUMNS)
    states = present.groupBy(*TRIP_KEY, "landed_at").agg(F.max(F.struct("shard", "line_no", value.alias("value")))["value"].alias("value"))
    in_time = Window.partitionBy(*TRIP_KEY).orderBy(F.col("landed_at").asc_nulls_first())
    changed = states.withColumn("before", F.lag("value").over(in_time)).where(~F.col("value").eqNullSafe(F.col("before")))
    return changed.select("value.*", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"))


def as_of(versions: DataFrame, time: Column) -> DataFrame:
    """The trip history as of ``time``: one row per trip key known by then."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= time)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).select(*TRIP_COLUMNS)


def history_versions_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all versions to ``target``, replacing it; without one, to a folder of its own."""
    landed = landing.valid_rows(tables.landed_trip_lines(spark, data_dir), TRIP_FIELDS, keep=("shard", "line_no", "landed_at"))
    versions = history_versions(tables.trips(spark, data_dir), landed)
    return sinks.write_and_read(versions, target or workspace.run_dir(spark, "trip_history_versions"))


_KEY, _ALL = ", ".join(TRIP_KEY), ", ".join(TRIP_COLUMNS)
_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY)
HISTORY_VERSIONS_SQL = f"""
WITH r AS (SELECT {_ALL}, NULL::TIMESTAMP AS valid_from, NULL AS shard, NULL AS line_no FROM trip_data WHERE {_PRESENT}
           UNION ALL SELECT {_ALL}, landed_at, shard, line_no FROM {landed_jobs.TRIP_LINES_SQL} WHERE is_valid AND {_PRESENT}),
     s AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY {_KEY}, valid_from ORDER BY shard DESC NULLS LAST, line_no DESC NULLS LAST,
                                                      {", ".join(f"{c} DESC NULLS LAST" for c in TRIP_COLUMNS)}) = 1),
     c AS (SELECT {_ALL}, valid_from FROM s
           WINDOW w AS (PARTITION BY {_KEY} ORDER BY valid_from NULLS FIRST)
           QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRIP_COLUMNS)})
SELECT *, lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY valid_from NULLS FIRST) AS valid_to FROM c
"""
