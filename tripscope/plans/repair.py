"""Repair of quarantined lines whose faults have one clear reading.

A line with the right number of fields can be repaired. In it, each field that does
not parse is rewritten: a written-out missing value becomes empty, and a US-style
timestamp the usual one. A line leaves quarantine only if it then
passes the same validation as any other line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope import workspace
from tripscope.functions import csv_lines
from tripscope.plans import landing as landed_jobs
from tripscope.schemas import FARE_FIELDS, KIND_FARE, KIND_TRIP, TRIP_FIELDS
from tripscope.sources import landing, sinks, tables

# Ways to write a missing value.
MISSING = ("N/A", "NULL", "-")
# MM/dd/yyyy HH:mm
US_TIMESTAMP = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"

_STORED = "shard string, line_no bigint, kind string, line string, reason string, is_repaired boolean"


def _repaired_field(field: Column, data_type: T.DataType) -> Column:
    """A field as written if it parses, and otherwise by its one clear reading, if it has one."""
    text = csv_lines.unquote(field)
    fails = (text != "") & csv_lines.parse_value(text, data_type).isNull()
    read = F.when(text.isin(*MISSING), F.lit("")).otherwise(F.regexp_replace(text, US_TIMESTAMP, "$3-$1-$2 $4:00"))
    return F.when(fails, read).otherwise(field)


def repair_lines(quarantined: DataFrame, kind: str) -> DataFrame:
    """Every quarantined line with ``is_repaired`` and, if so, its repaired text; others keep theirs."""
    layout = landing.layout_of(kind)
    fields = quarantined.withColumn("_raw", csv_lines.split_fields(csv_lines.drop_trailing_cr(F.col("line")))).where(F.size("_raw") == len(layout))
    fixed = F.concat_ws(",", *[F.get("_raw", F.lit(i)) if isinstance(t, T.StringType) else _repaired_field(F.get("_raw", F.lit(i)), t) for i, (_, t) in enumerate(layout)])
    others = quarantined.where(F.size(csv_lines.split_fields(F.col("line"))) != len(layout)).withColumn("is_repaired", F.lit(False))
    carried = F.struct("shard", "line_no", "line", "reason").alias("was")
    checked = landing.validate_lines(fields.select(carried, "line_no", fixed.alias("line")), layout, keep=("was",))
    judged = checked.select("was.shard", "was.line_no", F.when(F.col("is_valid"), F.col("line")).otherwise(F.col("was.line")).alias("line"), "was.reason", F.col("is_valid").alias("is_repaired"))
    return judged.unionByName(others).withColumn("kind", F.lit(kind))


def repair_quarantined_lines(trip_lines: DataFrame, fare_lines: DataFrame, target: str) -> DataFrame:
    """Repair the malformed lines of both kinds; returns the repaired ones.

    All are written to ``target`` in one pass; :func:`still_quarantined` reads the others.
    """
    both = repair_lines(landing.quarantine(trip_lines, TRIP_FIELDS), KIND_TRIP).unionByName(repair_lines(landing.quarantine(fare_lines, FARE_FIELDS), KIND_FARE))
    sinks.write_parquet(both, target, partition_by=["is_repaired"])
    return sinks.read_parquet(trip_lines.sparkSession, target, T.StructType.fromDDL(_STORED)).where("is_repaired").select("shard", "line_no", "kind", "line")


def still_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Lines that a repair run left in quarantine, with the reason."""
    return sinks.read_parquet(spark, target, T.StructType.fromDDL(_STORED)).where("not is_repaired").select("shard", "line_no", "kind", "line", "reason")


def repair_quarantined_lines_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Repair the landed lines in quarantine, replacing ``target``; without one, in a folder of its own."""
    lines = tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir)
    return repair_quarantined_lines(*lines, target or workspace.run_dir(spark, "repaired_lines"))


def _repaired_sql(table: str, kind: str, layout) -> str:
    """Repair each field by its rule and keep the lines in which every field then parses."""
    def field(i: int, t: T.DataType) -> str:
        raw, text = f"fields[{i + 1}]", landed_jobs.field_sql(i)
        if isinstance(t, T.StringType):
            return raw
        clear = rf"regexp_replace({text}, '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}})$', '\3-\1-\2 \4:00')"
        return f"CASE WHEN {text} IS NULL OR ({landed_jobs.value_sql(text, t.simpleString())}) IS NOT NULL THEN {raw} WHEN {text} IN ('N/A', 'NULL', '-') THEN '' ELSE {clear} END"

    fixed = " || ',' || ".join(field(i, t) for i, (_, t) in enumerate(layout))
    lines = f"""(SELECT shard, line_no, {fixed} AS line, landed_at
                 FROM (SELECT *, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS fields
                       FROM {landed_jobs.parsed_sql(table, layout)} WHERE NOT is_valid) WHERE len(fields) = {len(layout)})"""
    return f"SELECT shard, line_no, '{kind}' AS kind, line FROM {landed_jobs.parsed_sql(lines, layout)} WHERE is_valid"


REPAIR_QUARANTINED_LINES_SQL = f"""
{_repaired_sql("trip_data_landed", KIND_TRIP, TRIP_FIELDS)}
UNION ALL
{_repaired_sql("trip_fare_landed", KIND_FARE, FARE_FIELDS)}
"""
