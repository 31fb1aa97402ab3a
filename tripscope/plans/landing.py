"""Jobs over the landing area: ingest, validate, convert, audit, load, merge, sample.

Landed CSV files are kept as one row per text line (``shard``, ``line_no``,
``line``, ``landed_at``), so every job here is a parallel projection or a
grouping over lines; no file is ever read whole by one task or by the driver.

Jobs that write return the committed dataset read back. Each run writes under
a fresh folder of the session's shared work root (see :mod:`tripscope.workspace`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope import workspace
from tripscope.functions import expressions as X
from tripscope.operators import joins, sampling
from tripscope.plans.quality import deduplicate
from tripscope.schemas import (
    FARE_COLUMNS,
    FARE_FIELDS,
    FARE_PAYMENT_COLUMNS,
    FARE_SCHEMA,
    KIND_FARE,
    KIND_TRIP,
    LOAD_LOG_SCHEMA,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_KEY,
    TRIP_SCHEMA,
)
from tripscope.sources import landing, sinks, tables

# Number of files that the capped conversion job takes.
CAPPED_FILES = 2


# ---------------------------------------------------------------- ingest


def ingest_shards(lines: DataFrame, kind: str) -> DataFrame:
    """Every data line of every landed file as one typed row (bad fields NULL)."""
    return landing.parse_lines(lines, landing.layout_of(kind))


def ingest_shards_to(lines: DataFrame, kind: str, target: str) -> DataFrame:
    """Ingest all landed files of ``kind`` into one Parquet dataset at ``target``, replacing it."""
    schema = TRIP_SCHEMA if kind == KIND_TRIP else FARE_SCHEMA
    return sinks.write_and_read(ingest_shards(lines, kind), target).select(*schema.fieldNames())


def validated_ingest_to(lines: DataFrame, kind: str, target: str) -> DataFrame:
    """Write every checked data line once, well-formed and malformed ones in folders of their own.

    Returns the valid rows with ``shard`` and ``line_no``; :func:`quarantined` reads the others.
    """
    layout = landing.layout_of(kind)
    checked = landing.validate_lines(lines, layout, keep=("shard", "line_no"))
    text = F.when(~F.col("is_valid"), F.col("line"))
    sinks.write_parquet(checked.withColumn("line", text), target, partition_by=["is_valid"])
    valid = sinks.read_parquet(lines.sparkSession, target, _checked_schema(kind)).where("is_valid")
    return valid.select(*[n for n, _ in layout], "shard", "line_no")


def quarantined(spark: SparkSession, kind: str, target: str) -> DataFrame:
    """The malformed lines of a validated ingest: ``shard``, ``line_no``, ``line`` and ``reason``."""
    return sinks.read_parquet(spark, target, _checked_schema(kind)).where("not is_valid").select("shard", "line_no", "line", "reason")


def _checked_schema(kind: str) -> T.StructType:
    fields = [*landing.layout_of(kind), ("shard", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()), ("reason", T.StringType()), ("is_valid", T.BooleanType())]
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def quarantine_reasons(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """Malformed landed lines per file and reason: a wrong number of fields, or the leftmost field that does not parse."""

    def bad(lines: DataFrame, kind: str) -> DataFrame:
        found = F.regexp_extract("reason", "found ([0-9]+)", 1).try_cast("int")
        column = F.substring_index(F.regexp_replace("reason", "^unparsable: ", ""), ",", 1)
        n = len(landing.layout_of(kind))
        short = F.when(found < n, "too_few_fields").when(found > n, "too_many_fields").otherwise(F.concat(F.lit("bad_"), column))
        return landing.quarantine(lines, landing.layout_of(kind)).select("shard", F.lit(kind).alias("kind"), short.alias("reason"))

    both = bad(trip_lines, KIND_TRIP).unionByName(bad(fare_lines, KIND_FARE))
    return both.groupBy("shard", "kind", "reason").agg(F.count(F.lit(1)).alias("lines"))


def dataset_name(shard: F.Column) -> F.Column:
    """A file's dataset name: its path with only a final ``.csv`` removed."""
    return F.regexp_replace(shard, r"\.csv$", "")


def convert_shards_each_to(lines: DataFrame, target: str, kind: str = KIND_TRIP) -> DataFrame:
    """One typed Parquet dataset per landed file, named after the file, in a single job.

    Datasets are the ``dataset=<name>`` folders of one partitioned write; each is
    replaced on its own (dynamic partition overwrite) and holds exactly its
    file's data lines. Two files mapping to one name are rejected before writing.
    """
    names = lines.select("shard").distinct().withColumn("dataset", dataset_name(F.col("shard")))
    clashes = names.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
    if clashes:
        raise ValueError(f"files map to the same dataset name: {[r['dataset'] for r in clashes]}")
    layout = landing.layout_of(kind)
    rows = landing.parse_lines(lines, layout, keep=("shard",)).withColumn("dataset", dataset_name(F.col("shard"))).drop("shard")
    sinks.write_parquet(rows, target, partition_by=["dataset"], dynamic_partitions=True)
    schema = T.StructType([T.StructField(n, t, True) for n, t in layout] + [T.StructField("dataset", T.StringType(), True)])
    back = sinks.read_parquet(rows.sparkSession, target, schema)
    return back.select("dataset", *[n for n, _ in layout])


def first_files(lines: DataFrame, cap: int | None) -> DataFrame:
    """Lines of the ``cap`` files whose paths sort first (byte order); all files for ``None``."""
    if cap is None:
        return lines
    if cap < 1:
        raise ValueError(f"file cap must be at least 1, got {cap}")
    chosen = lines.select("shard").distinct().orderBy("shard").limit(cap)
    return lines.join(chosen, "shard", "left_semi")


def convert_shards_capped_to(lines: DataFrame, target: str, cap: int | None = None, kind: str = KIND_TRIP) -> DataFrame:
    """Convert at most ``cap`` landed files (all if None), in ascending path order, into one dataset."""
    return ingest_shards_to(first_files(lines, cap), kind, target)


# ---------------------------------------------------------------- audits


def _tagged(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    return trip_lines.withColumn("kind", F.lit(KIND_TRIP)).unionByName(fare_lines.withColumn("kind", F.lit(KIND_FARE)))


def list_landed_shards(trip_lines: DataFrame, fare_lines: DataFrame, log: DataFrame) -> DataFrame:
    """Each landed file with its kind, arrival, line count and load state from the log.

    ``loaded``: logged with the same arrival and a finish time; ``stopped``: logged
    with no finish time; ``new``: not logged for that arrival.
    """
    files = _tagged(trip_lines, fare_lines).groupBy("shard", "kind").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_lines")
    )
    logged = log.select("shard", "landed_at", F.lit(True).alias("_logged"), "loaded_at")
    joined = files.join(logged, ["shard", "landed_at"], "left")
    state = F.when(F.col("_logged") & F.col("loaded_at").isNotNull(), "loaded").when(F.col("_logged"), "stopped").otherwise("new")
    return joined.select("shard", "kind", "landed_at", "n_lines", state.alias("state"))


def _checked_lines(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    keep = ("shard", "line_no", "landed_at")
    trips = landing.validate_lines(trip_lines, TRIP_FIELDS, keep).select(
        *keep, "pickup_datetime", "is_valid", F.lit(KIND_TRIP).alias("kind")
    )
    fares = landing.validate_lines(fare_lines, FARE_FIELDS, keep).select(
        *keep, "pickup_datetime", "is_valid", F.lit(KIND_FARE).alias("kind")
    )
    return trips.unionByName(fares)


def shard_load_audit(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """Per landed file: header, blank, valid, malformed, repeated and late line counts."""
    checked = _checked_lines(trip_lines, fare_lines)
    month_start = landing.file_month_start(F.col("shard"))
    per_line = checked.groupBy("shard", "kind").agg(
        F.count_if("is_valid").alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_if(F.col("is_valid") & (F.col("pickup_datetime") < month_start)).alias("n_late"),
    )
    lines = landing.with_line_text(_tagged(trip_lines, fare_lines))
    header, blank = landing.is_header(), landing.is_blank()
    data = ~header & ~blank
    # A digest stands for the text, so long lines are not shuffled.
    per_text = lines.groupBy("shard", "kind", F.sha2("_text", 256)).agg(
        F.count_if(data).alias("_data"), F.min("line_no").alias("_first"),
        F.count_if(header).alias("_header"), F.count_if(blank).alias("_blank"),
    )
    repeats = F.when(F.col("_data") > 0, F.col("_data") - F.when(F.col("_first") > 1, 1).otherwise(0)).otherwise(0)
    per_file = per_text.groupBy("shard", "kind").agg(
        F.sum("_header").cast("bigint").alias("n_header"),
        F.sum("_blank").cast("bigint").alias("n_blank"),
        F.sum(repeats).cast("bigint").alias("n_repeated"),
    )
    joined = per_file.join(per_line, ["shard", "kind"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "shard", "kind", "n_header", "n_blank",
        F.coalesce("n_valid", zero).alias("n_valid"), F.coalesce("n_invalid", zero).alias("n_invalid"),
        "n_repeated", F.coalesce("n_late", zero).alias("n_late"),
    )


def late_landed_rows(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """Valid landed rows picked up before their file's month, per file and pickup month."""
    checked = _checked_lines(trip_lines, fare_lines).where("is_valid")
    month_start = landing.file_month_start(F.col("shard"))
    late = checked.where(F.col("pickup_datetime") < month_start)
    days = F.floor(X.seconds_between("pickup_datetime", month_start) / F.lit(86400)).cast("int")
    return late.groupBy(
        "shard", "kind", X.year_of("pickup_datetime").alias("year"), X.month_of("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("late_rows"), F.max(days).alias("max_days_late")).select(
        "shard", "kind", "year", "month", "late_rows", "max_days_late"
    )


# ---------------------------------------------------------------- restartable loads


def files_to_load(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Landed files not logged as finished for their arrival time."""
    files = lines.groupBy("shard").agg(F.max("landed_at").alias("landed_at"))
    done = log.where(F.col("loaded_at").isNotNull()).select("shard", "landed_at")
    return files.join(done, ["shard", "landed_at"], "left_anti")


def resume_load(history: DataFrame, lines: DataFrame, log: DataFrame, kind: str, store: str) -> DataFrame:
    """Load every landed file not yet finished into the history, exactly once.

    ``store`` keeps this loader's own state: ``loads/`` holds each file's rows in
    its own ``shard=`` partition, and ``log/`` records finished files. A run
    (1) picks files not finished in the given log or the own log, (2) writes their
    rows in one job, each file's partition replaced atomically at commit, and
    only then (3) appends their log entries. The history is the given rows plus
    the partitions of logged files, so a file's rows are all present or all
    absent; a stopped run is repaired by running again, and a second run adds nothing.
    """
    spark = history.sparkSession
    layout = landing.layout_of(kind)
    columns = [n for n, _ in layout]
    own_log_path, loads_path = f"{store}/log", f"{store}/loads"
    own_log = sinks.read_or_empty(spark, own_log_path, LOAD_LOG_SCHEMA)
    todo = files_to_load(lines, log.select("shard", "landed_at", "loaded_at").unionByName(own_log))
    # The file list is written down first, so the log entries name exactly the
    # files whose rows were committed.
    todo_df = sinks.write_and_read(todo, f"{store}/pending/{uuid.uuid4().hex}")
    if not todo_df.isEmpty():
        rows = landing.parse_lines(lines.join(todo_df, ["shard", "landed_at"], "left_semi"), layout, keep=("shard",))
        sinks.write_parquet(rows, loads_path, partition_by=["shard"], mode="overwrite", dynamic_partitions=True)
        entries = todo_df.select("shard", "landed_at", F.localtimestamp().alias("loaded_at"))
        sinks.write_parquet(entries, own_log_path, mode="append")
        own_log = sinks.read_parquet(spark, own_log_path, LOAD_LOG_SCHEMA)
    load_schema = T.StructType([T.StructField(n, t, True) for n, t in layout] + [T.StructField("shard", T.StringType(), True)])
    loaded = sinks.read_or_empty(spark, loads_path, load_schema)
    committed = loaded.join(own_log.select("shard").distinct(), "shard", "left_semi").select(*columns)
    return history.select(*columns).unionByName(committed)


# ---------------------------------------------------------------- merge by trip key


def upsert_by_trip_key(history: DataFrame, landed_valid: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trip key: the newest landed row, else the greatest stored row.

    Landed rows beat stored ones; among landed rows the latest ``landed_at``, then
    the greatest ``shard``, then the greatest ``line_no`` wins; among stored rows
    the greatest row in column order (NULLs lowest). Rows with a NULL key part are
    left out. One aggregation of ``max`` over an ordering struct picks the winners,
    and combines before rows are shuffled.
    """
    null_ts = F.lit(None).cast("timestamp_ntz")
    stored = history.select(
        *columns, F.lit(0).alias("_src"), null_ts.alias("landed_at"),
        F.lit(None).cast("string").alias("shard"), F.lit(None).cast("bigint").alias("line_no"),
    )
    landed = landed_valid.select(*columns, F.lit(1).alias("_src"), "landed_at", "shard", "line_no")
    present = F.lit(True)
    for k in TRIP_KEY:
        present = present & F.col(k).isNotNull()
    candidates = stored.unionByName(landed).where(present)
    rank = F.struct("_src", "landed_at", "shard", "line_no", *columns)
    winners = candidates.groupBy(*TRIP_KEY).agg(F.max(rank).alias("_w"))
    return winners.select(*[F.col(f"_w.{c}").alias(c) for c in columns])


def build_enriched_history_to(
    trips: DataFrame, fares: DataFrame, trip_lines: DataFrame, fare_lines: DataFrame, target: str
) -> DataFrame:
    """Merge landed trips and fares into the history and store each trip with its fare by month.

    Writes under ``target``: ``history`` (partitioned by year and month of pickup),
    ``fares_without_trips``, and ``quarantine`` with the malformed lines of both kinds.
    Each is replaced, so running again over the same input changes nothing.
    """
    merged = {}
    for kind, stored, lines in ((KIND_TRIP, trips, trip_lines), (KIND_FARE, fares, fare_lines)):
        layout = landing.layout_of(kind)
        sinks.write_parquet(landing.quarantine(lines, layout), f"{target}/quarantine/{kind}")
        landed = landing.valid_rows(lines, layout, keep=("shard", "line_no", "landed_at"))
        merged[kind] = sinks.write_and_read(upsert_by_trip_key(stored, landed, [n for n, _ in layout]), f"{target}/merged/{kind}")
    sinks.write_parquet(joins.without_match(merged[KIND_FARE], merged[KIND_TRIP]), f"{target}/fares_without_trips")
    dated = joins.join_on_trip_key(merged[KIND_TRIP], merged[KIND_FARE], "left").select(
        *TRIP_COLUMNS, *FARE_PAYMENT_COLUMNS, X.year_of("pickup_datetime").alias("year"), X.month_of("pickup_datetime").alias("month")
    )
    return sinks.write_and_read(dated, f"{target}/history", partition_by=["year", "month"])


# ---------------------------------------------------------------- history layout and samples


def partition_by_month_to(trips: DataFrame, target: str) -> DataFrame:
    """Rewrite trips without exact repeats, partitioned by pickup year and month."""
    dated = deduplicate(trips).withColumns({"year": X.year_of("pickup_datetime"), "month": X.month_of("pickup_datetime")})
    sinks.write_parquet(dated, target, partition_by=["year", "month"])
    schema = T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])
    return sinks.read_parquet(trips.sparkSession, target, schema).select(*TRIP_COLUMNS, "year", "month")


def prepare_datasets_to(
    trip_lines: DataFrame, fare_lines: DataFrame, root: str, fraction: float = sampling.DEFAULT_FRACTION, seed: int | None = None
) -> DataFrame:
    """Convert all trip and fare files, then sample each full dataset; returns the trip sample.

    Writes ``trips``, ``fares``, ``trips_sample`` and ``fares_sample`` under ``root``.
    The two samples are drawn independently; see the keyed sample for pairs kept together.
    """
    trips = ingest_shards_to(trip_lines, KIND_TRIP, f"{root}/trips")
    fares = ingest_shards_to(fare_lines, KIND_FARE, f"{root}/fares")
    fare_seed = None if seed is None else seed + 1
    sinks.write_parquet(sampling.bernoulli(fares, fraction, fare_seed), f"{root}/fares_sample")
    return sinks.write_and_read(sampling.bernoulli(trips, fraction, seed), f"{root}/trips_sample")


# ---------------------------------------------------------------- jobs over a data folder
#
# Jobs that write take a ``target`` folder, which they replace; without one, each run
# writes to a folder of its own.


def ingest_trip_shards_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the landed trip files into one dataset."""
    return ingest_shards_to(tables.landed_trip_lines(spark, data_dir), KIND_TRIP, target or workspace.run_dir(spark, "trips_ingested"))


def ingest_fare_shards_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the landed fare files into one dataset."""
    return ingest_shards_to(tables.landed_fare_lines(spark, data_dir), KIND_FARE, target or workspace.run_dir(spark, "fares_ingested"))


def ingest_trip_shards_validated_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the well-formed lines of the landed trip files; malformed ones go into quarantine beside them."""
    return validated_ingest_to(tables.landed_trip_lines(spark, data_dir), KIND_TRIP, target or workspace.run_dir(spark, "trips_validated"))


def ingest_fare_shards_validated_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the well-formed lines of the landed fare files; malformed ones go into quarantine beside them."""
    return validated_ingest_to(tables.landed_fare_lines(spark, data_dir), KIND_FARE, target or workspace.run_dir(spark, "fares_validated"))


def convert_shards_each_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert each landed trip file into a dataset of its own; other datasets at the target stay."""
    return convert_shards_each_to(tables.landed_trip_lines(spark, data_dir), target or workspace.run_dir(spark, "trip_files_each"))


def convert_shards_capped_job(spark: SparkSession, data_dir: str, cap: int | None = CAPPED_FILES, target: str | None = None) -> DataFrame:
    """Convert the first ``cap`` landed trip files, by name, into one dataset."""
    return convert_shards_capped_to(tables.landed_trip_lines(spark, data_dir), target or workspace.run_dir(spark, "trip_files_capped"), cap)


def list_landed_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_landed_shards(
        tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir), tables.load_log(spark, data_dir)
    )


def shard_load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_load_audit(tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir))


def quarantine_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_reasons(tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir))


def late_landed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_landed_rows(tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir))


def resume_trip_load_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Resume the trip load whose state is in ``store``; without one, start a load of its own."""
    lines = tables.landed_trip_lines(spark, data_dir)
    log = tables.load_log(spark, data_dir)
    return resume_load(tables.trips(spark, data_dir), lines, log, KIND_TRIP, store or workspace.run_dir(spark, "trip_loads"))


def resume_fare_load_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Resume the fare load whose state is in ``store``; without one, start a load of its own."""
    lines = tables.landed_fare_lines(spark, data_dir)
    log = tables.load_log(spark, data_dir)
    return resume_load(tables.fares(spark, data_dir), lines, log, KIND_FARE, store or workspace.run_dir(spark, "fare_loads"))


def upsert_trips_by_trip_key_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed trips into the trip history."""
    landed = landing.valid_rows(tables.landed_trip_lines(spark, data_dir), TRIP_FIELDS, keep=("shard", "line_no", "landed_at"))
    merged = upsert_by_trip_key(tables.trips(spark, data_dir), landed, list(TRIP_COLUMNS))
    return sinks.write_and_read(merged, target or workspace.run_dir(spark, "trip_history_merged"))


def upsert_fares_by_trip_key_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed fares into the fare history."""
    landed = landing.valid_rows(tables.landed_fare_lines(spark, data_dir), FARE_FIELDS, keep=("shard", "line_no", "landed_at"))
    merged = upsert_by_trip_key(tables.fares(spark, data_dir), landed, list(FARE_COLUMNS))
    return sinks.write_and_read(merged, target or workspace.run_dir(spark, "fare_history_merged"))


def build_enriched_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the enriched history at ``target``, replacing it; without one, in a folder of its own."""
    return build_enriched_history_to(
        tables.trips(spark, data_dir), tables.fares(spark, data_dir),
        tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir),
        target or workspace.run_dir(spark, "enriched_history"),
    )


def partition_history_by_month_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the trip history by month."""
    return partition_by_month_to(tables.trips(spark, data_dir), target or workspace.run_dir(spark, "trip_history_by_month"))


def prepare_datasets_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Convert all landed trips and fares, and sample both."""
    return prepare_datasets_to(
        tables.landed_trip_lines(spark, data_dir), tables.landed_fare_lines(spark, data_dir), target or workspace.run_dir(spark, "prepared")
    )


def sample_trips_bernoulli_job(
    spark: SparkSession, data_dir: str, target: str | None = None, fraction: float = sampling.DEFAULT_FRACTION, seed: int | None = None
) -> DataFrame:
    """Write a random share of the trips to ``target``, replacing it; without one, to a folder of its own."""
    sample = sampling.bernoulli(tables.trips(spark, data_dir), fraction, seed)
    return sinks.write_and_read(sample, target or workspace.run_dir(spark, "trip_sample"))


def sample_pairs_by_key_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the keyed trip and fare samples; returns the trip sample."""
    root = target or workspace.run_dir(spark, "keyed_sample")
    sinks.write_parquet(sampling.keyed_sample(tables.fares(spark, data_dir)), f"{root}/fares")
    return sinks.write_and_read(sampling.keyed_sample(tables.trips(spark, data_dir)), f"{root}/trips")


def sample_trips_stratified_by_month_job(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    trips = tables.trips(spark, data_dir)
    strata = [X.year_of("pickup_datetime"), X.month_of("pickup_datetime")]
    return sampling.stratified_sample(trips, strata, ["year", "month"], k)


# ---------------------------------------------------------------- DuckDB statements
#
# Statements over the stored tables that state what the landing jobs return.
# The per-line parse is generated from the column layout by the parsing rules
# (one trailing CR dropped, split on commas, quotes stripped, strict numbers
# and timestamps).

_DUCK_TYPES = {"string": None, "float": "FLOAT", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_DUCK_DECIMAL = r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DUCK_INTEGER = r"[-+]?[0-9]+"
_DUCK_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"


def field_sql(i: int) -> str:
    f = f"fields[{i + 1}]"
    unq = f"CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') THEN substr({f}, 2, length({f}) - 2) ELSE {f} END"
    return f"nullif({unq}, '')"


def value_sql(raw: str, dtype: str) -> str:
    if dtype == "string":
        return raw
    pattern = {"float": _DUCK_DECIMAL, "int": _DUCK_INTEGER, "timestamp_ntz": _DUCK_TIMESTAMP}[dtype]
    return f"CASE WHEN regexp_full_match({raw}, '{pattern}') THEN TRY_CAST({raw} AS {_DUCK_TYPES[dtype]}) END"


def parsed_sql(table: str, layout) -> str:
    text = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
    cols = ",\n       ".join(
        f"{value_sql(field_sql(i), t.simpleString())} AS {n}" for i, (n, t) in enumerate(layout)
    )
    bad = " OR ".join(
        f"({field_sql(i)} IS NOT NULL AND ({value_sql(field_sql(i), t.simpleString())}) IS NULL)"
        for i, (n, t) in enumerate(layout)
        if t.simpleString() != "string"
    )
    return f"""(SELECT shard, line_no, line, landed_at, {cols},
       len(fields) = {len(layout)} AND NOT ({bad}) AS is_valid
FROM (SELECT *, string_split(txt, ',') AS fields
      FROM (SELECT *, {text} AS txt FROM {table}) WHERE line_no <> 1 AND txt <> ''))"""


TRIP_LINES_SQL = parsed_sql("trip_data_landed", TRIP_FIELDS)
FARE_LINES_SQL = parsed_sql("trip_fare_landed", FARE_FIELDS)
_TRIP_LIST = ", ".join(TRIP_COLUMNS)
_FARE_LIST = ", ".join(FARE_COLUMNS)

INGEST_TRIP_SHARDS_SQL = f"SELECT {_TRIP_LIST} FROM {TRIP_LINES_SQL}"

INGEST_FARE_SHARDS_SQL = f"SELECT {_FARE_LIST} FROM {FARE_LINES_SQL}"

INGEST_TRIP_SHARDS_VALIDATED_SQL = f"SELECT {_TRIP_LIST}, shard, line_no FROM {TRIP_LINES_SQL} WHERE is_valid"

INGEST_FARE_SHARDS_VALIDATED_SQL = f"SELECT {_FARE_LIST}, shard, line_no FROM {FARE_LINES_SQL} WHERE is_valid"

CONVERT_SHARDS_EACH_SQL = f"SELECT regexp_replace(shard, '\\.csv$', '') AS dataset, {_TRIP_LIST} FROM {TRIP_LINES_SQL}"

CONVERT_SHARDS_CAPPED_SQL = f"""
SELECT {_TRIP_LIST} FROM {TRIP_LINES_SQL}
WHERE shard IN (SELECT DISTINCT shard FROM trip_data_landed ORDER BY shard LIMIT {CAPPED_FILES})
"""

LIST_LANDED_SHARDS_SQL = """
WITH f AS (SELECT shard, 'trip' AS kind, max(landed_at) AS landed_at, count(*) AS n_lines FROM trip_data_landed GROUP BY shard
           UNION ALL
           SELECT shard, 'fare', max(landed_at), count(*) FROM trip_fare_landed GROUP BY shard)
SELECT f.shard, f.kind, f.landed_at, f.n_lines,
       CASE WHEN l.shard IS NOT NULL AND l.loaded_at IS NOT NULL THEN 'loaded' WHEN l.shard IS NOT NULL THEN 'stopped' ELSE 'new' END
       AS state
FROM f LEFT JOIN load_log l ON f.shard = l.shard AND f.landed_at = l.landed_at
"""

_MONTH_START = (
    "make_timestamp(CAST(regexp_extract(split_part(shard, '/', -1), '([0-9]{4})_([0-9]{2})', 1) AS BIGINT), "
    "CAST(regexp_extract(split_part(shard, '/', -1), '([0-9]{4})_([0-9]{2})', 2) AS BIGINT), 1, 0, 0, 0)"
)

LATE_LANDED_ROWS_SQL = f"""
WITH v AS (SELECT shard, 'trip' AS kind, pickup_datetime FROM {TRIP_LINES_SQL} WHERE is_valid
           UNION ALL SELECT shard, 'fare', pickup_datetime FROM {FARE_LINES_SQL} WHERE is_valid)
SELECT shard, kind, CAST(year(pickup_datetime) AS INT) AS "year", CAST(month(pickup_datetime) AS INT) AS "month",
       count(*) AS late_rows, CAST(max(floor((epoch({_MONTH_START}) - epoch(pickup_datetime)) / 86400)) AS INT) AS max_days_late
FROM v WHERE pickup_datetime < {_MONTH_START} GROUP BY 1, 2, 3, 4
"""

SHARD_LOAD_AUDIT_SQL = f"""
WITH l AS (SELECT shard, 'trip' AS kind, line_no,
                  CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM trip_data_landed
           UNION ALL
           SELECT shard, 'fare', line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
           FROM trip_fare_landed),
     c AS (SELECT shard, 'trip' AS kind, is_valid, pickup_datetime FROM {TRIP_LINES_SQL}
           UNION ALL SELECT shard, 'fare', is_valid, pickup_datetime FROM {FARE_LINES_SQL}),
     cl AS (SELECT shard, kind, count(*) FILTER (WHERE is_valid) AS n_valid, count(*) FILTER (WHERE NOT is_valid) AS n_invalid,
                   count(*) FILTER (WHERE is_valid AND pickup_datetime < {_MONTH_START}) AS n_late FROM c GROUP BY 1, 2),
     r AS (SELECT shard, kind, count(*) AS n_repeated FROM l a
           WHERE line_no <> 1 AND txt <> ''
             AND EXISTS (SELECT 1 FROM l b WHERE b.shard = a.shard AND b.kind = a.kind AND b.txt = a.txt AND b.line_no < a.line_no)
           GROUP BY 1, 2),
     h AS (SELECT shard, kind, count(*) FILTER (WHERE line_no = 1) AS n_header,
                  count(*) FILTER (WHERE line_no <> 1 AND txt = '') AS n_blank FROM l GROUP BY 1, 2)
SELECT h.shard, h.kind, h.n_header, h.n_blank, coalesce(cl.n_valid, 0) AS n_valid, coalesce(cl.n_invalid, 0) AS n_invalid,
       coalesce(r.n_repeated, 0) AS n_repeated, coalesce(cl.n_late, 0) AS n_late
FROM h LEFT JOIN cl USING (shard, kind) LEFT JOIN r USING (shard, kind)
"""

RESUME_TRIP_LOAD_SQL = f"""
SELECT {_TRIP_LIST} FROM trip_data
UNION ALL
SELECT {_TRIP_LIST} FROM {TRIP_LINES_SQL} p
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.shard = p.shard AND g.landed_at = p.landed_at AND g.loaded_at IS NOT NULL)
"""

RESUME_FARE_LOAD_SQL = f"""
SELECT {_FARE_LIST} FROM trip_fare
UNION ALL
SELECT {_FARE_LIST} FROM {FARE_LINES_SQL} p
WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.shard = p.shard AND g.landed_at = p.landed_at AND g.loaded_at IS NOT NULL)
"""

_KEY_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in TRIP_KEY)


def _upsert_sql(stored: str, parsed: str, columns) -> str:
    cols = ", ".join(columns)
    order_stored = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return f"""
WITH cand AS (SELECT {cols}, 0 AS src, CAST(NULL AS TIMESTAMP) AS landed_at, CAST(NULL AS VARCHAR) AS shard,
                     CAST(NULL AS BIGINT) AS line_no FROM {stored} WHERE {_KEY_PRESENT}
              UNION ALL
              SELECT {cols}, 1, landed_at, shard, line_no FROM {parsed} WHERE is_valid AND {_KEY_PRESENT})
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(TRIP_KEY)}
                               ORDER BY src DESC, landed_at DESC NULLS LAST, shard DESC NULLS LAST, line_no DESC NULLS LAST,
                                        {order_stored}) AS rn
  FROM cand) WHERE rn = 1
"""


UPSERT_TRIPS_BY_TRIP_KEY_SQL = _upsert_sql("trip_data", TRIP_LINES_SQL, TRIP_COLUMNS)

UPSERT_FARES_BY_TRIP_KEY_SQL = _upsert_sql("trip_fare", FARE_LINES_SQL, FARE_COLUMNS)

BUILD_ENRICHED_HISTORY_SQL = f"""
SELECT t.*, {", ".join(f"f.{c}" for c in FARE_PAYMENT_COLUMNS)},
       CAST(year(t.pickup_datetime) AS INT) AS "year", CAST(month(t.pickup_datetime) AS INT) AS "month"
FROM ({UPSERT_TRIPS_BY_TRIP_KEY_SQL}) t LEFT JOIN ({UPSERT_FARES_BY_TRIP_KEY_SQL}) f
  ON {" AND ".join(f"t.{k} = f.{k}" for k in TRIP_KEY)}
"""

PARTITION_HISTORY_BY_MONTH_SQL = """
SELECT *, CAST(year(pickup_datetime) AS INT) AS "year", CAST(month(pickup_datetime) AS INT) AS "month"
FROM (SELECT DISTINCT * FROM trip_data)
"""

SAMPLE_PAIRS_BY_KEY_SQL = f"""
SELECT * FROM trip_data
WHERE {_KEY_PRESENT}
  AND CAST(('0x' || substr(md5(medallion || '|' || hack_license || '|' || vendor_id || '|'
                               || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')), 1, 8)) AS BIGINT) < 21474836
"""


def _quarantine_reasons_sql(table: str, kind: str, layout) -> str:
    bad = " ".join(
        f"WHEN {field_sql(i)} IS NOT NULL AND ({value_sql(field_sql(i), t.simpleString())}) IS NULL THEN 'bad_{n}'"
        for i, (n, t) in enumerate(layout)
        if t.simpleString() != "string"
    )
    return f"""
SELECT shard, '{kind}' AS kind, CASE WHEN len(fields) < {len(layout)} THEN 'too_few_fields' WHEN len(fields) > {len(layout)} THEN 'too_many_fields' {bad} END AS reason
FROM (SELECT shard, string_split(txt, ',') AS fields
      FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS txt FROM {table})
      WHERE line_no <> 1 AND txt <> '')"""


QUARANTINE_REASONS_SQL = f"""
SELECT shard, kind, reason, count(*) AS lines
FROM ({_quarantine_reasons_sql("trip_data_landed", "trip", TRIP_FIELDS)}
      UNION ALL {_quarantine_reasons_sql("trip_fare_landed", "fare", FARE_FIELDS)})
WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
