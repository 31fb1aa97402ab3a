"""CSV files on any Hadoop-compatible file system: read, combine and convert to Parquet.

These readers use Spark's CSV source directly, for landing folders that hold
real ``.csv`` files with a header line:

* with a schema, fields bind by position, header names are ignored, and bad,
  empty or missing fields become NULL while the row survives; extra fields are
  dropped (Spark's permissive mode);
* without a schema, names come from the header as written and every column is
  a string.

Several files with a schema are read as **one** multi-path scan, so Spark
splits them into tasks by size instead of stacking one scan per file. Files are
listed through Hadoop's ``FileSystem``, so only file names pass through the
driver, never their contents.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from pathlib import PurePath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.sources import sinks

# Text layout of timestamps in the landed CSV files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Partition column that names the file a converted row came from.
DATASET = "dataset"

PathLike = str | os.PathLike


def _path(p: PathLike) -> str:
    if not isinstance(p, (str, os.PathLike)):
        raise TypeError(f"expected a path (str or os.PathLike), got {type(p).__name__}")
    return os.fspath(p)


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def _reader(spark: SparkSession, schema: T.StructType | None):
    reader = spark.read.option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
    reader = reader.option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def read_csv(spark: SparkSession, path: PathLike, schema: T.StructType | None = None) -> DataFrame:
    """Read one CSV file with a header, typed by ``schema`` or as strings without one."""
    p = _path(path)
    if not _exists(spark, p):
        raise FileNotFoundError(p)
    return _reader(spark, schema).csv(p)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column position, keeping duplicates; widths must agree."""
    if not frames:
        raise ValueError("no frames to concatenate")
    widths = {len(f.columns) for f in frames}
    if len(widths) > 1:
        raise ValueError(f"frames differ in width: {sorted(widths)}")
    return reduce(lambda a, b: a.union(b), frames)


def read_csv_many(
    spark: SparkSession, paths: Sequence[PathLike], schema: T.StructType | None = None, merge: bool = False
) -> DataFrame | list[DataFrame]:
    """Read several CSV files: a list of frames in the given order, or one frame if ``merge``.

    A merged read with a schema is one multi-path scan; without a schema the
    files are read one by one and concatenated by position, since a schemaless
    multi-path scan would pad narrower files instead of failing.
    """
    if isinstance(paths, (str, os.PathLike)):
        return read_csv(spark, paths, schema)
    if not isinstance(paths, (list, tuple)):
        raise TypeError(f"expected a path or a list of paths, got {type(paths).__name__}")
    if not paths:
        raise ValueError("no files to read")
    plain = [_path(p) for p in paths]
    for p in plain:
        if not _exists(spark, p):
            raise FileNotFoundError(p)
    if merge and schema is not None:
        return _reader(spark, schema).csv(plain)
    frames = [read_csv(spark, p, schema) for p in plain]
    return union_all(frames) if merge else frames


def list_csv_files(spark: SparkSession, directory: PathLike, max_files: int | None = None) -> list[str]:
    """The ``*.csv`` files directly inside ``directory``, sorted by name, at most ``max_files``."""
    d = _path(directory)
    jpath, fs = _fs(spark, d)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        raise ValueError(f"not a directory: {d}")
    if max_files is not None and max_files < 1:
        raise ValueError(f"file cap must be at least 1, got {max_files}")
    names = sorted(
        str(st.getPath().toString())
        for st in fs.listStatus(jpath)
        if st.isFile() and st.getPath().getName().endswith(".csv")
    )
    return names if max_files is None else names[:max_files]


def read_csv_dir(
    spark: SparkSession,
    directory: PathLike,
    schema: T.StructType | None = None,
    max_files: int | None = None,
    merge: bool = False,
) -> tuple[DataFrame | list[DataFrame], list[str]]:
    """Read the CSV files of a directory (not recursive); returns the data and the files read."""
    files = list_csv_files(spark, directory, max_files)
    if not files:
        raise ValueError(f"no .csv files in {directory}")
    return read_csv_many(spark, files, schema, merge), files


def dataset_stem(path: str) -> str:
    """A file's dataset name: its name with only the final ``.csv`` removed."""
    name = PurePath(path).name
    return name[: -len(".csv")] if name.endswith(".csv") else name


def convert_file(spark: SparkSession, path: PathLike, schema: T.StructType, target: PathLike) -> str:
    """One CSV file to one Parquet dataset at ``target``, replacing it."""
    return sinks.write_parquet(read_csv(spark, path, schema), _path(target))


def _convert_each(spark: SparkSession, paths: list[str], stems: list[str], schema: T.StructType, root: str) -> list[str]:
    """All files in one partitioned write; files without data lines get an empty dataset of their own."""
    with_rows = Observation()
    # Spark reports names with blanks and percent signs encoded, but plus signs as they are.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    stem = F.regexp_replace(name, r"\.csv$", "")
    rows = _reader(spark, schema).csv(paths).withColumn(DATASET, stem).observe(with_rows, F.collect_set(DATASET).alias("stems"))
    sinks.write_parquet(rows, root, partition_by=[DATASET], dynamic_partitions=True)
    folder = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    targets = {s: f"{root}/{folder(DATASET, s)}" for s in stems}
    for s in set(stems) - set(with_rows.get["stems"]):
        sinks.write_parquet(spark.createDataFrame([], schema), targets[s])
    return list(targets.values())


def convert_files(
    spark: SparkSession, paths: Sequence[PathLike], schema: T.StructType, target: PathLike, merge: bool = False
) -> list[str]:
    """CSV files to Parquet: one dataset each at ``target/dataset=<stem>``, or one merged dataset at ``target``.

    Files of any number are converted in one job. Each dataset replaces the earlier one of its name only, and all
    can be read at once from ``target``, with their names in the column ``dataset``. Names
    keep every dot but the extension's, and two files mapping to one name are rejected
    before anything is written.
    """
    root = _path(target).rstrip("/")
    plain = [_path(p) for p in paths]
    if merge:
        return [sinks.write_parquet(read_csv_many(spark, plain, schema, merge=True), root)]
    stems = [dataset_stem(p) for p in plain]
    clashes = sorted(s for s, n in Counter(stems).items() if n > 1)
    if clashes:
        raise ValueError(f"files map to the same dataset name: {clashes}")
    if DATASET in schema.names:
        raise ValueError(f"a column named {DATASET} clashes with the names of the datasets")
    return _convert_each(spark, plain, stems, schema, root)


def convert_dir(
    spark: SparkSession,
    directory: PathLike,
    schema: T.StructType,
    target: PathLike,
    max_files: int | None = None,
    merge: bool = False,
) -> list[str]:
    """A directory of CSV files to Parquet, per file or merged, with an optional file cap."""
    files = list_csv_files(spark, directory, max_files)
    if not files:
        raise ValueError(f"no .csv files in {directory}")
    return convert_files(spark, files, schema, target, merge)
