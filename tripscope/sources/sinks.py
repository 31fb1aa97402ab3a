"""Parquet sinks: write a dataset, replacing the target, and read it back.

Jobs that produce datasets return the read-back DataFrame, so the result a
caller sees is exactly what was committed. Writing also cuts the lineage:
downstream work starts from the written files, not from a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _norm(path: str) -> tuple[str, str]:
    """(host, path) of a location; local paths and ``file:`` URIs compare equal."""
    parts = urlparse(str(path))
    scheme = parts.scheme if len(parts.scheme) > 1 else ""
    location = (parts.path if scheme else str(path)).rstrip("/") or "/"
    return ("" if scheme in ("", "file") else f"{scheme}://{parts.netloc}", location)


def check_target_outside_inputs(df: DataFrame, target: str) -> None:
    """Refuse to overwrite a folder the DataFrame itself reads from."""
    host, root = _norm(target)
    for f in df.inputFiles():
        f_host, f_path = _norm(f)
        if f_host == host and (f_path == root or f_path.startswith(root + "/")):
            raise ValueError(f"target {target} contains input file {f}; overwriting it would delete the input")


def write_parquet(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
) -> str:
    """Write ``df`` as one Parquet dataset at ``target`` and return the path.

    ``mode="overwrite"`` replaces the dataset; with ``dynamic_partitions`` only
    the partitions present in ``df`` are replaced, each atomically at job commit.
    """
    if mode == "overwrite":
        check_target_outside_inputs(df, target)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(str(target))
    return str(target)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, optionally under a fixed schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(str(path))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A dataset that may not have been written yet; without it, no rows."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return read_parquet(spark, path, schema)
    return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``target`` (replacing it) and return the committed dataset."""
    write_parquet(df, target, partition_by)
    spark = df.sparkSession
    schema = T.StructType([f for f in df.schema.fields if f.name not in partition_by] + [f for f in df.schema.fields if f.name in partition_by])
    return read_parquet(spark, target, schema).select(*df.columns)
