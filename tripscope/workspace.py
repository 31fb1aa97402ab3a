"""Where jobs put the datasets they write.

Jobs that write (ingests, rewrites, samples, streams) place their output under
the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor can read it back and a lost executor loses nothing. Each run gets a
fresh sub-folder, so a run never replaces data it did not write itself.

Only when the session names no checkpoint folder at all (a local session, as in
tests) does :func:`work_root` create a private scratch folder and register it. On
a cluster it raises an error instead, since executors would not share such a folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tripscope-work-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CONF_KEY, local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/tripscope/{job}/{uuid.uuid4().hex}"
