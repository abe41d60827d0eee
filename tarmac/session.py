"""Session settings the pipeline relies on, and the shared work folder.

Every calendar value (flight date, departure hour, weekday) and every time text
without a zone is read in UTC, so jobs pin the session time zone to UTC.  ANSI
mode stays as configured; all casts in the library use the ``try_`` forms.

Checkpoints, streaming progress and landing folders live under the folder the
cluster names in ``spark.checkpoint.dir``.  When a session has none (a laptop, a
unit test) the warehouse folder is used instead, which on a cluster is shared
storage as well.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the pipeline's semantics depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for reading very many small files, for as long as the context lasts.

    Spark gives each file of a listing a task of its own, and each read task only as many files
    as would fit if each had 4 MB more.  For files of some kilobytes nearly all time goes into
    starting tasks, and a read leaves as many small files as it has tasks.  A file stream also
    writes its list of all files taken so far anew every ten micro-batches, which takes ever
    longer; every hundred are enough.  The settings are the session's: put this around threads
    that share one.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.streaming.fileSource.log.compactInterval": "100",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))
        configured = os.path.join(warehouse, "_checkpoints")
        spark.sparkContext.setCheckpointDir(configured)
    return _strip_scheme(configured)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for plans that read it often."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def kept(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, for large tables: kept as Parquet, a fraction of the size, of which later steps read only the columns they need."""
    path = new_work_dir(df.sparkSession, "kept")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path
