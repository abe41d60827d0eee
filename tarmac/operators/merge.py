"""Merges new rows into a stored table by key, rewriting only the partitions that change.

Parquet has no MERGE, but Spark replaces single partitions.  A merge finds the stored rows
of the keys that came in, settles each key by the table's total order, and rewrites the
partitions in which a row came, went or changed.  Tables derived from it partition by
partition follow in the same run.  Merging the same rows again changes nothing.

An index beside the table says in which partitions each key has been, so a merge opens only
those.  It only grows: a partition that a key has left is opened in vain, never missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.keyed import deduplicate
from tarmac.session import kept

PART = "part"
_CAME = "__came"


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, empty if nothing was merged yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(PART).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _replace(rows: DataFrame, parts: DataFrame, path: str) -> None:
    """Rewrite the partitions ``parts`` of the table at ``path`` with ``rows``.

    They may be read from the table itself: Spark swaps partitions only when all new ones are written.
    """
    # A partition that lost its last row is not among those written.
    emptied = parts.join(rows.select(F.col(PART).alias("filled")).distinct(), F.col(PART).eqNullSafe(F.col("filled")), "left_anti")
    emptied = [p for (p,) in emptied.select(F.coalesce(F.col(PART).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).collect()]
    rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    nothing = rows.sparkSession.createDataFrame([], rows.drop(PART).schema)
    for part in emptied:
        nothing.write.mode("overwrite").parquet(f"{path}/{PART}={part}")


def _known(came: DataFrame, path: str, key: str) -> DataFrame:
    """Keys of ``came`` that the index of the table at ``path`` has, with the partitions in which they have been."""
    spark = came.sparkSession
    index = came.select(key, PART).schema
    spark.createDataFrame([], index).write.mode("append").parquet(f"{path}-index")
    least, most = came.agg(F.min(key), F.max(key)).first()
    near = spark.read.schema(index).parquet(f"{path}-index").filter(F.col(key).isNull() | F.col(key).between(F.lit(least), F.lit(most)))
    return near.join(came.select(F.col(key).alias("came_key")).distinct(), F.col(key).eqNullSafe(F.col("came_key")), "left_semi")


def _partitions(came: DataFrame, known: DataFrame, path: str) -> DataFrame:
    parts = [p for (p,) in known.select(PART).union(came.select(PART)).distinct().collect()]
    concerned = F.col(PART).isin([p for p in parts if p is not None]) | (F.lit(None in parts) & F.col(PART).isNull())
    return read_stored(came.sparkSession, path, came.schema).filter(concerned)


def touched_partitions(came: DataFrame, path: str, key: str) -> DataFrame:
    """The stored rows of the partitions that hold a key of ``came`` or will hold one."""
    return _partitions(came, _known(came, path, key), path)


def merge_rows(
    rows: DataFrame, path: str, key: str, order: list[str], part: Column,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> None:
    """Merge ``rows`` into the table at ``path``: one row per ``key``, the lowest under ``order``.  NULL is a key like any other.

    ``part`` gives a row's partition.  ``derived`` maps paths to functions that make another
    table from whole partitions of this one; their results carry the column ``part`` too.
    ``rows`` are read several times, so they should be stored.

    Most keys come once and are new.  Only rows of the others, which the keys alone tell, are
    compared; the rest goes straight to its partition.
    """
    came = rows.withColumn(PART, part)
    known = kept(_known(came, path, key))
    stored = _partitions(came, known, path)
    repeated = came.groupBy(key).count().filter("count > 1").select(key)
    contested = kept(known.select(key).union(repeated).distinct().withColumnRenamed(key, "contested"))
    came.select(key, PART).distinct().write.mode("append").parquet(f"{path}-index")
    among = lambda df, how: df.join(contested, F.col(key).eqNullSafe(F.col("contested")), how)
    old = kept(among(stored, "left_semi"))
    # The mark is compared last, so a row that comes again leaves the stored one in place.
    both = old.withColumn(_CAME, F.lit(False)).unionByName(among(came, "left_semi").withColumn(_CAME, F.lit(True)))
    settled = kept(deduplicate(both, [key], order))
    alone, fresh = among(came, "left_anti"), settled.filter(_CAME)
    displaced = old.select(key, PART).join(fresh.select(F.col(key).alias("came_key")), F.col(key).eqNullSafe(F.col("came_key")), "left_semi")
    changed = kept(alone.select(PART).union(fresh.select(PART)).union(displaced.select(PART)).distinct())
    if changed.isEmpty():
        return
    whole = among(stored, "left_anti").unionByName(alone).unionByName(settled.drop(_CAME))
    whole = whole.join(changed.withColumnRenamed(PART, "changed"), F.col(PART).eqNullSafe(F.col("changed")), "left_semi")
    # The table itself comes last: until it is written, a repeated run finds the same changes.
    for target, make in (derived or {}).items():
        _replace(kept(make(whole)), changed, target)
    _replace(whole, changed, path)
