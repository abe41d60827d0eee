"""Publishing DataFrames as named tables in the session catalog.

A publish replaces both rows and schema of the target and creates its namespace
when missing.  Tables are Parquet by default; the format is a parameter so a
lakehouse format can be used where its connector is installed.
"""

from __future__ import annotations

from dataclasses import dataclass

import os

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Namespaces:
    """Namespaces of the four layers; a prefix keeps several pipelines apart."""

    bronze: str = "bronze"
    silver: str = "silver"
    monitoring: str = "monitoring"
    gold: str = "gold"

    @classmethod
    def with_prefix(cls, prefix: str) -> "Namespaces":
        if not prefix:
            return cls()
        return cls(*(f"{prefix}_{layer}" for layer in ("bronze", "silver", "monitoring", "gold")))


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a published table: ``<warehouse>/<namespace>.db/<name>``.

    Tables are registered with an explicit location, so a session whose catalog
    does not remember the table (no shared metastore) can still replace it.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    namespace, _, name = table.rpartition(".")
    folder = f"{namespace}.db" if namespace else "default.db"
    return os.path.join(warehouse, folder, name)


def publish(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as ``table`` (``namespace.name``), replacing rows and schema.

    Returns the table as stored, so callers report counts read back from it.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    writer = (
        df.write.format(fmt)
        .mode("overwrite")
        .option("overwriteSchema", "true")
        .option("path", table_location(spark, table))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def set_table_metadata(spark: SparkSession, table: str, comment: str, properties: dict[str, str]) -> None:
    """Attach a comment and properties to an existing table."""
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {quote(table)} SET TBLPROPERTIES ({props})")
    escaped = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {quote(table)} IS '{escaped}'")


def table_metadata(spark: SparkSession, table: str) -> dict[str, str | None]:
    """The comment and properties of a table as the catalog shows them."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote(table)}").collect()
    props = {r["key"]: r["value"] for r in rows}
    comment = spark.catalog.getTable(table).description
    return {"comment": comment, **props}
