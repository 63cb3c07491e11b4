"""Parquet tables: read a named table under a base folder, store and read back refined tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_telemetry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "telemetry")


def read_places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def read_wire_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "wire_messages")


def read_csv_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_landings")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic_overwrite: bool = False) -> None:
    """Store ``df`` as Parquet, replacing what was at ``path``.

    With ``dynamic_overwrite`` and ``partition_by`` only the partitions present in ``df`` are
    replaced, which is how daily tables are refreshed without touching other days.
    """
    writer = df.write.mode("overwrite")
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table; a table that does not exist gives None, any other failure raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
            return None
        raise
