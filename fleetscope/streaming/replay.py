"""Replay landed CSV lines through a topic and monitor the topic for traffic alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.plans.batch import encode_records
from fleetscope.session import materialize
from fleetscope.streaming import jobs


def number_records(records: DataFrame, *order: str) -> DataFrame:
    """Add ``offset``, the record's place from 0 when all are sorted by ``order``.

    Records are range-partitioned and sorted once. Each takes its place within its partition plus the
    number of records in the partitions before."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = records.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_place", within), "numbered")
    sizes = placed.groupBy("_part").count()
    # one row for each partition
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_part").withColumn("offset", F.col("_start") + F.col("_place")).drop("_part", "_start", "_place")


def replay(spark: SparkSession, landings: DataFrame, out_dir: str, deliveries: int = 2, partitions: int | None = None) -> DataFrame:
    """Publish every landed line in order, and let the monitor follow; returns each alert with the file and
    line that raised it. Mean-wait reports by arrival time go to a second sink, ``<out_dir>/windows``.

    Records are published in ``deliveries``, each a range of the topic; after each one the monitor takes up
    its checkpoints and reads on. An asset's records therefore reach it in topic order."""
    records = number_records(encode_records(landings), "file_name", "line_no")
    size = records.count()
    for k in range(deliveries):
        part = records.where(F.col("offset").between(size * k // deliveries, size * (k + 1) // deliveries - 1))
        part.select("offset", F.current_timestamp().alias("arrival_ts"), F.col("ts_ms").alias("timestamp_ms"), "value",
                    F.lit(0).alias("partition")).write.mode("append").parquet(f"{out_dir}/topic")
        jobs.run_monitor(spark, f"{out_dir}/topic", out_dir, partitions, max_files_per_trigger=None)
    alerts = jobs.read_alerts(spark, out_dir)
    return alerts.join(records.select("offset", "file_name", "line_no"), "offset").select("file_name", "line_no", "Asset_ID", "level", "message")
