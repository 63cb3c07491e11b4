"""Batch reports over telemetry readings: asset scores, delay reasons, rankings and daily figures.

Every function takes the telemetry DataFrame (and the labelled readings where places matter) and
returns a lazy DataFrame; Catalyst prunes the scan to the columns a report reads and aggregates in
two phases, so a hot asset or reason is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_date
from fleetscope.operators.ranking import global_rank, top_ranked

# The reason text the producers write when a delay has no reason; compared exactly.
NO_REASON = "None"


def is_delayed():
    return F.col("Logistics_Delay") == 1


def delayed_count(alias: str = "total_delay_count"):
    return F.count_if(F.coalesce(is_delayed(), F.lit(False))).alias(alias)


def record_count(telemetry: DataFrame) -> DataFrame:
    """Number of ingested readings, every row counted."""
    return telemetry.agg(F.count(F.lit(1)).alias("readings"))


def asset_scores(telemetry: DataFrame) -> DataFrame:
    """Per asset text (null assets form one group): mean utilization rounded half away from zero
    to two places, and the number of delayed readings; ordered by asset, null first."""
    return (
        telemetry.groupBy("Asset_ID")
        .agg(F.round(F.avg("Asset_Utilization"), 2).alias("avg_utilization_score"),
             delayed_count())
        .orderBy(F.col("Asset_ID").asc_nulls_first())
    )


def qualifying_reasons(telemetry: DataFrame) -> DataFrame:
    """Delayed readings that carry a reason other than the exact placeholder ``None``."""
    return telemetry.where(
        is_delayed() & F.col("Logistics_Delay_Reason").isNotNull()
        & (F.col("Logistics_Delay_Reason") != NO_REASON))


def top_delay_reasons(telemetry: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons among delayed readings, ties broken by reason text."""
    return (
        qualifying_reasons(telemetry).groupBy("Logistics_Delay_Reason").count()
        .orderBy(F.col("count").desc(), F.col("Logistics_Delay_Reason").asc()).limit(k)
    )


def top_delay_reasons_per(telemetry: DataFrame, group_col: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons within each value of ``group_col``, numbered 1..k."""
    from pyspark.sql import Window
    counts = qualifying_reasons(telemetry).where(F.col(group_col).isNotNull()) \
        .groupBy(group_col, "Logistics_Delay_Reason").count()
    w = Window.partitionBy(group_col).orderBy(F.col("count").desc(), F.col("Logistics_Delay_Reason").asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k)
            .select(group_col, "position", "Logistics_Delay_Reason", "count"))


def top_delay_reasons_by_asset(telemetry: DataFrame, k: int = 5) -> DataFrame:
    return top_delay_reasons_per(telemetry, "Asset_ID", k)


def top_delay_reasons_by_day(telemetry: DataFrame, k: int = 5) -> DataFrame:
    days = telemetry.where(F.col("Timestamp").isNotNull()).withColumn("day", utc_date("Timestamp"))
    return top_delay_reasons_per(days, "day", k)


def delay_reason_share(telemetry: DataFrame) -> DataFrame:
    """Every reason's count and share of all delayed readings; null and ``None`` form one group."""
    delayed = telemetry.where(is_delayed()).select(
        F.when(F.col("Logistics_Delay_Reason") == NO_REASON, F.lit(None).cast("string"))
        .otherwise(F.col("Logistics_Delay_Reason")).alias("Logistics_Delay_Reason"))
    counts = delayed.groupBy("Logistics_Delay_Reason").count()
    total = counts.agg(F.sum("count").alias("_total")).withColumn("_k", F.lit(0))
    # ``total`` is one row, a proven bound for the broadcast.
    return (counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
            .select("Logistics_Delay_Reason", "count",
                    (F.col("count") / F.col("_total")).alias("share")))


def delay_rate_by_asset(telemetry: DataFrame) -> DataFrame:
    return (
        telemetry.where(F.col("Asset_ID").isNotNull()).groupBy("Asset_ID")
        .agg(F.count("Logistics_Delay").alias("flagged"), delayed_count("delayed"))
        .withColumn("delay_rate", F.when(F.col("flagged") > 0, F.col("delayed") / F.col("flagged")))
    )


def top_assets_by_delay(telemetry: DataFrame, n: int = 10) -> DataFrame:
    per_asset = telemetry.where(F.col("Asset_ID").isNotNull()).groupBy("Asset_ID").agg(delayed_count())
    return top_ranked(per_asset, "total_delay_count", n).select("Asset_ID", "total_delay_count", "rank")


def asset_utilization_ranking(telemetry: DataFrame) -> DataFrame:
    per_asset = telemetry.where(F.col("Asset_ID").isNotNull()).groupBy("Asset_ID").agg(
        F.avg("Asset_Utilization").alias("avg_utilization"))
    return global_rank(per_asset, "avg_utilization").select("Asset_ID", "avg_utilization", "rank")


def wait_by_conditions(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("Traffic_Status", "Shipment_Status").agg(
        F.count(F.lit(1)).alias("readings"), delayed_count("delayed"),
        F.avg("Waiting_Time").alias("avg_waiting_time"))


def fleet_kpis_daily(telemetry: DataFrame) -> DataFrame:
    days = telemetry.where(F.col("Timestamp").isNotNull()).withColumn("day", utc_date("Timestamp"))
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("Asset_ID").alias("assets"),
        delayed_count("delayed"),
        F.avg("Waiting_Time").alias("avg_waiting_time"),
        F.count_if(F.coalesce(F.col("Traffic_Status") == "Heavy", F.lit(False))).alias("_heavy"),
        F.count("Traffic_Status").alias("_statused"),
    ).select("day", "readings", "assets", "delayed", "avg_waiting_time",
             F.when(F.col("_statused") > 0, F.col("_heavy") / F.col("_statused")).alias("heavy_share"))


def asset_scores_daily(telemetry: DataFrame) -> DataFrame:
    days = telemetry.where(F.col("Asset_ID").isNotNull() & F.col("Timestamp").isNotNull()) \
        .withColumn("day", utc_date("Timestamp"))
    return days.groupBy("Asset_ID", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.round(F.avg("Asset_Utilization"), 2).alias("avg_utilization_score"),
        delayed_count())


def invalid_coordinates_by_asset(telemetry: DataFrame) -> DataFrame:
    lat, lon = F.col("Latitude"), F.col("Longitude")
    missing = lat.isNull() | lon.isNull()
    out_of_range = ~missing & (~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0))
    zero = ~missing & (lat == 0) & (lon == 0)
    return telemetry.groupBy("Asset_ID").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(missing).alias("missing"),
        F.count_if(out_of_range).alias("out_of_range"), F.count_if(zero).alias("zero_zero"))


def late_readings_by_asset(telemetry: DataFrame) -> DataFrame:
    rows = telemetry.where(F.col("Asset_ID").isNotNull() & F.col("Timestamp").isNotNull())
    lag_us = F.unix_micros("arrival_ts") - F.unix_micros("Timestamp")
    return rows.groupBy("Asset_ID").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lag_us > F.lit(3_600_000_000)).alias("late"),
        F.count_if(F.col("Timestamp") > F.col("arrival_ts")).alias("ahead"),
        F.max(lag_us).alias("max_lag_us"))


DEDUPE_KEY = ["Timestamp", "Asset_ID", "Latitude", "Longitude", "Shipment_Status", "Traffic_Status",
              "Waiting_Time", "Asset_Utilization", "Logistics_Delay", "Logistics_Delay_Reason", "Remarks"]


def dedupe_readings(telemetry: DataFrame) -> DataFrame:
    """One row per group of copies (equal in every column but seq and arrival_ts), keeping the
    first arrival: its seq, arrival time and the number of copies. Grouping treats nulls as equal
    and numbers by value; the copies are combined map-side, so a much-repeated reading is cheap."""
    key = [c for c in DEDUPE_KEY if c in telemetry.columns]
    return telemetry.groupBy(*key).agg(
        F.min("seq").alias("seq"), F.min_by("arrival_ts", "seq").alias("arrival_ts"),
        F.count(F.lit(1)).alias("copies"))
