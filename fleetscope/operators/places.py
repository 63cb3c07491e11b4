"""Reports over readings labelled with a place (``City``), as produced by ``geocode.label_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_hour
from fleetscope.operators.ranking import top_ranked, top_ranked_per_group
from fleetscope.operators.reports import delayed_count, qualifying_reasons


def place_wait_stats(labelled: DataFrame) -> DataFrame:
    """Per label: readings, readings with a wait, and the unrounded mean wait."""
    return labelled.groupBy("City").agg(
        F.count(F.lit(1)).alias("readings"), F.count("Waiting_Time").alias("waits"),
        F.avg("Waiting_Time").alias("avg_waiting_time"))


def route_rankings(labelled: DataFrame, n: int = 10) -> DataFrame:
    """Labels ranked by mean wait, longest first (null means last); ranks up to ``n``."""
    means = labelled.groupBy("City").agg(F.avg("Waiting_Time").alias("avg_waiting_time"))
    return top_ranked(means, "avg_waiting_time", n).select("City", "avg_waiting_time", "rank")


def route_rankings_by_county(labelled: DataFrame, n: int = 3, nearest_col: str = "nearest") -> DataFrame:
    """Within each county of the nearest place, labels ranked by mean wait; ranks up to ``n``."""
    found = labelled.where(F.col(nearest_col).isNotNull()).withColumn("county", F.col(nearest_col)["county"])
    means = found.groupBy("county", "City").agg(F.avg("Waiting_Time").alias("avg_waiting_time"))
    return top_ranked_per_group(means, ["county"], "avg_waiting_time", n).select(
        "county", "City", "avg_waiting_time", "rank")


def place_delay_rankings(labelled: DataFrame, n: int = 10) -> DataFrame:
    rates = labelled.groupBy("City").agg(
        F.count("Logistics_Delay").alias("flagged"), delayed_count("delayed")).withColumn(
        "delay_rate", F.when(F.col("flagged") > 0, F.col("delayed") / F.col("flagged")))
    return top_ranked(rates, "delay_rate", n).select("City", "flagged", "delayed", "delay_rate", "rank")


def heavy_traffic_by_hour(labelled: DataFrame) -> DataFrame:
    rows = labelled.where(F.col("Timestamp").isNotNull()).withColumn("hour", utc_hour("Timestamp"))
    return rows.groupBy("City", "hour").agg(
        F.count("Traffic_Status").alias("statused"),
        F.count_if(F.coalesce(F.col("Traffic_Status") == "Heavy", F.lit(False))).alias("heavy"),
    ).withColumn("heavy_share", F.when(F.col("statused") > 0, F.col("heavy") / F.col("statused")))


def delays_by_place_reason(labelled: DataFrame) -> DataFrame:
    return qualifying_reasons(labelled).groupBy("City", "Logistics_Delay_Reason").count()


def wait_percentiles_by_place(labelled: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per label.

    Works on the per-label histogram of wait values, so a label's work is bounded by its number
    of distinct waits, not by its number of readings.
    """
    hist = labelled.where(F.col("Waiting_Time").isNotNull()).groupBy("City", "Waiting_Time").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("City").orderBy("Waiting_Time").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("City")
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(wall))
    return cum.groupBy("City").agg(
        F.first("_tot").alias("waits"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col("Waiting_Time"))).alias("p50"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_tot") * 9, F.col("Waiting_Time"))).alias("p90"),
    ).select("City", F.col("waits").cast("long"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_wait_quantiles_by_place(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile per label from a mergeable quantile summary (rank error about
    1/accuracy of the label's count)."""
    q = F.percentile_approx("Waiting_Time", [0.5, 0.9], accuracy)
    return labelled.where(F.col("Waiting_Time").isNotNull()).groupBy("City").agg(
        F.count(F.lit(1)).alias("waits"), q.alias("_q")).select(
        "City", "waits", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def asset_place_counts(labelled: DataFrame, nearest_col: str = "nearest") -> DataFrame:
    rows = labelled.where(F.col("Asset_ID").isNotNull())
    return rows.groupBy("Asset_ID").agg(
        F.countDistinct(F.col(nearest_col)["place_id"]).alias("places"),
        F.countDistinct("City").alias("labels"))


def approx_distinct_places_per_asset(labelled: DataFrame, rsd: float = 0.01,
                                     nearest_col: str = "nearest") -> DataFrame:
    """HyperLogLog++ estimate of distinct nearest places per asset (relative error ``rsd``)."""
    return labelled.where(F.col("Asset_ID").isNotNull()).groupBy("Asset_ID").agg(
        F.approx_count_distinct(F.col(nearest_col)["place_id"], rsd).alias("places_estimate"))


def approx_distinct_assets_per_place(labelled: DataFrame, rsd: float = 0.01) -> DataFrame:
    return labelled.groupBy("City").agg(
        F.approx_count_distinct("Asset_ID", rsd).alias("assets_estimate"))
