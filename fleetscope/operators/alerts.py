"""Traffic alerts over stored readings, and the episodes and daily counts derived from them.

An asset is *critical* on a reading whose Traffic_Status is exactly ``Heavy`` and whose
Shipment_Status is exactly ``In Transit``. Each asset starts not critical; a reading that changes
the condition emits ``CRITICAL`` (entering) or ``INFO`` (leaving). Since the state after a reading
is just that reading's condition, an emission is a reading whose condition differs from the
previous reading of the same asset - a bucketed ``lag`` (see ``sequence``), so a hot asset is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import utc_date
from fleetscope.operators.sequence import seq_bucket, with_next, with_position, with_previous

# Status texts that make a reading critical, compared exactly.
HEAVY = "Heavy"
IN_TRANSIT = "In Transit"
CRITICAL_TEMPLATE = "CRITICAL ALERT: Asset %s is stuck in Heavy Traffic while In Transit!"
INFO_TEMPLATE = "INFO: Asset %s traffic has cleared."


def critical_condition(traffic: str = "Traffic_Status", shipment: str = "Shipment_Status") -> Column:
    """Null-safe: a missing status is not critical."""
    return F.col(traffic).eqNullSafe(F.lit(HEAVY)) & F.col(shipment).eqNullSafe(F.lit(IN_TRANSIT))


def alert_message(level: Column, asset: Column) -> Column:
    return F.when(level == "CRITICAL", F.format_string(CRITICAL_TEMPLATE, asset)).otherwise(
        F.format_string(INFO_TEMPLATE, asset))


def flag_transitions(readings: DataFrame, key: str = "Asset_ID", order: str = "seq") -> DataFrame:
    """Readings of non-null keys with ``critical`` and ``level`` (null when nothing is emitted)."""
    rows = readings.where(F.col(key).isNotNull()).withColumn("critical", critical_condition())
    rows = with_previous(rows, [key], [order], ["critical"], seq_bucket(order))
    before = F.coalesce(F.col("prev_critical"), F.lit(False))
    level = F.when(F.col("critical") & ~before, F.lit("CRITICAL")).when(
        ~F.col("critical") & before, F.lit("INFO"))
    return rows.withColumn("level", level).drop("prev_critical")


def traffic_alerts(telemetry: DataFrame) -> DataFrame:
    rows = flag_transitions(telemetry.select("seq", "Asset_ID", "Traffic_Status", "Shipment_Status"))
    return rows.where(F.col("level").isNotNull()).select(
        "Asset_ID", "seq", "level", alert_message(F.col("level"), F.col("Asset_ID")).alias("message"))


def critical_episodes(telemetry: DataFrame) -> DataFrame:
    """Each CRITICAL emission opens an episode that the asset's next INFO closes.

    ``readings`` counts the asset's rows from the start up to (not including) the end, or through
    the asset's last row for an open episode; positions come from a bucketed running count.
    """
    base = telemetry.select("seq", "Asset_ID", "Timestamp", "Traffic_Status", "Shipment_Status")
    rows = flag_transitions(base)
    rows = with_position(rows, ["Asset_ID"], ["seq"], seq_bucket("seq"))
    totals = rows.groupBy("Asset_ID").agg(F.max("pos").alias("_total"))
    emissions = rows.where(F.col("level").isNotNull()).select("Asset_ID", "seq", "Timestamp", "level", "pos")
    emissions = with_next(emissions, ["Asset_ID"], ["seq"], ["seq", "Timestamp", "pos"], seq_bucket("seq"))
    starts = emissions.where(F.col("level") == "CRITICAL").join(totals, "Asset_ID")
    end_pos = F.coalesce(F.col("next_pos"), F.col("_total") + 1)
    return starts.select(
        "Asset_ID", F.col("seq").alias("start_seq"), F.col("next_seq").alias("end_seq"),
        F.col("Timestamp").alias("start_ts"), F.col("next_Timestamp").alias("end_ts"),
        (end_pos - F.col("pos")).cast("long").alias("readings"))


def alert_counts_daily(telemetry: DataFrame) -> DataFrame:
    """CRITICAL and INFO emissions per asset and UTC day of the emitting reading's arrival."""
    rows = flag_transitions(telemetry.select("seq", "Asset_ID", "Traffic_Status", "Shipment_Status", "arrival_ts"))
    return rows.where(F.col("level").isNotNull()).groupBy("Asset_ID", utc_date("arrival_ts").alias("day")).agg(
        F.count_if(F.col("level") == "CRITICAL").alias("critical"),
        F.count_if(F.col("level") == "INFO").alias("info"))
