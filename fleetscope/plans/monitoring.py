"""Jobs over stored readings: alerts, windows, tracks, movement and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import alerts, movement, reports, tracks, windows
from fleetscope.plans.reports import LABELS_CTE as _LABELS_CTE, labelled_readings
from fleetscope.operators.ranking import top_ranked
from fleetscope.session import materialize, run_dir
from fleetscope.sources.tables import read_telemetry, write_table


def run_traffic_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.traffic_alerts(read_telemetry(spark, base_dir))


def run_critical_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.critical_episodes(read_telemetry(spark, base_dir))


def run_alert_counts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_counts_daily(read_telemetry(spark, base_dir))


def _labelled_table(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Readings with their label, geocoded once and stored: the per-asset scans read it twice."""
    labelled = labelled_readings(spark, base_dir, columns)
    return materialize(labelled.select(*columns, "City"), "labelled_readings")


def run_alert_hotspots(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Labels ranked by the CRITICAL alerts raised by readings there."""
    labelled = _labelled_table(spark, base_dir, ["seq", "Asset_ID", "Traffic_Status", "Shipment_Status"])
    flagged = alerts.flag_transitions(labelled)
    per_label = flagged.where(F.col("level") == "CRITICAL").groupBy("City").agg(
        F.count(F.lit(1)).alias("alerts"))
    return top_ranked(per_label, "alerts", n).select("City", "alerts", "rank")


def run_window_wait_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_wait_averages(read_telemetry(spark, base_dir))


def run_window_wait_averages_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.window_wait_averages_event_time(read_telemetry(spark, base_dir))


def run_gps_jump_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.gps_jump_readings(read_telemetry(spark, base_dir))


def run_asset_daily_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.asset_daily_distance(read_telemetry(spark, base_dir))


def run_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return tracks.reporting_gaps(read_telemetry(spark, base_dir))


def run_dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated readings as a table; return each group's first seq and copies."""
    path = run_dir(spark, "deduplicated_readings")
    write_table(reports.dedupe_readings(read_telemetry(spark, base_dir)), path)
    return spark.read.parquet(path).select("seq", "copies")


def run_place_dwell_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return movement.place_dwell_sessions(_labelled_table(spark, base_dir, ["seq", "Asset_ID"]))


def run_place_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return movement.place_transition_counts(_labelled_table(spark, base_dir, ["seq", "Asset_ID"]))


def run_place_hub_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    transitions = movement.place_transition_counts(_labelled_table(spark, base_dir, ["seq", "Asset_ID"]))
    return movement.place_hub_rank(materialize(transitions, "transitions"))


def run_place_route_components(spark: SparkSession, base_dir: str) -> DataFrame:
    transitions = movement.place_transition_counts(_labelled_table(spark, base_dir, ["seq", "Asset_ID"]))
    return movement.place_route_components(materialize(transitions, "transitions"))


def run_asset_dwell_time_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return movement.asset_dwell_time_by_place(_labelled_table(spark, base_dir, ["seq", "Asset_ID", "Timestamp"]))


def run_transition_delay_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return movement.transition_delay_rates(_labelled_table(spark, base_dir, ["seq", "Asset_ID", "Logistics_Delay"]))


def run_asset_scores_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store scores per asset and day partitioned by day, replacing only the days computed."""
    path = run_dir(spark, "asset_scores_daily")
    write_table(reports.asset_scores_daily(read_telemetry(spark, base_dir)), path,
                partition_by=["day"], dynamic_overwrite=True)
    return spark.read.parquet(path).select(
        "Asset_ID", "day", "readings", "avg_utilization_score", "total_delay_count")


# Expected-rows SQL (DuckDB, over views named after the tables) stating what each job returns.

_TRANSITIONS_CTE = """flags AS (
  SELECT *, coalesce(Traffic_Status = 'Heavy' AND Shipment_Status = 'In Transit', false) AS critical
  FROM telemetry WHERE Asset_ID IS NOT NULL),
emits AS (
  SELECT *, CASE WHEN critical AND NOT prev THEN 'CRITICAL' WHEN NOT critical AND prev THEN 'INFO' END AS level
  FROM (SELECT *, coalesce(lag(critical) OVER (PARTITION BY Asset_ID ORDER BY seq), false) AS prev FROM flags))"""

TRAFFIC_ALERTS_SQL = f"""WITH {_TRANSITIONS_CTE}
SELECT Asset_ID, seq, level, CASE level
  WHEN 'CRITICAL' THEN 'CRITICAL ALERT: Asset ' || Asset_ID || ' is stuck in Heavy Traffic while In Transit!'
  ELSE 'INFO: Asset ' || Asset_ID || ' traffic has cleared.' END AS message
FROM emits WHERE level IS NOT NULL"""

ALERT_COUNTS_DAILY_SQL = f"""WITH {_TRANSITIONS_CTE}
SELECT Asset_ID, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) FILTER (WHERE level = 'CRITICAL') AS critical, count(*) FILTER (WHERE level = 'INFO') AS info
FROM emits WHERE level IS NOT NULL GROUP BY 1, 2"""

CRITICAL_EPISODES_SQL = f"""WITH {_TRANSITIONS_CTE},
ordered AS (SELECT *, row_number() OVER (PARTITION BY Asset_ID ORDER BY seq) AS pos,
  count(*) OVER (PARTITION BY Asset_ID) AS total FROM emits),
marks AS (SELECT *, lead(seq) OVER (PARTITION BY Asset_ID ORDER BY seq) AS next_seq,
  lead(Timestamp) OVER (PARTITION BY Asset_ID ORDER BY seq) AS next_ts,
  lead(pos) OVER (PARTITION BY Asset_ID ORDER BY seq) AS next_pos
  FROM ordered WHERE level IS NOT NULL)
SELECT Asset_ID, seq AS start_seq, next_seq AS end_seq, Timestamp AS start_ts, next_ts AS end_ts,
  coalesce(next_pos, total + 1) - pos AS readings
FROM marks WHERE level = 'CRITICAL'"""

WINDOW_WAIT_AVERAGES_SQL = """
SELECT Asset_ID, window_end_ms, avg_wait,
  'WINDOW REPORT: Asset=' || Asset_ID || ' | AvgWait=' || CAST(avg_wait AS VARCHAR) || ' | Time=' || CAST(window_end_ms AS VARCHAR) AS message
FROM (SELECT Asset_ID, (epoch_us(arrival_ts) // 300000000 + 1) * 300000 AS window_end_ms,
  CAST(printf('%.2f', avg(CAST(Waiting_Time AS DOUBLE))) AS DOUBLE) AS avg_wait
  FROM telemetry WHERE Asset_ID IS NOT NULL AND Waiting_Time IS NOT NULL GROUP BY 1, 2)"""

WINDOW_WAIT_AVERAGES_EVENT_TIME_SQL = """
SELECT Asset_ID, (epoch_us(Timestamp) // 300000000 + 1) * 300000 AS window_end_ms, count(*) AS waits,
  CAST(printf('%.2f', avg(CAST(Waiting_Time AS DOUBLE))) AS DOUBLE) AS avg_wait
FROM telemetry WHERE Asset_ID IS NOT NULL AND Timestamp IS NOT NULL AND Waiting_Time IS NOT NULL GROUP BY 1, 2"""

_LEGS_CTE = """track AS (
  SELECT seq, Asset_ID, Timestamp, Latitude, Longitude FROM telemetry
  WHERE Asset_ID IS NOT NULL AND Timestamp IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL
    AND NOT isnan(Latitude) AND NOT isnan(Longitude) AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
prev AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(Timestamp) OVER w AS prev_ts,
    lag(Latitude) OVER w AS plat, lag(Longitude) OVER w AS plon
  FROM track WINDOW w AS (PARTITION BY Asset_ID ORDER BY Timestamp, seq)),
legs AS (
  SELECT seq, Asset_ID, prev_seq, Timestamp,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(Latitude - plat) / 2), 2)
      + cos(radians(plat)) * cos(radians(Latitude)) * pow(sin(radians(Longitude - plon) / 2), 2)))) AS km,
    epoch(Timestamp) - epoch(prev_ts) AS seconds
  FROM prev WHERE prev_seq IS NOT NULL)"""

GPS_JUMP_READINGS_SQL = f"""WITH {_LEGS_CTE}
SELECT seq, Asset_ID, prev_seq, km, CAST(seconds AS BIGINT) AS seconds FROM legs
WHERE km > 1 AND (seconds = 0 OR km / (seconds / 3600.0) > 250)"""

ASSET_DAILY_DISTANCE_SQL = f"""WITH {_LEGS_CTE}
SELECT Asset_ID, CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS legs, sum(km) AS km
FROM legs GROUP BY 1, 2"""

REPORTING_GAPS_SQL = """
SELECT * FROM (SELECT Asset_ID, lag(Timestamp) OVER (PARTITION BY Asset_ID ORDER BY Timestamp) AS gap_start,
  Timestamp AS gap_end, CAST(epoch(Timestamp) - epoch(lag(Timestamp) OVER (PARTITION BY Asset_ID ORDER BY Timestamp)) AS BIGINT) AS gap_seconds
  FROM (SELECT DISTINCT Asset_ID, Timestamp FROM telemetry WHERE Asset_ID IS NOT NULL AND Timestamp IS NOT NULL))
WHERE gap_seconds > 21600"""

DEDUPE_READINGS_SQL = """
SELECT min(seq) AS seq, count(*) AS copies FROM telemetry
GROUP BY Timestamp, Asset_ID, Latitude, Longitude, Shipment_Status, Traffic_Status, Waiting_Time,
  Asset_Utilization, Logistics_Delay, Logistics_Delay_Reason, Remarks"""

ASSET_SCORES_DAILY_SQL = """
SELECT Asset_ID, day, readings,
  CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 2 + n * 10000) // (2 * n * 10000)) / 100.0 END AS avg_utilization_score,
  total_delay_count
FROM (SELECT Asset_ID, CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
  sum(CAST(round(Asset_Utilization * 1000000) AS HUGEINT)) AS s, count(Asset_Utilization) AS n,
  count(*) FILTER (WHERE Logistics_Delay = 1) AS total_delay_count
  FROM telemetry WHERE Asset_ID IS NOT NULL AND Timestamp IS NOT NULL GROUP BY 1, 2)"""


_SESSIONS_CTE = _LABELS_CTE + """,
runs AS (SELECT seq, Asset_ID, City, coalesce(lag(City) OVER (PARTITION BY Asset_ID ORDER BY seq) <> City, true) AS starts,
  lag(City) OVER (PARTITION BY Asset_ID ORDER BY seq) AS prev_city FROM labels WHERE Asset_ID IS NOT NULL),
grouped AS (SELECT *, max(CASE WHEN starts THEN seq END) OVER (PARTITION BY Asset_ID ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_seq FROM runs)"""

PLACE_DWELL_SESSIONS_SQL = f"""WITH {_SESSIONS_CTE}
SELECT Asset_ID, first_seq, max(seq) AS last_seq, any_value(City) AS City, count(*) AS readings
FROM grouped GROUP BY Asset_ID, first_seq"""

PLACE_TRANSITION_COUNTS_SQL = f"""WITH {_SESSIONS_CTE}
SELECT prev_city AS from_city, City AS to_city, count(*) AS transitions
FROM runs WHERE starts AND prev_city IS NOT NULL GROUP BY 1, 2"""

ALERT_HOTSPOTS_SQL = f"""WITH {_LABELS_CTE}, {_TRANSITIONS_CTE.replace("FROM telemetry WHERE", "FROM labels WHERE")}
SELECT * FROM (SELECT City, count(*) AS alerts, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM emits WHERE level = 'CRITICAL' GROUP BY City) WHERE rank <= 10"""

ASSET_DWELL_TIME_BY_PLACE_SQL = f"""WITH {_SESSIONS_CTE.replace("runs AS (SELECT seq, Asset_ID, City,", "runs AS (SELECT seq, Asset_ID, City, Timestamp,")},
stays AS (SELECT Asset_ID, first_seq, any_value(City) AS City, count(*) AS readings,
  epoch(max(Timestamp)) - epoch(min(Timestamp)) AS seconds FROM grouped GROUP BY Asset_ID, first_seq)
SELECT Asset_ID, City, count(*) AS stays, sum(readings) AS readings,
  CAST(coalesce(sum(seconds), 0) AS BIGINT) AS dwell_seconds FROM stays GROUP BY Asset_ID, City"""

TRANSITION_DELAY_RATES_SQL = f"""WITH {_LABELS_CTE},
moves AS (SELECT *, lag(City) OVER (PARTITION BY Asset_ID ORDER BY seq) AS from_city FROM labels WHERE Asset_ID IS NOT NULL)
SELECT from_city, City AS to_city, count(*) AS transitions,
  count(*) FILTER (WHERE Logistics_Delay = 1) AS delayed,
  CASE WHEN count(Logistics_Delay) > 0 THEN (count(*) FILTER (WHERE Logistics_Delay = 1)) / count(Logistics_Delay) END AS delay_rate
FROM moves WHERE from_city IS NOT NULL AND from_city <> City GROUP BY 1, 2"""
