"""Batch report jobs over the stored telemetry and gazetteer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import geocode, places as place_ops, reports
from fleetscope.sources.tables import read_places, read_telemetry

MAX_KM = geocode.DEFAULT_MAX_KM


def labelled_readings(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                      max_km: float = MAX_KM) -> DataFrame:
    """Telemetry readings with their ``City`` label and ``nearest`` place struct."""
    telemetry = read_telemetry(spark, base_dir)
    if columns is not None:
        needed = list(dict.fromkeys([*columns, "Latitude", "Longitude"]))
        telemetry = telemetry.select(*needed)
    return geocode.label_readings(telemetry, read_places(spark, base_dir), max_km, keep_nearest=True)


def run_record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.record_count(read_telemetry(spark, base_dir))


def run_asset_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.asset_scores(read_telemetry(spark, base_dir))


def run_top_delay_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_delay_reasons(read_telemetry(spark, base_dir))


def run_top_delay_reasons_by_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_delay_reasons_by_asset(read_telemetry(spark, base_dir))


def run_top_delay_reasons_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_delay_reasons_by_day(read_telemetry(spark, base_dir))


def run_delay_reason_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.delay_reason_share(read_telemetry(spark, base_dir))


def run_delay_rate_by_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.delay_rate_by_asset(read_telemetry(spark, base_dir))


def run_top_assets_by_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_assets_by_delay(read_telemetry(spark, base_dir))


def run_asset_utilization_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.asset_utilization_ranking(read_telemetry(spark, base_dir))


def run_wait_by_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.wait_by_conditions(read_telemetry(spark, base_dir))


def run_fleet_kpis_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fleet_kpis_daily(read_telemetry(spark, base_dir))


def run_invalid_coordinates_by_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.invalid_coordinates_by_asset(read_telemetry(spark, base_dir))


def run_late_readings_by_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_readings_by_asset(read_telemetry(spark, base_dir))


def run_nearest_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode.nearest_place(read_telemetry(spark, base_dir), read_places(spark, base_dir), MAX_KM)


def run_reverse_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode.reverse_geocode(read_telemetry(spark, base_dir), read_places(spark, base_dir), MAX_KM)


def run_geocode_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return geocode.geocode_label_counts(labelled_readings(spark, base_dir, ["seq"]))


def run_place_wait_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.place_wait_stats(labelled_readings(spark, base_dir, ["Waiting_Time"]))


def run_route_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.route_rankings(labelled_readings(spark, base_dir, ["Waiting_Time"]))


def run_route_rankings_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.route_rankings_by_county(labelled_readings(spark, base_dir, ["Waiting_Time"]))


def run_place_delay_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.place_delay_rankings(labelled_readings(spark, base_dir, ["Logistics_Delay"]))


def run_heavy_traffic_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.heavy_traffic_by_hour(labelled_readings(spark, base_dir, ["Timestamp", "Traffic_Status"]))


def run_delays_by_place_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.delays_by_place_reason(
        labelled_readings(spark, base_dir, ["Logistics_Delay", "Logistics_Delay_Reason"]))


def run_wait_percentiles_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.wait_percentiles_by_place(labelled_readings(spark, base_dir, ["Waiting_Time"]))


def run_approx_wait_quantiles_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.approx_wait_quantiles_by_place(labelled_readings(spark, base_dir, ["Waiting_Time"]))


def run_asset_place_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.asset_place_counts(labelled_readings(spark, base_dir, ["Asset_ID"]))


def run_approx_distinct_places_per_asset(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.approx_distinct_places_per_asset(labelled_readings(spark, base_dir, ["Asset_ID"]))


def run_approx_distinct_assets_per_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_ops.approx_distinct_assets_per_place(labelled_readings(spark, base_dir, ["Asset_ID"]))


def run_approx_top_delay_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    from fleetscope.operators.sketches import approx_top
    return approx_top(reports.qualifying_reasons(read_telemetry(spark, base_dir)), "Logistics_Delay_Reason")


# Expected-rows SQL (DuckDB, over views named after the tables) stating what each report returns.

VALID_COORDINATES_SQL = """coalesce(Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT isnan(Latitude)
  AND NOT isnan(Longitude) AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180, false)"""

NEAREST_PLACE_CTE = f"""coords AS (
  SELECT DISTINCT Latitude, Longitude FROM telemetry WHERE {VALID_COORDINATES_SQL}),
cand AS (
  SELECT c.Latitude, c.Longitude, p.place_id, p.city, p.town, p.village, p.county,
    2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(p.lat - c.Latitude) / 2), 2)
      + cos(radians(c.Latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.Longitude) / 2), 2)))) AS d
  FROM coords c CROSS JOIN places p
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lon)),
near AS (SELECT * FROM cand WHERE d <= 25),
best AS (SELECT Latitude, Longitude, min(d) AS d0 FROM near GROUP BY Latitude, Longitude),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.*, row_number() OVER (PARTITION BY n.Latitude, n.Longitude ORDER BY n.place_id) AS rn
    FROM near n JOIN best b ON n.Latitude = b.Latitude AND n.Longitude = b.Longitude
    WHERE n.d < b.d0 + 1e-9) WHERE rn = 1)"""

LABELS_CTE = NEAREST_PLACE_CTE + f""",
named AS (
  SELECT t.*, nr.place_id, nr.county AS place_county,
    coalesce(nullif(nr.city, ''), nullif(nr.town, ''), nullif(nr.village, ''), nullif(nr.county, '')) AS name,
    {VALID_COORDINATES_SQL.replace('Latitude', 't.Latitude').replace('Longitude', 't.Longitude')} AS valid
  FROM telemetry t LEFT JOIN nearest nr ON t.Latitude = nr.Latitude AND t.Longitude = nr.Longitude),
labels AS (
  SELECT *, CASE
    WHEN NOT valid THEN 'Lookup Error'
    WHEN place_id IS NULL THEN 'Location not found'
    WHEN name IS NULL THEN 'Unknown Location'
    WHEN strlen(name) = length(name) THEN name
    ELSE printf('Region (%.1f, %.1f)', Latitude, Longitude) END AS City
  FROM named)"""

RECORD_COUNT_SQL = "SELECT count(*) AS readings FROM telemetry"

# Exact mean of values with up to six decimals, rounded half away from zero to two places.
ASSET_SCORES_SQL = """
SELECT Asset_ID,
  CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 2 + n * 10000) // (2 * n * 10000)) / 100.0 END AS avg_utilization_score,
  total_delay_count
FROM (SELECT Asset_ID, sum(CAST(round(Asset_Utilization * 1000000) AS HUGEINT)) AS s,
        count(Asset_Utilization) AS n, CAST(count(*) FILTER (WHERE Logistics_Delay = 1) AS BIGINT) AS total_delay_count
      FROM telemetry GROUP BY Asset_ID)
ORDER BY Asset_ID NULLS FIRST"""

QUALIFYING_SQL = "Logistics_Delay = 1 AND Logistics_Delay_Reason IS NOT NULL AND Logistics_Delay_Reason <> 'None'"

TOP_DELAY_REASONS_SQL = f"""
SELECT Logistics_Delay_Reason, count(*) AS count FROM telemetry WHERE {QUALIFYING_SQL}
GROUP BY 1 ORDER BY count DESC, Logistics_Delay_Reason LIMIT 5"""

NEAREST_PLACE_SQL = f"""WITH {NEAREST_PLACE_CTE}
SELECT c.Latitude, c.Longitude, nr.place_id, nr.d AS distance_km
FROM coords c LEFT JOIN nearest nr ON c.Latitude = nr.Latitude AND c.Longitude = nr.Longitude"""

REVERSE_GEOCODE_SQL = f"WITH {LABELS_CTE} SELECT seq, City FROM labels"

GEOCODE_LABEL_COUNTS_SQL = f"""WITH {LABELS_CTE}
SELECT CASE WHEN NOT valid THEN 'lookup_error' WHEN place_id IS NULL THEN 'not_found'
  WHEN name IS NULL THEN 'unknown' WHEN strlen(name) = length(name) THEN 'name' ELSE 'region' END AS kind,
  count(*) AS readings FROM labels GROUP BY 1"""

PLACE_WAIT_STATS_SQL = f"""WITH {LABELS_CTE}
SELECT City, count(*) AS readings, count(Waiting_Time) AS waits, avg(Waiting_Time) AS avg_waiting_time
FROM labels GROUP BY City"""

ROUTE_RANKINGS_SQL = f"""WITH {LABELS_CTE}
SELECT * FROM (SELECT City, avg(Waiting_Time) AS avg_waiting_time,
  CAST(rank() OVER (ORDER BY avg(Waiting_Time) DESC NULLS LAST) AS INTEGER) AS rank
  FROM labels GROUP BY City) WHERE rank <= 10"""

ROUTE_RANKINGS_BY_COUNTY_SQL = f"""WITH {LABELS_CTE}
SELECT * FROM (SELECT place_county AS county, City, avg(Waiting_Time) AS avg_waiting_time,
  CAST(rank() OVER (PARTITION BY place_county ORDER BY avg(Waiting_Time) DESC NULLS LAST) AS INTEGER) AS rank
  FROM labels WHERE place_id IS NOT NULL GROUP BY place_county, City) WHERE rank <= 3"""

PLACE_DELAY_RANKINGS_SQL = f"""WITH {LABELS_CTE}
SELECT * FROM (SELECT City, flagged, delayed, delay_rate,
  CAST(rank() OVER (ORDER BY delay_rate DESC NULLS LAST) AS INTEGER) AS rank FROM (
    SELECT City, count(Logistics_Delay) AS flagged, count(*) FILTER (WHERE Logistics_Delay = 1) AS delayed,
      CASE WHEN count(Logistics_Delay) > 0 THEN (count(*) FILTER (WHERE Logistics_Delay = 1)) / count(Logistics_Delay) END AS delay_rate
    FROM labels GROUP BY City)) WHERE rank <= 10"""

HEAVY_TRAFFIC_BY_HOUR_SQL = f"""WITH {LABELS_CTE}
SELECT City, CAST(hour(Timestamp AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(Traffic_Status) AS statused,
  count(*) FILTER (WHERE Traffic_Status = 'Heavy') AS heavy,
  CASE WHEN count(Traffic_Status) > 0 THEN (count(*) FILTER (WHERE Traffic_Status = 'Heavy')) / count(Traffic_Status) END AS heavy_share
FROM labels WHERE Timestamp IS NOT NULL GROUP BY 1, 2"""

DELAYS_BY_PLACE_REASON_SQL = f"""WITH {LABELS_CTE}
SELECT City, Logistics_Delay_Reason, count(*) AS count FROM labels WHERE {QUALIFYING_SQL} GROUP BY 1, 2"""

WAIT_PERCENTILES_BY_PLACE_SQL = f"""WITH {LABELS_CTE}
SELECT City, count(*) AS waits,
  CAST(quantile_disc(Waiting_Time, 0.5) AS INTEGER) AS p50, CAST(quantile_disc(Waiting_Time, 0.9) AS INTEGER) AS p90
FROM labels WHERE Waiting_Time IS NOT NULL GROUP BY City"""

ASSET_PLACE_COUNTS_SQL = f"""WITH {LABELS_CTE}
SELECT Asset_ID, count(DISTINCT place_id) AS places, count(DISTINCT City) AS labels
FROM labels WHERE Asset_ID IS NOT NULL GROUP BY Asset_ID"""

TOP_DELAY_REASONS_BY_ASSET_SQL = f"""
SELECT * FROM (SELECT Asset_ID, CAST(row_number() OVER (PARTITION BY Asset_ID ORDER BY count(*) DESC,
  Logistics_Delay_Reason) AS INTEGER) AS position, Logistics_Delay_Reason, count(*) AS count
  FROM telemetry WHERE Asset_ID IS NOT NULL AND {QUALIFYING_SQL} GROUP BY Asset_ID, Logistics_Delay_Reason)
WHERE position <= 5"""

TOP_DELAY_REASONS_BY_DAY_SQL = f"""
SELECT * FROM (SELECT CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(row_number() OVER (PARTITION BY CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) ORDER BY count(*) DESC,
  Logistics_Delay_Reason) AS INTEGER) AS position, Logistics_Delay_Reason, count(*) AS count
  FROM telemetry WHERE Timestamp IS NOT NULL AND {QUALIFYING_SQL} GROUP BY 1, Logistics_Delay_Reason)
WHERE position <= 5"""

DELAY_REASON_SHARE_SQL = """
SELECT nullif(Logistics_Delay_Reason, 'None') AS Logistics_Delay_Reason, count(*) AS count,
  count(*) / sum(count(*)) OVER () AS share
FROM telemetry WHERE Logistics_Delay = 1 GROUP BY 1"""

DELAY_RATE_BY_ASSET_SQL = """
SELECT Asset_ID, count(Logistics_Delay) AS flagged, count(*) FILTER (WHERE Logistics_Delay = 1) AS delayed,
  CASE WHEN count(Logistics_Delay) > 0 THEN (count(*) FILTER (WHERE Logistics_Delay = 1)) / count(Logistics_Delay) END AS delay_rate
FROM telemetry WHERE Asset_ID IS NOT NULL GROUP BY Asset_ID"""

TOP_ASSETS_BY_DELAY_SQL = """
SELECT * FROM (SELECT Asset_ID, count(*) FILTER (WHERE Logistics_Delay = 1) AS total_delay_count,
  CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE Logistics_Delay = 1) DESC) AS INTEGER) AS rank
  FROM telemetry WHERE Asset_ID IS NOT NULL GROUP BY Asset_ID) WHERE rank <= 10"""

ASSET_UTILIZATION_RANKING_SQL = """
SELECT Asset_ID, avg(Asset_Utilization) AS avg_utilization,
  CAST(rank() OVER (ORDER BY avg(Asset_Utilization) DESC NULLS LAST) AS INTEGER) AS rank
FROM telemetry WHERE Asset_ID IS NOT NULL GROUP BY Asset_ID"""

WAIT_BY_CONDITIONS_SQL = """
SELECT Traffic_Status, Shipment_Status, count(*) AS readings,
  count(*) FILTER (WHERE Logistics_Delay = 1) AS delayed, avg(Waiting_Time) AS avg_waiting_time
FROM telemetry GROUP BY 1, 2"""

FLEET_KPIS_DAILY_SQL = """
SELECT CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings, count(DISTINCT Asset_ID) AS assets,
  count(*) FILTER (WHERE Logistics_Delay = 1) AS delayed, avg(Waiting_Time) AS avg_waiting_time,
  CASE WHEN count(Traffic_Status) > 0 THEN (count(*) FILTER (WHERE Traffic_Status = 'Heavy')) / count(Traffic_Status) END AS heavy_share
FROM telemetry WHERE Timestamp IS NOT NULL GROUP BY 1"""

INVALID_COORDINATES_BY_ASSET_SQL = """
SELECT Asset_ID, count(*) AS readings,
  count(*) FILTER (WHERE Latitude IS NULL OR Longitude IS NULL) AS missing,
  count(*) FILTER (WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
    AND (NOT Latitude BETWEEN -90 AND 90 OR NOT Longitude BETWEEN -180 AND 180)) AS out_of_range,
  count(*) FILTER (WHERE Latitude = 0 AND Longitude = 0) AS zero_zero
FROM telemetry GROUP BY Asset_ID"""

LATE_READINGS_BY_ASSET_SQL = """
SELECT Asset_ID, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(arrival_ts) - epoch_us(Timestamp) > 3600000000) AS late,
  count(*) FILTER (WHERE Timestamp > arrival_ts) AS ahead,
  max(epoch_us(arrival_ts) - epoch_us(Timestamp)) AS max_lag_us
FROM telemetry WHERE Asset_ID IS NOT NULL AND Timestamp IS NOT NULL GROUP BY Asset_ID"""
