"""The fleet's readings made clean, its deliveries, traffic incidents, meetings, and its state at every full hour."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import haversine_km, valid_coordinates
from fleetscope.operators.alerts import HEAVY, IN_TRANSIT, flag_transitions
from fleetscope.operators.geocode import DEFAULT_MAX_KM, Grid, attach_nearest, city_label
from fleetscope.operators.reports import dedupe_readings
from fleetscope.operators.sequence import seq_bucket, time_bucket, with_next, with_previous, with_running_sums
from fleetscope.session import materialize

DELIVERED = "Delivered"
SHIPMENT_STATUSES = [IN_TRANSIT, DELIVERED, "Delayed"]
TRAFFIC_STATUSES = [HEAVY, "Clear", "Detour"]
NO_WAIT = 9999  # sent in place of a waiting time
HOUR = 3_600_000_000  # microseconds
MEETING_CELL = 4  # sides of the cells in which meetings are looked for, in the reach and duration of a contact


def _lower(text: Column) -> Column:
    """Lower case of ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _one_of(column: str, values: list[str]) -> Column:
    """The value that the trimmed text equals in any case, else null."""
    text = _lower(F.trim(column))
    return F.coalesce(*[F.when(text == v.lower(), F.lit(v)) for v in values])


def clean_readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading, however often it was sent, with one spelling per vehicle, status and reason.

    Impossible values become null. Of reasons that differ only in case, the most frequent spelling stands
    for all; only rows spelled otherwise find a partner in the join that replaces them.
    """
    position = valid_coordinates("Latitude", "Longitude") & ~((F.col("Latitude") == 0) & (F.col("Longitude") == 0))
    reason = F.trim("Logistics_Delay_Reason")
    rows = dedupe_readings(telemetry).withColumns({
        "Asset_ID": F.nullif(F.translate(F.trim("Asset_ID"), ascii_lowercase, ascii_uppercase), F.lit("")),
        "Latitude": F.when(position, F.col("Latitude")),
        "Longitude": F.when(position, F.col("Longitude")),
        "Shipment_Status": _one_of("Shipment_Status", SHIPMENT_STATUSES),
        "Traffic_Status": _one_of("Traffic_Status", TRAFFIC_STATUSES),
        "Waiting_Time": F.when((F.col("Waiting_Time") >= 0) & (F.col("Waiting_Time") != NO_WAIT), F.col("Waiting_Time")),
        "Asset_Utilization": F.when(F.col("Asset_Utilization").between(0.0, 100.0), F.col("Asset_Utilization")),
        "Logistics_Delay": F.when(F.col("Logistics_Delay").isin(0, 1), F.col("Logistics_Delay")),
        "Logistics_Delay_Reason": F.when(~_lower(reason).isin("", "none"), reason),
    })
    rows = materialize(rows.select(telemetry.columns), "readings_without_copies")
    spellings = rows.where("Logistics_Delay_Reason is not null").groupBy("Logistics_Delay_Reason").agg(
        F.count(F.lit(1)).alias("n")).withColumn("_folded", _lower(F.col("Logistics_Delay_Reason")))
    usual = spellings.groupBy("_folded").agg(
        F.min(F.struct(-F.col("n"), F.col("Logistics_Delay_Reason").alias("reason")))["reason"].alias("_usual"))
    renamed = spellings.join(usual, "_folded").where("Logistics_Delay_Reason <> _usual").select(
        "Logistics_Delay_Reason", "_usual")
    return rows.join(renamed, "Logistics_Delay_Reason", "left").withColumn(
        "Logistics_Delay_Reason", F.coalesce("_usual", "Logistics_Delay_Reason")).select(telemetry.columns)


def delivery_trips(telemetry: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Each asset's trips in order of time: from a reading in transit, with no trip open, to the next delivery.

    A trip never delivered has no end and runs through the asset's last reading.
    """
    key, order = ["Asset_ID"], ["Timestamp", "seq"]
    late = F.coalesce((F.col("Logistics_Delay") == 1).cast("int"), F.lit(0))
    rows = telemetry.where("Asset_ID is not null and Timestamp is not null").select(
        "seq", "Asset_ID", "Timestamp", "Latitude", "Longitude", "Shipment_Status", late.alias("late"))
    totals = rows.groupBy("Asset_ID").agg(F.count(F.lit(1)).alias("_rows"), F.sum("late").alias("_late"))
    rows = with_running_sums(rows, key, order, {"pos": F.lit(1), "late_so_far": F.col("late")}, time_bucket("Timestamp"))
    marks = rows.where(F.col("Shipment_Status").isin(IN_TRANSIT, DELIVERED))
    marks = with_previous(marks, key, order, ["Shipment_Status"], time_bucket("Timestamp"))
    turns = marks.where(~F.col("Shipment_Status").eqNullSafe(F.col("prev_Shipment_Status")))
    turns = with_next(turns, key, order, ["seq", "Timestamp", "Latitude", "Longitude", "pos", "late_so_far"],
                      time_bucket("Timestamp"))
    trips = turns.where(F.col("Shipment_Status") == IN_TRANSIT).join(totals, "Asset_ID")
    trips = attach_nearest(trips, places, max_km, out="from_place")
    trips = attach_nearest(trips, places, max_km, "next_Latitude", "next_Longitude", out="to_place")
    return trips.select(
        F.col("seq").alias("start_seq"), "Asset_ID", F.col("next_seq").alias("end_seq"),
        F.col("Timestamp").alias("start_ts"), F.col("next_Timestamp").alias("end_ts"),
        city_label(F.col("from_place"), "Latitude", "Longitude").alias("from_city"),
        F.when(F.col("next_seq").isNotNull(), city_label(F.col("to_place"), "next_Latitude", "next_Longitude")).alias("to_city"),
        (F.coalesce("next_pos", "_rows") - F.col("pos") + 1).alias("readings"),
        (F.coalesce("next_late_so_far", "_late") - F.col("late_so_far") + F.col("late")).alias("delayed"))


def fleet_status_hourly(telemetry: DataFrame) -> DataFrame:
    """Assets per shipment status at every full UTC hour, each in the state of its latest reading.

    An asset's last reading before an hour replaces its state from then on: one asset more in the new
    status, one less in the old. Sums of these changes over time are the assets in each status.
    """
    rows = telemetry.where("Asset_ID is not null and Timestamp is not null")
    at = F.unix_micros("Timestamp")
    last = rows.agg(F.max(at - F.pmod(at, F.lit(HOUR)))).scalar()
    heavy = F.coalesce((F.col("Traffic_Status") == HEAVY).cast("long"), F.lit(0).cast("long"))
    state = F.struct(F.col("Shipment_Status").alias("status"), heavy.alias("heavy"))
    hourly = rows.groupBy("Asset_ID", (at + F.pmod(-at, F.lit(HOUR))).alias("hour")).agg(
        F.max_by(state, F.struct("Timestamp", "seq")).alias("now"))
    # a row per asset and hour at most, so that no asset's window is large
    hourly = hourly.withColumn("before", F.lag("now").over(Window.partitionBy("Asset_ID").orderBy("hour")))
    change = lambda c, n: F.struct(F.col(c)["status"].alias("status"), F.lit(n).alias("assets"),
                                   (F.col(c)["heavy"] * n).alias("heavy"))
    changes = hourly.select("hour", F.explode(F.when(F.col("before").isNull(), F.array(change("now", 1))).otherwise(
        F.array(change("now", 1), change("before", -1)))).alias("c")).groupBy("hour", "c.status").agg(
        F.sum("c.assets").alias("assets"), F.sum("c.heavy").alias("heavy"))
    w = Window.partitionBy("status").orderBy("hour")
    held = changes.select("hour", "status", F.sum("assets").over(w).alias("assets"), F.sum("heavy").over(w).alias("heavy"),
                          F.lead("hour").over(w).alias("next")).withColumn("last", last)
    until = F.least(F.col("next") - HOUR, F.col("last"))
    return held.where((F.col("assets") > 0) & (F.col("hour") <= F.col("last"))).select(
        F.explode(F.sequence("hour", until, F.lit(HOUR))).alias("hour"), "status", "assets", "heavy").select(
        F.timestamp_micros("hour").alias("hour"), F.col("status").alias("Shipment_Status"), "assets", "heavy")


def congestion_incidents(telemetry: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """Overlapping traffic episodes of at least two assets in one county, merged into incidents.

    Episodes are merged per county and day first, then across days, so that a county with a large share of
    all episodes is spread over many tasks.
    """
    rows = flag_transitions(telemetry.select(
        "seq", "Asset_ID", "Traffic_Status", "Shipment_Status", "arrival_ts", "Latitude", "Longitude"))
    lasts = telemetry.where("Asset_ID is not null").groupBy("Asset_ID").agg(F.max_by("arrival_ts", "seq").alias("_last"))
    alerts = with_next(rows.where("level is not null"), ["Asset_ID"], ["seq"], ["arrival_ts"], seq_bucket("seq"))
    starts = attach_nearest(alerts.where(F.col("level") == "CRITICAL").join(lasts, "Asset_ID"), places, max_km)
    end = F.coalesce("next_arrival_ts", "_last")
    episodes = materialize(starts.where(F.col("nearest.county") != "").select(
        F.col("nearest.county").alias("county"), "Asset_ID", "seq", F.least("arrival_ts", end).alias("start"),
        F.greatest("arrival_ts", end).alias("end")).withColumn("day", time_bucket("start", 86_400)), "episodes")

    by_day = Window.partitionBy("county", "day").orderBy("start", "seq")
    apart = lambda w: F.coalesce(F.col("start") > F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    parts = episodes.withColumn("apart", apart(by_day)).withColumn(
        "part", F.max(F.when(F.col("apart"), F.col("start"))).over(by_day))
    by_county = Window.partitionBy("county").orderBy("start")
    incidents = parts.groupBy("county", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    incidents = incidents.withColumn("apart", apart(by_county)).select("county", "part", F.max(
        F.when(F.col("apart"), F.col("start"))).over(by_county).alias("start_ts"))
    return parts.join(incidents, ["county", "part"]).groupBy("county", "start_ts").agg(
        F.max("end").alias("end_ts"), F.countDistinct("Asset_ID").alias("assets"),
        F.count(F.lit(1)).alias("episodes")).where("assets > 1")


def vehicle_meetings(telemetry: DataFrame, max_km: float = 5.0, max_minutes: int = 30, pause_minutes: int = 60) -> DataFrame:
    """When two assets were near each other: readings at most ``max_km`` and ``max_minutes`` apart are a contact.

    Contacts of two assets at most ``pause_minutes`` apart are one meeting, lasting from the earliest to the
    latest of their readings. Every reading is put in its own cell of space and time, and joined with the
    earlier readings whose surroundings touch that cell, so that each contact is found once. Cells are wide
    compared with a contact, so that few readings are copied to more than one. Contacts are summed up
    per pair and time slice as they are found: those of one slice always belong to one meeting.
    """
    if pause_minutes < max_minutes:
        raise ValueError("pause_minutes must be at least max_minutes")
    grid, minute = Grid(max_km, side=MEETING_CELL), 60_000_000
    rows = materialize(clean_readings(telemetry).where(
        "Asset_ID is not null and Timestamp is not null and Latitude is not null").select(
        "Asset_ID", F.unix_micros("Timestamp").alias("at"), "Latitude", "Longitude").distinct(), "positions")

    def period(at: Column, contacts: int) -> Column:
        return F.floor(at / (contacts * max_minutes * minute))

    at, until = F.col("at"), F.col("at") + max_minutes * minute
    here = rows.withColumns({"cell_lat": grid.lat_index(F.col("Latitude")), "cell_lon": grid.lon_index(F.col("Longitude")),
                             "period": period(at, MEETING_CELL)})
    around = grid.touched_cells(rows, "Latitude", "Longitude").withColumn(
        "period", F.explode(F.sequence(period(at, MEETING_CELL), period(until, MEETING_CELL)))).select(
        "cell_lat", "cell_lon", "period", F.col("Asset_ID").alias("other"), F.col("at").alias("other_at"),
        F.col("Latitude").alias("other_lat"), F.col("Longitude").alias("other_lon"))
    km = haversine_km("Latitude", "Longitude", "other_lat", "other_lon")
    contacts = here.join(around, ["cell_lat", "cell_lon", "period"]).where(
        (F.col("Asset_ID") != F.col("other")) & F.col("at").between(F.col("other_at"), F.col("other_at") + max_minutes * minute)
        & ((F.col("at") > F.col("other_at")) | (F.col("Asset_ID") < F.col("other"))) & (km <= max_km))
    contacts = contacts.groupBy(F.least("Asset_ID", "other").alias("Asset_ID"), F.greatest("Asset_ID", "other").alias("other"),
                                period(at, 1).alias("slice")).agg(
        F.min("other_at").alias("start"), F.max("at").alias("end"), F.min(km).alias("km"))
    by_pair = Window.partitionBy("Asset_ID", "other").orderBy("start", "slice")
    until = F.max("end").over(by_pair.rowsBetween(Window.unboundedPreceding, -1))
    apart = until.isNull() | (F.col("start") > until + pause_minutes * minute)
    return contacts.withColumn("apart", apart).withColumn(
        "first", F.max(F.when(F.col("apart"), F.col("start"))).over(by_pair)).groupBy("Asset_ID", "other", "first").agg(
        F.max("end").alias("end"), F.min("km").alias("km")).select(
        F.col("Asset_ID").alias("asset_a"), F.col("other").alias("asset_b"), F.timestamp_micros("first").alias("start_ts"),
        F.timestamp_micros("end").alias("end_ts"), F.round("km", 3).alias("closest_km"))
