"""Meetings on made-up readings, and the quickest ways between places against Dijkstra's algorithm."""

import datetime as dt
import heapq
import os
import random

import pytest

from fleetscope.operators import fleet
from fleetscope.operators.geocode import Grid
from fleetscope.sources.tables import read_telemetry


def at(minutes):
    return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)


def test_meetings_across_the_date_line_at_a_pole_and_in_a_chain(spark, sf001):
    # made-up readings: (asset, minute, latitude, longitude)
    rows = [("A", 0, 10.0, 179.99), ("B", 30, 10.0, -179.99),            # 30 minutes and 2.2 km apart
            ("A", 200, 10.0, 179.99), ("B", 231, 10.0, 179.99),          # too long apart
            ("C", 0, 89.99, 10.0), ("D", 5, 89.99, -170.0),              # over the pole
            ("E", 0, 1.0, 1.0), ("F", 10, 1.0, 1.0), ("E", 70, 1.0, 1.0), ("F", 80, 1.0, 1.0),  # one hour between contacts
            ("E", 142, 1.0, 1.0), ("F", 141, 1.0, 1.0),                  # a minute more
            ("G", 0, 1.0, None), (None, 0, 1.0, 1.0)]
    schema = read_telemetry(spark, sf001).schema
    data = [tuple({"seq": k, "Asset_ID": a, "Timestamp": at(m), "arrival_ts": at(m), "Latitude": lat, "Longitude": lon}.get(f.name)
                  for f in schema) for k, (a, m, lat, lon) in enumerate(rows)]
    got = {(r.asset_a, r.asset_b, r.start_ts, r.end_ts): r.closest_km
           for r in fleet.vehicle_meetings(spark.createDataFrame(data, schema)).collect()}
    assert got == {("A", "B", at(0), at(30)): 2.19, ("C", "D", at(0), at(5)): 2.224,
                   ("E", "F", at(0), at(80)): 0.0, ("E", "F", at(141), at(142)): 0.0}


def test_a_search_circle_touches_few_large_cells(spark):
    points = spark.range(1000).selectExpr("(id * 37 % 997) / 20 as lat", "(id * 91 % 991) / 10 as lon")
    copies = [Grid(5.0, side=side).touched_cells(points).count() / 1000 for side in (1, fleet.MEETING_CELL)]
    assert copies[1] < 3 < copies[0]


def quickest(direct, counties):
    """Rows (county, place, depot, seconds, legs), worked out one depot after another."""
    edges, departing = {}, {}
    for r in direct:
        edges.setdefault(r.from_place, []).append((r.to_place, r.seconds))
        departing[r.from_place] = departing.get(r.from_place, 0) + r.legs
    depots = {}
    for place, n in departing.items():
        if counties.get(place):
            depots[counties[place]] = min(depots.get(counties[place], (0, 0)), (-n, place))
    found = set()
    for county, (_, depot) in depots.items():
        done, queue = {}, [(0, 0, depot)]
        while queue:
            seconds, legs, place = heapq.heappop(queue)
            if place not in done:
                done[place] = (seconds, legs)
                for to, more in edges.get(place, []):
                    heapq.heappush(queue, (seconds + more, legs + 1, to))
        found |= {(county, place, depot, *way) for place, way in done.items() if place != depot}
    return found
