"""Nearest-place join and label rules: hand-worked cases and a brute-force comparison."""

import math
import random

from pyspark.sql import functions as F

from fleetscope.functions.geo import EARTH_RADIUS_KM
from fleetscope.operators import geocode

PLACES = "place_id long, lat double, lon double, city string, town string, village string, county string"
READINGS = "seq long, Latitude double, Longitude double"


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, a)))


def test_label_rules(spark):
    # made-up gazetteer rows for the test
    places = spark.createDataFrame([
        (1, 59.91, 10.75, "Oslo", None, None, "Akershus"),
        (2, 52.40, 0.26, "", "Ely", None, None),
        (3, 53.28, -1.67, None, None, "Eyam", "Derbyshire"),
        (4, 51.27, 1.08, None, None, None, "Kent"),
        (5, 47.37, 8.54, "Zürich", None, None, "Zurich"),
        (6, 0.25, -0.04, "São Tomé", None, None, None),
        (7, 10.0, 10.0, None, "", None, None),
        (8, 20.0, 20.0, "  ", None, None, None),
    ], PLACES)
    readings = spark.createDataFrame([
        (1, 59.91, 10.75), (2, 52.40, 0.26), (3, 53.28, -1.67), (4, 51.27, 1.08), (5, 47.37, 8.54),
        (6, 0.25, -0.04), (7, 10.0, 10.0), (8, -30.0, -30.0), (9, None, 5.0), (10, 91.0, 5.0),
        (11, float("nan"), 1.0), (12, 20.0, 20.0), (13, 5.0, 181.0),
    ], READINGS)
    got = dict(geocode.reverse_geocode(readings, places, 25.0).collect())
    assert got == {1: "Oslo", 2: "Ely", 3: "Eyam", 4: "Kent", 5: "Region (47.4, 8.5)",
                   6: "Region (0.2, -0.0)", 7: "Unknown Location", 8: "Location not found",
                   9: "Lookup Error", 10: "Lookup Error", 11: "Lookup Error", 12: "  ", 13: "Lookup Error"}


def test_ties_wrap_and_poles(spark):
    places = spark.createDataFrame([
        (20, 0.0, 0.1, "B", None, None, None), (10, 0.0, -0.1, "A", None, None, None),
        (30, 10.0, 179.95, "East", None, None, None), (31, 10.0, -179.5, "FarWest", None, None, None),
        (40, 89.95, 0.0, "North", None, None, None), (41, None, 0.0, "NoLat", None, None, None),
    ], PLACES)
    readings = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, -179.95), (3, 89.99, 179.0), (4, 90.0, -45.0)],
                                     READINGS)
    rows = {r.Latitude: r for r in geocode.nearest_place(readings, places, 25.0).collect()}
    assert rows[0.0].place_id == 10
    assert rows[10.0].place_id == 30
    assert rows[89.99].place_id == 40 and rows[90.0].place_id == 40


def test_matches_brute_force(spark):
    rng = random.Random(5)
    places = []
    for pid in range(300):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(85, 90), rng.uniform(-10, 10)])
        lon = rng.choice([rng.uniform(-180, 180), rng.uniform(179, 180), rng.uniform(-180, -179)])
        places.append((pid, lat, lon, f"P{pid}", None, None, None))
    places.append((1000, places[0][1], places[0][2], "Twin", None, None, None))
    readings = []
    for i in range(1500):
        if rng.random() < 0.6:
            p = rng.choice(places)
            lat = max(-90.0, min(90.0, p[1] + rng.uniform(-0.3, 0.3)))
            lon = p[2] + rng.uniform(-0.5, 0.5)
            lon = (lon + 180) % 360 - 180
        else:
            lat, lon = rng.uniform(-90, 90), rng.uniform(-180, 180)
        readings.append((i, lat, lon))
    pdf = spark.createDataFrame(places, PLACES)
    rdf = spark.createDataFrame(readings, READINGS)
    got = {(r.Latitude, r.Longitude): (r.place_id, r.distance_km) for r in geocode.nearest_place(rdf, pdf, 25.0).collect()}
    for _, lat, lon in readings:
        cands = [(hav(lat, lon, p[1], p[2]), p[0]) for p in places]
        cands = [c for c in cands if c[0] <= 25.0]
        if not cands:
            assert got[(lat, lon)] == (None, None)
            continue
        dmin = min(c[0] for c in cands)
        want = min(pid for d, pid in cands if d < dmin + 1e-9)
        assert got[(lat, lon)][0] == want
        assert math.isclose(got[(lat, lon)][1], dmin, rel_tol=1e-9, abs_tol=1e-9)


def test_dense_gazetteer_splits_cells_and_still_matches_brute_force(spark):
    rng = random.Random(11)
    towns = [(50.0, 8.0, 0.1), (-0.01, 179.999, 0.05), (75.0, 20.0, 0.02)]
    places = []
    for pid in range(1000):
        lat, lon, width = rng.choice(towns)
        places.append((pid, min(90.0, lat + rng.gauss(0, width)), (lon + rng.gauss(0, width) + 180) % 360 - 180,
                       f"P{pid}", None, None, None))
    places += [(9000 + k, places[k][1], places[k][2], "Twin", None, None, None) for k in range(200)]
    readings = []
    for i in range(500):
        p = rng.choice(places)
        away = rng.choice([0.0, 0.0005, 0.02, 0.3])
        readings.append((i, max(-90.0, min(90.0, p[1] + rng.uniform(-away, away))),
                         (p[2] + rng.uniform(-away, away) + 180) % 360 - 180))
    gazetteer = spark.createDataFrame(places, PLACES)
    index = geocode.place_index(gazetteer, 25.0)
    assert index.split and index.cells.selectExpr("max(size(candidates))").first()[0] <= geocode.MAX_CANDIDATES
    got = {(r.Latitude, r.Longitude): (r.place_id, r.distance_km)
           for r in geocode.attach_nearest(spark.createDataFrame(readings, READINGS), gazetteer, 25.0, index=index)
           .select("Latitude", "Longitude", "nearest.place_id", "nearest.distance_km").collect()}
    for _, lat, lon in readings:
        found = [(hav(lat, lon, p[1], p[2]), p[0]) for p in places]
        nearest = min(found)[0]
        if nearest > 25.0:
            assert got[(lat, lon)] == (None, None)
            continue
        assert got[(lat, lon)][0] == min(pid for d, pid in found if d < nearest + 1e-9)
        assert math.isclose(got[(lat, lon)][1], nearest, rel_tol=1e-9, abs_tol=1e-9)
