"""Offline reverse geocoding: nearest gazetteer place per coordinate, then the label rules.

The gazetteer is cut into a grid of cells a little larger than the search radius. Each place is
copied to every cell its search circle touches (wider near the poles, all longitudes around a
pole, wrapping at ±180°), and the places of a cell are kept together as one array. A reading looks
up exactly one cell by an equi-join, computes the haversine distance to that cell's candidates with
higher-order functions and keeps the nearest within ``max_km``. No cartesian product, no Python,
and no second shuffle: the nearest place is chosen on the row itself.

Cells with more than ``MAX_CANDIDATES`` places are split into smaller ones, again and again. A small
cell keeps only places that can be the nearest of some point in it, so that a reading is compared with
few places however dense the gazetteer is.

The cell table is broadcast when its measured size is below ``BROADCAST_BYTES``; above that it is joined
by a shuffle on the cell, where adaptive execution splits hot cells.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.geo import EARTH_RADIUS_KM, angular_radius_deg, haversine_km, valid_coordinates
from fleetscope.functions.numeric import round_half_even_exact
from fleetscope.functions.text import first_name, is_ascii
from fleetscope.session import materialize, spread

DEFAULT_MAX_KM = 25.0
# Distances closer than this are ties, won by the lower place_id.
TIE_KM = 1e-9
BROADCAST_BYTES = 64 * 1024 * 1024
# A cell with more places is split into SPLIT x SPLIT cells, down to sides of a few metres.
MAX_CANDIDATES = 64
SPLIT = 4
MAX_LEVEL = 6

# Fallback labels of the label rules.
LOOKUP_ERROR = "Lookup Error"
NOT_FOUND = "Location not found"
UNKNOWN = "Unknown Location"

NAME_LEVELS = ["city", "town", "village", "county"]


class Grid:
    """Cell geometry for a search radius; every level has cells of a ``SPLIT``-th of the side before.

    ``side`` is the side of a cell in search radii: a search circle touches fewer of larger cells.
    """

    def __init__(self, max_km: float, radius_km: float = EARTH_RADIUS_KM, side: float = 1.0):
        self.max_km = max_km
        self.radius_km = radius_km
        self.reach = angular_radius_deg(max_km, radius_km)
        # cell sides at least the search radius that divide the latitude and longitude ranges
        # exactly, so that cell indices wrap cleanly at ±180°
        size = max(self.reach * side, 0.01)
        self.n_lat = max(1, int(180.0 // size))
        self.n_lon = max(1, int(360.0 // size))
        self.lat_cell = 180.0 / self.n_lat
        self.lon_cell = 360.0 / self.n_lon

    def lat_index(self, lat: Column, level: int = 0) -> Column:
        parts = SPLIT ** level
        i = F.floor((lat + F.lit(90.0)) / F.lit(self.lat_cell / parts))
        return F.least(F.greatest(i, F.lit(0)), F.lit(self.n_lat * parts - 1)).cast("int")

    def lon_index(self, lon: Column, level: int = 0) -> Column:
        parts = SPLIT ** level
        return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(self.lon_cell / parts)), F.lit(self.n_lon * parts)).cast("int")

    def touched_cells(self, rows: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """``rows`` once for each cell (cell_lat, cell_lon) that the search circle around (lat, lon) touches."""
        lat, lon = F.col(lat), F.col(lon)
        reach = F.lit(self.reach)
        polar = (F.abs(lat) + reach) >= F.lit(90.0)
        half_width = F.degrees(F.asin(F.least(
            F.lit(1.0), F.lit(math.sin(math.radians(self.reach))) / F.cos(F.radians(lat)))))
        half_width = half_width * F.lit(1 + 1e-9) + F.lit(1e-9)
        j0 = F.floor((lon - half_width + F.lit(180.0)) / F.lit(self.lon_cell))
        j1 = F.floor((lon + half_width + F.lit(180.0)) / F.lit(self.lon_cell))
        all_lon = polar | ((j1 - j0 + 1) >= F.lit(self.n_lon))
        lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(self.n_lon - 1))).otherwise(
            F.transform(F.sequence(j0.cast("int"), j1.cast("int")), lambda j: F.pmod(j, F.lit(self.n_lon))))
        lat_cells = F.sequence(self.lat_index(lat - reach), self.lat_index(lat + reach))
        return (rows.select("*", lat_cells.alias("_is"), F.array_distinct(lon_cells).alias("_js"))
                .withColumn("cell_lat", F.explode("_is")).withColumn("cell_lon", F.explode("_js")).drop("_is", "_js"))

    def split_cells(self, dense: DataFrame, level: int) -> DataFrame:
        """The places of cells of the level above, dealt to the cells of ``level`` in which they can be nearest.

        In each cell all places are compared with the one nearest to its centre. The points nearer to that
        place than to another form a hemisphere; if it holds the cell's corners it holds the whole cell,
        and the other place is nobody's nearest there.
        """
        lat_cell, lon_cell = self.lat_cell / SPLIT ** level, self.lon_cell / SPLIT ** level
        steps = F.array(*[F.lit(k) for k in range(SPLIT)])
        rows = dense.withColumn("_i", F.explode(steps)).withColumn("_j", F.explode(steps)).select(
            (F.col("cell_lat") * SPLIT + F.col("_i")).alias("cell_lat"),
            (F.col("cell_lon") * SPLIT + F.col("_j")).alias("cell_lon"), "p", "size")
        south, west = F.col("cell_lat") * lat_cell - 90.0, F.col("cell_lon") * lon_cell - 180.0
        middle = haversine_km(south + lat_cell / 2, west + lon_cell / 2, F.col("p.lat"), F.col("p.lon"), self.radius_km)
        central = rows.groupBy("cell_lat", "cell_lon").agg(F.min_by(F.struct("p.lat", "p.lon"), middle).alias("_q"))

        # a great circle between two points of a parallel runs on its polar side, so the corners of the side
        # towards the equator are moved until the circle between them leaves no part of the cell out
        def outward(lat: Column) -> Column:
            return F.degrees(F.atan(F.tan(F.radians(lat)) * math.cos(math.radians(lon_cell / 2))))

        north = south + lat_cell
        sides = [F.when(south > 0, outward(south)).otherwise(south), F.when(north < 0, outward(north)).otherwise(north)]
        nearer = F.lit(False)
        for lat in sides:
            for lon in (west, west + lon_cell):
                nearer = nearer | (haversine_km(lat, lon, F.col("p.lat"), F.col("p.lon"), self.radius_km)
                                   <= haversine_km(lat, lon, F.col("_q.lat"), F.col("_q.lon"), self.radius_km) + 1e-6)
        return rows.join(central, ["cell_lat", "cell_lon"]).where(nearer).select("cell_lat", "cell_lon", "p", "size")


class PlaceIndex(NamedTuple):
    """Where to look for a coordinate's nearest place: ``cells`` (_level, cell_lat, cell_lon, candidates),
    and for each level the cells that were ``split``, whose points look in the next level."""

    grid: Grid
    cells: DataFrame
    split: list[DataFrame]


def _candidates(rows: DataFrame, level: int) -> DataFrame:
    return rows.groupBy(F.lit(level).alias("_level"), "cell_lat", "cell_lon").agg(F.collect_list("p").alias("candidates"))


def place_index(places: DataFrame, max_km: float = DEFAULT_MAX_KM, store: bool = False) -> PlaceIndex:
    """The gazetteer's cells; ``store`` writes them as a table, for jobs that look up many batches."""
    grid = Grid(max_km)
    names = [F.col(c).cast("string").alias(c) if c in places.columns else F.lit(None).cast("string").alias(c)
             for c in NAME_LEVELS]
    usable = places.where("lat is not null and lon is not null and not isnan(lat) and not isnan(lon)")
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in names), F.lit(64))
    rows = grid.touched_cells(usable.select("lat", "lon", F.struct("place_id", "lat", "lon", *names).alias("p"), size.alias("size")))

    def per_cell(rows: DataFrame) -> DataFrame:
        return rows.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"))

    most, total = per_cell(rows).agg(F.coalesce(F.max("n"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()

    split, level, done = [], 0, []
    if most > MAX_CANDIDATES:
        # of places at one spot only the lowest id can be chosen
        rows = rows.groupBy("cell_lat", "cell_lon", "p.lat", "p.lon").agg(
            F.min_by("p", "p.place_id").alias("p"), F.min_by("size", "p.place_id").alias("size"))
        rows = materialize(rows.select("cell_lat", "cell_lon", "p", "size"), "place_cells")
        total = 0
        while True:
            sizes = per_cell(rows)
            full = sizes.where(F.col("n") > MAX_CANDIDATES).select("cell_lat", "cell_lon")
            n_full, small, everything = sizes.agg(
                F.count_if(F.col("n") > MAX_CANDIDATES), F.sum(F.when(F.col("n") <= MAX_CANDIDATES, F.col("bytes"))),
                F.sum("bytes")).first()
            if not n_full or level == MAX_LEVEL:
                total += everything or 0
                break
            total += small or 0
            done.append(_candidates(rows.join(full, ["cell_lat", "cell_lon"], "left_anti"), level))
            split.append(F.broadcast(full) if n_full * 16 <= BROADCAST_BYTES else full)
            level += 1
            rows = materialize(grid.split_cells(rows.join(full, ["cell_lat", "cell_lon"]), level), "place_cells")
    cells = _candidates(rows, level)
    for finished in done:
        cells = cells.unionByName(finished)
    if store or split:
        cells = materialize(cells, "place_candidates")
    return PlaceIndex(grid, F.broadcast(cells) if total <= BROADCAST_BYTES else cells, split)


def attach_nearest(readings: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM,
                   lat_col: str = "Latitude", lon_col: str = "Longitude", out: str = "nearest",
                   index: PlaceIndex | None = None) -> DataFrame:
    """Add struct column ``out`` (place_id, distance_km, city, town, village, county) for the
    nearest place within ``max_km`` of each row's valid coordinates; null when none or invalid."""
    index = index or place_index(places, max_km)
    grid = index.grid
    lat, lon = F.col(lat_col), F.col(lon_col)
    joined = readings.withColumn("_valid", valid_coordinates(lat, lon)).withColumns({
        "_level": F.lit(0), "cell_lat": F.when(F.col("_valid"), grid.lat_index(lat)),
        "cell_lon": F.when(F.col("_valid"), grid.lon_index(lon))})
    for level, split in enumerate(index.split, start=1):
        # a cell of an earlier level never matches: its level says that the search has ended there
        marked = split.select(F.lit(level - 1).alias("_level"), "cell_lat", "cell_lon", F.lit(True).alias("_split"))
        joined = joined.join(marked, ["_level", "cell_lat", "cell_lon"], "left").withColumns({
            "_level": F.when(F.col("_split"), F.lit(level)).otherwise(F.col("_level")),
            "cell_lat": F.when(F.col("_split"), grid.lat_index(lat, level)).otherwise(F.col("cell_lat")),
            "cell_lon": F.when(F.col("_split"), grid.lon_index(lon, level)).otherwise(F.col("cell_lon"))}).drop("_split")
    joined = joined.join(index.cells, ["_level", "cell_lat", "cell_lon"], "left")
    lat_r, cos_lat = F.radians(lat), F.cos(F.radians(lat))
    lon_r = F.radians(lon)

    def distance(p):
        plat = F.radians(p["lat"])
        a = (F.pow(F.sin((plat - lat_r) / 2), 2)
             + cos_lat * F.cos(plat) * F.pow(F.sin((F.radians(p["lon"]) - lon_r) / 2), 2))
        return F.lit(2.0 * grid.radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))

    # distances are computed once per candidate; the two picks below read the stored array
    scored = F.filter(
        F.transform(F.coalesce(F.col("candidates"), F.array()),
                    lambda p: F.struct(distance(p).alias("d"), p.alias("p"))),
        lambda c: c["d"] <= F.lit(max_km))
    joined = joined.withColumn("_scored", F.when(F.col("_valid"), scored))
    joined = joined.withColumn("_dmin", F.array_min(F.transform("_scored", lambda c: c["d"])))
    ties = F.filter("_scored", lambda c: c["d"] < F.col("_dmin") + F.lit(TIE_KM))
    best = F.array_min(F.transform(ties, lambda c: F.struct(
        c["p"]["place_id"].alias("place_id"), c["d"].alias("distance_km"),
        *[c["p"][n].alias(n) for n in NAME_LEVELS])))
    return joined.withColumn(out, best).drop(
        "_level", "cell_lat", "cell_lon", "candidates", "_valid", "_scored", "_dmin")


def nearest_place(telemetry: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    """One row per distinct valid (Latitude, Longitude): the nearest place within ``max_km``."""
    coords = telemetry.select("Latitude", "Longitude").where(
        valid_coordinates("Latitude", "Longitude")).distinct()
    return attach_nearest(coords, places, max_km).select(
        "Latitude", "Longitude", F.col("nearest.place_id").alias("place_id"),
        F.col("nearest.distance_km").alias("distance_km"))


def region_label(lat, lon) -> Column:
    """'Region (LAT, LON)': each coordinate to one decimal from its exact binary value, ties to even."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.format_string("Region (%.1f, %.1f)", round_half_even_exact(lat, 1), round_half_even_exact(lon, 1))


def city_label(nearest: Column, lat, lon) -> Column:
    """The label rules: first matching rule wins."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    name = first_name(*[nearest[n] for n in NAME_LEVELS])
    return (
        F.when(~valid_coordinates(lat, lon), F.lit(LOOKUP_ERROR))
        .when(nearest.isNull(), F.lit(NOT_FOUND))
        .when(name.isNull(), F.lit(UNKNOWN))
        .when(is_ascii(name), name)
        .otherwise(region_label(lat, lon))
    )


def label_readings(telemetry: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM,
                   keep_nearest: bool = False) -> DataFrame:
    """Every reading with its ``City`` label (never null); the row's other columns are kept."""
    with_nearest = attach_nearest(spread(telemetry), places, max_km)
    labelled = with_nearest.withColumn("City", city_label(F.col("nearest"), "Latitude", "Longitude"))
    return labelled if keep_nearest else labelled.drop("nearest")


def reverse_geocode(telemetry: DataFrame, places: DataFrame, max_km: float = DEFAULT_MAX_KM) -> DataFrame:
    return label_readings(telemetry.select("seq", "Latitude", "Longitude"), places, max_km).select("seq", "City")


def label_kind() -> Column:
    c = F.col("City")
    return (F.when(c == LOOKUP_ERROR, "lookup_error").when(c == NOT_FOUND, "not_found")
            .when(c == UNKNOWN, "unknown").when(c.startswith("Region ("), "region").otherwise("name"))


def geocode_label_counts(labelled: DataFrame, nearest_col: str = "nearest") -> DataFrame:
    """Readings per kind of label. A name that merely looks like 'Region (...)' is told apart by
    re-deriving the kind from the rule that produced it."""
    n = F.col(nearest_col)
    name = first_name(*[n[c] for c in NAME_LEVELS])
    kind = (F.when(~valid_coordinates("Latitude", "Longitude"), "lookup_error")
            .when(n.isNull(), "not_found").when(name.isNull(), "unknown")
            .when(is_ascii(name), "name").otherwise("region"))
    return labelled.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("readings"))
