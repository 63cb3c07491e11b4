"""The fleet's movement between place labels: stays, transitions, hub scores and route networks.

Stays (sessions) are maximal runs of one asset's consecutive readings, in seq order, with the same
label. The transition network has an edge for every change of label between consecutive readings
of an asset. Hub scores are weighted PageRank and route networks are connected components, both
computed by iterating joins and aggregations over written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.components import connected_components
from fleetscope.operators.sequence import seq_bucket, with_last_non_null, with_previous

DAMPING = 0.85


def _label_changes(labelled: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    rows = labelled.select("seq", "Asset_ID", "City", *extra).where(F.col("Asset_ID").isNotNull())
    rows = with_previous(rows, ["Asset_ID"], ["seq"], ["City"], seq_bucket("seq"))
    return rows.withColumn("_starts", F.col("prev_City").isNull() | (F.col("prev_City") != F.col("City")))


def place_dwell_sessions(labelled: DataFrame) -> DataFrame:
    rows = _label_changes(labelled).withColumn("_start_seq", F.when(F.col("_starts"), F.col("seq")))
    rows = with_last_non_null(rows, ["Asset_ID"], ["seq"], "_start_seq", seq_bucket("seq"), "first_seq")
    return rows.groupBy("Asset_ID", "first_seq").agg(
        F.max("seq").alias("last_seq"), F.first("City").alias("City"),
        F.count(F.lit(1)).alias("readings")).select("Asset_ID", "first_seq", "last_seq", "City", "readings")


def place_transition_counts(labelled: DataFrame) -> DataFrame:
    """One edge per change of label between consecutive readings of an asset."""
    rows = _label_changes(labelled).where(F.col("_starts") & F.col("prev_City").isNotNull())
    return rows.groupBy(F.col("prev_City").alias("from_city"), F.col("City").alias("to_city")).agg(
        F.count(F.lit(1)).alias("transitions"))


def place_hub_rank(transitions: DataFrame, damping: float = DAMPING, relative_error: float = 1e-5,
                   unroll: int = 10, work_dir: str | None = None) -> DataFrame:
    """Weighted PageRank with the mass of nodes without outgoing edges spread evenly; scores sum
    to 1.

    When dangling mass is spread like the teleport term, the scores are the L1-normalised fixed
    point of y = (1 - d)/N + d * A y, where A carries only the real edges (Langville and Meyer,
    "Deeper Inside PageRank", 2004). Each step of that iteration is one join and one aggregation and
    needs no global sum, so ``unroll`` steps form one linear plan, written as a table to cut the
    lineage. Iteration stops once the last step's largest change bounds the remaining error below
    ``relative_error`` of the smallest possible score. Every step shrinks the change by at least the
    damping factor, so the number of steps does not grow with the network.
    """
    from fleetscope.session import run_dir
    spark = transitions.sparkSession
    work = work_dir or run_dir(spark, "hub_rank")
    edges = transitions.select(F.col("from_city").alias("src"), F.col("to_city").alias("dst"),
                               F.col("transitions").cast("double").alias("w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")) \
        .write.mode("overwrite").parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    nodes = edges.select(F.col("src").alias("City")).union(edges.select(F.col("dst").alias("City"))).distinct()
    nodes.write.mode("overwrite").parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("City", F.lit(None).cast("double").alias("score"))
    base = (1 - damping) / n
    tolerance = relative_error * base * (1 - damping) / damping

    zeros = nodes.select("City", F.lit(0.0).alias("_in"))

    def step(y: DataFrame) -> DataFrame:
        ranks = y.select(F.col("City").alias("src"), "y")
        flow = edges.join(ranks, "src").select(F.col("dst").alias("City"), (F.col("y") * F.col("p")).alias("_in"))
        return flow.unionByName(zeros).groupBy("City").agg(
            (F.lit(base) + F.lit(damping) * F.sum("_in")).alias("y"))

    y = nodes.select("City", F.lit(1.0 / n).alias("y"))
    block = 0
    while True:
        current = y
        for _ in range(unroll - 1):
            current = step(current)
        last = step(current).join(current.select("City", F.col("y").alias("_prev")), "City")
        path = f"{work}/y-{block}"
        last.write.mode("overwrite").parquet(path)
        y = spark.read.parquet(path)
        block += 1
        delta = y.agg(F.max(F.abs(F.col("y") - F.col("_prev")))).first()[0]
        y = y.select("City", "y")
        if delta is not None and delta <= tolerance:
            break
    total = y.agg(F.sum("y").alias("_t")).withColumn("_k", F.lit(0))
    # one-row total: a bounded broadcast
    return y.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k").select(
        "City", (F.col("y") / F.col("_t")).alias("score"))


def place_route_components(transitions: DataFrame) -> DataFrame:
    """Connected components of the undirected transition graph; each label gets the smallest label
    (code-point order) of its component."""
    edges = transitions.select(F.col("from_city").alias("a"), F.col("to_city").alias("b"))
    return connected_components(edges).select(F.col("node").alias("City"), "component")


def asset_dwell_time_by_place(labelled: DataFrame) -> DataFrame:
    """Per asset and label: the number of stays, their readings, and the seconds spent, a stay
    lasting from its first to its last reading's Timestamp (readings without one are skipped)."""
    rows = _label_changes(labelled, ("Timestamp",)).withColumn(
        "_start_seq", F.when(F.col("_starts"), F.col("seq")))
    rows = with_last_non_null(rows, ["Asset_ID"], ["seq"], "_start_seq", seq_bucket("seq"), "first_seq")
    stays = rows.groupBy("Asset_ID", "first_seq").agg(
        F.first("City").alias("City"), F.count(F.lit(1)).alias("readings"),
        (F.unix_seconds(F.max("Timestamp")) - F.unix_seconds(F.min("Timestamp"))).alias("_seconds"))
    return stays.groupBy("Asset_ID", "City").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("readings").alias("readings"),
        F.coalesce(F.sum("_seconds"), F.lit(0)).cast("long").alias("dwell_seconds"))


def transition_delay_rates(labelled: DataFrame) -> DataFrame:
    """Per route (from_city, to_city): transitions, and how many of the readings that open the new
    stay were delayed, as a share of those with a delay flag."""
    rows = labelled.select("seq", "Asset_ID", "City", "Logistics_Delay").where(F.col("Asset_ID").isNotNull())
    rows = with_previous(rows, ["Asset_ID"], ["seq"], ["City"], seq_bucket("seq"))
    moves = rows.where(F.col("prev_City").isNotNull() & (F.col("prev_City") != F.col("City")))
    return moves.groupBy(F.col("prev_City").alias("from_city"), F.col("City").alias("to_city")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.coalesce(F.col("Logistics_Delay") == 1, F.lit(False))).alias("delayed"),
        F.count("Logistics_Delay").alias("_flagged")).select(
        "from_city", "to_city", "transitions", "delayed",
        F.when(F.col("_flagged") > 0, F.col("delayed") / F.col("_flagged")).alias("delay_rate"))
