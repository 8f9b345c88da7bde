"""Graph algorithms over zones and routes: PageRank, shortest paths and flow estimation.

Rides are aggregated to routes once, and all later steps operate on the routes. Iterative
algorithms truncate their lineage using the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import has_route
from cabflow.functions.times import local_day
from cabflow.operators.sizing import fits_broadcast, join_lookup
from cabflow.operators.travel_times import filter_valid_durations
from cabflow.schemas import DROPOFF_ZONE, PICKUP_ZONE, ROUTE
from cabflow.sources.filesystem import materialize

# Outside the 32-bit range, so it can't collide with a zone ID.
_TELEPORT_NODE = 1 << 32
_ITERATIONS_PER_CHECK = 12
_SWEEPS_PER_CHECKPOINT = 4


def zone_rank(
    rides: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each zone's PageRank, weighting routes by ride count.

    Converges when no score's relative change exceeds ``tolerance`` over 12 iterations.
    """
    counts = rides.filter(has_route()).groupBy(*ROUTE).agg(F.count("*").alias("rides"))
    routes = materialize(counts)
    endpoints = routes.unpivot("rides", list(ROUTE), "end", "location_id")
    zones = endpoints.groupBy("location_id").agg(
        *(
            F.sum(F.when(F.col("end") == zone_col, F.col("rides")).otherwise(0)).alias(
                name
            )
            for zone_col, name in (
                (PICKUP_ZONE, "rides_out"),
                (DROPOFF_ZONE, "rides_in"),
            )
        )
    )
    edges = materialize(_compute_transition_probabilities(routes, zones, damping))
    # An edge table too large to broadcast is shuffled once, and iterations reuse that shuffle.
    edges = F.broadcast(edges) if fits_broadcast(edges) else edges
    scores = zones.selectExpr("bigint(location_id) AS node", "1d AS score")
    new_score = F.sum(F.col("score") * F.col("chance")).alias("score")
    while True:
        prev_scores = scores.withColumnRenamed("score", "before")
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = (
                scores.join(edges, "node")
                .groupBy(F.col("target").alias("node"))
                .agg(new_score)
            )
        scores = materialize(scores)
        exceeds_tolerance = F.abs(F.col("score") - F.col("before")) > tolerance * F.col(
            "score"
        )
        if scores.join(prev_scores, "node").filter(exceeds_tolerance).isEmpty():
            break
    total_score = (
        scores.filter(F.col("node") != _TELEPORT_NODE).select(F.sum("score")).scalar()
    )
    return zones.join(scores, F.col("location_id") == F.col("node")).select(
        "location_id",
        (F.col("score") / total_score).alias("score"),
        "rides_out",
        "rides_in",
    )


def _compute_transition_probabilities(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Compute the probability of each transition from ``node`` to ``target``.

    Random jumps go through a teleport node that links uniformly to all zones. This preserves the
    zones' relative scores and avoids a global sum per iteration. The node's self-loop prevents
    oscillation when most zones are dangling nodes (have no pickups).
    """
    self_loop_prob = 0.25
    zone = F.col("location_id")
    teleport = F.lit(_TELEPORT_NODE)
    edge_weight = F.col("rides") / F.sum("rides").over(Window.partitionBy(PICKUP_ZONE))
    teleport_prob = F.when(F.col("rides_out") > 0, 1 - damping).otherwise(1.0)
    return (
        routes.select(*ROUTE, damping * edge_weight)
        .union(zones.select(zone, teleport, teleport_prob))
        .union(
            zones.select(
                teleport, zone, F.lit((1 - self_loop_prob) / max(zones.count(), 1))
            )
        )
        .union(zones.limit(1).select(teleport, teleport, F.lit(self_loop_prob)))
        .toDF("node", "target", "chance")
    )


def find_fastest_paths(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between connected zones by travel time.

    Each route with at least ``min_rides`` is an edge weighted by mean duration. Each iteration
    prepends an edge to only the paths improved by the previous iteration, until none improves.
    """
    path_keys = ["from_zone", "to_zone"]
    edges = materialize(
        filter_valid_durations(rides)
        .filter(F.col(PICKUP_ZONE) != F.col(DROPOFF_ZONE))
        .groupBy(
            F.col(PICKUP_ZONE).alias("from_zone"),
            F.col(DROPOFF_ZONE).alias("next_zone"),
        )
        .agg(F.avg("duration").alias("link_sec"), F.count("*").alias("rides"))
        .filter(F.col("rides") >= min_rides)
        .drop("rides")
    )
    paths = frontier = edges.select(
        "from_zone",
        F.col("next_zone").alias("to_zone"),
        F.col("link_sec").alias("best_sec"),
        F.col("link_sec").alias("direct_sec"),
        "next_zone",
    )
    while not frontier.isEmpty():
        # The join fans out, so repartition across all cores even when the input is small.
        suffixes = frontier.select(
            F.col("from_zone").alias("next_zone"), "to_zone", "best_sec"
        )
        suffixes = suffixes.repartition(
            rides.sparkSession.sparkContext.defaultParallelism, "to_zone"
        )
        candidates = (
            join_lookup(suffixes, edges, ["next_zone"])
            .filter(F.col("from_zone") != F.col("to_zone"))
            .select(
                *path_keys,
                (F.col("link_sec") + F.col("best_sec")).alias("best_sec"),
                "next_zone"
            )
        )
        merged = materialize(
            paths.withColumn("before_sec", F.col("best_sec"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(path_keys)
            .agg(
                F.min("best_sec").alias("best_sec"),
                F.min("direct_sec").alias("direct_sec"),
                F.min_by("next_zone", "best_sec").alias("next_zone"),
                F.min("before_sec").alias("before_sec"),
            )
        )
        paths = merged.drop("before_sec")
        frontier = merged.filter(~F.col("best_sec").eqNullSafe(F.col("before_sec")))
    return paths


def estimate_zone_flows(rides: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Estimate daily origin-destination flows from daily zone totals and overall route counts.

    Uses iterative proportional fitting: each iteration scales routes to match the day's pickups per
    zone, then its dropoffs per zone. An estimate is the route's baseline count times a pickup and a
    dropoff factor, so only these factors, one per day and zone, are carried between iterations.
    """
    day_col = "received_day"
    daily_counts = materialize(
        rides.filter(has_route())
        .groupBy(local_day("received_at").alias(day_col), *ROUTE)
        .agg(F.count("*").alias("actual_trips"))
    )

    def sum_trips(keys: tuple[str, ...], output_col: str) -> DataFrame:
        return materialize(
            daily_counts.groupBy(*keys).agg(F.sum("actual_trips").alias(output_col))
        )

    baseline = sum_trips(ROUTE, "usual")
    marginals = {
        zone_col: sum_trips((day_col, zone_col), "wanted") for zone_col in ROUTE
    }

    def fit_factors(
        zone_col: str, other_zone_col: str, other_factors: DataFrame
    ) -> DataFrame:
        """Fit scaling factors to the ``zone_col`` marginals, given the other endpoint's factors."""
        flows = join_lookup(other_factors, baseline, [other_zone_col])
        weighted_total = F.sum(F.col("factor") * F.col("usual"))
        return (
            flows.unionByName(marginals[zone_col], allowMissingColumns=True)
            .groupBy(day_col, zone_col)
            .agg((F.sum("wanted") / weighted_total).alias("factor"))
            .dropna(subset="factor")
        )

    dropoff_factors = marginals[DROPOFF_ZONE].select(
        day_col, DROPOFF_ZONE, F.lit(1.0).alias("factor")
    )
    pickup_factors = marginals[PICKUP_ZONE].select(
        day_col, PICKUP_ZONE, F.lit(1.0).alias("factor")
    )
    for remaining_iterations in reversed(range(num_iterations)):
        pickup_factors = fit_factors(PICKUP_ZONE, DROPOFF_ZONE, dropoff_factors)
        if remaining_iterations % _SWEEPS_PER_CHECKPOINT == 0:
            pickup_factors = materialize(pickup_factors)
        dropoff_factors = fit_factors(DROPOFF_ZONE, PICKUP_ZONE, pickup_factors)

    flows = join_lookup(
        pickup_factors.withColumnRenamed("factor", "leaving"), baseline, [PICKUP_ZONE]
    )
    estimate = (F.col("leaving") * F.col("usual") * F.col("factor")).alias(
        "estimated_trips"
    )
    return (
        flows.join(dropoff_factors, [day_col, DROPOFF_ZONE])
        .join(daily_counts, [day_col, *ROUTE], "left")
        .fillna(0, ["actual_trips"])
        .select(day_col, *ROUTE, estimate, "actual_trips")
    )
