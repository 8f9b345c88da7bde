"""Community detection for service areas: groups of zones within which rides tend to stay.

Uses greedy modularity optimization, initialized from the districts. The graph is an adjacency list
with one row per zone and its edges in ``ties``. Edge weights are normalized by the total number of
ride endpoints. A zone's ``degree`` is the sum of its edge weights, and a community's ``volume`` is
the sum of its zones' degrees. Each iteration applies many non-conflicting moves in parallel, and
only the results of emptiness checks are returned to the driver.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.sizing import join_lookup
from cabflow.operators.zones import with_zone
from cabflow.schemas import DROPOFF_ZONE, PICKUP_ZONE, ROUTE
from cabflow.sources.filesystem import materialize

_ZONE_COLUMNS = ("location_id", "ride_count", "degree", "ties")


def detect_zone_communities(
    rides: DataFrame, zones: DataFrame, min_gain: float = 0.00099
) -> DataFrame:
    """Group zones until no zone move or community merge raises modularity by more than ``min_gain``.

    Each community is labelled with its smallest zone id.
    """
    singleton_key = F.when(F.col("district").isNull(), F.col("location_id"))
    initial_community = F.min("location_id").over(
        Window.partitionBy("district", singleton_key)
    )
    graph = with_zone(_build_zone_graph(rides), zones, "location_id", ["district"])
    members = _find_best_moves(graph.withColumn("community", initial_community))
    while True:
        # Move zones first, because no later step can split communities that were merged too early.
        while not members.filter(F.col("gain") > min_gain).isEmpty():
            members = _find_best_moves(_move_zones(members))
        merges = materialize(_find_merges(members, min_gain))
        if merges.isEmpty():
            break
        merged = join_lookup(
            members, merges, ["community"], "left", spread_by=["location_id"]
        )
        members = _find_best_moves(
            merged.withColumn("community", F.coalesce("into", "community"))
        )

    min_zone_id = F.min("location_id").over(Window.partitionBy("community"))
    return members.select("location_id", min_zone_id.alias("community"), "ride_count")


def _build_zone_graph(rides: DataFrame) -> DataFrame:
    """Build the weighted, undirected adjacency list of zones connected by rides, without self-loops."""
    pairs = (
        rides.filter(F.col(PICKUP_ZONE) != F.col(DROPOFF_ZONE))
        .groupBy(F.least(*ROUTE).alias("low"), F.greatest(*ROUTE).alias("high"))
        .agg(F.count("*").alias("rides"))
    )
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "location_id", "neighbour"
    )
    edges = materialize(pairs).select(both_directions, "rides")
    weighted = edges.withColumn(
        "weight", F.col("rides") / edges.select(F.sum("rides")).scalar()
    )
    return weighted.groupBy("location_id").agg(
        F.sum("rides").alias("ride_count"),
        F.sum("weight").alias("degree"),
        F.collect_list(F.struct("neighbour", "weight")).alias("ties"),
    )


def _with_neighbours(zones: DataFrame, *fields: str) -> DataFrame:
    """Add ``neighbours``: each edge's ``weight`` and the given ``fields`` of the adjacent zone."""
    self_loop = F.struct(
        F.col("location_id").alias("neighbour"), F.lit(0.0).alias("weight")
    )
    edges = zones.select("*", F.inline(F.concat("ties", F.array(self_loop))))
    is_self_loop = F.col("neighbour") == F.col("location_id")
    aggregated = edges.groupBy("neighbour").agg(
        F.any_value(F.when(is_self_loop, F.struct(*zones.columns)), True).alias("own"),
        F.collect_list(F.when(~is_self_loop, F.struct("weight", *fields))).alias(
            "neighbours"
        ),
    )
    return aggregated.select("own.*", F.sort_array("neighbours").alias("neighbours"))


def _sum_over_neighbours(term_fn: Callable[[Column], Column]) -> Column:
    """Sum ``term_fn`` over a zone's neighbours, skipping nulls."""
    zero = F.lit(0.0)
    return F.aggregate(
        "neighbours", zero, lambda acc, edge: acc + F.coalesce(term_fn(edge), zero)
    )


def _find_best_moves(zones: DataFrame) -> DataFrame:
    """Materialize each zone's ``links`` to other communities and its best move's ``target`` and ``gain``."""
    volume = F.sum("degree").over(Window.partitionBy("community")).alias("volume")
    enriched = _with_neighbours(
        zones.select(*_ZONE_COLUMNS, "community", volume), "community", "volume"
    )
    degree = F.col("degree")

    def sum_weights_to(community: Column) -> Column:
        return _sum_over_neighbours(
            lambda edge: F.when(edge["community"] == community, edge["weight"])
        )

    def build_link(community: Column) -> Column:
        """Build a link whose ``pull`` is the edge weight to the community minus the expected weight."""
        weight = sum_weights_to(community["community"])
        excess_weight = weight - degree * community["volume"]
        return F.struct(
            excess_weight.alias("pull"),
            community.alias("group"),
            weight.alias("weight"),
        )

    communities = F.array_distinct(
        F.transform("neighbours", lambda edge: edge.dropFields("weight"))
    )
    candidates = F.filter(
        communities, lambda community: community["community"] != F.col("community")
    )
    links = F.transform(candidates, build_link)
    current_excess = sum_weights_to(F.col("community")) - degree * (
        F.col("volume") - degree
    )
    best_link = F.array_max("links")
    moves = {
        "target": best_link["group"]["community"],
        "gain": 2 * (best_link["pull"] - current_excess),
    }
    return materialize(
        enriched.withColumn("links", links).withColumns(moves).drop("neighbours")
    )


def _move_zones(members: DataFrame) -> DataFrame:
    """Move every zone whose modularity gain exceeds the worst-case penalty from higher-ranked moves.

    Two moves from or to the same community are penalized by how far the zones' expected edge weight
    exceeds the actual one. A move into a community that another zone leaves is penalized by how far
    the actual weight exceeds the expected one. The top-ranked move has no penalty, so each iteration
    gains at least as much as that move alone would.
    """

    def sum_higher_ranked_degrees(partition_col: str) -> Column:
        rank_window = Window.partitionBy(partition_col).orderBy(
            F.desc("gain"), F.desc("location_id")
        )
        return F.sum("degree").over(rank_window) - F.col("degree")

    def compute_edge_penalty(neighbour: Column) -> Column:
        def matches(zone_col: str, neighbour_field: str) -> Column:
            return neighbour[neighbour_field].eqNullSafe(F.col(zone_col)).cast("int")

        same_direction = matches("community", "community") + matches("target", "target")
        opposite_direction = matches("community", "target") + matches(
            "target", "community"
        )
        capped_weight = F.least(
            neighbour["weight"], neighbour["degree"] * F.col("degree")
        )
        penalty = (
            opposite_direction * (neighbour["weight"] - capped_weight)
            - same_direction * capped_weight
        )
        return F.when(neighbour["merit"] > F.col("merit"), penalty)

    degree_penalty = F.col("degree") * (
        sum_higher_ranked_degrees("community") + sum_higher_ranked_degrees("target")
    )
    ranked = members.withColumns(
        {"crowding": degree_penalty, "merit": F.struct("gain", "location_id")}
    )
    enriched = _with_neighbours(ranked, "community", "target", "degree", "merit")
    is_safe = F.col("gain") > 2 * (
        F.col("crowding") + _sum_over_neighbours(compute_edge_penalty)
    )
    community = F.when(is_safe, F.col("target")).otherwise(F.col("community"))
    return enriched.withColumn("community", community)


def _find_merges(members: DataFrame, min_gain: float) -> DataFrame:
    """Return the (``community``, ``into``) pairs that are each other's best merge candidate."""
    pair_cols = ("community", "partner")
    gain = 2 * (F.sum("weight") - F.max("volume") * F.max("group.volume"))
    candidate = F.struct(
        # Round so that both communities rank a candidate equally, regardless of summation order.
        F.round("gain", 10).alias("gain"),
        F.greatest(*pair_cols).alias("community"),
        F.least(*pair_cols).alias("into"),
    )
    return (
        members.select("community", "volume", F.inline("links"))
        .groupBy("community", F.col("group.community").alias("partner"))
        .agg(gain.alias("gain"))
        .filter(F.col("gain") > min_gain)
        .groupBy("community")
        .agg(F.max(candidate).alias("offer"))
        .groupBy("offer.community", "offer.into")
        .count()
        .filter("count = 2")
    )
