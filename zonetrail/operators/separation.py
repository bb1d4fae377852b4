"""Shortest path lengths, up to four hops, between given pairs in a graph with high-degree hubs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetrail.operators.events import PAIR_KEY
from zonetrail.operators.frames import union_all
from zonetrail.operators.pairs import expand_smaller_item_set, find_shared_items
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

MAX_HOPS = 4


def compute_hop_distances(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each pair's shortest path length as ``hops``, or null if none is within ``MAX_HOPS``.

    ``pairs`` must be materialised and distinct; ``edges`` comes from ``build_undirected_edges``.

    The search is bidirectional and drops each pair as soon as it is resolved. A frontier row holds
    two endpoints that remain to be connected. It resolves if they have a common neighbour, which
    is checked once even if many pairs share those endpoints. Otherwise the lower-degree endpoint
    advances one hop, so a hub is expanded only when the other endpoint is a larger hub.
    """
    neighbours = edges.toDF("user_id", "next")
    endpoints = pairs.select(*PAIR_KEY, F.struct(*PAIR_KEY).alias("pair"))
    resolved_by_hop = [
        endpoints.join(edges.toDF(*PAIR_KEY), PAIR_KEY, "left_semi").select("pair")
    ]
    frontier = endpoints.join(edges.toDF(*PAIR_KEY), PAIR_KEY, "left_anti")
    while len(resolved_by_hop) < MAX_HOPS:
        frontier, frontier_size = materialise_and_aggregate(frontier, F.count("*"))
        if not frontier_size:
            break
        common_neighbours = find_shared_items(
            frontier.select(*PAIR_KEY).distinct(), neighbours, "next"
        )
        connected = salted_join(
            frontier, common_neighbours.select(*PAIR_KEY).distinct(), PAIR_KEY
        )
        resolved_by_hop.append(materialise(connected.select("pair").distinct()))
        if len(resolved_by_hop) < MAX_HOPS:
            frontier = _advance_frontier(
                salted_join(frontier, resolved_by_hop[-1], ["pair"], "left_anti"),
                neighbours,
            )
    distances = (
        df.select("pair.*", F.lit(hops).alias("hops"))
        for hops, df in enumerate(resolved_by_hop, 1)
    )
    return pairs.join(union_all(distances), PAIR_KEY, "left")


def _advance_frontier(frontier: DataFrame, neighbours: DataFrame) -> DataFrame:
    expanded = expand_smaller_item_set(frontier, neighbours, "next")
    endpoints = F.least("next", "other_user"), F.greatest("next", "other_user")
    return expanded.select(*endpoints, "pair").toDF(*PAIR_KEY, "pair").distinct()
