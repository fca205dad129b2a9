"""Connected components by randomised local contraction (Łącki, Mirrokni and Włodarczyk 2018).

Each iteration merges every node into the lowest-hash node within two hops and drops the resulting
self-loops. A star of any size takes one iteration. The graph shrinks by a constant factor per iteration
regardless of its shape, so a chain of a million nodes takes about a dozen progressively smaller iterations,
where label propagation would take a million over the full graph.
"""

from itertools import count

from pyspark.sql import DataFrame

from martwright.functions.expressions import aliased_columns
from martwright.operators.joins import lookup
from martwright.storage.scratch import materialize, write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` in the undirected edges ``(node, other)`` to a representative node, its ``component``."""
    spark = edges.sparkSession
    remaining_edges = write_scratch(_normalize_edges(edges), "edges")
    mappings = []
    for seed in count():
        if not remaining_edges.row_count:
            break
        graph = remaining_edges.read(spark)
        mappings.append(
            materialize(_find_two_hop_min_hash_neighbours(graph, seed), "merges")
        )
        remaining_edges = write_scratch(_contract_graph(graph, mappings[-1]), "edges")

    # Each iteration contracts the previous one's output, so compose the mappings in reverse, smallest first.
    labels = (
        mappings.pop()
        if mappings
        else edges.selectExpr("node", "node AS merged").filter("false")
    )
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS merged", "merged AS final")
        joined = lookup(
            mapping, final_labels, "merged", spread_by=["node"], like=mapping
        )
        labels = joined.selectExpr("node", "coalesce(final, merged) AS merged")
    return labels.selectExpr("node", "merged AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    return edges.filter("node != other").selectExpr(*endpoints).distinct()


def _find_min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, node) <= xxhash64({seed}, other), node, other)"
    )
    candidates = graph.selectExpr(
        "explode(array(node, other)) AS end", f"{min_hash_endpoint} AS offer"
    )
    representatives = candidates.groupBy("end").agg(
        *aliased_columns(merged=f"min_by(offer, xxhash64({seed}, offer))")
    )
    return representatives.selectExpr("end AS node", "merged")


def _find_two_hop_min_hash_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    directed_edges = graph.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    one_hop_minima = _find_min_hash_neighbours(graph, seed)
    # The neighbours' one-hop neighbourhoods cover the node's own, so only their minima need comparing.
    candidates = lookup(
        directed_edges,
        one_hop_minima,
        "node",
        "inner",
        spread_by=["other"],
        like=directed_edges,
    )
    representatives = candidates.groupBy("other").agg(
        *aliased_columns(merged=f"min_by(merged, xxhash64({seed}, merged))")
    )
    return representatives.selectExpr("other AS node", "merged")


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = graph
    for endpoint in ("node", "other"):
        endpoint_mapping = mapping.selectExpr(
            f"node AS {endpoint}", f"merged AS new_{endpoint}"
        )
        relabelled = lookup(
            relabelled,
            endpoint_mapping,
            endpoint,
            spread_by=["node", "other"],
            like=graph,
        )
    return _normalize_edges(
        relabelled.selectExpr("new_node AS node", "new_other AS other")
    )
