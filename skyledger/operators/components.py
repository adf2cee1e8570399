"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration relabels every node with the minimum of itself and its neighbours under a pseudo-random
ordering, then merges nodes with the same label. The graph shrinks by a constant factor on average,
so even a long chain converges in a logarithmic number of iterations. Neighbours are aggregated
rather than collected, so there is no limit on node degree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from skyledger.operators.skew import prepare_for_skew_join
from skyledger.scratch import materialize


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a `component` label shared by rows whose `node_col` values are connected by `edges(a, b)`."""
    a, b = col("a"), col("b")
    both_directions = array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    active_edges = _clean_edges(edges.select(inline(both_directions)))
    mappings = []
    while not active_edges.isEmpty():
        # Reseed every two iterations: reusing an ordering collapses stars, a new one breaks up chains.
        mapping = _get_min_neighbours(active_edges, seed=len(mappings) // 2)
        mappings.append(mapping)
        active_edges = _clean_edges(
            _relabel_nodes(_relabel_nodes(active_edges, "a", mapping), "b", mapping)
        )

    labelled = df.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel_nodes(mapping, "new_name", composed_mapping)
    return _relabel_nodes(labelled, "component", composed_mapping)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("a") != col("b")).distinct())


def _get_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = xxhash64(node_col, lit(seed)) if seed else lit(0)
        return struct(priority.alias("place"), col(node_col).alias("node"))

    min_key = least(F.min(sort_key("b")), sort_key("a"))
    return prepare_for_skew_join(edges.groupBy("a").agg(min_key["node"])).toDF(
        "old_name", "new_name"
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("old_name").alias("_old"), col("new_name").alias("_new")
    )
    return (
        df.join(lookup, col(node_col) == col("_old"), "left")
        .withColumn(node_col, coalesce("_new", node_col))
        .drop("_old", "_new")
    )
