"""Connected components of integer nodes, contracted within tasks and then merged across tasks."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, explode, min_by

from skyledger.llm.arrays import mix64
from skyledger.llm.frames import Materializer
from skyledger.shipping import ship_package

BATCHES_PER_CHUNK = 100


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the component (`group`) of each `node` in `edges(a, b)`, labelled by one of its nodes.

    Each bounded chunk of edges is reduced to one root per node. If chunks assign different roots to
    a node, those roots form the edges of the next, much smaller, pass.
    """
    ship_package(edges.sparkSession)
    local_roots = edges.mapInArrow(
        _find_roots_per_chunk, "node long, root long, rank long"
    )
    nodes = materializer(
        local_roots.groupBy("node").agg(
            min_by("root", "rank").alias("group"), collect_set("root").alias("roots")
        )
    )
    components = nodes.select("node", "group")
    root_edges = nodes.select("group", explode("roots")).toDF("a", "b").filter("a != b")
    return (
        components
        if root_edges.isEmpty()
        else regrouped(components, find_connected_components(root_edges, materializer))
    )


def regrouped(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Remap each row's `group` using `components(node, group)`, leaving unmatched rows unchanged."""
    joined_df = rows.join(components.toDF("group", "parent"), "group", "left")
    return joined_df.withColumn("group", coalesce("parent", "group")).select(
        *rows.columns
    )


def _find_roots_per_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in "ab" for batch in chunk]
        )
        # Choose roots by lowest hash rather than node id, so that long chains contract quickly.
        ranks, first_idx, inverse_idx = np.unique(
            mix64(endpoints).view(np.int64), True, True
        )
        parent = np.arange(len(ranks))
        while not np.array_equal(*(roots := parent[inverse_idx].reshape(2, -1))):
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        nodes = endpoints[first_idx]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[parent], "rank": ranks[parent]}
        )
