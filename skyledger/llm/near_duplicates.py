"""Near-duplicate document clustering using bottom-k MinHash sketches of word shingles.

A sketch holds the k smallest shingle hashes of a document under a single hash function. An inverted
index on those hashes generates candidate pairs, the sketch of each pair's union estimates its
Jaccard similarity, and the full shingle sets verify each match.

Posting lists are never expanded into all pairs. Identical sets are deduplicated into one node. Each
node is indexed only by its rarest hashes, which excludes boilerplate, and is compared only with one
hub per posting list. If that leaves a list disconnected, its members are reindexed by their full
sets, which give exact overlap bounds. The final pass checks only pairs that satisfy those bounds
and are still in different groups.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    explode_indices,
    to_list_array,
    mix64,
    sizes_to_offsets,
    find_equal_runs,
)
from skyledger.llm.frames import (
    Materializer,
    join_to_documents,
    pack_row,
    document_key,
    get_shuffle_partitions,
    materialize,
    unpack_row,
    filter_duplicate_keys,
    workspace,
)
from skyledger.llm.groups import find_connected_components, regrouped
from skyledger.llm.texts import (
    WHITESPACE,
    Texts,
    make_text_udf,
    build_translation_table,
)
from skyledger.operators.skew import prepare_for_skew_join

_WORD_RULE = build_translation_table(WHITESPACE, ignore_case=True)

# Number of 64-bit words in the `parities` bitmap. Each shingle flips one bit, so the Hamming
# distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
# (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
_PARITY_WORDS = 16
_FULL_SET_DDL = "shingles array<long>, parities array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `percent`.

    `miss_rate` bounds the sketches' false negative rate for a pair right at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-8

    @property
    def min_agreement(self) -> int:
        """Minimum number of union sketch hashes that a matching pair shares, up to `miss_rate`."""
        size = self.sketch_size
        threshold = self.percent / 100
        tail_prob = 0.0
        for n_shared in range(size):
            tail_prob += (
                math.comb(size, n_shared)
                * threshold**n_shared
                * (1 - threshold) ** (size - n_shared)
            )
            if tail_prob > self.miss_rate:
                return max(n_shared, 1)
        return size

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with a match."""
        return ceil(size * self.percent / 100)

    def slack(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return a margin that is non-negative iff `overlap` meets the Jaccard threshold."""
        return (
            overlap.cast("long") * (100 + self.percent)
            - (size + other_size) * self.percent
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Texts are split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle width
    forms a single shingle; a text without words has no shingles and matches nothing. `component_id`
    is the smallest id in the connected component, and that document is marked `kept`. Null ids
    sort last.
    """
    return _assign_document_groups(docs, similarity).select(
        col("doc.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        (col("doc") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, deduplicated by document key."""
    duplicates = (
        _assign_document_groups(docs, similarity)
        .filter(col("doc") != col("leader"))
        .select("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    unique_docs = (
        pack_row(docs, document_key())
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
    )
    return unpack_row(join_to_documents(unique_docs, duplicates.distinct(), "anti"))


def _assign_document_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key (`doc`), shingle count (`size`) and group representative (`leader`)."""
    texts = docs.select(document_key(), "text")
    sketch_udf = make_text_udf(
        partial(_build_sketches, similarity=similarity),
        "size long, digest binary, sketch array<long>",
    )
    with workspace(docs.sparkSession, "near-duplicates") as store:
        sketches = store(
            texts.select("doc", sketch_udf("text").alias("of")).select("doc", "of.*")
        )
        nodes = store(
            sketches.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(_min_document_key("doc").alias("doc"), first("sketch").alias("sketch"))
            .withColumn("node", monotonically_increasing_id())
        )
        members = store(_assign_node_groups(nodes, texts, similarity, store))
        leaders = members.groupBy("group").agg(_min_document_key("doc").alias("leader"))
        leaders_by_digest = members.join(
            prepare_for_skew_join(leaders), "group"
        ).select("digest", "leader")
        assignments = sketches.join(leaders_by_digest, "digest", "left")
        return materialize(
            assignments.select("doc", "size", coalesce("leader", "doc").alias("leader"))
        )


def _assign_node_groups(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Return each node's `digest`, `doc` and connected component (`group`)."""
    spark = nodes.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 16
    )

    def store_small(df: DataFrame) -> DataFrame:
        """Materialize with fewer partitions, as shuffles are sized for the much larger corpus."""
        return store(df.repartition(n_partitions))

    min_overlap = similarity.least_overlap(col("size"))
    min_agreement = least(min_overlap, lit(similarity.min_agreement))
    postings = store_small(_build_inverted_index(nodes, "sketch", min_agreement))
    postings_with_hubs = store_small(_with_hubs(postings, similarity))
    shingle_udf = make_text_udf(
        partial(_build_full_sets, similarity=similarity), _FULL_SET_DDL
    )
    candidate_nodes = nodes.select("node", "doc", "size").join(
        postings_with_hubs, "node", "semi"
    )
    shingle_sets = store(
        join_to_documents(texts, candidate_nodes, "inner")
        .dropDuplicates(["doc"])
        .select("node", "size", shingle_udf("text").alias("full"))
        .select("node", "size", "full.*")
    )
    candidate_pairs = _filter_by_sketch(
        _hub_pairs(postings_with_hubs), nodes, similarity
    )
    edges = store_small(
        _filter_by_exact_jaccard(candidate_pairs, shingle_sets, similarity)
    )

    members = nodes.select("digest", "doc", col("node").alias("group"))
    unresolved_sets = store_small(
        shingle_sets.join(
            _filter_unresolved_lists(postings_with_hubs, edges), "node", "semi"
        )
    )
    if unresolved_sets.isEmpty():
        return regrouped(members, find_connected_components(edges, store_small))
    return reduce(
        regrouped,
        _resolve_groups(unresolved_sets, edges, similarity, store_small),
        members,
    )


def _resolve_groups(
    shingle_sets: DataFrame,
    edges: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Connect all remaining matches among `shingle_sets`.

    Returns two mappings to apply in order: node to group, then group to merged group.
    """
    postings = store(
        _build_inverted_index(
            shingle_sets, "shingles", similarity.least_overlap(col("size"))
        )
    )
    can_match = similarity.slack(col("left"), col("size"), col("least_size")) >= 0
    postings_with_hubs = store(_with_hubs(postings, similarity).filter(can_match))
    edges = edges.union(
        store(
            _filter_by_exact_jaccard(
                _hub_pairs(postings_with_hubs), shingle_sets, similarity
            )
        )
    )
    groups = store(find_connected_components(edges, store))

    grouped_nodes = regrouped(
        shingle_sets.select("node", "parities", col("node").alias("group")), groups
    )
    candidate_pairs = _pairs_across_groups(
        store(postings_with_hubs.join(grouped_nodes, "node")), similarity
    )
    group_edges = _filter_by_exact_jaccard(
        candidate_pairs, shingle_sets, similarity
    ).select("group_a", "group_b")
    return groups, find_connected_components(store(group_edges.toDF("a", "b")), store)


def _build_inverted_index(
    nodes: DataFrame, values_col: str, min_overlap: Column
) -> DataFrame:
    """Index each node by the values that could be the rarest one it shares with a match.

    This is prefix filtering (Xiao et al., "Efficient similarity joins", WWW 2008). `left` counts
    the node's shared values from the indexed one onward. It is an upper bound on the pair's
    overlap, so it must be at least `min_overlap`.
    """
    postings = nodes.select("node", explode(values_col).alias("value"))
    by_rarity = sort_array(collect_list(struct("sharers", "value")))["value"]
    shared_values = (
        filter_duplicate_keys(postings, "value")
        .groupBy("node")
        .agg(by_rarity.alias("shared"))
    )
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    return (
        shared_values.join(nodes.select("node", "size"), "node")
        .select(
            "node", "size", F.size("shared").alias("n_shared"), prefix.alias("rarest")
        )
        .select("node", "size", "n_shared", posexplode("rarest").alias("rank", "value"))
        .select("value", "node", "size", (col("n_shared") - col("rank")).alias("left"))
    )


def _with_hubs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each posting list's `hub`, the member with the most slack, and drop singleton lists."""
    slack = similarity.slack(col("left"), col("size"), lit(0))
    hubs = postings.groupBy("value").agg(
        F.max(struct(slack, "node"))["node"].alias("hub"),
        F.min("size").alias("least_size"),
        count("*").alias("members"),
    )
    return postings.join(
        prepare_for_skew_join(hubs.filter(col("members") > 1)), "value"
    )


def _hub_pairs(postings_with_hubs: DataFrame) -> DataFrame:
    pairs = (
        postings_with_hubs.filter("node != hub").select("node", "hub").toDF("a", "b")
    )
    return pairs.repartition("a").distinct()


def _filter_unresolved_lists(
    postings_with_hubs: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return members of posting lists where a node not matching the hub may match another node."""
    unmatched = postings_with_hubs.filter("node != hub AND members > 2").join(
        edges.toDF("node", "hub"), ["node", "hub"], "anti"
    )
    unresolved_values = prepare_for_skew_join(unmatched.select("value").distinct())
    return postings_with_hubs.join(unresolved_values, "value").select("node")


def _pairs_across_groups(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-group candidate pairs whose overlap bounds allow a match.

    In each posting list, members outside the largest group are paired with those of other groups.
    """
    group_sizes = postings.groupBy("value", "group").count()
    largest_groups = group_sizes.groupBy("value").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    minority_postings = postings.join(
        prepare_for_skew_join(largest_groups), "value"
    ).filter("group != largest.group")
    bitmap_a = col("a.parities")
    bitmap_b = col("b.parities")
    hamming_distance = sum(
        bit_count(bitmap_a[i].bitwiseXOR(bitmap_b[i])) for i in range(_PARITY_WORDS)
    )
    max_overlap = least(
        "a.left", "b.left", (col("a.size") + col("b.size") - hamming_distance) / 2
    )
    return (
        prepare_for_skew_join(minority_postings)
        .alias("a")
        .join(postings.alias("b"), "value")
        .filter("b.group = largest.group OR b.group < a.group")
        .filter(similarity.slack(max_overlap, col("a.size"), col("b.size")) >= 0)
        .select("a.node", "b.node", "a.group", "b.group")
        .toDF("a", "b", "group_a", "group_b")
        .distinct()
    )


def _filter_by_sketch(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs that share enough of the hashes in their union sketch."""
    union_sketch = F.slice(
        sort_array(array_union("of_a", "of_b")), 1, similarity.sketch_size
    )
    agreement = F.size(array_intersect(union_sketch, array_intersect("of_a", "of_b")))
    min_agreement = least(
        similarity.least_overlap(F.size(union_sketch)), lit(similarity.min_agreement)
    )
    return _filter_pairs(
        pairs, nodes.select("node", "sketch"), agreement >= min_agreement
    )


def _filter_by_exact_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full shingle sets meet the Jaccard threshold."""
    sizes = (F.size(side).cast("long") for side in ("of_a", "of_b"))
    slack = similarity.slack(F.size(array_intersect("of_a", "of_b")), *sizes)
    return _filter_pairs(pairs, shingle_sets.select("node", "shingles"), slack >= 0)


def _filter_pairs(
    pairs: DataFrame, node_values: DataFrame, condition: Column
) -> DataFrame:
    """Join each side's values as `of_a` and `of_b`, then filter the pairs on `condition`.

    Both joins shuffle, so Spark can split the skewed partition of a hub.
    """
    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(node_values.toDF(side, f"of_{side}"), side)
    return joined.filter(condition).select(*pairs.columns)


def _min_document_key(key_col: str) -> Column:
    return F.min(struct(col(key_col)["id"].isNull(), key_col))[key_col]


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted distinct shingle hashes, and the count per text."""
    words = Texts.of(texts).words(_WORD_RULE)
    # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
    padded_offsets = words.offsets + width * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    text_idx, positions = explode_indices(words.counts)
    padded[padded_offsets[text_idx] + positions] = words.hashes()
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - width]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, positions = explode_indices(counts)
    hashes = mix64(rolling_hashes[padded_offsets[text_idx] + positions]).view(np.int64)
    for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    distinct_idx, _ = find_equal_runs(text_idx, hashes)
    return hashes[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def _build_full_sets(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    hashes, sizes = _shingle_sets(texts, similarity.shingle_words)
    parities = np.zeros((len(texts), _PARITY_WORDS), np.int64)
    np.bitwise_xor.at(
        parities,
        (explode_indices(sizes)[0], hashes // 64 % _PARITY_WORDS),
        1 << hashes % 64,
    )
    fields = [
        to_list_array(hashes, sizes),
        to_list_array(parities.ravel(), [_PARITY_WORDS] * len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["shingles", "parities"])


def _build_sketches(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    hashes, sizes = _shingle_sets(texts, similarity.shingle_words)
    offsets = sizes_to_offsets(sizes)
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    text_idx, positions = explode_indices(sketch_sizes)
    sketches = to_list_array(hashes[offsets[text_idx] + positions], sketch_sizes)
    digests = [
        sha256(text_hashes).digest()[:16]
        for text_hashes in np.split(hashes, offsets[1:-1])
    ]
    return pa.StructArray.from_arrays(
        [sizes, digests, sketches], ["size", "digest", "sketch"]
    )
