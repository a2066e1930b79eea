"""Near-duplicate detection: cluster documents by the Jaccard similarity of their word shingles.

Distinct texts are bucketed by locality-sensitive hashing (LSH) on bands of their SetSketches. Each
bucket's best-connected member is its pivot. Buckets with the same pivot are merged into one pivot
bucket, so a group of near-duplicates is compared once rather than once per band. Small pivot
buckets are compared pairwise. In skewed ones, members are first compared with the pivot only, which
resolves a large group in linear time. Members left outside the pivot's cluster are then compared
with all other members of their LSH buckets.

Each comparison is a likelihood test on the sketches, followed by an exact check on the full shingle
sets. Texts are fetched only for members that pass the test with at least one other member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    row_sums,
    rebatch_by_text_size,
    unpack_rows,
)
from postloom.llm.classes import distinct_nodes, with_connected_components
from postloom.llm.corpus import (
    DOCUMENT_KEY,
    Store,
    select_keyed_texts,
    select_one_per_key,
    exclude_by_keys,
    workspace,
)
from postloom.llm.set_sketch import (
    REGISTER_TYPE,
    REGISTERS,
    JointEstimate,
    band_length,
    shingle_sets,
    sketch,
)
from postloom.llm.tiles import find_skewed_buckets, map_tiles, assign_tiles
from postloom.operators.components import find_connected_components
from postloom.operators.joins import lookup_join
from postloom.operators.partitioning import coalesce_if_small
from postloom.operators.sieve import bloom_lookup_join
from postloom.storage import materialize

# Probability that a pair at the threshold shares no band; it drops quickly as similarity rises.
FALSE_NEGATIVE_RATE = 1e-5
# A text's weight is its shingle count. This minimum also caps the number of texts per block.
MIN_WEIGHT = 2_000

SKETCHES_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "n_shingles": pa.int64(),
        "registers": pa.binary(),
    }
)
CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys(["tile", "node", "known"], pa.int64())
    | dict.fromkeys(["left", "right"], pa.bool_())
)
EDGES_SCHEMA = pa.schema({"node": pa.int64(), "reaches": pa.int64()})


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_weight: int = 1_000_000
) -> DataFrame:
    """Cluster rows whose `width`-word shingle sets have a Jaccard similarity of `percent`% or more.

    Texts of any length are split on ASCII whitespace, with A-Z lowercased. Returns for each row
    `doc_id`, `digest`, `n_shingles`, `component_id` (the smallest id in its connected component)
    and `leads`, which is true for exactly one row per cluster, a row with that id.

    A null text or one without words matches nothing, and a text of fewer than `width` words is one
    shingle. Duplicate rows match each other. Rows that share only their id do not. Null ids are
    clustered normally, but `component_id` is null only if the cluster has no other id.
    """
    keyed_texts = select_keyed_texts(docs)
    sketches = keyed_texts.mapInArrow(
        partial(_sketch_texts, width), from_arrow_schema(SKETCHES_SCHEMA)
    )
    with workspace(docs.sparkSession) as store:
        rows = store(sketches.withColumn("row", F.monotonically_increasing_id()))
        nodes = store(
            distinct_nodes(rows.where("n_shingles > 0"), "n_shingles", "registers")
        )
        members = _bucket_members(
            nodes, band_length(percent / 100, FALSE_NEGATIVE_RATE), store
        )
        bucketed_nodes = store(coalesce_if_small(members.select("node")).distinct())
        candidates = store(
            bloom_lookup_join(nodes, bucketed_nodes, ["node"], "left_semi")
        )

        def find_edges(buckets: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
            sketches = candidates.select("node", "n_shingles", "registers")
            tile_members = lookup_join(
                assign_tiles(buckets, skewed_buckets), sketches, ["node"], "inner"
            )
            tile_candidates = store(
                map_tiles(
                    tile_members,
                    partial(_find_tile_candidates, percent),
                    CANDIDATES_SCHEMA,
                )
            )
            candidate_texts = _fetch_node_texts(
                keyed_texts,
                candidates.join(tile_candidates, "node", "left_semi"),
                store,
            )
            tile_members = candidate_texts.join(tile_candidates, "node")
            return store(
                map_tiles(
                    tile_members,
                    partial(_find_tile_edges, width, percent),
                    EDGES_SCHEMA,
                )
            )

        pivot_buckets = store(_build_pivot_buckets(members))
        skewed_pivot_buckets = store(find_skewed_buckets(pivot_buckets, block_weight))
        edges = find_edges(pivot_buckets, skewed_pivot_buckets)
        if not skewed_pivot_buckets.isEmpty():
            components = find_connected_components(edges)
            unresolved_buckets = _unresolved_buckets(
                members, skewed_pivot_buckets, components, store
            )
            edges = components.union(
                find_edges(
                    unresolved_buckets,
                    store(find_skewed_buckets(unresolved_buckets, block_weight)),
                )
            )
        clusters = with_connected_components(
            rows, nodes.select("digest", "node", "first"), edges, store
        )
        columns = ["id AS doc_id", "digest", "n_shingles", "component_id", "leads"]
        return materialize(clusters.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping one row (smallest id) per `cluster_near_duplicates` cluster."""
    duplicate_keys = materialize(
        cluster_near_duplicates(docs, width, percent)
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.bool_or("leads").alias("one_stays"), F.bool_and("leads").alias("all_stay")
        )
        .where("NOT all_stay")
    )
    keys_to_keep_once = materialize(duplicate_keys.where("one_stays"))
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    return (
        unique_docs
        if keys_to_keep_once.isEmpty()
        else unique_docs.union(select_one_per_key(docs, keys_to_keep_once))
    )


def _sketch_texts(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        codes, offsets, hashes = shingle_sets(batch["text"], width)
        columns = [np.diff(offsets), pack_rows(sketch(hashes[codes], offsets))]
        yield pa.record_batch(
            [batch["doc_id"], batch["digest"], *columns], SKETCHES_SCHEMA
        )


def _bucket_members(
    nodes: DataFrame, registers_per_band: int, store: Store
) -> DataFrame:
    """Return `bucket`, `node`, `weight` and `pivot` for LSH buckets with more than one member.

    Buckets with identical members are deduplicated. The pivot is the member with the highest
    `pull`, the total size of the buckets that a node belongs to.
    """
    band_bytes = registers_per_band * REGISTER_TYPE.itemsize
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(REGISTERS // registers_per_band)
    )
    weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
    node_buckets = nodes.select(
        "node", weight, F.explode(F.array(*band_hashes)).alias("bucket")
    )
    shared_buckets = store(
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .where("size > 1")
        .groupBy("size", "membership")
        .agg(F.min("bucket").alias("bucket"), F.sum("size").alias("pull"))
        .select("bucket", "pull")
    )
    members = bloom_lookup_join(
        node_buckets, shared_buckets, ["bucket"], "inner", salt_by="node"
    )
    members = store(
        members.withColumn("pull", F.sum("pull").over(Window.partitionBy("node")))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("pull", "node"))["node"].alias("pivot")
    )
    return store(lookup_join(members, pivots, ["bucket"], salt_by="node").drop("pull"))


def _fetch_node_texts(
    keyed_texts: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    lookup_keys = store(nodes.selectExpr("first.id AS doc_id", "digest", "node"))
    node_texts = bloom_lookup_join(keyed_texts, lookup_keys, DOCUMENT_KEY, "inner")
    return node_texts.drop(*DOCUMENT_KEY).dropDuplicates(["node"])


def _build_pivot_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot. `known` is each member's current cluster id."""
    columns = [
        "pivot AS bucket",
        "node",
        "weight",
        "node != pivot AS settled",
        "node AS known",
    ]
    return members.selectExpr(*columns).distinct()


def _unresolved_buckets(
    members: DataFrame,
    skewed_pivot_buckets: DataFrame,
    components: DataFrame,
    store: Store,
) -> DataFrame:
    """Return skewed pivots' multi-cluster LSH buckets, marking the pivot's cluster `settled`."""
    pivots = skewed_pivot_buckets.selectExpr("bucket AS pivot")
    skewed_members = store(
        lookup_join(members, pivots, ["pivot"], "left_semi", salt_by="node")
        .join(components, "node", "left")
        .withColumn("known", F.coalesce("root", "node"))
    )
    multi_cluster_buckets = (
        skewed_members.groupBy("bucket")
        .agg(
            F.expr("max(IF(node = pivot, known, NULL)) AS main"),
            F.expr("min(known) != max(known) AS mixed"),
        )
        .where("mixed")
    )
    non_pivot_members = lookup_join(
        skewed_members.where("node != pivot"),
        multi_cluster_buckets,
        ["bucket"],
        "inner",
        salt_by="node",
    )
    return store(
        non_pivot_members.selectExpr(
            "bucket", "node", "weight", "known = main AS settled", "known"
        )
    )


def _filter_candidates(
    registers: np.ndarray,
    sizes: np.ndarray,
    percent: int,
    left_idx: int,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return the candidate indices whose sketches do not rule out a match with text `left_idx`."""
    if not len(candidates):
        return candidates
    estimate = JointEstimate(
        registers[left_idx], sizes[left_idx], registers[candidates], sizes[candidates]
    )
    return candidates[estimate.may_reach(percent / 100)]


def _find_tile_candidates(percent: int, rows: pa.Table) -> pa.Table:
    """Return the tile members that pass the sketch test with a member of another cluster."""
    registers = unpack_rows(rows["registers"], REGISTER_TYPE)
    sizes = rows["n_shingles"].to_numpy()
    cluster_ids = rows["known"].to_numpy()
    is_pending = np.array(rows["right"])
    is_candidate = np.zeros(len(rows), bool)
    for left_idx in np.flatnonzero(rows["left"]):
        is_pending[left_idx] = False
        candidates = np.flatnonzero(
            is_pending
            & (cluster_ids != cluster_ids[left_idx])
            & ~(is_candidate & is_candidate[left_idx])
        )
        if len(
            matches := _filter_candidates(
                registers, sizes, percent, left_idx, candidates
            )
        ):
            is_candidate[matches] = is_candidate[left_idx] = True
    return rows.select(CANDIDATES_SCHEMA.names).filter(is_candidate)


def _find_tile_edges(width: int, percent: int, rows: pa.Table) -> pa.Table:
    """Return edges that merge the tile's matching clusters, skipping pairs in the same cluster.

    Sketches are cheap to build from the full sets, so they are recomputed rather than shuffled.
    """
    codes, offsets, hashes = shingle_sets(rows["text"], width)
    registers = sketch(hashes[codes], offsets)
    sizes = np.diff(offsets)
    initial_cluster_ids = rows["known"].to_numpy()
    is_pending = np.array(rows["right"])
    cluster_ids = initial_cluster_ids.copy()
    for left_idx in np.flatnonzero(rows["left"]):
        is_pending[left_idx] = False
        candidates = np.flatnonzero(is_pending & (cluster_ids != cluster_ids[left_idx]))
        if len(
            candidates := _filter_candidates(
                registers, sizes, percent, left_idx, candidates
            )
        ):
            in_left_set = np.zeros(len(hashes), bool)
            in_left_set[codes[offsets[left_idx] : offsets[left_idx + 1]]] = True
            candidate_codes = codes[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            intersection_sizes = row_sums(
                in_left_set[candidate_codes], lengths_to_offsets(sizes[candidates])
            )
            matches = candidates[
                100 * intersection_sizes
                >= percent * (sizes[left_idx] + sizes[candidates] - intersection_sizes)
            ]
            ids_to_merge = cluster_ids[np.append(matches, left_idx)]
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.table([initial_cluster_ids, cluster_ids], schema=EDGES_SCHEMA).filter(
        initial_cluster_ids != cluster_ids
    )
