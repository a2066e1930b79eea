"""Group near-duplicate embeddings into connected components by cosine similarity.

Vectors are bucketed with random-hyperplane locality-sensitive hashing (LSH). Only their compact
binary codes are shuffled to the buckets, where a confidence bound on the estimated cosine prunes
nearly all pairs. Full vectors are joined in only for the remaining candidate pairs, which are then
verified exactly.

A large cluster causes a skewed bucket in every band. To handle this, the vectors around a pivot get
a dedicated bucket, where each pair is compared once, and the bands skip those pairs. Vectors within
half the threshold angle of the pivot (the cluster's *core*) are guaranteed to link, so their links
are counted without being compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postloom.llm.arrays import pack_rows, unpack_rows
from postloom.llm.binary_codes import LEFT, RIGHT, Codebook
from postloom.llm.classes import distinct_nodes, with_connected_components
from postloom.llm.corpus import Store, digest, workspace
from postloom.llm.tiles import find_skewed_buckets, map_tiles, assign_tiles
from postloom.operators.joins import lookup_join
from postloom.storage import materialize, empty_dataframe

# Bands use enough bits to leave at most about this many unrelated vectors in a bucket.
BUCKET_VECTORS = 256
# Cluster radius as a multiple of the threshold angle; such pairs tend to collide in a band anyway.
CLUSTER_RADIUS = 1.5
IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)

CODES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "dimensions": pa.int32(),
        "codes": pa.binary(),
        "factors": pa.binary(),
        "cells": pa.list_(pa.int64()),
    }
)
CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "band": pa.int32(),
        "node": pa.int64(),
        "core": pa.int64(),
        "left": pa.bool_(),
        "right": pa.bool_(),
    }
)
EDGES_SCHEMA = pa.schema(
    {"node": pa.int64(), "reaches": pa.int64(), "n_links": pa.int64()}
)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    block_vectors: int = 1024,
) -> DataFrame:
    """Link rows of `vectors` (`vec_id`, `embedding`) with cosine similarity at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, more similar pairs with
    higher probability, and pairs below it are never linked. Each output row has `vec_id`, `n_links`
    (the number of other rows linked directly), `component_id` (the smallest id in its connected
    component) and `leads` (true for one representative row per component).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are pairs with different dimensions. Duplicate rows link to each other. Null ids are linked
    like any other, but `component_id` is null only if the component has no non-null id.
    """
    embedding = F.col("embedding")
    # Spark's shortest decimal representation is distinct for any two floating-point numbers.
    rows = vectors.select(
        F.col("vec_id").alias("id"), embedding, digest(embedding.cast("string"))
    )
    with workspace(vectors.sparkSession) as store:
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()))
        nodes = store(distinct_nodes(rows.where(IS_VALID_EMBEDDING), "embedding"))
        search = _SimilaritySearch(threshold, recall, nodes.count(), seed)
        index = store(
            nodes.select("node", "embedding").mapInArrow(
                search.encode, from_arrow_schema(CODES_SCHEMA)
            )
        )
        members = _assign_buckets(index).withColumn("core", F.lit(None).cast("long"))
        crowded = store(find_skewed_buckets(members, block_vectors))
        core_edges = empty_dataframe(
            vectors.sparkSession, from_arrow_schema(EDGES_SCHEMA)
        )
        if not crowded.isEmpty():
            clustered, dominant_clusters = _cluster_skewed_buckets(
                members, crowded, nodes, threshold, store
            )
            members = _assign_buckets_with_clusters(
                index.join(clustered, "node", "left"), dominant_clusters
            )
            crowded = store(find_skewed_buckets(members, block_vectors))
            core_edges = clustered.select("node", "core", "n_links").dropna()

        full_vectors = index.join(nodes.select("node", "copies", "embedding"), "node")
        candidates = map_tiles(
            assign_tiles(members, crowded), search.screen, CANDIDATES_SCHEMA
        ).join(full_vectors, "node")
        edges = store(map_tiles(candidates, search.confirm, EDGES_SCHEMA)).union(
            core_edges
        )
        link_counts = nodes.join(
            edges.groupBy("node").sum("n_links"), "node", "left"
        ).selectExpr(
            "digest",
            "node",
            "first",
            "coalesce(`sum(n_links)`, 0) + copies - 1 AS n_links",
        )
        components = with_connected_components(
            rows, link_counts, edges.select("node", "reaches"), store
        )
        columns = [
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "component_id",
            "leads",
        ]
        return materialize(components.selectExpr(*columns))


def _assign_buckets(index: DataFrame) -> DataFrame:
    return (
        index.selectExpr("*", "posexplode(cells) AS (band, cell)")
        .withColumns({"weight": F.lit(1), "settled": F.lit(False)})
        .withColumn("bucket", F.xxhash64("dimensions", "band", "cell"))
        .drop("cells", "cell")
    )


def _assign_buckets_with_clusters(
    index: DataFrame, dominant_clusters: DataFrame
) -> DataFrame:
    """Assign nodes to their LSH buckets and to a dedicated bucket for their cluster, if any.

    Members with the same `core` are not compared. In a band, a whole cluster counts as one core.
    """
    index = index.drop("n_links")
    band_members = _assign_buckets(index.withColumn("core", F.col("cluster")))
    band_members = lookup_join(
        band_members, dominant_clusters, ["bucket"], salt_by="node"
    )
    cluster_members = index.dropna(subset="cluster").withColumns(
        {
            "band": F.lit(0),
            "weight": F.lit(1),
            "settled": F.isnotnull("core"),
            "bucket": F.xxhash64("cluster"),
        }
    )
    return (
        band_members.withColumn("settled", F.expr("(cluster = main) IS TRUE"))
        .drop("main")
        .unionByName(cluster_members.drop("cells"))
        .drop("cluster")
    )


def _cluster_skewed_buckets(
    members: DataFrame,
    crowded: DataFrame,
    nodes: DataFrame,
    threshold: float,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Return `node` to `cluster` assignments and each skewed bucket's dominant (`main`) cluster.

    Nodes in a cluster's core also get `core` and their `n_links` within it. A vector's pivot is the
    member with the minimum hash across its skewed buckets, which is nearly always the same for all
    vectors in a large cluster.
    """

    def dot_product_sql(left_col: str, right_col: str) -> str:
        return f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> double(x) * y), 0D, (s, x) -> s + x)"

    def min_by_hash(column: str) -> Column:
        return F.min_by(column, F.xxhash64(column)).alias("cluster")

    skewed_members = lookup_join(
        members, crowded, ["bucket"], "left_semi", salt_by="node"
    )
    skewed_members = store(skewed_members.select("bucket", "node"))
    bucket_pivots = skewed_members.groupBy("bucket").agg(min_by_hash("node"))
    candidate_pivots = lookup_join(
        skewed_members, bucket_pivots, ["bucket"], salt_by="node"
    )
    node_pivots = store(candidate_pivots.groupBy("node").agg(min_by_hash("cluster")))
    # Exclude vectors whose squared values would overflow or underflow a double from clustering.
    with_norms = nodes.selectExpr(
        "*", f"sqrt({dot_product_sql('embedding', 'embedding')}) AS norm"
    )
    with_norms = with_norms.where("norm BETWEEN 1e-100 AND 1e100")
    pivots = with_norms.selectExpr(
        "node AS cluster", "embedding AS centre", "norm AS centre_norm"
    )
    core_threshold, cluster_threshold = (
        math.cos(math.acos(threshold) * n) + 1e-9 for n in (0.5, CLUSTER_RADIUS)
    )
    clustered = store(
        lookup_join(
            node_pivots.join(with_norms, "node"),
            pivots,
            ["cluster"],
            "inner",
            salt_by="node",
        )
        .withColumn(
            "cosine",
            F.expr(f"{dot_product_sql('embedding', 'centre')} / (norm * centre_norm)"),
        )
        .where(F.col("cosine") >= cluster_threshold)
        .selectExpr(
            "node",
            "cluster",
            f"IF(cosine >= {core_threshold}D, cluster, NULL) AS core",
            "copies",
        )
    )
    core_sizes = (
        clustered.dropna().groupBy("cluster").agg(F.sum("copies").alias("size"))
    )
    with_core_sizes = lookup_join(clustered, core_sizes, ["cluster"], salt_by="node")
    return (
        store(
            with_core_sizes.selectExpr(
                "node", "cluster", "core", "size - copies AS n_links"
            )
        ),
        store(
            skewed_members.join(clustered, "node")
            .groupBy("bucket")
            .agg(F.mode("cluster").alias("main"))
        ),
    )


class _SimilaritySearch:
    """Executor-side search steps. A `cell` is a vector's hash in a band, one bit per hyperplane."""

    def __init__(self, threshold: float, recall: float, num_vectors: int, seed: int):
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        self._threshold, self._seed = threshold, seed
        self._planes = max(num_vectors // BUCKET_VECTORS, 1).bit_length()
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self._planes
        self._bands = math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        self._codebooks: dict[int, Codebook] = {}

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"]).to_numpy()
            for dimensions in np.unique(lengths).tolist():
                rows = batch.filter(lengths == dimensions)
                vectors, norms = _rescale_embeddings(rows["embedding"])
                codes, factors = self._codebook(dimensions).encode(
                    vectors / norms[:, None]
                )
                columns = [
                    rows["node"],
                    lengths[lengths == dimensions],
                    pack_rows(codes),
                ]
                yield pa.record_batch(
                    [*columns, pack_rows(factors), self._cells(vectors)], CODES_SCHEMA
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the tile members that are in at least one candidate pair, based on their codes."""
        left, right, candidate_mask = self._undecided(tile)
        candidates = np.union1d(
            left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
        )
        return tile.select(CANDIDATES_SCHEMA.names).take(candidates)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates; return each linked member's link count and smallest reachable node."""
        left, right, match_mask = self._undecided(tile)
        # A pair may collide in several bands, so count it only in the first.
        for band_hashes in _to_matrix(tile["cells"]).T[: tile["band"][0].as_py()]:
            match_mask &= band_hashes[left, None] != band_hashes[right]
        vectors, norms = _rescale_embeddings(tile["embedding"])
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        match_mask &= cosines >= self._threshold
        link_counts = np.zeros(len(tile), np.int64)
        copies = tile["copies"].to_numpy()
        link_counts[left] += np.einsum("ij,j", match_mask, copies[right])
        link_counts[right] += np.einsum("ij,i", match_mask, copies[left])
        roots = tile["node"].take(
            _connected_components(len(tile), left, right, match_mask)
        )
        return pa.table([tile["node"], roots, link_counts], schema=EDGES_SCHEMA).filter(
            link_counts > 0
        )

    def _undecided(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left and right member indices and a mask of the candidate pairs to verify.

        A pair is a candidate if its upper confidence bound reaches the threshold and its members
        are not in the same core.
        """
        left, right = (np.flatnonzero(tile[side]) for side in ("left", "right"))
        codebook = self._codebook(tile["dimensions"][0].as_py())
        codes = unpack_rows(tile["codes"], np.uint8)
        factors = unpack_rows(tile["factors"], np.float32)
        upper_bounds = codebook.margins(
            factors[left], factors[right], self._threshold
        ) + (
            codebook.decode(codes[left], factors[left], LEFT)
            @ codebook.decode(codes[right], factors[right], RIGHT).T
        )
        candidate_mask = upper_bounds >= self._threshold
        cores = tile["core"].fill_null(-1).to_numpy()
        candidate_mask &= (cores[left, None] != cores[right]) | (cores[right] < 0)
        return (
            left,
            right,
            (
                np.triu(candidate_mask, 1)
                if np.array_equal(left, right)
                else candidate_mask
            ),
        )

    def _cells(self, vectors: np.ndarray) -> pa.ListArray:
        rng = np.random.default_rng([self._seed, vectors.shape[1], self._planes])
        band_hashes = np.zeros((len(vectors), self._bands), np.int64)
        for hyperplanes in rng.normal(
            size=(self._planes, vectors.shape[1], self._bands)
        ):
            band_hashes = 2 * band_hashes + (vectors @ hyperplanes > 0)
        return pa.ListArray.from_arrays(
            np.arange(len(band_hashes) + 1) * self._bands, band_hashes.ravel()
        )

    def _codebook(self, dimensions: int) -> Codebook:
        if dimensions not in self._codebooks:
            self._codebooks[dimensions] = Codebook(dimensions, self._seed)
        return self._codebooks[dimensions]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _rescale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and norms, scaled by powers of two to avoid overflow and underflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.vecdot(vectors, vectors))


def _connected_components(
    size: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label each index below `size` with the smallest index in its connected component.

    In each iteration, every row and column of `adjacency` follows one edge to another component.
    """
    roots = np.arange(size)
    while (adjacency := adjacency & (roots[left, None] != roots[right])).any():
        rows = np.flatnonzero(adjacency.any(axis=1))
        columns = np.flatnonzero(adjacency.any(axis=0))
        left_roots = roots[left[np.append(rows, adjacency.argmax(axis=0)[columns])]]
        right_roots = roots[right[np.append(adjacency.argmax(axis=1)[rows], columns)]]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
