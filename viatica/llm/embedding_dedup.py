"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have similar nearest pivots (reference points). Each vector is represented by its
ranked nearest pivots and added to the posting lists of the top few. Vectors that share a posting list
and enough pivots become candidate pairs, which are verified by cosine similarity. There are no false
positives, but links can be missed: use ``link_recall`` to measure recall.

Posting lists are split into bounded-size tiles. Each tile emits link counts and a spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.components import label_components
from viatica.llm.frames import bounded_sample, lookup_join, runs_to_storage
from viatica.operators.joins import attach_summary, skew_join
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot index.

    Each vector is represented by its ``n_nearest`` pivots, and candidate pairs must share at least
    ``min_shared``. Pivots are selected from a sample of 4 * sqrt(number of vectors) vectors, capped at
    ``max_sample_values`` elements in total.

    Each posting list is keyed by ``key_size`` pivots and contains the vectors whose top ``n_leading`` pivots include
    them all. Larger keys produce more postings but much shorter lists. The default key size minimizes shuffled
    vectors, and ``n_leading`` and ``n_nearest`` scale with the key size and pivot count to preserve recall.
    """

    n_nearest: int | None = None
    min_shared: int = 4
    key_size: int | None = None
    max_sample_values: int = 2**22
    tile_size: int = 1024
    n_leading: int | None = None

    def fitted(self, n_vectors: int, n_pivots: int) -> PivotIndex:
        """Return a copy with all parameters resolved for the given numbers of comparable vectors and pivots."""

        def estimate_replication(config: PivotIndex) -> int:
            n_postings = math.comb(config.n_leading, config.key_size)
            return n_postings * math.ceil(
                n_vectors
                * n_postings
                / math.comb(n_pivots, config.key_size)
                / config.tile_size
            )

        def build_config(key_size: int) -> PivotIndex:
            """Add four leading pivots per key pivot, plus one for each 16x increase in pivot count above 4096."""
            n_leading = self.n_leading or 2 + 4 * key_size + max(
                math.ceil(math.log2(n_pivots / 4096) / 4), 0
            )
            n_nearest = min(self.n_nearest or 4 + 2 * n_leading, n_pivots)
            n_leading = min(n_leading, n_nearest)
            min_shared = min(self.min_shared, n_nearest)
            return replace(
                self,
                n_nearest=n_nearest,
                min_shared=min_shared,
                key_size=min(key_size, n_leading),
                n_leading=n_leading,
            )

        return min(
            map(build_config, [self.key_size] if self.key_size else [1, 2, 3]),
            key=estimate_replication,
        )


@runs_to_storage
def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows that have the same label and a cosine similarity of at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label``. Returns each row's ``vec_id``, its ``n_links`` to other rows,
    the minimum id in its connected component as ``component_id``, and ``kept``, which is true if it has that id.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Rows with duplicate ids count as
    separate vectors. Null ids can be linked but are never chosen as a component id. Other columns are ignored.
    """
    content_hash = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    hashed = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(_is_comparable(), content_hash).alias("content"),
    )
    distinct = hashed.filter("content IS NOT NULL").groupBy(
        "content", "label", "embedding"
    )
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))

    links = materialize(_find_links(nodes, threshold, index))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.select("node", "content", "copies", "first_id").join(
        link_counts, "node", "left"
    )
    return skew_join(
        hashed.select("vec_id", "content"),
        label_components(node_stats, links.select("node", "root")),
        ["content"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


def link_recall(
    embeddings: DataFrame, result: DataFrame, threshold: float = 0.93, every: int = 100
) -> float:
    """Return the fraction of true links found in ``result``, for rows whose id is a multiple of ``every``.

    Ground truth comes from a blockwise brute-force comparison of those rows against all rows with the same label.
    """
    block_size = PivotIndex.tile_size
    is_query = F.col("vec_id") % every == 0
    vectors = embeddings.filter(_is_comparable()).select(
        "vec_id", "embedding", _blocking_key().alias("space")
    )
    block_counts = vectors.groupBy("space").agg(
        F.ceil(F.count_if(is_query) / block_size).alias("rows"),
        F.ceil(F.count("*") / block_size).alias("columns"),
    )
    vectors = attach_summary(vectors, block_counts.filter("rows > 0"), ["space"])

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        replicas = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)).alias(
            replica_axis
        )
        block = F.pmod(F.hash("vec_id"), hash_axis).alias(hash_axis)
        return df.select(
            "space",
            "embedding",
            block,
            replicas,
            F.lit(hash_axis == "rows").alias("asks"),
        )

    def count_links(tile: pa.Table) -> pa.Table:
        normalized = _unit_vectors(tile["embedding"])
        query_mask = tile["asks"].to_numpy()
        return pa.table(
            {
                "n": [
                    int(
                        (
                            normalized[query_mask] @ normalized[~query_mask].T
                            >= threshold
                        ).sum()
                    )
                ]
            }
        )

    tiles = replicate_to_tiles(vectors.filter(is_query), "rows", "columns").unionByName(
        replicate_to_tiles(vectors, "columns", "rows")
    )
    link_counts = tiles.groupBy("space", "rows", "columns").applyInArrow(
        count_links, "n long"
    )
    n_true = (link_counts.agg(F.sum("n")).first()[0] or 0) - vectors.filter(
        is_query
    ).count()
    return (
        (result.filter(is_query).agg(F.sum("n_links")).first()[0] or 0) / n_true
        if n_true > 0
        else 1.0
    )


def _is_comparable() -> Column:
    is_finite = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE)"
    return F.expr(
        f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _blocking_key() -> Column:
    """Return the blocking key: only vectors with the same label and dimension are compared."""
    return F.struct("label", F.size("embedding").alias("length"))


def _unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, min_dim: int = 0
) -> np.ndarray:
    """Return a float64 matrix of L2-normalized row vectors, zero-padded to a common dimension."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    # Scale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_links(nodes: DataFrame, threshold: float, index: PivotIndex) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` and component ``root`` in that tile."""
    space_counts = nodes.groupBy(_blocking_key().alias("space")).count()
    n_vectors, max_space_size, max_dim = space_counts.selectExpr(
        "sum(count)", "max(count)", "max(space.length)"
    ).first()
    if not n_vectors:
        return nodes.selectExpr("node", "copies AS n_links", "node AS root")
    sample_size = max(
        min(4 * math.isqrt(n_vectors), index.max_sample_values // max_dim), 64
    )
    sample = bounded_sample(nodes, "content", n_vectors, sample_size).toArrow()[
        "embedding"
    ]
    pivots = _select_pivots(_unit_vectors(sample, max_dim), threshold)
    index = index.fitted(max_space_size, len(pivots))
    return _search_posting_lists(
        materialize(_add_nearest_pivots(nodes, pivots, index.n_nearest)),
        threshold,
        index,
    )


def _select_pivots(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily select pivots from the sample that are much further apart than near-duplicates.

    If a tight cluster contained many pivots, noise would dominate its members' rankings and they would share none.
    """
    pivots, n_pivots = sample.astype(np.float32), 0
    for vector in pivots:
        if not (pivots[:n_pivots] @ vector > 1 - 7 * (1 - threshold)).any():
            pivots[n_pivots] = vector
            n_pivots += 1
    return pivots[:n_pivots]


def _add_nearest_pivots(
    nodes: DataFrame, pivots: np.ndarray, n_nearest: int
) -> DataFrame:
    """Add a ``nearest`` column with the indices of each vector's nearest pivots, closest first."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    @F.arrow_udf("array<int>")
    def find_nearest(embeddings: pa.Array) -> pa.Array:
        pivots, rankings = broadcast_pivots.value, []
        k = min(n_nearest, len(pivots))
        batch_size = max(2**21 // len(pivots), 1)
        for start in range(0, len(embeddings), batch_size):
            distances = (
                -_unit_vectors(
                    embeddings[start : start + batch_size], pivots.shape[1]
                ).astype(np.float32)
                @ pivots.T
            )
            top_k = np.argpartition(distances, k - 1)[:, :k]
            rankings += np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
            ).tolist()
        return pa.array(rankings, pa.list_(pa.int32()))

    return nodes.select(
        "node",
        "copies",
        "embedding",
        _blocking_key().alias("space"),
        find_nearest("embedding").alias("nearest"),
    )


def _search_posting_lists(
    nodes: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Index each vector under every ``key`` (combination of its leading pivots) and search the lists by tile."""
    with_leading = nodes.withColumn(
        "leading", F.sort_array(F.slice("nearest", 1, index.n_leading))
    )
    keys = combinations(
        [F.col("leading")[i] for i in range(index.n_leading)], index.key_size
    )
    postings = with_leading.withColumn(
        "key", F.explode(F.array(*(F.array(*key) for key in keys)))
    ).drop("leading")
    block_counts = postings.groupBy("space", "key").agg(
        F.ceil(F.count("*") / index.tile_size).alias("n_blocks")
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    tiles = (
        lookup_join(
            postings,
            materialize(block_counts.filter("n_blocks > 1")),
            ["space", "key"],
            "left",
        )
        .withColumn("block", F.pmod(F.hash("node"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("space", "key", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold, index),
        "node long, n_links long, root long",
    )


def _search_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    nearest = pc.list_flatten(tile["nearest"]).to_numpy().reshape(len(tile), -1)
    # A pair can share several posting lists. Count it only in the one keyed by its lowest shared pivots.
    n_shared_up_to_key = _count_shared_pivots(
        nearest[:, : index.n_leading], left, right, highest=tile["key"][0].as_py()[-1]
    )
    is_canonical = (n_shared_up_to_key == index.key_size) & (left[:, None] != right)
    candidates = is_canonical & (
        _count_shared_pivots(nearest, left, right) >= index.min_shared
    )

    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    normalized = _unit_vectors(tile["embedding"])
    cosines = normalized[left[row_mask]] @ normalized[right[col_mask]].T
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left[row_mask], right[col_mask])] = candidates[
        np.ix_(row_mask, col_mask)
    ] & (cosines >= threshold)
    adjacency |= adjacency.T

    nodes = tile["node"].to_numpy()
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    n_links = adjacency[linked_idx] @ tile["copies"].to_numpy()
    return pa.table(
        {
            "node": nodes[linked_idx],
            "n_links": n_links,
            "root": nodes[_local_roots(adjacency, nodes)[linked_idx]],
        }
    )


def _count_shared_pivots(
    pivots: np.ndarray, left: np.ndarray, right: np.ndarray, highest: float = math.inf
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows, ignoring pivot indices above ``highest``."""
    unique_pivots, inverse = np.unique(pivots, return_inverse=True)
    inverse = inverse.reshape(pivots.shape)
    incidence = np.zeros((len(unique_pivots), len(right)), np.uint16)
    incidence[inverse[right], np.arange(len(right))[:, None]] = pivots[right] <= highest
    return sum(incidence[column] for column in inverse[left].T)


def _local_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the row index of the minimum node in each row's connected component, or -1 for isolated rows."""
    roots = np.full(len(nodes), -1)
    node_order = np.argsort(nodes)
    for start in node_order[adjacency.any(axis=1)[node_order]]:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
