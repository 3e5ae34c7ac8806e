"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Given a global shingle order, if two sets must share ``o`` shingles, each of their first ``k`` shared
shingles is followed by at least ``o - k`` shingles in both sets. Prefixes extended by ``k - 1`` beyond
the standard length must therefore match ``k`` times. A longer prefix scans more posting lists but leaves
fewer candidates to verify. Each set chooses its own ``k``, at most ``o``, by estimated cost, following Wang,
Li and Feng, "Can We Beat the Prefix Filtering?" (2012). No step introduces false negatives:

1. Prefilter with the same bound, in hash order, to prune the many documents that cannot have a match.
2. Deduplicate identical sets into one node, and order each node's shingles by ascending frequency.
3. Choose a prefix for each node, join the prefixes, and verify pairs with enough matches.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viatica.llm.components import find_roots, label_components
from viatica.llm.frames import keyed_schema, lookup_join, runs_to_storage, sanitize_text
from viatica.llm.words import shingle_sets, slice_text_batches
from viatica.operators.joins import skew_join
from viatica.scratch import materialize

# Maximum number of matches a prefix can require.
_MAX_MATCHES = 8
# Approximate cost of reading one posting list entry, relative to verifying one shingle.
_ENTRY_COST = 16
# The prefilter requires one match per this many shingles, so a boilerplate phrase alone won't pass.
_PREFILTER_ONE_IN = 10
# Nodes in posting lists longer than this are first compared with the list's hub.
_LONG_LIST_THRESHOLD = 8
# Approximate number of entries per tile side when joining posting lists.
_TILE = 256


@dataclass(frozen=True)
class Similarity:
    """Match criteria: sets of ``width``-word shingles must have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold is from 1 to 100 percent."
            )

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap a set needs to match any other set."""
        return f"(({self.percent} * {size} + 99) div 100)"

    def pair_overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap two sets of the given sizes need to match."""
        return f"(({self.percent} * ({size} + {other_size}) + {99 + self.percent}) div {100 + self.percent})"


@runs_to_storage
def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Expects ``doc_id`` and ``text``. Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the
    minimum id in its group) and ``original_id`` (the minimum id with an identical shingle set). Pairs
    already known to be connected are skipped, so a large group costs about one comparison per member.

    A text shorter than the shingle width produces one shingle. A null text or one without words has no
    shingles and forms its own group. Rows with duplicate ids are grouped independently by text. Null ids
    can be linked but are never chosen as a component id. Ids can be any orderable type. Other columns are ignored.
    """
    doc_sets, sets = _linkable_sets(documents, similarity)
    prefixes = materialize(_adaptive_prefixes(sets, similarity))
    hub_components = find_roots(
        _verified(_hub_pairs(prefixes), sets, similarity).select("a", "b")
    ).toDF("node", "family")
    labeled_prefixes = skew_join(prefixes, hub_components, ["node"], "left").withColumn(
        "family", F.coalesce("family", "node")
    )
    links = hub_components.union(
        _verified(
            _candidate_pairs(labeled_prefixes, similarity), sets, similarity
        ).select("a", "b")
    )
    labels = label_components(sets.select("node", "set_id", "first_id"), links)
    return skew_join(doc_sets, labels, ["set_id"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("first_id", "doc_id").alias("original_id"),
    )


@runs_to_storage
def similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as ``doc_id`` < ``other_id``, with their ``jaccard`` index.

    Documents with identical sets are represented by their ``original_id``. Output size is quadratic in
    the size of a near-duplicate group, so prefer ``near_duplicate_groups`` when pairs aren't needed.
    """
    _, sets = _linkable_sets(documents, similarity)
    prefixes = materialize(_adaptive_prefixes(sets, similarity)).withColumn(
        "family", F.col("node")
    )
    return _verified(
        _candidate_pairs(prefixes, similarity), sets, similarity
    ).selectExpr(
        "least(a_id, b_id) AS doc_id",
        "greatest(a_id, b_id) AS other_id",
        "shared / united AS jaccard",
    )


def deduplicate_by_similarity(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated to one row.
    """
    key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    keyed_docs = documents.select(key.alias("doc_id"), F.struct("*").alias("row"))
    groups = near_duplicate_groups(keyed_docs.select("doc_id", "row.text"), similarity)
    keep_flags = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(keep_flags.filter("NOT stays OR n > 1"))
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.filter("stays"), ["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
    return (
        lookup_join(keyed_docs, duplicate_keys, ["doc_id"], "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def _shingle_texts(
    texts: DataFrame, width: int, prefix_percent: int = 100
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``set_id``, ``size`` and ``tokens``.

    ``tokens`` contains the smallest ``prefix_percent`` percent of the shingle hashes, plus two more.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            prefixes = [
                tokens[: len(tokens) * prefix_percent // 100 + 2] for tokens in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "set_id": pa.array(
                        [xxhash.xxh3_128_digest(tokens) for tokens in sets], pa.binary()
                    ),
                    "size": pa.array(map(len, sets), pa.int64()),
                    "tokens": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    fields_ddl = "text_hash long, set_id binary, size long, tokens array<long>"
    return texts.mapInArrow(shingle_batches, keyed_schema(texts, "doc_id", fields_ddl))


@runs_to_storage
def _prefilter_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Flag each row's shingle set as ``may_link`` if enough of its hash-ordered prefix occurs in other rows."""
    prefixes = _shingle_texts(
        texts, similarity.width, 100 - similarity.percent + 100 // _PREFILTER_ONE_IN
    )
    prefixes = materialize(
        prefixes.selectExpr(
            "*", "size(tokens) AS n_kept", "monotonically_increasing_id() AS row"
        )
    )
    by_token = prefixes.select("row", F.explode("tokens").alias("token")).groupBy(
        "token"
    )
    singleton_counts = (
        by_token.agg(F.max("row").alias("row"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("row")
        .count()
    )
    required_matches = f"ceil({similarity.least_overlap('size')} / {_PREFILTER_ONE_IN})"
    may_link = (
        f"size > 0 AND n_kept - coalesce(count, 0) >= {required_matches} AS may_link"
    )
    return prefixes.join(singleton_counts, "row", "left").selectExpr(
        "doc_id", "text_hash", "set_id", "size", may_link
    )


def _linkable_sets(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and ``size``, and the distinct sets that pass the prefilter, with ``node`` ids."""
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sanitize_text().alias("text")
    )
    doc_sets = _prefilter_sets(texts, similarity)
    candidate_hashes = materialize(
        doc_sets.filter("may_link").select("text_hash").distinct()
    )
    sets = _shingle_texts(
        lookup_join(texts, candidate_hashes, ["text_hash"], "left_semi"),
        similarity.width,
    )
    sets = sets.groupBy("set_id", "size").agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")
    )
    return doc_sets, materialize(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _longest_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shared tokens in each node's longest prefix, with tokens ranked by ascending frequency.

    ``remaining`` is the number of tokens from this one to the end of the set, inclusive. The token
    belongs to prefixes that require at least ``level`` matches.
    """
    postings = sets.select("node", "size", F.explode("tokens").alias("token"))
    shared_postings = skew_join(
        postings, postings.groupBy("token").count().filter("count > 1"), ["token"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "token")
    return (
        shared_postings.withColumn("remaining", F.row_number().over(frequency_window))
        .withColumn(
            "level",
            F.expr(f"greatest({similarity.least_overlap('size')} - remaining + 1, 1)"),
        )
        .filter(f"level <= {_MAX_MATCHES}")
        .drop("count")
    )


def _adaptive_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the postings of each node's lowest-cost prefix, with its required number of ``matches``.

    ``rank`` is a posting's 1-based position within its node. A posting list's ``hub`` is its most
    representative node, the one with the smallest fraction of rarer tokens.
    """
    postings = materialize(_longest_prefixes(sets, similarity))
    hub = F.expr("max_by(node, remaining / size) AS hub")
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("n_listed"), F.min("size").alias("smallest"), hub
    )
    node_window = Window.partitionBy("node")

    def estimate_cost(matches: int) -> Column:
        """Estimate prefix cost, assuming equal-sized sets. Scanning n postings yields at most n / matches pairs.

        Returns null, which ``least`` skips, if a true match could share fewer than ``matches`` tokens.
        """
        in_prefix = F.expr(
            f"remaining + {matches} > {similarity.pair_overlap('size', 'size')}"
        )
        n_scanned = F.sum(F.when(in_prefix, F.col("n_listed") - 1).otherwise(0)).over(
            node_window
        )
        estimate = F.struct(
            n_scanned * (_ENTRY_COST + 2 * F.col("size") / matches),
            F.lit(matches).alias("matches"),
        )
        return F.when(
            F.expr(f"{matches} <= {similarity.least_overlap('size')}"), estimate
        )

    prefix_columns = {
        "matches": F.least(*map(estimate_cost, range(1, _MAX_MATCHES + 1)))["matches"],
        "lowest": F.min("level").over(node_window),
        "rank": F.row_number().over(node_window.orderBy(F.desc("remaining"))),
    }
    return (
        skew_join(postings, list_stats.filter("n_listed > 1"), ["token"])
        .withColumns(prefix_columns)
        .filter("lowest = 1 AND level <= matches")
        # Positional filter: a posting too late in its set to match the list's smallest set can't match any.
        .filter(
            f"remaining + least(matches, rank) > {similarity.pair_overlap('size', 'smallest')}"
        )
        .select(
            "token", "node", "size", "remaining", "rank", "matches", "n_listed", "hub"
        )
    )


def _hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each node that appears in a long posting list with the hub of its longest list."""
    by_node = prefixes.filter(f"n_listed > {_LONG_LIST_THRESHOLD}").groupBy(
        F.col("node").alias("a")
    )
    return by_node.agg(
        F.max_by("hub", F.struct("n_listed", "token")).alias("b")
    ).filter("a != b")


def _candidate_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return node pairs ``a``, ``b`` from different components whose prefixes have enough matches.

    ``family`` identifies a component of already connected nodes. Only nodes outside a posting list's
    largest component probe that list, and lists with a single component are skipped.
    """
    list_stats = (
        prefixes.groupBy("token", "family")
        .count()
        .groupBy("token")
        .agg(
            # Break ties deterministically so a retried task picks the same component.
            F.max(F.struct("count", "family"))["family"].alias("largest"),
            F.expr(f"ceil((sum(count) - max(count)) / {_TILE})")
            .cast("int")
            .alias("tile_rows"),
            F.expr(f"ceil(sum(count) / {_TILE})").cast("int").alias("tile_columns"),
        )
    )
    postings = materialize(
        skew_join(
            prefixes.drop("n_listed", "hub"),
            list_stats.filter("tile_rows > 0"),
            ["token"],
        )
    )
    probe_side = postings.filter("family != largest").select(
        _tile_columns("x", own="tile_rows", every="tile_columns")
    )
    index_side = postings.select(
        _tile_columns("y", own="tile_columns", every="tile_rows")
    )
    required_matches = "least(x.matches, y.matches)"
    # A token's rank among a pair's matches can't exceed its rank in either node's prefix.
    max_overlap = f"least(x.remaining, y.remaining) + least({required_matches}, x.rank, y.rank) - 1"
    return (
        probe_side.join(index_side, ["token", "tile_rows", "tile_columns"])
        .filter("x.family < y.family OR y.family = y.largest")
        .filter(
            f"100 * least(x.size, y.size) >= {similarity.percent} * greatest(x.size, y.size)"
        )
        .filter(f"{max_overlap} >= {similarity.pair_overlap('x.size', 'y.size')}")
        .selectExpr(
            "least(x.node, y.node) AS a",
            "greatest(x.node, y.node) AS b",
            f"{required_matches} AS needed",
        )
        .groupBy("a", "b", "needed")
        .count()
        .filter("count >= needed")
        .select("a", "b")
    )


def _tile_columns(name: str, own: str, every: str) -> list[Column]:
    """Build columns that hash-bucket a posting on the ``own`` tile axis and replicate it along the ``every`` axis."""
    return [
        F.col("token"),
        F.pmod(F.hash("node"), own).alias(own),
        F.explode(F.sequence(F.lit(0), F.col(every) - 1)).alias(every),
        F.struct(
            "node", "size", "remaining", "rank", "matches", "family", "largest"
        ).alias(name),
    ]


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep pairs ``a``, ``b`` whose full shingle sets meet the Jaccard threshold.

    Adds the intersection size as ``shared`` and the union size as ``united``.
    """
    for side in ("a", "b"):
        side_sets = sets.select("node", "first_id", "tokens").toDF(
            side, f"{side}_id", f"{side}_tokens"
        )
        pairs = skew_join(pairs, side_sets, [side])
    return (
        pairs.withColumn(
            "shared", F.size(F.array_intersect("a_tokens", "b_tokens")).cast("long")
        )
        .withColumn("united", F.size("a_tokens") - F.col("shared") + F.size("b_tokens"))
        .filter(
            f"shared >= {similarity.pair_overlap('bigint(size(a_tokens))', 'size(b_tokens)')}"
        )
    )
