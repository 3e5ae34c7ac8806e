"""Resolve chains of links to their terminal nodes, where every origin has exactly one target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.scratch import materialize


def resolve_chains(links_df: DataFrame, name_loops: bool = False) -> DataFrame:
    """Follow ``(origin, target)`` links to a node that has no outgoing link or links to itself.

    Returns ``origin``, its ``final`` node and the number of ``hops``. The last two are null for a chain
    that enters a cycle. With ``name_loops``, ``loop`` identifies that cycle by its smallest node.

    Uses pointer jumping: each iteration joins every unresolved path to the path starting at its last
    node, doubling its length. A chain of n links takes about log2(n) iterations.
    """
    paths_df = links_df.toDF("origin", "at").selectExpr(
        "origin",
        "at",
        "bigint(origin != at) AS hops",
        "origin = at AS ended",
        "at AS least_seen",
        "at AS least_ahead",
    )
    resolved_dfs = [paths_df.filter("ended")]
    active_df = paths_df.filter("NOT ended")
    n_active = None
    while True:
        paths_df = materialize(
            _double_paths(active_df, union_all([*resolved_dfs, active_df]))
        )
        n_paths, n_resolved, n_changed = paths_df.selectExpr(
            "count(*)", "count_if(ended)", "count_if(moved)"
        ).first()
        if n_active is not None and n_paths > n_active:
            raise ValueError(
                "An origin has more than one link, so the walks would multiply without end."
            )
        resolved_dfs.append(paths_df.filter("ended"))
        active_df = paths_df.filter("NOT ended")
        n_active = n_paths - n_resolved
        # A chain has a suffix of every shorter length, so if an iteration resolves no paths, the rest enter cycles.
        if n_active == 0 or (n_resolved == 0 and not (name_loops and n_changed)):
            break
    terminals_df = union_all(resolved_dfs).selectExpr("origin", "at AS final", "hops")
    cycles_df = (
        active_df.select("origin", F.col("least_ahead").alias("loop"))
        if name_loops
        else active_df.select("origin")
    )
    return union_all([terminals_df, cycles_df])


def _double_paths(active_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each active path with the path that starts at its last node.

    ``least_seen`` is the smallest node on the whole path and ``least_ahead`` the smallest on its second half.
    Once neither changes for any path, every second half contains the smallest node of its cycle.
    """
    next_paths_df = all_paths_df.selectExpr(
        "origin AS at", "struct(at, hops, ended, least_seen, least_ahead) AS next"
    )
    return skew_join(active_df, next_paths_df, ["at"], "left").selectExpr(
        "origin",
        "coalesce(next.at, at) AS at",
        "hops + coalesce(next.hops, 0) AS hops",
        "coalesce(next.ended, true) AS ended",
        "least(least_seen, next.least_seen) AS least_seen",
        "next.least_seen AS least_ahead",
        "next.least_seen < least_seen OR next.least_ahead != least_ahead OR next.least_seen != least_ahead AS moved",
    )
