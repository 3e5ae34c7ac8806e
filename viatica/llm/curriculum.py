"""Mix sources according to target weights that change during training.

A source's schedule is an array of ``weights`` at evenly spaced knots from the start of training (0)
to its end (1), with linear interpolation between them. Its integral determines the source's word budget.
Documents are read in the same shuffled order in every epoch, and each copy is assigned the position
at which the source's cumulative demand reaches the copy's midpoint. Sorting all copies by position
interleaves the sources according to their schedules and gives each copy its index in the training stream.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import WORD_PATTERN, runs_to_storage, sanitize_text
from viatica.operators.joins import attach_summary, skew_join
from viatica.operators.ordering import (
    assign_ranges,
    add_row_numbers,
    with_preceding_aggregate,
)
from viatica.scratch import materialize


def linear_schedule(mean: Column, start: float) -> Column:
    """Return a linear weight schedule that begins at ``start`` and averages ``mean``."""
    return F.array(F.lit(start), 2 * mean - start).cast("array<double>")


@runs_to_storage
def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    total_words: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the repeat count and training order for each row of ``doc_id``, ``source`` and ``text``.

    ``schedules`` has one row of ``source`` and ``weights`` per included source. The sources share a budget
    of ``total_words``, which defaults to the corpus size. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed to the other sources by weight.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's ``target``,
    ``taken`` (total words across the document's copies), the copies' ``positions`` on the schedule, and
    their ``turns`` (indices in the combined training stream, contiguous from 0). Documents are never split,
    and each source is within half a document plus half a word of its target. The result is deterministic.

    Null is a valid source, and sources without a schedule are not sampled. Null or empty texts get no
    copies. Rows with null or duplicate ids are treated as separate documents. Other columns are ignored.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = materialize(
        documents.select("doc_id", source_key, word_count.alias("size"))
    )
    targets = _compute_source_targets(
        doc_sizes, schedules.select(source_key, "weights"), total_words, max_repeats
    )
    with_copy_counts = _assign_copy_counts(
        attach_summary(_add_shuffled_offsets(doc_sizes, seed), targets, ["source"])
    )

    def compute_position(epoch: Column) -> Column:
        offset = F.when(epoch < F.col("passes"), F.col("before")).otherwise(
            F.least("before", "filled")
        )
        return _invert_cumulative_demand(
            (epoch * F.col("source_size") + offset + F.col("size") / 2)
            / F.col("source_taken")
        )

    epochs = F.slice(F.sequence(F.lit(0), "copies"), 1, F.col("copies").cast("int"))
    with_positions = with_copy_counts.select(
        "doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "before",
        F.transform(epochs, compute_position).alias("positions"),
    )
    return _interleave(materialize(with_positions)).drop("before")


def mix_documents(documents: DataFrame, schedules: DataFrame, **options) -> DataFrame:
    """Build the training stream from ``plan_curriculum``: one row per copy, globally sorted in training order.

    All input columns are preserved, so copies of a document share its id. When the result is written,
    file name order matches training order.
    """
    row = F.struct("*")
    keyed_docs = documents.select(
        F.struct("doc_id", F.xxhash64(F.to_json(row))).alias("doc_id"), row.alias("row")
    )
    plan = plan_curriculum(
        keyed_docs.select("doc_id", "row.source", "row.text"), schedules, **options
    )
    # Exact duplicates each have their own row in the plan, so deduplicate the documents to avoid join fan-out.
    unique_docs = (
        keyed_docs.dropDuplicates(["doc_id"])
        if _has_duplicate_ids(plan)
        else keyed_docs
    )
    sampled_docs = skew_join(
        plan.filter("taken > 0").select("doc_id", "turns"), unique_docs, ["doc_id"]
    )
    return (
        sampled_docs.withColumn("turn", F.explode("turns"))
        .orderBy("turn")
        .select("row.*")
    )


def _has_duplicate_ids(plan: DataFrame) -> bool:
    return not plan.groupBy("doc_id").count().filter("count > 1").isEmpty()


def _compute_source_targets(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    total_words: int | None,
    max_repeats: int,
) -> DataFrame:
    """Return each source's size, word ``target``, ``weights`` and cumulative ``demand`` at each knot."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    knots = "CASE WHEN size(weights) > 1 THEN weights ELSE array_repeat(coalesce(get(weights, 0), 0), 2) END"
    trapezoid_sum = "aggregate(slice(weights, 1, i), 0D, (total, w) -> total + w) + (weight - weights[0]) / 2"
    sources = materialize(
        source_sizes.join(schedules, "source", "left")
        .withColumn("weights", F.expr(knots).cast("array<double>"))
        .withColumn(
            "demand", F.expr(f"transform(weights, (weight, i) -> {trapezoid_sum})")
        )
    )
    weights_check = "forall(weights, w -> (w >= 0 AND w < double('inf')) IS TRUE)"
    schedules_check = f"every({weights_check}) AND count(*) = count(DISTINCT source)"
    corpus_size, is_valid = sources.selectExpr(
        "coalesce(sum(source_size), 0)", f"({schedules_check}) IS NOT FALSE"
    ).first()
    if not is_valid:
        raise ValueError(
            "A source needs at most one schedule, with weights that are finite and not negative."
        )

    cap = max_repeats * F.col("source_size")
    weight = F.element_at("demand", -1) / (F.size("demand") - 1)
    budget = corpus_size if total_words is None else total_words
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        count, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if not uncapped_weight or count == n_capped:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        n_capped = count


def _add_shuffled_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, each document's word offset in a seeded shuffle of its source."""
    sort_keys = ["lot", "doc_id", "size", "row"]
    # The row id only breaks ties between otherwise identical rows, so large groups of them can span partitions.
    hashed = doc_sizes.withColumns(
        {
            "lot": F.xxhash64("doc_id", F.lit(seed)),
            "row": F.monotonically_increasing_id(),
        }
    )
    ranges = assign_ranges(hashed, ["source"], sort_keys)
    with_offsets = with_preceding_aggregate(
        ranges, ["source"], sort_keys, "before", F.col("size"), F.sum, operator.add
    )
    return materialize(
        with_offsets.selectExpr(
            "doc_id", "source", "size", "coalesce(before, 0) AS before"
        )
    )


def _assign_copy_counts(df: DataFrame) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled.

    After a source's full epochs (``passes``), a partial epoch selects documents in order while they fit
    the budget, totalling ``filled`` words. It ends with the remaining document, if any, that most reduces
    the distance to the target.
    """
    df = df.selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS passes",
        "bigint(round(target)) - passes * source_size AS rest",
        "before + size <= rest AS fits",
    )
    partial_epochs = df.groupBy("source").agg(
        F.expr("sum(if(fits, size, 0)) AS filled")
    )
    df = attach_summary(df, partial_epochs, ["source"]).withColumn(
        "miss", F.expr("abs(rest - filled - size)")
    )
    best_fit = F.expr(
        "min(struct(miss, before, size)) FILTER (WHERE NOT fits AND miss < rest - filled) AS closer"
    )
    return attach_summary(
        df, df.groupBy("source").agg(best_fit), ["source"]
    ).selectExpr(
        "*",
        "if(size = 0, 0, passes + int(fits OR before <=> closer.before)) AS copies",
        "passes * source_size + filled + coalesce(closer.size, 0) AS source_taken",
    )


def _interleave(df: DataFrame) -> DataFrame:
    """Globally sort all copies into one stream, and add each document's indices (``turns``) and words ``taken``.

    Ties on position are broken by id. Documents with the same id differ in source or word offset (``before``)
    unless they are empty, so documents without copies bypass the aggregation.
    """
    doc_columns = df.drop("positions").columns
    copies = df.select(*doc_columns, F.explode("positions").alias("position"))
    stream = add_row_numbers(
        copies, ["position", "doc_id", "source", "before"], "turn", after=-1
    )
    sampled_docs = stream.groupBy(*doc_columns).agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    )
    return sampled_docs.unionByName(
        df.filter("size(positions) = 0").selectExpr(
            "*", "0L AS taken", "array() AS turns"
        )
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the schedule position where a source's cumulative demand reaches ``fraction`` (< 1) of its total.

    Cumulative demand is quadratic between adjacent knots, so this solves that segment's quadratic equation.
    """
    weights = F.col("weights")
    demand = F.col("demand")
    target_demand = fraction * F.element_at(demand, -1)
    segment = (
        F.size(F.filter(demand, lambda knot_demand: knot_demand <= target_demand)) - 1
    )
    remaining = target_demand - demand[segment]
    weight = weights[segment]
    target_weight = F.sqrt(
        F.greatest(
            weight * weight + 2 * (weights[segment + 1] - weight) * remaining,
            F.lit(0.0),
        )
    )
    return (
        segment
        + F.coalesce(F.try_divide(2 * remaining, weight + target_weight), F.lit(0.0))
    ) / (F.size(weights) - 1)
