"""Mix sources to target weights by entropy balancing (Hainmueller 2012), using only SQL functions.

The sampling rates minimize relative entropy to taking every document once, subject to each
source's target word count and a cap on copies per document. They have the form

    rate = min(max_copies, exp(tilt * size))

with one exponential ``tilt`` per source. The tilts minimize a convex dual, whose gradient is each
source's expected word count minus its target. Newton's method solves for them with one aggregation
per iteration, and the rates are then rounded to integer copy counts. Per-source state stays in
DataFrames throughout, so there is no limit on the number of sources.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from fluxweave.functions.draws import random_bits, random_uniform
from fluxweave.llm.rows import WORD_PATTERN, PassthroughColumns, text_or_empty
from fluxweave.operators.ordering import number_rows
from fluxweave.workspace import materialize

_TOLERANCE = 1e-5
_MAX_ITERATIONS = 200

# Lookahead limits for one rounding pass: it scans this many buckets, and within them this many
# documents, past the last one that fits. The next pass handles the rest.
_SPARE_BUCKETS = 2
_SPARE_DOCUMENTS = 256


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("group", _source_key())
    numbered = number_rows(sources, [], ["group"])
    weight = get(
        lit([float(weight) for weight in weight_cycle]),
        (col("position") - 1) % len(weight_cycle),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``copies`` for a mixture of ``scale`` times the total word count.

    The word budget is split between sources by ``weight``. Each source is capped at ``max_copies``
    times its size, and the excess is redistributed to the others up to their own caps. Every row is
    returned with its ``size`` in words, its source's ``source_size`` and ``target``, its ``rate``
    and its ``copies``. A tilt moves the rates of long documents further from 1 than short ones.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    get no copies. Ids may be null or duplicated; rows with the same id, text and source get the
    same number of copies, so they count toward the target as one long document. The result is
    deterministic for a given ``seed``, regardless of input partitioning.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "scale must not be negative, and max_copies must be at least 1"
        )
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    sized_docs = passthrough.rows.withColumns(
        {
            "group": _source_key(),
            "size": regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint"),
            "lot": random_bits(seed, "mixture", "doc_id", "text"),
        }
    )
    doc_keys = materialize(sized_docs.select("group", "size", "lot"), "lots")
    sizes = materialize(
        doc_keys.groupBy("group", "size").agg(F.sum("size").alias("words")), "sizes"
    )

    tilts = _solve_tilts(
        sizes, _compute_source_targets(sizes, weights, scale, max_copies), max_copies
    )
    thresholds, extras = _select_round_ups(
        _build_rounding_queue(doc_keys, sizes, tilts, max_copies), tilts
    )

    # Per-source thresholds cover most rounding decisions, so the rows holding text are joined only
    # to two small tables: the thresholds and the extra round-ups.
    rate = _sampling_rate(max_copies)
    priority = _rounding_priority(max_copies)
    rounds_up = coalesce("spare", priority < col("threshold"), lit(False))
    return passthrough.result(
        sized_docs.join(thresholds, "group").join(extras, ["group", "lot"], "left"),
        "size",
        "source_size",
        "target",
        rate=rate,
        copies=floor(rate) + rounds_up.cast("int"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by the copy count from ``plan_mixture``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    plan = plan_mixture(passthrough.rows, weights, scale, max_copies, seed)
    copies = array_repeat(lit(0), col("copies").cast("int"))
    return passthrough.result(plan.withColumn("copy", explode(copies)))


def _source_key() -> Column:
    """Return a non-null join key for ``source`` that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("null"))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute the ``source_size``, ``shortest`` document size and ``target`` of each ``group``.

    Uses water-filling: the words per unit of weight increase until no more sources hit their cap.
    """
    size = col("size")
    sources = sizes.groupBy("group").agg(
        F.sum("words").alias("source_size"),
        F.min(when(size > 0, size)).alias("shortest"),
    )
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < math.inf))
    # Cast to decimal so that sums do not depend on row order.
    weights = valid_weights.groupBy(_source_key().alias("group")).agg(
        F.max("weight").cast("decimal(28, 12)").alias("weight")
    )
    sources = materialize(sources.join(weights, "group", "left"), "sources")

    weight = coalesce("weight", lit(0))
    max_words = max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = level * weight >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (scale * total_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(level * weight, max_words)).drop(
                "weight"
            )
        level = next_level


def _solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt``.

    Newton's method is applied to the log of the expected word count, which is nearly linear. The
    rate cap makes it non-smooth, so a step that leaves the bracket falls back to bisection.
    """
    tilt, target, low, high = map(col, ("tilt", "target", "low", "high"))
    is_capped = target >= max_copies * col("source_size")
    # Even the shortest document's rate is too low at the lower bound, and capped at the upper one.
    lower_bound = log(try_divide(target, "source_size") / 2) / col("shortest")
    upper_bound = math.log(2 * max_copies) / col("shortest")
    state = targets.withColumns(
        {
            "low": least(lower_bound, lit(0)),
            "high": upper_bound,
            "tilt": when(is_capped & (target > 0), upper_bound).otherwise(0.0),
            "solved": is_capped | (target == 0),
        }
    )
    rate = _sampling_rate(max_copies)
    expected = col("expected")
    sampled_words = col("words") * rate
    aggregates = {
        "expected": sampled_words,
        "slope": when(rate < max_copies, sampled_words * col("size")),
    }
    aggregates = [
        _deterministic_sum(value).alias(name) for name, value in aggregates.items()
    ]

    gradient = expected - target
    converged = col("solved") | (
        F.abs(gradient) <= _TOLERANCE * greatest(target, lit(1))
    )
    new_low = when(gradient < 0, tilt)
    new_high = when(gradient > 0, tilt)
    newton_tilt = tilt + try_divide(
        log(try_divide(target, expected)) * expected, "slope"
    )
    next_tilt = when(col("solved"), tilt).when(
        (newton_tilt > low) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_MAX_ITERATIONS):
        aggregated = sizes.join(state, "group").groupBy(*state.columns).agg(*aggregates)
        bracketed = aggregated.withColumns(
            {
                "solved": converged,
                "low": coalesce(new_low, low),
                "high": coalesce(new_high, high),
            }
        )
        updated = bracketed.withColumn("tilt", next_tilt.otherwise((low + high) / 2))
        state = materialize(updated.select(*state.columns), "tilts")
        if state.where(~col("solved")).isEmpty():
            return state.select("group", "source_size", "target", "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_ITERATIONS} iterations")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 10)")).cast("double")


def _rounding_priority(max_copies: int) -> Column:
    """Return a document's priority for rounding up, or null if its rate is an integer.

    Selecting in ascending priority order rounds each rate up with a probability close to its
    fractional part (Pareto sampling; Rosén 1997).
    """
    fraction = _sampling_rate(max_copies) % 1
    uniform = random_uniform(0, "rounding", "lot")
    return log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))


def _build_rounding_queue(
    doc_keys: DataFrame, sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Return the candidates for rounding up, with duplicate rows merged.

    Each has its source's ``gap``: the target minus the word count with all rates rounded down.
    """
    floor_words = F.sum(col("words") * floor(_sampling_rate(max_copies))).alias("whole")
    sources = sizes.join(tilts, "group").groupBy(*tilts.columns)
    sources = sources.agg(
        floor_words, F.sum(try_divide("words", "size")).alias("n_docs")
    )
    sources = materialize(
        sources.withColumn("gap", col("target") - col("whole")), "gaps"
    )

    priority = col("priority")
    queue = doc_keys.join(sources, "group").withColumn(
        "priority", _rounding_priority(max_copies)
    )
    # Bucket count and bucket size both grow with the square root of a source's document count.
    queue = queue.withColumn("bucket", floor(priority * sqrt("n_docs") / 16))
    grouped = queue.where(priority.isNotNull()).groupBy(
        "group", "gap", "bucket", "priority", "lot"
    )
    return materialize(grouped.agg(F.sum("size").alias("size")), "queue")


def _select_round_ups(
    queue: DataFrame, tilts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each source's ``threshold``, below which priorities round up, and the extra round-ups.

    Short documents may run out while the remaining gap is too small for a long one. A source that
    misses its target is therefore retried, starting with its shortest unselected document, and the
    attempt closer to the target is kept.
    """
    results, extras = _fill_gaps(queue, attempt=1)
    off_target = results.where(col("miss") > 0.5).select("group", "shortest")
    retry_queue = queue.join(off_target, "group").where(
        col("lot") != col("shortest.lot")
    )
    retry_queue = retry_queue.withColumn("gap", col("gap") - col("shortest.size"))
    retry_queue = materialize(retry_queue.select(queue.columns), "queue")
    if not retry_queue.isEmpty():
        results, extras = map(
            DataFrame.unionByName, (results, extras), _fill_gaps(retry_queue, attempt=2)
        )
        preselected = off_target.select(
            "group", lit(2).alias("attempt"), "shortest.lot"
        )
        extras = extras.unionByName(preselected)

    best = F.min(struct("miss", "attempt", "threshold")).alias("best")
    best_attempts = (
        results.groupBy("group")
        .agg(best)
        .select("group", "best.attempt", "best.threshold")
    )
    thresholds = materialize(tilts.join(best_attempts, "group", "left"), "choices")
    extras = (
        extras.join(thresholds, ["group", "attempt"])
        .select("group", "lot")
        .hint("rebalance")
    )
    return thresholds, materialize(extras, "spares").withColumn("spare", lit(True))


def _fill_gaps(queue: DataFrame, attempt: int) -> tuple[DataFrame, DataFrame]:
    """Greedily select, in priority order, every queued document that fits the remaining gap.

    Each pass processes the rest of the queue, excluding documents that no longer fit. Once none
    fits, the ``shortest`` one left is added if overshooting the target gives a smaller error.
    Returns each source's ``threshold`` and error (``miss``), and the extra round-ups that the
    threshold does not cover.
    """
    priority, size, gap, threshold = map(col, ("priority", "size", "gap", "threshold"))
    first_cutoffs = cutoffs = _run_rounding_pass(queue)
    remaining, selected = queue.drop("gap"), []
    while True:
        selected.append(cutoffs.select("group", explode("spares").alias("priority")))
        candidates = remaining.join(cutoffs, "group").where(
            (priority > col("last")) & (size <= gap)
        )
        candidates = materialize(candidates.select(queue.columns), "queue")
        if candidates.isEmpty():
            break
        remaining = candidates.drop("gap")
        cutoffs = _run_rounding_pass(candidates)
        below_threshold = remaining.join(cutoffs, "group").where(priority < threshold)
        selected.append(below_threshold.select("group", "priority"))

    selected = reduce(DataFrame.unionByName, selected).withColumn("spare", lit(True))
    flagged = queue.join(first_cutoffs.select("group", "threshold"), "group", "left")
    flagged = flagged.join(selected, ["group", "priority"], "left")
    flagged = materialize(flagged.withColumn("attempt", lit(attempt)), "marked")
    is_selected = coalesce("spare", priority < threshold, lit(False))
    results = flagged.groupBy("group", "attempt", "threshold").agg(
        (F.min(gap) - F.sum(when(is_selected, size).otherwise(0))).alias("gap"),
        F.min(when(~is_selected, struct(size, priority, "lot"))).alias("shortest"),
    )
    error = least(F.abs(gap), col("shortest.size") - gap)
    results = materialize(results.withColumn("miss", error), "outcomes")
    overshoot_docs = results.where(col("miss") < gap).select(
        "group", "attempt", "shortest.lot"
    )
    return results, flagged.where("spare").select(overshoot_docs.columns).unionByName(
        overshoot_docs
    )


def _run_rounding_pass(queue: DataFrame) -> DataFrame:
    """Run one pass, selecting each source's priorities below ``threshold`` or listed in ``spares``.

    Documents are selected until the next would exceed the target. A lookahead, up to priority
    ``last``, then picks extra documents to reduce the ``gap``. To avoid sorting an entire source,
    totals per priority bucket locate the cutoff, and only the few buckets there are sorted.
    """
    priority, size, gap, bucket = map(col, ("priority", "size", "gap", "bucket"))
    bucket_totals = queue.groupBy("group", "gap", "bucket").agg(
        F.sum(size).alias("size")
    )
    cutoff_buckets = bucket_totals.withColumn(
        "gap", gap - _cumulative_words("bucket") + size
    ).where(gap >= 0)
    cutoff_buckets = cutoff_buckets.groupBy("group").agg(
        F.max(bucket).alias("edge"), F.min(gap).alias("gap")
    )

    candidates = queue.drop("gap").join(materialize(cutoff_buckets, "edges"), "group")
    candidates = candidates.where(
        bucket.between(col("edge"), col("edge") + _SPARE_BUCKETS)
    )
    candidates = candidates.groupBy("group", "gap", "priority").agg(
        F.sum(size).alias("size")
    )
    candidates = candidates.withColumn("left", gap - _cumulative_words("priority"))
    exceeds_target = col("left") < 0
    lookahead_rank = count_if(exceeds_target).over(
        Window.partitionBy("group").orderBy("priority")
    )
    cutoffs = candidates.withColumn("behind", lookahead_rank).where(
        col("behind") <= _SPARE_DOCUMENTS
    )
    cutoffs = cutoffs.groupBy("group").agg(
        F.min(when(exceeds_target, priority)).alias("threshold"),
        F.max(when(exceeds_target, col("left") + size)).alias("gap"),
        F.max(when(exceeds_target, priority)).alias("last"),
        sort_array(collect_list(when(exceeds_target, struct(priority, size)))).alias(
            "waiting"
        ),
    )
    cutoffs = cutoffs.select(
        "group",
        coalesce("threshold", lit(math.inf)).alias("threshold"),
        "last",
        inline(array(_select_spares(col("waiting"), gap))),
    )
    return materialize(cutoffs, "ends")


def _cumulative_words(order_by: str) -> Column:
    return F.sum("size").over(Window.partitionBy("group").orderBy(order_by))


def _select_spares(candidates: Column, gap: Column) -> Column:
    """Greedily select candidates that fit the gap; return the gap left and their priorities."""

    def make_state(remaining_gap: Column, selected: Column) -> Column:
        return struct(remaining_gap.alias("gap"), selected.alias("spares"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = make_state(
            acc["gap"] - doc["size"], array_append(acc["spares"], doc["priority"])
        )
        return when(doc["size"] <= acc["gap"], updated).otherwise(acc)

    return aggregate(
        candidates, make_state(gap, array().cast("array<double>")), add_if_fits
    )
