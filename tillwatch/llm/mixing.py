"""Mix sources to target weights using weighted sampling (Efraimidis and Spirakis, 2006).

Each source has a target word count and first contributes as many full epochs as fit. For the
remainder, each document gets an exponential sampling key scaled by its quality, and documents are
selected in key order while their cumulative size stays within the remaining budget. The first
document that does not fit may be very large, so the shortfall is filled in the same way from later
documents no larger than the shortfall, unless including that document gets closer to the target.

To avoid sorting a whole source, sizes are aggregated into about sqrt(n) key ranges, and only the
range in which a budget is exceeded is sorted. This yields two cutoffs per source, so the document
text is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.steps import stored_steps
from tillwatch.operators.joins import broadcast_if_small, lookup
from tillwatch.sources.scratch import Materializer, materialize

# Lower, null and NaN quality scores are clamped to this so that every document can be sampled.
MIN_QUALITY = 0.05

_UNLIMITED = 2**62

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches runs of ASCII symbols that are rare in prose, and repeated exclamation marks.
_SYMBOL_NOISE_PATTERN = r"[#$%&*+<=>@\\^_`{|}~]++|!!++"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence
    cycled over the sources in code point order, nulls last. ``share`` is the fraction of the total
    word count to allocate by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight. ``quality`` is a
    document's sampling weight within its source; the default favours fewer symbols per word.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    quality: Column | None = None
    seed: int = 0


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report each row's ``size``, source size, source ``target`` and contribution to the mix.

    ``copies`` is the number of times the row appears in the mix, and ``taken`` is ``copies`` times
    ``size``. Documents are never split, so a source can miss its target by up to half a document.
    Null or blank text has size 0 and no copies. A null source is treated as its own source.
    Sampling keys depend only on id, text and seed, so results are deterministic and duplicate rows
    are either all selected or all skipped. Other columns are ignored, and empty input returns an
    empty result.
    """
    keyed_df = materialize(_compute_sampling_keys(docs, config, col("doc_id")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return _with_copy_counts(keyed_df, keyed_df, config).select(
        col("row").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row with all its columns, repeated as often as ``build_mix_report`` reports."""
    keyed_df = _compute_sampling_keys(docs, config, struct("*"))
    with stored_steps(docs.sparkSession) as materializer:
        copies_df = _with_copy_counts(
            keyed_df, materializer(keyed_df.drop("row")), config
        )
    return copies_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _compute_sampling_keys(
    docs: DataFrame, config: MixConfig, payload: Column
) -> DataFrame:
    """Return ``row`` (the payload), ``source``, ``size`` and ``key`` (the log exponential key)."""
    doc_hash = xxhash64(lit(config.seed), "doc_id", "text")
    has_quality = config.quality is not None
    stats_df = docs.select(
        payload.alias("row"),
        "source",
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long").alias("size"),
        ((shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52).alias("uniform"),
        (
            config.quality
            if has_quality
            else regexp_count("text", lit(_SYMBOL_NOISE_PATTERN))
        ).alias("signal"),
    )
    quality = (
        col("signal").cast("double")
        if has_quality
        else 1 - try_divide("signal", "size")
    )
    quality = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    key = log(-log("uniform")) - log(least(quality, lit(1e300)))
    return stats_df.select("row", "source", "size", key.alias("key"))


def _with_copy_counts(
    df: DataFrame, keyed_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``copies`` and per-source statistics to ``df``, using the materialized ``keyed_df``."""
    # For any quality distribution, a unit interval holds at most 1/e of the log keys on average.
    key_range = floor(col("key") * math.ceil(math.sqrt(keyed_df.count()) / 4))
    with stored_steps(df.sparkSession) as materializer:
        plan_df = materialize(
            _build_sampling_plan(
                keyed_df.withColumn("range", key_range), config, materializer
            )
        )
    copies = when(col("size") > 0, col("epochs") + when(_is_sampled(), 1).otherwise(0))
    joined_df = lookup(df, broadcast_if_small(plan_df), ["source"])
    return joined_df.withColumn("copies", copies.otherwise(0).cast("int"))


def _build_sampling_plan(
    keyed_df: DataFrame, config: MixConfig, materializer: Materializer
) -> DataFrame:
    """Compute each source's target, full ``epochs``, and ``main`` and ``fill`` cutoffs."""
    sources_df = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = materializer(_allocate_targets(sources_df, config))
    plan_df = materializer(
        _with_cutoff(targets_df, keyed_df, "remainder", "main", materializer)
    )
    candidates_df = lookup(keyed_df, broadcast_if_small(plan_df), ["source"]).filter(
        _is_fill_candidate()
    )
    return _with_cutoff(
        plan_df,
        candidates_df.select(keyed_df.columns),
        "main.short",
        "fill",
        materializer,
    )


def _with_cutoff(
    sources_df: DataFrame,
    keyed_df: DataFrame,
    budget_col: str,
    output_col: str,
    materializer: Materializer,
) -> DataFrame:
    """Add the ``key`` at which each source's cumulative size first exceeds its budget.

    ``short`` is the shortfall without that key's documents, and ``over`` is the excess with them.
    """
    # Append a huge sentinel document to each source so that every budget is exceeded.
    sentinel = (
        lit(_UNLIMITED).alias("range"),
        lit(math.inf).alias("key"),
        lit(_UNLIMITED),
    )
    df = keyed_df.select("source", "range", "key", "size")
    df = df.union(sources_df.select("source", *sentinel))
    word_count = F.sum("size").alias("words")

    ranges_df = _with_preceding_word_count(
        df.groupBy("source", "range").agg(word_count), "range"
    )
    ranges_df = lookup(
        ranges_df,
        sources_df.select("source", col(budget_col).alias("wanted")),
        ["source"],
    )
    cutoff_ranges_df = materializer(
        _find_cutoff_rows(ranges_df).select("source", "range", "wanted")
    )

    in_range_df = lookup(
        df, broadcast_if_small(cutoff_ranges_df), ["source", "range"], "inner"
    )
    key_totals_df = _with_preceding_word_count(
        in_range_df.groupBy("source", "wanted", "key").agg(word_count), "key"
    )
    deviations = col("wanted").alias("short"), (col("words") - col("wanted")).alias(
        "over"
    )
    cutoffs_df = _find_cutoff_rows(key_totals_df).select(
        "source", struct("key", *deviations).alias(output_col)
    )
    return lookup(sources_df, cutoffs_df, ["source"])


def _find_cutoff_rows(totals_df: DataFrame) -> DataFrame:
    """Return each source's first row to exceed the budget, with the budget left in ``wanted``."""
    remaining_df = totals_df.withColumn("wanted", col("wanted") - col("before"))
    return remaining_df.filter("wanted >= 0 AND wanted < words")


def _is_fill_candidate() -> Column:
    return (col("key") > col("main.key")) & (col("size") <= col("main.short"))


def _is_sampled() -> Column:
    """Return whether a row is in the partial epoch, using the cutoff closest to the target."""
    key = col("key")
    main = col("main")
    fill = col("fill")
    in_fill = (key < fill["key"]) | (key == fill["key"]) & (
        fill["over"] < fill["short"]
    )
    should_overshoot = main["over"] < least(fill["short"], fill["over"])
    closes_gap = when(should_overshoot, key == main["key"]).otherwise(
        _is_fill_candidate() & in_fill
    )
    return (key < main["key"]) | closes_gap


def _with_preceding_word_count(totals_df: DataFrame, order_col: str) -> DataFrame:
    running_total = F.sum("words").over(Window.partitionBy("source").orderBy(order_col))
    return totals_df.withColumn("before", running_total - col("words"))


def _allocate_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget across sources, given one row per source.

    Sources reach their cap in ascending order of cap / weight. A source is capped if its weighted
    share of the budget left by the preceding sources is at least its cap.
    """
    weight = col("weight")
    cap = col("source_size") * config.max_epochs
    global_window = Window.partitionBy()
    ordered_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(global_window) * float(config.share)

    remaining_words = budget - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(global_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    reaches_cap = (weight > 0) & (cap * remaining_weight <= remaining_words * weight)
    flagged_df = sources_df.withColumn("weight", _weight(config.weights)).withColumn(
        "full", reaches_cap
    )

    is_capped = col("full")
    uncapped_words = budget - F.sum(when(is_capped, cap).otherwise(0)).over(
        global_window
    )
    uncapped_weight = F.sum(when(~is_capped, weight)).over(global_window)
    allocation = least(
        zeroifnull(try_divide(uncapped_words * weight, uncapped_weight)), cap
    )
    targets_df = flagged_df.withColumn(
        "target", when(is_capped, cap).otherwise(allocation)
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    return targets_df.select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        remainder.alias("remainder"),
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[position % len(weights)]
