"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is first repeated in full as many times as fit its target. The remaining word count
sets the sample size. Each document gets an inclusion probability and is ranked by the odds of a
random number divided by the odds of that probability; the lowest ranks are sampled. Only built-in
expressions are used, and selecting the sample shuffles no text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.documents import (
    pack_row,
    one_based_indexes,
    unpack_row,
    text_or_empty,
    word_count,
)
from cabflow.llm.ordering import with_running_totals
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import materialize

# Adds ``weight`` to a DataFrame that has one row per ``source``, with its ``source_size``.
WeightFn = Callable[[DataFrame], DataFrame]

# Ranks are bucketed into this many bands. The band containing the cutoff is subdivided recursively
# until it has few enough ranks to sort or the random draws run out of precision.
_BANDS = 1 << 8
_SORTED_RANKS = 1 << 8
_MAX_BANDS = 1 << 48


@dataclass(frozen=True)
class MixConfig:
    """Allocates ``share`` of the corpus size by weight, using each source up to ``max_copies`` times.

    A document's ``size`` defaults to its word count. Inclusion probabilities are proportional to
    ``preference``, which defaults to the logarithm of the size and so slightly favours full texts
    over stubs.
    """

    weigh: WeightFn
    share: float = 1.0
    max_copies: int = 3
    size: Column | None = None
    preference: Column | None = None
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFn:
    """Return a function that assigns weights by source name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns weights round-robin, in source code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [F.col("source").isNull(), F.col("source")]
        ranked = with_running_totals(sources, order_by, rank=F.lit(1))
        weight_index = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.array(*map(F.lit, weights)), weight_index)
        )

    return assign_weights


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by allocating ``share`` of the total size in proportion to weight.

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    to the other sources by weight. If all are capped, the targets sum to less than requested.
    """
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= size * max_copies
        remaining = F.sum(size) * share - F.sum(
            F.when(is_capped, size * max_copies).otherwise(0)
        )
        [next_rate] = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= words_per_weight:
            target = F.least(weight * words_per_weight, size * max_copies)
            return sources.withColumn("target", target)
        words_per_weight = next_rate


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Each sample is cut off where its size is closest to the target, so a source misses its target by
    at most half a document. The result is deterministic for the same rows and seed.

    Null is treated as its own source. A null text or size counts as 0, and a document with a null
    or 0 preference appears only in full copies of its source. Rows with the same id (including
    null), source and size share one random draw. Output columns overwrite existing columns of the
    same name. Empty input produces empty output.
    """
    return unpack_row(
        _assign_copies(docs, config), "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row according to ``plan_mix``. Adds no columns."""
    return unpack_row(
        _assign_copies(docs, config).select(
            "row", F.explode(one_based_indexes(F.col("copies")))
        )
    )


def _assign_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        word_count(text_or_empty())
        if config.size is None
        else F.zeroifnull(config.size.cast("long"))
    )
    preference = (
        F.lit(None)
        if config.preference is None
        else F.greatest(config.preference, F.lit(0))
    )
    packed = pack_row(
        docs, group=F.struct("source"), size=size, preference=preference.cast("double")
    )
    row_hash = F.xxhash64(F.lit(config.seed), "row.doc_id", "row.source", "size")
    with_draws = packed.withColumns(
        {
            "preference": F.coalesce("preference", F.log1p("size")),
            "lot": (F.shiftrightunsigned(row_hash, 12) + 0.5) / (1 << 52),
        }
    )
    draws = materialize(with_draws.drop("row"))
    quotas = _with_cutoffs(draws, _compute_quotas(draws, config))

    is_sampled = (_inclusion_probability() >= 1) | (_sampling_rank() < F.col("cutoff"))
    copies = (F.col("whole_copies") + is_sampled.cast("int")).cast("int")
    return join_lookup(with_draws, quotas, ["group"], spread_by=["lot"]).withColumn(
        "copies", copies
    )


def _compute_quotas(draws: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full copies, sample size and probability per unit of preference."""
    sources = draws.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        # Decimal sums are order-independent, which keeps reruns deterministic.
        F.sum((F.col("preference") * F.col("size")).cast("decimal(28,6)")).alias(
            "preferred"
        ),
    )
    weighted = materialize(
        config.weigh(materialize(sources.select("*", "group.source")))
    )
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sample_size = F.col("target") - whole_copies * F.col("source_size")
    base_rate = F.coalesce(
        F.try_divide(sample_size, F.col("preferred").cast("double")), F.lit(0.0)
    )
    return with_source_targets(weighted, config.share, config.max_copies).select(
        "group",
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
        sample_size.alias("wanted"),
        base_rate.alias("chance"),
    )


def _inclusion_probability() -> Column:
    return F.least(F.col("chance") * F.col("preference"), F.lit(1.0))


def _sampling_rank() -> Column:
    """Return q = draw odds / inclusion odds, mapped to [0, 1] as the order-preserving q / (1 + q)."""
    draw = F.col("lot")
    probability = _inclusion_probability()
    numerator = draw * (1 - probability)
    return numerator / (numerator + (1 - draw) * probability)


def _cumulative_size_before(order_by: str) -> Column:
    window = (
        Window.partitionBy("group")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _with_cutoffs(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add ``cutoff`` to each quota: the lowest rank excluded from its sample."""
    ranked = join_lookup(draws, quotas, ["group"], spread_by=["lot"]).withColumn(
        "rank", _sampling_rank()
    )
    candidates = ranked.filter(F.col("rank") < 1).withColumnRenamed("wanted", "missing")
    min_excluded_rank = F.min(F.when(F.col("overshoots"), F.col("rank")))
    cutoffs = (
        _filter_to_cutoff_bands(candidates)
        .groupBy("group", "band_end", "missing", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "overshoots",
            _cumulative_size_before("rank") + F.col("size") / 2 > F.col("missing"),
        )
        .groupBy("group")
        .agg(F.coalesce(min_excluded_rank, F.max("band_end")).alias("cutoff"))
    )
    return materialize(quotas.join(cutoffs, "group", "left").fillna({"cutoff": 1.0}))


def _filter_to_cutoff_bands(
    candidates: DataFrame, num_bands: int = _BANDS
) -> DataFrame:
    """Filter candidates to the narrow rank band that contains their source's cutoff.

    ``missing`` becomes the word count still needed at the start of that band, and ``band_end`` is
    its upper bound. This is a radix selection: a band that still has many ranks is subdivided.
    """
    columns = ["group", "lot", "rank", "size", "missing"]
    banded = candidates.select(
        *columns, F.floor(F.col("rank") * num_bands).alias("band")
    )
    needs_split = (F.count("*") > _SORTED_RANKS) & (F.min("rank") < F.max("rank"))
    cutoff_bands = materialize(
        banded.groupBy("group", "missing", "band")
        .agg(F.sum("size").alias("size"), needs_split.alias("crowded"))
        .withColumn("missing", F.col("missing") - _cumulative_size_before("band"))
        .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("size")))
        .drop("size")
    )
    in_band = join_lookup(
        banded.drop("missing"), cutoff_bands, ["group", "band"], spread_by=["lot"]
    )
    if num_bands >= _MAX_BANDS or cutoff_bands.filter("crowded").isEmpty():
        return in_band.withColumn("band_end", (F.col("band") + 1) / num_bands)
    return _filter_to_cutoff_bands(
        materialize(in_band.select(columns)), num_bands * _BANDS
    )
