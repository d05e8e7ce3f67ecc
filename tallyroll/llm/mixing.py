"""Mix sources to target weights using systematic sampling.

Each document covers an interval of its source's cumulative sum of expected copies. The intervals are
shifted by one random offset per source, and a document is emitted once for every integer in its interval
(Madow, "On the Theory of Systematic Sampling, II", 1949). Each copy count is therefore the expected value
rounded down or up. Documents are sorted by size, which keeps the difference between a source's sampled
word count and its target within the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.corpus import (
    packed_row,
    materialize_with_tie_breakers,
    unpack_row,
    text_or_empty,
    word_count,
)
from tallyroll.llm.ordered import with_exclusive_prefix_sum
from tallyroll.operators.joins import join_skewed
from tallyroll.operators.ranking import with_position
from tallyroll.storage.scratch import materialize

# Adds ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are summed as decimals: a sum of doubles would depend on the partitioning.
_DIGITS = 12
_EXACT = f"decimal(18, {_DIGITS})"


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Look up each source's weight by name. Sources missing from ``weights`` are excluded from the mix."""
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(by_source)).cast("array<string>"), F.lit(list(by_source.values()))
    )
    weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
        lookup[F.col("source")]
    )
    return lambda sources: sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        numbered = with_position(sources, F.col("source").asc_nulls_last())
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), index)
        )

    return assign_weights


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a DataFrame with one ``source_size`` and ``weight`` per source.

    The budget, ``share`` of the total size, is allocated by weight. Each source is capped at ``max_epochs``
    times its own size, and the excess is redistributed until no source exceeds its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28, 15)"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / float(uncapped_weight) <= size_per_weight
        ):
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = remaining_budget / float(uncapped_weight)


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the number of ``copies`` to sample.

    ``size`` defaults to the word count; see ``source_targets`` for ``share`` and ``max_epochs``. A null
    source is treated like any other. Documents of size 0 get no copies. Every row is a separate document,
    regardless of its ``doc_id``. The plan is deterministic for the same rows and ``seed``.
    """
    plan = _plan(documents, weighting, size, share, max_epochs, seed)
    return unpack_row(plan, "size", "source_size", "target", "copies")


def mix(
    documents: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``documents`` unchanged, once per copy assigned by ``plan_mix``."""
    plan = _plan(documents, weighting, size, share, max_epochs, seed)
    return unpack_row(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _plan(
    documents: DataFrame,
    weighting: Weighting,
    size: Column | None,
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    size = (
        word_count(text_or_empty())
        if size is None
        else F.coalesce(size.cast("long"), F.lit(0))
    )
    rows = materialize_with_tie_breakers(
        documents.select(
            packed_row(),
            "source",
            size.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        ).withColumn("bytes", F.octet_length(F.col("row").cast("string")))
    )
    sources = materialize(
        weighting(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = source_targets(sources, share, max_epochs).select(
        "source", "source_size", "target"
    )

    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    with_targets = join_skewed(rows, targets, ["source"], spread_by="serial")
    cumulative = with_exclusive_prefix_sum(
        with_targets.withColumn("expected", sampling_rate.cast(_EXACT)),
        "before",
        F.col("expected"),
        order=[F.col("size"), F.col("draw"), F.col("tie"), F.col("serial")],
        within=F.col("source"),
        weight=F.col("bytes"),
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**_DIGITS)) / 10**_DIGITS
    ).cast(_EXACT)
    start = F.col("before").cast(f"decimal(30, {_DIGITS})") + offset
    return cumulative.withColumn(
        "copies", (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    )
