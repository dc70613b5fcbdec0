"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target word count is first filled with as many full copies of the source as fit. The
remainder is sampled without replacement, with inclusion probability proportional to document size.
Documents are ranked by the odds of a uniform draw divided by their inclusion odds, and the lowest
ranks are selected. The sample size is fixed in words rather than documents, so the result is
within half a document of the target.

Only a cutoff rank per source is computed, from a narrow table of document sizes. It is applied by
joining against one row per source, so the document texts are never sorted or grouped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.texts import word_count
from trendlearn.operators.ordering import exclusive_prefix_sum, with_position
from trendlearn.workspace import materialize

# Ranks are log odds with logistic noise, so a bin's expected share of a source is at most 1/4096.
_BINS_PER_UNIT = 1024
_EPSILON = 1e-15


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source", F.lit(0).alias("all")).distinct()
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    numbered = with_position(sources, ["all"], [F.asc_nulls_last("source")])
    return numbered.select("source", F.lit(list(cycle))[cycle_index].alias("weight"))


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``size``, ``source_size``, ``target`` and the number of ``copies`` per row.

    ``weights`` maps each ``source`` to a ``weight``. Sources without a positive weight get no
    copies, and null is treated as a regular source. The budget, ``share`` of the total word count,
    is split by weight. Each target is capped at ``max_copies`` times the source size, and the
    excess is redistributed to the other sources.

    Null or blank texts have size 0 and appear only in full copies of their source. The random draw
    depends only on ``seed``, ``doc_id`` and size, so reruns are deterministic and rows that match
    on all three, such as duplicates, are selected or skipped together. Long texts are counted and
    copied without truncation. All rows and other columns are preserved, and empty input produces
    empty output.
    """

    def select_with_size(*extra_columns: Column) -> DataFrame:
        source_key = F.struct("source").alias("origin")
        return documents.select(
            *extra_columns, "doc_id", source_key, word_count().alias("size")
        )

    sizes = materialize(select_with_size(), "document-sizes")
    targets = _compute_source_targets(sizes, weights, share, max_copies)
    ranked = sizes.join(targets, "origin").withColumn("rank", _pareto_rank(seed))
    plan = materialize(
        targets.join(_find_rank_cutoffs(ranked), "origin", "left"), "mixing-plan"
    )

    is_sampled = (F.col("size") > 0) & (_pareto_rank(seed) < F.col("cut_off"))
    copies = F.col("whole") + F.when(is_sampled, 1).otherwise(0)
    passthrough_columns = documents.drop("size", "source_size", "target", "copies")["*"]
    return (
        select_with_size(F.struct(passthrough_columns).alias("row"))
        .join(plan, "origin")
        .select("row.*", "size", "source_size", "target", copies.alias("copies"))
    )


def explode_copies(allocated: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding or replacing the zero-based ``copy_no``."""
    copy_numbers = F.sequence(F.lit(0), F.col("copies") - 1)
    return allocated.withColumn(
        "copy_no", F.explode(F.when(F.col("copies") > 0, copy_numbers))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count, number of full copies and remainder to sample."""
    by_source = weights.groupBy(F.struct("source").alias("origin"))
    sum_of_squares = F.sum((F.col("size") * F.col("size")).cast("decimal(28)")).cast(
        "double"
    )
    sources = materialize(
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), sum_of_squares.alias("size_squares"))
        .join(by_source.agg(F.max("weight").alias("weight")), "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0))),
        "source-sizes",
    )
    size = F.col("source_size")
    cap = size * float(max_copies)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, share, cap)
    )
    full_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    remainder = target - full_copies * size
    return sources.withColumns(
        {"target": target, "whole": full_copies, "rest": remainder}
    ).drop("weight")


def _solve_words_per_weight(sources: DataFrame, share: float, cap: Column) -> float:
    """Find words per unit weight by water-filling: uncapped sources absorb the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _pareto_rank(seed: int) -> Column:
    """Return the log ratio of a uniform draw's odds to the inclusion odds."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12)
    uniform = (bits + 0.5) / 2**52
    # Inclusion probability is proportional to size, scaled so the expected word count is `rest`.
    inclusion_prob = (
        F.col("rest") * F.col("size") / F.greatest("size_squares", F.lit(1.0))
    )
    clipped_prob = F.least(
        F.greatest(inclusion_prob, F.lit(_EPSILON)), F.lit(1 - _EPSILON)
    )
    return F.log(uniform / (1 - uniform)) - F.log(clipped_prob / (1 - clipped_prob))


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's exclusive rank cutoff, sorting only the bin where the target is met."""
    binned = ranked.filter(F.col("size") > 0).withColumn(
        "bin", F.floor(F.col("rank") * _BINS_PER_UNIT)
    )
    cutoff_bins = materialize(
        binned.groupBy("origin", "bin")
        .agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
        .withColumn(
            "missing",
            F.col("rest") - exclusive_prefix_sum("words", ["origin"], ["bin"]),
        )
        .filter((F.col("missing") >= 0) & (F.col("missing") < F.col("words")))
        .select("origin", "bin", "missing"),
        "last-bins",
    )
    midpoint = exclusive_prefix_sum("size", ["origin"], ["rank"]) + F.col("size") / 2
    bin_end = (F.col("bin") + 1) / _BINS_PER_UNIT
    return (
        binned.join(cutoff_bins, ["origin", "bin"])
        .withColumn(
            "stop",
            F.when(midpoint > F.col("missing"), F.col("rank")).otherwise(bin_end),
        )
        .groupBy("origin")
        .agg(F.min("stop").alias("cut_off"))
    )
