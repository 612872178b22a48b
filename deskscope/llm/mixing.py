"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target word count. Every full epoch that fits in the target adds one copy of all the source's
documents. The remainder is sampled without replacement: every document gets an inclusion probability and is ranked
by the odds of a uniform random number divided by its inclusion odds, and the lowest ranks fill a fixed-size sample.
The random numbers are derived from row hashes, so results are deterministic.

Per-source data stays in DataFrames regardless of the number of sources, and ranking one source can span many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.llm.common.rows import ROW_KEY, row_key, split_by_bloom_filter
from deskscope.operators.core.joins import broadcast_or_salted_join, null_safe_join
from deskscope.operators.core.ordering import (
    assign_range_blocks,
    with_running_totals,
    with_row_index,
)
from deskscope.session import checkpoint_dataframe


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for the mix.

    The mix targets ``scale`` times the corpus word count and uses each source at most ``max_epochs`` times. Inclusion
    probabilities are proportional to a document's word count raised to ``size_power``: 1 samples in proportion to
    length, and 0 samples uniformly. The sample size is fixed in words, which meets the target to within half a
    document. With ``fix_documents`` it is fixed in documents instead, at the sum of the probabilities.
    """

    scale: float = 1.0
    max_epochs: float = 2.0
    size_power: float = 1.0
    fix_documents: bool = False
    seed: int = 0


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def cyclic_source_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = checkpoint_dataframe(
        docs.select("source", F.col("source").isNull().alias("is_null")).distinct()
    )
    indexed = with_row_index(sources, [], ["is_null", "source"], "place")
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return indexed.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def _with_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its limit."""
    limit = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_rate := (config.scale * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(limit, weight * words_per_weight)
            )
        words_per_weight = next_rate


def _select_word_counts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        row_key("source").alias(ROW_KEY),
        "source",
        word_count(F.col("text")).alias("size"),
        *extra_cols,
    )


def _sampling_weight(config: MixConfig) -> Column:
    """Return the unnormalized weight that a row's inclusion probability is proportional to."""
    return F.when(F.col("size") > 0, F.pow("size", F.lit(config.size_power))).otherwise(
        0.0
    )


def _with_pareto_rank(
    word_counts: DataFrame, targets: DataFrame, config: MixConfig, salt_col: str
) -> DataFrame:
    """Add full epochs (``certain``), words left to sample (``remainder``), ``probability`` and Pareto ``rank``."""
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    probability = F.least(
        F.coalesce(
            F.try_divide(remainder * _sampling_weight(config), "mass"), F.lit(0.0)
        ),
        F.lit(1.0),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(ROW_KEY, F.lit(config.seed)), 12) + 0.5
    ) / 2**52
    rank = F.try_divide(uniform * (1 - probability), (1 - uniform) * probability)
    return broadcast_or_salted_join(
        word_counts, targets, ["source"], [salt_col]
    ).withColumns(
        {
            "certain": full_epochs,
            "remainder": remainder,
            "probability": probability,
            "rank": rank,
        }
    )


def _copy_count(is_sampled: Column) -> Column:
    return F.when(
        F.col("size") > 0, F.col("certain") + is_sampled.cast("long")
    ).otherwise(0)


def _sample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-source targets and the ranked rows, each with an ``is_drawn`` flag and a ``copies`` count."""
    word_counts = checkpoint_dataframe(
        _select_word_counts(docs, F.monotonically_increasing_id().alias("row_no"))
    )
    totals = word_counts.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(_sampling_weight(config) * F.col("size")).alias("mass"),
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = null_safe_join(totals, source_weights, ["source"]).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    targets = _with_word_targets(checkpoint_dataframe(sources), config)

    is_eligible = F.col("probability") > 0
    units = F.when(
        is_eligible, F.lit(1) if config.fix_documents else F.col("size")
    ).otherwise(0)
    ranked = _with_pareto_rank(word_counts, targets, config, "row_no").withColumn(
        "units", units
    )
    sort_cols = ["rank", ROW_KEY, "row_no"]
    cumulative = with_running_totals(
        assign_range_blocks(ranked, ["source", *sort_cols]),
        ["source"],
        sort_cols,
        ["units", "probability"],
    )
    sample_size = F.col("probability_total" if config.fix_documents else "remainder")
    is_sampled = is_eligible & (
        F.col("units_before") + F.col("units") / 2 <= sample_size
    )
    return targets, cumulative.withColumns(
        {"is_drawn": is_sampled, "copies": _copy_count(is_sampled)}
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) to include in the mix.

    ``weights`` holds a ``weight`` per ``source``. Weights of duplicate sources are summed, and a source with a
    missing or negative weight is excluded. Null is treated as a regular source. For every row, the result has
    ``row_key``, ``doc_id``, ``size`` in words, ``source_size``, its source's ``target``, the number of words
    ``taken``, ``source``, ``copies`` and the inclusion ``probability`` of its last copy.

    Texts are never truncated; those that are null or have no words get size 0 and no copies. Duplicate rows and rows
    with a null id each count as a document, and rank ties are broken by id. Other columns are ignored, and empty
    input returns an empty plan.
    """
    _, plan = _sample_documents(docs, weights, config)
    return plan.select(
        ROW_KEY,
        F.col(ROW_KEY)["doc_id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "source",
        "copies",
        "probability",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by repeating each row, with all its columns, as many times as ``plan_mix`` specifies.

    ``copy_no`` numbers a document's copies from 1 and overwrites any input column of that name. Rows with the same
    id, text and source have their copy counts summed.

    The rank of a source's last sampled document is its cutoff, so each row's copy count can be derived from that
    cutoff. As long as the cutoffs fit in a broadcast, almost no text is shuffled except for duplicate rows.
    """
    targets, full_plan = _sample_documents(docs, weights, config)
    plan = checkpoint_dataframe(
        full_plan.select(ROW_KEY, "source", "rank", "is_drawn", "copies")
    )
    sort_key = F.struct("rank", ROW_KEY)
    last_sampled = (
        plan.filter("is_drawn").groupBy("source").agg(F.max(sort_key).alias("cut"))
    )
    cutoffs = checkpoint_dataframe(null_safe_join(targets, last_sampled, ["source"]))
    key_counts = plan.groupBy(ROW_KEY).agg(
        F.count("*").alias("rows"), F.sum("copies").alias("pooled")
    )
    duplicate_totals = checkpoint_dataframe(
        key_counts.filter(F.col("rows") > 1).drop("rows")
    )

    row = F.struct("*").alias("row")
    candidate_docs, unique_docs = (
        _select_word_counts(df, row)
        for df in split_by_bloom_filter(
            docs, row_key("source"), duplicate_totals.select(ROW_KEY)
        )
    )
    deduplicated = candidate_docs.dropDuplicates([ROW_KEY]).join(
        duplicate_totals, ROW_KEY, "left"
    )
    ranked = _with_pareto_rank(
        deduplicated.unionByName(unique_docs, allowMissingColumns=True),
        cutoffs,
        config,
        ROW_KEY,
    )
    is_sampled = (
        (F.col("probability") > 0)
        & F.col("cut").isNotNull()
        & (sort_key <= F.col("cut"))
    )
    copies = F.coalesce("pooled", _copy_count(is_sampled))
    exploded = ranked.select(
        "row",
        F.explode(F.array_remove(F.sequence(F.lit(0), copies), 0)).alias("copy_no"),
    )
    return exploded.select(
        F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")
