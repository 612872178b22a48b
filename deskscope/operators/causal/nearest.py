"""Exact greedy nearest-neighbour matching without replacement, without materializing candidate pairs.

The result is equivalent to sorting all treated-control pairs within the caliper by distance, treated id and
control id, and accepting each pair whose cases are both still unmatched. That procedure always consumes the
cases of one score in id order, so it can operate on counts: a *run* matches a range of positions at one score
to a range of equal length at another, in a single row regardless of that length.

1. Index the cases by id within each arm and score.
2. Match equal scores first, which leaves at most one bucket of unmatched cases per score.
3. Partition the buckets into bands of bounded weight and match each band in one task. A few ids per bucket let the
   task break small ties. Unresolved buckets are deferred to the next pass, whose bands are shifted by half a band.
4. Between passes, resolve two buckets that tie for a third in bulk, with a distributed ranking of their merged ids.
   Only chains of several ties go back to a task, with more ids per bucket.
5. Explode the runs into positions and join them back to the cases.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskscope.functions.aggregates import row_count
from deskscope.functions.numeric import alias_columns, zero_if_null
from deskscope.operators.causal import piles as pile_pairing
from deskscope.operators.causal.piles import (
    BAND_RESULT_SCHEMA,
    MATCH_RUN_SCHEMA,
    ScoreBand,
    ScoreBucket,
)
from deskscope.operators.core.joins import broadcast_or_salted_join
from deskscope.operators.core.ordering import (
    assign_fixed_width_blocks,
    with_running_totals,
    with_row_index,
)
from deskscope.operators.core.reshape import replicate_rows, union_all
from deskscope.session import (
    checkpoint_dataframe,
    register_modules_by_value,
    get_shuffle_partitions,
)

# With this many buckets per band, each bucket is far from the boundaries in one of the two band layouts.
MIN_BUCKETS_PER_BAND = 16

_BUCKET_COLUMNS = ["score", "treatment", "start", "stop"]

register_modules_by_value(pile_pairing)


@dataclass(frozen=True)
class TaskBudget:
    """Limits on the case ids loaded per task and per bucket. They affect the number of passes, never the matches."""

    ids_per_task: int = 1 << 19
    ids_per_pile: int = 16

    @property
    def ids_per_tied_pile(self) -> int:
        """The higher id limit for a bucket that is known to be tied."""
        return max(self.ids_per_task // MIN_BUCKETS_PER_BAND, self.ids_per_pile)


def _match_equal_scores(indexed_cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the match runs at distance 0 and the buckets of cases left unmatched."""
    counts = indexed_cases.groupBy("score").agg(
        F.count_if(F.col("treatment") == 1).alias("treated"),
        F.count_if(F.col("treatment") == 0).alias("controls"),
    )
    num_pairs = F.least("treated", "controls")
    score = F.col("score")
    zero = F.lit(0)
    run = {
        "treatment": zero,
        "start": zero,
        "stop": num_pairs,
        "partner_score": score,
        "partner_start": zero,
    }
    unmatched = {
        "treatment": (F.col("treated") > F.col("controls")).cast("long"),
        "start": num_pairs,
        "stop": F.greatest("treated", "controls"),
    }
    has_cases = F.col("start") < F.col("stop")
    return counts.select(score, *alias_columns(run)).where(has_cases), counts.select(
        score, *alias_columns(unmatched)
    ).where(has_cases)


def _with_case_ids(
    buckets: DataFrame, indexed_cases: DataFrame, max_ids: int
) -> DataFrame:
    """Add the ``ids`` of each bucket's first ``max_ids`` cases."""
    last_position = F.least(F.col("start") + max_ids, F.col("stop")) - 1
    return (
        buckets.select(
            *_BUCKET_COLUMNS,
            F.explode(F.sequence("start", last_position)).alias("place"),
        )
        .join(indexed_cases.hint("merge"), ["treatment", "score", "place"])
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.sort_array(F.collect_list("case_id")).alias("ids"))
    )


def _assign_score_bands(
    buckets: DataFrame, budget: TaskBudget, shift: float
) -> DataFrame:
    """Add each bucket's ``band`` and, per arm, the scores of the nearest buckets ``outside`` that band."""
    weighted = buckets.withColumn(
        "weight", F.greatest(F.size("ids"), F.lit(budget.ids_per_pile))
    )
    if (weighted.agg(F.sum("weight")).first()[0] or 0) <= budget.ids_per_task:
        return buckets.withColumns(
            {
                "band": F.lit(0),
                "outside": F.array_repeat(F.array().cast("array<long>"), 2),
            }
        )
    band = F.floor(
        F.col("weight_before") / (MIN_BUCKETS_PER_BAND * budget.ids_per_tied_pile)
        + shift
    )
    running_totals = with_running_totals(
        assign_fixed_width_blocks(weighted, "score"), [], ["score"], ["weight"]
    )
    banded = running_totals.select(*buckets.columns, band.alias("band"))
    # These unpartitioned windows process only one row per band.
    preceding_bands = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    following_bands = Window.orderBy(F.desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def get_adjacent_scores(arm: int) -> Column:
        score = F.when(F.col("treatment") == arm, F.col("score"))
        return F.array_compact(
            F.array(
                F.max(F.max(score)).over(preceding_bands),
                F.min(F.min(score)).over(following_bands),
            )
        )

    adjacent_scores = banded.groupBy("band").agg(
        F.array(get_adjacent_scores(0), get_adjacent_scores(1)).alias("outside")
    )
    return banded.repartition(
        get_shuffle_partitions(buckets.sparkSession), "band"
    ).join(adjacent_scores, "band")


def _pair_off_bands(banded: DataFrame, caliper: int | None) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(BAND_RESULT_SCHEMA))
    columns = [*_BUCKET_COLUMNS, "ids"]

    def match_band(band: pa.Table) -> pa.Table:
        buckets = [
            ScoreBucket(**row)
            for row in band.sort_by("score").select(columns).to_pylist()
        ]
        return pa.Table.from_pylist(
            ScoreBand(buckets, band["outside"][0].as_py(), caliper).pair_off(), schema
        )

    return banded.groupBy("band").applyInArrow(match_band, BAND_RESULT_SCHEMA)


def _resolve_tied_buckets(
    buckets: DataFrame, indexed_cases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match each shared bucket to its two tied buckets in case id order. Return the runs and remaining buckets."""
    tied_buckets = buckets.where(F.col("shares").isNotNull()).select(
        *_BUCKET_COLUMNS, "shares"
    )
    candidates = broadcast_or_salted_join(
        indexed_cases, tied_buckets, ["treatment", "score"], ["place"]
    ).where(F.col("place") >= F.col("start"))
    run = {
        "start": F.col("place"),
        "stop": F.col("place") + 1,
        "partner_score": F.col("shares.score"),
        "partner_start": F.col("shares.start") + F.col("turn"),
    }
    matched = with_row_index(candidates, ["shares"], ["case_id"], "turn").where(
        run["partner_start"] < F.col("shares.stop")
    )
    runs = checkpoint_dataframe(
        matched.select("score", "treatment", *alias_columns(run))
    )
    match_counts = (
        runs.select(F.explode(F.array("score", "partner_score")).alias("score"))
        .groupBy("score")
        .count()
    )
    remaining = buckets.join(match_counts, "score", "left").withColumns(
        {
            "start": F.col("start") + zero_if_null("count"),
            "is_tied": F.col("is_tied") | F.col("count").isNotNull(),
        }
    )
    return runs, remaining.where(F.col("start") < F.col("stop"))


def _find_match_runs(
    indexed_cases: DataFrame, caliper: int | None, budget: TaskBudget
) -> DataFrame:
    exact_runs, buckets = _match_equal_scores(indexed_cases)
    runs = [exact_runs]
    buckets = _with_case_ids(buckets, indexed_cases, budget.ids_per_pile)
    # The nearest unmatched pair lies well inside a band in one of the two layouts, so the passes keep making progress.
    for shift in cycle([0.0, 0.5]):
        band_results = checkpoint_dataframe(
            _pair_off_bands(
                _assign_score_bands(checkpoint_dataframe(buckets), budget, shift),
                caliper,
            )
        )
        runs.append(
            band_results.where(F.col("partner_score").isNotNull()).select(
                *StructType.fromDDL(MATCH_RUN_SCHEMA).names
            )
        )
        buckets = band_results.where(F.col("partner_score").isNull())
        num_deferred, num_tied, num_sharing = buckets.agg(
            row_count(), F.count_if("is_tied"), F.count("shares")
        ).first()
        if not num_deferred:
            break
        if num_sharing:
            tie_runs, buckets = _resolve_tied_buckets(buckets, indexed_cases)
            runs.append(tie_runs)
        untied = buckets.where(~F.col("is_tied")).select(
            *_BUCKET_COLUMNS, F.slice("ids", 1, budget.ids_per_pile).alias("ids")
        )
        buckets = (
            untied.union(
                _with_case_ids(
                    buckets.where("is_tied"), indexed_cases, budget.ids_per_tied_pile
                )
            )
            if num_tied
            else untied
        )
    return union_all(runs)


def _explode_match_runs(runs: DataFrame) -> DataFrame:
    """Explode the runs into one row per matched pair of positions."""
    source, partner = (
        F.struct(
            F.col(f"{prefix}score").alias("score"),
            (F.col(f"{prefix}start") + F.col("offset")).alias("place"),
        )
        for prefix in ("", "partner_")
    )
    return replicate_rows(runs, F.col("stop") - F.col("start")).select(
        F.when(F.col("treatment") == 1, source).otherwise(partner).alias("treated"),
        F.when(F.col("treatment") == 0, source).otherwise(partner).alias("control"),
    )


def _match_once(cases: DataFrame, caliper: int | None, budget: TaskBudget) -> DataFrame:
    indexed_cases = checkpoint_dataframe(
        with_row_index(cases, ["treatment", "score"], ["case_id"], "place")
    )
    pairs = _explode_match_runs(_find_match_runs(indexed_cases, caliper, budget))
    for arm, arm_name in enumerate(["control", "treated"]):
        arm_cases = indexed_cases.where(F.col("treatment") == arm).select(
            F.struct("score", "place"), "case_id", "outcome"
        )
        # Spark estimates an explode's size from its input, so without the hint it would broadcast any number of pairs.
        pairs = pairs.join(
            arm_cases.toDF(arm_name, f"{arm_name}_id", f"{arm_name}_outcome").hint(
                "merge"
            ),
            arm_name,
        )
    return pairs.select(
        "treated_id",
        "control_id",
        F.abs(F.col("treated.score") - F.col("control.score")).alias("distance"),
        (F.col("treated_outcome") - F.col("control_outcome")).alias(
            "outcome_difference"
        ),
    )


def match_nearest(
    cases: DataFrame,
    caliper: int | None,
    max_matches: int = 1,
    budget: TaskBudget = TaskBudget(),
) -> DataFrame:
    """Match each treated case to up to ``max_matches`` nearest controls, within the caliper if one is given.

    ``cases`` must have a unique ``case_id``, a ``treatment`` of 1 or 0, an integer ``score`` and an ``outcome``. Each
    ``match_no`` is one round of greedy matching between all treated cases and the controls unused in earlier rounds.
    """
    available = cases.select(
        "case_id",
        F.col("treatment").cast("long"),
        F.col("score").cast("long"),
        "outcome",
    )
    matchings = [_match_once(available, caliper, budget)]
    for _ in range(1, max_matches):
        matchings[-1] = checkpoint_dataframe(matchings[-1])
        matched_controls = matchings[-1].select(F.col("control_id").alias("case_id"))
        available = available.join(
            matched_controls.hint("merge"), "case_id", "left_anti"
        )
        matchings.append(_match_once(available, caliper, budget))
    return union_all(
        pairs.select(
            "treated_id", F.lit(match_no).alias("match_no"), *pairs.columns[1:]
        )
        for match_no, pairs in enumerate(matchings, 1)
    )
