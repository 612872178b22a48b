"""Incremental refresh of summary tables from the rows loaded since their last refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.operators.tickets.summaries import (
    TOTALS,
    WAREHOUSE_SUMMARIES,
    SummarySpec,
    merge_totals,
)
from deskscope.operators.tickets.warehouse import clean_landed_tickets
from deskscope.session import run_concurrently
from deskscope.sources.store import Store, Version


def _watermark_filter(version: Version) -> Column:
    return F.col("loaded_at") <= F.lit(version.notes["loaded_until"]).cast(
        "timestamp_ntz"
    )


def get_load_stats(raw_tickets: DataFrame, *extra_aggs: Column) -> dict:
    """Return the row count (``rows``), the high watermark (``loaded_until``) and any extra aggregates."""
    watermark = F.max("loaded_at").cast("string").alias("loaded_until")
    return (
        raw_tickets.agg(row_count().alias("rows"), watermark, *extra_aggs)
        .first()
        .asDict()
    )


def publish_summary(
    summary: SummarySpec, totals: DataFrame, load_stats: Mapping, store: Store
) -> DataFrame:
    """Publish ``totals``, the summary derived from them and their ``load_stats``, and return the summary table."""
    with store.publishing(summary.name) as version:
        version.write(TOTALS, totals)
        version.write(summary.name, summary.finish(version.read(TOTALS)))
        version.notes.update(
            rows=load_stats["rows"], loaded_until=load_stats["loaded_until"]
        )
    return version.read(summary.name)


def refresh_summaries(
    raw_tickets: DataFrame,
    store: Store,
    summaries: Sequence[SummarySpec] = WAREHOUSE_SUMMARIES,
    rebuild: bool = False,
) -> dict[str, DataFrame]:
    """Refresh each summary to cover all of ``raw_tickets`` and return the stored tables by name.

    Each summary is committed together with its ``loaded_at`` high watermark and source row count, so repeated
    or restarted refreshes are idempotent. If the number of rows at or before the watermark has changed because
    of late arrivals or deletes, the summary is fully rebuilt. In-place updates don't change the count, so they
    require ``rebuild=True``.
    """
    stored_versions = {
        summary.name: version
        for summary in summaries
        if not rebuild and (version := store.find(summary.name))
    }
    load_stats = get_load_stats(
        raw_tickets,
        *[
            F.count_if(_watermark_filter(version)).alias(name)
            for name, version in stored_versions.items()
        ],
    )

    def refresh_summary(summary: SummarySpec) -> DataFrame:
        previous_version = stored_versions.get(summary.name)
        if (
            previous_version
            and 0 < previous_version.notes["rows"] == load_stats[summary.name]
        ):
            if previous_version.notes["rows"] == load_stats["rows"]:
                return previous_version.read(summary.name)
            incremental_totals = summary.tally(
                clean_landed_tickets(
                    raw_tickets.filter(~_watermark_filter(previous_version))
                )
            )
            totals = merge_totals(
                summary, previous_version.read(TOTALS), incremental_totals
            )
        else:
            totals = summary.tally(clean_landed_tickets(raw_tickets))
        return publish_summary(summary, totals, load_stats, store)

    return run_concurrently(
        store.spark,
        {summary.name: partial(refresh_summary, summary) for summary in summaries},
    )
