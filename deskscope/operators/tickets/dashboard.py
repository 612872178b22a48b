"""Support dashboard metrics, computed from the clean ticket table and its marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskscope.functions.aggregates import correlation, percent_of_rows, row_count
from deskscope.functions.labels import bucket_label_inclusive, lookup
from deskscope.functions.numeric import all_of, alias_columns, zero_if_null, percent
from deskscope.operators.core.histograms import bin_index, compute_histograms
from deskscope.operators.core.joins import broadcast_or_salted_join, null_safe_join
from deskscope.operators.core.percentiles import with_percentiles
from deskscope.operators.core.reshape import (
    METRIC,
    VALUE,
    unpivot_metrics,
    top_n_rows,
    union_all,
)
from deskscope.session import checkpoint_dataframe

FILTERS = ["channel", "priority", "issue_type"]
KPI_METRICS = ["total_tickets", "avg_csat", "solved_rate", "sla_breach_rate"]
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Agent performance tiers, mapped to their inclusive upper bounds on average CSAT.
PERFORMANCE_TIERS = {
    "Needs Improvement": 3.5,
    "Solid Performer": 4.2,
    "Top Performer": float("inf"),
}

# Weights of the volume and CSAT ranks in an issue type's improvement priority score.
VOLUME_WEIGHT = 0.4
CSAT_WEIGHT = 0.6


def kpi_cards(daily_mart: DataFrame, days: int = 30) -> DataFrame:
    """Return one row of KPIs over the latest ``days`` daily mart rows, with deltas against the second-latest day."""

    def value_on_day(recency: int, name: str) -> Column:
        return F.max(F.when(F.col("recency") == recency, F.col(name)))

    kpi_exprs = {
        "latest_date": F.max("created_date"),
        "day_count": row_count().cast("int"),
        "total_tickets": F.sum("total_tickets"),
        "tickets_delta": value_on_day(1, "total_tickets")
        - value_on_day(2, "total_tickets"),
        "avg_csat": F.avg("avg_csat"),
        "csat_delta": F.avg("avg_csat") - value_on_day(2, "avg_csat"),
        "solved_rate": F.avg("solved_rate"),
        "solved_rate_delta": F.avg("solved_rate") - value_on_day(2, "solved_rate"),
        "sla_breach_rate": F.avg("sla_breach_rate"),
        "sla_breach_delta": F.avg("sla_breach_rate")
        - value_on_day(2, "sla_breach_rate"),
    }
    return top_n_rows(daily_mart, [F.desc("created_date")], days, "recency").agg(
        *alias_columns(kpi_exprs)
    )


def apply_filters(tickets: DataFrame, **filter_values: str | None) -> DataFrame:
    """Return the tickets that match all given filter values, such as ``priority="High"``. ``None`` means "All"."""
    return tickets.filter(
        all_of(
            F.col(name) == value
            for name, value in filter_values.items()
            if value is not None
        )
    )


def filter_options(tickets: DataFrame) -> DataFrame:
    """Return the available values for each filter, with their row counts."""
    options = tickets.unpivot([], FILTERS, "filter_name", "filter_value").dropna()
    return options.groupBy("filter_name", "filter_value").agg(
        row_count().alias("tickets")
    )


def _expand_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per filter combination that it matches. Null means "All"."""
    for name in FILTERS:
        df = df.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )
    return df


def filter_statistics(tickets: DataFrame) -> DataFrame:
    """Compute ticket statistics for every filter combination that matches at least one ticket. Null means "All".

    Only totals and value counts are expanded to the eight grouping sets, never individual ticket rows.
    """
    mean_specs = {
        "avg_resolution_min": "resolution_time_min",
        "avg_first_response_min": "first_response_time_min",
        "avg_csat": "csat_score",
    }
    percentile_specs = {
        "p90_resolution_min": ("resolution_time_min", 0.9),
        "p50_first_response_min": ("first_response_time_min", 0.5),
    }
    totals = tickets.groupBy(*FILTERS).agg(
        row_count().alias("total_tickets"),
        *[F.sum(column).alias(column) for column in mean_specs.values()],
    )
    filter_stats = (
        _expand_filter_combinations(totals)
        .groupBy(*FILTERS)
        .agg(
            F.sum("total_tickets").alias("total_tickets"),
            *[
                (F.sum(column) / F.sum("total_tickets")).alias(name)
                for name, column in mean_specs.items()
            ],
        )
    )
    durations = unpivot_metrics(
        tickets, FILTERS, [column for column, _ in percentile_specs.values()]
    )
    duration_counts = durations.groupBy(*FILTERS, METRIC, VALUE).agg(
        row_count().alias("n")
    )
    return with_percentiles(
        filter_stats,
        _expand_filter_combinations(duration_counts),
        FILTERS,
        percentile_specs,
    )


def recent_tickets(tickets: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest tickets (list 'all') and the latest SLA breaches (list 'sla_breach')."""
    detail_cols = [
        "issue_type",
        "priority",
        "status",
        "csat_score",
        "resolution_time_min",
        "agent_name",
    ]
    order_by = [
        F.desc("ticket_created_at"),
        *[F.asc_nulls_last(name) for name in ["ticket_id", *detail_cols]],
    ]
    dated_tickets = tickets.filter(F.col("ticket_created_at").isNotNull())
    return union_all(
        top_n_rows(df, order_by, limit, "list_place").select(
            F.lit(name).alias("list_name"),
            "list_place",
            "ticket_id",
            "ticket_created_at",
            *detail_cols,
        )
        for name, df in {
            "all": dated_tickets,
            "sla_breach": dated_tickets.filter("sla_breach"),
        }.items()
    )


def duration_histograms(tickets: DataFrame, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of resolution time and first response time."""
    return compute_histograms(
        tickets,
        [],
        ["resolution_time_min", "first_response_time_min"],
        {"tickets": F.lit(True)},
        bins,
    )


def _histograms_by_filters(
    tickets: DataFrame, assign_filter_keys: Callable[[DataFrame], DataFrame], bins: int
) -> DataFrame:
    duration_cols = {
        "resolution": "resolution_time_min",
        "response": "first_response_time_min",
    }
    group_cols = [*FILTERS, METRIC]
    duration_counts = (
        unpivot_metrics(tickets, FILTERS, list(duration_cols.values()))
        .groupBy(*group_cols, VALUE)
        .agg(row_count().alias("n"))
    )
    keyed_counts = assign_filter_keys(checkpoint_dataframe(duration_counts))
    ranges = checkpoint_dataframe(
        keyed_counts.groupBy(*group_cols).agg(
            F.min(VALUE).alias("lo"), F.max(VALUE).alias("hi")
        )
    )
    binned_counts = broadcast_or_salted_join(
        keyed_counts, ranges, group_cols, spread_by=[VALUE]
    ).withColumn(
        "bin_no", bin_index(F.col(VALUE), F.col("lo"), F.col("hi") - F.col("lo"), bins)
    )
    bin_exprs = [
        F.sum(F.when(F.col("bin_no") == bin_no, F.col("n")).otherwise(0))
        for bin_no in range(bins)
    ]
    histograms = binned_counts.groupBy(*group_cols, "lo", "hi").agg(
        F.sum("n").alias("n"), F.array(*bin_exprs).alias("bins")
    )
    pivot_exprs = {
        f"{prefix}_{field}": F.max(F.when(F.col(METRIC) == metric, F.col(field)))
        for prefix, metric in duration_cols.items()
        for field in ("lo", "hi", "bins")
    }
    return histograms.groupBy(*FILTERS).agg(
        F.max("n").alias("total_tickets"), *alias_columns(pivot_exprs)
    )


def _recent_tickets_by_filters(
    tickets: DataFrame, assign_filter_keys: Callable[[DataFrame], DataFrame], limit: int
) -> DataFrame:
    detail_cols = ["ticket_id", "issue_type", "priority", "status", "csat_score"]
    order_by = [
        F.desc("ticket.ticket_created_at"),
        *[F.asc_nulls_last(f"ticket.{name}") for name in detail_cols],
    ]

    def get_latest_tickets(df: DataFrame) -> DataFrame:
        """Keep the latest ``limit`` tickets per group. Spark also applies the limit pre-shuffle, which avoids skew."""
        row_number = F.row_number().over(
            Window.partitionBy(*FILTERS).orderBy(*order_by)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= limit)

    dated_tickets = tickets.dropna(subset=["ticket_created_at"])
    candidates = get_latest_tickets(
        dated_tickets.select(
            *FILTERS, F.struct("ticket_created_at", *detail_cols).alias("ticket")
        )
    )
    ticket_array = F.sort_array(F.collect_list(F.struct("place", "ticket")))["ticket"]
    return (
        get_latest_tickets(assign_filter_keys(candidates))
        .groupBy(*FILTERS)
        .agg(ticket_array.alias("recent_tickets"))
    )


def drilldown(
    tickets: DataFrame,
    filter_values: Mapping[str, str | None] | None = None,
    bins: int = 50,
    limit: int = 50,
) -> DataFrame:
    """Return both duration histograms and ``recent_tickets`` for ``filter_values``, or every combination if omitted.

    Null means "All". Only value counts and each group's latest tickets are expanded to the filter combinations.
    """

    def assign_filter_keys(df: DataFrame) -> DataFrame:
        if filter_values is None:
            return _expand_filter_combinations(df)
        return df.withColumns(
            {name: F.lit(filter_values.get(name)).cast("string") for name in FILTERS}
        )

    filtered_tickets = apply_filters(tickets, **(filter_values or {}))
    histograms = _histograms_by_filters(filtered_tickets, assign_filter_keys, bins)
    latest_tickets = _recent_tickets_by_filters(
        filtered_tickets, assign_filter_keys, limit
    )
    return null_safe_join(histograms, latest_tickets, FILTERS).withColumn(
        "recent_tickets", F.coalesce("recent_tickets", F.array())
    )


def agent_leaderboard(agent_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each agent's performance tier and the team averages, ranking the ``top_n`` by CSAT and by volume."""
    agent_keys = ["agent_id", "agent_name"]
    agents = checkpoint_dataframe(
        agent_mart.select(
            *agent_keys, "tickets_handled", "avg_csat", "avg_resolution_min"
        )
    )
    leaderboard = agents
    for rank_col, measure in {
        "csat_place": "avg_csat",
        "volume_place": "tickets_handled",
    }.items():
        top_agents = top_n_rows(
            agents, [F.desc(measure), *agent_keys], top_n, rank_col
        ).select(*agent_keys, rank_col)
        leaderboard = leaderboard.join(F.broadcast(top_agents), agent_keys, "left")
    return leaderboard.select(
        *agent_keys,
        "tickets_handled",
        "avg_csat",
        "csat_place",
        "volume_place",
        bucket_label_inclusive("avg_csat", PERFORMANCE_TIERS).alias("performance_tier"),
        agents.agg(F.avg("avg_csat")).scalar().alias("team_avg_csat"),
        agents.agg(F.avg("avg_resolution_min"))
        .scalar()
        .alias("team_avg_resolution_min"),
    )


def improvement_ranking(issue_mart: DataFrame) -> DataFrame:
    """Score the seven standard issue types by high volume and low CSAT; a lower score means higher priority."""

    def average_rank(order_by: Column) -> Column:
        window = Window.orderBy(order_by)
        return F.floor((F.rank().over(window) + row_count().over(window)) / 2).cast(
            "int"
        )

    volume_rank = average_rank(F.desc("total_tickets"))
    csat_rank = average_rank(F.asc("avg_csat"))
    return issue_mart.select(
        "issue_type",
        "total_tickets",
        "avg_csat",
        percent(
            "total_tickets", F.sum("total_tickets").over(Window.partitionBy())
        ).alias("share_pct"),
        volume_rank.alias("volume_rank"),
        csat_rank.alias("csat_rank"),
        (VOLUME_WEIGHT * volume_rank + CSAT_WEIGHT * csat_rank).alias("priority_score"),
        (F.row_number().over(Window.orderBy("avg_csat", "issue_type")) == 1).alias(
            "is_worst_csat"
        ),
    )


def trend_summary(tickets: DataFrame) -> DataFrame:
    """Return one row with SLA breach totals, mean day-over-day changes, and daily volume-quality correlations."""
    has_date = F.col("created_date").isNotNull()
    # Tickets with a null date form an extra group, which counts towards the totals but has no daily metrics.
    daily_stats = tickets.groupBy("created_date").agg(
        row_count().alias("rows"),
        F.count_if("sla_breach").alias("breaches"),
        F.when(has_date, F.count("ticket_id")).alias("volume"),
        F.when(has_date, F.avg("csat_score")).alias("csat"),
        F.when(has_date, percent_of_rows(F.col("sla_breach"))).alias("breach"),
        F.when(
            has_date,
            percent(F.count_if(F.col("status") == "Solved"), F.count("ticket_id")),
        ).alias("solved"),
    )
    for name in ("breach", "csat"):
        previous = F.lag(name).over(Window.orderBy("created_date"))
        daily_stats = daily_stats.withColumn(
            f"{name}_change", percent(F.col(name) - previous, previous)
        )
    return daily_stats.agg(
        zero_if_null(F.sum("breaches")).alias("total_breaches"),
        percent(F.sum("breaches"), F.sum("rows")).alias("breach_rate"),
        F.avg("breach_change").alias("breach_change_pct"),
        F.avg("csat_change").alias("csat_change_pct"),
        correlation("volume", "csat").alias("volume_csat_corr"),
        correlation(
            F.when(F.col("solved").isNotNull(), F.col("volume")), "solved"
        ).alias("volume_solved_corr"),
    )


def weekday_hour_profile(tickets: DataFrame) -> DataFrame:
    """Aggregate volume, CSAT and durations by weekday and by hour, flagging the peak and lowest-CSAT time slots."""
    slot_stats = (
        tickets.filter(F.col("ticket_created_at").isNotNull())
        .withColumnsRenamed({"created_dayofweek": "weekday", "created_hour": "hour"})
        .groupingSets([["weekday"], ["hour"]], "weekday", "hour")
        .agg(
            F.count("ticket_id").alias("total_tickets"),
            F.avg("csat_score").alias("avg_csat"),
            F.avg("resolution_time_min").alias("avg_resolution_min"),
            F.avg("first_response_time_min").alias("avg_first_response_min"),
        )
    )

    def is_top_ranked(order_by: Column) -> Column:
        return (
            F.row_number().over(Window.partitionBy("profile").orderBy(order_by, "slot"))
            == 1
        )

    return slot_stats.select(
        F.when(F.col("hour").isNull(), "weekday").otherwise("hour").alias("profile"),
        F.coalesce("weekday", "hour").alias("slot"),
        lookup("weekday", dict(enumerate(DAY_NAMES))).alias("day_name"),
        *slot_stats.columns[2:],
    ).withColumns(
        {
            "is_peak": is_top_ranked(F.desc("total_tickets")),
            "is_lowest_csat": is_top_ranked(F.asc("avg_csat")),
        }
    )
