"""Forecasts for every daily series in a series table.

All forecasts share a common schema: one row per series and ``horizon``, with ``forecast_date``, the model's
``params``, ``predicted`` and the prediction interval bounds ``ci_lower`` and ``ci_upper``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from deskscope.functions.distributions import z_critical
from deskscope.functions.numeric import (
    clip_lower,
    interval_bounds,
    alias_columns,
    zero_if_null,
    safe_divide,
    square,
)
from deskscope.operators.core.joins import null_safe_join
from deskscope.operators.core.reshape import union_all
from deskscope.operators.series import fitting, patterns
from deskscope.operators.series.grid import ordered_series_window, full_series_window
from deskscope.operators.series.patterns import MIN_PERIODS, DAYS_PER_WEEK
from deskscope.session import checkpoint_dataframe, register_modules_by_value

MAX_HORIZON = 30
MIN_DAYS_TO_FIT = 14

register_modules_by_value(fitting)


def _build_histories(
    series_df: DataFrame, keys: Sequence[str], value: str, min_days: int = 1
) -> DataFrame:
    """Collect each series with at least ``min_days`` values into one row with a ``history`` array and ``last_date``."""
    observations = F.sort_array(
        F.collect_list(F.struct("series_date", F.col(value).cast("double").alias("y")))
    )
    non_null_df = series_df.where(F.col(value).isNotNull())
    histories_df = non_null_df.groupBy(*keys).agg(
        observations["y"].alias("history"), F.max("series_date").alias("last_date")
    )
    return histories_df.where(F.size("history") >= min_days)


def _fit_in_parallel(histories_df: DataFrame, fit_fn: Callable) -> DataFrame:
    """Add a ``fit`` column. Fitting is CPU-heavy relative to the data size, so repartition across all cores first."""
    schema = StructType.fromDDL(fitting.FIT_SCHEMA)

    @F.pandas_udf(schema)
    def fit_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_fn(history) for history in batch], columns=schema.names
        )

    num_partitions = histories_df.sparkSession.sparkContext.defaultParallelism
    # Marked nondeterministic only to prevent the optimizer from evaluating the UDF twice.
    return histories_df.repartition(num_partitions).withColumn(
        "fit", fit_udf.asNondeterministic()("history")
    )


def _explode_forecasts(
    fitted_df: DataFrame, keys: Sequence[str], alpha: float, *extra_cols: str
) -> DataFrame:
    step = F.col("step")
    return fitted_df.select(
        "*", F.posexplode("fit.predicted").alias("step", "predicted")
    ).select(
        *keys,
        (step + 1).alias("horizon"),
        F.date_add("last_date", step + 1).alias("forecast_date"),
        "fit.params",
        "predicted",
        *interval_bounds(
            "predicted", z_critical(alpha) * F.col("fit.std_errors")[step]
        ),
        *extra_cols,
    )


def simple_smoothing(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int = 7,
    weight: float = 0.3,
    alpha: float = 0.05,
) -> DataFrame:
    """Return a flat forecast using simple exponential smoothing. The interval width scales with sqrt(horizon)."""

    def update_state(state: Column, actual: Column) -> Column:
        level = state["level"] + weight * (actual - state["level"])
        error_sums = {
            "errors": state["errors"] + (actual - level),
            "squares": state["squares"] + square(actual - level),
        }
        return F.struct(*alias_columns({"level": level, **error_sums}))

    def finalize_fit(state: Column) -> Column:
        day_count = F.size("history")
        variance = clip_lower(
            state["squares"] / day_count - square(state["errors"] / day_count), 0.0
        )
        fit_fields = {
            "params": F.array(F.lit(weight)),
            "predicted": F.array_repeat(state["level"], horizon),
            "std_errors": F.transform(
                F.sequence(F.lit(1), F.lit(horizon)),
                lambda step: F.sqrt(variance * step),
            ),
        }
        return F.struct(*alias_columns(fit_fields))

    initial_state = F.struct(
        *alias_columns(
            {"level": F.get("history", 0), "errors": F.lit(0.0), "squares": F.lit(0.0)}
        )
    )
    fitted_df = _build_histories(series_df, keys, value).withColumn(
        "fit", F.aggregate("history", initial_state, update_state, finalize_fit)
    )
    return _explode_forecasts(fitted_df, keys, alpha)


def holt_winters(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int = 7,
    period: int = DAYS_PER_WEEK,
    trend: bool = True,
    seasonal: bool = True,
    alpha: float = 0.05,
) -> DataFrame:
    """Forecast each series spanning at least two periods with additive Holt-Winters.

    ``params`` holds the level, trend and seasonal smoothing parameters.
    """
    fit_fn = partial(
        fitting.fit_holt_winters,
        horizon=horizon,
        period=period,
        trend=trend,
        seasonal=seasonal,
    )
    return _explode_forecasts(
        _fit_in_parallel(_build_histories(series_df, keys, value, 2 * period), fit_fn),
        keys,
        alpha,
    )


def arima(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int = 7,
    order: tuple[int, int, int] = (1, 1, 1),
    alpha: float = 0.05,
) -> DataFrame:
    """Forecast each series spanning at least two weeks with least-squares ARIMA.

    ``params`` holds the AR coefficients followed by the MA coefficients.
    """
    fit_fn = partial(fitting.fit_arima, horizon=horizon, order=order)
    return _explode_forecasts(
        _fit_in_parallel(
            _build_histories(series_df, keys, value, MIN_DAYS_TO_FIT), fit_fn
        ),
        keys,
        alpha,
    )


def seasonal_arima(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int = 7,
    order: tuple[int, int, int] = (1, 1, 1),
    seasonal_order: tuple[int, int, int] = (1, 1, 1),
    period: int = DAYS_PER_WEEK,
    alpha: float = 0.05,
    simplify_short: bool = False,
) -> DataFrame:
    """Forecast with maximum-likelihood seasonal ARIMA, adding ``model_name``, ``aic`` and ``bic`` columns.

    Estimates are null if a series is empty after differencing. With ``simplify_short``, series shorter than four
    periods fall back to non-seasonal ARIMA, or to a random walk if they are shorter than two weeks.
    """
    zero_order = (0, 0, 0)
    models = [
        (
            "seasonal_arima",
            MIN_PERIODS * period if simplify_short else 1,
            order,
            seasonal_order,
        )
    ]
    if simplify_short:
        models += [
            ("arima", MIN_DAYS_TO_FIT, order, zero_order),
            ("random_walk", 1, (0, 1, 0), zero_order),
        ]
    fit_fn = partial(fitting.fit_seasonal_arima, period=period)

    def fit_with_fallback(history):
        orders = next(
            orders for _, min_days, *orders in models if len(history) >= min_days
        )
        return fit_fn(history, horizon, *orders)

    model_name = F.coalesce(
        *[F.when(F.size("history") >= min_days, name) for name, min_days, *_ in models]
    )
    fitted_df = _fit_in_parallel(
        _build_histories(series_df, keys, value).withColumn("model_name", model_name),
        fit_with_fallback,
    )
    return _explode_forecasts(
        fitted_df, keys, alpha, "model_name", "fit.aic", "fit.bic"
    )


def compare_arima_orders(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    orders: Sequence[Sequence[int]],
    horizon: int = 7,
) -> DataFrame:
    """Return the coefficients, likelihood, AIC, BIC and forecast, with one row per series and order (p, d, q).

    ``is_best`` flags the lowest AIC, breaking ties by the smallest p and q. It is computed separately for each d
    because likelihoods are not comparable across differencing orders.
    """
    return_type = ArrayType(StructType.fromDDL(fitting.ORDER_SCHEMA))
    fit_orders = fitting.fit_orders
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def fit_udf(histories: pa.Array) -> pa.Array:
        return pa.array(
            [fit_orders(history, horizon, orders) for history in histories.to_pylist()],
            arrow_type,
        )

    histories_df = _build_histories(series_df, keys, value).repartition(
        series_df.sparkSession.sparkContext.defaultParallelism
    )
    fitted_df = histories_df.select(
        *keys, fit_udf.asNondeterministic()("history").alias("fits")
    ).select(*keys, F.inline("fits"))
    aic_rank = F.row_number().over(
        Window.partitionBy(*keys, "d").orderBy(F.asc_nulls_last("aic"), "p", "q")
    )
    return fitted_df.withColumn("is_best", (aic_rank == 1) & F.col("aic").isNotNull())


MODELS = {"simple": simple_smoothing, "holt_winters": holt_winters, "arima": arima}


def forecast_with_profile(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    horizon: int = 7,
    model: str = "auto",
) -> DataFrame:
    """Forecast each series and add its seasonality flag, trend type and anomaly count.

    ``model`` is one of ``MODELS``, or 'auto' to use Holt-Winters for seasonal series and ARIMA otherwise.
    Series shorter than two weeks always fall back to simple exponential smoothing.
    """
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON} days, not {horizon}")
    if model not in ("auto", *MODELS):
        raise ValueError(
            f"model must be 'auto' or one of {list(MODELS)}, not {model!r}"
        )
    profiles_df = patterns.measure_seasonality(series_df, keys, value)
    profiles_df = null_safe_join(
        profiles_df,
        patterns.compute_trends(series_df, keys, value).select(*keys, "trend_type"),
        keys,
    )
    profiles_df = null_safe_join(
        profiles_df,
        patterns.detect_anomalies(series_df, keys, value).groupBy(*keys).count(),
        keys,
    )
    selected_model = (
        F.when(F.col("has_seasonality"), "holt_winters").otherwise("arima")
        if model == "auto"
        else F.lit(model)
    )
    profiles_df = checkpoint_dataframe(
        profiles_df.select(
            *keys,
            F.when(F.col("day_count") < MIN_DAYS_TO_FIT, "simple")
            .otherwise(selected_model)
            .alias("model_name"),
            "has_seasonality",
            "trend_type",
            zero_if_null("count").alias("anomaly_count"),
        )
    )

    def filter_by_model(name: str) -> DataFrame:
        return null_safe_join(
            series_df, profiles_df.where(F.col("model_name") == name), keys, "left_semi"
        )

    forecasts_df = union_all(
        forecast_fn(filter_by_model(name), keys, value, horizon)
        for name, forecast_fn in MODELS.items()
    )
    return null_safe_join(profiles_df, forecasts_df, keys, "inner")


def latest_days(series_df: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Return the last ``days`` rows of each series."""
    return (
        _with_days_left(series_df, keys)
        .where(F.col("days_left") < days)
        .drop("days_left")
    )


def _with_days_left(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return series_df.withColumn(
        "days_left",
        F.max("day_index").over(full_series_window(keys)) - F.col("day_index"),
    )


def backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    value: str,
    holdout_days: int = 7,
    forecast_fn: Callable = simple_smoothing,
) -> DataFrame:
    """Evaluate forecast accuracy on the last ``holdout_days`` of each series, training only on the earlier days.

    ``predicted`` is the forecast for the first holdout day. ``mape`` is null if any actual value is 0.
    """
    train_df = _with_days_left(series_df, keys).where(
        F.col("days_left") >= holdout_days
    )
    forecasts_df = forecast_fn(train_df, keys, value, holdout_days).withColumnRenamed(
        "forecast_date", "series_date"
    )
    evaluation_df = null_safe_join(
        latest_days(series_df, keys, holdout_days),
        forecasts_df,
        [*keys, "series_date"],
        "inner",
    )
    actual_increased, forecast_increased = (
        F.col(name) > F.lag(name).over(ordered_series_window(keys))
        for name in (value, "predicted")
    )
    error = F.col(value) - F.col("predicted")
    return (
        evaluation_df.withColumn(
            "agrees", (actual_increased == forecast_increased).cast("int")
        )
        .groupBy(*keys)
        .agg(
            F.min("day_index").alias("train_days"),
            F.min_by("predicted", "day_index").alias("predicted"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(square(error)).alias("mse"),
            F.sqrt(F.avg(square(error))).alias("rmse"),
            F.when(
                F.bool_and(F.col(value) != 0),
                100 * F.avg(F.abs(safe_divide(error, value))),
            ).alias("mape"),
            (100 * F.avg("agrees")).alias("direction_accuracy"),
        )
    )
