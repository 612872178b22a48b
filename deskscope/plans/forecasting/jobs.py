"""Time series analysis and forecasting jobs for per-queue series and the four company-wide daily KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskscope.functions.aggregates import row_count
from deskscope.operators.core.reshape import METRIC, VALUE, explode_metrics
from deskscope.operators.series import forecasts, patterns
from deskscope.operators.series.grid import resample_events
from deskscope.operators.tickets import marts
from deskscope.operators.tickets.dashboard import KPI_METRICS
from deskscope.plans.inputs import read_clean_tickets, read_queued_tickets
from deskscope.session import checkpoint_dataframe
from deskscope.sources.store import Store

QUEUE_KEYS = ["queue_name"]
VOLUME_COLUMN = "tickets"
HISTORY_DAYS_SHOWN = 30
ARIMA_ORDERS = tuple((p, 1, q) for p in range(3) for q in range(3))


def _queue_series(spark: SparkSession, data_dir: str, period: str) -> DataFrame:
    measures = {VOLUME_COLUMN: row_count(), "avg_csat": F.avg("csat_score")}
    return resample_events(
        read_queued_tickets(spark, data_dir),
        QUEUE_KEYS,
        "ticket_created_at",
        measures,
        period,
    )


def queue_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tickets into a gap-filled daily series of volume and CSAT per queue."""
    return _queue_series(spark, data_dir, "day")


def queue_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tickets into a gap-filled weekly series per queue, keyed by week start date (Monday)."""
    return _queue_series(spark, data_dir, "week").withColumnRenamed(
        "day_index", "week_index"
    )


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and classify the trend of each queue's daily volume."""
    return patterns.compute_trends(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN
    )


def series_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each queue's daily volume into trend, weekly seasonal and residual components."""
    return patterns.decompose(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN
    )


def series_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly seasonality in each queue's volume and measure its strength."""
    return patterns.measure_seasonality(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN
    )


def series_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Return the days on which a queue's volume was more than ``threshold`` standard deviations from its baseline."""
    return patterns.detect_anomalies(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN, threshold
    )


def series_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points (level shifts) in each queue's daily volume."""
    return patterns.detect_change_points(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN
    )


def _with_named_params(forecast: DataFrame, *param_names: str) -> DataFrame:
    """Replace the forecast's ``params`` array with one named column per parameter."""
    params_index = forecast.columns.index("params")
    param_columns = [
        F.get("params", index).alias(name) for index, name in enumerate(param_names)
    ]
    return forecast.select(
        *forecast.columns[:params_index],
        *param_columns,
        *forecast.columns[params_index + 1 :],
    )


def forecast_simple_smoothing(
    spark: SparkSession, data_dir: str, horizon: int = 7
) -> DataFrame:
    """Forecast each queue's volume for ``horizon`` days with simple exponential smoothing."""
    return forecasts.simple_smoothing(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN, horizon
    ).drop("params")


def forecast_holt_winters(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 7,
    trend: bool = True,
    seasonal: bool = True,
) -> DataFrame:
    """Forecast each queue's volume using Holt-Winters, with optional trend and weekly seasonality."""
    series = queue_daily_series(spark, data_dir)
    forecast = forecasts.holt_winters(
        series, QUEUE_KEYS, VOLUME_COLUMN, horizon, trend=trend, seasonal=seasonal
    )
    return _with_named_params(forecast, "alpha", "beta", "gamma")


def forecast_arima(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Forecast each queue's volume with a fitted ARIMA(1,1,1)."""
    forecast = forecasts.arima(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN, horizon
    )
    return _with_named_params(forecast, "phi", "theta")


def arima_order_selection(
    spark: SparkSession,
    data_dir: str,
    orders: Sequence[Sequence[int]] = ARIMA_ORDERS,
    horizon: int = 7,
) -> DataFrame:
    """Fit ARIMA models of the candidate (p, d, q) orders to each queue's volume and flag the selected model.

    The ``d`` column is included only if the candidates have different differencing orders.
    """
    fits = forecasts.compare_arima_orders(
        queue_daily_series(spark, data_dir), QUEUE_KEYS, VOLUME_COLUMN, orders, horizon
    )
    return fits if len({d for _, d, _ in orders}) > 1 else fits.drop("d")


def forecast_seasonal_arima(
    spark: SparkSession, data_dir: str, horizon: int = 7, simplify_short: bool = False
) -> DataFrame:
    """Forecast each queue's volume with a weekly seasonal ARIMA(1,1,1)(1,1,1) fitted by maximum likelihood.

    If ``simplify_short`` is set, queues with less than four weeks of history fall back to a simpler model.
    """
    series = queue_daily_series(spark, data_dir)
    forecast = forecasts.seasonal_arima(
        series, QUEUE_KEYS, VOLUME_COLUMN, horizon, simplify_short=simplify_short
    )
    return _with_named_params(
        forecast, "phi", "theta", "seasonal_phi", "seasonal_theta"
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, holdout: int = 7, model: str = "simple"
) -> DataFrame:
    """Backtest ``model`` ('simple', 'holt_winters' or 'arima') on each queue's last ``holdout`` days."""
    return forecasts.backtest(
        queue_daily_series(spark, data_dir),
        QUEUE_KEYS,
        VOLUME_COLUMN,
        holdout,
        forecasts.MODELS[model],
    )


def forecast_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 7,
    model: str = "auto",
) -> DataFrame:
    """Select a model for each of the four daily KPIs and publish its forecast with the last 30 days of actuals."""
    daily_metrics = marts.daily_metrics(
        read_clean_tickets(spark, data_dir, marts.MEASURES), only=KPI_METRICS
    )
    unpivoted = daily_metrics.select("created_date", explode_metrics(KPI_METRICS))
    series = resample_events(unpivoted, [METRIC], "created_date", {VALUE: F.max(VALUE)})
    series = checkpoint_dataframe(series.filter(F.col(VALUE).isNotNull()))
    forecast = forecasts.forecast_with_profile(series, [METRIC], VALUE, horizon, model)
    detail_columns = [
        name
        for name in forecast.columns
        if name not in (METRIC, "forecast_date", "horizon")
    ]
    with Store(spark, output_dir).publishing("kpi_forecast") as version:
        version.write(
            "history", forecasts.latest_days(series, [METRIC], HISTORY_DAYS_SHOWN)
        )
        version.write(
            "forecast", forecast.select(METRIC, "forecast_date", *detail_columns)
        )
    return version.read("forecast")
