"""Test forecasts and change point detection against sequential reference implementations."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate, product

import numpy as np
import pandas as pd
import pytest

from deskscope.functions.aggregates import row_count
from deskscope.operators.series import fitting
from deskscope.operators.series.grid import resample_events
from deskscope.plans.definitions import load_sql_definition
from deskscope.plans.forecasting import jobs
from deskscope.sources.store import Store
from tests.support import (
    add_table_file,
    assert_close,
    assert_keyed_rows,
    collect_by_key,
    query_tables,
    collect_rows,
    read_stored_rows,
)
from tests.textbook import Z_CRITICAL_95, bounds

FORECAST_STEPS = np.arange(1, 8)


def _read_queue_volumes(data_dir: str, min_days: int = 1) -> dict[str, pd.Series]:
    daily_rows = query_tables(data_dir, load_sql_definition("queue_daily_series"))
    volumes = (
        pd.DataFrame(daily_rows, columns=["queue_name", "series_date", "tickets"])
        .set_index("series_date")
        .sort_index()
    )
    return {
        queue: series
        for queue, series in volumes.groupby("queue_name").tickets
        if len(series) >= min_days
    }


def _exponential_smoothing(values, weight: float = 0.3):
    """Return residuals, a 7-day forecast and its standard errors, as ``_holt_winters`` and ``_arima`` do."""
    levels = list(
        accumulate(values, lambda level, actual: weight * actual + (1 - weight) * level)
    )
    residuals = np.subtract(list(values), levels)
    return (
        residuals,
        np.full(7, float(levels[-1])),
        residuals.std() * np.sqrt(FORECAST_STEPS),
    )


def _holt_winters(values, alpha: float, beta: float, gamma: float):
    values = list(values)
    level = sum(values[:7]) / 7
    slope, seasonal, residuals = (
        (sum(values[7:14]) / 7 - level) / 7,
        [value - level for value in values[:7]],
        [],
    )
    for day, actual in enumerate(values):
        residuals.append(actual - level - slope - seasonal[day % 7])
        level, slope = (
            level + slope + alpha * residuals[-1],
            slope + alpha * beta * residuals[-1],
        )
        seasonal[day % 7] += gamma * residuals[-1]
    forecast = [
        level + step * slope + seasonal[(len(values) + step - 1) % 7]
        for step in FORECAST_STEPS
    ]
    return np.array(residuals), forecast, np.full(7, np.std(residuals))


def _arima(values, phi: float, theta: float):
    diffs = [0.0, *np.diff(values).tolist()]
    residuals = [0.0]
    for previous_diff, diff in zip(diffs, diffs[1:]):
        residuals.append(diff - phi * previous_diff - theta * residuals[-1])
    forecast = list(values)[-1] + np.cumsum(
        (phi * diffs[-1] + theta * residuals[-1]) * phi ** (FORECAST_STEPS - 1)
    )
    return (
        np.array(residuals[1:]),
        forecast,
        np.std(residuals[1:]) * np.sqrt(FORECAST_STEPS),
    )


MODELS = {
    "simple": (_exponential_smoothing, [[0.3]]),
    "holt_winters": (_holt_winters, list(product([0.1, 0.3, 0.5, 0.7, 0.9], repeat=3))),
    "arima": (_arima, list(product([step / 10 for step in range(-9, 10)], repeat=2))),
}


def _assert_forecast(
    forecast_rows: list[dict], series: pd.Series, model_name: str, params: list[float]
) -> None:
    """Assert that the rows match the reference forecast and ``params`` fit at least as well as any grid point."""
    model, param_grid = MODELS[model_name]
    residuals, forecast, std_errors = model(series, *params)
    assert (residuals**2).sum() <= min(
        (model(series, *point)[0] ** 2).sum() for point in param_grid
    ) * (1 + 1e-9) + 1e-18
    for row, step, predicted, std_error in zip(
        forecast_rows, FORECAST_STEPS.tolist(), forecast, std_errors, strict=True
    ):
        forecast_date = series.index[-1] + timedelta(days=step)
        assert_close(
            row,
            {
                "forecast_date": forecast_date,
                "predicted": predicted,
                **bounds(predicted, Z_CRITICAL_95 * std_error),
            },
        )


@pytest.mark.parametrize(
    ("job", "model_name", "param_names"),
    [
        (jobs.forecast_simple_smoothing, "simple", []),
        (jobs.forecast_holt_winters, "holt_winters", ["alpha", "beta", "gamma"]),
        (jobs.forecast_arima, "arima", ["phi", "theta"]),
    ],
    ids=list(MODELS),
)
def test_queue_forecasts(spark, data_dir, job, model_name, param_names):
    forecasts = collect_by_key(job(spark, data_dir), "queue_name", "horizon")
    for queue, series in _read_queue_volumes(
        data_dir, 14 if param_names else 1
    ).items():
        forecast_rows = [forecasts.pop((queue, step)) for step in FORECAST_STEPS]
        _assert_forecast(
            forecast_rows,
            series,
            model_name,
            [forecast_rows[0][name] for name in param_names],
        )
    assert not forecasts


def test_holt_winters_without_trend_or_seasonality_is_flat(spark, awkward_dir):
    forecasts = pd.DataFrame(
        collect_rows(
            jobs.forecast_holt_winters(spark, awkward_dir, trend=False, seasonal=False)
        )
    )
    assert forecasts.groupby("queue_name").predicted.nunique().max() == 1
    assert not forecasts[["beta", "gamma"]].any(axis=None)


def test_monthly_resampling_forward_fills_missing_months(spark):
    events = spark.createDataFrame(
        [("a", date(2024, 1, 31)), ("a", date(2024, 1, 2)), ("a", date(2024, 3, 9))]
    )
    monthly_rows = collect_rows(
        resample_events(
            events.toDF("key", "day"), ["key"], "day", {"n": row_count()}, "month"
        )
    )
    actual = sorted(
        (row["series_date"], row["n"], row["is_filled"]) for row in monthly_rows
    )
    assert actual == [
        (date(2024, 1, 1), 2, False),
        (date(2024, 2, 1), 2, True),
        (date(2024, 3, 1), 1, False),
    ]


def test_backtest(spark, data_dir):
    expected = {}
    for queue, series in _read_queue_volumes(data_dir, 8).items():
        actual = series.to_numpy()[-7:]
        predicted = _exponential_smoothing(series.to_numpy()[:-7])[1][0]
        errors = np.abs(actual - predicted)
        expected[queue] = {
            "train_days": len(series) - 7,
            "predicted": predicted,
            "mae": errors.mean(),
            "mse": (errors**2).mean(),
            "rmse": math.sqrt((errors**2).mean()),
            "mape": 100 * (errors / actual).mean(),
            "direction_accuracy": 100 * (np.diff(actual) <= 0).mean(),
        }
    assert_keyed_rows(jobs.forecast_backtest(spark, data_dir), ["queue_name"], expected)


def test_backtest_fits_model_on_training_data_only(spark, awkward_dir):
    expected = {}
    for queue, series in _read_queue_volumes(awkward_dir, 14 + 3).items():
        training, actual = np.split(series.to_numpy(float), [-3])
        predicted = fitting.fit_holt_winters(training, 3, 7, trend=True, seasonal=True)[
            "predicted"
        ]
        expected[queue] = {
            "train_days": len(training),
            "mae": np.abs(actual - predicted).mean(),
        }
    scores = jobs.forecast_backtest(spark, awkward_dir, holdout=3, model="holt_winters")
    assert_keyed_rows(scores, ["queue_name"], expected)


def test_change_points(spark, data_dir):
    expected = {}
    for queue, series in _read_queue_volumes(data_dir).items():
        cusum = list(
            accumulate(
                value - Fraction(int(series.sum()), len(series)) for value in series
            )
        )
        threshold = 1.5 * series.std(ddof=0)
        last_change_day = -5
        for day in range(5, len(series) - 5):
            is_peak = cusum[day] > max(cusum[day - 1], cusum[day + 1], threshold)
            if (
                is_peak or cusum[day] < min(cusum[day - 1], cusum[day + 1], -threshold)
            ) and day - last_change_day >= 5:
                last_change_day = day
                change_point = {
                    "cusum": float(cusum[day]),
                    "direction": "down" if is_peak else "up",
                }
                expected[queue, series.index[day]] = {"day_index": day, **change_point}
    assert_keyed_rows(
        jobs.series_change_points(spark, data_dir),
        ["queue_name", "series_date"],
        expected,
    )


def _has_seasonality(series: pd.Series) -> bool:
    detrended = series - series.rolling(7, center=True).mean().rolling(2).mean()
    seasonal = detrended.groupby(np.arange(len(series)) % 7).transform("mean")
    residual = (detrended - seasonal).fillna(0)
    return 1 - residual.var() / (seasonal + residual).var() > 0.1


def test_daily_kpi_forecasts(spark, filled_dir, tmp_path):
    mart = pd.DataFrame(
        query_tables(filled_dir, load_sql_definition("mart_daily_metrics"))
    ).set_index("created_date")
    mart = (
        mart.reindex(pd.date_range(mart.index.min(), mart.index.max()).date)
        .ffill()
        .bfill()
    )
    forecasts = collect_rows(
        jobs.forecast_daily_kpis(spark, filled_dir, str(tmp_path)).orderBy(
            "forecast_date"
        )
    )
    history = pd.DataFrame(
        read_stored_rows(Store(spark, tmp_path), "kpi_forecast", "history")
    ).sort_values("series_date")
    for metric in ("total_tickets", "avg_csat", "solved_rate", "sla_breach_rate"):
        series = mart[metric]
        forecast_rows = [row for row in forecasts if row["metric_name"] == metric]
        slope = np.polyfit(np.arange(len(series)), series, 1)[0]
        profile = {
            "has_seasonality": _has_seasonality(series),
            "model_name": "holt_winters" if _has_seasonality(series) else "arima",
            "trend_type": (
                "Stable"
                if abs(slope) < 0.01
                else "Increasing" if slope > 0 else "Decreasing"
            ),
            "anomaly_count": ((series - series.mean()).abs() > 3 * series.std()).sum(),
        }
        assert_close(forecast_rows[0], profile)
        _assert_forecast(
            forecast_rows, series, profile["model_name"], forecast_rows[0]["params"]
        )
        assert np.allclose(
            history.value[history.metric_name == metric], series.tail(30)
        )


def test_daily_kpi_forecast_options(spark, awkward_dir, empty_dir, tmp_path):
    [ticket] = query_tables(awkward_dir, "FROM helpdesk_tickets WHERE queue_name = ''")
    single_day_dir = add_table_file(
        tmp_path, "helpdesk_tickets", [{**ticket, "ticket_id": None}]
    )
    forecasts = collect_rows(
        jobs.forecast_daily_kpis(spark, single_day_dir, horizon=30, model="arima")
    )
    assert [row["model_name"] for row in forecasts] == ["simple"] * 3 * 30
    assert collect_rows(jobs.forecast_daily_kpis(spark, empty_dir)) == []
    with pytest.raises(ValueError, match="horizon"):
        jobs.forecast_daily_kpis(spark, single_day_dir, horizon=31)


def _simulate_arma(ar: list[float], ma: list[float], num_days: int) -> np.ndarray:
    """Simulate an ARMA series with the given lag polynomials and unit-variance noise."""
    values = np.convolve(np.random.default_rng(3).normal(size=num_days + 200), ma)
    for day in range(len(ar), len(values)):
        values[day] -= np.dot(ar[1:], values[day - 1 : day - len(ar) : -1])
    return values[200 : 200 + num_days]


def test_arma_filter_matches_full_covariance_likelihood():
    ar = np.array([1, -0.5, 0, 0.2])
    ma = np.array([1, 0.4, -0.3, 0])
    diffs = _simulate_arma(ar, ma, 60)
    impulse_response = np.pad(ma, (0, 400))
    for lag in range(1, len(impulse_response)):
        impulse_response[lag] -= sum(
            ar[ar_lag] * impulse_response[lag - ar_lag]
            for ar_lag in range(1, min(lag, 3) + 1)
        )
    autocovariances = np.correlate(impulse_response, impulse_response, "full")[
        len(impulse_response) - 1 :
    ]
    covariance = autocovariances[np.abs(np.subtract.outer(range(60), range(60)))]
    noise_variance = diffs @ np.linalg.solve(covariance, diffs) / 60
    [deviance], [fitted_variance], _ = fitting.arma_likelihood(
        diffs, ar[None], ma[None]
    )
    assert fitted_variance == pytest.approx(noise_variance)
    assert deviance == pytest.approx(
        60 * (math.log(2 * math.pi * noise_variance) + 1)
        + np.linalg.slogdet(covariance)[1]
    )


def test_seasonal_arima_recovers_true_parameters():
    zero_padding = [0] * 6
    diffs = _simulate_arma(
        np.convolve([1, -0.5], [1, *zero_padding, -0.3]),
        np.convolve([1, 0.3], [1, *zero_padding, -0.8]),
        1400,
    )
    series = diffs.reshape(-1, 7).cumsum(axis=0).ravel().cumsum()
    fit = fitting.fit_seasonal_arima(series[:-7], 7, (1, 1, 1), (1, 1, 1), 7)
    assert fit["params"] == pytest.approx([0.5, 0.3, 0.3, -0.8], abs=0.1)
    assert fit["std_errors"][0] == pytest.approx(1, abs=0.05)
    assert (np.abs(fit["predicted"] - series[-7:]) < 3 * fit["std_errors"]).all()


def test_higher_order_arima_recovers_true_parameters():
    series = _simulate_arma([1, -0.9, 0.4], [1, 0.3], 1500).cumsum()
    assert fitting.fit_arima(series, 7, (2, 1, 1))["params"] == pytest.approx(
        [0.9, -0.4, 0.3], abs=0.1
    )


def test_seasonal_arima_fits_short_series_or_returns_null_estimates(spark, tmp_path):
    tickets = [
        {"queue_name": str(num_days), "ticket_created_at": datetime(2024, 1, 1 + day)}
        for num_days in (8, 9, 20)
        for day in range(num_days)
        for _ in range(1 + day * day % 5)
    ]
    forecasts = collect_rows(
        jobs.forecast_seasonal_arima(
            spark, add_table_file(tmp_path, "helpdesk_tickets", tickets)
        )
    )
    assert len(forecasts) == 21 and {row["model_name"] for row in forecasts} == {
        "seasonal_arima"
    }
    for row in forecasts:
        assert {
            row[name] is None for name in ("seasonal_phi", "predicted", "ci_upper")
        } == {row["queue_name"] == "8"}


def _is_stationary_and_invertible(phi, theta) -> bool:
    return all(
        np.abs(np.roots([1, *coeffs])).max(initial=0) < 1 - 1e-6
        for coeffs in (-np.array(phi), theta)
    )


def _exact_arma_likelihood_and_forecast(
    diffs: np.ndarray, phi, theta
) -> tuple[float, np.ndarray]:
    """Return the exact ARMA(p, q) log-likelihood and a 7-step forecast of the differenced series, for p, q <= 2."""
    n = len(diffs)
    transition = np.eye(3, k=1)
    shock = np.pad([1, *theta], (0, 2 - len(theta)))
    transition[: len(phi), 0] = phi
    state_cov = np.linalg.solve(
        np.eye(9) - np.kron(transition, transition), np.outer(shock, shock).ravel()
    )[:3]
    autocovariances = np.array(
        list(
            accumulate(range(n + 6), lambda acc, _: transition @ acc, initial=state_cov)
        )
    )[:, 0]
    covariance = autocovariances[np.abs(np.subtract.outer(range(n + 7), range(n)))]
    weights = np.linalg.solve(covariance[:n], diffs)
    deviance = (
        n * (math.log(2 * math.pi * diffs @ weights / n) + 1)
        + np.linalg.slogdet(covariance[:n])[1]
    )
    return -deviance / 2, covariance[n:] @ weights


def test_arima_order_selection_maximizes_likelihood_for_each_order(spark, data_dir):
    fits = collect_by_key(
        jobs.arima_order_selection(spark, data_dir), "queue_name", "p", "q"
    )
    orders = [*np.ndindex(3, 3)]
    for queue, series in _read_queue_volumes(data_dir).items():
        diffs, queue_fits = np.diff(series), {
            order: fits.pop((queue, *order)) for order in orders
        }
        valid_fits = {
            (p, q): row
            for (p, q), row in queue_fits.items()
            if len(diffs) > p + q + 1 and diffs.any()
        }
        best_order = min(
            valid_fits, key=lambda order: valid_fits[order]["aic"], default=None
        )
        for order, row in queue_fits.items():
            assert (row["n"], row["is_best"], row["ar"] is None) == (
                len(diffs),
                order == best_order,
                order not in valid_fits,
            )
        for (p, q), row in valid_fits.items():
            log_likelihood, forecast_diffs = _exact_arma_likelihood_and_forecast(
                diffs, row["ar"], row["ma"]
            )
            expected = {
                "log_likelihood": log_likelihood,
                "bic": (p + q + 1) * math.log(len(diffs)) - 2 * log_likelihood,
            }
            assert_close(row, expected, rel=1e-5)
            assert row["predicted"] == pytest.approx(
                series.iloc[-1] + forecast_diffs.cumsum(), abs=1e-3
            )
            perturbed_coeffs = [
                np.split(row["ar"] + row["ma"] + delta, [p])
                for delta in np.kron(np.eye(p + q), [[0.02], [-0.02]])
            ]
            alt_log_likelihoods = [
                _exact_arma_likelihood_and_forecast(diffs, *coeffs)[0]
                for coeffs in perturbed_coeffs
                if _is_stationary_and_invertible(*coeffs)
            ]
            alt_log_likelihoods += [
                valid_fits[nested_order]["log_likelihood"]
                for nested_order in np.ndindex(p + 1, q + 1)
            ]
            assert max(alt_log_likelihoods) < log_likelihood + 0.1
    assert not fits


def test_seasonal_arima_can_fall_back_to_simpler_models_for_short_series(
    spark, data_dir
):
    forecasts = collect_by_key(
        jobs.forecast_seasonal_arima(spark, data_dir, simplify_short=True),
        "queue_name",
        "horizon",
    )
    for queue, series in _read_queue_volumes(data_dir).items():
        queue_forecast = pd.DataFrame(
            [forecasts.pop((queue, step)) for step in FORECAST_STEPS]
        )
        model_name = (
            "seasonal_arima"
            if len(series) >= 28
            else "arima" if len(series) >= 14 else "random_walk"
        )
        assert set(queue_forecast.model_name) == {model_name}
        assert (
            (queue_forecast.ci_upper - queue_forecast.ci_lower)
            .round(9)
            .is_monotonic_increasing
        )
        assert queue_forecast.predicted.between(
            series.min() - np.ptp(series), series.max() + np.ptp(series)
        ).all()
    assert not forecasts
