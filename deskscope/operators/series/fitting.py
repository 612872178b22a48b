"""The recursions that fit one series inside a task. Each tries many parameter sets at once, one per array row."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np

FIT_SCHEMA = "params array<double>, predicted array<double>, std_errors array<double>, aic double, bic double"
ORDER_SCHEMA = """p int, d int, q int, n int, ar array<double>, ma array<double>, log_likelihood double, aic double,
    bic double, predicted array<double>"""

_MAX_REFINEMENTS = 40

# Each doubling covers twice as many past shocks, until the rest have died out.
_MAX_DOUBLINGS = 40

# The partial autocorrelations of a fitted order stay this far inside (-1, 1).
_MAX_PACF = 0.999


def minimize(
    loss: Callable,
    grids: Sequence[Sequence[float]],
    bounds: tuple[float, float],
    precision: float,
    starts: Sequence[np.ndarray] = (),
):
    """The best point of the grid and the ``starts``, refined by trying its neighbours at a shrinking distance."""
    candidates = np.array([*product(*grids), *starts], dtype=float)
    moves = np.array(
        list(product(*[(0, -1, 1) if len(grid) > 1 else (0,) for grid in grids]))
    )
    step = 0.1
    with np.errstate(all="ignore"):
        for _ in range(_MAX_REFINEMENTS):
            winner = np.nan_to_num(loss(candidates), nan=np.inf).argmin()
            best = candidates[winner]
            step /= 1 if winner else 2
            if step < precision:
                break
            candidates = np.clip(best + step * moves, *bounds)
    return best


def fit_holt_winters(
    y: np.ndarray, horizon: int, period: int, trend: bool, seasonal: bool
) -> dict:
    """Additive Holt-Winters in error-correction form, started from the first two periods."""

    def run(params: np.ndarray):
        alpha, beta, gamma = params.T
        start = y[:period].mean()
        level = np.full(len(params), start)
        slope = np.full(
            len(params), trend * (y[period : 2 * period].mean() - start) / period
        )
        season = np.outer(seasonal * (y[:period] - start), np.ones(len(params)))
        errors = np.empty((len(y), len(params)))
        for day, actual in enumerate(y):
            errors[day] = error = actual - (level + slope + season[day % period])
            level += slope + alpha * error
            slope += alpha * beta * error
            season[day % period] += gamma * error
        ahead = np.arange(horizon)
        return (
            errors,
            level + np.outer(ahead + 1, slope) + season[(len(y) + ahead) % period],
        )

    grids = [
        (0.1, 0.3, 0.5, 0.7, 0.9) if is_fitted else (0.0,)
        for is_fitted in (True, trend, seasonal)
    ]
    best = minimize(
        lambda params: np.square(run(params)[0]).sum(axis=0),
        grids,
        (0.0, 1.0),
        precision=0.02,
    )
    errors, predicted = run(best[None])
    return {
        "params": best,
        "predicted": predicted.ravel(),
        "std_errors": np.full(horizon, errors.std()),
    }


def _pacf_to_ar(partials: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients from partial autocorrelations; any within (-1, 1) give a stationary model."""
    coefficients = partials.copy()
    for lag in range(1, partials.shape[1]):
        coefficients[:, :lag] -= partials[:, [lag]] * coefficients[:, lag - 1 :: -1]
    return coefficients


def _arma_coefficients(params: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    return _pacf_to_ar(params[:, :p]), -_pacf_to_ar(-params[:, p:])


def _difference(y: np.ndarray, lags: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """The series differenced at each of the lags, and the lag polynomial that does so."""
    polynomial = np.ones(1)
    for lag in lags:
        y = y[lag:] - y[:-lag]
        polynomial = np.convolve(polynomial, [1, *[0] * (lag - 1), -1])
    return y, polynomial


def _solve_forward(
    polynomial: np.ndarray, history: Sequence[float], inputs: Sequence[float]
) -> np.ndarray:
    """The next values of a series whose lag ``polynomial`` yields ``inputs``. Values before its history are 0."""
    values = [*np.zeros(len(polynomial)), *history]
    for value in inputs:
        values.append(value - polynomial[1:] @ values[: -len(polynomial) : -1])
    return np.array(values[len(values) - len(inputs) :])


def fit_arima(y: np.ndarray, horizon: int, order: tuple[int, int, int]) -> dict:
    """ARIMA without a constant, by least squares with everything before the first change taken as 0."""
    p, d, q = order
    changes, differencing = _difference(y, [1] * d)
    lagged = np.array(
        [np.pad(changes, (lag, 0))[: len(changes)] for lag in range(p + 1)]
    ).T[:, 1:]

    def one_step_errors(params: np.ndarray) -> np.ndarray:
        phi, theta = _arma_coefficients(params, p)
        errors = changes[:, None] - lagged @ phi.T
        for day, lag in product(range(len(changes)), range(1, q + 1)):
            if day >= lag:
                errors[day] -= theta[:, lag - 1] * errors[day - lag]
        return errors

    grids = [sorted(np.linspace(-0.9, 0.9, 19 if p + q <= 2 else 5), key=abs)] * (p + q)
    best = minimize(
        lambda params: np.square(one_step_errors(params)).sum(axis=0),
        grids,
        (-0.99, 0.99),
        0.01,
    )
    [phi], [theta] = _arma_coefficients(best[None], p)
    errors = one_step_errors(best[None]).ravel()
    carried_errors = np.convolve(np.pad(errors, (0, horizon)), [1, *theta])[
        len(errors) :
    ][:horizon]
    future_changes = _solve_forward(np.array([1, *-phi]), changes, carried_errors)
    return {
        "params": [*phi, *theta],
        "predicted": _solve_forward(differencing, y, future_changes),
        "std_errors": errors.std() * np.sqrt(np.arange(1, horizon + 1)),
    }


def _lag_polynomial(
    plain: np.ndarray, seasonal: np.ndarray, period: int, size: int
) -> np.ndarray:
    """The ``size`` leading coefficients of (1 + plain terms) times (1 + terms at multiples of the period)."""
    ones = np.ones((len(plain), 1))
    polynomial = np.zeros((len(plain), size))
    for cycle, weight in enumerate(np.hstack([ones, seasonal]).T):
        polynomial[:, cycle * period :][:, : plain.shape[1] + 1] += weight[
            :, None
        ] * np.hstack([ones, plain])
    return polynomial


def _stationary_covariances(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Each model's covariance of its state with the observed value, at unit noise, one model per column."""
    power = np.eye(ar.shape[1], k=1) + np.zeros((len(ar), 1, 1))
    power[:, :-1, 0] -= ar[:, 1:]
    covariance = ma[:, :, None] * ma[:, None, :]
    for _ in range(_MAX_DOUBLINGS):
        covariance = covariance + power @ covariance @ power.transpose(0, 2, 1)
        power = power @ power
        if np.abs(power).max() < 1e-9:
            break
    return covariance[:, 0].T


def arma_likelihood(changes: np.ndarray, ar: np.ndarray, ma: np.ndarray):
    """The exact Gaussian deviance, the noise variance and the final state of ARMA models with these lag polynomials.

    This is a Kalman filter from the stationary distribution in its Chandrasekhar form, which updates vectors
    instead of a covariance matrix.
    """
    feedback = np.pad(-ar.T[1:], ((0, 1), (0, 0))).copy()

    def advance(vector: np.ndarray) -> np.ndarray:
        moved = feedback * vector[0]
        moved[:-1] += vector[1:]
        return moved

    covariances = _stationary_covariances(ar, ma)
    variance = covariances[0]
    gain = advance(covariances)
    state = np.zeros_like(gain)
    shift = gain
    shift_scale = -1 / variance
    surprises, variances = np.empty((2, len(changes), len(ar)))
    for day, change in enumerate(changes):
        surprises[day], variances[day] = change - state[0], variance
        state = advance(state) + gain * (surprises[day] / variance)
        lead, moved = shift[0], advance(shift)
        pull = shift_scale * lead
        gain, variance, shift_scale = (
            gain + moved * pull,
            variance + lead * pull,
            shift_scale + pull**2 / variance,
        )
        shift = moved - gain * (lead / variance)
    noise = (surprises**2 / variances).mean(axis=0)
    return (
        len(changes) * (np.log(2 * np.pi * noise) + 1) + np.log(variances).sum(axis=0),
        noise,
        state.T,
    )


def fit_seasonal_arima(
    y: np.ndarray,
    horizon: int,
    order: tuple[int, int, int],
    seasonal_order: tuple[int, int, int],
    period: int,
) -> dict:
    """Seasonal ARIMA by exact maximum likelihood. Parameters come in the order AR, MA, seasonal AR, seasonal MA."""
    (p, d, q), (seasonal_p, seasonal_d, seasonal_q) = order, seasonal_order
    count = p + q + seasonal_p + seasonal_q
    size = max(p + period * seasonal_p, q + period * seasonal_q) + 1
    changes, differencing = _difference(y, [1] * d + [period] * seasonal_d)
    if count and not len(changes):
        return {
            "params": [None] * count,
            "predicted": [None] * horizon,
            "std_errors": [None] * horizon,
        }
    if not changes.any():
        flat = np.zeros(horizon)
        return {
            "params": np.zeros(count),
            "predicted": _solve_forward(differencing, y, flat),
            "std_errors": flat,
        }

    def coefficients(params: np.ndarray):
        return *_arma_coefficients(params[:, : p + q], p), *_arma_coefficients(
            params[:, p + q :], seasonal_p
        )

    def polynomials(params: np.ndarray):
        phi, theta, seasonal_phi, seasonal_theta = coefficients(params)
        return _lag_polynomial(-phi, -seasonal_phi, period, size), _lag_polynomial(
            theta, seasonal_theta, period, size
        )

    grids = [(0.0, -0.7, 0.7)] * count
    best = minimize(
        lambda params: arma_likelihood(changes, *polynomials(params))[0],
        grids,
        (-0.99, 0.99),
        0.002,
    )[None]
    ar, ma = polynomials(best)
    [deviance], [noise], [state] = arma_likelihood(changes, ar, ma)
    future_changes = _solve_forward(ar[0], [], np.pad(state, (0, horizon))[:horizon])
    responses = _solve_forward(
        np.convolve(ar[0], differencing), [], np.pad(ma[0], (0, horizon))[:horizon]
    )
    return {
        "params": np.hstack(coefficients(best)).ravel(),
        "predicted": _solve_forward(differencing, y, future_changes),
        "std_errors": np.sqrt(noise * np.cumsum(responses**2)),
        "aic": deviance + 2 * (count + 1),
        "bic": deviance + np.log(len(changes)) * (count + 1),
    }


def _ar_to_pacf(coefficients: np.ndarray) -> np.ndarray:
    """The inverse of ``_stable_coefficients``."""
    partials = coefficients.copy()
    for lag in range(partials.shape[1] - 1, 0, -1):
        last = partials[:, [lag]]
        partials[:, :lag] = (partials[:, :lag] + last * partials[:, lag - 1 :: -1]) / (
            1 - last**2
        )
    return partials


def _admissible_params(coefficients: np.ndarray, p: int) -> np.ndarray:
    """The partial autocorrelations of those rows of AR and MA coefficients that are stationary and invertible."""
    with np.errstate(all="ignore"):
        params = np.hstack(
            [_ar_to_pacf(coefficients[:, :p]), -_ar_to_pacf(-coefficients[:, p:])]
        )
    return params[(np.abs(params) < 1 - 1e-9).all(axis=1)]


def _arma_polynomials(params: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray]:
    phi, theta = _arma_coefficients(params, p)
    size = max(p, params.shape[1] - p) + 1
    no_season = params[:, :0]
    return _lag_polynomial(-phi, no_season, 1, size), _lag_polynomial(
        theta, no_season, 1, size
    )


def _maximize_likelihood(
    changes: np.ndarray, p: int, q: int, fitted: dict
) -> np.ndarray:
    """Search from a coarse grid and from the ``fitted`` orders nested in this one, so that none of them beats it."""

    def deviance(params: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            arma_likelihood(changes, *_arma_polynomials(params, p))[0], nan=np.inf
        )

    grid = (
        _admissible_params(0.4 * np.array(list(product(range(-4, 5), repeat=p + q))), p)
        if p + q <= 4
        else []
    )
    nested = [
        np.concatenate(
            [params[:own_p], np.zeros(p - own_p), params[own_p:], np.zeros(q - own_q)]
        )
        for (own_p, own_q), params in fitted.items()
        if own_p <= p and own_q <= q
    ]
    bounds = (-_MAX_PACF, _MAX_PACF)
    best = minimize(
        deviance, [(0.0, -0.7, 0.7)] * (p + q), bounds, 0.005, starts=[*grid, *nested]
    )
    # A narrow ridge can stall that search, so single coefficients are nudged for as long as it pays.
    nudges = 0.02 * np.vstack([np.eye(p + q), -np.eye(p + q)])
    while True:
        candidates = np.vstack(
            [
                best,
                _admissible_params(
                    np.hstack(_arma_coefficients(best[None], p)) + nudges, p
                ),
            ]
        )
        losses = deviance(candidates)
        if not losses.min() < losses[0] - 0.02:
            return best
        best = candidates[losses.argmin()]


def fit_orders(
    y: np.ndarray, horizon: int, orders: Sequence[Sequence[int]]
) -> list[dict]:
    """A row of ``ORDER_SCHEMA`` for each ARIMA order, by exact maximum likelihood and without a constant.

    An order has no estimates if the differenced series is all 0, or no longer than the order has parameters.
    """
    rows, fitted = [], {d: {} for _, d, _ in orders}
    for p, d, q in sorted(set(map(tuple, orders))):
        changes, differencing = _difference(np.asarray(y, float), [1] * d)
        rows.append({"p": p, "d": d, "q": q, "n": len(changes)})
        if len(changes) <= p + q + 1 or not changes.any():
            continue
        with np.errstate(all="ignore"):
            fitted[d][p, q] = best = (
                _maximize_likelihood(changes, p, q, fitted[d]) if p + q else np.zeros(0)
            )
        [phi], [theta] = _arma_coefficients(best[None], p)
        ar, ma = _arma_polynomials(best[None], p)
        [deviance], _, [state] = arma_likelihood(changes, ar, ma)
        future_changes = _solve_forward(
            ar[0], [], np.pad(state, (0, horizon))[:horizon]
        )
        rows[-1] |= {
            "ar": phi,
            "ma": theta,
            "log_likelihood": -deviance / 2,
            "aic": deviance + 2 * (p + q + 1),
            "bic": deviance + np.log(len(changes)) * (p + q + 1),
            "predicted": _solve_forward(differencing, y, future_changes),
        }
    return rows
