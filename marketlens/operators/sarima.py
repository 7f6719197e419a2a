"""Seasonal ARIMA(1,1,1)(1,1,1,s) for one weekly series, in NumPy.

The model, with no constant, is

    (1 - φB)(1 - ΦBˢ)(1 - B)(1 - Bˢ) y = (1 + θB)(1 + ΘBˢ) ε

fitted by conditional sum of squares (Box and Jenkins) with a Nelder-Mead search
from a fixed start and an iteration cap, so runs repeat exactly. Forecasts are
the model's recursion with future shocks set to zero; 95% bounds use the
impulse-response (ψ) weights. ``s = 0`` gives the non-seasonal ARIMA(1,1,1).

This is the per-series step of a Spark job: Spark groups the series by key and
calls :func:`fit` and :func:`forecast` inside ``applyInPandas``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Z_95 = 1.959964


@dataclass
class Fit:
    params: np.ndarray  # phi, theta, Phi, Theta
    period: int
    y: np.ndarray
    resid: np.ndarray  # shocks aligned with y (zero before the first usable point)
    sigma2: float


def _polys(params: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """AR polynomial of y (differencing included) and MA polynomial, lowest power first."""
    phi, theta, big_phi, big_theta = params
    ar = np.array([1.0, -phi])
    ma = np.array([1.0, theta])
    diff = np.array([1.0, -1.0])
    if period:
        seas_ar = np.zeros(period + 1)
        seas_ar[0], seas_ar[period] = 1.0, -big_phi
        seas_ma = np.zeros(period + 1)
        seas_ma[0], seas_ma[period] = 1.0, big_theta
        seas_diff = np.zeros(period + 1)
        seas_diff[0], seas_diff[period] = 1.0, -1.0
        ar = np.convolve(np.convolve(ar, seas_ar), np.convolve(diff, seas_diff))
        ma = np.convolve(ma, seas_ma)
    else:
        ar = np.convolve(ar, diff)
    return ar, ma


def difference(y: np.ndarray, period: int) -> np.ndarray:
    """w = (1 - B)(1 - Bˢ) y (only the first difference when ``period`` is 0)."""
    w = np.diff(y)
    return w[period:] - w[:-period] if period else w


def _shocks(params: np.ndarray, w: np.ndarray, period: int) -> np.ndarray:
    """Shocks of the differenced series, with zero values before its start.

    The autoregressive part is one vectorised expression; only the three moving
    average lags (1, s, s + 1) need the sequential recursion.
    """
    phi, theta, big_phi, big_theta = params
    u = w.copy()
    u[1:] -= phi * w[:-1]
    lags = [(1, theta)]
    if period:
        u[period:] -= big_phi * w[:-period]
        u[period + 1 :] += phi * big_phi * w[: -period - 1]
        lags += [(period, big_theta), (period + 1, theta * big_theta)]
    e = np.zeros(len(w))
    for t in range(len(w)):
        v = u[t]
        for lag, c in lags:
            if t >= lag:
                v -= c * e[t - lag]
        e[t] = v
    return e


def _warmup(period: int) -> int:
    """Points of the differenced series whose autoregressive lags are incomplete."""
    return period + 1 if period else 1


def _css(params: np.ndarray, w: np.ndarray, period: int) -> float:
    with np.errstate(over="ignore", invalid="ignore"):
        tail = _shocks(params, w, period)[_warmup(period) :]
        value = float(np.dot(tail, tail))
    return value if np.isfinite(value) else np.inf


def _nelder_mead(f, x0: np.ndarray, step: float = 0.1, max_iter: int = 4000, tol: float = 1e-10):
    """Minimise ``f`` from ``x0`` with the Nelder-Mead simplex (deterministic).

    The value is infinite if ``max_iter`` steps do not reach the minimum.
    """
    n = len(x0)
    simplex = [x0.astype(float)]
    for i in range(n):
        x = x0.astype(float).copy()
        x[i] += step
        simplex.append(x)
    values = [f(x) for x in simplex]
    for _ in range(max_iter):
        order = np.argsort(values, kind="stable")
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        reflected = centroid + (centroid - worst)
        fr = f(reflected)
        if fr < values[0]:
            expanded = centroid + 2.0 * (centroid - worst)
            fe = f(expanded)
            simplex[-1], values[-1] = (expanded, fe) if fe < fr else (reflected, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = reflected, fr
        else:
            contracted = centroid + 0.5 * (worst - centroid)
            fc = f(contracted)
            if fc < values[-1]:
                simplex[-1], values[-1] = contracted, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (x - best) for x in simplex[1:]]
                values = [values[0]] + [f(x) for x in simplex[1:]]
    else:
        return simplex[int(np.argmin(values))], np.inf
    return simplex[0], values[0]


def min_points(period: int) -> int:
    """Fewest points a fit with this period accepts."""
    return 2 * (period + 1) + 10 if period else 11


def fit(y: np.ndarray, period: int) -> Fit:
    """Fit the model to ``y``; raises ``ValueError`` when the fit is not usable."""
    y = np.asarray(y, dtype=float)
    if len(y) < min_points(period):
        raise ValueError("series too short for this period")
    w = difference(y, period)
    if period:
        params, value = _nelder_mead(
            lambda x: _css(x, w, period), np.array([0.1, -0.1, 0.1, -0.1])
        )
    else:
        sub, value = _nelder_mead(
            lambda x: _css(np.array([x[0], x[1], 0.0, 0.0]), w, 0), np.array([0.1, -0.1])
        )
        params = np.array([sub[0], sub[1], 0.0, 0.0])
    if not np.isfinite(value) or not np.all(np.isfinite(params)):
        raise ValueError("fit did not converge")
    shocks = _shocks(params, w, period)
    resid = np.concatenate([np.zeros(len(y) - len(w)), shocks])
    used = len(w) - _warmup(period)
    dof = max(used - (4 if period else 2), 1)
    tail = shocks[_warmup(period) :]
    sigma2 = float(np.dot(tail, tail) / dof)
    return Fit(params=params, period=period, y=y, resid=resid, sigma2=sigma2)


def forecast(model: Fit, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point forecasts and 95% bounds for the next ``steps`` points."""
    ar, ma = _polys(model.params, model.period)
    y = list(model.y)
    e = list(model.resid)
    n = len(model.y)
    mean = np.zeros(steps)
    for h in range(steps):
        t = n + h
        v = -sum(ar[i] * y[t - i] for i in range(1, len(ar)) if t - i >= 0)
        v += sum(ma[j] * e[t - j] for j in range(1, len(ma)) if 0 <= t - j < n)
        y.append(v)
        e.append(0.0)
        mean[h] = v
    psi = np.zeros(steps)
    for k in range(steps):
        value = ma[k] if k < len(ma) else 0.0
        value -= sum(ar[i] * psi[k - i] for i in range(1, min(k, len(ar) - 1) + 1))
        psi[k] = value
    spread = Z_95 * np.sqrt(model.sigma2 * np.cumsum(psi**2))
    return mean, mean - spread, mean + spread
