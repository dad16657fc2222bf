"""Forecasting every entity's yearly series in parallel, with intervals.

Two trend models are offered:

* :func:`forecast_linear` fits ``y = a + b * year`` per entity with built-in
  regression aggregates and a closed-form 95% prediction interval. It is pure
  Spark: one partial aggregation per entity and a join back to the calendar.
* :func:`forecast_changepoint` fits a piecewise-linear trend with automatic
  changepoints by posterior mode (normal priors on slope and offset, a
  Laplace prior on slope changes, half-normal on the noise) and simulates
  future slope changes for the interval. Each task fits many entities
  together, each seeded from a stable hash of its key, so the
  result depends neither on row order nor on partitioning.

Both emit one row per calendar row: every observed row of the entity, repeats
included, plus ``periods`` year starts after the entity's own last year.
``is_forecast`` marks years after the last year of the whole input, so a
series that ends early has extrapolated rows marked false.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import round_to_count, year_start
from .common import attach_one_row
from .ranking import materialize

# Two-sided 95% quantiles of Student's t (the 97.5% point) for 1 to 30
# degrees of freedom; larger counts use the Cornish-Fisher expansion below.
T975 = [
    12.7062047, 4.30265273, 3.18244631, 2.77644511, 2.57058184,
    2.44691185, 2.36462425, 2.30600414, 2.26215716, 2.22813885,
    2.20098516, 2.17881283, 2.16036866, 2.14478669, 2.13144955,
    2.11990530, 2.10981558, 2.10092204, 2.09302405, 2.08596345,
    2.07961384, 2.07387307, 2.06865761, 2.06389856, 2.05953855,
    2.05552944, 2.05183052, 2.04840714, 2.04522964, 2.04227246,
]
Z975 = 1.959963984540054  # 97.5% point of the standard normal
EXACT_DECIMAL = "decimal(38,0)"


def t975(dof: Column) -> Column:
    """The 97.5% point of Student's t with ``dof`` degrees of freedom."""
    z = Z975
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    d = dof.cast("double")
    expansion = F.lit(z) + F.lit(g1) / d + F.lit(g2) / d**2 + F.lit(g3) / d**3 + F.lit(g4) / d**4
    table = F.array(*(F.lit(v) for v in T975))
    return F.when(dof <= len(T975), F.element_at(table, dof.cast("int"))).otherwise(expansion)


def forecast_calendar(series: DataFrame, key: str = "region", periods: int = 3) -> DataFrame:
    """History rows of each entity plus ``periods`` years after its own last year.

    Columns: ``key, year, ds, is_history``. Gaps are not filled, rows without a
    year are left out, and ``periods=0`` gives the history alone.
    """
    if periods < 0:
        raise ValueError(f"periods must not be negative: {periods}")
    series = series.where("year is not null")
    history = series.select(key, "year", F.lit(True).alias("is_history"))
    future = (
        series.groupBy(key)
        .agg(F.max("year").alias("_last"))
        .select(key, F.explode(F.sequence(F.col("_last"), F.col("_last") + periods)).alias("year"), "_last")
        .where(F.col("year") > F.col("_last"))
        .select(key, "year", F.lit(False).alias("is_history"))
    )
    both = history.unionByName(future)
    return both.select(key, "year", year_start("year").alias("ds"), "is_history")


def _flag_forecast(df: DataFrame, series: DataFrame) -> DataFrame:
    """``is_forecast``: the year is after the greatest year of the whole input."""
    last = series.agg(F.max("year").alias("_table_last"))
    return attach_one_row(df, last).withColumn(
        "is_forecast", F.coalesce(F.col("year") > F.col("_table_last"), F.lit(False))
    )


def _dated(series: DataFrame, key: str, value: str) -> DataFrame:
    """The rows with a year, stored once, as a forecast reads them several times."""
    return materialize(series.select(key, "year", value).where("year is not null"))


def forecast_linear(
    series: DataFrame, key: str = "region", value: str = "total_employed", periods: int = 3
) -> DataFrame:
    """Straight-line forecast with a 95% prediction interval, per entity.

    Fitted over the non-null values of rows with a year; an entity needs two of them in two
    distinct years. The interval is ``yhat +- t * s * sqrt(1 + 1/n + (x -
    xbar)^2 / Sxx)`` with ``n - 2`` degrees of freedom; with only two points
    there is no residual freedom and the bounds equal ``yhat``.

    For an integral value column the fitted value is computed exactly, as the
    rational ``(Sy * D + (n * Sxy - Sx * Sy) * (n * x - Sx)) / (n * D)`` with
    ``D = n * Sxx - Sx^2`` over integer sums, and rounded half to even, so a
    series on an exact line gets exactly that line and ties round the same
    way on every engine.
    """
    integral = isinstance(series.schema[value].dataType, T.IntegralType)
    series = _dated(series, key, value)
    obs = series.where(F.col(value).isNotNull()).select(
        key, F.col("year").cast("long").alias("_x"), F.col(value).alias("_v"), F.col(value).cast("double").alias("_y")
    )
    exact = EXACT_DECIMAL
    xd, vd = F.col("_x").cast(exact), F.col("_v").cast(exact)
    fits = (
        obs.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("_x").alias("_xbar"),
            F.avg("_y").alias("_ybar"),
            F.regr_slope("_y", "_x").alias("_b"),
            F.regr_sxx("_y", "_x").alias("_sxx"),
            F.regr_sxy("_y", "_x").alias("_sxy"),
            F.regr_syy("_y", "_x").alias("_syy"),
            F.sum(xd).alias("_sx"),
            F.sum(vd).alias("_sv"),
            F.sum(xd * xd).alias("_sxx_raw"),
            F.sum(xd * vd).alias("_sxv_raw"),
        )
        .where(F.col("_sxx") > 0)
    )
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    dof = F.col("_n") - 2
    s = F.when(dof > 0, F.sqrt(sse / dof)).otherwise(F.lit(0.0))
    half = F.when(dof > 0, t975(dof)).otherwise(F.lit(0.0)) * s
    n_d = F.col("_n").cast(exact)
    det = (n_d * F.col("_sxx_raw") - F.col("_sx") * F.col("_sx")).cast(exact)
    slope_num = (n_d * F.col("_sxv_raw") - F.col("_sx") * F.col("_sv")).cast(exact)
    fits = fits.select(
        key, "_n", "_xbar", "_ybar", "_b", "_sxx", half.alias("_half"), "_sx", "_sv",
        det.alias("_det"), slope_num.alias("_slope_num"),
    )
    calendar = forecast_calendar(series, key, periods)
    joined = calendar.join(fits, key, "inner")
    dx = F.col("year") - F.col("_xbar")
    if integral:
        x_d = F.col("year").cast(exact)
        numerator = (F.col("_sv") * F.col("_det") + F.col("_slope_num") * (n_d * x_d - F.col("_sx"))).cast(exact)
        denominator = (n_d * F.col("_det")).cast(exact)
        rest = F.pmod(numerator, denominator)
        whole = ((numerator - rest) / denominator).cast(exact)
        twice = (rest * 2).cast(exact)
        up = (twice > denominator) | ((twice == denominator) & (whole % 2 != 0))
        yhat_count = (whole + F.when(up, 1).otherwise(0)).cast("long")
        yhat = whole.cast("double") + rest.cast("double") / denominator.cast("double")
    else:
        yhat = F.col("_ybar") + F.col("_b") * dx
        yhat_count = round_to_count(yhat)
    width = F.col("_half") * F.sqrt(1 + 1 / F.col("_n") + dx * dx / F.col("_sxx"))
    out = joined.select(
        "year",
        key,
        yhat_count.alias("yhat"),
        round_to_count(yhat - width).alias("yhat_lower"),
        round_to_count(yhat + width).alias("yhat_upper"),
    )
    return _flag_forecast(out, series).select("year", key, "yhat", "yhat_lower", "yhat_upper", "is_forecast")


# Prior scales of the changepoint model.
SLOPE_PRIOR_SD = 5.0
CHANGE_PRIOR_SCALE = 0.05
NOISE_PRIOR_SD = 0.5
CHANGEPOINT_RANGE = 0.8
MAX_CHANGEPOINTS = 25  # the published model's default
MAX_ITERATIONS = 100_000  # far above what a fit needs; reaching it is an error
SAMPLES = 1000
SERIES_AT_ONCE = 10_000  # fitted together by a task
SYSTEMS_AT_ONCE = 512  # eliminated together, few enough for a processor's cache
FEW_SYSTEMS = 32  # below this, solving them one by one is faster


def _design(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    """Columns: t, 1, and max(t - s_j, 0) for each changepoint s_j of the row; an infinite s_j gives zeros."""
    return np.column_stack([t, np.ones_like(t), np.maximum(t[:, None] - cps, 0.0)])


def _changepoints(first: np.ndarray, t: np.ndarray, w: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Per series the number of its changepoints and their times, filled up with infinity.

    They sit at evenly spaced positions of the first 80% of the (repeated) rows.
    """
    hist = np.floor(np.add.reduceat(w, first) * CHANGEPOINT_RANGE)
    count = np.clip(hist - 1, 0, most).astype(int)
    order = np.arange(1, count.max() + 1)
    positions = (order * ((hist - 1) / np.maximum(count, 1))[:, None]).round()
    upto = np.cumsum(w)
    rows = np.searchsorted(upto, (upto[first] - w[first])[:, None] + positions, side="right")
    return count, np.where(order <= count[:, None], t[np.minimum(rows, t.size - 1)], np.inf)


def fit_changepoint_trends(
    first: np.ndarray,
    t: np.ndarray,
    y: np.ndarray,
    w: np.ndarray,
    iterations: int = MAX_ITERATIONS,
    tol: float = 1e-7,
    changepoints: int = MAX_CHANGEPOINTS,
) -> dict[str, np.ndarray]:
    """Posterior modes of the piecewise-linear trends of many series at once.

    The rows of a series follow each other; ``first`` holds where each begins.
    ``t`` is sorted time scaled to [0, 1], ``y`` the scaled values and ``w``
    how many times each (t, y) pair occurs; a weighted fit equals the fit of
    the rows repeated. The L1 (Laplace) penalty on slope
    changes is handled by majorise-minimise: each step solves a small ridge
    system whose weights come from the previous changes. The noise scale is
    updated in closed form between steps and kept above a floor, so an
    exact line does not divide by zero. Steps go on until no coefficient of a
    series moves by more than ``tol``; a fit that has not settled after
    ``iterations`` steps raises an error.
    """
    total = lambda values: np.add.reduceat(values, first)
    count, cps = _changepoints(first, t, w, changepoints)
    series = np.repeat(np.arange(first.size), np.diff(np.append(first, t.size)))
    a = _design(t, cps[series])
    ata = np.stack([total(a * (w * column)[:, None]) for column in a.T], axis=1)
    aty, yty, n = total(a * (w * y)[:, None]), total(w * y * y), total(w)
    # Start from a nearly unpenalised fit, where the noise estimate is small
    # and every changepoint is free; the majorise-minimise steps then shrink
    # the changes the data do not support. (A zero start would be a fixed
    # point of the L1 majoriser.)
    theta = np.linalg.solve(ata + np.eye(a.shape[1]) * 1e-6, aty[..., None])[..., 0]
    sigma2 = np.maximum(total(w * (y - np.sum(a * theta[series], axis=1)) ** 2) / n, 1e-8)
    # Series with more changepoints than most are solved apart, so that the others' systems stay small.
    fitted, noise = np.zeros_like(theta), np.empty_like(sigma2)
    for some in (count <= np.median(count), count > np.median(count)):
        if some.any():
            wide = 2 + count[some].max()
            parts = ata[some, :wide, :wide], aty[some, :wide], yty[some], n[some], theta[some, :wide], sigma2[some]
            fitted[some, :wide], noise[some] = _settled(*parts, iterations, tol)
    deltas = np.where(np.abs(fitted[:, 2:]) < 1e-8, 0.0, fitted[:, 2:])
    return {"k": fitted[:, 0], "m": fitted[:, 1], "deltas": deltas, "cps": cps, "count": count, "sigma": np.sqrt(noise)}


def _solved(ata: np.ndarray, ridge: np.ndarray, aty: np.ndarray) -> np.ndarray:
    """Solutions of the systems ``ata + diag(ridge)`` of many series, which lie along the last axis.

    The matrices are positive definite, so elimination needs no pivoting and each
    of its steps serves all series at once.
    """
    system, found = ata.copy(), aty.copy()
    np.einsum("iis->is", system)[...] += ridge
    if system.shape[2] < FEW_SYSTEMS:
        return np.linalg.solve(np.moveaxis(system, 2, 0), found.T[..., None])[..., 0].T
    for k in range(len(found) - 1):
        factors = system[k + 1 :, k] / system[k, k]
        system[k + 1 :, k + 1 :] -= factors[:, None] * system[k, k + 1 :]
        found[k + 1 :] -= factors * found[k]
    for k in reversed(range(len(found))):
        found[k] = (found[k] - np.sum(system[k, k + 1 :] * found[k + 1 :], axis=0)) / system[k, k]
    return found


def _settled(
    ata: np.ndarray, aty: np.ndarray, yty: np.ndarray, n: np.ndarray, theta: np.ndarray, sigma2: np.ndarray, iterations: int, tol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and noise variances after majorise-minimise steps from ``theta`` and ``sigma2``."""
    s0 = NOISE_PRIOR_SD**2
    fitted, noise = np.empty_like(theta), np.empty_like(sigma2)
    ata, aty, theta = (np.ascontiguousarray(np.moveaxis(v, 0, -1)) for v in (ata, aty, theta))
    moving = np.arange(sigma2.size)
    for _ in range(iterations):
        ridge = np.empty_like(theta)
        ridge[:2] = sigma2 / SLOPE_PRIOR_SD**2
        ridge[2:] = sigma2 / CHANGE_PRIOR_SCALE / np.maximum(np.abs(theta[2:]), 1e-10)
        blocks = (slice(at, at + SYSTEMS_AT_ONCE) for at in range(0, moving.size, SYSTEMS_AT_ONCE))
        new = np.concatenate([_solved(ata[..., b], ridge[:, b], aty[:, b]) for b in blocks], axis=1)
        # The same as new * (2 * aty - ata @ new), since new solves the system.
        explained = np.sum(new * (aty + ridge * new), axis=0)
        rss = np.maximum(yty - explained, 0.0)
        sigma2 = np.maximum(s0 * (-n + np.sqrt(n * n + 4.0 * rss / s0)) / 2.0, 1e-8)
        done = np.max(np.abs(new - theta), axis=0) < tol
        theta = new
        if done.any():
            fitted[moving[done]], noise[moving[done]] = theta[:, done].T, sigma2[done]
            left = np.flatnonzero(~done)
            moving, theta, sigma2, ata, aty, yty, n = (v.take(left, axis=-1) for v in (moving, theta, sigma2, ata, aty, yty, n))
            if not moving.size:
                break
    else:
        raise ArithmeticError(f"{moving.size} trends have not settled after {iterations} steps")
    return fitted, noise


def fit_changepoint_trend(t: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, **options) -> dict:
    """:func:`fit_changepoint_trends` for a single series."""
    w = np.ones_like(t) if w is None else np.asarray(w, dtype=float)
    return {name: value[0] for name, value in fit_changepoint_trends(np.zeros(1, int), t, y, w, **options).items()}


def _trend(t: np.ndarray, series: np.ndarray, fits: dict[str, np.ndarray]) -> np.ndarray:
    """The fitted trend at each time ``t`` of the series with the number in ``series``."""
    theta = np.column_stack([fits["k"], fits["m"], fits["deltas"]])
    return np.sum(_design(t, fits["cps"][series]) * theta[series], axis=1)


def _simulated_future_bounds(
    t_future: np.ndarray, base: np.ndarray, changes_fitted: np.ndarray, sigma: float, rng: np.random.Generator, level: float
) -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of simulated trend-plus-noise paths at future scaled times, around the trend ``base``.

    Future slope changes arrive as a Poisson process with the fitted
    changepoint rate, at uniform times after the history (t > 1), with
    Laplace sizes of the mean absolute fitted change; observation noise is
    added on top. Only future times are simulated: a change after the history
    cannot move a historical point.
    """
    horizon = float(t_future.max())
    rate = changes_fitted.size * (horizon - 1.0) if horizon > 1.0 else 0.0
    paths = np.repeat(base[:, None], SAMPLES, axis=1)
    if rate > 0:
        counts = rng.poisson(rate, SAMPLES)
        width = int(counts.max())
        if width > 0:
            # Only the changes that arrive are worked out, by the inverse of the Laplace distribution.
            arrives = np.flatnonzero(np.arange(width) < counts[:, None])
            times = 1.0 + rng.random(SAMPLES * width)[arrives] * (horizon - 1.0)
            scale = float(np.mean(np.abs(changes_fitted))) + 1e-8
            place = rng.random(SAMPLES * width)[arrives]
            upper = place >= 0.5
            changes = scale * np.log(np.maximum(2.0 * np.where(upper, 1.0 - place, place), 1e-300))
            changes = np.where(upper, -changes, changes)
            path = np.repeat(np.arange(SAMPLES), counts)
            for j, tj in enumerate(t_future):
                paths[j] += np.bincount(path, changes * np.maximum(tj - times, 0.0), SAMPLES)
    paths += rng.normal(0.0, sigma, (SAMPLES, base.size)).T
    place = (SAMPLES - 1) * (1.0 - level) / 2.0
    low, part = int(place), place - int(place)
    ends = np.partition(paths, [low, low + 1, SAMPLES - 2 - low, SAMPLES - 1 - low], axis=1)
    between = lambda a, b: ends[:, a] + part * (ends[:, b] - ends[:, a])
    return between(low, low + 1), between(SAMPLES - 1 - low, SAMPLES - 2 - low)


def _year_days(years: np.ndarray) -> np.ndarray:
    """Days from 1970-01-01 to 1 January of each year."""
    offsets = np.asarray(years, dtype=np.int64) - 1970
    return offsets.astype("datetime64[Y]").astype("datetime64[D]").astype(np.int64).astype(float)


def stable_seed(key: object) -> int:
    """A seed from the entity key that is the same on every worker and run."""
    return zlib.crc32(str(key).encode("utf-8"))


def _normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on the error function."""
    lo, hi = -10.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def forecast_groups(
    names: list,
    series: np.ndarray,
    years: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    periods: int,
    level: float,
    changepoints: int = MAX_CHANGEPOINTS,
    until: int | None = None,
) -> tuple[np.ndarray, ...]:
    """Fit the changepoint trends of many entities and predict each of their years.

    Each row is a distinct pair of a year and a value with its count, and
    ``series`` the place of its entity in ``names``; a NaN marks a year to predict
    without an observation. Returns ``series, year, yhat, yhat_lower,
    yhat_upper`` with one row per distinct year plus ``periods`` future years, or
    all up to the year ``until`` where that is given. Entities with fewer than
    two observations are left out.
    Historical years get the fitted trend with bounds of the observation
    noise, whose quantiles are known exactly; future years get simulated
    bounds that add possible slope changes to the noise.
    """
    enough = np.bincount(series, np.where(np.isnan(values), 0.0, counts), len(names)) >= 2
    if not enough.any():
        return np.zeros(0, int), np.zeros(0, int), *(np.zeros(0),) * 3
    numbers = np.flatnonzero(enough)
    rows = np.lexsort((values, years, series))
    rows = rows[enough[series[rows]]]
    series, years, values, w = np.searchsorted(numbers, series[rows]), years[rows], values[rows], counts[rows].astype(float)

    # The years to predict: those of the input, then the future ones.
    past = np.append(True, (np.diff(series) != 0) | (np.diff(years) != 0))
    past_series, past_years = series[past], years[past]
    last = past_years[np.append(np.flatnonzero(np.diff(past_series)), past_series.size - 1)]
    ahead = np.maximum((last + periods if until is None else until) - last, 0)
    future_first = np.cumsum(ahead) - ahead
    future_series = np.repeat(np.arange(numbers.size), ahead)
    future_years = last[future_series] + 1 + np.arange(future_series.size) - future_first[future_series]

    seen = ~np.isnan(values)
    series, days, values, w = series[seen], _year_days(years[seen]), values[seen], w[seen]
    first = np.append(0, np.flatnonzero(np.diff(series)) + 1)
    start, span = days[first], np.maximum.reduceat(days, first) - days[first]
    one_year = span <= 0
    span = np.where(one_year, 1.0, span)
    scale = np.maximum.reduceat(np.abs(values), first)
    scale = np.where(scale == 0, 1.0, scale)
    fits = fit_changepoint_trends(first, (days - start[series]) / span[series], values / scale[series], w, changepoints=changepoints)

    t_past = (_year_days(past_years) - start[past_series]) / span[past_series]
    t_future = (_year_days(future_years) - start[future_series]) / span[future_series]
    hist, future = _trend(t_past, past_series, fits), _trend(t_future, future_series, fits)
    z = _normal_quantile(1.0 - (1.0 - level) / 2.0) * fits["sigma"][past_series]
    lower_f, upper_f = np.empty_like(future), np.empty_like(future)
    for i in np.flatnonzero((ahead > 0) & ~one_year):
        at = slice(future_first[i], future_first[i] + ahead[i])
        rng = np.random.default_rng(stable_seed(names[numbers[i]]))
        changes = fits["deltas"][i, : fits["count"][i]]
        lower_f[at], upper_f[at] = _simulated_future_bounds(t_future[at], future[at], changes, fits["sigma"][i], rng, level)

    out = np.concatenate([past_series, future_series])
    yhat, lower, upper = (np.concatenate(v) * scale[out] for v in ((hist, future), (hist - z, lower_f), (hist + z, upper_f)))
    lower, upper = np.minimum(lower, yhat), np.maximum(upper, yhat)
    # Values of a single year have no trend.
    flat = np.add.reduceat(w * values, first) / np.add.reduceat(w, first)
    yhat, lower, upper = (np.where(one_year[out], flat[out], v) for v in (yhat, lower, upper))
    return numbers[out], np.concatenate([past_years, future_years]), yhat, lower, upper


def forecast_group(
    pdf: pd.DataFrame,
    key: str,
    periods: int,
    level: float,
    changepoints: int = MAX_CHANGEPOINTS,
    until: int | None = None,
) -> pd.DataFrame:
    """:func:`forecast_groups` for one entity with the columns ``key, year, y, w``."""
    columns = (pdf[c].to_numpy(dtype=d) for c, d in (("year", np.int64), ("y", float), ("w", float)))
    name = pdf[key].iloc[0]
    found = forecast_groups([name], np.zeros(len(pdf), int), *columns, periods, level, changepoints, until)
    return pd.DataFrame({key: name, **dict(zip(("year", "yhat", "yhat_lower", "yhat_upper"), found[1:]))})


def changepoint_trends(
    series: DataFrame,
    key: str = "region",
    value: str = "total_employed",
    periods: int = 3,
    level: float = 0.95,
    changepoints: int = MAX_CHANGEPOINTS,
    until: int | None = None,
) -> DataFrame:
    """``key, year, yhat, yhat_lower, yhat_upper`` per distinct year, unrounded, from one grouped job.

    Repeated observations are counted before the shuffle, so a group holds
    one entity's distinct ``(year, value)`` pairs, however many copies a key
    has; the weighted fit equals the fit of the repeated rows. A task fits many
    entities at once. Every entity is
    forecast for ``periods`` years after its own last one, or up to the year
    ``until``. Entities with fewer than two non-null values give no rows.
    """
    key_type = series.schema[key].dataType.simpleString()
    out_schema = f"{key} {key_type}, year int, yhat double, yhat_lower double, yhat_upper double"
    pairs = (
        series.select(key, F.col("year").cast("int").alias("year"), F.col(value).cast("double").alias("y"))
        .groupBy(key, "year", "y")
        .agg(F.count(F.lit(1)).alias("w"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SERIES_AT_ONCE):
                part = batch.slice(start, SERIES_AT_ONCE)
                names, pairs = part.column(0), part.column(1)
                owner = np.repeat(np.arange(part.num_rows), pairs.value_lengths().to_numpy(zero_copy_only=False))
                columns = (c.to_numpy(zero_copy_only=False) for c in pairs.flatten().flatten())
                found = forecast_groups(names.to_pylist(), owner, *columns, periods, level, changepoints, until)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(found[0])), pa.array(found[1].astype(np.int32)), *map(pa.array, found[2:])],
                    [key, "year", "yhat", "yhat_lower", "yhat_upper"],
                )

    # Ship the fitting code with the task, so executors need only NumPy, pandas
    # and Arrow, not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    # The grouped input is small but each entity costs a model fit, so the
    # partition count follows the cluster's cores rather than the byte size
    # that adaptive execution would coalesce to.
    spark = series.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    groups = pairs.groupBy(key).agg(F.collect_list(F.struct("year", "y", "w")).alias("pairs"))
    share = F.pmod(F.xxhash64(key), F.lit(tasks)).cast("int")
    return groups.withColumn("share", share).repartitionById(tasks, F.col("share")).groupBy("share").applyInArrow(fit, out_schema)


def forecast_changepoint(
    series: DataFrame,
    key: str = "region",
    value: str = "total_employed",
    periods: int = 3,
    level: float = 0.95,
    changepoints: int = MAX_CHANGEPOINTS,
) -> DataFrame:
    """Changepoint-trend forecast of every entity, one row per calendar row.

    Predictions come from :func:`changepoint_trends` per distinct year and are
    joined to the calendar in the JVM, where rounding and the forecast flag run
    too. Rows without a year are left out. ``changepoints`` is the most places
    at which a series' slope may change.
    """
    series = _dated(series, key, value)
    fitted = changepoint_trends(series, key, value, periods, level, changepoints)
    calendar = forecast_calendar(series, key, periods).select(key, "year")
    rounded = calendar.join(fitted, [key, "year"], "inner").select(
        "year",
        key,
        round_to_count("yhat").alias("yhat"),
        round_to_count("yhat_lower").alias("yhat_lower"),
        round_to_count("yhat_upper").alias("yhat_upper"),
    )
    return _flag_forecast(rounded, series).select("year", key, "yhat", "yhat_lower", "yhat_upper", "is_forecast")
