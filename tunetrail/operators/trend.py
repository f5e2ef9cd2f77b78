"""Robust locally weighted trend (LOWESS) of daily listening minutes.

Spark has no LOWESS, so each (group, year) series is fitted in a grouped
Arrow function.  A series holds at most 366 daily points, so every group
is small however large the platform; Spark shuffles the daily table by
(group, year) and the fits run in parallel across executors.

Method (Cleveland 1979): for each point, the k = floor(0.6666666 n + 1e-10)
nearest days (k clamped to [2, n]) get tricube weights scaled by the
distance to the k-th nearest; the fitted value is the weighted straight
line at that point.  Three robustness passes follow, each multiplying the
tricube weights by bisquare weights of the previous residuals scaled by six
median absolute residuals.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tunetrail.operators.rankings import daily_plays

# The fitting functions run on executors; ship them by value so workers need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Span of each local fit, as a share of the points.
SPAN = 0.6666666
# Robustness passes after the first fit.
ROBUST_PASSES = 3


def lowess(x: np.ndarray, y: np.ndarray, frac: float = SPAN, passes: int = ROBUST_PASSES) -> np.ndarray:
    """Robust LOWESS fit of `y` against `x` (one value per point).

    Returns NaN for every point when there are fewer than two points.  The
    weighted line at every point comes from weighted moments computed as
    matrix-vector products; `x` is centred first so the moments do not
    lose precision.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(x)
    if n < 2:
        return np.full(n, np.nan)
    k = int(np.floor(frac * n + 1e-10))
    k = min(max(k, 2), n)
    x = x - x.mean()
    dist = np.abs(x[None, :] - x[:, None])
    radius = np.partition(dist, k - 1, axis=1)[:, k - 1]
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.minimum(dist / radius[:, None], 1.0)
    scaled[~np.isfinite(scaled)] = 1.0
    tricube = 1.0 - scaled * scaled * scaled
    tricube = tricube * tricube * tricube
    xx, xy = x * x, x * y
    fit = y.copy()
    robust = np.ones(n)
    for step in range(passes + 1):
        if step:
            resid = np.abs(y - fit)
            resid[resid < 1e-9 * np.abs(y).max()] = 0  # rounding, not distance from the fit
            m = np.median(resid)
            if m == 0:
                u = (resid != 0).astype(float)
            else:
                u = np.minimum(1.0, resid / (6.0 * m))
            robust = (1 - u * u) ** 2
        w = tricube * robust[None, :]
        sw = w.sum(axis=1)
        positive = np.count_nonzero(w > 0, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            xm = (w @ x) / sw
            ym = (w @ y) / sw
            sxx = (w @ xx) / sw - xm * xm
            sxy = (w @ xy) / sw - xm * ym
            slope = np.where(sxx > 1e-12 * np.maximum(1.0, xm * xm), sxy / sxx, 0.0)
            new = ym + slope * (x - xm)
        fit = np.where(positive >= 2, new, y)
    return fit


def _fit_group(table: pa.Table) -> pa.Table:
    """Add `trend_mins` to one (group, year) series, sorted by date."""
    table = table.sort_by("date")
    day = table.column("date").cast(pa.int32()).to_numpy().astype(float)
    y = table.column("total_mins_played").to_numpy().astype(float)
    fit = lowess(day, y)
    return table.append_column("trend_mins", pa.array(fit, type=pa.float64(), mask=np.isnan(fit)))


def daily_minutes_trend(plays: DataFrame, by: Sequence[str] = (), year: int | None = None) -> DataFrame:
    """Daily minutes per group with a LOWESS trend fitted per group and year.

    Each (group, year) series reaches the fit as one Arrow table, without
    a pandas conversion.
    """
    cols = [*by, "date", "total_mins_played", "num_plays", "year"]
    daily = daily_plays(plays, by, year).select(*cols)
    schema = T.StructType([*daily.schema.fields, T.StructField("trend_mins", T.DoubleType())])
    return daily.groupBy(*by, "year").applyInArrow(_fit_group, schema)
