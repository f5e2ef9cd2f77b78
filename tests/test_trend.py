"""LOWESS trend checked against a plain loop-by-loop implementation of the method."""

import datetime as dt

import numpy as np
import pytest

from rows import raw_frame, raw_row
from tunetrail.operators.cleaning import clean_plays
from tunetrail.operators.trend import lowess
from tunetrail.operators.trend import daily_minutes_trend


def slow_lowess(x, y, frac=0.6666666, passes=3):
    n = len(x)
    if n < 2:
        return [None] * n
    k = min(max(int(np.floor(frac * n + 1e-10)), 2), n)
    robust = [1.0] * n
    fit = list(y)
    for step in range(passes + 1):
        if step:
            res = [abs(y[i] - fit[i]) for i in range(n)]
            m = float(np.median(res))
            robust = []
            for r in res:
                u = (1.0 if r != 0 else 0.0) if m == 0 else min(1.0, r / (6 * m))
                robust.append((1 - u * u) ** 2)
        new = []
        for i in range(n):
            d = sorted(abs(x[j] - x[i]) for j in range(n))
            r = d[k - 1]
            w = []
            for j in range(n):
                s = abs(x[j] - x[i]) / r
                w.append(((1 - s**3) ** 3 if s < 1 else 0.0) * robust[j])
            if sum(1 for v in w if v > 0) < 2:
                new.append(y[i])
                continue
            sw = sum(w)
            xm = sum(w[j] * x[j] for j in range(n)) / sw
            ym = sum(w[j] * y[j] for j in range(n)) / sw
            sxx = sum(w[j] * (x[j] - xm) ** 2 for j in range(n))
            sxy = sum(w[j] * (x[j] - xm) * (y[j] - ym) for j in range(n))
            new.append(ym + (sxy / sxx if sxx > 0 else 0.0) * (x[i] - xm))
        fit = new
    return fit


@pytest.mark.parametrize("seed", range(5))
def test_matches_loop_reading(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 80))
    x = np.sort(rng.choice(np.arange(0, 400), size=n, replace=False)).astype(float)
    y = rng.gamma(2.0, 30.0, size=n)
    y[rng.integers(0, n)] *= 20  # an outlier the robust passes should damp
    np.testing.assert_allclose(lowess(x, y), slow_lowess(list(x), list(y)), rtol=1e-9, atol=1e-9)


def test_constant_and_straight_lines_are_unchanged():
    x = np.arange(0, 50, 3, dtype=float)
    np.testing.assert_allclose(lowess(x, np.full(len(x), 7.5)), 7.5)
    np.testing.assert_allclose(lowess(x, 2 * x + 1), 2 * x + 1, atol=1e-9)


def test_short_series():
    assert np.isnan(lowess(np.array([1.0]), np.array([3.0]))).all()
    np.testing.assert_allclose(lowess(np.array([1.0, 2.0]), np.array([3.0, 5.0])), [3.0, 5.0])


def test_grouped_trend_fits_each_listener_year(spark):
    # Made-up daily listening of two listeners.
    rows = []
    rng = np.random.default_rng(7)
    for user in ("a", "b"):
        for day in rng.choice(np.arange(0, 700), size=40, replace=False):
            when = dt.datetime(2023, 1, 1) + dt.timedelta(days=int(day), hours=12)
            rows.append(raw_row(ts=when, username=user, ms_played=int(rng.integers(61000, 900000)),
                                spotify_track_uri="t", master_metadata_album_artist_name="A",
                                master_metadata_album_album_name="B", master_metadata_track_name="T",
                                offline=False))
    rows.append(raw_row(ts=dt.datetime(2025, 5, 5), username="a", ms_played=70000, spotify_track_uri="t",
                        master_metadata_album_artist_name="A", master_metadata_album_album_name="B",
                        master_metadata_track_name="T", offline=False))
    out = daily_minutes_trend(clean_plays(raw_frame(spark, rows)), ("username",)).toPandas()
    for (user, year), g in out.groupby(["username", "year"]):
        g = g.sort_values("date")
        x = [d.toordinal() for d in g["date"]]
        expected = slow_lowess(x, list(g["total_mins_played"]))
        if len(g) < 2:
            assert g["trend_mins"].isna().all()
        else:
            np.testing.assert_allclose(g["trend_mins"].to_numpy(float), expected, rtol=1e-9)
