"""Unit-root tests, level gaps and the scaling of feature vectors on small series made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from brackish.plans.side import level_gaps
from brackish.plans.stats import adf, kpss, pp


@pytest.fixture(scope="module")
def series(spark):
    """1: a mean-reverting series, 2: a random walk, 3: a constant one, 4: two values."""
    noise = np.random.default_rng(3).normal(size=3600)
    reverting = np.zeros(3600)
    for i in range(1, 3600):
        reverting[i] = 0.5 * reverting[i - 1] + noise[i]
    found = {1: reverting, 2: np.cumsum(noise[::-1]), 3: np.full(200, 4.0), 4: np.array([1.0, 2.0])}
    rows = [(k, i, 0, float(y)) for k, ys in found.items() for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "k long, _pos long, _chunk long, y double")


def plain_statistic(y: np.ndarray, lags: int) -> float:
    """The t statistic of the lagged level in the regression with a constant and `lags` lagged changes."""
    change = np.diff(y)
    x = np.column_stack([np.ones(len(change) - lags), y[lags:-1], *[change[lags - i:len(change) - i] for i in range(1, lags + 1)]])
    target = change[lags:]
    beta = np.linalg.lstsq(x, target, rcond=None)[0]
    rest = target - x @ beta
    return beta[1] / np.sqrt(rest @ rest / (len(target) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])


def test_unit_root_tests_tell_series_apart_and_give_nulls_for_odd_ones(series):
    for test in (adf, kpss, pp):
        found = {r.k: r for r in test(series, ["k"]).collect()}
        assert found[1].stationary and not found[2].stationary, test.__name__
        assert all(found[k].statistic is None or np.isnan(found[k].statistic) for k in (3, 4) if k in found), test.__name__


def test_adf_statistic_uses_all_rows_that_have_the_chosen_lags(series):
    values = {k: np.array([r.y for r in series.where(f"k = {k}").orderBy("_pos").collect()]) for k in (1, 2)}
    for r in adf(series.where("k < 3"), ["k"]).collect():
        assert r.n_obs == 3600 - 1 - r.used_lag
        assert r.statistic == pytest.approx(plain_statistic(values[r.k], r.used_lag), rel=1e-6)


def test_level_gaps_count_whole_ten_minute_marks(spark):
    day = dt.datetime(2024, 5, 1)

    def reading(group: str, minute: int, second: int = 0, north: float | None = 1.0):
        return (group, day + dt.timedelta(minutes=minute, seconds=second), north, 1.0, 1.0, 1.0)

    rows = [reading("a", 0, 17), reading("a", 10), reading("a", 30), reading("a", 40),
            reading("b", 0), reading("b", 10, north=None), reading("b", 30)]
    levels = spark.createDataFrame(rows, "group_code string, ts timestamp_ntz, level_north double, level_south double, level_east double, level_west double")
    assert [tuple(r) for r in level_gaps(levels).collect()] == [("b", "level_north", day + dt.timedelta(minutes=10), 2)]
