"""Lead times, daily shapes, delays, gains and salt episodes on made-up series whose results are known or computed plainly."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from brackish.operators.moments import read_moments, vector_moments
from brackish.plans import  profile

START = datetime(2024, 1, 30)


def series(spark, columns: dict, minutes: int = 10, key: str = "probe_id", name=1):
    n = len(next(iter(columns.values())))
    rows = [(name, START + timedelta(minutes=minutes * i), *[None if v[i] is None else float(v[i]) for v in columns.values()]) for i in range(n)]
    kind = "long" if isinstance(name, int) else "string"
    return spark.createDataFrame(rows, f"{key} {kind}, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in columns))


def test_moments_are_those_of_all_rows(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(100, 1, (500, 3)) * [1, 1000, 1e-3]
    rows = spark.createDataFrame([(i % 7 == 0, None if i % 2 else "k", v.tolist()) for i, v in enumerate(x)], "a boolean, b string, v array<double>").repartition(9)
    for row in vector_moments(rows, ["a", "b"], "v").collect():
        own = x[[i for i in range(500) if (i % 7 == 0) == row.a and bool(i % 2) == (row.b is None)]]
        found = read_moments(row.asDict())
        assert found.n == len(own) and np.allclose(found.mean, own.mean(0)) and np.allclose(found.cross, np.cov(own.T, bias=True) * len(own))


def test_day_shapes_of_known_days(spark):
    # The mean is 2: one value equals it. The second day is constant, the third has no value.
    day = [1, 3, 1, 2, 3, 3, 1, None, 2]
    values = [*day, *[None] * (144 - len(day)), *[5.0] * 144, *[None] * 144]
    first, second = profile.day_shapes(series(spark, {"conductivity": values})).orderBy("date").collect()
    shares = np.array([3, 2, 3]) / 8
    assert tuple(first)[2:11] == (8, 4, 1, 0, 0, 0, 0, 2, 1) and first.binned_entropy == pytest.approx(-(shares * np.log(shares)).sum())
    assert tuple(second)[2:] == (144, 0, 0, 0, 0, 0, 0, 0, 0, 0.0)


def test_longest_runs_and_wide_peaks():
    assert profile.longest_run(np.array([True, True, False, True])) == 2 and profile.longest_run(np.zeros(3, bool)) == 0
    x = np.array([0, 1, 2, 3, 2, 1, 0, 3, 3, 0])
    assert [profile.count_peaks(x, k) for k in (1, 3, 5)] == [1, 1, 0]
