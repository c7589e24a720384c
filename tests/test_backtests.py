"""Monthly refits, forecasts from other probes and salt warnings, against plain regressions and counts on made-up series."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from brackish.plans import backtests
from brackish.plans.modelling import FEATURES, TARGETS

START = datetime(2024, 1, 10)
LENGTHS = {1: 300, 2: 180, 3: 12, 4: 7}


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Complete model rows of four probes with a reading every six hours; the last one is too short for a model of its own."""
    draw, parts = np.random.default_rng(5), []
    for probe, n in LENGTHS.items():
        v = np.cumsum(draw.normal(size=n + 12)) + 20 * probe
        ts = [START + timedelta(hours=6 * i) for i in range(n + 12)]
        at = np.arange(6, n + 6)
        part = pd.DataFrame({"probe_id": probe, "ts": [ts[i] for i in at]})
        part = part.assign(**{c: v[at - i] for i, c in enumerate(FEATURES)}, **{c: v[at + h] for h, c in enumerate(TARGETS, 1)},
                           **{f"target_ts_{h}": [ts[i + h] for i in at] for h in range(1, 7)})
        cut = int(0.8 * n)
        parts.append(part.assign(in_train=np.arange(n) <= cut, in_test=np.arange(n) >= cut))
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def model_rows(spark, rows):
    kinds = ", ".join(f"`{c}` " + ("long" if c == "probe_id" else "boolean" if c.startswith("in_") else "timestamp_ntz" if "ts" in c.split("_") else "double") for c in rows)
    plain = [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in rows.astype(object).itertuples(index=False)]
    return spark.createDataFrame(plain, kinds).repartition(5)


def forecast(train: pd.DataFrame, test: pd.DataFrame, target: str) -> np.ndarray:
    """A plain least-squares fit through the means, of least norm."""
    x, y = train[FEATURES].to_numpy(), train[target].to_numpy()
    slopes = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-6)[0]
    return y.mean() + (test[FEATURES].to_numpy() - x.mean(0)) @ slopes


def rmse(a, b) -> float:
    return float(np.sqrt(np.mean((np.asarray(a) - np.asarray(b)) ** 2)))


def test_monthly_refits_know_only_earlier_months(rows, model_rows):
    found = {(r.probe_id, r.month_start, r.horizon): tuple(r)[3:] for r in backtests.refit_errors(model_rows, least_rows=60).collect()}
    want = {}
    for probe, own in rows.groupby("probe_id"):
        first = None
        for month in pd.date_range("2024-01-01", "2024-06-01", freq="MS"):
            test, train = own[(own.ts >= month) & (own.ts < month + pd.DateOffset(months=1))], own[own.target_ts_6 < month]
            if len(test) and len(train) >= 60:
                first = train if first is None else first
                for h, target in enumerate(TARGETS, 1):
                    want[probe, month.date(), h] = (len(train), len(test), rmse(forecast(train, test, target), test[target]),
                                                    rmse(forecast(first, test, target), test[target]), rmse(test.conductivity, test[target]))
    assert found.keys() == want.keys() and len({k[:2] for k in want}) >= 3
    assert all(found[k] == pytest.approx(want[k], rel=1e-6) for k in want)


def test_a_new_probe_is_served_by_all_others_alone(rows, model_rows):
    found = {(r.probe_id, r.horizon): tuple(r)[2:] for r in backtests.errors_without_own(model_rows).collect()}
    assert len(found) == 6 * len(LENGTHS)
    for (probe, h), got in found.items():
        own, others = rows[rows.probe_id == probe], rows[(rows.probe_id != probe) & rows.in_train]
        test, target = own[own.in_test], TARGETS[h - 1]
        assert got[:2] == (len(others), len(test))
        assert got[2] == pytest.approx(rmse(forecast(others, test, target), test[target]), rel=1e-6)
        assert got[3] == (None if probe == 4 else pytest.approx(rmse(forecast(own[own.in_train], test, target), test[target]), rel=1e-5))
        assert got[4] == pytest.approx(rmse(test.conductivity, test[target]))


def test_probes_are_absent_without_enough_other_rows(model_rows):
    assert backtests.errors_without_own(model_rows.where("probe_id = 1")).collect() == []
    assert {r.probe_id for r in backtests.errors_without_own(model_rows.where("probe_id IN (1, 3)")).collect()} == {3}


def test_salt_warnings_are_counted_by_the_limits_of_both_months(spark, rows, model_rows):
    test = rows[rows.in_test]
    # A limit per probe and month; probe 2 has none in its last month.
    last = test[test.probe_id == 2].target_ts_6.max().month
    limits = {(p, m): float(own.conductivity.median() + m / 10) for p, own in test.groupby("probe_id") for m in range(1, 13) if (p, m) != (2, last)}
    table = spark.createDataFrame([(*k, v) for k, v in limits.items()], "probe_id long, month int, high_from double")
    found = {(r.probe_id, r.model, r.horizon): tuple(r)[3:] for r in backtests.warning_counts(model_rows, table).collect()}
    want = {}
    for probe, own in rows.groupby("probe_id"):
        at = own[own.in_test]

        def high(values, times):
            return np.array([v > limits.get((probe, t.month), np.inf) + 1e-9 for v, t in zip(values, times)])

        for h, target in enumerate(TARGETS, 1):
            for model in ["persistence"] + ["linear"] * (probe != 4):
                yhat = at.conductivity if model == "persistence" else forecast(own[own.in_train], at, target)
                actual, warned, already = high(at[target], at[f"target_ts_{h}"]), high(yhat, at[f"target_ts_{h}"]), high(at.conductivity, at.ts)
                want[probe, model, h] = (len(at), (actual & warned).sum(), (actual & ~warned).sum(), (~actual & warned).sum(), (actual & ~already).sum(), (actual & ~already & warned).sum())
    assert found == want and sum(w[4] for w in want.values()) > 0
