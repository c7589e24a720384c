"""Operators on small hand-made rows, including odd ones, against plain computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brackish.core import CHUNK_ROWS_CONF
from brackish.functions.parsing import parse_date_time, parse_decimal, parse_timestamp
from brackish.operators.features import ROLLING_FUNCS, add_rolling, diff_weights, feature_table, roll_name, rolling_plan
from brackish.operators.gram import centred_gram, ols_coefficients, vif_scores
from brackish.operators.grid import interpolate_by_row
from brackish.operators.sequence import number_rows
from brackish.plans.profile import durbin_levinson


def test_parse_decimal_rejects_non_plain_numbers(spark):
    texts = ["1,27", "-0,4", "12", "", None, "---", "NaN", "1.234,5", "1,5d", " 3,0 ", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [1.27, -0.4, 12.0, None, None, None, None, None, None, 3.0, None]


def test_parse_times_are_strict_and_total(spark):
    rows = [("2023-03-26", "02:30"), ("2023-02-30", "10:00"), ("Gemiddelde", None), ("2024-12-31", "23:50"),
            ("2024-1-5", "10:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(parse_date_time(F.col("d"), F.col("t"), "yyyy-MM-dd", "HH:mm")).collect()]
    assert got == [dt.datetime(2023, 3, 26, 2, 30), None, None, dt.datetime(2024, 12, 31, 23, 50), None]
    df2 = spark.createDataFrame([("24-05-2023 06:00:00",), ("31-04-2023 06:00:00",)], "s string")
    got2 = [r[0] for r in df2.select(parse_timestamp(F.col("s"), "dd-MM-yyyy HH:mm:ss")).collect()]
    assert got2 == [dt.datetime(2023, 5, 24, 6, 0), None]


def test_diff_weights_expand_the_difference_polynomial():
    assert diff_weights(1, 6) == {0: 1, 6: -1}
    assert diff_weights(2, 1) == {0: 1, 1: -2, 2: 1}
    assert diff_weights(2, 6) == {0: 1, 1: -1, 6: -1, 7: 1}


def _series(spark, n_series=3, n=40, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.datetime(2024, 3, 1)
    for s in range(n_series):
        for i in range(n + 7 * s):
            v = None if rng.random() < 0.15 else float(np.round(rng.normal(5, 2), 2))
            rows.append((s, start + dt.timedelta(minutes=10 * i), v))
    rows = [rows[i] for i in rng.permutation(len(rows))]
    return spark.createDataFrame(rows, "k int, ts timestamp_ntz, v double")


@pytest.mark.parametrize("chunk", [3, 7, 1000])
def test_chunked_windows_equal_one_window(spark, chunk):
    """Lags, differences, rolling frames and leads computed in small chunks with halos equal a
    single window over each whole series."""
    spark.conf.set(CHUNK_ROWS_CONF, str(chunk))
    try:
        df = _series(spark)
        plan = rolling_plan(["v"], ["mean", "std", "max"], [0, 2], [3])
        got = feature_table(number_rows(df, ["k"], "ts", block_seconds=3600), ["k"], lags={"v": [1, 4]},
                            diffs={"v": [(2, 1)]}, rolling=plan, targets={"v": (2, 1)}).toPandas()
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    pdf = df.toPandas().sort_values(["k", "ts"])
    g = pdf.groupby("k")["v"]
    want = pd.DataFrame({"k": pdf["k"], "ts": pdf["ts"],
                         "v_lag_4_start_1": g.shift(4),
                         "v_diff_order_2_lag_1": pdf["v"] - 2 * g.shift(1) + g.shift(2),
                         "v_shifted_2_roll_3_func_std": g.transform(lambda s: s.rolling(3).std().shift(2)),
                         "v_(t+2)": g.shift(-2)})
    m = got.merge(want, on=["k", "ts"], suffixes=("", "_want"))
    assert len(m) == len(pdf)
    for c in ["v_lag_4_start_1", "v_diff_order_2_lag_1", "v_shifted_2_roll_3_func_std", "v_(t+2)"]:
        a, b = m[c].astype(float).to_numpy(), m[c + "_want"].astype(float).to_numpy()
        assert np.allclose(np.nan_to_num(a, nan=-1e9), np.nan_to_num(b, nan=-1e9)), c


@pytest.mark.parametrize("chunk", [2, 5, 1000])
def test_interpolation_by_row_with_chunks(spark, chunk):
    spark.conf.set(CHUNK_ROWS_CONF, str(chunk))
    try:
        df = _series(spark, n_series=2, n=30, seed=3)
        got = interpolate_by_row(number_rows(df, ["k"], "ts", block_seconds=7200), ["k"], ["v"]).toPandas()
    finally:
        spark.conf.unset(CHUNK_ROWS_CONF)
    pdf = df.toPandas().sort_values(["k", "ts"])
    want = pdf.groupby("k")["v"].transform(
        lambda s: s.reset_index(drop=True).interpolate(limit_area="inside").ffill().set_axis(s.index))
    pdf["want"] = want
    m = got.merge(pdf[["k", "ts", "want"]], on=["k", "ts"])
    assert np.allclose(np.nan_to_num(m["v"].astype(float), nan=-1), np.nan_to_num(m["want"].astype(float), nan=-1))


def test_least_squares_recovers_known_coefficients(spark):
    rng = np.random.default_rng(7)
    n = 500
    x = rng.normal(size=(n, 3))
    y = 2.0 + x @ np.array([1.5, -0.5, 0.25])
    x3 = x[:, 0] + x[:, 1]  # an exactly collinear column
    pdf = pd.DataFrame({"key": 1, "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "d": x3, "y": y})
    df = spark.createDataFrame(pdf)
    gram = centred_gram(df, ["key"], ["a", "b", "c", "d"], ["y"])
    coef = ols_coefficients(gram, ["key"], ["a", "b", "c", "d"], ["y"]).toPandas().iloc[0]
    b = np.array(coef["coef"])
    assert coef["intercept"] == pytest.approx(2.0, abs=1e-8)
    fitted = x @ b[:3] + x3 * b[3]
    assert np.allclose(fitted, y - 2.0, atol=1e-8)
    vif = vif_scores(gram, ["key"], ["a", "b", "c", "d"]).toPandas()
    assert vif["vif"].isna().all()


def test_durbin_levinson_matches_yule_walker():
    rho = [1.0, 0.6, 0.3, 0.1, -0.05]
    got = durbin_levinson(rho, 4)
    for k, phi in got:
        r = np.array([[rho[abs(i - j)] for j in range(k)] for i in range(k)])
        sol = np.linalg.solve(r, np.array(rho[1:k + 1]))
        assert phi == pytest.approx(sol[-1], abs=1e-12)


def test_rolling_grid_of_nested_sizes(spark, capsys):
    rng = np.random.default_rng(3)
    values = [None if i in (20, 61) else 7.1 if 70 <= i < 110 else float(v) for i, v in enumerate(rng.normal(50, 9, 150).round(2))]
    rows = [("a", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * i), v) for i, v in enumerate(values)]
    plan = rolling_plan(["v"], ROLLING_FUNCS, [0, 5], [3, 6, 18, 7])
    numbered = number_rows(spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double"), ["k"], "ts", chunk_rows=1 << 16)
    capsys.readouterr()
    add_rolling(numbered, ["k"], [p for p in plan if p[1] != "median"]).explain()
    shown = capsys.readouterr().out
    assert "RowFrame, -6," in shown and "RowFrame, -17," not in shown  # frames of 18 rows come from those of 6
    got, s = add_rolling(numbered, ["k"], plan).toPandas().sort_values("ts").reset_index(drop=True), pd.Series(values, dtype=float)
    for _, f, shift, n in plan:
        r = s.rolling(n)
        want = (r.max() - r.min() if f == "range" else getattr(r, f)()).shift(shift)
        np.testing.assert_allclose(got[roll_name("v", shift, n, f)].astype(float), want, rtol=1e-9, atol=1e-6)
    assert (got[roll_name("v", 0, 18, "std")][90:110] == 0).all()


def test_gram_sums_equal_those_of_numpy_and_are_solved_many_keys_at_once(spark, capsys):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 3)) + 1e6, columns=["a", "b", "y"])
    pdf.insert(0, "key", np.arange(300) % 7)
    gram = centred_gram(spark.createDataFrame(pdf).repartition(5), ["key"], ["a", "b"], ["y"])
    for r in gram.toPandas().to_dict("records"):
        own = pdf[pdf["key"] == r["key"]]
        cross = np.cov(own[["a", "b", "y"]].T, ddof=0) * len(own)
        assert r["n"] == len(own) and r["mean__a"] == pytest.approx(own["a"].mean())
        assert [r["cp__a__a"], r["cp__a__b"], r["cp__a__y"], r["cp__y__y"]] == pytest.approx([cross[0, 0], cross[0, 1], cross[0, 2], cross[2, 2]], rel=1e-6)
    coef = ols_coefficients(gram, ["key"], ["a", "b"], ["y"])
    assert coef.count() == 7
    coef.explain()
    assert "FlatMapGroupsInPandas" not in capsys.readouterr().out
