"""Unit-root tests and ARIMA models of each probe's hourly conductivity, for all probes at once.

Spark does the passes over the rows: lags and leads in one chunked window pass, then grouped sums
(means, centred cross-products, lagged products, running sums). Only the small per-probe summaries
(at most a few thousand numbers) reach Python, where the regression algebra, the lag-order
search and the forecast recursion run. ARIMA coefficients come from the Hannan-Rissanen two-stage
regressions (a long autoregression for the innovations, then least squares on lagged values and
innovations), which are exact regressions rather than a likelihood search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brackish.core import materialize
from brackish.functions.distributions import (KPSS_LEVEL_CRITICAL, chi2_sf, df_critical, df_pvalue,
                                              kpss_pvalue)
from brackish.operators.gram import _cp, _m, by_row, centred_gram, ols_coefficients
from brackish.operators.moments import read_moments, vector_moments
from brackish.operators.sequence import CHUNK, POS, running_sum, windowed
from brackish.plans.profile import valid_hourly

KEYS = ["probe_id"]
ARIMA_ORDERS = [(1, 1, 1), (5, 1, 1), (6, 2, 6)]
LONG_AR = 20
FORECAST_HOURS = 36


def diff_stack(x: DataFrame, keys: Sequence[str], max_d: int, value: str = "x") -> DataFrame:
    """The series (d = 0) and its differences up to order `max_d`, stacked with `d` as a key:
    `(keys, d, _pos, _chunk, y)`; a difference of order d starts at position d."""
    keys = list(keys)
    cur = x.select(*keys, F.lit(0).alias("d"), POS, CHUNK, F.col(value).alias("y"))
    parts = [cur]
    for d in range(1, max_d + 1):
        def build(w):
            return [(F.col("y") - F.lag("y", 1).over(w)).alias("_dy")]

        nxt = windowed(cur.drop("d"), keys, build, before=1).where(F.col("_dy").isNotNull())
        cur = nxt.select(*keys, F.lit(d).alias("d"), POS, CHUNK, F.col("_dy").alias("y"))
        parts.append(cur)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_rank(series: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `_r` (0-based position within the series) and `_n` (its length)."""
    b = series.groupBy(*keys).agg(F.min(POS).alias("_p0"), F.count(F.lit(1)).alias("_n"))
    return series.join(b, keys).withColumn("_r", F.col(POS) - F.col("_p0")).drop("_p0")


def lagged_product_sums(df: DataFrame, keys: list[str], col: str, max_lag: int) -> DataFrame:
    """Per key: `_c{k}` = sum over t of col_t * col_(t+k), k = 0..max_lag, and `_n`, its count."""
    def build(w):
        return [(F.col(col) * F.lead(col, k).over(w)).alias(f"_q{k}") for k in range(max_lag + 1)]

    prods = windowed(df, keys, build, before=0, after=max_lag)
    return prods.groupBy(*keys).agg(F.count(col).alias("_n"),
                                    *[F.sum(f"_q{k}").alias(f"_c{k}") for k in range(max_lag + 1)])


def _bartlett(c: list[float], n: int, lags: int) -> float:
    """Newey-West long-run variance from lagged product sums with Bartlett weights."""
    s = c[0] / n
    for k in range(1, lags + 1):
        if k < len(c) and c[k] is not None and not math.isnan(c[k]):
            s += 2.0 * (1.0 - k / (lags + 1.0)) * c[k] / n
    return s


def short_lags(n: int) -> int:
    """Bandwidth trunc(4 (n/100)^(1/4)) of the long-run variance."""
    return int(math.floor(4.0 * (n / 100.0) ** 0.25))


def _max_len(series: DataFrame, keys: list[str]) -> int:
    row = series.groupBy(*keys).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0)


# ---------------------------------------------------------------- KPSS

def kpss(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KPSS level-stationarity statistic per key: the scaled sum of squared partial sums of the
    demeaned series over its Bartlett long-run variance. A constant series or one of up to three values
    gets nulls."""
    keys = list(keys)
    means = series.groupBy(*keys).agg(F.avg("y").alias("_mu"))
    e = series.join(means, keys).withColumn("_e", F.col("y") - F.col("_mu"))
    s = running_sum(e, keys, F.col("_e"), "_S")
    ss = s.groupBy(*keys).agg(F.sum(F.col("_S") * F.col("_S")).alias("_ss"))
    lmax = short_lags(_max_len(series, keys))
    c = lagged_product_sums(e, keys, "_e", lmax).join(ss, keys)
    schema = T.StructType([c.schema[k] for k in keys] + [
        T.StructField("n_obs", T.LongType()), T.StructField("lags", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
        T.StructField("crit_5pct", T.DoubleType()), T.StructField("stationary", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n = int(r["_n"])
            lags = min(short_lags(n), lmax)
            lrv = _bartlett([r[f"_c{k}"] for k in range(lmax + 1)], n, lags) if n > 0 else 0.0
            stat = float(r["_ss"]) / (n * n * lrv) if n > 3 and lrv > 0 else None
            crit = KPSS_LEVEL_CRITICAL["5%"]
            rows.append([r[k] for k in keys] + [n, lags, stat, None if stat is None else kpss_pvalue(stat), crit,
                                                None if stat is None else stat < crit])
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return by_row(c, run, schema)


# ---------------------------------------------------------------- ADF

def adf(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant per key. The lag order up to
    min(12 (n/100)^(1/4), n/2 - 2) minimises AIC on the common sample; the statistic then comes from
    all rows that have that many lags. A constant or very short series gets nulls."""
    keys = list(keys)
    n = F.col("_n")
    maxlag = F.least(F.floor(F.lit(12.0) * F.pow(n / 100.0, 0.25)), F.floor(n / 2) - 2).cast("int")
    ranked = _with_rank(series, keys)
    longest = int(12 * (_max_len(series, keys) / 100.0) ** 0.25)
    search = materialize(_adf_fits(ranked.withColumn("_lags", maxlag), keys, longest, True), "adf-lags")
    chosen = search.where("used_lag IS NOT NULL").select(*keys, F.col("used_lag").alias("_lags"))
    most = chosen.agg(F.max("_lags")).first()[0] or 0
    fits = _adf_fits(ranked.join(chosen, keys), keys, most, False).drop("aic")
    return (search.select(*keys, F.col("n_obs").alias("_common"), "aic").join(fits, keys, "left")
            .select(*keys, F.coalesce("n_obs", "_common").alias("n_obs"), "used_lag", "statistic", "p_value", "crit_1pct",
                    "crit_5pct", "crit_10pct", "aic", "stationary"))


def _adf_fits(ranked: DataFrame, keys: list[str], big: int, search: bool) -> DataFrame:
    """The regression per key on the rows with `_lags` lagged differences (at most `big`), using all of
    them or, with `search`, the number of them with the smallest AIC."""
    def build(w):
        out = [F.lag("y", 1).over(w).alias("ylag"), (F.col("y") - F.lag("y", 1).over(w)).alias("dy")]
        out += [(F.lag("y", i).over(w) - F.lag("y", i + 1).over(w)).alias(f"dyl{i}") for i in range(1, big + 1)]
        return out

    d = windowed(ranked, keys, build, before=big + 1).where((F.col("_r") >= F.col("_lags") + 1) & F.col("dy").isNotNull())
    xcols = ["ylag"] + [f"dyl{i}" for i in range(1, big + 1)]
    filled = d.select(*keys, "_lags", *xcols, "dy").fillna(0.0, subset=xcols)
    gram = vector_moments(filled.select(*keys, "_lags", F.array(*xcols, "dy").alias("_values")), [*keys, "_lags"], "_values")
    schema = T.StructType([gram.schema[k] for k in keys] + [
        T.StructField("n_obs", T.LongType()), T.StructField("used_lag", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
        T.StructField("crit_1pct", T.DoubleType()), T.StructField("crit_5pct", T.DoubleType()),
        T.StructField("crit_10pct", T.DoubleType()), T.StructField("aic", T.DoubleType()),
        T.StructField("stationary", T.BooleanType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                moments, ml = read_moments(r), max(int(r["_lags"]), 0)
                n, cross = moments.n, moments.cross
                best = None
                for p in range(0 if search else ml, ml + 1):
                    sxy, syy = cross[:p + 1, -1], cross[-1, -1]
                    try:
                        inv = np.linalg.inv(cross[:p + 1, :p + 1])
                    except np.linalg.LinAlgError:
                        continue
                    b = inv @ sxy
                    ssr = float(syy - b @ sxy)
                    k = p + 2
                    if ssr <= 0 or n <= k:
                        continue
                    aic = n * (math.log(2 * math.pi) + math.log(ssr / n) + 1) + 2 * k
                    if best is None or aic < best[0]:
                        se = math.sqrt(ssr / (n - k) * inv[0, 0])
                        best = (aic, p, float(b[0] / se))
                if best is None:
                    rows.append([r[k] for k in keys] + [n, None, None, None, None, None, None, None, None])
                    continue
                aic, p, tau = best
                pv = df_pvalue(tau)
                rows.append([r[k] for k in keys] + [n, p, tau, pv, df_critical(n, "1%"), df_critical(n, "5%"),
                                                    df_critical(n, "10%"), aic, pv < 0.05])
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return gram.mapInPandas(run, schema)


# ---------------------------------------------------------------- Phillips-Perron

def pp(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Phillips-Perron Z(t) test with a constant per key: the Dickey-Fuller regression without
    augmentation, its t statistic corrected with the Bartlett long-run variance of the residuals."""
    keys = list(keys)

    def build(w):
        return [F.lag("y", 1).over(w).alias("ylag")]

    d = windowed(series, keys, build, before=1).where(F.col("ylag").isNotNull())
    gram = centred_gram(d.select(*keys, "ylag", "y"), keys, ["ylag"], ["y"])
    coef = gram.select(*keys, "n", F.try_divide(_cp("ylag", "y"), _cp("ylag", "ylag")).alias("rho"),
                       F.col(_m("ylag")).alias("mx"), F.col(_m("y")).alias("my"),
                       F.col(_cp("ylag", "ylag")).alias("sxx"))
    u = d.join(coef, keys).withColumn("_u", F.col("y") - F.col("my") - F.col("rho") * (F.col("ylag") - F.col("mx")))
    lmax = short_lags(_max_len(series, keys))
    c = lagged_product_sums(u, keys, "_u", lmax).join(coef, keys)
    schema = T.StructType([c.schema[k] for k in keys] + [
        T.StructField("n_obs", T.LongType()), T.StructField("lags", T.IntegerType()),
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
        T.StructField("crit_5pct", T.DoubleType()), T.StructField("stationary", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n = int(r["_n"])
            lags = min(short_lags(n), lmax)
            ssr = float(r["_c0"]) if r["_c0"] is not None else float("nan")
            if n <= 3 or not r["sxx"] or ssr <= 0:
                rows.append([r[k] for k in keys] + [n, lags, None, None, None, None])
                continue
            s2 = ssr / (n - 2)
            se = math.sqrt(s2 / r["sxx"])
            t = (r["rho"] - 1.0) / se
            g0 = ssr / n
            lam2 = _bartlett([r[f"_c{k}"] for k in range(lmax + 1)], n, lags)
            z = math.sqrt(g0 / lam2) * t - (lam2 - g0) / (2 * math.sqrt(lam2)) * (n * se / math.sqrt(s2))
            pv = df_pvalue(z)
            rows.append([r[k] for k in keys] + [n, lags, z, pv, df_critical(n, "5%"), pv < 0.05])
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return by_row(c, run, schema)


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_hourly(spark, data_dir)


def _level(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff_stack(_hourly(spark, data_dir), KEYS, 0).drop("d")


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each probe's hourly conductivity, lag order by AIC."""
    return adf(_level(spark, data_dir), KEYS)


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPSS level-stationarity test of each probe's hourly conductivity."""
    return kpss(_level(spark, data_dir), KEYS)


def pp_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phillips-Perron unit-root test of each probe's hourly conductivity."""
    return pp(_level(spark, data_dir), KEYS)


TESTS = {"kpss": kpss, "adf": adf, "pp": pp}


def differencing_order(spark: SparkSession, data_dir: str, test: str = "kpss", max_d: int = 2) -> DataFrame:
    """Smallest differencing order d <= `max_d` whose series the chosen test calls stationary
    (KPSS below its 5% critical value; ADF or PP p-value below 0.05); `max_d` if none is."""
    stack = diff_stack(_hourly(spark, data_dir), KEYS, max_d)
    res = TESTS[test](stack, [*KEYS, "d"])
    order = F.coalesce(F.min(F.when(F.col("stationary"), F.col("d"))), F.lit(max_d))
    return res.groupBy(*KEYS).agg(order.cast("int").alias("d"),
                                  F.sort_array(F.collect_list(F.struct("d", "statistic", "stationary"))).alias("by_order")
                                  ).select("probe_id", F.lit(test).alias("test"), "d", "by_order")


# ---------------------------------------------------------------- ARIMA

def order_name(order: tuple[int, int, int]) -> str:
    return "({},{},{})".format(*order)


def hannan_rissanen(stack: DataFrame, keys: list[str], p: int, q: int, long_ar: int = LONG_AR) -> tuple[DataFrame, DataFrame]:
    """Fits ARMA(p, q) with a constant to `y` per key. Returns (coefficients, rows with residuals
    `_eps`). Stage 1: AR(`long_ar`) by least squares gives innovations; stage 2: least squares of y
    on its p lags and q lagged innovations."""
    def lags1(w):
        return [F.lag("y", i).over(w).alias(f"yl{i}") for i in range(1, long_ar + 1)]

    d1 = windowed(stack, keys, lags1, before=long_ar)
    ar_cols = [f"yl{i}" for i in range(1, long_ar + 1)]
    fit1 = d1.dropna(subset=ar_cols)
    c1 = ols_coefficients(centred_gram(fit1.select(*keys, *ar_cols, "y"), keys, ar_cols, ["y"]), keys, ar_cols, ["y"])
    c1 = c1.select(*keys, F.col("intercept").alias("_a0"), F.col("coef").alias("_phi"))
    innov = sum(F.col("_phi")[i - 1] * F.col(f"yl{i}") for i in range(1, long_ar + 1))
    d1 = d1.join(c1, keys).withColumn("_e", F.col("y") - F.col("_a0") - innov).drop(*ar_cols, "_a0", "_phi")
    d1 = materialize(d1, "arma_innovations")

    def lags2(w):
        return ([F.lag("y", i).over(w).alias(f"yl{i}") for i in range(1, p + 1)]
                + [F.lag("_e", j).over(w).alias(f"el{j}") for j in range(1, q + 1)])

    d2 = windowed(d1, keys, lags2, before=max(p, q, 1))
    x2 = [f"yl{i}" for i in range(1, p + 1)] + [f"el{j}" for j in range(1, q + 1)]
    fit2 = d2.dropna(subset=x2 + ["_e"])
    gram2 = centred_gram(fit2.select(*keys, *x2, "y"), keys, x2, ["y"])
    c2 = ols_coefficients(gram2, keys, x2, ["y"]).select(*keys, "intercept", "coef")
    fitted = F.col("intercept") + sum((F.col("coef")[i] * F.col(c) for i, c in enumerate(x2)), F.lit(0.0))
    resid = fit2.join(c2, keys).withColumn("_eps", F.col("y") - fitted)
    stats = resid.groupBy(*keys).agg(F.count("_eps").alias("n_obs"), F.sum(F.col("_eps") * F.col("_eps")).alias("_ssr"))
    return c2.join(stats, keys), resid


def _arma_checks(ar: list[float], ma: list[float]) -> tuple[bool, bool]:
    def outside(poly):
        if not any(poly[1:]):
            return True
        roots = np.roots(poly[::-1])
        return bool(np.all(np.abs(roots) > 1.0))
    return outside([1.0] + [-a for a in ar]), outside([1.0] + list(ma))


def arima_models(x: DataFrame, orders: Sequence[tuple[int, int, int]] = ARIMA_ORDERS
                 ) -> tuple[DataFrame, DataFrame]:
    """Fits every order to each probe's series `x` (numbered). Returns (fits, residual rows):
    fits hold one row per probe and order with constant, AR and MA coefficients, innovation
    variance, AIC and stationarity / invertibility flags."""
    max_d = max(o[1] for o in orders)
    stack = materialize(diff_stack(x, KEYS, max_d), "arima_stack")
    fits, resids = None, None
    for p, d, q in orders:
        s = stack.where(F.col("d") == d).drop("d")
        c, r = hannan_rissanen(s, KEYS, p, q)
        name = order_name((p, d, q))
        k = p + q + 1
        f = c.select("probe_id", F.lit(name).alias("order"), F.lit(p).alias("p"), F.lit(d).alias("d"),
                     F.lit(q).alias("q"), F.col("intercept").alias("const"),
                     F.slice("coef", 1, p).alias("ar") if p else F.array().cast("array<double>").alias("ar"),
                     F.slice("coef", p + 1, q).alias("ma") if q else F.array().cast("array<double>").alias("ma"),
                     "n_obs", F.try_divide("_ssr", F.col("n_obs") - k).alias("sigma2"))
        f = f.withColumn("aic", F.col("n_obs") * F.log(F.col("sigma2")) + 2 * (k + 1))
        rr = r.select("probe_id", F.lit(name).alias("order"), POS, "_eps")
        fits = f if fits is None else fits.unionByName(f)
        resids = rr if resids is None else resids.unionByName(rr)
    return materialize(fits, "arima_fits"), materialize(resids, "arima_residuals")


def _flags(fits: DataFrame) -> DataFrame:
    schema = T.StructType(fits.schema.fields + [T.StructField("stationary", T.BooleanType()),
                                                T.StructField("invertible", T.BooleanType())])

    def run(it):
        for pdf in it:
            st, inv = [], []
            for ar, ma in zip(pdf["ar"], pdf["ma"]):
                a, b = _arma_checks(list(ar) if ar is not None else [], list(ma) if ma is not None else [])
                st.append(a)
                inv.append(b)
            yield pdf.assign(stationary=st, invertible=inv)

    return fits.mapInPandas(run, schema)


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARIMA (1,1,1), (5,1,1) and (6,2,6) fits of each probe's hourly conductivity, flagged when
    the AR part is not stationary or the MA part not invertible."""
    fits, _ = arima_models(_hourly(spark, data_dir))
    return _flags(fits)


def residual_diagnostics(spark: SparkSession, data_dir: str, lb_lags: int = 10) -> DataFrame:
    """Residual mean, std, skewness, kurtosis, quantiles, autocorrelation at lags 1..10, the
    Ljung-Box statistic over 10 lags and the Jarque-Bera statistic, per probe and ARIMA order."""
    fits, resid = arima_models(_hourly(spark, data_dir))
    keys = ["probe_id", "order"]
    r = resid.withColumn(CHUNK, F.floor(F.col(POS) / F.lit(1 << 16)).cast("long"))
    m = r.groupBy(*keys).agg(F.count("_eps").alias("n"), F.avg("_eps").alias("mean"),
                             F.stddev_samp("_eps").alias("std"), F.skewness("_eps").alias("skewness"),
                             (F.kurtosis("_eps") + 3).alias("kurtosis"),
                             F.percentile_approx("_eps", [0.05, 0.25, 0.5, 0.75, 0.95], 10000).alias("quantiles"))
    c = r.join(m.select(*keys, "mean"), keys).withColumn("_c", F.col("_eps") - F.col("mean"))
    sums = lagged_product_sums(c, keys, "_c", lb_lags).drop("_n")
    j = m.join(sums, keys).join(fits.select(*keys, "p", "q"), keys)
    acf = F.array(*[F.try_divide(f"_c{k}", "_c0") for k in range(1, lb_lags + 1)])
    lb = F.col("n") * (F.col("n") + 2) * F.aggregate(
        F.sequence(F.lit(1), F.lit(lb_lags)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.element_at(acf, k), 2) / (F.col("n") - k))
    jb = F.col("n") / 6.0 * (F.pow("skewness", 2) + F.pow(F.col("kurtosis") - 3, 2) / 4.0)
    out = j.select(*keys, "n", "mean", "std", "skewness", "kurtosis", "quantiles", acf.alias("acf"),
                   lb.alias("ljung_box"), (F.lit(lb_lags) - F.col("p") - F.col("q")).alias("lb_df"),
                   jb.alias("jarque_bera"))
    schema = T.StructType(out.schema.fields + [T.StructField("ljung_box_p", T.DoubleType()),
                                               T.StructField("jarque_bera_p", T.DoubleType())])

    def run(it):
        for pdf in it:
            lbp = [chi2_sf(float(s), int(max(df, 1))) if s == s and s is not None else None
                   for s, df in zip(pdf["ljung_box"], pdf["lb_df"])]
            jbp = [math.exp(-float(s) / 2) if s == s and s is not None else None for s in pdf["jarque_bera"]]
            yield pdf.assign(ljung_box_p=lbp, jarque_bera_p=jbp)

    return out.mapInPandas(run, schema)


def arima_forecast(spark: SparkSession, data_dir: str, hours: int = FORECAST_HOURS) -> DataFrame:
    """Fits each order on all but the last `hours` hourly values of a probe and forecasts those
    hours with 95% intervals, beside the held-out actuals.

    Only each probe's last few values and innovations (bounded by the model orders) are gathered
    for the recursion; the interval widths come from the psi weights of the integrated model.
    """
    x = _hourly(spark, data_dir)
    n = x.groupBy("probe_id").agg(F.count(F.lit(1)).alias("_n"), F.min(POS).alias("_p0"))
    xr = x.join(n, "probe_id").withColumn("_r", F.col(POS) - F.col("_p0"))
    train = xr.where(F.col("_r") < F.col("_n") - hours).drop("_n", "_p0", "_r")
    held = xr.where(F.col("_r") >= F.col("_n") - hours).select(
        "probe_id", (F.col("_r") - (F.col("_n") - hours) + 1).cast("int").alias("horizon"),
        "hour_start", F.col("x").alias("actual"))
    fits, resid = arima_models(train)
    span = max(max(o[0], o[2]) + o[1] for o in ARIMA_ORDERS) + 2
    tn = train.groupBy("probe_id").agg(F.max(POS).alias("_last"))
    tail_x = train.join(tn, "probe_id").where(F.col(POS) > F.col("_last") - span).groupBy("probe_id").agg(
        F.sort_array(F.collect_list(F.struct(POS, "x"))).alias("_tx"), F.max("hour_start").alias("_t_end"))
    tail_e = resid.join(tn, "probe_id").where(F.col(POS) > F.col("_last") - span).groupBy("probe_id", "order").agg(
        F.sort_array(F.collect_list(F.struct(POS, "_eps"))).alias("_te"))
    j = fits.join(tail_x, "probe_id").join(tail_e, ["probe_id", "order"], "left")
    schema = T.StructType([T.StructField("probe_id", T.LongType()), T.StructField("order", T.StringType()),
                           T.StructField("horizon", T.IntegerType()), T.StructField("forecast", T.DoubleType()),
                           T.StructField("lower_95", T.DoubleType()), T.StructField("upper_95", T.DoubleType())])

    def run(it):
        for pdf in it:
            rows = []
            for _, r in pdf.iterrows():
                rows += _forecast_rows(r, hours)
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    fc = j.mapInPandas(run, schema)
    out = fc.join(held, ["probe_id", "horizon"], "left")
    return out.select("probe_id", "order", "horizon", "hour_start", "forecast", "lower_95", "upper_95", "actual")


def _forecast_rows(r: pd.Series, hours: int) -> list[list]:
    p, d, q = int(r["p"]), int(r["d"]), int(r["q"])
    ar = list(r["ar"]) if r["ar"] is not None else []
    ma = list(r["ma"]) if r["ma"] is not None else []
    xs = [float(v["x"]) for v in r["_tx"]]
    es = [float(v["_eps"]) for v in r["_te"]] if r["_te"] is not None else []
    w = list(xs)
    for _ in range(d):
        w = [b - a for a, b in zip(w, w[1:])]
    if len(w) < p:
        return []
    hist_w, hist_e = list(w), list(es[-q:]) if q else []
    hist_e = [0.0] * (q - len(hist_e)) + hist_e
    fw = []
    for h in range(hours):
        val = float(r["const"]) + sum(ar[i] * hist_w[-1 - i] for i in range(p)) + sum(
            ma[j] * hist_e[-1 - j] for j in range(q))
        fw.append(val)
        hist_w.append(val)
        hist_e.append(0.0)
    # Integrate the differenced forecasts back to levels.
    levels = list(fw)
    tails = [xs]
    for _ in range(d - 1):
        prev = tails[-1]
        tails.append([b - a for a, b in zip(prev, prev[1:])])
    for k in range(d - 1, -1, -1):
        start = tails[k][-1]
        acc, out = start, []
        for v in levels:
            acc = acc + v
            out.append(acc)
        levels = out
    # Psi weights of the ARIMA: (1 - sum ar B^i)(1 - B)^d psi(B) = 1 + sum ma B^j.
    phi_full = np.array([1.0] + [-a for a in ar])
    for _ in range(d):
        phi_full = np.convolve(phi_full, [1.0, -1.0])
    theta = [1.0] + ma
    psi = []
    for j in range(hours):
        v = theta[j] if j < len(theta) else 0.0
        v -= sum(phi_full[i] * psi[j - i] for i in range(1, min(j, len(phi_full) - 1) + 1))
        psi.append(v)
    sigma2 = float(r["sigma2"]) if r["sigma2"] == r["sigma2"] else float("nan")
    rows = []
    for h in range(1, hours + 1):
        var = sigma2 * sum(v * v for v in psi[:h])
        half = 1.959963984540054 * math.sqrt(var) if var == var and var >= 0 else float("nan")
        rows.append([int(r["probe_id"]), r["order"], h, levels[h - 1], levels[h - 1] - half, levels[h - 1] + half])
    return rows
