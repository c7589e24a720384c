"""Profiles of the clean probe series: summaries, seasonal quantiles and densities, hourly
resampling and the serial-correlation tables behind lag and autocorrelation plots.

Quantiles use Spark's exact `percentile`, whose buffer counts distinct values: readings carry two
decimals on a bounded scale, so a group holds at most a few thousand distinct values whatever its
row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brackish.core import materialize
from brackish.functions.parsing import month_label
from brackish.functions.timefn import floor_time
from brackish.operators.grid import grid_marks
from brackish.operators.sequence import CHUNK, POS, number_rows, series_length, windowed
from brackish.plans.probes import clean_series, probe_lines

KEYS = ["probe_id"]
CHANNELS = ["temperature", "conductivity"]
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
ACF_LAGS = 48
PACF_LAGS = 24
DENSITY_POINTS = 50


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series(probe_lines(spark, data_dir))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each probe channel's clean values."""
    clean = _clean(spark, data_dir)
    long = clean.unpivot(["probe_id"], CHANNELS, "channel", "value")
    g = long.groupBy("probe_id", "channel").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.percentile("value", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)])).alias("_q"),
        F.max("value").alias("max"))
    return g.select("probe_id", "channel", "n", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def monthly_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductivity deciles per probe and calendar month, pooled over years."""
    return deciles_by_month(_clean(spark, data_dir))


def deciles_by_month(series: DataFrame) -> DataFrame:
    clean = series.where(F.col("conductivity").isNotNull())
    g = clean.groupBy("probe_id", F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("conductivity", F.array(*[F.lit(p) for p in DECILES])).alias("_q"))
    label = month_label(F.make_date(F.lit(2000), F.col("month"), F.lit(1)))
    return g.select("probe_id", F.col("month").cast("int"), label.alias("month_label"), "n",
                    *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(DECILES)])


def monthly_density(spark: SparkSession, data_dir: str, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of conductivity per probe and month on 50 evenly spaced points from
    the month's minimum to maximum, with Silverman-style bandwidth s * n^(-1/5).

    Values are first counted per distinct value, so the kernel sum runs over distinct readings
    (bounded by the measurement resolution), not over every row.
    """
    clean = _clean(spark, data_dir).where(F.col("conductivity").isNotNull())
    by_value = clean.groupBy("probe_id", F.month("ts").alias("month"), F.col("conductivity").alias("x")).agg(
        F.count(F.lit(1)).alias("k"))
    stats = clean.groupBy("probe_id", F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("conductivity").alias("s"),
        F.min("conductivity").alias("lo"), F.max("conductivity").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select("probe_id", "month", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"),
                        "lo", "hi").withColumn(
        "point", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point_no") / F.lit(points - 1))
    j = grid.join(by_value, ["probe_id", "month"])
    z = (F.col("point") - F.col("x")) / F.col("h")
    kern = F.col("k") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = j.groupBy("probe_id", "month", "point_no", "point", "n", "h").agg(F.sum(kern).alias("_s"))
    return dens.select("probe_id", F.col("month").cast("int"), F.col("point_no").cast("int"), "point",
                       (F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


def seasonal_profile(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Median conductivity per probe and day of year, then the mean of the medians of the current
    and 27 previous present days (no wrap-around); a probe has at most 366 such rows."""
    clean = _clean(spark, data_dir).where(F.col("conductivity").isNotNull())
    med = clean.groupBy("probe_id", F.dayofyear("ts").alias("day_of_year")).agg(
        F.percentile("conductivity", 0.5).alias("median"))
    fr = Window.partitionBy("probe_id").orderBy("day_of_year").rowsBetween(-(days - 1), 0)
    profile = F.when(F.count("median").over(fr) == days, F.avg("median").over(fr))
    return med.select("probe_id", F.col("day_of_year").cast("int"), "median", profile.alias("profile"))


# ---------------------------------------------------------------- hourly series

def hourly_means(clean: DataFrame) -> DataFrame:
    """Mean of valid conductivity per probe and left-closed hour that has rows."""
    return clean.groupBy("probe_id", floor_time(F.col("ts"), 3600).alias("hour_start")).agg(
        F.avg("conductivity").alias("conductivity_mean"), F.count("conductivity").alias("n_valid"))


def hourly_series(clean: DataFrame) -> DataFrame:
    """Mean of valid conductivity per probe and left-closed hour, every hour from the first to the
    last present one, numbered per probe (`_pos`, `_chunk`)."""
    binned = hourly_means(clean)
    bounds = binned.groupBy("probe_id").agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    marks = grid_marks(bounds, KEYS, "_lo", "_hi", 3600, "hour_start")
    chunk = F.floor(F.col(POS) / F.lit(number_rows_chunk(clean))).cast("long")
    # Marks grow out of one row per probe, so Spark takes them for a table small enough to send to every task.
    return (marks.hint("merge").join(binned, ["probe_id", "hour_start"], "left")
            .withColumn("n_valid", F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint"))
            .withColumn(CHUNK, chunk))


def number_rows_chunk(df: DataFrame) -> int:
    from brackish.core import chunk_rows
    return chunk_rows(df.sparkSession)


def hourly_conductivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean conductivity per probe, every hour between the first and last reading."""
    return hourly_series(_clean(spark, data_dir)).select("probe_id", "hour_start", "conductivity_mean", "n_valid")


def valid_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a mean, numbered per probe: the series x_1..x_n of the serial statistics.

    They are written with their numbers, as the statistics pass over them several times."""
    h = materialize(hourly_means(_clean(spark, data_dir)).where(F.col("conductivity_mean").isNotNull()), "hourly-means")
    return materialize(number_rows(h.withColumnRenamed("conductivity_mean", "x"), KEYS, "hour_start"), "hourly-series")


def lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly value beside the next one per probe."""
    x = valid_hourly(spark, data_dir)

    def build(w):
        return [F.lead("x", 1).over(w).alias("next_value")]

    d = windowed(x, KEYS, build, before=0, after=1)
    return d.where(F.col("next_value").isNotNull()).select("probe_id", "hour_start", F.col("x").alias("value"),
                                                           "next_value")


def with_differences(x: DataFrame, value: str = "x", orders: Sequence[int] = (0, 1)) -> DataFrame:
    """Stacks the series (d = 0) and its consecutive differences (d = 1), `y` being the value."""
    parts = []
    if 0 in orders:
        parts.append(x.select(*KEYS, F.lit(0).alias("d"), POS, CHUNK, F.col(value).alias("y")))
    if 1 in orders:
        def build(w):
            return [(F.lead(value, 1).over(w) - F.col(value)).alias("_dy")]

        dx = windowed(x, KEYS, build, before=0, after=1).where(F.col("_dy").isNotNull())
        parts.append(dx.select(*KEYS, F.lit(1).alias("d"), POS, CHUNK, F.col("_dy").alias("y")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def acf_table(series: DataFrame, keys: Sequence[str], max_lag: int = ACF_LAGS) -> DataFrame:
    """Sample autocorrelation `(keys, lag, acf)` of `y` around its whole-series mean, lags 0 to
    `max_lag` below the series length; absent where the variance is 0. Sums of lagged products are
    grouped aggregates after one chunked window pass."""
    keys = list(keys)
    means = series.groupBy(*keys).agg(F.avg("y").alias("_ybar"), F.count(F.lit(1)).alias("_m"))
    c = series.join(means, keys).withColumn("_c", F.col("y") - F.col("_ybar"))

    def build(w):
        return [(F.col("_c") * F.lead("_c", k).over(w)).alias(f"_p{k}") for k in range(max_lag + 1)]

    prods = windowed(c, keys, build, before=0, after=max_lag)
    sums = prods.groupBy(*keys, "_m").agg(*[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(max_lag + 1)])
    long = sums.select(*keys, "_m", "_s0", F.explode(F.array(
        *[F.struct(F.lit(k).alias("lag"), F.col(f"_s{k}").alias("s")) for k in range(max_lag + 1)])).alias("_l"))
    return long.where((F.col("_l.lag") < F.col("_m")) & (F.col("_s0") != 0)).select(
        *keys, F.col("_l.lag").cast("int").alias("lag"), (F.col("_l.s") / F.col("_s0")).alias("acf"))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of hourly conductivity at lags 0 to 48, raw (d = 0) and differenced (d = 1)."""
    acf = acf_table(with_differences(valid_hourly(spark, data_dir)), [*KEYS, "d"])
    return acf.select("probe_id", F.col("d").cast("int"), "lag", "acf")


def durbin_levinson(acf: list[float], max_lag: int) -> list[tuple[int, float]]:
    """Partial autocorrelations phi_kk, k = 1..max_lag, from acf(0..max_lag) by the Durbin-Levinson
    recursion; stops where a denominator is 0 or an acf value is missing."""
    out: list[tuple[int, float]] = []
    prev: list[float] = []
    for k in range(1, max_lag + 1):
        if k >= len(acf) or acf[k] is None or not np.isfinite(acf[k]):
            break
        if k == 1:
            phi = acf[1]
            cur = [phi]
        else:
            num = acf[k] - sum(prev[j - 1] * acf[k - j] for j in range(1, k))
            den = 1.0 - sum(prev[j - 1] * acf[j] for j in range(1, k))
            if den == 0:
                break
            phi = num / den
            cur = [prev[j - 1] - phi * prev[k - j - 1] for j in range(1, k)] + [phi]
        out.append((k, float(phi)))
        prev = cur
    return out


def pacf_from_acf(acf: DataFrame, keys: Sequence[str], max_lag: int = PACF_LAGS) -> DataFrame:
    """Partial autocorrelation per key from its acf rows (at most `max_lag + 1` rows per key)."""
    keys = list(keys)
    schema = T.StructType([acf.schema[k] for k in keys] + [
        T.StructField("lag", T.IntegerType()), T.StructField("pacf", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        vals = dict(zip(pdf["lag"].astype(int), pdf["acf"].astype(float)))
        seq = []
        for k in range(max_lag + 1):
            if k not in vals:
                break
            seq.append(vals[k])
        rows = [[pdf[k].iloc[0] for k in keys] + [lag, phi] for lag, phi in durbin_levinson(seq, max_lag)]
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return acf.where(F.col("lag") <= max_lag).groupBy(*keys).applyInPandas(run, schema)


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial autocorrelation of differenced hourly conductivity at lags 1 to 24."""
    acf = acf_table(with_differences(valid_hourly(spark, data_dir), orders=(1,)), [*KEYS, "d"], PACF_LAGS)
    return pacf_from_acf(acf.drop("d"), KEYS)


def split_last_n(spark: SparkSession, data_dir: str, n: int = 36) -> DataFrame:
    """The last `n` hourly values of each probe are test, the others train."""
    x = series_length(valid_hourly(spark, data_dir), KEYS, "_n")
    test = F.col(POS) >= F.col("_n") - F.lit(n)
    return x.select("probe_id", "hour_start", (~test).alias("in_train"), test.alias("in_test"))


# ---------------------------------------------------------------- periods and daily features

DEFAULT_PERIODS = [("year_2023", "2023-01-01", "2023-12-31"), ("year_2024", "2024-01-01", "2024-12-31"),
                   ("summer_2023", "2023-06-01", "2023-08-31"), ("winter_2023_2024", "2023-12-01", "2024-02-29"),
                   ("storm_week", "2023-10-30 00:00:00", "2023-11-05 12:00:00")]


def periods_frame(spark: SparkSession, periods: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Periods as `(period_name, _start, _end_excl)`: a date end covers its whole day."""
    rows = []
    for name, start, end in periods:
        rows.append((name, start, end, len(end.strip()) == 10))
    df = spark.createDataFrame(rows, "period_name string, s string, e string, e_is_date boolean")
    end = F.when(F.col("e_is_date"), F.timestamp_add("DAY", F.lit(1), F.to_timestamp_ntz("e")))
    return df.select("period_name", F.to_timestamp_ntz("s").alias("_start"),
                     end.alias("_end_excl"), F.when(~F.col("e_is_date"), F.to_timestamp_ntz("e")).alias("_end_incl"))


def period_extracts(spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str, str]] | None = None
                    ) -> DataFrame:
    """Clean readings in each named period, both ends inclusive; a reading in two periods appears
    twice. The period list is a caller's parameter of a few rows, so it is broadcast."""
    p = periods_frame(spark, periods or DEFAULT_PERIODS)
    clean = _clean(spark, data_dir)
    inside = (F.col("ts") >= F.col("_start")) & F.coalesce(F.col("ts") < F.col("_end_excl"),
                                                           F.col("ts") <= F.col("_end_incl"))
    return clean.join(F.broadcast(p), inside).select("period_name", "probe_id", "ts", "conductivity")


def daily_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic series features of conductivity per probe and calendar day: size, moments (bias-
    corrected skewness and excess kurtosis), quantiles, energy, changes, crossings of the mean,
    positions of the extremes, lag-1 autocorrelation and the linear trend over the day."""
    clean = _clean(spark, data_dir).where(F.col("conductivity").isNotNull())
    day = Window.partitionBy("probe_id", "day").orderBy("ts")
    d = clean.select("probe_id", F.to_date("ts").alias("day"), "ts", F.col("conductivity").alias("x"))
    d = d.withColumns({"_i": (F.row_number().over(day) - 1).cast("double"),
                       "_prev": F.lag("x", 1).over(day)})
    d = d.withColumn("_dx", F.col("x") - F.col("_prev"))
    g = d.groupBy("probe_id", "day").agg(
        F.count(F.lit(1)).alias("length"), F.sum("x").alias("sum_values"), F.avg("x").alias("mean"),
        F.percentile("x", 0.5).alias("median"), F.var_samp("x").alias("variance"),
        F.stddev_samp("x").alias("standard_deviation"), F.min("x").alias("minimum"), F.max("x").alias("maximum"),
        F.percentile("x", F.array(F.lit(0.1), F.lit(0.9))).alias("_q"),
        F.skewness("x").alias("_skew"), F.kurtosis("x").alias("_kurt"),
        F.sum(F.col("x") * F.col("x")).alias("abs_energy"),
        F.sum(F.abs("_dx")).alias("absolute_sum_of_changes"), F.avg(F.abs("_dx")).alias("mean_abs_change"),
        F.avg("_dx").alias("mean_change"),
        F.min(F.struct("x", "_i"))["_i"].alias("_imin"), (-F.max(F.struct("x", (-F.col("_i")).alias("_ni")))["_ni"]).alias("_imax"),
        F.max(F.struct(F.col("x"), F.col("_i"))).alias("_lastmax"),
        F.min(F.struct(F.col("x"), (-F.col("_i")).alias("_ni"))).alias("_lastmin"),
        F.covar_pop("_i", "x").alias("_cov"), F.var_pop("_i").alias("_vi"), F.avg("_i").alias("_mi"),
        F.covar_pop("x", "_prev").alias("_lag1"), (F.stddev_pop(F.when(F.col("_prev").isNotNull(), F.col("x"))) * F.stddev_pop("_prev")).alias("_spread"))
    n = F.col("length").cast("double")
    # Spark's skewness and kurtosis are the biased moment ratios; the catalogue reports the
    # adjusted Fisher-Pearson estimators.
    skew = F.when(n > 2, F.col("_skew") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(n > 3, ((n + 1) * F.col("_kurt") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    slope = F.when(F.col("_vi") > 0, F.col("_cov") / F.col("_vi"))
    mean_cross = d.join(g.select("probe_id", "day", "mean"), ["probe_id", "day"]).groupBy("probe_id", "day").agg(
        F.count(F.when(F.col("x") > F.col("mean"), 1)).alias("count_above_mean"),
        F.count(F.when(F.col("x") < F.col("mean"), 1)).alias("count_below_mean"))
    out = g.join(mean_cross, ["probe_id", "day"])
    return out.select(
        "probe_id", "day", "length", "sum_values", "mean", "median", "variance", "standard_deviation", "minimum",
        "maximum", F.col("_q")[0].alias("quantile_10"), F.col("_q")[1].alias("quantile_90"),
        skew.alias("skewness"), kurt.alias("kurtosis"), "abs_energy",
        F.sqrt(F.col("abs_energy") / n).alias("root_mean_square"), "absolute_sum_of_changes", "mean_abs_change",
        "mean_change", "count_above_mean", "count_below_mean",
        (F.col("_imin") / n).alias("first_location_of_minimum"), (F.col("_imax") / n).alias("first_location_of_maximum"),
        (F.col("_lastmax._i") / n).alias("last_location_of_maximum"),
        (-F.col("_lastmin._ni") / n).alias("last_location_of_minimum"),
        F.try_divide("_lag1", "_spread").alias("lag1_correlation"), slope.alias("linear_trend_slope"),
        (F.col("mean") - slope * F.col("_mi")).alias("linear_trend_intercept"))


PEAK_SUPPORTS = (1, 3, 5, 10, 50)
ENTROPY_BINS = 10
NEAR = 1e-9


def longest_run(flags: np.ndarray) -> int:
    """Length of the longest run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def count_peaks(x: np.ndarray, support: int) -> int:
    """Values greater than each of the `support` values before and after them."""
    if len(x) <= 2 * support:
        return 0
    around = np.lib.stride_tricks.sliding_window_view(x, 2 * support + 1)
    others = np.delete(around, support, axis=1)
    return int((around[:, support] > others.max(axis=1)).sum())


def binned_entropy(x: np.ndarray, bins: int = ENTROPY_BINS) -> float:
    """Entropy of the values' shares in equally wide bins; a value on an inner edge belongs to the upper bin."""
    low, high = x.min(), x.max()
    if high == low:
        return 0.0
    edges = low + (high - low) / bins * np.arange(1, bins)
    shares = np.bincount(np.searchsorted(edges - NEAR, x, "right")) / len(x)
    shares = shares[shares > 0]
    return float(-(shares * np.log(shares)).sum())


def day_shapes(series: DataFrame) -> DataFrame:
    """Crossings of the mean, peaks, longest runs and entropy of every probe's days, from rows of probe_id, ts and conductivity.

    Nulls are skipped. Values within 1e-9 of the day's mean equal it. A day has at most a value per minute, so each is one array.
    """
    names = ["n", "mean_crossings", *[f"peaks_{k}" for k in PEAK_SUPPORTS], "longest_above", "longest_below", "binned_entropy"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column(2):
                x = values.values.to_numpy()
                mean = x.mean()
                above, below = x > mean + NEAR, x < mean - NEAR
                out.append([len(x), int((above[1:] != above[:-1]).sum()), *[count_peaks(x, k) for k in PEAK_SUPPORTS], longest_run(above), longest_run(below), binned_entropy(x)])
            columns = [pa.array([row[i] for row in out], pa.float64() if i == len(names) - 1 else pa.int64()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["probe_id", "date", *names])

    days = (series.where(F.col("conductivity").isNotNull()).groupBy("probe_id", F.to_date("ts").alias("date"))
            .agg(F.sort_array(F.collect_list(F.struct("ts", "conductivity"))).alias("found")))
    schema = "probe_id long, date date, " + ", ".join(f"{n} long" for n in names[:-1]) + ", binned_entropy double"
    return days.select("probe_id", "date", F.col("found.conductivity").alias("x")).mapInArrow(describe, schema)


def daily_shape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shape of each probe's day: crossings of the mean, peaks, longest runs and entropy."""
    return day_shapes(_clean(spark, data_dir))
