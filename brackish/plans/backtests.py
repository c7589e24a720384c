"""Forecasts judged as they would have served: refitted month by month, for probes without history, and as salt warnings.

Fits need only the moments of the rows they are made from. Those are added up once, per probe and month or per probe, and
merged to the parts that each fit may know.
"""

from __future__ import annotations

import copy

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.operators.moments import Moments, read_moments, vector_moments
from brackish.plans.lead_times import LEAST_TRAIN_ROWS
from brackish.plans.modelling import FEATURES, HORIZONS, MIN_TRAIN_ROWS, TARGETS, model_rows, model_table, q, target_ts_name, with_linear_models
from brackish.plans.probes import clean_series, probe_lines, segment_series
from brackish.plans.profile import deciles_by_month

X = list(range(len(FEATURES)))
Y = list(range(len(FEATURES), len(FEATURES) + HORIZONS))

# Probes are summed up in so many groups before the sums of all others are made.
PROBE_GROUPS = 64


def values() -> Column:
    """Features and targets of a model row, in the order of X and Y."""
    return F.array(*[q(c) for c in FEATURES + TARGETS]).alias("values")


def fitted(moments: Moments) -> list[list[float]]:
    """Intercept and slopes of each horizon's least-squares fit."""
    intercepts, slopes = moments.fit(X, Y)
    return [[float(a), *b.tolist()] for a, b in zip(intercepts, slopes.T)]


def forecasts(fit: str) -> list[Column]:
    """The forecast of each horizon by the fits in column `fit`."""
    return [F.col(fit)[h][0] + sum(F.col(fit)[h][i + 1] * q(c) for i, c in enumerate(FEATURES)) for h in range(HORIZONS)]


def errors_by_horizon(rows: DataFrame, keys: list[str], found: dict[str, list[Column]]) -> DataFrame:
    """Per key and horizon the number of rows and the root mean squared error of each forecast in `found`, named by its key."""
    errors = [F.sqrt(F.avg((q(TARGETS[h]) - yhat[h]) * (q(TARGETS[h]) - yhat[h]))).alias(f"_{name}{h}") for name, yhat in found.items() for h in range(HORIZONS)]
    items = [F.struct(F.lit(h + 1).alias("horizon"), *[F.col(f"_{name}{h}").alias(name) for name in found]) for h in range(HORIZONS)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *errors).select(*keys, "n", F.inline(F.array(*items)))


# ---------------------------------------------------------------- refitted every month

def monthly_fits(rows: DataFrame, least_rows: int = LEAST_TRAIN_ROWS) -> DataFrame:
    """Per probe and month with model rows, the fit on what was known before it: `probe_id, month_start, n_train, fit, frozen`.

    A row is known from the month after its last target time. `frozen` is the probe's first fit. Months with fewer than
    `least_rows` known rows are absent.
    """
    month = F.trunc(F.col(target_ts_name(HORIZONS)).cast("date"), "month")
    known = vector_moments(rows.select("probe_id", month.alias("month_start"), values()), ["probe_id", "month_start"], "values")
    asked = rows.select("probe_id", "month_start").distinct().withColumn("asked", F.lit(True))

    def refit(found: pd.DataFrame) -> pd.DataFrame:
        total, first, fits = None, None, []
        for row in found.sort_values("month_start").to_dict("records"):
            if row["asked"] is True and total and total.n >= least_rows:
                fit = fitted(total)
                first = first or fit
                fits.append((row["probe_id"], row["month_start"], total.n, fit, first))
            if row["mean"] is not None:
                row["n"] = int(row["n"])
                if total:
                    total.add(read_moments(row))
                else:
                    total = read_moments(row)
        return pd.DataFrame(fits, columns=["probe_id", "month_start", "n_train", "fit", "frozen"])

    # One row per month of a probe, however many readings it has.
    return known.join(asked, ["probe_id", "month_start"], "full").groupBy("probe_id").applyInPandas(
        refit, "probe_id long, month_start date, n_train long, fit array<array<double>>, frozen array<array<double>>")


def refit_errors(m: DataFrame, least_rows: int = LEAST_TRAIN_ROWS) -> DataFrame:
    """Errors per probe, month and horizon of forecasts refitted each month, of the first fit kept, and of no change."""
    rows = m.withColumn("month_start", F.trunc(F.col("ts").cast("date"), "month"))
    scored = rows.join(materialize(monthly_fits(rows, least_rows), "monthly-fits"), ["probe_id", "month_start"])
    found = {"rmse": forecasts("fit"), "frozen_rmse": forecasts("frozen"), "persistence_rmse": [F.col("conductivity")] * HORIZONS}
    return errors_by_horizon(scored, ["probe_id", "month_start", "n_train"], found).select("probe_id", "month_start", "horizon", "n_train", "n", *found)


def monthly_refit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays each probe's history month by month with forecasts fitted on earlier months only, to see whether refitting pays."""
    return refit_errors(model_table(spark, data_dir))


# ---------------------------------------------------------------- probes without history

def merged(a: Moments | None, b: Moments | None) -> Moments | None:
    if a is None or b is None:
        return a or b
    total = copy.copy(a)
    total.add(b)
    return total


def sums_of_others(parts: list[Moments]) -> list[Moments | None]:
    """For each part the moments of all others together. Nothing is subtracted, so a part leaves no trace in its own sum."""
    before, after = [None], [None]
    for part in parts[:-1]:
        before.append(merged(before[-1], part))
    for part in parts[:0:-1]:
        after.append(merged(after[-1], part))
    return [merged(a, b) for a, b in zip(before, reversed(after))]


def fits_without_own(m: DataFrame, least_rows: int = LEAST_TRAIN_ROWS) -> DataFrame:
    """Per probe the fit on all other probes' train rows, and that on its own: `probe_id, n_train, others, own`.

    `own` is null with fewer than MIN_TRAIN_ROWS rows. Probes for which the others have fewer than `least_rows` are absent.
    """
    moments = "n long, mean array<double>, cross array<double>"
    names = ["group", "n", "mean", "cross"]
    train = vector_moments(m.where("in_train").select("probe_id", values()), ["probe_id"], "values")
    probes = materialize(train.withColumn("group", F.pmod(F.xxhash64("probe_id"), F.lit(PROBE_GROUPS))), "probe-moments")

    def record(found: list[tuple[int, Moments | None]]) -> pd.DataFrame:
        return pd.DataFrame([(group, s.n, s.mean, s.cross.ravel()) for group, s in found if s], columns=names)

    def add_up(found: pd.DataFrame) -> pd.DataFrame:
        total = None
        for row in found.to_dict("records"):
            total = merged(total, read_moments(row))
        return record([(found["group"].iloc[0], total)])

    def other_groups(found: pd.DataFrame) -> pd.DataFrame:
        return record(list(zip(found["group"], sums_of_others([read_moments(row) for row in found.to_dict("records")]))))

    def fit(found: pd.DataFrame) -> pd.DataFrame:
        parts = [read_moments(row) for row in found.to_dict("records")]
        fits = [(probe, others.n, fitted(others), fitted(own) if own.n >= MIN_TRAIN_ROWS else None)
                for probe, is_probe, own, others in zip(found["probe_id"], found["is_probe"], parts, sums_of_others(parts)) if is_probe and others and others.n >= least_rows]
        return pd.DataFrame(fits, columns=["probe_id", "n_train", "others", "own"])

    groups = probes.groupBy("group").applyInPandas(add_up, f"group long, {moments}")
    # A single task gets one row per group, at most PROBE_GROUPS.
    rest = groups.groupBy().applyInPandas(other_groups, f"group long, {moments}")
    # Null would turn the ids of a group into floating-point numbers.
    members = probes.withColumn("is_probe", F.lit(True)).unionByName(rest.withColumns({"probe_id": F.lit(0).cast("long"), "is_probe": F.lit(False)}))
    return members.groupBy("group").applyInPandas(fit, "probe_id long, n_train long, others array<array<double>>, own array<array<double>>")


def errors_without_own(m: DataFrame, least_rows: int = LEAST_TRAIN_ROWS) -> DataFrame:
    """Test errors per probe and horizon of forecasts fitted on the other probes, on its own rows, and of no change."""
    scored = m.where("in_test").join(materialize(fits_without_own(m, least_rows), "fits-without-own"), "probe_id")
    found = {"others_rmse": forecasts("others"), "own_rmse": forecasts("own"), "persistence_rmse": [F.col("conductivity")] * HORIZONS}
    return errors_by_horizon(scored, ["probe_id", "n_train"], found).select("probe_id", "horizon", "n_train", "n", *found)


def new_probe_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a newly placed probe is served, before it has history, by forecasts fitted on all other probes."""
    return errors_without_own(model_table(spark, data_dir))


# ---------------------------------------------------------------- salt warnings

def warning_counts(m: DataFrame, limits: DataFrame) -> DataFrame:
    """Counts per probe, model and horizon of the test rows' salt warnings.

    Water is salty when its conductivity exceeds the probe's limit of that calendar month (`probe_id, month, high_from`);
    without a limit it is not. A warning is a forecast that is salty at its target time, an onset a salty target whose
    origin is not.
    """
    by_month = limits.where("high_from IS NOT NULL").groupBy("probe_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "high_from"))).alias("_limits"))
    rows, linear = with_linear_models(m, m.where("in_test"), how="left")
    rows = rows.join(by_month, "probe_id", "left")

    def high(value: Column, ts: str) -> Column:
        return F.coalesce(value > F.try_element_at("_limits", F.month(ts)) + 1e-9, F.lit(False))

    already, counts, found = high(F.col("conductivity"), "ts"), [], []
    for h in range(1, HORIZONS + 1):
        actual = high(q(TARGETS[h - 1]), target_ts_name(h))
        for model, yhat in (("linear", linear[h - 1]), ("persistence", F.col("conductivity"))):
            warned, made = high(yhat, target_ts_name(h)), yhat.isNotNull()
            kinds = {"n": made, "hits": made & actual & warned, "misses": made & actual & ~warned, "false_alarms": made & ~actual & warned,
                     "onsets": made & actual & ~already, "onsets_warned": made & actual & ~already & warned}
            counts += [F.count_if(kind).alias(f"_{model}{h}_{name}") for name, kind in kinds.items()]
            found.append(F.struct(F.lit(model).alias("model"), F.lit(h).alias("horizon"), *[F.col(f"_{model}{h}_{name}").alias(name) for name in kinds]))
    return rows.groupBy("probe_id").agg(*counts).select("probe_id", F.inline(F.array(*found))).where("n > 0")


def salt_warning_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many salty moments the forecasts announced, missed or falsely announced, with the month's ninth decile as limit."""
    clean = clean_series(probe_lines(spark, data_dir))
    limits = deciles_by_month(clean).select("probe_id", "month", F.col("p90").alias("high_from"))
    return warning_counts(model_rows(segment_series(clean)), limits)
