"""Model preparation, fitting and backtesting on the segmented probe series.

Model rows are segment rows with their conductivity, 6 conductivity lags and 6 future targets, all
present. Every probe is split chronologically at 80 percent. Statistics needed by scalers and
regressions (means, deviations, cross-products) are grouped aggregates per probe; only the small
per-probe matrices reach the solvers, and fitted coefficients are joined back to the
rows to score them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brackish.core import block_seconds, materialize, read_versioned, replace_versioned, table_path
from brackish.functions.timefn import add_minutes, add_seconds, epoch_seconds
from brackish.operators.features import feature_table, lag_name, target_name
from brackish.operators.grid import step_table
from brackish.operators.gram import centred_gram, ols_coefficients, vif_prune, vif_scores
from brackish.plans.probes import clean_series, probe_lines, readings, segment_series, segments_of

SEG_KEYS = ["probe_id", "segment_id"]
HORIZONS = 6
FEATURES = ["conductivity"] + [lag_name("conductivity", i) for i in range(1, 7)]
TARGETS = [target_name("conductivity", h) for h in range(1, HORIZONS + 1)]
TRAIN_RATIO = 0.8
MIN_TRAIN_ROWS = 8


def q(name: str) -> F.Column:
    """A column by a name that may hold `(`, `+` or `)`."""
    return F.col(f"`{name}`")


def target_ts_name(h: int) -> str:
    return f"target_ts_{h}"


def model_rows(seg: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """Segment rows with features, targets and target times, complete rows only, split by ratio:
    `probe_id, segment_id, ts, <features>, <targets>, target_ts_h, in_train, in_test`.

    They are written once and read back, as they feed several steps; target times as seconds ahead, which take little room.
    The split needs only the time of each probe's cut row."""
    def extra(w):
        return [F.timestamp_diff("SECOND", F.col("ts"), F.lead("ts", h).over(w)).cast("int").alias(target_ts_name(h)) for h in range(1, horizons + 1)]

    feats = feature_table(seg, SEG_KEYS, lags={"conductivity": list(range(1, 7))},
                          targets={"conductivity": (horizons, 1)}, extra=extra)
    cols = FEATURES + TARGETS[:horizons]
    rows = materialize(feats.dropna("any", subset=cols).select(
        "probe_id", "segment_id", "ts", *[q(c) for c in cols], *[target_ts_name(h) for h in range(1, horizons + 1)]), "model_rows")
    cuts = materialize(cut_times(rows, TRAIN_RATIO), "split-times")
    return rows.join(cuts, "probe_id").select(
        "probe_id", "segment_id", "ts", *[q(c) for c in cols], *[add_seconds(F.col("ts"), F.col(target_ts_name(h))).alias(target_ts_name(h)) for h in range(1, horizons + 1)],
        (F.col("ts") <= F.col("_cut")).alias("in_train"), (F.col("ts") >= F.col("_cut")).alias("in_test"))


def cut_rows(rows: DataFrame, ratio: float, key: str = "probe_id") -> DataFrame:
    """Each series' row at position floor(ratio * n) in time order: its time `_cut`, how many rows of that time there are (`_same`),
    and how many of them come before it (`_nth`).

    Counts per block of time tell which block holds that row, so only the rows of one block per series are sorted."""
    dated = rows.select(key, "ts", F.floor(epoch_seconds(F.col("ts")) / block_seconds(rows.sparkSession)).alias("_block"))
    series = Window.partitionBy(key)
    counts = dated.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(series.orderBy("_block")) - F.col("_n")
    counts = counts.withColumn("_at", F.floor(F.sum("_n").over(series) * F.lit(ratio)) - before)
    block = materialize(counts.where((F.col("_at") >= 0) & (F.col("_at") < F.col("_n"))).select(key, "_block", "_at"), "split-blocks")
    by_time = series.orderBy("ts")
    ordered = dated.join(block, [key, "_block"]).select(
        key, "ts", "_at", (F.row_number().over(by_time) - 1).alias("_i"), (F.rank().over(by_time) - 1).alias("_first"), F.count(F.lit(1)).over(by_time.rangeBetween(0, 0)).alias("_same"))
    return ordered.where(F.col("_i") == F.col("_at")).select(key, F.col("ts").alias("_cut"), (F.col("_i") - F.col("_first")).alias("_nth"), "_same")


def cut_times(rows: DataFrame, ratio: float) -> DataFrame:
    """The time of each probe's row at position floor(ratio * n) in time order: `probe_id, _cut`."""
    return cut_rows(rows, ratio).select("probe_id", "_cut")


def split_by_ratio_flags(rows: DataFrame, ratio: float = TRAIN_RATIO, key: str = "probe_id") -> DataFrame:
    """Adds `in_train` (position <= cut) and `in_test` (position >= cut), cut = floor(ratio * n) of
    each probe's rows in time order, across its segments: the cut row belongs to both.

    `rows` are best stored: they are read several times, but stay where they are, however wide. Only rows that share
    the cut row's time are told apart by number."""
    cuts = materialize(cut_rows(rows, ratio, key), "split-times")
    timed, ts, cut = rows.join(cuts, key), F.col("ts"), F.col("_cut")
    split = timed.withColumns({"in_train": ts <= cut, "in_test": ts >= cut})
    if not cuts.where("_same > 1").isEmpty():
        shared, i = (ts == cut) & (F.col("_same") > 1), F.col("_i")
        numbered = timed.where(shared).withColumn("_i", F.row_number().over(Window.partitionBy(key).orderBy("ts")) - 1)
        split = split.where(~shared).unionByName(numbered.withColumns({"in_train": i <= F.col("_nth"), "in_test": i >= F.col("_nth")}).drop("_i"))
    return split.drop("_cut", "_nth", "_same")


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model rows of every probe."""
    return model_rows(segments_of(spark, data_dir))


def split_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 split of each probe's model rows; the cut row is in both parts."""
    return model_table(spark, data_dir).select("probe_id", "ts", "in_train", "in_test")


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last timestamp of the train and test parts of each probe's ratio split."""
    m = model_table(spark, data_dir)
    return m.groupBy("probe_id").agg(
        F.min(F.when(F.col("in_train"), F.col("ts"))).alias("train_start"),
        F.max(F.when(F.col("in_train"), F.col("ts"))).alias("train_end"),
        F.min(F.when(F.col("in_test"), F.col("ts"))).alias("test_start"),
        F.max(F.when(F.col("in_test"), F.col("ts"))).alias("test_end"))


def split_by_duration(spark: SparkSession, data_dir: str, hours: int = 36) -> DataFrame:
    """Each probe's clean readings from its last timestamp minus `hours` on are test, the rest train."""
    clean = clean_series(probe_lines(spark, data_dir))
    last = clean.groupBy("probe_id").agg(F.max("ts").alias("_last"))
    test = F.col("ts") >= F.timestamp_add("HOUR", F.lit(-hours), F.col("_last"))
    return clean.join(last, "probe_id").select("probe_id", "ts", (~test).alias("in_train"), test.alias("in_test"))


# ---------------------------------------------------------------- scaling

def _long(m: DataFrame, cols: Sequence[str]) -> DataFrame:
    return m.select("probe_id", "ts", "in_train",
                    F.explode(F.array(*[F.struct(F.lit(c).alias("column"), q(c).alias("value")) for c in cols]))
                    .alias("_kv")).select("probe_id", "ts", "in_train", "_kv.column", "_kv.value")


def train_statistics(m: DataFrame, cols: Sequence[str] = FEATURES + TARGETS) -> DataFrame:
    """Per probe and column over train rows: mean, population std, min and max, and the scale
    (the std, or 1 for a constant column)."""
    long = _long(m.where("in_train"), cols)
    stats = long.groupBy("probe_id", "column").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    return stats.withColumn("scale", F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")))


def with_train_statistics(m: DataFrame, cols: Sequence[str] = FEATURES + TARGETS) -> DataFrame:
    """A row per model row and column: `probe_id, ts, column, value`, with the column's train statistics.

    They are joined as one row per probe, with a field per column, before a model row becomes many, so the many are never shuffled."""
    fields = ("mean", "lo", "hi", "scale")
    by_column = materialize(train_statistics(m, cols).groupBy("probe_id").agg(*[
        F.first(F.when(F.col("column") == c, F.struct(*fields)), ignorenulls=True).alias(f"_of{i}") for i, c in enumerate(cols)]), "train-statistics")
    items = F.array(*[F.struct(F.lit(c).alias("column"), q(c).alias("value"), *[F.col(f"_of{i}.{s}").alias(s) for s in fields]) for i, c in enumerate(cols)])
    return m.join(by_column, "probe_id", "left").select("probe_id", "ts", F.inline(items))


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and targets standardised with each probe's train mean and population std."""
    m = model_table(spark, data_dir)
    return with_train_statistics(m).select("probe_id", "ts", "column", "value",
                       ((F.col("value") - F.col("mean")) / F.col("scale")).alias("scaled"))


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and targets mapped so each probe's train range is [0, 1]; test values unclipped."""
    m = model_table(spark, data_dir)
    long = with_train_statistics(m)
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("lo")) / span)
    return long.select("probe_id", "ts", "column", "value", scaled.alias("scaled"))


def row_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's feature vector scaled to unit Euclidean length; zero rows stay zero."""
    m = model_table(spark, data_dir)
    norm = F.sqrt(sum(q(c) * q(c) for c in FEATURES))
    d = m.withColumn("_norm", norm)
    long = d.select("probe_id", "ts", "_norm", F.explode(F.array(
        *[F.struct(F.lit(c).alias("column"), q(c).alias("value")) for c in FEATURES])).alias("_kv"))
    return long.select("probe_id", "ts", "_kv.column", "_kv.value",
                       F.when(F.col("_norm") == 0, F.lit(0.0)).otherwise(F.col("_kv.value") / F.col("_norm"))
                       .alias("normalized"))


# ---------------------------------------------------------------- collinearity

def vif_table(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model_table(spark, data_dir)
    return centred_gram(m.where("in_train").select("probe_id", *[q(c).alias(c) for c in FEATURES]),
                        ["probe_id"], FEATURES)


def vif_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of every model feature per probe on train rows; keep = vif < 10."""
    return vif_scores(vif_table(spark, data_dir), ["probe_id"], FEATURES)


def vif_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features left per probe after dropping the highest-VIF feature while any VIF exceeds 10."""
    return vif_prune(vif_table(spark, data_dir), ["probe_id"], FEATURES)


def sample_origins(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One repeatable random test origin per probe: the test row with the smallest seeded hash.

    The hash of (seed, probe, time) gives every test row of a probe the same chance, and the draw is
    a grouped `min`, so it needs no sort of the probe's rows.
    """
    m = model_table(spark, data_dir).where("in_test")
    h = F.xxhash64(F.lit(seed), F.col("probe_id"), F.col("ts"))
    return m.groupBy("probe_id").agg(F.min(F.struct(h.alias("h"), F.col("ts"))).alias("_d")).select(
        "probe_id", F.col("_d.ts").alias("origin_ts"))


# ---------------------------------------------------------------- forecasts

def _by_split(rows: DataFrame) -> DataFrame:
    """One copy of a row per split it belongs to, with `split` = 'train' or 'test'."""
    splits = F.filter(F.array(F.when(F.col("in_train"), F.lit("train")), F.when(F.col("in_test"), F.lit("test"))),
                      lambda s: s.isNotNull())
    return rows.withColumn("split", F.explode(splits))


def _per_horizon(rows: DataFrame, yhat: list[F.Column], horizons: int = HORIZONS) -> DataFrame:
    """Explodes rows to one row per horizon: origin_ts, horizon, target_ts, yhat, y."""
    items = [F.struct(F.lit(h).alias("horizon"), F.col(target_ts_name(h)).alias("target_ts"),
                      yhat[h - 1].alias("yhat"), q(TARGETS[h - 1]).alias("y")) for h in range(1, horizons + 1)]
    d = rows.select("probe_id", "split", F.col("ts").alias("origin_ts"), F.explode(F.array(*items)).alias("_f"))
    return d.select("probe_id", "split", "origin_ts", "_f.horizon", "_f.target_ts", "_f.yhat", "_f.y")


def persistence(m: DataFrame) -> DataFrame:
    """The no-change forecast: the current conductivity at every horizon."""
    return _per_horizon(_by_split(m), [F.col("conductivity")] * HORIZONS)


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conductivity 1 to 6 steps ahead carried forward from each model row, per split."""
    return persistence(model_table(spark, data_dir))


def linear_coefficients(m: DataFrame, features: Sequence[str] = FEATURES, targets: Sequence[str] = TARGETS,
                        min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Least-squares intercept and slopes per probe and target on train rows (minimum-norm slopes
    for a rank-deficient design); probes with fewer than `min_rows` train rows are absent."""
    train = m.where("in_train").select("probe_id", *[q(c).alias(c) for c in list(features) + list(targets)])
    gram = centred_gram(train, ["probe_id"], list(features), list(targets))
    return ols_coefficients(gram, ["probe_id"], list(features), list(targets), min_rows=min_rows)


def with_linear_models(m: DataFrame, rows: DataFrame, how: str = "inner") -> tuple[DataFrame, list]:
    """`rows` joined with the models fitted on `m`, and the forecast of each horizon as a column expression."""
    coefs = linear_coefficients(m)
    wide = materialize(coefs.groupBy("probe_id").agg(*[
        F.first(F.when(F.col("target") == t, F.struct("intercept", "coef")), ignorenulls=True).alias(f"_c{h}")
        for h, t in enumerate(TARGETS, start=1)]), "linear-models")
    d = rows.join(wide, "probe_id", how)
    yhat = [F.col(f"_c{h}.intercept") + sum(F.col(f"_c{h}.coef")[i] * q(c) for i, c in enumerate(FEATURES))
            for h in range(1, HORIZONS + 1)]
    return d, yhat


def linear(m: DataFrame) -> DataFrame:
    return _per_horizon(*with_linear_models(m, _by_split(m)))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe and horizon least-squares forecasts, fitted on train rows, for train and test rows."""
    return linear(model_table(spark, data_dir))


def archived_forecasts(m: DataFrame) -> DataFrame:
    """One row per origin with its linear forecasts, actual values and target times as arrays by horizon, and their RMSE."""
    rows, yhat = with_linear_models(m, m)
    error = F.aggregate(F.zip_with("yhat", "y", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, v: a + v)
    return rows.select("probe_id", F.col("ts").alias("origin_ts"), "in_train", "in_test",
                       F.array(*[F.col(target_ts_name(h)) for h in range(1, HORIZONS + 1)]).alias("target_ts"), F.array(*yhat).alias("yhat"),
                       F.array(*[q(t) for t in TARGETS]).alias("y")).withColumn("rmse", F.sqrt(error / HORIZONS))


def forecast_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the forecasts of all origins once, stores them in this input's archive and returns the archive as stored."""
    return replace_versioned(archived_forecasts(model_table(spark, data_dir)), table_path(spark, "forecast_archive", data_dir))


def replay_forecasts(spark: SparkSession, data_dir: str, origin_from: str, origin_to: str) -> DataFrame:
    """The archived forecasts from origins in a span of time, both ends included, without fitting anything."""
    archive = read_versioned(spark, table_path(spark, "forecast_archive", data_dir))
    if archive is None:
        raise ValueError("no forecasts are archived for this input; run forecast_archive first")
    return archive.where(F.col("origin_ts").between(F.lit(origin_from).cast("timestamp_ntz"), F.lit(origin_to).cast("timestamp_ntz")))


def latest_forecasts(lines: DataFrame) -> DataFrame:
    """Each probe's linear forecasts beyond its latest complete row: `probe_id, origin_ts, horizon, target_ts, yhat`.

    The origin needs its conductivity and 6 lags within its segment, no later readings. Target times follow at the
    probe's sampling step. Probes with too few train rows for a model are absent.
    """
    seg = segment_series(clean_series(lines))
    coefs = linear_coefficients(model_rows(seg))
    feats = feature_table(seg, SEG_KEYS, lags={"conductivity": list(range(1, 7))}).dropna("any", subset=FEATURES)
    latest = feats.groupBy("probe_id").agg(F.max(F.struct("ts", F.array(*[q(c) for c in FEATURES]).alias("x"))).alias("at"))
    steps = step_table(readings(lines), ["probe_id"], "ts").select("probe_id", "step_minutes")
    horizon = F.regexp_extract("target", r"\(t\+([0-9]+)\)", 1).cast("int")
    yhat = F.aggregate(F.zip_with("coef", "at.x", lambda b, x: b * x), F.col("intercept"), lambda a, v: a + v)
    return coefs.join(latest, "probe_id").join(steps, "probe_id").select(
        "probe_id", F.col("at.ts").alias("origin_ts"), horizon.alias("horizon"),
        add_minutes(F.col("at.ts"), (horizon * F.col("step_minutes")).cast("int")).alias("target_ts"), yhat.alias("yhat"))


def forecast_errors(m: DataFrame) -> DataFrame:
    """Mean squared error of the linear and the no-change forecast per probe, split and horizon, with the actual values' variance.

    Errors are summed over the model rows as they are, without a row per forecast. Probes without a model have no linear rows.
    """
    rows, yhat = with_linear_models(m, _by_split(m), how="left")
    sums, found = [F.count(F.lit(1)).alias("n")], []
    for h, y in enumerate([q(t) for t in TARGETS], start=1):
        sums += [F.var_pop(y).alias(f"_var{h}")]
        for model, forecast in (("linear", yhat[h - 1]), ("persistence", F.col("conductivity"))):
            sums.append(F.avg((y - forecast) * (y - forecast)).alias(f"_{model}{h}"))
            found.append(F.struct(F.lit(model).alias("model"), F.lit(h).alias("horizon"), F.col(f"_{model}{h}").alias("mse"), F.col(f"_var{h}").alias("variance")))
    return rows.groupBy("probe_id", "split").agg(*sums).select("probe_id", "split", "n", F.inline(F.array(*found))).where("mse IS NOT NULL")


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear against persistence: RMSE and R-squared per probe, split and horizon.

    R-squared is NULL when the actual values are constant, and its clipped form is at least 0.
    """
    r2 = F.when(F.col("variance") > 0, F.lit(1.0) - F.col("mse") / F.col("variance"))
    return forecast_errors(model_table(spark, data_dir)).select(
        "probe_id", "model", "split", "horizon", "n", F.sqrt("mse").alias("rmse"), r2.alias("r2"), F.when(r2.isNotNull(), F.greatest(r2, F.lit(0.0))).alias("r2_clipped"))


def overall_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One test RMSE per probe and model over all test rows and horizons."""
    test = forecast_errors(model_table(spark, data_dir)).where(F.col("split") == "test")
    return test.groupBy("probe_id", "model").agg(F.sum("n").alias("n"), F.sqrt(F.sum(F.col("mse") * F.col("n")) / F.sum("n")).alias("rmse"))


def inverse_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence forecasts standardised with the train statistics of their target column and
    restored to conductivity units; `restored` equals `yhat` up to rounding."""
    m = model_table(spark, data_dir)
    stats = train_statistics(m, TARGETS).select(
        "probe_id", F.regexp_extract("column", r"\(t\+([0-9]+)\)", 1).cast("int").alias("horizon"), "mean", "scale")
    stats = materialize(stats, "train-statistics")
    # One forecast per origin and horizon: the cut row's train and test copies are the same forecast.
    once = m.withColumns({"in_train": F.lit(True), "in_test": F.lit(False)})
    fc = persistence(once).join(stats, ["probe_id", "horizon"], "left")
    scaled = (F.col("yhat") - F.col("mean")) / F.col("scale")
    return fc.select("probe_id", "origin_ts", "horizon", scaled.alias("scaled_yhat"),
                     (scaled * F.col("scale") + F.col("mean")).alias("restored"))


def first_test_origins(lin: DataFrame, n: int = 2) -> DataFrame:
    """The first `n` test origins of each probe in time order, found by repeated grouped `min`
    (no sort of a probe's rows): `(probe_id, origin_no, origin_ts)`. They are few, and written, so that
    joins with them leave the forecasts where they are."""
    test = lin.where(F.col("split") == "test").select("probe_id", "origin_ts")
    found = None
    for k in range(n):
        rest = test if found is None else test.join(
            found.groupBy("probe_id").agg(F.max("origin_ts").alias("_prev")), "probe_id").where(
            F.col("origin_ts") > F.col("_prev"))
        nxt = materialize(rest.groupBy("probe_id").agg(F.min("origin_ts").alias("origin_ts")).withColumn("origin_no", F.lit(k)), "test-origins")
        found = nxt if found is None else found.unionByName(nxt)
    return found


def forecast_window(spark: SparkSession, data_dir: str, past_days: int = 10) -> DataFrame:
    """Actual conductivity from `past_days` before each probe's first test origin to its last target
    time, beside the linear forecasts from that origin placed at their target times."""
    m = model_table(spark, data_dir)
    lin = linear(m)
    origin = first_test_origins(lin, 1).drop("origin_no")
    fc = materialize(lin.where(F.col("split") == "test").join(origin, ["probe_id", "origin_ts"]), "first-forecasts")
    span = fc.groupBy("probe_id", "origin_ts").agg(F.max("target_ts").alias("_end"))
    in_train = m.select("probe_id", F.col("ts").alias("origin_ts"), F.col("in_train").alias("origin_in_train"))
    span = materialize(in_train.join(materialize(span, "window-ends"), ["probe_id", "origin_ts"]), "windows")
    clean = clean_series(probe_lines(spark, data_dir)).select("probe_id", "ts", F.col("conductivity").alias("y"))
    rows = clean.join(span, "probe_id").where(
        (F.col("ts") >= F.timestamp_add("DAY", F.lit(-past_days), F.col("origin_ts"))) & (F.col("ts") <= F.col("_end")))
    placed = fc.select("probe_id", F.col("target_ts").alias("ts"), "horizon", "yhat")
    return rows.join(placed, ["probe_id", "ts"], "left").select(
        "probe_id", "origin_ts", "ts", "y", F.col("horizon").cast("int"), "yhat", "origin_in_train")


def rolling_backtest(spark: SparkSession, data_dir: str, n_origins: int = 2) -> DataFrame:
    """Forecasts from each probe's first consecutive test origins, with their actuals, as arrays by
    horizon: a replay of a live run at the start of the test period."""
    lin = linear(model_table(spark, data_dir)).where(F.col("split") == "test")
    origins = first_test_origins(lin, n_origins)
    fc = lin.join(origins, ["probe_id", "origin_ts"])
    g = fc.groupBy("probe_id", "origin_no", "origin_ts").agg(
        F.sort_array(F.collect_list(F.struct("horizon", "yhat", "y"))).alias("_h"))
    return g.select("probe_id", F.col("origin_no").cast("int"), "origin_ts",
                    F.transform("_h", lambda s: s["yhat"]).alias("yhat"),
                    F.transform("_h", lambda s: s["y"]).alias("y"))
