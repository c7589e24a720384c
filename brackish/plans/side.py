"""Side-data jobs: canal stations, river discharge, pumps, weather and water levels.

Each loader turns one raw table into a clean series keyed by its source and time; the other jobs
derive reports, resampled grids and encodings from those series.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize, read_table, table_path, upsert
from brackish.functions.timefn import add_seconds, round_down, round_nearest, round_up
from brackish.functions.parsing import parse_timestamp
from brackish.operators.features import add_rolling, streak_counts
from brackish.operators.gaps import gap_report
from brackish.operators.grid import (grid_marks, interpolate_by_row, regularize_grid, resample_mean,
                                     resample_timeweighted, step_table)
from brackish.operators.sequence import number_rows
from brackish.sources.side import (ALL_LEVEL_GAUGES, DISCHARGE_RANGE, LEVEL_GAUGES, WEATHER_CHANNELS,
                                   canal_first_readings, discharge_readings, level_readings,
                                   merge_revisions, pump_readings, weather_readings)

GRID_STEP_MINUTES = 10
CANAL_FILL_LIMIT = 9


# ---------------------------------------------------------------- canal stations

def canal_series(lines: DataFrame, fill_limit: int = CANAL_FILL_LIMIT, valid: tuple[float, float] | None = None) -> DataFrame:
    """Canal stations' conductivity and level on their 10-minute grid, short gaps filled.

    Gridding follows the probe rule (only a station whose step GCD is 10 minutes gets empty rows at
    missing marks); NULL runs of at most `fill_limit` rows between two valid values are filled
    linearly by position, longer runs and the series ends stay NULL. With `valid`, conductivity below its
    first or from its second value on is NULL before that.
    """
    keys = ["station_code"]
    first = canal_first_readings(lines)
    if valid:
        first = first.withColumn("conductivity", F.when((F.col("conductivity") >= valid[0]) & (F.col("conductivity") < valid[1]), F.col("conductivity")))
    numbered = materialize(number_rows(first, keys, "ts"), "canal-readings")
    steps = step_table(numbered, keys, "ts")
    gridded = materialize(regularize_grid(numbered, keys, "ts", step_minutes=GRID_STEP_MINUTES, steps=steps), "canal-grid")
    filled = interpolate_by_row(gridded, keys, ["conductivity", "level"], limit=fill_limit, fill_tail=False)
    return filled.select("station_code", "ts", "conductivity", "level")


def load_canal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One conductivity and water-level series per canal station, from quoted exports."""
    return canal_series(read_table(spark, data_dir, "canal_lines"))


def align_sites(series: DataFrame, a: str, b: str, value: str = "conductivity") -> DataFrame:
    """Two stations side by side on the timestamps both have (inner match on exact time)."""
    left = series.where(F.col("station_code") == a).select("ts", F.col(value).alias(f"{value}_a"))
    right = series.where(F.col("station_code") == b).select("ts", F.col(value).alias(f"{value}_b"))
    return left.join(right, "ts", "inner")


def busiest_stations(series: DataFrame, n: int = 2) -> list[str]:
    """Codes of the `n` stations with the most rows (ties by code): a bounded, n-row result."""
    counts = series.where(F.col("station_code").isNotNull()).groupBy("station_code").count()
    return [r["station_code"] for r in counts.orderBy(F.col("count").desc(), "station_code").limit(n).collect()]


def align_canal_sites(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None
                      ) -> DataFrame:
    """Conductivity of two canal stations side by side; by default the two busiest stations."""
    series = canal_series(read_table(spark, data_dir, "canal_lines"))
    if a is None or b is None:
        a, b = busiest_stations(series)
    return align_sites(series, a, b)


# ---------------------------------------------------------------- river discharge

def river_discharge(lines: DataFrame) -> DataFrame:
    """One valid discharge per gauge and time after applying revised export files in name order."""
    lo, hi = DISCHARGE_RANGE
    merged = merge_revisions(discharge_readings(lines), ["location_code"], "discharge", lo, hi)
    return merged.select("location_code", "ts", "discharge", "source_file")


def load_river_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged river discharge, upserted into the shared discharge table, which it returns."""
    merged = river_discharge(read_table(spark, data_dir, "discharge_lines"))
    stored = upsert(merged, table_path(spark, "river_discharge", data_dir), ["location_code", "ts"], ["source_file"])
    return stored.select("location_code", "ts", "discharge", "source_file")


# ---------------------------------------------------------------- pumps

def load_pump_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pumped discharge per pumping station on 10-minute marks."""
    return pump_readings(read_table(spark, data_dir, "pump_log")).select("pump_code", "ts", "flow", "quality")


def round_times(log: DataFrame, res: int = 10) -> DataFrame:
    """Pump log times rounded down, up and to nearest on a `res`-minute grid, seconds kept.

    "Up" moves an aligned time a full step, and "nearest" goes up only from minute 6 of a step on:
    the rounding rule of the exporting tool, kept so rounded keys match its files.
    """
    ts = parse_timestamp(F.col("logged_at"), "yyyy-MM-dd HH:mm:ss")
    d = log.select("log_id", ts.alias("ts")).where(F.col("ts").isNotNull())
    t = F.col("ts")
    return d.select("log_id", "ts", round_down(t, res).alias("down"), round_up(t, res).alias("up"),
                    round_nearest(t, res).alias("nearest"))


def round_pump_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsable pump log time rounded down, up and to nearest 10 minutes."""
    return round_times(read_table(spark, data_dir, "pump_log"))


def pump_streaks(series: DataFrame) -> DataFrame:
    """Per pump, rows with `is_active`, `count_on`, `count_off` and a streak number `_streak`."""
    numbered = number_rows(series, ["pump_code"], "ts")
    return streak_counts(numbered, ["pump_code"], "flow")


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pump on or off streak: start, end, state, rows and mean flow."""
    d = pump_streaks(pump_readings(read_table(spark, data_dir, "pump_log")))
    return d.groupBy("pump_code", "_streak").agg(
        F.min("ts").alias("streak_start"), F.max("ts").alias("streak_end"),
        F.first("is_active").alias("is_active"), F.count(F.lit(1)).alias("n_rows"),
        F.avg("flow").alias("mean_flow"),
    ).select("pump_code", "streak_start", "streak_end", F.col("is_active").cast("int"), "n_rows", "mean_flow")


def pump_features(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Running state, position within on and off streaks and 6- and 144-row mean flow per pump."""
    d = pump_streaks(pump_readings(read_table(spark, data_dir, f"{prefix}pump_log")))
    plan = [("flow", "mean", 0, 6), ("flow", "mean", 0, 144)]
    d = add_rolling(d, ["pump_code"], plan)
    return d.select("pump_code", "ts", "flow", F.col("is_active").cast("int"),
                    F.col("count_on").cast("int"), F.col("count_off").cast("int"),
                    F.col("flow_shifted_0_roll_6_func_mean").alias("flow_roll_6"),
                    F.col("flow_shifted_0_roll_144_func_mean").alias("flow_roll_144"))


# ---------------------------------------------------------------- weather

def load_weather_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly wind, temperature and rain per weather station with start-of-hour timestamps."""
    return weather_readings(read_table(spark, data_dir, "weather_hourly"))


def wind_columns(dd: str = "dd", fh: str = "fh", suffix: str = "FH") -> list:
    """Cyclic wind direction and the wind vector components weighted by speed."""
    angle = F.col(dd) * F.lit(2.0 * math.pi / 360.0)
    s, c = F.sin(angle), F.cos(angle)
    return [s.alias("DD_sin"), c.alias("DD_cos"), (s * F.col(fh)).alias(f"DD_sin_{suffix}"),
            (c * F.col(fh)).alias(f"DD_cos_{suffix}")]


def wind_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction encoded as sine and cosine and as speed-weighted vector components."""
    w = weather_readings(read_table(spark, data_dir, "weather_hourly"))
    return w.select("stn", "ts", *wind_columns())


def weather_10min(hourly: DataFrame, cols: list[str] = WEATHER_CHANNELS) -> DataFrame:
    """Hourly series to 10-minute bins (mean per left-closed bin, empty bins added) and filled
    linearly by row between valid values; the last value carries to the end."""
    binned = resample_mean(hourly, ["stn"], "ts", cols, 600)
    return interpolate_by_row(binned, ["stn"], cols).select("stn", "ts", *cols)


def weather_to_10min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather on the 10-minute grid by binning and linear interpolation."""
    return weather_10min(weather_readings(read_table(spark, data_dir, "weather_hourly")))


# ---------------------------------------------------------------- water levels

def load_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four canal level gauges on 10-minute marks, -999 as missing."""
    return level_readings(read_table(spark, data_dir, "level_readings")).select("group_code", "ts", *LEVEL_GAUGES)


def level_gaps(levels: DataFrame, min_size: int = 1) -> DataFrame:
    """Runs of more than `min_size` rows without a value per group and gauge. A group first gets an empty
    row at every whole 10-minute mark between its first and last reading that has no reading."""
    keys, step = ["group_code"], GRID_STEP_MINUTES * 60
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("first_ts"))
    bounds = levels.groupBy(*keys).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        *keys, add_seconds(F.col("first_ts"), F.pmod(-seconds, F.lit(step))).alias("first_mark"), "last_ts").where("first_mark <= last_ts")
    marks = grid_marks(bounds, keys, "first_mark", "last_ts", step, "ts").select(*keys, "ts")
    missing = marks.join(levels, [*keys, "ts"], "left_anti")
    rows = levels.select(*keys, "ts", *LEVEL_GAUGES).unionByName(missing, allowMissingColumns=True)
    gaps = gap_report(materialize(number_rows(rows, keys, "ts"), "level_grid"), keys, "ts", LEVEL_GAUGES, min_size=min_size)
    return gaps.select("group_code", "channel", "gap_start", F.col("gap_size").cast("bigint"))


def level_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of two or more rows for every level gauge, after adding missing 10-minute marks."""
    return level_gaps(level_readings(read_table(spark, data_dir, "level_readings")))


def interpolated_levels(table: DataFrame) -> DataFrame:
    """Level gauges on 10-minute marks, missing levels filled linearly by row position."""
    keys = ["group_code"]
    levels = number_rows(level_readings(table), keys, "ts")
    return interpolate_by_row(levels, keys, LEVEL_GAUGES).select("group_code", "ts", *LEVEL_GAUGES)


def interpolate_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing level filled linearly by row position; leading gaps stay, the end carries."""
    return interpolated_levels(read_table(spark, data_dir, "level_readings"))


def resample_levels_timeweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Irregular level readings sampled every 10 minutes by time-weighted linear interpolation."""
    raw = level_readings(read_table(spark, data_dir, "level_readings"), ALL_LEVEL_GAUGES, on_grid=False)
    return resample_timeweighted(raw, ["group_code"], "ts", ALL_LEVEL_GAUGES, 600).select(
        "group_code", "ts", *ALL_LEVEL_GAUGES)
