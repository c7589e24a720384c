"""Side-data readers: canal station exports, river discharge exports, the pump log, hourly weather
and canal level gauges. Each turns the raw table into a typed series `(key, ts, channels…)`.

All parsing is total: malformed text becomes NULL and such rows drop out where the time is the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.parsing import (clean_export_text, hour_ending_timestamp, parse_date_time,
                                        parse_decimal, parse_timestamp)
from brackish.operators.clean import filter_on_grid, keep_first
from brackish.sources.probes import FOOTER_LINES, flag_footer

# Bounds of a valid river discharge in m3/s (exclusive); the exports use 0 and -999999999,9 as
# "no value".
DISCHARGE_RANGE = (0.0, 1_000_000.0)
# Missing-value sentinel of the level gauges.
LEVEL_SENTINEL = -999.0
LEVEL_GAUGES = ["level_north", "level_south", "level_east", "level_west"]
ALL_LEVEL_GAUGES = LEVEL_GAUGES + ["level_inlet"]
WEATHER_CHANNELS = ["dd", "fh", "t", "rh"]
# Characters of a canal export's third header field that hold the station code.
STATION_CODE_LENGTH = 9


def canal_readings(lines: DataFrame) -> DataFrame:
    """Canal exports to `(station_code, ts, conductivity, level, source_file, line_no)`.

    Quotes become spaces and fields are trimmed; the station code is the first 9 characters of the
    third field of each file's header (line 0), joined to the file's lines by file name; the 5 last
    lines of a file are footer; unparsable times are dropped. Not de-duplicated.
    """
    f = {c: clean_export_text(F.col(c)) for c in ("field_1", "field_2", "field_3", "field_4")}
    cleaned = lines.select("source_file", "line_no", *[e.alias(c) for c, e in f.items()])
    headers = (cleaned.where(F.col("line_no") == 0)
               .groupBy("source_file")
               .agg(F.min(F.substring("field_3", 1, STATION_CODE_LENGTH)).alias("station_code")))
    body = flag_footer(cleaned, n=FOOTER_LINES).where(~F.col("is_footer") & (F.col("line_no") > 0))
    ts = parse_date_time(F.col("field_1"), F.col("field_2"), "yyyy/MM/dd", "HH:mm")
    parsed = body.join(headers, "source_file", "left").select(
        "station_code", ts.alias("ts"),
        parse_decimal("field_3").alias("conductivity"), parse_decimal("field_4").alias("level"),
        "source_file", "line_no")
    return parsed.where(F.col("ts").isNotNull())


def canal_first_readings(lines: DataFrame) -> DataFrame:
    """One reading per station and time: the line with the smallest (source_file, line_no)."""
    return keep_first(canal_readings(lines), ["station_code", "ts"], ["source_file", "line_no"]).select(
        "station_code", "ts", "conductivity", "level")


def discharge_readings(lines: DataFrame) -> DataFrame:
    """Discharge exports to `(location_code, ts, discharge, source_file, line_no)`, unparsable times
    dropped, values with a decimal comma (non-numeric text is NULL)."""
    ts = parse_date_time(F.col("obs_date"), F.col("obs_time"), "dd-MM-yyyy", "HH:mm:ss")
    return lines.select("location_code", ts.alias("ts"), parse_decimal("value_text").alias("discharge"),
                        "source_file", "line_no").where(F.col("ts").isNotNull())


def merge_revisions(readings: DataFrame, keys: list[str], value: str, lo: float, hi: float) -> DataFrame:
    """Applies revised export files: within a file the last line per key and time counts; it is then
    dropped unless `lo < value < hi`; across files the greatest file name wins. An invalid value in a
    later file therefore never erases an earlier valid one."""
    per_file = keep_first(readings, [*keys, "ts", "source_file"], ["line_no"], last=True)
    valid = per_file.where((F.col(value) > F.lit(lo)) & (F.col(value) < F.lit(hi)))
    return keep_first(valid.drop("line_no"), [*keys, "ts"], ["source_file"], last=True)


def pump_readings(log: DataFrame, on_grid: bool = True) -> DataFrame:
    """Pump log to `(pump_code, ts, flow, quality)`: parsable times, on 10-minute marks (seconds
    ignored and kept), one row per pump and time (the smallest log id)."""
    d = log.select("log_id", "pump_code", parse_timestamp(F.col("logged_at"), "yyyy-MM-dd HH:mm:ss").alias("ts"),
                   F.col("flow_m3s").alias("flow"), "quality").where(F.col("ts").isNotNull())
    if on_grid:
        d = filter_on_grid(d, "ts", 10)
    return keep_first(d, ["pump_code", "ts"], ["log_id"]).drop("log_id")


def weather_readings(hourly: DataFrame) -> DataFrame:
    """Hourly weather rows to `(stn, ts, dd, fh, t, rh)` as doubles; hour-ending 1-24 becomes the
    hour's start (24 is 23:00 of the same day); rows with an impossible date are dropped."""
    ts = hour_ending_timestamp(F.col("yyyymmdd"), F.col("hh"))
    return hourly.select("stn", ts.alias("ts"), *[F.col(c).cast("double").alias(c) for c in WEATHER_CHANNELS]
                         ).where(F.col("ts").isNotNull())


def level_readings(table: DataFrame, gauges: list[str] = LEVEL_GAUGES, on_grid: bool = True) -> DataFrame:
    """Level gauges to `(group_code, ts, gauges…)` with the -999 sentinel as NULL, optionally only
    readings on 10-minute marks (seconds ignored), one row per group and time (smallest reading id)."""
    d = table.select("reading_id", "group_code", F.col("measured_at").cast("timestamp_ntz").alias("ts"),
                     *[F.nullif(F.col(g), F.lit(LEVEL_SENTINEL)).alias(g) for g in gauges])
    if on_grid:
        d = filter_on_grid(d, "ts", 10)
    return keep_first(d, ["group_code", "ts"], ["reading_id"]).drop("reading_id")
