"""Probe sensor exports: line tables of tab-separated files with a date, a time and two channels.

Each line of an export file is one row of the line table (`source_file`, `line_no`, `probe_id`,
`station_code`, `datum`, `tijd`, `temperature_text`, `conductivity_text`). Every file ends with a
footer of summary lines that are not readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.functions.parsing import parse_date_time, parse_decimal

FOOTER_LINES = 5

# Valid ranges of the two probe channels as [low, high); None leaves a side open.
CONDUCTIVITY_RANGE = (0.0, 100.0)
TEMPERATURE_RANGE = (None, 100.0)


def flag_footer(lines: DataFrame, file_col: str = "source_file", line_col: str = "line_no",
                n: int = FOOTER_LINES, name: str = "is_footer") -> DataFrame:
    """Marks the `n` highest-numbered lines of every file.

    Line numbers count a file's lines from the top, so the footer is every line above the file's
    largest number minus `n`. The largest number is a grouped `max` (combined map-side), so no task
    has to sort or hold a whole file, however large one export is. It is written first, so that Spark
    knows how few rows it has and the lines stay where they are.
    """
    last = materialize(lines.groupBy(file_col).agg(F.max(line_col).alias("_last_line")), "last-lines")
    return (lines.join(last, file_col, "left")
            .withColumn(name, F.col(line_col) > F.col("_last_line") - F.lit(n))
            .drop("_last_line"))


def parse_probe_lines(lines: DataFrame) -> DataFrame:
    """Adds typed `ts`, `temperature_raw` and `conductivity_raw` (text parsed, before range masks)."""
    return lines.select(
        "*",
        parse_date_time(F.col("datum"), F.col("tijd"), "yyyy-MM-dd", "HH:mm").alias("ts"),
        parse_decimal("temperature_text").alias("temperature_raw"),
        parse_decimal("conductivity_text").alias("conductivity_raw"),
    )


def range_masked(parsed: DataFrame) -> DataFrame:
    """Adds `temperature` and `conductivity` with out-of-range readings nulled."""
    c_lo, c_hi = CONDUCTIVITY_RANGE
    _, t_hi = TEMPERATURE_RANGE
    cond, temp = F.col("conductivity_raw"), F.col("temperature_raw")
    return parsed.withColumns({
        "conductivity": F.when((cond >= c_lo) & (cond < c_hi), cond),
        "temperature": F.when(temp < t_hi, temp),
    })
