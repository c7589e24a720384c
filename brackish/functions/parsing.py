"""Column functions that turn exported text into typed values.

Every parser is total: malformed text becomes NULL, never an error, so one bad line cannot fail a job
in ANSI mode. Wall-clock times are built from their parts as TIMESTAMP_NTZ, so no session time zone
or daylight-saving rule ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal after the decimal comma has become a point: "-0.4", "12", "3.".
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_decimal(text: Column | str, decimal_mark: str = ",") -> Column:
    """Decimal-comma text to DOUBLE; anything that is not a plain signed decimal becomes NULL.

    Thousands separators ("1.234,5"), "NaN", "---" and empty text are all NULL.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    if decimal_mark != ".":
        t = F.translate(t, decimal_mark, ".")
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def parse_wallclock(text: Column, pattern: str, fields: dict[str, tuple[int, int]]) -> Column:
    """Parses fixed-width wall-clock text: one anchored regex checks the shape, then each field is
    cut out by position (`fields` maps y, M, d, H, m, s to 1-based start and length).

    Missing fields default to 0. Impossible dates (Feb 30, hour 25) give NULL.
    """
    def part(letter: str) -> Column:
        if letter not in fields:
            return F.lit(0)
        start, length = fields[letter]
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(part("y"), part("M"), part("d"), part("H"), part("m"),
                                  part("s").cast("decimal(8,6)"))
    return F.when(text.rlike(pattern), ts)


def parse_date_time(date_text: Column, time_text: Column, date_format: str, time_format: str) -> Column:
    """Joins date and time text and parses them with formats such as `yyyy-MM-dd` and `HH:mm`."""
    fmt = f"{date_format} {time_format}"
    pattern, fields = _format_regex(fmt)
    return parse_wallclock(F.concat_ws(" ", date_text, time_text), pattern, fields)


def parse_timestamp(text: Column, fmt: str) -> Column:
    """Parses text such as `2024-08-14 02:40:00` with a format such as `yyyy-MM-dd HH:mm:ss`."""
    pattern, fields = _format_regex(fmt)
    return parse_wallclock(text, pattern, fields)


_FIELDS = {"yyyy": ("y", "[0-9]{4}"), "MM": ("M", "[0-9]{2}"), "dd": ("d", "[0-9]{2}"),
           "HH": ("H", "[0-9]{2}"), "mm": ("m", "[0-9]{2}"), "ss": ("s", "[0-9]{2}")}


def _format_regex(fmt: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Turns a fixed-width datetime format into an anchored regex and the position of each field."""
    pattern, fields, i = "^", {}, 0
    while i < len(fmt):
        for token, (letter, group) in _FIELDS.items():
            if fmt.startswith(token, i):
                pattern += group
                fields[letter] = (i + 1, len(token))
                i += len(token)
                break
        else:
            ch = fmt[i]
            pattern += "\\" + ch if not ch.isalnum() else ch
            i += 1
    return pattern + "$", fields


def hour_ending_timestamp(yyyymmdd: Column, hour_ending: Column) -> Column:
    """`YYYYMMDD` and an hour-ending number 1-24 become the start of that hour: hour 24 is 23:00."""
    d = yyyymmdd.cast("int")
    return F.try_make_timestamp_ntz(
        (d / 10000).cast("int"), ((d / 100).cast("int") % 100), d % 100,
        hour_ending.cast("int") - 1, F.lit(0), F.lit(0).cast("decimal(8,6)"),
    )


def clean_export_text(text: Column) -> Column:
    """Replaces the literal double quotes of a quoted export by spaces and trims the result."""
    return F.trim(F.translate(text, '"', " "))


def month_label(ts: Column) -> Column:
    """English three-letter month name (Jan..Dec)."""
    return F.date_format(ts, "MMM")
