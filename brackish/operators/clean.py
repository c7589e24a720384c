"""Row-level cleaning: range and sentinel masks, grid and range filters, de-duplication, stuck-sensor masks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.operators.sequence import windowed


def in_range(c: Column, lo: float | None, hi: float | None) -> Column:
    """`lo <= c < hi`, with an open side where a bound is None."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return cond


def mask_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Nulls values outside `[lo, hi)` per column; rows stay."""
    return df.withColumns({c: F.when(in_range(F.col(c), lo, hi), F.col(c)) for c, (lo, hi) in bounds.items()})


def mask_sentinel(df: DataFrame, cols: Sequence[str], sentinel: float = -999.0) -> DataFrame:
    """Nulls values exactly equal to a missing-value sentinel."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel).cast(df.schema[c].dataType)) for c in cols})


def filter_valid_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keeps rows with `lo < col < hi`; NULL rows go."""
    return df.where((F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi)))


def filter_on_grid(df: DataFrame, ts: str, step_minutes: int = 10) -> DataFrame:
    """Keeps rows whose minute is a multiple of the step; seconds are ignored."""
    return df.where(F.minute(F.col(ts)) % step_minutes == 0)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with any NULL (or NaN) among `cols` (all columns by default)."""
    return df.dropna("any", subset=list(cols) if cols else None)


def keep_first(df: DataFrame, by: Sequence[str], order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per `by`: the row with the smallest (or, with `last`, largest) `order` tuple.

    Runs as a grouped `min`/`max` of a struct, so duplicates are combined map-side before the shuffle.
    `order` must break every tie.
    """
    by, order = list(by), list(order)
    rest = [c for c in df.columns if c not in by and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    pick = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*by).agg(pick.alias("_row"))
    return out.select(*[F.col(c) if c in by else F.col("_row")[c].alias(c) for c in df.columns])


def mask_repeats_expr(col: str, w: Window) -> Column:
    """NULL where the value equals the previous row's value; a comparison with NULL keeps it."""
    return F.when(F.col(col) == F.lag(col, 1).over(w), F.lit(None)).otherwise(F.col(col))


def mask_flatline_expr(col: str, w: Window, k: int, decimals: int = 5) -> Column:
    """NULL where the sample std of the current and `k` previous values rounds to 0 and all are present."""
    fr = w.rowsBetween(-k, 0)
    flat = (F.count(col).over(fr) == k + 1) & (F.bround(F.stddev_samp(col).over(fr), decimals) == 0)
    return F.when(flat, F.lit(None)).otherwise(F.col(col))


def mask_repeats(df: DataFrame, keys: Sequence[str], cols: Sequence[str], threshold: int = 1) -> DataFrame:
    """Stuck-sensor mask on a numbered series: repeats (threshold 1) or flat windows (threshold k > 1)."""
    if threshold <= 0:
        return df
    names = {c: f"{c}__masked" for c in cols}

    def build(w):
        if threshold == 1:
            return [mask_repeats_expr(c, w).alias(n) for c, n in names.items()]
        return [mask_flatline_expr(c, w, threshold).alias(n) for c, n in names.items()]

    out = windowed(df, keys, build, before=threshold)
    return out.drop(*cols).withColumnsRenamed({n: c for c, n in names.items()}).select(*df.columns)
