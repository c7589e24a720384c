"""Missing-value runs: gap reports, gap repair with a length limit, and cutting series at long gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.core import materialize
from brackish.operators.sequence import CHUNK, POS, chunk_window, fill_from_neighbours, running_sum


def gap_report(numbered: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
               min_size: int = 1, channel: str = "channel") -> DataFrame:
    """One row per maximal run of NULLs longer than `min_size` rows, per series and column:
    `(keys, channel, gap_start, gap_size)`.

    The columns are first unpivoted, so all of them are scanned in one pass with the column name as
    an extra key. A run is identified by the running count of valid values before it, so each run is
    one group of a grouped aggregate; no series is collected in one place.
    """
    keys = list(keys)
    long = numbered.unpivot([*keys, ts, POS, CHUNK], list(cols), channel, "_v")
    runs = running_sum(long, [*keys, channel], F.col("_v").isNotNull().cast("long"), "_run")
    gaps = (runs.where(F.col("_v").isNull())
            .groupBy(*keys, channel, "_run")
            .agg(F.min(ts).alias("gap_start"), F.count(F.lit(1)).alias("gap_size"))
            .where(F.col("gap_size") > min_size))
    return gaps.select(*keys, channel, "gap_start", "gap_size")


def run_lengths(prefix: str, n_rows: Column) -> tuple[Column, Column]:
    """From the neighbour columns of `fill_from_neighbours`, the length of the NULL run a row is in,
    and whether the run touches the series start or end; valid rows give 0."""
    p0, p1 = F.col(f"{prefix}__prev_pos"), F.col(f"{prefix}__next_pos")
    length = (F.when(p0.isNotNull() & p1.isNotNull(), p1 - p0 - 1)
              .when(p0.isNull() & p1.isNotNull(), p1)
              .when(p0.isNotNull() & p1.isNull(), n_rows - 1 - p0)
              .otherwise(n_rows))
    return length, p0.isNull() | p1.isNull()


def interpolate_expr(c: str, limit: int | None, n_rows: Column) -> Column:
    """Linear fill by position; leading NULLs stay; trailing NULLs take the last value; with `limit`
    only runs of at most `limit` rows are filled."""
    p0, v0, p1, v1 = (F.col(f"{c}__prev_pos"), F.col(f"{c}__prev"), F.col(f"{c}__next_pos"), F.col(f"{c}__next"))
    pos = F.col(POS)
    inner_ok, tail_ok = p0.isNotNull() & p1.isNotNull(), p0.isNotNull() & p1.isNull()
    if limit is not None:
        inner_ok = inner_ok & ((p1 - p0 - 1) <= limit)
        tail_ok = tail_ok & ((n_rows - 1 - p0) <= limit)
    return (F.when(F.col(c).isNotNull(), F.col(c))
            .when(inner_ok, v0 + (v1 - v0) * (pos - p0) / (p1 - p0))
            .when(tail_ok, v0))


def repair_and_segment(numbered: DataFrame, keys: Sequence[str], ref: str, limit: int,
                       others: Sequence[str] = (), min_removed_run: int = 2) -> DataFrame:
    """Fills NULL runs of at most `limit` rows in `ref` (other columns without limit), then removes
    every run of `min_removed_run` or more rows where `ref` is still NULL and numbers the stretches
    between removed runs as segments 0, 1, ... (`segment_id`). Needs the series length in `_n`.

    A removed run's last row, or the series' first row if it stays, tells that a segment starts. These are counted
    within chunks, written with the rows, and completed by each chunk's total."""
    keys, cols, n, pos = list(keys), [ref, *others], F.col("_n"), F.col(POS)
    d = fill_from_neighbours(numbered, keys, cols)
    length, _ = run_lengths(ref, n)
    filled = interpolate_expr(ref, limit, n)
    removed = filled.isNull() & (length >= min_removed_run)
    starts = (removed & (F.col(f"{ref}__next_pos") == pos + 1)) | (~removed & (pos == 0))
    d = d.withColumns({"_removed": removed, "_starts": F.coalesce(starts, F.lit(False)).cast("int"), **{c: filled if c == ref else interpolate_expr(c, None, n) for c in cols}})
    d = d.drop(*[f"{c}__{s}" for c in cols for s in ("prev_pos", "prev", "next_pos", "next")])
    d = materialize(d.withColumn("_seg", F.sum("_starts").over(chunk_window(keys).rowsBetween(Window.unboundedPreceding, 0))), "segment-rows")
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals = d.groupBy(*keys, CHUNK).agg(F.max("_seg").alias("_t"))
    earlier = materialize(totals.select(*keys, CHUNK, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_earlier")), "segment-starts")
    return (d.where(~F.col("_removed")).join(earlier, [*keys, CHUNK])
            .withColumn("segment_id", (F.col("_seg") + F.col("_earlier") - 1).cast("long"))
            .drop("_removed", "_starts", "_seg", "_earlier"))


def keep_position_columns(df: DataFrame) -> list[str]:
    return [POS, CHUNK]
