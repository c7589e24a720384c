"""Sampling steps and regular time grids: step inference, gridding, binned and time-weighted resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.core import chunk_rows as _chunk_rows
from brackish.functions.timefn import add_seconds, array_gcd, floor_time
from brackish.operators.sequence import CHUNK, POS, fill_from_neighbours, number_rows, windowed

# Grid marks are generated in blocks of this many steps, so one long series never becomes one huge
# array in one task.
MARK_BLOCK = 4096


def step_table(numbered: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Per series: sorted distinct positive minute steps between consecutive rows and their GCD.

    Also returns the first and last timestamp and the row count. Steps count whole minutes of the full
    duration, days included.
    """
    keys = list(keys)

    def build(w):
        return [F.timestamp_diff("SECOND", F.lag(ts, 1).over(w), F.col(ts)).alias("_step_s")]

    steps = windowed(numbered.select(*keys, ts, POS, CHUNK), keys, build, before=1)
    minutes = F.floor(F.col("_step_s") / 60).cast("long")
    per = steps.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.when(minutes > 0, minutes))).alias("steps"),
        F.collect_set(F.when(F.col("_step_s") > 0, F.col("_step_s"))).alias("_steps_s"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), F.count(F.lit(1)).alias("n_rows"))
    # The set of distinct steps is small for a sampled series (a few values), whatever its length.
    return (per.withColumn("step_minutes", array_gcd(F.col("steps")))
            .withColumn("step_seconds_gcd", array_gcd(F.col("_steps_s").cast("array<bigint>")))
            .drop("_steps_s"))


def grid_marks(bounds: DataFrame, keys: Sequence[str], start: str, end: str, step_seconds: int,
               ts: str = "ts") -> DataFrame:
    """Every mark `start + k*step <= end` per series, as `(keys, ts, _pos)` with `_pos = k`.

    Marks are made in blocks of `MARK_BLOCK` steps; blocks are spread over tasks before they expand.
    """
    keys = list(keys)
    last = F.floor(F.timestamp_diff("SECOND", F.col(start), F.col(end)) / F.lit(step_seconds))
    b = (bounds.select(*keys, F.col(start).alias("_start"), last.cast("long").alias("_last"))
         .where(F.col("_last") >= 0)
         .withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.floor(F.col("_last") / MARK_BLOCK).cast("long"))))
         .repartition(*keys, "_blk"))
    k = F.explode(F.sequence(F.col("_blk") * MARK_BLOCK,
                             F.least((F.col("_blk") + 1) * MARK_BLOCK - 1, F.col("_last"))))
    marks = b.select(*keys, "_start", k.alias(POS))
    return marks.select(*keys, add_seconds(F.col("_start"), F.col(POS) * step_seconds).alias(ts), POS)


def regularize_grid(numbered: DataFrame, keys: Sequence[str], ts: str, *, step_minutes: int = 10,
                    force: bool = False, steps: DataFrame | None = None,
                    carry: Sequence[str] = ()) -> DataFrame:
    """Adds all-NULL rows at missing marks of a grid anchored at each series' first timestamp.

    A series is gridded only when the GCD of its steps equals `step_minutes` (or always with `force`);
    other series pass through unchanged. Columns in `carry` are constant per series and are copied
    into added rows. Returns the rows with a new exact `_pos`/`_chunk` and `_added` marking new rows.
    """
    keys = list(keys)
    spark = numbered.sparkSession
    c_rows = _chunk_rows(spark)
    steps = steps if steps is not None else step_table(numbered, keys, ts)
    gridded = F.lit(True) if force else (F.col("step_minutes") == step_minutes)
    step_s = step_minutes * 60
    # Rows of a series all sit on its grid when every step is a whole number of grid steps; only
    # then does a row's grid index give its position directly.
    aligned = F.coalesce(F.col("step_seconds_gcd") % step_s == 0, F.lit(True))
    bounds = steps.select(*keys, "first_ts", "last_ts", gridded.alias("_gridded"), aligned.alias("_aligned"))
    marks = grid_marks(bounds.where("_gridded"), keys, "first_ts", "last_ts", step_s, ts)
    missing = marks.join(numbered.select(*keys, ts), [*keys, ts], "left_anti")
    if carry:
        consts = numbered.groupBy(*keys).agg(*[F.min(c).alias(c) for c in carry])
        missing = missing.join(consts, keys, "left")
    other = [c for c in numbered.columns if c not in keys and c not in (ts, POS, CHUNK, *carry)]
    added = missing.select(*keys, ts, POS, *carry,
                           *[F.lit(None).cast(numbered.schema[c].dataType).alias(c) for c in other],
                           F.lit(True).alias("_added"))
    pos = F.when(F.col("_gridded"), F.floor(F.timestamp_diff("SECOND", F.col("first_ts"), F.col(ts)) / step_s)
                 ).otherwise(F.col(POS)).cast("long")
    kept = (numbered.join(bounds, keys, "left").withColumn(POS, pos)
            .select(*keys, ts, POS, *carry, *other, F.lit(False).alias("_added"), "_aligned"))
    added = added.join(bounds.select(*keys, "_aligned"), keys, "left")
    out = kept.unionByName(added)
    exact = out.where(F.col("_aligned")).withColumn(CHUNK, F.floor(F.col(POS) / F.lit(c_rows)).cast("long"))
    # Series with readings between grid marks are numbered again in time order.
    shifted = number_rows(out.where(~F.col("_aligned")).drop(POS), keys, ts)
    return exact.unionByName(shifted).drop("_aligned")


def resample_mean(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str], step_seconds: int,
                  out_ts: str = "ts", fill_grid: bool = True) -> DataFrame:
    """Mean of non-NULL values per left-closed bin of `step_seconds`; with `fill_grid`, every bin from
    the first to the last occupied one is a row (empty bins NULL). Returns a numbered series."""
    keys = list(keys)
    binned = df.groupBy(*keys, floor_time(F.col(ts), step_seconds).alias(out_ts)).agg(
        *[F.avg(c).alias(c) for c in cols])
    if not fill_grid:
        return number_rows(binned, keys, out_ts)
    bounds = binned.groupBy(*keys).agg(F.min(out_ts).alias("_lo"), F.max(out_ts).alias("_hi"))
    marks = grid_marks(bounds, keys, "_lo", "_hi", step_seconds, out_ts)
    c_rows = _chunk_rows(df.sparkSession)
    # Marks grow out of one row per series, so Spark takes them for a table small enough to send to every task.
    return (marks.hint("merge").join(binned, [*keys, out_ts], "left")
            .withColumn(CHUNK, F.floor(F.col(POS) / F.lit(c_rows)).cast("long")))


def interpolate_by_row(numbered: DataFrame, keys: Sequence[str], cols: Sequence[str],
                       limit: int | None = None, n_rows: str | None = None,
                       fill_tail: bool = True) -> DataFrame:
    """Linear fill by row position between the bounding valid values of each NULL run.

    Leading NULLs stay. Trailing NULLs take the last value (unless `fill_tail` is off). With `limit`,
    only runs of at most `limit` rows are filled (a trailing run counts up to the last row, which
    needs `n_rows`, the series length column); longer runs stay wholly NULL. Valid values never change.
    """
    d = fill_from_neighbours(numbered, keys, cols)
    pos = F.col(POS)
    new = {}
    for c in cols:
        p0, v0, p1, v1 = (F.col(f"{c}__prev_pos"), F.col(f"{c}__prev"),
                          F.col(f"{c}__next_pos"), F.col(f"{c}__next"))
        inner = v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
        inner_ok = p0.isNotNull() & p1.isNotNull()
        tail_ok = p0.isNotNull() & p1.isNull() & F.lit(fill_tail)
        if limit is not None:
            inner_ok = inner_ok & ((p1 - p0 - 1) <= limit)
            if fill_tail:
                tail_ok = tail_ok & ((F.col(n_rows) - 1 - p0) <= limit)
        new[c] = F.when(F.col(c).isNotNull(), F.col(c)).when(inner_ok, inner).when(tail_ok, v0)
    drop = [f"{c}__{s}" for c in cols for s in ("prev_pos", "prev", "next_pos", "next")]
    return d.withColumns(new).drop(*drop)


def resample_timeweighted(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str],
                          step_seconds: int = 600, out_ts: str = "ts") -> DataFrame:
    """Samples irregular readings on a grid by time-weighted linear interpolation.

    Grid points run every `step_seconds` from each series' first reading floored to the step until
    its last reading. A point takes a valid reading at that exact time, else the straight line
    between the last valid reading before and the first after it; NULL outside the observed span.
    """
    keys = list(keys)
    bounds = df.groupBy(*keys).agg(floor_time(F.min(ts), step_seconds).alias("_lo"), F.max(ts).alias("_hi"))
    marks = grid_marks(bounds, keys, "_lo", "_hi", step_seconds, "_t").drop(POS)
    readings = df.select(*keys, F.col(ts).alias("_t"), *cols, F.lit(1).alias("_grid"))
    points = marks.select(*keys, "_t", *[F.lit(None).cast("double").alias(c) for c in cols],
                          F.lit(2).alias("_grid"))
    both = number_rows(readings.unionByName(points), keys, "_t", order=["_t", "_grid"])
    filled = fill_from_neighbours(both, keys, cols, also="_t")
    t = F.col("_t")
    out = {}
    for c in cols:
        t0, v0, t1, v1 = (F.col(f"{c}__prev__t"), F.col(f"{c}__prev"), F.col(f"{c}__next__t"), F.col(f"{c}__next"))
        span = F.timestamp_diff("MICROSECOND", t0, t1)
        frac = F.timestamp_diff("MICROSECOND", t0, t) / span
        out[c] = F.when(t0 == t, v0).when(t0.isNotNull() & t1.isNotNull(), v0 + (v1 - v0) * frac)
    return (filled.where(F.col("_grid") == 2)
            .select(*keys, t.alias(out_ts), *[e.alias(c) for c, e in out.items()]))


def first_valid_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(POS)
