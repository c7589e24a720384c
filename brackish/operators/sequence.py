"""Ordered scans over long series without putting a whole series in one task.

A plain `Window.partitionBy(series)` sends every row of a series to one task; one hot probe holding a
third of the data would then be a single straggler. Instead every series is numbered and cut into
fixed-size chunks of rows:

* `number_rows` gives each row its exact 0-based position `_pos` in its series. Rows are first
  grouped into coarse time blocks; block sizes are counted (a small table), turned into offsets with
  a window over the blocks, and joined back, so no task sorts more than one block.
* `_chunk = _pos // chunk_rows` is the unit of work. `windowed` copies the few rows a bounded frame
  needs from the neighbouring chunks (the halo), evaluates the window per `(series, _chunk)` and
  keeps each row once, in its home chunk.
* Unbounded scans (last valid value, next valid value, running sums) run inside each chunk and are
  completed with the carry from earlier or later chunks, computed on a per-chunk summary table whose
  size is the row count divided by the chunk size.

Every operator here is exact: results equal those of one window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.core import block_seconds as _block_seconds
from brackish.core import chunk_rows as _chunk_rows
from brackish.core import materialize
from brackish.functions.timefn import epoch_seconds

POS = "_pos"
CHUNK = "_chunk"
_HOME = "_home"


def number_rows(df: DataFrame, keys: Sequence[str], ts: str, *, order: Sequence[str] | None = None,
                chunk_rows: int | None = None, block_seconds: int | None = None) -> DataFrame:
    """Adds `_pos` (0-based position of the row within its series, ordered by `ts`) and `_chunk`.

    `order` (default `[ts]`, which must then be unique per series) breaks ties; it must start with
    `ts`. The per-block counts table has one row per series and time block.
    """
    spark = df.sparkSession
    c_rows = chunk_rows or _chunk_rows(spark)
    b_secs = block_seconds or _block_seconds(spark)
    keys = list(keys)
    block = "_block"
    d = df.withColumn(block, F.floor(epoch_seconds(F.col(ts)) / F.lit(b_secs)))
    counts = d.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(*keys, block).orderBy(*(order or [ts]))
    # Rows are dealt by key and block for their order anyway. Offsets grow with the series, so they are dealt the same way and not sent to every task.
    d = d.join(offsets.hint("shuffle_hash"), [*keys, block]).withColumn(
        POS, (F.col("_off") + F.row_number().over(in_block) - 1).cast("long"))
    return d.drop(block, "_off").withColumn(CHUNK, F.floor(F.col(POS) / F.lit(c_rows)).cast("long"))


def chunk_window(keys: Sequence[str]) -> Window:
    """The window of one chunk of one series, ordered by position; frames are added by callers."""
    return Window.partitionBy(*keys, CHUNK).orderBy(POS)


def windowed(df: DataFrame, keys: Sequence[str], build: Callable[[Window], list[Column]], *,
             before: int, after: int = 0, chunk_rows: int | None = None,
             then: Sequence[Callable[[Window], list[Column]]] = (), scratch: Sequence[str] = ()) -> DataFrame:
    """Adds the columns `build(w)` returns, where `w` orders each series by position.

    Frames built on `w` may reach at most `before` rows back and `after` rows ahead, counting any
    later steps: each function of `then` may read the columns made before it (e.g. lag a rolling aggregate); the
    columns named in `scratch` are dropped at the end. `df` must come from `number_rows` with the same
    chunk size. The output has the input rows and columns plus the new ones.
    """
    c_rows = chunk_rows or _chunk_rows(df.sparkSession)
    keys = list(keys)
    pos = F.col(POS)
    lo = F.greatest(F.floor((pos - F.lit(after)) / F.lit(c_rows)), F.lit(0))
    hi = F.floor((pos + F.lit(before)) / F.lit(c_rows))
    if before == 0 and after == 0:
        spread = df.withColumn(_HOME, F.lit(True))
    else:
        spread = (df.withColumn("_copy", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
                  .withColumn(_HOME, F.col("_copy") == F.col(CHUNK))
                  .drop(CHUNK).withColumnRenamed("_copy", CHUNK))
    w = chunk_window(keys)
    out = spread.select("*", *build(w))
    for step in then:
        out = out.select("*", *step(w))
    return out.where(F.col(_HOME)).drop(_HOME, *scratch)


def _summary_carry(df: DataFrame, keys: list[str], summaries: dict[str, Column],
                   carry: Callable[[str, Window], Column], descending: bool) -> DataFrame:
    """Per chunk summary, then for each chunk the carry over all earlier (or later) chunks."""
    per_chunk = df.groupBy(*keys, CHUNK).agg(*[c.alias(n) for n, c in summaries.items()])
    order = F.col(CHUNK).desc() if descending else F.col(CHUNK)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(*keys, CHUNK, *[carry(n, w).alias(f"{n}_carry") for n in summaries])


def fill_from_neighbours(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                         also: str | None = None) -> DataFrame:
    """For each column `c` adds the last valid `(position, value)` at or before each row and the
    first valid one at or after it: `c__prev_pos`, `c__prev`, `c__next_pos`, `c__next`.

    With `also`, that column's value on those rows is added too (`c__prev_<also>`, `c__next_<also>`).
    These are the bounds of linear interpolation and of forward and backward fills.
    """
    keys = list(keys)
    w = chunk_window(keys)
    past = w.rowsBetween(Window.unboundedPreceding, 0)
    future = Window.partitionBy(*keys, CHUNK).orderBy(F.col(POS).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    exprs, summaries = [], {}
    for c in cols:
        fields = [F.col(POS).alias("p"), F.col(c).alias("v")] + ([F.col(also).alias("a")] if also else [])
        valid = F.when(F.col(c).isNotNull(), F.struct(*fields))
        exprs += [F.last(valid, ignorenulls=True).over(past).alias(f"{c}__in_prev"),
                  F.last(valid, ignorenulls=True).over(future).alias(f"{c}__in_next")]
        summaries[f"{c}__last"] = F.max(valid)
        summaries[f"{c}__first"] = F.min(valid)
    # Dealt before the pairs of position and value are made, as these would be shuffled too.
    d = df.repartition(*keys, CHUNK).select("*", *exprs)

    lasts = {n: s for n, s in summaries.items() if n.endswith("__last")}
    firsts = {n: s for n, s in summaries.items() if n.endswith("__first")}

    def carry(n, wc):
        return F.last(F.col(n), ignorenulls=True).over(wc)

    back = _summary_carry(df, keys, lasts, carry, descending=False)
    ahead = _summary_carry(df, keys, firsts, carry, descending=True)
    d = d.join(back, [*keys, CHUNK], "left").join(ahead, [*keys, CHUNK], "left")
    out = []
    for c in cols:
        prev = F.coalesce(F.col(f"{c}__in_prev"), F.col(f"{c}__last_carry"))
        nxt = F.coalesce(F.col(f"{c}__in_next"), F.col(f"{c}__first_carry"))
        out += [prev["p"].alias(f"{c}__prev_pos"), prev["v"].alias(f"{c}__prev"),
                nxt["p"].alias(f"{c}__next_pos"), nxt["v"].alias(f"{c}__next")]
        if also:
            out += [prev["a"].alias(f"{c}__prev_{also}"), nxt["a"].alias(f"{c}__next_{also}")]
    drop = [f"{c}__{s}" for c in cols for s in ("in_prev", "in_next", "last_carry", "first_carry")]
    return d.select("*", *out).drop(*drop)


def running_sum(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds `name`, the running sum of `value` (NULL counts as 0) up to and including each row."""
    keys = list(keys)
    v = F.coalesce(value, F.lit(0))
    w = chunk_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    d = df.withColumn(f"{name}__in", F.sum(v).over(w))
    totals = df.groupBy(*keys, CHUNK).agg(F.sum(v).alias("_t"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, CHUNK, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias(f"{name}__carry"))
    return (d.join(carry, [*keys, CHUNK], "left")
            .withColumn(name, F.col(f"{name}__in") + F.col(f"{name}__carry"))
            .drop(f"{name}__in", f"{name}__carry"))


def series_length(df: DataFrame, keys: Sequence[str], name: str = "_n") -> DataFrame:
    """Adds the number of rows of each series: a grouped count, written so that Spark knows how few rows it has, and joined back."""
    keys = list(keys)
    counts = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), "series-lengths")
    return df.join(counts, keys, "left")


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(POS, CHUNK)


def windowed_by_time(df: DataFrame, keys: Sequence[str], ts: str, build: Callable[[Window], list[Column]], *,
                     span_seconds: int, block_seconds: int | None = None) -> DataFrame:
    """Adds the columns `build(w)` returns, where `w` orders each series by `_epoch_us` (microseconds
    of `ts`) so that time frames can be written as `w.rangeBetween(-span, 0)`.

    Frames may reach at most `span_seconds` back in time. Each series is cut into time blocks; every
    row is also copied into the later blocks whose frames can reach it, so each block is evaluated on
    its own and a long series is spread over many tasks. Each row is kept once, in its home block.
    """
    b_secs = block_seconds or _block_seconds(df.sparkSession)
    keys = list(keys)
    e = epoch_seconds(F.col(ts))
    home = F.floor(e / F.lit(b_secs)).cast("long")
    last = F.floor((e + F.lit(span_seconds)) / F.lit(b_secs)).cast("long")
    spread = (df.withColumn("_epoch_us", F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                                           F.col(ts)))
              .withColumn("_tblock", F.explode(F.sequence(home, last)))
              .withColumn(_HOME, F.col("_tblock") == home))
    w = Window.partitionBy(*keys, "_tblock").orderBy("_epoch_us")
    return spread.select("*", *build(w)).where(F.col(_HOME)).drop(_HOME, "_tblock", "_epoch_us")
