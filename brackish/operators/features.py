"""Window features over numbered series: lags, differences, shifted rolling statistics, future
targets, on/off streaks and a time-based moving average.

Feature names carry their parameters, e.g. `conductivity_lag_3_start_1`,
`conductivity_diff_order_2_lag_6`, `conductivity_shifted_6_roll_12_func_std` and
`conductivity_(t+6)`.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.operators.sequence import CHUNK, POS, running_sum, windowed

ROLLING_FUNCS = ("mean", "min", "max", "sum", "std", "median", "range")

# The standard rolling grid of the feature tables: 7 functions x 6 shifts x 4 sizes (in rows).
STANDARD_SHIFTS = (0, 6, 66, 72, 138, 144)
STANDARD_SIZES = (6, 12, 72, 144)


def lag_name(c: str, i: int, start: int = 1) -> str:
    return f"{c}_lag_{i}_start_{start}"


def diff_name(c: str, order: int, lag: int) -> str:
    return f"{c}_diff_order_{order}_lag_{lag}"


def roll_name(c: str, shift: int, size: int, func: str) -> str:
    return f"{c}_shifted_{shift}_roll_{size}_func_{func}"


def target_name(c: str, step: int) -> str:
    return f"{c}_(t+{step})"


def diff_weights(order: int, lag: int) -> dict[int, int]:
    """Coefficients of (1-B)^(order-1) (1-B^lag) by power of B (rows back)."""
    poly = {0: 1, lag: -1}
    for _ in range(order - 1):
        nxt: dict[int, int] = {}
        for k, v in poly.items():
            nxt[k] = nxt.get(k, 0) + v
            nxt[k + 1] = nxt.get(k + 1, 0) - v
        poly = {k: v for k, v in nxt.items() if v != 0}
    return poly


def lag_exprs(c: str, w: Window, lags: Iterable[int], start: int = 1) -> list[Column]:
    return [F.lag(c, i).over(w).alias(lag_name(c, i, start)) for i in lags]


def diff_expr(c: str, w: Window, order: int, lag: int) -> Column:
    """One lag-`lag` difference followed by `order - 1` lag-1 differences; NULL if any term is."""
    total = None
    for back, coef in sorted(diff_weights(order, lag).items()):
        term = (F.col(c) if back == 0 else F.lag(c, back).over(w)) * F.lit(float(coef))
        total = term if total is None else total + term
    return total.alias(diff_name(c, order, lag))


def diff_reach(order: int, lag: int) -> int:
    return lag + order - 1


# What each rolling function is made from, per frame.
FRAME_PARTS = {"mean": ("sum",), "min": ("min",), "max": ("max",), "sum": ("sum",), "std": ("std", "sum"), "median": ("median",), "range": ("min", "max")}
JOINED_PARTS = ("sum", "std", "min", "max")


def _frame_part(c: str, part: str, fr: Window, n: int) -> Column:
    """One aggregate of the frames that have `n` valid values, NULL for others."""
    full = F.count(c).over(fr) == n
    if part == "median":
        # Sorting the few values of a frame is faster than `percentile`, which counts each distinct one.
        ordered, half = F.sort_array(F.collect_list(c).over(fr)), F.when(full, F.lit(0.5))
        return half * F.get(ordered, F.lit((n - 1) // 2)) + half * F.get(ordered, F.lit(n // 2))
    return F.when(full, {"sum": F.sum, "min": F.min, "max": F.max, "std": F.stddev_samp}[part](c).over(fr))


def _joined_part(part: str, name: Callable[[str], str], w: Window, m: int, k: int) -> Column:
    """The aggregate of a frame made of `k` frames of `m` rows, whose own aggregates are the columns `name(part)`."""
    def each(p):
        return [F.col(name(p)) if j == 0 else F.lag(name(p), j * m).over(w) for j in range(k)]

    values = each(part)
    if part == "sum":
        return sum(values[1:], values[0])
    if part in ("min", "max"):
        valid = F.lit(True)
        for v in values:
            valid = valid & v.isNotNull()
        return F.when(valid, (F.least if part == "min" else F.greatest)(*values))
    # Squares within the frames, and those of the frames' means as distances from the first one's: 0 for equal values.
    sums = each("sum")
    apart = [(s - sums[0]) / m for s in sums[1:]]
    between = sum((d * d for d in apart), F.lit(0.0)) - F.pow(sum(apart, F.lit(0.0)), F.lit(2.0)) / k
    return F.sqrt((sum((v * v for v in values), F.lit(0.0)) * (m - 1) + between * m) / (k * m - 1))


def rolling_plan(cols: Sequence[str], funcs: Sequence[str], shifts: Sequence[int], sizes: Sequence[int],
                 zipped: bool = False) -> list[tuple[str, str, int, int]]:
    """(column, func, shift, size) for the full product, or for zipped lists of equal length."""
    if zipped:
        if not (len(funcs) == len(shifts) == len(sizes)):
            raise ValueError("zipped rolling arguments must have equal lengths")
        combos = list(zip(funcs, shifts, sizes))
    else:
        combos = list(itertools.product(funcs, shifts, sizes))
    return [(c, f, s, n) for c in cols for f, s, n in combos]


def rolling_builders(plan: Sequence[tuple[str, str, int, int]]
                     ) -> tuple[Callable[[Window], list[Column]], list[Callable[[Window], list[Column]]], list[str], int]:
    """Window steps for a rolling grid: first the aggregates of short frames, then those of frames that are multiples of
    them from theirs, so that no row is visited again for each size, and last the lags for every shift. Returns (build,
    later steps, scratch column names, rows of look-back)."""
    for _, f, _, _ in plan:
        if f not in FRAME_PARTS:
            raise ValueError(f"unknown rolling function {f!r}")
    sizes = {(c, n) for c, _, _, n in plan}
    parts = {u: {p for c, f, _, n in plan if (c, n) == u for p in FRAME_PARTS[f]} for u in sizes}
    made_of, steps = {}, {}
    for c, n in sorted(sizes, reverse=True):
        shorter = [m for d, m in sizes if d == c and 1 < m < n and n % m == 0]
        if shorter:
            made_of[c, n] = max(shorter)
            parts[c, max(shorter)] |= parts[c, n].intersection(JOINED_PARTS)
    for c, n in sorted(sizes):
        for p in sorted(parts[c, n]):
            joined = (c, n) in made_of and p in JOINED_PARTS
            steps[c, n, p] = steps[c, made_of[c, n], p] + 1 if joined else 0

    def scratch_name(c, n, p):
        return f"__roll_{c}_{p}_{n}"

    def build(w):
        return [_frame_part(c, p, w.rowsBetween(-(n - 1), 0), n).alias(scratch_name(c, n, p)) for (c, n, p), step in steps.items() if step == 0]

    def join_step(i):
        def join(w):
            return [_joined_part(p, lambda part, c=c, m=made_of[c, n]: scratch_name(c, m, part), w, made_of[c, n], n // made_of[c, n]).alias(scratch_name(c, n, p))
                    for (c, n, p), step in steps.items() if step == i]
        return join

    def shifted(w):
        out = []
        for c, f, s, n in plan:
            def at(p):
                return F.col(scratch_name(c, n, p)) if s == 0 else F.lag(scratch_name(c, n, p), s).over(w)

            e = at("sum") / n if f == "mean" else at("max") - at("min") if f == "range" else at(f)
            out.append(e.alias(roll_name(c, s, n, f)))
        return out

    reach = max(s + n - 1 for _, _, s, n in plan)
    return build, [*(join_step(i) for i in range(1, max(steps.values()) + 1)), shifted], [scratch_name(*u) for u in steps], reach


def add_rolling(df: DataFrame, keys: Sequence[str], plan: Sequence[tuple[str, str, int, int]]) -> DataFrame:
    """Adds shifted rolling statistics: frame of `size` rows ending `shift` rows back (shift 0
    includes the row); NULL unless every frame row exists and is valid."""
    build, then, scratch, reach = rolling_builders(plan)
    return windowed(df, keys, build, before=reach, then=then, scratch=scratch)


def target_exprs(c: str, w: Window, steps: int, stride: int = 1) -> list[Column]:
    return [F.lead(c, i * stride).over(w).alias(target_name(c, i * stride)) for i in range(1, steps + 1)]


def feature_table(df: DataFrame, keys: Sequence[str], *, lags: dict[str, Sequence[int]] | None = None,
                  diffs: dict[str, Sequence[tuple[int, int]]] | None = None,
                  rolling: Sequence[tuple[str, str, int, int]] = (),
                  targets: dict[str, tuple[int, int]] | None = None,
                  extra: Callable[[Window], list[Column]] | None = None) -> DataFrame:
    """All window features of a numbered series in one chunked window pass.

    `lags` maps a column to its lags; `diffs` to (order, lag) pairs; `rolling` is a rolling plan;
    `targets` maps a column to (steps, stride). Every feature reads only earlier rows, except the
    targets, which read later rows by design.
    """
    lags, diffs, targets = lags or {}, diffs or {}, targets or {}
    build_r, then_r, scratch, reach_r = rolling_builders(rolling) if rolling else (None, [], [], 0)
    before = max([reach_r, 0] + [max(v) for v in lags.values() if v]
                 + [diff_reach(o, l) for v in diffs.values() for o, l in v])
    after = max([0] + [s * st for s, st in targets.values()])

    def build(w):
        out = []
        for c, ls in lags.items():
            out += lag_exprs(c, w, ls)
        for c, pairs in diffs.items():
            out += [diff_expr(c, w, o, l) for o, l in pairs]
        for c, (steps, stride) in targets.items():
            out += target_exprs(c, w, steps, stride)
        if extra is not None:
            out += extra(w)
        if build_r is not None:
            out += build_r(w)
        return out

    return windowed(df, keys, build, before=before, after=after, then=then_r, scratch=scratch)


def streak_counts(numbered: DataFrame, keys: Sequence[str], flow: str = "flow") -> DataFrame:
    """`is_active` (flow > 0, NULL counts as off) and the 1-based position within the current on or
    off streak (`count_on`, `count_off`; 0 in the other state), plus `_streak`, a streak number."""
    keys = list(keys)
    d = numbered.withColumn("is_active", F.when(F.col(flow) > 0, 1).otherwise(0))

    def build(w):
        prev = F.lag("is_active", 1).over(w)
        return [(prev.isNull() | (prev != F.col("is_active"))).cast("long").alias("_change")]

    d = windowed(d, keys, build, before=1)
    d = running_sum(d, keys, F.col("_change"), "_streak")
    # Position within the streak = position - first position of the streak + 1.
    starts = d.where(F.col("_change") == 1).select(*keys, "_streak", F.col(POS).alias("_start"))
    d = d.join(starts, [*keys, "_streak"], "left")
    run_pos = (F.col(POS) - F.col("_start") + 1).cast("int")
    return d.withColumns({
        "count_on": F.when(F.col("is_active") == 1, run_pos).otherwise(0),
        "count_off": F.when(F.col("is_active") == 0, run_pos).otherwise(0),
    }).drop("_change", "_start")


def chunk_columns() -> list[str]:
    return [POS, CHUNK]
