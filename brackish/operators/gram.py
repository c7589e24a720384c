"""Least-squares statistics from per-key Gram matrices.

Regressions, variance inflation and correlation all need only the count, the means and the centred
cross-product sums of the columns. Tasks add these up as matrices over their own rows and merge them,
so the data is never gathered per key; only the small p x p matrices, one row per key, reach the solvers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brackish.core import materialize
from brackish.operators.moments import vector_moments


def _m(c: str) -> str:
    return f"mean__{c}"


def _cp(a: str, b: str) -> str:
    return f"cp__{a}__{b}"


def centred_gram(df: DataFrame, keys: Sequence[str], xcols: Sequence[str], ycols: Sequence[str] = ()
                 ) -> DataFrame:
    """One row per key: `n`, the column means and the centred cross-product sums of x with x, x with
    y and each y with itself. The columns have no nulls; rows without a key are left out. The matrices are
    written, as some callers use them twice, and so that Spark knows how few they are."""
    keys, xcols, ycols = list(keys), list(xcols), list(ycols)
    cols = xcols + ycols
    rows = df.dropna(subset=keys).select(*keys, F.array(*[F.col(c).cast("double") for c in cols]).alias("_values"))
    found = materialize(vector_moments(rows, keys, "_values"), "moments")
    pairs = [(a, b) for i, a in enumerate(xcols) for b in xcols[i:]]
    pairs += [(a, y) for a in xcols for y in ycols] + [(y, y) for y in ycols]
    at = {c: i for i, c in enumerate(cols)}
    return found.select(*keys, "n", *[F.col("mean")[at[c]].alias(_m(c)) for c in cols],
                        *[F.col("cross")[at[a] * len(cols) + at[b]].alias(_cp(a, b)) for a, b in pairs])


def by_row(table: DataFrame, solve: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType) -> DataFrame:
    """Applies `solve` to a table with a row per key, many rows at a time: a wide row takes far longer to hand over alone."""
    return table.mapInPandas(lambda parts: map(solve, parts), schema)


def _matrix(row: pd.Series, xcols: list[str]) -> np.ndarray:
    p = len(xcols)
    m = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = row[_cp(xcols[i], xcols[j])]
    return m


def ols_coefficients(gram: DataFrame, keys: Sequence[str], xcols: Sequence[str], ycols: Sequence[str],
                     min_rows: int = 1) -> DataFrame:
    """Ordinary least squares with intercept per key and target, from `centred_gram`.

    Rank-deficient designs take the minimum-norm slope (pseudo-inverse of the centred Gram matrix);
    the intercept makes the fit pass through the means. Returns `(keys, target, intercept, coef)`.
    """
    keys, xcols, ycols = list(keys), list(xcols), list(ycols)
    schema = T.StructType([gram.schema[k] for k in keys] + [
        T.StructField("target", T.StringType()), T.StructField("intercept", T.DoubleType()),
        T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            if r["n"] < min_rows:
                continue
            sxx = _matrix(r, xcols)
            pinv = np.linalg.pinv(sxx, rcond=1e-12, hermitian=True)
            xbar = np.array([r[_m(c)] for c in xcols])
            for y in ycols:
                sxy = np.array([r[_cp(c, y)] for c in xcols])
                b = pinv @ sxy
                a = r[_m(y)] - float(xbar @ b)
                rows.append([r[k] for k in keys] + [y, float(a), [float(v) for v in b]])
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return by_row(gram, solve, schema)


def vif_from_gram(gram: pd.Series, xcols: list[str]) -> np.ndarray | None:
    """Diagonal of the inverse correlation matrix; None if a column is constant or R is singular."""
    s = _matrix(gram, xcols)
    d = np.sqrt(np.diag(s))
    if np.any(~np.isfinite(d)) or np.any(d <= 0):
        return None
    r = s / np.outer(d, d)
    if np.linalg.matrix_rank(r, tol=1e-10) < len(xcols):
        return None
    try:
        inv = np.linalg.inv(r)
    except np.linalg.LinAlgError:
        return None
    return np.diag(inv)


def vif_scores(gram: DataFrame, keys: Sequence[str], xcols: Sequence[str], threshold: float = 10.0) -> DataFrame:
    """VIF per key and feature (NULL for all features of a key whose correlation matrix is not
    invertible) and `keep = vif < threshold`."""
    keys, xcols = list(keys), list(xcols)
    schema = T.StructType([gram.schema[k] for k in keys] + [
        T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType()),
        T.StructField("keep", T.BooleanType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            v = vif_from_gram(r, xcols)
            for i, c in enumerate(xcols):
                vi = None if v is None else float(v[i])
                rows.append([r[k] for k in keys] + [c, vi, None if vi is None else vi < threshold])
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return by_row(gram, run, schema)


def vif_prune(gram: DataFrame, keys: Sequence[str], xcols: Sequence[str], threshold: float = 10.0) -> DataFrame:
    """Drops the feature with the largest VIF (ties: the later one) while it exceeds `threshold`
    and more than one feature remains; each round inverts a sub-matrix of the same Gram matrix.
    Returns the remaining features with their final VIF; keys whose VIF is undefined are absent."""
    keys, xcols = list(keys), list(xcols)
    schema = T.StructType([gram.schema[k] for k in keys] + [
        T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            current = list(xcols)
            while True:
                v = vif_from_gram(r, current)
                if v is None:
                    current = []
                    break
                top = float(np.max(v))
                if top <= threshold or len(current) <= 1:
                    break
                idx = max(i for i in range(len(current)) if v[i] == top)
                current.pop(idx)
            if current:
                rows += [[r[k] for k in keys] + [c, float(v[i])] for i, c in enumerate(current)]
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return by_row(gram, run, schema)
