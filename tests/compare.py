"""Compares a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(keys, key=lambda c: c.map(_sortable) if c.dtype == object else c).reset_index(drop=True)


def _sortable(v):
    """Arrays have no order of their own in pandas, so they are sorted as text."""
    return str(list(v)) if isinstance(v, (list, tuple, np.ndarray)) else v


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol: float = 1e-6,
                        atol: float = 1e-9) -> None:
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    got, want = _norm(got[list(want.columns)], keys), _norm(want, keys)
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    for c in want.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w) or pd.api.types.is_float_dtype(g):
            gv, wv = g.astype("float64").to_numpy(), w.astype("float64").to_numpy()
            both_nan = np.isnan(gv) & np.isnan(wv)
            close = np.isclose(gv, wv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"{c}: {len(bad)} differ, e.g. got {gv[bad[:3]]} want {wv[bad[:3]]} at {got.loc[bad[:3], keys].to_dict('records')}"
        else:
            gs, ws = g.astype(object).where(g.notna(), None), w.astype(object).where(w.notna(), None)
            bad = [i for i, (a, b) in enumerate(zip(gs, ws)) if not _same(a, b)]
            assert not bad, f"{c}: {len(bad)} differ, e.g. got {gs[bad[0]]!r} want {ws[bad[0]]!r} at {got.loc[bad[0], keys].to_dict()}"


def _same(a, b) -> bool:
    if isinstance(a, (list, tuple, np.ndarray)) and isinstance(b, (list, tuple, np.ndarray)):
        return list(a) == list(b)
    return a is None and b is None or bool(np.all(a == b))
