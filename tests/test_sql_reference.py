"""Jobs against their reference SQL (DuckDB over the same raw tables) at the smallest scale."""

import os

import pytest

from brackish.plans import probes
from brackish.plans.sql import load_sql
from tests.compare import assert_frames_match, duckdb_result


def test_odd_tables_clean_series(spark, odd_dir):
    """The copy of the tables with nulls, repeated rows and repeated keys gives the same clean series."""
    got = probes.clean_probe_series(spark, odd_dir).toPandas()
    want = duckdb_result(load_sql("clean_probe_series"), odd_dir)
    assert_frames_match(got, want, ["probe_id", "ts"])
    assert not got.duplicated(["probe_id", "ts"]).any()
