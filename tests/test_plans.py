"""Plans of long series: what grows with the rows is never sent whole to every task."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brackish.core import BLOCK_SECONDS_CONF, CHUNK_ROWS_CONF, materialize, replace_versioned
from brackish.operators.sequence import number_rows, series_length
from brackish.plans import modelling, probes, profile

HOUR = dt.datetime(2024, 3, 1)


def joins_of(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def clean(spark):
    rows = [(1, HOUR + dt.timedelta(minutes=10 * i), float(i % 7) if i % 30 < 20 else None) for i in range(200)]
    return materialize(spark.createDataFrame(rows, "probe_id long, ts timestamp_ntz, conductivity double"), "test-series")


def test_hours_with_values_are_joined_by_shuffle(spark, clean, capsys):
    found = profile.hourly_series(clean).where("conductivity_mean IS NOT NULL")
    assert "Broadcast" not in joins_of(capsys, found)
    assert found.count() == clean.where("conductivity IS NOT NULL").select(F.date_trunc("hour", "ts")).distinct().count()


def test_rows_are_numbered_without_sending_block_counts_to_every_task(spark, clean, capsys):
    found = number_rows(clean, ["probe_id"], "ts", block_seconds=7200)
    assert "Broadcast" not in joins_of(capsys, found)
    assert [r["_pos"] for r in found.orderBy("ts").collect()] == list(range(200))


def test_small_tables_come_to_the_rows(spark, clean, capsys):
    assert "Exchange hashpartitioning" not in joins_of(capsys, series_length(clean, ["probe_id"]))
    m = materialize(clean.where("conductivity IS NOT NULL").select("probe_id", "ts", F.lit(True).alias("in_train"), F.col("conductivity").alias("a"), F.lit(1.0).alias("b")), "test-rows")
    scaled = modelling.with_train_statistics(m, ["a", "b"])
    assert "Exchange hashpartitioning" not in joins_of(capsys, scaled)
    assert "[a]" not in joins_of(capsys, scaled)  # each column has its own field; a map would be searched for every value
    assert {(r["column"], r["lo"], r["hi"], r["scale"] == 1.0) for r in scaled.collect()} == {("a", 0.0, 6.0, False), ("b", 1.0, 1.0, True)}


def test_only_one_block_of_a_probe_is_sorted_for_its_split(spark, clean, capsys):
    two = materialize(clean.unionByName(clean.where("ts < TIMESTAMP_NTZ'2024-03-01 03:00:00'").withColumn("probe_id", F.lit(2).cast("long"))), "test-two")
    spark.conf.set(BLOCK_SECONDS_CONF, "3000")
    try:
        found = modelling.cut_times(two, 0.8)
        assert "_at" in joins_of(capsys, found).split("Sort [")[1]  # rows have met the chosen blocks before they are sorted
        assert {tuple(r) for r in found.collect()} == {(1, HOUR + dt.timedelta(minutes=1600)), (2, HOUR + dt.timedelta(minutes=140))}
    finally:
        spark.conf.unset(BLOCK_SECONDS_CONF)


def test_rows_stay_where_they_are_for_their_split(spark, clean, capsys):
    # Every fifth time occurs three times, also that of the cut row.
    times = [i for i in range(50) for _ in range(3 if i % 5 == 0 else 1)]
    rows = materialize(spark.createDataFrame([(1, HOUR + dt.timedelta(hours=i)) for i in times] + [(2, HOUR)], "probe_id long, ts timestamp_ntz"), "test-repeats")
    for ratio in (0.5, 0.7, 0.72, 0.8):
        cut = int(len(times) * ratio)
        found = modelling.split_by_ratio_flags(rows, ratio).groupBy("probe_id").agg(F.count("*"), F.count_if("in_train"), F.count_if("in_test")).collect()
        assert {tuple(r) for r in found} == {(1, len(times), cut + 1, len(times) - cut), (2, 1, 1, 1)}
    assert "Exchange hashpartitioning" not in joins_of(capsys, modelling.split_by_ratio_flags(clean))


def export_line(probe, i, at, value):
    return (i, f"file-{probe}", i, probe, "S", at.strftime("%Y-%m-%d"), at.strftime("%H:%M"), "10,5", value)


def test_segments_do_not_depend_on_blocks_and_chunks(spark):
    # Made-up export lines: stuck readings, short and long gaps, and a probe that starts with a missing value.
    lines = []
    for probe in (1, 2, 3):
        for i in range(160):
            missing = i % 40 in range(5, 5 + 4 * probe) or i == 0 and probe == 2 or i < 2 and probe == 3
            if i % 23:
                lines.append(export_line(probe, i, HOUR + dt.timedelta(minutes=10 * i), "" if missing else f"{i // 2 if i % 7 == 0 else i},5"))
        lines += [(1000 + k, f"file-{probe}", 1000 + k, probe, "S", "Minimum", None, None, None) for k in range(5)]
    table = materialize(spark.createDataFrame(lines, "line_id long, source_file string, line_no int, probe_id long, station_code string, datum string, tijd string, "
                                                     "temperature_text string, conductivity_text string"), "test-lines")
    found = []
    for settings in ({}, {BLOCK_SECONDS_CONF: "450", CHUNK_ROWS_CONF: "7"}):
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            found.append(sorted(map(tuple, probes.segment_series(probes.clean_series(table)).select("probe_id", "segment_id", "ts", "conductivity", "temperature").collect()), key=str))
        finally:
            for key in settings:
                spark.conf.unset(key)
    assert found[0] == found[1]
    assert {r[:2] for r in found[0]} >= {(1, 0), (3, 0), (3, 1)}


def test_versions_of_a_table_are_stored_with_strong_compression(spark, tmp_path):
    stored = replace_versioned(spark.range(5), str(tmp_path / "numbers"))
    assert stored.count() == 5
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
