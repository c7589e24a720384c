"""Probe jobs: raw export lines to a clean gridded series, its audit, and gap-free segments.

The clean series of a probe is built in this order: drop file footers, parse date, time and the two
channels, null out-of-range readings, keep the first line per probe and time, null conductivity equal
to the previous reading (a stuck sensor), and, when the probe's sampling step is 10 minutes, add
empty rows at missing marks. Segments repair short conductivity gaps and cut at the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brackish.core import block_seconds, chunk_rows, materialize, read_table, write_table
from brackish.functions.parsing import month_label
from brackish.functions.timefn import add_minutes, array_gcd, epoch_seconds
from brackish.operators.clean import mask_flatline_expr
from brackish.operators.gaps import gap_report, repair_and_segment
from brackish.operators.grid import step_table
from brackish.operators.sequence import CHUNK, POS, series_length, windowed
from brackish.sources.probes import flag_footer, parse_probe_lines, range_masked

KEYS = ["probe_id"]
CLEAN_COLUMNS = ["probe_id", "station_code", "ts", "temperature", "conductivity", "month"]
SEGMENT_COLUMNS = ["probe_id", "segment_id", "ts", "temperature", "conductivity"]
GRID_STEP_MINUTES = 10
GAP_FILL_LIMIT = 12
# Readings are sorted in blocks of time this many times as long as those that number other series.
READING_BLOCKS = 8


def probe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines as they are stored."""
    return read_table(spark, data_dir, "probe_lines")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its parse results and footer flag (one row per line)."""
    return range_masked(parse_probe_lines(flag_footer(lines)))


def readings(lines: DataFrame) -> DataFrame:
    """Parsed, range-masked readings with one line per probe and time (the smallest file and line
    number wins), numbered per probe in time order, with the seconds since the reading before (`_back`), its
    conductivity (`_was`) and the seconds to the next (`_ahead`).

    Lines are shuffled once, by probe and block of time. A summary with a row per block then carries
    positions and neighbours across the borders of blocks.
    """
    spark = lines.sparkSession
    body = parse_probe_lines(flag_footer(lines)).where(~F.col("is_footer") & F.col("ts").isNotNull() & F.col("probe_id").isNotNull())
    block = F.floor(epoch_seconds(F.col("ts")) / (READING_BLOCKS * block_seconds(spark)))
    dealt = range_masked(body.select("probe_id", block.alias("_block"), "ts", "source_file", "line_no", "station_code", "temperature_raw", "conductivity_raw")
                         .repartition("probe_id", "_block"))
    by_time = Window.partitionBy("probe_id", "_block").orderBy("ts", "source_file", "line_no", "station_code", "temperature", "conductivity", "conductivity_raw")
    first = dealt.withColumn("_same", F.lag("ts", 1).over(by_time) == F.col("ts")).where(~F.coalesce("_same", F.lit(False)))
    in_block = Window.partitionBy("probe_id", "_block").orderBy("ts")
    rows = materialize(first.select("probe_id", "_block", "ts", "station_code", "temperature", "conductivity", "conductivity_raw", (F.row_number().over(in_block) - 1).alias("_i"),
                                    F.timestamp_diff("SECOND", F.lag("ts", 1).over(in_block), F.col("ts")).alias("_back"), F.lag("conductivity", 1).over(in_block).alias("_was"),
                                    F.timestamp_diff("SECOND", F.col("ts"), F.lead("ts", 1).over(in_block)).alias("_ahead")), "readings")
    blocks = rows.groupBy("probe_id", "_block").agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("ts", "conductivity")).alias("_last"), F.min("ts").alias("_first"))
    order = Window.partitionBy("probe_id").orderBy("_block")
    borders = materialize(blocks.select("probe_id", "_block", F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                                        F.lag("_last", 1).over(order).alias("_last"), F.lead("_first", 1).over(order).alias("_after")), "reading-blocks")
    pos = (F.col("_before") + F.col("_i")).cast("long")
    return rows.join(borders, ["probe_id", "_block"]).select(
        "probe_id", "ts", "station_code", "temperature", "conductivity", "conductivity_raw", pos.alias(POS), F.floor(pos / chunk_rows(spark)).cast("long").alias(CHUNK),
        F.coalesce("_back", F.timestamp_diff("SECOND", F.col("_last.ts"), F.col("ts"))).alias("_back"), F.when(F.col("_i") == 0, F.col("_last.conductivity")).otherwise(F.col("_was")).alias("_was"),
        F.coalesce("_ahead", F.timestamp_diff("SECOND", F.col("ts"), F.col("_after"))).alias("_ahead"))


def clean_series(lines: DataFrame, step_minutes: int = GRID_STEP_MINUTES) -> DataFrame:
    """The clean, gridded series with internal audit columns (`_repeat`, `_added`, `_pos`, `_chunk`).

    Repeats are masked by each reading's neighbours in time. When all of a probe's steps are multiples
    of the grid's, each reading then adds the empty rows up to the next one by itself. Materialized, so jobs that build
    on it read it once.
    """
    rows = readings(lines).withColumns({
        "_masked": F.when(F.col("conductivity") == F.col("_was"), F.lit(None)).otherwise(F.col("conductivity")),
        "_before": F.floor(F.col("_back") / 60), "_after": F.floor(F.col("_ahead") / 60)})
    # One row per probe. A sampled series has few distinct steps, whatever its length.
    grid = materialize(rows.groupBy(*KEYS).agg(F.min("ts").alias("_first"), F.min("station_code").alias("_station"),
                                               array_gcd(F.collect_set(F.when(F.col("_before") > 0, F.col("_before")))).alias("_step")), "probe-grids")
    gridded = F.coalesce(F.col("_step") == step_minutes, F.lit(False))
    to_next = F.when(gridded, F.floor(F.col("_after") / step_minutes) - 1)
    spread = rows.join(grid, KEYS).withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.coalesce(to_next, F.lit(0)), F.lit(0)).cast("long"))))
    own = F.col("_k") == 0
    ts = add_minutes(F.col("ts"), (F.col("_k") * step_minutes).cast("int"))
    pos = F.when(gridded, F.floor(F.timestamp_diff("MINUTE", F.col("_first"), F.col("ts")) / step_minutes) + F.col("_k")).otherwise(F.col(POS)).cast("long")
    out = spread.select(
        *KEYS, ts.alias("ts"), pos.alias(POS), F.when(own, F.col("station_code")).otherwise(F.col("_station")).alias("station_code"),
        *[F.when(own, c).alias(name) for c, name in ((F.col("temperature"), "temperature"), (F.col("_masked"), "conductivity"), (F.col("conductivity_raw"), "conductivity_raw"),
                                                     (F.col("conductivity").isNotNull() & F.col("_masked").isNull(), "_repeat"))],
        (~own).alias("_added"))
    chunk = F.floor(F.col(POS) / chunk_rows(lines.sparkSession)).cast("long")
    return materialize(out.withColumns({CHUNK: chunk, "month": month_label(F.col("ts"))}), "clean_series")


def clean_probe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, time-indexed conductivity and temperature per probe on its 10-minute grid.

    Writes the clean series table partitioned by probe and returns it.
    """
    clean = clean_series(probe_lines(spark, data_dir))
    path = write_table(clean, "clean_probe_series", data_dir, partition_by=["probe_id"])
    back = spark.read.parquet(path)
    return back.select(F.col("probe_id").cast("bigint").alias("probe_id"),
                       *[c for c in CLEAN_COLUMNS if c != "probe_id"])


def probe_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe, how many lines each cleaning rule removed or changed."""
    lines = probe_lines(spark, data_dir)
    classified = classified_lines(lines)
    per_line = classified.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("is_footer"), 1)).alias("n_footer"),
        F.count(F.when(~F.col("is_footer") & F.col("ts").isNull(), 1)).alias("n_bad_time"),
        F.count(F.when(~F.col("is_footer") & F.col("ts").isNotNull(), 1)).alias("_n_body"),
    )
    clean = clean_series(lines)
    per_row = clean.groupBy("probe_id").agg(
        F.count(F.when(~F.col("_added"), 1)).alias("_n_kept"),
        F.count(F.when(~F.col("_added") & F.col("conductivity_raw").isNull(), 1)).alias("n_unparsed"),
        F.count(F.when(~F.col("_added") & F.col("conductivity_raw").isNotNull()
                       & ((F.col("conductivity_raw") < 0) | (F.col("conductivity_raw") >= 100)), 1)
                ).alias("n_out_of_range"),
        F.count(F.when(F.col("_repeat"), 1)).alias("n_repeat"),
        F.count(F.when(F.col("_added"), 1)).alias("n_grid_added"),
        F.count("conductivity").alias("n_valid"),
    )
    j = per_line.join(per_row, "probe_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "probe_id", "n_lines", "n_footer", "n_bad_time",
        (F.col("_n_body") - F.coalesce(F.col("_n_kept"), zero)).alias("n_duplicate"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_unparsed", "n_out_of_range", "n_repeat", "n_grid_added", "n_valid")])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become readings, each with its reason: footer, bad_time or duplicate.

    A duplicate is any line of a probe and time other than the one with the smallest
    (source_file, line_no); the winner per key is a grouped `min`, joined back, so a key with very
    many copies is never sorted in one task.
    """
    c = classified_lines(lines)
    body = c.where(~F.col("is_footer") & F.col("ts").isNotNull())
    winners = body.groupBy("probe_id", "ts").agg(F.min(F.struct("source_file", "line_no")).alias("_win"))
    dup = (body.join(winners, ["probe_id", "ts"])
           .where(F.struct("source_file", "line_no") != F.col("_win"))
           .withColumn("reason", F.lit("duplicate")))
    other = (c.where(F.col("is_footer") | F.col("ts").isNull())
             .withColumn("reason", F.when(F.col("is_footer"), "footer").otherwise("bad_time")))
    cols = ["line_id", "source_file", "line_no", "probe_id", "reason"]
    return other.select(*cols).unionByName(dup.select(*cols))


def probe_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of probe export lines that cannot become readings; writes the quarantine table."""
    out = rejected_lines(probe_lines(spark, data_dir))
    path = write_table(out, "probe_rejected_lines", data_dir)
    return spark.read.parquet(path)


def sampling_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct steps between consecutive de-duplicated readings and their GCD, per probe."""
    numbered = readings(probe_lines(spark, data_dir))
    steps = step_table(numbered, KEYS, "ts")
    return steps.select(
        "probe_id",
        F.col("steps").cast("array<bigint>").alias("steps"),
        F.col("step_minutes").cast("bigint").alias("step_minutes"),
        F.coalesce(F.col("step_minutes") == GRID_STEP_MINUTES, F.lit(False)).alias("gridded"))


def mask_flatlines(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Stuck-sensor rule on de-duplicated readings: NULL where the last k+1 readings are flat."""
    numbered = readings(probe_lines(spark, data_dir))

    def build(w):
        return [mask_flatline_expr("conductivity", w, k).alias("conductivity_masked")]

    out = windowed(numbered, KEYS, build, before=k)
    return out.select("probe_id", "ts", "conductivity", "conductivity_masked")


def probe_gap_report(spark: SparkSession, data_dir: str, min_size: int = 6) -> DataFrame:
    """Runs of missing conductivity longer than `min_size` rows per probe, gridded rows included."""
    clean = clean_series(probe_lines(spark, data_dir))
    gaps = gap_report(clean, KEYS, "ts", ["conductivity"], min_size=min_size)
    return gaps.select("probe_id", "gap_start", F.col("gap_size").cast("bigint"))


def segment_series(clean: DataFrame, limit: int = GAP_FILL_LIMIT) -> DataFrame:
    """Repairs short conductivity gaps (temperature without limit) and cuts at the rest.

    Keeps the probe-level `_pos`/`_chunk`: within a segment, row offsets equal position offsets, so
    later window features over `(probe_id, segment_id)` can run chunked on them.
    """
    base = series_length(clean.select("probe_id", "ts", POS, CHUNK, "temperature", "conductivity"),
                         KEYS, "_n")
    return repair_and_segment(base, KEYS, "conductivity", limit, others=["temperature"]).drop("_n")


def segment_probe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free segments of every probe; writes them partitioned by probe and segment."""
    seg = segment_series(clean_series(probe_lines(spark, data_dir)))
    path = write_table(seg.select(*SEGMENT_COLUMNS), "segment_probe_series", data_dir,
                       partition_by=["probe_id", "segment_id"])
    back = spark.read.parquet(path)
    return back.select(F.col("probe_id").cast("bigint").alias("probe_id"),
                       F.col("segment_id").cast("bigint").alias("segment_id"),
                       "ts", "temperature", "conductivity")


def segments_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmented series with positions, for jobs that build features on it."""
    return segment_series(clean_series(probe_lines(spark, data_dir)))


def segment_bounds(seg: DataFrame) -> DataFrame:
    """Manifest row per segment: start, end, rows, steps (rows - 1) and a name from dates and rows."""
    b = seg.groupBy("probe_id", "segment_id").agg(
        F.min("ts").alias("subset_start"), F.max("ts").alias("subset_end"), F.count(F.lit(1)).alias("n_rows"))
    name = F.concat_ws("_", F.date_format("subset_start", "yyyy-MM-dd"), F.date_format("subset_end", "yyyy-MM-dd"),
                       F.col("n_rows").cast("string"))
    return b.select("probe_id", F.col("segment_id").cast("bigint"), "subset_start", "subset_end",
                    (F.col("n_rows") - 1).alias("measurements"), "n_rows", name.alias("name"))


def probe_segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each probe's gap-free segments with start, end and size."""
    return segment_bounds(segments_of(spark, data_dir))


def recent_window(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each probe's readings strictly after its last timestamp minus `days` days."""
    clean = clean_series(probe_lines(spark, data_dir))
    last = clean.groupBy("probe_id").agg(F.max("ts").alias("_last"))
    return (clean.join(last, "probe_id")
            .where(F.col("ts") > F.timestamp_add("HOUR", F.lit(-24 * days), F.col("_last")))
            .select("probe_id", "ts", "temperature", "conductivity"))


def series_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last row of every probe."""
    clean = clean_series(probe_lines(spark, data_dir))
    packed = F.struct("ts", "temperature", "conductivity")
    ends = clean.groupBy("probe_id").agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
    out = ends.select("probe_id", F.explode(F.array(
        F.struct(F.lit("first").alias("end"), F.col("first").alias("r")),
        F.struct(F.lit("last").alias("end"), F.col("last").alias("r")))).alias("e"))
    return out.select("probe_id", F.col("e.end").alias("end"), F.col("e.r.ts").alias("ts"),
                      F.col("e.r.temperature").alias("temperature"), F.col("e.r.conductivity").alias("conductivity"))


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per station: probes, rows, valid conductivity, time span and the listed name."""
    clean = clean_series(probe_lines(spark, data_dir))
    stations = read_table(spark, data_dir, "stations").select(
        "station_code", F.trim("station_name").alias("station_name"))
    agg = clean.groupBy("station_code").agg(
        F.countDistinct("probe_id").alias("n_probes"), F.count(F.lit(1)).alias("n_rows"),
        F.count("conductivity").alias("n_valid"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # The station list is a fixed-size dimension, so a broadcast join is safe.
    return agg.join(F.broadcast(stations.dropDuplicates(["station_code"])), "station_code", "left").select(
        "station_code", "station_name", "n_probes", "n_rows", "n_valid", "first_ts", "last_ts")
