"""Reads folders of text export files into line tables with exact line numbers.

Spark splits a large file between tasks, so no task knows how many lines come before its own. Lines are therefore numbered
within their split while they are written, and the splits' line counts, a small table, give each split its first number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.core import materialize

# Separator of the fields and number of header lines per kind of export. Canal exports keep their header, which names the station.
FORMATS = {"probe": ("\t", 1), "canal": ("\t", 0), "discharge": (";", 1)}


def numbered_lines(spark: SparkSession, folder: str, file_column: str | None = None) -> DataFrame:
    """Every line of the text files under `folder`: source_file, line_no (from 0) and line, white space and quotes included.

    Lines end in a line feed; a carriage return before it is not part of the line. source_file is the file's path below
    `folder`, or, where the files lie in sub-folders `<file_column>=<name>`, that name. The line table is written once.
    """
    if file_column:
        read = spark.read.schema(f"value string, `{file_column}` string")
        name = F.col(file_column)
    else:
        read = spark.read.option("recursiveFileLookup", True)
        # Paths come percent-encoded, with `+` for itself.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        name = _below(path, folder)
    rows = read.text(folder, lineSep="\n").select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), F.regexp_replace("value", "\r$", "").alias("line"))
    rows = materialize(rows, "file-lines")
    # A file has few splits, so its splits' counts are summed within one group.
    splits = rows.groupBy("path", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = F.transform(F.filter("splits", lambda s: s["split"] < F.col("one.split")), lambda s: s["n"])
    starts = (splits.groupBy("path").agg(F.collect_list(F.struct("split", "first", "n")).alias("splits"))
              .select("path", "splits", F.explode("splits").alias("one"))
              .select("path", F.col("one.split").alias("split"), (F.aggregate(earlier, F.lit(0).cast("long"), lambda a, n: a + n) - F.col("one.first")).alias("shift")))
    return rows.join(starts, ["path", "split"]).select("source_file", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def _below(path: Column, folder: str) -> Column:
    """The part of each path behind `folder`, which may be written without scheme and host."""
    bare = F.lit("/" + folder.split("://", 1)[-1].split("/", 1)[-1].strip("/") + "/")
    return F.substr(path, F.instr(path, bare) + F.length(bare))


def export_lines(spark: SparkSession, folder: str, kind: str, file_column: str | None = None) -> DataFrame:
    """The data lines of one kind of export: kind, source_file, line_no and fields.

    Headers are left out, and the first data line has number 1; canal exports keep theirs as line 0. Fields are as in the
    file, an empty one is null. Footer and repeated lines stay.
    """
    separator, headers = FORMATS[kind]
    fields = F.transform(F.split("line", separator), lambda f: F.nullif(f, F.lit("")))
    lines = numbered_lines(spark, folder, file_column).where(F.col("line_no") >= headers)
    return lines.select(F.lit(kind).alias("kind"), "source_file", "line_no", fields.alias("fields"))


def probe_lines_of(lines: DataFrame) -> DataFrame:
    """Lines of probe exports as the columns of the probe_lines table, so that series can be built from files.

    Station and probe are the first two parts of a file's name, `<station>_<probe>_…`. line_id is a hash of file and line.
    """
    name = F.split(F.substring_index("source_file", "/", -1), "_")
    names = ["datum", "tijd", "temperature_text", "conductivity_text"]
    return lines.select(F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", F.try_element_at(name, F.lit(2)).try_cast("long").alias("probe_id"),
                        name[0].alias("station_code"), *[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(names)])
