"""Session-level helpers shared by every job: table access, the shared work folder and settings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a deployment may put on the session to tune the long-series path.
CHUNK_ROWS_CONF = "brackish.series.chunkRows"
BLOCK_SECONDS_CONF = "brackish.series.blockSeconds"
OUTPUT_DIR_CONF = "brackish.output.dir"

DEFAULT_CHUNK_ROWS = 1 << 16
DEFAULT_BLOCK_SECONDS = 7 * 24 * 3600


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table `<data_dir>/<name>.parquet`. A scan has one task per row group at most, so
    tables are best written in row groups of moderate size."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


def chunk_rows(spark: SparkSession) -> int:
    return conf_int(spark, CHUNK_ROWS_CONF, DEFAULT_CHUNK_ROWS)


def block_seconds(spark: SparkSession) -> int:
    return conf_int(spark, BLOCK_SECONDS_CONF, DEFAULT_BLOCK_SECONDS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables: `brackish.output.dir`, else `spark.checkpoint.dir`.

    Both must name storage every executor can reach. Only a session that runs in one process (master `local`) may leave
    them unset; it gets a fresh temporary folder.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="brackish-")
        spark.conf.set(OUTPUT_DIR_CONF, path)
        return path
    raise RuntimeError("set spark.checkpoint.dir (or brackish.output.dir) to a shared folder")


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable location, under the shared folder, of the output table `name` made from the tables in `data_dir`."""
    return f"{shared_dir(spark)}/brackish/tables/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}/{name}"


def together(df: DataFrame, by: list[str]) -> DataFrame:
    """The rows dealt by `by`, so that writing a folder per value makes few files. Values with very many rows are still
    spread over several tasks."""
    return df.hint("rebalance", *by)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes `df` to a fresh folder under the shared folder and reads it back.

    This cuts the lineage of a multi-stage plan, so a lost executor recomputes from the written
    table rather than from the raw scan, and a result used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/brackish/stage/{name}-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_table(df: DataFrame, name: str, data_dir: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Writes `df` as the output table `name` of `data_dir`, replacing its previous version, and returns its path."""
    spark = df.sparkSession
    path = table_path(spark, name, data_dir)
    writer = (together(df, partition_by) if partition_by else df).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def q(name: str) -> str:
    """Back-quotes a column name for use inside SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version of a versioned table under `root`, or None.

    A versioned table is a folder of `v=<n>` sub-folders, each a full Parquet copy finished with a
    `_SUCCESS` marker, so readers never see a half-written version.
    """
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            n = int(name[2:])
            if fs.exists(st.getPath().suffix("/_SUCCESS")) and (best is None or n > best):
                best = n
    return best


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def replace_versioned(df: DataFrame, root: str) -> DataFrame:
    """Writes `df` as the newest version of the table at `root` and returns it as stored. Readers see the old version until the new one is whole."""
    spark, latest = df.sparkSession, latest_version(df.sparkSession, root)
    df.write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/v={0 if latest is None else latest + 1}")
    return read_versioned(spark, root)


def upsert(new_rows: DataFrame, root: str, keys: list[str], winner: list[str], last: bool = True,
           partition_by: list[str] | None = None) -> DataFrame:
    """Merges `new_rows` into the versioned table at `root` and returns the merged table.

    Per `keys` the row with the greatest (or, with `last=False`, smallest) `winner` tuple survives,
    whether it was already stored or is new, so applying the same rows twice changes nothing and the
    result never depends on arrival order. The merge is written as a new version; the stored one is
    only read.
    """
    spark = new_rows.sparkSession
    current = read_versioned(spark, root)
    v = latest_version(spark, root)
    both = new_rows if current is None else current.unionByName(new_rows.select(*current.columns))
    rest = [c for c in both.columns if c not in keys and c not in winner]
    packed = F.struct(*[F.col(c) for c in winner + rest])
    pick = F.max(packed) if last else F.min(packed)
    merged = both.groupBy(*keys).agg(pick.alias("_row")).select(
        *[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in both.columns])
    out = f"{root}/v={0 if v is None else v + 1}"
    writer = merged.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)
    return spark.read.parquet(out)
