"""Publishing panels: partition writes, full replacement, key upserts and the build ledger.

Panels are Parquet datasets partitioned by period. A rebuild of one period
uses dynamic partition overwrite, so other periods are never touched. Tables
that must be rewritten from their own contents (key upserts) write the periods
that change to a new version folder, never over the path being read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("built_at", T.TimestampType()),
        T.StructField("latest_input", T.TimestampType()),
        T.StructField("panel", T.StringType()),
        T.StructField("period", T.StringType()),
    ]
)


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for published panels: ``spark.panelforge.warehouse`` or Spark's warehouse dir."""
    root = spark.conf.get("spark.panelforge.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_root(spark: SparkSession, source: str) -> str:
    """Publication folder for panels built from raw root ``source``.

    Panels built from different raw roots never share a folder, so their
    ledgers cannot mistake one input for another.
    """
    tag = hashlib.sha1(full_path(spark, source).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/panelforge/{tag}"


def full_path(spark: SparkSession, path: str) -> str:
    """One name for a folder wherever the job was started; only local paths depend on the working folder."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if where.toUri().getScheme() not in (None, "file"):
        return where.toString()
    if where.toUri().getScheme() is None:
        home = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if home.getScheme() != "file":
            return home.makeQualified(where).toString()
    return os.path.abspath(where.toUri().getPath())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; set one under the warehouse only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def adaptive_enabled(spark: SparkSession) -> bool:
    """Whether adaptive query execution re-plans shuffles at run time in this session."""
    return str(spark.conf.get("spark.sql.adaptive.enabled", "true")).lower() == "true"


def cluster_by_period(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Shuffle rows so each write task holds few periods and no task holds too much.

    With adaptive execution this is a ``REBALANCE`` on the period columns:
    rows hash by period, and at run time Spark splits a period whose shuffle
    output exceeds the advisory partition size into several tasks and merges
    small ones, so a hot period never lands in one task and no extra pass
    over the input is needed. Without adaptive execution the rows are
    range-partitioned by (period, row hash) instead, which costs a sampling
    pass but still gives each task a contiguous slice of one or two periods.
    """
    if adaptive_enabled(df.sparkSession):
        return df.hint("rebalance", *partition_cols)
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.repartitionByRange(*[F.col(c) for c in partition_cols], spread)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], cluster: bool = True) -> None:
    """Replace only the partitions present in ``df``; others stay as they are.

    With ``cluster`` the rows are first shuffled by period
    (:func:`cluster_by_period`), so each task writes one or a few files
    instead of one per period it happens to hold (tasks x periods small
    files), and a large period is still spread over many tasks.
    """
    out = df
    if cluster:
        out = cluster_by_period(df, partition_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Replace a whole snapshot table, optionally range-partitioned and sorted by ``sort_by``."""
    out = df
    if sort_by:
        out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


def publish(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Replace the partitions present in ``df`` and return the whole panel.

    The panel's schema is stored beside it and grows with it: periods that lack a column read
    as NULL there, and a number column takes the widest type of any period. An empty ``df``
    publishes an empty panel.
    """
    spark, note = df.sparkSession, f"{path}/{_SCHEMA}"
    fresh = T.StructType([f for f in df.schema if f.name not in partition_cols] + [df.schema[c] for c in partition_cols])
    before = T.StructType.fromJson(json.loads(_read_note(spark, note))) if path_exists(spark, note) else fresh
    _write_note(spark, note, merged_schema(before, fresh).json())
    write_partitions(df, path, partition_cols)
    return read_published(spark, path)


_SCHEMA = "_panel_schema.json"
# Types that Parquet files of the first can be read as.
_WIDER = {
    "tinyint": ["smallint", "int", "bigint", "double"],
    "smallint": ["int", "bigint", "double"],
    "int": ["bigint", "double"],
    "float": ["double"],
}


def merged_schema(before: T.StructType, fresh: T.StructType) -> T.StructType:
    """All columns of both, those of ``before`` first, each with the wider of its types."""
    fields = {f.name: f for f in before}
    for field in fresh:
        known = fields.setdefault(field.name, field)
        old, new = known.dataType.simpleString(), field.dataType.simpleString()
        if new in _WIDER.get(old, []):
            fields[field.name] = field
        elif old != new and old not in _WIDER.get(new, []):
            raise ValueError(f"column {field.name} was {old} and cannot be read as {new}")
    return T.StructType([T.StructField(f.name, f.dataType) for f in fields.values()])


def read_published(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A published dataset, typed by ``schema`` if given, else by the schema stored with it.

    With a ``schema``, a dataset that was never written (an empty input has
    no periods to publish) reads as an empty table of that schema.
    """
    if schema is None and path_exists(spark, f"{path}/{_SCHEMA}"):
        schema = T.StructType.fromJson(json.loads(_read_note(spark, f"{path}/{_SCHEMA}")))
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _read_note(spark: SparkSession, path: str) -> str:
    """A small text file on the cluster's file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly in ``path`` (empty if it does not exist)."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(where) if s.isFile()) if fs.exists(where) else []


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed: a snapshot leaves a marker, period writes leave their periods."""
    return path_exists(spark, f"{path}/_SUCCESS") or any("=" in folder for folder in list_subfolders(spark, path))


# ---------------------------------------------------------------------------
# Build ledger
# ---------------------------------------------------------------------------


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/_ledger"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All ledger rows under ``root`` (empty when nothing was built yet)."""
    path = ledger_path(root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def upsert_ledger(root: str, rows: DataFrame) -> None:
    """Upsert ledger rows by (panel, period).

    The ledger is partitioned by both keys, so a dynamic partition overwrite
    replaces exactly the matching keys and adds new ones without reading or
    rewriting any other entry.
    """
    cols = [f.name for f in LEDGER_SCHEMA.fields]
    write_partitions(rows.select(*cols).coalesce(1), ledger_path(root), ["panel", "period"], cluster=False)


def ledger_rows(stats: DataFrame, panel: str, columns: int) -> DataFrame:
    """Ledger rows from per-period ``stats`` (``period``, ``rows``, ``latest_input``)."""
    return stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(columns).cast("int").alias("columns"),
        F.current_timestamp().alias("built_at"),
        F.col("latest_input").cast("timestamp").alias("latest_input"),
        F.lit(panel).alias("panel"),
        F.col("period").cast("string").alias("period"),
    )


# ---------------------------------------------------------------------------
# Key upserts into versioned tables
# ---------------------------------------------------------------------------


_WHOLE = "_whole"


def current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """For every period folder of a versioned table, the version folder that holds its current rows."""
    notes = f"{path}/_versions"
    done = sorted(name for name in list_files(spark, notes) if name.endswith(".json"))
    return json.loads(_read_note(spark, f"{notes}/{done[-1]}")) if done else {}


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Period folders of a versioned table that newer versions have replaced, for whoever cleans up storage."""
    current = current_folders(spark, path)
    versions = [name for name in list_subfolders(spark, path) if name.startswith("version=")]
    held = [(version, period) for version in versions for period in list_subfolders(spark, f"{path}/{version}")]
    return [f"{path}/{version}/{period}" for version, period in held if current.get(period) != version]


def read_versioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a versioned table; empty if it was never written."""
    folders = [f"{path}/{version}/{period}" for period, version in current_folders(spark, path).items()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def upsert_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: list[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    period: str | None = None,
) -> DataFrame:
    """Replace rows whose ``keys`` match ``updates`` and add new keys, as a new table version.

    ``period`` is a key by which the table is stored: only periods in ``updates`` are read and written, the others
    stay in the files they are in. The list of current folders is written last, so a failed write leaves the old
    version current. ``merge`` decides what becomes of the stored rows and the updates if given.
    """
    names, by = updates.columns, period or _WHOLE
    if period is None:
        updates = updates.withColumn(_WHOLE, F.lit("all"))
    current = current_folders(spark, path)
    touched = [row[0] for row in updates.select(by).distinct().collect()]
    changes = F.col(by).isin([t for t in touched if t is not None])
    if None in touched:
        changes = changes | F.col(by).isNull()
    existing = read_versioned(spark, path, updates.schema).where(changes)
    if merge is None:
        merged = existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = merge(existing, updates)
    if touched:
        versions = [name for name in list_subfolders(spark, path) if name.startswith("version=")]
        number = 1 + max([int(name.removeprefix("version=")) for name in versions], default=0)
        version = f"version={number:06d}"
        write_partitions(merged, f"{path}/{version}", [by])
        current |= dict.fromkeys(list_subfolders(spark, f"{path}/{version}"), version)
        _write_note(spark, f"{path}/_versions/{number:06d}.json", json.dumps(current))
    return read_versioned(spark, path, updates.schema).select(*names)
