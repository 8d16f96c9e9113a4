"""Reading the stored tables and feeds, and the shared folder jobs write into.

Tables are read under their declared schema (never inferred), one Parquet dataset per table
under a tables folder. Jobs that must store results write them into a fresh folder of the
cluster's shared checkpoint location, so a lost executor recomputes from durable input and
a result is never written over the path it was read from.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from motorledger.schema import FEEDS, TABLES


ROWS_PER_TASK = 400_000  # of the large tables, where a task holds its rows in memory


def table_path(tables_dir: str, name: str) -> str:
    single = os.path.join(tables_dir, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table or feed under its declared schema."""
    schema = TABLES[name].struct if name in TABLES else FEEDS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one database folder, read under declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.dir, name)
        return self._cache[name]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a local master with no setting, a private temporary folder is used (a local session
    has one machine, so a local folder is shared by all its tasks). On a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="motorledger-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint location."""
    return os.path.join(checkpoint_root(spark), "output", job, uuid.uuid4().hex)


def pin(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result: a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result to a new path and read it back, so later steps read stored rows."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Like `pin`, for large intermediate results: stored as Parquet they take a fraction of the room, and
    as their size is known, Spark broadcasts small ones by itself."""
    return write_parquet(df, new_output_dir(df.sparkSession, "intermedio"))


def dealt(rows: DataFrame, key: str, joined: DataFrame | None = None) -> DataFrame:
    """The rows of a table dealt out by `key`, in parts that stay the same size as the table grows.

    Adaptive execution merges parts by their compressed size until there are no more than cores, which
    for narrow rows means millions of them in the memory of one task. Only small tables are left to it.
    A table that is to be `joined` on the key counts too, as it is dealt out alike."""
    spark = rows.sparkSession
    parts = max(df.count() for df in (rows, joined) if df is not None) // ROWS_PER_TASK
    if parts < spark.sparkContext.defaultParallelism:
        return rows.repartition(key)
    return rows.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), key)


class RoundCache:
    """Intermediates of one round of an iterative job, kept in memory (spilling to disk) and
    released when the round ends. Lineage is cut by each round's checkpointed result, so a
    lost cached block is recomputed from that round's inputs only."""

    def __init__(self) -> None:
        self._held: list[DataFrame] = []

    def hold(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        return df

    def release(self) -> None:
        for df in self._held:
            df.unpersist()
        self._held = []
