"""The full load: all ten stored tables, parents first, with every rule and side effect."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import seed as SD
from motorledger.plans.layout import write_table
from motorledger.schema import STORED_TABLES
from motorledger.sources.tables import Tables, new_output_dir, write_parquet


def seed_load(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2026, 1, 1), out_dir: str | None = None) -> DataFrame:
    """Load every table, write the accepted tables (laid out for their access paths, with
    sold vehicles and refreshed totals) and the quarantine of rejected rows, and report
    accepted and rejected rows per table."""
    t = Tables(spark, tables_dir)
    accepted, counts, quarantine = SD.seed_load({n: t[n] for n in STORED_TABLES}, as_of)
    out = out_dir or new_output_dir(spark, "seed_load")
    for name in STORED_TABLES:
        write_table(accepted[name], name, os.path.join(out, name))
    write_parquet(quarantine, os.path.join(out, "cuarentena"))
    return write_parquet(counts.coalesce(1), os.path.join(out, "resumen"))


def seed_quarantine(spark: SparkSession, tables_dir: str, as_of=dt.datetime(2026, 1, 1), out_dir: str | None = None) -> DataFrame:
    """The rows that a full load would reject, with the first rule each breaks: the work list for
    correcting the source before loading."""
    t = Tables(spark, tables_dir)
    quarantine = SD.quarantine(SD.load_tables({n: t[n] for n in STORED_TABLES}, as_of))
    return write_parquet(quarantine, os.path.join(out_dir or new_output_dir(spark, "seed_quarantine"), "cuarentena"))
