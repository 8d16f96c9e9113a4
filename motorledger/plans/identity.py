"""Client identity groups: records that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorledger.operators import identity as ID
from motorledger.sources.tables import Tables


def client_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients linked by a shared id number, email or phone, transitively, with the least
    client id of the group and the group size."""
    return ID.client_identity_groups(Tables(spark, tables_dir)["cliente"])
