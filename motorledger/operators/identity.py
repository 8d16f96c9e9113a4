"""Groups of client records that probably belong to one person.

Clients are linked when they share a normalized id number, email or phone; groups are the
connected components of those links. Components are found by label propagation over the
bipartite graph of clients and key values: every key takes the least label of its clients,
every client the least label of its keys, until no label moves. Both steps are
aggregations, so a key shared by a huge number of clients is folded by partial aggregation
instead of being expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.sources.tables import pin

MIN_PHONE_DIGITS = 8


def person_keys() -> list[Column]:
    """The normalized id number, email and phone of a client record, each NULL where it says nothing."""
    d = F.regexp_replace(F.col("dni"), "[^0-9]", "")
    e = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    t = F.regexp_replace(F.col("telefono"), "[^0-9]", "")
    return [
        F.when(d != "", F.concat(F.lit("d:"), d)),
        F.when(e != "", F.concat(F.lit("e:"), e)),
        F.when(F.length(t) >= MIN_PHONE_DIGITS, F.concat(F.lit("t:"), t)),
    ]


def client_keys(cliente: DataFrame) -> DataFrame:
    """(id_cliente, key): the normalized id number, email and phone of each client."""
    return cliente.select("id_cliente", F.explode(F.array_compact(F.array(*person_keys()))).alias("key")).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """(id_cliente, grupo) for every client with an edge; grupo is the least id reached."""
    edges = pin(edges)
    labels = pin(edges.select("id_cliente").distinct().withColumn("grupo", F.col("id_cliente")))
    while True:
        key_labels = edges.join(labels, "id_cliente").groupBy("key").agg(F.min("grupo").alias("kl"))
        proposed = edges.join(key_labels, "key").groupBy("id_cliente").agg(F.min("kl").alias("p"))
        nxt = pin(
            labels.join(proposed, "id_cliente", "left")
            .select("id_cliente", F.least("grupo", F.coalesce("p", "grupo")).alias("grupo"), (F.col("p") < F.col("grupo")).alias("_moved"))
        )
        moved = not nxt.where(F.col("_moved")).isEmpty()
        labels = pin(nxt.drop("_moved"))
        if not moved:
            return labels


def client_identity_groups(cliente: DataFrame) -> DataFrame:
    """Clients in a component of two or more: id_cliente, grupo, tamano."""
    labels = connected_groups(client_keys(cliente))
    sizes = labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano")).where(F.col("tamano") >= 2)
    return labels.join(sizes, "grupo").select("id_cliente", "grupo", "tamano")
