"""Storage layouts for the declared access paths, and the stored basic client view.

Each declared access path becomes a file layout: range-partitioned and sorted files let Parquet
min/max statistics skip row groups for lookups and date ranges, and vehicles are split into
folders by normalized status. The stored client view keeps two copies, one ordered by DNI
and one by normalized surname and name, each with its sort key stored beside the row so a
lookup filter reaches the Parquet scan. Every write goes to a new folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, rtrim_key
from motorledger.operators import clients as C
from motorledger.operators.reports import CLIENT_VIEW_COLUMNS, client_by_dni
from motorledger.schema import STORED_TABLES, TABLES
from motorledger.sources.tables import Tables, new_output_dir, pin, read_table, write_parquet

VEHICLE_SPLIT = "estado_norm"


def write_table(df: DataFrame, name: str, path: str) -> None:
    """Store one table laid out for its declared access paths."""
    spec = TABLES[name]
    # Ranges end with the key, so one hot day, supplier or brand can fill several files; without a
    # given number, adaptive execution sizes the output.
    order = [*spec.sort_by, spec.key]
    if name == "vehiculo":
        order = [VEHICLE_SPLIT, *order]
        split = df.withColumn(VEHICLE_SPLIT, norm("estado")).repartitionByRange(*order)
        split.sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(VEHICLE_SPLIT).parquet(path)
    elif spec.sort_by:
        df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def read_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table stored by `write_table` back under its declared schema and column order."""
    spec = TABLES[name]
    if name == "vehiculo":
        df = spark.read.schema(spec.struct.add(VEHICLE_SPLIT, "string")).parquet(path)
        return df.select(*spec.names)
    return spark.read.schema(spec.struct).parquet(path)


def store_tables_by_access_path(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each stored table for its access paths to a new folder, read it back, and count
    the rows read back per table."""
    out = out_dir or new_output_dir(spark, "store_tables_by_access_path")
    counts = None
    for name in STORED_TABLES:
        path = os.path.join(out, name)
        write_table(read_table(spark, tables_dir, name), name, path)
        back = read_stored(spark, name, path).agg(F.count(F.lit(1)).alias("filas")).select(
            F.lit(name).alias("tabla"), "filas")
        counts = back if counts is None else counts.unionByName(back)
    return counts


STORE_TABLES_BY_ACCESS_PATH_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS tabla, count(*) AS filas FROM {n}" for n in STORED_TABLES
)


def search_stock(vehicles: DataFrame, marca: DataFrame, brand: str, model: str | None, first_year: int, last_year: int) -> DataFrame:
    """Available vehicles of a brand, with the brand's name. The few matching brands are looked up first,
    so that their ids and the years reach the scan; vehicles stored by `write_table` are also read from
    the folder of available ones only."""
    brands = marca.where(norm("nombre") == brand.rstrip(" ").lower()).select("id_marca", F.col("nombre").alias("marca"))
    ids = [r.id_marca for r in brands.select("id_marca").distinct().collect()]  # one brand name: a handful of ids
    status = F.col(VEHICLE_SPLIT) if VEHICLE_SPLIT in vehicles.columns else norm("estado")
    found = vehicles.where((status == "disponible") & F.col("id_marca").isin(ids) & F.col("anio").between(first_year, last_year))
    if model is not None:
        found = found.where(norm("modelo") == model.rstrip(" ").lower())
    return found.join(F.broadcast(brands), "id_marca").select("id_vehiculo", "marca", "modelo", "anio", "kilometraje", "precio")


def available_vehicles(
    spark: SparkSession, tables_dir: str, marca: str = "Corvana", modelo: str | None = None, anio_desde: int = 2015, anio_hasta: int = 2025,
    stored_dir: str | None = None,
) -> DataFrame:
    """The stock search of the sales desk: available vehicles of a brand, of one model if named, within a
    range of model years. `stored_dir` names a vehicle table stored by `write_table` to search instead."""
    t = Tables(spark, tables_dir)
    stored = stored_dir and spark.read.schema(TABLES["vehiculo"].struct.add(VEHICLE_SPLIT, "string")).parquet(stored_dir)
    return search_stock(stored or t["vehiculo"], t["marca"], marca, modelo, anio_desde, anio_hasta)


AVAILABLE_VEHICLES_SQL = """
SELECT id_vehiculo, m.nombre AS marca, modelo, anio, kilometraje, precio FROM vehiculo JOIN marca m USING (id_marca)
WHERE lower(rtrim(estado, ' ')) = 'disponible' AND lower(rtrim(m.nombre, ' ')) = 'corvana' AND anio BETWEEN 2015 AND 2025
"""


# ---- the stored basic client view ----------------------------------------------------------

BY_DNI, BY_NAME = "por_dni", "por_apellido"


def client_view_rows(cliente: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(view rows unique by exact DNI, clients left out because their DNI is shared)."""
    v = cliente.select(*CLIENT_VIEW_COLUMNS)
    shared = v.groupBy("dni").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("dni")
    return v.join(shared, "dni", "left_anti").select(*CLIENT_VIEW_COLUMNS), v.join(shared, "dni", "left_semi").select(
        *CLIENT_VIEW_COLUMNS)


#: Each copy's own sort keys, stored beside the row so that lookups reach the scan.
VIEW_KEYS = {BY_DNI: {"_dni": rtrim_key, "id_cliente": None}, BY_NAME: {"_ap": norm, "_no": norm, "id_cliente": None}}
KEY_SOURCE = {"_dni": "dni", "_ap": "apellido", "_no": "nombre"}
STORED, CHANGES = "base", "cambios"


def _write_copies(rows: DataFrame, out: str, part: str) -> None:
    for copy, keys in VIEW_KEYS.items():
        keyed = rows.withColumns({k: key(KEY_SOURCE[k]) for k, key in keys.items() if key})
        keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("append").parquet(os.path.join(out, copy, part))


def write_view(view: DataFrame, out: str) -> None:
    """Store the view in a new folder: both copies in full, with no changes yet."""
    _write_copies(view, out, STORED)
    _write_copies(view.limit(0).withColumns({"refresco": F.lit(0).cast("bigint"), "vigente": F.lit(True)}), out, CHANGES)


def _view_rows(spark: SparkSession, out: str, copy: str, condition: Column | None = None) -> DataFrame:
    """The current rows of one copy, optionally those that meet a condition on its stored keys: stored
    rows that no refresh has changed, and each changed client's newest row."""
    condition = F.lit(True) if condition is None else condition
    keys = [k for k, key in VIEW_KEYS[copy].items() if key]
    changes = spark.read.parquet(os.path.join(out, copy, CHANGES))
    values = [c for c in (*CLIENT_VIEW_COLUMNS, *keys) if c != "id_cliente"]
    newest = changes.groupBy("id_cliente").agg(F.max(F.struct("refresco", "vigente", *values)).alias("r"))
    stored = spark.read.parquet(os.path.join(out, copy, STORED)).where(condition).join(newest.select("id_cliente"), "id_cliente", "left_anti")
    return stored.select("id_cliente", *values).unionByName(
        newest.where("r.vigente").select("id_cliente", *[F.col("r." + c).alias(c) for c in values]).where(condition))


def read_view_copy(spark: SparkSession, out: str, copy: str) -> DataFrame:
    return _view_rows(spark, out, copy).select(*CLIENT_VIEW_COLUMNS)


def lookup_by_dni(spark: SparkSession, out: str, dni: str) -> DataFrame:
    """Point lookup on the DNI-ordered copy, trailing spaces ignored; the equality reaches the scan."""
    return _view_rows(spark, out, BY_DNI, F.col("_dni") == dni.rstrip(" ")).select("id_cliente", "nombre", "apellido", "email")


def lookup_by_surname(spark: SparkSession, out: str, apellido: str) -> DataFrame:
    """Surname lookup on the name-ordered copy by its stored normalized key."""
    return _view_rows(spark, out, BY_NAME, F.col("_ap") == apellido.rstrip(" ").lower()).select("id_cliente", "dni", "nombre", "apellido")


def materialize_client_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the basic client view unique by DNI in two copies (by DNI; by surname and name),
    report clients left out for a shared DNI, and return the stored view."""
    cliente = Tables(spark, tables_dir)["cliente"]
    view, left_out = client_view_rows(cliente)
    out = out_dir or new_output_dir(spark, "materialize_client_view")
    write_parquet(left_out, os.path.join(out, "excluidos"))
    write_view(view, out)
    return read_view_copy(spark, out, BY_DNI)


MATERIALIZE_CLIENT_VIEW_SQL = """
SELECT id_cliente, dni, nombre, apellido, email FROM cliente
WHERE dni NOT IN (SELECT dni FROM cliente WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1) OR dni IS NULL
"""


def view_changes(view: DataFrame, old_clients: DataFrame, new_clients: DataFrame, touched_ids: DataFrame) -> DataFrame:
    """What client changes do to the stored view: (id_cliente, vigente, dni, nombre, apellido, email) for
    every row that is new, different or gone (vigente false).

    Besides touched clients, those who share an old or new DNI with one are looked at: a DNI that
    becomes shared leaves the view, one that stops being shared comes back. Rows that stay as they
    are do not appear."""
    ids = touched_ids.select("id_cliente").distinct()
    dnis = old_clients.select("id_cliente", "dni").unionByName(new_clients.select("id_cliente", "dni")).join(
        ids, "id_cliente", "left_semi").select("dni").where("dni IS NOT NULL").distinct()
    group = new_clients.join(dnis, "dni", "left_semi").select(*CLIENT_VIEW_COLUMNS)
    unnamed = new_clients.where("dni IS NULL").join(ids, "id_cliente", "left_semi").select(*CLIENT_VIEW_COLUMNS)
    now = client_view_rows(group)[0].unionByName(unnamed)
    reached = ids.unionByName(group.select("id_cliente")).distinct()
    values = [c for c in CLIENT_VIEW_COLUMNS if c != "id_cliente"]
    before = view.join(reached, "id_cliente", "left_semi").select("id_cliente", F.struct(*values).alias("old"))
    both = before.join(now.select("id_cliente", F.struct(*values).alias("new")), "id_cliente", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id_cliente", F.col("new").isNotNull().alias("vigente"), *[F.col("new." + c).alias(c) for c in values])


def refresh_client_view(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialize the view, apply the client request feed, and write to both stored copies only the
    rows that this changed; returns the view as read back."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_output_dir(spark, "refresh_client_view")
    stored = os.path.join(out, "vista")
    write_view(client_view_rows(t["cliente"])[0], stored)
    res = C.apply_client_feed(t["cliente"], t["solicitud_cliente"], t["venta"], t["turno"], t["reparacion"])
    new_clients = write_parquet(res.clients, os.path.join(out, "cliente"))
    changes = pin(view_changes(read_view_copy(spark, stored, BY_DNI), t["cliente"], new_clients, res.changed_ids))
    add_view_changes(changes, stored, 1)
    return read_view_copy(spark, stored, BY_DNI)


def add_view_changes(changes: DataFrame, out: str, refresh: int) -> None:
    """Add the rows of one refresh to both copies; a higher `refresh` number replaces lower ones."""
    _write_copies(changes.withColumn("refresco", F.lit(refresh).cast("bigint")), out, CHANGES)


def client_view_by_surname(spark: SparkSession, tables_dir: str, apellido: str = "Alando", out_dir: str | None = None) -> DataFrame:
    """Store the client view and find clients by surname in its copy ordered by surname and name;
    case and trailing spaces do not matter. Clients that share their DNI are not in the view."""
    out = out_dir or new_output_dir(spark, "client_view_by_surname")
    view, _ = client_view_rows(Tables(spark, tables_dir)["cliente"])
    write_view(view, out)
    return lookup_by_surname(spark, out, apellido)


CLIENT_VIEW_BY_SURNAME_SQL = """
SELECT id_cliente, dni, nombre, apellido FROM cliente WHERE lower(rtrim(apellido, ' ')) = 'alando'
AND (dni IS NULL OR dni NOT IN (SELECT dni FROM cliente WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1))
"""


def client_lookup_paths(spark: SparkSession, tables_dir: str, dni: str = "20000123", out_dir: str | None = None) -> DataFrame:
    """The same DNI lookup through the stored client view and through the client table,
    side by side (camino 'vista' or 'tabla'), to compare the two access paths."""
    out = out_dir or new_output_dir(spark, "client_lookup_paths")
    view, _ = client_view_rows(Tables(spark, tables_dir)["cliente"])
    write_view(view, out)
    via_view = lookup_by_dni(spark, out, dni).select(F.lit("vista").alias("camino"), "*")
    via_table = client_by_dni(Tables(spark, tables_dir)["cliente"], dni).select(F.lit("tabla").alias("camino"), "*")
    return via_view.unionByName(via_table)
