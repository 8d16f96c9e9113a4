"""Appending a batch of rows to a stored table: defaults, ids, rules, all or nothing.

Omitted columns take their declared default (an explicit NULL stays NULL), new keys follow the
highest existing key in a stated order, and the batch is checked against the row rules, the
key and unique values already stored or repeated in the batch, and the references. One
violation refuses the whole batch: nothing is appended and no id is used. Only the batch is
checked row by row; the stored table is touched through joins on the batch's keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm, ts_lit
from motorledger.operators import integrity as I
from motorledger.operators.ids import consecutive_ids
from motorledger.schema import TABLES
from motorledger.sources.tables import pin

# Declared defaults of omitted columns; every other omitted column is NULL.
DEFAULTS = {
    "usuario": {"is_activo": True, "creado_en": "as_of"},
    "vehiculo": {"kilometraje": 0},
    "venta": {"total": 0},
    "reparacion": {"total": 0},
}


class BatchRejected(Exception):
    """A batch broke a rule; `violations` holds (tabla, regla, columna, id_fila) rows."""

    def __init__(self, violations: DataFrame):
        super().__init__("batch refused: it breaks a rule of the table")
        self.violations = violations


def apply_defaults(rows: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """All declared columns in order; omitted ones take their default or NULL."""
    spec = TABLES[name]
    cols = []
    for c in spec.columns:
        if c.name in rows.columns:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
            continue
        default = DEFAULTS.get(name, {}).get(c.name)
        value = ts_lit(as_of) if default == "as_of" else F.lit(default)
        cols.append(value.cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def append_rows(
    tables: Mapping[str, DataFrame], name: str, rows: DataFrame, as_of: dt.datetime,
    order_by: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Append `rows` to table `name`; returns (new table, inserted rows with their keys).

    Rows without the key column get keys after the highest stored key following `order_by`
    (a total order of the batch). Raises BatchRejected when any rule fails.
    """
    spec = TABLES[name]
    current = tables[name]
    if spec.key not in rows.columns:
        if not order_by:
            raise ValueError("new keys need a stated order of the batch")
        base = current.agg(F.max(spec.key)).first()[0] or 0
        rows = consecutive_ids(rows, order_by, spec.key, start=base)
    batch = apply_defaults(rows, name, as_of)
    violations = _batch_violations(tables, name, batch, as_of)
    if not violations.isEmpty():
        raise BatchRejected(violations)
    return current.unionByName(batch), batch


def append_batches(
    tables: Mapping[str, DataFrame], name: str, rows: DataFrame, batch: list[str], as_of: dt.datetime, order_by: list[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append many small batches in one job, each accepted or refused whole.

    Rows with equal values in the `batch` columns (never NULL) are one insert. Returns (new table,
    inserted rows, refused batches with `motivo`: the columns and rules they break). New keys follow
    the highest stored one in `order_by`, a total order of all rows; refused rows use none. Only for
    tables without unique columns, where no batch can stand in another's way."""
    spec, current = TABLES[name], tables[name]
    if spec.unique:
        raise ValueError(f"{name} has unique columns: append its batches one after the other")
    base = current.agg(F.max(spec.key)).first()[0] or 0
    numbered = pin(consecutive_ids(rows, order_by, spec.key, start=base))
    broken = _batch_violations(tables, name, apply_defaults(numbered, name, as_of), as_of)
    reason = F.concat_ws(" ", "columna", "regla")
    refused = pin(
        numbered.select(F.col(spec.key).alias("id_fila"), *batch).join(broken, "id_fila")
        .groupBy(*batch).agg(F.concat_ws(", ", F.array_sort(F.collect_set(reason))).alias("motivo")))
    accepted = numbered.drop(spec.key).join(refused, batch, "left_anti")
    inserted = pin(apply_defaults(consecutive_ids(accepted, order_by, spec.key, start=base), name, as_of))
    return current.unionByName(inserted), inserted, refused


def _batch_violations(tables: Mapping[str, DataFrame], name: str, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    spec = TABLES[name]
    key = spec.key
    rules = I.row_rules(name, [I.NOT_NULL, I.LENGTH, I.DNI, I.YEAR, I.VIN, I.PLATE, I.STATUS, I.AMOUNT, I.QUANTITY], as_of)
    parts = [I.row_violations(batch, name, rules)]
    stored = tables[name]

    def tag(df: DataFrame, rule: str, column: str) -> DataFrame:
        return df.select(F.lit(name).alias("tabla"), F.lit(rule).alias("regla"), F.lit(column).alias("columna"),
                         F.col(key).cast("bigint").alias("id_fila"))

    # Keys: taken by a stored row or repeated within the batch.
    taken = batch.join(stored.select(key), key, "left_semi")
    repeated = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts += [tag(taken, I.PRIMARY_KEY, key), tag(batch.join(repeated, key, "left_semi"), I.PRIMARY_KEY, key)]
    # Unique values, normalized, NULL equal to NULL: against stored rows and within the batch.
    for c in spec.unique:
        k = F.coalesce(norm(c), F.lit("\u0000"))
        b = batch.withColumn("_u", k)
        held = stored.select(k.alias("_u")).distinct()
        dup = b.groupBy("_u").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts += [tag(b.join(held, "_u", "left_semi"), I.UNIQUE, c), tag(b.join(dup, "_u", "left_semi"), I.UNIQUE, c)]
    # References.
    for fk in spec.foreign_keys:
        parent = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
        orphans = batch.where(F.col(fk.column).isNotNull()).join(parent, fk.column, "left_anti")
        parts.append(tag(orphans, I.FOREIGN_KEY, fk.column))
    for column, allowed in spec.literal_refs:
        parts.append(tag(batch.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed)), I.FOREIGN_KEY, column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
