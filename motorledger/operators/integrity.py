"""Data-quality rules of the declared schema, as violation reports.

Every rule returns rows (tabla, regla, columna, id_fila): the table, the rule name, the column
checked (for a reference, the referencing column) and the offending row's key. A NULL fails
only the required-column rule; every other rule lets NULL pass. Rows repeated whole are
reported once, so each report is made distinct.

Row rules (required columns, lengths, formats, ranges, statuses, amounts, quantities) are
evaluated in one pass per table: each row yields an array of the rules it breaks, which is
exploded. Key, uniqueness and reference rules need a grouping or a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorledger.functions.columns import DNI_PATTERN, norm, valid_plate
from motorledger.schema import MONEY_LIMITS, STORED_TABLES, TABLES
from motorledger.sources.tables import dealt, pin

VIOLATION_COLUMNS = ["tabla", "regla", "columna", "id_fila"]
CATALOG_ROWS = 100_000  # up to so many keys of a parent table are broadcast
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)

# Rule names as reported.
NOT_NULL, LENGTH, PRIMARY_KEY, UNIQUE, FOREIGN_KEY = "not_null", "length", "primary_key", "unique", "foreign_key"
DNI, YEAR, VIN, PLATE, STATUS, AMOUNT, QUANTITY = "dni", "anio", "vin", "patente", "estado", "importe", "cantidad"

# (rule, column, failing-condition) triples for one table; a condition is NULL-safe false.
RowRule = tuple[str, str, Column]


def _not_null_rules(name: str) -> list[RowRule]:
    return [(NOT_NULL, c.name, F.col(c.name).isNull()) for c in TABLES[name].columns if c.required]


def _length_rules(name: str) -> list[RowRule]:
    out: list[RowRule] = []
    for c in TABLES[name].columns:
        if c.max_chars is not None:
            out.append((LENGTH, c.name, F.char_length(c.name) > c.max_chars))
        if c.max_bytes is not None:
            out.append((LENGTH, c.name, F.octet_length(c.name) > c.max_bytes))
        if isinstance(c.dtype, T.DecimalType):
            limit = MONEY_LIMITS[c.dtype.precision]
            out.append((LENGTH, c.name, F.abs(F.col(c.name)) >= F.lit(limit)))
    return out


def _dni_rules(name: str) -> list[RowRule]:
    if name not in ("usuario", "cliente"):
        return []
    return [(DNI, "dni", ~F.col("dni").rlike(DNI_PATTERN))]


def _year_rules(name: str, as_of: dt.datetime) -> list[RowRule]:
    if name != "vehiculo":
        return []
    return [(YEAR, "anio", ~F.col("anio").between(1900, as_of.year + 1))]


def _vin_rules(name: str) -> list[RowRule]:
    if name != "vehiculo":
        return []
    return [(VIN, "vin", F.char_length(F.rtrim("vin")) != 17)]


def _plate_rules(name: str) -> list[RowRule]:
    if name != "vehiculo":
        return []
    return [(PLATE, "patente", ~valid_plate("patente"))]


def _status_rules(name: str) -> list[RowRule]:
    spec = TABLES[name]
    if not spec.statuses:
        return []
    return [(STATUS, "estado", ~norm("estado").isin(*spec.statuses))]


def _amount_rules(name: str) -> list[RowRule]:
    spec = TABLES[name]
    return [(AMOUNT, c, F.col(c) <= 0) for c in spec.positive] + [
        (AMOUNT, c, F.col(c) < 0) for c in spec.non_negative
    ]


def _quantity_rules(name: str) -> list[RowRule]:
    if name == "detalle_venta":
        return [(QUANTITY, "cantidad", F.col("cantidad") != 1)]
    if name == "reparacion_repuesto":
        return [(QUANTITY, "cantidad", F.col("cantidad") <= 0)]
    return []


ROW_RULES: dict[str, Callable[[str, dt.datetime], list[RowRule]]] = {
    NOT_NULL: lambda n, a: _not_null_rules(n),
    LENGTH: lambda n, a: _length_rules(n),
    DNI: lambda n, a: _dni_rules(n),
    YEAR: _year_rules,
    VIN: lambda n, a: _vin_rules(n),
    PLATE: lambda n, a: _plate_rules(n),
    STATUS: lambda n, a: _status_rules(n),
    AMOUNT: lambda n, a: _amount_rules(n),
    QUANTITY: lambda n, a: _quantity_rules(n),
}


def row_rules(name: str, rules: list[str], as_of: dt.datetime = DEFAULT_AS_OF) -> list[RowRule]:
    out: list[RowRule] = []
    for r in rules:
        out.extend(ROW_RULES[r](name, as_of))
    return out


def row_violations(df: DataFrame, name: str, rules: list[RowRule]) -> DataFrame:
    """One scan of a table: every (rule, column) a row breaks, keyed by the row's id."""
    key = TABLES[name].key
    if not rules:
        return df.sparkSession.createDataFrame([], "tabla string, regla string, columna string, id_fila bigint")
    hits = F.array_compact(
        F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("regla"), F.lit(col).alias("columna")))
            for rule, col, cond in rules
        ])
    )
    return (
        df.select(F.col(key).cast("bigint").alias("id_fila"), hits.alias("_hits"))
        .where(F.size("_hits") > 0)
        .select(F.lit(name).alias("tabla"), F.explode("_hits").alias("_h"), "id_fila")
        .select("tabla", "_h.regla", "_h.columna", "id_fila")
    )


def primary_key_violations(df: DataFrame, name: str) -> DataFrame:
    """Keys shared by several rows (copies included) and missing keys."""
    key = TABLES[name].key
    shared = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        (F.col("n") > 1) | F.col(key).isNull()
    )
    return shared.select(
        F.lit(name).alias("tabla"), F.lit(PRIMARY_KEY).alias("regla"), F.lit(key).alias("columna"),
        F.col(key).cast("bigint").alias("id_fila"),
    )


def unique_violations_of(df: DataFrame, name: str, column: str) -> DataFrame:
    """Every row of a group of rows with distinct keys sharing one normalized value.

    NULL values form one group. Pairs (value, key) are made distinct first, so copies are
    one row and a hot value is folded by partial aggregation; a group is shared when its
    least and greatest key differ.
    """
    key = TABLES[name].key
    pairs = df.select(norm(column).alias("_v"), F.col(key).alias("_k")).distinct()
    shared = pairs.groupBy("_v").agg(F.min("_k").alias("lo"), F.max("_k").alias("hi")).where(
        F.col("lo") != F.col("hi")
    )
    hit = pairs.join(shared.select("_v"), pairs["_v"].eqNullSafe(shared["_v"]), "left_semi")
    return hit.select(
        F.lit(name).alias("tabla"), F.lit(UNIQUE).alias("regla"), F.lit(column).alias("columna"),
        F.col("_k").cast("bigint").alias("id_fila"),
    )


def foreign_key_violations_of(tables: Mapping[str, DataFrame], name: str) -> list[DataFrame]:
    spec = TABLES[name]
    child = tables[name]
    out = []
    for fk in spec.foreign_keys:
        parent = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
        # A catalog goes to every task as it is; a large parent is dealt out in small parts, and its children with it.
        if parent.count() > CATALOG_ROWS:
            parent_keys = dealt(parent, fk.column, child).distinct()
        else:
            parent_keys = F.broadcast(parent.distinct())
        orphans = child.where(F.col(fk.column).isNotNull()).join(parent_keys, fk.column, "left_anti")
        out.append(orphans.select(
            F.lit(name).alias("tabla"), F.lit(FOREIGN_KEY).alias("regla"), F.lit(fk.column).alias("columna"),
            F.col(spec.key).cast("bigint").alias("id_fila"),
        ))
    for column, allowed in spec.literal_refs:
        orphans = child.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        out.append(orphans.select(
            F.lit(name).alias("tabla"), F.lit(FOREIGN_KEY).alias("regla"), F.lit(column).alias("columna"),
            F.col(spec.key).cast("bigint").alias("id_fila"),
        ))
    return out


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], "tabla string, regla string, columna string, id_fila bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_report(
    tables: Mapping[str, DataFrame], rules: list[str], names=STORED_TABLES, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Violations of the named rules over the named tables, each reported once."""
    spark = next(iter(tables[n] for n in names)).sparkSession
    parts: list[DataFrame] = []
    row_rule_names = [r for r in rules if r in ROW_RULES]
    for name in names:
        rr = row_rules(name, row_rule_names, as_of)
        if rr:
            parts.append(row_violations(tables[name], name, rr))
        if PRIMARY_KEY in rules:
            parts.append(primary_key_violations(tables[name], name))
        if UNIQUE in rules:
            for column in TABLES[name].unique:
                parts.append(unique_violations_of(tables[name], name, column))
        if FOREIGN_KEY in rules:
            parts.extend(foreign_key_violations_of(tables, name))
    return _union(parts, spark).distinct()


def key_checks() -> list[tuple[str, str, str]]:
    """(table, rule, column) of every key, unique column and reference between stored tables. A
    check's number is its place in this list."""
    checks = []
    for name in STORED_TABLES:
        spec = TABLES[name]
        checks += [(name, PRIMARY_KEY, spec.key), *((name, UNIQUE, c) for c in spec.unique), *((name, FOREIGN_KEY, fk.column) for fk in spec.foreign_keys)]
    return checks


def tagged_values(df: DataFrame, name: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """(tag, value, id, parent): all values of one table that some check looks at, from one scan. As the
    parent of a reference a row adds its key with `parent` set."""
    spec, values = TABLES[name], []
    for tag, (table, rule, column) in enumerate(checks):
        references = [fk for fk in TABLES[table].foreign_keys if rule == FOREIGN_KEY and fk.column == column]
        if table == name:
            value = norm(column) if rule == UNIQUE else F.col(column).cast("string")
            entry = F.struct(F.lit(tag).alias("tag"), value.alias("value"), F.col(spec.key).alias("id"), F.lit(False).alias("parent"))
            values.append(F.when(F.col(column).isNotNull(), entry) if references else entry)
        if references and references[0].parent == name:
            key = F.col(references[0].parent_key).cast("string")
            values.append(F.struct(F.lit(tag).alias("tag"), key.alias("value"), F.lit(None).cast("bigint").alias("id"), F.lit(True).alias("parent")))
    return df.select(F.explode(F.array_compact(F.array(*values))).alias("v")).select("v.*")


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of all keys, unique columns and references of the stored tables. The values of all
    checks go through one aggregation, which folds hot values; rows are looked up for bad ones only."""
    checks = key_checks()
    values = reduce(DataFrame.unionByName, [tagged_values(tables[name], name, checks) for name in STORED_TABLES])
    tags = {rule: [i for i, c in enumerate(checks) if c[1] == rule] for rule in (PRIMARY_KEY, UNIQUE, FOREIGN_KEY)}
    groups = values.groupBy("tag", "value").agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"), F.max("parent").alias("known"))
    key, unique, reference = (F.col("tag").isin(tags[rule]) for rule in (PRIMARY_KEY, UNIQUE, FOREIGN_KEY))
    bad = pin(groups.where(
        (key & ((F.col("n") > 1) | F.col("value").isNull())) | (unique & (F.col("lo") != F.col("hi"))) | (reference & ~F.col("known"))
    ).select("tag", "value"))
    keys = bad.where(key).select("tag", F.col("value").cast("bigint").alias("id_fila"))
    asked = bad.where(~key).select(F.col("tag").alias("_tag"), F.col("value").alias("_value"))
    rows = values.where(~key & ~F.col("parent")).join(asked, (F.col("tag") == F.col("_tag")) & F.col("value").eqNullSafe(F.col("_value")), "left_semi")
    table, rule, column = (F.array(*map(F.lit, part))[F.col("tag")] for part in zip(*checks, strict=True))
    return keys.unionByName(rows.select("tag", F.col("id").alias("id_fila"))).select(
        table.alias("tabla"), rule.alias("regla"), column.alias("columna"), "id_fila")


def audit_integrity(tables: Mapping[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every violation of every rule over the ten stored tables."""
    parts = [key_violations(tables)]
    for name in STORED_TABLES:
        literal = [(FOREIGN_KEY, c, ~F.col(c).isin(*allowed)) for c, allowed in TABLES[name].literal_refs]
        parts.append(row_violations(tables[name], name, row_rules(name, list(ROW_RULES), as_of) + literal))
    return reduce(DataFrame.unionByName, parts).distinct()
