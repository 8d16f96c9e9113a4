"""Nearly equal client records, the import of branch records and corrected values."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from motorledger.functions.columns import valid_dni
from motorledger.operators import near_records as N
from motorledger.operators.corrections import CORRECTED
from motorledger.plans import corrections as K
from motorledger.plans import duplicates as D
from motorledger.schema import FEEDS, TABLES
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

DATASETS = ["sf0.01", "odd"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text: str | None) -> str:
    return re.sub(r"\s+", " ", text or "", flags=re.ASCII).strip(" ").lower()


def compared(rows, origin: str) -> list[tuple]:
    """(origin, id, name, address, keys) of each record, read straight from its columns."""
    out = []
    for r in rows:
        dni, phone, email = re.sub("[^0-9]", "", r.dni or ""), re.sub("[^0-9]", "", r.telefono or ""), re.sub(r"^\s+|\s+$", "", r.email or "").lower()
        keys = {("d", dni)} if dni else set()
        keys |= {("e", email)} if email else set()
        keys |= {("t", phone)} if len(phone) >= 8 else set()
        out.append((origin, r[0], plain(f"{r.nombre} {r.apellido}"), plain(r.direccion), keys))
    return out


def near(records: list[tuple]) -> list[tuple]:
    """Every nearly agreeing pair, found by measuring all pairs with the same address digits."""
    groups, out = defaultdict(list), []
    for r in records:
        if r[3]:
            groups[re.sub("[^0-9]", "", r[3])].append(r)
    for group in groups.values():
        for a, b in combinations(sorted(group, key=lambda r: r[:2]), 2):
            if abs(len(a[2]) - len(b[2])) <= 2 and (n := edits(a[2], b[2])) <= 2 and (d := edits(a[3], b[3])) <= 2:
                out.append((a, b, n, d))
    return out


def expected_duplicates(own, branch) -> list[tuple]:
    pairs = near(compared(own, "cliente") + compared(branch, "sucursal"))
    return [(*a[:2], *b[:2], n, d) for a, b, n, d in pairs if not a[4] & b[4]]


def expected_import(own, branch) -> list[tuple]:
    by_dni, alike = {}, {}
    for r in sorted((r for r in own if r.dni is not None), key=lambda r: -r.id_cliente):
        by_dni[r.dni.rstrip(" ").lower()] = r.id_cliente
    for a, b, _, _ in near(compared(own, "cliente") + compared(branch, "sucursal")):
        if (a[0], b[0]) == ("cliente", "sucursal"):
            alike[b[1]] = min(a[1], alike.get(b[1], a[1]))
    last, new, out = max((r.id_cliente for r in own), default=0), {}, []
    limits = {"dni": 15, "nombre": 50, "apellido": 50, "telefono": 30, "email": 100, "direccion": 150}
    for r in sorted(branch, key=lambda r: r.id_registro):
        dni = None if r.dni is None else r.dni.rstrip(" ").lower()
        if dni in by_dni:
            out.append((r.id_registro, "existente", by_dni[dni]))
        elif r.id_registro in alike:
            out.append((r.id_registro, "revisar", alike[r.id_registro]))
        elif not re.fullmatch("[0-9]{7,9}", r.dni or "") or r.nombre is None or r.apellido is None or any(len(r[c] or "") > n for c, n in limits.items()):
            out.append((r.id_registro, "rechazado", None))
        elif dni in new:
            out.append((r.id_registro, "repetido", new[dni]))
        else:
            last += 1
            new[dni] = last
            out.append((r.id_registro, "nuevo", last))
    return out


def write_made_up(spark, folder) -> str:
    """Invented records full of small typing errors, exact copies and missing values."""
    rng, rows = random.Random(5), []
    for i in range(400):
        name, address = list(rng.choice(["ana", "Ío", "maría josé", "li"])), list(rng.choice(["Sur 12", "Sur 1 2", "Río 12, Ñ", "Sur 21"]))
        for text in (name, address):
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(text) + 1)
                text[at:at + rng.choice([0, 1])] = rng.choice(["", "a", "é", " "])
        dni = rng.choice([None, str(rng.randrange(10**6, 10**6 + 300)), "12.345", f"{rng.randrange(10**6, 10**6 + 300)} "])
        rows.append((i + 1, dni, "".join(name), rng.choice(["o", "oz", "paz"]), None, rng.choice([None, None, "x@mail.test"]), rng.choice(["".join(address)] * 9 + [None, " "])))
    own = [(*r[:1], r[1] or "", *r[2:]) for r in rows[:200]]
    spark.createDataFrame(own, TABLES["cliente"].struct).write.parquet(f"{folder}/cliente.parquet")
    spark.createDataFrame(rows[200:], FEEDS["cliente_sucursal"]).write.parquet(f"{folder}/cliente_sucursal.parquet")
    return str(folder)


@pytest.mark.parametrize("dataset", [*DATASETS, "made up"])
def test_duplicates_and_import(spark, tmp_path, dataset):
    d = write_made_up(spark, tmp_path) if dataset == "made up" else os.path.join(data_root(), dataset)
    own, branch = (spark.read.parquet(f"{d}/{n}.parquet").collect() for n in ("cliente", "cliente_sucursal"))
    found = D.client_duplicates_by_name(spark, d).collect()
    assert found
    assert_same_rows(found, expected_duplicates(own, branch), "client_duplicates_by_name")
    decided = D.import_branch_clients(spark, d, out_dir=str(tmp_path / "out")).collect()
    assert_same_rows(decided, expected_import(own, branch), "import_branch_clients")
    new, records = {r.id_cliente: r.id_registro for r in decided if r.decision == "nuevo"}, {r.id_registro: r for r in branch}
    stored = spark.read.parquet(str(tmp_path / "out" / "cliente")).collect()
    assert_same_rows(stored, [*own, *[(i, *records[n][1:]) for i, n in new.items()]], "cliente")


def test_records_are_dealt_out_once_a_side(spark):
    """Clients and branch records meet in a single join, so each is multiplied by its keys only once."""
    own, branch = (spark.createDataFrame([], s) for s in (TABLES["cliente"].struct, FEEDS["cliente_sucursal"]))
    plan = N.near_clients(own, branch)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Generate explode") == 2


def test_no_branch_records(spark, tmp_path):
    for name, schema in (("cliente", TABLES["cliente"].struct), ("cliente_sucursal", FEEDS["cliente_sucursal"])):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert D.client_duplicates_by_name(spark, str(tmp_path)).count() == 0
    assert D.import_branch_clients(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_correct_stored_values(spark, tmp_path, dataset):
    d = os.path.join(data_root(), dataset)
    changes = K.correct_stored_values(spark, d, out_dir=str(tmp_path / "out")).collect()
    assert changes
    assert_same_rows(changes, duckdb_rows(d, K.CORRECT_STORED_VALUES_SQL), "correct_stored_values")
    after = tmp_path / "after"
    for name in CORRECTED:
        rows = spark.read.parquet(str(tmp_path / "out" / name))
        assert rows.count() == spark.read.parquet(f"{d}/{name}.parquet").count()
        rows.write.parquet(f"{after}/{name}.parquet")
    assert K.correct_stored_values(spark, str(after)).count() == 0
    fixed = sum((r.tabla, r.columna) == ("cliente", "dni") for r in changes)
    before, left = (spark.read.parquet(f"{folder}/cliente.parquet").where(~valid_dni("dni")).count() for folder in (d, after))
    assert left == before - fixed
