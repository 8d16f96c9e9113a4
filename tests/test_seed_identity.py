"""The full load against a one-row-at-a-time replay, and identity groups against union-find."""

from __future__ import annotations

import os
import re

import pytest

from motorledger.plans import identity, integrity as IP, seeding
from motorledger.schema import STORED_TABLES, TABLES
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows
from tests.sequential import nm, rows

ROW_RULE_SQL = [
    IP.NOT_NULL_VIOLATIONS_SQL, IP.LENGTH_VIOLATIONS_SQL, IP.DNI_FORMAT_VIOLATIONS_SQL, IP.MODEL_YEAR_VIOLATIONS_SQL,
    IP.VIN_LENGTH_VIOLATIONS_SQL, IP.PLATE_FORMAT_VIOLATIONS_SQL, IP.STATUS_VIOLATIONS_SQL, IP.AMOUNT_VIOLATIONS_SQL,
    IP.QUANTITY_VIOLATIONS_SQL,
]


def replay_seed(d):
    """(accepted rows by table and key, quarantine) of loading one row at a time."""
    broken = {}
    for sql in ROW_RULE_SQL:
        for table, rule, _, i in duckdb_rows(d, sql):
            broken.setdefault((table, i), []).append(rule)
    accepted: dict[str, dict] = {}
    quarantine = []
    for name in STORED_TABLES:
        spec = TABLES[name]
        table = rows(os.path.join(d, f"{name}.parquet"), "SELECT DISTINCT * FROM t")
        acc, values, held = {}, {c: set() for c in spec.unique}, set()
        for r in sorted(table, key=lambda r: r[spec.key]):
            vehicle = accepted["vehiculo"].get(r["id_vehiculo"]) if name == "detalle_venta" else None
            rules = []
            if vehicle and (nm(vehicle["estado"]) in ("vendido", "baja") or r["id_vehiculo"] in held):
                rules.append("vendido")
            rules += broken.get((name, r[spec.key]), [])
            rules += ["primary_key"] * (r[spec.key] in acc) + ["unique"] * any(nm(r[c]) in values[c] for c in spec.unique)
            refs = [r[fk.column] is None or r[fk.column] in accepted[fk.parent] for fk in spec.foreign_keys]
            refs += [r[column] is None or r[column] in allowed for column, allowed in spec.literal_refs]
            rules += ["foreign_key"] * (not all(refs))
            if rules:
                quarantine.append((name, r[spec.key], rules[0]))
                continue
            acc[r[spec.key]] = r
            held.add(r.get("id_vehiculo"))
            for c in spec.unique:
                values[c].add(nm(r[c]))
        accepted[name] = acc
    return accepted, quarantine


def test_seed_load(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    accepted, quarantine = replay_seed(sf001)
    want = [(name, len(found), sum(q[0] == name for q in quarantine)) for name, found in accepted.items()]
    assert_same_rows(seeding.seed_load(spark, sf001, out_dir=out).collect(), want, "counts")
    assert_same_rows(spark.read.parquet(f"{out}/cuarentena").collect(), quarantine, "quarantine")
    sold = {r["id_vehiculo"] for r in accepted["detalle_venta"].values()}
    states = [(i, "vendido" if i in sold else r["estado"]) for i, r in accepted["vehiculo"].items()]
    assert_same_rows(spark.read.parquet(f"{out}/vehiculo").select("id_vehiculo", "estado").collect(), states, "vehicles")
    for header, lines in (("venta", "detalle_venta"), ("reparacion", "reparacion_repuesto")):
        key, sums = f"id_{header}", {}
        for r in accepted[lines].values():
            sums[r[key]] = sums.get(r[key], 0) + r["cantidad"] * r["precio_unit"]
        totals = [(i, sums.get(i, r["total"])) for i, r in accepted[header].items()]
        assert_same_rows(spark.read.parquet(f"{out}/{header}").select(key, "total").collect(), totals, header)


def test_quarantine_of_odd_rows(spark, odd_dir):
    assert_same_rows(seeding.seed_quarantine(spark, odd_dir).collect(), replay_seed(odd_dir)[1], "seed_quarantine")


def union_find_groups(clients):
    parent = {c["id_cliente"]: c["id_cliente"] for c in clients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in clients:
        keys = []
        d = re.sub(r"[^0-9]", "", c["dni"] or "")
        if d:
            keys.append("d" + d)
        e = (c["email"] or "").strip(" \t\n\r\x0b\x0c").lower()
        if e:
            keys.append("e" + e)
        t = re.sub(r"[^0-9]", "", c["telefono"] or "")
        if len(t) >= 8:
            keys.append("t" + t)
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(c["id_cliente"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c["id_cliente"]
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return [(i, min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_identity_groups(spark, dataset):
    d = os.path.join(data_root(), dataset)
    want = union_find_groups(rows(os.path.join(d, "cliente.parquet")))
    assert_same_rows(identity.client_identity_groups(spark, d).collect(), want, "client_identity_groups")
