"""Plain sequential replays of the ordered feeds, one request or statement at a time.

They restate the rules in the simplest possible form; the set-based Spark jobs are checked
against them on small tables.
"""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb

LIMITS = {"dni": 15, "nombre": 50, "apellido": 50, "telefono": 30, "email": 100, "direccion": 150}


def rows(path: str, sql: str = "SELECT * FROM t") -> list[dict]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def rt(s):
    return None if s is None else s.rstrip(" ")


def nm(s):
    return None if s is None else s.rstrip(" ").lower()


def replay_clients(clients: list[dict], requests: list[dict], referenced: set[int]):
    """Apply client requests one by one.

    Returns (clients by id, log by id_solicitud, ids of modified clients, versions by id); a
    version is [desde, hasta, client]."""
    state = {c["id_cliente"]: dict(c) for c in clients}
    versions = {i: [[None, None, dict(c)]] for i, c in state.items()}
    next_id = max(state) if state else 0
    unique = {r["id_solicitud"]: r for r in reversed(requests)}.values()
    log, touched = {}, set()
    for r in sorted(unique, key=lambda r: (r["recibido_en"], r["id_solicitud"])):
        campos, op, proc = r["campos"] or [], r["operacion"], r["via"] == "procedimiento"
        given = {c: r[c] if c in campos else None for c in LIMITS}
        entry = log[r["id_solicitud"]] = {"id_insertado": None, "filas": 0, "motivo": None, "id_cliente": r["id_cliente"]}
        if op == "insertar":
            sets = given if proc else given | {"telefono": None, "direccion": None}
        elif proc:
            sets = {c: given[c] for c in ("telefono", "email", "direccion")}
        else:
            sets = {c: r[c] for c in ("nombre", "apellido", "email") if c in campos}
        if proc:
            hits = [r["id_cliente"]] if r["id_cliente"] in state else []
        else:
            hits = [i for i, c in state.items() if r["dni"] is not None and rt(c["dni"]) == rt(r["dni"])]

        if op != "insertar" and not hits:
            entry["motivo"] = "inexistente"
        elif op == "eliminar":
            entry["motivo"] = "referenciado" if any(i in referenced for i in hits) else None
        elif any(c in sets and sets[c] is None for c in ("nombre", "apellido")):
            entry["motivo"] = "nulo"
        elif op == "insertar" and re.fullmatch("[0-9]{7,9}", sets["dni"] or "") is None:
            entry["motivo"] = "dni"
        elif any(v is not None and len(v) > LIMITS[c] for c, v in sets.items()):
            entry["motivo"] = "largo"
        elif op == "insertar" and any(nm(c["dni"]) == nm(sets["dni"]) for c in state.values()):
            entry["motivo"] = "duplicado"
        entry["bloqueada"] = entry["motivo"] == "referenciado"
        if entry["motivo"]:
            continue

        at = r["recibido_en"]
        entry["filas"] = 1 if op == "insertar" else len(hits)
        if op == "insertar":
            next_id += 1
            entry["id_insertado"] = next_id
            state[next_id] = {"id_cliente": next_id, **sets}
            versions[next_id] = [[at, None, dict(state[next_id])]]
        elif op == "eliminar":
            for i in hits:
                versions[i][-1][1] = at
                del state[i]
        else:
            for i in hits:
                touched.add(i)
                if any(state[i][c] != v for c, v in sets.items()):
                    state[i].update(sets)
                    versions[i][-1][1] = at
                    versions[i].append([at, None, dict(state[i])])
    return state, log, touched, versions


def money(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"))


OP_NAMES = ("alta", "modificacion", "baja")
OP_ORDER = {name: i for i, name in enumerate(OP_NAMES)}


def replay_lines(destino, lines, parents, items, changes, vehicles=None):
    """Apply line change statements one by one.

    lines: {id: {parent, item, qty, price}}; parents: {id: total}; items: set of ids;
    vehicles: {id: estado} for sales (None for repairs). Returns (totals, lines, vehicles,
    {(destino, lote, operacion): (accepted, reason, lines affected)}).
    """
    sale = destino == "venta"
    lc, pc, ic = ("id_detalle_venta", "id_venta", "id_vehiculo") if sale else (
        "id_detalle_reparacion", "id_reparacion", "id_repuesto")
    seen, chs = set(), []
    for c in changes:
        if c["destino"] == destino and c["id_cambio"] not in seen:
            seen.add(c["id_cambio"])
            chs.append(c)
    stmts = {}
    for c in chs:
        stmts.setdefault((c["lote"], OP_ORDER[c["operacion"]]), []).append(c)
    lines = {k: dict(v) for k, v in lines.items()}
    vehicles = dict(vehicles) if vehicles is not None else None
    next_id = max(lines) if lines else 0
    touched = set()

    def valid(q, p):
        if q is None or p is None:
            return False
        return (q == 1 and p > 0) if sale else (q > 0 and p >= 0)

    def fault(line):
        if not valid(line["qty"], line["price"]):
            return "valor"
        return None if line["parent"] in parents and line["item"] in items else "referencia"

    log = {}
    for key in sorted(stmts):
        group = sorted(stmts[key], key=lambda c: c["id_cambio"])
        op, faults, affected = key[1], set(), 0
        if op == 0:
            made = [{"parent": c[pc], "item": c[ic], "qty": c["cantidad"], "price": c["precio_unit"]} for c in group]
            faults = {fault(line) for line in made}
            if sale and any(nm(vehicles.get(line["item"])) in ("vendido", "baja") for line in made):
                faults.add("vehiculo")
            if faults == {None}:
                for line in made:
                    next_id += 1
                    lines[next_id] = line
                    touched.add(line["parent"])
                    if sale:
                        vehicles[line["item"]] = "vendido"
                affected = len(made)
        elif op == 1:
            live = [c for c in group if c[lc] in lines]
            results = {}
            for c in live:
                given = {"parent": c[pc], "item": c[ic], "qty": c["cantidad"], "price": c["precio_unit"]}
                results[c[lc]] = lines[c[lc]] | {k: v for k, v in given.items() if v is not None}
                faults.add(fault(results[c[lc]]))
            if len(results) < len(live):
                faults.add("repetida")
            if faults <= {None}:
                for lid, new in results.items():
                    touched |= {lines[lid]["parent"], new["parent"]}
                    lines[lid] = new
                affected = len(results)
        else:
            for c in group:
                if c[lc] in lines:
                    gone = lines.pop(c[lc])
                    affected += 1
                    touched.add(gone["parent"])
                    if sale and gone["item"] in vehicles and nm(vehicles[gone["item"]]) == "vendido":
                        vehicles[gone["item"]] = "disponible"
        reason = next((r for r in ("vehiculo", "repetida", "valor", "referencia") if r in faults), None)
        log[(destino, key[0], OP_NAMES[op])] = (reason is None, reason, affected)
    sums = {}
    for v in lines.values():
        if v["qty"] is not None and v["price"] is not None:
            sums[v["parent"]] = sums.get(v["parent"], Decimal(0)) + v["qty"] * v["price"]
    totals = {p: (sums.get(p, Decimal(0)) if p in touched else t) for p, t in parents.items()}
    return totals, lines, vehicles, log
