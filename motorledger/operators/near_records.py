"""Client records that nearly agree in name and address, though typed differently.

Two records nearly agree when at most two edits separate their names, at most two their addresses,
and both addresses hold the same digits in the same order. Comparing all records with all others is
out of the question, so candidates meet on a key: cut the shorter name into three parts, and two
edits leave at least one part whole in the longer name, at most two places off. Each name gives three
keys for its own parts and twelve for the parts that a name up to two characters shorter could have;
the address digits belong to every key. Candidates are then measured exactly, so no pair is lost and
none is wrong.

It makes no difference which of the two names is cut. Between two tables the names of the larger one
are cut, which gives three keys each, and those of the smaller one give nineteen keys, for parts of names
up to two characters shorter or longer. A record is dealt out once for each key, with nothing but what is measured.

Records that are alike in all that is compared are measured once, and expanded only into the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorledger.functions.columns import norm
from motorledger.operators.clients import CLIENT_COLUMNS, broken_insert_rule
from motorledger.operators.identity import person_keys
from motorledger.operators.ids import consecutive_ids
from motorledger.sources.tables import pin

EDITS = 2
PARTS = EDITS + 1
KEYS = ["_dni", "_email", "_telefono"]


def _plain(c: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def _digits(address: Column) -> Column:
    return F.regexp_replace(address, "[^0-9]", "")


def comparable(records: DataFrame, id_col: str, origin: str) -> DataFrame:
    """(origen, id, _name, _address, _digits and the keys of KEYS) of the records with an address."""
    named = records.select(
        F.lit(origin).alias("origen"), F.col(id_col).alias("id"), _plain(F.concat("nombre", F.lit(" "), "apellido")).alias("_name"),
        _plain(F.col("direccion")).alias("_address"), *[k.alias(name) for k, name in zip(person_keys(), KEYS, strict=True)])
    return named.where("_address <> ''").withColumn("_digits", _digits(F.col("_address")))


def _key(part: int, length: Column, start: Column, size: Column) -> Column:
    return F.xxhash64("_digits", F.lit(part), length, F.substring(F.col("_name"), start + 1, size))


def _parts(length: Column) -> list[tuple[Column, Column]]:
    """(start, size) of the three parts of a name of this length."""
    cuts = [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]
    return [(cuts[i], cuts[i + 1] - cuts[i]) for i in range(PARTS)]


def own_keys() -> Column:
    """One key for each part of the record's own name."""
    n = F.char_length("_name")
    return F.array(*[_key(i, n, start, size) for i, (start, size) in enumerate(_parts(n))])


def reaching_keys(longest: int) -> Column:
    """The keys under which names within reach, from two characters shorter to `longest` characters longer,
    would have an untouched part. If the edits before part i number i or fewer, and those behind it no
    more than the rest, the part has moved by no more than either, which leaves few places to look."""
    n, keys = F.char_length("_name"), []
    for fewer in range(-longest, EDITS + 1):
        length = n - fewer
        for i, (start, size) in enumerate(_parts(length)):
            for shift in range(max(-i, fewer - (EDITS - i)), min(i, fewer + EDITS - i) + 1):
                at = start + shift
                keys.append(F.when((length >= 0) & (at >= 0) & (at + size <= n), _key(i, length, at, size)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def near_pairs(cut: DataFrame, sought: DataFrame, longest: int, condition: Column) -> DataFrame:
    """The rows of `cut` (side a) beside those of `sought` (side b) that nearly agree with them, once for each key
    they share. Names of `cut` may be up to `longest` characters longer. `condition` may compare columns of both sides."""
    a = cut.withColumn("_key", F.explode(own_keys())).drop("_digits").alias("a")
    b = sought.withColumn("_key", F.explode(reaching_keys(longest))).drop("_digits").alias("b")
    same_digits = _digits(F.col("a._address")) == _digits(F.col("b._address"))
    near = (_edits("_address") >= 0) & (_edits("_name") >= 0) & same_digits
    # Spark's estimate of a table's size leaves out what the keys multiply, so neither side may be broadcast.
    return a.join(b.hint("merge"), (F.col("a._key") == F.col("b._key")) & condition & near)


def _edits(column: str) -> Column:
    return F.levenshtein(F.col(f"a.{column}"), F.col(f"b.{column}"), EDITS)


def duplicates_by_name(cliente: DataFrame, branch: DataFrame) -> DataFrame:
    """Pairs of records, of the client table, of the branch or of both, that nearly agree and share
    neither id number, email nor phone."""
    compared = ["_name", "_address", "_digits", *KEYS]
    both = comparable(cliente, "id_cliente", "cliente").unionByName(comparable(branch, "id_registro", "sucursal"))
    records = pin(both.withColumn("clase", F.unhex(F.sha2(F.to_json(F.struct(*compared)), 256))))
    classes = records.select("clase", *compared).dropDuplicates(["clase"])
    # Of two equally long names either could be the shorter; a class meets itself only where no key is set.
    keyless = F.coalesce(*KEYS).isNull().alias("_keyless")
    once = (F.char_length("a._name") < F.char_length("b._name")) | (F.col("a.clase") < F.col("b.clase")) | (
        (F.col("a.clase") == F.col("b.clase")) & F.col("a._keyless"))
    measured = classes.select("clase", "_name", "_address", "_digits", keyless)
    pairs = near_pairs(measured, measured, 0, once).select(
        F.col("a.clase").alias("clase_a"), F.col("b.clase").alias("clase_b"),
        _edits("_name").alias("ediciones_nombre"), _edits("_address").alias("ediciones_direccion")).distinct()
    # Only pairs that nearly agree fetch their keys.
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("clase").alias(f"clase_{side}"), *[F.col(k).alias(k + side) for k in KEYS]), f"clase_{side}")
    for k in KEYS:
        pairs = pairs.where(~F.coalesce(F.col(k + "a") == F.col(k + "b"), F.lit(False)))
    members = records.select("clase", F.struct("origen", "id").alias("record"))
    expanded = (
        pairs.join(members.select(F.col("clase").alias("clase_a"), F.col("record").alias("r")), "clase_a")
        .join(members.select(F.col("clase").alias("clase_b"), F.col("record").alias("s")), "clase_b")
        .where((F.col("clase_a") != F.col("clase_b")) | (F.col("r") < F.col("s"))))
    low, high = F.least("r", "s"), F.greatest("r", "s")
    return expanded.select(
        low["origen"].alias("origen_a"), low["id"].alias("id_a"), high["origen"].alias("origen_b"), high["id"].alias("id_b"),
        "ediciones_nombre", "ediciones_direccion")


def near_clients(cliente: DataFrame, branch: DataFrame) -> DataFrame:
    """(id_registro, parecido): for each branch record that nearly agrees with a client, the least such client."""
    compared = ["_name", "_address", "_digits"]
    known, new = comparable(cliente, "id_cliente", "cliente"), comparable(branch, "id_registro", "sucursal")
    clients = known.groupBy(*compared).agg(F.min("id").alias("id"))
    least = near_pairs(clients, new.select(*compared).distinct(), EDITS, F.lit(True)).groupBy("b._name", "b._address").agg(F.min("a.id").alias("parecido"))
    return new.join(least, ["_name", "_address"]).select(F.col("id").alias("id_registro"), "parecido")


def import_decisions(cliente: DataFrame, branch: DataFrame) -> DataFrame:
    """`branch` with the decision on each record and id_cliente, the client that it is, resembles or becomes.

    existente: a client has its DNI. revisar: it nearly agrees with a client. rechazado: it breaks a
    rule for new clients. repetido: an earlier new record has its DNI. nuevo: it becomes a client."""
    taken = cliente.select(norm("dni").alias("_k"), "id_cliente").groupBy("_k").agg(F.min("id_cliente").alias("_known"))
    judged = branch.withColumn("_k", norm("dni")).join(taken, "_k", "left").join(near_clients(cliente, branch), "id_registro", "left")
    decision = F.when(F.col("_known").isNotNull(), "existente").when(F.col("parecido").isNotNull(), "revisar").when(broken_insert_rule().isNotNull(), "rechazado")
    judged = pin(judged.withColumn("decision", decision))
    firsts = judged.where("decision IS NULL").groupBy("_k").agg(F.min("id_registro").alias("_first"))
    last = cliente.agg(F.max("id_cliente")).first()[0] or 0
    numbered = consecutive_ids(firsts, ["_first"], "_new", last)
    settled = F.coalesce("decision", F.when(F.col("id_registro") == F.col("_first"), "nuevo").otherwise("repetido"))
    client = F.when(F.col("decision") == "existente", F.col("_known")).when(F.col("decision") == "revisar", F.col("parecido")).when(F.col("decision").isNull(), F.col("_new"))
    return judged.join(numbered, "_k", "left").select(*branch.columns, settled.alias("decision"), client.alias("id_cliente"))


def with_imported(cliente: DataFrame, decided: DataFrame) -> DataFrame:
    """The client table with the new records behind the existing ones."""
    return cliente.select(CLIENT_COLUMNS).unionByName(decided.where("decision = 'nuevo'").select(CLIENT_COLUMNS))
