"""Secrets in texts, told apart from copied examples by how widely each value is owned.

A scan finds assignments to password-like names, access keys, long hexadecimal strings and
long bare strings of mixed letters and digits. Every value's hash is then counted over the
whole corpus by distinct repositories and owners: an example key from a manual turns up with
many owners, a live credential with one or a few. Only hashes and offsets leave the scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import pin, read_corpus, text_or_empty
from motorledger.sources.tables import new_output_dir, write_parquet

KINDS = ("assign", "access", "hex", "bare")
#: `name = value`; the name in either ASCII case, a value of 8 characters or more.
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Runs without white space that are long enough for the other kinds.
LONG_RUN = re.compile(r"(?:^|(?<=\s))\S{16,}")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
FOUND = "struct<sha256:string,spans:array<struct<start:long,kind:int,end:long,value:long>>>"
#: A value seen with this many distinct owners is a copied example.
EXAMPLE_OWNERS = 4


def looks_random(value: str) -> bool:
    """Lower and upper case letters and at least three digits, as in generated keys."""
    return sum(c.isdigit() for c in value) >= 3 and value.lower() != value and value.upper() != value


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) by start, then kind; offsets in code points, end exclusive.
    A bare string is reported only outside the other kinds' matches."""
    found, lowered = [], text.lower()
    if any(name in lowered for name in NAMES):
        found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    bare = []
    for run in LONG_RUN.finditer(text):
        at, part = run.start(), run[0]
        found += [(at + m.start(), 1, at + m.end(), m[0]) for m in ACCESS.finditer(part)]
        found += [(at + m.start(), 2, at + m.end(), m[0]) for m in HEX.finditer(part)]
        bare += [(at + m.start(), 3, at + m.end(), m[0]) for m in BARE.finditer(part) if looks_random(m[0])]
    found += [b for b in bare if not any(b[0] < f[2] and f[0] < b[2] for f in found)]
    return sorted(found)


def written(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e, _ in spans)


def scan(text: Column) -> Column:
    """What `find_secrets` returns, with values as hashes, and the SHA-256 of the first three kinds' spans."""

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            every = [find_secrets(t) for t in texts]
            yield pd.DataFrame({
                "sha256": [hashlib.sha256(written([x for x in spans if x[1] < 3]).encode()).hexdigest() for spans in every],
                "spans": [[(s, k, e, xxhash.xxh3_64_intdigest(v) - 2**63) for s, k, e, v in spans] for spans in every],
            })

    return found(text)


def judge_spans(scanned: DataFrame, owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(_row, judged) for rows with spans: every span with `example`, whether its value is known
    from at least `owners` distinct owners. `scanned` has _row, found, _repository and _owner.

    A value's distinct repositories and owners are counted in steps that each fold equal rows
    before the shuffle, so a value found in a third of all documents stays cheap."""
    spans = scanned.where(F.size("found.spans") > 0).select("_row", "_repository", "_owner", F.explode("found.spans").alias("span"))
    value = F.col("span.value").alias("value")
    by_repository = spans.groupBy(value, "_owner", "_repository").agg(F.count(F.lit(1)).alias("n"))
    by_owner = by_repository.groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("_owner").alias("owners"), F.sum("repositories").alias("repositories"))
    known = spread.select(F.col("value").alias("_value"), ((F.col("owners") >= owners) & (F.col("repositories") >= owners)).alias("example"))
    judged = spans.join(known, F.col("span.value") == F.col("_value"))
    one = F.struct("span.start", "span.kind", "span.end", "example")
    return judged.groupBy("_row").agg(F.array_sort(F.collect_list(one)).alias("judged"))


def _scanned(docs: DataFrame, text_col: str, repository_col: str, owner_col: str) -> list[Column]:
    return [
        F.monotonically_increasing_id().alias("_row"), F.col(repository_col).cast("string").alias("_repository"),
        F.col(owner_col).cast("string").alias("_owner"), scan(text_or_empty(text_col)).alias("found"),
    ]


def report_secrets(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per row of `docs`: its id, n_assign, n_access, n_hex, base_sha256 of those spans,
    `spans` (`kind:start:end`, comma-joined, with bare strings that are no copied examples) and
    n_live, the number of spans whose value few owners have.

    Null and empty texts have no spans. Values without an owner count no owner for it."""
    scanned = pin(docs.select(F.col(id_col).alias("_id"), *_scanned(docs, text_col, repository_col, owner_col)))
    all_rows = scanned.join(judge_spans(scanned), "_row", "left")
    judged = F.coalesce("judged", F.array().cast("array<struct<start:long,kind:int,end:long,example:boolean>>"))
    shown = F.filter(judged, lambda s: (s["kind"] < 3) | ~s["example"])
    names = F.array(*map(F.lit, KINDS))
    kinds = F.transform("found.spans", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    text = F.transform(shown, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    return all_rows.select(
        F.col("_id").alias(id_col), *count, F.col("found.sha256").alias("base_sha256"), F.array_join(text, ",").alias("spans"),
        F.size(F.filter(judged, lambda s: ~s["example"])).cast("long").alias("n_live"),
    )


def mask(texts: pd.Series, judged: pd.Series) -> pd.Series:
    """Replaces each live value's span by [SECRET]; overlapping spans become one."""
    out = []
    for text, spans in zip(texts, judged, strict=True):
        parts, at = [], 0
        for s in spans:
            if not s["example"] and s["end"] > at:
                parts += [text[at:s["start"]], "[SECRET]"] if s["start"] >= at else []
                at = s["end"]
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out, dtype="object")


def mask_secrets(docs: DataFrame, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """`docs` with live-looking secrets masked in the text; copied examples stay. Texts without
    a finding, nulls included, are passed on as they are, and only the others are shuffled."""
    columns, spark = docs.columns, docs.sparkSession
    whole = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_doc")
    stored = write_parquet(docs.select(whole, *_scanned(docs, text_col, repository_col, owner_col)), new_output_dir(spark, "secrets"))
    clean = stored.where(F.size("found.spans") == 0).select("_doc.*")
    found = stored.where(F.size("found.spans") > 0).join(judge_spans(stored), "_row")
    masking = F.pandas_udf(mask, "string")
    masked = [masking(F.col(f"_doc.`{c}`"), "judged").alias(c) if c == text_col else F.col(f"_doc.`{c}`") for c in columns]
    return clean.unionByName(found.select(*masked))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; a document stands for its repository, its source for the owner."""
    return report_secrets(read_corpus(spark, tables_dir, "documents"), "doc_id", "text", "doc_id", "source")
