"""From raw documents to packed training sequences, stage by stage.

    toxicity         documents that the toxicity model rejects are dropped
    quality_rules    documents that fail the quality rules are dropped
    near_duplicates  one document of each near-duplicate group stays
    secrets          live-looking secrets are masked in the text
    packing          what is left becomes token sequences without padding

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last keep the
columns of their input. `run` stores each stage's result in the shared checkpoint folder and
hands the stored table on, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorledger.llm.common import read_corpus, tokenizer_file
from motorledger.llm.packing import pack_documents
from motorledger.llm.quality_rules import apply_quality_rules, with_trusted
from motorledger.llm.secret_scan import mask_secrets
from motorledger.llm.simhash import drop_near_duplicates
from motorledger.llm.toxicity import SAMPLE, fit_toxicity, labelled_sample, score_toxicity
from motorledger.sources.tables import new_output_dir, write_parquet


def keep_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The rows of `docs` for which `judge`, given doc_id and text, meets the condition. The whole
    row travels in one struct, so columns that `judge` adds never clash with the documents' own."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")
    return judge(docs.select(row, "doc_id", "text")).where(condition).select("_doc.*")


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents predicted to be toxic; the model is fitted on labelled ones among them."""
    pairs = labelled_sample(docs, read_corpus(spark, tables_dir, "labels"), "doc_id", "text", "toxic", SAMPLE)
    model = fit_toxicity([t for t, _ in pairs], [y for _, y in pairs])
    return keep_where(docs, lambda d: score_toxicity(d, "text", model), F.col("predicted") == 0)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that fail the quality rules; documents labelled good are the target."""
    labels = read_corpus(spark, tables_dir, "labels")

    def judge(texts: DataFrame) -> DataFrame:
        return apply_quality_rules(with_trusted(texts, labels, "doc_id", "quality"), "text", F.col("_trusted"))

    return keep_where(docs, judge, F.col("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs, "doc_id", "text", shingle=3)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets whose value few sources have; all documents stay."""
    return mask_secrets(docs, "text", "doc_id", "source")


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per token sequence with its ids: at most 2048, each document ended by id 1."""
    return pack_documents(docs.select("doc_id", "text"), "text", tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences, stored apart by
    bucket: each folder holds sequences of one length, ready to be batched."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        by = ["bucket"] if stage is packing else None
        docs = write_parquet(stage(spark, docs, tables_dir), new_output_dir(spark, f"corpus-{name}"), by)
    return docs
