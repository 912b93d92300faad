"""Clean a corpus and turn it into subword pieces, one stage after another.

Each stage takes the documents its predecessor kept, with all their columns, and decides for
itself; :func:`run` writes every stage's result as Parquet to the shared folder and reads it back
for the next, so a lost executor costs at most one stage's work.

Documents without text stay: nothing is found in them, and they give no pieces. Rows that share an id
are one document, so they stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import decontaminate, neardup, personal_data, pieces, toxicity
from fleetscope.llm.queries import tokenizer_file
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_input

REJECT_FROM = 0.3
# Percent of shared shingles from which two documents are near-duplicates.
NEAR = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3, by a model of all labelled documents."""
    model = toxicity.fit(docs, read_input(spark, tables_dir, "labels"))
    toxic = toxicity.scores(docs, model).where(F.col("score") >= REJECT_FROM)
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    repeated = neardup.near_duplicates(docs, NEAR).where(~F.col("kept")).select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark, also none with changed numbers or names."""
    found = decontaminate.contaminated(docs, read_input(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with addresses, card and phone numbers replaced by their kind in brackets."""
    return personal_data.find(docs, personal_data.fit(docs), redact=True)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Subword pieces of every document: ``doc_id, pieces, n_pieces, lossless``."""
    return pieces.encode(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("personal_data", redact_personal_data),
    ("subword_pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_input(spark, tables_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
