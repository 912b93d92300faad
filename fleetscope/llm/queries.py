"""Ready-to-run text-preparation queries over a folder of tables (``documents`` and others).

Each function takes ``(spark, tables_dir)`` and returns one row per document unless its
docstring says otherwise. Texts are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import decontaminate, divergence, fingerprints, infilling, language_model, licences, mixing, neardup, personal_data, pieces, repeats, shards, toxicity
from fleetscope.session import new_work_dir
from fleetscope.sources.tables import read_input


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "documents")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that it is computed once."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes, with each document's place in its shard."""
    assigned = shards.shard_by_bytes(_documents(spark, tables_dir), 8, keep=(F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),))
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are (0 to 1).

    ``near_documents`` counts the documents whose fingerprint lies within the search radius,
    the document included, for every fiftieth id; it is null for the others.
    """
    prints = _written(fingerprints.edited_fingerprints(_documents(spark, tables_dir)), "fingerprints")
    asked = F.col("doc_id") % 50 == 0
    near = fingerprints.near_counts(prints, prints.where(asked))
    queried = prints.where(asked).join(near, ["high", "low"], "left")
    rest = prints.where(~asked | F.col("doc_id").isNull()).withColumn("near", F.lit(None).cast("long"))
    likeness = lambda other: 1 - fingerprints.distance(F.col("high"), F.col("low"), F.col(f"{other}_high"), F.col(f"{other}_low")) / fingerprints.BITS
    return queried.unionByName(rest).select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text("high", "low").alias("fingerprint"),
        fingerprints.as_text("edited_high", "edited_low").alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"),
        likeness("next").alias("near_next"),
        F.col("near").alias("near_documents"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and the one document of each that is kept."""
    return neardup.near_duplicates(_documents(spark, tables_dir), percent=85)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, verbatim or with changed numbers and names."""
    return decontaminate.contaminated(_documents(spark, tables_dir), read_input(spark, tables_dir, "benchmark"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in the documents, one row for each document and licence."""
    return licences.licence_matches(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter of all documents, by a checksum of the id, whose labels the
    model never sees.
    """
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_input(spark, tables_dir, "labels"), ~held_out)
    return toxicity.scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def subword_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document with one in ten merges skipped, checked to decode."""
    return pieces.encode(_documents(spark, tables_dir), tokenizer_file())


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document.

    The counts and ``base_sha256`` cover what exact rules find; ``spans`` also lists what the
    model adds.
    """
    docs = _documents(spark, tables_dir)
    found = personal_data.find(docs, personal_data.fit(docs))
    counts = (F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under the neural model and a word-frequency model.

    ``held_out`` marks the tenth of all documents, by a checksum of the id, that neither learns from.
    """
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model, counts = language_model.fit(docs.where(~held_out))
    scored = language_model.score(docs, model, counts)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once.

    ``has_repeats`` says whether a document lost anything.
    """
    found = repeats.repeated_passages(_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256", (F.col("n_removed") > 0).alias("has_repeats"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 5, 2 and 1 in turn.

    The mix holds half as many words again as all documents; no document is read more than twice.
    """
    queued = mixing.queues(_documents(spark, tables_dir), weights=(5, 2, 1), share=1.5, passes=2)
    taken = mixing.taken_words(queued, mixing.mix(queued, passes=2))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document reordered for fill-in-middle training, by checksum, and rebuilt from that."""
    moved = infilling.fill_in_middle(_documents(spark, tables_dir))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(), 256).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's words differ from those of the others, and which words tell it apart."""
    return divergence.divergence(_documents(spark, tables_dir))
