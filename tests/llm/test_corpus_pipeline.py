"""The corpus pipeline as a whole and stage by stage, on a made-up corpus with odd texts.

Insults, addresses and numbers in it are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fleetscope.llm import pieces
from fleetscope.llm.queries import tokenizer_file
from tests.conftest import spark
from tests.llm.test_text_operators import table, words_of

ITEM = "A train leaves the town of Springfield at 40 km an hour and meets Alice after 3 hours of steady travel on the old line"
MAIL = "write to jane.roe@mail.example.com soon"
# Ids of the odd texts: missing, empty, blank, one word, very long.
ODD = {900: None, 901: "", 902: " \n", 903: "word", 904: "plain text " * 20_000}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables. Of 240 texts every fourth is toxic; 300 to 303 are what the stages look for."""
    rng = random.Random(12)
    texts = {i: words_of(rng, 40) + (" idiot " if i % 4 == 0 else " ") + words_of(rng, 5) for i in range(240)}
    texts |= ODD | {
        300: texts[1],
        301: f"{words_of(rng, 9)}. {ITEM.replace('Springfield', 'Riverton').replace('40', '65')} {words_of(rng, 9)}",
        302: f"{words_of(rng, 20)} {MAIL}",
        303: f"{words_of(rng, 20)} 1d10t {words_of(rng, 5)}",
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    table(spark, texts.values(), texts.keys()).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_each_stage_decides_about_its_own_input(spark, corpus):
    folder, texts = corpus
    docs = documents(spark, folder)
    toxic = {i for i in range(0, 240, 4)} | {303}
    dropped = {corpus_pipeline.drop_toxic: toxic, corpus_pipeline.drop_near_duplicates: {300}, corpus_pipeline.drop_benchmark_items: {301}}
    for stage, gone in dropped.items():
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert ids(kept) == set(texts) - gone, stage.__name__
    clean = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert clean.columns == docs.columns
    changed = {r.doc_id: r.text for r in clean.collect() if r.text != texts[r.doc_id]}
    assert changed == {302: texts[302].replace("jane.roe@mail.example.com", "[email]")}


def test_whole_pipeline(spark, corpus):
    folder, texts = corpus
    result = corpus_pipeline.run(spark, folder)
    assert ids(result) == set(texts) - set(range(0, 240, 4)) - {300, 301, 303}
    assert result.where("NOT lossless").count() == 0
    decoded = {r.doc_id: r.text for r in pieces.decode(result, tokenizer_file()).collect()}
    assert decoded[302].endswith("write to [email] soon")
    assert {i: decoded[i] for i in ODD} == {i: t or "" for i, t in ODD.items()}


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_empty_tables_and_repeated_rows(spark, corpus, stage):
    folder, _ = corpus
    docs = documents(spark, folder)
    assert stage(spark, docs.limit(0), folder).count() == 0
    few = docs.where("doc_id IN (1, 2, 302, 900, 901)")
    once, twice = (stage(spark, df, folder) for df in (few, few.union(few)))
    assert once.count() == 5 and twice.count() == 10 and ids(twice) == ids(once)
