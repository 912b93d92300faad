"""Source divergence: how the words of each source differ from those of the other sources.

Within a language, every source has a smoothed share (in billionths) for each term that occurs in
enough documents. Two sources differ by the sum, over all terms, of the squared difference of their
shares divided by the other's share. Comparing all sources over all terms is a cube of (source,
other source, term). It is cut into cells of a block of sources, another block of sources and a block
of terms. A task owns a cell: it gets the two slices of counts that meet there, and returns one
partial sum for each pair of sources. The partial sums then add up along the terms.

Cells hold a bounded number of counts, whatever a source's or a term's share of the corpus. Only
counts above zero are stored and moved; terms that no source of a cell has are added by number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import LOWER, text_column
from fleetscope.session import new_work_dir

SCALE = 1_000_000_000
# Sources and terms on one side of a cell, on average.
SOURCE_BLOCK, TERM_BLOCK = 32, 4096
# Distinct terms a task counts before it passes them on.
HELD_TERMS = 200_000
# Bytes of a text that are split at once.
PART_BYTES = 1024 * 1024
# Bytes that belong to terms keep their (lower-cased) value; all others separate.
_TERM_BYTES = bytes(int(LOWER[b]) if b >= 0x80 or chr(b).isalpha() else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text, a part of it at a time."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        to = text.find(b" ", at + PART_BYTES)
        to = len(text) if to < 0 else to
        yield text[at:to].split()
        at = to


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and the documents that have it, by language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            # One row without a term keeps sources whose texts have none.
            terms = pa.array([None, *n], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), terms, pa.array([0, *n.values()]), pa.array([0, *(docs[t] for t in n)])],
                names=["lang", "source", "term", "n", "docs"],
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text_column(batch)):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            before, own = len(n), set()
            for terms in _terms(text.as_buffer().to_pybytes()) if text.is_valid else ():
                n.update(terms)
                own.update(terms)
            docs.update(own)
            held += len(n) - before
            if held > HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one; exact for any count."""
    part = (n + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.when(terms > 0, 1 + F.call_function("div", part, F.greatest(total + terms, F.lit(1)).cast("decimal(19,0)"))).otherwise(1)


def _gain(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _cell(table: pa.Table, one_block: bool) -> pa.Table:
    """Partial sums of one cell: ``source_no, item_no, value, terms`` for each pair in it.

    A cell of one block of sources compares all of them, any other those of the two blocks.
    """
    column = {c: table.column(c).to_numpy(zero_copy_only=False) for c in ("source_no", "side", "p")}
    term = table.column("term_no").combine_chunks()
    counted = term.is_valid().to_numpy(zero_copy_only=False)
    # Rows without a term give every source of the cell its share for a count of zero.
    sources, first = np.unique(column["source_no"][~counted], return_index=True)
    side, nothing = column["side"][~counted][first], column["p"][~counted][first]
    terms, place = np.unique(term.filter(pa.array(counted)).to_numpy(zero_copy_only=False), return_inverse=True)
    p = np.repeat(nothing[:, None], len(terms), axis=1)
    p[np.searchsorted(sources, column["source_no"][counted]), place] = column["p"][counted]
    found = []
    for i, a in enumerate(sources):
        others = np.flatnonzero(sources != a) if one_block else np.flatnonzero(side != side[i])
        found.append((np.full(len(others), a), sources[others], ((p[i] - p[others]) ** 2 // p[others]).sum(axis=1)))
    a, b, value = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    return pa.table({"source_no": a, "item_no": b, "value": value, "terms": np.full(len(a), len(terms), np.int64)})


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Each source against the others of its language, and its most telling terms.

    Terms are runs of letters (A-Z lower-cased) and of characters beyond ASCII, kept where at least
    ``min_docs`` documents of the language have them. Returns ``lang, source, part, item, value,
    rank``. Part ``pair`` has every other source of the language with the sum over all kept terms;
    part ``term`` has the ``top`` terms that are more frequent in the source than in the language as
    a whole. Ranks start at 1 for the largest value; equal values follow the item's bytes. Missing
    texts, languages and sources count as empty text. A language without kept terms has pairs of
    value 0; a language with one source has none. An empty table gives no rows, repeated rows count
    each, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "divergence")
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    everywhere = Window.partitionBy("lang", "term")
    kept = counts.withColumns({"_docs": F.sum("docs").over(everywhere), "lang_n": F.sum("n").over(everywhere), "_first": F.min("source").over(everywhere)})
    kept = kept.where(F.col("term").isNull() | (F.col("_docs") >= min_docs))
    kept.select("lang", "source", "term", "n", "lang_n", (F.col("source") == F.col("_first")).alias("first")).write.parquet(f"{path}/counts")
    kept = spark.read.parquet(f"{path}/counts")

    # One row per source, with its language's totals; each term counts once, at its first source.
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("_terms"), F.sum(F.when(F.col("first"), F.col("lang_n"))).alias("_n"))
    language = Window.partitionBy("lang")
    groups.select(
        "lang", "source", "total",
        F.sum("_terms").over(language).alias("v"),
        F.coalesce(F.sum("_n").over(language), F.lit(0)).alias("lang_total"),
        F.count("*").over(language).alias("sources"),
        F.row_number().over(language.orderBy("source")).cast("long").alias("source_no"),
    ).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups").withColumn("nothing", _share(F.lit(0), F.col("total"), F.col("v")))

    blocks = lambda n, size: F.greatest(F.lit(1), F.ceil(n / F.lit(size)))
    source_blocks, term_blocks = blocks(F.col("sources"), SOURCE_BLOCK), blocks(F.col("v"), TERM_BLOCK)
    counted = kept.where("n > 0 AND term IS NOT NULL").join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("v")))
    spread = F.xxhash64("term")
    slices = counted.where("sources > 1").select("lang", "source_no", source_blocks.alias("blocks"), "p", spread.alias("term_no"), F.pmod(spread, term_blocks).alias("terms"))
    marks = groups.where("sources > 1").select("lang", "source_no", source_blocks.alias("blocks"), F.col("nothing").alias("p"), F.lit(None).cast("long").alias("term_no"), F.explode(F.sequence(F.lit(0).cast("long"), term_blocks - 1)).alias("terms"))
    # A slice goes to every cell in its row and column of source blocks; a cell serves both directions.
    mine = (F.col("source_no") % F.col("blocks")).alias("mine")
    placed = slices.unionByName(marks).select("*", mine).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    cells = placed.select(
        "lang", F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right"), "terms",
        "source_no", (F.col("mine") <= F.col("other")).alias("side"), "term_no", "p",
    )

    def cell(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sums = _cell(table, key[1].as_py() == key[2].as_py())
        return sums.add_column(0, "lang", pa.array([key[0].as_py()] * len(sums), pa.string()))

    partial = cells.groupBy("lang", "left", "right", "terms").applyInArrow(cell, "lang string, source_no long, item_no long, value long, terms long")
    sums = partial.groupBy("lang", "source_no", "item_no").agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))
    named = groups.select("lang", F.col("source_no").alias("item_no"), F.col("source").alias("item"), F.col("nothing").alias("item_nothing"))
    pairs = sums.join(groups.select("lang", "source_no", "source", "nothing", "v"), ["lang", "source_no"]).join(named, ["lang", "item_no"])
    rest = (F.col("v") - F.col("seen")) * _gain(F.col("nothing"), F.col("item_nothing"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    pairs = ranked(pairs.withColumn("value", F.col("value") + rest), "pair")

    telling = counted.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("v"))).where("p > q")
    terms = ranked(telling.select("lang", "source", F.col("term").alias("item"), _gain(F.col("p"), F.col("q")).alias("value")), "term")
    return pairs.unionByName(terms.where(F.col("rank") <= top))
