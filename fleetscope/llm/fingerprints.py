"""SimHash fingerprints of documents, and a search for all fingerprints near a given one.

A text's terms are its pairs of neighbouring words; a term's weight is how often it occurs. Each
term's 128-bit hash votes on every bit, and the fingerprint keeps the majority. Texts that share
most of their terms differ in few bits. Everything is built-in column functions, so whole texts
stay in the JVM.

The votes of four bits are added in one 64-bit number (16 bits each), which makes a quarter of
the sums; long texts are summed in chunks of terms, so that no count overflows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.ranges import in_ranges, range_starts

BITS = 128
RADIUS = 6
WORD_BORDER = r"[ \t-\r]+"
# Votes are summed over at most 2**15 terms at a time, so that four sums fit in one 64-bit number.
CHUNK_BITS = 15
_LANES = 0x0001_0001_0001_0001


def simhash(df: DataFrame, text: str, by: list[str]) -> DataFrame:
    """Fingerprint of the ``text`` column for each distinct value of the ``by`` columns.

    Returns the ``by`` columns, ``high`` and ``low`` (64 bits each). A missing text counts
    as empty, and an empty text has the empty word as its one term. Ties between votes give 0 bits. Rows that share all
    ``by`` values are fingerprinted together.
    """
    words = df.select(*by, F.split(F.coalesce(text, F.lit("")), WORD_BORDER).alias("_words"))
    pairs = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1)))
    terms = words.select(*by, F.posexplode(pairs).alias("_place", "_low"))
    terms = terms.select(*by, F.shiftright("_place", CHUNK_BITS).alias("_chunk"), "_low", F.xxhash64("_low").alias("_high"))
    votes = [F.sum(F.shiftright(half, j).bitwiseAND(F.lit(_LANES))).alias(f"{half}{j}") for half in ("_low", "_high") for j in range(16)]
    chunks = terms.groupBy(*by, "_chunk").agg(F.count("*").alias("_terms"), *votes)
    chunk = F.struct("_terms", *(F.array(*(f"{half}{j}" for j in range(16))).alias(half) for half in ("_low", "_high")))
    whole = chunks.groupBy(*by).agg(F.collect_list(chunk).alias("_chunks"))

    def majority(half: str) -> Column:
        zero = F.lit(0).cast("long")
        total = lambda of: F.aggregate("_chunks", zero, lambda sum_, c: sum_ + of(c))

        def bit(lane: int, j: Column) -> Column:
            votes = total(lambda c: F.shiftrightunsigned(F.get(c[half], j), 16 * lane).bitwiseAND(F.lit(0xFFFF)))
            return F.when(votes * 2 > total(lambda c: c["_terms"]), F.call_function("shiftleft", F.lit(1).cast("long"), j + 16 * lane)).otherwise(zero)

        lanes = F.transform(F.sequence(F.lit(0), F.lit(15)), lambda j: bit(0, j).bitwiseOR(bit(1, j)).bitwiseOR(bit(2, j)).bitwiseOR(bit(3, j)))
        return F.aggregate(lanes, zero, lambda bits, more: bits.bitwiseOR(more))

    return whole.select(*by, majority("_high").alias("high"), majority("_low").alias("low"))


def as_text(high: str, low: str) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct query fingerprint, how many rows of ``prints`` lie within ``radius`` bits.

    Both inputs have ``high`` and ``low``; the result adds ``near`` (rows, equal ones included).
    The search is exact. The bits are cut into ``radius + 2`` blocks: two fingerprints within the
    radius agree on at least two blocks, so one table for each pair of blocks, keyed by their
    values, finds them. A pair is counted only in the table of its first two equal blocks.
    Equal fingerprints are joined as one row with a count, so copies add no work. A radius from
    0 to 30 is allowed; an empty side gives no rows.
    """
    blocks = radius + 2
    cuts = [32 * i // blocks for i in range(blocks + 1)]
    block = lambda text, i: F.substring(text, cuts[i] + 1, cuts[i + 1] - cuts[i])
    pairs = list(combinations(range(blocks), 2))

    def tables(df: DataFrame, *keep: str) -> DataFrame:
        keyed = df.withColumn("_text", as_text("high", "low"))
        keys = F.array(*(F.struct(F.lit(t).alias("table"), F.concat(block("_text", i), block("_text", j)).alias("key")) for t, (i, j) in enumerate(pairs)))
        return keyed.select("high", "low", "_text", *keep, F.inline(keys))

    all_prints = tables(prints.groupBy("high", "low").agg(F.count("*").alias("n")), "n").alias("p")
    asked = tables(queries.select("high", "low").distinct()).alias("q")
    equal = F.filter(F.array(*(F.when(block(F.col("p._text"), i) == block(F.col("q._text"), i), i) for i in range(blocks))), lambda i: i.isNotNull())
    first_table = F.get(F.array(*(F.array(F.lit(i), F.lit(j)) for i, j in pairs)), F.col("q.table"))
    found = asked.join(all_prints, (F.col("q.table") == F.col("p.table")) & (F.col("q.key") == F.col("p.key"))).where(
        (distance(F.col("p.high"), F.col("p.low"), F.col("q.high"), F.col("q.low")) <= radius) & (F.slice(equal, 1, 2) == first_table)
    )
    return found.groupBy(F.col("q.high").alias("high"), F.col("q.low").alias("low")).agg(F.sum("n").alias("near"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the same text with its second half exchanged, and of the next text.

    The last ``floor(n_chars / 2)`` characters are replaced by the first as many (or all) of the
    next document by ascending ``doc_id``; the first follows the last. The three fingerprints
    show how likeness falls from an edit to an unrelated text. Returns ``doc_id, n_chars,
    edited_sha256, high, low, edited_high, edited_low, next_high, next_low``. Missing texts count
    as empty; rows without an id come first. Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = in_ranges(rows, "doc_id", range_starts(rows, "doc_id"))
    order = Window.partitionBy("_range").orderBy("_guard", F.col("doc_id").asc_nulls_first(), "_chars")
    half = F.floor(F.col("_chars") / 2).cast("int")
    rows = (
        rows.withColumn("_chars", F.char_length("text"))
        .withColumns({"_next": F.lead("text").over(order), "_at": F.row_number().over(order)})
        .withColumn("_edited", F.concat(F.left("text", F.col("_chars") - half), F.left("_next", half)))
    )
    sides = F.array(F.struct(F.lit(0).alias("_side"), F.col("text").alias("_text")), F.struct(F.lit(1).alias("_side"), F.col("_edited").alias("_text")))
    keys = ["_range", "_guard", "_at", "doc_id", "_chars", "_sha"]
    both = rows.withColumn("_sha", F.sha2("_edited", 256)).select(*keys, F.inline(sides))
    # The rows are already dealt out by range, so neither grouping shuffles again.
    prints = simhash(both, "_text", [*keys, "_side"]).groupBy(*keys).agg(
        *(F.max(F.when(F.col("_side") == side, F.col(half))).alias(f"{name}{half}") for side, name in ((0, ""), (1, "edited_")) for half in ("high", "low"))
    )
    following = Window.partitionBy("_range").orderBy("_at")
    prints = prints.withColumns({f"next_{half}": F.lead(half).over(following) for half in ("high", "low")})
    return prints.where("_guard = 0").select(
        "doc_id", F.col("_chars").cast("long").alias("n_chars"), F.col("_sha").alias("edited_sha256"), "high", "low", "edited_high", "edited_low", "next_high", "next_low"
    )
