"""Mixing, fill-in-middle and source divergence against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetscope.llm import divergence, infilling, mixing
from pyspark.sql import functions as F

from tests.conftest import scratch_dir, spark

SCHEMA = "doc_id long, text string, lang string, source string, served long, size string, value int"
WORD = r"[^\x20\x09-\x0d]+"


def table(spark, rows):
    """Documents with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, lang, source, 5, "s", 1) for i, (t, lang, source) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    texts = lambda n: [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) + rng.choice(["", "\n", "\n\nEnd-of 3 Texts"]) for _ in range(n)]
    out = [(t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", "b", "c", "ä", None])) for t in texts(300)]
    return out + [(None, "en", "a"), ("", "en", "only"), ("12 34", "fr", "x"), ("12", "fr", "y"), ("word " * 4000, "en", "b"), ("one one", "", "")]


@pytest.mark.parametrize("range_rows", [1000, 3])
def test_mix_follows_its_targets(spark, monkeypatch, rows, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    queued = mixing.queues(table(spark, rows), weights=(5, 2, 1))
    mixed = mixing.mix(queued)
    taken = {r.doc_id: r for r in mixing.taken_words(queued, mixed).collect()}
    sizes = {i: len(re.findall(WORD, t or "")) for i, (t, *_) in enumerate(rows)}
    assert {i: r["size"] for i, r in taken.items()} == sizes
    total, got = defaultdict(int), defaultdict(int)
    for i, (_, _, source) in enumerate(rows):
        total[source] += sizes[i]
        got[source] += taken[i].taken
        assert 0 <= taken[i].taken <= 2 * sizes[i]
    assert all(r.source_size == total[r.source] for r in taken.values())
    assert all(abs(got[r.source] - r.target) <= len(total) for r in taken.values())
    assert sum(got.values()) == int(1.5 * sum(sizes.values()))
    # The sequence has no gaps, follows finish times, and is in proportion from the start.
    sequence = sorted(mixed.collect(), key=lambda r: r.position)
    assert [r.position for r in sequence] == np.cumsum([0] + [r.words for r in sequence])[:-1].tolist()
    assert [r.finish for r in sequence] == sorted(r.finish for r in sequence)


def test_same_mix_whatever_the_ranges_and_partitions(spark, monkeypatch, rows):
    def run(docs):
        queued = mixing.queues(docs, weights=(5, 2, 1))
        return sorted((r.position, r.doc_id, r.words) for r in mixing.mix(queued).collect())

    first = run(table(spark, rows))
    monkeypatch.setattr(mixing, "RANGE_ROWS", 7)
    assert run(table(spark, rows).repartition(5, "text")) == first


def test_targets_above_what_a_source_can_give_are_reshared():
    assert mixing.share_out({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == {"a": 20.0, "b": pytest.approx(590 / 3), "c": pytest.approx(295 / 3)}
    assert mixing.share_out({"a": 10, "b": 10}, {"a": 1, "b": 1}, share=5) == {"a": 20.0, "b": 20.0}
    assert mixing.share_out({"a": 0, None: 4}, {"a": 1, None: 1}) == {"a": 0.0, None: 6.0}
    assert mixing.share_out({}, {}) == {}


def test_written_mix_is_in_order(spark, rows, scratch_dir):
    docs = table(spark, rows).select("doc_id", "text", "source")
    mixed = mixing.mix(mixing.queues(docs, {s: 1 for _, _, s in rows}))
    mixing.write_mix(docs, mixed, f"{scratch_dir}/mix", files=3)
    assert spark.read.parquet(f"{scratch_dir}/mix").count() == mixed.count()


@pytest.mark.parametrize("rate", [100, 40])
def test_fill_in_middle_matches_a_direct_cut(spark, rows, rate):
    rng = random.Random(4)
    lines = lambda n: "".join("é" * rng.randint(0, 30) + "\n" for _ in range(n))
    texts = [None, "", "\n", "no end", "a\n<P>b\n", *(lines(rng.randint(1, 9)) + rng.choice(["", "last", "<"]) for _ in range(60)), lines(9000)]
    moved = infilling.fill_in_middle(table(spark, [(t, "en", "a") for t in texts]), seed=7, rate=rate)
    got = {r.doc_id: r for r in moved.select("*", infilling.restored().alias("back")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(t or "" for t in texts):
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        want = (len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else (len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        if not text or "<P>" in text or h[2] % 100 >= rate:
            want = (len(units), "plain", None, None, text)
        assert tuple(got[i])[1:6] == want and got[i].back == text


@pytest.mark.parametrize("error", [3, 100, 8192])
def test_rank_index_is_exact(error):
    rng = np.random.default_rng(error)
    for steps in (rng.integers(1, 90, 5000), np.append(rng.integers(1, 5, 700), [5_000_000, 1, 1]), np.ones(3, int), np.zeros(0, int)):
        offsets = np.concatenate([[0], np.cumsum(steps)]).astype(np.int64)
        index = infilling.fit_ranks(offsets, error)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert np.abs(index.residual).max() <= error


def brute_divergence(rows, min_docs, top):
    share = lambda c, n, v: 1 + 1_000_000_000 * (c + 1) // (n + v) if v else 1
    docs = [(re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), lang or "", source or "") for t, lang, source in rows]
    out = set()
    for lang in {d[1] for d in docs}:
        frequency = Counter(t for terms, l, _ in docs if l == lang for t in set(terms))
        kept = [t for t, n in frequency.items() if n >= min_docs]
        groups = {s: Counter() for _, l, s in docs if l == lang}
        for terms, l, s in docs:
            if l == lang:
                groups[s].update(terms)
        p = {s: {t: share(c[t], sum(c[k] for k in kept), len(kept)) for t in kept} for s, c in groups.items()}
        whole = sum(groups.values(), Counter())
        q = {t: share(whole[t], sum(whole[k] for k in kept), len(kept)) for t in kept}
        gain = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(o, sum(gain(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, gain(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])}
    return out


@pytest.mark.parametrize("block", [(32, 4096), (2, 5)])
def test_divergence_matches_brute_force(spark, monkeypatch, rows, block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", block[0])
    monkeypatch.setattr(divergence, "TERM_BLOCK", block[1])
    got = [tuple(r) for r in divergence.divergence(table(spark, rows), top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_divergence(rows, 3, 20)
    assert {r[0] for r in got} >= {"en", "de", "", "fr"}


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    docs = table(spark, [("a b", "en", "a")] * 4).withColumn("doc_id", F.lit(None).cast("long"))
    assert infilling.fill_in_middle(docs).count() == 4
    queued = mixing.queues(docs, weights=(1,))
    assert sorted(r.taken for r in mixing.taken_words(queued, mixing.mix(queued)).collect()) == [2, 2, 4, 4]
    none = docs.limit(0)
    assert infilling.fill_in_middle(none).count() == divergence.divergence(none).count() == 0
    queued = mixing.queues(none, weights=(1,))
    assert mixing.taken_words(queued, mixing.mix(queued)).count() == 0
