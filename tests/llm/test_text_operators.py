"""Text-preparation operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from fleetscope.llm import decontaminate, fingerprints, language_model, licences, neardup, personal_data, pieces, repeats, shards, toxicity
from tests.conftest import spark

SCHEMA = "doc_id long, text string, keys string, n long"
ODD = [None, "", " ", "one", "a a a a a a a a", "é▁ß 日本語", "x" * 3000, "word " * 700, "one"]


def words_of(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use inside."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "k", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    base = [words_of(rng, rng.randint(60, 200)) for _ in range(12)]
    near = [t.replace(t.split()[k * 7], "changed", 1) for k, t in enumerate(base[:6])]
    shared = words_of(rng, 90)
    return ODD + base + near + base[:3] + [f"{words_of(rng, 20)} {shared} {words_of(rng, 20)}" for _ in range(4)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_all_pairs(spark, corpus):
    sets, group = [shingles(t) for t in corpus], list(range(len(corpus)))
    for _ in corpus:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in neardup.near_duplicates(table(spark, corpus)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    assert len(set(group)) < len(corpus) - 8


def test_corpus_drops_near_duplicates_from_a_similarity_of_80_percent(spark):
    import corpus_pipeline

    rng = random.Random(8)
    texts = []
    for _ in range(40):
        words = words_of(rng, 104).split()
        texts += [" ".join(words), " ".join([*words[:40], "changed", *words[41:80], "changed", *words[81:]])]  # 90 of 110 shingles
    docs = table(spark, texts)
    assert neardup.near_duplicates(docs).where("NOT kept").count() == 0
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(range(0, 80, 2))


def test_memory_for_shingle_sets_does_not_grow_with_the_batch():
    texts = [None, *(" ".join(map(str, range(i, i + 20_000))) for i in range(100_000, 1_000_000, 20_000)), ""]  # 6 MB
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    found, largest = [], 0
    tracemalloc.start()
    for part in neardup._sets(iter([batch])):
        found += [(d.as_py(), len(s.as_py()) // 8) for d, s in zip(part.column(0), part.column(1))]
        largest = max(largest, part.nbytes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i, 19_996 if t else 0) for i, t in enumerate(texts)]
    assert largest < 2e6 and peak < 80e6, (largest, peak)


@pytest.mark.parametrize("bucket_contexts", [50_000, 1])
def test_repeated_passages_match_brute_force(spark, corpus, bucket_contexts):
    data = [(t or "").encode() for t in corpus]
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    got = {r.doc_id: r for r in repeats.repeated_passages(table(spark, corpus), bucket_contexts).collect()}
    assert len(got) == len(corpus)
    for i, b in enumerate(data):
        gone = {k for s in range(len(b) - 399) if seen[b[s : s + 400]] > 1 for k in range(s, s + 400)}
        assert got[i].n_removed == len(gone)
        assert got[i].kept_sha256 == hashlib.sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest()
        assert sum(s.end - s.start for s in got[i].removed) == len(gone)


def test_fingerprints(spark, corpus):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(table(spark, corpus)).collect()}
    assert len(rows) == len(corpus)
    by_text = {}
    for i, t in enumerate(corpus):
        half, after = len(t or "") // 2, corpus[(i + 1) % len(corpus)] or ""
        edited = (t or "")[: len(t or "") - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(t or "", (rows[i].high, rows[i].low)) == (rows[i].high, rows[i].low)
        assert (rows[i].next_high, rows[i].next_low) == (rows[(i + 1) % len(corpus)].high, rows[(i + 1) % len(corpus)].low)


def test_fingerprint_search_is_exact(spark):
    rng = random.Random(3)
    prints = [(rng.getrandbits(63), rng.getrandbits(63)) for _ in range(30)]
    prints += [(h ^ sum(1 << b for b in rng.sample(range(60), k)), low) for k, (h, low) in enumerate(prints[:10])] + prints[:4]
    df = spark.createDataFrame(prints, "high long, low long")
    got = {(r.high, r.low): r.near for r in fingerprints.near_counts(df, df, radius=6).collect()}
    assert got == {p: sum(((p[0] ^ q[0]).bit_count() + (p[1] ^ q[1]).bit_count()) <= 6 for q in prints) for p in prints}


def test_shards_are_contiguous_and_balanced(spark, corpus):
    rows = sorted(shards.shard_by_bytes(table(spark, corpus), 4).collect(), key=lambda r: r.doc_id)
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in corpus]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))


def test_changed_numbers_and_names_are_still_found(spark):
    item = "A train leaves the town of Springfield at 40 km an hour and meets Alice after 3 hours of steady travel on the old line"
    changed = item.replace("Springfield", "Riverton").replace("40", "65").replace("Alice", "Robert")
    broken = "A train leaves the town of Springfield at 40 km an hour while something else entirely happens to the other people here"
    docs = table(spark, [f"some text before {item} and after", f"Other words. {changed} and more", broken, None, "", item.split()[0]])
    bench = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.contaminated(docs, bench).collect()}
    assert got == {(0, 7): 0, (1, 7): 4} or (set(got) == {(0, 7), (1, 7)} and got[(0, 7)] == 0 and got[(1, 7)] >= 3)
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_names_that_start_sentences_and_number_words_are_slots(spark):
    items = [
        "Tom has 5 apples in a bag. Tom gives Ann 2 apples and eats one himself. How many apples are left in the bag of Tom now?",
        "A baker sells three loaves every hour and twelve rolls on top of that. How much is sold in five hours if nobody rests at all?",
    ]
    changed = [
        items[0].replace("Tom", "Sam").replace("5", "9").replace("2", "4").replace("Ann", "Eve"),
        items[1].replace("three", "seven").replace("twelve", "40").replace("five", "eight"),
    ]
    unlike = "Tom has 5 friends in a club. Tom sees Ann 2 times a week and goes home. How many people are then in the club of Tom now?"
    docs = table(spark, [f"First words here. {t} And more." for t in [*items, *changed, unlike]])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()} == {(0, 0), (1, 1), (2, 0), (3, 1)}


def test_tables_of_numbers_meet_only_the_same_numbers(spark):
    rng = random.Random(12)
    numbers = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    listed = f"Sort these numbers from the least to the greatest one: {numbers(7)} and then say which of them lies in the middle of all"
    other = " ".join(str(rng.randrange(10**6)) if w.isdigit() else w for w in listed.split())
    bench = spark.createDataFrame([(1, numbers(30)), (2, listed)], "item_id long, text string")
    docs = table(spark, [numbers(3000) for _ in range(20)] + [listed, other])
    found = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, bench).collect()}
    assert found == {(20, 2), (21, 2)}
    windows = [t.mapInArrow(decontaminate.template_windows(None), f"id long, {decontaminate.WINDOWS_SCHEMA}") for t in (docs.select("doc_id", "text"), bench)]
    assert windows[0].join(windows[1], "key").count() < 100


def test_variants_of_an_item_in_one_text_do_not_hide_it(spark):
    item = "A train leaves the town of Springfield at 40 km an hour and meets Alice after 3 hours of steady travel on the old line"
    changed = item.replace("Springfield", "Riverton").replace("40", "65").replace("Alice", "Robert").replace("3", "7")
    other = item.replace("Springfield", "Lakeside").replace("40", "90").replace("Alice", "Maria").replace("3", "8")
    longer = changed.replace("steady", "slow and steady")
    mixed = item.replace("Springfield", "Riverton").replace("of steady travel on the old line", "")
    texts = [f"{item}. {changed}", f"{changed}. {other}", f"{other}. {longer}", f"{mixed}", f"{changed} {words_of(random.Random(4), 50)} meets Maria after 9 hours of steady travel"]
    bench = spark.createDataFrame([(7, item), (8, "1 2 3 4 5 6 7")], "item_id long, text string")
    docs = table(spark, [*texts, "the numbers 11 12 13 14 15 16 17 18", "the numbers 1 2 3 4 5 6 7"])
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontaminate.contaminated(docs, bench).collect()}
    assert got == {(0, 7): 0, (1, 7): 4, (2, 7): 4, (4, 7): 4, (6, 8): 0}


def test_licences(spark):
    docs = table(spark, ["text before. Licensed under the Apache License, Version 2.0. After it", "Licensed to drive a car", None, "released under the mit license"])
    assert {(r.doc_id, r.licence) for r in licences.licence_matches(docs).collect()} == {(0, "Apache-2.0"), (3, "MIT")}


def test_every_notice_gets_its_own_name(spark):
    rng = random.Random(3)
    notices = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    docs = [f"{words_of(rng, 9)} {text} {words_of(rng, 9)}" for _, text in notices]
    plain = [text.upper().replace(",", "") for _, text in notices]
    got = {}
    for r in licences.licence_matches(table(spark, docs + plain)).collect():
        got.setdefault(r.doc_id, set()).add(r.licence)
    assert got == {i: {notices[i % len(notices)][0]} for i in range(2 * len(notices))}
    # Versions without a template have no name.
    assert licences.licence_matches(table(spark, ["Licensed under CC BY 2.5.", "This work is licensed under the GNU General Public License, version 9."])).count() == 0


def test_licence_passages_match_a_search_of_every_passage(spark):
    rng = random.Random(7)
    text = licences.TEMPLATES["Apache-2.0"][2]
    texts = [None, "", "word"]
    for _ in range(60):
        kept = [w if rng.random() > 0.06 else words_of(rng, 1) for w in text.split() if rng.random() > 0.04]
        texts.append(" ".join([words_of(rng, rng.randrange(9)), *kept, words_of(rng, rng.randrange(9))]))
    bigrams = lambda t: list(zip(w := re.findall(r"[a-z0-9]+", (t or "").lower()), w[1:]))
    only = {"Apache": (text.replace("2.0", "two"),)}
    texts = [t and t.replace("2.0", "two") for t in texts]
    got = {r.doc_id: r.dice for r in licences.licence_matches(table(spark, texts), only).collect()}
    wanted, want = bigrams(only["Apache"][0]), {}
    for i, pairs in enumerate(map(bigrams, texts)):
        passages = [set(pairs[k : k + len(wanted)]) for k in range(max(1, len(pairs) - len(wanted) + 1))]
        dice = max(2 * len(p & set(wanted)) / (len(p) + len(set(wanted))) for p in passages)
        if dice >= 0.8:
            want[i] = pytest.approx(dice)
    assert got == want and 5 < len(want) < 60


def test_toxicity_restores_disguised_words(spark):
    rng = random.Random(1)
    texts = [words_of(rng, 40) + (" idiot " if i % 4 == 0 else " ") + words_of(rng, 5) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200)], "doc_id long, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    probes = ["ab cd 1d10t ef", "ab cd i d i o t ef", "ab idiooooot ef", "ab idio7 ef", "ab idioot ef", "cd i d 1 o t ef", "ab cd ef", None, ""]
    scores = [r.score for r in sorted(toxicity.scores(table(spark, probes), model).collect(), key=lambda r: r.doc_id)]
    assert min(scores[:6]) > 0.5 and max(scores[6:]) < 0.3


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch, scratch_dir):
    texts = ["you idiot" if i % 4 == 0 else "good day" for i in range(25_000)]
    labels = spark.range(len(texts)).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    monkeypatch.setattr(toxicity, "new_work_dir", lambda session, name: f"{scratch_dir}/{name}")
    toxicity.fit(table(spark, texts), labels)
    assert spark.read.parquet(f"{scratch_dir}/toxicity-words").count() == len(texts)


def test_toxicity_shuffles_the_same_way_for_any_number_of_labels(spark):
    docs = table(spark, [f"text {i}" for i in range(1_000)] + ["again"], [*range(1_000), 7])
    for n in (3, 900):
        labels = spark.createDataFrame([(i, i % 2) for i in [*range(n), 2, 5_000]], "doc_id long, toxic int")
        found = toxicity.labelled_texts(docs, labels)
        want = [(i % 2, f"text {i}") for i in [*range(n), 2]] + [(1, "again")] * (n > 7)
        assert sorted(tuple(r) for r in found.collect()) == sorted(want)
        assert "SortMergeJoin [doc_id" in found._jdf.queryExecution().executedPlan().toString()


def test_restored_words_are_the_likeliest_of_all_readings():
    import itertools

    import numpy as np

    counts = np.random.default_rng(2).random((28, 28, 28)) ** 6 + 1e-4
    costs = -np.log(counts / counts.sum(axis=2, keepdims=True))
    for span in ("1d0", "aab", "7!", "bb0b", "4 1"):
        best = None
        # Every character is dropped (a repeat, a separator) or stands for one of its readings.
        choices = []
        for c in span:
            if c.isalpha():
                choices.append([(ord(c) - 96, 0.0)])
            elif c == " ":
                choices.append([(0, 0.0), (None, toxicity.SEPARATOR_COST)])
            else:
                choices.append([(ord(x) - 96, toxicity.LOOKALIKE_COST) for x in toxicity.LOOKALIKES[c]] + [(0, toxicity.BREAK_COST)])
        for reading in itertools.product(*choices):
            for dropped in itertools.product((False, True), repeat=len(span)):
                a, b, cost, out = 0, 0, 0.0, []
                for (symbol, price), drop in zip(reading, dropped):
                    cost += price
                    if symbol is None:
                        ok = not drop
                    elif drop:
                        ok, cost = 0 < symbol == b, cost + toxicity.REPEAT_COST
                    else:
                        ok = True
                        if symbol or b:
                            cost += costs[a, b, symbol]
                            a, b = b, symbol
                            out.append(" " if symbol == 0 else chr(symbol + 96))
                    if not ok:
                        break
                else:
                    cost += costs[a, b, 0]
                    if best is None or cost < best[0]:
                        best = (cost, "".join(out))
        assert toxicity.restore(span.encode(), costs.ravel().tolist()).decode() == best[1]


def test_pieces_decode_and_follow_the_library_without_dropout(spark, corpus):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    url = "https://www.example.com/" + "/".join(words_of(random.Random(1), 30).split()) + "?id=1234567890&ref=thelongestaddress"
    corpus = [*corpus, f"see {url} there", "ab" * 400 + " " + url * 3, "\u2581\u0e01 a\u0e01\u0e02" * 40]
    docs = table(spark, corpus)
    varied = pieces.encode(docs, model, dropout=0.3)
    assert {r.doc_id: r.text for r in pieces.decode(varied, model).collect()} == {i: t or "" for i, t in enumerate(corpus)}
    assert varied.where("NOT lossless").count() == 0
    usual = {r.doc_id: r.pieces for r in pieces.encode(docs, model, dropout=0.0).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [i for i, t in enumerate(corpus) if t and "▁" not in t]
    assert plain and all(usual[i] == library.encode(corpus[i]) for i in plain)
    assert any(r.pieces != usual[r.doc_id] for r in varied.collect())


def test_long_words_draw_like_short_ones(monkeypatch):
    import numpy as np

    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["information", "understanding", "aaaaaaaaaaaaa", "mississippi"] * 50
    for dropout in (0.0, 0.3):
        short = vocabulary.encode(words, np.arange(200), dropout, 5)
        monkeypatch.setattr(pieces, "LONG_WORD", 3)
        alone = vocabulary.encode(words, np.arange(200), dropout, 5)
        monkeypatch.undo()
        assert all((a == b).all() for a, b in zip(short, alone))


def test_every_occurrence_of_a_word_draws_its_own_merges(monkeypatch, corpus):
    import numpy as np

    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, counts = vocabulary.encode(["a"] * 4000, np.arange(4000), 0.1, 0)
    assert abs((counts == 1).mean() - 0.9) < 0.02  # its one merge
    ids, counts = vocabulary.encode(["information"] * 4000, np.arange(4000), 0.1, 0)
    assert len({tuple(p.tolist()) for p in np.split(ids, np.cumsum(counts)[:-1])}) > 20
    # Sharing the usual segmentation gives what segmenting every occurrence gives.
    texts = [t or "" for t in corpus]
    shared = vocabulary.encode(texts, np.arange(len(texts)), 0.1, 3)
    monkeypatch.setattr(vocabulary, "varied", lambda which, *_: np.arange(len(which)))
    single = vocabulary.encode(texts, np.arange(len(texts)), 0.1, 3)
    assert all((a == b).all() for a, b in zip(shared, single))


def test_personal_data_rules_and_redaction(spark):
    text = "mail a.b@mail.example.com or 10.0.0.1, 300.1.1.1, card 4111 1111 1111 1111, call +1 (212) 555-0100 now"
    docs = table(spark, [text, None, "", "nothing 12 here"])
    model = personal_data.fit(docs)
    rows = {r.doc_id: r for r in personal_data.find(docs, model).collect()}
    found = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in rows[0].base.split(","))]
    assert found == ["a.b@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert rows[1].spans == rows[2].spans == rows[3].spans == ""
    clean = {r.doc_id: r for r in personal_data.find(docs, model, redact=True).collect()}
    assert clean[0].text == "mail [email] or [ip], 300.1.1.1, card [card], call [phone] now"
    assert clean[1].text is None and clean[0]["keys"] == "k"


def test_personal_data_in_forms_that_the_rules_miss(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(6)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = []
    for i in range(600):
        name, host = words_of(rng, 1), words_of(rng, 1)
        phone = f"1 ({digits(3)}) 555-{digits(4)}"
        email = f"{name}@{host}.example.com" if i % 2 else f"{name} (at) {host} (dot) example (dot) com"
        texts.append(f"{words_of(rng, 12)} {email} {words_of(rng, 9)} at {words_of(rng, 1)}. {words_of(rng, 4)} {'+' * (i % 2)}{phone} {words_of(rng, 5)} {digits(9)} end")
    docs = table(spark, texts)
    clean = [r.text for r in personal_data.find(docs, personal_data.fit(docs), redact=True).collect()]
    assert sum("[email]" in t and "[phone]" in t for t in clean) >= 590
    assert sum(t.count("[") for t in clean) <= 1210
    assert all(re.search(r"[0-9]{9} end$", t) for t in clean)


def test_equal_examples_are_drawn_one_by_one(spark, monkeypatch):
    # Numbers are made up for the test.
    text = "call +1 (212) 555-0100 now"
    docs = table(spark, [text] * 30_000)
    learned, original = [], personal_data.fit_trees

    def counted(blocks, cuts):
        learned.append(blocks.map(lambda b: int((b[1] >= 0).any(axis=1).sum())).sum())
        return original(blocks, cuts)

    monkeypatch.setattr(personal_data, "fit_trees", counted)
    personal_data.fit(docs)
    every = 30_000 * len(list(personal_data.examples(text)))
    assert learned and all(0.65 * every < n < 0.68 * every for n in learned)  # two thirds of all


def test_language_model_counts_and_beats_word_frequencies(spark, corpus):
    import math

    rng = random.Random(2)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "grass"), ("old", "house")]
    texts = [None, ""] + [" ".join(w for _ in range(60) for w in rng.choice(pairs)) for _ in range(60)]
    docs = table(spark, texts)
    model, counts = language_model.fit(docs.where("doc_id < 50"))
    rows = {r.doc_id: r for r in language_model.score(docs, model, counts).collect()}
    tokens = lambda t: (t or "").split() + [None]
    c = Counter(w for t in texts[:50] for w in tokens(t))
    for i, t in enumerate(texts):
        base = sum(math.log10((c[w] + 0.1) / (sum(c.values()) + 0.1 * (len(c) + 1))) for w in tokens(t))
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(tokens(t))
    assert sum(rows[i].score for i in range(50, 62)) > sum(rows[i].base_score for i in range(50, 62))
    assert (10 ** model.log_probabilities()).sum(axis=1) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("operator", [neardup.near_duplicates, repeats.repeated_passages, fingerprints.edited_fingerprints, lambda d: shards.shard_by_bytes(d, 3), licences.licence_matches])
def test_missing_ids_repeated_rows_and_empty_tables(spark, operator):
    texts = ["same text of a few words here", None, "same text of a few words here", "x"]
    docs = table(spark, texts, [None, None, 4, 4])
    rows = operator(docs).count()
    assert rows in (0, len(texts))
    assert operator(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [16, 262_144])
def test_cover_sorting_finds_every_repeated_string(monkeypatch, bucket):
    import numpy as np

    monkeypatch.setattr(repeats, "BUCKET_SUFFIXES", bucket)
    rng = random.Random(bucket)
    base = [bytes(rng.choice(b"ab") for _ in range(700)) for _ in range(3)]
    parts = [b"a" * 500]
    for k in range(16):
        low = rng.randrange(250)
        part = bytearray(rng.choice(base)[low : low + rng.randint(400, 450)])
        part[rng.randrange(len(part))] = b"ac"[k % 2]
        parts.append(bytes(part))
    data = b"".join(parts)
    ends = np.cumsum([len(p) for p in parts])
    start = np.concatenate([np.arange(e - len(p), e - 399) for e, p in zip(ends, parts)])
    seen = Counter(data[i : i + 400] for i in start)
    again = repeats._repeated_starts(np.frombuffer(data, np.uint8), start)
    assert again.tolist() == [seen[data[i : i + 400]] > 1 for i in start]
    assert 0 < again.sum() < len(start)
