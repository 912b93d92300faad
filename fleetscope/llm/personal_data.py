"""Personal data in texts: exact rules, and boosted trees for what is written in other ways.

Generators propose many spans that may be an e-mail address, an IP address, a card or a phone
number; proposals may overlap. The rules' own finds, written in ways that the rules miss (such as
a phone number without its plus sign), teach the trees what such data looks like in its context.
Proposals that the rules miss may be personal data too, so those that look like it are no
counterexamples. A threshold per kind, chosen on held-out rewritten finds, keeps added spans
precise. Spans of the rules always stay.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.textbytes import text_column
from fleetscope.llm.trees import BoostedTrees
from fleetscope.llm.trees import fit as fit_trees
from fleetscope.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
# The precision that thresholds must reach, and the steps of chance among which they are chosen.
PRECISION = 0.99
STEPS = 10_000
# Proposals that one task holds while the trees are fitted, about.
TASK_PROPOSALS = 100_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Each begins at the first digit of a run: later digits of a failed run would fail as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")

# Proposals: number-like stretches, groups of digits inside them, and addresses with a spelled-out sign.
_NUMBERS = re.compile(r"[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,}")
_AT = re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[\w-]{1,64}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[\w-]{1,64}){1,4}", re.ASCII)
_SPELLED = re.compile(r"[(\[](?:at|dot)[)\]]| dot ")
_CUES = {"email": ("mail", "contact", "@"), "ip": ("ip", "host", "server", "addr"), "card": ("card", "visa", "pay", "credit"), "phone": ("tel", "phone", "call", "fax", "mobile")}

# Ways to write an address's signs that the rules do not know.
_SIGNS = ((" (at) ", " (dot) "), ("(at)", "(dot)"), ("[at]", "[dot]"), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."))
# Proposals that are not a find of any kind: they may be one, or they cut or exceed a known one.
_OPEN, _WRONG = -1, -2

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def rule_spans(text: str) -> dict[str, list[Span]]:
    """Spans that the exact rules find, by kind, in characters; leftmost first, never overlapping in a kind."""
    out: dict[str, list[Span]] = {k: [] for k in KINDS}
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out["email"].append((start, domain.end()))
            last = domain.end()
        at = text.find("@", max(at + 1, last))
    out["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-20:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGITS.sub("", m[0]) if m.end() - m.start() >= low else ""
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out[kind].append(m.span())
    return out


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they may overlap."""
    spans = set()
    for m in _AT.finditer(text) if "@" in text or "at" in text else ():
        spans.add(m.span())
        end = m[0].rfind(". ")  # the next sentence may not belong to it
        if end > 0 and _AT.fullmatch(m[0], 0, end):
            spans.add((m.start(), m.start() + end))
    for m in _NUMBERS.finditer(text):
        spans.add(m.span())
        if m[0][0] in "+(":
            spans.add((m.start() + 1, m.end()))
        for part in re.finditer(r"[0-9](?:[.-]?[0-9]){6,}", m[0]):
            spans.add((m.start() + part.start(), m.start() + part.end()))
    return sorted(spans)


def features(text: str, span: Span) -> list[int]:
    """Format and context of a span, without the signs that the rules insist on."""
    s = text[span[0] : span[1]].lstrip("+")
    digits = _NOT_DIGITS.sub("", s)
    groups = re.findall(r"[0-9]+", s)
    before = text[max(0, span[0] - 24) : span[0]].lower()
    sizes = [*map(len, groups), 0, 0, 0, 0][:4]
    return [
        len(digits), len(s) - len(digits), len(groups), *sizes,
        s.count("."), s.count("-"), s.count(" "), s.count("("), s.count("@"), s.count(":") + s.count("/"), len(_SPELLED.findall(s)),
        sum(c.isalpha() for c in s), int(bool(digits) and luhn(digits)), max([int(g[:9]) for g in groups], default=0) // 256,
        int(text[span[1] : span[1] + 1].isalnum()), int(before[-1:].isalnum()), int(before[-1:] == "+"), int(digits[:1] or 0),
        *(int(any(w in before for w in _CUES[k])) for k in KINDS),
    ]


@dataclass
class Model:
    """Trees and threshold of each kind; a threshold above 1 adds no spans."""

    trees: dict[str, BoostedTrees]
    thresholds: dict[str, float]


def rewritten(kind: str, found: str, way: int) -> str | None:
    """A find of the rules in a form that they miss; ``way`` chooses among several."""
    if kind == "email":
        at, dot = _SIGNS[way % len(_SIGNS)]
        name, host = found.split("@")
        return name + at + host.replace(".", dot)
    if kind == "phone":
        return found[1:]
    if kind == "card":
        digits = _NOT_DIGITS.sub("", found)
        return "./"[way % 2].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return None


def examples(text: str) -> Iterator[tuple[list[int], int]]:
    """Features and kind of what the trees learn from: rewritten finds, and proposals that the rules miss."""
    base = rule_spans(text)
    taken = [s for spans in base.values() for s in spans]
    for s in proposals(text):
        if all(s[1] <= a or b <= s[0] for a, b in taken):
            yield features(text, s), _OPEN
    for i, k in enumerate(KINDS):
        for a, b in base[k]:
            new = rewritten(k, text[a:b], a)
            if new is None:
                continue
            before = text[max(0, a - 64) : a]
            low, high = len(before), len(before) + len(new)
            around = before + new + text[b : b + 64]
            for s in proposals(around):
                if s[0] < high and low < s[1]:
                    yield features(around, s), i if s == (low, high) else _WRONG


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch.column(0).to_pylist(), text_column(batch))
        rows = [(doc, i, *e) for doc, text in texts if text.is_valid for i, e in enumerate(examples(text.as_py()))]
        doc, place, x, kind = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(place, pa.int32()), pa.array(x, pa.list_(pa.int64())), pa.array(kind, pa.int32())], names=["doc_id", "place", "x", "kind"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column(0).flatten().to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in (x, batch.column(1).to_numpy(), batch.column(2).to_numpy())], names=["x", "kind", "third"])


def _arrays(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = np.frombuffer(row.kind, np.int32)
    return np.frombuffer(row.x, np.int64).reshape(len(kind), -1), kind, np.frombuffer(row.third, np.int32) == 0


def _mine(kinds: list[int], kind: np.ndarray) -> np.ndarray:
    return kind[:, None] == np.array(kinds)


def _chances(trees: list[BoostedTrees], x: np.ndarray) -> np.ndarray:
    return np.column_stack([t.predict(x) for t in trees])


def _known(kinds: list[int], first: list[BoostedTrees], least: np.ndarray, x: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Open proposals as likely as any rewritten find may be right: they teach and count nothing."""
    return (kind != _OPEN)[:, None] | (_chances(first, x) < least)


def _precision_counts(trees: list[BoostedTrees], known, kinds: list[int], block) -> np.ndarray:
    """Held-out rows, and right ones among them, by kind and step of the chance."""
    x, kind, held = block
    step = np.minimum(_chances(trees, x) * STEPS, STEPS - 1).astype(int)
    used, right = known(x, kind) & held[:, None], _mine(kinds, kind)
    return np.array([[np.bincount(step[rows[:, i], i], minlength=STEPS) for i in range(len(kinds))] for rows in (used, used & right)])


def fit(docs: DataFrame) -> Model:
    """Fit the trees on the proposals of all documents.

    A third of them, chosen by a hash of document and place, sets the thresholds. A kind that the
    rules hardly find, or of which no other form is known (IP addresses), gets no added spans.
    """
    path = new_work_dir(docs.sparkSession, "proposals")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_described, "doc_id long, place int, x array<long>, kind int").write.parquet(path)
    found = docs.sparkSession.read.parquet(path).withColumn("third", F.pmod(F.xxhash64("doc_id", "place", "x"), F.lit(3)).cast("int"))
    sizes = {r.kind: r for r in found.groupBy("kind").agg(F.count("*").alias("n"), F.count_if(F.col("third") == 0).alias("held")).collect()}
    kinds = [i for i in range(len(KINDS)) if i in sizes and sizes[i].n >= 10 and 0 < sizes[i].held < sizes[i].n]
    if not kinds:
        return Model({}, {})
    width = len(features("", (0, 0)))
    shares = [i / 32 for i in range(32)]
    cuts = [np.unique(c) for c in found.agg(*[F.percentile_approx(F.col("x")[i], shares).alias(f"c{i}") for i in range(width)]).first()]
    tasks = math.ceil(sum(r.n for r in sizes.values()) / TASK_PROPOSALS)
    blocks = found.select("x", "kind", "third").mapInArrow(_blocks, "x binary, kind binary, third binary").coalesce(tasks).rdd.map(_arrays).persist(StorageLevel.MEMORY_AND_DISK)

    first = fit_trees(blocks.map(lambda b: (b[0], np.where(b[2][:, None], -1, _mine(kinds, b[1])))), cuts)
    least = blocks.map(lambda b: np.where(_mine(kinds, b[1]) & b[2][:, None], _chances(first, b[0]), np.inf).min(axis=0)).treeReduce(np.minimum)
    known = partial(_known, kinds, first, least)
    trees = fit_trees(blocks.map(lambda b: (b[0], np.where(known(b[0], b[1]) & ~b[2][:, None], _mine(kinds, b[1]), -1))), cuts)
    counts = blocks.map(partial(_precision_counts, trees, known, kinds)).treeReduce(np.add)
    blocks.unpersist()
    total, right = counts[..., ::-1].cumsum(axis=-1)[..., ::-1]  # of this chance or more
    thresholds = {}
    for i, k in enumerate(kinds):
        enough = np.flatnonzero((total[i] > 0) & (right[i] >= PRECISION * total[i]))
        thresholds[KINDS[k]] = max(0.5, enough[0] / STEPS) if len(enough) else 2.0
    return Model({KINDS[k]: t for k, t in zip(kinds, trees)}, thresholds)


def all_spans(texts: list[str], model: Model) -> list[tuple[dict[str, list[Span]], dict[str, list[Span]]]]:
    """For each text, the rules' spans and the spans that the model adds; added ones overlap no others."""
    out, where, rows = [], [], []
    for i, text in enumerate(texts):
        base = rule_spans(text)
        out.append((base, {k: [] for k in KINDS}))
        taken = [s for spans in base.values() for s in spans]
        for s in proposals(text) if model.trees else []:
            if all(s[1] <= a or b <= s[0] for a, b in taken):
                where.append((i, s))
                rows.append(features(text, s))
    if rows:
        x = np.array(rows, float)
        chances = {k: t.predict(x) for k, t in model.trees.items()}
        best = sorted((-p[j], j, k) for k, p in chances.items() for j in np.flatnonzero(p >= model.thresholds[k]))
        for _, j, k in best:
            i, s = where[j]
            if all(s[1] <= a or b <= s[0] for spans in out[i][1].values() for a, b in spans):
                out[i][1][k].append(s)
    return out


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in sorted(spans[k]))


def find(docs: DataFrame, model: Model, redact: bool = False) -> DataFrame:
    """Personal data of every row: ``doc_id, base, spans``, or the documents with it replaced.

    ``base`` lists the rules' spans and ``spans`` all of them, as ``kind:start:end`` in characters
    (end exclusive), by kind and start, joined by commas. With ``redact``, all columns of ``docs``
    are returned instead, each span of ``text`` replaced by its kind in brackets, and ``n_chars``,
    if there is one, counted anew. Missing and empty texts have no spans and stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch).to_pylist()
            found = all_spans([t or "" for t in texts], model)
            if not redact:
                base, both = zip(*((_listed(b), _listed({k: b[k] + more[k] for k in KINDS})) for b, more in found)) if found else ((), ())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.string()), pa.array(both, pa.string())], names=["doc_id", "base", "spans"])
                continue
            for i, (b, more) in enumerate(found):
                spans = sorted((*s, k) for k in KINDS for s in b[k] + more[k])
                if spans:
                    parts, at = [], 0
                    for start, end, kind in spans:
                        if start >= at:
                            parts += [texts[i][at:start], f"[{kind}]"]
                        at = max(at, end)
                    texts[i] = "".join([*parts, texts[i][at:]])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    if redact:
        clean = docs.mapInArrow(run, docs.schema)
        return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, base string, spans string")
