"""Personal data in texts: certain matches, and further spans found by weak supervision.

Four fixed patterns (email, IP address, payment card, international phone)
always count. Looser candidates (assigned secrets, national phone numbers,
spelled-out email addresses) are judged by three labelers that may each vote
for, against or not at all: the shape of the value, lists of telling words, and
the context before the span. Expectation-maximisation over the vote patterns
of the whole corpus estimates how far each labeler can be trusted, and a
logistic classifier trained on the resulting probabilities decides the spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowforge.llm.frames import free_name, without_named
from rowforge.llm.words import utf8_texts
from rowforge.session import table

#: Order of the kinds in results.
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS_TYPE = "array<struct<kind string, start long, end long, certain boolean>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only start where a run of digits starts, which keeps long runs linear
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

ASSIGNED = re.compile(r"[=:][ \t]*[\"']?([A-Za-z0-9_+/.~-]{8,})")
NATIONAL_PHONE = re.compile(r"[0-9](?<![0-9+.-][0-9])[0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
SPELLED_EMAIL = re.compile(r"[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?[\[(.]?(?:dot)?[\]).]? ?[A-Za-z0-9-]+)? ?[\[(]dot[\])] ?[A-Za-z]+")

#: Words before a span that tell its kind: names given to secrets, and how people introduce contact data.
SECRET_WORDS = re.compile(r"(?:pass(?:word|wd|phrase)?|secret|token|api[_-]?key|access[_-]?key|credential)s?[\"']?\s*$", re.I)
CONTACT_WORDS = re.compile(r"\b(?:call|phone|tel|telephone|mobile|fax|mail|email|contact|reach|write)\b", re.I)
CONTEXT_CHARS = 32


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    pattern: str


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping matches of each fixed pattern that pass its check, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _votes(kind: str, value: str, before: str) -> str:
    """The labelers' votes on one span, each +, - or 0, then the kind and a length class."""
    digits = sum(map(str.isdigit, value))
    if kind == "secret":
        shape = "+" if len(value) >= 12 and 0 < digits < len(value) else "-" if not digits else "0"
        listed = "+" if SECRET_WORDS.search(before) else "-"
        context = "+" if before.rstrip(" \t").endswith(("'", '"', "_")) or re.search(r"\w$", before.rstrip()) else "0"
    else:
        shape = "+" if digits >= 8 or "@" in value or kind == "ip" else "0"
        listed = "+" if re.search(r"(?i)mail|\.(?:com|org|net|edu)$|^\+|^[3-6]\d{3}", value) else "0"
        context = "+" if CONTACT_WORDS.search(before) else "0" if kind != "phone" or value.startswith("+") else "-"
    return f"{shape}{listed}{context} {kind} {min(len(value) // 8, 4)}"


def candidate_spans(text: str) -> list[Span]:
    """Certain spans, then looser candidates that don't overlap them, each with its vote pattern."""
    certain = certain_spans(text)
    taken = sorted((start, end) for _, start, end in certain)
    loose = [("secret", *m.span(1), m.start()) for m in ASSIGNED.finditer(text)]
    loose += [("phone", *m.span(), m.start()) for m in NATIONAL_PHONE.finditer(text)]
    if "at]" in text or "at)" in text:
        for m in SPELLED_EMAIL.finditer(text):
            start = m.start() - (text[m.start() - 1 : m.start()] == " ")
            while start and text[start - 1] in LOCAL_PART:
                start -= 1
            loose.append(("email", start, m.end(), start))
    found = [Span(k, a, b, True, _votes(k, text[a:b], text[max(0, a - CONTEXT_CHARS) : a])) for k, a, b in certain]
    next_taken = 0
    for kind, start, end, opening in sorted(loose, key=lambda x: x[1]):
        while next_taken < len(taken) and taken[next_taken][1] <= start:
            next_taken += 1
        if next_taken == len(taken) or taken[next_taken][0] >= end:
            before = text[max(0, opening - CONTEXT_CHARS) : opening]
            found.append(Span(kind, start, end, False, _votes(kind, text[start:end], before)))
    return found


def vote_patterns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How many spans of the corpus got each pattern of votes (a few hundred patterns exist)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                counts.update(span.pattern for span in candidate_spans(text.decode()))
        yield pa.RecordBatch.from_pydict({"pattern": list(counts), "n": pa.array(counts.values(), pa.int64())})

    return docs.select(text_col).mapInArrow(run, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def labeler_posteriors(patterns: list[str], counts: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Probability that spans of each pattern are personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has a probability
    of every vote under either truth, smoothed by a prior that it is right
    more often than wrong.
    """
    votes = np.array([["-0+".index(v) for v in p[:3]] for p in patterns])
    prior = np.array([[3.0, 2.0, 1.0], [1.0, 2.0, 3.0]])
    belief = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(1)))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - belief), counts * belief])
        share = (weights.sum(1) + 1) / (counts.sum() + 2)
        score = np.log(share)[:, None].repeat(len(patterns), 1)
        for j in range(votes.shape[1]):
            seen = np.stack([np.bincount(votes[:, j], w, 3) for w in weights]) + prior
            score += np.log(seen / seen.sum(1, keepdims=True))[:, votes[:, j]]
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return belief


def train_span_classifier(patterns: list[str], counts: np.ndarray) -> dict[str, float]:
    """A logistic classifier over votes, kind and length, as its probability for each pattern."""
    if not patterns:
        return {}
    target = labeler_posteriors(patterns, counts)
    cues = sorted({f"{i}{part}" for p in patterns for i, part in enumerate([*p[:3], *p[4:].split()])})
    rows = [{f"{i}{part}" for i, part in enumerate([*p[:3], *p[4:].split()])} for p in patterns]
    features = np.array([[float(cue in row) for cue in cues] + [1.0] for row in rows])
    scale = counts / counts.sum() * len(counts)
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (scale * (target - chance)) - 0.01 * weights
        bend = (features * (scale * chance * (1 - chance))[:, None]).T @ features + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
    return dict(zip(patterns, chance.tolist()))


def fit_spans(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Learn from the votes on all texts of ``docs`` which looser candidates are personal data."""
    rows = sorted(vote_patterns(docs, text_col).collect())
    return train_span_classifier([r["pattern"] for r in rows], np.array([float(r["n"]) for r in rows]))


def chosen_spans(text: str, model: dict[str, float]) -> list[Span]:
    """Certain spans and accepted candidates, by kind, then start."""
    found = [s for s in candidate_spans(text) if s.certain or model.get(s.pattern, 0) >= 0.5]
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def _mapped(docs: DataFrame, text_col: str, make: Callable[[list[str]], pa.Array], added: str) -> DataFrame:
    """``docs`` with the result of ``make`` on its texts as the last column."""
    columns = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make([text.decode() for text in utf8_texts(batch.column(len(columns)))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], names)

    schema = StructType([docs.schema[c] for c in columns])
    names = [*columns, added.split()[0]]
    return docs.select(*columns, text_col).mapInArrow(run, StructType([*schema, *StructType.fromDDL(added)]))


def with_spans(docs: DataFrame, model: dict[str, float], text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` other than the text, and ``spans`` of it in code points, ends exclusive.

    A null or empty text has no spans. A column of ``docs`` named ``spans`` is replaced.
    """
    docs = without_named(docs, "spans", but=text_col)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())])

    def make(texts: list[str]) -> pa.Array:
        rows = [[dict(zip(s._fields[:4], s[:4])) for s in chosen_spans(text, model)] for text in texts]
        return pa.array(rows, pa.list_(span))

    return _mapped(docs, text_col, make, f"spans {SPANS_TYPE}")


def without_personal_data(docs: DataFrame, model: dict[str, float], text_col: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; all columns and rows stay, a null text stays null."""

    def make(texts: list[str]) -> pa.Array:
        return pa.array([masked(text, chosen_spans(text, model)) for text in texts], pa.string())

    clean = free_name(docs, "clean_text")
    found = _mapped(docs.withColumn(free_name(docs, "no_text"), F.col(text_col).isNull()), text_col, make, f"{clean} string")
    text = F.when(~F.col(free_name(docs, "no_text")), F.col(clean))
    return found.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with its spans replaced; of overlapping ones, the first to start covers both."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def _listed(spans: Column) -> Column:
    line = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(line, ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, a checksum of them, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, fit_spans(docs))
    certain = F.filter("spans", lambda s: s["certain"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["certain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
