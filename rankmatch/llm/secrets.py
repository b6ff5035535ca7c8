"""Secrets in texts: known forms by pattern, other random strings by character Markov models.

Two first-order models give the chance of each character after the one before:
one of random strings, one of ordinary identifiers. Both are trained on the corpus
itself, labelled by the patterns: what they match is random, the rest ordinary. A
string is reported when the log-likelihood ratio of the two exceeds a threshold.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import batch, map_arrow, read, slices

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Strings the models judge: long runs without white space or punctuation.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
# Evidence needed: one random string is expected among a million identifiers.
THRESHOLD = float(np.log(1e6))

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def known_forms(text: str) -> list[tuple[int, int, int, int]]:
    """Leftmost, non-overlapping matches of each pattern: start, kind, end, start of the secret itself."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= ASSIGN_CHARS]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]


def symbols(text: str) -> np.ndarray:
    """Each character's place in the alphabet, or the alphabet's length for all others."""
    table = np.full(256, len(ALPHABET), np.int64)
    table[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))
    return table[np.frombuffer(text.encode("latin-1", "replace").replace(b"?", b" "), np.uint8)]


def transitions(text: str) -> np.ndarray:
    """How often each character of the alphabet (or another) follows each, as a flat table."""
    own, n = symbols(text), len(ALPHABET) + 1
    return np.bincount(own[:-1] * n + own[1:], minlength=n * n)


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random over ordinary for each pair of neighbouring characters.

    Counts the pairs of all texts; a task returns one table of fixed size. Half of
    the random model's weight is spread evenly, so that forms absent from the
    corpus count as random too, and a corpus without any match still gives a model.
    """
    n = len(ALPHABET) + 1

    def run(batches):
        sums = np.zeros((2, n * n), np.int64)
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                if text:
                    secret = sum((transitions(text[own:end]) for _, _, end, own in known_forms(text)), np.zeros(n * n, np.int64))
                    sums += np.stack([np.maximum(transitions(text) - secret, 0), secret])
        label, pair = np.nonzero(sums)
        yield batch([("label", pa.int32()), ("pair", pa.int32()), ("n", pa.int64())],
                    label=label, pair=pair, n=sums[label, pair])

    tables = np.zeros((2, n * n))
    counts = map_arrow(docs.select(F.col("text").cast("string")), run, "label int, pair int, n long")
    for row in counts.groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        tables[row["label"], row["pair"]] = row["n"]
    chance = tables.reshape(2, n, n)[:, :-1, :-1] + 0.5
    ordinary, random = chance / chance.sum(2, keepdims=True)
    return np.log((random + 1 / len(ALPHABET)) / 2) - np.log(ordinary)


def likelihood_ratio(string: str, model: np.ndarray) -> float:
    """Sum of the model's log ratios over a string of the alphabet."""
    own = symbols(string)
    return float(model[own[:-1], own[1:]].sum())


def secret_spans(text: str | None, model: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret, in order; random strings only where no pattern matches."""
    known = sorted(known_forms(text or ""))
    starts, ends = [k[0] for k in known], list(accumulate((k[2] for k in known), max))
    found = [(start, kind, end) for start, kind, end, _ in known]
    for m in CANDIDATE.finditer(text or ""):
        before = bisect_left(starts, m.end())  # known forms that begin before this string ends
        if not (before and ends[before - 1] > m.start()) and likelihood_ratio(m[0], model) > threshold:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, spans`` of every row: kind, start and end (code points, end exclusive) of each secret.

    Whole texts are searched, of any length. Null and empty texts have no spans,
    repeated rows repeat their result, and other columns are ignored.
    """
    def run(batches):
        for part in slices(batches, "text"):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t, model, threshold)]
                     for t in part.column("text").to_pylist()]
            yield batch([("doc_id", pa.int64()), ("spans", SPANS)], doc_id=part.column("doc_id"), spans=spans)

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                     "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known form, a digest of those spans, and all spans."""
    docs = read(spark, folder, "documents")
    found = find_secrets(docs, train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(KINDS[-1]))
