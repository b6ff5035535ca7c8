"""Language of a text by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams in order. A text's own order is
compared with each: every n-gram adds the distance between its two places, or the
profile's length if the language lacks it, and the smallest sum wins.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import batch, map_arrow, read, slices

PROFILE = 300
UNKNOWN = "und"

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for what is no letter or mark."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.uint32)
        for code in (*range(0xD800), *range(0xE000, 0x40000)):
            if unicodedata.category(char := chr(code))[0] in "LM":
                table[code] = ord(low) if len(low := char.lower()) == 1 else code
        _letters = table
    return _letters


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters; a word's edge counts as a letter."""
    chars = letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    chars = np.concatenate([[0], chars, [0]])
    at = np.flatnonzero(chars[1:-1]) + 1
    pairs = chars[at] << 21 | chars[at + 1]
    return np.concatenate([chars[at], pairs | 1 << 62, chars[at - 1] << 42 | pairs])


def counted(codes: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their number of occurrences (or the sums of ``times``)."""
    if times is None:
        return np.unique(codes, return_counts=True)
    own, at = np.unique(codes, return_inverse=True)
    return own, np.bincount(at, times, len(own)).astype(np.int64)


def profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, learned from all rows of ``text, lang``.

    Rows without text or language are passed over. Tasks return counts, which are
    summed before the first ``size`` per language are taken.
    """
    def run(batches):
        sums: dict[str, list] = {}

        def settle(lang):
            codes, times = map(np.concatenate, zip(*sums[lang]))
            sums[lang] = [counted(codes, times)]

        for part in slices(batches, "text"):
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                sums.setdefault(lang, []).append(counted(ngrams(text)))
                if len(sums[lang]) > 200:
                    settle(lang)
        for lang in sums:
            settle(lang)
            codes, times = sums[lang][0]
            yield batch([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())],
                        lang=[lang] * len(codes), gram=codes, n=times)

    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    sums = map_arrow(rows, run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    out: dict[str, list[int]] = {}
    for row in sums.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        out.setdefault(row["lang"], []).append(row["gram"])
    return out


def ranks(known: dict[str, list[int]], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the profiles in order of their code, and the place each has in each language."""
    codes = np.unique(np.array([g for own in known.values() for g in own], np.int64))
    places = np.full((len(codes) + 1, len(known)), -1, np.int64)
    for k, own in enumerate(known.values()):
        places[np.searchsorted(codes, own), k] = np.arange(len(own))
    return codes, places


def classify(text: str | None, codes: np.ndarray, places: np.ndarray, size: int) -> tuple[int, float]:
    """Index of the nearest language (the first on a tie; -1 without letters) and a score from 0 to 1."""
    text = text or ""
    if not any(map(str.isalpha, text)) or not places.shape[1]:  # marks alone, as in some emoji, are no text
        return -1, 0.0
    own, times = counted(ngrams(text))
    top = own[np.lexsort((own, -times))[:size]]
    at = np.searchsorted(codes, top)
    at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != top)] = len(codes)
    there = places[at]
    off = np.where(there < 0, size, np.abs(there - np.arange(len(top))[:, None])).sum(0)
    best = int(off.argmin())
    return best, 1 - float(off[best]) / (size * len(top))


def identify(docs: DataFrame, known: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the language whose profile is nearest to the whole text.

    The text alone decides. Null texts, texts without letters and, where no
    language was learned, all texts get ``und`` and score 0. The score is 1 for a
    text whose n-grams stand exactly as in the profile and 0 if it shares none.
    """
    names = sorted(known)
    codes, places = ranks({k: known[k] for k in names}, size)

    def run(batches):
        for part in slices(batches, "text"):
            found = [classify(t, codes, places, size) for t in part.column("text").to_pylist()]
            yield batch([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())],
                        doc_id=part.column("doc_id"), lang_pred=[names[k] if k >= 0 else UNKNOWN for k, _ in found],
                        score=[s for _, s in found])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(rows, run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth (by a checksum of doc_id) whose labels were never read.
    """
    fold = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, folder, "documents")
    known = profiles(docs.where(~fold()))
    return identify(docs, known).select("doc_id", F.coalesce(fold(), F.lit(False)).alias("held_out"), "lang_pred", "score")
