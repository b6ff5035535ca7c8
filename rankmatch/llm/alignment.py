"""Tokens of two vocabularies aligned by the bytes they cover, and the pairs that meet most often.

Where a token of each vocabulary ends at the same byte, the text is cut; tokens
between two cuts form a group and are linked. A stretch of text gives a fragment: the
group open at its start, its closed groups, and the group open at its end. Joining
fragments is associative, so the chunks of a very long document are aligned in
different tasks and joined in a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import batch, map_arrow, read, slices, written

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of a chunk; longer documents are cut, and this many fragments are joined at once.
CHUNK, FAN_IN = 1 << 18, 16
# Both vocabularies end a token before a space that follows a visible character. A space that ends
# the text is no such place: nothing would be left to encode after it.
CUT = re.compile(r"(?<=\S) (?!\Z)")
# Words that a worker remembers, and words encoded as one text.
REMEMBERED, TOGETHER = 1 << 19, 512
# Token ids have this many bits at most; a pair is one id above the other.
BITS = 20
# Pairs in more than this part of all (document, pair) rows are broadcast: a million at most.
FREQUENT = 1e-6
FRAGMENT = ("row long, doc_id long, chunk long, whole boolean, cut boolean, head_a array<long>, head_b array<long>, text string, "
            "tail_a array<long>, tail_b array<long>, n_a long, n_b long, pairs array<long>, times array<long>")
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
LONGS = pa.list_(pa.int64())
ALIGNED_TYPES = [(c.split()[0], {"long": pa.int64(), "string": pa.string()}.get(c.split()[1], LONGS)) for c in ALIGNED.split(", ")]
NONE = np.empty(0, np.int64)


def linked(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ids that share a group: the group, the pair and how often it occurs there, by group.

    Equal ids of a group are counted first, so a long group of few ids has few rows.
    """
    sides = []
    for ids, groups in ((a, in_a), (b, in_b)):
        key, times = np.unique(groups << BITS | ids, return_counts=True)
        sides.append((key >> BITS, key & (1 << BITS) - 1, times))
    (group, one, n), (other_group, other, m) = sides
    start, end = (np.searchsorted(other_group, group, side) for side in ("left", "right"))
    mine = np.repeat(np.arange(len(group)), end - start)
    its = np.arange(len(mine)) - np.repeat(np.cumsum(end - start) - end, end - start)
    return group[mine], one[mine] << BITS | other[its], n[mine] * m[its]


def summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, its counts added up."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else NONE


def written_out(a: list, b: list) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))};"


class Fragment(NamedTuple):
    """The alignment of a stretch of text. Without a ``cut`` all its tokens are in the head."""

    cut: bool = False
    head_a: list = []
    head_b: list = []
    text: str = ""
    tail_a: list = []
    tail_b: list = []
    pairs: np.ndarray = NONE
    times: np.ndarray = NONE

    def join(self, after: Fragment) -> Fragment:
        if not self.cut:
            return after._replace(head_a=[*self.head_a, *after.head_a], head_b=[*self.head_b, *after.head_b])
        a, b = [*self.tail_a, *after.head_a], [*self.tail_b, *after.head_b]
        if not after.cut:
            return self._replace(tail_a=a, tail_b=b)
        zeros = [np.zeros(len(side), np.int64) for side in (a, b)]
        _, pairs, times = linked(np.array(a, np.int64), zeros[0], np.array(b, np.int64), zeros[1])
        pairs, times = summed(np.concatenate([self.pairs, pairs, after.pairs]), np.concatenate([self.times, times, after.times]))
        middle = written_out(a, b) if a or b else ""
        return Fragment(True, self.head_a, self.head_b, self.text + middle + after.text, after.tail_a, after.tail_b, pairs, times)

    def closed(self) -> Fragment:
        """The fragment as a whole text, whose start and end are cuts."""
        return Fragment(True).join(self).join(Fragment(True))


def fragment(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Fragment:
    """The fragment of two token streams, each given by ids and the bytes where they end."""
    cuts = np.intersect1d(ends_a, ends_b)
    if not len(cuts):
        return Fragment(head_a=a.tolist(), head_b=b.tolist())
    # A token that ends at a cut belongs to the group before it.
    edges = [np.searchsorted(ends, cuts, side="right") for ends in (ends_a, ends_b)]
    (a0, *_, a1), (b0, *_, b1) = edges if len(cuts) > 1 else [(e[0], e[0]) for e in edges]
    groups = "".join(written_out(a[i:j].tolist(), b[k:l].tolist()) for i, j, k, l in zip(edges[0], edges[0][1:], edges[1], edges[1][1:]))
    _, pairs, times = linked(a[a0:a1], np.searchsorted(cuts, ends_a[a0:a1]), b[b0:b1], np.searchsorted(cuts, ends_b[b0:b1]))
    return Fragment(True, a[:a0].tolist(), b[:b0].tolist(), groups, a[a1:].tolist(), b[b1:].tolist(), *summed(pairs, times))


def byte_table() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones for
    themselves, the others by the characters from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabularies:
    """Encodes words by both vocabularies and remembers each word's groups.

    A word is what stands between two places of ``CUT``, and is encoded with the space
    before it. ``places`` gives its place in the lists: its groups as text (None if the
    tokens don't spell the word), the numbers of its tokens, and where its pairs end.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        self.a, self.b = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        table = byte_table()
        tokens = [token for token, _ in sorted(self.a.get_vocab().items(), key=lambda item: item[1])]
        self.spelling = ([bytes(table.get(c, 0) for c in token) for token in tokens],
                         [self.piece_bytes(i) for i in range(self.b.get_piece_size())])
        self.lengths = [np.array(list(map(len, side))) for side in self.spelling]
        # Ids as text with what may follow them: another of the group, the other side, the next group.
        self.names = np.array([[f"{i}{mark}" for i in range(max(map(len, self.spelling)))] for mark in ",|;"], object)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.text: list[str | None] = []
        self.n_a, self.n_b, self.pairs, self.times, self.ends = NONE, NONE, NONE, NONE, np.zeros(1, np.int64)

    def piece_bytes(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def streams(self, texts: list[str]) -> list[tuple | None]:
        """The arguments of ``fragment`` for each text with a space before it; None if the tokens don't spell it."""
        found = []
        for text, a, b in zip(texts, self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False), self.b.encode(texts, num_threads=1)):
            sides = a.ids, b
            spelt = (" " + text).encode()
            right = all(b"".join(map(table.__getitem__, ids)) == spelt for ids, table in zip(sides, self.spelling))
            ids = [np.array(side, np.int64) for side in sides]
            found.append(tuple(x for i, n in zip(ids, self.lengths) for x in (i, np.cumsum(n[i]))) if right else None)
        return found

    def learn(self, words: list[str]) -> None:
        """Remembers new words. Many are encoded as one text, which saves most of the calls' time."""
        odd = [w for w in words if w[-1].isspace()]
        usual = list(set(words).difference(odd))
        parts = [[w] for w in odd] + [usual[k:k + TOGETHER] for k in range(0, len(usual), TOGETHER)]
        streams = self.streams([" ".join(part) for part in parts])
        again = [[w] for part, found in zip(parts, streams) if found is None and len(part) > 1 for w in part]
        streams += self.streams([w for w, in again])
        parts += again
        good = [(part, found) for part, found in zip(parts, streams) if found]
        for part, found in zip(parts, streams):
            if found is None and len(part) == 1:
                self.places[part[0]] = len(self.text)
                self.text.append(None)
        lost = np.zeros(len(self.text) - len(self.n_a), np.int64)
        own = [w for part, _ in good for w in part]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in own])
        before = np.cumsum([0, *(found[1][-1] for _, found in good)])
        a, ends_a, b, ends_b = (np.concatenate([NONE, *(found[k] + (shift if k % 2 else 0) for (_, found), shift in zip(good, before))]) for k in range(4))
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b, word = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b), np.searchsorted(word_ends, cuts)
        # Tokens in the order in which groups are written, each with the mark that follows it.
        last = [np.diff(groups, append=-1) != 0 for groups in (in_a, in_b)]
        names = np.concatenate([self.names[last[0].astype(int), a], self.names[2 * last[1], b]])
        order = np.argsort(np.concatenate([2 * in_a, 2 * in_b + 1]), kind="stable")
        names, count = names[order].tolist(), np.arange(len(own) + 1)
        edges = np.searchsorted(word[np.concatenate([in_a, in_b])[order]], count).tolist()
        self.places.update(zip(own, range(len(self.text), len(self.text) + len(own))))
        self.text += ["".join(names[i:j]) for i, j in zip(edges, edges[1:])]
        group, pairs, times = linked(a, in_a, b, in_b)
        ends = np.searchsorted(word[group], count[1:])
        self.ends = np.concatenate([self.ends, lost + self.ends[-1], ends + self.ends[-1]])
        self.n_a, self.n_b = (np.concatenate([n, lost, np.bincount(word[groups], minlength=len(own))]) for n, groups in ((self.n_a, in_a), (self.n_b, in_b)))
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def align(self, texts: list[str]) -> dict[str, pa.Array | list]:
        """The columns of ``ALIGNED`` from ``n_a`` on for whole texts."""
        if len(self.places) > REMEMBERED:
            self.forget()
        split = [CUT.split(text) if text else [] for text in texts]
        new = {word for words in split for word in words}.difference(self.places)
        if new:
            self.learn(list(new))
        places = [list(map(self.places.__getitem__, words)) for words in split]
        groups = [list(map(self.text.__getitem__, own)) for own in places]
        places = [[] if None in text else own for own, text in zip(places, groups)]
        written = ["" if None in text else "".join(text)[:-1] for text in groups]
        place = np.fromiter((p for own in places for p in own), np.int64)
        doc = np.repeat(np.arange(len(texts)), list(map(len, places)))
        length = self.ends[place + 1] - self.ends[place]
        own = np.repeat(self.ends[place] - np.cumsum(length) + length, length) + np.arange(length.sum())
        pairs, times = summed(np.repeat(doc, length) << 2 * BITS | self.pairs[own], self.times[own])
        edges = pa.array(np.searchsorted(pairs >> 2 * BITS, np.arange(len(texts) + 1)), pa.int32())
        total = lambda n, of=doc: np.bincount(of, n, len(texts)).astype(np.int64)
        return {"n_a": total(self.n_a[place]), "n_b": total(self.n_b[place]), "n_groups": [t.count(";") + 1 if t else 0 for t in written],
                "n_links": total(times, pairs >> 2 * BITS), "groups_sha256": [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in written],
                "pairs": pa.ListArray.from_arrays(edges, pa.array(pairs & (1 << 2 * BITS) - 1)), "times": pa.ListArray.from_arrays(edges, pa.array(times))}


@lru_cache(maxsize=1)
def vocabularies(byte_level: str, pieces: bytes) -> Vocabularies:
    """One encoder for each worker process, so tasks share what it remembers."""
    return Vocabularies(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``ALIGNED`` for each row of ``row, doc_id, text``, every text whole in one task."""
    def run(batches):
        known = vocabularies(byte_level, pieces)
        for part in slices(batches, "text"):
            texts = part.column("text").fill_null("").to_pylist()
            yield batch(ALIGNED_TYPES, row=part.column("row"), doc_id=part.column("doc_id"), **known.align(texts))

    return map_arrow(docs, run, ALIGNED)


def chunks(docs: DataFrame, size: int) -> DataFrame:
    """Texts of ``row, doc_id, text`` in chunks of about ``size`` characters, each ending at a place of ``CUT``."""
    def run(batches):
        for part in slices(batches, "text"):
            for row, doc, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                start = chunk = 0
                while start is not None:
                    cut = CUT.search(text, start + size)
                    piece = text[start:cut.start() if cut else None]
                    yield pa.RecordBatch.from_pydict({"row": [row], "doc_id": [doc], "chunk": [chunk], "text": [piece]})
                    start, chunk = cut.end() if cut else None, chunk + 1

    return map_arrow(docs, run, "row long, doc_id long, chunk long, text string")


def row_of(row: int, doc: int, chunk: int, whole: bool, f: Fragment, n_a: int, n_b: int) -> pd.DataFrame:
    """A fragment as a row of ``FRAGMENT``; not ``whole`` if its tokens don't spell the text."""
    return pd.DataFrame([(row, doc, chunk, whole, *f[:6], n_a, n_b, *f[6:])], columns=[c.split()[0] for c in FRAGMENT.split(", ")])


def fragment_of(r) -> Fragment:
    return Fragment(*(getattr(r, name) for name in Fragment._fields))


def align_long_texts(docs: DataFrame, byte_level: str, pieces: bytes, size: int) -> DataFrame:
    """As ``align_texts``, with the chunks of a text aligned in several tasks and joined in a tree."""
    def align(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabularies(byte_level, pieces)
        for part in parts:
            for row, doc, chunk, text in part[["row", "doc_id", "chunk", "text"]].itertuples(index=False):
                found = known.streams([text])[0]
                yield row_of(row, doc, chunk, True, fragment(*found), len(found[0]), len(found[2])) if found else row_of(row, doc, chunk, False, Fragment(), 0, 0)

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part, first = part.sort_values("chunk"), part.iloc[0]
        return row_of(first["row"], first["doc_id"], first["chunk"] // FAN_IN, part["whole"].all(),
                      reduce(Fragment.join, map(fragment_of, part.itertuples())), part["n_a"].sum(), part["n_b"].sum())

    def finish(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples():
                f, n_a, n_b = (fragment_of(r).closed(), r.n_a, r.n_b) if r.whole else (Fragment(), 0, 0)
                digest = hashlib.sha256(f.text[:-1].encode()).hexdigest() if f.text else ""
                yield pd.DataFrame([(r.row, r.doc_id, n_a, n_b, f.text.count(";"), f.times.sum(), digest, f.pairs, f.times)],
                                   columns=[name for name, _ in ALIGNED_TYPES])

    fragments = written(chunks(docs, size).repartition("row", "chunk").mapInPandas(align, FRAGMENT))
    last = fragments.agg(F.max("chunk")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("chunk") / FAN_IN)).applyInPandas(join, FRAGMENT)
        last //= FAN_IN
    return fragments.mapInPandas(finish, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the ``count`` of documents that hold it, and whether that is the ``best`` of its first id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    counts = written(counts.withColumn("a", F.shiftright("pair", BITS)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # a row for each id of the vocabulary at most
    return counts.join(F.broadcast(highest), "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def align(docs: DataFrame, byte_level: str, pieces: bytes, chunk: int = CHUNK) -> DataFrame:
    """How the tokens of two vocabularies match in each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``byte_level`` is a
    byte-level BPE vocabulary as JSON text, ``pieces`` a SentencePiece model. Returns
    ``doc_id``, the tokens ``n_a, n_b``, ``n_groups``, ``n_links`` (pairs of tokens that share a
    group), ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``), ``n_best`` (links whose pair
    is in more documents than any other of its first id, ties included), and ``count_sum`` (documents
    with the link's pair, summed over links). Control strings in a text are plain text. Null and
    empty texts and those that the tokens don't spell byte for byte have zeros and
    an empty digest. Repeated rows are documents of their own. A stretch without spaces is encoded whole.
    """
    ship_package(docs.sparkSession)
    rows = docs.select((2 * F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    long = F.char_length(F.coalesce("text", F.lit(""))) > chunk
    aligned = written(align_texts(rows.where(~long), byte_level, pieces)
                      .union(align_long_texts(rows.where(long).withColumn("row", F.col("row") + 1), byte_level, pieces, chunk)))
    counts = written(pair_counts(aligned))
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = F.col("count") > total * FREQUENT
    held = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    looked = held.join(F.broadcast(counts.where(frequent)), "pair", "left")
    rare = looked.where("count is null").select("pair", "row", "times").join(counts.where(~frequent), "pair")
    sums = lambda df: df.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                            F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    found = (sums(looked.where("count is not null")).union(sums(rare)).groupBy("row")
             .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return (aligned.join(found, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"))


def document_token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the documents' tokens by two published vocabularies, whose folder defaults to TOKENIZER_DIR."""
    path = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(path, PIECES), "rb") as b:
        return align(read(spark, folder, "documents"), a.read(), b.read())
