"""Benchmark passages inside documents, found through a latent semantic space and checked word by word.

Documents are cut into blocks of words, weighted by inverse document frequency
over the whole corpus. A randomised singular value decomposition of that matrix,
summed over all tasks in one pass, gives a space of few dimensions. Stretches of
text close to a benchmark item there, or to a piece of a long one, are candidates. One counts as a leak if the
longest common subsequence of words covers most of the item and the item's answer
is there too, so reworded and interrupted copies are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import batch, map_arrow, plain, read, slices, words

# Words in a block; a stretch is two neighbouring blocks.
BLOCK = 16
# Words in a piece of a longer item. Pieces overlap by half, so each stretch of a copy lies whole in one.
PIECE = 4 * BLOCK
# Pieces searched for in one pass over the corpus, and spare directions of the random projection.
PIECES = 256
SPARE = 64
# Cosine from which a stretch is a candidate, and parts of an item and of its answer that must be there.
CLOSE = 0.4
COVERED = 0.7
ANSWERED = 0.5

LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("first_word", pa.int64())]))


def common_length(masks: dict[int, int], size: int, text: list[int]) -> int:
    """Length of the longest common subsequence of an item of ``size`` words and ``text``; bit by bit at once."""
    row = full = (1 << size) - 1
    for word in text:
        if hit := row & masks.get(word, 0):
            row = (row + hit | row & ~masks[word]) & full
    return size - row.bit_count()


def piece_starts(size: int) -> list[int]:
    """Where the pieces of an item of ``size`` words begin; an item of up to ``PIECE`` words is one."""
    return [*range(0, size - PIECE, PIECE // 2), max(0, size - PIECE)]


def searches(rows: list[tuple[int, str, str | None]]) -> Iterator[list[tuple[int, str, str | None]]]:
    """The items dealt over searches of up to ``PIECES`` pieces; an item of more has a search of its own."""
    own, total = [], 0
    for row in rows:
        size = len(piece_starts(len(row[1].split())))
        if own and total + size > PIECES:
            yield own
            own, total = [], 0
        own.append(row)
        total += size
    if own:
        yield own


class Items:
    """Benchmark items as numbers: each word's place in their vocabulary, and the words that tell items apart."""

    def __init__(self, rows: list[tuple[int, str, str | None]]):
        self.ids, self.texts, self.answers = [], [], []
        split = [[w for w in plain(pa.array(t.split() or [""])).to_pylist() if w] for _, t, _ in rows]
        told = [[w for w in plain(pa.array((a or "").split() or [""])).to_pylist() if w] for _, _, a in rows]
        self.vocabulary = pa.array(sorted({w for own in split + told for w in own}), pa.string())
        place = {w: i for i, w in enumerate(self.vocabulary.to_pylist())}
        for (item, _, _), own, answer in zip(rows, split, told):
            if own:
                codes = [place[w] for w in own]
                self.ids.append(item)
                self.texts.append(codes)
                self.answers.append([place[w] for w in answer] or codes[-max(1, len(codes) // 4):])
        cut = [(k, codes[a:a + PIECE]) for k, codes in enumerate(self.texts) for a in piece_starts(len(codes))]
        self.item_of, self.pieces = np.array([k for k, _ in cut], np.int64), [codes for _, codes in cut]

    def weigh(self, blocks: int, frequency: np.ndarray) -> None:
        """Inverse document frequency; only the rarer half of each piece's words weighs."""
        idf = np.log((blocks + 1) / (frequency + 0.5))
        self.weight, self.least = np.zeros(len(frequency), np.float32), 3
        for codes in self.pieces:
            rare = sorted(set(codes), key=lambda c: (frequency[c], c))[:max(8, -(-len(set(codes)) // 2))]
            self.weight[rare] = np.maximum(idf[rare], 0.1)
            self.least = min(self.least, len(rare))
        self.matrix = np.zeros((len(self.pieces), len(frequency)), np.float32)
        for row, codes in zip(self.matrix, self.pieces):
            row[codes] = self.weight[codes]

    def blocks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's vocabulary place (-1: none), words per text, blocks before each text, and the
        distinct pairs of a block and a weighing word in it, by block."""
        distinct, codes, counts = words(texts)
        place = pc.fill_null(pc.index_in(plain(distinct), self.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
        before = np.concatenate([[0], np.cumsum(-(-counts // BLOCK))])
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.flatnonzero(place >= 0)
        if hasattr(self, "weight"):
            at = at[self.weight[place[at]] > 0]
        text = np.searchsorted(first, at, "right") - 1
        pairs = np.unique((before[text] + (at - first[text]) // BLOCK) * len(self.vocabulary) + place[at])
        return place, counts, before, *np.divmod(pairs, len(self.vocabulary))


def frequencies(docs: DataFrame, items: Items) -> tuple[int, np.ndarray]:
    """Blocks in the corpus, and in how many of them each vocabulary word stands."""
    def run(batches):
        total, counts = 0, np.zeros(len(items.vocabulary), np.int64)
        for part in slices(batches, "text"):
            _, _, before, _, word = items.blocks(part.column("text"))
            total += int(before[-1])
            counts += np.bincount(word, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield batch([("word", pa.int64()), ("n", pa.int64())], word=np.append(seen, -1), n=np.append(counts[seen], total))

    sums = dict(map_arrow(docs.select(F.col("text").cast("string")), run, "word long, n long").groupBy("word").agg(F.sum("n")).collect())
    return sums.pop(-1, 0), np.array([sums.get(i, 0) for i in range(len(items.vocabulary))])


def latent_space(docs: DataFrame, items: Items, frequency: np.ndarray) -> np.ndarray:
    """Right singular vectors (words by dimensions) of the corpus's block matrix, the items in it.

    Every task multiplies its part of the matrix, and that part transposed, with the
    same random directions; the products have a fixed size and are summed by word
    range. The items' own rows are added with the corpus's total weight, so that rare
    items have their directions too.
    """
    size, width = len(items.vocabulary), len(items.pieces) + SPARE
    directions = np.random.default_rng(7).standard_normal((size, width)).astype(np.float32)
    rows = 256

    def run(batches):
        total = np.zeros((size, width), np.float32)
        for part in slices(batches, "text"):
            *_, block, word = items.blocks(part.column("text"))
            if len(word):
                weight = items.weight[word][:, None]
                starts = np.flatnonzero(np.diff(block, prepend=-1))
                product = np.add.reduceat(directions[word] * weight, starts)
                order = np.argsort(word, kind="stable")
                back = (np.repeat(product, np.diff(np.append(starts, len(block))), axis=0) * weight)[order]
                firsts = np.flatnonzero(np.diff(word[order], prepend=-1))
                total[word[order][firsts]] += np.add.reduceat(back, firsts)
        for k in range(0, size, rows):
            if total[k:k + rows].any():
                yield batch([("part", pa.int64()), ("sums", pa.binary())], part=[k], sums=[total[k:k + rows].tobytes()])

    def add(batches: Iterator[pa.RecordBatch]):
        sums: dict[int, np.ndarray] = {}
        for part in batches:
            for k, own in zip(part.column("part").to_pylist(), part.column("sums").to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(own, np.float32).astype(float)
        yield batch([("part", pa.int64()), ("sums", pa.binary())], part=list(sums), sums=[s.tobytes() for s in sums.values()])

    partial = map_arrow(docs.select(F.col("text").cast("string")), run, "part long, sums binary")
    product = np.zeros((size, width))
    for k, own in partial.repartition("part").mapInArrow(add, "part long, sums binary").collect():
        product[k:k + rows] = np.frombuffer(own).reshape(-1, width)
    share = max(float((frequency * items.weight**2).sum()), 1) / max(float((items.matrix**2).sum()), 1e-9)
    product += share * (items.matrix.T @ (items.matrix @ directions))
    # Nystrom approximation of the Gram matrix from its product with the random directions.
    values, vectors = np.linalg.eigh((directions.T @ product + product.T @ directions) / 2)
    good = values > values.max(initial=0) * 1e-7
    left, _, _ = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left.astype(np.float32)


def leaks(text: Column, items: Items, space: np.ndarray) -> Column:
    """For each text the items it holds: item_id, the part of the item's words found in order, and the
    number of the word near which they begin."""
    latent = items.matrix @ space
    latent /= np.maximum(np.linalg.norm(items.matrix, axis=1, keepdims=True), 1e-9)
    masks = [{w: sum(1 << i for i, x in enumerate(t) if x == w) for w in set(t)} for t in items.texts]
    told = [{w: sum(1 << i for i, x in enumerate(t) if x == w) for w in set(t)} for t in items.answers]

    def near(texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        place, counts, before, block, word = items.blocks(texts)
        n = int(before[-1])
        held = np.bincount(block, minlength=n + 1)
        held[:-1] += held[1:]
        last = np.zeros(n + 1, bool)
        last[before[1:] - 1] = True
        own = np.bincount(block, minlength=n + 1)
        stretches = np.flatnonzero(np.where(last, own, held)[:n] >= items.least)
        wanted = np.zeros(n + 2, bool)
        wanted[stretches] = wanted[stretches + 1] = True
        kept = wanted[block]
        block, word = block[kept], word[kept]
        if not len(block):
            return
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        row = np.full(n + 2, len(starts))
        row[block[starts]] = np.arange(len(starts))
        weight = items.weight[word][:, None]
        vectors = np.concatenate([np.add.reduceat(space[word] * weight, starts), np.zeros((1, space.shape[1]), np.float32)])
        squares = np.append(np.add.reduceat(weight[:, 0]**2, starts), 0)
        second = np.where(last[stretches], len(starts), row[stretches + 1])
        both = vectors[row[stretches]] + vectors[second]
        close = both @ latent.T / np.sqrt(squares[row[stretches]] + squares[second])[:, None]
        first = np.concatenate([[0], np.cumsum(counts)])
        k, piece = np.nonzero(close >= CLOSE)
        for k, item in zip(*np.divmod(np.unique(k * len(items.ids) + items.item_of[piece]), len(items.ids))):
            text_ = int(np.searchsorted(before, stretches[k], "right")) - 1
            size = len(items.texts[item])
            at = int(stretches[k] - before[text_]) * BLOCK
            a, b = first[text_] + max(0, at - size), min(first[text_ + 1], first[text_] + at + 2 * BLOCK + size)
            around = place[a:b].tolist()
            share = common_length(masks[item], size, around) / size
            answer = len(items.answers[item])
            if share >= COVERED and common_length(told[item], answer, around) >= ANSWERED * answer:
                yield text_, int(item), share, at

    @F.arrow_udf("array<struct<item_id:long,share:double,first_word:long>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for row, item, share, at in near(part.column("text")):
                best[row, item] = max(best.get((row, item), (0.0, 0)), (share, -at))
            found = [[] for _ in range(part.num_rows)]
            for (row, item), (share, at) in sorted(best.items()):
                found[row].append({"item_id": items.ids[item], "share": share, "first_word": -at})
            out += found
        return pa.array(out, LEAKS)

    return find.asNondeterministic()(text.cast("string"))  # searched once, whatever refers to it


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaks``, the benchmark items found in each text; one of that name is replaced.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``; without one, the
    item's last quarter stands for it. The benchmark is a stated query set held in
    memory; every ``PIECES`` pieces of it take one search over all documents. Items without
    text are passed over. Null and empty texts have no leaks.
    """
    ship_package(docs.sparkSession)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = [tuple(r) for r in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer)
            .where("text is not null").distinct().orderBy("item_id", "text").collect()]
    found = [F.array().cast("array<struct<item_id:long,share:double,first_word:long>>")]
    for own in searches(rows):
        items = Items(own)
        if items.ids:
            blocks, frequency = frequencies(docs, items)
            items.weigh(blocks, frequency)
            found.append(leaks(F.col("text"), items, latent_space(docs, items, frequency)))
    return docs.withColumn("leaks", F.concat(*found))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""
    marked = with_leaks(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return marked.where(F.size("leaks") == 0).select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, a row per item: how much of it, and where."""
    found = with_leaks(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
