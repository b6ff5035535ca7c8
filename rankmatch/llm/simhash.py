"""Near-duplicate documents by SimHash fingerprints a few bits apart, found through Golay codewords.

A 64-bit fingerprint is cut into three segments of at most 23 bits. Two
fingerprints that differ in at most two bits have a segment without any error
and, among the other two, one with at most one (pigeonhole). The first must be
equal. For the second, the perfect binary Golay code gives each 23-bit word the
codewords within distance four, one or six of them: words one bit apart always
share one. Each fingerprint is thus filed under a few dozen selective keys, a
join on the keys finds the candidates, and the exact bit distance decides.
"""

from __future__ import annotations

from itertools import combinations, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import batch, map_arrow, read, slices, written
from .components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# First bit and width of each fingerprint segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# The Golay code's generator polynomial x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of each run of ``size`` words, repeats included; of the whole text if it has fewer words."""
    own = (text or "").encode().lower().split()
    if not own:
        return np.empty(0, np.uint64)
    runs = zip(*(own[i:] for i in range(size))) if len(own) >= size else [own]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)


def fingerprints(texts: list[str | None], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A bit is 1 if it is set in over half of a text's shingle hashes; no words give zero."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = shingle_hashes(text, size)
        ones = np.zeros(64, np.int64)
        for a in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[a:a + (1 << 16)].astype("<u8").view(np.uint8), bitorder="little")
            ones += np.add.reduce(bits.reshape(-1, 64), axis=0, dtype=np.int32)
        if len(hashes):
            out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
    return out


def near_codewords() -> tuple[np.ndarray, np.ndarray]:
    """For decoding: the syndrome of each single bit, and for each syndrome the error patterns of weight
    up to four that have it, -1 where there are fewer than six."""
    unit = np.zeros(23, np.int64)
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        unit[bit] = rest
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found[np.bitwise_xor.reduce(unit[list(bits)]) if bits else 0].append(sum(1 << b for b in bits))
    table = np.full((1 << 11, max(map(len, found))), -1, np.int64)
    for syndrome, patterns in enumerate(found):
        table[syndrome, :len(patterns)] = patterns
    return unit, table


def file_keys(fingerprint: np.ndarray, unit: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: its row and the key. A key names an ordered pair of segments, the first
    one's bits and a codeword near the second."""
    parts = [(fingerprint >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    codes = []
    for part in parts:
        syndrome = np.zeros(len(part), np.int64)
        for bit in range(23):
            syndrome ^= (part >> bit & 1) * unit[bit]
        patterns = table[syndrome]
        codes.append(np.where(patterns >= 0, (part[:, None] ^ patterns) >> 11, -1))
    rows, keys = [], []
    for pair, (same, near) in enumerate(permutations(range(3), 2)):
        row, slot = np.nonzero(codes[near] >= 0)
        rows.append(row)
        keys.append((pair << 34) | (parts[same][row] << 12) | codes[near][row, slot])
    return np.concatenate(rows), np.concatenate(keys)


def document_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, key`` (a hash of the text) and ``fp`` (the fingerprint's bits as a signed long) of every row."""
    def run(batches):
        for part in slices(batches, "text"):
            yield batch([("doc_id", pa.int64()), ("key", pa.int64()), ("fp", pa.int64())], doc_id=part.column("doc_id"),
                        key=part.column("key"), fp=fingerprints(part.column("text").to_pylist(), size).view(np.int64))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("key"))
    return map_arrow(rows, run, "doc_id long, key long, fp long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in one or two bits, from a table of distinct ``fp``."""
    unit, table = near_codewords()

    def run(batches):
        for part in batches:
            fp = part.column("fp").to_numpy(zero_copy_only=False)
            for a in range(0, len(fp), 1 << 14):
                rows, keys = file_keys(fp[a:a + (1 << 14)].view(np.uint64), unit, table)
                yield batch([("key", pa.int64()), ("fp", pa.int64())], key=keys, fp=fp[a:a + (1 << 14)][rows])

    filed = map_arrow(prints.select("fp"), run, "key long, fp long")
    left, right = filed.select("key", F.col("fp").alias("a")), filed.select("key", F.col("fp").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return left.join(right.hint("merge"), "key").where(close).select("a", "b").distinct()


def classes(rows: DataFrame) -> DataFrame:
    """``fp, first`` for each fingerprint of ``rows``: the first document of its class, by doc_id and key.

    Rows with a null doc_id come last. Joins with tables that grow with the documents are merge joins,
    also the caller's with this one, so that the driver builds no such table for a broadcast.
    """
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    nodes = written(rows.groupBy("fp").agg(F.min(document).alias("first")))
    roots = connected_components(fingerprint_links(nodes))
    named = nodes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("first").alias("least"))
    return named.join(least.hint("merge"), "root").select("fp", F.col("least").alias("first")).hint("merge")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate class of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most two
    bits. Null, empty and blank texts have fingerprint zero and link like any
    other. Rows with a null doc_id get a class but never name one, unless the
    class has no other row. Equal fingerprints are one node, so copies never form
    pairs; an empty table gives an empty result.
    """
    rows = written(document_fingerprints(docs, size))
    return rows.join(classes(rows), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_per_class(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class, with all its columns: the smallest doc_id.

    Where rows share a doc_id, a hash of the text decides; of rows equal in both, any one stays.
    The rows to drop are found by these two numbers alone, so texts stay where they are
    unless that list is too long for a broadcast.
    """
    rows = written(document_fingerprints(docs, size))
    first = F.struct("doc_id", "key").eqNullSafe(F.struct("first.doc_id", "first.key"))
    found = written(rows.join(classes(rows), "fp").groupBy("doc_id", "key").agg(F.max(~first).alias("gone"), F.count("*").alias("rows")))
    own = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("key"))
    single = own.join(found.where("gone or rows > 1"), same, "left_anti")
    repeated = own.join(found.where("not gone and rows > 1"), same, "left_semi").dropDuplicates(["id", "hash"])
    return single.union(repeated).select("doc.*")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, over the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
