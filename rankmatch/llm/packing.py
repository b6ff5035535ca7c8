"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared lengths). Pieces go from long to short, each into the open sequence that
holds it in all three and is left with the smallest weighted norm of what remains.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import read, written
from .tokens import token_pieces

TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
# Pieces packed together in one task. Each block leaves at most a few sequences part-filled.
BLOCK = 1 << 15
# Tokens decide; the other capacities break ties.
WEIGHTS = (1.0, 1e-3, 1e-3)


def vector_best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights=WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there. A piece must fit an empty sequence."""
    full, weight = np.array(capacity, float), np.array(weights)
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, names, opened = np.empty((0, 3)), np.empty(0, np.int64), 0
    sizes, firsts = np.unique(-lengths[order], return_index=True)
    shortest = lengths.min(initial=capacity[0])
    for size, a, b in zip(-sizes, firsts, [*firsts[1:], len(order)]):
        demand = np.array([size, 1, size * size], float)
        if (demand > full).any():
            raise ValueError(f"a piece of {size} tokens exceeds the capacities {capacity}")
        alive = (room >= (shortest, 1, shortest * shortest)).all(1)
        room, names = room[alive], names[alive]

        def rest(r):
            return np.where((r >= demand).all(-1), (weight * ((r - demand) / full) ** 2).sum(-1), np.inf)

        norm = rest(room)
        for k in range(a, b):
            best = int(norm.argmin()) if len(norm) else -1
            if best < 0 or norm[best] == np.inf:
                # No open sequence holds another piece of this size: open all that the remaining ones need.
                each = int(min(full // demand))
                new = -(-(b - k) // each)
                place = np.arange(b - k)
                sequence[order[k:b]] = opened + place // each
                offset[order[k:b]] = place % each * size
                used = np.bincount(place // each, minlength=new)
                room = np.concatenate([room, full - used[:, None] * demand])
                names = np.concatenate([names, opened + np.arange(new)])
                opened += new
                break
            sequence[order[k]], offset[order[k]] = names[best], full[0] - room[best, 0]
            room[best] -= demand
            norm[best] = rest(room[best])
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, documents: int | None = None,
         attention: int | None = None, with_ids: bool = True) -> DataFrame:
    """A sequence and an offset for every piece of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A sequence
    holds at most ``tokens`` ids, ``documents`` pieces and ``attention`` summed
    squared lengths; the last two don't bind unless given, and ``attention`` must
    leave room for one full piece. Returns the columns of ``token_pieces`` with
    ``sequence_id`` and ``offset``; offsets within a sequence have no gaps. Null and
    empty texts are documents of one closing id, repeated rows are packed each, and
    an empty table gives an empty result.
    """
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    pieces = written(token_pieces(docs, tokenizer, tokens, with_ids=with_ids))
    blocks = -(-pieces.count() // BLOCK) or 1
    ship_package(docs.sparkSession)

    def run(own: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = vector_best_fit(own["length"].to_numpy(), capacity)
        return own.assign(sequence_id=(own["block"].to_numpy() << 32) + sequence, offset=offset).drop(columns="block")

    # Rows are dealt by their place in the written table, so copies and repeated ids spread evenly.
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, sequence_id long, offset long"
    return dealt.groupBy("block").applyInPandas(run, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 2,048 tokens; the vocabulary's folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return pack(docs, file.read(), with_ids=False).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands among the training sequences."""
    return pack_documents(spark, read(spark, folder, "documents"))
