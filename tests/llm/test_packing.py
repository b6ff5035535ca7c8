import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rankmatch.llm import common, packing, tokens

from .rows import documents


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_the_tokenizers_own_ids(spark, vocabulary):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_str(vocabulary)
    texts = ["Héllo wörld's  don't\n\n stop", "a<|endoftext|>b <|startoftext|>", "x\x1cy z ́e é 日本語 12,345", "", None, "  ",
             "word " * 70, "\ttabs\x0band\x0cfeeds\r\n"]
    rows = tokens.token_pieces(documents(spark, texts, ids="'x'", piece="3"), vocabulary, 32).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        expected = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for r in own for x in r.ids] == expected
        assert [(r.start, r.length) for r in own] == [(k, min(32, len(expected) - k)) for k in range(0, len(expected), 32)]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)


@pytest.mark.parametrize("capacity", [(100, 100, 10_000), (100, 4, 10_000), (100, 100, 10_000 // 2)])
def test_no_capacity_is_exceeded(capacity):
    rng = random.Random(5)
    lengths = np.array([rng.randint(1, 70) for _ in range(800)])
    sequence, offset = packing.vector_best_fit(lengths, capacity)
    own = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths):
        own[s].append((o, n))
    for pieces in own.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        sizes = [n for _, n in pieces]
        assert sum(sizes) <= capacity[0] and len(sizes) <= capacity[1] and sum(n * n for n in sizes) <= capacity[2]
    if capacity == (100, 100, 10_000):
        assert len(own) <= -(-lengths.sum() // 100) * 1.02 + 1


def test_odd_rows(spark, vocabulary):
    docs = documents(spark, [None, "", "some text"] * 2, block="1", offset="2", sequence_id="3")
    docs = docs.union(docs)
    rows = packing.pack(docs, vocabulary).collect()
    assert len(rows) == 12 and len({r.sequence_id for r in rows}) == 1
    assert sorted(r.offset for r in rows)[-1] + 1 <= sum(r.length for r in rows)
    assert packing.pack(docs.limit(0), vocabulary).count() == 0


def test_other_tasks_dont_carry_remembered_words(spark, vocabulary):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([tokens.word_ids.cache_info().currsize])], ["n"])

    docs = documents(spark, ["some words"] * 16).repartition(4)
    assert tokens.token_pieces(docs, vocabulary, 32).count() == 16
    assert {r.n for r in common.map_arrow(docs, remembered, "n long").collect()} == {0}
