import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rankmatch.llm import alignment
from rankmatch.llm.alignment import Fragment, align, byte_table, fragment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.BYTE_LEVEL}", encoding="utf-8") as a, open(f"{folder}/{alignment.PIECES}", "rb") as b:
        return a.read(), b.read()


def by_hand(docs, files):
    """Each text encoded whole, one token after another."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    table, out, held = byte_table(), [], Counter()
    for doc, text in docs:
        groups = []
        if text:
            one = a.encode(" " + text, add_special_tokens=False)
            sides = [[(i, bytes(table[c] for c in t)) for i, t in zip(one.ids, one.tokens)], []]
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
                cuts = set.intersection(*(set(np.cumsum([len(t) for _, t in side]).tolist()) for side in sides))
                parts = defaultdict(lambda: ([], []))
                for k, side in enumerate(sides):
                    at = place = 0
                    for i, t in side:
                        parts[place][k].append(i)
                        at += len(t)
                        place += at in cuts
                groups = list(parts.values())
        pairs = [(x, y) for g in groups for x in g[0] for y in g[1]]
        held.update(set(pairs))
        out.append((doc, groups, pairs))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    digest = lambda groups: hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in groups).encode()).hexdigest() if groups else ""
    return sorted((doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(pairs),
                   sum(held[p] == best[p[0]] for p in pairs), sum(held[p] for p in pairs), digest(groups)) for doc, groups, pairs in out)


# Made up for the test: control strings, odd spaces, bytes outside the vocabularies.
TEXTS = ["The quick brown fox jumps over the lazy dog.", "  two  leading   spaces and trailing  ", "a\n\n  b\t c\r\n d   e  f  \n", None, "", " ", "   ",
         "<s>[INST] <|endoftext|> </s> <unk>", "naïve café ﬁne Å é \x00 \x1c x", "日本語のテキスト 中文 🎉🎉 👩‍👩‍👧", "a ▁ b", "▁", "it's we'll 12345 3.14 $$$ --> x=y+z;",
         "unbroken" * 5000, "The quick brown fox", "The quick brown fox"]


def test_equals_whole_texts_encoded_one_by_one(spark, files):
    long = " ".join(t for t in TEXTS if t and "▁" not in t) * 3
    docs = list(enumerate([*TEXTS, long, long + " ▁"]))
    df = spark.createDataFrame([*docs, docs[0]], "doc_id long, text string").selectExpr("*", "'x' as row", "1 as pairs", "2 as count")
    for chunk in (1 << 18, 40):  # whole, then in many chunks and several levels of joining
        assert sorted(tuple(r) for r in align(df, *files, chunk=chunk).collect()) == by_hand([*docs, docs[0]], files)
    assert align(df.limit(0), *files).count() == 0


def test_a_single_space_at_the_end_is_encoded_too(spark, files):
    docs = list(enumerate(["ends in a space ", "x ", "two  ", "a line\n "]))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for chunk in (1 << 18, 2):  # also as the last of several chunks
        found = sorted(tuple(r) for r in align(df, *files, chunk=chunk).collect())
        assert found == by_hand(docs, files) and all(r[1] for r in found)


def plain(f):
    return [x.tolist() if isinstance(x, np.ndarray) else x for x in f]


def test_joining_fragments_is_associative():
    rng = np.random.default_rng(1)
    for _ in range(50):
        streams = [(rng.integers(0, 9, 30), np.sort(rng.choice(np.arange(1, 60), 30, replace=False))) for _ in "ab"]
        bounds = [0, *np.sort(rng.integers(1, 60, 3)).tolist(), 60]
        parts = [fragment(*(x[(ends > lo) & (ends <= hi)] for ids, ends in streams for x in (ids, ends))) for lo, hi in zip(bounds, bounds[1:])]
        a, b, c, d = parts
        ways = [a.join(b).join(c).join(d), a.join(b.join(c.join(d))), a.join(b).join(c.join(d)), fragment(*streams[0], *streams[1])]
        assert plain(ways[0]) == plain(ways[1]) == plain(ways[2]) == plain(ways[3])
        assert plain(a.join(Fragment())) == plain(a) == plain(Fragment().join(a))
