"""Token ids of documents by a published BPE vocabulary, cut into pieces of bounded length."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import CACHES, batch, map_arrow, slices, words

# Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 1 << 20


def simplified(texts: pa.Array) -> pa.Array:
    """The texts with the same ids but fewer distinct words: ASCII letters in lower case, and marks apart
    that follow a word. Texts with something like a control string stay as they are."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,;:!?]+)(\s|$)", r"\1 \2\3")
    return pc.if_else(pc.match_substring(texts, "<|"), texts, plain)


class WordIds:
    """Ids of words, each encoded once. The vocabulary drops white space and case, and takes letters and
    marks apart, so a text's ids are its words' ids in turn."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark fills the cores
        self.encoder = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and the number of ids of each text."""
        distinct, codes, counts = words(simplified(texts.fill_null("")))
        if len(self.places) > REMEMBERED:
            self.forget()
        own = distinct.to_pylist()
        new = [w for w in own if w not in self.places]
        if new:
            encoded = [e.ids for e in self.encoder.encode_batch_fast(new, add_special_tokens=False)]
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids.append(np.fromiter((i for e in encoded for i in e), np.uint32))
            self.ends.append(self.ends[-1][-1] + np.cumsum([len(e) for e in encoded]))
            self.ids, self.ends = [np.concatenate(self.ids)], [np.concatenate(self.ends)]
        place = np.fromiter(map(self.places.__getitem__, own), np.int64, len(own))[codes]
        ends = self.ends[0]
        start, length = ends[place], ends[place + 1] - ends[place]
        done = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[0][np.repeat(start - done[:-1], length) + np.arange(done[-1])]
        bounds = done[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(bounds)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """One encoder for each worker process, so tasks share the words it remembers."""
    return WordIds(tokenizer)


CACHES.append(word_ids)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``size``.

    ``tokenizer`` is the vocabulary as JSON text; special tokens are not added. Only
    documents longer than ``size`` are cut. Returns ``doc_id, piece, start, length,
    ids_crc32`` (of the ids as little-endian 32-bit numbers) and ``ids``, empty
    unless ``with_ids``. Null and empty texts have the closing id alone.
    """
    schema = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]

    def run(batches):
        encoder = word_ids(tokenizer)
        for part in slices(batches, "text"):
            ids, counts = encoder.texts(part.column("text"))
            at, rows = 0, []
            for doc, n in zip(part.column("doc_id").to_pylist(), counts.tolist()):
                own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                at += n
                for start in range(0, n + 1, size):
                    piece = own[start:start + size]
                    rows.append((doc, start // size, start, len(piece), zlib.crc32(piece), piece if with_ids else []))
            yield batch(schema, **dict(zip((name for name, _ in schema), map(list, zip(*rows)))))

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                     "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>", caches=True)
