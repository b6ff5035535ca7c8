import random

import numpy as np
import xxhash

from rankmatch.llm import simhash
from rankmatch.llm.components import connected_components

from .rows import documents


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if text else []
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = [sum(xxhash.xxh64(s.encode(), 42).intdigest() >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))


def slow_classes(prints):
    """Smallest id reachable over pairs at most two bits apart, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprints_equal_a_plain_count():
    texts = ["One two THREE four É five", "one two", "one", "", None, " x  x x x x ", "a b " * 500]
    assert simhash.fingerprints(texts).tolist() == [slow_fingerprint(t) for t in texts]


def test_words_one_bit_apart_share_a_codeword():
    unit, table = simhash.near_codewords()
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 2)):
            b ^= 1 << bit
        keys = [set(simhash.file_keys(np.array([x], np.uint64), unit, table)[1].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_links_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:20]:
        for _ in range(8):  # chains of near fingerprints
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(base)
    signed = {int(np.uint64(p).astype(np.int64)): p for p in prints}
    got = {frozenset(r) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 2}


def test_classes_of_odd_rows(spark):
    words = [f"word{i}" for i in range(200)]
    near = " ".join(words)
    texts = [None, "", "  ", near, near, near + " end", " ".join(reversed(words)), "short text"]
    docs = documents(spark, texts, fp="'x'", root="1", key="2", component_id="3")
    docs = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 7").selectExpr("null", "text", "lang", "source", "n_chars", "fp", "root", "key", "component_id"))
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    roots = slow_classes({i: slow_fingerprint(t) for i, t in enumerate(texts)})
    assert all(r.component_id == (7 if r.doc_id is None else roots[r.doc_id]) for r in rows)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(301)}, **{i: 1000 for i in range(1000, 1200)}}


def test_one_row_stays_per_class(spark):
    near = " ".join(f"word{i}" for i in range(200))
    docs = documents(spark, [near, near + " end", "quite another text", None, ""], key="'x'", least="1", doc="2")
    docs = docs.union(docs.where("doc_id = 0"))
    other = documents(spark, ["the same number but other words"], first=2, key="'x'", least="1", doc="2")
    kept = simhash.one_per_class(docs.unionByName(other))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.where("text is not null").collect()) == [
        (0, near), (2, "quite another text"), (2, "the same number but other words")]
    assert kept.count() == 4


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark):
    docs = spark.range(60).selectExpr("id doc_id", "concat('text number ', id div 2, ' of a few') text")
    found = simhash.near_duplicates(docs)
    assert len({r["component_id"] for r in found.collect()}) == 30
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
