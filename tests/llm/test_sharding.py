import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from rankmatch.llm import sharding

from .rows import documents


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(10, 60))
def test_tree_packing_equals_a_plain_search(sizes, capacity):
    sizes.sort(reverse=True)
    room, expected = [], []
    for size in sizes:
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        own = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(capacity)
        room[own] -= size
        expected.append(own)
    assert sharding.best_fit(sizes, capacity) == expected


def test_shards_are_near_equal_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(900)] + ["copy é"] * 300 + [None, ""]
    docs = documents(spark, texts, shard="'x'", part="1", size="2", hash="3", bytes="4")
    docs = docs.union(docs.where("doc_id < 5"))
    rows = sharding.shard(docs).collect()
    assert len(rows) == len(texts) + 5
    sizes, slots, of = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of[texts[r.doc_id] or ""].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in of.values())


def test_fixed_capacity(spark):
    docs = documents(spark, ["x" * 99] + [str(i) * 49 for i in range(10, 14)])
    rows = sharding.shard(docs, capacity=200).collect()
    assert len({r.shard for r in rows}) <= 3
    assert sharding.shard(docs.limit(0)).count() == 0
