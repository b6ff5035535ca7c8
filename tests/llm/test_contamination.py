import random

from rankmatch.llm import contamination

from .rows import documents

RNG = random.Random(8)
WORDS = ["".join(RNG.choices(["ka", "lo", "mi", "ter", "un", "sha", "pel"], k=RNG.randint(1, 4))) for _ in range(3000)]


def text(n):
    """Made-up words, a few of them very common."""
    return " ".join(RNG.choices(WORDS[:20], k=1)[0] if RNG.random() < 0.5 else RNG.choice(WORDS) for _ in range(n))


def test_exact_and_reworded_items_are_found_and_nothing_else(spark):
    items = [text(n) for n in (16, 25, 40, 59, 30)]
    changed = items[2].split()
    for k in (3, 11, 19, 27):
        changed[k] = "other"
    docs = [text(400) for _ in range(60)]
    docs += [f"{text(n)} {items[i]}, {text(200)}" for i, n in ((0, 7), (1, 90), (3, 333))]
    docs += [items[4].upper(), f"{text(50)} {' '.join(changed)} {text(9)}", None, "", " ".join(items[1].split()[:8])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (0, items[0])], "item_id long, text string")
    found = contamination.with_leaks(documents(spark, docs, leaks="'x'"), benchmark)
    got = {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks}
    assert got == {(60, 0), (61, 1), (62, 3), (63, 4), (64, 2)}
    clean = contamination.clean_documents(documents(spark, docs, leaks="'x'", doc="1"), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - set(range(60, 65))
    assert clean.columns[-2:] == ["leaks", "doc"]


def test_copies_of_long_items_are_found(spark):
    items = [text(n) for n in (300, 1000, 65, 400, 20)]
    docs = [text(1500) for _ in range(30)] + [f"{text(n)} {items[i]} {text(200)}" for i, n in ((0, 45), (1, 300), (2, 8), (4, 70))]
    docs.append(" ".join(items[3].split()[:200]))  # half an item is no leak
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = contamination.with_leaks(documents(spark, docs), benchmark).collect()
    assert {(r.doc_id, leak.item_id, leak.share) for r in found for leak in r.leaks} == {(30, 0, 1.0), (31, 1, 1.0), (32, 2, 1.0), (33, 4, 1.0)}


def test_searches_are_bounded_by_pieces():
    rows = [(k, "word " * n, None) for k, n in enumerate([10] * 300 + [5000, 5000, 20_000, 10])]
    dealt = list(contamination.searches(rows))
    assert [row for own in dealt for row in own] == rows
    assert [len(own) for own in dealt] == [256, 45, 1, 1, 1]


def test_an_item_without_its_answer_is_no_leak(spark):
    item = text(40)
    benchmark = spark.createDataFrame([(1, item, "fortytwo exactly")], "item_id long, text string, answer string")
    docs = documents(spark, [text(100) for _ in range(30)] + [f"{text(30)} {item} {text(30)}", f"{text(30)} {item} fortytwo exactly {text(30)}"])
    assert [r.doc_id for r in contamination.with_leaks(docs, benchmark).where("size(leaks) > 0").collect()] == [31]


def test_common_length():
    for _ in range(200):
        a, b = ([RNG.randrange(6) for _ in range(RNG.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        masks = {w: sum(1 << i for i, x in enumerate(a) if x == w) for w in set(a)}
        assert contamination.common_length(masks, len(a), b) == table[-1][-1]


def test_empty_tables(spark):
    docs, none = documents(spark, ["some text"]), spark.createDataFrame([], "item_id long, text string")
    assert contamination.clean_documents(docs, none).count() == 1
    some = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert contamination.clean_documents(docs.limit(0), some).count() == 0
