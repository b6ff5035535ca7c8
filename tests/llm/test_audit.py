import re
from itertools import permutations

from rankmatch.llm.audit import filter_interactions

from .rows import documents


def by_hand(docs, labels):
    """The same figures by applying the filters one after another to each part."""
    rows = []
    for i, (doc, text, part) in enumerate(docs):
        text, words = text or "", re.findall(r"[^\x20\x09-\x0D]+", text or "")
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(d is not None and doc is not None and d < doc and (t or "") == text for d, t, _ in docs)}
        rows.append((part or "", {k for k, v in fails.items() if v}, *labels.get(doc, (0, 0))))
    out = {}
    for part in {r[0] for r in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                failing = sum(r[0] == part and letter in r[1] for r in rows)
                left = [r for r in left if letter not in r[1]]
                shapley[letter] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(r[0] == part and r[1] == {letter} for r in rows),
                                                   sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shapley[order[step - 1]])
    return out


def test_equals_filtering_one_after_another(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", "Short TEXT", "Short TEXT", None, "", " \t\n", "same " * 300, long.upper(), long + " é ß", "x" * 300_000 + " $",
             "word\x0bword\x0cword " * 100]
    langs = ["en", "de", "en", None, "en", "de", "", "en", "en", "de", "en", "de", "en"]
    docs = [(i, t, g) for i, (t, g) in enumerate(zip(texts, langs))] + [(3, "Short TEXT", None), (None, long, "en")]
    labels = {0: (1, 0), 1: (0, 1), 3: (1, 1), 4: (None, 1), 8: (0, 0), 99: (1, 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as n", "'x' as good", "'y' as part", "2 as mask")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): [*r[3:]] for r in filter_interactions(frame, known).collect()}
    assert len(got) == 3 * 120 * 5
    assert got == by_hand(docs, labels)


def test_no_documents(spark):
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(documents(spark, []), known).count() == 0
