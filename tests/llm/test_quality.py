import random

from rankmatch.llm import quality

from .rows import documents

GOOD = ["river", "stone", "walked", "slowly", "under", "bright", "morning", "the", "and", "with", "garden", "letter"]


def prose(rng, extra=()):
    own = rng.choices(GOOD, k=rng.randint(30, 80))
    for word in extra:
        own.insert(rng.randrange(len(own)), word)
    return " ".join(own).capitalize() + "."


def corpus(rng, n):
    """Made-up texts: clean prose, shouted noise, and prose with one of two made-up insults."""
    texts, poor = [], []
    for i in range(n):
        kind = i % 4
        text = prose(rng, [rng.choice(["blorkhead", "snaggle"])] if kind == 3 else ())
        texts.append("!! ".join(text.upper().split()) if kind == 2 else text)
        poor.append(kind >= 2)
    return texts, poor


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    texts, poor = corpus(rng, 600)
    docs = documents(spark, texts, evidence="'x'", site="1", share="2", poor_chance="9", doc="3")
    labels = spark.createDataFrame([(i, 0 if p and i % 4 == 2 else 1, int(i % 4 == 3)) for i, p in enumerate(poor) if i < 300],
                                   "doc_id long, quality int, toxic int")
    kept = quality.good_documents(docs, labels)
    assert set(kept.columns) == set(docs.columns)
    ids = {r.doc_id for r in kept.collect()}
    assert sum((i in ids) == poor[i] for i in range(300, 600)) <= 6


def test_a_poor_site_weighs_in(spark):
    rng = random.Random(7)
    texts, poor = corpus(rng, 400)
    labels = spark.createDataFrame([(i, int(not p), 0) for i, p in enumerate(poor)], "doc_id long, quality int, toxic int")
    model = quality.train(documents(spark, texts), labels)
    noise = [t for t, p in zip(texts, poor) if p]
    rows = [(i, t, s, None) for s, own in (("bad", noise[:80] + [""]), ("fine", texts[:1] * 80 + [""])) for i, t in enumerate(own)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), model)
    blank = {r.source: r.poor_chance for r in judged.where("text = ''").collect()}
    assert blank["bad"] > 0.6 > 0.2 > blank["fine"]


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "text", "text"]).withColumn("source", quality.F.lit(None).cast("string"))
    none = spark.createDataFrame([(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    assert quality.good_documents(docs, none).count() == 4
    assert quality.good_documents(docs.limit(0), none).count() == 0
