import random

from rankmatch.llm import language

from .rows import documents

# Invented syllables that stand for two languages and a third script.
SYLLABLES = {"aa": ["lo", "mi", "ta", "re", "na"], "bb": ["sch", "ung", "ber", "lich", "kei"], "cc": ["жи", "по", "ва", "ру", "зе"]}


def invented(lang, count, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_held_out_texts_get_their_language(spark):
    known = spark.createDataFrame([(invented(k, 80, i), k) for i in range(10) for k in SYLLABLES] + [(None, "aa"), ("lomi", None)], "text string, lang string")
    profiles = language.profiles(known)
    assert set(profiles) == set(SYLLABLES)
    asked = [(k, invented(k, n, 100 + n)) for k in SYLLABLES for n in (4, 30, 3000)]
    got = {r.doc_id: r for r in language.identify(documents(spark, [t for _, t in asked]), profiles).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, (k, _) in enumerate(asked))


def test_profile_order_is_by_count(spark):
    known = spark.createDataFrame([("aab a", "x"), ("a", "x")], "text string, lang string")
    assert language.profiles(known, 1) == {"x": [ord("a")]}


def test_odd_rows(spark):
    profiles = language.profiles(spark.createDataFrame([("lo mi", "aa")], "text string, lang string"))
    docs = documents(spark, [None, "", "12 !?", "\u2764\ufe0f", "Lo"], score="'x'", lang_pred="1", gram="2")
    assert [r.lang_pred for r in language.identify(docs, profiles).orderBy("doc_id").collect()] == ["und"] * 4 + ["aa"]
    assert language.identify(docs.limit(0), profiles).count() == 0
    assert language.profiles(spark.createDataFrame([], "text string, lang string")) == {}
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
