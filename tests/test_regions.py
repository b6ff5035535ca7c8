"""Region texts cleaned to codes, and which regions meet."""

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankmatch.functions.regions import clean_region
from rankmatch.plans import comparison, engagement, inputs, skill


def cleaned(text):
    """The same by Python's own character tables."""
    kept = "".join(c for c in text or "" if c not in "\u200b\u200c\u200d\ufeff").strip()
    plain = "".join(unicodedata.normalize("NFKC", c) if "Ａ" <= c <= "ｚ" else c for c in kept)
    code = "".join(c.upper() if c.isascii() else c for c in plain)
    return code if code in ("NA", "EU", "ASIA", "SA", "AF") else "other"


def test_region_texts(spark):
    texts = {"EU": "EU", " eu\u3000": "EU", "\u200bE\u200cU\ufeff": "EU", "ＥＵ": "EU", "ａsＩa": "ASIA", "\x0b\x85na  ": "NA",
             "\u200b sa \u200d": "SA", "ſa": "other", "éu": "other", "E U": "other", "": "other", None: "other", "af" * 5000: "other",
             " " * 100000 + "af": "AF", "EÚ": "other", "other": "other", "OTHER": "other"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", clean_region(F.col("text")).alias("code")).collect()
    assert {r.text: r.code for r in rows} == texts == {t: cleaned(t) for t in texts}


@pytest.mark.parametrize("which", ["data", "odd_dir"])
def test_regions_that_meet(spark, request, which):
    base = request.getfixturevalue(which)
    region = {r.seq: cleaned(r.region) for r in inputs.decoded(spark, base).collect()}
    gaps = defaultdict(list)
    for strategy, job in (("eomm", engagement.engagement_match_batch), ("sbmm", skill.skill_match_batch)):
        for m in job(spark, base).collect():
            gaps[strategy, *sorted((region[m.seq1], region[m.seq2]))].append(abs(m.mmr1 - m.mmr2))
    got = {(r.strategy, r.region_a, r.region_b): (r.matches, round(r.avg_gap, 6)) for r in comparison.cross_region_report(spark, base).collect()}
    assert got == {k: (len(v), round(sum(v) / len(v), 6)) for k, v in gaps.items()}
