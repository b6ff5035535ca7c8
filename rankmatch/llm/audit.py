"""How text filters interact: what each removes, in every order they can be applied.

A document's failures are a bit mask, one bit per filter. Documents are counted by
part and mask, at most 32 cells a part, and a recursive query tries the orders on these
counts: each level extends every prefix of filters by each unused letter and gives
what that step keeps and removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written

# A: under 200 words. B: fewer than half of the words are distinct. C: over 3 % capitals.
# D: holds one of # $ % & * |. E: equals the text of a document with a smaller id.
LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

STEPS = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS prefix, 0 AS applied, 0 AS step, {zeros} FROM {{cells}}
  UNION ALL
  SELECT part, concat(prefix, letter), applied | bit, step + 1, {metrics}
  FROM (SELECT s.part, s.prefix, s.applied, s.step, c.cells, letter, shiftleft(1, instr('{letters}', letter) - 1) AS bit
        FROM steps s JOIN {{cells}} c ON s.part = c.part
        LATERAL VIEW explode(filter(split('{letters}', ''), x -> instr(s.prefix, x) = 0)) AS letter)
)
SELECT * FROM steps WHERE step > 0
"""
# Each metric: what is summed over the cells, and the cells that count.
METRICS = {
    "kept": ("n", "x.mask & (applied | bit) = 0"),
    "removed": ("n", "x.mask & applied = 0 AND x.mask & bit != 0"),
    "redundant": ("n", "x.mask & applied != 0 AND x.mask & bit != 0"),
    "unique_fails": ("n", "x.mask = bit"),
    "good_lost": ("good", "x.mask & applied = 0 AND x.mask & bit != 0"),
    "toxic_lost": ("toxic", "x.mask & applied = 0 AND x.mask & bit != 0"),
}


def with_text_failures(docs: DataFrame) -> DataFrame:
    """Adds ``own``, bits of the filters A to D that ``text`` fails. Words are runs between ASCII white space."""
    parts = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    parts = parts.withColumns({"distinct": F.size(F.array_distinct("words")), "words": F.size("words"),
                               "capitals": F.char_length(F.regexp_replace("text", "[^A-Z]+", ""))})
    fails = [F.col("words") < 200, 100 * F.col("distinct") < 50 * F.col("words"),
             100 * F.col("capitals") > 3 * F.char_length("text"), F.col("text").rlike("[#$%&*|]")]
    bits = F.lit(0)
    for place, failed in enumerate(fails):
        bits = bits.bitwiseOR(F.when(failed, 1 << place).otherwise(0))
    return parts.withColumn("own", bits).drop("words", "distinct", "capitals")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones, by ``part`` (the language) and failure ``mask``.

    Copies need no join: all documents of a text but its first fail E, so all are
    counted as copies, and the first of each text is counted back. Texts meet by their
    SHA-256, with the first found before the shuffle, so a text with a third of all
    rows is one row per task.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = (with_text_failures(texts).select("doc_id", "part", "own", F.unhex(F.sha2("text", 256)).alias("digest"))
              .join(known, "doc_id", "left"))
    flag = lambda c: F.coalesce(F.col(c), F.lit(False)).cast("int").alias(c)
    rows = written(marked.groupBy("digest", "doc_id", "part", "own", flag("good"), flag("toxic")).agg(F.count("*").alias("n")))
    copy = F.when(F.col("doc_id").isNull(), 0).otherwise(COPY)
    counted = rows.select("part", F.col("own").bitwiseOR(copy).alias("mask"), "n", "good", "toxic")
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "part", "own", "good", "toxic", "n")).alias("f"))
    moved = F.inline(F.array(F.struct(F.col("f.own").alias("mask"), F.col("f.n").alias("n")),
                             F.struct(F.col("f.own").bitwiseOR(F.lit(COPY)).alias("mask"), (-F.col("f.n")).alias("n"))))
    back = first.select("f.part", "f.good", "f.toxic", moved).select("part", "mask", "n", "good", "toxic")
    total = lambda c: F.sum(F.col("n") * F.col(c)).alias(c)
    return counted.union(back).groupBy("part", "mask").agg(F.sum("n").alias("n"), total("good"), total("toxic")).where("n > 0")


def filter_orders(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Metrics of every step of every order of the filters, for each part.

    ``cells`` has ``part, mask, n, good, toxic``; bit k of a mask stands for letter k.
    Returns ``part, filter_order, step`` (from 1), the documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing it, removed before), ``unique_fails``
    (failing nothing else), ``good_lost, toxic_lost``, and ``shapley``: what the step's
    filter removes in all orders together.
    """
    spark = cells.sparkSession
    lists = written(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    metrics = ", ".join(f"aggregate(cells, 0L, (t, x) -> t + if({which}, x.{what}, 0L)) AS {name}" for name, (what, which) in METRICS.items())
    query = STEPS.format(zeros=", ".join(f"0L AS {name}" for name in METRICS), metrics=metrics, letters=letters)
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")  # there are 325 prefixes for each part, and any number of parts
    try:
        steps = written(spark.sql(query, cells=lists))
    finally:
        spark.conf.unset(ROW_LIMIT) if before is None else spark.conf.set(ROW_LIMIT, before)
    orders = (steps.where(F.col("step") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
              .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    each = orders.join(steps.drop("step", "applied"), ["part", "prefix"])
    shapley = each.groupBy("part", F.right("prefix", F.lit(1)).alias("letter")).agg(F.sum("removed").alias("shapley"))
    return (each.withColumn("letter", F.right("prefix", F.lit(1))).join(shapley, ["part", "letter"])
            .select("part", "filter_order", "step", *METRICS, "shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_orders`` of the five text filters over ``docs``, by language.

    ``docs`` needs ``doc_id, text, lang``, ``labels`` ``doc_id, quality, toxic``; other
    columns are ignored. A null text is empty, a null language the empty string. A
    repeated row counts as often as it occurs and is no copy of itself; of one id and
    text in several languages the first language holds the original. A row without an id is
    neither a copy nor an original. No documents give no rows. Long texts need memory
    for their words only.
    """
    return filter_orders(failure_cells(docs, labels))


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents in all 120 orders."""
    return filter_interactions(read(spark, folder, "documents"), read(spark, folder, "labels"))
