"""Document quality by a trained classifier, tempered by what its site usually holds.

A logistic model turns a text's style and telling words into evidence for or
against it. Sites are then judged from their documents' evidence: each site's share
of poor documents is drawn towards the global share, each section's towards its
site's, the more the fewer documents it has (empirical Bayes). That share is the
prior with which a document's own evidence is combined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import batch, map_arrow, plain, read, slices, words, written

# Labelled documents the classifier is fitted on at most, chosen by a hash of doc_id.
LABELLED = 20_000
# Telling words kept, and the labelled documents that must hold a word.
LEXICON = 2_000
LEAST_DOCUMENTS = 4
BINS = 12


def style(texts: pa.Array, lexicon: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each text, numbers that tell prose from noise, and the weight of its telling words for and against."""
    distinct, codes, counts = words(texts)
    core = plain(distinct)
    chars, letters = (pc.utf8_length(x).to_numpy(zero_copy_only=False).astype(float) for x in (distinct, core))
    text = np.repeat(np.arange(len(texts)), counts)
    total = lambda each: np.bincount(text, each[codes], len(texts))
    own, word = np.divmod(np.unique(text * max(1, len(distinct)) + codes), max(1, len(distinct)))
    place = pc.fill_null(pc.index_in(core, lexicon), -1).to_numpy(zero_copy_only=False).astype(np.int64)[word]
    told, place = np.divmod(np.unique(own[place >= 0] * max(1, len(weights)) + place[place >= 0]), max(1, len(weights)))
    n, kinds = np.maximum(counts, 1), np.bincount(own, minlength=len(texts))
    weight = weights[place]
    return np.stack([
        total(letters) / np.maximum(total(chars), 1), total(letters) / n, total(chars - letters) / n, np.log1p(counts),
        total(pc.utf8_is_upper(core).to_numpy(zero_copy_only=False).astype(float)) / n, kinds / n, kinds / n * np.log1p(counts),
        np.bincount(told, np.maximum(weight, 0), len(texts)), np.bincount(told, np.minimum(weight, 0), len(texts))], 1)


class Model:
    """An additive logistic model over binned numbers."""

    def __init__(self, weights: tuple[pa.Array, np.ndarray], cuts: np.ndarray, coefficients: np.ndarray, prior: float):
        self.weights, self.cuts, self.coefficients, self.prior = weights, cuts, coefficients, prior

    @staticmethod
    def binned(numbers: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """A column per number and bin, 1 where the number lies in the bin, and a constant."""
        place = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, numbers.T)], 1)
        return np.concatenate([np.eye(cuts.shape[1] + 1)[place].reshape(len(numbers), -1), np.ones((len(numbers), 1))], 1)

    @classmethod
    def fit(cls, weights: tuple[pa.Array, np.ndarray], numbers: np.ndarray, poor: np.ndarray) -> Model:
        """Newton's method with a ridge penalty; without both classes the model is indifferent."""
        width = numbers.shape[1]
        if not 0 < poor.sum() < len(poor):
            return cls(weights, np.zeros((width, BINS - 1)), np.zeros(width * BINS + 1), 0.1)
        cuts = np.quantile(numbers, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        x = cls.binned(numbers, cuts)
        b, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.5
        for _ in range(12):
            p = 1 / (1 + np.exp(-x @ b))
            b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (poor - p) - ridge @ b)
        prior = float(poor.mean())
        b[-1] -= np.log(prior / (1 - prior))  # evidence alone, without the sample's prior
        return cls(weights, cuts, b, prior)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood ratio of poor over good; 0 for null and blank texts."""
        numbers = style(texts, *self.weights)
        return np.where(numbers[:, 3] > 0, self.binned(numbers, self.cuts) @ self.coefficients, 0.0)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """``doc_id, text, poor`` of at most ``most`` labelled ids. Poor: low quality or toxic, by any label of the id."""
    poor = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    chosen = (labels.where("doc_id is not null and (quality is not null or toxic is not null)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(poor).alias("poor"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
            .join(F.broadcast(chosen), "doc_id"))


def telling_words(labelled: DataFrame, most: int = LEXICON) -> tuple[pa.Array, np.ndarray]:
    """Words that poor and good documents hold at different rates, and their smoothed log-odds."""
    def run(batches):
        for part in slices(batches, "text"):
            distinct, codes, counts = words(part.column("text"))
            core = plain(distinct).dictionary_encode()
            text = np.repeat(np.arange(len(counts)), counts)
            word = core.indices.to_numpy(zero_copy_only=False)[codes]
            text, word = np.divmod(np.unique(text * max(1, len(core.dictionary)) + word), max(1, len(core.dictionary)))
            poor = part.column("poor").to_numpy(zero_copy_only=False)[text]
            sums = [np.bincount(word[poor == k], minlength=len(core.dictionary)) for k in (False, True)]
            yield batch([("word", pa.string()), ("good", pa.int64()), ("poor", pa.int64())], word=core.dictionary, good=sums[0], poor=sums[1])

    totals = {r["poor"]: r["count"] for r in labelled.groupBy("poor").count().collect()}
    if len(totals) < 2:
        return pa.array([], pa.string()), np.empty(0)
    sums = (map_arrow(labelled.select("text", "poor"), run, "word string, good long, poor long").where("word != ''")
            .groupBy("word").agg(F.sum("good").alias("good"), F.sum("poor").alias("poor")))
    odds = F.log((F.col("poor") + 0.5) / (totals[True] + 1)) - F.log((F.col("good") + 0.5) / (totals[False] + 1))
    strength = F.abs("odds") / F.sqrt(1 / (F.col("poor") + 0.5) + 1 / (F.col("good") + 0.5))
    rows = (sums.where(F.col("good") + F.col("poor") >= LEAST_DOCUMENTS).withColumn("odds", odds)
            .withColumn("strength", strength).where("strength > 3").orderBy(F.desc("strength"), "word").limit(most).collect())
    return pa.array([r["word"] for r in rows], pa.string()), np.array([r["odds"] for r in rows], float)


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Model:
    """Fits the document classifier on a bounded sample of the labelled documents."""
    labelled = labelled_documents(docs, labels, most)
    weights = telling_words(labelled)

    def run(batches):
        for part in slices(batches, "text"):
            yield batch([("numbers", pa.list_(pa.float64())), ("poor", pa.bool_())],
                        numbers=list(style(part.column("text"), *weights)), poor=part.column("poor"))

    rows = map_arrow(labelled.where("trim(text) != ''").select("text", "poor"), run, "numbers array<double>, poor boolean").toPandas()
    numbers = np.stack(rows["numbers"]) if len(rows) else style(pa.array([], pa.string()), *weights)
    return Model.fit(weights, numbers, rows["poor"].to_numpy(float))


def evidence(text: Column, model: Model) -> Column:
    """The model's evidence for each text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        return pa.array(np.concatenate([[], *(model.evidence(p.column("text")) for p in parts)]), pa.float64())

    return score.asNondeterministic()(text.cast("string"))  # scored once, whatever refers to it


def shrink(groups: DataFrame, towards: str) -> DataFrame:
    """Adds ``share``, each group's part of poor documents drawn towards the column ``towards``.

    ``groups`` has ``n`` documents with ``poor`` expected ones each. The pull counts as
    many documents as the spread between groups beyond chance suggests, from 2 to 10,000.
    """
    prior, part, n = F.col(towards), F.col("poor") / F.col("n"), F.col("n")
    seen = groups.agg(F.sum(n * (part - prior) ** 2) / F.sum(n), F.avg(prior * (1 - prior)), F.count("*") / F.sum(n)).first()
    spread, chance, few = (float(x or 0) for x in seen)
    pull = min(max(chance / max(spread - chance * few, 1e-9) - 1, 2.0), 10_000.0)
    return groups.withColumn("share", (F.col("poor") + pull * prior) / (n + pull))


def judge(docs: DataFrame, model: Model, site: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with ``poor_chance``: each document's chance of being poor, given its text and its site.

    All columns are kept, ``poor_chance`` replaced if there is one. Null sites and
    sections are groups like any other; null and blank texts are judged by their site
    alone. Groups are summed before the shuffle, so one with a third of all rows is
    no burden.
    """
    ship_package(docs.sparkSession)
    scored = docs.drop("poor_chance").select(F.struct("*").alias("doc"), F.col(site).alias("site"), F.col(section).alias("section"),
                                             evidence(F.col("text"), model).alias("evidence"))
    chance = lambda prior: 1 / (1 + F.exp(-F.col("evidence")) * (1 - prior) / prior)
    sections = written(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance(F.lit(model.prior))).alias("poor")))
    overall = sections.agg(F.sum("poor") / F.sum("n")).first()[0] or model.prior
    sites = shrink(sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("poor").alias("poor"))
                   .withColumn("overall", F.lit(overall)), "overall")
    sites = sites.select(F.col("site").alias("own"), F.col("share").alias("site_share"))
    shares = shrink(sections.join(sites, F.col("site").eqNullSafe(F.col("own"))), "site_share")
    shares = shares.select(F.col("site").alias("a"), F.col("section").alias("b"), "share")
    same = F.col("site").eqNullSafe(F.col("a")) & F.col("section").eqNullSafe(F.col("b"))
    return scored.join(shares, same).select("doc.*", chance(F.col("share")).alias("poor_chance"))


def good_documents(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose chance of being poor is at most ``most``, with that chance.

    ``labels`` has ``doc_id, quality, toxic``; a document is poor if its quality is 0
    or it is toxic. Without labels of both kinds nothing tells documents apart, and all stay.
    """
    return judge(docs, train(docs, labels)).where(F.col("poor_chance") <= most)


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that pass the quality filter, each with its chance of being poor."""
    return good_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
