"""Toxic documents, found by a chain of linear models trained on labelled ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def _words():
    """The text's words, and their first four letters: many languages inflect the words that tell."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.concat(words, F.transform(words, lambda word: F.concat(F.substring(word, 1, 4), F.lit("-"))))


class ToxicityChain:
    """One logistic regression per category; each also sees the probabilities of the categories before it.

    Models see which of the telling words a text holds: for each category the ``words`` whose
    presence depends most on the label. The probabilities that later models train on come from
    models that have not seen the document: ``folds`` parts take turns.
    """

    def __init__(self, categories: list[str], words: int = 500, folds: int = 3, penalty: float = 0.002, seed: int = 5):
        self.categories, self.words, self.folds, self.seed = categories, words, folds, seed
        self._settings = {"regParam": penalty, "elasticNetParam": 1.0, "maxIter": 30}
        self._counting: CountVectorizerModel | None = None
        self.models: list = []

    def _telling_words(self, rows: DataFrame) -> list[str]:
        """The words with the highest chi-squared statistic for each category; a few hundred reach Spark's driver."""
        totals = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(f"n_{c}") for c in self.categories)).first()
        seen = stored(rows.select(F.explode(F.array_distinct("words")).alias("word"), *self.categories).groupBy("word")
                      .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in self.categories)).where("n > 1 AND word NOT IN ('', '-')"), "toxicity")
        found: dict[str, None] = {}
        for c in self.categories:
            share = totals[f"n_{c}"] / totals["n"]
            surprise = F.pow(F.col(c) - F.col("n") * share, 2) / (F.col("n") * (1 - F.col("n") / (totals["n"] + 1)))
            found |= dict.fromkeys(row.word for row in seen.orderBy(surprise.desc(), "word").limit(self.words).collect())
        return list(found)

    def _counts(self, docs: DataFrame) -> DataFrame:
        return self._counting.transform(docs).drop("words")

    def _inputs(self, rows: DataFrame, place: int) -> DataFrame:
        earlier = [f"p_{c}" for c in self.categories[:place]]
        return VectorAssembler(inputCols=["counts", *earlier], outputCol="features").transform(rows)

    def _predict(self, model, rows: DataFrame, place: int) -> DataFrame:
        scored = model.transform(self._inputs(rows, place)).withColumn(f"p_{self.categories[place]}", vector_to_array("probability")[1])
        return scored.drop("features", "rawPrediction", "probability", "prediction")

    def fit(self, labelled: DataFrame, most_rows: int = 20_000) -> "ToxicityChain":
        """Trains on ``labelled`` (``doc_id``, ``text`` and a 0/1 column for each category).

        At most ``most_rows`` rows are used, chosen by a hash of ``doc_id``; rows with a null label are left out.
        """
        draw = F.xxhash64("doc_id", F.lit(self.seed))
        rows = labelled.dropna(subset=self.categories).withColumn("draw", draw)
        chosen = rows.select("draw").orderBy("draw").limit(most_rows).agg(F.max("draw")).first()[0]
        if chosen is None:
            return self
        rows = stored(rows.where(F.col("draw") <= chosen).select(_words().alias("words"), F.pmod("draw", F.lit(self.folds)).alias("fold"),
                                                                 *(F.col(c).cast("double").alias(c) for c in self.categories)), "toxicity")
        if not (words := self._telling_words(rows)):
            return self
        self._counting = CountVectorizerModel.from_vocabulary(words, "words", "counts").setBinary(True)
        rows = stored(self._counts(rows).coalesce(2), "toxicity")
        for place, category in enumerate(self.categories):
            regression = LogisticRegression(labelCol=category, **self._settings)
            inputs = self._inputs(rows, place)
            self.models.append(regression.fit(inputs))
            if place + 1 < len(self.categories):
                parts = [self._predict(regression.fit(inputs.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold), place)
                         for fold in range(self.folds) if not rows.where(F.col("fold") != fold).isEmpty()]
                unseen = parts[0]
                for part in parts[1:]:
                    unseen = unseen.unionByName(part)
                rows = stored(unseen, "toxicity")
        return self

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a column ``p_<category>`` for each category; 0 where there was nothing to learn from."""
        if not self.models:
            return docs.withColumns({f"p_{c}": F.lit(0.0) for c in self.categories})
        scored = self._counts(docs.withColumn("words", _words()))
        for place, model in enumerate(self.models):
            scored = self._predict(model, scored, place)
        return scored.drop("counts")


def judged_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], reject: str, most: float = 0.5) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, others) with each category's probability and ``kept``.

    ``labels`` holds ``doc_id`` and a 0/1 column for each of ``categories``, in the order of the
    chain; a document is rejected if the probability of ``reject`` is over ``most``. Null and empty
    texts hold no words and are judged by the base rate. Columns of ``docs`` named like a category
    are not used as labels. One row for each input row.
    """
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", *categories), "doc_id")
    scored = ToxicityChain(categories).fit(labelled).score(docs)
    return scored.withColumn("kept", F.col(f"p_{reject}") <= most)
