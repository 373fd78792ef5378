"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities: of lexicon words, of lexicon words close to a
second-person word, of capitals, of punctuation and of words with marks or
digits inside them.  The lexicon is learned from labelled documents, as words
and word beginnings that toxic documents use far more often than others.
Isotonic regression on labelled documents that the trees have not seen turns
the trees' output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.staging import read_table, staged

MOST_TRAINING_ROWS = 20_000
LEXICON_SIZE = 1000
# How far, in standard errors, a term's use in toxic documents must exceed its use in others.
LEXICON_DEVIATIONS = 3.0
# Least share of toxic documents among those with a lexicon term.
LEXICON_PURITY = 0.8
STEM_LENGTHS = (4, 5)
SECOND_PERSON = frozenset(
    "you your yours u ur tu te toi vous votre vos ton ta tes du dich dir dein deine ihr euch tú usted ustedes tus".split()
)
NEARBY_WORDS = 5
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W\d_]+")
MARKED_WORD = re.compile(r"[A-Za-z]+(?:[0-9@$!*%&#]+[A-Za-z]+)+")
FEATURES = [
    "lexicon",
    "lexicon_count",
    "lexicon_kinds",
    "near_second_person",
    "second_person",
    "capitals",
    "punctuation",
    "digits",
    "obfuscated",
    "obfuscated_lexicon",
    "words",
]


def learn_lexicon(labelled: DataFrame, text: str, label: str) -> list[str]:
    """Words, and word beginnings ending in `*`, that mark toxic texts; strongest first."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"))
    stems = [
        F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    totals = labelled.agg(F.sum(label), F.count(label)).first()
    toxic, clean = float(totals[0] or 0), float((totals[1] or 0) - (totals[0] or 0))
    in_toxic, in_clean = F.col("toxic") + 0.5, F.col("rows") - F.col("toxic") + 0.5
    odds = F.ln(in_toxic / (toxic - F.col("toxic") + 0.5)) - F.ln(in_clean / (clean - F.col("rows") + F.col("toxic") + 0.5))
    terms = (
        labelled.select(F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"), F.col(label).alias("label"))
        .where("length(term) > 1")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
        .withColumn("deviations", odds / F.sqrt(1 / in_toxic + 1 / in_clean))
        .where((F.col("deviations") >= LEXICON_DEVIATIONS) & (F.col("toxic") >= LEXICON_PURITY * F.col("rows")))
    )
    return [row["term"] for row in terms.orderBy(F.desc("deviations"), "term").limit(LEXICON_SIZE).collect()]


class _Lexicon(dict):
    """Whether a word is in the lexicon: 1 for lexicon words, 2 for second-person words, else 0."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.terms = frozenset(terms)

    def __missing__(self, word: str) -> int:
        known = word in self.terms or any(word[:n] + "*" in self.terms for n in STEM_LENGTHS if len(word) > n)
        kind = 1 if known else 2 if word in SECOND_PERSON else 0
        if len(self) > 100_000:
            self.clear()
        self[word] = kind
        return kind


def _byte_kinds() -> np.ndarray:
    """0 other, 1 letter or part of one, 2 capital, 3 digit, 4 punctuation, for each byte of UTF-8."""
    kinds = np.zeros(256, np.uint8)
    kinds[128:] = 1
    for byte in range(33, 127):
        letter = chr(byte)
        kinds[byte] = 3 if letter.isdigit() else 2 if letter.isupper() else 1 if letter.isalpha() else 4
    return kinds


BYTE_KINDS = _byte_kinds()


def text_features(text: str | None, lexicon: _Lexicon) -> list[float]:
    """The values of `FEATURES` for one text; an empty text has zeros."""
    text = text or ""
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=5)
    words = WORD.findall(text.lower())
    marks = np.fromiter(map(lexicon.__getitem__, words), np.uint8, len(words))
    hits, persons = np.flatnonzero(marks == 1), np.flatnonzero(marks == 2)
    near = 0
    if len(hits) and len(persons):
        after = np.searchsorted(persons, hits)
        gaps = np.minimum(
            np.abs(persons[np.minimum(after, len(persons) - 1)] - hits), np.abs(hits - persons[np.maximum(after - 1, 0)])
        )
        near = int((gaps <= NEARBY_WORDS).sum())
    marked = MARKED_WORD.findall(text)
    plain = sum(lexicon[word.lower().translate(LOOKALIKES)] == 1 for word in marked)
    count, visible = max(len(words), 1), max(int(kinds[1:].sum()), 1)
    return [
        len(hits) / count,
        float(len(hits)),
        float(len({words[hit] for hit in hits})),
        near / count,
        len(persons) / count,
        kinds[2] / visible,
        kinds[4] / visible,
        kinds[3] / visible,
        len(marked) / count,
        plain / count,
        float(np.log1p(len(words))),
    ]


def feature_columns(terms: list[str]):
    """A column function giving the struct of `FEATURES` of a text."""

    @F.arrow_udf(", ".join(f"{name} double" for name in FEATURES))
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _Lexicon(terms)
        for batch in texts:
            # One text at a time is a Python object; only its values stay.
            rows = np.array([text_features(text.as_py(), lexicon) for text in batch]).reshape(-1, len(FEATURES))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T], FEATURES)

    return features


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without trees, because one label was missing, every text gets `share`."""

    terms: list[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """`documents` with `score` (0 to 1) and `predicted` (1 from 0.5 on), replacing columns of those names."""
        if self.trees is None:
            scored = documents.withColumn("score", F.lit(self.share))
        else:
            given = documents.select(F.struct("*").alias("_row"), feature_columns(self.terms)(F.col(text)).alias("_f"))
            scored = self._probability(given).select("_row.*", self._calibrated().alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _probability(self, given: DataFrame) -> DataFrame:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="_vector", handleInvalid="keep")
        spread = given.select("*", *[F.col(f"_f.{name}").alias(name) for name in FEATURES])
        return self.trees.transform(vectors.transform(spread)).withColumn(
            "_raw", vector_to_array("probability").getItem(1)
        )

    def _calibrated(self) -> Column:
        """The calibrated probability; a thousandth of the raw one keeps the order within its steps."""
        if self.calibration is None:
            return F.col("_raw")
        bounds, values = self.calibration.boundaries.toArray(), self.calibration.predictions.toArray()
        level = F.lit(float(values[-1]))
        for left, right, low, high in reversed(list(zip(bounds, bounds[1:], values, values[1:]))):
            slope = (high - low) / (right - left) if right > left else 0.0
            level = F.when(F.col("_raw") < float(right), F.lit(float(low)) + (F.col("_raw") - float(left)) * slope).otherwise(level)
        level = F.when(F.col("_raw") <= float(bounds[0]), float(values[0])).otherwise(level)
        return level * 0.999 + F.col("_raw") * 0.001


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most_rows: int = MOST_TRAINING_ROWS,
    trees: int = 20,
) -> ToxicityModel:
    """Fits on at most `most_rows` labelled documents, chosen by hash of their key.

    Labels that are NULL or belong to no document are passed over.  A quarter
    of the rows is kept from the trees and calibrates them.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), (F.col(label) > 0).cast("double").alias("label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(most_rows)
    )
    # The number of chosen keys is bounded by `most_rows`.
    rows = staged(
        documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(chosen), "_key"),
        "toxicity-rows",
    )
    held = F.pmod(F.xxhash64("_key", F.lit("calibration")), F.lit(4)) == 0
    share, count = rows.agg(F.avg("label"), F.count("*")).first()
    terms = learn_lexicon(rows.where(~held), "text", "label")
    model = ToxicityModel(terms, float(share or 0.0))
    values = feature_columns(terms)(F.col("text")).alias("f")
    training = staged(rows.select("label", held.alias("held"), values).select("label", "held", "f.*").coalesce(4), "toxicity-features")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_vector").transform(training)
    labels_seen = {row["label"] for row in training.where("not held").select("label").distinct().collect()}
    if len(labels_seen) < 2:
        return model
    learner = GBTClassifier(
        featuresCol="_vector",
        labelCol="label",
        maxIter=trees,
        maxDepth=3,
        stepSize=0.2,
        seed=7,
    )
    model.trees = learner.fit(vectors.where("not held"))
    unseen = model.trees.transform(vectors.where("held")).select(
        "label", vector_to_array("probability").getItem(1).alias("_raw")
    )
    if unseen.select("label").distinct().count() == 2:
        model.calibration = IsotonicRegression(featuresCol="_raw", labelCol="label").fit(unseen)
    return model


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fitted_model(spark: SparkSession, documents: DataFrame, sf_dir: str) -> ToxicityModel:
    labels = read_table(spark, sf_dir, "labels")
    return fit_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; one in five labelled documents is held out from training."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = fitted_model(spark, documents, sf_dir).score(documents)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
