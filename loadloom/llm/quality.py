"""Text quality classification using an additive model over document-level surface features."""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from loadloom.errors import InvalidDataError, require_columns
from loadloom.functions.draws import uniform
from loadloom.llm.additive_model import AdditiveModel, BoostingParams
from loadloom.llm.documents import text_or_empty
from loadloom.session import materialize
from loadloom.sources import filesystem

FEATURES = (
    "upper_case_share",
    "digit_share",
    "white_space_share",
    "sentence_end_share",
    "pause_share",
    "symbol_share",
    "log_words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "stutter_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)

# Character classes for the first six features, in the same order.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".!?",
    ",;:",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], int
)
_LINE_ENDINGS = (b".", b"!", b"?", b'"')
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled 1, using only its text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        label_col: str = "quality",
        max_training_rows: int = 200_000,
        boosting: BoostingParams = BoostingParams(),
        seed: int = 42,
    ) -> Self:
        """Train on a random sample of at most `max_training_rows` labelled documents.

        Only the sample's IDs are broadcast and only its features are collected. Labels other than
        0 and 1, labels with no matching document and IDs with conflicting labels are ignored.
        Training rows are deduplicated by ID. With no labels, every text scores 0.5.
        """
        require_columns(docs, "doc_id", "text")
        require_columns(labels, "doc_id", label_col)
        sample = broadcast(
            _sample_labelled_docs(docs, labels, label_col, max_training_rows, seed)
        )
        featurized = (
            docs.select("doc_id", "text")
            .join(sample, "doc_id")
            .withColumn("x", features())
        )
        training_rows = featurized.groupBy("doc_id", "label").agg(F.min("x").alias("x"))
        table = training_rows.toArrow().sort_by("doc_id")
        matrix = (
            table["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
        )
        return cls(AdditiveModel.fit(matrix, table["label"].to_numpy(), boosting))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column between 0 and 1, replacing any existing column of that name.

        Null text is scored as empty text. Does not trigger a shuffle.
        """
        return docs.withColumn("score", self._score())

    def keep_good(self, docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self._score() >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_json(
            spark, path, {"features": FEATURES, **self.model.to_json()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = filesystem.read_json(spark, path)
        if tuple(saved["features"]) != FEATURES:
            raise InvalidDataError(
                f"{path} was trained on other features: {saved['features']}"
            )
        return cls(AdditiveModel.from_json(saved))

    def _score(self) -> Column:
        model = self.model

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(_extract_feature_matrix(texts)))

        return quality_score(text_or_empty().cast("binary"))


def features(text: Column | str = "text") -> Column:
    """Extract the `FEATURES` of a text as an array column."""

    @arrow_udf("array<double>")
    def quality_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_feature_matrix(texts)), pa.list_(pa.float64()))

    return quality_features(text_or_empty(text).cast("binary"))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    label = col(label_col).try_cast("double")
    mean_labels = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    consistent_labels = mean_labels.filter(col("label").isin(0, 1))
    eligible = materialize(
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample first so the input to the final sort and limit stays close to the sample size.
    random_key = uniform(seed, "quality sample", "doc_id")
    downsampled = eligible.filter(random_key * eligible.count() < 2 * sample_size + 100)
    return downsampled.orderBy(random_key, "doc_id").limit(sample_size)


def _extract_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_extract_features(text.as_py()) for text in texts]).reshape(
        -1, len(FEATURES)
    )


def _extract_features(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    return [
        *(_CHARACTER_CLASS_MASKS @ byte_counts / len(text)),
        math.log1p(len(words)),
        word_lengths.mean(),
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (len(set(pairwise(words))) + 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / len(lines),
    ]
