"""Document toxicity scoring with cumulative-link ordinal regression on word features.

Features are binary indicators for words and word prefixes (stems). Spark counts them over the
deduplicated labelled texts and selects all that are associated with higher grades. The model is
fitted on the resulting sparse matrix, and scores a corpus in one pass without a shuffle.

Weights are non-negative, so adding benign text cannot lower a document's score.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import fsum
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import STORE_LENGTH, Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    exp,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from billwarden.llm.batches import Batches, split_batches_by_text_size
from billwarden.llm.documents import pack_doc_struct, text_or_empty, unpack_doc_struct
from billwarden.llm.ordinal import SparseExamples, fit_ordinal
from billwarden.services.shipping import register_pickle_by_value
from billwarden.sources.storage import materialize_with_stats, scratch_scope
from billwarden.sources.stores import VersionedTable

register_pickle_by_value(__name__)

_WORD_PATTERN = re.compile(r"\b\w+")
_STEM_LENGTHS = (4, 5, 6, 7)
# Marks a feature as a whole word rather than a stem.
_WORD_END_MARKER = "$"
# Critical value of the G-test for a significance level of about 1e-4.
_MIN_G_STATISTIC = 15.0

_MODEL_SCHEMA = (
    "weights map<string, double>, thresholds array<double>, grades array<double>"
)


@dataclass(frozen=True)
class SeverityModel:
    """``P(grade > grades[k]) = sigmoid(sum of the text's weights - thresholds[k])``."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]
    grades: Sequence[float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        flag_grades: int = 3,
        max_examples: int = 50_000,
        l1: float = 0.3,
        l2: float = 0.01,
    ) -> Self:
        """Train on ``labels`` of ``(doc_id, grade)``, where 0 is clean and higher is more severe.

        Duplicate texts become one example with their most frequent grade; ties go to the higher.
        At most ``max_examples`` distinct texts are used, sampled by hash. Labels with a null id or
        grade are skipped, and an id with several labels gets its highest grade. With no labels the
        model predicts that everything is clean, and with a single grade it always predicts that.

        Binary labels (0 or 1) carry no severity. In that case the positive examples are ranked by
        their score from an initial fit, and binned into ``flag_grades`` grades of about equal size.
        """
        with scratch_scope(docs.sparkSession):
            examples = materialize_with_stats(
                _deduplicate_examples(docs, labels, max_examples)
            )
            grade_counts = dict(examples.groupBy("grade").count().collect())
            grades = sorted(grade_counts) or [0.0]
            if len(grades) == 1:
                return cls({}, [], grades)
            features = _select_features(examples, grade_counts)
            matrix = _build_sparse_examples(examples, features, grades)
        if grades == [0, 1] and flag_grades > 1:
            matrix = _assign_severity_grades(
                matrix, fit_ordinal(matrix, l1, l2)[0], flag_grades
            )
            grades = np.unique(matrix.grades).astype(float).tolist()
        weights, thresholds = fit_ordinal(matrix, l1, l2)
        nonzero_weights = {
            name: w for name, w in zip(features, weights.tolist(), strict=True) if w > 0
        }
        return cls(nonzero_weights, thresholds.tolist(), grades)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``expected_severity``, the median ``grade`` and ``toxicity`` to every row.

        ``toxicity`` is the probability of a grade above 0. Existing columns with these names are
        replaced. Text is not truncated, and null or empty text scores like text with no features.
        """
        weights = dict(self.weights)
        weight_sum_udf = arrow_udf(
            lambda texts: _sum_feature_weights(texts, weights), "double"
        )
        # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a score filter.
        scored = pack_doc_struct(
            docs, evidence=weight_sum_udf.asNondeterministic()(text_or_empty())
        )
        severity = grade = lit(self.grades[0])
        probs = [
            1 / (1 + exp(threshold - col("evidence"))) for threshold in self.thresholds
        ]
        for prob, (lower, higher) in zip(probs, pairwise(self.grades), strict=True):
            severity += prob * (higher - lower)
            grade = when(prob >= 0.5, higher).otherwise(grade)
        tail_probs = zip(self.grades, [lit(1.0), *probs], strict=True)
        toxicity = next((prob for level, prob in tail_probs if level > 0), lit(0.0))
        return unpack_doc_struct(
            scored, expected_severity=severity, grade=grade, toxicity=toxicity
        )

    def drop_toxic(self, docs: DataFrame, max_toxicity: float = 0.5) -> DataFrame:
        """Return the rows with ``toxicity`` below ``max_toxicity``, with columns unchanged."""
        scored = self.score(pack_doc_struct(docs, text=col("text")))
        return unpack_doc_struct(scored.where(col("toxicity") < max_toxicity))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        row = (dict(self.weights), list(self.thresholds), list(self.grades))
        model_df = spark.createDataFrame([row], _MODEL_SCHEMA)
        VersionedTable(spark, path, _MODEL_SCHEMA).publish(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        if (row := VersionedTable(spark, path, _MODEL_SCHEMA).read().first()) is None:
            raise FileNotFoundError(f"no model was saved in {path}")
        return cls(*row)


def _sum_feature_weights(texts: pa.Array, weights: Mapping[str, float]) -> pa.Array:
    matcher = _build_feature_matcher(weights)
    return pa.array(
        [fsum(map(weights.get, matcher(text.as_py()))) for text in texts], pa.float64()
    )


def _extract_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


def _extract_features(words: set[str]) -> set[str]:
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return stems.union(word + _WORD_END_MARKER for word in words)


def _build_feature_matcher(features: Iterable[str]) -> Callable[[str], set[str]]:
    """Return a function that finds which of ``features`` occur in a text.

    Only words that start with an Aho-Corasick match are inspected.
    """
    vocabulary = set(features)
    automaton = Automaton(STORE_LENGTH)
    for feature in vocabulary:
        automaton.add_word(feature.removesuffix(_WORD_END_MARKER))
    automaton.make_automaton()

    def match_features(text: str) -> set[str]:
        text = text.lower()
        hits = automaton.iter(text) if vocabulary else ()
        words = (_WORD_PATTERN.match(text, end + 1 - length) for end, length in hits)
        return vocabulary & _extract_features({word[0] for word in words if word})

    return match_features


def _deduplicate_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return one ``(grade, text)`` row per distinct labelled text.

    The majority vote among duplicates is keyed on the text hash, so it does not shuffle the text.
    """
    doc_grades = labels.select("doc_id", "grade").dropna().groupBy("doc_id")
    doc_grades = doc_grades.agg(F.max("grade").cast("double").alias("grade"))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    votes = (
        texts.drop("text")
        .join(doc_grades, "doc_id")
        .groupBy("text_hash", "grade")
        .agg(count_distinct("doc_id").alias("votes"), F.min("doc_id").alias("doc_id"))
    )
    majority = votes.groupBy("text_hash").agg(
        F.max(struct("votes", "grade", "doc_id")).alias("won")
    )
    sampled = (
        majority.select("text_hash", "won.grade", "won.doc_id")
        .orderBy("text_hash")
        .limit(limit)
    )
    joined = texts.join(broadcast(sampled), ["doc_id", "text_hash"])
    return joined.dropDuplicates(["text_hash"]).select("grade", "text")


def _select_features(
    examples: DataFrame, grade_counts: Mapping[float, int]
) -> list[str]:
    """Select the features that are significantly more frequent above the lowest grade (G-test).

    Rare features cannot reach significance, so those that occur in several texts, all above the
    lowest grade, are also kept for the fit to weight. Features found in a single text are dropped
    because they are indistinguishable from names and typos.
    """
    total = sum(grade_counts.values())
    mild_count = grade_counts[min(grade_counts)]
    flagged = examples.select(
        "text", (col("grade") > min(grade_counts)).cast("bigint").alias("severe")
    )
    counts = (
        flagged.mapInArrow(
            _count_features, "feature string, seen bigint, severe bigint"
        )
        .groupBy("feature")
        .agg(F.sum("seen").alias("seen"), F.sum("severe").alias("severe"))
    )
    doc_freq = col("seen")
    severe_freq = col("severe")
    severe_rate = 1 - mild_count / total

    def g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    g_statistic = (
        g_term(severe_freq, doc_freq * severe_rate)
        + g_term(doc_freq - severe_freq, doc_freq * (1 - severe_rate))
        + g_term(total - mild_count - severe_freq, (total - doc_freq) * severe_rate)
        + g_term(
            mild_count - doc_freq + severe_freq, (total - doc_freq) * (1 - severe_rate)
        )
    )
    only_severe = (severe_freq == doc_freq) & (doc_freq > 1)
    selected = counts.where(
        only_severe
        | ((severe_freq > doc_freq * severe_rate) & (g_statistic >= _MIN_G_STATISTIC))
    )
    return sorted(selected.select("feature").toArrow()["feature"].to_pylist())


def _count_features(batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches):
        words = map(_extract_words, batch["text"].to_pylist())
        features = pa.array(map(_extract_features, words), pa.list_(pa.string()))
        severe = batch["severe"].take(pc.list_parent_indices(features))
        grouped = pa.table({"feature": features.flatten(), "severe": severe}).group_by(
            "feature", False
        )
        counts = grouped.aggregate([("severe", "count"), ("severe", "sum")])
        yield from counts.rename_columns(["feature", "seen", "severe"]).to_batches()


def _build_sparse_examples(
    examples: DataFrame, features: list[str], grades: list[float]
) -> SparseExamples:
    feature_index = {feature: index for index, feature in enumerate(features)}
    index_batches = partial(_index_features, numbers=feature_index)
    indexed = examples.mapInArrow(index_batches, "grade double, features array<int>")
    rows = (
        indexed.groupBy("grade", "features")
        .count()
        .orderBy("grade", "features")
        .toArrow()
    )
    return SparseExamples(
        rows=pc.list_parent_indices(rows["features"]).to_numpy(),
        columns=pc.list_flatten(rows["features"]).to_numpy(),
        grades=np.searchsorted(grades, rows["grade"].to_numpy()),
        copies=rows["count"].to_numpy(),
        features=len(features),
    )


def _assign_severity_grades(
    examples: SparseExamples, weights: np.ndarray, num_grades: int
) -> SparseExamples:
    scores = examples.scores(weights)
    flagged_scores = scores.repeat(examples.copies * examples.grades)
    bin_edges = np.quantile(flagged_scores, np.arange(1, num_grades) / num_grades)
    grades = np.where(examples.grades > 0, 1 + np.searchsorted(bin_edges, scores), 0)
    return replace(examples, grades=np.unique(grades, return_inverse=True)[1])


def _index_features(batches: Batches, numbers: Mapping[str, int]) -> Batches:
    vocabulary = set(numbers)
    for batch in split_batches_by_text_size(batches):
        words = map(_extract_words, batch["text"].to_pylist())
        indices = [
            sorted(map(numbers.get, vocabulary & doc_features))
            for doc_features in map(_extract_features, words)
        ]
        features = pa.array(indices, pa.list_(pa.int32()))
        yield pa.record_batch({"grade": batch["grade"], "features": features})
