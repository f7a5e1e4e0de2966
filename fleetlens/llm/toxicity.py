"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

The probability that a text's grade exceeds k is ``sigmoid(weights . features - thresholds[k])``,
with one weight vector shared by all ordered thresholds (McCullagh, "Regression Models for Ordinal
Data", 1980). Each feature is the square root of a term's relative frequency. Weights are sparse
and non-negative, so the model can be read as a lexicon and no word can offset a toxic one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, explode, sqrt

from fleetlens.llm.batches import map_texts
from fleetlens.llm.columns import text_or_empty, with_struct_fields
from fleetlens.llm.descent import minimize
from fleetlens.llm.sampling import balanced_sample
from fleetlens.session import checkpoint

_WORD = re.compile(r"\w+")
_STEM = itemgetter(slice(5))
# Smoothing added to the term count, so that one word cannot dominate a very short text's score.
_PADDING_TERMS = 100
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_examples`` labelled texts and ``max_terms`` features are used.

    With binary labels, toxic texts are split into ``toxic_grades`` equal-sized grades by their
    density of discriminative terms. Finer-grained labels are used unchanged.
    """

    max_examples: int = 20_000
    max_terms: int = 2_000
    toxic_grades: int = 2
    penalty: float = 0.02
    steps: int = 400


def _extract_terms(text: str) -> list[str]:
    """Return each word and its prefix, which serves as a stem to match other inflections."""
    words = _WORD.findall(text.lower())
    return [*words, *map(_STEM, words)]


def _extract_features(numbers: Mapping[str, int], text: str) -> list[tuple[int, float]]:
    terms = _extract_terms(text)
    counts = Counter(filter(numbers.__contains__, terms))
    smoothed_length = len(terms) + _PADDING_TERMS
    return [
        (numbers[term], math.sqrt(count / smoothed_length))
        for term, count in counts.items()
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A term-to-index map, term ``weights``, and ``thresholds`` between consecutive ``grades``."""

    terms: Mapping[str, int]
    weights: Sequence[float]
    thresholds: np.ndarray
    grades: np.ndarray

    def judge(self, text: str) -> tuple[float, float, int]:
        """Return the expected grade, the probability of a grade above 0, and the median grade."""
        score = sum(
            self.weights[term_id] * value
            for term_id, value in _extract_features(self.terms, text)
        )
        exceedance_probs = _sigmoid(score - self.thresholds)
        grade_probs = -np.diff([1, *exceedance_probs, 0])
        median = self.grades[np.count_nonzero(exceedance_probs > 0.5)]
        return grade_probs @ self.grades, grade_probs[self.grades > 0].sum(), median


class _SparseExamples(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with a sample weight per row."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    importance: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, values, len(self.importance))


def _fit(
    examples: _SparseExamples, levels: np.ndarray, n_terms: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds that maximize the L1-penalized likelihood of ``levels``."""
    weights = np.zeros(n_terms)
    thresholds = np.arange(levels.max(), dtype=float)

    def compute_gradients() -> list[np.ndarray]:
        scores = examples.row_sums(weights[examples.term] * examples.value)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        lower_cdf = _sigmoid(cutpoints[levels] - scores)
        upper_cdf = _sigmoid(cutpoints[levels + 1] - scores)
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 50))[levels]
        grad_score = examples.importance * (1 - upper_cdf - lower_cdf)
        grad_upper = np.bincount(
            levels, examples.importance * (upper_cdf - 1 - gap_term)
        )[:-1]
        grad_lower = np.bincount(levels, examples.importance * (lower_cdf + gap_term))[
            1:
        ]
        grad_weights = np.bincount(
            examples.term, grad_score[examples.row] * examples.value, n_terms
        )
        return [grad_weights + config.penalty, grad_upper + grad_lower]

    def apply_constraints() -> None:
        np.maximum(weights, 0, out=weights)
        spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing

    minimize(
        [weights, thresholds],
        compute_gradients,
        config.steps,
        rate=1.0,
        constrain=apply_constraints,
    )
    return weights, thresholds


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    grades = (
        labels.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    # Broadcast the sampled labels (at most max_examples narrow rows) to avoid shuffling the corpus.
    sampled_labels = broadcast(
        balanced_sample(grades, "grade", col("doc_id"), max_examples)
    )
    return checkpoint(
        docs.select("doc_id", "text")
        .dropna()
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "grade", "sample_weight")
        .agg(F.min("text").alias("text"))
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms that are most significantly overrepresented in toxic texts."""
    is_toxic = (col("grade") > 0).cast("double")
    base_rate = sample.agg(avg(is_toxic)).first()[0]
    distinct_terms = map_texts(
        col("text"), lambda text: list(set(_extract_terms(text))), "array<string>"
    )
    association_score = (F.sum(is_toxic) - F.count("*") * base_rate) / sqrt(
        F.count("*")
    )
    significance_threshold = 2 * math.sqrt(base_rate * (1 - base_rate))
    ranked_terms = (
        sample.select("grade", explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(association_score.alias("surplus"), F.sum(is_toxic).alias("toxic_texts"))
        .where((col("surplus") > significance_threshold) & (col("toxic_texts") > 1))
        .orderBy(desc("surplus"), "term")
    )
    # Drop words that score the same as their stem: they would only take weight from other inflections.
    scores = {row.term: row.surplus for row in ranked_terms.take(max_terms)}
    return [
        term
        for term in scores
        if term == _STEM(term) or scores[term] != scores.get(_STEM(term))
    ]


def _collect_examples(
    sample: DataFrame, terms: list[str]
) -> tuple[_SparseExamples, np.ndarray]:
    featurize = partial(
        _extract_features, {term: term_id for term_id, term in enumerate(terms)}
    )
    features = map_texts(
        col("text"), featurize, "array<struct<term: int, value: double>>"
    )
    table = (
        sample.withColumn("cells", features).drop("text").toArrow().sort_by("doc_id")
    )
    flat_features = pc.list_flatten(table["cells"])
    sample_weights = table["sample_weight"].to_numpy()
    examples = _SparseExamples(
        pc.list_parent_indices(table["cells"]).to_numpy(),
        pc.struct_field(flat_features, "term").to_numpy(),
        pc.struct_field(flat_features, "value").to_numpy(),
        sample_weights / sample_weights.mean(),
    )
    return examples, table["grade"].to_numpy()


def _refine_binary_labels(
    examples: _SparseExamples,
    is_toxic: np.ndarray,
    n_terms: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Bin toxic examples into grades starting at 1, by quantile of a binary model's score."""
    weights, _ = _fit(examples, is_toxic.astype(int), n_terms, config)
    scores = examples.row_sums(weights[examples.term] * examples.value)
    bin_edges = np.quantile(
        scores[is_toxic], np.arange(1, config.toxic_grades) / config.toxic_grades
    )
    return is_toxic * (1 + np.searchsorted(bin_edges, scores))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the model on a bounded sample of ``labels`` (``doc_id`` and ``grade``; 0 is non-toxic).

    Labels containing nulls and documents with null text are skipped. If a document has several
    labels, the highest grade is used. With no training data, the model scores every text as
    non-toxic. Training is deterministic.
    """
    sample = _sample_labelled_docs(docs, labels, config.max_examples)
    if sample.isEmpty():
        return ToxicityModel({}, [], np.zeros(0), np.zeros(1, int))
    terms = _select_discriminative_terms(sample, config.max_terms)
    examples, targets = _collect_examples(sample, terms)
    if set(targets) == {0, 1}:
        targets = _refine_binary_labels(examples, targets == 1, len(terms), config)
    grades, levels = np.unique(targets, return_inverse=True)
    weights, thresholds = _fit(examples, levels, len(terms), config)
    nonzero_ids = np.flatnonzero(weights)
    vocabulary = {terms[old_id]: new_id for new_id, old_id in enumerate(nonzero_ids)}
    return ToxicityModel(vocabulary, weights[nonzero_ids].tolist(), thresholds, grades)


def _predict_toxicity(model: ToxicityModel) -> Column:
    return map_texts(
        text_or_empty(), model.judge, "severity double, p_toxic double, grade int"
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full ``text``, adding expected ``severity``, median ``grade`` and ``p_toxic``.

    ``toxic`` is true if the probability ``p_toxic`` exceeds ``threshold``. Null text is scored as
    empty text, which has the lowest possible severity. Duplicate rows are preserved and empty
    input produces empty output. Other columns pass through, including nulls, unless overwritten by
    an output column of the same name.
    """
    return with_struct_fields(docs, _predict_toxicity(model)).withColumn(
        "toxic", col("p_toxic") > threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.where(_predict_toxicity(model)["p_toxic"] <= threshold)
