"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristic labellers vote on every document. Only the counts of distinct vote patterns are collected to the
driver, where expectation-maximisation estimates each labeller's accuracy. The resulting soft labels train a logistic
regression on hashed features, which can also score texts on which the labellers abstain or disagree.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, pmod, xxhash64

from funnelmill.llm.arrays import Words, list_array, split_batches, iter_slices
from funnelmill.llm.quality_signals import (
    FEATURE_SLOTS,
    LABELLERS,
    hashed_features,
    vote_matrix,
)
from funnelmill.llm.weak_labels import LabelModel, sigmoid

_SLICE_BYTES = 2**20
_L2_PENALTY = 0.01
_GRADIENT_TOLERANCE = 1e-3
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the logistic regression weight for each feature slot."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self._scores(texts[batch_slice])
                        for batch_slice in iter_slices(texts, _SLICE_BYTES)
                    ]
                )
            )

        return predict_quality(make_valid_utf8(text))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        feature_groups = hashed_features(words)
        logit_terms = [
            np.bincount(text_indices, self.weights[slots] * values, len(texts))
            for text_indices, slots, values in feature_groups
        ]
        return np.where(words.counts > 0, sigmoid(sum(logit_terms)), 0.0)


def fit_quality_model(docs: DataFrame, sample_size: int = 5_000) -> QualityModel:
    """Fit the label model on all documents and the classifier on a hash-based sample of at most ``sample_size``.

    If the training data contains no words, every text with words scores 0.5.
    """
    texts = docs.select(
        make_valid_utf8("text").alias("text"), xxhash64("doc_id", "text").alias("lot")
    )
    votes = texts.select("text").mapInArrow(
        _count_votes, "votes array<tinyint>, documents bigint"
    )
    # Safe to collect: there are at most 3 ** len(LABELLERS) distinct vote patterns.
    vote_patterns = sorted(votes.groupBy("votes").sum("documents").collect())
    counts = np.array([doc_count for _, doc_count in vote_patterns])
    label_model = LabelModel.fit(
        np.array([pattern for pattern, _ in vote_patterns]).reshape(-1, len(LABELLERS)),
        counts,
    )

    sample = (
        texts.where(pmod("lot", lit(max(int(counts.sum()), 1))) < sample_size)
        .orderBy("lot")
        .limit(sample_size)
    )
    examples = sample.mapInArrow(
        partial(_build_training_examples, label_model),
        "label double, slots array<int>, values array<float>",
    )
    return QualityModel(label_model, _fit_logistic_weights(examples.toArrow()))


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``quality_score`` and a ``keep`` flag for scores of at least ``threshold``. Rows are scored independently."""
    scored = docs.withColumn("quality_score", model.score(col("text")))
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the documents that ``classify`` would keep, leaving their columns unchanged."""
    return docs.where(model.score(col("text")) >= threshold)


def _count_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        vote_patterns, counts = np.unique(
            vote_matrix(batch["text"]), axis=0, return_counts=True
        )
        yield pa.record_batch(
            {
                "votes": pa.array(vote_patterns.tolist(), pa.list_(pa.int8())),
                "documents": counts,
            }
        )


def _build_training_examples(
    labels: LabelModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the posterior label and sparse features for each text that contains words."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        votes = vote_matrix(batch["text"])
        words = Words.of(batch["text"])
        text_indices, slots, values = map(np.concatenate, zip(*hashed_features(words)))
        flat_indices, inverse_indices = np.unique(
            text_indices * FEATURE_SLOTS + slots, return_inverse=True
        )
        sizes = np.bincount(flat_indices // FEATURE_SLOTS, minlength=len(batch))
        columns = {
            "label": labels.posterior(votes),
            "slots": list_array((flat_indices % FEATURE_SLOTS).astype(np.int32), sizes),
            "values": list_array(
                np.bincount(inverse_indices, values).astype(np.float32), sizes
            ),
        }
        yield pa.record_batch(columns).filter(words.counts > 0)


def _fit_logistic_weights(examples: pa.Table) -> np.ndarray:
    """Minimise the L2-regularised cross-entropy against the soft labels using Newton's method."""
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["slots"]).to_numpy()
    slots, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("slots", "values")
    )
    slots, values, starts = (
        slots.astype(np.intp),
        values.astype(float),
        sizes.cumsum() - sizes,
    )

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[slots] * values, starts)

    def sum_by_slot(example_weights: np.ndarray) -> np.ndarray:
        return np.bincount(slots, example_weights.repeat(sizes) * values, FEATURE_SLOTS)

    def compute_loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (np.logaddexp(0, logits) - labels * logits).sum() + _L2_PENALTY / 2 * (
            weights @ weights
        )

    weights = np.zeros(FEATURE_SLOTS)
    for _ in range(_MAX_NEWTON_STEPS):
        scores = sigmoid(compute_logits(weights))
        gradient = sum_by_slot(scores - labels) + _L2_PENALTY * weights
        if np.linalg.norm(gradient) <= _GRADIENT_TOLERANCE:
            return weights
        step = _solve_conjugate_gradient(
            lambda v: sum_by_slot(scores * (1 - scores) * compute_logits(v))
            + _L2_PENALTY * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"the scorer did not converge in {_MAX_NEWTON_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, stopping at 10% of the initial residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        matvec_product = matvec(direction)
        step_size = residual_norm_sq / (direction @ matvec_product)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
