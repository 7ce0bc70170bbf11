"""Bounded sampling of training data and lightweight solvers for fitting the classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 40


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for rows labelled 0 or 1 and not held out."""
    training_labels = labels.filter(F.col(label_col).isin(0, 1) & ~is_held_out())
    return training_labels.select("doc_id", (F.col(label_col) == 1).alias("label"))


def sample_by_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Return a deterministic stratified sample of about ``rows_per_label`` rows per ``label``.

    ``label`` is boolean, and a class with fewer rows is not downsampled. The sample is capped at
    ``2 * rows_per_label`` rows. Rows are selected by a hash of their values, and the added
    ``weight`` column is the inverse sampling rate.
    """
    counts = dict(df.groupBy("label").count().collect())
    pos_weight, neg_weight = (
        max(counts.get(label, 0) / rows_per_label, 1.0) for label in (True, False)
    )
    weight = F.when(F.col("label"), pos_weight).otherwise(neg_weight)
    scaled_hash = F.pmod(F.xxhash64(*df.columns), _HASH_BUCKETS) * weight
    sampled = (
        df.filter(scaled_hash < _HASH_BUCKETS)
        .orderBy(scaled_hash, *df.columns)
        .limit(2 * rows_per_label)
    )
    return sampled.withColumn("weight", weight)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: np.ndarray | float,
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression and return its coefficients."""

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        value = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        gradient = (sample_weights * (sigmoid(logits) - targets)) @ features
        return (
            value + np.sum(l2_penalty * coefficients**2) / 2,
            gradient + l2_penalty * coefficients,
        )

    return minimise(loss, np.zeros(features.shape[1]))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Minimise a convex ``loss`` with L-BFGS from ``params`` and return the optimal parameters.

    ``loss`` must return its value and gradient. Stops when the relative improvement over the last
    five steps falls below ``tolerance``.
    """
    value, gradient = loss(params)
    history = deque(maxlen=10)
    recent_losses = deque([np.inf] * 5, maxlen=5)
    while recent_losses[0] - value > tolerance * max(value, 1):
        recent_losses.append(value)
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta > 1e-30:
            history.append((step, gradient_delta))
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
