"""Sparse multinomial logistic regression with follow-the-regularised-leader, plus calibration.

The update is FTRL-Proximal with an elastic-net penalty (McMahan et al., 2013). Shards are trained
in parallel from the same broadcast state, and their updates are averaged after each epoch.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_TEMPERATURE_GRID = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for FTRL training.

    Attributes:
        alpha: The scale of the per-coordinate learning rate, which decays with each update.
        beta: The learning rate smoothing term, which limits the size of early steps.
        l1: The L1 regularisation strength, which sets weakly supported weights to exactly 0.
        l2: The L2 regularisation strength, which shrinks all weights.
        epochs: The number of passes over the examples.
        shard_examples: The approximate number of training examples per task.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 3
    shard_examples: int = 2000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised loss from the FTRL accumulators."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_shard(learner: FtrlConfig, state: Broadcast, shard: pa.Table) -> pa.Table:
    """Run online updates over one shard and return the deltas of both accumulators.

    Following the paper, `z` accumulates adjusted gradients and `n` accumulates squared gradients.
    """
    z, n = local_state = state.value.copy()
    shard = shard.sort_by("turn")
    for label, features, values in zip(
        shard["label"], shard["features"], shard["values"]
    ):
        features = features.values.to_numpy()
        values = values.values.to_numpy()
        z_old, n_old = z[features], n[features]
        weights = learner.weights(z_old, n_old)
        errors = softmax(values @ weights)
        errors[label.as_py()] -= 1
        gradient = np.outer(values, errors)
        n[features] = n_new = n_old + gradient**2
        proximal_term = (np.sqrt(n_new) - np.sqrt(n_old)) / learner.alpha * weights
        z[features] = z_old + gradient - proximal_term
    delta = (local_state - state.value).reshape(2, -1)
    indices = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {"cell": indices, "gradient": delta[0, indices], "square": delta[1, indices]}
    )


def fit_weights(
    examples: DataFrame, shape: tuple[int, int], learner: FtrlConfig
) -> np.ndarray:
    """Fit a weight matrix of `shape` (features, classes), which also bounds the data collected.

    Args:
        examples: A materialised DataFrame with a unique `example` ID, a class `label`, distinct
            `features` and their `values`.
    """
    num_shards = max(math.ceil(examples.count() / learner.shard_examples), 1)
    state = np.zeros((2, *shape), np.float32)
    for epoch in range(learner.epochs):
        state_bc = examples.sparkSession.sparkContext.broadcast(state)
        with_sort_key = examples.withColumn("turn", xxhash64("example", lit(epoch)))
        sharded = with_sort_key.withColumn(
            "shard", pmod("turn", lit(num_shards)).cast("int")
        )
        train = partial(_train_shard, learner, state_bc)
        deltas = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard: train(shard), "cell long, gradient float, square float"
            )
        )
        indices, *totals = (
            deltas.groupBy("cell").sum("gradient", "square").toArrow().columns
        )
        state_bc.unpersist()
        state.reshape(2, -1)[:, indices.to_numpy()] += np.stack(totals) / num_shards
    return learner.weights(*state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises held-out log loss, or 1 without examples.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed.
    Otherwise a perfectly classified sample would drive every predicted probability to 1.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + num_classes))
    targets[np.arange(num_examples), labels] *= num_examples + 1

    def loss(temperature: float) -> float:
        scaled = (logits - logits.max(axis=1, keepdims=True)) / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURE_GRID, key=loss))
