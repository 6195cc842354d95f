"""Training for MLlib's multilayer perceptron using gradients aggregated over row blocks.

MLlib can validate only between fits, and each fit rereads and restacks all rows and discards the
L-BFGS curvature history. This module caches the blocks once and keeps the optimizer state across
validation checks.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from haulcast.models.blocks import CACHE_STORAGE_LEVEL, Block, build_blocks

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4

# Small enough for matrix multiplications to fit in the CPU cache and stay single-threaded.
_ROWS_PER_CHUNK = 400

# Fixed-point scale. The rounded sums add exactly as doubles, so reduction order does not matter.
_STEPS = 2.0**16


def iter_weights_with_validation_loss(
    vectors_df: DataFrame, current_weights: np.ndarray, validate_every: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the weights and validation loss every ``validate_every`` L-BFGS iterations."""
    blocks = build_blocks(vectors_df, np.float32).persist(CACHE_STORAGE_LEVEL)

    def evaluate(is_validation: bool, weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = blocks.map(
            partial(_compute_loss_and_gradient, weights, is_validation)
        ).sum()
        return sums[1] / sums[0], sums[2:] / sums[0]

    steps = _iter_lbfgs_steps(partial(evaluate, False), current_weights)
    try:
        while True:
            *_, current_weights = current_weights, *islice(steps, validate_every)
            yield current_weights, evaluate(True, current_weights)[0]
    finally:
        blocks.unpersist()


def _compute_loss_and_gradient(
    weights: np.ndarray, is_validation: bool, block: Block
) -> np.ndarray:
    """Return a block's row count, summed log loss and gradient for one split, in fixed point."""
    num_features, num_rows = block.columns.shape
    num_hidden = (len(weights) - 2) // (num_features + 3)
    params = np.split(
        weights, np.cumsum([num_features * num_hidden, num_hidden, 2 * num_hidden])
    )
    hidden_weights = params[0].reshape(num_features, num_hidden).T
    hidden_bias = params[1][:, None]
    output_weights = np.diff(params[2].reshape(num_hidden, 2))
    output_bias = np.diff(params[3])

    sums = np.zeros(2 + len(weights))
    for offset in range(0, num_rows, _ROWS_PER_CHUNK):
        chunk = slice(offset, offset + _ROWS_PER_CHUNK)
        inputs = block.columns[:, chunk].astype(float)
        labels = block.labels[chunk]
        split_mask = block.is_validation[chunk] == is_validation
        hidden = _sigmoid(hidden_weights @ inputs + hidden_bias)
        log_odds = output_weights[:, 0] @ hidden + output_bias
        losses = np.logaddexp(0, np.where(labels, -log_odds, log_odds))
        errors = (_sigmoid(log_odds) - labels) * split_mask
        hidden_deltas = output_weights * errors * hidden * (1 - hidden)
        output_gradient = np.outer(np.append(hidden @ errors, errors.sum()), [-1, 1])
        gradient = [
            inputs @ hidden_deltas.T,
            hidden_deltas.sum(axis=1),
            output_gradient,
        ]
        sums += np.concatenate(
            [[split_mask.sum(), losses @ split_mask], *gradient], axis=None
        )
    return np.rint(sums * _STEPS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _iter_lbfgs_steps(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the weights after each L-BFGS step until the backtracking line search fails."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _compute_search_direction(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(weights + step)
            if new_loss < loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        else:
            return
        if (grad_delta := new_gradient - gradient) @ step > 0:
            history.append((step, grad_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        yield weights


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
