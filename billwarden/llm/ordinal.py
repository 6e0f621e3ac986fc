"""Cumulative-link ordinal regression on sparse binary features.

All grades share one weight vector: ``P(grade > k) = sigmoid(weights . x - thresholds[k])``.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

_TOLERANCE = 1e-7
_MAX_STEPS = 2000
_MIN_THRESHOLD_GAP = 1e-6
# Number of recent steps used to estimate curvature and check convergence.
_LBFGS_HISTORY_SIZE = 20
# Initial size of the working set of features. This only affects speed.
_INITIAL_FEATURE_COUNT = 256


@dataclass(frozen=True)
class SparseExamples:
    """Training examples in coordinate (COO) format: ``rows[i]`` has feature ``columns[i]``.

    ``copies`` is the number of identical examples that each one represents. ``grades`` are
    zero-based ranks, and every rank must occur.
    """

    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    copies: np.ndarray
    features: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each example."""
        return np.bincount(self.rows, weights[self.columns], len(self.grades))

    def only(self, feature_mask: np.ndarray) -> "SparseExamples":
        """Return the same examples restricted to the features selected by ``feature_mask``."""
        entry_mask = feature_mask[self.columns]
        columns = (np.cumsum(feature_mask) - 1)[self.columns[entry_mask]]
        return replace(
            self,
            rows=self.rows[entry_mask],
            columns=columns,
            features=int(feature_mask.sum()),
        )


def fit_ordinal(
    examples: SparseExamples, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds that maximize the penalized likelihood.

    Thresholds are parameterized as the first threshold and the gaps after it, which turns their
    ordering into a bound constraint like the one on the weights. Projected quasi-Newton descent
    handles both.

    Most weights stay at zero, so the optimizer runs on a working set of features. Features are
    added, steepest gradient first, until none outside the set could reduce the loss.
    """
    num_features = examples.features
    grades = examples.grades
    sample_weights = examples.copies
    cumulative_probs = (
        np.cumsum(np.bincount(grades, sample_weights))[:-1] / sample_weights.sum()
    )
    gaps = np.diff(np.log(cumulative_probs / (1 - cumulative_probs)), prepend=0)
    feature_scale = np.sqrt(np.bincount(examples.columns, minlength=num_features) + 1)
    weights = np.zeros(num_features)
    working_set = np.zeros(num_features, bool)
    while True:
        scaled_grad = (
            _objective(np.append(weights, gaps), examples, l1, l2)[1][:num_features]
            / feature_scale
        )
        candidates = np.flatnonzero(~working_set & (scaled_grad < 0))
        if not candidates.size:
            return weights, np.cumsum(gaps)
        ranked_candidates = candidates[
            np.argsort(scaled_grad[candidates], kind="stable")
        ]
        working_set[
            ranked_candidates[: max(_INITIAL_FEATURE_COUNT, working_set.sum() // 2)]
        ] = True
        weights[working_set], gaps = _minimize_objective(
            examples.only(working_set), weights[working_set], gaps, l1, l2
        )


def _minimize_objective(
    examples: SparseExamples,
    weights: np.ndarray,
    gaps: np.ndarray,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize the weights and gaps with projected L-BFGS, starting from the given values."""
    num_features = examples.features
    grades = examples.grades
    sample_weights = examples.copies
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(len(gaps) - 1, _MIN_THRESHOLD_GAP)]
    )
    # Diagonal preconditioning: parameters that affect many examples take smaller steps.
    feature_counts = np.bincount(
        examples.columns, sample_weights[examples.rows], num_features
    )
    scale = np.sqrt(
        np.append(feature_counts, np.full(len(gaps), sample_weights[grades > 0].sum()))
        + 1.0
    )

    params = np.append(weights, gaps)
    loss, grad = _objective(params, examples, l1, l2)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_losses = deque([loss], _LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = _compute_lbfgs_step(
            grad, (params > lower_bounds) | (grad < 0), scale, history
        )
        while True:
            new_params = np.maximum(params - step, lower_bounds)
            new_loss, new_grad = _objective(new_params, examples, l1, l2)
            if (
                new_loss
                <= loss + min((new_params - params) @ grad, 0) / 1000 + _TOLERANCE
            ):
                break
            step /= 2
        history.append((new_params - params, new_grad - grad))
        params = new_params
        loss = new_loss
        grad = new_grad
        if recent_losses[0] - loss <= _TOLERANCE * (1 + loss) * len(recent_losses):
            break
        recent_losses.append(loss)
    return params[:num_features], params[num_features:]


def _compute_lbfgs_step(
    grad: np.ndarray,
    free_mask: np.ndarray,
    scale: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Compute the L-BFGS step for the free parameters from past parameter and gradient deltas."""
    pairs = [
        (param_delta * free_mask, grad_delta * free_mask)
        for param_delta, grad_delta in history
    ]
    pairs = [
        (param_delta, grad_delta)
        for param_delta, grad_delta in pairs
        if param_delta @ grad_delta > _TOLERANCE**2
    ]
    step, alphas = grad * free_mask, []
    for param_delta, grad_delta in reversed(pairs):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    step /= scale
    if pairs:
        param_delta, grad_delta = pairs[-1]
        step *= param_delta @ grad_delta / (grad_delta @ (grad_delta / scale))
    for param_delta, grad_delta in pairs:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step


def _objective(
    params: np.ndarray, examples: SparseExamples, l1: float, l2: float
) -> tuple[float, np.ndarray]:
    """Return the penalized negative log-likelihood and its gradient."""
    weights, gaps = np.split(params, [examples.features])
    grades = examples.grades
    sample_weights = examples.copies
    thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
    scores = examples.scores(weights)
    upper = thresholds[grades + 1] - scores
    lower = thresholds[grades] - scores
    # Factorize sigmoid(upper) - sigmoid(lower) for numerical stability in the tails.
    losses = (
        np.logaddexp(0, -upper)
        + np.logaddexp(0, lower)
        - np.log1p(-np.exp(lower - upper))
    )
    upper_tail, lower_tail = sample_weights * np.exp(-np.logaddexp(0, [upper, -lower]))
    interval_term = sample_weights / np.expm1(upper - lower)
    weight_grad = np.bincount(
        examples.columns, (upper_tail - lower_tail)[examples.rows], len(weights)
    )
    threshold_grad = np.bincount(grades, lower_tail + interval_term, len(thresholds))
    threshold_grad -= np.bincount(
        grades + 1, upper_tail + interval_term, len(thresholds)
    )
    gap_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1]
    penalty = l1 * weights.sum() + l2 * weights @ weights / 2
    return losses @ sample_weights + penalty, np.append(
        weight_grad + l1 + l2 * weights, gap_grad
    )
