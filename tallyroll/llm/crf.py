"""A binary linear-chain conditional random field (CRF), vectorized over many chains.

Chains are concatenated, and ``lengths`` gives the number of items in each. The score of a label sequence
is the sum of ``emissions`` over items labelled 1, plus ``transitions[a, b]`` wherever label b follows
label a (Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001).
"""

from collections import defaultdict, deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyroll.llm.batches import lengths_to_offsets

_MAX_STEPS = 80
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-5

# Maximum items per chunk. Limits memory use, since forward-backward needs about 300 bytes per item.
_ITEMS_AT_ONCE = 2**17


class Posterior(NamedTuple):
    """Per-item probabilities of label 1, with expected transition counts and log normalizer summed over all chains."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_normalizer: float


class ChainModel(NamedTuple):
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return chunked_marginals(self.evidence(features), self.transitions, lengths)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the posterior. Backward messages come from a forward pass over the reversed chains."""
    softplus = np.logaddexp(0, emissions)
    potentials = np.exp(transitions)
    unary = np.exp([-softplus, emissions - softplus])
    has_prev = np.zeros(len(emissions), bool)
    has_prev[_non_initial_indices(lengths)] = True
    forward = _forward_messages(np.where(has_prev, potentials[..., None], 1) * unary)
    backward = _forward_messages(
        (np.where(np.roll(has_prev, -1), potentials.T[..., None], 1) * unary)[..., ::-1]
    )[:, ::-1]

    incoming = np.roll(forward, 1, axis=1)[:, None] * np.where(
        has_prev, potentials[..., None], 1
    )
    pair_probs = _normalize(incoming * backward)
    log_normalizer = np.log((incoming * unary).sum(axis=(0, 1))).sum() + softplus.sum()
    return Posterior(
        np.minimum(pair_probs[:, 1].sum(axis=0), 1),
        (pair_probs * has_prev).sum(axis=2),
        log_normalizer,
    )


def chunked_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the ``forward_backward`` marginals in chunks to limit memory use.

    When a chunk boundary splits a chain, the message from the other side is added to the boundary item's emission.
    """
    offsets = lengths_to_offsets(lengths)
    chunks = [
        (start, min(start + _ITEMS_AT_ONCE, len(emissions)))
        for start in range(0, len(emissions), _ITEMS_AT_ONCE)
    ]
    left_msgs = defaultdict(float)
    right_msgs = defaultdict(float)

    def infer_chunk(
        start: int, end: int, left_msg: float, right_msg: float
    ) -> np.ndarray:
        chunk_emissions = emissions[start:end].copy()
        chunk_emissions[0] += left_msg
        chunk_emissions[-1] += right_msg
        return forward_backward(
            chunk_emissions, transitions, np.diff(np.unique(offsets.clip(start, end)))
        ).marginals

    def compute_message(prob: float, log_potentials: np.ndarray) -> float:
        negative, positive = np.array([1 - prob, prob]) @ np.exp(log_potentials)
        return np.log(positive / negative)

    for start, end in chunks:
        if end not in offsets:
            left_msgs[end] = compute_message(
                infer_chunk(start, end, left_msgs[start], 0)[-1], transitions
            )
    for start, end in reversed(chunks):
        if start not in offsets:
            right_msgs[start] = compute_message(
                infer_chunk(start, end, 0, right_msgs[end])[0], transitions.T
            )
    return np.concatenate(
        [
            [],
            *(
                infer_chunk(start, end, left_msgs[start], right_msgs[end])
                for start, end in chunks
            ),
        ]
    )


def fit_chains(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, ridge: float
) -> ChainModel:
    """Maximize the conditional log-likelihood of ``labels`` with an L2 penalty of ``ridge / 2 * ||parameters||^2``.

    For chains of length 1 this reduces to logistic regression.
    """
    labels, non_initial = labels.astype(np.int64), _non_initial_indices(lengths)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    ).reshape(2, 2)

    def to_model(parameters: np.ndarray) -> ChainModel:
        return ChainModel(
            parameters[:-5], parameters[-5], parameters[-4:].reshape(2, 2)
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = to_model(parameters)
        emissions = model.evidence(features)
        posterior = forward_backward(emissions, model.transitions, lengths)
        loss = (
            posterior.log_normalizer
            - emissions @ labels
            - (model.transitions * transition_counts).sum()
        )
        residuals = posterior.marginals - labels
        gradient = np.concatenate(
            [
                residuals @ features,
                [residuals.sum()],
                (posterior.transitions - transition_counts).ravel(),
            ]
        )
        return loss + ridge / 2 * parameters @ parameters, gradient + ridge * parameters

    return to_model(_minimize(loss_and_gradient, np.zeros(features.shape[1] + 5)))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective from ``x``, using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=_REMEMBERED_STEPS)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_STEPS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * scale
        for delta_x, delta_grad in history:
            step = (
                step
                + (alphas.pop() - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
            )
        if -(gradient @ step) <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        delta_grad = trial[1] - gradient
        history.append((step, delta_grad))
        x, scale, (loss, gradient) = (
            x + step,
            step @ delta_grad / (delta_grad @ delta_grad),
            trial,
        )
    return x


def _non_initial_indices(lengths: np.ndarray) -> np.ndarray:
    return np.delete(np.arange(lengths.sum()), lengths_to_offsets(lengths)[:-1])


def _forward_messages(factors: np.ndarray) -> np.ndarray:
    """Return both label probabilities after each step, given 2 x 2 ``factors`` stacked along the last axis.

    Uses a parallel prefix scan: multiply adjacent factors, then recurse on the half-length sequence. A chain
    of a million items takes twenty sequential rounds of array operations instead of a million.
    """
    beliefs = np.ones((2, factors.shape[2] + 1))
    if factors.shape[2] > 1:
        beliefs[:, 2::2] = _forward_messages(
            _normalize((factors[:, :, None, :-1:2] * factors[..., 1::2]).sum(axis=1))
        )
    beliefs[:, 1::2] = _normalize(beliefs[:, None, :-1:2] * factors[..., ::2]).sum(
        axis=0
    )
    return beliefs[:, 1:]


def _normalize(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum(axis=(0, 1))
