"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.ragged import RaggedArray

_RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Crf:
    """Scores a label sequence by the feature ``weights`` of its true items plus ``transitions``.

    ``transitions[a, b]`` is added wherever label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: RaggedArray) -> Crf:
        """Fit a CRF to the sequences in ``labels`` by maximum likelihood with a ridge penalty."""
        targets = labels.values.astype(int)
        pair_starts = np.flatnonzero(np.diff(labels.owners) == 0)
        transition_counts = np.bincount(
            2 * targets[pair_starts] + targets[pair_starts + 1], minlength=4
        )
        observed = np.append(targets @ features, transition_counts)

        def build_model(params: np.ndarray) -> Crf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params).expectations(
                features, labels.offsets
            )
            loss = (
                log_partition - params @ observed + _RIDGE_PENALTY / 2 * params @ params
            )
            return loss, expected - observed + _RIDGE_PENALTY * params

        return build_model(_minimise_bfgs(loss_and_gradient, np.zeros(len(observed))))

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the total log partition function and its gradient, using forward-backward."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        rows_by_step = [
            starts[lengths > step] + step for step in range(lengths.max(initial=0))
        ]
        scores = features @ self.weights
        log_scale = np.maximum(scores, 0)
        max_transition = self.transitions.max()
        emissions = np.exp(np.column_stack([-log_scale, scores - log_scale]))
        exp_transitions = np.exp(self.transitions - max_transition)

        forward = emissions.copy()
        normalisers = np.ones(len(scores))
        for step, rows in enumerate(rows_by_step):
            unnormalised = (
                forward[rows - 1] @ exp_transitions if step else 1
            ) * emissions[rows]
            normalisers[rows] = unnormalised[:, 0] + unnormalised[:, 1]
            forward[rows] = unnormalised / normalisers[rows, None]
        backward = np.ones_like(forward)
        transition_counts = np.zeros((2, 2))
        for rows in rows_by_step[:0:-1]:
            message = emissions[rows] * backward[rows] / normalisers[rows, None]
            backward[rows - 1] = message @ exp_transitions.T
            transition_counts += exp_transitions * (forward[rows - 1].T @ message)

        log_partition = (
            np.log(normalisers).sum()
            + log_scale.sum()
            + max_transition * np.maximum(lengths - 1, 0).sum()
        )
        return log_partition, np.append(
            (forward[:, 1] * backward[:, 1]) @ features, transition_counts
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels by Viterbi decoding. Ties resolve to true."""
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        labels = []
        for scores in RaggedArray((features * self.weights).sum(axis=1), offsets):
            if not len(scores):
                continue
            best_false = 0.0
            best_true = float(scores[0])
            backpointers = []
            for score in scores[1:].tolist():
                to_false = (best_false + false_to_false, best_true + true_to_false)
                to_true = (best_false + false_to_true, best_true + true_to_true)
                backpointers.append(
                    (to_false[1] >= to_false[0], to_true[1] >= to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + score
            path = [best_true >= best_false]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def _minimise_bfgs(loss_and_gradient, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with a backtracking line search."""
    identity = np.eye(len(params))
    loss, gradient = loss_and_gradient(params)
    inv_hessian = identity
    while True:
        step = -inv_hessian @ gradient
        step /= max(1.0, np.abs(step).max() / 4)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        if loss - trial[0] <= _TOLERANCE:
            return params + step
        gradient_diff = trial[1] - gradient
        factor = identity - np.outer(step, gradient_diff) / (step @ gradient_diff)
        inv_hessian = factor @ inv_hessian @ factor.T + np.outer(step, step) / (
            step @ gradient_diff
        )
        params, (loss, gradient) = params + step, trial
