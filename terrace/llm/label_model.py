"""Estimate the reliability of noisy labelers from their votes, without ground truth."""

import numpy as np

from terrace.llm.linear import sigmoid

# Prior pseudo-counts: each labeler starts with 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17.0, 20.0


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy using expectation-maximisation.

    Each row of ``votes`` holds 1, -1 or 0 (abstain) per labeler and occurs ``counts`` times.
    Labelers are assumed to make independent errors and to be neither perfect nor worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    num_votes = counts @ (votes != 0)
    for _ in range(max_iter):
        posterior = compute_soft_labels(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_RIGHT) / (num_votes + _PRIOR_VOTES), 0.5, 0.99
        )
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def compute_soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of ``votes``, under a uniform prior."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
