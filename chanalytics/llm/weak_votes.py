"""How far votes of fallible rules can be trusted, learned from how they agree."""

from __future__ import annotations

import numpy as np


def fit_votes(votes: np.ndarray, weights: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that an item with each vote pattern is positive.

    ``votes`` holds one pattern per row (1 for, -1 against, 0 abstains) and ``weights``
    how many items show it. Rules count as independent given the truth, and each has
    its own chance of every vote on positive and on negative items;
    expectation-maximisation estimates these. The start is the share of votes in
    favour, which also settles which class is the positive one.
    """
    positive = (0.5 + (votes == 1).sum(1)) / (1.0 + (votes != 0).sum(1))
    one_hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        logs = []
        for share in (positive, 1 - positive):
            mass = share * weights
            rates = (np.einsum("p,prv->rv", mass, one_hot) + 0.5) / (mass.sum() + 1.5)
            prior = np.log((mass.sum() + 1) / (weights.sum() + 2))
            logs.append(prior + np.einsum("prv,rv->p", one_hot, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - positive).max() < 1e-6:
            return new
        positive = new
    return positive
