"""Fitting small linear models on bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
SAMPLE = 12_000

#: A row's features: their numbers and values.
Sparse = tuple[np.ndarray, np.ndarray]


def sample_labelled(documents: DataFrame, labels: DataFrame, label: str, bound: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``bound`` labelled documents,
    spread evenly by a hash of the id. The sampled labels are few enough to
    be broadcast, so the documents aren't shuffled."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    few = known.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)
    return documents.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "label")


def fit_hinge(rows: list[Sparse], signs: np.ndarray, size: int, cost: float = 1.0, epochs: int = 15) -> np.ndarray:
    """Weights, the intercept last, that minimise the L2-regularised hinge
    loss, by dual coordinate descent: each step solves for one row's
    multiplier, kept within 0 and ``cost``. ``signs`` are -1 or 1."""
    weights, multipliers = np.zeros(size + 1), np.zeros(len(rows))
    norms = [float(x @ x) + 1 for _, x in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            at, x = rows[r]
            slope = signs[r] * (weights[at] @ x + weights[-1]) - 1
            new = min(max(multipliers[r] - slope / norms[r], 0.0), cost)
            step = (new - multipliers[r]) * signs[r]
            if step:
                weights[at] += step * x
                weights[-1] += step
                multipliers[r] = new
    return weights


def fit_sigmoid(margins: np.ndarray, targets: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method,
    with his smoothed targets); the slope is never negative."""
    ones = targets.sum()
    goal = np.where(targets > 0.5, (ones + 1) / (ones + 2), 1 / (len(targets) - ones + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (p - goal) + 1e-3 * (fit - [1.0, 0.0]))
        fit -= np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return max(float(fit[0]), 0.0), float(fit[1])


def probability(margin: float, sigmoid: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(sigmoid[0] * margin + sigmoid[1], -30, 30))))
