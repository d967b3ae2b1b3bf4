"""Scores documents for quality with naive-Bayes support vectors.

A document is the set of its n-grams of word shapes: how words are written,
which signs cling to them and whether they repeat. That tells prose from junk
in any language. Each n-gram counts by the log of how much likelier it is in
good documents than in bad ones, and a linear hinge-loss model is fitted on
top; a sigmoid turns its margins into probabilities.

The model is fitted on at most ``SAMPLE`` labelled documents; every document
is scored on its whole text. Null and empty texts share one n-gram and so get
a score of their own. Without labels of both kinds, the score is the share of
good documents among the labelled ones, or 0.5.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.linear import SAMPLE, Sparse, fit_hinge, fit_sigmoid, probability, sample_labelled

RUN = re.compile(r"\d+|[^\W\d]+|[^\w\s]{1,3}")
#: Runs in a shape. Longer words, as in texts without spaces, have several shapes.
RUNS = 6
#: An n-gram must occur in so many sampled documents.
LEAST_DOCUMENTS = 3
#: Word shapes that a task remembers.
REMEMBERED = 500_000


def shapes_of(word: str) -> list[str]:
    """``a`` for small letters, ``A`` or ``AA`` for one or more capitals, ``0``
    for digits; signs stand for themselves."""
    out = []
    for run in RUN.findall(word):
        if run[0].isdigit():
            out.append("0")
        elif not (run[0].isalpha() or run[0] == "_"):
            out.append(run)
        elif run.islower():
            out.append("a")
        elif run.isupper():
            out.append("AA" if len(run) > 1 else "A")
        else:
            out.append("Aa" if run[0].isupper() and run[1:].islower() else "x")
    return ["".join(out[at : at + RUNS]) for at in range(0, len(out), RUNS)]


def ngrams(text: str | None, known: dict[str, list[str]]) -> set[tuple[str, ...]]:
    """The text's distinct n-grams of one to three word shapes; ``=`` stands
    for a word that repeats the one before."""
    shapes, before = ["^"], None
    for word in (text or "").split():
        if word == before:
            shapes.append("=")
            continue
        before, got = word, known.get(word)
        if got is None:
            if len(known) >= REMEMBERED:
                known.clear()
            got = known[word] = shapes_of(word)
        shapes.extend(got)
    if len(shapes) == 1:
        return {("^", "$")}
    return {*zip(shapes), *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:])}


class Model(NamedTuple):
    numbers: dict  # of each n-gram
    ratios: np.ndarray  # their log-count ratios
    weights: np.ndarray  # of the ratios, the intercept last
    sigmoid: tuple[float, float]
    share: float | None = None  # the score of every text where nothing could be learnt

    def features(self, grams: set) -> Sparse:
        at = np.fromiter((self.numbers[g] for g in grams if g in self.numbers), np.int64)
        x = self.ratios[at]
        return at, x / max(float(np.sqrt(x @ x)), 1e-9)

    def score(self, grams: set) -> float:
        if self.share is not None:
            return self.share
        at, x = self.features(grams)
        return probability(float(self.weights[at] @ x + self.weights[-1]), self.sigmoid)


def fit(rows: list[tuple[set, int]]) -> Model:
    """A model from sampled documents' n-grams and labels."""
    labels = np.array([label for _, label in rows], float)
    if len(set(labels)) < 2:
        return Model({}, np.zeros(0), np.zeros(1), (1.0, 0.0), float(labels.mean()) if len(labels) else 0.5)
    seen = Counter(), Counter()
    for grams, label in rows:
        seen[label].update(grams)
    numbers = {g: n for n, g in enumerate(sorted(g for g in {*seen[0], *seen[1]} if seen[0][g] + seen[1][g] >= LEAST_DOCUMENTS))}
    bad, good = (np.array([c[g] + 1.0 for g in numbers]) for c in seen)
    model = Model(numbers, np.log(good / good.sum()) - np.log(bad / bad.sum()), np.zeros(len(numbers) + 1), (1.0, 0.0))
    features = [model.features(grams) for grams, _ in rows]
    weights = fit_hinge(features, 2 * labels - 1, len(numbers))
    margins = np.array([weights[at] @ x + weights[-1] for at, x in features])
    return model._replace(weights=weights, sigmoid=fit_sigmoid(margins, labels))


def train(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> Model:
    """Learns from ``labels`` (doc_id, quality) on at most ``bound`` documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[str, list[str]] = {}
            grams = [[" ".join(g) for g in ngrams(t, known)] for t in batch["text"]]
            yield pd.DataFrame({"grams": grams, "label": batch["label"]})

    sample = sample_labelled(documents, labels, "quality", bound).mapInPandas(run, "grams array<string>, label int")
    return fit([({tuple(g.split(" ")) for g in r.grams}, r.label) for r in sample.toLocalIterator()])


def score_documents(documents: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``documents`` with their scores in ``column``; an older one is replaced."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[str]] = {}
        for batch in texts:
            yield pd.Series([model.score(ngrams(t, known)) for t in batch], dtype=float)

    return documents.withColumn(column, score("text"))
