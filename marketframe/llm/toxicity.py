"""Scores documents for toxicity, learning from weak votes.

Voters look at a document's words: each knows a short lexicon of insults, a
pattern of abuse, or some of the word starts that labelled toxic documents
favour. None is right by itself. A generative label model, fitted by
expectation maximisation on how the voters voted on all documents, estimates
how often each votes on toxic and on other documents; voters that agree even
within a class repeat each other, so their evidence counts for less. Documents whose
label is known keep it. The posteriors are the labels on which a linear
classifier is trained, and that classifier scores every document.

One half of the labelled documents serves for finding word starts, the other
for judging them, at most ``SAMPLE`` documents each; votes are counted over all documents. Every word of a text is read.
Null and empty texts have no words and get the score of clean ones. Without
toxic labels, only the written lexicons and patterns speak.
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

from marketframe.llm.linear import SAMPLE, fit_hinge, fit_sigmoid, probability, sample_labelled

WORD = re.compile(r"[^\W\d_]+")
#: Written lexicons, a voter each.
LEXICONS = (
    "idiot idiots moron morons imbecile imbeciles fool fools dumb dumbass stupid stupidity brainless halfwit dimwit cretin dunce",
    "loser losers pathetic worthless useless failure coward cowards weakling nobody reject",
    "scum trash garbage vermin filth filthy parasite parasites disgusting pig pigs rat rats sewage",
    "clown clowns freak freaks creep creeps weirdo jerk jerks bastard bastards asshole bitch whore slut",
)
#: Abuse that needs more than one word, a voter each.
PATTERNS = (
    r"\b(?:shut up|get lost|drop dead|go to hell|kill yourself|hate you)\b",
    r"\byou(?:'re| are)? (?:a |an |such a |so |all )?(?:complete |total |fucking )?(?:idiot|moron|loser|fool|clown|freak|pathetic|stupid|worthless|disgusting)",
)
#: Voters among which the learnt word starts are dealt.
LEARNT_VOTERS = 8
#: Letters of a word start, besides whole words.
STARTS = (4, 5, 6)
#: Learnt terms at most, and the toxic documents that each must occur in.
TERMS, LEAST_DOCUMENTS = 20_000, 4
#: Sampled toxic documents with a learnt term for each other one with it.
TELLING = 10
REMEMBERED = 500_000


class Terms(NamedTuple):
    """What is looked for: the number of each term, and the voters it speaks for."""

    numbers: dict[str, int]
    voters: list[int]  # a bit mask for each term
    patterns: tuple[re.Pattern, ...]

    def of_word(self, word: str) -> frozenset[int]:
        return frozenset(n for t in (word, *(word[:k] + "*" for k in STARTS if len(word) >= k)) if (n := self.numbers.get(t)) is not None)

    def find(self, text: str | None, known: dict[str, frozenset[int]]) -> list[int]:
        """The terms and patterns that occur in the whole text."""
        text = (text or "").lower()
        found: set[int] = set()
        for word in set(WORD.findall(text)):
            got = known.get(word)
            if got is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                got = known[word] = self.of_word(word)
            if got:
                found |= got
        found.update(len(self.numbers) + i for i, p in enumerate(self.patterns) if p.search(text))
        return sorted(found)


def without_copies(sample: DataFrame) -> DataFrame:
    """One row of each group of near copies, which would make a copied
    document's every word look telling. Copies nearly always share the word
    with the least hash, by one hash function or the other."""
    for seed in (0, 1):
        least = F.array_min(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.xxhash64(w, F.lit(seed))))
        sample = sample.withColumn("least", least).dropDuplicates(["label", "least"]).drop("least")
    return sample


def learn_terms(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> Terms:
    """The written terms, and the words and word starts that are far more
    frequent in toxic documents than in others."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                own = set(WORD.findall((text or "").lower()))
                seen[label].update(own | {w[:k] + "*" for w in own for k in STARTS if len(w) >= k})
            rows = [(t, seen[0][t], n) for t, n in seen[1].items()] + [(t, n, 0) for t, n in seen[0].items() if t not in seen[1]]
            yield pd.DataFrame(rows, columns=["term", "clean", "toxic"])

    sample = without_copies(sample_labelled(documents, labels, "toxic", bound))
    counts = sample.mapInPandas(run, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= TELLING * F.col("clean"))).orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "term").limit(TERMS)
    numbers: dict[str, int] = {}
    voters: list[int] = []
    for v, lexicon in enumerate(LEXICONS):
        for term in lexicon.split():
            numbers[term] = len(voters)
            voters.append(1 << v)
    first = len(LEXICONS) + len(PATTERNS)
    learnt = [r.term for r in telling.collect() if r.term not in numbers]
    stems = {stem: n for n, stem in enumerate(dict.fromkeys(t[: STARTS[0]] for t in learnt))}
    for term in learnt:
        # All forms of a word speak for one voter, and words that tell about as much share one.
        numbers[term] = len(voters)
        voters.append(1 << first + stems[term[: STARTS[0]]] * LEARNT_VOTERS // len(stems))
    return Terms(numbers, voters, tuple(re.compile(p) for p in PATTERNS))


def find_terms(documents: DataFrame, terms: Terms) -> DataFrame:
    """Per document: doc_id and ``found``, the terms that occur in it."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, found array<int>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [terms.find(t, known) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(run, schema)


def judge_terms(found: DataFrame, labels: DataFrame, terms: Terms) -> Terms:
    """``terms`` without a voice for those that ``labels``, which they weren't
    learnt from, show to be common in clean documents too."""
    judged = found.join(known_labels(labels), "doc_id").select(F.explode("found").alias("term"), "known")
    counts = judged.groupBy("term").agg(F.sum("known").alias("toxic"), F.count("*").alias("all")).collect()  # a row per term at most
    false = {r["term"] for r in counts if r["toxic"] < 0.8 * r["all"]}
    return terms._replace(voters=[0 if n in false else v for n, v in enumerate(terms.voters)])


def known_labels(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("known"))


def with_votes(found: DataFrame, terms: Terms) -> DataFrame:
    """``found`` without silenced terms, and ``votes``: a bit for each voter
    that votes."""
    masks = terms.voters + [1 << len(LEXICONS) + i for i in range(len(terms.patterns))]

    @F.pandas_udf("struct<found:array<int>,votes:int>")
    def vote(rows: pd.Series) -> pd.DataFrame:
        heard = [[int(n) for n in r if masks[n]] for r in rows]
        votes = [int(np.bitwise_or.reduce([masks[n] for n in r])) if r else 0 for r in heard]
        return pd.DataFrame({"found": heard, "votes": votes})

    return found.withColumn("vote", vote("found")).select("doc_id", "vote.*")


def logit(p):
    return np.log(p / (1 - p))


class LabelModel(NamedTuple):
    prior: float  # share of toxic documents
    silence: float  # that share where no voter votes
    right: np.ndarray  # how often each voter's votes are right
    trust: np.ndarray  # the part of each voter's evidence that is its own

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """How likely documents with these votes (a row of 0 and 1 each) are toxic."""
        odds = logit(self.prior) + votes @ (self.trust * (logit(self.right) - logit(self.prior)))
        return np.where(votes.any(axis=1), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), self.silence)


def unpack(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(len(LEXICONS) + len(PATTERNS) + LEARNT_VOTERS) & 1).astype(float)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray, steps: int = 100) -> LabelModel:
    """Fits the voters' accuracies and correlations to how many documents got
    each combination of votes (rows of 0 and 1). ``known`` is the label of
    these documents, or NaN."""
    size, silent = votes.shape[1], ~votes.any(axis=1)
    model = LabelModel(0.1, 0.01, np.full(size, 0.8), np.ones(size))
    for _ in range(steps):
        toxic = np.where(np.isnan(known), model.posterior(votes), known)
        shares = np.array([(1 - toxic) * counts, toxic * counts])
        totals = shares.sum(axis=1)
        fired = shares @ votes
        overlap = np.zeros((size, size))
        for share, total, often in zip(shares, totals, fired):
            rate = np.clip(often / max(total, 1), 1e-4, 1 - 1e-4)
            apart, spread = votes - rate, np.sqrt(rate * (1 - rate))
            overlap += (apart * share[:, None]).T @ apart / np.outer(spread, spread) / counts.sum()
        np.fill_diagonal(overlap, 0)
        new = LabelModel(
            float(np.clip(totals[1] / counts.sum(), 1e-3, 0.5)),
            float((shares[1][silent].sum() + 0.01) / (counts[silent].sum() + 1)),
            np.clip((fired[1] + 1.6) / (fired.sum(axis=0) + 2), 0.02, 0.999),  # before any vote, 0.8
            1 / (1 + np.clip(overlap, 0, 1).sum(axis=1)),
        )
        still = np.abs(new.right - model.right).max() < 1e-6
        model = new
        if still:
            break
    return model


class Model(NamedTuple):
    weights: np.ndarray  # of the terms and patterns, the intercept last
    sigmoid: tuple[float, float]

    def score(self, found) -> float:
        return probability(float(self.weights[np.asarray(found, np.int64)].sum() + self.weights[-1]), self.sigmoid)


def train(found: DataFrame, labels: DataFrame, terms: Terms, bound: int = SAMPLE) -> Model:
    """A linear classifier trained on the label model's posteriors for at most
    ``bound`` rows of ``found`` (with votes): half of them documents that got
    votes, and of each half at least half without a known label, if there are as
    many."""
    found = found.join(known_labels(labels), "doc_id", "left")
    combinations = found.groupBy("votes", "known").count().collect()  # bounded by the number of voters
    size = len(terms.voters) + len(terms.patterns)
    if not combinations:
        return Model(np.zeros(size + 1), (1.0, 0.0))
    votes = unpack(np.array([r["votes"] for r in combinations]))
    given = np.array([np.nan if r["known"] is None else r["known"] for r in combinations])
    label_model = fit_label_model(votes, np.array([r["count"] for r in combinations], float), given)
    toxic = {(r["votes"], r["known"]): p for r, p in zip(combinations, np.where(np.isnan(given), label_model.posterior(votes), given))}
    half, sample = bound // 2, []
    for voted in ("votes > 0", "votes = 0"):
        drawn = [found.where(voted).where(c).orderBy(F.xxhash64("doc_id", "found")).limit(half) for c in ("known IS NOT NULL", "known IS NULL")]
        labelled, judged = (d.select("found", "votes", "known").collect() for d in drawn)
        labelled = labelled[: max(half - half // 2, half - len(judged))]
        sample += labelled + judged[: half - len(labelled)]
    rows = [(np.array(r.found, np.int64), np.ones(len(r.found))) for r in sample]
    posterior = np.array([toxic[r.votes, r.known] for r in sample])
    weights = fit_hinge(rows, np.where(posterior > 0.5, 1.0, -1.0), size)
    margins = np.array([weights[at].sum() + weights[-1] for at, _ in rows])
    return Model(weights, fit_sigmoid(margins, posterior))


def score_found(found: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` for each row of ``found``."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series([model.score(r) for r in rows], dtype=float)

    return found.select("doc_id", score("found").alias("score"))
