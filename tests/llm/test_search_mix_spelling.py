"""Ranking, mixing and spelling variants against brute force, on small tables that
hold odd rows. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from marketframe.llm import mixture, ranking, spelling

WORDS = "red green blue one two three sun moon tree lake hill road Élan naïve x1 42".split()


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "_", "-", "\n"]) for _ in range(n))
    texts = [make(rng.choice([1, 3, 20, 60, 400])) for _ in range(150)] + [None, "", " . ", "sun " * 5000, "SUN Moon", "sun moon"]
    rows = [(i, t, rng.choice(["b", "a", "é", None, "Z"]), 7) for i, t in enumerate(texts)] + [(3, texts[3], "a", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)


def plain_scores(docs, items):
    """Every document's score for every item, term by term."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    for item, text in items:
        scored = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w in split(text) if c[w])
            if s > 0:
                scored.append((-s, doc))
        yield from ((item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:20], 1))


def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch):
    items = [(0, "red sun, sun"), (1, "x1 42 NAÏVE Élan lake"), (2, None), (3, "unknown"), (4, " ".join(WORDS * 3)), (5, "moon")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(plain_scores([(r.doc_id, r.text) for r in documents.collect()], items))
    assert sorted(map(tuple, ranking.rank_documents(documents, queries).collect())) == expected
    assert sorted(map(tuple, ranking.rank_documents(documents, queries, per_pass=2).collect())) == expected
    assert ranking.rank_documents(documents.limit(0), queries).count() == 0
    assert ranking.rank_documents(documents, queries.limit(0)).count() == 0


def test_bounds_leave_no_better_document_out():
    rng = random.Random(1)
    docs = [(i, [b"w%d" % min(int(rng.expovariate(0.02)), 300) for _ in range(rng.randrange(1, 80))]) for i in range(3000)]
    n_terms, df = sum(len(w) for _, w in docs), Counter(t for _, w in docs for t in set(w))
    asked = [(q, Counter(b"w%d" % rng.randrange(300) for _ in range(12))) for q in range(20)]
    weights = {t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1))) for t, n in df.items()}
    ranked = ranking.Queries(asked, weights, len(docs), n_terms, 5)
    for start in range(0, len(docs), 500):
        ranked.add(docs[start : start + 500])
    got = defaultdict(list)
    for q, doc, score in ranked.results():
        got[q].append((-score, doc))
    for q, words in asked:
        scores = []
        for doc, own in docs:
            c, m = Counter(own), 75 + 25 * len(own) * len(docs) // n_terms
            scores.append((-sum(n * weights.get(t, 0) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in words.items()), doc))
        assert sorted(got[q]) == sorted(scores)[:5]


def test_mixture_meets_its_targets(spark, documents, tmp_path):
    rows = mixture.mix(documents, str(tmp_path / "a")).collect()
    assert len(rows) == documents.count()
    size = lambda t: len(re.findall(r"[^ \t-\r]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in rows) == sorted((r.doc_id, size(r.text)) for r in documents.collect())
    totals, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        totals[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
    order = sorted((s for s in totals if s is not None)) + [None]
    weights, limits = dict(zip(order, [5, 2, 1] * 9)), {s: 3 * n for s, n in totals.items()}
    targets, open_ = {}, set(order)
    while True:
        rest = sum(totals.values()) - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > limits[s]]
        if not above:
            break
        targets |= {s: limits[s] for s in above}
        open_ -= set(above)
    targets |= share
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == totals[r.source]
    for s in order:
        assert abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 1
    again = mixture.mix(documents.repartition(5), str(tmp_path / "b")).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)
    assert mixture.mix(documents.limit(0), str(tmp_path / "c")).count() == 0
    assert {r.taken for r in mixture.mix(documents.where("text = ''"), str(tmp_path / "d")).collect()} == {0}


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    bases = ["".join(rng.choice("abé") for _ in range(rng.randrange(6, 12))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "abababab"]
    counts = Counter()
    for base in bases:
        counts[base] += rng.choice([1, 2, 40, 500])
        for _ in range(6):
            i, c = rng.randrange(len(base)), rng.choice("abéc")
            counts[rng.choice([base[:i] + base[i + 1 :], base[:i] + c + base[i:], base[:i] + c + base[i + 1 :]])] += rng.choice([1, 2, 4, 50])
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string").repartition(3)
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, expected = {}, {}
    for w, n in words.items():
        close = sorted((-words[o], o) for o in words if near(w, o))
        forms[w] = close[0][1] if close and -close[0][0] >= 10 * n else None
        expected[w] = [forms[w], None, n, len(close), words[forms[w]] if forms[w] else None]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        expected[w][1] = root
    got = spelling.spelling_variants(table, str(tmp_path / "run")).collect()
    assert len(got) == len(words) and {r.word: [*r][1:] for r in got} == expected
    assert spelling.spelling_variants(table.limit(0), str(tmp_path / "empty")).count() == 0


def test_runs_of_letters_are_whole(spark):
    texts = ["Ünderway UNDERWAY under_way underway2go", None, "", "x" * 100000, "short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [r.word for r in spelling.letter_runs(table).orderBy("doc_id").collect()]
    assert sorted(runs) == sorted(["Ünderway", "underway", "underway", "x" * 100000])
