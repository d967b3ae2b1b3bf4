"""The text jobs and the pipeline over a folder of stored tables, against plain
Python. All texts are made up for the tests."""

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketframe.llm import decontaminate, jobs

WORDS = "red green blue one two three sun moon tree lake hill road".split()
INSULTS = "zorpish blargo fleeb grunkish snarvel".split()
COPIES, PASSAGES, LEAKS = (range(2000, 2004), range(3000, 3003), range(4000, 4003))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(11)
    return {i: [f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(20)] for i in range(6)}


@pytest.fixture(scope="module")
def texts(items):
    """Below 600, odd ids have good texts and even ones junk with invented insults; then
    there are copies of one text, texts that share a passage, and texts with a benchmark item."""
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choices(WORDS, k=3)) + rng.choice(["", "", ",", "."]) + rng.choice(["", " a", " of"]) for _ in range(n)]
    good = lambda: " ".join(words(rng.randrange(20, 60))).capitalize()
    out = {i: good() if i % 2 else f"{good()} {' '.join(rng.sample(INSULTS, 3))}".upper().replace(" ", "$$ ") for i in range(600)}
    base, passage = " ".join(words(90)), " ".join(words(30))
    out |= {i: f"{base} {WORDS[i % 4]}" for i in COPIES}
    out |= {i: f"{good()} {passage}" for i in PASSAGES}
    edited = items[1][:5] + ["other"] + items[1][6:]
    spoilt = [w if n % 3 else "other" for n, w in enumerate(items[2])]
    out |= {i: f"{good()} {' '.join(leak)} {good()}" for i, leak in zip(LEAKS, (items[0], edited, spoilt))}
    return out | {9000: None, 9001: "", 9002: "One"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, items, texts):
    root = tmp_path_factory.mktemp("tables")
    columns = "doc_id long, text string, score string, n_chars int"
    spark.createDataFrame([(i, t, "own", len(t or "")) for i, t in texts.items()], columns).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


@pytest.mark.parametrize("job,parts,part,liked", [(jobs.document_quality, 4, 2, 1), (jobs.document_toxicity, 3, 1, 0)])
def test_scores_tell_what_was_held_out(spark, folder, texts, job, parts, part, liked):
    rows = job(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % parts == part)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    unseen = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum((r.score > 0.5) == (r.doc_id % 2 == liked) for r in unseen) > 0.95 * len(unseen)


def test_token_digests_equal_the_tokenizers_library(spark, folder, texts):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in jobs.encode_documents(spark, folder).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(known.decode(ids, skip_special_tokens=False))


def test_digests_of_unrepeated_words(spark, folder, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    windows = lambda i: [tuple(words[i][k : k + 13]) for k in range(len(words[i]) - 12)]
    seen, expected = set(), {}
    for i in sorted(texts):
        gone = {n for k, w in enumerate(windows(i)) if w in seen for n in range(k, k + 13)}
        seen.update(windows(i))
        kept = " ".join(w for n, w in enumerate(words[i]) if n not in gone)
        expected[i] = (len(words[i]), len(gone), sha256(kept.encode()).hexdigest())
    got = jobs.unrepeated_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
    assert any(removed for _, removed, _ in expected.values())


def least_edits(item, text):
    """Fewest word edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_leaks_equal_comparing_every_item_with_every_text(spark, folder, items, texts):
    expected = {}
    for i, text in texts.items():
        for n, item in items.items():
            edits = least_edits(item, decontaminate.words(text))
            if edits <= len(item) // 10:
                expected[i, n] = edits
    assert {(r.doc_id, r.item_id): r.distance for r in jobs.leaked_items(spark, folder).collect()} == expected
    assert expected == {(LEAKS[0], 0): 0, (LEAKS[1], 1): 1}


def test_pipeline_keeps_clean_documents_only(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and {r.score for r in good.collect()} == {"own"}
    assert len([i for i in kept if i < 600 and i % 2]) > 290 and len([i for i in kept if i < 600 and not i % 2]) < 10
    single = {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, folder).collect()}
    assert set(texts) - single == set(COPIES[1:])
    ends = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in ends}
    assert ids <= kept and not ids & {*COPIES[1:], *LEAKS[:2]} and ids >= kept & ({*range(600), COPIES[0], *PASSAGES, LEAKS[2]})
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in ends:
        assert r.n_tokens == len(r.ids)
        if r.doc_id < 600:
            assert known.decode(r.ids, skip_special_tokens=False) == texts[r.doc_id]
