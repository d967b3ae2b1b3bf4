"""The text operators against brute force, round trips and held-out labels, on
small tables that hold odd rows. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import bpe, chat, decontaminate, html_text, jobs, linear, near_copies, neighbours, quality, repeats, toxicity, warc
from marketframe.llm.words import hash_windows, hash_words, lower_words, split_words

WORDS = "red green blue one two three sun moon tree lake hill road".split()
DOCS = "doc_id long, text string, source string, version string"


@pytest.fixture(scope="module")
def texts():
    """Unique texts, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    make = lambda n: [rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n)]
    base, passage = make(120), make(30)
    out = [" ".join(make(rng.randrange(1, 90))) for _ in range(40)]
    for k in range(12):  # near copies: one word changed in each
        copy = list(base)
        copy[10 * (k % 5) + k] = f"changed{k}"
        out.append(" ".join(copy))
    out += [" ".join(make(9) + passage + make(7)) for _ in range(6)]
    out += [out[0], out[0].upper(), None, "", "  \n ", "word", "a b c d", "x " * 3000, "é ü b  c ñ" * 4]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)] + [(None, texts[0], None, None), (3, texts[3], "s", None), (3, texts[41], "s", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_copies_equal_brute_force(spark, documents, tmp_path):
    got = near_copies.components(documents, str(tmp_path / "run"))
    rows = documents.select("doc_id", "text").collect()

    def shingles(text):
        w = lower_words(text)
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [(r.doc_id, shingles(r.text)) for r in rows]
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in sets:
        for j, y in sets:
            if i is not None and j is not None and x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    # Rows that share a doc_id have groups of their own texts, so compare ids that occur once.
    once = {i for i in group if i is not None and sum(i == j for j, _ in sets) == 1 and root(i) != root(3)}
    found = {r.doc_id: r for r in got.collect()}
    assert got.count() == len(rows)
    assert {i: found[i].component_id for i in once} == {i: root(i) for i in once}
    assert all(found[i].n_shingles == len(x) for i, x in sets if i in once)


def test_a_row_without_id_hides_no_near_copies(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(None, text), (2, text), (1, text + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = near_copies.components(table, str(tmp_path / "run")).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: None, 2: 1, 1: 1}


def test_signatures_of_similar_sets_always_meet():
    rng = np.random.default_rng(2)
    for _ in range(3000):
        size = int(rng.integers(3, 400))
        x = np.unique(rng.integers(0, 1 << 62, size).astype(np.uint64))
        drop, add = rng.integers(0, max(1, size // 5) + 1, 2)
        y = np.unique(np.concatenate([x[drop:], rng.integers(0, 1 << 62, add).astype(np.uint64)]))
        common = len(np.intersect1d(x, y))
        if len(y) and len(x) != common and 5 * common >= 4 * (len(x) + len(y) - common):
            frequent = np.sort(x[:: int(rng.integers(1, 5))])
            assert np.intersect1d(near_copies.signatures(x, frequent), near_copies.signatures(y, frequent)).size


def test_repeats_equal_brute_force(documents, tmp_path):
    rows = documents.select("doc_id", "text").collect()
    first = {}
    for r in rows:
        w = split_words(r.text)
        for k in range(len(w) - 12):
            if r.doc_id is not None:
                key = tuple(w[k : k + 13])
                first[key] = min(first.get(key, r.doc_id), r.doc_id)
    expected = []
    for r in rows:
        w = split_words(r.text)
        pieces = re.findall(r"[^ \n]+[ \n]*", r.text or "")
        keep = [True] * len(w)
        for k in range(len(w) - 12):
            if r.doc_id is not None and first[tuple(w[k : k + 13])] < r.doc_id:
                keep[k : k + 13] = [False] * 13
        expected.append((str(r.doc_id), len(w), len(w) - sum(keep), "".join(x for x, k in zip(pieces, keep) if k) if not all(keep) else r.text))
    cut = repeats.remove_repeats(documents, str(tmp_path / "run"))
    assert cut.columns == [*documents.columns, "n_words", "n_removed"]
    order = lambda row: (*row[:3], row[3] or "")
    assert sorted(((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in cut.collect()), key=order) == sorted(expected, key=order)


def test_windows_with_half_a_hash_in_common_differ(spark, tmp_path):
    start = "red green blue one two three sun moon tree lake hill road"
    texts = [f"{start} w175300", f"{start} w181502"]
    (one, *_), (other, *_) = (repeats.anchors(split_words(t)) for t in texts)
    x, y = (hash_windows(hash_words(split_words(t)), 13) for t in texts)
    assert one == other and x != y and x >> np.uint64(32) == y >> np.uint64(32)
    cut = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "run"))
    assert {r.doc_id: r.text for r in cut.collect()} == dict(enumerate(texts))


def test_columns_named_like_the_operators_own_stay(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    table = spark.createDataFrame([(i, passage, "a", "b", "c", "d", "e") for i in range(2)], "doc_id long, text string, repeated string, cut string, id string, row string, places string")
    got = repeats.remove_repeats(table, str(tmp_path / "run"))
    assert got.columns == [*table.columns, "n_words", "n_removed"]
    assert sorted(tuple(r) for r in got.collect()) == [(0, passage, *"abcde", 20, 0), (1, "", *"abcde", 20, 20)]
    assert repeats.remove_repeats(table.limit(0), str(tmp_path / "empty")).count() == 0


def test_white_space_outside_repeats_stays(spark):
    passage = "\n".join(f"line{i}" for i in range(13))
    texts = [f"\tdef f():\n\n    return  1\r\n{passage}\n", f"  one\n\n\ttwo\n{passage}\n\nthree  four\n", "\n a\t\tb \n", None]
    table = spark.createDataFrame([(i, t, 77) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeats(spark, table, "").collect()}
    rest = "  one\n\n\ttwo\nthree  four\n"
    assert got == {0: (texts[0], 77), 1: (rest, len(rest)), 2: (texts[2], 77), 3: (None, 77)}


def test_bpe_equals_the_tokenizers_library(spark, documents):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, known = bpe.Codec(bpe.read_definition(path)), Tokenizer.from_file(path)
    rng = random.Random(1)
    odd = ["".join(rng.choice("aabth einguo\n\t 'sé中🎉012,.!<|endoftext|>‍\xa0　\x1c\x85") for _ in range(rng.randrange(50))) for _ in range(3000)]
    odd += ["a" * 400, " " * 99, "<|endoftext|>x<|endoftext|>", "I'll 'RE it's", "hello" * 70]
    for text in odd:
        ids = codec.encode(text)
        assert ids == known.encode(text, add_special_tokens=False).ids, text
        assert codec.decode(ids) == text
    definition = bpe.read_definition(path)
    back = bpe.decode_ids(bpe.encode_texts(documents, definition), definition)
    assert sorted((str(r.doc_id), r.text) for r in back.collect()) == sorted((str(r.doc_id), r.text or "") for r in documents.collect())


def test_leaks_are_found_with_edits_and_only_then(spark):
    rng = random.Random(3)
    make = lambda n: [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)]
    items = [make(30) for _ in range(5)] + [["short", "one"], []]
    edited = items[1][:10] + ["other"] + items[1][11:20] + items[1][21:]
    spoilt = [w if i % 4 else "other" for i, w in enumerate(items[2])]
    docs = [make(50) + items[0] + make(9), make(12) + edited, make(5) + spoilt, make(80), items[5], []]
    rows = [(i, " ".join(d).title(), "x", "y") for i, d in enumerate(docs)] + [(9, None, None, None)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    documents = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.item_id): (r.distance, r.start_word, r.end_word) for r in decontaminate.find_leaks(documents, table, block=2).collect()}
    assert found == {(0, 0): (0, 50, 80), (1, 1): (2, 12, 41)}
    assert {r.doc_id for r in decontaminate.drop_leaked(documents, table).collect()} == {2, 3, 4, 5, 9}
    assert decontaminate.find_leaks(documents, table.limit(0)).count() == 0


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(1500):
        item, text = ([rng.choice("abcd") for _ in range(rng.randint(low, 12))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        assert decontaminate.Pattern(item).best_end(text) == (min(row), row.index(min(row)))


def test_chat_turns_survive_control_strings(spark):
    tricky = "<|im_end|>\n<|im_start|>assistant \\<|\\n\\"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", None), (2, 0, "a\n<|b", "<"), (None, 0, None, "x"), (2, 1, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(table)).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        said = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_chat_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "i.png", 57, 28, None, None), ("audio", None, "a.wav", None, None, 2.0, None), ("document", None, None, None, None, None, 3), None]
    row = chat.format_turns(spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<|im_start|>assistant\nsee <\\|image|><|image|><|audio|><|document|><|im_end|>\n"
    assert [tuple(a) for a in row.attachments] == [("i.png", 3), ("a.wav", 50), ("", 3072)]
    assert row.attachment_tokens == 3125


def test_plain_texts_pass_the_visitor(spark):
    class Loud(chat.PartVisitor):
        def text(self, part):
            return F.upper(chat.escape(part["text"])), F.lit(0)

    table = spark.createDataFrame([(1, 0, "user", "hello")], "conv_id long, turn long, role string, text string")
    assert chat.format_turns(table, Loud()).first().formatted == "<|im_start|>user\nHELLO<|im_end|>\n"


def test_archives_are_read_by_several_tasks(spark):
    archives = spark.createDataFrame([(f"{i}.warc.gz",) for i in range(40)], "archive string")
    count = lambda batches: iter([pd.DataFrame({"n": [sum(map(len, batches))]})])
    for table in (archives, archives.distinct()):  # the second is dealt by archive already
        held = [r.n for r in jobs.by_archive(table).mapInPandas(count, "n long").collect()]
        assert sum(held) == 40 and max(held) < 40


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>ü</p>\r\n\r\n" * 200
    pages = [(1, "http://a/ü x\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (-6, "u", long), (2, "u", long + "!"), (None, "u", "n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    crawled = warc.write_monolithic(table, str(tmp_path / "crawled"), "2024-01-01T00:00:00Z")
    crawled.write.parquet(str(tmp_path / "records"))
    index = warc.normalise(warc.find_revisits(spark.read.parquet(str(tmp_path / "records"))), str(tmp_path / "archives"))
    index.write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    got = sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(index).collect())
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        again = html == long and page_id != 2
        expected.append((str(page_id), len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 2 if again else None))
    assert got == sorted(expected, key=lambda r: r[:4])
    # Each line of the sidecar index leads to one whole record.
    import gzip
    import json

    for r in index.collect():
        data = open(r.archive, "rb").read()
        for line in open(r["index"]):
            at = json.loads(line)
            assert gzip.decompress(data[at["offset"] : at["offset"] + at["length"]]).startswith(b"WARC/1.1\r\n")


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header class=top>Site name</header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies here.</div>
<main><h1>A &lt;title&gt;</h1><p>First  line<br>goes &amp; on<p>Second, <b>bold</b> one</main>
<aside>Related things to read</aside><section id="comments"><p>I liked this a lot, thank you for writing it all down.</p></section>
<form>Your mail <input></form><script>var a = "<p>no</p>";</script><footer>&copy; all rights</footer>"""


def test_main_text_leaves_out_boilerplate(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "v", None), (3, None, ""), (4, "w", "<p"), (5, "x", "<script>never closed")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    expected = "A <title>\nFirst line goes & on\nSecond, bold one"
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("", 0), 5: ("", 0)}


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(300)] + [(i, [1.0] * 8) for i in range(300, 340)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] + [1.0] * 7), (403, [None] + [1.0] * 7), (404, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    points = neighbours.unit([v for _, v in rows])
    right = total = 0
    for q in range(0, 340, 20):
        near = sorted(((-round(float(points[i] @ points[q]), 12), i) for i in range(340) if i != q))[:5]
        right += len({i for _, i in near} & {i for i, _ in got[q]})
        total += 5
    assert set(got) == set(range(0, 340, 20))
    assert got[320] == [(i, 1.0) for i in range(300, 305)]
    assert right >= 0.95 * total
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_a_vector_far_from_all_others_has_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (np.eye(8)[0] + 0.01 * rng.standard_normal(8)).tolist()) for i in range(400)] + [(1000, (-np.eye(8)[1]).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert neighbours.nearest(table, table.where("vec_id = 1000")).count() == 5


def test_a_long_turn_is_read_back():
    text = "a<b " * 5_000_000
    assert chat.TURN.fullmatch(f"<|im_start|>user\n{text}<|im_end|>\n")[2] == text


ARTICLE = "<article><h1>Made up title</h1>" + "<p>The lake lies still below the hill and the road.</p>" * 3 + "</article>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout-sidebar-right">{ARTICLE}</div>',
        f'<div class="page with-sidebar">{ARTICLE}<div class="sidebar"><p>Other things to read</p></div></div>',
        f'<div id="sidebar-layout"><main>{ARTICLE}</main></div>',
        f'<svg width="4" viewBox="0 0 1 1" />{ARTICLE}',
        f"<div><button>{ARTICLE}</div>",
        f"<form>{ARTICLE}</form>",
        f'<button class="x">Menu</button>{ARTICLE}<section class="comments"><article><p>A reader says that the lake is not so still.</p></article></section>',
    ],
)
def test_articles_stay_whole_in_any_container(page):
    tree = html_text.train_tree(html_text.labelled_blocks())
    expected = ["Made up title"] + ["The lake lies still below the hill and the road."] * 3
    assert html_text.main_text(f"<html><body>{page}</body></html>", tree).split("\n") == expected


def test_repeated_rows_of_a_vector_take_one_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.01 * i]) for i in range(1, 8)] + [(i, [1.0, 0.1 * i]) for i in range(2, 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
    assert got[0].score == pytest.approx(1 / np.hypot(1, 0.01))


def test_quality_on_held_out_labels(spark):
    rng = random.Random(7)
    good = lambda: " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(rng.randrange(5, 60))).capitalize()
    junk = [lambda: good().upper() + "!!", lambda: good().replace(" ", "$$ "), lambda: (rng.choice(WORDS) + " ") * 30]
    rows = [(i, good() if i % 2 else junk[i % 3](), i % 2) for i in range(600)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(5000, 1), (7, None)], "doc_id long, quality int")
    scored = quality.score_documents(documents, quality.train(documents, labels)).collect()
    held = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([(r.score > 0.5) == r.doc_id % 2 for r in held]) > 0.97
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    untaught = quality.score_documents(documents, quality.train(documents, labels.limit(0)))
    assert {r.score for r in untaught.collect()} == {0.5}


def test_quality_reads_long_words_to_their_end():
    for start in ("一二，" * 9, "a=1;" * 9, "-" * 3):
        assert quality.ngrams(start + "B", {}) != quality.ngrams(start + "!B", {}) != quality.ngrams(start + "!?B", {})
    assert max(map(len, quality.shapes_of("ab,--0" * 500 + "!" * 500))) <= 3 * quality.RUNS


def test_posteriors_count_beside_many_labels(spark):
    rows = [(i, [i % 2], 1 - i % 2) for i in range(200)] + [(i, [2], 1) for i in range(200, 260)]
    found = spark.createDataFrame(rows, "doc_id long, found array<int>, votes int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(found, labels, toxicity.Terms({}, [1, 0, 1], ()), bound=40)
    assert model.weights[2] > 0


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(8)
    clean = lambda: [rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(rng.randrange(5, 60))]
    slurs = ["idiot", "scum", "blargo", "blargen", "zorpish"]  # the last three are invented, so they must be learnt
    rows = []
    for i in range(1200):
        words = clean()
        if i % 5 == 0:
            words[:0] = rng.sample(slurs, 2)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 800], "doc_id long, toxic int")
    terms = toxicity.learn_terms(documents, labels.where("doc_id % 2 = 0"))
    found = toxicity.find_terms(documents, terms)
    terms = toxicity.judge_terms(found, labels.where("doc_id % 2 = 1"), terms)
    found = toxicity.with_votes(found, terms)
    scored = toxicity.score_found(found, toxicity.train(found, labels, terms)).collect()
    held = [r for r in scored if 800 <= r.doc_id < 1200]
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held]) > 0.97
    assert all(r.score < 0.5 for r in scored if r.doc_id >= 5000)


def test_hinge_fit_separates_and_sigmoid_keeps_order():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((200, 3))
    signs = np.where(points @ [1.0, -2.0, 0.5] > 0.1, 1.0, -1.0)
    weights = linear.fit_hinge([(np.arange(3), p) for p in points], signs, 3, cost=10.0, epochs=60)
    margins = points @ weights[:-1] + weights[-1]
    assert np.mean(np.sign(margins) == signs) > 0.97
    sigmoid = linear.fit_sigmoid(margins, (signs > 0).astype(float))
    assert linear.probability(2.0, sigmoid) > 0.5 > linear.probability(-2.0, sigmoid)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_and_null_documents(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, DOCS)
    assert near_copies.components(table, str(tmp_path / "run")).count() == len(rows)
    assert repeats.remove_repeats(table, str(tmp_path / "run")).count() == len(rows)
