"""Groups spelling variants of words under their frequent form.

Words are near if one inserted, deleted or replaced code point turns one into the
other. Near words are found by pivotal grams. Each word ranks its bigrams from rare to
frequent; the first three are its prefix, and of these, dynamic programming picks the two
rarest that don't overlap: the pivots. One edit spoils at most one pivot. So of two near
words, one has a pivot that stands unharmed in the prefix of the other.

The edit then lies before or after that pivot, which limits positions: for each place
of the edit, in steps of a few letters, all text outside it is equal. Pivots are joined
with prefixes on that text, so few other words are compared, however frequent the
bigram is.

Null and empty texts have no words, and repeated rows count again, with or without
doc_id. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters, and the fewest code points and occurrences of a word.
LETTERS, MIN_LENGTH, MIN_COUNT = "A-Za-zÀ-ÿ", 7, 2
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A form is at least this many times as frequent as its variant.
RATIO = 10
#: Code points in which the place of an edit is assumed at a time.
STEP = 2


def letter_runs(documents: DataFrame) -> DataFrame:
    """doc_id and ``word`` for each run of letters in every whole text, with A-Z in
    lower case. Runs too short for a word are left out."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{MIN_LENGTH},}}"), F.lit(0)))
    return documents.select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", UPPER, UPPER.lower()).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """word and n, its occurrences, of all words long and frequent enough."""
    return words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)


def pivotal_grams(word: str, frequency: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Where the prefix grams of ``word`` begin, and where its two pivots do."""
    ranked = sorted((frequency[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    prefix = sorted((i, f) for f, gram, i in ranked if (f, gram) <= ranked[2][:2])  # with all that tie with the third
    best, single, waiting = None, None, []
    for i, f in prefix:
        while waiting and waiting[0][1] <= i - 2:  # the cheapest gram that ends before this one
            single = min(single or waiting[0], waiting[0])
            waiting.pop(0)
        if single and (best is None or single[0] + f < best[0]):
            best = single[0] + f, (single[1], i)
        waiting.append((f, i))
    return [i for i, _ in prefix], best[1]


def around_edit(text: str) -> Iterator[tuple[str, str, str]]:
    """What ``text`` and any near text both start and end with, for each place of
    the edit, in steps of ``STEP``. The place comes first, with the shorter text's length."""
    for short in {len(text), max(0, len(text) - 1)}:
        for at in range(0, max(short, 1), STEP):
            yield f"{short},{at}", text[:at], text[len(text) - max(0, short - at - STEP) :]


def equal_parts(word: str, at: int) -> Iterator[str]:
    """All that a near word may have in common with ``word``, if the gram at ``at``
    stands in both and the edit lies before or after it."""
    for place, start, end in around_edit(word[:at]):
        yield f"<{place} {start} {end}{word[at:]}"
    for place, start, end in around_edit(word[at + 2 :]):
        yield f">{place} {word[:at + 2]}{start} {end}"


def near_words(counted: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word`` and ``near``."""
    grams = F.explode(F.expr("array_distinct(transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2)))"))
    # The alphabet has 90 letters, so there are at most 8,100 grams.
    frequency = {r["gram"]: r["count"] for r in counted.select(grams.alias("gram")).groupBy("gram").count().collect()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                prefix, pivots = pivotal_grams(word, frequency)
                keys = {at: set(equal_parts(word, at)) for at in prefix}
                chosen = set().union(*(keys[at] for at in pivots))
                rows += [(key, word, key in chosen) for key in set().union(*keys.values())]
            keys, words, pivotal = zip(*rows) if rows else ((), (), ())
            hashes = pd.util.hash_array(pd.Series(keys, dtype=object).to_numpy(), categorize=False).view("int64")
            yield pd.DataFrame({"key": hashes, "word": words, "pivotal": pivotal})

    # The few words are dealt to all tasks, as their keys take longer than reading them.
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = counted.select("word").repartition(tasks, "word").mapInPandas(run, "key long, word string, pivotal boolean")
    # Both sides are the same rows, so they are made and shuffled once. That holds as long
    # as no condition is on one side alone; hence the single one on both. It takes a
    # pivot with each other row, and two pivots once.
    one, other = keyed.alias("one"), keyed.alias("other")
    once = ~F.col("other.pivotal") | (F.col("one.word") < F.col("other.word"))
    close = F.when(F.col("one.pivotal") & once, F.levenshtein("one.word", "other.word", 1) == 1)
    pair = one.join(other, (F.col("one.key") == F.col("other.key")) & close).select(
        F.least("one.word", "other.word").alias("low"), F.greatest("one.word", "other.word").alias("high")
    )
    ways = F.array(F.struct(F.col("low").alias("word"), F.col("high").alias("near")), F.struct(F.col("high").alias("word"), F.col("low").alias("near")))
    return pair.distinct().select(F.inline(ways))


def spelling_variants(words: DataFrame, folder: str) -> DataFrame:
    """Each word with its ``form``, the most frequent near word if that is ``RATIO`` times as
    frequent; ``root``, where following forms ends; ``n``, ``n_near``, the number of
    near words, and ``form_n``. ``words`` has a row per occurrence. The counts and
    forms are written to the shared ``folder``."""
    spark = words.sparkSession
    count_words(words).write.parquet(f"{folder}/counts")
    counted = spark.read.schema("word string, n long").parquet(f"{folder}/counts")
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The most frequent near word, the smallest of several: its negated count comes first.
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    joined = counted.join(best, "word", "left").withColumn("form_n", -F.col("best.rank"))
    fits = F.col("form_n") >= RATIO * F.col("n")
    formed = joined.select("word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("form_n")).alias("form_n"))
    formed.write.parquet(f"{folder}/forms")
    forms = spark.read.schema(formed.schema).parquet(f"{folder}/forms")
    # Counts grow tenfold with each form, so a chain of a 64-bit count has under 19
    # links, and five doublings of the distance reach its end.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for doubling in range(5):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        steps.write.parquet(f"{folder}/roots-{doubling}")
        steps = spark.read.schema("word string, root string").parquet(f"{folder}/roots-{doubling}")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
