"""Turns a table of documents into token ids for training a language model.

``STAGES`` names the steps in order. Each takes the session, what the step
before it kept and the folder of the stored tables; ``run`` applies them all,
storing every result, so a failure never repeats the steps before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, decontaminate, near_copies, quality, repeats
from marketframe.llm.jobs import stored, tokenizer_definition
from marketframe.session import run_folder
from marketframe.sources.tables import read_table

#: Documents with a lower quality score are rejected.
ACCEPTED = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. It learns from the
    labelled documents that are still there."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_documents(docs, model, "_quality").where(F.col("_quality") >= ACCEPTED).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that of the smallest
    doc_id, and one of several equal rows. Rows without doc_id all stay."""
    groups = near_copies.components(docs, run_folder(spark, "keep_one_copy"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    same = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("text"))
    return left.withColumn("_same", same).dropDuplicates(["doc_id", "_same"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has already."""
    cut = repeats.remove_repeats(docs, run_folder(spark, "cut_repeats"))
    if "n_chars" in docs.columns:
        left = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, left).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, ``ids`` and ``n_tokens`` of each document that is left."""
    return bpe.encode_texts(docs, tokenizer_definition()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaked),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, root = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{root}/{number}")
    return docs
