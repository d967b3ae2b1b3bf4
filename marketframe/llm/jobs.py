"""The operators applied to the stored tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, decontaminate, html_text, mixture, near_copies, neighbours, quality, ranking, repeats, toxicity, warc
from marketframe.session import run_folder
from marketframe.sources.tables import read_table

#: Given to archived pages, whose table has no fetch times.
CAPTURE_DATE = "2024-01-01T00:00:00Z"
#: Documents are called good or toxic from this score on.
CERTAIN = 0.7


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to the shared ``folder`` and read back, so that nothing
    before it runs again."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def judged(scored: DataFrame, parts: int, part: int) -> DataFrame:
    return scored.select("doc_id", held_out(parts, part).alias("held_out"), "score", (F.col("score") >= CERTAIN).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from three labels in four."""
    documents = read_table(spark, folder, "documents")
    model = quality.train(documents, read_table(spark, folder, "labels").where(~held_out(4, 2)))
    return judged(quality.score_documents(documents, model), 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from two labels in three."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(3, 1))
    first_half = F.xxhash64("doc_id") % 2 == 0
    terms = toxicity.learn_terms(documents, labels.where(first_half))
    root = run_folder(spark, "document_toxicity")
    found = stored(toxicity.find_terms(documents, terms), f"{root}/found")
    terms = toxicity.judge_terms(found, labels.where(~first_half), terms)
    found = stored(toxicity.with_votes(found, terms), f"{root}/votes")
    model = toxicity.train(found, labels, terms)
    return judged(toxicity.score_found(found, model), 3, 1)


def tokenizer_definition() -> str:
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(read_table(spark, folder, "documents"), tokenizer_definition())


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the words that match."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and group of near copies."""
    return near_copies.components(read_table(spark, folder, "documents"), run_folder(spark, "near_copy_groups"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one has, and a digest of the rest,
    its words joined by one space."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), run_folder(spark, "unrepeated_documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def by_archive(archives: DataFrame) -> DataFrame:
    """``archives`` dealt to a fixed number of tasks. Without a number Spark merges
    so small a table into one task, which then reads every archive. It would also
    leave out a repartition by the plain column after a join on it, hence the hash."""
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("archive"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, normalises the archives and reads them back."""
    root = run_folder(spark, "archived_pages")
    pages = read_table(spark, folder, "pages")
    crawled = stored(warc.write_monolithic(pages, f"{root}/crawled", CAPTURE_DATE), f"{root}/records")
    archives = stored(warc.normalise(by_archive(warc.find_revisits(crawled)), f"{root}/archives"), f"{root}/index")
    return warc.read_archives(by_archive(archives))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    mixed = mixture.mix(read_table(spark, folder, "documents"), run_folder(spark, "mixed_documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
