"""Jobs over the stored corpus tables; each takes ``(spark, base_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import backoff, curves, language, lines, packing, ranked_search, transducer, vectors
from skyfold.llm.benchmark_passages import benchmark_passages
from skyfold.llm.credentials import scan
from skyfold.llm.embedding_copies import embedding_copies as copies_among
from skyfold.llm.near_copies import near_copy_classes
from skyfold.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table with the columns it has."""
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Contents of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: one part of ``parts`` by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, base_dir, "documents"), tokenizer_file())


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near copies of every document; the smallest id of a class is the one to keep."""
    classes = near_copy_classes(read(spark, base_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in the texts of all documents."""
    return scan(read(spark, base_dir, "documents"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between similar lines of all documents; of lines with the same words the first stands for all."""
    return lines.line_links(read(spark, base_dir, "documents"))


def embedding_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return copies_among(read(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = vectors.usable(read(spark, base_dir, "embeddings"))
    return curves.search(rows.where("vec_id % 50 = 0"), rows, 5)


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return transducer.encode_documents(read(spark, base_dir, "documents"), transducer.compile_model(path))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a backoff model learnt from six sevenths of them."""
    docs = read(spark, base_dir, "documents").withColumn("learn", ~held_out(7))
    scores = backoff.score_texts(docs)
    return scores.select("doc_id", held_out(7).alias("held_out"), *scores.columns[1:])


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and a digest of those items."""
    found = benchmark_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p.end - p.start)
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
