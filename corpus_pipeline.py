"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but
the last return documents with the columns they came with.  ``run`` writes
every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import credentials, language, lines, near_copies, packing
from skyfold.llm.queries import read, tokenizer_file
from skyfold.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its language; those without a letter go.

    Where no document has a label to learn from, all keep the one they have.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.fit(docs)
    if not model.languages:
        return lettered
    found = language.identify(lettered, model).getField("lang")
    return lettered.select(*[found.alias("lang") if c == "lang" else c for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents that hold nothing else."""
    return lines.remove_lines(docs, lines.repeated_lines(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    classes = near_copies.near_copy_classes(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return credentials.redact(docs, credentials.scan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_copies", remove_near_copies),
    ("credentials", remove_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
