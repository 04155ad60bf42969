"""Preparation of a text corpus in stages: language, boilerplate, near duplicates, benchmark leaks, pieces.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
it as Parquet and gives what it reads back to the next stage. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontaminate import find_benchmark_passages
from encore.llm.jaccard_join import similar_text_components
from encore.llm.language import identify_language, train_language_model
from encore.llm.piece_transducer import encode_pieces
from encore.llm.queries import tokenizer_file
from encore.llm.site_lines import drop_repeated_lines
from encore.runtime import pin


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that no language model accepts: without letters, or unlike any language's texts.

    Where no document names its language, there is nothing to judge by and all stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    judged = identify_language(docs, model, F.struct(*docs.columns).alias("document"))
    return judged.where("not rejected").select("document.*")


def drop_site_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that a source repeats on many documents; a document stays even if little is left."""
    cut = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = similar_text_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    leaks = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids of all documents' pieces, with the other columns but the text."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), *(c for c in docs.columns if c != "text"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_site_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, root))
    return docs
