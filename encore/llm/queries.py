"""The operators over the text tables of a folder, with production settings.

Each function takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns the operator's result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.decontaminate import find_benchmark_passages
from encore.llm.jaccard_join import similar_text_components
from encore.llm.language import identify_language, train_language_model
from encore.llm.lexical_search import build_index, search_index
from encore.llm.neighbours import nearest_neighbours
from encore.llm.piece_transducer import encode_pieces
from encore.llm.repeated_spans import digest, remove_repeated_spans
from encore.llm.site_lines import drop_repeated_lines
from encore.llm.site_style import extract_main_text
from encore.llm.token_alignment import align_tokens, count_links
from encore.llm.token_archive import read_token_archive, token_checksums, write_token_archive
from encore.llm.token_counts import token_count
from encore.llm.toxicity import score_toxicity, train_toxicity_model
from encore.runtime import scratch_path

#: Tokens that the context of a model has room for.
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archived_token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token archive, read it back, and give each one's place, length and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_archive(_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_checksums(read_token_archive(spark, path))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = _fold(3) == 1
    model = train_toxicity_model(docs, _table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model, "doc_id", held_out.alias("held_out"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(_table(spark, root, "pages"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents; a quarter of them is held out of training."""
    docs = _table(spark, root, "documents")
    held_out = _fold(4) == 2
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs, model, "doc_id", held_out.alias("held_out"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with these items."""
    return find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_site_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return drop_repeated_lines(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by the similarity of their five-word shingles."""
    return similar_text_components(_table(spark, root, "documents"), 75, 5)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of all documents, and whether decoding gives the text again."""
    return encode_pieces(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Digest of what is left of all documents without passages of 200 bytes that occur elsewhere too."""
    return digest(remove_repeated_spans(_table(spark, root, "documents"), 200))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of all documents in SentencePiece tokens, and which of them don't fit a model's context."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    counts = _table(spark, root, "documents").select(
        "doc_id", size.alias("n_bytes"), token_count("text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of the byte-level tokens of all documents with their SentencePiece tokens, and how usual it is."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    counted = count_links(align_tokens(_table(spark, root, "documents"), *files, digest=True))
    return counted.withColumnRenamed("groups", "groups_sha256")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return search_index(build_index(_table(spark, root, "documents")), _table(spark, root, "benchmark"), 20)
