"""Predefined corpus queries, each applying one operator to a table with fixed parameters.

A query takes a Spark session and a data directory. Where its result can be expressed in plain SQL,
``sql/NAME.sql`` provides a DuckDB reference implementation that the tests compare against.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lousa.llm import (
    exact_dedup,
    html_text,
    language,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    passage_dedup,
    tokens,
)
from lousa.llm.documents import utf8
from lousa.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096

# Relative target weights for the source mix. Unlisted sources have weight 1.
SOURCE_WEIGHTS = {"src0": 4, "src1": 3, "src2": 2}

# License names whose exact matches are reported separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data directory."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with the standard tokenizer and split them into pieces.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_and_split(
        documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )


def get_reference_sql(name: str) -> str:
    """Return the reference SQL that the named query is tested against."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_documents(read_documents(spark, data_dir))
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(with_checksums, SEQUENCE_LENGTH)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over two-word shingles."""
    config = near_dedup.SimilarityConfig(shingle_words=2, percent=80)
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir), config)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving its layout."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return html_text.extract_text(pages).select("page_id", "url", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained without the 25% ``held_out`` split."""
    held_out = (
        (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
    )
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out
    )
    profiles = language.learn_profiles(documents.filter("NOT held_out"))
    predictions = language.identify_language(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarize the result per document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    cleaned = line_dedup.drop_duplicate_lines(
        documents, min_documents=10, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license notices and its exact matches of ``BASE_PHRASES``."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    scanned = licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.zeroifnull(F.array_max("notices.score")).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus to the target source weights, keeping its total text size."""
    documents = read_documents(spark, data_dir)
    return mixing.mix_sources(
        documents, SOURCE_WEIGHTS, other_weight=1, copy_column="copy"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.GraphIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is canonical."""
    duplicate_groups = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir)
    )
    return duplicate_groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the result per document."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.length(utf8("text")).cast("bigint")
    return passage_dedup.remove_duplicate_passages(documents, min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
