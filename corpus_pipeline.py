"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last preserve the input schema. Null and empty texts have no language, so the first stage filters
them out; the other stages handle them as documented by their operators.
"""

from pyspark.sql import DataFrame, SparkSession

from lousa.llm import exact_dedup, language, mixing, near_dedup, packing
from lousa.llm.queries import (
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    read_documents,
    tokenize_documents,
)
from lousa.llm.staging import materialize

# Even a few words in a known language exceed this threshold. Text in another script scores near 0.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match none."""
    return language.keep_known_languages(
        docs, language.learn_profiles(docs), MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle overlap."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion, then shuffle the documents."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, other_weight=1)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token ids and sequence position."""
    return packing.pack(tokenize_documents(docs), SEQUENCE_LENGTH)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
