"""Test the predefined corpus queries and the pipeline on edge-case rows and empty tables."""

import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lousa.llm import queries
from lousa.llm.staging import staging, materialize
from lousa.sources.tables import table_path
from tests.llm import corpus
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.failures import with_each_task_failing_once

COLUMNS = {
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.near_copy_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.boilerplate_removal: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.license_mentions: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    queries.source_mix: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,"
    "copy:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.exact_copy_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    queries.repeated_passage_removal: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,"
    "n_spans:bigint,kept_sha256:string",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids:binary,"
    "sequence_id:bigint,offset:bigint",
}


@pytest.fixture(scope="module")
def empty_dir(small_data_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "embeddings"):
        schema = pq.read_schema(table_path(small_data_dir, name))
        pq.write_table(schema.empty_table(), table_path(data_dir, name))
    return data_dir


@pytest.fixture(scope="module")
def mixed_dir(small_data_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("mixed"))
    edge_cases = [
        dict(zip(corpus.SCHEMA.names, row)) for row in corpus.make_edge_case_rows()
    ]
    docs = pa.Table.from_pylist(
        read_stored_rows(small_data_dir, "documents") + edge_cases, corpus.SCHEMA
    )
    pq.write_table(docs, table_path(data_dir, "documents"))
    return data_dir


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.schema.simpleString() == f"struct<{COLUMNS[query]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.boilerplate_removal, queries.exact_copy_groups]
)
def test_query_matches_reference_sql(spark, mixed_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(mixed_dir, 'documents')}'"
        )
        expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    assert_same_rows(query(spark, mixed_dir), expected)


def test_base_mentions_include_all_exact_phrase_matches(spark, mixed_dir):
    phrases = dict(zip(["mit", "apache", "gpl"], map(str.split, queries.BASE_PHRASES)))
    expected = []
    for row in read_stored_rows(mixed_dir, "documents"):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(row["text"])
        )
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((row["doc_id"], len(words), len(matches), *bounds, labels))
    assert any(row[2] for row in expected)
    assert_same_rows(
        queries.license_mentions(spark, mixed_dir).drop("labels", "score"), expected
    )


def test_passage_removal_threshold_is_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    # Synthetic texts: 57 words in 399 bytes, and a single word in 400 bytes.
    short = f"{corpus.generate_text(0, 57)}."
    long = "é" * 200
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]", None]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, table_path(str(tmp_path), "documents"))
    expected = [
        (0, 401, 0, 0, texts[0]),
        (1, 401, 0, 0, texts[1]),
        (2, 402, 400, 1, "<>"),
        (3, 402, 400, 1, "[]"),
        (4, 0, 0, 0, ""),
    ]
    assert_same_rows(
        queries.repeated_passage_removal(spark, str(tmp_path)),
        [
            (*counts, sha256(retained_text.encode()).hexdigest())
            for *counts, retained_text in expected
        ],
    )


def test_each_pipeline_stage_transforms_its_input(spark, mixed_dir):
    docs = queries.read_documents(spark, mixed_dir)
    results = [docs.collect()]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == corpus.SCHEMA.names
        docs = materialize(stage(spark, docs, mixed_dir), name)
        results.append(docs.collect())
    raw, lang_filtered, exact_deduped, near_deduped, mixed, pieces = results

    assert (
        set(raw)
        > set(lang_filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )
    assert {row for row in raw if row.lang} <= set(lang_filtered) and all(
        row.text for row in lang_filtered
    )
    assert len(exact_deduped) == len(
        {corpus.ascii_lower(row.text) for row in lang_filtered}
    )
    assert len(mixed) > len(set(mixed))
    first_piece_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_staged_tables_tolerate_task_failures_and_are_cleaned_up(spark):
    with staging(spark, "test") as stage:
        staged = stage(with_each_task_failing_once(spark.range(100)))
        assert_same_rows(staged, spark.range(100))
        files = [Path(file.removeprefix("file:")) for file in staged.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
