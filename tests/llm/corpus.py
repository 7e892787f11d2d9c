"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "X",
    "É ÉCOLE",
    "é école",
    "12345 !?",
    "tab\x0bvertical\x0cfeed \x1c separator \x85 next\xa0line",
    "zero \x00 byte \x00",
    "日本語のテキスト 😀 é ΟΔΟΣ İstanbul",
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row digest text_hash group_size winner node group lines dropped n_lines guess
    score Lang_Pred scan notices identity rate copy position run piece_no sequence_id offset shard
    found cut kept spans""".split() + [
    "dotted.name"
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random words that are unlikely to overlap with those of other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows, n_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        n_partitions
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with edge-case and very long texts, null IDs, a duplicate and an ID collision."""
    duplicate_row = (first_id - 1, generate_text(-1, 90))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, generate_text(-2, 40_000)),
        (first_id - 3, generate_text(-3, 70)),
        (first_id - 3, generate_text(-4, 70)),
        (None, generate_text(-5, 70)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_preserves_columns(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and only ``overwritten`` conflicting columns changed."""
    table = result_df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in CONFLICTING_COLUMNS:
        assert name.lower() in overwritten or set(table[name].to_pylist()) == {name}


def ascii_lower(text: str | None) -> str:
    return "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
