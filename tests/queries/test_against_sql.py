"""Compare each query that has a SQL equivalent against the result of that SQL in DuckDB."""

import re

import pytest

from lousa.queries import get_equivalent_sql, has_equivalent_sql
from lousa.queries.catalog import QUERIES
from tests.support.compare import assert_matches_sql

UNSCALABLE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.mark.parametrize("name", [name for name in QUERIES if has_equivalent_sql(name)])
def test_query_matches_equivalent_sql(spark, data_dir, name, capsys, monkeypatch):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    # Checkpoints and intermediate writes are planned separately from the result, so print those plans too.
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or write(df))
    )

    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, get_equivalent_sql(name))
    result.explain()
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, capsys.readouterr().out)
