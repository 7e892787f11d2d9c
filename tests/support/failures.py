"""Fault injection helpers that simulate job and task failures."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lousa.sources.folders import Folder


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stopped_before_commit_of(table: str) -> AbstractContextManager:
    """Fail the enclosed job after it writes data to ``table`` but before it commits."""
    return _simulate_failure_at(table, commits=False)


def stopped_after_commit_of(table: str) -> AbstractContextManager:
    """Fail the enclosed job immediately after it commits a write to ``table``."""
    return _simulate_failure_at(table, commits=True)


def with_failing_rows(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when any row is evaluated."""
    return df.filter("raise_error('this row cannot be computed') IS NULL")


def with_each_task_failing_once(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each final-stage task once after its work to force a retry."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def _simulate_failure_at(table: str, commits: bool) -> Iterator[None]:
    original_write_text = Folder.write_text

    def patched_write_text(folder: Folder, name: str, text: str) -> None:
        is_target_table = folder.path.endswith(f"/{table}")
        if commits or not is_target_table:
            original_write_text(folder, name, text)
        if is_target_table:
            raise SimulatedJobFailure(f"stopped at {table}")

    with (
        patch.object(Folder, "write_text", patched_write_text),
        pytest.raises(Exception, match=f"stopped at {table}"),
    ):
        yield
