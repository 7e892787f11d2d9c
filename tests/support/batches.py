"""Helpers to build large downloads and check the size of Arrow batches sent to Python workers."""

from collections.abc import Iterator
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession

from lousa.census import CENSUS_MEMBER
from tests.support.builders import make_download, table, make_zip

N_DOWNLOADS = 100
MAX_BATCH_BYTES = 3 * 1024 * 1024


def make_large_downloads(spark: SparkSession) -> DataFrame:
    """Build valid synthetic downloads, each with one census record and 200 kB of random bytes."""
    census_csv = b"CO_ENTIDADE;CO_MUNICIPIO;TP_DEPENDENCIA;QT_ALUNOS\n1;7;3;10"
    padding = Random(0).randbytes(200_000)
    content = make_zip(
        {CENSUS_MEMBER.format(year=2025): census_csv, "scan.pdf": padding}
    )
    rows = (
        make_download(n, b"", url=f"https://example.org/{n}.zip", content=content)
        for n in range(N_DOWNLOADS)
    )
    return table(spark, "census_archives", rows).coalesce(1)


@contextmanager
def only_small_batches(spark: SparkSession) -> Iterator[None]:
    """Assert that ``mapInArrow`` receives batches in this context, all within ``MAX_BATCH_BYTES``."""
    n_small, n_large = (spark.sparkContext.accumulator(0) for _ in range(2))
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def track_batch_size(batch):
        (n_large if batch.nbytes > MAX_BATCH_BYTES else n_small).add(1)
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", patched_map_in_arrow)
        yield
    assert n_large.value == 0 < n_small.value
