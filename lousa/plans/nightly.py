"""Nightly extract, load and transform (ELT) pipeline, scheduled after each UTC day."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.functions.numbers import sum_or_zero
from lousa.functions.times import ONE_DAY, utc_timestamp
from lousa.operators.records import get_current_records
from lousa.plans.archive_load import ArchiveLoader
from lousa.plans.models import build_models
from lousa.session import collect_metadata, create_metadata_df
from lousa.sources import fetch, jdbc
from lousa.sources.archives import DOWNLOAD_ORDER
from lousa.sources.dictionary import Dictionary
from lousa.sources.warehouse import Warehouse


def fetch_and_run_day(
    day: date,
    urls: DataFrame,
    dictionary: Dictionary,
    models: str | DataFrame,
    other_sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    target: jdbc.Database | None = None,
    fetch_all: Callable[[DataFrame, Warehouse], DataFrame] = fetch.fetch,
) -> DataFrame:
    """Fetch every URL, then process the downloaded files as in ``run_day``.

    ``urls`` has one row per ``url``, with its ``census_year``. A valid response replaces the
    URL's records; any other response leaves them unchanged. If the publisher lists which version
    each URL serves, include its ``archive_id`` and ``fetched_at`` to load each version once, in
    order. Otherwise, a response is loaded whenever its archive member has changed.

    Returns the ``run_outcomes`` table after overwriting the partition for ``day``. The partition
    has one row per ``kind`` (``url`` or ``model``) and ``name``, with a ``succeeded`` flag, the
    ``n_rows`` stored after the run and, for URLs, the current records' enrolment as ``n_enrolled``.
    """
    manifest = fetch_all(urls, warehouse).join(urls.select("url", "census_year"), "url")
    downloads = fetch.manifest_to_downloads(manifest, F.col("census_year"))
    has_versions = set(DOWNLOAD_ORDER) <= set(urls.columns)
    if has_versions:
        versions = urls.select("url", F.struct(*DOWNLOAD_ORDER).alias("edition"))
        downloads = downloads.join(versions, "url").withColumns(
            {
                name: F.expr(f"nvl2(path, edition.{name}, {name})")
                for name in DOWNLOAD_ORDER
            }
        )
    loader = _load_archives(
        day, downloads, dictionary, warehouse, skips_copies=not has_versions
    )
    model_results = _run_models(
        loader, dictionary, models, other_sources, warehouse, target
    )

    outcomes = _get_url_outcomes(downloads, loader).unionByName(
        _get_model_outcomes(model_results, warehouse.section("models")),
        allowMissingColumns=True,
    )
    return _write_run_log(day, outcomes, warehouse, "run_outcomes")


def run_day(
    day: date,
    downloads: DataFrame,
    dictionary: Dictionary,
    models: str | DataFrame,
    other_sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    target: jdbc.Database | None = None,
) -> DataFrame:
    """Update the warehouse through the end of ``day`` and return the full run log.

    *extract* validates all unprocessed downloads fetched by then, which backfills missed days.
    *load* replaces the typed records of the URLs that changed. *transform* rebuilds the models in
    the ``models`` directory and copies them to ``target``, if given. Models read the valid records
    as ``schools``; records with type errors stay in ``census_records`` with their ``findings``.
    ``record_id`` increases by run, download time and ID, and position in the file, so a later
    correction always becomes the current record.

    Writes the day's rows to ``task_log``: ``task``, ``subject``, ``status`` and ``n_rows``, based
    on the warehouse state after the run. Rerunning a day overwrites them and loads no duplicates.
    """
    available_downloads = downloads.filter(
        F.col("fetched_at") < utc_timestamp(day + ONE_DAY)
    )
    loader = _load_archives(
        day, available_downloads, dictionary, warehouse, skips_copies=True
    )
    model_results = _run_models(
        loader, dictionary, models, other_sources, warehouse, target
    )

    extract_log = loader.ledger().groupBy(F.lit("extract"), "verdict", "action").count()
    load_status = F.expr("IF(fault IS NULL, 'loaded', 'quarantined')")
    load_log = (
        loader.records()
        .groupBy(F.lit("load"), F.expr("string(census_year)"), load_status)
        .count()
    )
    transform_log = model_results.select(
        F.lit("transform"), "model_name", "status", "n_rows"
    )
    entries = (
        extract_log.union(load_log)
        .union(transform_log)
        .toDF("task", "subject", "status", "n_rows")
    )
    return _write_run_log(day, entries, warehouse, "task_log")


def _load_archives(
    day: date,
    downloads: DataFrame,
    dictionary: Dictionary,
    warehouse: Warehouse,
    skips_copies: bool,
) -> ArchiveLoader:
    def read_typed_records(
        blocks: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        last_id = (
            loader.records().agg(F.max("record_id")).first()[0]
            if loader.has_run()
            else 0
        )
        record_id = F.col("n_before") + F.col("record_index") + (last_id or 0) + 1
        return (
            dictionary.read(blocks, [*passthrough_columns, "n_before", "record_index"])
            .withColumns(
                {"record_id": record_id, "loaded_at": utc_timestamp(day + ONE_DAY)}
            )
            .drop("n_before", "record_index")
        )

    loader = ArchiveLoader(warehouse, read_typed_records, skips_copies)
    loader.run(downloads)
    return loader


def _run_models(
    loader: ArchiveLoader,
    dictionary: Dictionary,
    models: str | DataFrame,
    other_sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    target: jdbc.Database | None,
) -> DataFrame:
    valid_records = loader.records().filter("fault IS NULL")
    schools = valid_records.select("record_id", *dictionary.columns, "loaded_at")
    sources = {**other_sources, "schools": schools}
    return build_models(models, sources, warehouse.section("models"), target=target)


def _get_url_outcomes(downloads: DataFrame, loader: ArchiveLoader) -> DataFrame:
    records = loader.records().filter("fault IS NULL")
    current_records = get_current_records(records)
    enrolment = current_records.groupBy("url").agg(
        sum_or_zero("qt_mat_total").alias("pupils")
    )
    return (
        loader.ledger()
        .join(downloads, "archive_id", "left_semi")
        .join(records.groupBy("url").count(), "url", "left")
        .join(enrolment, "url", "left")
        .selectExpr(
            "'url' AS kind",
            "url AS name",
            "verdict = 'sound' AS succeeded",
            "zeroifnull(count) AS n_rows",
            "zeroifnull(pupils) AS n_enrolled",
        )
    )


def _get_model_outcomes(model_results: DataFrame, warehouse: Warehouse) -> DataFrame:
    outcomes = []
    for name, n_rows in collect_metadata(
        model_results.select("model_name", "n_rows"), "models"
    ):
        is_built = n_rows is not None
        if not is_built and name and warehouse.table(name).exists():
            n_rows = warehouse.table(name).read().count()
        outcomes.append(("model", name, is_built, n_rows or 0))
    schema = "kind string, name string, succeeded boolean, n_rows bigint"
    return create_metadata_df(warehouse.spark, outcomes, schema)


def _write_run_log(
    day: date, entries: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    log_table = warehouse.table(table_name)
    log_table.replace_partitions(
        entries.selectExpr(f"DATE '{day}' AS day", "*"), "day", [day]
    )
    return log_table.read()
