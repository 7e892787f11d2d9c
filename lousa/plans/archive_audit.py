"""Archive audits: integrity checks, revision diffs and reconciliation with the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import CENSUS_MEMBER, COLUMN_TYPES
from lousa.operators.joins import lookup
from lousa.operators.ordering import latest_per_group, with_previous_value
from lousa.operators.records import get_current_records
from lousa.sources import archives, census_csv
from lousa.sources.warehouse import Warehouse

REVISED_COLUMNS = ("co_entidade", "no_entidade", "tp_dependencia", "qt_mat_total")
RECONCILED_COLUMNS = ("co_municipio", "no_entidade", "qt_mat_total")


def check_archive_integrity(downloads: DataFrame) -> DataFrame:
    """Return each download's validation result and whether its URL must be fetched again.

    ``has_unsafe_path`` flags a member that would escape the extraction directory (path traversal).
    ``needs_refetch`` flags an invalid download that is the latest one for its URL.
    """
    latest_downloads = latest_per_group(
        downloads, ["url"], archives.DOWNLOAD_ORDER
    ).selectExpr("archive_id", "true AS is_newest")
    is_unsafe = F.exists(
        "members", lambda path: path.rlike(r"\A/|(?<![^/])\.\.(?![^/])")
    )
    return (
        archives.validate_downloads(downloads, CENSUS_MEMBER)
        .join(latest_downloads, "archive_id", "left")
        .select(
            "archive_id",
            "verdict",
            "n_records",
            is_unsafe.alias("has_unsafe_path"),
            F.expr("verdict <> 'sound' AND is_newest IS NOT NULL AS needs_refetch"),
        )
    )


def diff_revisions(downloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the records that differ between consecutive valid downloads of each URL.

    Records are projected to ``REVISED_COLUMNS`` and compared as multisets, so order and layout do
    not matter and a changed record appears as one removal and one addition. Only members whose
    checksums differ are parsed; they are listed in the ``revisions`` table.
    """
    validated = archives.check(downloads, CENSUS_MEMBER, warehouse)
    versions = validated.sound().selectExpr(
        "url", *archives.DOWNLOAD_ORDER, "struct(archive_id, sha256) AS edition"
    )
    revisions = warehouse.table("revisions").replace(
        with_previous_value(versions, ["url"], archives.DOWNLOAD_ORDER, "edition")
        .filter("edition.sha256 <> previous.sha256")
        .selectExpr(
            "edition.archive_id AS later_id",
            "previous.archive_id AS previous_archive_id",
            "explode(array(previous.archive_id, edition.archive_id)) AS archive_id",
        )
    )
    records = census_csv.read_columns(
        validated.blocks(revisions),
        {name: COLUMN_TYPES[name] for name in REVISED_COLUMNS},
        ["archive_id"],
        fallbacks={"qt_mat_total": "qt_alunos"},
    )
    return (
        lookup(records, revisions, ["archive_id"], "left")
        .groupBy("later_id", "previous_archive_id", *REVISED_COLUMNS)
        .agg(
            F.expr("count_if(archive_id <> later_id) AS n_before"),
            F.expr("count_if(archive_id = later_id) AS n_after"),
        )
        .filter("n_before <> n_after")
        .withColumnRenamed("later_id", "archive_id")
    )


def reconcile_archives(
    downloads: DataFrame, schools: DataFrame, year: int, warehouse: Warehouse
) -> DataFrame:
    """Compare a year's current records with its latest valid archives, one row per school code.

    ``status`` is ``same``, ``differs``, ``only_archive`` or ``only_table``. ``differing_columns``
    lists the ``RECONCILED_COLUMNS`` in which any archive record for that code differs.
    """
    year_downloads = downloads.filter(F.col("census_year") == year)
    validated = archives.check(year_downloads, CENSUS_MEMBER, warehouse)
    types = {name: COLUMN_TYPES[name] for name in ("co_entidade", *RECONCILED_COLUMNS)}
    # All of a code's values match the table if and only if both the min and the max do. Wrapping
    # values in an array makes the aggregates and comparisons treat null like any other value.
    min_max_exprs = [
        F.expr(f"concat(min(array({name})), max(array({name}))) AS {name}_extremes")
        for name in RECONCILED_COLUMNS
    ]
    archive_summary = (
        census_csv.read_columns(validated.blocks(validated.latest_sound()), types, [])
        .groupBy("co_entidade")
        .agg(F.count("*").alias("n_archive_records"), *min_max_exprs)
        .filter("co_entidade IS NOT NULL")
    )
    diff_exprs = [
        F.expr(
            f"IF(in_table AND {name}_extremes <> array({name}, {name}), '{name}', NULL)"
        )
        for name in RECONCILED_COLUMNS
    ]
    status = (
        F.when(F.col("in_table").isNull(), "only_archive")
        .when(F.col("n_archive_records").isNull(), "only_table")
        .when(F.size("differing_columns") > 0, "differs")
        .otherwise("same")
    )
    table_records = get_current_records(schools, year).withColumn(
        "in_table", F.lit(True)
    )
    return (
        archive_summary.join(table_records, "co_entidade", "full")
        .withColumn("differing_columns", F.array_compact(F.array(*diff_exprs)))
        .select(
            "co_entidade",
            status.alias("status"),
            F.zeroifnull("n_archive_records").alias("n_archive_records"),
            "differing_columns",
        )
    )
