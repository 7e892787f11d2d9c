"""Load raw archives into warehouse tables: the typed census and its published summary."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.census import CENSUS_MEMBER, NETWORKS, RURAL
from lousa.operators.joins import lookup
from lousa.session import checkpoint, run_concurrently
from lousa.sources import archives, census_csv
from lousa.sources.dictionary import Dictionary
from lousa.sources.warehouse import Warehouse

STAGED_COLUMNS = (
    "co_entidade",
    "co_municipio",
    "tp_dependencia",
    "tp_localizacao",
    "qt_mat_total",
)

NETWORK_SUMMARY_MODEL = """
WITH per_school AS (
    SELECT census_year, co_municipio, tp_dependencia, co_entidade, count(*) AS n_records,
           bool_or(tp_localizacao = {rural}) AS is_rural, sum(qt_mat_total) AS n_enrolled
    FROM {staged}
    GROUP BY census_year, co_municipio, tp_dependencia, co_entidade
), per_network AS (
    SELECT census_year, co_municipio, tp_dependencia, sum(n_records) AS n_records,
           count(*) AS n_schools, count_if(is_rural) AS n_rural,
           coalesce(sum(n_enrolled), 0) AS n_enrolled
    FROM per_school
    GROUP BY census_year, co_municipio, tp_dependencia
)
SELECT census_year, co_municipio, tp_dependencia, no_municipio,
       n_records, n_schools, n_rural, n_enrolled
FROM per_network JOIN {municipalities} USING (co_municipio)
"""


def load_typed_census(
    downloads: DataFrame, dictionary: Dictionary, warehouse: Warehouse
) -> DataFrame:
    """Load each URL's latest valid archive into the ``census`` table, partitioned by year.

    All years are conformed to the current schema. Records that fail type casting are written to
    ``census_quarantine`` instead, along with the offending columns and values. Ranges and
    accepted values are not enforced here, so that data tests can still detect violations.
    """
    checked_archives = archives.check(downloads, CENSUS_MEMBER, warehouse)
    keys = ["archive_id", "census_year"]
    blocks = checked_archives.blocks(checked_archives.latest_sound())
    records = checkpoint(dictionary.read(blocks, keys))
    valid_records = records.filter("fault IS NULL").select(*keys, *dictionary.columns)
    invalid_records = records.filter("fault IS NOT NULL").select(
        *keys, "findings", "original.*"
    )
    census, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("census").replace(
            valid_records, partition_by="census_year"
        ),
        lambda: warehouse.table("census_quarantine").replace(invalid_records),
    )
    return census


def refresh_summary(
    downloads: DataFrame, municipalities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Stage the latest census for each URL and build ``network_summary`` from the staging table.

    The summary counts records, schools, rural schools and pupils per year, municipality and
    network. Records without a school code, a registered municipality or a known network go to
    ``rejected_census``. The staging table is labelled with a fingerprint of its inputs, so reruns
    reuse it until the downloads or the municipality codes change.
    """
    staging_table = warehouse.table("staged_census")
    fingerprint = _compute_fingerprint(
        downloads.select(*archives.DOWNLOAD_COLUMNS),
        municipalities.select("co_municipio"),
    )
    if staging_table.label() != fingerprint:
        records = checkpoint(_validate_records(downloads, municipalities, warehouse))
        warehouse.table("rejected_census").replace(records.filter("reason IS NOT NULL"))
        staging_table.replace(
            records.filter("reason IS NULL").drop("reason"), label=fingerprint
        )
    summary = warehouse.spark.sql(
        NETWORK_SUMMARY_MODEL,
        staged=staging_table.read(),
        municipalities=municipalities,
        rural=RURAL,
    )
    return warehouse.table("network_summary").replace(summary)


def _validate_records(
    downloads: DataFrame, municipalities: DataFrame, warehouse: Warehouse
) -> DataFrame:
    checked = archives.check(downloads, CENSUS_MEMBER, warehouse)
    records = census_csv.read_columns(
        checked.blocks(checked.latest_sound()),
        dict.fromkeys(STAGED_COLUMNS, "bigint"),
        ["archive_id", "census_year"],
        fallbacks={"qt_mat_total": "qt_alunos"},
    )
    municipality_lookup = municipalities.selectExpr(
        "co_municipio", "true AS is_registered"
    )
    rejection_reason = (
        F.when(F.col("co_entidade").isNull(), "no_school_code")
        .when(F.col("is_registered").isNull(), "unknown_municipality")
        .when(F.col("tp_dependencia").isin(*NETWORKS), None)
        .otherwise("unknown_network")
    )
    checked = lookup(records, municipality_lookup, ["co_municipio"], "left")
    return checked.withColumn("reason", rejection_reason).drop("is_registered")


def _compute_fingerprint(*tables: DataFrame) -> str:
    hashes = reduce(
        DataFrame.union, (df.selectExpr("xxhash64(*) AS row_hash") for df in tables)
    )
    n_rows, combined_hash = hashes.agg(F.count("*"), F.bit_xor("row_hash")).first()
    return f"{n_rows}:{combined_hash}"
