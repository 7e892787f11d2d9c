"""School dimension tables: current records, version history and a denormalized directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lousa.operators.joins import lookup
from lousa.operators.records import get_current_records
from lousa.session import run_concurrently
from lousa.sources.dictionary import Dictionary
from lousa.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("no_entidade", "co_municipio", "tp_dependencia", "tp_localizacao")
DECODED_COLUMNS = {
    "network": "tp_dependencia",
    "location": "tp_localizacao",
    "situation": "tp_situacao",
}


def stage_current_records(schools: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one record per school and year to ``current_schools``, partitioned by year.

    ``n_rows`` and ``n_versions`` count the rows and distinct records before deduplication.
    Rows without a school code go to ``uncoded_schools``.
    """
    key = ["co_entidade", "nu_ano_censo"]
    counts = schools.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.count_distinct("record_id").alias("n_versions")
    )
    with_counts = get_current_records(schools).join(counts, key)
    current = with_counts.select(*schools.columns, "n_rows", "n_versions")
    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("current_schools").replace(
            current, partition_by="nu_ano_censo"
        ),
        lambda: warehouse.table("uncoded_schools").replace(
            schools.filter("co_entidade IS NULL")
        ),
    )
    return staged


def merge_school_history(
    schools: DataFrame, through_year: int, warehouse: Warehouse
) -> DataFrame:
    """Merge new years up to ``through_year`` into ``school_history`` (SCD Type 2) and return it.

    A version is a maximal run of consecutive years in which a school's ``TRACKED_COLUMNS`` are
    unchanged; ``is_latest`` flags versions that reach ``through_year``. Only new years are read.
    """
    history = warehouse.table("school_history")
    intervals = get_current_records(
        schools.filter(F.col("nu_ano_censo") <= through_year)
    ).selectExpr(
        "co_entidade",
        "nu_ano_censo AS from_year",
        "nu_ano_censo AS to_year",
        *TRACKED_COLUMNS,
    )
    if history.exists():
        last_merged_year = int(history.label())
        if through_year <= last_merged_year:
            return history.read()
        intervals = intervals.filter(F.col("from_year") > last_merged_year)
        intervals = intervals.union(history.read().select(*intervals.columns))

    school_window = Window.partitionBy("co_entidade").orderBy("from_year")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_adjacent = F.lag("to_year").over(school_window) + 1 == F.col("from_year")
    is_unchanged = F.lag(tracked_values).over(school_window) == tracked_values
    versions = (
        intervals.withColumn(
            "starts_version", F.when(is_adjacent & is_unchanged, 0).otherwise(1)
        )
        .withColumn("version", F.sum("starts_version").over(school_window).cast("int"))
        .groupBy("co_entidade", "version", *TRACKED_COLUMNS)
        .agg(F.min("from_year").alias("from_year"), F.max("to_year").alias("to_year"))
        .select("co_entidade", "version", "from_year", "to_year", *TRACKED_COLUMNS)
        .withColumn("is_latest", F.col("to_year") == through_year)
    )
    return history.replace(versions, label=str(through_year))


def publish_directory(
    schools: DataFrame,
    municipalities: DataFrame,
    dictionary: Dictionary,
    warehouse: Warehouse,
) -> DataFrame:
    """Write each school's latest record, with place names and labels, to ``school_directory``."""
    record = F.struct(
        "nu_ano_censo",
        "record_id",
        "no_entidade",
        "co_municipio",
        *DECODED_COLUMNS.values(),
    )
    latest_records = (
        schools.filter("co_entidade IS NOT NULL")
        .groupBy("co_entidade")
        .agg(F.min("nu_ano_censo").alias("first_year"), F.max(record).alias("record"))
        .select("co_entidade", "first_year", "record.*")
    )
    directory = lookup(latest_records, municipalities, ["co_municipio"], "left").select(
        "co_entidade",
        "first_year",
        F.col("nu_ano_censo").alias("last_year"),
        "no_entidade",
        "co_municipio",
        "no_municipio",
        "no_uf",
        "no_regiao",
        *(
            dictionary.label(column).alias(name)
            for name, column in DECODED_COLUMNS.items()
        ),
    )
    return warehouse.table("school_directory").replace(directory)
