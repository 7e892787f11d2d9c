"""Dashboard tables on schools, pupils and facilities by geographic area and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lousa.census import (
    ACTIVE_STATUS,
    FACILITY_COLUMNS,
    LOCATIONS,
    NETWORKS,
    PUBLIC_NETWORKS,
    RURAL,
    STAGE_ENROLMENT_COLUMNS,
)
from lousa.functions.geo import is_position
from lousa.functions.numbers import format_count, sum_or_zero
from lousa.operators.joins import lookup
from lousa.operators.nearest import join_nearest
from lousa.operators.ordering import cumulative_distribution, median, top_k_per_group
from lousa.operators.records import get_current_records, value_at_year_offset
from lousa.session import checkpoint


def count_schools_by_municipality(
    schools: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count records and schools per registered municipality and year, with national record totals."""
    keys = ["co_municipio", "nu_ano_censo"]
    municipality_counts = schools.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("co_entidade").alias("n_schools"),
    )
    # Collect the yearly totals into a single array, which is exploded for each municipality.
    national_counts = (
        schools.groupBy("nu_ano_censo")
        .agg(F.count("*").alias("n_national"))
        .agg(F.collect_list(F.struct("nu_ano_censo", "n_national")))
    )
    return (
        municipalities.withColumn("years", national_counts.scalar())
        .select("co_municipio", "no_municipio", F.inline("years"))
        .join(municipality_counts, keys, "left")
        .fillna(0, ["n_records", "n_schools"])
        .select(
            *keys,
            "no_municipio",
            "n_records",
            "n_schools",
            "n_national",
            format_count("n_national").alias("n_national_text"),
            F.expr("n_records / n_national AS share"),
        )
    )


def compute_network_totals(schools: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Roll up active schools, pupils and teachers to four area levels, by network and location.

    Unrecognised codes and unregistered municipalities are grouped as ``unknown``; ``all`` marks a
    subtotal. Schools are pre-aggregated by municipality, so only the aggregated rows are expanded.
    """

    def normalize_code(column: str, valid_codes: tuple[int, ...]) -> Column:
        return F.expr(f"IF({column} IN {valid_codes}, string({column}), 'unknown')")

    municipality_totals = (
        _filter_active(get_current_records(schools))
        .groupBy(
            "nu_ano_censo",
            "co_municipio",
            normalize_code("tp_dependencia", NETWORKS).alias("network"),
            normalize_code("tp_localizacao", LOCATIONS).alias("location"),
        )
        .agg(
            F.count("*").alias("n_schools"),
            sum_or_zero("qt_mat_total").alias("n_enrolled"),
            sum_or_zero("qt_docentes").alias("n_teachers"),
        )
    )
    areas = municipalities.selectExpr(
        "co_municipio",
        "no_regiao AS region",
        "string(co_uf) AS state",
        "string(co_municipio) AS municipality",
    )
    measures = ["n_schools", "n_enrolled", "n_teachers"]
    area_keys = ["nu_ano_censo", "area_level", "area"]
    grouping_sets = [
        [*area_keys, "network", "location"],
        [*area_keys, "network"],
        [*area_keys, "location"],
        area_keys,
    ]
    return (
        lookup(municipality_totals, areas, ["co_municipio"], "left")
        .fillna("unknown")
        .withColumn("nation", F.lit("all"))
        .unpivot(
            ["nu_ano_censo", "network", "location", *measures],
            ["nation", "region", "state", "municipality"],
            "area_level",
            "area",
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna("all", ["network", "location"])
    )


def benchmark_facilities(
    schools: DataFrame, municipalities: DataFrame, year: int
) -> DataFrame:
    """Compare municipal, state and national shares of active schools with each facility."""
    count_exprs = [
        F.expr(
            f"struct(count_if({name} IN (0, 1)) AS n, count_if({name} = 1) AS yes) AS {name}"
        )
        for name in FACILITY_COLUMNS
    ]
    municipality_shares = checkpoint(
        _filter_active(get_current_records(schools, year))
        .groupBy("co_municipio")
        .agg(*count_exprs)
        .join(municipalities, "co_municipio")
        .unpivot(["co_municipio", "co_uf"], list(FACILITY_COLUMNS), "facility", "tally")
        .filter("tally.n > 0")
        .withColumn("share", F.expr("tally.yes / tally.n"))
    )
    state_keys = ["co_uf", "facility"]
    pooled_share = F.expr("sum(tally.yes) / sum(tally.n)")
    state_shares = municipality_shares.groupBy(*state_keys).agg(
        pooled_share.alias("state_share")
    )
    national_shares = municipality_shares.groupBy("facility").agg(
        pooled_share.alias("national_share")
    )
    distribution = cumulative_distribution(municipality_shares, state_keys, "share")
    benchmarks = lookup(
        distribution, state_shares.join(national_shares, "facility"), state_keys
    )
    return lookup(municipality_shares, benchmarks, [*state_keys, "share"]).selectExpr(
        "co_municipio",
        "facility",
        "co_uf",
        "tally.n AS n_answers",
        "share",
        "state_share",
        "national_share",
        "int(n_group - n_before - n_equal + 1) AS state_rank",
    )


def compute_stage_trend(schools: DataFrame) -> DataFrame:
    """Compute yearly enrolment, growth and a three-year rolling mean per municipality and stage."""
    year_window = Window.partitionBy("co_municipio", "stage").orderBy("nu_ano_censo")
    return (
        get_current_records(schools)
        .filter("co_municipio IS NOT NULL")
        .groupBy("co_municipio", "nu_ano_censo")
        .agg(
            *(
                sum_or_zero(column).alias(stage)
                for stage, column in STAGE_ENROLMENT_COLUMNS.items()
            )
        )
        .unpivot(
            ["co_municipio", "nu_ano_censo"],
            list(STAGE_ENROLMENT_COLUMNS),
            "stage",
            "n_enrolled",
        )
        .withColumn(
            "n_previous", F.max("n_enrolled").over(year_window.rangeBetween(-1, -1))
        )
        .withColumn("growth", F.expr("try_divide(n_enrolled - n_previous, n_previous)"))
        .withColumn(
            "mean_3_years", F.avg("n_enrolled").over(year_window.rangeBetween(-2, 0))
        )
    )


def count_openings_and_closures(
    schools: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count active schools, openings, relocations and closures per municipality and year.

    Each active record emits one event for its own year (opened, reopened, moved in or stayed) and,
    unless the school stays, another for the following year (moved out or closed).
    """
    entry_event_sql = """CASE
        WHEN row_number() OVER (PARTITION BY co_entidade ORDER BY nu_ano_censo) = 1 THEN 'opened'
        WHEN place_before IS NULL THEN 'reopened'
        WHEN place_before <> co_municipio THEN 'moved_in'
        ELSE 'stayed' END"""
    exit_event_sql = """CASE
        WHEN place_after IS NULL THEN 'closed'
        WHEN place_after <> co_municipio THEN 'moved_out' END"""
    event_types = ("opened", "reopened", "moved_in", "moved_out", "closed")
    return (
        _filter_active(get_current_records(schools))
        .filter("co_municipio IS NOT NULL")
        .withColumns(
            {
                "place_before": value_at_year_offset("co_municipio", -1),
                "place_after": value_at_year_offset("co_municipio", 1),
            }
        )
        .withColumn("events", F.expr(f"array({entry_event_sql}, {exit_event_sql})"))
        .selectExpr(
            "co_municipio", "nu_ano_censo", "posexplode(events) AS (years_later, event)"
        )
        .withColumn("nu_ano_censo", F.expr("nu_ano_censo + years_later"))
        .filter(
            F.col("event").isNotNull()
            & F.col("nu_ano_censo").between(first_year, last_year)
        )
        .groupBy("co_municipio", "nu_ano_censo")
        .agg(
            F.expr("count_if(years_later = 0) AS n_active"),
            *(
                F.expr(f"count_if(event = '{event}') AS n_{event}")
                for event in event_types
            ),
        )
    )


def get_largest_schools(schools: DataFrame, n_schools: int = 3) -> DataFrame:
    """Return the largest schools per municipality and year, with their cumulative enrolment share."""
    keys = ["co_municipio", "nu_ano_censo"]
    eligible_schools = get_current_records(schools).filter(
        "co_municipio IS NOT NULL AND qt_mat_total > 0"
    )
    totals = eligible_schools.groupBy(*keys).agg(
        F.sum("qt_mat_total").alias("n_enrolled")
    )
    running_total = F.sum("qt_mat_total").over(
        Window.partitionBy(*keys).orderBy("size_rank")
    )
    return (
        top_k_per_group(
            eligible_schools,
            keys,
            [F.desc("qt_mat_total"), "co_entidade"],
            n_schools,
            "size_rank",
        )
        .join(totals, keys)
        .select(
            *keys,
            "size_rank",
            "co_entidade",
            "no_entidade",
            "qt_mat_total",
            (running_total / F.col("n_enrolled")).alias("cumulative_share"),
        )
    )


def compute_pupil_teacher_percentiles(schools: DataFrame) -> DataFrame:
    """Compute each school's exact pupil-teacher ratio percentile by year, network and location."""
    peer_keys = ["nu_ano_censo", "tp_dependencia", "tp_localizacao"]
    ratios = checkpoint(
        get_current_records(schools)
        .filter("qt_mat_total > 0 AND qt_docentes > 0")
        .filter(f"tp_dependencia IN {NETWORKS} AND tp_localizacao IN {LOCATIONS}")
        .selectExpr(*peer_keys, "co_entidade", "qt_mat_total / qt_docentes AS ratio")
    )
    distribution = cumulative_distribution(ratios, peer_keys, "ratio")
    peer_stats = lookup(
        distribution, median(distribution, peer_keys, "ratio"), peer_keys
    )
    return lookup(ratios, peer_stats, [*peer_keys, "ratio"]).selectExpr(
        "nu_ano_censo",
        "co_entidade",
        "ratio",
        "n_group AS n_peers",
        "n_before / greatest(n_group - 1, 1) AS percentile",
        "median AS peer_median",
    )


def find_nearest_secondary_school(schools: DataFrame, year: int) -> DataFrame:
    """Find each active rural primary school's nearest public secondary school, at any distance."""
    geolocated_schools = checkpoint(
        _filter_active(get_current_records(schools, year))
        .filter(is_position(F.col("nu_latitude"), F.col("nu_longitude")))
        .selectExpr(
            "co_entidade",
            "nu_latitude AS latitude",
            "nu_longitude AS longitude",
            f"tp_localizacao = {RURAL} AND qt_mat_fundamental > 0 AS is_origin",
            f"tp_dependencia IN {PUBLIC_NETWORKS} AND qt_mat_medio > 0 AS is_target",
        )
    )
    targets = geolocated_schools.filter("is_target").withColumnRenamed(
        "co_entidade", "target"
    )
    return join_nearest(geolocated_schools.filter("is_origin"), targets).selectExpr(
        "co_entidade", "target AS nearest_entidade", "distance_km"
    )


def _filter_active(records: DataFrame) -> DataFrame:
    return records.filter(f"tp_situacao = {ACTIVE_STATUS}")
