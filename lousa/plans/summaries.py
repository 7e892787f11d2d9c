"""Low-cost summary statistics for the full census: distinct counts, quantiles and frequent words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.functions.text import words
from lousa.sources.warehouse import Warehouse

# 2^14 registers: at most about 16 KiB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def store_distinct_sketches(schools: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store HyperLogLog sketches of school codes and names per state and year."""

    def build_sketch(column: str) -> Column:
        # Hash values first: the sketch ignores empty strings, which must be counted here.
        return F.hll_sketch_agg(
            F.expr(f"nvl2({column}, xxhash64({column}), NULL)"), SKETCH_BITS
        )

    sketches = schools.groupBy("co_uf", "nu_ano_censo").agg(
        F.count("*").alias("n_rows"),
        build_sketch("co_entidade").alias("codes"),
        build_sketch("no_entidade").alias("names"),
    )
    return warehouse.table("distinct_sketches").replace(sketches)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct codes and names per state and year from sketches, with ``all`` rollups."""
    return (
        sketches.withColumn(
            "state", F.expr("explode(array(nvl(string(co_uf), 'unknown'), 'all'))")
        )
        .withColumn("period", F.expr("explode(array(string(nu_ano_censo), 'all'))"))
        .groupBy("state", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_codes"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_names"),
        )
    )


def estimate_enrolment_quantiles(
    schools: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate enrolment percentiles per year and state, using one mergeable sketch per group."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        schools.filter("co_uf IS NOT NULL AND qt_mat_total >= 0")
        .groupBy("nu_ano_censo", "co_uf")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("qt_mat_total", quantiles, QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct"))
        .selectExpr(
            "nu_ano_censo", "co_uf", "pct", "n_rows", "sizes[index] AS enrolment"
        )
    )


def find_frequent_words(schools: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return words found in at least ``min_percent`` percent of names, with ``n_with_word`` counts.

    Map-side partial aggregation shuffles only each task's distinct words rather than every
    occurrence, so exact counting is about as cheap as using a sketch.
    """
    n_names = schools.agg(F.count("no_entidade")).scalar()
    return (
        schools.select(F.explode(words("no_entidade")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_with_word"))
        .withColumn("n_names", n_names)
        .filter(f"100 * n_with_word >= {min_percent} * n_names")
    )
