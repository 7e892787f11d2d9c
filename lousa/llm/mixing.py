"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling *rate* is its target text size divided by its actual size. Each document's copy
count is drawn from a Poisson distribution with that mean, which handles both downsampling and
upsampling. Draws are derived from a hash of the document, so they need no grouping by source and
are deterministic across task retries and reruns.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lousa.llm.documents import unnest_rows, utf8, nest_rows
from lousa.llm.staging import staging, materialize
from lousa.operators.joins import lookup
from lousa.operators.ordering import with_cumulative_weight

# Documents with more copies than this are replicated across multiple tasks to avoid skew.
_COPIES_PER_RUN = 100
_RANDOM_BITS = 53
# Beyond this many standard deviations, tail probability is below the uniform draw's resolution.
_TAIL_STDDEVS = 10


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    volume: float = 1.0,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Resample rows so each ``source`` has its weighted share of the text, then shuffle them.

    See ``compute_sampling_rates`` for the targets. Shares are met in expectation. Rows are returned
    in a global random order that depends only on their ids, their texts and the ``seed``. If
    ``copy_column`` is set, that column holds each row's zero-based copy index.

    Rows without text are sampled at their source's rate. Rows with the same id and text get
    independent copy counts and positions, and a null id is treated like any other id.
    """
    rates = compute_sampling_rates(documents, weights, other_weight, volume)
    sampled = (
        lookup(_with_sampling_key(documents, seed), rates, ["source"])
        .select(
            "row",
            "identity",
            _poisson_inverse_cdf(_hash_to_uniform(F.col("identity"))).alias("n_copies"),
        )
        .withColumn(
            "run", F.explode(F.expr(f"sequence(0L, n_copies, {_COPIES_PER_RUN})"))
        )
        .filter("run < n_copies")
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not rates.filter(F.col("rate") > _COPIES_PER_RUN).isEmpty():
        sampled = sampled.repartition(n_partitions, "identity", "run")
    copy_index = F.explode(
        F.expr(f"sequence(run, least(run + {_COPIES_PER_RUN}, n_copies) - 1)")
    )
    # Positions are uniform, so equal-width range partitions avoid the sampling pass of ``orderBy``.
    shuffled = (
        sampled.withColumn("copy", copy_index)
        .select(
            "row",
            "copy",
            _hash_to_uniform(F.xxhash64("identity", "copy")).alias("position"),
        )
        .repartitionById(n_partitions, (F.col("position") * n_partitions).cast("int"))
        .sortWithinPartitions("position")
    )
    return unnest_rows(
        shuffled, **({copy_column: F.col("copy")} if copy_column else {})
    )


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    volume: float = 1.0,
) -> DataFrame:
    """Return a materialized table of ``n_bytes``, target ``share`` and ``rate`` per ``source``.

    Sources missing from ``weights``, including null, use ``other_weight``. Weights are normalized
    over the sources that have text; the rest get rate 0. The target size is ``volume`` times the
    input text size in bytes, or zero if no source has both text and a positive weight.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), other_weight, volume)
    ):
        raise ValueError("weights and volume must be finite and not negative")
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([float(value) for value in weights.values()]).cast("array<double>"),
    )
    weight = F.coalesce(weight_map[F.col("source")], F.lit(other_weight)) * F.sign(
        "n_bytes"
    )
    with staging(documents.sparkSession, "source-sizes") as stage:
        sizes = documents.groupBy(_source_column()).agg(
            F.sum(F.length(utf8("text"))).alias("n_bytes")
        )
        sources = stage(sizes.withColumn("weight", weight))
        total_bytes, total_weight = sources.agg(
            F.sum("n_bytes"), F.sum("weight")
        ).first()
        target_bytes = F.col("share") * (volume * (total_bytes or 0))
        rates = sources.select(
            "source", "n_bytes", (F.col("weight") / (total_weight or 1)).alias("share")
        ).withColumn("rate", F.zeroifnull(F.try_divide(target_bytes, "n_bytes")))
        return materialize(_with_poisson_params(rates), "repetition-rates")


def _with_sampling_key(documents: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``source`` and ``identity``, the key that seeds its sampling.

    Rows with duplicate ids are salted with a sequence number. Otherwise all duplicates of a row
    would get the same copy count and end up adjacent in one partition.
    """
    sampling_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity")
    rows = nest_rows(documents, "doc_id", _source_column(), sampling_key)
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "shared-ids")
    if duplicate_ids.isEmpty():
        return rows
    with staging(documents.sparkSession, "repeated-rows") as stage:
        duplicate_rows = lookup(rows, duplicate_ids, ["doc_id"], "left_semi")
        duplicate_rows = stage(
            duplicate_rows.withColumn("row_no", F.monotonically_increasing_id())
        )
        numbered = with_cumulative_weight(
            duplicate_rows, ["identity"], ["source", "row_no"]
        )
        numbered = numbered.withColumn("identity", F.xxhash64("identity", "n_before"))
        salted_rows = materialize(numbered.select(rows.columns), "numbered-rows")
    return lookup(rows, duplicate_ids, ["doc_id"], "left_anti").union(salted_rows)


def _with_poisson_params(rates: DataFrame) -> DataFrame:
    """Add the copy count bounds ``fewest`` and ``most``, and the probability ``chance_of_fewest``.

    The probability is computed by normalizing the truncated PMF to sum to 1, which works even for
    rates where ``exp(-rate)`` would underflow.
    """
    half_width = _TAIL_STDDEVS * (F.sqrt("rate") + 1)
    normalizer_sql = """aggregate(
        sequence(fewest + 1, most),
        named_struct('chance', 1D, 'total', 1D),
        (up_to, n) -> named_struct(
            'chance', up_to.chance * rate / n, 'total', up_to.total + up_to.chance * rate / n
        )
    )"""
    return rates.withColumns(
        {
            "fewest": F.greatest(F.floor(F.col("rate") - half_width), F.lit(0)),
            "most": F.ceil(F.col("rate") + half_width),
        }
    ).withColumn("chance_of_fewest", 1 / F.expr(normalizer_sql)["total"])


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform``."""

    def make_state(count: Column, probability: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), probability.alias("chance"), remaining.alias("left")
        )

    def step(acc: Column, n: Column) -> Column:
        next_state = make_state(
            n, acc["chance"] * F.col("rate") / n, acc["left"] - acc["chance"]
        )
        return F.when(acc["left"] < acc["chance"], acc).otherwise(next_state)

    initial_state = make_state(F.col("fewest"), F.col("chance_of_fewest"), uniform)
    return F.aggregate(F.sequence(F.col("fewest") + 1, "most"), initial_state, step)[
        "count"
    ]


def _hash_to_uniform(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - _RANDOM_BITS) / float(1 << _RANDOM_BITS)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")
