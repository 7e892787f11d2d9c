"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Only piece lengths are partitioned into shards of bounded size. Each shard is packed by best fit
and improved by swaps (see ``bins``). Underfull sequences are then reshuffled across shards and
repacked, as long as each pass at least halves the number of remaining pieces.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm import bins
from lousa.llm.batches import per_shard, find_run_starts
from lousa.llm.documents import unnest_rows, nest_rows
from lousa.llm.staging import materialize

SHARD_PIECES = 50_000

_PLACEMENT_SCHEMA = (
    "piece_no bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean"
)


def pack(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` (see ``tokenize_and_split``).

    The pieces of a sequence are contiguous from offset 0, with a total length of at most
    ``capacity``. Every row is placed exactly once, including duplicates. Raises ``ValueError`` if
    a ``length`` is null or not between 1 and ``capacity``.
    """
    numbered = materialize(
        nest_rows(pieces, F.monotonically_increasing_id().alias("piece_no")), "pieces"
    )
    underfull = numbered.selectExpr(
        "piece_no", "bigint(row.length) AS length", "piece_no AS sequence_id"
    )
    has_valid_length = F.col("length").between(1, capacity)
    n_pieces, n_valid = underfull.agg(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    full_placements = []
    while True:
        n_shards = 1 + n_pieces // shard_pieces
        repack = partial(_repack_shard, capacity)
        placements = per_shard(
            underfull, "sequence_id", n_shards, repack, _PLACEMENT_SCHEMA
        )
        placements = materialize(placements, "piece-places")
        full_placements.append(placements.filter("is_full"))
        underfull = placements.filter("NOT is_full")
        if n_shards == 1 or (n_remaining := underfull.count()) > n_pieces / 2:
            break
        n_pieces = n_remaining
    packed = numbered.join(
        reduce(DataFrame.union, full_placements, underfull), "piece_no"
    )
    return unnest_rows(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with token ``ids`` and ``pieces`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "transform(parts, part -> struct(part.doc_id, part.offset, part.length)) AS pieces",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        )
    )


def _repack_shard(capacity: int, shard: pa.Table) -> pa.Table:
    """Repack a shard's pieces. A sequence's id is its first ``piece_no``, so ids are unique."""
    shard = shard.sort_by([("sequence_id", "ascending"), ("piece_no", "ascending")])
    lengths = shard["length"].to_pylist()
    bounds = [*find_run_starts(shard["sequence_id"].to_numpy()).tolist(), len(lengths)]
    initial_bins = [list(range(start, end)) for start, end in zip(bounds, bounds[1:])]
    sequences = bins.improve_packing(
        bins.merge_best_fit(initial_bins, lengths, capacity), lengths, capacity
    )

    packed = shard.take(np.concatenate(sequences))
    sizes = np.fromiter(map(len, sequences), np.int64)
    seq_starts, seq_ends = np.repeat(
        [sizes.cumsum() - sizes, sizes.cumsum()], sizes, axis=1
    )
    prefix_sums = np.append(0, packed["length"].to_numpy().cumsum())
    return pa.table(
        {
            "piece_no": packed["piece_no"],
            "length": packed["length"],
            "sequence_id": packed["piece_no"].take(seq_starts),
            "offset": prefix_sums[:-1] - prefix_sums[seq_starts],
            "is_full": prefix_sums[seq_ends] - prefix_sums[seq_starts] == capacity,
        }
    )
