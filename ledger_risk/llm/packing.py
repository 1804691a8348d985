"""Pack document pieces into as few training sequences as possible, without splitting them."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from ledger_risk.llm.packing_plan import Layout, plan_layouts
from ledger_risk.operators.grouped import unique_column_name, with_group_row_numbers
from ledger_risk.sources.scratch import scratch_table

_RUN_SCHEMA = "length: long, first_rank: long, end_rank: long, sequence: long, offset: long, times: long"


def _assign_rank_ranges(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Assign each run of each layout a range of ranks among the pieces of that length."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, times in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += times * layout.copies
            yield length, first_rank, next_rank[length], sequence_id, offset, times
            offset += length * times
        sequence_id += layout.copies


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    num_groups: int = 256,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` in that sequence, both contiguous from 0.

    A single packing plan is built for the whole corpus from the length histogram. Pieces are
    ranked within each length and joined to the plan, whose size is bounded by the capacity.

    Pieces of equal length are ordered deterministically by a hash of `doc_id` and `piece`.
    Duplicate pieces and pieces with a null id each get their own position. Empty input returns
    an empty result.

    Args:
        pieces_df: Rows with `doc_id`, `piece` and `length`, as returned by `tokenize_and_split`.
        capacity: The maximum number of tokens per sequence.
        num_groups: The number of sizes that large pieces are rounded up to. Rounding adds at most
            as many sequences as there are pieces in one group.
        small_fraction: Pieces up to this fraction of the capacity only fill gaps, using best fit.

    Raises:
        ValueError: If a length is not between 1 and the capacity.
    """
    materialized_df = scratch_table(pieces_df)
    length = col("length")
    counts = dict(
        materialized_df.groupBy(when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    rank_col = unique_column_name(pieces_df, "_rank")
    run_col = unique_column_name(pieces_df, "_run")
    runs = [
        (run,)
        for run in _assign_rank_ranges(
            plan_layouts(counts, capacity, num_groups, small_fraction)
        )
    ]
    plan_df = pieces_df.sparkSession.createDataFrame(
        runs, f"{run_col} struct<{_RUN_SCHEMA}>"
    )
    run = col(run_col)
    rank_in_run = col(rank_col) - run["first_rank"]
    join_condition = (
        (length == run["length"])
        & (rank_in_run >= 0)
        & (col(rank_col) < run["end_rank"])
    )
    position_cols = {
        "sequence_id": run["sequence"]
        + call_function("div", rank_in_run, run["times"]),
        "offset": run["offset"] + rank_in_run % run["times"] * length,
    }
    ranked_df = with_group_row_numbers(
        materialized_df, "length", ["doc_id", "piece"], rank_col
    )
    return (
        ranked_df.join(broadcast(plan_df), join_condition)
        .withColumns(position_cols)
        .drop(rank_col, run_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (head, ids) -> concat(head, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
