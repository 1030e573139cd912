"""Replay ledgers, declining any debit that would overdraw the account.

Each decision depends on all earlier ones, so the balance is not a running sum. Ledgers are split
into chunks of bounded size, which are replayed in parallel once their opening balances are known.

For a multi-chunk ledger, the opening balances of all chunks are iteratively estimated, replayed
and corrected. Two properties make this converge in a few iterations regardless of ledger length.
With a high balance, a chunk's decisions are the same across a wide range of opening balances. A
low balance quickly becomes independent of the opening balance, so even a wrong estimate gives the
correct closing balance. If neither applies, each iteration still resolves a long span of
consecutive chunks.

Postings are processed only in the JVM. Python receives one row per chunk of the long ledgers.
The `piece` column identifies a chunk, and the `stretch` column identifies a span.
"""

import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddwood.functions.lists import record, exclusive_scan
from oddwood.plans.bounded import prepare_lookup_table
from oddwood.plans.evaluation import get_parallelism
from oddwood.plans.scratch import Workspace, stage
from oddwood.plans.segments import SEGMENT_COLUMN, compute_segments, whole

CHUNK_ROWS = 50_000

# Consecutive chunks replayed per task, by iteration. Later iterations reuse the last value.
_CHUNKS_PER_SPAN = (8, 8, 64)
# Maximum number of spans replayed per ledger in those later iterations.
_LOOKAHEAD = 16

# Result of replaying a chunk from `opening`. Any opening in [low, high] gives the same decisions.
_OUTCOME_SCHEMA = "struct<opening: bigint, closing: bigint, low: bigint, high: bigint>"


def decline_overdrafts(
    df: DataFrame, key: str, order_by: str, amount: str, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return each distinct posting with a `declined` flag and the resulting `balance`.

    Amounts are integers, balances start at 0, and a null amount leaves the balance unchanged.
    """
    postings_df = df.select(key, order_by, amount).toDF("key", "at", "amount")
    segments = compute_segments(postings_df, ["key"], ["at"], min_rows=2 * piece_rows)
    entries = F.sort_array(F.collect_list(F.struct("at", "amount"))).alias("entries")
    if segments.count == 1:
        ledgers_df = postings_df.repartition(get_parallelism(df.sparkSession), "key")
        with_opening_df = (
            ledgers_df.distinct()
            .groupBy("key")
            .agg(entries)
            .withColumn("opening", F.lit(0))
        )
    else:
        # Use equal-sized chunks, since a short remainder would stay sensitive to its opening balance.
        segment_size = F.count("*").over(whole(segments.within))
        relative_position = (F.row_number().over(segments.within) - 1) / segment_size
        chunk_columns = {
            "part": F.floor(relative_position * F.ceil(segment_size / piece_rows)),
            "is_long": segments.key_is_split | (segment_size > piece_rows),
        }
        numbered_df = segments.assign(postings_df.distinct()).withColumns(chunk_columns)
        chunks_df = stage(
            numbered_df.groupBy("key", SEGMENT_COLUMN, *chunk_columns).agg(entries)
        )
        chunks_df = chunks_df.withColumn(
            "piece", F.struct("key", SEGMENT_COLUMN, "part")
        )
        openings_df = _resolve_opening_balances(chunks_df.filter("is_long"))
        with_opening_df = chunks_df.join(openings_df, "piece", "left").fillna(
            0, ["opening"]
        )

    prior_balances = exclusive_scan(
        F.col("entries.amount"), F.col("opening"), _apply_posting
    )
    prior_balance = F.col("before")
    delta = F.col("entries.amount")
    return (
        with_opening_df.withColumn("before", prior_balances)
        .select("key", F.inline(F.arrays_zip("entries", "before")))
        .select(
            "key",
            "entries.*",
            prior_balance + F.zeroifnull(delta) < 0,
            _apply_posting(prior_balance, delta),
        )
        .toDF(key, order_by, amount, "declined", "balance")
    )


def _apply_posting(balance: Column, amount: Column) -> Column:
    return F.when(balance + amount >= 0, balance + amount).otherwise(balance)


def _resolve_opening_balances(chunks_df: DataFrame) -> DataFrame:
    """Return the exact opening balance of each chunk as `(piece, opening)`."""
    chunks_df = chunks_df.select("piece", F.col("entries.amount").alias("amounts"))
    with Workspace(chunks_df.sparkSession) as workspace:
        null_outcome = F.lit(None).cast(_OUTCOME_SCHEMA).alias("tried")
        outcomes_df = chunks_df.select(
            "piece", _no_decline_outcome(F.col("amounts")).alias("funded"), null_outcome
        )
        for iteration in itertools.count():
            state_df, num_unresolved = workspace.stage_and_sum(
                _propagate_balances(outcomes_df), F.expr("int(NOT known)")
            )
            if not num_unresolved:
                return prepare_lookup_table(state_df.select("piece", "opening"))
            pending_df = prepare_lookup_table(
                _select_pending_spans(state_df, iteration), workspace
            )
            replayed_df = state_df.join(
                _replay_spans(chunks_df.join(pending_df, "piece")), "piece", "left"
            )
            outcomes_df = replayed_df.select(
                "piece", "funded", F.coalesce("new", "tried").alias("tried")
            )


def _no_decline_outcome(amounts: Column) -> Column:
    """Use a running sum to compute a chunk's outcome for opening balances that cause no declines."""

    def add_amount(acc: Column, amount: Column) -> Column:
        total = acc["total"] + F.coalesce(amount, F.lit(0))
        return record(total=total, needed=F.greatest(acc["needed"], -total))

    def to_outcome(acc: Column) -> Column:
        min_opening = acc["needed"]
        return F.struct(
            min_opening, min_opening + acc["total"], min_opening, F.lit(sys.maxsize)
        ).cast(_OUTCOME_SCHEMA)

    return F.aggregate(
        amounts, F.expr("struct(0L AS total, 0L AS needed)"), add_amount, to_outcome
    )


def _propagate_balances(outcomes_df: DataFrame) -> DataFrame:
    """Propagate each ledger's balance across its chunks, estimating it where no outcome applies.

    Adds each chunk's `opening` balance, whether its outcome for that balance is `known`, and its
    `distance` from the ledger's first unresolved chunk (-1 for earlier chunks).
    """

    def propagate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, balance, distance = object(), 0, -1
        for batch in batches:
            chunks = batch.to_pylist()
            for chunk in chunks:
                if chunk["piece"]["key"] != current_key:
                    current_key, balance, distance = chunk["piece"]["key"], 0, -1
                outcomes = [
                    outcome for outcome in (chunk["funded"], chunk["tried"]) if outcome
                ]
                matched = next(
                    (
                        outcome
                        for outcome in outcomes
                        if outcome["low"] <= balance <= outcome["high"]
                    ),
                    None,
                )
                distance += distance >= 0 or not matched
                chunk.update(opening=balance, known=bool(matched), distance=distance)
                if matched:
                    balance += matched["closing"] - matched["opening"]
                else:
                    balance = outcomes[-1]["closing"]
            yield pa.RecordBatch.from_pylist(chunks, batch.schema)

    initial_df = outcomes_df.selectExpr(
        "*", "0L AS opening", "false AS known", "0L AS distance"
    )
    sorted_df = initial_df.repartition("piece.key").sortWithinPartitions("piece")
    return sorted_df.mapInArrow(propagate_partition, initial_df.schema)


def _select_pending_spans(state_df: DataFrame, iteration: int) -> DataFrame:
    """Select the chunks to replay next, with their `opening` balance and span index (`stretch`)."""
    span_size = _CHUNKS_PER_SPAN[min(iteration, len(_CHUNKS_PER_SPAN) - 1)]
    pending_df = state_df.filter("distance >= 0").withColumn(
        "stretch", F.floor(F.col("distance") / span_size)
    )
    if iteration > len(_CHUNKS_PER_SPAN):
        pending_df = pending_df.filter(F.col("stretch") < _LOOKAHEAD)
    return pending_df.select("piece", "opening", "stretch")


def _replay_spans(chunks_df: DataFrame) -> DataFrame:
    """Replay each span from its first opening balance and return the `new` outcome per chunk."""

    def update_outcome(acc: Column, amount: Column) -> Column:
        new_balance = acc["closing"] + amount
        min_opening = acc["opening"] - new_balance
        return record(
            opening=acc["opening"],
            closing=F.when(new_balance >= 0, new_balance).otherwise(acc["closing"]),
            low=F.greatest(acc["low"], F.when(new_balance >= 0, min_opening)),
            high=F.least(acc["high"], F.when(new_balance < 0, min_opening - 1)),
        )

    def replay_chunk(acc: Column, chunk: Column) -> Column:
        opening = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["closing"], chunk["opening"]
        )
        initial = F.struct(opening, opening, F.lit(0), F.lit(sys.maxsize)).cast(
            _OUTCOME_SCHEMA
        )
        return F.concat(
            acc, F.array(F.aggregate(chunk["amounts"], initial, update_outcome))
        )

    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("piece", "opening", "amounts"))
    )
    outcomes = F.aggregate(
        "pieces", F.array().cast(f"array<{_OUTCOME_SCHEMA}>"), replay_chunk
    )
    return (
        chunks_df.withColumn("key", F.col("piece.key"))
        .repartition(get_parallelism(chunks_df.sparkSession), "key", "stretch")
        .groupBy("key", "stretch")
        .agg(sorted_chunks.alias("pieces"))
        .select("pieces.piece", outcomes.alias("new"))
        .select(F.inline(F.arrays_zip("piece", "new")))
    )
