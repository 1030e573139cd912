"""Helpers for building column expressions on arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Combine = Callable[[Column, Column], Column]

_SCAN_BLOCK = 64


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def exclusive_scan(values: Column, initial: Column, merge: Combine) -> Column:
    """Compute an integer exclusive prefix scan of an array with `merge`, starting from `initial`.

    `aggregate` copies its accumulator array at every step. To keep those copies small, the state
    at the start of each block is computed first, followed by the states within each block.
    """

    def scan(items: Column, initial_state: Column, update: Combine) -> Column:
        def append_state(states: Column, item: Column) -> Column:
            return F.concat(states, F.array(update(F.element_at(states, -1), item)))

        states = F.aggregate(
            items, F.array(initial_state).cast("array<bigint>"), append_state
        )
        return F.slice(states, 1, F.size(items))

    def reduce_block(state: Column, block: Column) -> Column:
        return F.aggregate(block, state, lambda acc, x: merge(acc, x))

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(blocks, initial, reduce_block)
        return F.flatten(
            F.zip_with(blocks, prefixes, lambda block, acc: scan(block, acc, merge))
        )

    return let(let(values, split_into_blocks), scan_blocks)
