"""Array expressions that scale to long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it for each element in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _partial_sums(values: Column, initial: Column) -> Column:
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
    )


def running_totals(values: Column, element_type: str) -> Column:
    """Return the cumulative sums of a non-empty array.

    Appending copies the array, so sums are computed in small blocks, each offset by the total of the preceding blocks.
    """
    zero = F.lit(0).cast(element_type)

    def split_into_blocks(array: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(array), F.lit(_BLOCK_SIZE)),
            lambda start: F.slice(array, start, _BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(_partial_sums(block_totals, zero), 1, F.size(blocks))
        sums = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(_partial_sums(block, offset), 2, _BLOCK_SIZE),
        )
        return F.flatten(sums)

    return let(let(values, split_into_blocks), accumulate_blocks)
