"""Bitsets of small non-negative integers, stored as arrays of 64-bit words.

Unlike `collect_set`, a bitset has a fixed-width aggregation buffer, so Spark can use a hash aggregate
with whole-stage codegen and partial aggregation before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _word_indices(size: int) -> range:
    return range(max(size - 1, 0) // 64 + 1)


def collect_bits(index_col: str, size: int) -> Column:
    """Aggregate a column of bit indices in `0..size-1` into a bitset."""
    words = (
        f"bit_or(if({index_col} div 64 = {i}, shiftleft(1L, {index_col} % 64), 0))"
        for i in _word_indices(size)
    )
    return F.expr(f"array({', '.join(words)})")


def has_bit(bitset_col: str, index: str | int) -> Column:
    """Check whether the bit at `index`, a column name or an integer, is set. A null bitset is treated as empty."""
    return F.expr(
        f"bit_get(get({bitset_col}, int({index} div 64)), pmod({index}, 64)) <=> 1"
    )


def to_bit_string(bitset_col: str, size: int) -> Column:
    """Format a bitset as `size` characters, `1` for a set bit and `0` otherwise. A null bitset is treated as empty."""
    words = (
        f"rpad(reverse(bin(coalesce(get({bitset_col}, {i}), 0))), 64, '0')"
        for i in _word_indices(size)
    )
    return F.expr(f"left(concat({', '.join(words)}), {size})")


def member_count(pattern: Column | str) -> Column:
    """Count the set bits in a `to_bit_string` result."""
    return F.length(F.replace(pattern, F.lit("0")))


def first_member(pattern: Column | str) -> Column:
    """Return the index of the first set bit in a `to_bit_string` result, or -1 if none is set."""
    return F.instr(pattern, "1") - 1


def last_member(pattern: Column | str) -> Column:
    """Return the index of the last set bit in a `to_bit_string` result, or -1 if none is set."""
    return F.length(F.rtrim(pattern, F.lit("0"))) - 1


def longest_run(pattern: Column | str) -> Column:
    """Return the length of the longest run of consecutive set bits in a `to_bit_string` result."""
    return F.length(F.array_max(F.split(pattern, "0")))
