"""Hash functions that map a visitor to a position in a bitmap or Bloom filter."""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr, pmod, xxhash64

BITMAP_SIZE_LOG2 = 29

_HASH_BASE = 61
_MAX_ID_DIGITS = len(str(2**63))
_MAX_SIZE_LOG2 = 48
_BLOOM_BITS_PER_VALUE = 6


def visitor_bit_index(size_log2: int = BITMAP_SIZE_LOG2) -> Column:
    """Return `bit_no`, the index of `user_id` in a bitmap of 2^size_log2 bits.

    The index is a base-61 polynomial hash of the character codes of the decimal id. This equals
    the hash of the digit values plus the hash of an equally long string of '0' characters, so it
    reduces to a short integer sum. Spark can generate code for that sum, whereas a fold over the
    characters would be interpreted.
    """
    if not 1 <= size_log2 <= _MAX_SIZE_LOG2:
        raise ValueError(f"size_log2 must be between 1 and {_MAX_SIZE_LOG2}.")
    size = 2**size_log2
    powers = [pow(_HASH_BASE, exponent, size) for exponent in range(_MAX_ID_DIGITS + 1)]
    digits_sql = " + ".join(
        f"user_id div {10**i}L % 10 * {powers[i]}L" for i in range(_MAX_ID_DIGITS)
    )
    offsets = [ord("0") * total for total in accumulate(powers)]
    signed_offsets = [
        offset + (ord("-") - ord("0")) * power for offset, power in zip(offsets, powers)
    ]
    offsets_sql = (
        f"if(user_id < 0, {_array_literal(signed_offsets)}, {_array_literal(offsets)})"
    )
    hash_sql = f"abs({digits_sql}) + element_at({offsets_sql}, length(string(user_id)))"
    return expr(f"({hash_sql}) % {size}L AS bit_no")


def _array_literal(values: list[int]) -> str:
    return "array({})".format(", ".join(f"{value}L" for value in values))


def bloom_word_index(column: str, num_words: int) -> Column:
    """Return a value's word index in a blocked Bloom filter of `num_words` 64-bit words."""
    return pmod(xxhash64(column), num_words)


def bloom_mask(column: str) -> Column:
    """Return the bitmask that a value sets in its Bloom filter word."""
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({column}, {salt}) & 63))"
        for salt in range(_BLOOM_BITS_PER_VALUE)
    )
    return expr(" | ".join(bit_exprs))
