"""Conversions between US tail numbers and transponder addresses.

Tail numbers are ranked lexicographically, with letters before digits and a prefix before its
extensions: N1, N1A, N1AA ... N1ZZ, N10 ... N99999. An aircraft's address is 'A' followed by the
rank of its tail number as five hex digits. The sequence consists of fixed-size blocks, so both
conversions use arithmetic on the block sizes and need no lookup table.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lower,
    position,
    regexp_extract,
    split,
    when,
)

from skyledger.functions.common import ColumnOrName, as_column, integer_divide

# Tail number characters in sort order. I and O are not issued.
LETTERS = "ABCDEFGHJKLMNPQRSTUVWXYZ"
DIGITS = "0123456789"
SYMBOLS = LETTERS + DIGITS

# The block for a prefix of one to three digits starts with the suffixes of zero to two letters.
SUFFIXES_PER_LETTER = 1 + len(LETTERS)
LETTER_SUFFIX_COUNT = 1 + len(LETTERS) * SUFFIXES_PER_LETTER


def _block_size(num_digits: int) -> int:
    """Count the tail numbers that share a prefix of `num_digits` digits."""
    return (
        1 + len(SYMBOLS)
        if num_digits == 4
        else LETTER_SUFFIX_COUNT + 10 * _block_size(num_digits + 1)
    )


# The letter suffixes are followed by one nested block for each possible next digit.
FIRST_BLOCK, *INNER_BLOCKS = (_block_size(num_digits) for num_digits in (1, 2, 3, 4))
TAIL_NUMBER_COUNT = 9 * FIRST_BLOCK
BASE_ADDRESS = 0xA00000

_TAIL_SUFFIX_PATTERN = f"(?:[0-9]{{0,2}}[{LETTERS}]{{0,2}}|[0-9]{{3}}[{SYMBOLS}]?)"


def is_tail_number(text: ColumnOrName) -> Column:
    """Check whether `text` is a well-formed tail number, without trimming or case folding."""
    return as_column(text).rlike(rf"\AN[1-9]{_TAIL_SUFFIX_PATTERN}\z")


def is_decodable_tail(text: ColumnOrName) -> Column:
    """Check whether `text` matches the `tail_at_rank` output format (under 1.2 million values)."""
    return as_column(text).rlike(rf"\AN(?:(?:[1-9]|10|11){_TAIL_SUFFIX_PATTERN})?\z")


def is_decodable_address(address: ColumnOrName) -> Column:
    """Check whether an address is 'A' plus five hex digits (2 ** 20 values, ignoring case)."""
    return as_column(address).rlike(r"\A[Aa][0-9A-Fa-f]{5}\z")


def address_rank(address: ColumnOrName) -> Column:
    """Parse the five hex digits after a leading 'A' as an integer; null for any other address."""
    return when(
        is_decodable_address(address), conv(address, 16, 10).cast("int") - BASE_ADDRESS
    )


def is_issued_rank(rank: ColumnOrName) -> Column:
    """Check whether a rank is in the issued range, i.e. addresses A00001 to ADF7C7."""
    return as_column(rank).between(1, TAIL_NUMBER_COUNT)


def tail_at_rank(rank: ColumnOrName, strict: bool = False) -> Column:
    """Convert a rank to its tail number.

    Unless `strict` is set, rank 0 returns 'N' and ranks above the issued range use 10 and 11 as
    the first "digit". These collide with real tail numbers: ADF7C8 and A0025A both map to N10.

    The arithmetic stays outside conditional branches so Spark can eliminate common subexpressions.
    A negative offset never turns positive under the remainder operator, so it selects no character.
    """
    rank = as_column(rank)
    parts = [
        _choice_at(
            map(str, range(1, 12)),
            integer_divide(rank + (FIRST_BLOCK - 1), FIRST_BLOCK),
        )
    ]
    suffix_offsets = []
    offset = (rank - 1) % FIRST_BLOCK
    for block_size in INNER_BLOCKS:
        suffix_offsets.append(when(offset < LETTER_SUFFIX_COUNT, offset))
        parts.append(
            _choice_at(
                DIGITS,
                integer_divide(offset + (block_size - LETTER_SUFFIX_COUNT), block_size),
            )
        )
        offset = (offset - LETTER_SUFFIX_COUNT) % block_size

    suffix_offset = coalesce(*suffix_offsets)
    parts.append(
        _choice_at(
            LETTERS, integer_divide(suffix_offset + len(LETTERS), SUFFIXES_PER_LETTER)
        )
    )
    parts.append(_choice_at(LETTERS, (suffix_offset - 1) % SUFFIXES_PER_LETTER))
    parts.append(_choice_at(SYMBOLS, offset))
    is_valid_rank = is_issued_rank(rank) if strict else rank.isNotNull()
    return concat(when(is_valid_rank, "N"), concat_ws("", *parts))


def _choice_at(choices: Iterable[str], index: Column) -> Column:
    """Return the choice at the 1-based `index`; empty or null if `index` is less than 1."""
    return get(split(lit(",".join(["", *choices])), ","), index.cast("int"))


def tail_rank(tail: ColumnOrName) -> Column:
    """Return the rank of a well-formed tail number, 0 for 'N' alone, and null otherwise."""
    tail = as_column(tail)
    pattern = r"N(\d)(\d?)(\d?)(\d?)(\w?)(\w?)"
    first_digit, *inner_digits, symbol, last_symbol = (
        regexp_extract(tail, pattern, group) for group in range(1, 7)
    )

    def symbol_index(character: Column) -> Column:
        return when(character == "", 0).otherwise(position(character, lit(SYMBOLS)))

    rank = (first_digit.cast("int") - 1) * FIRST_BLOCK + 1
    for digit, block_size in zip(inner_digits, INNER_BLOCKS):
        rank += when(digit == "", 0).otherwise(
            digit.cast("int") * block_size + LETTER_SUFFIX_COUNT
        )
    rank += when(
        (inner_digits[-1] != "") | (symbol == ""), symbol_index(symbol)
    ).otherwise(
        (symbol_index(symbol) - 1) * SUFFIXES_PER_LETTER + 1 + symbol_index(last_symbol)
    )
    return when(is_tail_number(tail), rank).when(tail == "N", 0)


def address_at_rank(rank: ColumnOrName) -> Column:
    """Convert a rank to its lower-case hex address."""
    return lower(F.hex(as_column(rank) + BASE_ADDRESS))
