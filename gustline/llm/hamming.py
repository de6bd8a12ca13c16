"""SimHash and multi-index Hamming search as native Spark expressions."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

_BLOCK_COUNT = 5
_BLOCKS = [
    range(*bounds)
    for bounds in pairwise(64 * n // _BLOCK_COUNT for n in range(_BLOCK_COUNT + 1))
]
_BLOCK_NUMBER_SHIFT = 16


@dataclass(frozen=True)
class BitCounters:
    """Counts how often each of the 64 bits is set in up to `most` hashes, with several counters packed into a long.

    Sum the outputs of `spread` with any Spark aggregation, then pass the sums to `majority` to get the SimHash.
    """

    most: int

    @property
    def _width(self) -> int:
        """Counter width in bits. The high bit is reserved for the comparison in `majority`."""
        return self.most.bit_length() + 1

    @property
    def _starts(self) -> range:
        """Bit offsets of the counters within a long. No counter overlaps the sign bit."""
        return range(0, 63 // self._width * self._width, self._width)

    @property
    def _ones(self) -> Column:
        return lit(sum(1 << offset for offset in self._starts)).cast("long")

    @property
    def _shifts(self) -> list[int]:
        return [*range(self._width), *range(self._starts.stop, 64)]

    def spread(self, hash_col: Column) -> list[Column]:
        """Expand a hash into longs of packed counters, each counter holding one bit of the hash."""
        return [
            shiftrightunsigned(hash_col, shift).bitwiseAND(self._ones)
            for shift in self._shifts
        ]

    def majority(self, sums: list[Column], count: Column) -> Column:
        """Return the bits that are set in more than half of the `count` aggregated hashes."""
        high_bit = self._width - 1
        bias = (lit((1 << high_bit) - 1) - shiftright(count, 1)) * self._ones
        majority_bits = [
            shiftright(total + bias, high_bit).bitwiseAND(self._ones) for total in sums
        ]
        return reduce(
            lambda a, b: a.bitwiseOR(b), map(shiftleft, majority_bits, self._shifts)
        )


def probe_keys(fingerprint: Column) -> Column:
    """Return one join key per bit block of the fingerprint."""
    return array(
        *(_block_key(fingerprint, block_index) for block_index in range(_BLOCK_COUNT))
    )


def index_keys(fingerprint: Column, radius: int) -> Column:
    """Return join keys that match at least one of the `probe_keys` of every fingerprint within the Hamming radius.

    The per-block thresholds sum to `radius + 1`. By the pigeonhole principle, a fingerprint within the radius is below
    the threshold in some block, so it suffices to enumerate each block's variants with fewer bit flips than that.
    """
    return concat(
        *(
            _block_key_variants(fingerprint, n, len(range(n, radius + 1, _BLOCK_COUNT)))
            for n in range(_BLOCK_COUNT)
        )
    )


def _block_key(fingerprint: Column, block_index: int) -> Column:
    block = _BLOCKS[block_index]
    bits = shiftrightunsigned(fingerprint, block.start).bitwiseAND(
        (1 << len(block)) - 1
    )
    return bits.cast("int") + (block_index << _BLOCK_NUMBER_SHIFT)


def _block_key_variants(
    fingerprint: Column, block_index: int, threshold: int
) -> Column:
    bits = [1 << bit for bit in range(len(_BLOCKS[block_index]))]
    masks = ", ".join(
        str(sum(flipped))
        for n_flips in range(threshold)
        for flipped in combinations(bits, n_flips)
    )
    key = _block_key(fingerprint, block_index)
    return transform(
        expr(f"array({masks})").cast("array<int>"), lambda mask: mask.bitwiseXOR(key)
    )
