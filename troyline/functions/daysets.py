"""Date sets encoded as bitmaps, with one bigint per block of days.

Date coverage queries need neither the series values nor a deduplication step: ``bit_or`` collapses
duplicate dates before the shuffle and produces one row per block.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateBitmapBlocks:
    """Bitmap encoding of dates in blocks of ``size`` days (at most 64)."""

    size: int = 64

    def number(self, day: Column | str) -> Column:
        """Return the index of the block that contains ``day``."""
        return F.floor(F.unix_date(day) / self.size).cast("int")

    def offset(self, day: Column | str) -> Column:
        """Return the offset of ``day`` within its block, which is also its bit position in the mask."""
        return F.pmod(F.unix_date(day), F.lit(self.size))

    def date_at(self, block: Column, offset: Column) -> Column:
        """Return the date at ``offset`` in ``block``. This is the inverse of ``number`` and ``offset``."""
        return F.date_from_unix_date(block * self.size + offset)

    def collect_mask(self, day: Column | str) -> Column:
        """Aggregate a group's dates into a bitmask. All dates must belong to the same block."""
        return F.bit_or(_shift_left(1, self.offset(day)))

    def offsets_in(self, mask: Column) -> Column:
        """Return the offsets of the set bits in ``mask``, in ascending order."""
        return F.filter(
            F.sequence(F.lit(0), F.lit(self.size - 1)),
            lambda offset: F.bit_get(mask, offset) == 1,
        )

    def count_before(self, block: Column, mask: Column, day: Column) -> Column:
        """Count the dates in ``mask`` that precede ``day``, which may be in any block."""
        lower_bits = F.bitwise_not(_shift_left(-1, self.offset(day)))
        return (
            F.when(block == self.number(day), F.bit_count(mask.bitwiseAND(lower_bits)))
            .when(block < self.number(day), F.bit_count(mask))
            .otherwise(0)
        )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)
