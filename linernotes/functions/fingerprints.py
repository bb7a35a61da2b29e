"""Set fingerprints that prune nearly all dissimilar pairs at the cost of one instruction.

Each element of a set flips one of 64 bits. Two fingerprints can differ only in bits flipped by an
element of the sets' symmetric difference (the bitmap filter; Sandes, Teodoro and Melo, 2020).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
)


def fingerprint(element: Column | str) -> Column:
    """Aggregate a group's elements, which must be distinct, into a 64-bit fingerprint."""
    bit_pos = pmod(F.hash(element), lit(64))
    return bit_xor(call_function("shiftleft", lit(1).cast("bigint"), bit_pos))


def overlap_upper_bound(
    size: str, bits: str, other_size: str, other_bits: str
) -> Column:
    """Return an upper bound on two sets' intersection size, given their sizes and fingerprints."""
    hamming_dist = bit_count(col(bits).bitwiseXOR(col(other_bits)))
    return least(
        size, other_size, shiftright(col(size) + col(other_size) - hamming_dist, 1)
    )
