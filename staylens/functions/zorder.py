"""Z-order (Morton) encoding, which maps multiple dimensions to one while preserving locality."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, shiftleft


def z_order(*ranks: Column) -> Column:
    """Interleave the bits of two to five non-negative integers, which must fit in 63 bits combined.

    Interpreting a number's binary digits in base ``2**n`` inserts ``n - 1`` zero bits between them.
    """
    base = 2 ** len(ranks)
    spread_bits = (conv(F.bin(rank), base, 10).cast("bigint") for rank in ranks)
    return reduce(
        operator.add,
        (shiftleft(bits, offset) for offset, bits in enumerate(spread_bits)),
    )
