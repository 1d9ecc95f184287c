"""Packed numeric ordering keys.

Aggregates over structs (``min(struct(...))``, ``max_by(x, struct(...))``)
cannot keep their buffers in Spark's fixed-width hash maps and fall back to
sort-based aggregation, which sorts every input row. Packing the ordering
into one number keeps them hash-based, with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from climgap.functions.text import col

# Bits reserved for each calendar column in a packed order index.
ORDER_BITS = {"year": 14, "month": 4, "day": 5}
INDEX_BITS = 20


def delivery_key(landed_at: str | Column, line_id: str | Column) -> Column:
    """Orders deliveries by landing time, then line id, as one ``decimal(38,0)``."""
    micros = F.unix_micros(col(landed_at)).cast("decimal(18,0)")
    shifted_id = col(line_id).cast("decimal(20,0)") + F.lit(str(2**63)).cast("decimal(20,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(21,0)") + shifted_id).cast("decimal(38,0)")


def order_index(order: Sequence[str]) -> Column:
    """The calendar columns ``order`` (for example year, month) packed into one int, in tuple order."""
    total = sum(ORDER_BITS[c] for c in order)
    if total > INDEX_BITS:
        raise ValueError(f"order {order} needs {total} bits, more than {INDEX_BITS}")
    idx, shift = F.lit(0).cast("long"), total
    for c in order:
        shift -= ORDER_BITS[c]
        idx = idx + F.shiftleft(col(c).cast("long"), shift)
    return idx


def unpack_order(idx: Column, order: Sequence[str]) -> dict[str, Column]:
    """The calendar columns back from a packed index."""
    out, shift = {}, sum(ORDER_BITS[c] for c in order)
    for c in order:
        shift -= ORDER_BITS[c]
        out[c] = F.shiftright(idx, shift).bitwiseAND(F.lit((1 << ORDER_BITS[c]) - 1)).cast("int")
    return out
