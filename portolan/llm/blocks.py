"""Pigeonhole buckets: fingerprints within a bit distance share some blocks of their bits."""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_keys(fingerprint: str, max_bits: int, rows: int, bucket_rows: int) -> Column:
    """Array of bucket keys of a 64-bit fingerprint column.

    Two fingerprints that differ in at most ``max_bits`` bits have a key in common at any
    setting; ``rows`` only decides how fine the buckets are. The bits are cut into
    ``max_bits + clean`` blocks, of which at least ``clean`` must agree, and each choice of
    that many blocks gives one key. More must agree as the table grows, so that unrelated
    fingerprints fill a bucket with about ``bucket_rows`` rows."""
    bits = max(0, ceil(log2(max(1, rows) / bucket_rows)))
    clean = next(c for c in (1, 2, 3, 4) if c == 4 or c * (64 // (max_bits + c)) >= bits)
    width = 64 // (max_bits + clean)
    used = min(width, ceil(bits / clean))

    def key(number: int, chosen: tuple[int, ...]) -> Column:
        value = F.lit(number).cast("long")
        for block in chosen:
            part = F.shiftrightunsigned(fingerprint, block * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
            value = F.shiftleft(value, used).bitwiseOR(part)
        return value

    return F.array(*(key(n, c) for n, c in enumerate(combinations(range(max_bits + clean), clean), start=1)))
