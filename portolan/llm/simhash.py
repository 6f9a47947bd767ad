"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A document's fingerprint takes one bit from the majority over the hashes of its word
shingles. Two fingerprints are linked when at most ``max_bits`` of their 64 bits differ.

Comparing works on distinct fingerprints only. Fingerprints that link agree in some blocks
of their bits (pigeonhole), so they meet in at least one bucket keyed by those blocks.
Within a bucket the bits are stored as vertical planes, 64 fingerprints to a machine word:
one pass over a plane updates 64 distances in carry-save counters, and words in which every
distance is beyond the limit are abandoned. A bucket reports a spanning forest of its links,
never all pairs, so a large group of near copies costs one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.blocks import bucket_keys
from portolan.llm.components import connected_components
from portolan.session import shared_dir

# Aimed-at and largest number of fingerprints that are compared with each other at once.
BUCKET_ROWS = 2048
_SHINGLE_HASH = partial(xxhash.xxh64_digest, seed=42)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text: 0 when it has no words.

    A-Z are lower-cased, words are what ASCII white space separates, and every shingle of
    ``shingle_words`` words counts as often as it occurs; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(_SHINGLE_HASH, shingles)), np.uint64)
    runs = np.arange(0, len(hashes), 255)
    ones = np.empty((8, 8), np.int64)
    for shift in range(8):
        # Eight counters to a machine word, one per byte; none overflows within 255 hashes.
        counters = np.add.reduceat(hashes >> np.uint64(shift) & _LOW_BITS, runs)
        ones[:, 7 - shift] = counters.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """One row per document: its id and ``simhash``, the fingerprint as a signed long."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "simhash"])

    slim = docs.select(id_col, F.col(text_col).cast("string"))
    return slim.mapInArrow(of_batches, f"`{id_col}` {slim.schema[0].dataType.simpleString()}, simhash long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints link: id, ``simhash``, ``component_id``.

    ``component_id`` is the smallest id that is reachable over links, the document's own
    included. Null and empty texts have fingerprint 0 and link like any other; repeated ids
    are kept as they are; an empty table gives no rows. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("simhash").agg(F.min(id_col).alias("smallest")).checkpoint()
    joined = connected_components(links(distinct, max_bits))
    member = distinct.join(joined, distinct["simhash"] == joined["node"], "left").select(
        "simhash", "smallest", F.coalesce("component", "simhash").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    member = member.join(smallest, "component").select("simhash", "component_id")
    return prints.join(member, "simhash").select(id_col, "simhash", "component_id")


def links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``simhash`` values within ``max_bits``.

    The fingerprints are cut into more blocks than may differ, and bucketed by each choice
    of blocks that could be unchanged; more blocks are used as the table grows, so that a
    bucket stays near ``BUCKET_ROWS``. A bucket that is larger all the same is dealt into
    parts, and each two parts meet in a task of their own."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    keys = bucket_keys("simhash", max_bits, distinct.count(), BUCKET_ROWS)
    dealt = distinct.select("simhash", F.explode(keys).alias("bucket"))
    parts = dealt.groupBy("bucket").agg(F.ceil(F.count("*") / (2 * BUCKET_ROWS)).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part)
    pairs = F.transform(others, lambda p: F.struct(F.least(p, part).alias("low"), F.greatest(p, part).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    meeting = F.when(F.col("parts").isNull(), alone).otherwise(pairs)
    dealt = dealt.join(parts, "bucket", "left").select("simhash", "bucket", F.explode(meeting).alias("pair"))

    def within(table: pa.Table) -> pa.Table:
        values = table.column("simhash").to_numpy().view(np.uint64)
        root = linked_groups(values, max_bits)
        apart = root != np.arange(len(values))
        return pa.table({"a": values[apart].view(np.int64), "b": values[root[apart]].view(np.int64)})

    return dealt.groupBy("bucket", "pair").applyInArrow(within, "a long, b long").distinct()


def linked_groups(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each 64-bit value the index of the first member of its connected group."""
    n = len(values)
    root = np.arange(n)
    if n < 2:
        return root
    near = _near(values, max_bits)
    unseen = np.zeros(near.shape[1], np.uint64)
    unseen.view(np.uint8)[:] = np.packbits(np.arange(near.shape[1] * 64) < n, bitorder="little")
    for first in np.flatnonzero(np.bitwise_count(near).sum(axis=1) > 1):
        if root[first] != first or not unseen[first >> 6] >> np.uint64(first & 63) & np.uint64(1):
            continue
        frontier = np.array([first])
        while len(frontier):
            reached = np.bitwise_or.reduce(near[frontier], axis=0) & unseen
            unseen &= ~reached
            frontier = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little"))
            root[frontier] = first
    return root


def _near(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Bit matrix, 64 columns to a word: which values lie within ``max_bits`` of each other."""
    n, words = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.zeros((64, words * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    planes = planes.view(np.uint64)
    flips = np.where(bits.T == 1, _ALL, np.uint64(0))
    near = np.zeros((n, words), np.uint64)
    for start in range(0, n, 256):
        stop = min(n, start + 256)
        row, word = (x.ravel() for x in np.mgrid[start:stop, 0:words])
        ones = twos = fours = over = np.zeros(len(row), np.uint64)
        for p in range(0, 64, 4):
            a, b, c, d = (planes[q][word] ^ flips[q][row] for q in range(p, p + 4))
            ones, carry_a = _add(ones, a, b)
            ones, carry_b = _add(ones, c, d)
            twos, carry = _add(twos, carry_a, carry_b)
            over = over | (fours & carry)
            fours = fours ^ carry
            if p % 16 == 12:
                far = over | _above(ones, twos, fours, max_bits)
                open_words = far != _ALL
                row, word, ones, twos, fours, over = (x[open_words] for x in (row, word, ones, twos, fours, over))
        near[row, word] = ~(over | _above(ones, twos, fours, max_bits))
    spare = words * 64 - n
    if spare:
        near[:, -1] &= _ALL >> np.uint64(spare)
    return near


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save addition of three bits in each of 64 lanes: their sum bit and carry bit."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose three-bit counter exceeds ``limit``."""
    found = np.zeros_like(ones)
    for count in range(limit + 1, 8):
        found |= (ones if count & 1 else ~ones) & (twos if count & 2 else ~twos) & (fours if count & 4 else ~fours)
    return found
