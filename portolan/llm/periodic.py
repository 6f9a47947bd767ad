"""Finds stretches of a text that repeat with a period, and reduces each to its first period.

Such stretches come from crawled templates, stuck generators and padded pages. A stretch of
period q and at least three periods agrees with itself q words on, over at least two periods.
So sequences of words of the length that any such agreement holds are indexed; two
neighbouring occurrences of one sequence, q words apart, are a seed, and a seed is extended
both ways while the words q apart are the same. A table of how far each q is covered keeps
later seeds of the same stretch from being extended again. For longer periods the sequences
are doubled, so neighbouring occurrences always suffice and the work stays close to
proportional to the text, however repetitive it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of both are the same."""
    length, at, step = min(len(left), len(right)), 0, 64
    while at < length:
        upto = min(length, at + step)
        differing = np.flatnonzero(left[at:upto] != right[at:upto])
        if len(differing):
            return at + int(differing[0])
        at, step = upto, 2 * step
    return length


def find_runs(words: np.ndarray, min_words: int = 24) -> list[tuple[int, int, int]]:
    """Start, length and period of every maximal stretch of at least ``min_words`` words and
    three periods, by start, then period. ``words`` holds equal non-negative numbers, below
    its length, for equal words. The period is the smallest one of its stretch."""
    shortest = 1 << ((2 * min_words // 3).bit_length() - 1)
    names, size, runs = words, 1, []
    while 2 * size <= len(words):
        # Names of sequences twice as long, from the names of their halves.
        distinct, names = np.unique(names[:-size] * len(words) + names[size:], return_inverse=True)
        size *= 2
        if len(distinct) == len(names):
            break
        if size < shortest:
            continue
        order = np.argsort(names, kind="stable")
        lag = np.diff(order)
        seeds = (names[order[1:]] == names[order[:-1]]) & (lag < size) & ((lag >= size // 2) | (size == shortest))
        covered: dict[int, int] = {}
        for at, q in sorted(zip(order[:-1][seeds].tolist(), lag[seeds].tolist())):
            if at < covered.get(q, 0):
                continue
            start = at - _agreement(words[:at][::-1], words[: at + q][::-1])
            covered[q] = at + size + _agreement(words[at + size :], words[at + size + q :])
            length = covered[q] + q - start
            if length >= max(min_words, 3 * q):
                runs.append((start, length, q))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None, min_words: int) -> tuple[list[tuple[int, int, int]], bytes]:
    words = (text or "").encode().split()
    numbers = dict(zip(words, count()))
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words)
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        words = [word for word, gone in zip(words, dropped.tolist()) if not gone]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = 24) -> DataFrame:
    """``docs`` with ``runs``, the periodic stretches of each whole text, and ``collapsed``, its
    words without those that any stretch holds after its first period, joined by one space.

    Words are separated by ASCII white space and numbered from 0. Null, empty and blank texts
    have no runs and an empty ``collapsed``. Repeated rows are treated one by one. Other columns
    pass through, but for input columns named like a result. An empty table gives no rows.
    Memory grows with the longest text alone."""
    kept = docs.drop("runs", "collapsed")
    at = kept.columns.index(text_col)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_collapse(text.as_py(), min_words) for text in batch.column(at)]
            runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found], pa.list_(_RUN))
            texts = pa.array([text for _, text in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, texts], [*batch.schema.names, "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return kept.mapInArrow(collapsed, StructType([*kept.schema, *added]))
