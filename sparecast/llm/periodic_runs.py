"""Finds stretches of a text that repeat the same few words over and over, of any period.

At each scale, a text is cut into blocks of a power of two of words. A stretch that repeats often enough
holds a whole block and, one period on, a copy of it. The sum of squared differences between a block and
every place in the words after it is a convolution, which a number-theoretic transform gives
exactly; where it is 0, the block stands again. Each such distance is then extended to both
sides as far as the words go on repeating.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.text import as_text, id_and_text

#: A prime that is 1 more than a multiple of 2 ** 27, and a generator of its multiplicative group.
PRIME, GENERATOR = 2013265921, 31
#: Words transformed at a time, unless a single block has more.
AT_ONCE = 1 << 18

_P = np.uint64(PRIME)


@lru_cache(maxsize=64)
def _roots(n: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    powers = np.ones(1, np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < n // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % _P])
    return powers


def transform(x: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    rows, n = x.shape
    length = n
    while length > 1:
        one, two = np.split(x.reshape(rows, n // length, length), 2, axis=2)
        x = np.concatenate([(one + two) % _P, (one + _P - two) * _roots(length, False) % _P], axis=2)
        length //= 2
    return x.reshape(rows, n)


def transform_back(x: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    rows, n = x.shape
    length = 2
    while length <= n:
        one, two = np.split(x.reshape(rows, n // length, length), 2, axis=2)
        two = two * _roots(length, True) % _P
        x = np.concatenate([(one + two) % _P, (one + _P - two) % _P], axis=2)
        length *= 2
    return x.reshape(rows, n) * np.uint64(pow(n, -1, PRIME)) % _P


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo PRIME, between each block of b codes and the b places
    where it can lie in its window of 2 b codes, the last one excluded."""
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0], turned[:, size + 1:] = blocks[:, 0], blocks[:, :0:-1]
    products = transform_back(transform(turned) * transform(windows) % _P)[:, :size]
    sums = np.cumsum(np.pad(windows * windows % _P, ((0, 0), (1, 0))), axis=1)
    squares = (blocks * blocks % _P).sum(axis=1, keepdims=True) + sums[:, size:2 * size] - sums[:, :size]
    return (squares + np.uint64(2) * (_P - products)) % _P


def _next_place(codes: np.ndarray) -> np.ndarray:
    """How far on each word stands again; more than the length of the text where it doesn't."""
    order = np.argsort(codes, kind="stable")
    again = codes[order[1:]] == codes[order[:-1]]
    out = np.full(len(codes), 2 * len(codes) + 1)
    out[order[:-1][again]] = np.diff(order)[again]
    return out


def _alike(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the common beginning."""
    n, at, step = min(len(one), len(two)), 0, 64
    while at < n:
        unlike = np.flatnonzero(one[at:min(at + step, n)] != two[at:min(at + step, n)])
        if len(unlike):
            return at + int(unlike[0])
        at, step = at + step, 4 * step
    return n


def find_runs(codes: np.ndarray, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every longest stretch of ``codes`` (integers from 1 on, below PRIME)
    that has a smallest period, ``repeats`` times that period and ``shortest`` codes at least, by start."""
    n = len(codes)
    runs: dict[tuple[int, int], int] = {}
    if repeats < 3:
        raise ValueError("a stretch must hold a block and its copy: three periods at least")
    again = _next_place(codes) if n else codes
    # The stretch known to reach furthest, at each place.
    known_end, known_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    size = 1
    while repeats * size <= n:
        # Distances from size to 2 size - 1. A word that doesn't stand again so near rules its block out.
        blocks = n // size
        starts = np.flatnonzero(again[:blocks * size].reshape(blocks, size).max(axis=1) < 2 * size) * size
        found = []
        for part in range(0, len(starts), max(1, AT_ONCE // size)):
            at = starts[part:part + max(1, AT_ONCE // size)]
            padded = np.append(codes[at[0]:at[-1] + 3 * size], np.zeros(3 * size, codes.dtype)).astype(np.uint64)
            own = at[:, None] - at[0] + np.arange(3 * size)
            texts = padded[own]
            block, distance = np.nonzero(mismatches(texts[:, :size], texts[:, size:]) == 0)
            found.append(np.stack([distance + size, at[block]]))
        if found:
            left = np.concatenate(found, axis=1)
            left = left[:, np.lexsort(left[::-1])]
            while True:
                period, start = left
                left = left[:, (known_end[start] < start + period + size) | (period % known_period[start] > 0)]
                if not left.shape[1]:
                    break
                # One at a time: a stretch explains all its other blocks.
                period, start = (int(x) for x in left[:, 0])
                left = left[:, 1:]
                first = start - _alike(codes[:start][::-1], codes[period:start + period][::-1])
                end = start + period + _alike(codes[start:], codes[start + period:])
                if end - first >= max(shortest, repeats * period) and (first, end) not in runs:
                    runs[first, end] = period
                    further = slice(first, end)
                    longer = known_end[further] < end
                    known_end[further][longer], known_period[further][longer] = end, period
        size *= 2
    return sorted((first, end - first, period) for (first, end), period in runs.items())


def word_codes(words: list[bytes]) -> np.ndarray:
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(w, len(codes) + 1) for w in words), np.int64, len(words))


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``runs`` (start, length and period in words, by start) and
    ``collapsed``, the text with each run cut to its first period, words between single blanks.

    A run is a stretch of words that has a smallest period, goes through it ``repeats`` times at least, has
    ``shortest`` words at least and can't go on to either side. Words are runs of anything but ASCII white
    space, compared as they are. Runs may overlap; a word goes if it comes after the first period of any.
    Null texts count as empty, ids are passed on as they are, and an empty table gives no rows.
    """
    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = as_text(text).encode().split()
                runs = find_runs(word_codes(words), repeats, shortest)
                if runs:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        gone[start + period:start + length] = True
                    words = [w for w, g in zip(words, gone) if not g]
                out.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode()))
            yield pd.DataFrame(out, columns=["runs", "collapsed"]).assign(id=batch["id"].values)

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInPandas(collapse, f"id {rows.schema['id'].dataType.simpleString()}, "
                                      "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in figures: number of runs, the longest one (start, length, period and a thousand
    times their ratio) and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"], r["start"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    sorted_lines = F.array_join(lines, "")
    return found.withColumn("longest", longest).select(
        "id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"), F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(sorted_lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
