"""Removes passages that stand in more than one place of a corpus, word for word.

A window of consecutive words is repeated if the same words also start anywhere else, in the same
document or another one. Grouping every window would shuffle many times the text, so a count-min
sketch comes first: each task counts the windows of its documents in cells of a fixed table, the
tables are merged, and only windows whose cells all count two or more are grouped exactly. Cells can
only count too much, so no repeated window is lost.

Neighbouring windows share a count: each is counted under its smallest run of half its words, which
a copy of the window has in the same place. That makes a tenth of the entries for long windows.

Of the exact groups, only windows that turn out to stand alone go back to their documents. Each has
one place, so a passage with millions of copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.text import as_text, id_and_text
from sparecast.sources.storage import work_root

#: Each of so many rows of the sketch has 2 ** ROW_BITS cells. Merged, a cell is one bit: counted twice
#: or not. So 32 MB go to every executor, whatever the size of the corpus.
ROWS, ROW_BITS = 2, 27
#: Cells merged together.
SLICE_BITS = 21
#: A process remembers the hashes of so many words.
REMEMBERED = 500_000

_ONE = np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_TWICE = np.uint32(1 << 31)


class WindowHasher:
    """Hashes of all windows of a text of ``size`` words, and of the runs that they are counted under."""

    def __init__(self, size: int):
        self.size, self.run = size, (size + 1) // 2
        self.known: dict[bytes, int] = {}
        self.powers = [np.ones(1, np.uint64)] * 4

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    def _power(self, which: int, n: int) -> np.ndarray:
        """Powers of a base, or of its inverse modulo 2 ** 64 (``which`` 2 and 3)."""
        if len(self.powers[which]) < n:
            base = _BASES[which % 2] if which < 2 else pow(_BASES[which % 2], -1, 1 << 64)
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            self.powers[which] = np.multiply.accumulate(steps)
        return self.powers[which][:n]

    def _rolled(self, hashes: np.ndarray, length: int, which: int) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self._power(which, len(hashes)), dtype=np.uint64)])
        x = (sums[length:] - sums[:-length]) * self._power(which + 2, len(hashes) - length + 1)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    def windows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """128 bits of each window, as two arrays."""
        hashes = self._hashes(words)
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return self._rolled(hashes, self.size, 0), self._rolled(mixed, self.size, 1)

    def counted(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The smallest run of each window, and the runs that are smallest in any window, once for each place."""
        runs = self._rolled(self._hashes(words), self.run, 0)
        width = self.size - self.run + 1
        least = _sliding(np.minimum, runs, width)
        # A run is smallest somewhere if the largest of the minima around it is the run itself.
        none = np.zeros(width - 1, np.uint64)
        return least, runs[_sliding(np.maximum, np.concatenate([none, least, none]), width) == runs]


def _sliding(of: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        x, reach = of(x[:-reach], x[reach:]), 2 * reach
    return of(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def _cells(runs: np.ndarray) -> np.ndarray:
    """The cell of each run in each row of the sketch, numbered through."""
    return np.stack([((runs >> np.uint64(shift)) & np.uint64((1 << ROW_BITS) - 1)) + np.uint64(row << ROW_BITS)
                     for row, shift in enumerate(range(0, ROWS * 32, 32))])


def _words(text) -> list[bytes]:
    return as_text(text).encode().split()


def _sketch(docs: DataFrame, size: int) -> np.ndarray:
    """Bits of the cells that count two or more over all documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher(size)
        for batch in batches:
            runs = [hasher.counted(words)[1] for words in map(_words, batch["text"]) if len(words) >= size]
            if runs:
                cells, times = np.unique(_cells(np.concatenate(runs)), return_counts=True)
                at = np.flatnonzero(np.diff(cells >> np.uint64(SLICE_BITS), prepend=np.uint64(1 << 60)))
                within = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint32) | np.where(times > 1, _TWICE, np.uint32(0))
                yield pd.DataFrame({"slice": (cells[at] >> np.uint64(SLICE_BITS)).astype(np.int32),
                                    "cells": [part.tobytes() for part in np.split(within, at[1:])]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, seen, twice = None, None, None
        for batch in batches:
            for part, cells in zip(batch["slice"], batch["cells"]):
                if part != now:
                    if now is not None:
                        yield pd.DataFrame({"slice": [now], "bits": [np.packbits(twice, bitorder="little").tobytes()]})
                    now, seen, twice = part, np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool)
                found = np.frombuffer(cells, np.uint32)
                at = found & ~_TWICE
                twice[at] |= seen[at] | (found >= _TWICE)
                seen[at] = True
        if now is not None:
            yield pd.DataFrame({"slice": [now], "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    counted = docs.select("text").mapInPandas(count, "slice int, cells binary")
    merged = counted.repartition("slice").sortWithinPartitions("slice").mapInPandas(merge, "slice int, bits binary")
    bits = np.zeros((ROWS << ROW_BITS) // 8, np.uint8)
    width = (1 << SLICE_BITS) // 8
    for row in merged.toLocalIterator():
        bits[row["slice"] * width:(row["slice"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _estimated(bits: np.ndarray, hasher: WindowHasher, words: list[bytes]) -> np.ndarray:
    """Starts of the windows that the sketch counts twice or more."""
    if len(words) < hasher.size:
        return np.empty(0, np.int64)
    least = hasher.counted(words)[0]
    # Neighbours mostly share their smallest run.
    new = np.append(True, least[1:] != least[:-1])
    cells = _cells(least[new])
    often = ((bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)
    return np.flatnonzero(often[np.cumsum(new) - 1])


def repeated_passages(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``removed`` (spans of words, from 0, end excluded) and
    ``kept``, the other words between single blanks.

    Every word goes that is covered by a window of ``size`` words standing also anywhere else, the first
    place included. Words are runs of anything but ASCII white space, compared as they are; windows are
    judged on the documents as given. Null texts count as empty, shorter ones have no window. Rows with
    equal texts, repeated rows included, are copies of each other; ids may be null or repeated. An
    empty table gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    work_root(spark)
    rows = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    sketch = spark.sparkContext.broadcast(_sketch(rows, size))
    id_type = rows.schema["id"].dataType.simpleString()

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher(size)
        for batch in batches:
            found, at = [], []
            for place, text in enumerate(batch.column("text").to_pylist()):
                words = _words(text)
                starts = _estimated(sketch.value, hasher, words)
                if len(starts):
                    one, two = hasher.windows(words)
                    found.append(np.stack([one[starts].view(np.int64), two[starts].view(np.int64), starts]))
                    at.append(np.full(len(starts), place))
            if found:
                (one, two, starts), at = np.concatenate(found, axis=1), pa.array(np.concatenate(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one), pa.array(two), batch.column("id").take(at), batch.column("text_hash").take(at), pa.array(starts.astype(np.int32))],
                    names=["one", "two", "id", "text_hash", "start"])

    windows = rows.mapInArrow(group, f"one long, two long, id {id_type}, text_hash long, start int")
    # The place of a window that stands alone is its only one.
    alone = (windows.groupBy("one", "two").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("id", "text_hash", "start")])
             .where("n = 1").groupBy(F.col("id").alias("of"), F.col("text_hash").alias("hash_of")).agg(F.collect_list("start").alias("alone")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher(size)
        for batch in batches:
            out = []
            for text, single in zip(batch["text"], batch["alone"]):
                words = _words(text)
                starts = _estimated(sketch.value, hasher, words)
                if single is not None:
                    starts = np.setdiff1d(starts, single, assume_unique=True)
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                change[starts + size] -= 1
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept = words if not len(edges) else [w for w, g in zip(words, gone) if not g]
                out.append((len(words), edges.tolist(), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "removed", "kept"]).assign(id=batch["id"].values)

    both = rows.join(alone, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash_of")), "left")
    return both.select("id", "text", "alone").mapInPandas(remove, f"id {id_type}, n_words long, removed array<array<int>>, kept string")
