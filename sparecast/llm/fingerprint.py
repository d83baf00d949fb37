"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

As the threshold is the same for all documents, the fingerprint of a union of texts is the union
of their fingerprints, and the share of a short text that a much longer one contains can be
estimated, which sketches of a fixed size cannot do.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.text import as_text, id_and_text

#: Characters of a shingle (a power of two), share of the hash range that is kept, and hashes that
#: any text keeps at least, its smallest ones, so that short texts can be told apart.
SHINGLE = 8
FRACTION = 1 / 64
LEAST = 16

_BITS = 48
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _mixed(x: np.ndarray, by: np.uint64) -> np.ndarray:
    x = x * by
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str) -> np.ndarray:
    """A 48-bit hash for each run of SHINGLE characters; a shorter text is one shingle."""
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    if 0 < len(h) < SHINGLE:
        h = np.concatenate([h, np.zeros(SHINGLE - len(h), np.uint64)])
    step = 1
    while step < SHINGLE and len(h):
        # Joins the hash of a run with that of the run that follows it.
        h = _mixed(h[:-step], _MIX[step.bit_length() % 4]) + h[step:]
        step *= 2
    return _mixed(_mixed(h, _MIX[0]), _MIX[3]) >> np.uint64(64 - _BITS)


def sketch(text: str) -> np.ndarray:
    """Sorted distinct hashes below the threshold, or the LEAST smallest if those are fewer."""
    h = shingle_hashes(text)
    low = np.unique(h[h < FRACTION * 2**_BITS])
    return low if len(low) >= LEAST else np.unique(h)[:LEAST]


def _reach(s: np.ndarray) -> float:
    """Below or at this hash the sketch has every shingle of its text."""
    return 2.0**_BITS if len(s) < LEAST else max(FRACTION * 2**_BITS - 1, float(s[-1]))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts' shingles together, from their sketches."""
    both = np.union1d(a, b)
    return both[: max(LEAST, int(np.searchsorted(both, FRACTION * 2**_BITS)))]


def likeness(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float]:
    """Estimates of common shingles over all shingles, over those of ``a`` and over those of ``b``."""
    if np.array_equal(a, b):
        return 1.0, 1.0, 1.0
    reach = min(_reach(a), _reach(b))
    a, b = a[a <= reach], b[b <= reach]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common), common / max(1, len(a)), common / max(1, len(b))


def encoded(s: np.ndarray) -> str:
    """Eight characters for each hash, in ascending order of the hashes."""
    return base64.b64encode(s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    six = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.ascontiguousarray(np.pad(six, ((0, 0), (2, 0)))).view(">u8").ravel().astype(np.uint64)


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``id`` and ``fingerprint``; null and empty texts have an empty one."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encoded(sketch(as_text(t))))

    return id_and_text(docs, id_col, text_col).select("id", fingerprint("text").alias("fingerprint"))


EDITED = ("id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, kept_in_edited double, kept_in_next double")


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come in blocks, by descending id; the last row of a block is only there as the
    successor of the row before it."""
    before = None
    for batch in batches:
        out = []
        for block, guest, ident, text in zip(batch["block"], batch["guest"], batch["id"], batch["text"]):
            text = as_text(text)
            own = sketch(text)
            if before and before[0] == block:
                _, last_id, last, last_sketch = before
                half = len(last) // 2
                edited = last[:len(last) - half] + text[:half]
                changed = sketch(edited)
                near, kept, _ = likeness(last_sketch, changed)
                near_next, kept_next, _ = likeness(last_sketch, own)
                out.append((last_id, len(last), hashlib.sha256(edited.encode()).hexdigest(), encoded(last_sketch),
                            encoded(changed), near, near_next, kept, kept_next))
            before = None if guest else (block, ident, text, own)
        yield pd.DataFrame(out, columns=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                         "near_edited", "near_next", "kept_in_edited", "kept_in_next"])


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of each document compares with that of an edited copy and with that of an
    unrelated text: the next document by descending id, and after the last one the first.

    In the edited copy, the last half of the characters (rounded down) gives way to as many
    characters from the start of the next document, or to all that it has. ``near_*`` is the
    estimated share of common shingles, ``kept_in_*`` the share of the document's own shingles that
    the other text has. Null texts count as empty; ids must be unique and not null. An empty table
    gives no rows.

    Documents are dealt into ranges of ids, and the first one of each range is also sent to the
    range before it, so neighbours meet without a sort of all rows in one task.
    """
    spark = docs.sparkSession
    rows = id_and_text(docs, id_col, text_col)
    schema = EDITED.format(id_type=rows.schema["id"].dataType.simpleString())
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = sorted(set(rows.approxQuantile("id", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    kind = rows.schema["id"].dataType
    block = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: F.col("id") >= b)) if bounds else F.lit(0)
    rows = rows.withColumn("block", block)
    heads = [tuple(r) for r in rows.groupBy("block").agg(F.max("id")).sort("block").collect()]
    if not heads:
        return spark.createDataFrame([], schema)
    # The head of a block follows the last row of the next higher block; the highest follows the lowest.
    follows = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    to = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
    guests = rows.where(F.col("id").isin(list(follows))).withColumn("block", to[F.col("id").cast(kind)])
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return (both.repartitionByRange(n, "block").sortWithinPartitions("block", "guest", F.col("id").desc())
            .select("block", "guest", "id", "text").mapInPandas(_edits, schema))
