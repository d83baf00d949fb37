"""Word splitting shared by the text operators; works on UTF-8 bytes, where only A-Z have to be
lower-cased and every character beyond ASCII belongs to a word."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def as_text(value) -> str:
    """The string itself; a missing value counts as the empty text."""
    return value if isinstance(value, str) else ""


def plain_words(value) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    return _WORD.findall(as_text(value).encode().lower())


def spaced_words(value) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return as_text(value).encode().lower().split()


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns that an operator reads, named ``id`` and ``text``."""
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores after it if ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name
