"""Fuzzy search for short licence notices.

A notice that was altered by at most k edits still holds at least one of k + 1 pieces of it
unaltered. Those pieces are looked up as plain substrings; only around a hit does a regular
expression with a bounded number of errors verify the notice and give its span.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import regex
from pyspark.sql import DataFrame

from sparecast.llm.text import id_and_text, plain_words


@dataclass(frozen=True)
class Notice:
    """``phrase`` in lower-case words; ``key`` is the word that tells this licence from its
    neighbours and so must stand unaltered. One edit is allowed for every ten characters."""

    label: str
    phrase: str
    key: str

    @property
    def max_edits(self) -> int:
        return len(self.phrase) // 10

    @cached_property
    def seeds(self) -> list[tuple[int, str]]:
        """Offset and text of the max_edits + 1 pieces of the phrase."""
        n, parts = len(self.phrase), self.max_edits + 1
        cuts = [n * i // parts for i in range(parts + 1)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.max_edits}}}(?![^ ])")


NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("apache-2", "apache license version 2", "2"),
    Notice("cc-by-nc", "cc by nc", "nc"),
    Notice("gpl-3", "gnu general public license version 3", "3"),
    Notice("mpl-2", "mozilla public license version 2", "2"),
)

SCHEMA = ("id {id_type}, n_words long, "
          "notices array<struct<label:string,first_word:long,edits:int,similarity:double,matched:string>>")


def find_notices(text: str, notices: Sequence[Notice] = NOTICES) -> list[dict]:
    """Notices in a text of words joined by single blanks, ordered by label and place."""
    found = {}
    for notice in notices:
        k, size = notice.max_edits, len(notice.phrase)
        tried = set()
        for offset, seed in notice.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start not in tried:
                    tried.add(start)
                    # One character more, so that the pattern sees whether the last word goes on.
                    hit = notice.pattern.search(text, max(0, start - k), min(len(text), start + size + k + 1))
                    if hit and notice.key in hit.group().split(" "):
                        edits = sum(hit.fuzzy_counts)
                        found[notice.label, hit.start()] = (edits, 1 - edits / size, hit.group())
                at = text.find(seed, at + 1)
    return [{"label": label, "first_word": text.count(" ", 0, at), "edits": edits, "similarity": alike, "matched": matched}
            for (label, at), (edits, alike, matched) in sorted(found.items())]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row per document: ``id``, ``n_words`` and the array ``notices`` with label, first
    word (from 0), number of edits, similarity and matched words of each notice found.

    The whole text counts. Null and empty texts have no words and an empty array; repeated
    rows stay repeated; other columns of ``docs`` are neither read nor returned.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                words = plain_words(text)
                out.append((len(words), find_notices(b" ".join(words).decode(), notices)))
            yield pd.DataFrame(out, columns=["n_words", "notices"]).assign(id=batch["id"].values)

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInPandas(scan, SCHEMA.format(id_type=rows.schema["id"].dataType.simpleString()))
