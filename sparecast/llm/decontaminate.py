"""Finds and removes benchmark passages with a generalised suffix automaton.

The automaton holds every run of words of the test items. Fed with the words of a document, it
knows after each word the longest run ending there that some item also has, in constant time
per word and however many items there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.text import as_text, free_name, id_and_text, plain_words
from sparecast.sources.storage import work_root

WINDOW = 10
MAX_BLOCK_WORDS = 500_000


class PassageAutomaton:
    """Words of the items as a suffix automaton, one path per distinct run of words."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in plain_words(text)])
                 for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(len(words), window) for _, words in texts), default=window)
        self._mark(texts)

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word``, cut off so that its longest run is one word longer
        than that of ``state``."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = len(self.next)
        self.next.append(dict(self.next[old]))
        self.link.append(self.link[old])
        self.length.append(self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, texts: list[tuple[str, list[int]]]) -> None:
        """For each state, the items whose window is the end of its runs, and (length, item) of
        whole items shorter than a window."""
        n = len(self.next)
        self.window_state, self.whole = [-1] * n, [()] * n
        self.items: dict[int, set[str]] = {}
        order = sorted(range(1, n), key=self.length.__getitem__)
        for s in order:
            if self.length[s] >= self.window:
                up = self.link[s]
                self.window_state[s] = s if self.length[up] < self.window else self.window_state[up]
        for item, words in texts:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= self.window:
                    self.items.setdefault(self.window_state[state], set()).add(item)
            if len(words) < self.window:
                self.whole[state] += ((len(words), item),)
        for s in order:
            if self.link[s] > 0:
                self.whole[s] += self.whole[self.link[s]]

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first word, word after the last] covered by windows, merged where they touch,
        and the items that those windows belong to."""
        spans: list[list[int]] = []
        items: set[str] = set()
        known = bytes(map(self.vocabulary.__contains__, words))
        nxt, link, length, window = self.next, self.link, self.length, self.window
        # A window lies inside a run of words that the items know; other words need no steps.
        for run in re.finditer(b"\x01{%d,}" % self.shortest, known):
            state = size = 0
            for at in range(run.start(), run.end()):
                word = self.vocabulary[words[at]]
                while state and word not in nxt[state]:
                    state = link[state]
                    size = length[state]
                if word in nxt[state]:
                    state = nxt[state][word]
                    size += 1
                cover = 0
                if size >= window:
                    cover = window
                    # The longest run of this state may be longer than the match, its end is the same.
                    items |= self.items[self.window_state[state]]
                for whole, item in self.whole[state]:
                    if whole <= size:
                        cover = max(cover, whole)
                        items.add(item)
                if cover:
                    first = at + 1 - cover
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append([first, at + 1])
        return spans, items


def _automata(benchmark: DataFrame, item_col: str, text_col: str, window: int, max_block_words: int) -> Iterator:
    """Broadcast automata of blocks of items, each of about ``max_block_words`` words at most."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    total = items.select(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + total // max_block_words
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast(PassageAutomaton(((r.item or "", r.text) for r in part.toLocalIterator()), window))


def _hits(rows: DataFrame, automata: list) -> DataFrame:
    """What all automata together find in rows of ``id`` and ``text``; with several, ids must be unique."""
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, spans array<array<long>>, items array<string>"

    def scan_with(automaton):
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for text in batch["text"]:
                    words = plain_words(text)
                    spans, items = automaton.value.matches(words)
                    out.append((len(words), spans, sorted(items)))
                yield pd.DataFrame(out, columns=["n_words", "spans", "items"]).assign(id=batch["id"].values)[["id", "n_words", "spans", "items"]]
        return scan

    parts = [rows.mapInPandas(scan_with(a), schema) for a in automata]
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<array<bigint>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))[1] >= s[0]),
                               F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                                        F.array(F.array(F.try_element_at(done, F.lit(-1))[0],
                                                        F.greatest(F.try_element_at(done, F.lit(-1))[1], s[1])))))
        .otherwise(F.concat(done, F.array(s))))
    return found.groupBy("id").agg(F.max("n_words").alias("n_words"), merged.alias("spans"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                   max_block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``spans`` (first word, word after the last) and
    ``items``, the ids of test items of which a window of ``window`` words stands in the document;
    an item of fewer words counts as one window.

    Test items are a query set: they are taken in blocks of bounded size, each of which meets all
    documents. Null texts have no words; items without words match nothing; an item without an id
    is reported under the empty string; an empty benchmark gives no hits. Rows with a null or
    repeated document id stay rows of their own.
    """
    rows = id_and_text(docs, id_col, text_col)
    automata = list(_automata(benchmark, item_col, item_text_col, window, max_block_words))
    if len(automata) == 1:
        return _hits(rows, automata)
    work_root(docs.sparkSession)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    hits = _hits(rows.select(F.col("row").alias("id"), "text"), automata).withColumnRenamed("id", "of")
    return rows.join(hits, F.col("row") == F.col("of")).select("id", "n_words", "spans", "items")


_ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _without(text: str, spans: Iterable) -> str:
    places = [m.span() for m in _ORIGINAL_WORD.finditer(text)]
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at:places[a][0]])
        at = places[b - 1][1]
    return "".join([*kept, text[at:]])


def _cut(text: str | None, automaton: PassageAutomaton, max_coverage: float) -> tuple[bool, str | None]:
    total = cut = 0
    while True:
        words = plain_words(text)
        total = total or len(words)
        spans, _ = automaton.matches(words)
        if not spans:
            return cut <= max_coverage * total, text
        cut += sum(b - a for a, b in spans)
        text = _without(as_text(text), spans)


def _cleaner(automaton, max_coverage: float):
    @F.pandas_udf("struct<keep:boolean,text:string>")
    def cleaned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t, automaton.value, max_coverage) for t in texts], columns=["keep", "text"])
    # Otherwise the optimiser runs it once for the filter and once more for the text.
    return cleaned.asNondeterministic()


def _removed_by_all(docs: DataFrame, automata: list, text_col: str, max_coverage: float) -> DataFrame:
    """Like :func:`_cleaner`, for several automata: each round cuts what all of them have found."""
    @F.pandas_udf("string")
    def texts_without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype=object)

    work_root(docs.sparkSession)
    names, row = docs.columns, free_name(docs, "row")
    docs = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    left, rounds = docs.select(F.col(row).alias("id"), F.col(text_col).cast("string").alias("text")), []
    n_cut = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    while True:
        hits = _hits(left, automata).where(F.size("spans") > 0).withColumnRenamed("id", "of")
        left = (left.join(hits, F.col("id") == F.col("of"))
                .select("id", "n_words", n_cut.alias("n_cut"), texts_without("text", "spans").alias("text")).checkpoint())
        if left.isEmpty():
            break
        rounds.append(left.withColumn("round", F.lit(len(rounds))))
        left = left.select("id", "text")
    if not rounds:
        return docs.select(*names)
    cut = rounds[0]
    for later in rounds[1:]:
        cut = cut.unionByName(later)
    # The first round has counted the words of the whole text.
    cut = cut.groupBy("id").agg((F.sum("n_cut") <= max_coverage * F.max("n_words")).alias("keep"), F.max_by("text", "round").alias("text"))
    done = free_name(docs, "_cleaned")
    cut = cut.select(F.struct("id", "keep", "text").alias(done))
    return (docs.join(cut, F.col(row) == F.col(done)["id"], "left").where(F.col(done).isNull() | F.col(done)["keep"])
            .withColumn(text_col, F.when(F.col(done).isNull(), F.col(text_col)).otherwise(F.col(done)["text"])).select(*names))


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", window: int = WINDOW, max_coverage: float = 0.5,
                    max_block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """The documents with benchmark passages cut out of their texts; a document of which more than
    ``max_coverage`` of the words are such passages goes as a whole.

    Texts without a passage, null texts included, stay as they are, and so do all other columns.
    Cutting is repeated until no passage is left, as the words around a cut may form a new one.
    """
    automata = list(_automata(benchmark, item_col, item_text_col, window, max_block_words))
    if len(automata) > 1:
        return _removed_by_all(docs, automata, text_col, max_coverage)
    names, done = docs.columns, free_name(docs, "_cleaned")
    return (docs.withColumn(done, _cleaner(automata[0], max_coverage)(F.col(text_col))).where(F.col(done)["keep"])
            .withColumn(text_col, F.col(done)["text"]).select(*names))
