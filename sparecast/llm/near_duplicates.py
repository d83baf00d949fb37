"""Near-duplicate documents through a forest of sorted MinHash signatures.

Each tree of the forest is an order of all documents by one part of their signatures. Documents
with a long common prefix stand close together, so candidates are the neighbours in that order: in
a sparse region these share a short prefix, in a dense one the order itself goes deeper. Nothing
groups rows by a signature, and a task gets a stretch of the order, wherever it falls.

Candidates are confirmed on the full sets of shingles. Documents with equal sets are one node.

In a crowded region, the neighbours of a document need not be those that it resembles. There, all
documents outside the region's largest component are compared with the whole region. A region too
large for this is first split by the next hashes of its labels, as deep as it takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.components import components
from sparecast.llm.text import id_and_text, spaced_words
from sparecast.sources.storage import work_root

#: Orders of the forest, hashes in the label of each, and hashes that neighbours have in common at least.
TREES, DEPTH, LEAST_DEPTH = 16, 8, 3
#: Rows back in the order that each row is compared with, and the best of them that are passed on.
REACH, BEST = 64, 4
#: Rows on either side of a block of comparisons in a crowded region, and the blocks of a region from which on it is split.
BLOCK, MOST_BLOCKS = 512, 16
#: Shingles whose members are counted at a time, in a matrix of 16 MB for a full block.
WIDTH = 4096
#: An estimate may be so far below the threshold: over four times its standard deviation.
SLACK = 0.18
#: Tables of so many ids at most are sent to all executors (16 MB); larger ones are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_HASHES = TREES * DEPTH
_random = np.random.default_rng(20240229)
_FLIPS = _random.integers(0, 1 << 32, (_HASHES, 1), np.uint32)
_FACTORS = _random.integers(0, 1 << 31, (_HASHES, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    found = spaced_words(text)
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mixed(out + h[i:len(h) - size + 1 + i])
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of each of the smallest hashes under TREES x DEPTH hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (((low[at:at + 1024] ^ _FLIPS) * _FACTORS)).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def _signed(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                s = shingle_set(text, words)
                if len(s):
                    hashes = signature(s)
                    bits = np.unpackbits((hashes & 3).astype(np.uint8)[:, None], axis=1)[:, 6:]
                    out.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), hashes.tobytes(), np.packbits(bits).tobytes()))
                else:
                    out.append((0, None, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "same", "labels", "sketch"]).assign(id=batch["id"].values)
    return sign


def _unlike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many of the signature values differ between sketches."""
    x = one ^ two
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=-1, dtype=np.int64)


#: Columns of pairs, and of the rows at the ends of a stretch.
FOUND = {"a": "Int64", "b": "Int64", "unlike": "Int64", "tree": "Int64", "label": "object", "id": "Int64",
         "n_shingles": "Int64", "sketch": "object"}


def _neighbours(most_unlike: int, threshold: float, ends: bool):
    """Pairs of close rows of an order, as a, b and unlike (of 128 signature values). With ``ends``, also
    the first and last rows of the stretch, which have neighbours in other tasks."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            if ends and kept is None:
                yield batch.head(REACH)
            new = 0 if kept is None else len(kept)
            label = np.frombuffer(b"".join(rows["label"]), np.uint8).reshape(len(rows), -1)[:, :2 * LEAST_DEPTH]
            tree = rows["tree"].to_numpy()
            ids, size = rows["id"].to_numpy(), rows["n_shingles"].to_numpy()
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            starts = np.append(True, (label[1:] != label[:-1]).any(axis=1) | (tree[1:] != tree[:-1]))
            region = np.cumsum(starts)
            found = []
            for back in range(1, min(REACH, len(rows) - 1) + 1):
                at = np.arange(max(new, back), len(rows))
                at = at[region[at] == region[at - back]]
                if not len(at):
                    break
                before = at - back
                alike = np.minimum(size[at], size[before]) >= threshold * np.maximum(size[at], size[before])
                at, before = at[alike], before[alike]
                unlike = _unlike(sketch[at], sketch[before])
                near = unlike <= most_unlike
                found.append(np.stack([at[near], before[near], unlike[near]]))
            if found and (pairs := np.concatenate(found, axis=1)).shape[1]:
                best = np.zeros(pairs.shape[1], bool)
                for side in pairs[:2]:
                    order = np.lexsort((pairs[2], side))
                    first = np.searchsorted(side[order], side[order])
                    best[order[np.arange(len(order)) - first < BEST]] = True
                one, two, unlike = pairs[:, best]
                yield pd.DataFrame({"a": np.minimum(ids[one], ids[two]), "b": np.maximum(ids[one], ids[two]), "unlike": unlike})
            kept = rows.tail(REACH)
        if ends and kept is not None:
            yield kept

    def with_all_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in find(batches):
            yield pd.DataFrame({name: found[name].astype(kind) if name in found else pd.Series([None] * len(found), dtype=kind)
                                for name, kind in FOUND.items()})
    return with_all_columns


def _among(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose ``id`` is (left_semi) or isn't (left_anti) in ``ids``, without a shuffle of the rows
    where the ids are few."""
    ids = ids.select(F.col("id").alias("wanted"))
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, F.col("id") == F.col("wanted"), how)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    share = F.lit(round(threshold * 100)) * (F.size("of_a") + F.size("of_b") - both)
    return pairs.select("a", "b").join(one, "a").join(two, "b").where(100 * both >= share).select("a", "b").checkpoint()


def _full_sets(rows: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, words).view(np.int64) for t in batch["text"]]})

    return _among(rows, ids, "left_semi").mapInPandas(full_sets, "id long, shingles array<long>").checkpoint()


def _most_unlike(threshold: float) -> int:
    return int((1 - threshold + SLACK) * 0.75 * _HASHES)


def _links(rows: DataFrame, nodes: DataFrame, words: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Components of nodes by the likeliest links, and the confirmed links between these components."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    label = F.expr(f"substring(labels, tree * {2 * DEPTH} + 1, {2 * DEPTH})")
    forest = nodes.withColumn("tree", trees).select("tree", label.alias("label"), "id", "n_shingles", "sketch")
    schema = "a long, b long, unlike long, tree int, label binary, id long, n_shingles long, sketch binary"
    order = ["tree", "label", "id"]
    found = (forest.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInPandas(_neighbours(_most_unlike(threshold), threshold, ends=True), schema).checkpoint())
    ends = found.where("tree is not null").select("tree", "label", "id", "n_shingles", "sketch").distinct()
    across = ends.repartition("tree").sortWithinPartitions(*order).mapInPandas(_neighbours(_most_unlike(threshold), threshold, ends=False), schema)
    pairs = found.where("a is not null").unionByName(across).groupBy("a", "b").agg(F.min("unlike").alias("unlike")).checkpoint()

    nodes_of_pairs = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _full_sets(rows, nodes_of_pairs, words)
    # First the likeliest partners of each node: they join most of a group, so few other pairs need a look.
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("with")), F.struct(F.col("b").alias("id"), F.col("a").alias("with"))))
    likely = (pairs.select("unlike", ends.alias("e")).groupBy("e.id", F.pmod(F.xxhash64("e.with"), F.lit(3)).alias("part"))
              .agg(F.min(F.struct("unlike", "e.with")).alias("best"))
              .select(F.least("id", "best.with").alias("a"), F.greatest("id", "best.with").alias("b")).distinct())
    links = _confirmed(likely, sets, threshold)
    joined = components(links)
    for end in ("a", "b"):
        of = joined.select(F.col("id").alias(end), F.col("component_id").alias(f"{end}_in"))
        pairs = pairs.join(of, end, "left").withColumn(f"{end}_in", F.coalesce(f"{end}_in", end))
    apart = pairs.where("a_in <> b_in").join(likely, ["a", "b"], "left_anti")
    return joined, _confirmed(apart, sets, threshold)


def _near(block: pd.DataFrame, most_unlike: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the rows of a block that ask and of the others, and which of them may be linked, by their sketches."""
    size, component = block["n_shingles"].to_numpy(), block["component_id"].to_numpy()
    sketch = np.frombuffer(b"".join(block["sketch"]), np.uint64).reshape(len(block), -1)
    asks = block["asks"].to_numpy(bool)
    asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
    near = component[asking][:, None] != component[asked]
    one, two = size[asking][:, None], size[asked]
    near &= np.minimum(one, two) >= threshold * np.maximum(one, two)
    if near.any():
        near &= _unlike(sketch[asking][:, None], sketch[asked]) <= most_unlike
    return asking, asked, near


def _with_partners(most_unlike: int, threshold: float):
    """The rows of a block that may be linked with one on its other side."""
    def keep(block: pd.DataFrame) -> pd.DataFrame:
        asking, asked, near = _near(block, most_unlike, threshold)
        return block.iloc[np.concatenate([asking[near.any(axis=1)], asked[near.any(axis=0)]])]
    return keep


def _in_common(block: pd.DataFrame, asking: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How many shingles each asking row has in common with each asked one."""
    size = block["n_shingles"].to_numpy()
    codes, times = np.unique(np.concatenate(block["shingles"].to_list()), return_inverse=True, return_counts=True)[1:]
    rows, shared = np.repeat(np.arange(len(block)), size), times[codes] > 1
    rows, codes = rows[shared], (np.cumsum(times > 1) - 1)[codes[shared]]
    order = np.argsort(codes, kind="stable")
    rows, codes = rows[order], codes[order]
    both = np.zeros((len(asking), len(asked)), np.float32)
    for first in range(0, codes[-1] + 1 if len(codes) else 0, WIDTH):
        lo, hi = np.searchsorted(codes, [first, first + WIDTH])
        has = np.zeros((len(block), WIDTH), np.float32)
        has[rows[lo:hi], codes[lo:hi] - first] = 1
        both += has[asking] @ has[asked].T
    return both.astype(np.int64)


def _met(most_unlike: int, threshold: float):
    """Links between the rows of a block that ask and the others, one at most for each two components."""
    def meet(block: pd.DataFrame) -> pd.DataFrame:
        ids, size = block["id"].to_numpy(), block["n_shingles"].to_numpy()
        component = block["component_id"].to_numpy(copy=True)
        asking, asked, near = _near(block, most_unlike, threshold)
        found = []
        if near.any():
            both = _in_common(block, asking, asked)
            near &= 100 * both >= round(threshold * 100) * (size[asking][:, None] + size[asked] - both)
            for row in np.flatnonzero(near.any(axis=1)):
                at, others = asking[row], asked[near[row]]
                for other in others[component[others] != component[at]]:
                    if component[other] != component[at]:
                        found.append((ids[at], ids[other]))
                        component[component == component[other]] = component[at]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return meet


def _in_crowds(placed: DataFrame) -> DataFrame:
    """Rows (``tree``, ``label``, ``id``, ``component_id``) of each region with more rows than each of them passes
    on, with the region's ``largest`` component and its number of blocks: ``down`` for those outside that
    component, ``across`` for all. Regions of too many blocks are taken apart by one more hash at a time."""
    found = []
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        placed = placed.withColumn("region", F.xxhash64("tree", F.substring("label", 1, 2 * depth)))
        crowds = (placed.groupBy("region", "component_id").agg(F.count("*").alias("n")).groupBy("region")
                  .agg(F.sum("n").alias("n"), F.max(F.struct("n", "component_id")).alias("largest"))
                  .where((F.col("n") > BEST + 1) & (F.col("n") > F.col("largest.n")))
                  .select(F.col("region").alias("crowd"), F.col("largest.component_id").alias("largest"),
                          F.ceil(F.col("n") / BLOCK).alias("across"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("down"))
                  .withColumn("split", (F.col("across") * F.col("down") > MOST_BLOCKS) & F.lit(depth < DEPTH)).checkpoint())
        n, n_split = crowds.agg(F.count("*"), F.count_if("split")).first()
        rows = placed.join(F.broadcast(crowds) if n <= BROADCAST_IDS else crowds, F.col("region") == F.col("crowd")).checkpoint()
        found.append(rows.where(~F.col("split")))
        if not n_split:
            break
        placed = rows.where("split").select(*placed.columns)
    return reduce(DataFrame.unionByName, found)


def _links_in_crowds(rows: DataFrame, nodes: DataFrame, joined: DataFrame, words: int, threshold: float) -> DataFrame:
    """The links that neighbours in the forest have missed: in a crowded region, the rows outside its largest
    component meet all of its rows, in blocks of bounded size. Blocks get the sketches of all their rows, and
    the full sets of those only that may have a link there."""
    joined = joined.select(F.col("id").alias("member"), "component_id")
    labels = F.posexplode(F.array(*[F.substring("labels", tree * 2 * DEPTH + 1, 2 * DEPTH) for tree in range(TREES)])).alias("tree", "label")
    placed = _in_crowds(nodes.join(joined, F.col("id") == F.col("member"), "left")
                        .select("id", F.coalesce("component_id", "id").alias("component_id"), "n_shingles", "sketch", labels))

    def dealt(asks: bool) -> DataFrame:
        fixed, free = ("down", "across") if asks else ("across", "down")
        side = placed.where("component_id <> largest") if asks else placed
        return side.select("region", F.pmod(F.xxhash64("id"), fixed).alias(f"{fixed}_at"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(free) - 1)).alias(f"{free}_at"),
                           "id", "component_id", "n_shingles", "sketch", F.lit(asks).alias("asks"))

    block, limits = ["region", "down_at", "across_at"], (_most_unlike(threshold), threshold)
    # A number of its own keeps Spark from merging these tasks: their work grows faster than their few bytes.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = dealt(True).unionByName(dealt(False)).repartition(tasks, *block)
    likely = both.groupBy(*block).applyInPandas(_with_partners(*limits), both.schema).checkpoint()
    sets = _full_sets(rows, likely.select("id").distinct(), words).withColumnRenamed("id", "of")
    return likely.join(sets, F.col("id") == F.col("of")).drop("of").repartition(tasks, *block).groupBy(*block).applyInPandas(_met(*limits), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``id`` (long), ``n_shingles``, ``component_id`` (the smallest id among all
    documents it is linked with, over any number of links, itself included) and ``kept``, whether it
    is that document.

    Two documents are linked if the sets of their runs of ``words`` words have at least ``threshold``
    of all their members in common, white space and the case of A-Z aside. A shorter text counts as
    one run. Documents without words, null texts included, are linked with nothing. Ids must be
    unique and not null; an empty table gives no rows.
    """
    work_root(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    signed = rows.mapInPandas(_signed(words), "id long, n_shingles long, same binary, labels binary, sketch binary").checkpoint()
    nodes = signed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), *[F.min(c).alias(c) for c in ("n_shingles", "labels", "sketch")]).checkpoint()
    joined, more = _links(rows, nodes, words, threshold)
    missed = _links_in_crowds(rows, nodes, joined, words, threshold)
    joined = components(joined.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(more).unionByName(missed))
    first = nodes.select("same", F.col("id").alias("first_id")).join(joined, F.col("first_id") == F.col("id"), "left").select(
        "same", F.coalesce("component_id", "first_id").alias("component_id"))
    return (signed.select("id", "n_shingles", "same").join(first, "same", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents less all but one of each group of near duplicates, with all their columns."""
    found = near_duplicates(docs, id_col, text_col, words, threshold)
    gone = found.where(~F.col("kept")).select("id").checkpoint()
    gone = gone.select(F.col("id").alias("gone_id"))
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone,
                     docs[id_col].cast("long") == gone["gone_id"], "left_anti")
