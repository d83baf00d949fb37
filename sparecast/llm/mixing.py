"""Mixes sources to target weights by capped water-filling, then picks repetitions of documents.

Each source gets a share of the mix by its weight. A source that is too small for its share is
clamped at a maximum number of repetitions, and what it can't take goes to the others by weight,
until no source is above its limit. Within a source, every document is taken a whole number of
times, and a seeded choice of documents once more, so that what is taken meets the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.llm.text import free_name
from sparecast.sources.storage import work_root

#: A plan of so many sources at most is sent to all executors (under 10 MB); a larger one is joined
#: by a shuffle.
BROADCAST_SOURCES = 100_000

def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def water_filling(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Adds ``target`` to rows with ``weight`` and ``source_size``: in proportion to the weights, but
    at most ``max_repeats`` times the size, adding up to ``total`` or, if less, to all that the
    limits allow. Sources without a positive weight or size get 0.

    Only sums over the sources reach the driver, however many sources there are.
    """
    limit = F.lit(float(max_repeats)) * F.coalesce("source_size", F.lit(0))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level, clamped = 0.0, -1
    while True:
        full = weight * F.lit(level) >= limit
        free, used, n = sources.agg(F.sum(F.when(~full, weight)), F.sum(F.when(full, limit)), F.count(F.when(full, 1))).first()
        if n == clamped:
            break
        if not free:
            level = float("inf")
            break
        clamped, level = n, (total - (used or 0.0)) / free
    share = F.when(weight > 0, F.least(limit, weight * F.lit(level))).otherwise(0.0)
    return sources.withColumn("target", share)


def _draw(ident: Column, seed: int) -> Column:
    return F.xxhash64(ident, F.lit(seed))


def mixing_plan(rows: DataFrame, size: Column, weights: DataFrame, total_share: float, max_repeats: float, seed: int) -> DataFrame:
    """One row per ``source`` of ``rows`` (id, source and what ``size`` needs): source_size, target, and
    which documents are taken once more than ``whole`` times: those whose (draw, id) is below
    (last_draw, last_id), while that document itself gives ``part`` units."""
    work_root(rows.sparkSession)
    # The draws fall into 4096 cells in their order; only the one where the target is met is looked at closely.
    rows = rows.withColumn("draw", _draw(F.col("id"), seed)).withColumn("cell", F.shiftright("draw", 52))
    cells = rows.groupBy("source", "cell").agg(F.coalesce(F.sum(size), F.lit(0)).alias("cell_size")).checkpoint()
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("weight_of"), "weight")
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("weight_of")), "left").drop("weight_of").checkpoint()
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    targets = (water_filling(sources, total, max_repeats).withColumn("whole", whole)
               .withColumn("extra", (F.round("target") - F.col("whole") * F.col("source_size")).cast("long")))
    after = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell"))
    met = (cells.withColumn("after", after).withColumnRenamed("source", "of")
           .join(targets.select("source", "extra"), F.col("of").eqNullSafe(F.col("source")))
           .where((F.col("after") > F.col("extra")) & (F.col("after") - F.col("cell_size") <= F.col("extra")) & (F.col("cell_size") > 0))
           .select("of", F.col("cell").alias("of_cell"), (F.col("extra") - F.col("after") + F.col("cell_size")).alias("missing")))
    close = (rows.join(F.broadcast(met) if sources.count() <= BROADCAST_SOURCES else met,
                       F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("of_cell")))
             .select("of", "draw", "id", "missing", F.coalesce(size, F.lit(0)).alias("size")))
    up_to = F.sum("size").over(Window.partitionBy("of").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0))
    last = (close.withColumn("up_to", up_to).where(F.col("up_to") > F.col("missing"))
            .groupBy("of").agg(F.min(F.struct("draw", "id", (F.col("missing") - F.col("up_to") + F.col("size")).alias("part"))).alias("last")))
    return (targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "whole", F.col("last.draw").alias("last_draw"),
                    F.col("last.id").alias("last_id"), F.col("last.part").alias("part")).checkpoint())


def mix_sources(docs: DataFrame, size: Column, weights: DataFrame, total_share: float = 1.0, max_repeats: float = 2.0,
                id_col: str = "doc_id", source_col: str = "source", seed: int = 0, into: str = "mix") -> DataFrame:
    """``docs`` with one more column, the struct ``into`` of size, source_size, target and taken.

    ``size`` counts a document's units, such as words, and ``weights`` has ``source`` and ``weight``; a
    null source is a source like others. The mix has ``total_share`` times the units of all
    documents. ``taken`` is a multiple of the document's size, but for one document of each source
    that also gives just the part that is still missing: a source's sum is its target, rounded.

    Which documents are taken once more depends on ``seed`` and the ids alone, so reruns agree.
    Ids should be unique: rows that share the id of the partly taken document all give that part.
    Documents of null or no size take part with 0, and an empty table stays empty. A column of
    ``docs`` with the name ``into`` is replaced.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.cast("long").alias("size"))
    plan = mixing_plan(rows, F.col("size"), weights, total_share, max_repeats, seed)
    docs = docs.drop(into)
    planned = free_name(docs, "plan")
    plan = plan.select(F.struct(*plan.columns).alias(planned))
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    own = docs.withColumn(into, F.coalesce(size.cast("long"), F.lit(0)))
    own = own.join(plan, F.col(source_col).eqNullSafe(F.col(planned)["source"]))
    p, n = F.col(planned), F.col(into)
    order = F.struct(_draw(F.col(id_col), seed).alias("draw"), F.col(id_col).alias("id"))
    last = F.struct(p["last_draw"].alias("draw"), p["last_id"].alias("id"))
    more = F.when(p["last_draw"].isNull(), 0).when(order < last, n).when(order == last, p["part"]).otherwise(0)
    return own.withColumn(into, F.struct(n.alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"),
                                         (p["whole"] * n + more).cast("long").alias("taken"))).drop(planned)


def repeated(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """The mix itself: each document as often as ``into`` says, always whole. The one of each source that is
    taken in part is rounded, so a source comes within half a document of its target."""
    times = F.round(F.col(into)["taken"] / F.col(into)["size"]).cast("int")
    copy = free_name(mixed, "copy")
    return mixed.where(F.col(into)["taken"] > 0).withColumn(copy, F.explode(F.array_repeat(F.lit(0), times))).drop(copy, into)
