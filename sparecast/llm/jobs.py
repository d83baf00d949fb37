"""Every corpus operator as a job over the tables of a folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.llm import toxicity as tox
from sparecast.llm.decontaminate import benchmark_hits
from sparecast.llm.fingerprint import edit_resistance
from sparecast.llm.licenses import license_notices
from sparecast.llm.mixing import mix_sources, word_count
from sparecast.llm.near_duplicates import near_duplicates
from sparecast.llm.quality import cotrained_quality
from sparecast.llm.records import read_token_records, write_token_records
from sparecast.llm.repeated_passages import repeated_passages
from sparecast.llm.whitening import whitened
from sparecast.sources.storage import new_work_dir

#: Licences whose exact notices are counted apart from the altered ones.
EXACT_LABELS = ("mit", "apache-2", "cc-by-nc")
#: Weights of the sources in their order, again and again; size of the mix; most repetitions.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (3, 1, 2), 1.5, 2.0
#: Token that ends a document, and score from which a document counts as toxic.
END_ID, TOXIC_FROM = 2, 0.7
#: Score from which a document counts as good.
GOOD_FROM = 0.5
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: how many stand there word by word, where the first and the
    last one starts, their labels, all labels with those of altered notices, and the best match."""
    found = license_notices(table(spark, data_dir, "documents"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["label"].isin(*EXACT_LABELS))
    places = F.transform("exact", lambda n: n["first_word"])

    def joined(notices: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.withColumn("exact", exact).select(
        F.col("id").alias("doc_id"), "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined("exact").alias("base_labels"), joined("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"))


def source_weights(docs: DataFrame) -> DataFrame:
    """The weights of MIX_WEIGHTS in turn for the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in MIX_WEIGHTS])
    return docs.select("source").distinct().select("source", F.get(weights, F.pmod(place, F.lit(len(MIX_WEIGHTS)))).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that has 1.5 times the words of all documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, F.col("size"), source_weights(docs), MIX_SHARE, MIX_REPEATS)
    return mixed.select("doc_id", "mix.*")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, and how alike they are."""
    return edit_resistance(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by runs of two words."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2).withColumnRenamed("id", "doc_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return hits.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the token ids of every document as binary records and reports what the files hold."""
    path = new_work_dir(spark, "token-records")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_records(table(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_token_records(spark, path).withColumnRenamed("id", "doc_id")


def held_out(ident: Column) -> Column:
    """A third of all ids, of which no label is learnt."""
    return F.pmod(F.crc32(ident.cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that saw no label of the held-out ones."""
    docs = table(spark, data_dir, "documents")
    model = tox.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), tox.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and its metadata, and whether to keep it."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = cotrained_quality(table(spark, data_dir, "documents"), labels, metadata=("source", "lang", "n_chars"))
    return scored.withColumnRenamed("id", "doc_id").withColumn("kept", F.col("score") >= GOOD_FROM)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    found = repeated_passages(table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(F.col("id").alias("doc_id"), "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its first eight components, scaled to unit variance; a row for each of them."""
    rows = whitened(table(spark, data_dir, "embeddings"))
    return rows.select(F.col("id").alias("vec_id"), "n", F.col("deviation").cast("long").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
