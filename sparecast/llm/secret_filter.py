"""Finds candidate secrets in texts and sorts out false positives with a random forest.

Candidates are long runs of characters with a digit, and whatever is assigned to a password, key or token. The forest looks at their length, at the
changes between kinds of characters, at how much of them dictionary words cover, at the path and at
the neighbouring words, and learns from findings that people have labelled. Everything is done with
DataFrame functions and Spark's own forest, inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a candidate that are kept for the neighbouring words.
CONTEXT = 40

#: Words that fill placeholders, but not random secrets. The words of the documents themselves come on top.
PLACEHOLDERS = ("access", "account", "admin", "build", "change", "client", "config", "default", "demo", "dummy", "example",
              "file", "image", "index", "insert", "name", "page", "password", "placeholder", "release", "replace", "sample",
              "secret", "server", "test", "token", "user", "value", "version", "your")
SECRET_WORDS = "api|auth|bearer|credential|key|pass|passwd|password|private|pwd|secret|token"
#: What a name with a secret word is set to, of any kind and from 4 characters on, or a long run with a digit. A
#: name ends at its "="; only padding at the end of a run belongs to it. The short look back spares most places the long one.
CANDIDATE = (r"""(?<=[=:>]\s{0,3}["'`]?)(?<=(?i:""" + SECRET_WORDS + r""")s?(?:[_-][A-Za-z0-9_-]{0,20})?["'`]?\s{0,3}[=:>]{1,2}\s{0,3}["'`]?)"""
             r"""(?![=:>])[^\s"'`]{3,}[^\s"'`,;.)]"""
             r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}(?![A-Za-z0-9_+/=-])")
OTHER_WORDS = "card|checksum|commit|digest|guid|hash|id|md5|order|phone|revision|sha|sha1|sha256|uuid"
TEST_PATHS = "demo|doc|docs|example|examples|fixture|fixtures|mock|sample|spec|test|tests"

#: So many of the commonest words are taken from the documents, with so many letters at least.
COMMON_WORDS, LETTERS = 500, 4

FEATURES = ("size", "changes", "digits", "capitals", "distinct", "hexadecimal", "in_dictionary", "test_path", "secret_word",
            "other_word", "assigned", "quoted")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row per candidate: ``id``, ``nth`` (from 0, within the text), ``path``, ``finding`` and the
    characters ``before`` and ``after`` it. Whole texts are searched; null and empty ones have none."""
    path = F.lit("") if path_col is None else F.coalesce(F.col(path_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), path.alias("path"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where(F.col("text").rlike(CANDIDATE)).select(
        "id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split("text", CANDIDATE, -1).alias("between"))
    found = F.transform("found", lambda c, i: F.struct(
        i.cast("long").alias("nth"), c.alias("finding"), F.right(F.get("between", i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(CONTEXT)).alias("after")))
    return rows.select("id", "path", F.explode(found).alias("f")).select("id", "path", "f.*")


def common_words(docs: DataFrame, text_col: str = "text", most: int = COMMON_WORDS) -> tuple[str, ...]:
    """PLACEHOLDERS and the ``most`` words found in the most documents: words of ASCII letters, in lower case.
    Counted over all documents; only these few words reach the driver."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col).cast("string")), "[^a-z]+"))
    found = docs.select(F.explode(words).alias("word")).where(F.char_length("word").between(LETTERS, 20)).groupBy("word").count()
    top = found.orderBy(F.desc("count"), "word").limit(most).collect()
    return tuple(sorted({*PLACEHOLDERS, *(r["word"] for r in top)}))


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.char_length(text), F.lit(1))


def described(findings: DataFrame, dictionary: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Adds the columns FEATURES to findings with path, before, finding and after; nulls count as empty."""
    finding, path, before, after = (F.coalesce(F.col(c), F.lit("")) for c in ("finding", "path", "before", "after"))
    longest_first = "|".join(sorted(dictionary, key=len, reverse=True))
    near = F.concat(F.regexp_extract(before, r"(\w*)\W*(\w*)\W*$", 0), F.lit(" "), F.regexp_extract(after, r"^\W*\w*", 0))

    def flag(c: Column) -> Column:
        return c.cast("double")

    def names(words: str) -> str:
        return rf"(?i)(?<![a-z0-9])({words})(?![a-z0-9])"

    return findings.withColumns({
        "size": F.char_length(finding).cast("double"),
        "changes": _share(finding, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "digits": _share(finding, "[0-9]"), "capitals": _share(finding, "[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(finding, ""))) / F.greatest(F.char_length(finding), F.lit(1)),
        "hexadecimal": flag(finding.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "in_dictionary": 1 - F.char_length(F.regexp_replace(finding, f"(?i){longest_first}", "")) / F.greatest(F.char_length(finding), F.lit(1)),
        "test_path": flag(path.rlike(names(TEST_PATHS))), "secret_word": flag(near.rlike(rf"(?i)({SECRET_WORDS})(?![a-z])")),
        "other_word": flag(near.rlike(names(OTHER_WORDS))), "assigned": flag(before.rlike(r"[=:]\s*[\"'`]?$")),
        "quoted": flag(before.rlike("[\"'`]$") & after.rlike("^[\"'`]"))})


def fit_secret_filter(labelled: DataFrame, dictionary: tuple[str, ...] = PLACEHOLDERS, trees: int = 40, depth: int = 8, seed: int = 17) -> PipelineModel:
    """A forest for findings like those of :func:`candidates` with ``label``, 1 for a secret and 0 for a
    false positive. Rows with another label are left out; at least one row must be left. Repeated rows count
    each time, and nulls in the other columns count as empty."""
    rows = described(labelled.withColumn("label", F.col("label").cast("double")).where("label in (0, 1)"), dictionary)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label",
                                    probabilityCol="probability", featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def _voted(findings: DataFrame, model: PipelineModel, dictionary: tuple[str, ...]) -> DataFrame:
    votes = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(described(findings, dictionary)).withColumn("score", F.coalesce(votes, F.lit(0.0)))


def score_findings(findings: DataFrame, model: PipelineModel, dictionary: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """id, nth, finding and ``score``, the share of the forest's votes for a secret, of each finding. Repeated
    findings get equal scores, nulls count as empty, and without findings there are no rows."""
    return _voted(findings.select("id", "nth", "path", "finding", "before", "after"), model, dictionary).select("id", "nth", "finding", "score")


def held_out_error(labelled: DataFrame, threshold: float = 0.5, dictionary: tuple[str, ...] = PLACEHOLDERS, **settings) -> dict[str, float | None]:
    """``precision`` and ``recall`` of a filter that reports scores from ``threshold`` on: fitted on four fifths of
    the labelled findings and tested on the rest, by a hash of the finding, so that no string is in both.
    None where nothing was reported, or where the rest has no secret."""
    rest = F.pmod(F.xxhash64("finding"), F.lit(5)) == 0
    scored = _voted(labelled.where(rest), fit_secret_filter(labelled.where(~rest), dictionary, **settings), dictionary)
    secret, reported = F.col("label") == 1, F.col("score") >= threshold
    hits, real, all_reported = scored.agg(F.count_if(secret & reported), F.count_if(secret), F.count_if(reported)).first()
    return {"precision": hits / all_reported if all_reported else None, "recall": hits / real if real else None}
