"""Headered CSV files in UTF-8 or GB18030, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("part_id", T.StringType()),
        T.StructField("ds", T.TimestampNTZType()),
        T.StructField("grain", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("frequency_class", T.StringType()),
        T.StructField("price_class", T.StringType()),
        T.StructField("volume_class", T.StringType()),
        T.StructField("has_substitute", T.StringType()),
        T.StructField("assembly", T.StringType()),
        T.StructField("slow_moving", T.StringType()),
    ]
)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Spark only accepts its standard charsets unless the legacy Java charset list is on;
    GB18030 needs it. Set at run time, since the session may belong to someone else."""
    if encoding.replace("-", "").lower() not in ("utf8", "usascii", "iso88591", "utf16", "utf16be", "utf16le", "utf32"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def has_line_breaks_in_quotes(spark: SparkSession, path: str, encoding: str = "utf-8") -> bool:
    """Whether any line of CSV files has an opening quote without its closing one."""
    _allow_charset(spark, encoding)
    # Lines as they are: no text holds the separator, and nothing counts as a quote.
    lines = spark.read.option("encoding", encoding).option("sep", "\x01").option("quote", "").schema("line string").csv(path)
    quotes = F.regexp_count(F.regexp_replace("line", r"\\.", ""), F.lit('"'))
    return bool(lines.where(quotes % 2 == 1).take(1))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "utf-8",
             timestamp_format: str = TIMESTAMP_FORMAT, multi_line: bool | None = None) -> DataFrame:
    """Headered CSV with ``schema`` (no inference: part numbers keep their leading zeros).
    Empty fields are NULL; malformed rows fail the read instead of turning into NULLs.

    Large files are split at line ends between tasks, which is safe in UTF-8 and GB18030. With ``multi_line``,
    for texts with line breaks, each file is read by one task. By default the lines are looked
    through first, also in parallel, to see whether that is needed."""
    _allow_charset(spark, encoding)
    if multi_line is None:
        multi_line = has_line_breaks_in_quotes(spark, path, encoding)
    return (
        spark.read.option("header", True).option("encoding", encoding).option("mode", "FAILFAST")
        .option("timestampNTZFormat", timestamp_format).option("multiLine", multi_line)
        .schema(schema).csv(path)
    )


def write_csv(df: DataFrame, path: str, encoding: str = "utf-8", single_file: bool = False,
              timestamp_format: str = TIMESTAMP_FORMAT, mode: str = "error") -> None:
    """Headered CSV; NULL as an empty field, texts quoted where needed and kept as they are, blanks included."""
    _allow_charset(df.sparkSession, encoding)
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("encoding", encoding)
     .option("timestampNTZFormat", timestamp_format).option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_monthly_csv(spark: SparkSession, path: str, encoding: str = "GB18030", multi_line: bool | None = None) -> DataFrame:
    """The monthly demand export: headered CSV, GB18030 by default, typed by ``MONTHLY_SCHEMA``. ``multi_line`` as in ``read_csv``."""
    df = read_csv(spark, path, MONTHLY_SCHEMA, encoding, multi_line=multi_line)
    return df.select(*[F.col(f.name) for f in MONTHLY_SCHEMA.fields])
