"""CSV files in GB18030: all texts come back, and large files are read by several tasks."""

import pytest

from sparecast.sources import storage
from sparecast.sources.csv import has_line_breaks_in_quotes, read_csv, write_csv

#: Made-up texts. The second byte of some of these characters is a backslash or a letter in GB18030.
TEXTS = ["00012", "发动机 总成", "a,b", 'say "x"', "誠乗俓\\", "両,\"", " ", None]


@pytest.mark.parametrize("extra", [[], ["two\nlines", '誠"\n",']])
def test_texts_come_back(spark, extra):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + extra)], "n int, part string")
    path = storage.new_work_dir(spark, "test-csv")
    write_csv(df, path, "GB18030", single_file=True)
    assert has_line_breaks_in_quotes(spark, path, "GB18030") == bool(extra)
    found = read_csv(spark, path, df.schema, "GB18030")
    assert sorted(found.collect()) == sorted(df.collect())


def test_one_large_file_gives_several_tasks(spark):
    df = spark.range(200_000).selectExpr("cast(id as int) n", "concat('零件 ', id) part")
    path = storage.new_work_dir(spark, "test-csv")
    write_csv(df, path, "GB18030", single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        found = read_csv(spark, path, df.schema, "GB18030")
        assert found.rdd.getNumPartitions() > 3 and found.exceptAll(df).count() == 0 and found.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
