"""The whole way from raw documents to token ids, on a few rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = "ba den ki lom mu nar pel ri sot tu vea wix".split()


def write(spark, folder, name, rows, schema, **more):
    table = spark.createDataFrame(rows, schema)
    for column, value in more.items():
        table = table.withColumn(column, F.lit(value))
    table.write.parquet(f"{folder}/{name}.parquet")


def test_one_of_each_group_stays(spark, scratch):
    rng = random.Random(8)

    def text(lines=12):
        return [" ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(15)) for _ in range(lines)]

    leaked, copied, clean = text(), text(), text()
    near = [[*copied[:k], text(1)[0], *copied[k + 1:]] for k in range(10)]
    docs = [leaked, clean, copied, *[copied] * 20, *near, ["too short"], ["same word"] * 90]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(docs)] + [(900, None), (901, ""), (902, " \n ")]
    write(spark, scratch, "documents", rows, "doc_id bigint, text string", lang="en", source="web", n_chars=1, row="x", line="x", task="x", ids="x")
    write(spark, scratch, "labels", [(1, 1), (None, None)], "doc_id bigint, quality int")
    write(spark, scratch, "benchmark", [(7, leaked[3]), (None, None)], "item_id bigint, text string")
    got = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in got) == [1, 2]
    assert all(len(r.ids) > 100 for r in got)


def test_empty_tables(spark, scratch):
    write(spark, scratch, "documents", [], "doc_id bigint, text string, lang string, source string, n_chars int")
    write(spark, scratch, "labels", [], "doc_id bigint, quality int")
    write(spark, scratch, "benchmark", [], "item_id bigint, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
