"""Pipeline stages on documents whose ids are missing or repeated."""

import pyarrow as pa

from wardbook.llm import stages
from wardbook.llm.tables import staged

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards boil a cup of tea."


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, "text string, doc_id long").repartition(3)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(map(tuple, found.collect()), key=str)


def test_one_copy_stays_of_rows_without_ids_of_their_own(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(text, None), (text, 5), (text, 5), (text, 3), ("other", 3), ("third", None), ("third", None)]
    expected = sorted([(text, 3), ("other", 3), ("third", None)], key=str)
    assert kept(stages.without_copies, spark, rows) == expected
    assert kept(stages.without_near_copies, spark, [*rows, (text + " more", None)]) == expected


def test_benchmark_items_are_dropped_row_by_row(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(f"a {ITEM}", None), (f"b {ITEM}", 1), ("clean", 1), ("clean too", None)]
    assert kept(stages.without_benchmark, spark, rows, scratch) == sorted([("clean", 1), ("clean too", None)], key=str)


def test_toxic_texts_are_dropped_row_by_row(spark, scratch):
    # Made-up insults in texts with and without ids.
    texts = [(f"you {'grumblor' if i % 2 else 'neighbour'} went home number {i}", i) for i in range(400)]
    spark.createDataFrame([(i, i % 2) for _, i in texts], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = kept(stages.without_toxic, spark, [*texts, ("a grumblor", None), ("a neighbour", None), ("a neighbour", 1)], scratch)
    assert [row for row in found if row[0].startswith("a ")] == [("a neighbour", 1), ("a neighbour", None)]
    assert not any("grumblor" in text for text, _ in found)


def test_python_workers_get_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    found = [row.n for row in staged(spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) == 5000
    assert max(found) <= 1000
    assert spark.conf.get(setting) == before
