"""Stages of the corpus pipeline on rows that repeat or have no doc_id."""

import corpus_pipeline as pipeline
from corpus_rows import made_up_words

DOCS = "doc_id long, text string, source string"


def counted(docs):
    return {(r.doc_id, r.text): r["count"] for r in docs.groupBy("doc_id", "text").count().collect()}


def test_rows_without_an_id_lose_repeated_lines(spark):
    run = "\n".join(f"a line of seven words and {i}" for i in range(3))
    docs = spark.createDataFrame([(1, run, "x"), (None, f"own\n{run}", "x"), (None, run, "x"), (None, f"{run}\n\n", "x")], DOCS)
    assert counted(pipeline.drop_repeated_lines(spark, docs, "")) == {(1, run): 1, (None, "own"): 1}


def test_lines_are_cut_without_python_workers(spark):
    """A Python function over the texts would run twice, since its result is filtered, each time in a worker of its own."""
    run = "\n".join(f"a line of seven words and {i}" for i in range(3))
    docs = spark.createDataFrame([(1, run, "x"), (2, f"{run}\nown", "x")], DOCS)
    kept = pipeline.drop_repeated_lines(spark, docs, "")
    assert "Python" not in kept._jdf.queryExecution().optimizedPlan().toString()
    assert counted(kept) == {(1, run): 1, (2, "own"): 1}


def test_one_of_equal_rows_stays(spark):
    one, two, three = (" ".join(made_up_words(60, i)) for i in range(3))
    docs = spark.createDataFrame([(1, one, "x")] * 30 + [(None, two, "x")] * 3 + [(None, one, "x"), (2, three, "x")], DOCS)
    got = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns and counted(got) == {(1, one): 1, (None, two): 1, (2, three): 1}


def test_leaks_in_rows_without_an_id_go(spark, tmp_path):
    item, clean = (" ".join(made_up_words(40, i)) for i in range(2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"before {item} after", "x"), (None, clean, "x")], DOCS)
    assert counted(pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))) == {(None, clean): 1}
