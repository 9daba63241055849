"""The corpus pipeline: every stage's decisions take effect and columns stay."""

import os

import corpus_pipeline
from chanalytics.llm.storage import stored
from chanalytics.session import checkpoint_dir


def test_stages_hand_on_what_they_keep(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, sf_small), "stage")
        assert result.columns == columns
        n = result.count()
        assert 0 < n < kept or name == "language mix"
        docs, kept = result, n
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_small).count() == kept


def test_odd_documents_pass_every_stage(spark, sf_small):
    text = "the quick brown fox and the lazy dog sat on a log by the river with some friends who came from far away to see it " * 1
    rows = [(1, None, None, "x", 0), (2, "", "en", None, 0), (None, text, "en", "x", 1), (4, text, "en", "x", 1), (5, text, "fr", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "odd")
        assert docs.columns == ["doc_id", "text", "lang", "kept", "n_words"]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf_small).count() == 0


def test_rows_with_repeated_or_missing_ids_are_filtered(spark, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").where("length(text) > 100").first()["text"]
    good = "the quick brown fox and the lazy dog sat on a log by the river with some friends who came from far away to see it"
    docs = spark.createDataFrame([(7, good), (7, good), (None, good), (None, "# $ %"), (7, "# $ %"), (None, item), (7, item)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.keep_good_texts(spark, docs, sf_small)
    assert kept.where("text = '# $ %'").count() == 0 and kept.where(kept["text"] == good).count() == 3
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf_small)
    assert sorted(map(tuple, kept.where(kept["text"] == good).collect())) == [(7, good)]
    assert kept.count() == 3
    kept = corpus_pipeline.drop_benchmark_texts(spark, docs, sf_small)
    assert kept.where(kept["text"] == item).count() == 0 and kept.count() == 5


def test_each_text_is_measured_once_to_judge_it(spark, sf_small, capsys):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    corpus_pipeline.keep_good_texts(spark, docs, sf_small).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_only_the_token_files_are_left(spark, sf_small):
    folder = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    result = corpus_pipeline.run(spark, sf_small)
    left = sorted(name.split("-")[0] + "-" + name.split("-")[1] for name in set(os.listdir(folder)) - before)
    assert result.count() > 0 and left == ["token-shard", "token-shards"]
