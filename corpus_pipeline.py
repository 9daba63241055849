"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last one writes them as token ids and returns the
list of documents in the written files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanalytics.llm import decontaminate, mixing, quality_rules, token_shards
from chanalytics.llm.jobs import LANGUAGE_SHARES, tokenizer_file
from chanalytics.llm.near_duplicates import duplicate_classes
from chanalytics.llm.storage import discard, new_folder, stored, stored_alone, use_small_batches
from chanalytics.sources.tables import read_table


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, each with its row, so that rows are judged and dropped in place."""
    use_small_batches(docs.sparkSession)
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules judge bad."""
    # Texts are measured twice, which costs less than storing or shuffling them.
    learned = quality_rules.learn_votes(quality_rules.measure(docs))
    judged = quality_rules.judge(quality_rules.measure(_whole_rows(docs), "row"), learned=learned)
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate texts keep one row, that with the smallest id."""
    # Ids may repeat or be missing, so rows get a key of their own. It is stored, since numbers given anew might differ.
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    rows = keyed.drop("doc_id").withColumnRenamed("_row", "doc_id")
    classes = stored(duplicate_classes(rows).withColumnRenamed("doc_id", "_member"), "duplicate-classes")
    # Only classes of several rows are looked into.
    several = classes.where("_member <> class_id").select("class_id").distinct()
    members = stored(classes.join(several, "class_id").join(
        keyed.select("_row", "doc_id"), F.col("_member") == F.col("_row")).select(
        "class_id", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row").alias("place")), "duplicates")
    first = members.groupBy("class_id").agg(F.min("place").alias("first"))
    further = stored(members.join(first, "class_id").where("place._row <> first._row").select(
        F.col("place._row").alias("_dropped")), "further-copies")
    return keyed.join(further, F.col("_row") == F.col("_dropped"), "left_anti").drop("_row")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of which a twentieth or more stands in benchmark items."""
    found = decontaminate.find_passages(_whole_rows(docs), read_table(spark, sf_dir, "benchmark"), "row")
    contaminated = decontaminate.is_contaminated(decontaminate.count_hit_words(), F.col("n_words"))
    return found.where(~contaminated).select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out texts so that the languages meet their shares of the words."""
    rates = mixing.mix(docs, LANGUAGE_SHARES).select(F.col("doc_id").alias("_mixed_id"), F.col("copies").alias("_copies"))
    return (docs.join(rates, docs["doc_id"].eqNullSafe(F.col("_mixed_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
            .select(*(docs[name] for name in docs.columns)))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as packed token ids and list the documents of the written files."""
    shards = token_shards.write_token_shards(docs, tokenizer_file(), new_folder(spark, "token-shards"))
    return token_shards.read_token_shards(shards)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("language mix", mix_languages),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again.

    A stage's own tables, and its documents, are deleted once the next result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        kept = stored_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    # The last stage has written its files when it returns.
    written = STAGES[-1][1](spark, docs, sf_dir)
    discard(docs)
    return written
