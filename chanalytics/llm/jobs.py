"""Each operator over the tables of a folder, reduced to one compact row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanalytics.llm import (decontaminate, fill_in_middle, main_text, mixing, personal_data, quality_rules,
                             secret_scan, token_shards, warc)
from chanalytics.llm.collocations import find_collocations
from chanalytics.llm.near_duplicates import duplicate_classes
from chanalytics.llm.packing import pack_documents
from chanalytics.llm.repeated_passages import remove_repeated
from chanalytics.llm.storage import new_folder, stored
from chanalytics.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
# Shares of the words that each language should supply.
LANGUAGE_SHARES = {"en": 0.55, "fr": 0.16, "de": 0.16, "es": 0.13}


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that repeat in passages of 400 bytes or more, and a digest of the rest."""
    return remove_repeated(read_table(spark, sf_dir, "documents"), with_text=False).drop("kept")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that also stand in benchmark items, and the items found."""
    found = decontaminate.find_passages(read_table(spark, sf_dir, "documents"),
                                        read_table(spark, sf_dir, "benchmark"))
    n_hit = decontaminate.count_hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read_table(spark, sf_dir, "pages"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and list the records."""
    files = warc.write_archives(read_table(spark, sf_dir, "pages"), new_folder(spark, "archives"))
    return warc.read_archives(files, with_payload=False).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in each document."""
    found = stored(personal_data.find_candidates(read_table(spark, sf_dir, "documents")), "personal-data")
    return personal_data.classify(found).drop("candidates")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in each document."""
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents"))


def mixed_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to take each document so that the languages meet their shares of the words."""
    return mixing.mix(read_table(spark, sf_dir, "documents"), LANGUAGE_SHARES)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures of each document, its probability to be good and whether to keep it."""
    measured = stored(quality_rules.measure(read_table(spark, sf_dir, "documents")), "text-quality")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "p_good")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return duplicate_classes(read_table(spark, sf_dir, "documents"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into packed shards, read them back and list each document's ids."""
    shards = token_shards.write_token_shards(
        read_table(spark, sf_dir, "documents"), tokenizer_file(), new_folder(spark, "token-shards"))
    return token_shards.read_token_shards(shards)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the token ids of each document stand among as few sequences of 1024 ids as possible."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return find_collocations(read_table(spark, sf_dir, "documents"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    texts = fill_in_middle.transform(read_table(spark, sf_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
