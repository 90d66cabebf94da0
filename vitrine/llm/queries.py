"""Ready-made jobs over a folder of corpus tables.

Each takes the session and the folder with ``documents.parquet``, ``embeddings.parquet`` and so
on, runs over whole tables and whole texts, and returns its full result. Texts and token ids are
given as check sums; the operators return them in full. Tokenizer files are looked for in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (chat, decontamination, filter_audit, language, lines, near_duplicates, neighbours, packing,
                         page_wrappers, passages, sharding, tokens)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"), words=2)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors for every fiftieth vector, out of all others."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    shards = sharding.shard_documents(read(spark, folder, "documents"), shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy token counts of every document, to plan budgets before any text is tokenized."""
    vocabulary = tokens.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    return tokens.count_tokens(read(spark, folder, "documents"), vocabulary)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Check sums of every conversation of ``turns`` as formatted for training."""
    return chat.conversation_digests(chat.format_log(chat.events_from_turns(turns)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_documents(read(spark, folder, "documents"), packing.read_ranks(file), packing.read_added_tokens(file))
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out from learning."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)))
    samples = language.learn_languages(docs.where("NOT held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), samples).drop("text")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontamination.find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 20-word passages that occur earlier."""
    kept = passages.drop_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the long lines that 5 or more documents share."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    kept = lines.drop_shared_lines(docs, lines.index_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_wrappers.extract_main_text(read(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at every step of all their orders, per language."""
    return filter_audit.audit_filters(filter_audit.judge_documents(read(spark, folder, "documents"),
                                                                   read(spark, folder, "labels")))
