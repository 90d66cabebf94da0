"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents so far, folder of the tables) and returns the documents it
keeps, with the columns they came with; the last returns tokenized pieces with their places.
``run`` stores every stage's result in the folder of ``spark.checkpoint.dir`` and goes on from
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import decontamination, language, lines, near_duplicates, packing
from vitrine.llm.queries import read, tokenizer_file
from vitrine.sources.tables import materialize


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 1000 rows; the default of 10,000 costs each task much memory.

    The setting has to hold while a stage's result is computed; ``run`` puts it back at the end.
    """
    spark.conf.set(BATCH_ROWS, "1000")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all but the ``used`` columns in one, so that no stage's own columns clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None).cast("struct<none: int>")).alias("_others"))


def put_back(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """Undo ``set_aside``: the original ``columns`` in their order."""
    return docs.select(*[F.col(c) if c in used else F.col("_others")[c].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter.

    Where no document is labelled there is no language to learn, and the letters alone decide.
    """
    short_batches(spark)
    samples = language.learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.identify_language(set_aside(docs, "doc_id", "text"), samples)
    return put_back(judged.where(F.col("lang_pred") != language.UNKNOWN), docs.columns, "doc_id", "text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take long lines that 5 or more documents share out of all but one of them."""
    short_batches(spark)
    kept = put_back(lines.drop_shared_lines(set_aside(docs, "doc_id", "text"), lines.index_lines(docs)),
                    docs.columns, "doc_id", "text")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def with_text_keys(docs: DataFrame) -> DataFrame:
    """Drop repeated rows of (``doc_id``, ``text``) and add ``_key``, which no two of the others share.

    It is the ``doc_id``, except for further texts under one id: those get a hash above 2**62.
    Rows without an id all stay and have no key.
    """
    text_hash = F.xxhash64("text")
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy("doc_id")
                           .agg(F.count(F.lit(1)).alias("rows"), F.min(text_hash).alias("_first"))
                           .where("rows > 1").drop("rows"))
    if repeated.isEmpty():
        return docs.withColumn("_key", F.col("doc_id").cast("long"))
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    several = (docs.join(repeated, "doc_id").dropDuplicates(["doc_id", "text"])
               .withColumn("_key", F.when(text_hash == F.col("_first"), F.col("doc_id").cast("long")).otherwise(own)))
    single = docs.join(repeated, "doc_id", "left_anti").withColumn("_key", F.col("doc_id").cast("long"))
    return materialize(single.unionByName(several.drop("_first")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each repeated document.

    Different texts under one id are judged as documents of their own.
    """
    short_batches(spark)
    keyed = with_text_keys(set_aside(docs, "doc_id", "text"))
    copies = (near_duplicates.find_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
              .where("NOT kept").select(F.col("doc_id").alias("_key")))
    return put_back(keyed.join(copies, "_key", "left_anti"), docs.columns, "doc_id", "text")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    short_batches(spark)
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 1024 tokens.

    The places are returned with a check sum of the token ids, which are larger than the texts.
    """
    short_batches(spark)
    file = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, packing.read_ranks(file), packing.read_added_tokens(file))
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    docs = read(spark, folder, "documents")
    before = spark.conf.get(BATCH_ROWS)
    try:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, folder))
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return docs
