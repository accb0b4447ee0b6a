"""From raw documents to packed training sequences.

Each stage takes all rows that the one before it kept.  All but the last return
the columns of ``documents``: ``doc_id, text, lang, source, n_chars``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import fertility, mixing, near_copies, packing, personal, tokens
from dayloom.llm.queries import PACKING_VOCABULARY
from dayloom.llm.words import send_small_batches
from dayloom.sources.tables import read_table
from dayloom.workspace import checkpoint_dir, remove_own_folder, scratch_folder


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not plainly bad and lie within their language's
    tokeniser bands.  The rows are written beside their figures, which takes far
    less than tokenising every text again once the bands are known."""
    checkpoint_dir(spark)
    send_small_batches(spark)
    ranks = [tokens.read_ranks(tokens.vocabulary_path(name)) for name in fertility.VOCABULARIES]
    figures = fertility.text_figures(F.col("text"), ranks)
    measured = docs.select(F.struct("*").alias("row"), "lang", figures.alias("figures")).checkpoint()
    judged = fertility.within_bands(measured, fertility.fit_bands(measured, "lang"), "lang")
    return judged.where(~fertility.plainly_bad() & F.col("kept")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one of the smallest
    id, null being the largest; repeated rows become one.  Different texts that
    share an id are different documents."""
    send_small_batches(spark)
    groups = near_copies.near_copy_groups(docs).withColumn("text_group", F.coalesce("text_group", "row_hash"))
    first = F.min_by("row_hash", F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))
    one = groups.groupBy("text_group").agg(first.alias("row_hash")).select("row_hash")
    rows = docs.select(F.struct("*").alias("row"), near_copies.row_hash("doc_id", "text").alias("row_hash"))
    return rows.join(one, "row_hash").dropDuplicates(["row_hash"]).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in each text by its kind."""
    send_small_batches(spark)
    masked = docs.withColumn("text", personal.redact(personal.fit_personal(docs), F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    checkpoint_dir(spark)
    size, draw = mixing.word_count("text"), mixing.draw(7, "doc_id", "text")
    rows = docs.select("source", size.alias("size"), draw.alias("draw")).checkpoint()
    plan = mixing.mixing_plan(rows, mixing.cycling_weights(rows))
    mixed = mixing.repeat_counts(docs.select(F.struct("*").alias("row"), "source", draw.alias("draw")), plan)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of one length."""
    send_small_batches(spark)
    return packing.pack_sequences(docs, tokens.read_ranks(tokens.vocabulary_path(PACKING_VOCABULARY)))


STAGES = [
    ("quality", drop_bad_text),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared
    checkpoint folder, read again by the next, and removed once that is written."""
    docs, done = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        path = scratch_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        if done:
            remove_own_folder(spark, done)
        docs, done = spark.read.parquet(path), path
    return docs
