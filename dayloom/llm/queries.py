"""Reports over the table ``documents`` (``doc_id, text, lang, source``) of a
folder: each applies one operator to every row and whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm import fertility, filter_audit, language, mixing, near_copies, packing, personal, phrases, resampling, secrets, sharding, tokens
from dayloom.sources.tables import read_table
from dayloom.workspace import checkpoint_dir

SHARDS = 24
PACKING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document.  A quarter of the documents, by a
    checksum of their id, is held out of training to measure accuracy on."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(filters, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of assignments, access keys and hexadecimal
    keys, a digest of their places, and the places of all kinds."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", *[_count(F.col("found"), k) for k in ("assign", "access", "hex")], F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document by its id, and the shard it would have
    if one were added."""
    docs, text, key = read_table(spark, root, "documents"), F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.jump_shard(key, SHARDS).alias("shard"),
        sharding.jump_shard(key, SHARDS + 1).alias("grown_shard"),
    )
    return sharding.number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and repetition counts and tokeniser figures of each document, and
    whether it is kept: not plainly bad, and within its language's bands."""
    docs = read_table(spark, root, "documents")
    checkpoint_dir(spark)
    ranks = [tokens.read_ranks(tokens.vocabulary_path(name)) for name in fertility.VOCABULARIES]
    measured = docs.select("doc_id", "lang", fertility.text_figures(F.col("text"), ranks).alias("figures")).checkpoint()
    judged = fertility.within_bands(measured, fertility.fit_bands(measured, "lang"), "lang")
    bad = fertility.plainly_bad()
    counts = [f"figures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    figures = [f"figures.{f.name}" for f in measured.schema["figures"].dataType if f.name.rsplit("_", 1)[0] in fertility.FIGURES]
    return judged.select("doc_id", *counts, bad.alias("base_failed"), (~bad & F.col("kept")).alias("kept"), *figures)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of what rules find, a digest of its
    places, and the places of all that is found."""
    docs = read_table(spark, root, "documents")
    model = personal.fit_personal(docs)
    found = docs.select("doc_id", personal.personal_spans(model, F.col("text")).alias("found"))
    by_rule = F.filter("found", lambda x: x["by_rule"])
    return found.select(
        "doc_id", *[_count(by_rule, k) for k in personal.KINDS], F.sha2(_listed(by_rule), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    groups = near_copies.near_copy_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens,
    with the ids that the whole tokenizer gives, its added tokens included."""
    ranks = tokens.read_ranks(tokens.vocabulary_path(PACKING_VOCABULARY))
    added = tokens.read_added_tokens(tokens.vocabulary_path(PACKING_TOKENIZER))
    pieces = packing.pack_sequences(read_table(spark, root, "documents"), ranks, added=added)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    docs = read_table(spark, root, "documents")
    checkpoint_dir(spark)
    rows = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), mixing.draw(7, "doc_id", "text").alias("draw")).checkpoint()
    mixed = mixing.repeat_counts(rows, mixing.mixing_plan(rows, mixing.cycling_weights(rows)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words, or a whole
    shorter item, of the table ``benchmark``, and the items found."""
    found = phrases.contaminated_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove per source, in every order they could be applied in."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the
    table ``benchmark``."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
