"""Phrases of a benchmark in training texts, found by a positional inverted index.

The index holds a posting, text and place, for every training word that occurs
in some phrase.  A phrase lies in a text where its words' postings, each set back
by the word's place in the phrase, agree: they share a shift.  For every run of
words looked for, the lists of its two rarest words are intersected first, which
leaves few shifts; only for these are the lists of all words read.  Everything
is DataFrame and SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.operators.joins import join_per_key
from dayloom.workspace import StagedCopy

#: Letters and digits of ASCII, and all other characters, make up words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of phrases are sent to every task up to this many, else joined by shuffle.
BROADCAST_WORDS = 1_000_000
#: Texts are preselected by a bit field of 64 bits for each of so many slots.
SLOTS = 1 << 18


def word_list(text: Column) -> Column:
    """The words of a text, with A-Z read as a-z; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    # lower() is faster, and the same where a text is all ASCII.
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, GAP), "")


def phrase_words(items: DataFrame, item: str, text: str) -> DataFrame:
    """A row ``item, item_words, place, word`` per word of each item.  Items
    without words have none; repeated rows count once.  ``item`` is a struct of
    the ``id``, so that a null id can be joined on."""
    words = items.select(F.struct(F.col(item).alias("id")).alias("item"), word_list(F.col(text)).alias("words")).distinct()
    return words.select("item", F.size("words").alias("item_words"), F.posexplode("words").alias("place", "word"))


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_WORDS else rows


def word_postings(docs: DataFrame, key: str, text: str, words: DataFrame) -> DataFrame:
    """The index: ``key, text_hash, n_words, at, word`` for each word of ``docs``
    that is among ``words``.  The last word of each row is always there, null
    unless it is among them, and a row without words has one with a null ``at``:
    so the index also lists all rows of ``docs``."""
    split = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), word_list(F.col(text)).alias("found"))
    placed = split.select("key", "text_hash", F.size("found").alias("n_words"), F.posexplode_outer("found").alias("at", "found"))
    last = F.col("at").isNull() | (F.col("at") == F.col("n_words") - 1)
    return placed.join(_small(words.select("word").distinct()), F.col("found") == F.col("word"), "left").where(F.col("word").isNotNull() | last).drop("found")


def _rare_places(words: DataFrame, counts: DataFrame, run: int) -> DataFrame:
    """The places ``item, item_words, place, word`` of the two rarest words of
    each run of ``run`` words, or of the whole item if it has fewer.  Runs with a
    word that no text has are left out."""
    starts = F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - run + 1), F.least("place", F.greatest(F.lit(0), F.col("item_words") - run))))
    known = words.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    runs = known.select("*", starts.alias("start"))
    rarest = Window.partitionBy("item", "item_words", "start").orderBy("n", "place")
    ranked = runs.withColumns({"rank": F.row_number().over(rarest), "least": F.min("n").over(rarest)})
    return ranked.where("rank <= 2 and least > 0").select("item", "item_words", "place", "word").distinct()


def _of_texts(postings: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``postings`` of texts whose hash may be among ``hashes``.  What is
    sent to all tasks is at most ``SLOTS`` numbers; others pass by chance, more
    of them the more hashes there are."""
    slot = F.shiftright("text_hash", 6).bitwiseAND(SLOTS - 1).alias("slot")
    bit = F.expr("shiftleft(1L, cast(text_hash & 63 as int))")
    field = hashes.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    return postings.select("*", slot).join(F.broadcast(field), "slot").where(F.col("bits").bitwiseAND(bit) != 0).drop("slot", "bits")


def phrase_hits(postings: DataFrame, words: DataFrame, run: int = 10, slack: int = 0) -> DataFrame:
    """The text words ``text_hash, at, item`` that lie in a match of ``run``
    consecutive words of an item, or of a whole item with fewer.

    With ``slack`` 0 the run stands in the text word for word.  Otherwise each
    of its words lies at most ``slack`` words away from its place, counted from
    one of the item's rare words.  Texts with equal hashes are one text."""
    postings = postings.where("word is not null").select("text_hash", "at", "word")
    counts = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rare = _rare_places(words, counts, run).checkpoint()
    met = postings.join(_small(rare), "word").withColumn("shift", F.col("at") - F.col("place"))
    shifts = met.groupBy("text_hash", "item", "item_words", "shift").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    if not slack:
        shifts = shifts.where("low < high or item_words = 1")
    shifts = shifts.drop("low", "high").checkpoint()
    wanted = shifts.join(words, ["item", "item_words"]).select(
        "*", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off")
    ).withColumn("at", F.col("shift") + F.col("place") + F.col("off"))
    there = _of_texts(postings, shifts).distinct()
    found = wanted.join(there, ["text_hash", "at", "word"]).select("text_hash", "item", "item_words", "shift", "place", "at")
    aligned = ["text_hash", "item", "item_words", "shift"]
    # Places without a gap differ from their rank by the same number.
    gap = F.col("place") - F.dense_rank().over(Window.partitionBy(*aligned).orderBy("place"))
    stretch = Window.partitionBy(*aligned, "gap")
    length = F.max("place").over(stretch) - F.min("place").over(stretch) + 1
    long_enough = found.withColumn("gap", gap).withColumn("length", length).where(F.col("length") >= F.least(F.lit(run), "item_words"))
    return long_enough.select("text_hash", "at", "item").distinct()


def contaminated_texts(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", run: int = 10, slack: int = 0) -> DataFrame:
    """Per row of ``docs``: the key, ``n_words``, ``n_hit``, its words that lie in
    a match (see :func:`phrase_hits`), and ``items``, the items matched, as text
    and in that order.

    Null and empty texts have no words and no matches, and neither have such
    items; items with a null id match but are not listed.  Repeated rows each
    have a result.  Other columns are not read.  The index is kept in the
    checkpoint folder while this runs."""
    words = phrase_words(items, item, item_text)
    with StagedCopy(words) as words, StagedCopy(word_postings(docs, key, text, words)) as postings:
        hits = phrase_hits(postings, words, run, slack)
        per_text = hits.groupBy("text_hash").agg(F.count_distinct("at").alias("n_hit"), F.array_sort(F.collect_set(F.col("item.id").cast("string"))).alias("items"))
        rows = postings.where("at is null or at = n_words - 1").select("key", "text_hash", "n_words")
        joined = join_per_key(rows, per_text, "text_hash", "left")
        none = F.array().cast("array<string>")
        return joined.select(F.col("key").alias(key), F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")).checkpoint()
