"""Groups of near copies by an inverted join over MinHash signatures.

Texts with equal shingle sets are one node.  Every node is posted under each of
its signature's coordinate-value pairs.  Two sets of the wanted similarity agree
in at least half of the coordinates, so a node may skip as many of its longest
lists as still leaves one of those shared; most nodes, which share little, then
drop out.  In each list left, every node is first compared with the best
connected ones, by counting the coordinates that agree and then on the full
shingle sets.  Confirmed links are joined into components.  That settles most
pairs of a large group; the others, which are of different components, are then
all compared, so that no link depends on which nodes were best connected.  Most of
them merely look alike, so these nodes get a much longer sketch.  Parts of a list are
compared at a time, bit by bit, which makes a row for few pairs besides the links.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.words import mix, shingles, text_blocks
from dayloom.operators.graph import connected_components
from dayloom.operators.joins import join_per_key
from dayloom.workspace import checkpoint_dir

COORDINATES = 64
#: Of two sets of similarity 0.75, about five pairs in a million agree in fewer coordinates.
LEAST_MATCHES = 32
#: Coordinates of the long sketch, one bit each.
LONG_SKETCH = 4096
#: Nodes of a list that the others in it are compared with first.
HUBS = 5
#: Nodes of a list that are compared with as many others at a time.
LIST_PART = 1024
#: Low bits of each coordinate that pairs are compared by.
SKETCH_BITS = 4
#: Texts to confirm are picked by a broadcast of their keys up to this many.
BROADCAST_KEYS = 1_000_000

#: A function from a column's name to the column of one side of a join.
Named = Callable[[str], Column]

_FACTORS = mix(np.arange(1, LONG_SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(10001, LONG_SKETCH + 10001, dtype=np.uint64))


def _sets(texts: pa.Array, size: int):
    """Distinct sorted shingle hashes of runs of texts, and where each text's start."""
    for data, offsets in text_blocks(texts):
        hashes, first = shingles(data, offsets, size)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(len(first)))


def shingle_signature(text: Column, size: int = 5) -> Column:
    """Struct of ``n_shingles``, ``set_key``, a hash of the whole set, the MinHash
    ``signature``, and its ``sketch``, whose k-th number holds the k-th bit of each
    coordinate; all but the count are null or empty without words."""

    @F.arrow_udf("n_shingles long, set_key long, signature array<int>, sketch array<bigint>")
    def signed(texts: pa.Array) -> pa.Array:
        counts, keys, signatures, sketches = [], [], [], []
        for hashes, first in _sets(texts, size):
            n = np.diff(first)
            full = np.flatnonzero(n)
            signature = np.empty((len(full), COORDINATES), np.uint32)
            for k in range(COORDINATES if len(full) else 0):
                signature[:, k] = np.minimum.reduceat((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), first[full])
            sums = np.zeros(len(n), np.uint64)
            if len(full):
                sums[full] = mix(np.add.reduceat(mix(hashes), first[full]) + n[full].astype(np.uint64))
            rows = np.zeros(len(n) + 1, np.int32)
            rows[1:] = np.cumsum(n > 0) * COORDINATES
            counts.append(pa.array(n, pa.int64()))
            keys.append(pa.array(sums.view(np.int64), mask=n == 0))
            signatures.append(pa.ListArray.from_arrays(pa.array(rows), pa.array(signature.ravel().view(np.int32))))
            bits = np.stack([np.packbits((signature >> np.uint32(k)).astype(np.uint8) & 1, axis=1) for k in range(SKETCH_BITS)], axis=1)
            sketches.append(pa.ListArray.from_arrays(pa.array(rows // COORDINATES * SKETCH_BITS), pa.array(bits.ravel().view(np.int64))))
        if not counts:
            return pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_key", pa.int64()), ("signature", pa.list_(pa.int32())), ("sketch", pa.list_(pa.int64()))]))
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in (counts, keys, signatures, sketches)], names=["n_shingles", "set_key", "signature", "sketch"])

    return signed(text)


def shingle_set(text: Column, size: int = 5) -> Column:
    """The distinct shingle hashes of a text."""

    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64))) for hashes, first in _sets(texts, size)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return sets(text)


def long_sketch(text: Column, size: int = 5) -> Column:
    """The lowest bit of ``LONG_SKETCH`` MinHash coordinates of a text, packed
    into longs; empty for a text without words."""

    @F.arrow_udf("array<bigint>")
    def sketched(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for hashes, first in _sets(texts, size):
            n = np.diff(first)
            full = np.flatnonzero(n)
            bits = np.empty((len(full), LONG_SKETCH), np.uint8)
            for k in range(LONG_SKETCH if len(full) else 0):
                least = np.minimum.reduceat((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), first[full])
                bits[:, k] = least & np.uint64(1)
            rows = np.zeros(len(n) + 1, np.int32)
            rows[1:] = np.cumsum(n > 0) * (LONG_SKETCH // 64)
            parts.append(pa.ListArray.from_arrays(pa.array(rows), pa.array(np.packbits(bits, axis=1).ravel().view(np.int64))))
        return pa.concat_arrays(parts)

    return sketched(text)


def shared_lists(nodes: DataFrame) -> DataFrame:
    """The lists in which ``(set_key, n_shingles, signature, sketch)`` nodes meet
    all others that agree with them in ``LEAST_MATCHES`` coordinates: a row per
    ``post`` and node, with the node's ``rank`` in the list, best connected first."""
    # A coordinate and its value as one number, to keep the postings narrow.
    post = F.expr("at * 4294967296L + value").alias("post")
    posted = nodes.select("set_key", F.posexplode("signature").alias("at", "value")).select("set_key", post)
    lists = posted.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = join_per_key(posted, lists, "post").groupBy("set_key").agg(F.sum("n").alias("reach"), F.sort_array(F.collect_list(F.struct("n", "post"))).alias("lists"))
    # The lists a node has to itself are its shortest and come first.
    keep = F.size("lists") - (LEAST_MATCHES - 1)
    left = own.where(keep > 0).select("set_key", "reach", F.slice("lists.post", 1, keep).alias("posts"))
    prefix = left.join(nodes.select("set_key", "n_shingles", "sketch"), "set_key").checkpoint().withColumn("post", F.explode("posts")).drop("posts")
    best = Window.partitionBy("post").orderBy(F.desc("reach"), "set_key")
    return prefix.withColumn("rank", F.row_number().over(best)).drop("reach")


def _met(members: DataFrame, others: DataFrame, wanted: Callable[[Named, Named], Column]) -> DataFrame:
    """Pairs ``a, b`` of nodes that share a list, are ``wanted`` (given functions
    from column names to the columns of each) and whose sizes allow a similarity
    of 0.75."""
    # With both sides renamed alike, one shuffle serves a join of rows with themselves.
    sides = [rows.select("post", *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "post"]) for side, rows in (("a", members), ("b", others))]
    a, b = (lambda c: F.col(f"{c}_a")), (lambda c: F.col(f"{c}_b"))
    sizes = 4 * F.least(a("n_shingles"), b("n_shingles")) >= 3 * F.greatest(a("n_shingles"), b("n_shingles"))
    # All of it becomes part of the join, which so makes no row for other pairs.
    met = join_per_key(*sides, "post").where(sizes & wanted(a, b))
    return met.select(F.least(a("set_key"), b("set_key")).alias("a"), F.greatest(a("set_key"), b("set_key")).alias("b"))


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs of a node and one of the first ``HUBS`` of a shared list that may
    agree in ``LEAST_MATCHES`` coordinates."""

    def alike(a: Named, b: Named) -> Column:
        differ = F.lit(0).cast("long")
        for k in range(SKETCH_BITS):
            differ = differ.bitwiseOR(a("sketch")[k].bitwiseXOR(b("sketch")[k]))
        return (a("set_key") != b("set_key")) & (F.bit_count(differ) <= COORDINATES - LEAST_MATCHES)

    return _met(lists, lists.where(F.col("rank") <= HUBS), alike).distinct()


def open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """What :func:`hub_pairs` leaves to compare: rows ``post, set_key, n_shingles,
    component`` of lists whose nodes are not yet of one component.  ``components``
    has ``set_key, component`` of nodes with links."""
    rest = lists.where(F.col("rank") > HUBS).select("post", "set_key", "n_shingles").join(components, "set_key", "left")
    rest = rest.withColumn("component", F.coalesce("component", "set_key"))
    several = rest.groupBy("post").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return join_per_key(rest, several.select("post"), "post")


def _alike_within(low: int, high: int, post: int, part, key, size, component, posts, sketch) -> np.ndarray:
    """Rows ``a, b`` of the keys in parts ``low`` and ``high`` of a list that are of
    different components, have no list before this one in common, and whose sizes
    and sketches allow a similarity of 0.75.  ``posts`` has a row per node, filled up with -1."""
    found, others = [np.empty((0, 2), np.int64)], np.flatnonzero(part == high)

    def close(differ: np.ndarray, bits: int) -> np.ndarray:
        # An eighth of the bits differs at 0.75; five standard deviations are allowed.
        return differ <= int(bits / 8 + 5 * (bits * 7 / 64) ** 0.5)

    start = LONG_SKETCH // 8
    members = np.flatnonzero(part == low)
    for first in range(0, len(members), 32):
        rows = members[first : first + 32, None]
        wanted = (component[rows] != component[others]) & (4 * np.minimum(size[rows], size[others]) >= 3 * np.maximum(size[rows], size[others]))
        if low == high:
            wanted &= key[rows] < key[others]
        # The start of the sketch rules out most pairs.
        differ = sum(np.bitwise_count(sketch[rows, k] ^ sketch[others, k]).astype(np.int16) for k in range(start // 64))
        a, b = np.nonzero(wanted & close(differ, start))
        a, b = rows[a, 0], others[b]
        near = close(np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64), LONG_SKETCH)
        a, b = a[near], b[near]
        met = np.zeros(len(a), bool)
        for k in range(posts.shape[1]):
            earlier = posts[a, k]
            met |= (earlier >= 0) & (earlier < post) & (posts[b] == earlier[:, None]).any(axis=1)
        found.append(np.stack([key[a[~met]], key[b[~met]]], axis=1))
    return np.concatenate(found)


def _alike_in_parts(members: Column, post: Column, low: Column, high: Column) -> Column:
    """Array of the pairs ``a, b`` that :func:`_alike_within` finds in each row's ``members``."""

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def alike(members: pa.Array, post: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        pairs, ends = [np.empty((0, 2), np.int64)], [0]
        for k, at in enumerate(zip(low.to_pylist(), high.to_pylist(), post.to_pylist())):
            nodes = members[k].values
            numbers = [nodes.field(name).to_numpy(zero_copy_only=False) for name in ("part", "set_key", "n_shingles", "component")]
            sketch = nodes.field("long_sketch").flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
            lists = nodes.field("posts")
            n = lists.value_lengths().to_numpy()
            posts = np.full((len(nodes), n.max()), -1, np.int64)
            posts[np.arange(n.max()) < n[:, None]] = lists.flatten().to_numpy()
            pairs.append(_alike_within(*at, *numbers, posts, sketch))
            ends.append(ends[-1] + len(pairs[-1]))
        a, b = np.concatenate(pairs).T
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]))

    return alike(members, post, low, high)


def open_pairs(rest: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components in :func:`open_lists` whose long
    sketches (``set_key, long_sketch``) allow a similarity of 0.75.

    A list is cut into parts of about ``LIST_PART`` nodes, and every two parts are
    compared in one go, so that no task holds a whole list."""
    # Lists go by 31-bit hashes here: a pair is lost to two equal ones about once in a million.
    post = F.hash("post").bitwiseAND(F.lit(0x7FFFFFFF))
    posts = rest.groupBy("set_key").agg(F.collect_list(post).alias("posts"))
    parts = rest.groupBy("post").agg(F.ceil(F.count(F.lit(1)) / LIST_PART).alias("parts"))
    cut = join_per_key(rest, parts, "post").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts"))
    known = cut.join(posts.join(sketches, "set_key"), "set_key").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    member = F.struct("part", "set_key", "n_shingles", "component", "posts", "long_sketch")
    both = known.groupBy("post", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(F.collect_list(member).alias("members"))
    pairs = both.where(F.size("members") > 1).select(F.inline(_alike_in_parts(F.col("members"), post, F.col("low"), F.col("high"))))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def node_texts(docs: DataFrame, text: str, nodes: DataFrame, keys: DataFrame) -> DataFrame:
    """``set_key, text`` with one text for each of the ``keys`` (``set_key``)."""
    wanted = nodes.join(keys, "set_key", "left_semi").select("set_key", F.col("text_hash").alias("hash")).checkpoint()
    small = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    return docs.select(F.col(text).alias("text")).join(small, F.xxhash64("text") == F.col("hash")).groupBy("set_key").agg(F.first("text").alias("text"))


def confirmed_links(docs: DataFrame, text: str, nodes: DataFrame, pairs: DataFrame, similarity_percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets have the wanted similarity, as ``src, dst``."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = node_texts(docs, text, nodes, wanted).select("set_key", shingle_set(F.col("text")).alias("shingles")).checkpoint()
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    alike = 100 * common >= similarity_percent * (F.size("of_a") + F.size("of_b") - common)
    return both.where(alike).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()


def _components(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(links.sparkSession, ends, links).toDF("set_key", "component")


def row_hash(key: str, text: str) -> Column:
    """A row's key and text as one number, never null."""
    return F.xxhash64(key, F.xxhash64(text))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity_percent: int = 75) -> DataFrame:
    """Per row of ``docs``: the key, ``n_shingles`` (distinct runs of five words,
    with A-Z read as a-z), ``component_id``, the smallest key that links of the
    wanted similarity lead to, ``kept``, whether that is the row's own, and
    ``row_hash`` (see :func:`row_hash`), to join the groups back to the texts, and
    ``text_group``, a number for the texts linked, which rows of one key may differ
    in; it is null for texts without words.

    A text with fewer words is one shingle.  Null texts and texts without words
    are linked with nothing.  Repeated rows share a group and are all kept if
    one is.  Null keys are never a group's smallest unless it has no others."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    signed = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), shingle_signature(F.col(text)).alias("s")
    ).select("key", "text_hash", "s.*").checkpoint()
    nodes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("key").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch"), F.first("text_hash").alias("text_hash"),
    )
    lists = shared_lists(nodes.select("set_key", "n_shingles", "signature", "sketch"))
    links = confirmed_links(docs, text, nodes, hub_pairs(lists), similarity_percent)
    joined = _components(links)
    rest = open_lists(lists, joined).checkpoint()
    sketches = node_texts(docs, text, nodes, rest.select("set_key").distinct()).select("set_key", long_sketch(F.col("text")).alias("long_sketch"))
    more = confirmed_links(docs, text, nodes, open_pairs(rest, sketches.checkpoint()), similarity_percent)
    if not more.isEmpty():
        joined = _components(joined.toDF("src", "dst").unionByName(more))
    labelled = nodes.select("set_key", "least").join(joined, "set_key", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_key"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = join_per_key(labelled, smallest, "component").select("set_key", "component_id", "component")
    smallest_key = F.when(F.col("set_key").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return signed.join(groups, "set_key", "left").select(
        F.col("key").alias(key), "n_shingles", smallest_key.alias("component_id"), F.col("key").eqNullSafe(smallest_key).alias("kept"), F.xxhash64("key", "text_hash").alias("row_hash"), F.col("component").alias("text_group")
    )
