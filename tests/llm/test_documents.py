"""Text operators on small tables with nulls, empty texts, repeated rows, ties
and columns whose names clash with results."""

# All texts, keys and addresses below are made up for the tests.

import base64
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dayloom.llm import fertility, fingerprints, language, mixing, near_copies, packing, personal, secrets, sharding, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard int, slot string"
LONG = " ".join(f"w{k * k % 977}" for k in range(6000))
TEXTS = [None, "", " \n\t ", "one two", "one two", "Short text, ÄÖ ß.", LONG, "a b c d e f g h\n" * 4, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "s" if k % 2 else None, None, 7, "old") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, "", 1, None, None)], DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(tokens.vocabulary_path("byte_bpe_50k.tiktoken"))


def test_languages_on_held_out_texts(spark):
    words = {"aa": "kalo mira sento", "bb": "wurz grimp schtol", "cc": "ñipa çeru ólo"}
    rng = np.random.default_rng(1)
    make = lambda lang, n: " ".join(rng.choice(words[lang].split(), n))
    train = spark.createDataFrame([(make(k, 30), k) for k in words for _ in range(20)] + [(None, "aa"), ("kalo", None)], "text string, lang string")
    filters = language.fit_languages(train)
    held = [(make(k, 4), k) for k in words for _ in range(10)] + [(None, "und"), ("12 !", "und"), ("", "und")]
    got = spark.createDataFrame(held, "text string, want string").select("want", language.identify_language(filters, F.col("text")).alias("l")).collect()
    assert all(r["l"]["lang"] == r["want"] and 0 <= r["l"]["score"] <= 1 for r in got)
    nothing = language.fit_languages(train.limit(0))
    assert spark.range(1).select(language.identify_language(nothing, F.lit("text")).alias("l")).first()["l"]["lang"] == "und"


def test_secrets_need_right_checksums():
    body = "A1" * 15
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secrets._BASE62[digit] + check
    text = f"İ Password = 'abc123' token: x AKIA{'B2' * 8} {'0f' * 12} ghp_{body}{check} ghp_{body}{'0' * 6}"
    assert [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)] == [
        ("assign", "Password = 'abc123"), ("access", "AKIA" + "B2" * 8), ("hex", "0f" * 12), ("github", f"ghp_{body}{check}"),
    ]
    assert secrets.find_secrets("") == []


def test_shards_keep_their_rows_when_one_is_added(spark, docs, empty):
    keys = spark.range(4000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 24, 25)]).toPandas()
    assert set(keys.s1) == {0} and set(keys.s24) == set(range(24))
    assert ((keys.s25 == keys.s24) | (keys.s25 == 24)).all() and 0.02 < (keys.s25 == 24).mean() < 0.06
    rows = sharding.number_slots(docs.select("doc_id", "slot", (F.col("doc_id") % 2).alias("shard"))).toPandas()
    for _, group in rows.groupby("shard", dropna=False):
        assert sorted(group.slot) == list(range(len(group)))
    assert len(rows) == docs.count() and sharding.number_slots(empty).count() == 0


def test_fingerprints_estimate_likeness(spark):
    rng = np.random.default_rng(2)
    base = [f"w{k}" for k in rng.integers(0, 10**6, 600)]
    rows = [(" ".join(base), " ".join(base[:cut] + [f"v{k}" for k in range(600 - cut)])) for cut in (0, 200, 400, 600)]
    rows += [(None, ""), ("a", None), ("a b", "a c")]
    mark = lambda c: fingerprints.fingerprint(F.col(c))
    got = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness(mark("a"), mark("b")).alias("j")).toPandas().j
    sets = lambda t: {tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} if t else set()
    for (a, b), j in zip(rows, got):
        a, b = sets((a or "").split()), sets((b or "").split())
        assert abs(j - (len(a & b) / len(a | b) if a | b else 1)) < 0.12


def plain_counts(text):
    words, windows, seen, repeats = WORD.findall(text), defaultdict(list), set(), 0
    for k in range(len(words) - 7):
        windows[tuple(words[k : k + 8])].append(k)
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    again = {k + d for at in windows.values() if len(at) > 1 for k in at for d in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again)


def test_quality_counts_and_bands(spark, docs, empty, ranks):
    measured = docs.select("doc_id", "text", "lang", fertility.text_figures(F.col("text"), [ranks]).alias("figures")).checkpoint()
    for row in measured.collect():
        assert tuple(row["figures"])[:5] == plain_counts(row["text"] or ""), row["text"]
    prose = [(k, " ".join(f"word{(k * j) % 89}" for j in range(80)), None) for k in range(1, 60)]
    noise = "".join(chr(0x4E00 + k * 37 % 9000) for k in range(400))
    rows = spark.createDataFrame([*prose, (0, noise, None)], "doc_id long, text string, lang string")
    figures = rows.select("doc_id", "lang", fertility.text_figures(F.col("text"), [ranks]).alias("figures")).checkpoint()
    kept = fertility.within_bands(figures, fertility.fit_bands(figures, "lang"), "lang").where("kept").select("doc_id").toPandas().doc_id
    assert sorted(kept) == list(range(1, 60))
    assert fertility.within_bands(measured.limit(0), fertility.fit_bands(measured.limit(0), "lang"), "lang").count() == 0


def test_bands_reject_noise_and_shouting_in_each_language(spark, ranks):
    """All texts are made up for the test: common words in random order, and noise."""
    words = {
        "en": "the house and people with water from their school which would always bring another great morning under these little mountains",
        "de": "das Haus und die Leute mit Wasser aus ihrer Schule können immer wieder einen schönen Morgen unter diesen kleinen Bergen bringen",
        "fr": "la maison et les gens avec leur école peuvent toujours apporter une autre belle matinée sous ces petites montagnes très près",
    }
    rng = np.random.default_rng(6)
    drawn = lambda letters: " ".join("".join(rng.choice(list(letters), rng.integers(3, 9))) for _ in range(150))
    rows = []
    for lang, known in words.items():
        prose = [" ".join(rng.choice(known.split(), rng.integers(60, 300))) for _ in range(150)]
        encoded = " ".join(base64.b64encode(rng.bytes(45)).decode() for _ in range(30))
        noise = [encoded, drawn("abcdefghijklmnopqrstuvwxyz"), drawn("0123456789"), drawn("#*$%&|<>!?=+"), prose[0].upper().replace(" ", "!! ")]
        rows += [(lang, "prose", t) for t in prose] + [(lang, f"noise {k}", t) for k, t in enumerate(noise)]
    both = [ranks, tokens.read_ranks(tokens.vocabulary_path(fertility.VOCABULARIES[1]))]
    table = spark.createDataFrame(rows, "lang string, kind string, text string").repartition(4)
    figures = table.select("lang", "kind", fertility.text_figures(F.col("text"), both).alias("figures")).checkpoint()
    judged = fertility.within_bands(figures, fertility.fit_bands(figures, "lang"), "lang").select("lang", "kind", "kept").collect()
    assert [r for r in judged if r["kept"] != (r["kind"] == "prose")] == []


def test_personal_data_by_rule_and_by_likeness(spark):
    call = "call +1 (212) 555-0199 now"
    rows = [(f"{call} or mail a.b{k}@mail.example.com version 2.0.{k}",) for k in range(40)] + [(None,), ("",)]
    model = personal.fit_personal(spark.createDataFrame(rows, "text string"))
    text = "é a@b.example, 10.0.0.300 10.0.0.3 or 4111-1111 1111 1111 +49 30 1234567"
    assert [(k, text[a:b]) for k, a, b in personal.rule_spans(text)] == [
        ("email", "a@b.example"), ("ip", "10.0.0.3"), ("card", "4111-1111 1111 1111"), ("phone", "+49 30 1234567"),
    ]
    far = "reach +12125550199 today " + "and so on " * 50 + "again call 2125550199"
    assert ("phone", far.rindex("2125550199"), len(far), False) in personal.find_personal(model, far, least=0.5)
    assert personal.find_personal(model, "version 2.0.7 of 1999") == []
    found = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(personal.redact(model, F.col("text"))).collect()
    assert found[0][0].startswith("é <email>, 10.0.0.300 <ip>") and found[1][0] is None and found[2][0] == ""


def test_every_repeat_of_a_spaced_number_is_found(spark):
    """The numbers are made up for the test."""
    rows = [(f"call +49 30 555 {k} or again +49 30 555 {k} for part 2024{k} of lot 2024{k}",) for k in range(1000, 1060)]
    model = personal.fit_personal(spark.createDataFrame(rows, "text string"))
    text = "reach +49 30 123 4567 today" + " and then dial 030 123 4567 once more" * 30
    found = [text[a:b] for kind, a, b, by_rule in personal.find_personal(model, text) if kind == "phone" and not by_rule]
    assert found == ["030 123 4567"] * 30


def test_near_copies_match_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(3)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 120)] for _ in range(6)]
    texts = [" ".join(words) for words in base]
    for words in base * 8:
        edited = list(words)
        for at in rng.integers(0, 120, rng.integers(0, 5)):
            edited[at] = f"v{rng.integers(0, 9999)}"
        texts.append(" ".join(edited).upper())
    rows = [(k, t) for k, t in enumerate([*texts, "one two", "ONE two", "", None])]
    sets = {k: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for k, t in rows for w in [WORD.findall((t or "").lower())]}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(s), find(k)) for k, s in sets.items()}
    odd = near_copies.near_copy_groups(docs).toPandas()
    assert len(odd) == docs.count() and set(odd[odd.doc_id.isin([3, 4])].component_id) == {3}
    assert near_copies.near_copy_groups(empty).count() == 0


def test_near_copies_without_a_common_centre_are_linked(spark):
    """Made-up edits of one text, most of them too far apart to be linked, so
    that a few well connected ones do not lead to every link."""
    rng = np.random.default_rng(5)
    base, texts = rng.integers(0, 10**6, 200), []
    for k in range(500):
        edited = base.copy()
        at = rng.choice(200, rng.integers(4, 13), replace=False)
        edited[at] = 10**6 + 1000 * k + np.arange(len(at))
        texts.append(edited)
    sets = [{tuple(t[j : j + 5]) for j in range(196)} for t in texts]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if least[a] != least[b] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    table = spark.createDataFrame([(k, " ".join(map(str, t))) for k, t in enumerate(texts)], "doc_id long, text string")
    got = near_copies.near_copy_groups(table).collect()
    assert len(set(least)) < len(texts) and {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(least))
    # Texts that only look alike make no rows: with every pair open, few are met besides the links.
    nodes = table.select(F.col("doc_id").alias("set_key"), F.lit(0).alias("post"), F.lit(196).alias("n_shingles"), F.col("doc_id").alias("component"), near_copies.long_sketch(F.col("text")).alias("long_sketch"))
    met = near_copies.open_pairs(nodes.drop("long_sketch"), nodes.select("set_key", "long_sketch")).collect()
    links = {(b, a) for a in range(len(texts)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert links <= {tuple(r) for r in met} and len(met) < 0.03 * len(texts) ** 2 / 2


def test_long_lists_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LIST_PART", 16)
    rng = np.random.default_rng(9)
    # Made-up sketches: three of a kind differ in few bits, others in about half of them.
    kinds = rng.integers(-(2**63), 2**63, (40, 64), dtype=np.int64)
    nodes = [(k, [int(x) for x in kinds[k % 40] ^ (1 << (k // 40))], 100 if k % 7 else 50, k if k % 5 else -1) for k in range(120)]
    lists = {1: range(0, 100), 2: range(30, 120), 3: [5]}
    rest = [(post, k, nodes[k][2], nodes[k][3]) for post, keys in lists.items() for k in keys]
    rest = spark.createDataFrame(rest, "post long, set_key long, n_shingles long, component long")
    sketches = spark.createDataFrame([x[:2] for x in nodes], "set_key long, long_sketch array<bigint>")
    want = [
        (a, b) for a in range(120) for b in range(a + 1, 120)
        if a % 40 == b % 40 and nodes[a][2] == nodes[b][2] and nodes[a][3] != nodes[b][3] and any(a in x and b in x for x in lists.values())
    ]
    assert len(want) > 20 and sorted(map(tuple, near_copies.open_pairs(rest, sketches).collect())) == want


def test_packed_ids_restore_every_document(docs, empty, ranks):
    whole = Tokenizer.from_file(tokens.vocabulary_path("byte_bpe_50k.json"))
    pieces = packing.pack_sequences(docs, ranks, capacity=256).toPandas()
    for k, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == k].sort_values(["start", "sequence_id"])
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        wanted = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(ids) == sorted(wanted * 2) if k == 3 else ids == wanted
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256 and (sizes < 256).sum() <= docs.rdd.getNumPartitions()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
    assert packing.pack_sequences(empty, ranks).count() == 0


def test_added_tokens_are_read_as_the_tokenizer_does(ranks):
    path = tokens.vocabulary_path("byte_bpe_50k.json")
    encode, whole = tokens.encoder(ranks, tokens.read_added_tokens(path)), Tokenizer.from_file(path)
    for text in ("<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>\n c", " <|endof text|> ", ""):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(tokens.encoder(ranks)("<|endoftext|>")) > 4


def test_addresses_with_endless_numbers():
    zeros = "0" * 5000
    assert personal.rule_spans(f"{zeros}1.1.1.1") == [("ip", 0, 5007)]
    assert personal.rule_spans(f"1{zeros}.1.1.1 {zeros}.0.0.0") == [("ip", 5008, 10014)]


def test_mix_reaches_capped_targets(spark, empty):
    rng = np.random.default_rng(4)
    rows = [(int(k), s, int(n)) for s, many in (("a", 300), ("b", 30), (None, 300), ("z", 300)) for k, n in enumerate(rng.integers(1, 50, many))]
    table = spark.createDataFrame([*rows, (1, "none", 0)], "doc_id long, source string, size long").withColumn("draw", mixing.draw(5, "source", "doc_id"))
    mix = lambda t: mixing.repeat_counts(t, mixing.mixing_plan(t, mixing.cycling_weights(t, (1, 40, 3))))
    got = mix(table).toPandas()
    got["taken"] = got["size"] * got.repeats
    by = got.groupby(got.source.fillna("-")).agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert by.target["b"] == 3 * by["size"]["b"] == by.taken["b"] and by.target["none"] == 0
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 and (abs(by.taken - by.target) <= 25).all()
    assert got.repeats.max() <= 3 and sorted(got.taken) == sorted(mix(table.repartition(5)).selectExpr("size * repeats t").toPandas().t)
    assert mix(table.limit(0)).count() == 0
