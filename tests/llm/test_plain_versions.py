"""Reports over documents equal plain versions written from their definitions."""

# All texts, keys, numbers and addresses below are made up for the tests.

import re
import zlib
from hashlib import sha256

import numpy as np
import pytest

from dayloom.llm import language, queries

PARTS = [
    "plain words", "é", "İ", "\n", " ", "password=hunter22", "API_KEY : 'abc.def-1'", "token=x", "Secret\"= \"a+b/c=\"", "tokentoken: abcdefg", "AKIA" + "Q7" * 9, "AKIA12", "AKIAAKIA" + "Z" * 12,
    "0f" * 12, "0f" * 11, "a1b2" * 9, "joe.b@mail.example.com", "a@b", "a@b.c.d.e", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004 9",
    "+49 (30) 1234-567", "+1 2", "+123456789012345678", "12",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def mixed_text(rng) -> str:
    return "".join(rng.choice(PARTS) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.integers(0, 25)))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    texts = [None, "", " ", *(mixed_text(rng) for _ in range(300)), " ".join(mixed_text(rng) for _ in range(2000))]
    sources = [None, "", "a", "b", "b", "b", "c"]
    return [(k * k - 50, text, "en", sources[k % 7], 0) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def spans(kind, pattern, text, wanted):
    return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if wanted(m)]


def digest(found):
    return sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()


def test_secrets(spark, folder, rows):
    got = {r["doc_id"]: r for r in queries.document_secrets(spark, folder).collect()}
    assert len(got) == len(rows)
    for key, text, *_ in rows:
        assign = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        kinds = [
            spans("assign", assign, text or "", lambda m: len(m[1]) >= 6),
            spans("access", "AKIA[A-Z0-9]+", text or "", lambda m: len(m[0]) >= 20),
            spans("hex", "[0-9a-f]+", text or "", lambda m: len(m[0]) >= 24),
        ]
        row = got[key]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [len(x) for x in kinds], text
        assert row["base_sha256"] == digest(sorted(sum(kinds, []), key=lambda x: x[1])), text


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data(spark, folder, rows):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    got = {r["doc_id"]: r for r in queries.document_personal_data(spark, folder).collect()}
    for key, text, *_ in rows:
        text = text or ""
        kinds = [
            spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True),
            spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(x) <= 255 for x in m[0].split("."))),
            spans("card", r"[0-9]([\x20-]?[0-9])+", text, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
            spans("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(digits(m)) <= 15),
        ]
        row = got[key]
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [len(x) for x in kinds], text
        assert row["base_sha256"] == digest(sum(kinds, [])), text


def jump(key, shards):
    """Jump consistent hash as published by Lamping and Veach."""
    at, after = -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_shards(spark, folder, rows):
    got = queries.document_shards(spark, folder).toPandas()
    data = {key: (text or "").encode() for key, text, *_ in rows}
    assert dict(zip(got.doc_id, got["size"])) == {k: len(x) + 8 for k, x in data.items()}
    assert dict(zip(got.doc_id, got.text_crc32)) == {k: zlib.crc32(x) for k, x in data.items()}
    assert all(a == b or b == 24 for a, b in zip(got.shard, got.grown_shard))
    for _, group in got.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    # Shards follow from a seeded hash of the key, so only their spread can be compared with plain keys.
    plain = np.bincount([jump(k, 24) for k in data], minlength=24)
    assert abs(np.bincount(got.shard, minlength=24).std() - plain.std()) < plain.mean()


def test_mixing(spark, folder, rows):
    sizes, by_source = {}, {}
    for key, text, _, source, _ in rows:
        sizes[key] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        by_source[source] = by_source.get(source, 0) + sizes[key]
    order = sorted(by_source, key=lambda s: (s is None, s or ""))
    weights, targets = {s: k % 3 + 1 for k, s in enumerate(order)}, {}
    while True:  # share out, fix what is above its cap, share out the rest again
        free = [s for s in order if s not in targets]
        level = (sum(by_source.values()) - sum(targets.values())) / max(sum(weights[s] for s in free), 1)
        above = [s for s in free if weights[s] * level > 3 * by_source[s]]
        targets |= {s: 3 * by_source[s] for s in above} or {s: weights[s] * level for s in free}
        if not above:
            break
    got = queries.mixed_documents(spark, folder).toPandas()
    taken = dict.fromkeys(order, 0)
    for row, source in zip(got.itertuples(), got.doc_id.map({r[0]: r[3] for r in rows})):
        assert (row.size, row.source_size) == (sizes[row.doc_id], by_source[source]) and abs(row.target - targets[source]) < 1e-6
        assert row.taken in [n * row.size for n in range(4)]
        taken[source] += row.taken
    # The longest text holds most words of its source, which it alone cannot meet.
    longest = next(r[3] for r in rows if sizes[r[0]] == max(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 2 for s in order if s != longest)


def test_languages_count_every_gram_once_in_many_languages(spark, monkeypatch):
    """Seventy made-up languages of two words each, and texts cut into pieces."""
    names = [f"l{k:02}" for k in range(70)]
    word = lambda k, j: "".join(chr(97 + (k * 7919 + j * 104729) // 26**d % 26) for d in range(5))
    texts = [(f"{word(k, 1)} {word(k, 2)} " * 6, name) for k, name in enumerate(names) for _ in range(3)]
    filters = language.fit_languages(spark.createDataFrame(texts, "text string, lang string"))
    assert filters.slots.shape == (2, language.SLOTS)
    votes, _ = filters.votes([t for t, _ in texts], len(texts))
    assert [filters.languages[k] for k in votes.argmax(1)] == [name for _, name in texts]
    monkeypatch.setattr(language, "BLOCK_BYTES", 7)
    cut, _ = filters.votes([t for t, _ in texts], len(texts))
    assert np.allclose(cut, votes)
