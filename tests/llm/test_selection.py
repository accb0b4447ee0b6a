"""Phrase search, filter audit and resampling against plain versions, on small
tables with nulls, empty and long texts, ties, repeated rows and clashing columns."""

# All texts are made up for the tests.

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from dayloom.llm import filter_audit, phrases, resampling

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return LETTERS.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(8)
    prose = lambda n, known=40: " ".join(f"W{k}" for k in rng.integers(0, known, n))
    items = [(k, prose(int(n))) for k, n in enumerate(rng.integers(1, 30, 25))]
    items += [items[3], (90, items[4][1]), (91, None), (92, ""), (93, "ha ha ha ha"), (94, "Été, ÉTÉ!"), (None, prose(12)), (95, "nowhere " + prose(11))]
    docs = [(k, prose(int(n)), "a" if k % 3 else None) for k, n in enumerate(rng.integers(0, 120, 60))]
    docs += [(100 + k, f"{prose(30)}; {text}\n{prose(9)} {text}", "b") for k, (_, text) in enumerate(items) if text]
    docs += [(200, None, "b"), (201, "", None), (202, " \n", "b"), (203, "ha-ha HA ha ha ha", "a"), (204, "été ÉTÉ x Été ÉTÉ", "a"), (205, prose(30_000, 9000), "c"), docs[7], docs[7], (206, docs[7][1], "b"), (None, docs[7][1], None), (None, "Only HERE #1", None)]
    return items, docs


def frames(spark, tables):
    items, docs = tables
    clash = lambda row: (*row, "x", 1, 2)
    documents = spark.createDataFrame(map(clash, docs), "doc_id long, text string, source string, word string, at int, n long").repartition(5)
    return spark.createDataFrame(items, "item_id long, text string").repartition(2), documents


def plain_hits(text, items):
    found, hit, matched = words(text), set(), set()
    for item, phrase in items:
        phrase = words(phrase)
        n = min(10, len(phrase))
        for k in range(len(phrase) - n + 1 if n else 0):
            for at in range(len(found) - n + 1):
                if found[at : at + n] == phrase[k : k + n]:
                    hit |= set(range(at, at + n))
                    matched |= {str(item)} if item is not None else set()
    return len(found), len(hit), sorted(matched)


def test_phrases_match_a_plain_search(spark, tables):
    items, docs = tables
    item_rows, doc_rows = frames(spark, tables)
    got = phrases.contaminated_texts(doc_rows, item_rows).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got) == order((d[0], *plain_hits(d[1], items)) for d in docs)
    assert sum(r["n_hit"] > 0 for r in got) > 20
    assert phrases.contaminated_texts(doc_rows.limit(0), item_rows).count() == 0
    assert phrases.contaminated_texts(doc_rows, item_rows.limit(0)).where("n_hit = 0").count() == len(docs)


def test_phrases_nearby(spark):
    phrase = [f"p{k}" for k in range(12)]
    wordy = phrase[:5] + ["also"] + phrase[5:]
    texts = [" ".join(t) for t in (phrase, wordy, phrase[:5] + ["so"] * 6 + phrase[5:], phrase[:4])]
    docs, items = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), spark.createDataFrame([(1, texts[0])], "item_id int, text string")
    hits = lambda slack: [r["n_hit"] for r in phrases.contaminated_texts(docs, items, slack=slack).orderBy("doc_id").collect()]
    assert hits(0) == [12, 0, 0, 0] and hits(1) == [12, 12, 0, 0]


def plain_audit(docs, labels):
    fails, good, toxic = [], Counter(), Counter()
    for key, text, _ in docs:
        text = text or ""
        found = WORD.findall(text)
        copy = any((t or "") == text and k is not None and (key is None or k < key) for k, t, _ in docs)
        rules = (len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), copy)
        fails.append({name for name, rule in zip("ABCDE", rules) if rule})
    says = lambda key, at: any(label[0] == key and label[at] == 1 for label in labels if key is not None)
    rows = {}
    for part in {source or "" for _, _, source in docs}:
        own = [(f, says(d[0], 1), says(d[0], 2)) for f, d in zip(fails, docs) if (d[2] or "") == part]
        over_all = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                failing = sum(name in f for f, _, _ in own)
                over_all[name] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for f, _, _ in own), sum(x[1] for x in gone), sum(x[2] for x in gone)]
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(over_all[order[step - 1]])
    return rows


def test_filter_audit_matches_applying_every_order(spark, tables):
    _, docs = tables
    _, doc_rows = frames(spark, tables)
    labels = [(k, k % 2, (k % 5 == 0) or None) for k in range(0, 210, 3)] + [(3, 0, 1), (None, 1, 1)]
    label_rows = spark.createDataFrame([(k, q, int(t) if t else None) for k, q, t in labels], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(doc_rows, label_rows).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_audit(docs, labels) and len(got) == 4 * 600
    assert filter_audit.audit_filters(doc_rows.limit(0), label_rows).count() == 0


def features(text):
    found = words(text)
    return [zlib.crc32(t.encode()) % 10_000 for t in [*found, *(f"{a} {b}" for a, b in zip(found, found[1:]))]]


def test_resampling_matches_spelled_out_features(spark, tables):
    items, docs = tables
    item_rows, doc_rows = frames(spark, tables)
    source, target = (Counter(b for row in rows for b in features(row[1])) for rows in (docs, items))
    all_source, all_target = sum(source.values()) + 10_000, sum(target.values()) + 10_000
    wanted = []
    for key, text, _ in docs:
        own = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        wanted.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text)) >= 20])
    best = sorted((row for row in wanted if row[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = [None] * len(wanted)
    for rank, row in enumerate(best[: 25 * len(best) // 100], 1):
        ranks[next(k for k, other in enumerate(wanted) if other is row)] = rank
    got = resampling.resample(doc_rows, item_rows).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((*row[:4], rank) for row, rank in zip(wanted, ranks)), key=str)
    assert resampling.resample(doc_rows.limit(0), item_rows).count() == 0
    assert resampling.resample(doc_rows, item_rows.limit(0)).count() == len(docs)
