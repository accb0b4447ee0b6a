"""Column functions: company-list splitting, keyed JSON parsing, page
numbers from paths, and typed readings of text fields."""

# All pages, bodies, names, paths and ids in this file are made up for the test;
# some bodies are deliberately corrupted (byte-order marks, truncated JSON).

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.json_pages import is_terminal_body, parse_keyed_json, void_reason
from dayloom.functions.names import split_entity_names
from dayloom.functions.values import owners_high, owners_low, parse_int_text

SPLIT_CASES = [
    (None, []),
    ("", []),
    ("  ", []),
    ("a", ["a"]),
    ("a, b", ["a", "b"]),
    ("a,,b,", ["a", "b"]),
    ("a, a", ["a", "a"]),
    ("dev a, dev b, llc, dev c, co., ltd.", ["dev a", "dev b, llc", "dev c, co., ltd."]),
    ("a co.,ltd", ["a co., ltd"]),
    ("a,inc", ["a, inc"]),
    ("\ta, inc ", ["a, inc"]),
    ("a , inc", ["a , inc"]),
    ("a, l.l.c., b, corp", ["a, l.l.c.", "b, corp"]),
    ("a, co.", ["a, co."]),
    ("a, co", ["a", "co"]),
    ("a, incognito", ["a", "incognito"]),
    ("a, inc. (jp)", ["a", "inc. (jp)"]),
    ("A, Inc.", ["A", "Inc."]),
    (", inc", [", inc"]),
    ("a, llc, inc.", ["a, llc, inc."]),
    ("a, inc., llc", ["a", "inc., llc"]),
    ("a, llc, llc, llc", ["a, llc, llc, llc"]),
    ("a, co., ltd., llc", ["a, co.", "ltd., llc"]),
    ("a\uff0cb", ["a\uff0cb"]),
    ("a\x00b", ["a\x00b"]),
    ("a,\u3000inc , b\x1c", ["a, inc", "b"]),
    ("x\u00a0, y ,\tz", ["x", "y", "z"]),
]


def test_split_entity_names(spark):
    df = spark.createDataFrame([(c,) for c, _ in SPLIT_CASES], "v string")
    got = [list(r[0]) for r in df.select(split_entity_names("v")).collect()]
    assert got == [e for _, e in SPLIT_CASES]


RECORD = T.StructType(
    [T.StructField("appid", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("ccu", T.IntegerType())]
)

PARSE_CASES = [
    # (payload, expected entries as (key, appid, name, ccu) or None for a void page)
    ('{"1": {"appid": 1, "name": 999, "ccu": "7"}}', [("1", 1, "999", None)]),
    ('{"2": {"appid": 2, "name": 1.50, "ccu": 1.5}}', [("2", 2, "1.5", None)]),
    ('{"3": {"appid": 3, "CCU": 5, "extra": true, "ccu": 99999999999}}', [("3", 3, None, None)]),
    ('{"4": null}', [("4", None, None, None)]),
    ('{"5": {"appid": 5}, "6": 5}', None),
    ('\ufeff{"7": {"appid": 7}}', None),
    ('[{"8": {"appid": 8}}]', None),
    ('{"9": {"appid": 9}', None),
    ("", None),
    ("null", None),
    ("{}", []),
]


def test_parse_keyed_json(spark):
    df = spark.createDataFrame([(p,) for p, _ in PARSE_CASES], "payload string")
    got = df.select(parse_keyed_json(F.col("payload"), RECORD).alias("m")).collect()
    for (payload, want), row in zip(PARSE_CASES, got):
        m = row["m"]
        if want is None:
            assert m is None, payload
        else:
            entries = [(k, *(tuple(v) if v is not None else (None, None, None))) for k, v in m.items()]
            assert entries == want, payload


def test_repeated_keys_all_exploded(spark):
    df = spark.createDataFrame([('{"1": {"appid": 1}, "1": {"appid": 2}}',)], "payload string")
    got = df.select(F.posexplode(parse_keyed_json(F.col("payload"), RECORD))).collect()
    assert [(r["pos"], r["key"], r["value"]["appid"]) for r in got] == [(0, "1", 1), (1, "1", 2)]


VOID_CASES = [
    ('{"1": {"appid": 1}}', None),
    ("{}", None),
    (" { } ", None),
    ('{"1": null}', None),
    ("\ufeff{}", "unparseable"),
    ('{"1": {"appid": 1}', "unparseable"),
    ("", "unparseable"),
    ("[1, 2]", "not_object"),
    ("null", "not_object"),
    ('"text"', "not_object"),
    ('{"1": {"appid": 1}, "2": 5}', "scalar_value"),
    ('{"1": [1]}', "scalar_value"),
]


def test_void_reason(spark):
    df = spark.createDataFrame([(p,) for p, _ in VOID_CASES], "payload string")
    parsed = parse_keyed_json(F.col("payload"), RECORD)
    got = [r[0] for r in df.select(void_reason(F.col("payload"), parsed)).collect()]
    assert got == [w for _, w in VOID_CASES]


TERMINAL_CASES = [
    ("", True), ("{}", True), (" {\n} ", True), ("[]", True), ("null", True), ("false", True),
    ("0", True), ("0.0", True), ('""', True), ('"0"', False), ("1", False), ("true", False),
    ('{"a": 1}', False), ("[0]", False), ("\ufeff{}", False),
]


def test_terminal_bodies(spark):
    df = spark.createDataFrame([(b,) for b, _ in TERMINAL_CASES], "body string")
    got = [r[0] for r in df.select(is_terminal_body(F.col("body"))).collect()]
    assert got == [w for _, w in TERMINAL_CASES]


def test_typed_text_fields(spark):
    rows = [
        ("20,000 .. 50,000", "1999", 20000, 50000, 1999),
        ("  0 .. 20,000 ", "-5", 0, 20000, -5),
        ("1,000,000..2,000,000", "007", 1000000, 2000000, 7),
        ("20000 .. 50000", "12.5", 20000, 50000, None),
        ("20,00 .. 50,000", "", None, None, None),
        ("about 5", "99999999999", None, None, None),
        ("1 .. 2\nx", "12\n", None, None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame([(o, p) for o, p, *_ in rows], "owners string, price string")
    got = df.select(owners_low("owners"), owners_high("owners"), parse_int_text("price")).collect()
    assert [tuple(r) for r in got] == [(lo, hi, p) for _, _, lo, hi, p in rows]
