"""Properties of the company-list splitter on random lists, and cases worked out
by hand."""

# The strings below are made up for the test.

import random

from dayloom.functions.names import split_entity_names

NAMES = ["a", "b c", "studio x，y", "co", "Inc.", "nul\x00l", "llcx"]
SUFFIXES = ["co., ltd.", "co. ,ltd", "llc", "llc.", "inc", "inc.", "ltd", "l.l.c.", "co.", "corp"]
GAPS = ["", " ", "\t", "　", "\x1c "]


def split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(split_entity_names("v")).collect()]


def test_each_name_keeps_its_one_suffix(spark):
    rng = random.Random(7)
    lists, expected = [], []
    for _ in range(300):
        companies = [(rng.choice(NAMES), rng.choice([None, *SUFFIXES])) for _ in range(rng.randint(1, 8))]
        gap = lambda: rng.choice(GAPS)
        lists.append(",".join(gap() + name + (f",{gap()}{suffix}" if suffix else "") + gap() for name, suffix in companies))
        expected.append([(name, suffix) for name, suffix in companies])
    for text, got, companies in zip(lists, split(spark, lists), expected):
        assert len(got) == len(companies), text
        for found, (name, suffix) in zip(got, companies):
            tail = "" if suffix is None else ", " + suffix.replace(" ,", " , ").replace("co. , ltd", "co. , ltd")
            assert found == name + tail, text


def test_stacked_suffixes_follow_their_order(spark):
    cases = {
        "a, llc, inc.": ["a, llc, inc."],
        "a, inc., llc": ["a", "inc., llc"],
        "a, ltd, inc., llc": ["a, ltd", "inc., llc"],
        "a, co., ltd, inc": ["a, co.", "ltd, inc"],
        "a, co., b": ["a, co.", "b"],
        "llc": ["llc"],
        "llc, llc": ["llc, llc"],
        "a,,llc": ["a", ", llc"],
        "a\x00b, c": ["a\x00b", "c"],
        " , ,": [],
    }
    assert dict(zip(cases, split(spark, cases))) == cases
