"""Jobs that keep a lake in order: catching up, repairing a copy, merging small
files, salvaging dropped pages and checking days before they are published."""

# All fetch runs, pages and rows in this file are made up for the test; some pages
# are deliberately corrupted.

import json
import shutil
from dataclasses import fields
from pathlib import Path

import pytest

from dayloom.functions.broken_json import intact_records
from dayloom.jobs.repair import repair_copy
from dayloom.schema import BRONZE_SCHEMA, SILVER_SCHEMA


def silver_table(spark, apps):
    """Silver rows of ``(dt, appid, title)``, all other columns null."""
    rows = [tuple({"dt": d, "appid": a, "game_title": t}.get(f.name) for f in SILVER_SCHEMA) for d, a, t in apps]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def pages(spark, payloads):
    """Bronze rows of ``(dt, page, payload)``."""
    rows = [tuple({"dt": d, "page": p, "payload": text, "source_file": f"{d}/{p}"}.get(f.name) for f in BRONZE_SCHEMA) for d, p, text in payloads]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def page(*apps):
    return json.dumps({str(a): {"appid": a, "name": f"Game {a}"} for a in apps})


def data_files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("dt=*/*.parquet") if "_compaction" not in p.parts}


def test_records_before_every_cut():
    records = ['{"appid": 1, "name": "a \\"}{ ü"}', '{"tags": {"x": [1, {}]}, "n": 1.5e3}', "{}"]
    entries = [f'"1": {records[0]}', '"n": 12', f'"2" : {records[1]}', '"s": "{}"', f'"3":{records[2]}']
    for text in ("{" + ", ".join(entries) + "} tail", " [3, {" + entries[0] + "}, {" + ",".join(entries[1:]) + "}] ]"):
        ends = [text.index(entry) + len(entry) for entry in entries[::2]]
        for cut in range(len(text) + 1):
            assert intact_records("﻿" + text[:cut]) == [r for r, end in zip(records, ends) if end <= cut]
    assert intact_records('{"1": {}, "2": NaN, "3": {}}') == ["{}"] and intact_records('{"1": {} "2": {}}') == ["{}"]
    assert [intact_records(text) for text in ("", "[]", "{}", "null", '"{}"', "7", '[{"1": 2}]', "[[{}]]")] == [[]] * 8
    assert intact_records('{"1": {"n": %s}}' % ("9" * 5000)) == ['{"n": %s}' % ("9" * 5000)]
