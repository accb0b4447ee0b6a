"""Record-level bronze views against a brute-force Python reading of the
same pages (``json`` with repeated keys kept), at sf0.01 and on the table
copies with nulls, repeated rows and repeated keys."""

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

from dayloom.plans import bronze_views
from dayloom.schema import APP_RECORD_FIELDS
from tests.conftest import data_dir

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def typed(name, kind, value):
    if value is None:
        return None
    if kind == "int":
        ok = isinstance(value, int) and not isinstance(value, bool) and INT_MIN <= value <= INT_MAX
        return value if ok else None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_page(payload):
    """List of (key, record dict or None) entries, or None for a void page."""
    try:
        pairs = json.loads(payload, object_pairs_hook=lambda kv: ("__obj__", kv))
    except ValueError:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "__obj__"):
        return None
    entries = []
    for key, value in pairs[1]:
        if value is None:
            entries.append((key, None))
        elif isinstance(value, tuple) and value[0] == "__obj__":
            fields = {}
            for fk, fv in value[1]:
                fields[fk] = fv
            entries.append((key, fields))
        else:
            return None
    return entries


def plain(v):
    """Turn the parser's tagged objects back into plain JSON values."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__":
        return {k: plain(x) for k, x in v[1]}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def record_values(fields):
    if fields is None:
        return tuple(None for _ in APP_RECORD_FIELDS)
    kinds = {n: ("int" if t.simpleString() == "int" else "str") for n, t in APP_RECORD_FIELDS}
    return tuple(typed(n, kinds[n], plain(fields.get(n))) for n, _ in APP_RECORD_FIELDS)


def bronze(scale):
    return pd.read_parquet(f"{data_dir(scale)}/bronze_pages.parquet")


def brute_records(scale):
    out = []
    for row in bronze(scale).itertuples():
        entries = parse_page(row.payload)
        for pos, (key, fields) in enumerate(entries or []):
            out.append((row.source_file, row.dt, row.page, row.ingestion_timestamp, pos, key, record_values(fields), fields))
    return out


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_explode_records(spark, scale):
    got = Counter(
        (r["source_file"], r["position"], r["map_key"], tuple(r[n] for n, _ in APP_RECORD_FIELDS))
        for r in bronze_views.explode_records(spark, data_dir(scale)).collect()
    )
    want = Counter((f, pos, key, vals) for f, _, _, _, pos, key, vals, _ in brute_records(scale))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_silver_backfill_winners(spark, scale):
    best = {}
    for f, day, page, ts, pos, _, vals, _ in brute_records(scale):
        key = (day, vals[0])
        rank = (ts, page, pos, f)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, vals)
    want = {}
    for (day, appid), (_, vals) in best.items():
        v = list(vals)
        for i in (1, 2, 3):
            v[i] = v[i].lower() if v[i] is not None else None
        want[(day, appid)] = tuple(v)
    rows = bronze_views.silver_backfill_rows(spark, data_dir(scale)).collect()
    got = {(r["dt"], r["appid"]): tuple(r[c] for c in [
        "appid", "game_title", "developer", "publisher", *[n for n, _ in APP_RECORD_FIELDS[4:]]]) for r in rows}
    assert len(rows) == len(got)
    # Python and Java lowercase a few characters differently; compare the rest exactly
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and got[k][4:] == want[k][4:]
        assert [x.casefold() if x else x for x in got[k][1:4]] == [x.casefold() if x else x for x in want[k][1:4]]


@pytest.mark.parametrize("scale", SCALES)
def test_map_key_mismatches(spark, scale):
    got = Counter(tuple(r) for r in bronze_views.map_key_mismatches(spark, data_dir(scale)).collect())
    want = Counter(
        (f, day, pos, key, vals[0]) for f, day, _, _, pos, key, vals, _ in brute_records(scale)
        if vals[0] is None or key != str(vals[0])
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_records_report(spark, scale):
    groups = defaultdict(list)
    for _, day, page, _, _, _, vals, _ in brute_records(scale):
        if vals[0] is not None:
            groups[(day, vals[0])].append((page, vals))
    want = {
        k: (len(v), tuple(sorted({p for p, _ in v})), len({vals for _, vals in v}) > 1)
        for k, v in groups.items() if len(v) > 1
    }
    got = {(r["dt"], r["appid"]): (r["copies"], tuple(r["pages"]), r["differing"])
           for r in bronze_views.duplicate_records_report(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_field_type_errors(spark, scale):
    known = {n for n, _ in APP_RECORD_FIELDS}
    ints = [n for n, t in APP_RECORD_FIELDS if t.simpleString() == "int"]
    want = Counter()
    for _, day, _, _, _, _, vals, fields in brute_records(scale):
        if fields is None:
            continue
        for n in ints:
            if fields.get(n) is not None and vals[[f for f, _ in APP_RECORD_FIELDS].index(n)] is None:
                want[(day, n, "type_mismatch")] += 1
        for n in set(fields) - known:
            want[(day, n, "unknown_field")] += 1
    got = {(r["dt"], r["field"], r["kind"]): r["records"] for r in bronze_views.field_type_errors(spark, data_dir(scale)).collect()}
    assert got == dict(want)


def void_reason(payload):
    try:
        value = json.loads(payload)
    except ValueError:
        return "unparseable"
    if not isinstance(value, dict):
        return "not_object"
    return None if parse_page(payload) is not None else "scalar_value"


@pytest.mark.parametrize("scale", SCALES)
def test_parse_quality_and_quarantine(spark, scale):
    df = bronze(scale)
    want_q = {}
    per_day = defaultdict(lambda: Counter())
    apps = defaultdict(set)
    for row in df.itertuples():
        c = per_day[row.dt]
        c["pages"] += 1
        entries = parse_page(row.payload)
        if entries is None:
            c["voided_pages"] += 1
            want_q[row.source_file] = (void_reason(row.payload), len(row.payload))
        elif not entries:
            c["empty_pages"] += 1
        for _, fields in entries or []:
            c["records"] += 1
            appid = record_values(fields)[0]
            if appid is None:
                c["null_id_records"] += 1
            else:
                apps[row.dt].add(appid)
    got = {r["dt"]: r.asDict() for r in bronze_views.parse_quality_report(spark, data_dir(scale)).collect()}
    assert got.keys() == per_day.keys()
    for day, c in per_day.items():
        distinct = len(apps[day])
        surplus = c["records"] - distinct - (1 if c["null_id_records"] else 0)
        assert got[day] == {"dt": day, "pages": c["pages"], "voided_pages": c["voided_pages"],
                            "empty_pages": c["empty_pages"], "records": c["records"],
                            "null_id_records": c["null_id_records"], "distinct_apps": distinct,
                            "surplus_records": surplus}
    quarantined = {r["source_file"]: (r["reason"], r["payload_length"])
                   for r in bronze_views.quarantined_pages(spark, data_dir(scale)).collect()}
    assert quarantined == want_q


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_landing_bronze_reconcile(spark, scale):
    from dayloom.plans import fetch_views

    landing = {(r["dt"], r["file_name"]): r["body"] for r in fetch_views.landed_pages(spark, data_dir(scale)).collect()}
    copies = defaultdict(set)
    for row in bronze(scale).itertuples():
        copies[(row.dt, row.source_file.rsplit("/", 1)[-1])].add(row.payload)
    both_days = {d for d, _ in landing} & {d for d, _ in copies}
    want = {}
    for key in set(landing) | set(copies):
        if key[0] in both_days:
            same = key in landing and key in copies and copies[key] == {landing[key]}
            want[key] = (key in landing, key in copies, same)
    got = {(r["dt"], r["file_name"]): (r["in_landing"], r["in_bronze"], r["same_body"])
           for r in fetch_views.landing_bronze_reconcile(spark, data_dir(scale)).collect()}
    assert got == want
