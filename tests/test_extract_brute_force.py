"""The extract plan against a plain-Python reading of the same recorded pages."""

from __future__ import annotations

import json
import math
import os
import re

import duckdb
import pytest

from compare import rows_of
from stocksight.plans import queries as Q
from stocksight.schema import ACTIVITY_COLUMNS, LANDED_COLUMNS, RECORD_MEASURE_FIELDS, RECORD_TEXT_FIELDS

_NUM = re.compile(r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|inf|infinity)\s*$", re.IGNORECASE)


def number(v) -> float:
    if isinstance(v, bool) or v is None:
        return 0.0
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and _NUM.match(v):
        x = float(v)
    else:
        return 0.0
    return 0.0 if math.isnan(x) else x


def text(v) -> str:
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v)


def pages_by_request(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT request_id, run_date, branch, day, page_no, status, body "
        f"FROM read_parquet('{data_dir}/activity_pages.parquet') ORDER BY request_id, page_no").fetchall()
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return out


def scan(pages, follow=True):
    """Pages a request's cursor reaches, or else all of them, with ok flags and parsed bodies."""
    reached = []
    for p in pages:
        try:
            body = json.loads(p[6]) if p[6] is not None else None
        except ValueError:
            body = None
        ok = p[5] == 200 and isinstance(body, dict)
        reached.append((p, ok, body))
        if follow and (not ok or not (body.get("lastKey") not in (None, ""))):
            break
    return reached


def directory(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT list_pos, store_code, store_name FROM read_parquet('{data_dir}/branch_directory.parquet')"
                       " ORDER BY list_pos").fetchall()
    out = {}
    for _, code, name in rows:
        c = (code or "").strip().upper()
        if c and c not in out:
            out[c] = "" if name is None else name
    return out


def landing_rows(data_dir):
    stores = directory(data_dir)
    out = []
    for pages in pages_by_request(data_dir).values():
        for p, ok, body in scan(pages):
            if not ok or not isinstance(body.get("data"), list):
                continue
            for rec in body["data"]:
                if not isinstance(rec, dict):
                    continue
                code = p[2].strip().upper()
                name = stores.get(code, "")
                row = {"Date": p[3].isoformat(), "Store_Name": name, "Store_Code": code,
                       "Branch_Labels": "Central Store" if "warehouse" in name.lower() else "Outlet"}
                for col, field in RECORD_TEXT_FIELDS.items():
                    row[col] = text(rec.get(field))
                for col, field in RECORD_MEASURE_FIELDS.items():
                    row[col] = number(rec.get(field))
                acts = rec.get("activities")
                acts = [a for a in acts if isinstance(a, dict)] if isinstance(acts, list) else []
                for kind, (qc, cc) in ACTIVITY_COLUMNS.items():
                    row[qc] = sum(number(a.get("quantity")) for a in acts if a.get("type") == kind)
                    row[cc] = sum(number(a.get("cost")) for a in acts if a.get("type") == kind)
                out.append(tuple(row[c] for c in LANDED_COLUMNS))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conform_landing_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of([tuple(r) for r in Q.conform_landing(spark, data_dir).collect()])
    assert got == rows_of(landing_rows(data_dir))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_summary_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    by_req = pages_by_request(data_dir)
    run = max(p[1] for pages in by_req.values() for p in pages)
    per_day = {}
    for pages in by_req.values():
        if pages[0][1] != run:
            continue
        reached = scan(pages, follow=False)
        rows = sum(sum(isinstance(x, dict) for x in body["data"]) for p, ok, body in reached
                   if ok and isinstance(body.get("data"), list))
        failed = any(not ok for _, ok, _ in reached)
        d = per_day.setdefault(pages[0][3], [0, 0, 0])
        d[0] += rows
        d[1] += 1
        d[2] += failed
    expected = [(day, *v) for day, v in per_day.items()]
    expected.append((None, *[sum(v[i] for v in per_day.values()) for i in range(3)]))
    got = rows_of([tuple(r) for r in Q.fetch_summary(spark, data_dir).collect()])
    assert got == rows_of(expected)


def _latest_run_requests(data_dir):
    by_req = pages_by_request(data_dir)
    run = max(p[1] for pages in by_req.values() for p in pages)
    return run, {r: pages for r, pages in by_req.items() if pages[0][1] == run}


def _gate(reqs) -> bool:
    attempts = len(reqs)
    failures = sum(any(not ok for _, ok, _ in scan(p, follow=False)) for p in reqs.values())
    rows = sum(sum(isinstance(x, dict) for x in b["data"]) for p in reqs.values() for _, ok, b in scan(p, follow=False)
               if ok and isinstance(b.get("data"), list))
    if attempts == 0 or failures / attempts * 100 > 10 or (rows == 0 and failures > 0):
        return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_records_explode_and_pivot_match_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    recs, acts = [], []
    for pages in pages_by_request(data_dir).values():
        for p, ok, body in scan(pages):
            if not ok or not isinstance(body.get("data"), list):
                continue
            for pos, rec in enumerate(body["data"]):
                if not isinstance(rec, dict):
                    continue
                recs.append((p[0], p[4], p[2], p[3].isoformat(), rec))
                a = rec.get("activities")
                for x in a if isinstance(a, list) else []:
                    if isinstance(x, dict):
                        t = x.get("type")
                        acts.append((p[0], p[4], pos, None if t is None else text(t),
                                     number(x.get("quantity")), number(x.get("cost"))))
    got = [(r.request_id, r.page_no, r.store_code, r.business_date.isoformat(), json.loads(r.record_json))
           for r in Q.page_records(spark, data_dir).collect()]
    def canon(v):
        # JSON numbers compare by value: 1 and 1.0 are the same number.
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return [canon(x) for x in v]
        return {k: canon(x) for k, x in v.items()}

    def key(r):
        return (r[0], r[1], json.dumps(canon(r[4]), sort_keys=True))

    assert sorted(map(key, got)) == sorted(map(key, recs))
    got_acts = rows_of([tuple(r) for r in Q.explode_activities(spark, data_dir).collect()])
    assert got_acts == rows_of(acts)
    assert Q.pivot_activities(spark, data_dir).count() == len(recs)
