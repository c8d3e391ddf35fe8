"""Sketch bounds, identity, keyed loads and exports checked against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter, defaultdict

import pytest

from profileflow.plans import dump_jobs as DJ
from profileflow.plans import identity_jobs as IJ
from profileflow.plans import ingest_jobs as IG
from profileflow.plans import run_jobs as RJ
from profileflow.plans import table_jobs as TJ
from profileflow.plans import topic_reports as TR
from profileflow.schemas import STORED_COLUMNS
from tests.brute import parse_ts, read_rows, text
from tests.test_jobs_brute import Case, utc

TEXT_STORED = [c for c in STORED_COLUMNS if c != "registered_date"]


# Table folders the comparisons run on (a comma-separated override for larger runs).
FOLDERS = os.environ.get("PROFILEFLOW_TEST_FOLDERS", "sf0.001,odd").split(",")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    return Case(f"{data_root}/{request.param}")


def test_approx_bounds(spark, case):
    ids = {m["f_id"] for m in case.messages if m["f_id"] is not None}
    row = TR.approx_distinct_users(spark, case.dir).first()
    assert abs(row.n_ids_estimate - len(ids)) <= 0.05 * len(ids)
    assert row.n_messages == len(case.messages)

    ages = sorted(m["f_age"] for m in case.messages if m["f_age"] is not None)
    n = len(ages)
    for r in TR.approx_age_quantiles(spark, case.dir).collect():
        first = ages.index(r.age) + 1
        last = n - ages[::-1].index(r.age)
        assert first - 0.01 * n <= r.q * n + 1e-9 and last + 1e-9 >= r.q * n - 0.01 * n

    codes = Counter(m["f_post_code"] for m in case.messages if m["f_post_code"] is not None)
    total = sum(codes.values())
    got = {r.post_code: r.n_estimate for r in TR.approx_top_post_codes(spark, case.dir).collect()}
    for code, k in codes.items():
        if k > 0.01 * total:
            assert code in got
        if k < 0.009 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - codes[code]) <= 0.001 * total


def test_identity_clusters_match_union_find(spark, case):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = set()
    for m in case.messages:
        i = m["f_id"]
        if i is None:
            continue
        ids.add(i)
        find(("i", i))
        email = m["f_email"]
        keys = [("e", email.strip().lower()) if email is not None else None,
                ("p", m["f_phone"]) if m["f_phone"] else None,
                ("u", m["f_username"]) if m["f_username"] else None]
        for k in keys:
            if k is not None and k[1] != "":
                a, b = find(("i", i)), find(k)
                if a != b:
                    parent[a] = b
    comp = defaultdict(list)
    for i in ids:
        comp[find(("i", i))].append(i)
    want = []
    for members in comp.values():
        if len(members) >= 2:
            cid = min(members, key=lambda s: s.encode("utf-8"))
            want += [(i, cid, len(members)) for i in members]
    got = sorted(tuple(r) for r in IJ.identity_clusters(spark, case.dir).collect())
    assert got == sorted(want)


def test_gender_model_holdout(spark, data_root):
    from pyspark.sql import functions as F

    from profileflow.operators import names as N
    from profileflow.operators.decode import decode_distinct
    from profileflow.operators.ordering import first_per_key
    msgs = spark.read.parquet(f"{data_root}/sf0.01/topic_messages.parquet")
    dec = decode_distinct(msgs, keep=["timestamp", "partition", "offset"],
                          fields=["id", "first_name", "gender"]).filter(F.col("id").isNotNull())
    firsts = first_per_key(dec, ["id"], ["timestamp", "partition", "offset"])
    acc = N.holdout_accuracy(firsts, F.substring(F.col("id"), -1, 1).isin("0", "1"))
    assert acc >= 0.85
    preds = IJ.gender_from_first_name(spark, f"{data_root}/sf0.01").collect()
    assert preds and all(p.predicted_gender in ("female", "male") for p in preds)


def _valid(d):
    i = d["id"]
    return (i is not None and len(i) <= 2250 and
            all(d[c] is None or len(d[c]) <= 250 for c in TEXT_STORED if c != "id"))


def _typed_users(case):
    return {u["id"]: {**u, "registered_date": parse_ts(u["registered_date"])} for u in case.users}


def _check_table(df, want):
    got = {r.id: r.asDict() for r in df.collect()}
    assert got.keys() == want.keys()
    for i, w in want.items():
        for c in STORED_COLUMNS:
            assert got[i][c] == w[c], (i, c, got[i][c], w[c])


def test_dump_to_users_load(spark, case):
    want = _typed_users(case)
    best = {}
    for d in sorted(read_rows(case.dir, "dump_files"), key=lambda r: r["file_id"]):
        try:
            items = json.loads(d["content"].strip())
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for e in items:
            if not isinstance(e, dict):
                continue
            row = {c: text(e.get(c)) for c in TEXT_STORED}
            row["registered_date"] = parse_ts(e.get("registered_date"))
            if _valid(row) and row["id"] not in want and row["id"] not in best:
                best[row["id"]] = row
    want.update(best)
    _check_table(DJ.dump_to_users_load(spark, case.dir), want)


def test_users_merge_latest(spark, case):
    want = _typed_users(case)
    latest = {}
    for m in sorted(case.messages, key=case.arrival):
        row = {c: m["f_" + c] for c in STORED_COLUMNS}
        if _valid(row):
            latest[row["id"]] = row
    want.update(latest)
    _check_table(TJ.users_merge_latest(spark, case.dir), want)


def test_api_to_users_end_to_end(spark, case):
    want = _typed_users(case)
    best = {}
    for r in sorted(case.responses, key=lambda r: (r["fetched_at"], r["response_id"])):
        if r["reason"] is not None:
            continue
        row = {c: r["flat"][c] for c in TEXT_STORED}
        row["registered_date"] = parse_ts(r["flat"]["registered_date"])
        if _valid(row) and row["id"] not in want and row["id"] not in best:
            best[row["id"]] = row
    want.update(best)
    _check_table(IG.api_to_users_end_to_end(spark, case.dir), want)


def test_api_increments_give_the_same_table(spark, data_root, tmp_path):
    from profileflow.sinks.users_table import UsersTable
    data_dir = f"{data_root}/odd"
    landed = spark.read.parquet(f"{data_dir}/api_responses.parquet")
    folder = str(tmp_path / "landed")
    # Land the responses in four increments by landing time.
    landed.repartitionByRange(4, "landed_at").write.parquet(folder)
    work = str(tmp_path / "work")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=spark.read.parquet(f"{data_dir}/users.parquet"))
    IG.stream_api_to_users(spark, folder, table, work, max_files_per_trigger=1)
    whole = IG.api_to_users_end_to_end(spark, data_dir)
    assert sorted(map(tuple, table.read_typed().collect())) == sorted(map(tuple, whole.collect()))


def test_run_ingest_summary(spark, case):
    runs = read_rows(case.dir, "ingest_runs")
    resp, acc = Counter(), Counter()
    for r in case.responses:
        resp[r["run_id"]] += 1
        acc[r["run_id"]] += r["reason"] is None
    files, recs = Counter(), Counter()
    for d in read_rows(case.dir, "dump_files"):
        files[d["run_id"]] += 1
        try:
            items = json.loads(d["content"].strip())
        except ValueError:
            items = None
        if isinstance(items, list):
            recs[d["run_id"]] += len(items)
    want = {}
    for r in runs:
        dur = None
        if r["started_at"] is not None and r["ended_at"] is not None:
            dur = int((r["ended_at"] - r["started_at"]).total_seconds() // 1)
        want[r["run_id"]] = (r["run_id"], utc(r["logical_date"]), r["run_type"], r["state"], dur,
                             resp[r["run_id"]], acc[r["run_id"]], files[r["run_id"]],
                             recs[r["run_id"]])
    got = {r.run_id: tuple(r) for r in RJ.run_ingest_summary(spark, case.dir).collect()}
    assert got == want


def test_exports_round_trip(spark, case, tmp_path):
    src = {u["id"]: u for u in case.users}
    for r in TJ.users_export_json(spark, case.dir).collect():
        u = src[r.id]
        ts = parse_ts(u["registered_date"])
        want = ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z" if ts else None
        assert r.registered_date == want
        assert all(getattr(r, c) == u[c] for c in STORED_COLUMNS if c != "registered_date")
    by_year = TJ.users_parquet_by_year(spark, case.dir)
    years = Counter(parse_ts(u["registered_date"]).year if parse_ts(u["registered_date"]) else None
                    for u in case.users)
    assert Counter(r.reg_year for r in by_year.collect()) == years
    folder = str(tmp_path / "by_year")
    TJ.write_by_year(spark.read.parquet(f"{case.dir}/users.parquet"), folder)
    y = next(k for k in years if k is not None)
    assert TJ.read_year(spark, folder, y).count() == years[y]
    assert TJ.read_year(spark, folder, None).count() == years[None]


def test_hourly_fetch_publish_outputs(spark, case):
    out = {r.response_id: r for r in IG.hourly_fetch_publish(spark, case.dir).collect()}
    want = {r["response_id"]: r["flat"] for r in case.responses if r["reason"] is None}
    assert out.keys() == want.keys()
    for i, f in want.items():
        assert out[i].asDict() == {"response_id": i, **f}
    run = sorted(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"),
                                        "hourly_fetch_publish", "*")), key=os.path.getmtime)[-1]
    topic = spark.read.parquet(run + "/topic").collect()
    assert len(topic) == len(want) and all(m.key is None for m in topic)
    published = Counter(json.loads(bytes(m.value).decode("utf-8"))["id"] for m in topic)
    assert published == Counter(f["id"] for f in want.values())
    dump = spark.read.json(run + "/dump").count()
    assert dump == len(want)
    quarantine = spark.read.parquet(run + "/quarantine").count()
    assert quarantine == len(case.responses) - len(want)
