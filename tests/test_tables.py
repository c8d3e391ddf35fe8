"""The keyed users table, dumps, exports and run reports on small and odd tables."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from profileflow.plans import dump_jobs, run_jobs, table_jobs
from profileflow.schemas import STORED_COLUMNS
from profileflow.sinks.users_table import BUCKET, UsersTable
from tests.brute import decode_value, read_rows


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_ensure_creates_once_and_keeps_rows(spark, data_root, work):
    table = UsersTable(spark, work + "/users")
    assert table.ensure() is True
    assert table.read().count() == 0 and table.read().columns == STORED_COLUMNS
    seed = spark.read.parquet(f"{data_root}/sf0.001/users.parquet")
    assert table.ensure(seed=seed) is False
    assert table.read().count() == 0
    spec = table.spec()
    assert spec["key"] == "id" and spec["widths"]["id"] == 2250 and spec["widths"]["email"] == 250


def test_upsert_rewrites_only_touched_buckets(spark, data_root, work):
    seed = spark.read.parquet(f"{data_root}/sf0.001/users.parquet")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=seed)
    before = {r.id: r for r in table.read().collect()}
    some = seed.limit(1).withColumn("first_name", F.lit("Changed"))
    victim = some.first().id
    touched = spark.read.parquet(table.path).filter(F.col("id") == victim).first()[BUCKET]
    files_before = {b: sorted(os.listdir(f"{table.path}/{BUCKET}={b}")) for b in range(16)
                    if os.path.isdir(f"{table.path}/{BUCKET}={b}")}
    table.upsert(some, work + "/staging")
    after = {r.id: r for r in table.read().collect()}
    assert after.keys() == before.keys() and after[victim].first_name == "Changed"
    for b, files in files_before.items():
        if b != touched:
            assert sorted(os.listdir(f"{table.path}/{BUCKET}={b}")) == files


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dump_audit_and_scan(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    audit = {r.file_id: r for r in dump_jobs.dump_file_audit(spark, data_dir).collect()}
    scan = dump_jobs.dump_records_scan(spark, data_dir).collect()
    n_scanned = {}
    for r in scan:
        n_scanned[r.file_id] = n_scanned.get(r.file_id, 0) + 1
    for row in read_rows(data_dir, "dump_files"):
        try:
            items = json.loads(row["content"].strip())
        except ValueError:
            items = None
        a = audit[row["file_id"]]
        if not isinstance(items, list):
            assert a.parses is False and a.n_records is None
            continue
        ids = [decode_value(json.dumps(e).encode())["id"] if isinstance(e, dict) else None
               for e in items]
        assert (a.parses, a.n_records, a.n_ids, a.n_null_ids) == (
            True, len(items), len({i for i in ids if i is not None}),
            sum(1 for i in ids if i is None))
        assert n_scanned.get(row["file_id"], 0) == len(items)


def test_dump_load_refuses_stored_and_repeated(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = dump_jobs.dump_to_users_load(spark, data_dir)
    stored = {r["id"] for r in read_rows(data_dir, "users")}
    got = {r.id for r in out.collect()}
    assert stored <= got
    assert out.count() == len(got)


def test_merge_latest_and_exports(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    merged = table_jobs.users_merge_latest(spark, data_dir)
    assert merged.count() == merged.select("id").distinct().count()
    export = table_jobs.users_export_json(spark, data_dir).collect()
    src = {r["id"]: r for r in read_rows(data_dir, "users")}
    assert len(export) == len(src)
    for r in export:
        assert r.first_name == src[r.id]["first_name"] and r.address == src[r.id]["address"]
    by_year = table_jobs.users_parquet_by_year(spark, data_dir)
    assert by_year.count() == len(src)


def test_run_slots_and_streaks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    runs = read_rows(data_dir, "ingest_runs")
    by_slot = {}
    for r in runs:
        k = r["logical_date"].replace(tzinfo=None)
        by_slot.setdefault(k, []).append(r["state"])
    import datetime as dt
    lo, hi = min(by_slot), max(by_slot)
    slots, t = [], lo
    while t <= hi:
        slots.append(t)
        t += dt.timedelta(hours=1)
    missing = {(r.slot, r.n_runs) for r in run_jobs.missing_run_slots(spark, data_dir).collect()}
    assert missing == {(s, len(by_slot.get(s, []))) for s in slots if len(by_slot.get(s, [])) != 1}
    streaks, cur = [], None
    for s in slots:
        bad = "success" not in by_slot.get(s, [])
        if bad:
            cur = cur or [s, s, 0, 0]
            cur[1], cur[2] = s, cur[2] + 1
            cur[3] += 0 if by_slot.get(s) else 1
        elif cur:
            streaks.append(tuple(cur))
            cur = None
    if cur:
        streaks.append(tuple(cur))
    got = sorted(tuple(r) for r in run_jobs.run_failure_streaks(spark, data_dir).collect())
    assert got == sorted(streaks)


def test_dump_folder_reads_arrays_and_lines(spark, tmp_path):
    from profileflow.sinks.dump import write_dump
    from profileflow.sources.dumps import read_dump_folder
    # Made-up dump files: one indented array, one cut off mid-write, and JSON Lines.
    folder = tmp_path / "dumps"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps([{"id": "x1"}, {"id": "x2"}], indent=4))
    (folder / "b.json").write_text('[\n    {"id": "y1"},\n    {"id": "y')
    rows = spark.createDataFrame([("z1", "Zoë"), ("z2", None)], "id string, first_name string")
    write_dump(rows, str(tmp_path / "lines"))
    got = read_dump_folder(spark, str(folder)).select(
        F.expr("variant_get(element, '$.id', 'string')").alias("id")).collect()
    assert sorted(r.id for r in got) == ["x1", "x2"]
    lines = read_dump_folder(spark, str(tmp_path / "lines")).select(
        F.expr("variant_get(element, '$.id', 'string')").alias("id"),
        F.expr("variant_get(element, '$.first_name', 'string')").alias("name")).collect()
    assert sorted((r.id, r.name) for r in lines) == [("z1", "Zoë"), ("z2", None)]


def test_dump_load_error_mode_writes_nothing(spark, data_root, work):
    from profileflow.plans.dump_jobs import KeyConflict, load_dumps_into_users
    data_dir = f"{data_root}/odd"
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=spark.read.parquet(f"{data_dir}/users.parquet"))
    before = table.read().count()
    dumps = spark.read.parquet(f"{data_dir}/dump_files.parquet")
    with pytest.raises(KeyConflict):
        load_dumps_into_users(spark, dumps, table, work + "/load", on_conflict="error")
    assert table.read().count() == before


def test_reports_on_an_empty_table(spark, tmp_path):
    from profileflow.operators import reports as R
    from profileflow.schemas import STORED_SCHEMA
    empty = spark.createDataFrame([], STORED_SCHEMA)
    assert [tuple(r) for r in R.total_users(empty).collect()] == [(0,)]
    assert R.gender_distribution(empty).count() == 0
    assert R.top_post_codes(empty).count() == 0
    assert R.registrations_by_year(empty).count() == 0
    rows = R.dashboard_report(empty, staging=str(tmp_path / "counts")).collect()
    assert [tuple(r) for r in rows] == [("total_users", None, 0, None)]


def test_top_codes_tie_at_the_cut(spark):
    from profileflow.operators import reports as R
    # Made-up post codes: eleven codes, the last two tied at rank ten.
    codes = [f"{c:05d}" for c in range(9) for _ in range(3)] + ["10240", "10230"] * 2
    df = spark.createDataFrame([(f"id{i}", c) for i, c in enumerate(codes)],
                               "id string, post_code string")
    top = [tuple(r) for r in R.top_post_codes(df).orderBy("rank").collect()]
    assert len(top) == 10 and top[-1] == (10, "10230", 2)
