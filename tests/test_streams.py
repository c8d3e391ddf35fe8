"""Stream jobs: batch boundaries, restarts and replays do not change the results."""

import datetime as dt
import json
import uuid

import pytest

from profileflow.operators.reports import dashboard_report
from profileflow.schemas import STORED_COLUMNS, TOPIC_SCHEMA
from profileflow.sinks.users_table import UsersTable
from profileflow.streaming import topic_to_users as TU
from profileflow.streaming.running_report import RunningFigures
from profileflow.streaming.top_codes import stream_top_post_codes
from tests.brute import decode_value, read_rows


def _work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def topic_files(spark, small, tmp_path_factory):
    """The landed topic rewritten as several files, so the stream sees several batches."""
    out = str(tmp_path_factory.mktemp("topic") / "files")
    df = spark.read.parquet(f"{small}/topic_messages.parquet")
    df.repartitionByRange(5, "timestamp").write.parquet(out)
    return out


def expected_users(data_dir):
    """Final users rows by the stated rules, computed in plain Python."""
    users = {r["id"]: r for r in read_rows(data_dir, "users")}
    best = {}
    seen = set()
    for r in read_rows(data_dir, "topic_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        d = decode_value(r["value"])
        i = d["id"]
        if i is None or len(i) > 2250 or i in users:
            continue
        if any(d[c] is not None and len(d[c]) > 250 for c in STORED_COLUMNS
               if c not in ("id", "registered_date")):
            continue
        arrival = (r["timestamp"].replace(tzinfo=None), r["partition"], r["offset"])
        if i not in best or arrival < best[i][0]:
            best[i] = (arrival, d)
    return set(users) | set(best), {i: d for i, (a, d) in best.items()}


def test_stream_matches_rules_over_several_batches(spark, small, topic_files, tmp_path):
    work = _work(tmp_path)
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=spark.read.parquet(f"{small}/users.parquet"))
    TU.stream_topic_to_users(spark, topic_files, table, work, max_files_per_trigger=1)
    got = {r.id: r for r in table.read_typed().collect()}
    ids, new = expected_users(small)
    assert set(got) == ids
    for i, d in new.items():
        assert got[i].registered_date == d["registered_date"]
        assert got[i].first_name == d["first_name"] and got[i].post_code == d["post_code"]

    # A restart from the checkpoint finds nothing new.
    before = table.read().count()
    TU.stream_topic_to_users(spark, topic_files, table, work, max_files_per_trigger=1)
    assert table.read().count() == before


def test_replayed_batch_adds_nothing(spark, small, tmp_path):
    work = _work(tmp_path)
    table = UsersTable(spark, work + "/users")
    table.ensure()
    sink = TU.TopicUsersSink(spark, table, work + "/sink")
    batch = spark.read.parquet(f"{small}/topic_messages.parquet")
    sink(batch, 0)
    n = table.read().count()
    first = sorted(map(tuple, sink.appender.decisions().select("id", "_action", "reason")
                       .collect()), key=str)
    sink(batch, 0)
    assert table.read().count() == n
    assert table.read().groupBy("id").count().filter("count > 1").count() == 0
    again = sorted(map(tuple, sink.appender.decisions().select("id", "_action", "reason")
                       .collect()), key=str)
    assert again == first


def test_late_earlier_arrival_replaces_row(spark, tmp_path):
    work = _work(tmp_path)
    table = UsersTable(spark, work + "/users")
    table.ensure()
    sink = TU.TopicUsersSink(spark, table, work + "/sink")

    def msg(offset, ts, name):
        # Made-up profile messages for the test.
        v = json.dumps({"id": "abc", "first_name": name}).encode()
        return (None, v, "users_created", 0, offset, ts, 0)
    t0 = dt.datetime(2024, 10, 4, 12)
    sink(spark.createDataFrame([msg(5, t0, "later")], TOPIC_SCHEMA), 0)
    sink(spark.createDataFrame([msg(6, t0 - dt.timedelta(hours=3), "earlier")], TOPIC_SCHEMA), 1)
    sink(spark.createDataFrame([msg(7, t0 + dt.timedelta(hours=3), "latest")], TOPIC_SCHEMA), 2)
    rows = table.read().collect()
    assert [(r.id, r.first_name) for r in rows] == [("abc", "earlier")]


def test_running_figures_equal_dashboard(spark, small, topic_files, tmp_path):
    work = _work(tmp_path)
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=spark.read.parquet(f"{small}/users.parquet"))
    figures = RunningFigures(spark, work)
    figures.start(table)
    TU.stream_topic_to_users(spark, topic_files, table, work, max_files_per_trigger=2,
                             on_append=figures.update)
    got = sorted(tuple(r) for r in figures.report().collect())
    want = sorted(tuple(r) for r in dashboard_report(table.read()).collect())
    assert got == want


def test_top_codes_stream_equals_batch(spark, small, topic_files, tmp_path):
    state = stream_top_post_codes(spark, topic_files, _work(tmp_path), max_files_per_trigger=1)
    got = [tuple(r) for r in state.top().orderBy("rank").collect()]
    firsts = {}
    seen = set()
    for r in read_rows(small, "topic_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        d = decode_value(r["value"])
        if d["id"] is None:
            continue
        a = (r["timestamp"], r["partition"], r["offset"])
        if d["id"] not in firsts or a < firsts[d["id"]][0]:
            firsts[d["id"]] = (a, d["post_code"])
    counts = {}
    for a, code in firsts.values():
        if code is not None:
            counts[code] = counts.get(code, 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]
