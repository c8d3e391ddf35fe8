"""Bursts, field history, lost sends and similar names against plain Python."""

import datetime as dt
import itertools
import json
import random
from collections import defaultdict

import pytest

from profileflow.operators.body_shapes import field_history
from profileflow.operators.similar_names import similar_names
from profileflow.plans import api_reports, run_jobs
from tests.brute import LEAVES, decode_value, load_object, read_rows, text
from tests.helpers import rows_of_spark, sort_key


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def utc(moment):
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def distinct_messages(data_dir):
    return {(r["topic"], r["partition"], r["offset"]): r
            for r in read_rows(data_dir, "topic_messages")}.values()


def test_bursts_and_their_runs(spark, data_dir):
    runs = [(utc(r["started_at"]), r["run_id"]) for r in read_rows(data_dir, "ingest_runs") if r["started_at"]]
    times = defaultdict(list)
    for r in distinct_messages(data_dir):
        times[r["partition"]].append(utc(r["timestamp"]))
    want = []
    for partition, own in times.items():
        bursts = []
        for t in sorted(own):
            if not bursts or t - bursts[-1][-1] >= dt.timedelta(seconds=60):
                bursts.append([])
            bursts[-1].append(t)
        want += [(partition, b[0], b[-1], len(b), max((r for r in runs if r[0] <= b[-1]), default=(0, None))[1])
                 for b in bursts]
    assert rows_of_spark(run_jobs.producer_bursts(spark, data_dir)) == sorted(want, key=sort_key)


def test_a_gap_of_exactly_a_minute_opens_a_burst(spark):
    from profileflow.operators.bursts import message_bursts
    start = dt.datetime(2024, 1, 1, 0, 0, 30, tzinfo=dt.timezone.utc)
    seconds = [0, 59.999999, 119.999999, 150]
    rows = [("t", 0, i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    topic = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    assert sorted(r["n_messages"] for r in message_bursts(topic.union(topic)).collect()) == [2, 2]
    assert message_bursts(topic.limit(0)).count() == 0


def walk(value, path=""):
    if isinstance(value, dict) and value:
        for k, v in value.items():
            yield from walk(v, f"{path}.{k}")
    elif isinstance(value, list) and value:
        for v in value:
            yield from walk(v, path + "[]")
    else:
        names = {type(None): "null", bool: "boolean", str: "string", dict: "object", list: "array"}
        yield path[1:], names.get(type(value), "number")


def test_field_history(spark, data_dir):
    seen = defaultdict(dict)
    for r in read_rows(data_dir, "api_responses"):
        body = load_object(r["body"])
        if isinstance(body, dict) and body:
            for leaf in walk(body):
                seen[leaf][r["response_id"]] = utc(r["fetched_at"]).date()
    read = {"results[]." + leaf for leaf in LEAVES}
    want = [(*leaf, leaf[0] in read, min(days.values()), max(days.values()), len(days))
            for leaf, days in seen.items()]
    assert rows_of_spark(api_reports.api_schema_drift(spark, data_dir)) == sorted(want, key=sort_key)


def test_field_history_of_odd_bodies(spark, tmp_path):
    bodies = ['{}', '{"a": [], "b": [[1, "x"], {}], "": {"k": true}, "A": ' + "9" * 500 + '}', '[1]', None, '{"a"',
              '﻿{"z": 1}', ' {"a": null, "a": 2} ']
    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, day, b) for i, b in enumerate(bodies)],
                               "response_id bigint, fetched_at timestamp, body string")
    got = {(r["path"], r["type"]) for r in field_history(df, ["a"], str(tmp_path)).collect()}
    assert got == {("a", "array"), ("b[][]", "number"), ("b[][]", "string"), ("b[]", "object"),
                   (".k", "boolean"), ("A", "number"), ("a", "number")}


def lost_by_hand(dumps, messages):
    times = defaultdict(list)
    for m in messages:
        times[decode_value(m["value"])["id"]].append(m["timestamp"])
    lost = set()
    for d in dumps:
        elements = load_object(d["content"])
        for e in elements if isinstance(elements, list) else []:
            i = text(e.get("id")) if isinstance(e, dict) else None
            if i is not None and not any(
                    d["written_at"] - dt.timedelta(hours=24) <= t <= d["written_at"] + dt.timedelta(hours=1)
                    for t in times[i]):
                lost.add((d["file_id"], d["run_id"], i, utc(d["written_at"])))
    return sorted(lost, key=sort_key)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_finds_every_name_within_two_edits(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(150)] + ["", "a", "a", "x" * 300]
    days = [dt.date(1990, 1, 1), dt.date(1990, 1, 2)]
    people = [(f"p{i:03}", n, days[i % 2]) for i, n in enumerate(names)]
    odd = [("q0", None, days[0]), ("q1", "a", None), ("q2", "x" * 299, days[1]), ("q3", "y" * 600, days[0])]
    schema = "id string, name string, born date"
    got = {r["id"]: r for r in similar_names(spark.createDataFrame(people + odd, schema)).collect()}
    by_id = {p[0]: p for p in people + odd}
    due = {b[0] for a, b in itertools.combinations(people, 2) if a[2] == b[2] and edits(a[1], b[1]) <= 2}
    assert set(got) == due | {"q2"}
    for r in got.values():
        me, other = by_id[r["id"]], by_id[r["similar_id"]]
        assert other[0] < me[0] and other[2] == me[2] and edits(me[1], other[1]) == r["distance"] <= 2
    assert similar_names(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("most_compared", [3, 1000])
def test_similar_names_are_complete_in_crowds_and_outside(spark, most_compared):
    rng = random.Random(6)
    day = dt.date(1990, 1, 1)
    names = ["".join(rng.choices("ab", k=rng.randint(6, 12))) for _ in range(120)]
    people = [(f"p{i:03}", n, day) for i, n in enumerate(names)]
    found = similar_names(spark.createDataFrame(people, "id string, name string, born date"), most_compared)
    got = {r["id"]: r for r in found.collect()}
    assert set(got) == {b[0] for a, b in itertools.combinations(people, 2) if edits(a[1], b[1]) <= 2}
    for i, r in got.items():
        assert r["similar_id"] < i and edits(names[int(i[1:])], names[int(r["similar_id"][1:])]) == r["distance"]


def test_only_crowded_names_are_matched_by_patterns(spark, monkeypatch):
    from profileflow.operators import similar_names as S
    given = []
    matched = S._matched
    monkeypatch.setattr(S, "_matched", lambda names: given.append(names) or matched(names))
    people = [(f"p{i:02}", f"{i:02}" * 5, dt.date(1990, 1, 1)) for i in range(50)]
    S.similar_names(spark.createDataFrame(people, "id string, name string, born date")).collect()
    assert [names.count() for names in given] == [0]


def test_resume_skips_what_was_committed_in_the_scan(spark, small_dir):
    from profileflow.streaming.topic_to_users import messages_after
    topic = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    points = spark.createDataFrame([(0, 5), (1, 0)], "partition int, resume_offset bigint")
    pending = messages_after(topic, points)
    assert pending.count() == topic.filter("partition = 0 and offset >= 5 or partition = 1").count()
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,5)" in plan
    assert messages_after(topic, points.limit(0)).count() == 0
