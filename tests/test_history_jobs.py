"""Profile versions, distinct users of any period and address parts against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from profileflow.plans import history_jobs as H
from profileflow.plans.table_jobs import users_merge_latest
from profileflow.schemas import COLUMN_WIDTHS, STORED_COLUMNS
from profileflow.session import use_utc
from tests.brute import decode_value, parse_ts, read_rows
from tests.helpers import rows_of_spark, sort_key


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def messages(data_dir):
    """Distinct decoded messages as (time, partition, offset, fields)."""
    found = {(r["topic"], r["partition"], r["offset"]): r for r in read_rows(data_dir, "topic_messages")}
    return [(r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["partition"], r["offset"],
             decode_value(r["value"])) for r in found.values()]


def test_profile_versions(spark, data_dir, tmp_path):
    by_id, want = defaultdict(list), []
    for m in messages(data_dir):
        row = tuple(m[3][c] for c in STORED_COLUMNS)
        if row[0] is not None and all(v is None or c == "registered_date" or len(v) <= COLUMN_WIDTHS[c]
                                      for c, v in zip(STORED_COLUMNS, row)):
            by_id[row[0]].append((*m[:3], row))
    for own in by_id.values():
        own.sort(key=lambda m: m[:3])
        opened = [m for before, m in zip([None, *own], own) if before is None or before[3] != m[3]]
        want += [(*m[3], i, m[0], later[0] if later else None)
                 for i, (m, later) in enumerate(zip(opened, [*opened[1:], None]), 1)]
    for r in read_rows(data_dir, "users"):
        if r["id"] not in by_id:
            want.append((*[parse_ts(r[c]) if c == "registered_date" else r[c] for c in STORED_COLUMNS], 1, None, None))
    versions = H.users_version_history(spark, data_dir)
    assert rows_of_spark(versions) == sorted(want, key=sort_key)
    current = versions.filter("valid_to is null").select(*STORED_COLUMNS)
    assert rows_of_spark(current) == rows_of_spark(users_merge_latest(spark, data_dir))

    moment = sorted(m[0] for own in by_id.values() for m in own)[len(by_id) // 2]
    then = [r for r in want if (r[12] is None or r[12] <= moment) and (r[13] is None or r[13] > moment)]
    got = H.users_as_of(versions, moment.replace(tzinfo=dt.timezone.utc))
    assert rows_of_spark(got) == sorted([r[:11] for r in then], key=sort_key)

    # Sending the last message again adds no version.
    topic = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    last = topic.orderBy("timestamp", "partition", "offset", ascending=False).limit(1).selectExpr(
        "key", "value", "topic", "partition", "offset + 1000000 as offset", "timestamp", "timestampType")
    users = spark.read.parquet(f"{data_dir}/users.parquet")
    assert H.profile_versions(topic.union(last), users, str(tmp_path)).count() == len(want)


def test_distinct_users_of_any_period(spark, data_dir, tmp_path):
    use_utc(spark)
    by_day = defaultdict(set)
    for m in messages(data_dir):
        if m[3]["id"] is not None:
            by_day[m[0].date()].add(m[3]["id"])
    span = lambda day, oldest, newest=0: set().union(
        *(by_day.get(day - dt.timedelta(days=k), set()) for k in range(newest, oldest + 1)))
    topic = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    daily = H.DailyUsers(spark, str(tmp_path / "daily"))
    assert daily.trailing().count() == 0 and daily.between(dt.date(2020, 1, 1), dt.date(2030, 1, 1)) == 0
    for part in ("partition = 0", "partition > 0", "partition = 0"):  # two loads, and one of them again
        daily.add(topic.filter(part))
    got = {r["day"]: r for r in daily.trailing().collect()}
    assert got.keys() == by_day.keys()
    for day, r in got.items():
        for exact, estimate in ((span(day, 0), r["users_1d"]), (span(day, 6), r["users_7d"]),
                                (span(day, 29), r["users_30d"])):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
        both = span(day, 6) & span(day, 13, 7)
        assert abs(r["returning_7d"] - len(both)) <= 0.02 * len(span(day, 13))
    first, last = min(by_day), max(by_day) - dt.timedelta(days=3)
    exact = len(span(last, (last - first).days))
    assert abs(daily.between(first, last) - exact) <= 0.05 * exact


def test_address_parts(spark, data_dir):
    got = H.users_with_address_parts(spark, data_dir).collect()
    want = {r["id"]: r["address"] for r in read_rows(data_dir, "users")}
    assert {r["id"]: r["address"] for r in got} == want and len(got) == len(want)
    for r in got:
        parts = (r["street"], r["city"], r["state"], r["country"])
        if parts != (None,) * 4:
            assert ", ".join("None" if p is None else p for p in parts) == r["address"]
            assert all(", " not in p for p in parts[1:] if p is not None)
        else:
            assert r["address"] is None or r["address"].count(", ") < 3
