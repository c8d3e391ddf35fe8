"""Classification and flattening of API bodies agree with a plain-Python reading."""

import json

import pytest

from profileflow.operators import api as A
from tests.brute import classify, flatten, read_rows


def _profile(**over):
    p = {"gender": "female", "name": {"title": "Ms", "first": "Zoë", "last": "O'Neil"},
         "location": {"street": {"number": 12, "name": "Main St "}, "city": "Tromsø",
                      "state": "Nord", "country": "Norway", "postcode": "0123"},
         "email": "z@example.com", "login": {"uuid": "0123456789abcdef-0123-4567-89ab-0123456789ab",
                                             "username": "zoe"},
         "dob": {"date": "1960-02-29T10:00:00.000Z", "age": 64},
         "registered": {"date": "2012-12-31T23:30:00.000Z", "age": 11},
         "phone": "555-ZOE", "picture": {"medium": "https://example.com/p.jpg"}}
    p.update(over)
    return p


# Made-up bodies for the test, covering each rule.
BODIES = [
    json.dumps({"results": [_profile()]}),
    "  \n" + json.dumps({"results": [_profile()]}) + "\t",
    "﻿" + json.dumps({"results": [_profile()]}),
    json.dumps({"results": [_profile()]}) + " trailing",
    json.dumps({"results": [_profile()]})[:60],
    None,
    "<html>oops</html>",
    json.dumps({"error": "rate limited"}),
    json.dumps({"results": []}),
    json.dumps({"results": "x"}),
    json.dumps([_profile()]),
    json.dumps({"results": [_profile(login={"uuid": None, "username": "u"})]}),
    json.dumps({"results": [_profile(login={"username": "u"})]}),
    json.dumps({"results": [_profile(location=None)]}),
    json.dumps({"results": [_profile(gender=None)]}),
    json.dumps({"results": [_profile(dob={"date": "1970-01-01T00:00:00Z", "age": "54"})]}),
    json.dumps({"results": [_profile(location={"street": {"number": "12A", "name": "X"},
                                               "city": None, "state": "S", "country": "C",
                                               "postcode": 4100})]}),
    json.dumps({"results": [_profile(), _profile(gender="male")]}),
    json.dumps({"results": [None]}),
    json.dumps({"results": [_profile(name={"first": "A"})]}),
    '{"results": [], "results": [' + json.dumps(_profile(gender="dup")) + ']}',
    json.dumps({"results": [_profile()]}) + "}",
    json.dumps({"results": [_profile()]}) + ' {"results": []}',
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, 1, 200, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "response_id long, run_id long, http_status int, body string")


def test_reasons_on_made_up_bodies(made_up):
    got = {r.response_id: r.reason for r in A.classify_responses(made_up).collect()}
    want = {i: classify(b)[0] for i, b in enumerate(BODIES)}
    assert got == want


def test_flattening_on_made_up_bodies(made_up):
    got = {r.response_id: r.asDict() for r in A.accepted_profiles(made_up, keep=("response_id",))
           .collect()}
    want = {}
    for i, b in enumerate(BODIES):
        reason, p = classify(b)
        if reason is None:
            want[i] = {"response_id": i, **flatten(p)}
    assert got == want
    assert got[0]["address"] == "12 Main St , Tromsø, Nord, Norway"
    assert got[0]["post_code"] == "0123" and got[16]["post_code"] == "4100"
    assert got[15]["age"] is None and got[16]["address"] == "12A X, S, C"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_bodies_match_python(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = spark.read.parquet(f"{data_dir}/api_responses.parquet")
    got = {r.response_id: r.asDict() for r in A.accepted_profiles(df, keep=("response_id",))
           .collect()}
    quarantined = {r.response_id: r.reason for r in A.quarantined_responses(df).collect()}
    want, want_q = {}, {}
    for row in read_rows(data_dir, "api_responses"):
        reason, p = classify(row["body"])
        if reason is None:
            want[row["response_id"]] = {"response_id": row["response_id"], **flatten(p)}
        else:
            want_q[row["response_id"]] = reason
    assert quarantined == want_q
    assert got == want
    assert len(got) + len(quarantined) == df.select("response_id").distinct().count()


def test_compact_profiles_get_fresh_uuid4(spark, made_up):
    from profileflow.functions.profile import is_uuid4
    rows = A.compact_profiles(made_up).collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and all(is_uuid4(i) for i in ids)
    # The uuid is not consulted: a null uuid still gives a compact profile.
    assert 11 in {r.response_id for r in rows}
