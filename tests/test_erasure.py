"""Erased persons are gone from every store, and nobody else is touched."""

import json
from collections import defaultdict

import pytest

from profileflow.plans.erasure import STORES, erase
from profileflow.session import use_utc
from profileflow.sources.tables import read_table
from tests.brute import decode_value, load_object, read_rows, text
from tests.helpers import norm, sort_key


def _key(i):
    return None if i is None else i[-26:]


def _uuids(body):
    doc = load_object(body)
    results = doc.get("results") if isinstance(doc, dict) else None
    return {_key(text((p.get("login") or {}).get("uuid"))) for p in results or [] if isinstance(p, dict)} - {None}


def _array(content):
    o = load_object(content)
    return o if isinstance(o, list) else None


def _records(rows):
    """Per store and person: the records that hold the person."""
    found = {s: defaultdict(set) for s in STORES}
    for r in rows["users"]:
        found["users"][_key(r["id"])].add(r["id"])
    for m in rows["topic_messages"]:
        found["topic_messages"][_key(decode_value(m["value"])["id"])].add((m["topic"], m["partition"], m["offset"]))
    for d in rows["dump_files"]:
        for i, e in enumerate(_array(d["content"]) or []):
            found["dump_files"][_key(text(e.get("id")))].add((d["file_id"], i))
    for r in rows["api_responses"]:
        for i in _uuids(r["body"]):
            found["api_responses"][i].add(r["response_id"])
    return {(i, s): len(n) for s, people in found.items() for i, n in people.items() if i is not None}


def _sorted(rows):
    return sorted((tuple(map(norm, r.values())) for r in rows), key=sort_key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_matches_plain_python(spark, data_root, tmp_path, folder):
    use_utc(spark)
    rows = {s: read_rows(f"{data_root}/{folder}", s) for s in STORES}
    tables = {s: read_table(spark, f"{data_root}/{folder}", s) for s in STORES}
    records = _records(rows)
    asked = {i for i, _ in records if i.endswith(("0", "7"))}
    requests = spark.createDataFrame([(i,) for i in asked] + [(None,)], "id string")
    target = str(tmp_path / "stores")
    got = {(r.id, r.store): r.n_records for r in erase(tables, requests, target).collect()}
    assert got == {k: n for k, n in records.items() if k[0] in asked} and {s for _, s in got} == set(STORES)

    new = {s: read_rows(target, s) for s in STORES}
    assert _sorted(new["users"]) == _sorted(r for r in rows["users"] if _key(r["id"]) not in asked)

    def message(m):
        i = decode_value(m["value"])["id"]
        readable = m["value"] is not None and isinstance(_object(m["value"]), dict)
        return m | {"value": m["value"] if readable and _key(i) not in asked else None}

    def response(r):
        keep = isinstance(load_object(r["body"]), dict) and not _uuids(r["body"]) & asked
        return r | {"body": r["body"] if keep else None}

    assert _sorted(new["topic_messages"]) == _sorted(map(message, rows["topic_messages"]))
    assert _sorted(new["api_responses"]) == _sorted(map(response, rows["api_responses"]))
    old = {d["file_id"]: d for d in rows["dump_files"]}
    assert len(old) == len(new["dump_files"])
    for d in new["dump_files"]:
        before = old[d["file_id"]]
        elements = _array(before["content"])
        kept = [e for e in elements or [] if _key(text(e.get("id"))) not in asked]
        assert json.loads(d["content"]) == kept
        assert _sorted([d | {"content": ""}]) == _sorted([before | {"content": ""}])
        if elements == kept:
            assert d["content"] == before["content"]

    again = {s: read_table(spark, target, s) for s in STORES}
    assert erase(again, requests, str(tmp_path / "again")).isEmpty()


def _object(value):
    try:
        return load_object(bytes(value).decode("utf-8"))
    except UnicodeDecodeError:
        return None
