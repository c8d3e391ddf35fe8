"""Plain-Python versions of the parsing rules, used as brute-force oracles."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

LEAVES = ["gender", "name.first", "name.last", "location.street.number", "location.street.name",
          "location.city", "location.state", "location.country", "location.postcode", "email",
          "login.uuid", "login.username", "dob.date", "dob.age", "registered.date", "phone",
          "picture.medium"]
FLAT = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
        "dob", "registered_date", "phone", "picture", "age"]
TEXT = ["id", "first_name", "last_name", "gender", "address", "post_code", "email", "username",
        "phone", "picture"]
MISSING = object()
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get(o, path):
    for k in path.split("."):
        if not isinstance(o, dict) or k not in o:
            return MISSING
        o = o[k]
    return o


def text(x):
    if x is None or x is MISSING:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, float):
        return str(int(x))
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def integer(x):
    if isinstance(x, int) and not isinstance(x, bool) and -2**31 <= x < 2**31:
        return x
    return None


def parse_ts(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    s2 = s.rstrip("Z").replace("T", " ")
    if len(s2) == 10:
        s2 += " 00:00:00"
    if "." in s2:
        head, frac = s2.split(".")
        s2 = head + "." + (frac + "000000")[:6]
        fmt = "%Y-%m-%d %H:%M:%S.%f"
    else:
        fmt = "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(s2, fmt)
    except ValueError:
        return None


def load_object(s):
    if s is None:
        return None
    t = s.strip()
    try:
        o = json.loads(t)
    except ValueError:
        return None
    return o


def classify(body):
    """(reason, results[0]) under the flattening rules."""
    doc = load_object(body)
    if not isinstance(doc, dict):
        return "bad_json", None
    r = doc.get("results")
    if not isinstance(r, list) or not r:
        return "no_results", None
    p = r[0]
    for leaf in LEAVES:
        if get(p, leaf) is MISSING:
            return "missing_field", None
    if get(p, "login.uuid") is None:
        return "null_uuid", None
    return None, p


def flatten(p):
    parts = [text(get(p, "location.street.number")), text(get(p, "location.street.name"))]
    street = " ".join(x for x in parts if x is not None)
    addr = [street if street != "" else None] + [text(get(p, "location." + k))
                                                 for k in ("city", "state", "country")]
    return {
        "id": text(get(p, "login.uuid"))[10:],
        "first_name": text(get(p, "name.first")),
        "last_name": text(get(p, "name.last")),
        "gender": text(get(p, "gender")),
        "address": ", ".join(x for x in addr if x is not None),
        "post_code": text(get(p, "location.postcode")),
        "email": text(get(p, "email")),
        "username": text(get(p, "login.username")),
        "dob": text(get(p, "dob.date")),
        "registered_date": text(get(p, "registered.date")),
        "phone": text(get(p, "phone")),
        "picture": text(get(p, "picture.medium")),
        "age": integer(get(p, "dob.age")),
    }


def decode_value(v):
    """The typed 13 fields of a message value (all None when it does not decode)."""
    o = None
    if v is not None:
        try:
            o = load_object(bytes(v).decode("utf-8"))
        except UnicodeDecodeError:
            o = None
    if not isinstance(o, dict):
        return {f: None for f in FLAT}
    out = {f: text(o.get(f)) for f in TEXT}
    out["age"] = integer(o.get("age"))
    for f in ("dob", "registered_date"):
        out[f] = parse_ts(o.get(f))
    return out
