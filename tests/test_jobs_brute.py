"""Named jobs compared with plain-Python versions of their rules, on small and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import math
from collections import Counter, defaultdict

import pytest

from profileflow.plans import api_reports as AR
from profileflow.plans import dump_jobs as DJ
from profileflow.plans import run_jobs as RJ
from profileflow.plans import topic_reports as TR
from profileflow.plans import users_reports as UR
from tests.brute import FLAT, classify, decode_value, flatten, get, parse_ts, read_rows, text
from tests.helpers import norm, rows_of_spark

WIDTHS = {c: (2250 if c == "id" else 250) for c in
          ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
           "username", "phone", "picture"]}
HOUR = dt.timedelta(hours=1)


def utc(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None else None


class Case:
    def __init__(self, data_dir):
        self.dir = data_dir
        seen, self.messages = set(), []
        for r in read_rows(data_dir, "topic_messages"):
            k = (r["topic"], r["partition"], r["offset"])
            if k in seen:
                continue
            seen.add(k)
            self.messages.append({"partition": r["partition"], "offset": r["offset"],
                                  "timestamp": utc(r["timestamp"]), "value": r["value"],
                                  **{"f_" + f: v for f, v in decode_value(r["value"]).items()}})
        seen, self.responses = set(), []
        for r in read_rows(data_dir, "api_responses"):
            if r["response_id"] in seen:
                continue
            seen.add(r["response_id"])
            reason, p = classify(r["body"])
            self.responses.append({**r, "fetched_at": utc(r["fetched_at"]),
                                   "landed_at": utc(r["landed_at"]), "reason": reason,
                                   "profile": p, "flat": flatten(p) if reason is None else None})
        self.users = read_rows(data_dir, "users")

    def arrival(self, m):
        return (m["timestamp"], m["partition"], m["offset"])

    def first_arrivals(self):
        first = {}
        for m in self.messages:
            i = m["f_id"]
            if i is not None and (i not in first or self.arrival(m) < self.arrival(first[i])):
                first[i] = m
        return first


# Table folders the comparisons run on (a comma-separated override for larger runs).
FOLDERS = os.environ.get("PROFILEFLOW_TEST_FOLDERS", "sf0.001,odd").split(",")


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    return Case(f"{data_root}/{request.param}")


def same(df, rows):
    got = rows_of_spark(df)
    want = rows_of_spark_like(rows)
    assert got == want


def rows_of_spark_like(rows):
    from tests.helpers import sort_key
    return sorted((tuple(norm(x) for x in r) for r in rows), key=sort_key)


def test_age_distribution(spark, case):
    c = Counter(m["f_age"] for m in case.first_arrivals().values() if m["f_age"] is not None)
    same(TR.age_distribution(spark, case.dir), c.items())


def test_column_width_violations(spark, case):
    want = [(m["partition"], m["offset"], col, len(m["f_" + col]), m["f_id"])
            for m in case.messages for col, w in WIDTHS.items()
            if m["f_" + col] is not None and len(m["f_" + col]) > w]
    same(TR.column_width_violations(spark, case.dir), want)


def test_primary_key_violations(spark, case):
    stored = {u["id"] for u in case.users}
    first = case.first_arrivals()
    want = []
    for m in case.messages:
        i = m["f_id"]
        if i is None:
            want.append((m["partition"], m["offset"], None, "null_id"))
        elif i in stored:
            want.append((m["partition"], m["offset"], i, "already_stored"))
        elif first[i] is not m:
            want.append((m["partition"], m["offset"], i, "repeated"))
    same(TR.primary_key_violations(spark, case.dir), want)


def test_message_duplicate_report(spark, case):
    by_id = defaultdict(list)
    for m in case.messages:
        if m["f_id"] is not None:
            by_id[m["f_id"]].append(m)
    want = []
    for i, ms in by_id.items():
        if len(ms) >= 2:
            f = min(ms, key=case.arrival)
            want.append((i, len(ms), len({bytes(m["value"]) for m in ms}),
                         min(m["timestamp"] for m in ms), max(m["timestamp"] for m in ms),
                         f["partition"], f["offset"]))
    same(TR.message_duplicate_report(spark, case.dir), want)


def test_messages_per_hour(spark, case):
    n, ids = Counter(), defaultdict(set)
    for m in case.messages:
        h = m["timestamp"].replace(minute=0, second=0, microsecond=0)
        n[h] += 1
        if m["f_id"] is not None:
            ids[h].add(m["f_id"])
    same(TR.messages_per_hour(spark, case.dir), [(h, k, len(ids[h])) for h, k in n.items()])


def test_post_code_integer_loss(spark, case):
    c = Counter(m["f_post_code"] for m in case.messages if m["f_post_code"] is not None)
    want = []
    for code, k in c.items():
        if not (code.isascii() and code.isdigit()):
            want.append((code, "not_numeric", k))
        elif len(code) > 1 and code.startswith("0"):
            want.append((code, "leading_zero", k))
    same(TR.post_code_integer_loss(spark, case.dir), want)


def test_profile_change_history(spark, case):
    by_id = defaultdict(list)
    for m in case.messages:
        if m["f_id"] is not None:
            by_id[m["f_id"]].append(m)
    want = []
    for i, ms in by_id.items():
        ms.sort(key=case.arrival)
        for prev, m in zip(ms, ms[1:]):
            changed = [f for f in FLAT if prev["f_" + f] != m["f_" + f]]
            if changed:
                want.append((i, m["partition"], m["offset"], m["timestamp"], changed))
    same(TR.profile_change_history(spark, case.dir), want)


def test_late_message_report(spark, case):
    by_part = defaultdict(list)
    for m in case.messages:
        by_part[m["partition"]].append(m)
    want = []
    for p, ms in by_part.items():
        ms.sort(key=lambda m: m["offset"])
        best = None
        for m in ms:
            if best is not None and best - m["timestamp"] > HOUR:
                want.append((p, m["offset"], m["timestamp"], best,
                             math.floor((best - m["timestamp"]).total_seconds())))
            best = m["timestamp"] if best is None else max(best, m["timestamp"])
    same(TR.late_message_report(spark, case.dir), want)


def test_topic_table_reconciliation(spark, case):
    stored = {u["id"] for u in case.users}
    n = Counter(m["f_id"] for m in case.messages if m["f_id"] is not None)
    want = [(i, "topic_only", k) for i, k in n.items() if i not in stored]
    want += [(i, "table_only", 0) for i in stored if i not in n]
    same(TR.topic_table_reconciliation(spark, case.dir), want)


def test_replay_and_field_conformance(spark, case):
    counts = {f: Counter() for f in FLAT}
    for m in case.messages:
        try:
            o = json.loads(bytes(m["value"]).decode("utf-8").strip()) if m["value"] else None
        except (UnicodeDecodeError, ValueError):
            o = None
        if not isinstance(o, dict):
            continue
        for f in FLAT:
            if f not in o:
                counts[f]["missing"] += 1
            elif o[f] is None:
                counts[f]["null"] += 1
            else:
                v = o[f]
                if f == "age":
                    ok = isinstance(v, int) and not isinstance(v, bool)
                elif f == "post_code":
                    ok = isinstance(v, (int, float, str)) and not isinstance(v, bool)
                elif f in ("dob", "registered_date"):
                    ok = isinstance(v, str) and parse_ts(v) is not None
                else:
                    ok = isinstance(v, str)
                counts[f]["ok" if ok else "wrong"] += 1
    want = [(f, c["ok"], c["missing"], c["null"], c["wrong"]) for f, c in counts.items()]
    same(TR.message_field_conformance(spark, case.dir), want)


def test_api_jobs(spark, case):
    acc = [r for r in case.responses if r["reason"] is None]
    per_country = defaultdict(list)
    for r in acc:
        country = text(get(r["profile"], "location.country"))
        if country is not None:
            per_country[country].append(r)
    same(AR.users_by_country(spark, case.dir),
         [(k, len({r["flat"]["id"] for r in rs}), len(rs)) for k, rs in per_country.items()])
    shares = []
    for k, rs in per_country.items():
        g = defaultdict(set)
        for r in rs:
            if r["flat"]["gender"] is not None:
                g[r["flat"]["gender"]].add(r["flat"]["id"])
        tot = sum(len(v) for v in g.values())
        shares += [(k, gg, len(v), round(len(v) / tot, 6)) for gg, v in g.items()]
    same(AR.gender_share_by_country(spark, case.dir), shares)
    top = []
    for k, rs in per_country.items():
        codes = defaultdict(set)
        for r in rs:
            if r["flat"]["post_code"] is not None:
                codes[r["flat"]["post_code"]].add(r["flat"]["id"])
        order = sorted(codes.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:3]
        top += [(k, i + 1, code, len(ids)) for i, (code, ids) in enumerate(order)]
    same(AR.top_post_codes_per_country(spark, case.dir), top)
    for row in AR.approx_distinct_post_codes_per_country(spark, case.dir).collect():
        exact = len({r["flat"]["post_code"] for r in per_country[row.country]
                     if r["flat"]["post_code"] is not None})
        assert abs(row.n_codes_estimate - exact) <= max(0.05 * exact, 2)
        assert row.n_responses == len(per_country[row.country])
    summary = defaultdict(Counter)
    for r in case.responses:
        summary[r["run_id"]]["n"] += 1
        summary[r["run_id"]][r["reason"] or "ok"] += 1
    same(AR.reject_summary_per_run(spark, case.dir),
         [(k, c["n"], c["ok"], c["bad_json"], c["no_results"], c["missing_field"],
           c["null_uuid"]) for k, c in summary.items()])


def _years(start, end):
    n = end.year - start.year
    md = (start.month, start.day)
    leap = end.year % 4 == 0 and (end.year % 100 != 0 or end.year % 400 == 0)
    if md == (2, 29) and not leap:
        md = (3, 1)
    if (end.month, end.day, end.time()) < (md[0], md[1], start.time()):
        n -= 1
    return n


def test_age_dob_consistency(spark, case):
    want = []
    for r in case.responses:
        if r["reason"] is None and r["flat"]["age"] is not None:
            dob = parse_ts(r["flat"]["dob"])
            if dob is not None and _years(dob, r["fetched_at"]) != r["flat"]["age"]:
                want.append((r["response_id"], r["flat"]["id"], dob, r["fetched_at"],
                             r["flat"]["age"], _years(dob, r["fetched_at"])))
    same(AR.age_dob_consistency(spark, case.dir), want)


def test_users_column_profile_and_dashboard(spark, case):
    cols = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
            "username", "registered_date", "phone", "picture"]
    want = []
    for c in cols:
        vals = [u[c] for u in case.users]
        nn = [v for v in vals if v is not None]
        want.append((c, len(vals), len(vals) - len(nn),
                     sum(1 for v in nn if v.strip() == ""),
                     max((len(v) for v in nn), default=None)))
    same(UR.users_column_null_counts(spark, case.dir), want)
    total = [("total_users", None, len(case.users), None)]
    g = Counter(u["gender"] for u in case.users if u["gender"] is not None)
    gs = [("gender", k, v, round(v / sum(g.values()), 6)) for k, v in g.items()]
    pc = Counter(u["post_code"] for u in case.users if u["post_code"] is not None)
    top = sorted(pc.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    tp = [("top_post_code", k, v, None) for k, v in top]
    yc = Counter(parse_ts(u["registered_date"]).year for u in case.users
                 if parse_ts(u["registered_date"]) is not None)
    ys = [("registration_year", str(k), v, None) for k, v in yc.items()]
    same(UR.users_dashboard_report(spark, case.dir), total + gs + tp + ys)


def test_encode_user_events_round_trip(spark, case):
    by_id = {u["id"]: u for u in case.users}
    rows = UR.encode_user_events(spark, case.dir).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        assert json.loads(bytes(r.value).decode("utf-8")) == by_id[r.id]


def _element_id(e):
    return text(e.get("id")) if isinstance(e, dict) else None


def test_dump_reconciliation_and_backfill(spark, case):
    elements = []
    for d in read_rows(case.dir, "dump_files"):
        try:
            items = json.loads(d["content"].strip())
        except ValueError:
            continue
        if isinstance(items, list):
            for pos, e in enumerate(items):
                elements.append((d["file_id"], pos, e))
    dn = Counter(_element_id(e) for _, _, e in elements if _element_id(e) is not None)
    tn = Counter(m["f_id"] for m in case.messages if m["f_id"] is not None)
    want = [(i, "dump_only", k) for i, k in dn.items() if i not in tn]
    want += [(i, "topic_only", k) for i, k in tn.items() if i not in dn]
    same(DJ.dump_topic_reconciliation(spark, case.dir), want)
    first = {}
    for f, pos, e in sorted(elements, key=lambda x: (x[0], x[1])):
        i = _element_id(e)
        if i is not None and i not in tn and i not in first:
            first[i] = e
    got = {r.id: r for r in DJ.topic_backfill_from_dump(spark, case.dir).collect()}
    assert set(got) == set(first)
    for i, e in first.items():
        assert got[i].address == text(e.get("address")) and got[i].dob == text(e.get("dob"))


def test_commit_gaps_and_run_summary(spark, case):
    commits = {(r["batch_id"], r["partition"], r["start_offset"], r["end_offset"])
               for r in read_rows(case.dir, "consumer_commits")}
    out = {(r.partition, r.batch_id, r.kind) for r in RJ.commit_offset_gaps(spark, case.dir).collect()}
    per = defaultdict(lambda: defaultdict(set))
    for b, p, s, e in commits:
        per[p][b].add((s, e))
    want = set()
    for p, batches in per.items():
        prev_end = None
        for b in sorted(batches):
            ranges = batches[b]
            if len(ranges) > 1:
                want.add((p, b, "conflict"))
            else:
                (s, e), = ranges
                if prev_end is not None and s > prev_end:
                    want.add((p, b, "gap"))
                if prev_end is not None and s < prev_end:
                    want.add((p, b, "overlap"))
            for s, e in ranges:
                if s > e:
                    want.add((p, b, "inverted"))
            prev_end = max(e for _, e in ranges)
    assert out == want


def test_ingest_funnel_and_changed_fields(spark, case):
    from profileflow.plans import ops_reports as OR
    days = defaultdict(Counter)
    for r in case.responses:
        d = r["fetched_at"].date()
        days[d]["n_responses"] += 1
        days[d]["n_accepted"] += r["reason"] is None
    for m in case.messages:
        days[m["timestamp"].date()]["n_messages"] += 1
    for m in case.first_arrivals().values():
        days[m["timestamp"].date()]["n_new_ids"] += 1
    want = [(d, c["n_responses"], c["n_accepted"], c["n_messages"], c["n_new_ids"])
            for d, c in days.items()]
    same(OR.ingest_funnel_per_day(spark, case.dir), want)
    by_id = defaultdict(list)
    for m in case.messages:
        if m["f_id"] is not None:
            by_id[m["f_id"]].append(m)
    n, ids = Counter(), defaultdict(set)
    for i, ms in by_id.items():
        ms.sort(key=case.arrival)
        for prev, m in zip(ms, ms[1:]):
            for f in FLAT:
                if prev["f_" + f] != m["f_" + f]:
                    n[f] += 1
                    ids[f].add(i)
    same(OR.changed_fields_summary(spark, case.dir), [(f, k, len(ids[f])) for f, k in n.items()])


def test_field_presence_and_registrations(spark, case):
    from tests.brute import LEAVES, MISSING, load_object
    counts = {leaf: Counter() for leaf in LEAVES}
    years = Counter()
    for r in case.responses:
        doc = load_object(r["body"])
        res = doc.get("results") if isinstance(doc, dict) else None
        if isinstance(res, list) and res:
            for leaf in LEAVES:
                v = get(res[0], leaf)
                counts[leaf]["absent" if v is MISSING else "null" if v is None else "present"] += 1
        if r["reason"] is None:
            ts = parse_ts(r["flat"]["registered_date"])
            if ts is not None:
                years[ts.year] += 1
    want = [(leaf, c["present"], c["null"], c["absent"]) for leaf, c in counts.items()]
    same(AR.api_field_presence(spark, case.dir), want)
    same(AR.registrations_from_api_bodies(spark, case.dir), years.items())


def test_users_dashboard_by_country(spark, case):
    from profileflow.plans import ops_reports as OR
    first = {}
    for r in sorted((r for r in case.responses if r["reason"] is None),
                    key=lambda r: (r["fetched_at"], r["response_id"])):
        first.setdefault(r["flat"]["id"], r)
    per = defaultdict(list)
    for r in first.values():
        country = text(get(r["profile"], "location.country"))
        if country is not None:
            per[country].append(r["flat"])
    want = []
    for country, fs in per.items():
        want.append((country, "total_users", None, len(fs), None))
        g = Counter(f["gender"] for f in fs if f["gender"] is not None)
        want += [(country, "gender", k, v, round(v / sum(g.values()), 6)) for k, v in g.items()]
        pc = Counter(f["post_code"] for f in fs if f["post_code"] is not None)
        top = sorted(pc.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        want += [(country, "top_post_code", k, v, None) for k, v in top]
        ys = Counter(parse_ts(f["registered_date"]).year for f in fs
                     if parse_ts(f["registered_date"]) is not None)
        want += [(country, "registration_year", str(k), v, None) for k, v in ys.items()]
    same(OR.users_dashboard_by_country(spark, case.dir), want)
