"""Jobs with per-key sequential rules, checked against plain Python replays of the same rules
over small tables built here (including odd rows)."""

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from skein.operators import changes
from skein.operators.rate_limit import rate_limit
from skein.operators.dictionary import segment
from skein.operators.timeseries import holt_winters_forecast

FIELDS = ["ask", "answer", "classify_name", "state"]


def replay_changes(table, log):
    state = {r["id"]: dict(r, version=1) for r in table}
    status = []
    for c in sorted(log, key=lambda c: c["change_id"]):
        i, op = c["id"], c["op"]
        present = i in state
        if op == "index":
            ver = state[i]["version"] + 1 if present else 1
            state[i] = {"id": i, **{f: c[f] for f in FIELDS}, "pure_text_answer": None, "version": ver}
            status.append((c["change_id"], "updated" if present else "created", ver))
        elif op == "update":
            if present:
                for f in FIELDS:
                    if c[f] is not None:
                        state[i][f] = c[f]
                state[i]["version"] += 1
                status.append((c["change_id"], "updated", state[i]["version"]))
            else:
                status.append((c["change_id"], "not_found", None))
        elif op == "upsert":
            if present:
                for f in FIELDS:
                    if c[f] is not None:
                        state[i][f] = c[f]
                state[i]["version"] += 1
                status.append((c["change_id"], "updated", state[i]["version"]))
            else:
                state[i] = {"id": i, **{f: c[f] for f in FIELDS}, "pure_text_answer": None, "version": 1}
                status.append((c["change_id"], "created", 1))
        elif op == "delete":
            if present:
                del state[i]
                status.append((c["change_id"], "deleted", None))
            else:
                status.append((c["change_id"], "not_found", None))
    return state, status


def test_changes_match_replay(spark):
    table = [
        {"id": 1, "ask": "a1", "answer": "x1", "pure_text_answer": "p1", "classify_name": "c", "state": "1"},
        {"id": 2, "ask": "a2", "answer": None, "pure_text_answer": "p2", "classify_name": None, "state": "0"},
        {"id": 3, "ask": "a3", "answer": "x3", "pure_text_answer": None, "classify_name": "c", "state": None},
    ]
    def ch(cid, op, i, ask=None, answer=None, cn=None, st=None):
        return {"change_id": cid, "op": op, "id": i, "ask": ask, "answer": answer, "classify_name": cn, "state": st}
    log = [
        ch(5, "update", 1, ask="b1"), ch(2, "update", 9, ask="zz"), ch(3, "delete", 2), ch(4, "update", 2, st="1"),
        ch(6, "index", 2, ask="n2"), ch(7, "upsert", 8, answer="y8"), ch(8, "upsert", 8, ask="a8"),
        ch(9, "index", 3, ask="r3", cn="d"), ch(10, "update", 3, st="1"), ch(11, "delete", 8), ch(12, "upsert", 8),
        ch(13, "delete", 7), ch(14, "update", 1, answer="x1b", st="0"), ch(1, "index", 1, ask="first"),
    ]
    schema = "id long, ask string, answer string, pure_text_answer string, classify_name string, state string"
    tdf = spark.createDataFrame(table, schema)
    ldf = spark.createDataFrame(log, "change_id long, op string, id long, ask string, answer string, classify_name string, state string")
    state, status = replay_changes(table, log)
    got = {r["id"]: r.asDict() for r in changes.apply_changes(tdf, ldf, "id", "change_id", FIELDS, ["pure_text_answer"]).collect()}
    assert set(got) == set(state)
    for i, rec in state.items():
        for k in FIELDS + ["pure_text_answer", "version"]:
            assert got[i][k] == rec[k], (i, k, got[i][k], rec[k])
    st = sorted((r["change_id"], r["status"], r["version"]) for r in changes.change_status(tdf, ldf, "id", "change_id", FIELDS).collect())
    assert st == sorted(status)


def test_rate_limit_matches_replay(spark):
    base = dt.datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    for k, key in enumerate(["10.0.0.1", "10.0.0.2", None]):
        t = 0.0
        for i in range(45):
            t += [0.5, 1.0, 7.0, 0.0, 30.0, 60.0, 0.2, 75.0][(i + k) % 8]
            rows.append((key, base + dt.timedelta(seconds=t), f"/login?{i % 3}"))
    df = spark.createDataFrame(rows, "client_ip string, ts timestamp, url string")
    got = rate_limit(df, "client_ip", "ts", 10, 60, tiebreak=[F.asc("url")]).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rate_limit(df, "client_ip", "ts", 10, 60, tiebreak=[F.asc("url")], bucket_seconds=45).collect()))
    expect = {}
    for key in ["10.0.0.1", "10.0.0.2"]:
        reqs = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        start, used = None, 0
        for r in reqs:
            if start is None or r[1] >= start + dt.timedelta(seconds=60):
                start, used = r[1], 0
            ok = used < 10
            used += ok
            expect.setdefault((key, r[1], r[2]), []).append((start, ok))
    assert len(got) == sum(len(v) for v in expect.values())
    for r in got:
        assert (r["period_start"], r["allowed"]) in expect[(r["client_ip"], r["ts"], r["url"])]


def replay_counters(ops):
    vals, failed = {}, {}
    canon = re.compile(r"-?[0-9]+\Z")
    for _, cmd, key, arg in sorted(ops):
        if cmd == "SET":
            vals[key] = arg
        elif cmd == "DEL":
            vals.pop(key, None)
        else:
            cur = vals.get(key, "0")
            step = {"INCR": "1", "DECR": "-1"}.get(cmd, arg)
            if cur is None or step is None or not canon.match(cur) or not canon.match(step):
                failed[key] = failed.get(key, 0) + 1
                continue
            vals[key] = str(int(cur) + int(step))
    return vals, failed


def test_segmentation_forward_longest_match(spark):
    docs = spark.createDataFrame([(1, "登录密码 忘记了"), (2, "abc"), (3, "")], "id long, ask string")
    words = spark.createDataFrame([("登录",), ("登录密码",), ("密码",), ("忘记",)], "word string")
    got = sorted((r["id"], r["seq"], r["token"], r["start"]) for r in segment(docs, "id", "ask", words).collect())
    assert got == [(1, 0, "登录密码", 0), (1, 1, "忘记", 5), (1, 2, "了", 7),
                   (2, 0, "a", 0), (2, 1, "b", 1), (2, 2, "c", 2)]


def holt_winters(x, p=7, a=0.5, b=0.5, g=0.5):
    if len(x) < 2 * p:
        return None
    L = sum(x[:p]) / p
    T = (sum(x[p:2 * p]) / p - L) / p
    s = [v / L for v in x[:p]]
    for i in range(p, len(x)):
        nl = a * x[i] / s[i - p] + (1 - a) * (L + T)
        T = b * (nl - L) + (1 - b) * T
        L = nl
        s.append(g * x[i] / L + (1 - g) * s[i - p])
    return (L + T) * s[len(x) - p]


def test_holt_winters_matches_direct_computation(spark):
    base = dt.datetime(2026, 3, 1)
    vals = [10 + 3 * math.sin(i / 3.0) + (i % 7) for i in range(60)]
    vals[5] = None
    rows = [(base + dt.timedelta(hours=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "hour_start timestamp, mean_time double")
    got = {r["hour_start"]: r["forecast"] for r in holt_winters_forecast(df, "hour_start", "mean_time").collect()}
    series = [(v or 0.0) + 1e-10 for v in vals]
    for i, (t, _) in enumerate(rows):
        expect = holt_winters(series[max(0, i - 30):i])
        if expect is None:
            assert got[t] is None
        else:
            assert abs(got[t] - expect) <= 1e-9 * max(1.0, abs(expect))


def test_changes_random_logs_any_bucket_width(spark):
    import random

    rnd = random.Random(11)
    table = [{"id": i, "ask": f"a{i}", "answer": None if i % 3 else f"x{i}", "pure_text_answer": f"p{i}",
              "classify_name": "c", "state": str(i % 2)} for i in range(1, 6)]
    log = []
    for cid in range(1, 300):
        op = rnd.choice(["index", "update", "update", "upsert", "delete"])
        i = rnd.choice([1, 1, 1, 2, 3, 7, 8])
        vals = {f: (rnd.choice([None, f"{f}{cid}"]) if op != "delete" else None) for f in FIELDS}
        log.append({"change_id": cid, "op": op, "id": i, "ask": vals["ask"], "answer": vals["answer"],
                    "classify_name": vals["classify_name"], "state": vals["state"]})
    schema = "id long, ask string, answer string, pure_text_answer string, classify_name string, state string"
    tdf = spark.createDataFrame(table, schema)
    ldf = spark.createDataFrame(log, "change_id long, op string, id long, ask string, answer string, classify_name string, state string")
    state, status = replay_changes(table, log)
    for width in (1 << 20, 40, 7, 1):
        got = {r["id"]: r.asDict() for r in changes.apply_changes(tdf, ldf, "id", "change_id", FIELDS, ["pure_text_answer"], bucket_width=width).collect()}
        assert set(got) == set(state), width
        for i, rec in state.items():
            for k in FIELDS + ["pure_text_answer", "version"]:
                assert got[i][k] == rec[k], (width, i, k, got[i][k], rec[k])
        hist = changes.change_history(tdf, ldf, "id", "change_id", FIELDS, bucket_width=width).where("_phase = 1")
        st = sorted((r["change_id"], r["status"], r["version"]) for r in hist.collect())
        assert st == sorted(status), width
