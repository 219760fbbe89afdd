"""Jobs without reference SQL, checked against direct Python computations of their rules
over the sf0.01 tables."""

import collections
import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from skein.plans import catalog, faq, messages, web

TOKEN = regex.compile(r"[一-鿿]|[^\W_一-鿿]+")


@pytest.fixture(scope="module")
def tables(sf001):
    cache = {}

    def get(name):
        if name not in cache:
            cache[name] = pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()
        return cache[name]

    return get


def tokens(s):
    return [(m.group().lower(), m.start(), m.end()) for m in TOKEN.finditer(s)] if s is not None else []


def collect(df):
    return [r.asDict() for r in df.collect()]


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def cosine(a, b):
    ca, cb = collections.Counter(a), collections.Counter(b)
    na, nb = math.sqrt(sum(v * v for v in ca.values())), math.sqrt(sum(v * v for v in cb.values()))
    if na == 0 or nb == 0:
        return None
    return sum(v * cb.get(k, 0) for k, v in ca.items()) / (na * nb)


def test_stop_word_tokens(spark, sf001, tables):
    stops = set(faq.DEFAULT_STOP_WORDS)
    expect = {(r["id"], i, t, s, e) for r in tables("faq") for i, (t, s, e) in enumerate(tokens(r["ask"])) if t not in stops}
    got = {(x["id"], x["position"], x["term"], x["start"], x["end"]) for x in collect(faq.faq_stop_word_tokens(spark, sf001))}
    assert got == expect


def test_segmentation(spark, sf001, tables):
    words = {w.strip() for r in tables("faq") if r["valid_term"] for w in r["valid_term"].split(",") if w.strip()}
    longest = max(len(w) for w in words)
    expect = set()
    for r in tables("faq"):
        a, i, seq = r["ask"], 0, 0
        while i < len(a):
            step = next((n for n in range(min(longest, len(a) - i), 0, -1) if a[i:i + n] in words), 1)
            if not a[i:i + step].isspace():
                expect.add((r["id"], seq, a[i:i + step], i))
                seq += 1
            i += step
    got = {(x["id"], x["seq"], x["token"], x["start"]) for x in collect(faq.faq_segmentation(spark, sf001))}
    assert got == expect


def _blocked_pairs(rows, strip=False):
    out = []
    for a in rows:
        for b in rows:
            sa, sb = (a["ask"].strip(), b["ask"].strip()) if strip else (a["ask"], b["ask"])
            if a["id"] < b["id"] and a["classify_name"] is not None and a["classify_name"] == b["classify_name"] and sa[:2] == sb[:2]:
                out.append((a, b, sa, sb))
    return out


def _close(x, y):
    return (x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)


def test_question_cosines(spark, sf001, tables):
    pairs = _blocked_pairs(tables("faq"))

    def han(ch):
        if not ("一" <= ch <= "龥"):
            return False
        try:
            ch.encode("gb2312")
            return True
        except UnicodeEncodeError:
            return False

    expect = {(a["id"], b["id"]): cosine(sa, sb) for a, b, sa, sb in pairs}
    got = {(x["id_a"], x["id_b"]): x["cosine"] for x in collect(faq.faq_ask_char_cosine(spark, sf001))}
    assert set(got) == set(expect) and all(_close(got[k], expect[k]) for k in expect)
    expect = {(a["id"], b["id"]): cosine([c for c in sa if han(c)], [c for c in sb if han(c)]) for a, b, sa, sb in pairs}
    got = {(x["id_a"], x["id_b"]): x["cosine"] for x in collect(faq.faq_ask_han_cosine(spark, sf001))}
    assert set(got) == set(expect) and all(_close(got[k], expect[k]) for k in expect)


def test_edit_similarity(spark, sf001, tables):
    expect = {}
    for a, b, sa, sb in _blocked_pairs(tables("faq"), strip=True):
        m = max(len(sa), len(sb))
        if m:
            d = levenshtein(sa, sb)
            if 1 - d / m >= 0.8:
                expect[(a["id"], b["id"])] = d
    got = {(x["id_a"], x["id_b"]): x["distance"] for x in collect(faq.faq_ask_edit_similarity(spark, sf001))}
    assert got == expect


def test_change_log(spark, sf001, tables):
    fields = ["ask", "answer", "classify_name", "state"]
    state = {r["id"]: dict(r, version=1) for r in tables("faq")}
    status = {}
    for c in sorted(tables("faq_changes"), key=lambda c: c["change_id"]):
        i, op, present = c["id"], c["op"], c["id"] in state
        if op == "index":
            ver = state[i]["version"] + 1 if present else 1
            state[i] = {"id": i, **{f: c[f] for f in fields}, "pure_text_answer": None, "version": ver}
            status[c["change_id"]] = ("updated" if present else "created", ver)
        elif op in ("update", "upsert") and present:
            for f in fields:
                if c[f] is not None:
                    state[i][f] = c[f]
            state[i]["version"] += 1
            status[c["change_id"]] = ("updated", state[i]["version"])
        elif op == "upsert":
            state[i] = {"id": i, **{f: c[f] for f in fields}, "pure_text_answer": None, "version": 1}
            status[c["change_id"]] = ("created", 1)
        elif op == "delete" and present:
            del state[i]
            status[c["change_id"]] = ("deleted", None)
        else:
            status[c["change_id"]] = ("not_found", None)
    got = {x["id"]: x for x in collect(faq.faq_after_changes(spark, sf001))}
    assert set(got) == set(state)
    assert all(got[i][k] == state[i][k] for i in state for k in fields + ["pure_text_answer", "version"])
    got = {x["change_id"]: (x["status"], x["version"]) for x in collect(faq.faq_change_status(spark, sf001))}
    assert got == status


def test_login_rate_limit(spark, sf001, tables):
    by = collections.defaultdict(list)
    for r in tables("access_log"):
        if r["method"] == "POST" and r["url"] is not None and r["url"].split("?")[0].endswith("/login") and r["client_ip"] is not None:
            by[r["client_ip"]].append(r)
    expect = collections.Counter()
    for ip, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["url"] or "", r["user_agent"] is not None, r["user_agent"] or ""))
        start, used = None, 0
        for r in rs:
            if start is None or r["ts"] >= start + dt.timedelta(seconds=60):
                start, used = r["ts"], 0
            ok = used < 10
            used += ok
            expect[(ip, r["ts"].replace(tzinfo=None), r["url"], start.replace(tzinfo=None), ok)] += 1
    got = collections.Counter((x["client_ip"], x["ts"], x["url"], x["period_start"], x["allowed"]) for x in collect(web.login_rate_limit(spark, sf001)))
    assert got == expect


def test_tree_json(spark, sf001, tables):
    cats = tables("categories")
    ids = {c["id"] for c in cats}
    kids = collections.defaultdict(list)
    for c in cats:
        kids[c["pid"]].append(c)

    def node(c):
        o = {"id": c["id"], "pid": c["pid"], "name": c["name"]}
        children = sorted(kids.get(c["id"], []), key=lambda x: x["id"])
        if children:
            o["children"] = [node(k) for k in children]
        return o

    expect = {c["id"]: node(c) for c in cats if c["pid"] is None or c["pid"] not in ids}
    got = {x["root_id"]: json.loads(x["tree"]) for x in collect(catalog.category_tree_json(spark, sf001))}
    assert got == expect


def test_potion_alerts_batch_rule(spark, sf001, tables):
    uses = collections.defaultdict(list)
    for m in tables("messages"):
        if m["topic"] != "item_events":
            continue
        try:
            f = m["value"].decode("utf-8").split("\t")
        except UnicodeDecodeError:
            continue
        if len(f) < 13 or f[3] != "11" or f[8] != messages.LIFE_POTION or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f[12]):
            continue
        try:
            t = dt.datetime.strptime(f[12], "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            continue
        uses[f[7]].append(int(t.timestamp() * 1000))
    expect = {}
    for u, ts in uses.items():
        for s in {(t // 200000) * 200000 - k * 200000 for t in ts for k in (0, 1)}:
            w = [t for t in ts if s <= t < s + 300000]
            if len(w) >= 5 and (max(w) - min(w)) / len(w) < 10000:
                expect[(u, s)] = len(w)
    got = {(x["user"], int(x["window_start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): x["uses"]
           for x in collect(messages.potion_burst_alerts_batch(spark, sf001))}
    assert got == expect


ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&")]


def extract(html):
    m = re.search(r"<title[^>]*>(.*?)</title\s*>", html, re.I | re.S)
    title = m.group(1).strip() if m else ""
    body = re.sub(r"<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->", "", html, flags=re.I | re.S)
    body = re.sub(r"<[^>]*>", "", body, flags=re.S)
    for ent, ch in ENTITIES:
        body = body.replace(ent, ch)
    return title, re.sub(r"\s+", " ", body).strip()


def _replay(table, log, only):
    fields = ["ask", "answer", "classify_name", "state"]
    state = {r["id"]: {**{f: r[f] for f in fields}, "version": 1} for r in table}
    for c in sorted((c for c in log if c["op"] == only), key=lambda c: c["change_id"]):
        i, present = c["id"], c["id"] in state
        if only == "index":
            state[i] = {**{f: c[f] for f in fields}, "version": state[i]["version"] + 1 if present else 1}
        elif present:
            for f in fields:
                if c[f] is not None:
                    state[i][f] = c[f]
            state[i]["version"] += 1
        elif only == "upsert":
            state[i] = {**{f: c[f] for f in fields}, "version": 1}
    return state


@pytest.mark.parametrize("name,op", [("faq_put_records", "index"), ("faq_patch_records", "update"), ("faq_upsert_records", "upsert")])
def test_single_op_change_jobs(spark, sf001, tables, name, op):
    expect = _replay(tables("faq"), tables("faq_changes"), op)
    got = {r.id: {k: v for k, v in r.asDict().items() if k != "id"} for r in getattr(faq, name)(spark, sf001).collect()}
    assert got == expect


def test_published_messages(spark, sf001, tables):
    def text(v):
        if v is None:
            return ""
        if isinstance(v, dt.datetime):
            return v.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        return str(v)

    cols = ["ts", "client_ip", "method", "url", "status", "bytes", "request_time", "user_agent", "referer"]
    expect = collections.Counter(("access", r["client_ip"], "\t".join(text(r[c]) for c in cols)) for r in tables("access_log"))
    got = collections.Counter((r.topic, r.key, r.value) for r in web.publish_access_messages(spark, sf001).collect())
    assert got == expect


def test_hash_buckets_keep_addresses_together(spark, sf001, tables):
    rows = web.access_log_hash_buckets(spark, sf001).collect()
    assert len(rows) == len(tables("access_log"))
    buckets = collections.defaultdict(set)
    for r in rows:
        buckets[r.client_ip].add(r.bucket)
    assert all(len(b) == 1 and 0 <= next(iter(b)) < 16 for b in buckets.values())


def test_approximate_percentiles_stay_near_their_rank(spark, sf001, tables):
    hours = collections.defaultdict(list)
    for row in tables("access_log"):
        if row["request_time"] is not None and row["ts"] is not None:
            hours[row["ts"].replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(row["request_time"])
    got = collect(web.request_time_percentiles_approx(spark, sf001).withColumn("hour", F.date_format("hour_start", "yyyy-MM-dd HH:mm:ss")))
    assert {r["hour"]: r["n"] for r in got} == {str(hour): len(values) for hour, values in hours.items()}
    for r in got:
        values = sorted(hours[dt.datetime.fromisoformat(r["hour"])])
        for p in (1, 5, 25, 50, 75, 95, 99):
            rank = -(-p * len(values) // 100)
            held = [i for i, v in enumerate(values, 1) if v == r[f"p{p}"]]
            assert held and min(abs(i - rank) for i in held) <= 0.01 * len(values)


def test_questions_found_by_equal_wordings(spark, sf001, tables):
    groups, wanted = [["银行卡", "密码"], ["提现"]], "密码"
    want = {r["id"]: (sorted(w for w in groups[0] if w in r["ask"]), wanted in r["ask"]) for r in tables("faq") if r["ask"] and any(w in r["ask"] for w in groups[0])}
    got = {r["id"]: (r["found"], r["literal"]) for r in collect(faq.faq_search_synonyms(spark, sf001, wanted, groups))}
    assert want and got == want


def test_question_tokens_by_synonym_rules(spark, sf001, tables):
    """One rule replaces a word by another; every other token stands for itself."""
    want = collections.Counter()
    for r in tables("faq"):
        joined = re.sub("密码", "\0", r["ask"] or "")
        for term, _, _ in ((m.group().lower(), 0, 0) for m in regex.finditer(r"\0|" + TOKEN.pattern, joined)):
            want[(r["id"], "密码" if term == "\0" else term, "口令" if term == "\0" else term)] += 1
    got = collections.Counter((r["id"], r["term"], r["synonym"]) for r in collect(faq.faq_synonym_tokens(spark, sf001, ["密码 => 口令"])))
    assert got == want
