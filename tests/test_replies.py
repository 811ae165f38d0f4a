"""Reply parsing, cache building and retry replay against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict

import pytest

import brute
from brute import rows
from catalog_enrich.functions.replies import parse_responses
from catalog_enrich.plans import jobs
from catalog_enrich.sources.tables import read_table

# Made-up replies for the test, one per outcome the parser distinguishes.
REPLIES = [
    (1, '{"species": "beef", "subprimal": "chuck roll", "grade": "choice", "size": 10, "size_uom": "lb"}'),
    (2, 'Sure! {"subprimal": "flat iron", "size": "15"} Hope that helps.'),
    (3, '```json\n{"subprimal": "clod", "grade": null, "size": "x"}\n```'),
    (4, "{}"),
    (5, None),
    (6, ""),
    (7, "I could not determine the attributes."),
    (8, '{"subprimal": "chuck roll", "grade": choice}'),
    (9, "{'subprimal': 'clod'}"),
    (10, '{"a":1} x {"a":2}'),
    (11, "[1, 2]"),
    (12, '{"grade": "null", "size": true}'),
    (13, 'So: {"grade": "choice", "brand": 7, "size": 1, "grade": "prime", "size": "2.5"}'),
    (14, '{"species": {"a": 1, "a": 2}, "grade": "select", "brand": ["]"]}'),
    (15, "1],[2"),
    (16, '{"size": NaN}'),
]


def test_parse_statuses(spark):
    df = spark.createDataFrame(REPLIES, "reply_id bigint, response string")
    got = {r["reply_id"]: r for r in rows(parse_responses(df))}
    assert [got[i]["status"] for i in range(1, 17)] == [
        "ok", "ok", "ok", "empty", "failed", "empty_text", "no_json", "invalid_json",
        "invalid_json", "invalid_json", "not_object", "ok",
        "ok", "ok", "no_json", "invalid_json"]
    assert got[2]["size"] == 15.0 and got[3]["size"] is None and got[12]["grade"] is None
    assert got[12]["size"] is None
    assert (got[13]["grade"], got[13]["brand"], got[13]["size"]) == ("prime", None, 2.5)
    assert (got[14]["species"], got[14]["grade"], got[14]["brand"]) == (None, "select", None)


def test_parse_matches_plain_python(spark, sf001):
    replies = read_table(spark, sf001, "model_replies")
    got = {r["reply_id"]: r for r in rows(jobs.parse_responses(spark, sf001))}
    raw = {r["reply_id"]: r["response"] for r in rows(replies.select("reply_id", "response"))}
    assert set(got) == set(raw)
    for rid, resp in raw.items():
        status, fields, _ = brute.parse(resp)
        g = got[rid]
        assert g["status"] == status, (rid, resp)
        for k, v in fields.items():
            assert g[k] == v, (rid, k, resp)


def _usable(resp):
    return resp is not None and brute.parse(resp)[0] in ("ok", "empty")


def test_cache_merge_matches_plain_python(spark, odd):
    log = rows(read_table(spark, odd, "model_replies"))
    best = {}
    for r in log:
        if not _usable(r["response"]):
            continue
        key = (r["context"], r["description"], r["model"], r["prompt_version"])
        rank = (r["requested_at"], r["reply_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["reply_id"])
    got = {(r["context"], r["description"], r["model"], r["prompt_version"]): r["reply_id"]
           for r in rows(jobs.cache_merge(spark, odd))}
    assert got == {k: v[1] for k, v in best.items()}


def test_retry_until_parsed_matches_plain_python(spark, odd):
    log = rows(read_table(spark, odd, "model_replies"))
    per_key = defaultdict(dict)
    for r in log:
        per_key[(r["context"], r["description"], r["model"], r["prompt_version"])][r["reply_id"]] = r
    expected = {}
    for key, by_id in per_key.items():
        attempts = sorted(by_id.values(), key=lambda r: (r["requested_at"], r["reply_id"]))[:3]
        hit = next((i for i, r in enumerate(attempts) if _usable(r["response"])), None)
        expected[key] = (("accepted", hit + 1, attempts[hit]["reply_id"]) if hit is not None
                         else ("failure", min(3, len(by_id)), None))
    got = {(r["context"], r["description"], r["model"], r["prompt_version"]):
           (r["outcome"], r["attempts_used"], r["reply_id"]) for r in rows(jobs.retry_until_parsed(spark, odd))}
    assert got == expected


def test_check_response_fields(spark):
    df = spark.createDataFrame([(1, '{"grade": null}'), (2, "{}"), (3, None),
                                (4, '{"species":1,"primal":1,"subprimal":1,"grade":null,"size":1,'
                                    '"size_uom":1,"brand":1}')], "reply_id bigint, response string")
    from catalog_enrich.functions.replies import check_response_fields
    got = {r["reply_id"]: r for r in rows(check_response_fields(df, ["grade"]))}
    assert got[1]["complete"] is True and got[1]["missing"] == []
    assert got[2]["complete"] is False and got[2]["missing"] == ["grade"]
    full = {r["reply_id"]: r for r in rows(check_response_fields(df))}
    assert full[4]["complete"] is True
    assert full[3]["missing"] == ["species", "primal", "subprimal", "grade", "size", "size_uom", "brand"]


@pytest.mark.parametrize("job", ["cache_lookup", "cache_stats"])
def test_cache_lookup_counts(spark, odd, job):
    inv = rows(read_table(spark, odd, "inventory"))
    cache = {(r["context"], r["description"]) for r in rows(jobs.cache_merge(spark, odd))
             if r["model"] == "compact-chat-1" and r["prompt_version"] == "v1"}
    sel = [r for r in inv if r["category_description"] is not None
           and "beef chuck" in r["category_description"].lower() and r["product_description"] is not None]
    descs = {r["product_description"] for r in sel}
    hits = {d for d in descs if ("Beef Chuck", d) in cache}
    out = rows(getattr(jobs, job)(spark, odd))
    if job == "cache_lookup":
        assert {r["description"] for r in out} == descs
        assert {r["description"] for r in out if r["hit"]} == hits
    else:
        (r,) = out
        assert (r["rows"], r["requests"], r["hits"]) == (len(sel), len(descs), len(hits))
