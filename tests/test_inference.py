"""Batch model calls: retries, acceptance of replies and per-attempt records (stub model, made-up replies)."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest

from brute import rows
from catalog_enrich.inference import model_calls
from catalog_enrich.inference.ledger import read_ledger
from catalog_enrich.plans.run import run_category_extraction


class ScriptedClient:
    """Made-up model for the test: the reply for attempt k of a request is scripted in the request row."""

    def complete(self, prompt: str, request: dict) -> str:
        k = request.setdefault("_k", 0)
        request["_k"] = k + 1
        step = request["script"][k]
        if step == "fail":
            raise TimeoutError("made-up timeout")
        return step


def test_retries_until_a_usable_reply(spark):
    requests = spark.createDataFrame([
        ("k1", "Beef Chuck", "Chuck Roll", "p1", ["fail", "no json here", '{"subprimal": "chuck roll"}']),
        ("k2", "Beef Chuck", "Flat Iron", "p2", ['Sure: {"grade": "prime"} done']),
        ("k3", "Beef Chuck", "Clod", "p3", ["fail", "fail", "fail"]),
    ], "request_key string, context string, description string, prompt string, script array<string>")
    out = rows(model_calls.model_infer(requests, ScriptedClient, requests_per_minute=60000,
                                       accept=model_calls.usable_reply_check, backoff=()))
    per = {}
    for r in out:
        per.setdefault(r["request_key"], []).append(r)
    assert [a["attempt"] for a in sorted(per["k1"], key=lambda a: a["attempt"])] == [1, 2, 3]
    assert sorted(per["k1"], key=lambda a: a["attempt"])[0]["error"].startswith("TimeoutError")
    assert len(per["k2"]) == 1 and per["k2"][0]["error"] is None
    assert len(per["k3"]) == 3 and all(a["response"] is None for a in per["k3"])


def test_usable_reply_check():
    assert model_calls.usable_reply_check('{"a": 1}')
    assert model_calls.usable_reply_check('text {"a": 1} text')
    assert not model_calls.usable_reply_check("no braces")
    assert not model_calls.usable_reply_check("{'a': 1}")
    assert not model_calls.usable_reply_check("")
    assert not model_calls.usable_reply_check(None)


class FailingClient:
    """Made-up model for the test that notes every call in a folder and crashes its process after a while."""

    def __init__(self, folder: str, most_calls: int):
        self.folder, self.most_calls = folder, most_calls

    def complete(self, prompt: str, request: dict) -> str:
        if len(os.listdir(self.folder)) >= self.most_calls:
            os._exit(1)
        open(os.path.join(self.folder, f"{request['description']}-{uuid.uuid4().hex}"), "w").close()
        return '{"grade": "prime"}'


def test_stopped_run_keeps_its_finished_portions(spark, tmp_path):
    """Of 40 requests in portions of about 8, none that was committed before a crash is sent again."""
    inventory = spark.createDataFrame([("f", i, str(i), f"item {i % 40}", "Beef Chuck") for i in range(60)], (
        "source_filename string, row_number long, product_code string, product_description string, category_description string"))
    replies = spark.createDataFrame([], (
        "reply_id long, context string, description string, model string, prompt_version string, attempt int, "
        "requested_at timestamp, latency_ms long, response string, error string"))
    taxonomy = spark.createDataFrame([("Beef Chuck", 0, 1, "Chuck Roll", None)],
                                     "sheet string, sheet_ord int, row int, name string, synonyms string")
    calls, out = tmp_path / "calls", str(tmp_path / "run")
    calls.mkdir()

    def send(most_calls):
        folder = str(calls)
        return run_category_extraction(inventory, replies, taxonomy, out, client_factory=lambda: FailingClient(folder, most_calls),
                                       requests_per_minute=600_000, backoff=(), portion=8)

    with pytest.raises(Exception, match="(?i)python worker|aborted"):
        send(20)
    kept = {r["description"] for r in rows(read_ledger(spark, f"{out}/model_calls"))}
    assert 0 < len(kept) < 40
    before = Counter(name.rsplit("-", 1)[0] for name in os.listdir(calls))
    done = send(10_000)
    sent = {r["description"] for r in rows(done.sent)}
    assert sent == {f"item {i}" for i in range(40)} - kept
    after = Counter(name.rsplit("-", 1)[0] for name in os.listdir(calls))
    assert all(after[d] == before[d] == 1 for d in kept)
    assert {r["grade"] for r in rows(done.rows)} == {"prime"} and done.rows.count() == 60
    assert rows(send(10_000).sent) == []
