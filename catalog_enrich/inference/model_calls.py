"""Batch model inference under a request budget, with retries.

Requests are dealt evenly to tasks, and each task calls the model for its share of
the budget: with ``n`` tasks and a budget of ``r`` requests per minute, a task waits
``60 * n / r`` seconds between calls.  Retries happen inside the task, per request, so
a Spark task retry is the only way a paid call is repeated.  Outcomes must be written
before anything reads them; :mod:`catalog_enrich.inference.ledger` does so in portions.

A client is any object with ``complete(prompt: str, request: dict) -> str``
that raises on failure; ``client_factory`` builds one per task on the
executor.
"""

from __future__ import annotations

import json
import math
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_DDL = ("request_key string, context string, description string, attempt int, "
               "response string, error string, requested_at timestamp, latency_ms bigint")
#: Typical time of a call, from which the number of tasks follows.
SECONDS_PER_CALL = 2.0
BACKOFF_SECONDS = (0.5, 1.0, 2.0)


def model_infer(requests: DataFrame, client_factory: Callable[[], object],
                requests_per_minute: float = 100.0, max_attempts: int = 3,
                accept: Callable[[str], bool] | None = None, tasks: int | None = None,
                backoff: tuple[float, ...] = BACKOFF_SECONDS) -> DataFrame:
    """Call the model once per request (retrying failures) and return one row per attempt.

    ``requests`` needs ``request_key, context, description, prompt``; other
    columns are handed to the client in the ``request`` dict.  ``accept``
    decides whether a reply ends the retries (default: any non-null reply).
    Without a number of ``tasks`` there are as many as the budget keeps busy, and
    no more than can run at once.  The result is lazy: write it before using it,
    as each use would send all requests again.
    """
    if tasks is None:
        busy = math.ceil(requests_per_minute * SECONDS_PER_CALL / 60)
        tasks = max(1, min(busy, requests.sparkSession.sparkContext.defaultParallelism))
    accept = accept or (lambda text: text is not None)
    _ship_by_value(client_factory, accept)
    interval = 60.0 * tasks / requests_per_minute if requests_per_minute > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        last_call = 0.0
        for pdf in batches:
            out = []
            for req in pdf.to_dict("records"):
                for attempt in range(1, max_attempts + 1):
                    wait = last_call + interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    started = pd.Timestamp.now(tz="UTC")
                    t0 = time.monotonic()
                    last_call = t0
                    response, error = None, None
                    try:
                        response = client.complete(req["prompt"], req)
                    except Exception as exc:  # the failure is the outcome of this attempt
                        error = f"{type(exc).__name__}: {exc}"
                    out.append({
                        "request_key": req["request_key"], "context": req["context"],
                        "description": req["description"], "attempt": attempt,
                        "response": response, "error": error, "requested_at": started,
                        "latency_ms": int((time.monotonic() - t0) * 1000)})
                    if error is None and accept(response):
                        break
                    if attempt < max_attempts and backoff:
                        time.sleep(backoff[min(attempt - 1, len(backoff) - 1)])
            yield pd.DataFrame(out, columns=[c.split()[0] for c in OUTCOME_DDL.split(", ")])

    return requests.repartition(tasks).mapInPandas(run, OUTCOME_DDL)


def _ship_by_value(*objs: object) -> None:
    """Serialize the callables' own modules by value, so executors need not have them installed.

    Only application modules are shipped this way (this package, or a module
    outside the interpreter's installed libraries); installed libraries are
    referenced by name as usual.
    """
    import os
    import sys

    from pyspark import cloudpickle

    installed = {os.path.realpath(p) for p in (sys.base_prefix, sys.prefix)}
    for obj in (model_infer, *objs):
        name = getattr(obj, "__module__", None) or ""
        module = sys.modules.get(name)
        if module is None or name in ("__main__", "builtins"):
            continue
        path = os.path.realpath(getattr(module, "__file__", "") or "")
        ours = name.split(".")[0] == __name__.split(".")[0]
        if ours or (path and "site-packages" not in path
                    and not any(path.startswith(p) for p in installed)):
            cloudpickle.register_pickle_by_value(module)


def usable_reply_check(text: str | None) -> bool:
    """Acceptance check for retries: the reply parser would find a JSON object.

    Like the parser it tries the whole reply, the span of braces and the first
    fenced block, and the first valid JSON decides.
    """
    fenced = re.search(r"```(?:json)?\s*(.*?)\s*```", text or "", re.S)
    spans = (text or "", (text or "")[(text or "").find("{"):(text or "").rfind("}") + 1], fenced[1] if fenced else "")
    for candidate in spans:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            continue
    return False


class LoggedReplyClient:
    """Client that answers from replies already logged for the same request.

    Each request row carries ``logged``: its logged attempts in order (reply
    text and error).  Attempt ``k`` returns the ``k``-th logged outcome, so a
    past run can be replayed offline, retry loop and budget included.
    """

    def complete(self, prompt: str, request: dict) -> str:
        logged = request.get("logged")
        logged = list(logged) if logged is not None else []
        k = request.setdefault("_calls", 0)
        request["_calls"] = k + 1
        if k >= len(logged):
            raise RuntimeError("no logged reply for this attempt")
        item = logged[k]
        if item["error"] is not None or item["response"] is None:
            raise RuntimeError(item["error"] or "empty reply")
        return item["response"]


def attach_logged_attempts(requests: DataFrame, replies: DataFrame, model: str,
                           max_attempts: int = 3) -> DataFrame:
    """Add ``logged``: a request's first logged attempts (ordered) for :class:`LoggedReplyClient`."""
    from pyspark.sql.window import Window
    w = Window.partitionBy("context", "description").orderBy("requested_at", "reply_id")
    first = (replies.filter(F.col("model") == model)
             .select("context", "description", "reply_id", "requested_at", "response", "error")
             .withColumn("_k", F.dense_rank().over(w)).filter(F.col("_k") <= max_attempts))
    logged = first.groupBy("context", "description").agg(
        F.array_sort(F.collect_set(F.struct("_k", "response", "error"))).alias("logged"))
    return requests.join(logged, ["context", "description"], "left")
