"""Recovering structured attributes from raw model reply text.

Replies come back as a bare JSON object, an object wrapped in prose, a fenced
block, ``{}``, empty text, prose only or broken JSON.  Parsing is done with
JVM-side JSON functions: a candidate counts as strict JSON when wrapping it in
``[...]`` yields a valid one-element array, which rejects trailing text and single
quotes.  Of a repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Reply keys, in the order prompts ask for them.
REPLY_FIELDS = ["species", "primal", "subprimal", "grade", "size", "size_uom", "brand"]
TEXT_FIELDS = ["species", "primal", "subprimal", "grade", "size_uom", "brand"]
#: Variants tell texts from numbers, which a text field must not take.
_FIELD_TYPES = "struct<size:string," + ",".join(f"{f}:variant" for f in TEXT_FIELDS) + ">"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER = r"^\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*\z"
_FENCE = r"(?sU)```(?:json)?\s*(.*?)\s*```"

#: Parse statuses whose reply is usable (an object was recovered).
USABLE_STATUSES = ("ok", "empty")


def _is_strict_json(text: Column) -> Column:
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    # Only a text with a bracket can close the array and go on; as a member of an object it then fails.
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", _STRICT)
    return F.coalesce((F.size(wrapped) == 1) & (~F.contains(text, F.lit("]")) | member.isNotNull()), F.lit(False))


def _brace_span(text: Column) -> Column:
    first = F.instr(text, "{")
    from_end = F.instr(F.reverse(text), "}")
    last = F.length(text) - from_end + 1
    return F.when((first > 0) & (from_end > 0) & (last > first),
                  F.substring(text, first, last - first + 1))


def _fenced_block(text: Column) -> Column:
    return F.when(F.coalesce(text.rlike(_FENCE), F.lit(False)), F.regexp_extract(text, _FENCE, 1))


def with_parsed_reply(df: DataFrame, response: str = "response") -> DataFrame:
    """Add ``status``, the typed reply fields and ``raw_*`` fields to every row.

    status is one of failed, empty_text, ok, empty, not_object, invalid_json,
    no_json.  Typed text fields turn the text ``null`` into SQL null; the raw
    fields keep it (backfill needs to see it).  Fields are null unless ok.
    """
    r = F.col(response)
    span = _brace_span(r)
    fence = _fenced_block(r)
    chosen = (F.when(_is_strict_json(r), r)
              .when(_is_strict_json(span), span)
              .when(_is_strict_json(fence), fence))
    df = df.withColumns({"_span": span, "_json": chosen})
    keys = F.json_object_keys(F.col("_json"))
    status = (F.when(r.isNull(), F.lit("failed"))
              .when(r == F.lit(""), F.lit("empty_text"))
              .when(F.col("_json").isNull(),
                    F.when(F.col("_span").isNotNull(), F.lit("invalid_json")).otherwise(F.lit("no_json")))
              .when(keys.isNull(), F.lit("not_object"))
              .when(F.size(keys) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    df = df.withColumns({"status": status, "_fields": F.from_json(F.col("_json"), _FIELD_TYPES)})
    ok = F.col("status") == F.lit("ok")
    usable = F.col("status").isin(*USABLE_STATUSES)
    cols = {}
    for f in TEXT_FIELDS:
        value = F.col("_fields")[f]
        raw = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        cols[f] = F.when(ok, F.nullif(raw, F.lit("null")))
        cols["raw_" + f] = F.when(usable, raw)
    size = F.when(F.col("_fields")["size"].rlike(_NUMBER), F.col("_fields")["size"].try_cast("double"))
    cols["size"] = F.when(ok, size)
    cols["raw_size"] = F.when(usable, size)
    cols["key_list"] = F.when(usable, keys)
    return df.withColumns(cols).drop("_span", "_json", "_fields")


def parse_responses(model_replies: DataFrame) -> DataFrame:
    """One row per distinct reply: ``reply_id, status`` and typed attributes."""
    parsed = with_parsed_reply(model_replies.dropDuplicates(["reply_id"]))
    return parsed.select("reply_id", "status", *[F.col(f) for f in REPLY_FIELDS])


def check_response_fields(model_replies: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per reply: is the recovered object non-empty with every required key, and which are missing."""
    required = required or REPLY_FIELDS
    parsed = with_parsed_reply(model_replies.dropDuplicates(["reply_id"]))
    req = F.array(*[F.lit(k) for k in required])
    keys = F.coalesce(F.col("key_list"), F.array().cast("array<string>"))
    missing = F.filter(req, lambda k: ~F.array_contains(keys, k))
    return parsed.select(
        "reply_id",
        ((F.col("status") == "ok") & (F.size(missing) == 0)).alias("complete"),
        missing.alias("missing"))


def is_usable(status: Column, response: Column) -> Column:
    return response.isNotNull() & status.isin(*USABLE_STATUSES)


def request_key(context: Column, description: Column) -> Column:
    """Lower-case hex SHA-256 of ``context:description`` (UTF-8)."""
    return F.sha2(F.concat(context, F.lit(":"), description), 256)


# Reference SQL (DuckDB dialect) for the request keys of the staged inventory.
REQUEST_KEYS_SQL = """
SELECT DISTINCT category_description, product_description,
       sha256(category_description || ':' || product_description) AS request_key
FROM inventory
WHERE category_description IS NOT NULL AND product_description IS NOT NULL
"""


# Reference SQL (DuckDB dialect) for reply parsing.  ``_PARSED`` gives every
# logged row its status and recovered JSON text ``j``; the other statements
# build on it.
_PARSED = r"""
WITH c AS (
  SELECT *,
    CASE WHEN instr(response, '{') > 0 AND instr(reverse(response), '}') > 0
              AND length(response) - instr(reverse(response), '}') + 1 > instr(response, '{')
         THEN substr(response, instr(response, '{'),
                     length(response) - instr(reverse(response), '}') + 2 - instr(response, '{')) END AS span,
    CASE WHEN regexp_matches(response, '(?s)```(?:json)?\s*(.*?)\s*```')
         THEN regexp_extract(response, '(?s)```(?:json)?\s*(.*?)\s*```', 1) END AS fence
  FROM model_replies),
p AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(response), false) THEN response
         WHEN coalesce(json_valid(span), false) THEN span
         WHEN coalesce(json_valid(fence), false) THEN fence END AS j
  FROM c),
parsed AS (
  SELECT *,
    CASE WHEN response IS NULL THEN 'failed'
         WHEN response = '' THEN 'empty_text'
         WHEN j IS NULL THEN CASE WHEN span IS NOT NULL THEN 'invalid_json' ELSE 'no_json' END
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN len(json_keys(j)) = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM p)
"""

_FIELD = "CASE WHEN status = 'ok' THEN nullif(json_extract_string(j, '$.{k}'), 'null') END AS {k}"

PARSE_RESPONSES_SQL = _PARSED + """
SELECT DISTINCT reply_id, status, """ + ", ".join(
    _FIELD.format(k=k) for k in ["species", "primal", "subprimal", "grade"]) + """,
  CASE WHEN status = 'ok' THEN TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) END AS size, """ + ", ".join(
    _FIELD.format(k=k) for k in ["size_uom", "brand"]) + """
FROM parsed
"""

CHECK_RESPONSE_FIELDS_SQL = _PARSED + """
SELECT DISTINCT reply_id,
  status = 'ok' AND len(list_filter(req, lambda k: NOT list_contains(keys, k))) = 0 AS complete,
  list_filter(req, lambda k: NOT list_contains(keys, k)) AS missing
FROM (SELECT reply_id, status,
        ['species', 'primal', 'subprimal', 'grade', 'size', 'size_uom', 'brand'] AS req,
        CASE WHEN status IN ('ok', 'empty') THEN json_keys(j) ELSE CAST([] AS VARCHAR[]) END AS keys
      FROM parsed)
"""

CACHE_MERGE_SQL = _PARSED + """
SELECT context, description, model, prompt_version,
       arg_max(reply_id, (requested_at, reply_id)) AS reply_id,
       arg_max(response, (requested_at, reply_id)) AS response,
       max(requested_at) AS requested_at
FROM parsed
WHERE response IS NOT NULL AND status IN ('ok', 'empty')
GROUP BY context, description, model, prompt_version
"""

RETRY_UNTIL_PARSED_SQL = _PARSED + """
, attempts AS (
  SELECT DISTINCT context, description, model, prompt_version, reply_id, requested_at,
         response IS NOT NULL AND status IN ('ok', 'empty') AS usable FROM parsed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY context, description, model, prompt_version
                               ORDER BY requested_at, reply_id) AS n
  FROM attempts)
SELECT context, description, model, prompt_version,
       CASE WHEN min(n) FILTER (WHERE usable AND n <= 3) IS NOT NULL THEN 'accepted' ELSE 'failure' END
         AS outcome,
       CAST(coalesce(min(n) FILTER (WHERE usable AND n <= 3), least(3, max(n))) AS INTEGER)
         AS attempts_used,
       arg_min(reply_id, n) FILTER (WHERE usable AND n <= 3) AS reply_id
FROM ranked
GROUP BY context, description, model, prompt_version
"""

CACHE_LOOKUP_SQL = "WITH cache AS (" + CACHE_MERGE_SQL + """)
SELECT r.description, k.reply_id IS NOT NULL AS hit, k.reply_id
FROM (SELECT DISTINCT product_description AS description FROM inventory
      WHERE contains(lower(category_description), 'beef chuck') AND product_description IS NOT NULL) r
LEFT JOIN (SELECT description, reply_id FROM cache
           WHERE context = 'Beef Chuck' AND model = 'compact-chat-1' AND prompt_version = 'v1') k
  ON r.description = k.description
"""

CACHE_STATS_SQL = "WITH cache AS (" + CACHE_MERGE_SQL + """),
sel AS (SELECT product_description AS description FROM inventory
        WHERE contains(lower(category_description), 'beef chuck') AND product_description IS NOT NULL),
req AS (SELECT DISTINCT description FROM sel),
keys AS (SELECT description FROM cache
         WHERE context = 'Beef Chuck' AND model = 'compact-chat-1' AND prompt_version = 'v1'),
t AS (SELECT (SELECT count(*) FROM sel) AS rows, (SELECT count(*) FROM req) AS requests,
             (SELECT count(*) FROM cache) AS cache_size,
             (SELECT count(*) FROM req JOIN keys USING (description)) AS hits)
SELECT rows, requests, cache_size, hits, requests - hits AS misses,
       CAST(rows - requests AS DOUBLE) / nullif(rows, 0) AS reuse_rate,
       CAST(hits AS DOUBLE) / nullif(requests, 0) AS hit_rate
FROM t
"""
