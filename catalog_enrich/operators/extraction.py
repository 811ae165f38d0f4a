"""Attribute extraction: cached model replies first, text rules as the fallback.

Each inventory row is joined to the reply chosen for its request (one row per
``(context, description)``, built by a partially aggregated ``max_by``), then
everything else is a projection.  The join looks replies up in a hash table, so the
memory of a task follows its replies and not its rows.  The rows of a very frequent
description are joined in pieces, so that no task gets them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_enrich.functions.text import whole_word_match
from catalog_enrich.operators.cache import latest_replies
from catalog_enrich.operators.rules import (
    SIZE_PATTERN_LOWER, bone_in_expr, brand_rule_expr, grade_rule_expr, size_rule_exprs,
)
from catalog_enrich.operators.scoring import score_columns

HYBRID_MODEL = "compact-chat-1"
DYNAMIC_MODEL = "large-chat-2"
NO_JSON = "No JSON found in response"

#: Rows of one description that are joined to their reply in one piece.
PIECE_ROWS = 250_000

HYBRID_COLUMNS = ["source_filename", "row_number", "subprimal", "grade", "size", "size_uom",
                  "brand", "bone_in", "confidence", "needs_review"]

# Grade words used to backfill an empty reply grade, in this order, with the
# value each gives (a space matches one or more white-space characters).
BACKFILL_GRADES: list[tuple[str, str]] = [
    ("prime", "Prime"), ("choice", "Choice"), ("select", "Select"), ("wagyu", "Wagyu"),
    ("angus", "Angus"), ("creekstone angus", "Creekstone Angus"), ("utility", "Utility"),
    ("nr", "NR"),
]


def _attach_replies(rows: DataFrame, replies: DataFrame, model: str,
                    contexts: list[str] | None, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Join every row to its request's reply; frequent descriptions in pieces, each with a copy of the reply."""
    frequent = F.broadcast(
        rows.groupBy(F.col("product_description").alias("_frequent"))
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(piece_rows)).cast("int").alias("_pieces")).filter("_pieces > 1"))
    piece = F.pmod(F.xxhash64("source_filename", "row_number"), F.col("_pieces")).cast("int")
    rows = (rows.join(frequent, F.col("product_description").eqNullSafe(F.col("_frequent")), "left")
            .withColumn("_piece", F.when(F.col("_pieces").isNotNull(), piece).otherwise(F.lit(0)))
            .drop("_frequent", "_pieces"))
    chosen = latest_replies(replies, model, contexts).withColumnRenamed("context", "_r_context") \
        .withColumnRenamed("description", "_r_description")
    # Compared as for the rows, so that Spark counts the frequent descriptions once for both.
    chosen = (chosen.join(frequent, F.col("_r_description").eqNullSafe(F.col("_frequent")), "left")
              .withColumn("_r_piece", F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1)))
              .drop("_frequent", "_pieces"))
    cond = ((F.col("context") == F.col("_r_context")) & (F.col("product_description") == F.col("_r_description"))
            & (F.col("_piece") == F.col("_r_piece")))
    # The rows pass by a table of the replies, of which there are far fewer, so no task sorts its rows.
    return rows.join(chosen.hint("shuffle_hash"), cond, "left").drop("_r_context", "_r_description", "_piece", "_r_piece")


def hybrid_scored(rows: DataFrame, replies: DataFrame, vocab, model: str = HYBRID_MODEL,
                  contexts: list[str] | None = None) -> DataFrame:
    """Score every row from its cached reply or, failing that, the text rules.

    ``rows`` needs its lineage (``source_filename``, ``row_number``),
    ``product_description`` and a ``context`` column (the
    category the run was made for); the primal used for cuts is the context's
    route.  Adds the attribute columns, ``confidence``, ``needs_review``,
    ``failure`` and the score flags.  Exactly one row out per row in.
    """
    df = _attach_replies(rows, replies, model, contexts)
    desc = F.col("product_description")
    if contexts is not None and len(contexts) == 1:
        # One known context: its primal is a constant, so cut rules and
        # canonical lookups compile to a single static chain.
        known = vocab.route_value(contexts[0])
        primal = F.lit(known).cast("string")
        primal_arg = known if known is not None else F.lit(None).cast("string")
    elif contexts:
        # Known contexts: each one's primal is resolved on the driver.
        primal = None
        for c in contexts:
            p = F.lit(vocab.route_value(c)).cast("string")
            cond = F.col("context") == F.lit(c)
            primal = F.when(cond, p) if primal is None else primal.when(cond, p)
        primal_arg = None
    else:
        primal = vocab.route_expr(F.col("context"))
        primal_arg = None
    status = F.col("status")
    failure = desc.isNull() | F.coalesce(status.isin("no_json", "invalid_json", "not_object"),
                                         F.lit(False))
    from_reply = ~failure & F.coalesce(status == F.lit("ok"), F.lit(False))
    rule_size, rule_uom = size_rule_exprs(desc)
    df = df.withColumns({
        "_primal": primal,
        "failure": failure,
        "_from_reply": from_reply,
    })
    fr, fail = F.col("_from_reply"), F.col("failure")
    df = df.withColumns({
        "_sub": F.when(fail, None).when(fr, F.col("subprimal"))
                 .otherwise(vocab.subprimal_rule_expr(
                     desc, primal_arg if primal_arg is not None else F.col("_primal"))),
        "_grade": F.when(fail, None).when(fr, F.col("grade")).otherwise(grade_rule_expr(desc)),
        "_size": F.when(fail, None).when(fr, F.col("size")).otherwise(rule_size),
        "_uom": F.when(fail, None).when(fr, F.col("size_uom")).otherwise(rule_uom),
        "_brand": F.when(fail, None).when(fr, F.col("brand")).otherwise(brand_rule_expr(desc)),
    })
    scored_primal = primal_arg if isinstance(primal_arg, str) else F.col("_primal")
    sub, grade = F.col("_sub").cast("string"), F.col("_grade").cast("string")
    df = df.withColumns({"_canonical_cut": vocab.canonical_cut_expr(sub, scored_primal),
                         "_canonical_grade": vocab.canonical_grade_expr(grade)})
    scored = score_columns(vocab, scored_primal, sub, grade, F.col("_size").cast("double"), F.col("_uom").cast("string"),
                           (F.col("_canonical_cut"), F.col("_canonical_grade")))
    out = {
        "subprimal": F.when(~fail, scored["subprimal"]),
        "grade": F.when(~fail, scored["grade"]),
        "size": F.col("_size").cast("double"),
        "size_uom": F.col("_uom").cast("string"),
        "brand": F.col("_brand").cast("string"),
        "bone_in": F.when(fail, F.lit(False)).otherwise(bone_in_expr(desc)),
        "points": F.when(fail, F.lit(0)).otherwise(scored["points"]),
        "confidence": F.when(fail, F.lit(0.0)).otherwise(scored["confidence"]),
        "needs_review": F.when(fail, F.lit(True)).otherwise(scored["needs_review"]),
        "cut_invalid": F.when(~fail, scored["cut_invalid"]).otherwise(F.lit(False)),
        "grade_invalid": F.when(~fail, scored["grade_invalid"]).otherwise(F.lit(False)),
        "unit_invalid": F.when(~fail, scored["unit_invalid"]).otherwise(F.lit(False)),
    }
    return df.drop("subprimal", "grade", "size", "size_uom", "brand", "species", "reply_primal") \
        .withColumns(out).drop("_sub", "_grade", "_size", "_uom", "_brand", "_from_reply", "_primal",
                               "_canonical_cut", "_canonical_grade")


def extract_hybrid(inventory: DataFrame, replies: DataFrame, vocab, context: str = "Beef Chuck",
                   model: str = HYBRID_MODEL) -> DataFrame:
    """Per inventory row: attributes from a usable cached reply, else from text rules, scored."""
    rows = inventory.select("source_filename", "row_number", "product_description",
                            F.lit(context).alias("context"))
    return hybrid_scored(rows, replies, vocab, model, [context]).select(*HYBRID_COLUMNS)


def backfill_columns(desc: Column, raw_grade: Column, grade: Column, raw_size: Column, size: Column,
              size_uom: Column) -> dict[str, Column]:
    """Fill an empty grade or size from the description (size match also sets the unit)."""
    low = F.lower(desc)
    grade_fill = None
    for word, value in BACKFILL_GRADES:
        cond = whole_word_match(low, [word], ignore_case=False, flexible_space=True)
        grade_fill = F.when(cond, F.lit(value)) if grade_fill is None else grade_fill.when(cond, F.lit(value))
    grade_empty = raw_grade.isNull() | raw_grade.isin("", "null")
    fill_size, fill_uom = size_rule_exprs(desc, SIZE_PATTERN_LOWER)
    size_empty = raw_size.isNull() | (raw_size == F.lit(0.0))
    size_hit = size_empty & fill_size.isNotNull()
    return {
        "grade": F.when(grade_empty, grade_fill).otherwise(grade),
        "size": F.when(size_hit, fill_size).otherwise(size),
        "size_uom": F.when(size_hit, fill_uom).otherwise(size_uom),
    }


def dynamic_envelopes(rows: DataFrame, replies: DataFrame, model: str = DYNAMIC_MODEL) -> DataFrame:
    """Attach the reply for ``(primal, description)``, parse and backfill it, add success and error.

    ``rows`` needs its lineage (``source_filename``, ``row_number``),
    ``product_description`` and ``primal``; the primal is the request context.
    """
    rows = rows.withColumn("context", F.col("primal"))
    df = _attach_replies(rows, replies, model, None).withColumnRenamed("error", "_reply_error")
    status = F.col("status")
    success = F.coalesce(status.isin("ok", "empty"), F.lit(False))
    error = (F.when(success, None)
             .when(status == "failed", F.coalesce(F.col("_reply_error"), F.lit("Request failed")))
             .when(status == "invalid_json", F.lit("JSON parse error: reply holds no valid JSON object"))
             .when(status == "not_object", F.lit("JSON parse error: reply is not a JSON object"))
             .otherwise(F.lit(NO_JSON)))
    filled = backfill_columns(F.col("product_description"), F.col("raw_grade"), F.col("grade"),
                       F.col("raw_size"), F.col("size"), F.col("size_uom"))
    payload = {
        "species": F.col("species"), "subprimal": F.col("subprimal"), "grade": filled["grade"],
        "size": filled["size"], "size_uom": filled["size_uom"], "brand": F.col("brand"),
    }
    tmp = {"_o_" + k: F.when(success, v) for k, v in payload.items()}
    tmp["success"] = success
    tmp["error"] = error
    df = df.withColumns(tmp).drop(*payload.keys(), "_reply_error")
    return df.withColumnsRenamed({"_o_" + k: k for k in payload})


def extract_dynamic(inventory: DataFrame, replies: DataFrame, vocab,
                    model: str = DYNAMIC_MODEL) -> DataFrame:
    """Mixed-category rows routed to a primal, with parsed and backfilled reply envelopes."""
    rows = inventory.where(F.col("product_description").isNotNull()).select(
        "source_filename", "row_number", "product_description", "category_description",
        F.coalesce(vocab.route_expr(F.col("category_description")),
                   vocab.infer_primal_expr(F.col("product_description"))).alias("primal"))
    env = dynamic_envelopes(rows, replies, model)
    return env.select(F.col("product_description").alias("description"),
                      F.col("category_description").alias("category"), "primal", "species",
                      "subprimal", "grade", "size", "size_uom", "brand", "success", "error")


def known_primal(vocab, name: str) -> str | None:
    """The primal a requested category name stands for (``Beef <primal>``, ignoring case)."""
    for p in vocab.primals:
        if name.lower() == ("beef " + p).lower():
            return p
    return None


def extract_categories(inventory: DataFrame, replies: DataFrame, vocab,
                       categories: list[str] | None = None, model: str = DYNAMIC_MODEL) -> DataFrame:
    """Dynamic extraction for chosen categories (default: every primal), scored, with lineage."""
    names = categories if categories is not None else ["Beef " + p for p in vocab.primals]
    known = [(n, known_primal(vocab, n)) for n in names]
    known = [(n, p) for n, p in known if p is not None]
    if not known:
        names_col = F.array().cast("array<struct<category:string,primal:string>>")
    else:
        trimmed = F.lower(F.regexp_replace(F.col("category_description"), r"(?U)^\s+|\s+$", ""))
        names_col = F.array_compact(F.array(*[
            F.when(trimmed == F.lit(n.lower()),
                   F.struct(F.lit(n).alias("category"), F.lit(p).alias("primal")))
            for n, p in known]))
    rows = (inventory.where(F.col("product_description").isNotNull())
            .select("source_filename", "row_number", "product_code", "product_description",
                    F.explode(names_col).alias("_req"))
            .select("*", F.col("_req.category").alias("category"),
                    F.col("_req.primal").alias("primal")).drop("_req"))
    env = dynamic_envelopes(rows, replies, model)
    scored = score_columns(vocab, F.col("primal"), F.col("subprimal"), F.col("grade"),
                           F.col("size"), F.col("size_uom"))
    ok = F.col("success")
    return env.select(
        "category", "source_filename", "row_number", "product_code",
        F.when(ok, F.col("species")).alias("species"), "primal",
        F.when(ok, scored["subprimal"]).alias("subprimal"),
        F.when(ok, scored["grade"]).alias("grade"),
        F.when(ok, F.col("size")).alias("size"), F.when(ok, F.col("size_uom")).alias("size_uom"),
        F.when(ok, F.col("brand")).alias("brand"),
        F.when(ok, scored["confidence"]).otherwise(F.lit(0.0)).alias("confidence"),
        F.when(ok, scored["needs_review"]).otherwise(F.lit(True)).alias("needs_review"))


def reply_rule_agreement(replies: DataFrame, vocab, model: str = HYBRID_MODEL) -> DataFrame:
    """How often usable cached replies agree with the text rules, per context and attribute.

    For each ``(context, description)`` whose chosen reply parsed to an object
    with keys, the reply's cut, grade, size and unit are compared with the rule
    values on the same description, after mapping cuts and grades to their
    canonical names.  Only pairs where both sides have a value are compared.
    """
    chosen = latest_replies(replies, model).where(F.col("status") == "ok")
    d = F.col("description")
    primal = vocab.route_expr(F.col("context"))
    size, uom = size_rule_exprs(d)
    df = chosen.withColumn("_primal", primal)

    def canon_cut(c: Column) -> Column:
        return F.coalesce(vocab.canonical_cut_expr(c, F.col("_primal")), F.lower(c))

    def canon_grade(c: Column) -> Column:
        return F.coalesce(vocab.canonical_grade_expr(c), F.lower(c))

    pairs = {
        "subprimal": (canon_cut(F.col("subprimal")),
                      canon_cut(vocab.subprimal_rule_expr(d, F.col("_primal")))),
        "grade": (canon_grade(F.col("grade")), canon_grade(grade_rule_expr(d))),
        "size": (F.col("size").cast("string"), size.cast("string")),
        "size_uom": (F.lower(F.col("size_uom")), uom),
    }
    long = df.select("context", F.explode(F.array(*[
        F.struct(F.lit(k).alias("attribute"), a.alias("reply_value"), b.alias("rule_value"))
        for k, (a, b) in pairs.items()])).alias("_p")).select("context", "_p.*")
    both = long.where(F.col("reply_value").isNotNull() & F.col("rule_value").isNotNull())
    return both.groupBy("context", "attribute").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("reply_value") == F.col("rule_value")).cast("long").alias("agree")
    ).withColumn("agree_rate", (F.col("agree") / F.col("compared")).cast("double"))


def rule_scored(rows: DataFrame, vocab, primal: str) -> DataFrame:
    """Score rows from the text rules alone (no model replies), for one primal's cuts.

    Adds ``subprimal, grade, size, size_uom, brand, bone_in, confidence,
    needs_review`` computed from ``product_description``.
    """
    d = F.col("product_description")
    size, uom = size_rule_exprs(d)
    attrs = rows.withColumns({"_sub": vocab.subprimal_rule_expr(d, primal), "_grade": grade_rule_expr(d),
                              "size": size, "size_uom": uom, "brand": brand_rule_expr(d),
                              "bone_in": bone_in_expr(d)})
    s = score_columns(vocab, primal, F.col("_sub"), F.col("_grade"), F.col("size"), F.col("size_uom"))
    return attrs.withColumns({"subprimal": s["subprimal"], "grade": s["grade"],
                              "confidence": s["confidence"], "needs_review": s["needs_review"]}) \
        .drop("_sub", "_grade")


def _backfill_sql() -> str:
    from catalog_enrich.functions.replies import _PARSED
    from catalog_enrich.operators.rules import _NW, _WS, _sql_literal, _sql_whole

    grade = " ".join(
        f"WHEN regexp_matches(lower(description), {_sql_literal(_sql_whole([w], True).replace('(?i)', ''))}) "
        f"THEN '{v}'" for w, v in BACKFILL_GRADES)
    size = _sql_literal(r"([0-9]+(?:\.[0-9]+)?)" + _WS + r"*(?:(#)|(oz|lb|kg|g)(?:$|" + _NW + "))")
    return _PARSED + f"""
, r AS (
  SELECT DISTINCT reply_id, description,
         json_extract_string(j, '$.grade') AS raw_grade,
         TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) AS size,
         nullif(json_extract_string(j, '$.size_uom'), 'null') AS size_uom
  FROM parsed WHERE status IN ('ok', 'empty')),
f AS (
  SELECT *, regexp_matches(description, {size}) AS hit,
         (size IS NULL OR size = 0) AS size_empty FROM r)
SELECT reply_id,
  CASE WHEN raw_grade IS NULL OR raw_grade IN ('', 'null') THEN CASE {grade} END ELSE raw_grade END AS grade,
  CASE WHEN size_empty AND hit THEN CAST(regexp_extract(description, {size}, 1) AS DOUBLE) ELSE size END
    AS size,
  CASE WHEN size_empty AND hit
       THEN coalesce(nullif(regexp_extract(description, {size}, 2), ''), regexp_extract(description, {size}, 3))
       ELSE size_uom END AS size_uom
FROM f
"""


# Reference SQL (DuckDB dialect) for the backfill of empty reply grades and sizes.
BACKFILL_ATTRIBUTES_SQL = _backfill_sql()


def hybrid_rows_sql(contexts: list[str], selection: str = "contains") -> str:
    """Reference SQL (DuckDB) CTEs ending in ``runrows``: hybrid-scored rows per context.

    ``selection`` picks each context's rows: ``contains`` (category contains the
    name, ignoring case), ``exact`` (category equals it, ignoring case) or
    ``all`` (every row).  Built from the same vocabulary CTEs and rule
    patterns as the other reference statements.
    """
    from catalog_enrich.functions.replies import _PARSED
    from catalog_enrich.operators.rules import (
        _BONE_SQL, _NW, _SIZE_SQL, _WORD_SQL, _WS, GRADE_WORDS, _sql_literal, _sql_whole,
    )
    from catalog_enrich.operators.scoring import VALID_UNITS
    from catalog_enrich.operators.taxonomy import CUT_TAXONOMY_SQL, GRADE_TAXONOMY_SQL

    ctx_rows = ", ".join("(" + _sql_literal(c) + ")" for c in contexts)
    cond = {"contains": "contains(lower(i.category_description), lower(x.context))",
            "exact": "lower(i.category_description) = lower(x.context)",
            "all": "true"}[selection]
    grade = " ".join(f"WHEN regexp_matches(d, {_sql_literal(_sql_whole([w]))}) THEN '{v}'"
                     for w, v in GRADE_WORDS)
    size = _sql_literal(_SIZE_SQL)
    brand = " ".join(
        f"WHEN contains(lower(d), '{kw}') THEN nullif(regexp_extract(d, "
        + _sql_literal(f"(?i){_WORD_SQL}*{kw}{_WORD_SQL}*(?:{_WS}+{_WORD_SQL}+)*") + ", 0), '')"
        for kw in ["certified", "angus", "creekstone", "wagyu"])
    units = ", ".join(f"'{u}'" for u in VALID_UNITS)
    nw = _NW
    return _PARSED + f"""
, cuts_all AS (SELECT primal, primal_ord, cut, cut_ord, synonyms FROM ({CUT_TAXONOMY_SQL})),
primals AS (SELECT primal, min(primal_ord) AS ord FROM cuts_all GROUP BY primal),
terms AS (SELECT primal, cut, cut_ord,
                 unnest(list_prepend(cut, list_filter(synonyms, lambda s: s <> ''))) AS term FROM cuts_all),
canon_cuts AS (SELECT DISTINCT primal, lower(cut) AS canon FROM cuts_all),
gterms AS (SELECT lower(term) AS term, arg_min(lower(grade), grade_ord) AS canon
           FROM (SELECT grade, grade_ord, unnest(list_prepend(grade, synonyms)) AS term
                 FROM ({GRADE_TAXONOMY_SQL}))
           GROUP BY lower(term)),
ctx AS (
  SELECT context, coalesce(
    (SELECT primal FROM primals p WHERE context = 'Beef ' || p.primal ORDER BY ord, primal LIMIT 1),
    CASE WHEN contains(lower(context), 'beef') OR contains(lower(context), 'steak') THEN
      (SELECT primal FROM primals p WHERE contains(lower(context), lower(p.primal))
       ORDER BY ord, primal LIMIT 1) END) AS primal
  FROM (VALUES {ctx_rows}) AS v(context)),
chosen AS (
  SELECT context, description,
         arg_max(status, (usable, requested_at, reply_id)) AS rstatus,
         arg_max(j, (usable, requested_at, reply_id)) AS j
  FROM (SELECT *, response IS NOT NULL AND status IN ('ok', 'empty') AS usable
        FROM parsed WHERE model = 'compact-chat-1')
  GROUP BY context, description),
req AS (
  SELECT i.source_filename, i.row_number, i.product_code, i.product_description,
         i.category_description, i.on_hand, i.unit_cost, x.context, x.primal, i.product_description AS d
  FROM inventory i JOIN ctx x ON {cond}),
joined AS (
  SELECT r.*, c.rstatus, c.j,
         r.d IS NULL OR coalesce(c.rstatus IN ('no_json', 'invalid_json', 'not_object'), false) AS failure,
         coalesce(c.rstatus = 'ok', false) AS ok_reply
  FROM req r LEFT JOIN chosen c ON c.context = r.context AND c.description = r.d),
vals AS (
  SELECT *,
    CASE WHEN failure THEN NULL WHEN ok_reply THEN nullif(json_extract_string(j, '$.subprimal'), 'null')
         ELSE (SELECT lower(t.cut) FROM terms t WHERE t.primal = joined.primal
               AND regexp_matches(joined.d, '(?i)(^|{nw})' || regexp_escape(t.term) || '($|{nw})')
               ORDER BY t.cut_ord, t.cut LIMIT 1) END AS sub,
    CASE WHEN failure THEN NULL WHEN ok_reply THEN nullif(json_extract_string(j, '$.grade'), 'null')
         ELSE CASE {grade} END END AS gr,
    CASE WHEN failure THEN NULL WHEN ok_reply THEN TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE)
         WHEN regexp_matches(d, {size}) THEN CAST(regexp_extract(d, {size}, 1) AS DOUBLE) END AS sz,
    CASE WHEN failure THEN NULL WHEN ok_reply THEN nullif(json_extract_string(j, '$.size_uom'), 'null')
         WHEN regexp_matches(d, {size}) THEN lower(coalesce(nullif(regexp_extract(d, {size}, 2), ''),
                                                            regexp_extract(d, {size}, 3))) END AS uom,
    CASE WHEN failure THEN NULL WHEN ok_reply THEN nullif(json_extract_string(j, '$.brand'), 'null')
         ELSE CASE {brand} END END AS br,
    CASE WHEN failure THEN false ELSE coalesce(regexp_matches(lower(d), {_BONE_SQL}), false) END AS bone_in
  FROM joined),
sc AS (
  SELECT v.*, cc.canon AS cut_canon, g.canon AS grade_canon,
         coalesce(v.sub <> '', false) AS cut_present, coalesce(v.gr <> '', false) AS grade_present,
         coalesce(v.uom <> '', false) AS unit_present, coalesce(v.sz <> 0, false) AS size_present
  FROM vals v LEFT JOIN canon_cuts cc ON cc.primal = v.primal AND cc.canon = lower(v.sub)
              LEFT JOIN gterms g ON g.term = lower(v.gr)),
pts AS (
  SELECT *, 50 + CASE WHEN cut_present AND cut_canon IS NOT NULL THEN 30 ELSE 0 END
            + CASE WHEN grade_present AND grade_canon IS NOT NULL THEN 10 ELSE 0 END
            + CASE WHEN unit_present AND uom IN ({units}) THEN 5 ELSE 0 END
            + CASE WHEN cut_present OR grade_present OR size_present THEN 5 ELSE 0 END AS points
  FROM sc),
scored AS (
  SELECT context AS category, source_filename, row_number, product_code, product_description,
    category_description,
    CASE WHEN failure THEN NULL WHEN cut_present AND cut_canon IS NOT NULL THEN cut_canon ELSE sub END
      AS subprimal,
    CASE WHEN failure THEN NULL WHEN grade_present AND grade_canon IS NOT NULL THEN grade_canon ELSE gr END
      AS grade,
    sz AS size, uom AS size_uom, br AS brand, bone_in,
    CASE WHEN failure THEN 0.0 ELSE least(points, 100) / 100.0 END AS confidence,
    CASE WHEN failure THEN true ELSE (cut_present AND cut_canon IS NULL)
         OR (grade_present AND grade_canon IS NULL) OR (unit_present AND uom NOT IN ({units}))
         OR points < 60 END AS needs_review,
    failure, points, on_hand, unit_cost, cut_present AND cut_canon IS NULL AS cut_invalid,
    grade_present AND grade_canon IS NULL AS grade_invalid,
    unit_present AND uom NOT IN ({units}) AS unit_invalid
  FROM pts),
runrows AS (
  SELECT *, CASE WHEN needs_review OR confidence < 0.5 THEN 'flagged' ELSE 'clean' END AS status
  FROM scored)
"""


_HYBRID_COLS = ("source_filename, row_number, subprimal, grade, size, size_uom, brand, bone_in, "
                "confidence, needs_review")

# Reference SQL (DuckDB dialect) for hybrid extraction and the batch of one category.
EXTRACT_HYBRID_SQL = hybrid_rows_sql(["Beef Chuck"], "all") + f"SELECT {_HYBRID_COLS} FROM runrows"
PROCESS_CATEGORY_BATCH_SQL = (hybrid_rows_sql(["Beef Chuck"], "exact")
                              + f"SELECT {_HYBRID_COLS} FROM runrows")
QUALITY_SPLIT_SQL = (hybrid_rows_sql(["Beef Chuck"], "all")
                     + "SELECT source_filename, row_number, confidence, needs_review, status FROM runrows")


def _dynamic_sql(mode: str) -> str:
    """Reference SQL (DuckDB) for the per-primal extraction (``dynamic``) or per category (``categories``)."""
    from catalog_enrich.functions.replies import _PARSED
    from catalog_enrich.operators.rules import _NW, _WS, _sql_literal, _sql_whole
    from catalog_enrich.operators.scoring import VALID_UNITS
    from catalog_enrich.operators.taxonomy import CUT_TAXONOMY_SQL, GRADE_TAXONOMY_SQL

    grade_fill = " ".join(
        f"WHEN regexp_matches(lower(d), {_sql_literal(_sql_whole([w], True).replace('(?i)', ''))}) "
        f"THEN '{v}'" for w, v in BACKFILL_GRADES)
    size = _sql_literal(r"([0-9]+(?:\.[0-9]+)?)" + _WS + r"*(?:(#)|(oz|lb|kg|g)(?:$|" + _NW + "))")
    units = ", ".join(f"'{u}'" for u in VALID_UNITS)
    if mode == "dynamic":
        rows = """
rows_ AS (
  SELECT i.product_description AS d, i.category_description AS category,
    coalesce(
      (SELECT primal FROM primals p WHERE i.category_description = 'Beef ' || p.primal
       ORDER BY ord, primal LIMIT 1),
      CASE WHEN contains(lower(i.category_description), 'beef')
                OR contains(lower(i.category_description), 'steak') THEN
        (SELECT primal FROM primals p WHERE contains(lower(i.category_description), lower(p.primal))
         ORDER BY ord, primal LIMIT 1) END,
      (SELECT primal FROM primals p WHERE contains(lower(i.product_description), lower(p.primal))
       ORDER BY ord, primal LIMIT 1),
      'Generic') AS primal
  FROM inventory i WHERE i.product_description IS NOT NULL)"""
    else:
        rows = r"""
rows_ AS (
  SELECT 'Beef ' || p.primal AS category, i.source_filename, i.row_number, i.product_code,
         i.product_description AS d, p.primal
  FROM inventory i JOIN primals p
    ON lower(regexp_replace(i.category_description, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'))
       = lower('Beef ' || p.primal)
  WHERE i.product_description IS NOT NULL)"""
    env = _PARSED + f"""
, cuts_all AS (SELECT primal, primal_ord, cut, cut_ord FROM ({CUT_TAXONOMY_SQL})),
primals AS (SELECT primal, min(primal_ord) AS ord FROM cuts_all GROUP BY primal),
canon_cuts AS (SELECT DISTINCT primal, lower(cut) AS canon FROM cuts_all),
gterms AS (SELECT lower(term) AS term, arg_min(lower(grade), grade_ord) AS canon
           FROM (SELECT grade, grade_ord, unnest(list_prepend(grade, synonyms)) AS term
                 FROM ({GRADE_TAXONOMY_SQL}))
           GROUP BY lower(term)),
chosen AS (
  SELECT context, description,
         arg_max(status, (usable, requested_at, reply_id)) AS rstatus,
         arg_max(j, (usable, requested_at, reply_id)) AS j,
         arg_max(error, (usable, requested_at, reply_id)) AS rerror
  FROM (SELECT *, response IS NOT NULL AND status IN ('ok', 'empty') AS usable
        FROM parsed WHERE model = 'large-chat-2')
  GROUP BY context, description),
{rows},
env AS (
  SELECT r.*, c.rstatus, c.rerror,
    coalesce(c.rstatus IN ('ok', 'empty'), false) AS success,
    CASE WHEN c.rstatus = 'ok' THEN c.j END AS j,
    CASE WHEN c.rstatus IN ('ok', 'empty') THEN json_extract_string(c.j, '$.grade') END AS raw_grade,
    CASE WHEN c.rstatus IN ('ok', 'empty') THEN TRY_CAST(json_extract_string(c.j, '$.size') AS DOUBLE) END
      AS raw_size
  FROM rows_ r LEFT JOIN chosen c ON c.context = r.primal AND c.description = r.d),
payload AS (
  SELECT *,
    CASE WHEN success THEN nullif(json_extract_string(j, '$.species'), 'null') END AS species,
    CASE WHEN success THEN nullif(json_extract_string(j, '$.subprimal'), 'null') END AS subprimal,
    CASE WHEN success THEN CASE WHEN raw_grade IS NULL OR raw_grade IN ('', 'null')
                                THEN CASE {grade_fill} END ELSE raw_grade END END AS grade,
    success AND (raw_size IS NULL OR raw_size = 0) AND regexp_matches(d, {size}) AS size_hit,
    CASE WHEN success THEN nullif(json_extract_string(j, '$.brand'), 'null') END AS brand,
    CASE WHEN success THEN nullif(json_extract_string(j, '$.size_uom'), 'null') END AS uom0
  FROM env),
filled AS (
  SELECT *,
    CASE WHEN size_hit THEN CAST(regexp_extract(d, {size}, 1) AS DOUBLE)
         WHEN success THEN raw_size END AS size,
    CASE WHEN size_hit THEN coalesce(nullif(regexp_extract(d, {size}, 2), ''), regexp_extract(d, {size}, 3))
         ELSE uom0 END AS size_uom,
    CASE WHEN success THEN NULL
         WHEN rstatus = 'failed' THEN coalesce(rerror, 'Request failed')
         WHEN rstatus = 'invalid_json' THEN 'JSON parse error: reply holds no valid JSON object'
         WHEN rstatus = 'not_object' THEN 'JSON parse error: reply is not a JSON object'
         ELSE 'No JSON found in response' END AS error
  FROM payload)
"""
    if mode == "dynamic":
        return env + """
SELECT d AS description, category, primal, species, subprimal, grade, size, size_uom, brand, success, error
FROM filled
"""
    return env + f"""
, sc AS (
  SELECT f.*, cc.canon AS cut_canon, g.canon AS grade_canon,
         coalesce(f.subprimal <> '', false) AS cut_present, coalesce(f.grade <> '', false) AS grade_present,
         coalesce(f.size_uom <> '', false) AS unit_present, coalesce(f.size <> 0, false) AS size_present
  FROM filled f LEFT JOIN canon_cuts cc ON cc.primal = f.primal AND cc.canon = lower(f.subprimal)
                LEFT JOIN gterms g ON g.term = lower(f.grade)),
pts AS (
  SELECT *, 50 + CASE WHEN cut_present AND cut_canon IS NOT NULL THEN 30 ELSE 0 END
            + CASE WHEN grade_present AND grade_canon IS NOT NULL THEN 10 ELSE 0 END
            + CASE WHEN unit_present AND size_uom IN ({units}) THEN 5 ELSE 0 END
            + CASE WHEN cut_present OR grade_present OR size_present THEN 5 ELSE 0 END AS points
  FROM sc)
SELECT category, source_filename, row_number, product_code,
  CASE WHEN success THEN species END AS species, primal,
  CASE WHEN NOT success THEN NULL WHEN cut_present AND cut_canon IS NOT NULL THEN cut_canon
       ELSE subprimal END AS subprimal,
  CASE WHEN NOT success THEN NULL WHEN grade_present AND grade_canon IS NOT NULL THEN grade_canon
       ELSE grade END AS grade,
  CASE WHEN success THEN size END AS size, CASE WHEN success THEN size_uom END AS size_uom,
  CASE WHEN success THEN brand END AS brand,
  CASE WHEN success THEN least(points, 100) / 100.0 ELSE 0.0 END AS confidence,
  CASE WHEN success THEN (cut_present AND cut_canon IS NULL) OR (grade_present AND grade_canon IS NULL)
            OR (unit_present AND size_uom NOT IN ({units})) OR points < 60 ELSE true END AS needs_review
FROM pts
"""


# Reference SQL (DuckDB dialect) for the per-primal and per-category extraction.
EXTRACT_DYNAMIC_SQL = _dynamic_sql("dynamic")
EXTRACT_CATEGORIES_SQL = _dynamic_sql("categories")
