"""Data-quality checks over the staged inventory, as long findings tables.

Each check yields one row per finding (row and column or rule), never a list
of row indexes, so results of any size stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isnan

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegerType, LongType, StringType

from catalog_enrich.functions.text import trim_ws

LINEAGE = ["source_filename", "row_number"]

# Required columns and the value type expected of each.
EXPECTED_TYPES: list[tuple[str, str]] = [
    ("product_code", "int"), ("product_description", "str"), ("category_description", "str"),
    ("on_hand", "float"), ("unit_cost", "float"), ("supplier_id", "str"),
]


def _unpivot(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    return df.select(*LINEAGE, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns])).alias("_kv")).select(*LINEAGE, "_kv.column_name", "_kv.value")


def zscore_outliers(df: DataFrame, columns: list[str] | None = None,
                    threshold: float = 3.0) -> DataFrame:
    """Rows whose value lies more than ``threshold`` sample deviations from the column mean.

    NaN counts as null.  Column statistics are one grouped aggregate (a row per
    column) joined back on the column name; constant columns are skipped.
    """
    columns = columns or [f.name for f in df.schema.fields
                          if isinstance(f.dataType, (DoubleType, FloatType, IntegerType, LongType))
                          and f.name not in LINEAGE]
    long = _unpivot(df, columns, "double").withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    stats = (long.groupBy("column_name")
             .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
             .filter(F.col("sd").isNotNull() & (F.col("sd") > 0) & ~F.isnan("sd")))
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    return (long.where(F.col("value").isNotNull())
            .join(F.broadcast(stats), "column_name")
            .withColumn("zscore", z)
            .filter(F.abs("zscore") > F.lit(threshold))
            .select(*LINEAGE, "column_name", "value", "zscore"))


def rare_values(df: DataFrame, columns: list[str] | None = None, share: float = 0.01) -> DataFrame:
    """Rows holding a value seen in strictly fewer than ``share`` of the column's non-null rows."""
    columns = columns or [f.name for f in df.schema.fields
                          if isinstance(f.dataType, StringType) and f.name not in LINEAGE]
    long = _unpivot(df, columns, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    # At most 1 / share values of a column are frequent, so these can go to all tasks whatever the table's size.
    frequent = (counts.join(F.broadcast(totals), "column_name")
                .filter(F.col("n") >= F.lit(share) * F.col("total"))
                .select("column_name", "value"))
    return long.join(F.broadcast(frequent), ["column_name", "value"], "left_anti").select(
        *LINEAGE, "column_name", "value")


def default_rules() -> dict[str, Callable[[DataFrame], Column]]:
    """The inventory's consistency rules: name -> builder of a boolean column (true = passes)."""
    return {
        "description_present": lambda d: d["product_description"].isNotNull()
        & (trim_ws(d["product_description"]) != F.lit("")),
        "code_digits": lambda d: d["product_code"].rlike(r"^[0-9]{8}\z"),
        "on_hand_nonneg": lambda d: d["on_hand"] >= F.lit(0.0),
        "cost_positive": lambda d: (d["unit_cost"] > F.lit(0.0)) & ~F.isnan(d["unit_cost"]),
    }


#: The column each default rule checks, whose value a finding reports.
RULE_COLUMNS = {"description_present": "product_description", "code_digits": "product_code",
                "on_hand_nonneg": "on_hand", "cost_positive": "unit_cost"}


def _failing_rules(df: DataFrame, rules: dict[str, Callable[[DataFrame], Column]]) -> set[str]:
    """Rules that cannot be built, analysed or computed over the table.

    All rules are tried in one aggregate; only if that fails each is tried alone.
    """
    def fails(names: list[str]) -> bool:
        try:
            df.agg(*[F.count_if(rules[name](df)) for name in names]).collect()
        except Exception:
            return True
        return False

    names = list(rules)
    return {name for name in names if fails([name])} if names and fails(names) else set()


def rule_violations(df: DataFrame, rules: dict[str, Callable[[DataFrame], Column]] | None = None,
                    with_values: bool = False) -> DataFrame:
    """One row per row and failed rule; a rule that cannot be evaluated gives ``<name>_error``.

    With ``with_values`` a ``value`` column holds the checked column's value as
    text (for rules named in :data:`RULE_COLUMNS`).
    """
    spark = df.sparkSession
    rules = rules if rules is not None else default_rules()
    failed, errors = [], []
    broken = _failing_rules(df, rules)
    for name, build in rules.items():
        if name in broken:
            errors.append(name + "_error")
        else:
            cond = build(df)
            col = RULE_COLUMNS.get(name)
            value = (F.col(col).cast("string") if col in df.columns else F.lit(None).cast("string"))
            failed.append(F.when(~F.coalesce(cond, F.lit(False)),
                                 F.struct(F.lit(name).alias("rule"), value.alias("value"))))
    ddl = "rule string, source_filename string, row_number bigint" + (", value string" if with_values else "")
    parts = []
    if failed:
        hits = df.select(*LINEAGE, F.explode(F.array_compact(F.array(*failed))).alias("_f"))
        cols = ["_f.rule", *LINEAGE] + (["_f.value"] if with_values else [])
        parts.append(hits.select(*cols))
    if errors:
        parts.append(spark.createDataFrame([(e, None, None) + ((None,) if with_values else ())
                                            for e in errors], ddl))
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _offending(c: Column, t, kind: str) -> Column:
    """True for a non-null value that does not fit the expected kind."""
    if kind == "int":
        if isinstance(t, (IntegerType, LongType)):
            return F.lit(False)
        return ~c.rlike(r"^-?[0-9]+\z") if isinstance(t, StringType) else F.lit(True)
    if kind == "float":
        return F.lit(not isinstance(t, (DoubleType, FloatType)))
    if kind == "bool":
        return F.lit(not isinstance(t, BooleanType))
    return F.lit(not isinstance(t, StringType))


def schema_check(df: DataFrame, expected: list[tuple[str, str]] = EXPECTED_TYPES) -> DataFrame:
    """Per expected column: present or missing, and how many values do not fit the type.

    Present columns are checked in a single aggregate over the table.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for name, kind in expected:
        if name in types:
            bad = F.count_if(F.col(name).isNotNull() & _offending(F.col(name), types[name], kind))
            offending = bad.cast("long")
        else:
            offending = F.lit(None).cast("long")
        entries.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("expected"),
                                F.lit(name in types).alias("present"), offending.alias("offending")))
    rows = df.agg(F.array(*entries).alias("_r")).select(F.explode("_r").alias("_r")).select("_r.*")
    finding = (F.when(~F.col("present"), F.lit("missing"))
               .when(F.col("offending") > 0, F.lit("mismatch")).otherwise(F.lit("ok")))
    return rows.select("column_name", "expected", finding.alias("finding"), "offending")


def _profile(df: DataFrame, numbers: list[str], texts: list[str], share: float) -> list[Row]:
    """Facts about whole columns from one read: ``check, subject, value, n, mean, sd``.

    Per numeric column its mean and deviation, per text column the values in at
    least ``share`` of its rows (so at most ``1 / share`` of them), and per
    expected column how many values do not fit.
    """
    def entry(check: str, subject: str, value: Column | None = None, number: Column | None = None) -> Column:
        return F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                        (F.lit(None) if value is None else value).cast("string").alias("value"),
                        (F.lit(None) if number is None else number).cast("double").alias("number"))

    types = {f.name: f.dataType for f in df.schema.fields}
    entries = [F.when(~F.isnan(F.col(c).cast("double")), entry("outlier", c, number=F.col(c))) for c in numbers]
    entries += [F.when(F.col(c).isNotNull(), entry("rare", c, F.col(c))) for c in texts]
    entries += [F.when(F.col(c).isNotNull() & _offending(F.col(c), types[c], kind), entry("schema", c))
                for c, kind in EXPECTED_TYPES if c in types]
    counts = (df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
              .groupBy("check", "subject", "value")
              .agg(F.count("*").alias("n"), F.avg("number").alias("mean"), F.stddev_samp("number").alias("sd")))
    totals = counts.groupBy("check", "subject").agg(F.sum("n").alias("total"))
    return counts.join(F.broadcast(totals), ["check", "subject"]).filter(
        (F.col("check") != "rare") | (F.col("n") >= F.lit(share) * F.col("total"))).collect()


def data_quality_report(df: DataFrame, threshold: float = 3.0, share: float = 0.01) -> DataFrame:
    """Schema, outlier, rare-value and rule findings in one long table: ``check, subject, ..., detail``.

    The findings are those of :func:`schema_check`, :func:`zscore_outliers`,
    :func:`rare_values` and :func:`rule_violations`, from two reads of the table:
    one for facts about whole columns, one without a shuffle for the rows.
    """
    numbers, texts = ["on_hand", "unit_cost"], ["category_description", "location"]
    facts = _profile(df, numbers, texts, share)
    spread = {r.subject: r for r in facts if r.check == "outlier" and r.sd and not isnan(r.sd)}
    frequent = {c: [r.value for r in facts if r.check == "rare" and r.subject == c] for c in texts}
    offending = {r.subject: r.n for r in facts if r.check == "schema"}

    def finding(check: str, subject: str, column: str) -> Column:
        return F.struct(F.lit(check).alias("check"), F.lit(subject).alias("subject"), F.col(column).cast("string").alias("detail"))

    found = [F.when(~F.isnan(c) & (F.abs((F.col(c) - F.lit(r.mean)) / F.lit(r.sd)) > threshold), finding("outlier", c, c))
             for c, r in spread.items()]
    found += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(values), finding("rare", c, c)) for c, values in frequent.items()]
    found += [F.when(~F.coalesce(passes(df), F.lit(False)), finding("rule", name, RULE_COLUMNS[name]))
              for name, passes in default_rules().items()]
    rows = df.select(*LINEAGE, F.explode(F.array_compact(F.array(*found))).alias("f")).select(
        "f.check", "f.subject", *LINEAGE, "f.detail")
    schema = [("schema", c, None, None, "missing" if c not in df.columns else "mismatch" if offending.get(c) else "ok")
              for c, _ in EXPECTED_TYPES]
    return rows.unionByName(df.sparkSession.createDataFrame(schema, rows.schema))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the quality checks return; the test suite compares the jobs with it.
ZSCORE_OUTLIERS_SQL = """
WITH v AS (
  SELECT source_filename, row_number, 'on_hand' AS column_name,
         CASE WHEN isnan(on_hand) THEN NULL ELSE on_hand END AS value FROM inventory
  UNION ALL
  SELECT source_filename, row_number, 'unit_cost',
         CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END FROM inventory),
s AS (SELECT column_name, avg(value) AS m, stddev_samp(value) AS sd FROM v GROUP BY column_name)
SELECT v.source_filename, v.row_number, v.column_name, v.value, (v.value - s.m) / s.sd AS zscore
FROM v JOIN s ON v.column_name = s.column_name
WHERE v.value IS NOT NULL AND s.sd > 0 AND abs(v.value - s.m) / s.sd > 3.0
"""

RARE_VALUES_SQL = """
WITH v AS (
  SELECT source_filename, row_number, 'category_description' AS column_name,
         category_description AS value FROM inventory
  UNION ALL
  SELECT source_filename, row_number, 'location', location FROM inventory),
c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT column_name, sum(n) AS total FROM c GROUP BY column_name)
SELECT v.source_filename, v.row_number, v.column_name, v.value
FROM v JOIN c ON v.column_name = c.column_name AND v.value = c.value
JOIN t ON c.column_name = t.column_name
WHERE c.n < 0.01 * t.total
"""

RULE_VIOLATIONS_SQL = """
SELECT 'description_present' AS rule, source_filename, row_number FROM inventory
WHERE NOT coalesce(product_description IS NOT NULL
      AND regexp_replace(product_description, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') <> '', false)
UNION ALL
SELECT 'code_digits', source_filename, row_number FROM inventory
WHERE NOT coalesce(regexp_full_match(product_code, '[0-9]{8}'), false)
UNION ALL
SELECT 'on_hand_nonneg', source_filename, row_number FROM inventory
WHERE NOT coalesce(on_hand >= 0, false)
UNION ALL
SELECT 'cost_positive', source_filename, row_number FROM inventory
WHERE NOT coalesce(unit_cost > 0 AND NOT isnan(unit_cost), false)
"""

SCHEMA_CHECK_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE product_code IS NOT NULL
                          AND NOT regexp_full_match(product_code, '-?[0-9]+')) AS bad_code
  FROM inventory)
SELECT 'product_code' AS column_name, 'int' AS expected,
       CASE WHEN bad_code > 0 THEN 'mismatch' ELSE 'ok' END AS finding, bad_code AS offending FROM c
UNION ALL SELECT 'product_description', 'str', 'ok', 0
UNION ALL SELECT 'category_description', 'str', 'ok', 0
UNION ALL SELECT 'on_hand', 'float', 'ok', 0
UNION ALL SELECT 'unit_cost', 'float', 'ok', 0
UNION ALL SELECT 'supplier_id', 'str', 'missing', CAST(NULL AS BIGINT)
"""
