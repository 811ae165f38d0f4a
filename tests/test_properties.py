"""Property tests: random inputs built here must round-trip through the splitting and trimming code."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_enrich.functions.text import trim_ws
from catalog_enrich.sources.feeds import split_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\tx1é')), max_size=6)


def _encode(fields: list[str], sep: str) -> str:
    buf = io.StringIO()
    csv.writer(buf, delimiter=sep, quotechar='"', doublequote=True, quoting=csv.QUOTE_MINIMAL,
               lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=20, max_size=60))
def test_split_fields_round_trip(spark, lines):
    rows_ = []
    for i, fields in enumerate(lines):
        for ext, sep in (("csv", ","), ("tsv", "\t")):
            rows_.append((i, ext, _encode(fields, sep)))
    df = spark.createDataFrame(rows_, "i int, ext string, text string")
    got = df.select("i", "ext", split_fields(F.col("text"), F.col("ext"), False).alias("f")).collect()
    for r in got:
        expected = lines[r.i]
        if len(expected) == 1 and expected[0] == "":
            continue  # an empty line carries no fields to compare
        assert list(r.f) == expected, (r.ext, expected)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list(" \t \nab")), max_size=8), min_size=10, max_size=40))
def test_trim_matches_python_strip_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(trim_ws(trim_ws(F.col("v"))).alias("t")).collect()]
    assert got == [v.strip() for v in values]


PIECES = ["beef", "chuck", "roll", "Prime", "CHOICE", "angus", "Creekstone", "certified", "wagyu",
          "bone", "in", "Bone-In", "boneIn", "loin", "t-bone", "spare", "ribs", "leg", "10", "2.5",
          "oz", "LB", "#", "kg", "g", "lbs", "é", "_", "-", "/", ",", "(", ")", " ", "  ", "\t", "\u00a0", "\u2009",
          "no", "grade", "select", "utility", "rack", "lamb", "pork", "Flat Iron", "shoulder clod"]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), min_size=1, max_size=8), min_size=30, max_size=60))
def test_text_rules_agree_with_plain_python(spark, parts):
    import brute
    from catalog_enrich.operators import rules

    texts = ["".join(p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    d = F.col("d")
    size, uom = rules.size_rule_exprs(d)
    got = df.select("d", rules.category_expr(d).alias("c"), rules.grade_rule_expr(d).alias("g"),
                    size.alias("s"), uom.alias("u"), rules.bone_in_expr(d).alias("b"),
                    rules.brand_rule_expr(d).alias("br")).collect()
    for r in got:
        assert r.c == brute.categorize(None, r.d), r.d
        assert r.g == brute.grade(r.d), r.d
        assert (r.s, r.u) == brute.size(r.d), r.d
        assert r.b == brute.bone_in(r.d), r.d
        assert r.br == brute.brand(r.d), r.d
