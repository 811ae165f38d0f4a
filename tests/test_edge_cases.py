"""Hand-worked edge cases on small inputs built here (all values are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from brute import rows
from catalog_enrich.functions.replies import parse_responses
from catalog_enrich.operators import quality, rules
from catalog_enrich.operators.cleaning import clean_inventory
from catalog_enrich.operators.extraction import backfill_columns
from catalog_enrich.operators.scoring import score_columns
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.sources import feeds

# A small workbook: two cut sheets, a rib sheet, a non-beef sheet, a repeated cut,
# a null synonym cell and a grade sheet.
TAXONOMY = [
    ("Beef Chuck", 0, 0, "Chuck Roll", "CR, Chuck Rst"),
    ("Beef Chuck", 0, 1, "Chuck Blade", "CB, Blade"),
    ("Beef Chuck", 0, 2, "Chuck Blade", "Blade Meat"),
    ("Beef Loin", 1, 0, "Strip Loin", "SL, NY Strip"),
    ("Beef Loin", 1, 1, "Tenderloin", "Filet, Filet Mignon"),
    ("Beef Rib", 2, 0, "Ribeye", None),
    ("Pork Cuts", 3, 0, "Pork Belly", "Belly"),
    ("Grades", 4, 0, "Prime", "PR, P"),
    ("Grades", 4, 1, "Choice", "CH, C, AAA"),
    ("Grades", 4, 2, "Select", "SL, S"),
]


def _vocab(spark):
    df = spark.createDataFrame(TAXONOMY, "sheet string, sheet_ord int, row int, name string, synonyms string")
    return Vocabulary.from_taxonomy(df)


def test_vocabulary_first_position_last_synonyms(spark):
    v = _vocab(spark)
    assert v.primals == ["Chuck", "Loin", "Rib"]
    blade = [c for c in v.cuts["Chuck"] if c.name == "Chuck Blade"][0]
    assert blade.ord == 1 and blade.synonyms == ("Blade Meat",)
    assert v.cuts["Rib"][0].synonyms == ()


def test_routing_and_primal_inference(spark):
    v = _vocab(spark)
    df = spark.createDataFrame([("Beef Loin", "Sirloin Tip"), ("Rib Steaks", "Rib and Chuck Mix"),
                                ("Pork Loin", "Oxtail"), ("BEEF CHUCK", None)], "c string, d string")
    got = df.select(v.route_expr(F.col("c")).alias("r"), v.infer_primal_expr(F.col("d")).alias("i")).collect()
    assert [r.r for r in got] == ["Loin", "Rib", None, "Chuck"]
    assert [r.i for r in got][:3] == ["Loin", "Chuck", "Generic"]
    assert v.route_value("BEEF CHUCK") == "Chuck" and v.route_value("Pork Loin") is None


def test_score_examples(spark):
    v = _vocab(spark)
    df = spark.createDataFrame([("Chuck Roll", "AAA", 9.0, "pounds"), ("scotty", None, None, None),
                                ("chuck roll", "choice", 10.0, "#"), (None, None, 0.0, "oz"),
                                (None, None, None, None)],
                               "s string, g string, z double, u string")
    sc = score_columns(v, "Chuck", F.col("s"), F.col("g"), F.col("z"), F.col("u"))
    picked = df.select(sc["subprimal"], sc["grade"], sc["confidence"], sc["needs_review"])
    got = [tuple(r) for r in picked.collect()]
    assert got == [("chuck roll", "choice", 0.95, True), ("scotty", None, 0.55, True),
                   ("chuck roll", "choice", 1.0, False), (None, None, 0.55, True), (None, None, 0.5, True)]


def test_backfill_and_two_objects(spark):
    df = spark.createDataFrame([(1, "Roll Select 8OZ", '{"grade": "null", "size": null}'),
                                (2, "Roll 8oz Prime", '{"grade": "", "size": 0}'),
                                (3, "x", '{"a":1} x {"a":2}')],
                               "reply_id bigint, description string, response string")
    from catalog_enrich.functions.replies import with_parsed_reply
    parsed = with_parsed_reply(df)
    filled = backfill_columns(F.col("description"), F.col("raw_grade"), F.col("grade"), F.col("raw_size"),
                       F.col("size"), F.col("size_uom"))
    got = {r.reply_id: r for r in parsed.select("reply_id", "status", filled["grade"].alias("g"),
                                                filled["size"].alias("z"), filled["size_uom"].alias("u")).collect()}
    assert (got[1].g, got[1].z, got[1].u) == ("Select", None, None)
    assert (got[2].g, got[2].z, got[2].u) == ("Prime", 8.0, "oz")
    assert got[3].status == "invalid_json"
    assert rows(parse_responses(df.select("reply_id", "response")).where("reply_id = 3"))[0]["subprimal"] is None


def test_categories_and_trimming(spark):
    df = spark.createDataFrame([("a", 0, "Beef Loin Strip", None), ("a", 1, "Tenderloin", None),
                                ("a", 2, None, None), ("a", 3, "Chuck Roll", "   "),
                                ("a", 4, " Flat Iron\t", None)],
                               "source_filename string, row_number long, product_description string, "
                               "category_description string")
    got = [r.category_description for r in clean_inventory(df).orderBy("row_number").collect()]
    assert got == ["Lamb", "Pork", "Uncategorized", "", "Beef Chuck"]
    first = [r.category_description for r in rules.categorize(df, "first").orderBy("row_number").collect()]
    assert first[0] == "Beef Loin"


def test_bad_lines_are_quarantined_short_lines_padded(spark):
    files = spark.createDataFrame([(1, "a.csv", "csv")], "file_id bigint, file_name string, extension string")
    lines = spark.createDataFrame([(1, 1, b"x,y"), (1, 2, b"1,a"), (1, 3, b"2"), (1, 4, b"3,c,extra"),
                                   (1, 5, b""), (1, 6, b'"4,q",""""')],
                                  "file_id bigint, line_no bigint, line_bytes binary")
    cells = {(r["row_number"], r["column"]): r["value"] for r in rows(feeds.scan_text(files, lines, "csv"))}
    assert cells == {(0, "x"): "1", (0, "y"): "a", (1, "x"): "2", (1, "y"): None,
                     (2, "x"): "4,q", (2, "y"): '"'}
    bad = rows(feeds.scan_bad_lines(files, lines))
    assert [(r["line_no"], r["field_count"], r["header_count"]) for r in bad] == [(4, 3, 2)]


def test_rare_value_boundary(spark):
    data = [("f", i, "common", None) for i in range(99)] + [("f", 99, "once", None)]
    df = spark.createDataFrame(data, "source_filename string, row_number long, category_description string, "
                                     "location string")
    assert quality.rare_values(df, ["category_description"]).count() == 0
    more = spark.createDataFrame([("f", 100, "common", None)], df.schema)
    rare = quality.rare_values(df.unionByName(more), ["category_description"])
    assert [r.value for r in rare.collect()] == ["once"]


def test_latin1_file_is_decoded_whole(spark):
    files = spark.createDataFrame([(1, "b.tsv", "tsv")], "file_id bigint, file_name string, extension string")
    lines = spark.createDataFrame([(1, 1, b"Description\tCode"), (1, 2, "Boné In\t1".encode("latin-1")),
                                   (1, 3, b"Plain\t2")], "file_id bigint, line_no bigint, line_bytes binary")
    got = {r["line_no"]: (r["encoding"], r["text"]) for r in rows(feeds.scan_encoding_fallback(files, lines))}
    assert got[2] == ("latin-1", "Boné In\t1") and got[3][0] == "latin-1"


def test_category_filters(spark):
    from catalog_enrich.operators.cleaning import filter_category_contains, filter_category_exact
    df = spark.createDataFrame([(c,) for c in ["Beef Chuck", "Frozen Beef Chuck", "Beef Chucks", "Beef  Chuck",
                                               "beef chuck-eye", "Beef Chuck ", None, "Beef.Chuck"]],
                               "category_description string")

    def cats(d):
        return sorted(r.category_description for r in d.collect())

    assert cats(filter_category_exact(df)) == ["Beef Chuck"]
    assert cats(filter_category_contains(df)) == sorted(
        ["Beef Chuck", "Frozen Beef Chuck", "Beef Chucks", "beef chuck-eye", "Beef Chuck "])
    assert cats(filter_category_contains(df, whole_word=True)) == sorted(
        ["Beef Chuck", "Frozen Beef Chuck", "beef chuck-eye", "Beef Chuck "])
    # '.' is literal text, not a wildcard: only the category holding "f.c" itself matches.
    assert cats(filter_category_contains(df, "f.c")) == ["Beef.Chuck"]


# Descriptions made up for the test, with the attributes and scores worked out by
# hand for the built-in profile.
PROFILE_CASES = [
    ("Flat Iron Prime 8oz", "flat iron", "prime", 8.0, "oz", None, False, 1.0, False),
    ("Chuck Roll 10# Choice", "chuck roll", "choice", 10.0, "#", None, False, 1.0, False),
    ("Clod Heart (Ch)", "clod", None, None, None, None, False, 0.85, False),
    ("Bone-In Arm Roast 2/5kg", "bone in arm", None, 5.0, "kg", None, True, 0.9, False),
    ("Top Blade Creekstone Angus 8oz", "top blade", "creekstone angus", 8.0, "oz", "Angus 8oz", False, 1.0,
     False),
    ("Brisket No Roll", "chuck roll", None, None, None, None, False, 0.85, False),
    ("Stew Wagyu", None, "wagyu", None, None, "Wagyu", False, 0.65, False),
    ("Stew 1.5 LB", None, None, 1.5, "lb", None, False, 0.6, False),
    ("Stew 0oz", None, None, 0.0, "oz", None, False, 0.55, True),
    ("Stew 5 lbs", None, None, None, None, None, False, 0.5, True),
]


def test_built_in_profile_rules_and_scores(spark):
    from catalog_enrich.operators.extraction import rule_scored
    from catalog_enrich.operators.profiles import default_taxonomy_rows

    vocab = Vocabulary.from_taxonomy(default_taxonomy_rows(spark))
    df = spark.createDataFrame([(c[0],) for c in PROFILE_CASES], "product_description string")
    got = {r.product_description: r for r in rule_scored(df, vocab, "Chuck").collect()}
    for desc, sub, grade, size, unit, brand, bone, conf, review in PROFILE_CASES:
        r = got[desc]
        assert (r.subprimal, r.grade, r.size, r.size_uom, r.brand, r.bone_in, r.confidence, r.needs_review) == (
            sub, grade, size, unit, brand, bone, conf, review), desc
    sc = score_columns(vocab, "Chuck", F.col("s"), F.col("g"), F.col("z"), F.col("u"))
    pairs = spark.createDataFrame([("Chuck Roll", "AAA", 9.0, "pounds"), ("scotty", None, None, None)],
                                  "s string, g string, z double, u string")
    got = [tuple(r) for r in pairs.select(sc["subprimal"], sc["grade"], sc["confidence"],
                                          sc["needs_review"]).collect()]
    assert got == [("chuck roll", "choice", 0.95, True), ("scotty", None, 0.55, True)]


def test_broken_rule_is_reported_and_others_still_run(spark):
    df = spark.createDataFrame([("f", 0, None, "1234"), ("f", 1, "Chuck", "12345678")],
                               "source_filename string, row_number long, product_description string, "
                               "product_code string")
    rules_ = {"description_present": lambda d: d["product_description"].isNotNull(),
              "needs_missing_column": lambda d: d["no_such_column"] > 0,
              "code_digits": lambda d: d["product_code"].rlike(r"^[0-9]{8}$")}
    got = sorted((r.rule, r.row_number) for r in quality.rule_violations(df, rules_).collect())
    assert got == [("code_digits", 0), ("description_present", 0), ("needs_missing_column_error", None)]


def test_fewshot_user_prompts(spark):
    from catalog_enrich.operators.prompts import build_fewshot_prompts, build_fewshot_user_prompts
    tax = spark.createDataFrame(TAXONOMY, "sheet string, sheet_ord int, row int, name string, synonyms string")
    fewshot = build_fewshot_prompts(tax)
    requests = spark.createDataFrame([("Chuck", "CR 18# CH"), ("Rib", "Ribeye Lip On")],
                                     "primal string, description string")
    got = {r.primal: r for r in build_fewshot_user_prompts(requests, fewshot).collect()}
    assert got["Chuck"].user_prompt.count('"subprimal"') == 2
    assert "Chuck Roll" in got["Chuck"].user_prompt and got["Chuck"].user_prompt.endswith("CR 18# CH")
    assert got["Rib"].user_prompt.count('"subprimal"') == 1
