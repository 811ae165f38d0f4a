"""Ready-to-run jobs: each reads the catalog tables under ``base_dir`` and returns a DataFrame.

Every job takes ``(spark, base_dir)`` and runs one operator of the library with
its default profile over the whole tables.  Jobs that write files put them in a
fresh folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_enrich.functions import replies as reply_fn
from catalog_enrich.operators import cache as cache_ops
from catalog_enrich.operators import (category_model, cleaning, consolidation, extraction, prompts, quality, reports,
                                      rules, suppliers, taxonomy)
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.plans import ingest as ingest_plan
from catalog_enrich.plans import run as run_plan
from catalog_enrich.session import new_run_dir
from catalog_enrich.sinks import writers
from catalog_enrich.sources import feeds, raw_feeds, workbooks
from catalog_enrich.sources.tables import read_table

DEFAULT_CATEGORY = "Beef Chuck"
REPORT_CATEGORIES = ["Beef Chuck", "Beef Loin", "Beef Rib"]
INVENTORY_COLUMNS = ["source_filename", "row_number", "product_code", "product_description",
                     "category_description", "on_hand", "unit_cost", "location", "staged_at"]


def _inv(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inventory")


_VOCABULARIES: dict[tuple, Vocabulary] = {}


def _vocab(spark: SparkSession, base_dir: str) -> Vocabulary:
    """The collected vocabulary of ``base_dir``'s workbook, reused while the table is unchanged."""
    path = f"{base_dir.rstrip('/')}/taxonomy_rows.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = tuple((st.getPath().toString(), st.getLen(), st.getModificationTime())
                  for st in fs.listStatus(hpath))
    key = (spark.sparkContext.applicationId, path, stamp)
    if key not in _VOCABULARIES:
        _VOCABULARIES[key] = Vocabulary.from_taxonomy(read_table(spark, base_dir, "taxonomy_rows", False))
    return _VOCABULARIES[key]


def _replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_replies")


def _lineage_desc(df: DataFrame) -> DataFrame:
    return df.select("source_filename", "row_number", "product_description")


# ---- cleaning ----------------------------------------------------------------
def trim_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged inventory with outer white space stripped from every text column."""
    return cleaning.trim_strings(_inv(spark, base_dir).select(*INVENTORY_COLUMNS))


def categorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with null categories filled from the description's keyword rules."""
    df = _inv(spark, base_dir).select("source_filename", "row_number", "product_description",
                                      "category_description")
    return rules.categorize(df)


def clean_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged inventory trimmed, then with null categories filled from keywords."""
    return cleaning.clean_inventory(_inv(spark, base_dir).select(*INVENTORY_COLUMNS))


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product export with its columns renamed to the standard names (absent ones ignored)."""
    mapping = {"itemnumber": "product_code", "branddescription": "brand",
               "productcategory": "category_description", "listprice": "price"}
    return cleaning.rename_columns(read_table(spark, base_dir, "product_export"), mapping)


def merge_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product export with its two description halves merged into one text."""
    df = cleaning.merge_descriptions(read_table(spark, base_dir, "product_export"))
    return df.select("itemnumber", "productdescription", "productdescription2", "product_description")


def transform_product_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product export shaped like inventory rows, written as Parquet and CSV and read back."""
    shaped = cleaning.transform_product_export(read_table(spark, base_dir, "product_export"))
    return writers.write_parquet_and_csv(shaped, new_run_dir(spark, "product-export"))


def filter_category_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of the beef chuck category, compared ignoring case."""
    return cleaning.filter_category_exact(_inv(spark, base_dir), DEFAULT_CATEGORY).select(
        *INVENTORY_COLUMNS[:5])


def filter_category_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows whose category contains 'beef chuck', ignoring case."""
    return cleaning.filter_category_contains(_inv(spark, base_dir), DEFAULT_CATEGORY).select(
        *INVENTORY_COLUMNS[:5])


def project_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows in the fixed 12-column output layout."""
    return cleaning.project_output(_inv(spark, base_dir))


def union_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows of several requested categories, once per matching request."""
    df = _inv(spark, base_dir).select("source_filename", "row_number", "category_description")
    return cleaning.union_categories(df, ["Beef Chuck", "Chuck", "Beef Loin"])


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (code, description, category), keeping the lowest row key."""
    return cleaning.dedupe_records(_inv(spark, base_dir))


# ---- rules ------------------------------------------------------------------
def extract_subprimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chuck cut named in each staged description (workbook vocabulary, whole words)."""
    vocab = _vocab(spark, base_dir)
    d = F.col("product_description")
    return _lineage_desc(_inv(spark, base_dir)).withColumn(
        "subprimal", vocab.subprimal_rule_expr(d, "Chuck"))


def extract_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grade word found in each staged description."""
    return _lineage_desc(_inv(spark, base_dir)).withColumn(
        "grade", rules.grade_rule_expr(F.col("product_description")))


def extract_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pack size and unit found in each staged description."""
    size, uom = rules.size_rule_exprs(F.col("product_description"))
    return _lineage_desc(_inv(spark, base_dir)).withColumns({"size": size, "size_uom": uom})


def extract_bone_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each staged description says bone-in."""
    return _lineage_desc(_inv(spark, base_dir)).withColumn(
        "bone_in", rules.bone_in_expr(F.col("product_description")))


def extract_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brand phrase found in each staged description."""
    return _lineage_desc(_inv(spark, base_dir)).withColumn(
        "brand", rules.brand_rule_expr(F.col("product_description")))


# ---- taxonomy ---------------------------------------------------------------
def cut_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered cut vocabulary of every beef primal in the workbook."""
    return taxonomy.cut_taxonomy(read_table(spark, base_dir, "taxonomy_rows", False))


def grade_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ordered grade vocabulary of the workbook."""
    return taxonomy.grade_taxonomy(read_table(spark, base_dir, "taxonomy_rows", False))


def vocabulary_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct names and synonyms per primal and for grades."""
    return taxonomy.vocabulary_terms(read_table(spark, base_dir, "taxonomy_rows", False))


def route_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The primal each distinct category text routes to."""
    return taxonomy.route_category(_inv(spark, base_dir), _vocab(spark, base_dir))


def infer_primal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The primal guessed from each distinct description."""
    return taxonomy.infer_primal(_inv(spark, base_dir), _vocab(spark, base_dir))


def taxonomy_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category with its routed primal and that primal's ordered cuts."""
    return taxonomy.taxonomy_lookup(_inv(spark, base_dir), _vocab(spark, base_dir))


def _ok_reply_values(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    parsed = reply_fn.parse_responses(_replies(spark, base_dir))
    return parsed.where((F.col("status") == "ok") & F.col(column).isNotNull()).select(column).distinct()


def canonical_subprimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut names found in parsed replies, checked against the chuck cuts."""
    return taxonomy.canonical_subprimal(_ok_reply_values(spark, base_dir, "subprimal"),
                                        _vocab(spark, base_dir), "Chuck")


def canonical_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grades found in parsed replies, mapped to canonical grade names."""
    return taxonomy.canonical_grade(_ok_reply_values(spark, base_dir, "grade"), _vocab(spark, base_dir))


# ---- replies and cache ------------------------------------------------------
def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged model reply parsed into a status and typed attributes."""
    return reply_fn.parse_responses(_replies(spark, base_dir))


def check_response_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each reply's object is non-empty and has every reply key."""
    return reply_fn.check_response_fields(_replies(spark, base_dir))


def request_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SHA-256 request key of every distinct (category, description) pair."""
    pairs = (_inv(spark, base_dir)
             .where(F.col("category_description").isNotNull() & F.col("product_description").isNotNull())
             .select("category_description", "product_description").distinct())
    return pairs.withColumn("request_key", reply_fn.request_key(F.col("category_description"),
                                                                F.col("product_description")))


def cache_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reply cache (newest usable reply per request key), published as a new cache snapshot."""
    from catalog_enrich.operators.cache_store import write_cache_snapshot
    cache = cache_ops.cache_merge(_replies(spark, base_dir))
    return write_cache_snapshot(cache, new_run_dir(spark, "reply-cache"))


def retry_until_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request key, the retry loop replayed over its logged attempts."""
    return cache_ops.retry_until_parsed(_replies(spark, base_dir))


def cache_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the beef chuck run, which descriptions have a cached reply."""
    cache = cache_ops.cache_merge(_replies(spark, base_dir))
    return cache_ops.cache_lookup(_inv(spark, base_dir), cache)


def cache_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache figures of the beef chuck run: rows, requests, hits and reuse rates."""
    cache = cache_ops.cache_merge(_replies(spark, base_dir))
    return cache_ops.cache_stats(_inv(spark, base_dir), cache)


def backfill_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reply grades and sizes filled from the description where the model left them empty."""
    replies = _replies(spark, base_dir).dropDuplicates(["reply_id"])
    parsed = reply_fn.with_parsed_reply(replies).where(F.col("status").isin("ok", "empty"))
    filled = extraction.backfill_columns(F.col("description"), F.col("raw_grade"), F.col("grade"),
                                  F.col("raw_size"), F.col("size"), F.col("size_uom"))
    return parsed.select("reply_id", filled["grade"].alias("grade"), filled["size"].alias("size"),
                         filled["size_uom"].alias("size_uom"))


def score_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed chuck replies validated against the vocabulary and scored."""
    from catalog_enrich.operators.scoring import score_columns
    vocab = _vocab(spark, base_dir)
    replies = _replies(spark, base_dir).where(F.col("context").isin("Beef Chuck", "Chuck"))
    parsed = reply_fn.with_parsed_reply(replies.dropDuplicates(["reply_id"])).where(
        F.col("status") == "ok")
    s = score_columns(vocab, "Chuck", F.col("subprimal"), F.col("grade"), F.col("size"),
                      F.col("size_uom"))
    return parsed.select("reply_id", s["subprimal"].alias("subprimal"), s["grade"].alias("grade"),
                         "size", "size_uom", s["confidence"].alias("confidence"),
                         s["needs_review"].alias("needs_review"))


# ---- extraction ---------------------------------------------------------------
def extract_hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row scored from its cached reply, else from the text rules."""
    return extraction.extract_hybrid(_inv(spark, base_dir), _replies(spark, base_dir),
                                     _vocab(spark, base_dir), DEFAULT_CATEGORY)


def quality_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scored row marked clean or flagged."""
    hy = extraction.extract_hybrid(_inv(spark, base_dir), _replies(spark, base_dir),
                                   _vocab(spark, base_dir), DEFAULT_CATEGORY)
    return cleaning.quality_split(hy).select("source_filename", "row_number", "confidence",
                                             "needs_review", "status")


def process_category_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score one category's rows; the cache figures and a cache snapshot are written alongside."""
    out = new_run_dir(spark, "category-batch")
    res = run_plan.process_category_batch(_inv(spark, base_dir), _replies(spark, base_dir),
                                          _vocab(spark, base_dir), DEFAULT_CATEGORY,
                                          cache_dir=f"{out}/cache")
    res.cache_stats.write.mode("overwrite").json(f"{out}/cache_stats")
    return res.rows


def extract_dynamic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row routed to a primal with its parsed, backfilled reply envelope."""
    return extraction.extract_dynamic(_inv(spark, base_dir), _replies(spark, base_dir),
                                      _vocab(spark, base_dir))


def extract_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-primal extraction for every beef primal category, scored, with lineage."""
    return extraction.extract_categories(_inv(spark, base_dir), _replies(spark, base_dir),
                                         _vocab(spark, base_dir))


def review_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check each flagged row failed."""
    rows = extraction.hybrid_scored(
        _inv(spark, base_dir).select("source_filename", "row_number", "product_description",
                                     F.lit(DEFAULT_CATEGORY).alias("context")),
        _replies(spark, base_dir), _vocab(spark, base_dir), contexts=[DEFAULT_CATEGORY])
    return reports.review_reasons(cleaning.quality_split(rows))


def chuck_cut_grade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut and grade counts of beef chuck rows, by text rules only (no model replies)."""
    rows = cleaning.filter_category_contains(rules.categorize(_inv(spark, base_dir)), DEFAULT_CATEGORY)
    scored = extraction.rule_scored(rows.select("product_description"), _vocab(spark, base_dir), "Chuck")
    return reports.cut_grade_summary(scored)


# ---- runs and reports -----------------------------------------------------------
def _run_rows(spark: SparkSession, base_dir: str, categories: list[str] | None = None) -> DataFrame:
    return run_plan.category_run_rows(_inv(spark, base_dir), _replies(spark, base_dir),
                                      _vocab(spark, base_dir), categories or [DEFAULT_CATEGORY])


def run_category_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """A full beef chuck run: outputs written, rows read back from them."""
    out = new_run_dir(spark, "category-run")
    res = run_plan.run_category_extraction(
        _inv(spark, base_dir), _replies(spark, base_dir), read_table(spark, base_dir, "taxonomy_rows", False),
        out, [DEFAULT_CATEGORY], cache_dir=f"{out}/cache")
    return res.rows.select(*run_plan.RUN_COLUMNS)


def resume_extraction_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run twice into the same folder, calling the model for uncached requests.

    The model is replayed from the logged attempts of the same request key
    (:class:`LoggedReplyClient`).  The first run persists its attempts; the
    rerun reads them back, sends nothing for keys that now have a usable reply,
    and overwrites the run's outputs with identical rows.
    """
    from catalog_enrich.inference import model_calls
    out = new_run_dir(spark, "category-run")
    replies = _replies(spark, base_dir)
    v1 = replies.filter(F.col("prompt_version") == "v1")

    def with_log(requests: DataFrame) -> DataFrame:
        return model_calls.attach_logged_attempts(requests, v1, extraction.HYBRID_MODEL)

    def once():
        return run_plan.run_category_extraction(
            _inv(spark, base_dir), replies, read_table(spark, base_dir, "taxonomy_rows", False), out,
            [DEFAULT_CATEGORY], cache_dir=f"{out}/cache", client_factory=model_calls.LoggedReplyClient,
            prompt_version="v1", prepare_requests=with_log, requests_per_minute=60000, backoff=())

    once()
    res = once()
    return res.rows.select("category", "source_filename", "row_number", "subprimal", "grade", "size",
                           "size_uom", "brand", "bone_in", "confidence", "status")


def write_review_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and flagged CSVs per category for a run; rows per written set."""
    return writers.write_review_csv(_run_rows(spark, base_dir), new_run_dir(spark, "review-csv"))


def write_category_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed Parquet per category for a run; rows per category."""
    return writers.write_category_parquet(_run_rows(spark, base_dir), new_run_dir(spark, "scored"))


def write_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON run log of a beef chuck run."""
    out = new_run_dir(spark, "category-run")
    res = run_plan.run_category_extraction(
        _inv(spark, base_dir), _replies(spark, base_dir), read_table(spark, base_dir, "taxonomy_rows", False),
        out, [DEFAULT_CATEGORY])
    return res.log.select("total_rows", "clean_rows", "flagged_rows", "mean_confidence",
                          "bone_in_rows", "exit_code", "output_files")


def audit_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected against written rows per output set of a run."""
    out = new_run_dir(spark, "category-run")
    res = run_plan.run_category_extraction(
        _inv(spark, base_dir), _replies(spark, base_dir), read_table(spark, base_dir, "taxonomy_rows", False),
        out, [DEFAULT_CATEGORY])
    return res.audit


def parquet_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged inventory written as Parquet and read back."""
    return writers.stage_parquet(_inv(spark, base_dir).select(*INVENTORY_COLUMNS),
                                 new_run_dir(spark, "staged"))


def summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall figures of a beef chuck run."""
    return reports.summary_stats(_run_rows(spark, base_dir))


def attribute_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and attribute, value counts and shares of a run."""
    return reports.attribute_breakdown(_run_rows(spark, base_dir, REPORT_CATEGORIES))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and overall counts, rates and means of a run."""
    return reports.run_summary(_run_rows(spark, base_dir, REPORT_CATEGORIES))


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent brands, cuts and grades per category of a run."""
    return reports.top_values(_run_rows(spark, base_dir, REPORT_CATEGORIES))


def low_confidence_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, low-confidence rows counted and the first three shown."""
    return reports.low_confidence_samples(_run_rows(spark, base_dir, REPORT_CATEGORIES))


def product_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run row labelled with its product family."""
    return reports.product_family(_run_rows(spark, base_dir))


def family_supplier_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product family, the supplier files and rows carrying it."""
    return reports.family_supplier_overlap(reports.product_family(_run_rows(spark, base_dir)))


def supplier_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier file: rows, codes, missing categories, flagged rows, confidence."""
    return reports.supplier_file_summary(_inv(spark, base_dir), _run_rows(spark, base_dir))


def estimate_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, tokens and cost a beef chuck run would send to the model."""
    sel = cleaning.union_categories(_inv(spark, base_dir).select("category_description"),
                                    [DEFAULT_CATEGORY])
    return reports.estimate_cost(sel)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories of the staged inventory with row counts."""
    return reports.category_counts(_inv(spark, base_dir))


def exact_match_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each staged row's description is shared with another row."""
    return reports.exact_match_flag(_inv(spark, base_dir))


def first_n_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten staged rows of each category."""
    return reports.first_n_per_category(_inv(spark, base_dir))


def estimate_model_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct requests and cost per category."""
    return reports.estimate_model_calls(_inv(spark, base_dir))


def approx_top_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptions held by at least 1% of staged rows, with counts."""
    return reports.heavy_hitter_descriptions(_inv(spark, base_dir))


# ---- data quality -----------------------------------------------------------------
def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows with stock figures over three deviations from the mean."""
    return quality.zscore_outliers(_inv(spark, base_dir), ["on_hand", "unit_cost"])


def rare_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows holding a rare category or location value."""
    return quality.rare_values(_inv(spark, base_dir), ["category_description", "location"])


def rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows failing each consistency rule."""
    return quality.rule_violations(_inv(spark, base_dir))


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected columns and value types of the staged inventory, checked."""
    return quality.schema_check(_inv(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All data-quality findings of the staged inventory in one table."""
    return quality.data_quality_report(_inv(spark, base_dir))


# ---- prompts ----------------------------------------------------------------------
def build_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model request message per distinct beef chuck description."""
    return prompts.build_prompts(_inv(spark, base_dir), _vocab(spark, base_dir), DEFAULT_CATEGORY, "Chuck")


def build_fewshot_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per primal, the cut list, sorted terms, example cuts and system message."""
    return prompts.build_fewshot_prompts(read_table(spark, base_dir, "taxonomy_rows", False))


# ---- landing files ---------------------------------------------------------------
def _landing(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "feed_files", False), read_table(spark, base_dir, "feed_lines"),
            read_table(spark, base_dir, "sheet_rows"))


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supported landing files with name, size, time and hash."""
    return feeds.file_manifest(read_table(spark, base_dir, "feed_files", False))


def newest_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently modified CSV landing file."""
    return feeds.newest_file(read_table(spark, base_dir, "feed_files", False), "*.csv")


def scan_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-bound cells of the UTF-8 CSV landing files."""
    files, lines, _ = _landing(spark, base_dir)
    return feeds.scan_text(files, lines, "csv")


def scan_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-bound cells of the UTF-8 TSV landing files."""
    files, lines, _ = _landing(spark, base_dir)
    return feeds.scan_text(files, lines, "tsv")


def scan_encoding_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text-file line decoded as UTF-8, or Latin-1 for files that are not UTF-8."""
    files, lines, _ = _landing(spark, base_dir)
    return feeds.scan_encoding_fallback(files, lines)


def scan_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines with more fields than their header (the quarantine)."""
    files, lines, _ = _landing(spark, base_dir)
    return feeds.scan_bad_lines(files, lines)


def scan_xlsx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header-bound cells of the first sheet of every workbook."""
    files, _, sheets = _landing(spark, base_dir)
    return feeds.scan_xlsx(files, sheets)


def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's header names mapped to the standard column names."""
    return feeds.normalize_columns(*_landing(spark, base_dir))


def ensure_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, the standard columns its header lacks."""
    return feeds.ensure_columns(*_landing(spark, base_dir))


def add_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every parsed landing row with its file name and dense position."""
    return feeds.add_lineage(*_landing(spark, base_dir))


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing files ingestion skips, with the reason."""
    return feeds.ingest_rejects(*_landing(spark, base_dir))


def ingest_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing folder ingested into a staged table (written, then read back)."""
    res = ingest_plan.ingest_directory(*_landing(spark, base_dir), new_run_dir(spark, "ingest"))
    return res.staged.select(*feeds.STAGED_COLUMNS)


# ---- model inference ------------------------------------------------------------
def model_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send the uncached requests of a beef chuck run, replaying logged replies as the model.

    Requests are the category's distinct descriptions without a usable cached
    reply; each is answered by :class:`LoggedReplyClient` from the same
    request's logged attempts, under the retry loop and request budget.
    """
    from catalog_enrich.inference import ledger, model_calls
    inv, replies = _inv(spark, base_dir), _replies(spark, base_dir)
    cache = cache_ops.cache_merge(replies)
    misses = cache_ops.cache_lookup(inv, cache, DEFAULT_CATEGORY).where(~F.col("hit"))
    prompts_df = prompts.build_prompts(inv, _vocab(spark, base_dir), DEFAULT_CATEGORY, "Chuck")
    requests = (misses.join(prompts_df, "description")
                .select(F.lit(DEFAULT_CATEGORY).alias("context"), "description", "prompt",
                        reply_fn.request_key(F.lit(DEFAULT_CATEGORY), F.col("description"))
                        .alias("request_key")))
    requests = model_calls.attach_logged_attempts(requests, replies, extraction.HYBRID_MODEL)
    return ledger.send_in_portions(requests, model_calls.LoggedReplyClient, new_run_dir(spark, "model-calls"),
                                   requests_per_minute=60000, accept=model_calls.usable_reply_check, backoff=())


# ---- monitoring -------------------------------------------------------------------
def reply_rule_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often cached replies agree with the text rules."""
    return extraction.reply_rule_agreement(_replies(spark, base_dir), _vocab(spark, base_dir))


def code_description_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product codes carrying more than one description."""
    return reports.code_description_conflicts(_inv(spark, base_dir))


def stock_valuation_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock on hand and value per product family and supplier file of the beef chuck rows."""
    return reports.stock_valuation_by_family(_inv(spark, base_dir), _replies(spark, base_dir),
                                             _vocab(spark, base_dir), [DEFAULT_CATEGORY])


def supplier_category_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier file, how often its category disagrees with its descriptions."""
    return suppliers.supplier_category_drift(_inv(spark, base_dir))


def supplier_price_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each supplier file charges for the same pack."""
    return suppliers.supplier_price_comparison(_inv(spark, base_dir), _vocab(spark, base_dir))


# ---- consolidation ----------------------------------------------------------------
def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One agreed record per product code over all supplier files."""
    return consolidation.product_catalog(_inv(spark, base_dir), _vocab(spark, base_dir))


def match_export_to_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closest supplier descriptions of every description in the product master."""
    return consolidation.match_export_to_inventory(read_table(spark, base_dir, "product_export"), _inv(spark, base_dir))


def predict_missing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories predicted from descriptions, for rows without one and for held-out rows."""
    return category_model.predict_missing_categories(_inv(spark, base_dir))


# ---- whole files ------------------------------------------------------------------
def ingest_raw_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole supplier files, with fields over several lines, ingested into a staged table."""
    files = read_table(spark, base_dir, "raw_feeds", False)
    staged = raw_feeds.ingest_raw_feeds(files, new_run_dir(spark, "raw-feeds")).staged
    return staged.select("file_id", *feeds.STAGED_COLUMNS)


def load_cut_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut and grade names with their synonyms, from every usable xlsx workbook."""
    files = read_table(spark, base_dir, "cut_workbooks", False)
    rows, _ = workbooks.read_vocabulary_workbooks(files, new_run_dir(spark, "workbooks"))
    return taxonomy.workbook_vocabulary(rows)
