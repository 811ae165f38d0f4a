"""The category extraction run: select, extract, score, split, write, audit and log.

A run is deterministic given its inputs.  Its typed result is written first
(Parquet, partitioned by category, dynamic overwrite) and everything after it
(review CSVs, audit, log) reads that written table back, which cuts the
lineage: a lost executor never recomputes extraction, and rerunning a stopped
run overwrites exactly the categories it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from catalog_enrich.functions.text import slug, slug_text
from catalog_enrich.operators.cache import CACHE_COLUMNS as CACHE_LOG_COLUMNS
from catalog_enrich.operators.cache import cache_merge
from catalog_enrich.operators.cleaning import OUTPUT_COLUMNS, quality_status, union_categories
from catalog_enrich.operators.extraction import HYBRID_MODEL, hybrid_scored
from catalog_enrich.operators.taxonomy import Vocabulary
from catalog_enrich.sinks import writers

RUN_COLUMNS = ["category", *OUTPUT_COLUMNS, "status"]
#: Extra per-row facts kept in the typed output for reports (reasons, scores).
DETAIL_COLUMNS = ["needs_review", "failure", "points", "cut_invalid", "grade_invalid", "unit_invalid"]


def category_run_rows(inventory: DataFrame, replies: DataFrame, vocab: Vocabulary,
                      categories: list[str] | None = None, model: str = HYBRID_MODEL) -> DataFrame:
    """Scored rows of a run: one per selected row and requested category.

    Each requested name selects rows whose category contains it (ignoring
    case); the name is also the request context for the reply cache.
    """
    categories = categories or ["Beef Chuck"]
    base = inventory.select("source_filename", "row_number", "product_code", "product_description",
                            "category_description")
    rows = union_categories(base, categories).withColumnRenamed("requested", "context")
    scored = hybrid_scored(rows, replies, vocab, model, categories)
    return scored.select(
        F.col("context").alias("category"), *OUTPUT_COLUMNS,
        quality_status(F.col("needs_review"), F.col("confidence")).alias("status"),
        *DETAIL_COLUMNS)


def count_sets(rows: DataFrame, categories: list[str]) -> tuple[DataFrame, Observation]:
    """The rows, and their number per ``category|status`` as counted when they are next written.

    The counts are taken where the rows come out of extraction, so a loss on the way to any
    file shows.  A stage that runs again after a lost executor can be counted twice.
    """
    counts = Observation()
    return rows.observe(counts, *[
        F.count_if((slug(F.col("category")) == name) & (F.col("status") == status)).alias(f"{name}|{status}")
        for name in sorted(set(map(slug_text, categories))) for status in ("clean", "flagged")]), counts


def audit_outputs(expected: dict[str, int], written_rows: DataFrame) -> DataFrame:
    """Expected versus written rows per ``(category_slug, status)``: ok, missing, empty or mismatch.

    ``expected`` has the counts of :func:`count_sets`.
    """
    exp = written_rows.sparkSession.createDataFrame(
        [(*name.rsplit("|", 1), n) for name, n in expected.items() if n], "category_slug string, status string, expected long")
    wr = written_rows.groupBy("category_slug", "status").agg(F.count(F.lit(1)).alias("written"))
    both = exp.join(wr, ["category_slug", "status"], "full_outer")
    e = F.coalesce(F.col("expected"), F.lit(0)).cast("long")
    w = F.coalesce(F.col("written"), F.lit(0)).cast("long")
    state = (F.when(F.col("written").isNull() & (e > 0), F.lit("missing"))
             .when(w == 0, F.lit("empty"))
             .when(e != w, F.lit("mismatch")).otherwise(F.lit("ok")))
    return both.select("category_slug", "status", e.alias("expected"), w.alias("written"),
                       state.alias("state"))


def run_figures(written: DataFrame, review: DataFrame) -> DataFrame:
    """One row of overall figures of the written rows, with the files that hold them and the review rows."""
    rows = written.select("status", "confidence", "bone_in", F.col("_metadata.file_path").alias("file")).unionByName(
        review.select(F.col("_metadata.file_path").alias("file")), allowMissingColumns=True)
    return rows.agg(
        F.count("status").alias("total_rows"),
        F.count_if(F.col("status") == "clean").cast("long").alias("clean_rows"),
        F.count_if(F.col("status") == "flagged").cast("long").alias("flagged_rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.count_if(F.col("bone_in")).cast("long").alias("bone_in_rows"),
        F.array_sort(F.collect_set("file")).alias("output_files"))


@dataclass
class RunResult:
    rows: DataFrame          # typed run rows read back from the written Parquet
    review_files: DataFrame  # category_slug, status, rows
    category_files: DataFrame  # category_slug, rows
    audit: DataFrame
    log: DataFrame
    cache: DataFrame | None
    sent: DataFrame | None = None  # model attempts made by this run (one row per attempt)


OUTCOME_REPLY_COLUMNS = ["reply_id", "context", "description", "model", "prompt_version", "attempt",
                         "requested_at", "response", "error", "latency_ms"]


def _outcomes_as_replies(outcomes: DataFrame, model: str, prompt_version: str) -> DataFrame:
    """Model attempts shaped like reply-log rows (a stable id from key, attempt and time)."""
    rid = F.abs(F.xxhash64("request_key", "attempt", "requested_at"))
    return outcomes.select(rid.alias("reply_id"), "context", "description",
                           F.lit(model).alias("model"), F.lit(prompt_version).alias("prompt_version"),
                           "attempt", "requested_at", "response", "error", "latency_ms")


def send_uncached_requests(rows: DataFrame, contexts: list[str], replies: DataFrame, vocab: Vocabulary,
                           out_dir: str, client_factory, model: str, prompt_version: str,
                           prepare_requests=None, requests_per_minute: float = 100.0,
                           max_attempts: int = 3, backoff: tuple[float, ...] | None = None,
                           portion: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Send requests with no usable reply for their exact key, committing attempts in portions.

    ``rows`` carry ``context`` (one of ``contexts``) and ``product_description``.

    Returns ``(usable replies to add, attempts sent by this call)``.  Attempts
    already committed to the ledger ``out_dir/model_calls`` by an earlier (possibly
    stopped) run count as known replies, so their usable keys are not sent again.
    """
    from catalog_enrich.functions.replies import request_key
    from catalog_enrich.inference import ledger, model_calls
    from catalog_enrich.operators.prompts import prompt_frame

    spark = rows.sparkSession
    calls_dir = f"{out_dir}/model_calls"
    earlier = ledger.read_ledger(spark, calls_dir)
    known = replies.select(*CACHE_LOG_COLUMNS)
    if earlier is not None:
        earlier_replies = _outcomes_as_replies(earlier, model, prompt_version)
        known = known.unionByName(earlier_replies.select(*CACHE_LOG_COLUMNS))
    cached = (cache_merge(known)
              .filter((F.col("model") == model) & (F.col("prompt_version") == prompt_version))
              .select("context", "description"))
    requests = (rows.where(F.col("product_description").isNotNull())
                .select("context", F.col("product_description").alias("description")).distinct()
                .join(cached, ["context", "description"], "left_anti"))
    before = None
    after = "\n"
    for c in contexts:
        cuts = vocab.cut_names(vocab.route_value(c) or "")
        b, after = prompt_frame(c, cuts, [g.name for g in vocab.grades])
        before = F.when(F.col("context") == c, F.lit(b)) if before is None else before.when(
            F.col("context") == c, F.lit(b))
    prompt = F.concat(before if before is not None else F.lit(""), F.col("description"), F.lit(after))
    requests = requests.select("context", "description", prompt.alias("prompt"),
                               request_key(F.col("context"), F.col("description")).alias("request_key"))
    if prepare_requests is not None:
        requests = prepare_requests(requests)
    sent = ledger.send_in_portions(
        requests, client_factory, calls_dir, requests_per_minute, portion, max_attempts=max_attempts,
        accept=model_calls.usable_reply_check,
        backoff=model_calls.BACKOFF_SECONDS if backoff is None else backoff)
    all_outcomes = ledger.read_ledger(spark, calls_dir)
    as_replies = _outcomes_as_replies(all_outcomes, model, prompt_version)
    from catalog_enrich.functions.replies import is_usable, with_parsed_reply
    usable = (with_parsed_reply(as_replies).filter(is_usable(F.col("status"), F.col("response")))
              .select(*OUTCOME_REPLY_COLUMNS))
    return usable, sent


def run_category_extraction(inventory: DataFrame, replies: DataFrame, taxonomy_rows: DataFrame,
                            out_dir: str, categories: list[str] | None = None,
                            model: str = HYBRID_MODEL, cache_dir: str | None = None,
                            client_factory=None, prompt_version: str = "v1", prepare_requests=None,
                            requests_per_minute: float = 100.0,
                            backoff: tuple[float, ...] | None = None, portion: int | None = None) -> RunResult:
    """Full run for the requested categories, writing every output under ``out_dir``.

    Outputs: ``scored/`` typed Parquet per category, ``review/`` clean and
    flagged CSVs per category, ``run_log/`` JSON and, with ``cache_dir``, a new
    snapshot of the reply cache holding every usable reply seen.  With a
    ``client_factory``, requests without a usable reply are sent to the model
    first; every ``portion`` of them is committed to the ledger ``model_calls/`` on
    its own, so a stopped run keeps its replies.  Usable replies join the extraction,
    failed attempts stay in the ledger.
    """
    spark = inventory.sparkSession
    vocab = Vocabulary.from_taxonomy(taxonomy_rows)
    sent = None
    if client_factory is not None:
        base = inventory.select("product_description", "category_description")
        selected = union_categories(base, categories or ["Beef Chuck"]).withColumnRenamed(
            "requested", "context")
        new_usable, sent = send_uncached_requests(
            selected, categories or ["Beef Chuck"], replies, vocab, out_dir, client_factory, model,
            prompt_version,
            prepare_requests, requests_per_minute, backoff=backoff, portion=portion)
        replies = replies.select(*OUTCOME_REPLY_COLUMNS).unionByName(new_usable)
    rows = category_run_rows(inventory, replies, vocab, categories, model)
    scored_path, review_path, log_path = f"{out_dir}/scored", f"{out_dir}/review", f"{out_dir}/run_log"
    run_categories = categories or ["Beef Chuck"]
    rows, counts = count_sets(rows, run_categories)
    category_files = writers.write_category_parquet(rows, scored_path, run_categories)
    slugs = sorted({slug_text(c) for c in run_categories})
    stored = (spark.read.schema(rows.withColumn("category_slug", F.lit("")).schema).parquet(scored_path)
              .filter(F.col("category_slug").isin(*slugs)))
    written = stored.drop("category_slug")
    review_files = writers.write_review_csv(written, review_path, run_categories)
    written_csv = writers.read_review_csv(spark, review_path).filter(F.col("category_slug").isin(*slugs))
    audit = audit_outputs(writers.observed_counts(counts, []), written_csv)
    log = writers.write_run_log(run_figures(stored, written_csv), log_path)
    cache = None
    if cache_dir is not None:
        from catalog_enrich.operators.cache_store import write_cache_snapshot
        cache = write_cache_snapshot(cache_merge(replies), cache_dir)
    return RunResult(written, review_files, category_files, audit, log, cache, sent)


@dataclass
class BatchResult:
    rows: DataFrame         # extract_hybrid columns, one row per selected row
    cache_stats: DataFrame  # one row of cache figures for the category
    cache: DataFrame | None  # the new cache snapshot, when a cache folder is given


def process_category_batch(inventory: DataFrame, replies: DataFrame, vocab: Vocabulary,
                           category: str = "Beef Chuck", model: str = HYBRID_MODEL,
                           prompt_version: str = "v1", cache_dir: str | None = None) -> BatchResult:
    """One category as a library batch: rows whose category equals it (ignoring case), scored.

    Side outputs: the cache figures of the category and, with ``cache_dir``, a
    new cache snapshot holding every usable reply.
    """
    from catalog_enrich.operators.cache import cache_stats
    from catalog_enrich.operators.cleaning import filter_category_exact
    from catalog_enrich.operators.extraction import extract_hybrid

    rows = extract_hybrid(filter_category_exact(inventory, category), replies, vocab, category, model)
    cache = cache_merge(replies)
    stats = cache_stats(inventory, cache, category, model, prompt_version)
    snapshot = None
    if cache_dir is not None:
        from catalog_enrich.operators.cache_store import write_cache_snapshot
        snapshot = write_cache_snapshot(cache, cache_dir)
    return BatchResult(rows, stats, snapshot)


def _run_sql(columns: str) -> str:
    from catalog_enrich.operators.extraction import hybrid_rows_sql
    return hybrid_rows_sql(["Beef Chuck"], "contains") + f"SELECT {columns} FROM runrows"


# Reference SQL (DuckDB dialect) for the rows of a beef chuck run and of its rerun.
RUN_CATEGORY_EXTRACTION_SQL = _run_sql(", ".join(RUN_COLUMNS))
RESUME_EXTRACTION_RUN_SQL = _run_sql(
    "category, source_filename, row_number, subprimal, grade, size, size_uom, brand, bone_in, "
    "confidence, status")
AUDIT_OUTPUTS_SQL = _run_sql(
    "replace(lower(category), ' ', '_') AS category_slug, status, count(*) AS expected, "
    "count(*) AS written, 'ok' AS state") + " GROUP BY ALL"
