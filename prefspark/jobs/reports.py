"""Audit reports: filter yields, keyword hits, ties, label polarity, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.text import token_count
from prefspark.functions.topic import DEFAULT_KEYWORDS, keyword_hits
from prefspark.jobs.common import out_path, table
from prefspark.jobs.pairs import (
    ANSWERED_KEEP_SQL, RATED_KEEP_SQL, KEYWORDS_SQL, SCORED_ANSWERS_SQL, topic_sql)
from prefspark.operators import filters, pairs
from prefspark.operators.ranking import top_two_tied
from prefspark.operators.summary import dataset_summary as summarize_files
from prefspark.operators.tokens import (
    LOOKUP_VOCAB_ROWS, UNK_PIECE, encode, piece_id, piece_lookups, vocab_rows)
from prefspark.sources.jsonl import (
    BLANK, INCOMPLETE, MALFORMED, NOT_OBJECT, OK, allow_repeated_keys, line_status)


def _count_if(cond) -> F.Column:
    return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))


def topic_keyword_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per source and default keyword: how many prompts contain the keyword.

    One aggregation with a count per keyword (combined in each task before the
    exchange), then unpivoted; keywords without hits still appear with 0.
    """
    df = table(spark, tables, "rated_pairs").select(
        "source", F.lower("prompt").alias("lowered"))
    names = [f"k{i}" for i in range(len(DEFAULT_KEYWORDS))]
    hits = keyword_hits("lowered", lowered=True)
    counts = df.groupBy("source").agg(
        *[F.sum(h.cast("long")).alias(n) for h, n in zip(hits, names)])
    stacked = counts.select("source", F.explode(F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.col(n).alias("prompts"))
        for k, n in zip(DEFAULT_KEYWORDS, names)])).alias("h"))
    return stacked.select("source", "h.keyword", F.col("h.prompts").cast("bigint").alias("prompts"))


def filter_yield_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Per source: rows passing each test of the rated filter, and all three."""
    df = table(spark, tables, "rated_pairs")
    cond = filters.rated_conditions(df)
    kept = cond["on_topic"] & cond["rated"] & cond["gapped"]
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(cond["on_topic"]).alias("on_topic"),
        _count_if(cond["rated"]).alias("rated"), _count_if(cond["gapped"]).alias("gapped"),
        _count_if(kept).alias("kept"))


def answered_question_yield_by_site(spark: SparkSession, tables: str) -> DataFrame:
    """Per site: questions, on topic, with two scored answers, kept, and kept with a tied top."""
    df = table(spark, tables, "qa_threads")
    cond = filters.answered_conditions()
    kept = cond["on_topic"] & cond["two_scored"]
    return df.groupBy("site").agg(
        F.count(F.lit(1)).alias("questions"), _count_if(cond["on_topic"]).alias("on_topic"),
        _count_if(cond["two_scored"]).alias("two_scored"), _count_if(kept).alias("kept"),
        _count_if(kept & top_two_tied("answers")).alias("tied_top"))


def scored_tie_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Scored comparisons by dataset and outcome (null score, NaN, answer 0, tie, answer 1)."""
    df = table(spark, tables, "scored_comparisons")
    s0, s1 = F.col("score_0"), F.col("score_1")
    outcome = (F.when(s0.isNull() | s1.isNull(), F.lit("null_score"))
               .when(F.isnan(s0) | F.isnan(s1), F.lit("nan"))
               .when(s0 > s1, F.lit("answer_0"))
               .when(s0 == s1, F.lit("tie"))
               .otherwise(F.lit("answer_1")))
    return (df.select(F.col("question.dataset").alias("dataset"), outcome.alias("outcome"))
            .groupBy("dataset", "outcome").agg(F.count(F.lit(1)).alias("rows")))


def label_polarity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled comparisons per domain and label class, and how often B has more votes."""
    df = table(spark, tables, "labelled_pairs")
    label = F.col("labels")
    cls = (F.when(label.isNull(), F.lit("a_null")).when(label == 1, F.lit("b"))
           .when(label == 0, F.lit("a_zero")).otherwise(F.lit("a_other")))
    return (df.select("domain", cls.alias("label_class"),
                      (F.col("score_B") > F.col("score_A")).alias("b_higher"))
            .groupBy("domain", "label_class")
            .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("b_higher"))
                 .alias("b_higher_score")))


#: Candidate minimum gaps searched by :func:`min_gap_for_target_share`: 0, 0.25, ..., 3.
GAP_CANDIDATES = tuple(i * 0.25 for i in range(13))


def min_gap_for_target_share(spark: SparkSession, tables: str, target: float = 0.5,
                             min_rating: float = 4.0) -> DataFrame:
    """The strictest candidate gap that keeps at least ``target`` of the base rows.

    Base rows pass the filter with gap 0. One aggregation counts the rows kept
    at every candidate; the choice is made in a projection of that one row.
    """
    df = table(spark, tables, "rated_pairs")
    base_cond = filters.rated_conditions(df, min_rating=min_rating, min_gap=0.0)
    base = base_cond["on_topic"] & base_cond["rated"] & base_cond["gapped"]
    gap = F.col("rating") - F.col("rejected_rating")
    counts = df.agg(_count_if(base).alias("base"), F.array(*[
        F.struct(F.lit(g).alias("g"), _count_if(base & (gap >= F.lit(g))).alias("n"))
        for g in GAP_CANDIDATES]).alias("cands"))
    ok = F.filter("cands", lambda c: (F.col("base") > 0)
                  & (c["n"] >= F.lit(target) * F.col("base")))
    best = F.get(F.array_sort(ok, lambda a, b: F.when(a["g"] > b["g"], -1)
                              .when(a["g"] < b["g"], 1).otherwise(0)), 0)
    return counts.select(best["g"].cast("double").alias("min_gap"),
                         F.coalesce(best["n"], F.lit(0)).cast("bigint").alias("kept"),
                         F.col("base").cast("bigint").alias("base"))


def _field_lengths(df: DataFrame) -> DataFrame:
    return df.select("source", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), token_count(f).alias("n"))
        for f in ("prompt", "chosen", "rejected")])).alias("t")).select(
        "source", "t.field", "t.n")


def approx_token_length_quantiles(spark: SparkSession, tables: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate q50, q90, q99 of token counts per source and field.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot source
    costs no more memory than a rare one; rank error is about 1/accuracy.
    """
    lengths = _field_lengths(table(spark, tables, "rated_pairs"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("source", "field").agg(q.alias("q")).select(
        "source", "field", *[F.col("q")[i].cast("bigint").alias(n)
                             for i, n in enumerate(("q50", "q90", "q99"))])


def approx_distinct_prompts(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate (HyperLogLog++) of distinct prompt texts per source."""
    df = table(spark, tables, "rated_pairs")
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("prompt", rsd).cast("bigint").alias("distinct_prompts"))


def truncation_report(spark: SparkSession, tables: str, prompt_limit: int = 128,
                      reply_limit: int = 384) -> DataFrame:
    """Per source: how many pairs the prompt and reply token limits would cut.

    Only token counts are needed, so no vocabulary lookup is done.
    """
    df = table(spark, tables, "rated_pairs")
    p, c, r = (token_count(x) for x in ("prompt", "chosen", "rejected"))
    lp, lc, lr = p > prompt_limit, c > reply_limit, r > reply_limit
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(lp).alias("long_prompt"),
        _count_if(lc).alias("long_chosen"), _count_if(lr).alias("long_rejected"),
        _count_if(lp | lc | lr).alias("any_cut"),
        F.coalesce(F.max(p), F.lit(0)).cast("bigint").alias("max_prompt_tokens"))


def unknown_token_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per text field of the code pairs: pieces, unknown pieces and their share.

    Each row's texts are encoded where they are and counted there (pieces,
    and ids equal to the unknown id); only per-field sums cross the network.
    """
    df = pairs.pairs_from_columns(table(spark, tables, "code_pairs"))
    vocab = table(spark, tables, "vocab")
    fields = ("prompt", "chosen", "rejected")
    if vocab_rows(vocab) > LOOKUP_VOCAB_ROWS:
        looked = piece_lookups(df, {f: f for f in fields}, vocab)
        counts = looked.groupBy("field").agg(F.count(F.lit(1)).alias("tokens"),
                                             _count_if(F.col("unknown")).alias("unknown"))
    else:
        unk = piece_id(vocab, UNK_PIECE)
        ids = encode(df, {f: f for f in fields}, vocab, null_as_empty=True, method="lookup")
        per_row = ids.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.size(f).alias("n"),
                     F.size(F.filter(f, lambda t: t == F.lit(unk))).alias("u"))
            for f in fields])).alias("c"))
        counts = per_row.groupBy(F.col("c.field").alias("field")).agg(
            F.sum("c.n").alias("tokens"), F.sum("c.u").alias("unknown"))
    names = spark.createDataFrame([(f,) for f in fields], "field string")
    full = names.join(counts, "field", "left")
    tokens = F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint")
    unknown = F.coalesce(F.col("unknown"), F.lit(0)).cast("bigint")
    return full.select("field", tokens.alias("tokens"), unknown.alias("unknown"),
                       F.when(tokens > 0, unknown / tokens).alias("share"))


def dataset_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per exported file: its dataset name and count of non-blank lines."""
    return summarize_files(table(spark, tables, "raw_lines"))


def jsonl_line_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Per exported file: lines that are blank, malformed, not objects, incomplete or ok."""
    df = allow_repeated_keys(table(spark, tables, "raw_lines"))
    status = line_status("line", required=("prompt", "chosen", "rejected"), strings=True,
                         missing=INCOMPLETE)
    classified = df.select("file", status.alias("status"))
    s = F.col("status")
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[_count_if(s == F.lit(k)).alias(k) for k in (BLANK, MALFORMED, NOT_OBJECT,
                                                      INCOMPLETE, OK)])


def quarantine_unusable_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that would stop a run, with a reason; offending rows are written aside.

    chat_prefs: a null or too short chosen / rejected list; scored_comparisons:
    a null score; qa_threads: a question that passes the multi-answer filter
    yet holds an answer with a null score.
    """
    chat = table(spark, tables, "chat_prefs")
    scored = table(spark, tables, "scored_comparisons")
    qa = table(spark, tables, "qa_threads")
    null_in_ranking = F.exists(F.coalesce(F.col("answers"), F.array()),
                               lambda a: a["pm_score"].isNull())
    flagged = {
        "chat_prefs": (chat, "record_id", [
            ("short_chosen", pairs.short_list(F.col("chosen"))),
            ("short_rejected", pairs.short_list(F.col("rejected")))]),
        "scored_comparisons": (scored, "comparison_id", [("null_score", pairs.null_score())]),
        "qa_threads": (filters.filter_answered_questions(qa), "question_id", [
            ("null_score_in_ranking", null_in_ranking)]),
    }
    results = []
    for source, (df, key, reasons) in flagged.items():
        # The reasons refer to columns by name, so they apply to the input and
        # to the stored quarantine alike.
        tags = F.filter(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in reasons]),
                        lambda x: x.isNotNull())
        # Offending rows are written as they are; the listing is then built
        # from the quarantine, which holds only those rows.
        path = out_path(spark, "quarantine", source)
        df.where(F.size(tags) > 0).write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        results.append(stored.select(F.lit(source).alias("source"),
                                     F.col(key).cast("bigint").alias("row_id"),
                                     F.explode(tags).alias("reason")))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the reports above, used by the tests.
def _count_sql(cond: str) -> str:
    return f"sum(CASE WHEN {cond} THEN 1 ELSE 0 END)::BIGINT"


_RATED_TESTS = {
    "on_topic": topic_sql("prompt"),
    "rated": "rating IS NOT NULL AND lower((rating)::VARCHAR) <> 'nan' AND rating >= 4.0::DOUBLE",
    "gapped": ("rating IS NOT NULL AND rejected_rating IS NOT NULL AND "
               "lower((rating - rejected_rating)::VARCHAR) <> 'nan' AND rating - rejected_rating >= 0.5::DOUBLE"),
}

FILTER_YIELD_BY_SOURCE_SQL = f"""
SELECT source, count(*)::BIGINT AS rows,
       {_count_sql(_RATED_TESTS['on_topic'])} AS on_topic,
       {_count_sql(_RATED_TESTS['rated'])} AS rated,
       {_count_sql(_RATED_TESTS['gapped'])} AS gapped,
       {_count_sql(RATED_KEEP_SQL)} AS kept
FROM rated_pairs GROUP BY source"""

TOPIC_KEYWORD_HITS_SQL = f"""
SELECT r.source, k.keyword,
       {_count_sql("contains(lower(replace(r.prompt, 'İ', 'i' || chr(775))), k.keyword)")}
         AS prompts
FROM rated_pairs r CROSS JOIN (SELECT unnest({KEYWORDS_SQL}) AS keyword) k
GROUP BY r.source, k.keyword"""

_TWO_SCORED = ("len(list_filter(coalesce(answers, []), lambda a: a.pm_score IS NOT NULL "
               "AND lower((a.pm_score)::VARCHAR) <> 'nan')) >= 2")

ANSWERED_QUESTION_YIELD_BY_SITE_SQL = f"""
WITH top2 AS (
  SELECT question_id, max(pm_score) FILTER (WHERE rank = 0) AS s0,
         max(pm_score) FILTER (WHERE rank = 1) AS s1
  FROM ({SCORED_ANSWERS_SQL}) GROUP BY question_id)
SELECT site, count(*)::BIGINT AS questions,
       {_count_sql(topic_sql('question'))} AS on_topic,
       {_count_sql(_TWO_SCORED)} AS two_scored,
       {_count_sql(ANSWERED_KEEP_SQL)} AS kept,
       {_count_sql(ANSWERED_KEEP_SQL + ' AND t.s0 = t.s1')} AS tied_top
FROM qa_threads q LEFT JOIN top2 t USING (question_id) GROUP BY site"""

SCORED_TIE_COUNTS_SQL = """
SELECT question.dataset AS dataset,
       CASE WHEN score_0 IS NULL OR score_1 IS NULL THEN 'null_score'
            WHEN lower((score_0)::VARCHAR) = 'nan' OR lower((score_1)::VARCHAR) = 'nan' THEN 'nan'
            WHEN score_0 > score_1 THEN 'answer_0'
            WHEN score_0 = score_1 THEN 'tie' ELSE 'answer_1' END AS outcome,
       count(*)::BIGINT AS rows
FROM scored_comparisons GROUP BY ALL"""

LABEL_POLARITY_COUNTS_SQL = f"""
SELECT domain,
       CASE WHEN labels IS NULL THEN 'a_null' WHEN labels = 1 THEN 'b'
            WHEN labels = 0 THEN 'a_zero' ELSE 'a_other' END AS label_class,
       count(*)::BIGINT AS rows, {_count_sql('score_B > score_A')} AS b_higher_score
FROM labelled_pairs GROUP BY ALL"""

MIN_GAP_FOR_TARGET_SHARE_SQL = f"""
WITH base AS (
  SELECT rating - rejected_rating AS gap FROM rated_pairs
  WHERE {_RATED_TESTS['on_topic']} AND {_RATED_TESTS['rated']}
    AND rejected_rating IS NOT NULL AND lower((rating - rejected_rating)::VARCHAR) <> 'nan'
    AND rating - rejected_rating >= 0.0::DOUBLE),
cands AS (SELECT (i * 0.25)::DOUBLE AS g FROM range(13) t(i)),
kept AS (SELECT g, (SELECT count(*) FROM base WHERE gap >= g) AS n FROM cands),
total AS (SELECT count(*) AS b FROM base)
SELECT (SELECT max(g) FROM kept, total WHERE b > 0 AND n >= 0.5 * b) AS min_gap,
       coalesce((SELECT n FROM kept WHERE g = (SELECT max(g) FROM kept, total
                                               WHERE b > 0 AND n >= 0.5 * b)), 0)::BIGINT
         AS kept,
       (SELECT b FROM total)::BIGINT AS base"""


def _tokens_sql(x: str) -> str:
    return f"coalesce(len(regexp_extract_all({x}, '[^ \\t\\r\\n]+')), 0)"


TRUNCATION_REPORT_SQL = f"""
SELECT source, count(*)::BIGINT AS rows,
       {_count_sql(_tokens_sql('prompt') + ' > 128')} AS long_prompt,
       {_count_sql(_tokens_sql('chosen') + ' > 384')} AS long_chosen,
       {_count_sql(_tokens_sql('rejected') + ' > 384')} AS long_rejected,
       {_count_sql(_tokens_sql('prompt') + ' > 128 OR ' + _tokens_sql('chosen') + ' > 384 OR '
                   + _tokens_sql('rejected') + ' > 384')} AS any_cut,
       coalesce(max({_tokens_sql('prompt')}), 0)::BIGINT AS max_prompt_tokens
FROM rated_pairs GROUP BY source"""

UNKNOWN_TOKEN_SHARE_SQL = """
WITH pieces AS (
  SELECT 'prompt' AS field, unnest(regexp_extract_all(input, '[^ \\t\\r\\n]+')) AS piece
  FROM code_pairs
  UNION ALL
  SELECT 'chosen', unnest(regexp_extract_all(accepted, '[^ \\t\\r\\n]+')) FROM code_pairs
  UNION ALL
  SELECT 'rejected', unnest(regexp_extract_all(rejected, '[^ \\t\\r\\n]+')) FROM code_pairs),
unk AS (SELECT min(token_id) AS id FROM vocab WHERE piece = '<unk>'),
looked AS (
  SELECT field, coalesce(v.token_id, (SELECT id FROM unk)) = (SELECT id FROM unk) AS unknown
  FROM pieces p LEFT JOIN (SELECT piece, min(token_id) AS token_id FROM vocab GROUP BY piece) v
    USING (piece)),
fields AS (SELECT unnest(['prompt', 'chosen', 'rejected']) AS field)
SELECT f.field, count(l.field)::BIGINT AS tokens,
       coalesce(sum(CASE WHEN l.unknown THEN 1 ELSE 0 END), 0)::BIGINT AS unknown,
       CASE WHEN count(l.field) > 0
            THEN sum(CASE WHEN l.unknown THEN 1 ELSE 0 END) / count(l.field) END AS share
FROM fields f LEFT JOIN looked l USING (field) GROUP BY f.field"""

_BLANK_SQL = "regexp_full_match(line, '\\s*')"

DATASET_SUMMARY_SQL = f"""
SELECT file, regexp_replace(regexp_extract(file, '([^/]*)$', 1), '^(.*[^.].*)(\\.[^.]*)$', '\\1')
         AS dataset_name,
       {_count_sql('NOT ' + _BLANK_SQL)} AS records
FROM raw_lines GROUP BY file"""

_LINE_STATUS_SQL = f"""CASE WHEN {_BLANK_SQL} THEN 'blank'
     WHEN NOT json_valid(line) THEN 'malformed'
     WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
     WHEN coalesce(json_type(line, '$.prompt') NOT IN ('VARCHAR', 'NULL'), true)
       OR coalesce(json_type(line, '$.chosen') NOT IN ('VARCHAR', 'NULL'), true)
       OR coalesce(json_type(line, '$.rejected') NOT IN ('VARCHAR', 'NULL'), true)
       THEN 'incomplete'
     ELSE 'ok' END"""

JSONL_LINE_VALIDATION_SQL = f"""
SELECT file, count(*)::BIGINT AS lines,
       {_count_sql("s = 'blank'")} AS blank, {_count_sql("s = 'malformed'")} AS malformed,
       {_count_sql("s = 'not_object'")} AS not_object,
       {_count_sql("s = 'incomplete'")} AS incomplete, {_count_sql("s = 'ok'")} AS ok
FROM (SELECT file, {_LINE_STATUS_SQL} AS s FROM raw_lines) GROUP BY file"""

QUARANTINE_UNUSABLE_ROWS_SQL = f"""
SELECT 'chat_prefs' AS source, record_id AS row_id, 'short_chosen' AS reason FROM chat_prefs
WHERE chosen IS NULL OR len(chosen) < 2
UNION ALL
SELECT 'chat_prefs', record_id, 'short_rejected' FROM chat_prefs
WHERE rejected IS NULL OR len(rejected) < 2
UNION ALL
SELECT 'scored_comparisons', comparison_id, 'null_score' FROM scored_comparisons
WHERE score_0 IS NULL OR score_1 IS NULL
UNION ALL
SELECT 'qa_threads', question_id, 'null_score_in_ranking' FROM qa_threads
WHERE {ANSWERED_KEEP_SQL}
  AND len(list_filter(answers, lambda a: a.pm_score IS NULL)) > 0"""
