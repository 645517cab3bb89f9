"""Pair preparation jobs: one per source shape, plus samples and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.template import chat_template
from prefspark.functions.topic import DEFAULT_KEYWORDS, topic_match
from prefspark.jobs.common import out_path, table
from prefspark.operators import filters, pairs, ranking
from prefspark.operators.leaks import split_without_leaks
from prefspark.operators.ordering import (
    preview, report, seeded_shuffle, shuffled_sample)
from prefspark.plans.mixed import mixed_pairs
from prefspark.plans.prepare import prepare_pairs
from prefspark.sources.splits import read_split, split_path
from prefspark.plans.recipes import RECIPES, prepared_pairs

SEED = 42


def _prepared(spark: SparkSession, tables: str, shape: str, printer=print) -> DataFrame:
    recipe = RECIPES[shape]
    out = prepared_pairs(table(spark, tables, recipe.table), recipe, strict=True, seed=SEED)
    report(out, f"{shape} pairs", printer=printer)
    return out


def prepare_chat_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Chat-list records to shuffled triples: the second message of each list.

    Fails the run if any record's list is null or shorter than two.
    """
    return _prepared(spark, tables, "chat")


def prepare_stack_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """On-topic questions with two scored answers: best answer versus a seeded other."""
    return _prepared(spark, tables, "multi")


def prepare_rated_stem_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Highly rated on-topic pairs with a clear rating gap, as shuffled triples."""
    return _prepared(spark, tables, "rated").select(
        "position", "pair_id", "prompt", "chosen", "rejected")


def prepare_code_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Code preference pairs renamed to triples and shuffled."""
    return _prepared(spark, tables, "renamed")


def prepare_labelled_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Two-reply comparisons to triples by label (label 1 chooses reply B), shuffled."""
    return _prepared(spark, tables, "labelled")


def prepare_scored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Two scored answers to triples (answer 0 only when strictly better), shuffled.

    Fails the run on a null score.
    """
    return _prepared(spark, tables, "scored")


def pairs_from_chat_table(spark: SparkSession, tables: str) -> DataFrame:
    """Chat-list records to triples row by row, keeping ``record_id``; strict."""
    return pairs.pairs_from_chat(table(spark, tables, "chat_prefs"), keep="record_id")


def annotate_scored_split(spark: SparkSession, root: str) -> DataFrame:
    """The split ``<root>/scored/train`` with prompt, chosen and rejected beside every column.

    No filter or shuffle; a null score fails the run. Prints the row count and
    the first row.
    """
    out = pairs.annotate_score_pairs(read_split(spark, root, "scored"))
    rows = out.count()
    print(f"scored split: {rows} rows")
    first = out.take(1)
    if first:
        print(f"scored split: first row {first[0].asDict()}")
    return out


def annotate_score_pairs_lenient(spark: SparkSession, tables: str) -> DataFrame:
    """The scored rule beside the input ids, with null-score rows quarantined."""
    df = table(spark, tables, "scored_comparisons")
    bad = df.where(pairs.null_score()).withColumn("reason", F.lit("null_score"))
    bad.write.mode("overwrite").parquet(out_path(spark, "quarantine", "scored_comparisons"))
    return pairs.annotate_score_pairs(df, strict=False).select(
        "comparison_id", "score_0", "score_1", "prompt", "chosen", "rejected")


def mixed_source_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """All six shapes in one shuffled, source-tagged pairs table.

    Prints the row count per source.
    """
    sources = {shape: table(spark, tables, r.table) for shape, r in RECIPES.items()}
    out = mixed_pairs(sources, seed=SEED)
    for row in out.groupBy("source").count().orderBy("source").collect():
        print(f"mixed pairs: {row['source']}: {row['count']} rows")
    return out


def split_pairs_without_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The pairs of all six shapes, split so that nothing tested on was seen in training.

    Each split is written to a directory of its own, for :func:`read_split`, and
    its row count is printed.
    """
    out = split_without_leaks(mixed_source_pairs(spark, tables)).select(
        "position", "source", "row_id", "prompt", "chosen", "rejected", "group_id", "split")
    root = out_path(spark, "splits")
    for name in ("train", "test"):
        some = out.where(F.col("split") == name)
        some.write.mode("overwrite").parquet(split_path(root, "mixed_pairs", name))
        print(f"mixed pairs: {name}: {some.count()} rows")
    return out


def prepare_pairs_dispatch(spark: SparkSession, tables: str) -> DataFrame:
    """The entry point for the rated source without a cap, written as a table."""
    return prepare_pairs(spark, source="rated", cap=None, tables=tables,
                         output=out_path(spark, "pairs", "rated"))


def stem_sample_templated(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """50 reproducibly sampled, highly rated on-topic pairs with chat-formatted prompts."""
    kept = pairs.pairs_from_plain(filters.filter_rated_pairs(table(spark, tables, "rated_pairs")),
                                  keep="pair_id")
    sample = shuffled_sample(kept, "pair_id", cap, seed=SEED)
    return sample.select("position", "pair_id", chat_template("prompt").alias("prompt"),
                         "chosen", "rejected")


def chat_template_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled pairs with each prompt wrapped in the chat template."""
    df = pairs.pairs_from_label(table(spark, tables, "labelled_pairs"), keep="comparison_id")
    return df.withColumn("prompt", chat_template("prompt"))


def cap_sample(spark: SparkSession, tables: str, n: int = 1000) -> DataFrame:
    """The first ``n`` labelled comparisons of the seeded shuffle."""
    df = table(spark, tables, "labelled_pairs").select(
        "comparison_id", "history", "human_ref_A", "human_ref_B", "labels")
    out = shuffled_sample(df, "comparison_id", n, seed=SEED)
    return out.select("comparison_id", "position", "history", "human_ref_A", "human_ref_B",
                      "labels")


def preview_first(spark: SparkSession, tables: str) -> DataFrame:
    """The code pair at shuffled position 0."""
    df = pairs.pairs_from_columns(table(spark, tables, "code_pairs"), keep="pair_id")
    first = shuffled_sample(df, "pair_id", 1, seed=SEED)
    return preview(first).select("pair_id", "prompt", "chosen", "rejected")


def shuffle_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded, partitioning-independent position of every code pair."""
    # Read straight from the file, so the row order is the same on every attempt.
    return seeded_shuffle(table(spark, tables, "code_pairs").select("pair_id"), "pair_id",
                          SEED, stable_input=True)


def rank_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Every scored answer with its rank inside its question (0 is best)."""
    return ranking.rank_answers(table(spark, tables, "qa_threads"))


def filter_rated_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Rated rows that are on topic, rated at least 4.0 and beat the rejected by 0.5."""
    return filters.filter_rated_pairs(table(spark, tables, "rated_pairs"))


def filter_answered_questions(spark: SparkSession, tables: str) -> DataFrame:
    """On-topic questions with at least two numerically scored answers."""
    return filters.filter_answered_questions(table(spark, tables, "qa_threads"))


def topic_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each rated prompt is on topic."""
    df = table(spark, tables, "rated_pairs")
    return df.select("pair_id", topic_match("prompt").alias("is_topic"))


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests to check the jobs above. The keyword test lower-cases like Python
# and Java do: DuckDB folds a dotted capital I to a plain "i", Spark to "i"
# plus a combining dot, so the SQL spells that out first. NaN is tested by its
# text form, because DuckDB can fold isnan() to false once a column has been
# filtered on IS NOT NULL.
KEYWORDS_SQL = "[" + ", ".join("'" + k.replace("'", "''") + "'" for k in DEFAULT_KEYWORDS) + "]"


def topic_sql(x: str) -> str:
    lowered = f"lower(replace({x}, 'İ', 'i' || chr(775)))"
    return (f"coalesce(len(list_filter({KEYWORDS_SQL}, lambda k: contains({lowered}, k))) > 0,"
            " false)")


TEMPLATE_SQL = ("'<|im_start|>user' || chr(10) || {x} || '<|im_end|>' || chr(10) || "
                 "'<|im_start|>assistant' || chr(10)")

RATED_KEEP_SQL = (
    f"{topic_sql('prompt')} AND rating IS NOT NULL AND lower((rating)::VARCHAR) <> 'nan' "
    "AND rating >= 4.0::DOUBLE AND rejected_rating IS NOT NULL "
    "AND lower((rating - rejected_rating)::VARCHAR) <> 'nan' AND rating - rejected_rating >= 0.5::DOUBLE")

FILTER_RATED_PAIRS_SQL = f"SELECT * FROM rated_pairs WHERE {RATED_KEEP_SQL}"

TOPIC_FLAG_SQL = f"SELECT pair_id, {topic_sql('prompt')} AS is_topic FROM rated_pairs"


def shuffled_sql(id_col: str) -> str:
    return (f"row_number() OVER (ORDER BY md5('42:shuffle:' || {id_col}::VARCHAR), "
            f"{id_col}) - 1")


PREPARE_RATED_STEM_PAIRS_SQL = f"""
SELECT {shuffled_sql('pair_id')} AS position, pair_id, prompt, chosen, rejected
FROM rated_pairs WHERE {RATED_KEEP_SQL}"""

STEM_SAMPLE_TEMPLATED_SQL = f"""
SELECT position, pair_id, {TEMPLATE_SQL.format(x='prompt')} AS prompt, chosen, rejected
FROM ({PREPARE_RATED_STEM_PAIRS_SQL}) WHERE position < 50"""

PREPARE_CODE_PAIRS_SQL = f"""
SELECT pair_id, {shuffled_sql('pair_id')} AS position, input AS prompt,
       accepted AS chosen, rejected
FROM code_pairs"""

SHUFFLE_POSITIONS_SQL = f"SELECT pair_id, {shuffled_sql('pair_id')} AS position FROM code_pairs"

PREVIEW_FIRST_SQL = f"""
SELECT pair_id, prompt, chosen, rejected FROM ({PREPARE_CODE_PAIRS_SQL}) WHERE position = 0"""

_LABEL_SQL = """comparison_id, history AS prompt,
       CASE WHEN labels = 1 THEN human_ref_B ELSE human_ref_A END AS chosen,
       CASE WHEN labels = 1 THEN human_ref_A ELSE human_ref_B END AS rejected"""

PREPARE_LABELLED_PAIRS_SQL = f"""
SELECT {_LABEL_SQL}, {shuffled_sql('comparison_id')} AS position FROM labelled_pairs"""

CHAT_TEMPLATE_PROMPTS_SQL = f"""
SELECT comparison_id, {TEMPLATE_SQL.format(x='prompt')} AS prompt, chosen, rejected
FROM (SELECT {_LABEL_SQL} FROM labelled_pairs)"""

CAP_SAMPLE_SQL = f"""
SELECT * FROM (
  SELECT comparison_id, {shuffled_sql('comparison_id')} AS position, history,
         human_ref_A, human_ref_B, labels
  FROM labelled_pairs) WHERE position < 1000"""

SCORED_ANSWERS_SQL = """
SELECT question_id, idx, a.answer_id AS answer_id, a.pm_score AS pm_score, a.text AS text,
       row_number() OVER (PARTITION BY question_id ORDER BY a.pm_score DESC, idx) - 1 AS rank,
       count(*) OVER (PARTITION BY question_id) AS n
FROM (SELECT question_id, unnest(answers) AS a,
             unnest(generate_series(0, len(answers) - 1)) AS idx FROM qa_threads)
WHERE a.pm_score IS NOT NULL AND lower((a.pm_score)::VARCHAR) <> 'nan'"""

RANK_ANSWERS_SQL = f"""
SELECT question_id, rank::INTEGER AS rank, idx::INTEGER AS list_index, answer_id, pm_score,
       text
FROM ({SCORED_ANSWERS_SQL})"""

ANSWERED_KEEP_SQL = (
    f"{topic_sql('question')} AND len(list_filter(coalesce(answers, []), lambda a: "
    "a.pm_score IS NOT NULL AND lower((a.pm_score)::VARCHAR) <> 'nan')) >= 2")

FILTER_ANSWERED_QUESTIONS_SQL = f"SELECT * FROM qa_threads WHERE {ANSWERED_KEEP_SQL}"

_STACK_TRIPLES_SQL = f"""
SELECT q.question_id, q.question AS prompt, top.text AS chosen, pick.text AS rejected
FROM (SELECT * FROM qa_threads WHERE {ANSWERED_KEEP_SQL}) q
JOIN ({SCORED_ANSWERS_SQL}) top ON top.question_id = q.question_id AND top.rank = 0
JOIN ({SCORED_ANSWERS_SQL}) pick ON pick.question_id = q.question_id
 AND pick.rank = 1 + (('0x' || substr(md5('42:pick:' || q.question_id::VARCHAR), 1, 15))
                      ::BIGINT % (pick.n - 1))"""

PREPARE_STACK_PAIRS_SQL = f"""
SELECT question_id, {shuffled_sql('question_id')} AS position, prompt, chosen, rejected
FROM ({_STACK_TRIPLES_SQL})"""

_SCORE_RULE_SQL = "score_0 > score_1 AND lower((score_0)::VARCHAR) <> 'nan' AND lower((score_1)::VARCHAR) <> 'nan'"

ANNOTATE_SCORE_PAIRS_LENIENT_SQL = f"""
SELECT comparison_id, score_0, score_1, question.full_text AS prompt,
       CASE WHEN {_SCORE_RULE_SQL} THEN answer_0 ELSE answer_1 END AS chosen,
       CASE WHEN {_SCORE_RULE_SQL} THEN answer_1 ELSE answer_0 END AS rejected
FROM scored_comparisons WHERE score_0 IS NOT NULL AND score_1 IS NOT NULL"""

MIXED_SOURCE_PAIRS_SQL = f"""
WITH u AS (
  SELECT 'multi' AS source, question_id AS row_id, prompt, chosen, rejected
  FROM ({_STACK_TRIPLES_SQL})
  UNION ALL
  SELECT 'rated', pair_id, prompt, chosen, rejected FROM rated_pairs WHERE {RATED_KEEP_SQL}
  UNION ALL
  SELECT 'renamed', pair_id, input, accepted, rejected FROM code_pairs
  UNION ALL
  SELECT 'labelled', comparison_id, prompt, chosen, rejected
  FROM (SELECT {_LABEL_SQL} FROM labelled_pairs)
  UNION ALL
  SELECT 'scored', comparison_id, prompt, chosen, rejected
  FROM ({ANNOTATE_SCORE_PAIRS_LENIENT_SQL})
  UNION ALL
  SELECT 'chat', record_id, prompt, chosen[2].content, rejected[2].content FROM chat_prefs
  WHERE len(chosen) >= 2 AND len(rejected) >= 2)
SELECT source, row_id,
       row_number() OVER (ORDER BY md5('42:shuffle:' || source || ':' || row_id::VARCHAR),
                          source, row_id) - 1 AS position,
       prompt, chosen, rejected
FROM u"""

PREPARE_PAIRS_DISPATCH_SQL = f"""
SELECT position, prompt, chosen, rejected FROM ({PREPARE_RATED_STEM_PAIRS_SQL})"""

CHAT_TRIPLES_SQL = """
SELECT record_id, prompt, chosen[2].content AS chosen, rejected[2].content AS rejected
FROM chat_prefs
WHERE chosen IS NOT NULL AND rejected IS NOT NULL AND len(chosen) >= 2 AND len(rejected) >= 2"""

RATED_TRIPLES_SQL = f"""
SELECT pair_id, prompt, chosen, rejected FROM rated_pairs WHERE {RATED_KEEP_SQL}"""
