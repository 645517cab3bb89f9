"""Tokenized-pair jobs: encoding, budgets, batches and epoch schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.template import chat_template
from prefspark.jobs.common import table
from prefspark.operators import pairs
from prefspark.operators.batching import epoch_schedule, pad_batches
from prefspark.operators.budget import fit_token_budget as fit_budget
from prefspark.operators.tokens import (
    DEFAULT_LIMITS, EOS_PIECE, encode, piece_id, tokenize_pairs, vocab_rows)
from prefspark.operators.word_pairs import reply_logps
from prefspark.jobs.files import TEMPLATE_JSONL_QUARANTINED_SQL
from prefspark.plans.jsonl import template_then_tokenize

IDS = ("prompt_input_ids", "chosen_input_ids", "rejected_input_ids")


def _pad_id(spark: SparkSession, tables: str) -> int:
    pad = piece_id(table(spark, tables, "vocab"), EOS_PIECE)
    if pad is None:
        raise ValueError(f"vocabulary has no {EOS_PIECE!r} piece to pad with")
    return pad


def tokenize_scored_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Scored-source triples encoded with the 128/384/384 limits, plus full token counts.

    Rows with a null score are dropped.
    """
    df = pairs.pairs_from_scores(table(spark, tables, "scored_comparisons"), strict=False,
                                 keep="comparison_id")
    return encode(df, dict(zip(IDS, ("prompt", "chosen", "rejected"))),
                  table(spark, tables, "vocab"), key="comparison_id",
                  limits=dict(zip(IDS, DEFAULT_LIMITS.values())), counts=True).select(
        "comparison_id", *IDS,
        *[F.col(f"{i}_tokens").alias(f"{n}_tokens")
          for i, n in zip(IDS, ("prompt", "chosen", "rejected"))])


def fit_token_budget(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenized pairs fitted to 128 prompt and 512 total tokens, with a cut flag."""
    return fit_budget(table(spark, tables, "token_pairs"))


def pad_batches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenized pairs shuffled into padded micro-batches of 2 and steps of 4."""
    out = pad_batches(table(spark, tables, "token_pairs"), _pad_id(spark, tables),
                      stable_input=True)
    return out.select("pair_id", "position", "batch", "step", "prompt_ids", "prompt_mask",
                      "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask")


def epoch_batch_schedule(spark: SparkSession, tables: str, epochs: int = 3) -> DataFrame:
    """Three epochs of shuffled micro-batches and steps over the tokenized pairs."""
    df = table(spark, tables, "token_pairs").select("pair_id")
    return epoch_schedule(df, epochs=epochs, stable_input=True).select(
        "epoch", "pair_id", "position", "batch", "step")


def batch_ready_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Code pairs to padded training batches.

    Template the prompt, tokenize without truncation (null text as an empty
    list), fit the 128/512 budget, shuffle by pair id and batch.
    """
    df = pairs.pairs_from_columns(table(spark, tables, "code_pairs"), keep="pair_id")
    templated = df.withColumn("prompt", chat_template("prompt"))
    ids = encode(templated, dict(zip(IDS, ("prompt", "chosen", "rejected"))),
                 table(spark, tables, "vocab"), key="pair_id", null_as_empty=True)
    fitted = fit_budget(ids)
    out = pad_batches(fitted, _pad_id(spark, tables))
    return out.select("pair_id", "position", "batch", "step", "truncated", "prompt_ids",
                      "prompt_mask", "chosen_ids", "chosen_mask", "rejected_ids",
                      "rejected_mask")


def template_then_tokenize_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Exported JSON lines templated and tokenized in one run (bad lines dropped)."""
    return template_then_tokenize(table(spark, tables, "raw_lines"),
                                  table(spark, tables, "vocab"))


def baseline_reply_logps(spark: SparkSession, tables: str) -> DataFrame:
    """Both replies of every rated pair scored once by a word-pair baseline model."""
    vocab = table(spark, tables, "vocab")
    # Re-delivered rows are identical copies of their pair.
    unique = table(spark, tables, "rated_pairs").select(
        "pair_id", "prompt", "chosen", "rejected").dropDuplicates(["pair_id"])
    ids = fit_budget(tokenize_pairs(unique, vocab, key="pair_id", limits=None)).drop("truncated")
    return reply_logps(ids, "pair_id", vocab_rows(vocab), _pad_id(spark, tables))


# Reference SQL (DuckDB) for the token jobs, used by the tests.
def ids_sql(x: str, limit: int | None = None) -> str:
    pieces = f"list_filter(regexp_split_to_array({x}, '[ \\t\\r\\n]+'), lambda p: p <> '')"
    if limit is not None:
        pieces = f"list_slice({pieces}, 1, {limit})"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE list_transform({pieces}, lambda p: "
            "coalesce(map_extract_value(v.m, p), v.unk)::INTEGER) END")


VOCAB_SQL = """(SELECT map(list(piece ORDER BY piece), list(token_id ORDER BY piece)) AS m,
        (SELECT min(token_id) FROM vocab WHERE piece = '<unk>') AS unk FROM vocab) v"""

TOKENIZE_SCORED_PAIRS_SQL = f"""
WITH t AS (
  SELECT comparison_id, question.full_text AS prompt,
         CASE WHEN score_0 > score_1 AND lower((score_0)::VARCHAR) <> 'nan' AND lower((score_1)::VARCHAR) <> 'nan'
              THEN answer_0 ELSE answer_1 END AS chosen,
         CASE WHEN score_0 > score_1 AND lower((score_0)::VARCHAR) <> 'nan' AND lower((score_1)::VARCHAR) <> 'nan'
              THEN answer_1 ELSE answer_0 END AS rejected
  FROM scored_comparisons WHERE score_0 IS NOT NULL AND score_1 IS NOT NULL)
SELECT comparison_id, {ids_sql('prompt', 128)} AS prompt_input_ids,
       {ids_sql('chosen', 384)} AS chosen_input_ids,
       {ids_sql('rejected', 384)} AS rejected_input_ids,
       len(regexp_extract_all(prompt, '[^ \\t\\r\\n]+'))::BIGINT AS prompt_tokens,
       len(regexp_extract_all(chosen, '[^ \\t\\r\\n]+'))::BIGINT AS chosen_tokens,
       len(regexp_extract_all(rejected, '[^ \\t\\r\\n]+'))::BIGINT AS rejected_tokens
FROM t, {VOCAB_SQL}"""

def _fit_sql(source: str, extra: str = "") -> str:
    return f"""
WITH k AS (
  SELECT *, CASE WHEN len(prompt_input_ids) > 128
                 THEN list_slice(prompt_input_ids, len(prompt_input_ids) - 127,
                                 len(prompt_input_ids))
                 ELSE prompt_input_ids END AS kp
  FROM ({source})),
b AS (SELECT *, 512 - coalesce(len(kp), 0) AS budget FROM k)
SELECT pair_id, {extra}kp AS prompt_input_ids,
       list_slice(chosen_input_ids, 1, budget) AS chosen_input_ids,
       list_slice(rejected_input_ids, 1, budget) AS rejected_input_ids,
       coalesce(len(prompt_input_ids), 0) > 128 OR coalesce(len(chosen_input_ids), 0) > budget
         OR coalesce(len(rejected_input_ids), 0) > budget AS truncated
FROM b"""


FIT_TOKEN_BUDGET_SQL = _fit_sql("SELECT * FROM token_pairs")


def _pad_sql(ids: str, side: str) -> tuple[str, str]:
    length = f"len(coalesce({ids}, []::INTEGER[]))"
    gap = f"(max({length}) OVER (PARTITION BY batch) - {length})"
    pad = f"list_transform(range({gap}), lambda x: p.pad)::INTEGER[]"
    ones = f"list_transform(range({length}), lambda x: 1)::INTEGER[]"
    zeros = f"list_transform(range({gap}), lambda x: 0)::INTEGER[]"
    body = f"coalesce({ids}, []::INTEGER[])"
    if side == "left":
        return f"list_concat({pad}, {body})", f"list_concat({zeros}, {ones})"
    return f"list_concat({body}, {pad})", f"list_concat({ones}, {zeros})"


_PROMPT_PAD = _pad_sql("prompt_input_ids", "left")
_CHOSEN_PAD = _pad_sql("chosen_input_ids", "right")
_REJECTED_PAD = _pad_sql("rejected_input_ids", "right")

def _padded_sql(source: str, extra: str = "") -> str:
    return f"""
WITH s AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:shuffle:' || pair_id::VARCHAR), pair_id) - 1
    AS position FROM ({source})),
b AS (SELECT *, position // 2 AS batch, position // 8 AS step FROM s)
SELECT pair_id, position, batch, step, {extra}
       {_PROMPT_PAD[0]} AS prompt_ids, {_PROMPT_PAD[1]} AS prompt_mask,
       {_CHOSEN_PAD[0]} AS chosen_ids, {_CHOSEN_PAD[1]} AS chosen_mask,
       {_REJECTED_PAD[0]} AS rejected_ids, {_REJECTED_PAD[1]} AS rejected_mask
FROM b, (SELECT min(token_id) AS pad FROM vocab WHERE piece = '<|endoftext|>') p"""


PAD_BATCHES_SQL = _padded_sql("SELECT * FROM token_pairs")

_TEMPLATED_CODE_IDS_SQL = f"""
SELECT pair_id, coalesce({ids_sql('prompt')}, []) AS prompt_input_ids,
       coalesce({ids_sql('chosen')}, []) AS chosen_input_ids,
       coalesce({ids_sql('rejected')}, []) AS rejected_input_ids
FROM (SELECT pair_id, '<|im_start|>user' || chr(10) || input || '<|im_end|>' || chr(10) ||
             '<|im_start|>assistant' || chr(10) AS prompt, accepted AS chosen, rejected
      FROM code_pairs), {VOCAB_SQL}"""

BATCH_READY_PAIRS_SQL = _padded_sql(_fit_sql(_TEMPLATED_CODE_IDS_SQL), "truncated, ")

_RATED_IDS_SQL = f"""
SELECT pair_id, {ids_sql('prompt')} AS prompt_input_ids, {ids_sql('chosen')} AS chosen_input_ids,
       {ids_sql('rejected')} AS rejected_input_ids
FROM (SELECT DISTINCT pair_id, prompt, chosen, rejected FROM rated_pairs), {VOCAB_SQL}"""

BASELINE_REPLY_LOGPS_SQL = f"""
WITH t AS ({_fit_sql(_RATED_IDS_SQL)}),
r AS (SELECT pair_id, side, ids, list_concat([coalesce(prompt_input_ids[-1],
             (SELECT min(token_id) FROM vocab WHERE piece = '<|endoftext|>'))], ids) AS before
      FROM (SELECT pair_id, prompt_input_ids, 'chosen' AS side, chosen_input_ids AS ids FROM t UNION ALL
            SELECT pair_id, prompt_input_ids, 'rejected', rejected_input_ids FROM t)),
w AS (SELECT pair_id, side, unnest(before[:-2]) AS a, unnest(ids) AS b FROM r WHERE len(ids) > 0),
ab AS (SELECT a, b, count(*) AS n, sum(count(*)) OVER (PARTITION BY a) AS n_a FROM w GROUP BY a, b),
s AS (SELECT pair_id, side, sum(ln((n + 1) / (n_a + (SELECT count(*) FROM vocab)))) AS logp
      FROM w JOIN ab USING (a, b) GROUP BY pair_id, side),
f AS (SELECT r.pair_id, r.side, CASE WHEN ids IS NOT NULL THEN coalesce(logp, 0) END AS logp,
             len(ids)::BIGINT AS tokens FROM r LEFT JOIN s USING (pair_id, side))
SELECT pair_id, max(logp) FILTER (WHERE side = 'chosen') AS ref_chosen,
       max(logp) FILTER (WHERE side = 'rejected') AS ref_rejected,
       max(tokens) FILTER (WHERE side = 'chosen') AS chosen_tokens,
       max(tokens) FILTER (WHERE side = 'rejected') AS rejected_tokens
FROM f GROUP BY pair_id"""

EPOCH_BATCH_SCHEDULE_SQL = """
WITH e AS (SELECT unnest([0, 1, 2]) AS epoch),
n AS (SELECT count(*) AS n FROM token_pairs),
k AS (
  SELECT e.epoch, t.pair_id,
         CASE WHEN e.epoch = 0 THEN md5('42:shuffle:' || t.pair_id::VARCHAR)
              ELSE md5('42:shuffle:' || e.epoch::VARCHAR || ':' || t.pair_id::VARCHAR) END AS key
  FROM token_pairs t, e),
p AS (SELECT epoch, pair_id,
             row_number() OVER (PARTITION BY epoch ORDER BY key, pair_id) - 1 AS position FROM k)
SELECT epoch::INTEGER AS epoch, pair_id, position, position // 2 AS batch,
       epoch * ((((n.n + 1) // 2) + 3) // 4) + (position // 2) // 4 AS step
FROM p, n"""

TEMPLATE_THEN_TOKENIZE_JSONL_SQL = f"""
WITH q AS ({TEMPLATE_JSONL_QUARANTINED_SQL.replace("SELECT file, line_no, status,",
                                                   "SELECT file, line_no, status, doc,", 1)}),
ok AS (
  SELECT file, line_no, prompt, json_extract_string(doc, '$.chosen') AS chosen,
         json_extract_string(doc, '$.rejected') AS rejected
  FROM q
  WHERE status = 'ok'
    AND coalesce(json_type(doc, '$.chosen') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(doc, '$.rejected') IN ('VARCHAR', 'NULL'), true))
SELECT file, line_no, {ids_sql('prompt', 128)} AS prompt_input_ids,
       {ids_sql('chosen', 384)} AS chosen_input_ids,
       {ids_sql('rejected', 384)} AS rejected_input_ids
FROM ok, {VOCAB_SQL}"""
