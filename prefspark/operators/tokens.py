"""Word-level tokenization against a vocabulary table.

Texts are split on runs of space, tab, CR and LF (empty pieces dropped) and
each piece is looked up in a ``(token_id, piece)`` table by exact,
case-sensitive match; a piece not in the table maps to the ``<unk>`` id. No
special tokens are added and nothing is padded.

Two ways to look pieces up, chosen by the vocabulary's checked row count:

* ``lookup`` (up to :data:`LOOKUP_VOCAB_ROWS` rows): the vocabulary is
  collected once and broadcast as a dictionary, and an Arrow-batched pandas
  function splits each batch of texts and looks the pieces up inside the
  task. Rows stay where they are: no exchange at all.
* ``join`` (larger vocabularies): pieces are exploded with their positions,
  joined to the vocabulary (the planner picks the join by its size), and gathered back per row in one exchange. Truncation
  happens before the explode, so text beyond a limit is never joined.

Both give the same ids. Spark has no constant-time lookup expression (a map
literal is searched linearly), so the in-task dictionary is what keeps a
tokenization free of any shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from prefspark.functions.text import TOKEN_SEPARATOR, token_pieces

UNK_PIECE = "<unk>"
EOS_PIECE = "<|endoftext|>"
#: Vocabularies up to this many rows are looked up from an in-task dictionary
#: (every Python worker holds one copy, some tens of megabytes at this size).
LOOKUP_VOCAB_ROWS = 500_000

#: Limits of the explicit-tokenizing trainer: prompt, chosen, rejected.
DEFAULT_LIMITS = {"prompt": 128, "chosen": 384, "rejected": 384}


def piece_id(vocab: DataFrame, piece: str) -> int | None:
    """The token id of one exact piece (the smallest, should the piece repeat)."""
    row = vocab.where(F.col("piece") == F.lit(piece)).agg(F.min("token_id")).first()
    return None if row is None else row[0]


def lookup_table(vocab: DataFrame) -> DataFrame:
    """``(piece, token_id)`` with one id per piece; the planner picks the join by its size."""
    return vocab.groupBy("piece").agg(F.min("token_id").alias("token_id"))


def vocab_rows(vocab: DataFrame) -> int:
    """The vocabulary's row count, which decides how pieces are looked up."""
    return vocab.count()


def _unk_and_rows(vocab: DataFrame, unk_piece: str) -> tuple[int, int]:
    """The unknown piece's id and the vocabulary's row count, in one small job."""
    row = vocab.agg(F.min(F.when(F.col("piece") == F.lit(unk_piece), F.col("token_id")))
                    .alias("unk"), F.count(F.lit(1)).alias("rows")).first()
    if row["unk"] is None:
        raise ValueError(f"vocabulary has no {unk_piece!r} piece")
    return row["unk"], row["rows"]


def _entry_of(field_index: int):
    def entry(piece, pos):
        return F.struct(F.lit(field_index).alias("f"), pos.alias("pos"), piece.alias("piece"))
    return entry


def _field_is(field_index: int):
    def test(e):
        return e["f"] == F.lit(field_index)
    return test


def _ids_function(table, unk: int, limit: int | None):
    """An Arrow-batched function from texts to id lists, over a broadcast dictionary."""
    separator = re.compile(TOKEN_SEPARATOR)

    @pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        pieces_of = table.value

        def one(text):
            if text is None:
                return None
            pieces = [p for p in separator.split(text) if p]
            if limit is not None:
                pieces = pieces[:limit]
            return [pieces_of.get(p, unk) for p in pieces]

        return texts.map(one)

    return ids


def _encode_in_task(df: DataFrame, texts: Mapping[str, Column | str], vocab: DataFrame,
                    carry: list[str], limits: dict[str, int], counts: bool,
                    null_as_empty: bool, unk: int) -> DataFrame:
    pairs = vocab.groupBy("piece").agg(F.min("token_id").alias("token_id")).toPandas()
    table = df.sparkSession.sparkContext.broadcast(
        dict(zip(pairs["piece"], pairs["token_id"].astype(int))))
    out = [F.col(c) for c in carry]
    for name, text in texts.items():
        col = F.col(text) if isinstance(text, str) else text
        ids = _ids_function(table, unk, limits.get(name))(col)
        if null_as_empty:
            ids = F.coalesce(ids, F.array().cast("array<int>"))
        out.append(ids.alias(name))
    if counts:
        for name, text in texts.items():
            col = F.col(text) if isinstance(text, str) else text
            out.append(F.size(token_pieces(col)).cast("bigint").alias(f"{name}_tokens"))
    return df.select(*out)


def encode(df: DataFrame, texts: Mapping[str, Column | str], vocab: DataFrame,
           carry: Sequence[str] = (), limits: Mapping[str, int] | None = None,
           counts: bool = False, null_as_empty: bool = False,
           unk_piece: str = UNK_PIECE, key: Sequence[str] | str | None = None,
           method: str = "auto") -> DataFrame:
    """Encode several text columns of each row to token-id arrays.

    ``texts`` maps an output name to a text column; the result has the
    ``carry`` columns, then ``<name>`` as ``array<int>`` for each text (and
    ``<name>_tokens``, the untruncated piece count, when ``counts``). A null
    text gives a null array (an empty one with ``null_as_empty``) and an
    empty text an empty array. ``limits`` keeps the first n ids of a field.

    ``method`` is ``lookup`` (in-task dictionary, no exchange), ``join``, or
    ``auto``: ``lookup`` when the vocabulary has at most
    :data:`LOOKUP_VOCAB_ROWS` rows. With ``join``, one exchange gathers each
    row's ids back; partial aggregation runs in the task that exploded the
    row, so each row crosses the network once.

    ``key`` names columns that identify a row (unique, never null); they are
    carried, and the join gathers rows by them. Without a key the join uses a
    generated row number, which is stable under task retries only when the
    input's row order is (a file scan, or rows sorted within their
    partitions), so pass a key for input that comes out of an aggregation or
    a join.
    """
    unk, vocab_rows = _unk_and_rows(vocab, unk_piece)
    names = list(texts)
    limits = dict(limits or {})
    keys = [key] if isinstance(key, str) else list(key or [])
    carry = list(dict.fromkeys([*keys, *carry]))
    if method not in ("auto", "lookup", "join"):
        raise ValueError(f"method must be 'auto', 'lookup' or 'join', got {method!r}")
    if method == "lookup" and vocab_rows > LOOKUP_VOCAB_ROWS:
        raise ValueError(f"a vocabulary of {vocab_rows} rows is too large to look up in "
                         f"each task (at most {LOOKUP_VOCAB_ROWS}); use method='join'")
    if method == "lookup" or (method == "auto" and vocab_rows <= LOOKUP_VOCAB_ROWS):
        return _encode_in_task(df, texts, vocab, carry, limits, counts, null_as_empty, unk)
    base = df.select(*carry, *[(F.col(c) if isinstance(c, str) else c).alias(f"__text{i}")
                               for i, c in enumerate(texts.values())])
    if keys:
        # Rows that repeat a key stay apart; sorted first, a retried task numbers them alike.
        base = base.sortWithinPartitions(*keys, F.xxhash64(*[f"__text{i}" for i in range(len(names))]))
    base = base.withColumn("__row", F.monotonically_increasing_id())
    rows = [*keys, "__row"]
    entries = []
    extra = []
    for i, name in enumerate(names):
        pieces = token_pieces(F.col(f"__text{i}"))
        if counts:
            extra.append(F.size(pieces).cast("bigint").alias(f"__count{i}"))
        if name in limits:
            pieces = F.slice(pieces, 1, int(limits[name]))
        entries.append(F.transform(F.coalesce(pieces, F.array().cast("array<string>")),
                                   _entry_of(i)))
        extra.append(F.col(f"__text{i}").isNull().alias(f"__null{i}"))
    keep = [c for c in carry if c not in rows]
    # Per-row values are computed before the explode, so each is evaluated
    # once per row rather than once per piece, and the texts themselves are
    # not carried past it.
    prepared = base.select(*rows, *keep, *extra, F.concat(*entries).alias("__entries"))
    side = [f"__null{i}" for i in range(len(names))] + \
        ([f"__count{i}" for i in range(len(names))] if counts else [])
    exploded = prepared.select(*rows, *keep, *side,
                               F.explode_outer("__entries").alias("__e"))
    table = lookup_table(vocab)
    joined = exploded.join(table, exploded["__e.piece"] == table["piece"], "left")
    entry = F.struct(F.col("__e.f").alias("f"), F.col("__e.pos").alias("pos"),
                     F.coalesce(F.col("token_id"), F.lit(unk)).cast("int").alias("id"))
    gathered = joined.groupBy(*rows).agg(
        *[F.first(c).alias(c) for c in [*keep, *side]],
        F.array_sort(F.collect_list(F.when(F.col("__e").isNotNull(), entry))).alias("__ids"))
    out = [F.col(c) for c in carry]
    for i, name in enumerate(names):
        ids = F.transform(F.filter(F.col("__ids"), _field_is(i)), lambda e: e["id"])
        if not null_as_empty:
            ids = F.when(~F.col(f"__null{i}"), ids)
        out.append(ids.alias(name))
    if counts:
        for i, name in enumerate(names):
            out.append(F.col(f"__count{i}").alias(f"{name}_tokens"))
    return gathered.select(*out)


def piece_lookups(df: DataFrame, texts: Mapping[str, Column | str], vocab: DataFrame,
                  unk_piece: str = UNK_PIECE) -> DataFrame:
    """One row per piece: ``field`` name and whether it is unknown.

    For statistics over pieces (no regrouping by row, so no per-row exchange).
    """
    unk, vocab_rows = _unk_and_rows(vocab, unk_piece)
    stacked = None
    for name, col in texts.items():
        part = df.select(F.lit(name).alias("field"),
                         F.explode(token_pieces(F.col(col) if isinstance(col, str) else col))
                         .alias("piece"))
        stacked = part if stacked is None else stacked.unionByName(part)
    table = lookup_table(vocab)
    joined = stacked.join(table, "piece", "left")
    token = F.coalesce(F.col("token_id"), F.lit(unk))
    return joined.select("field", (token == F.lit(unk)).alias("unknown"))


def tokenize_pairs(df: DataFrame, vocab: DataFrame, carry: Sequence[str] = (),
                   limits: Mapping[str, int] | None = DEFAULT_LIMITS,
                   key: Sequence[str] | str | None = None, method: str = "auto") -> DataFrame:
    """Replace ``prompt``, ``chosen``, ``rejected`` by ``*_input_ids``.

    Keeps the first 128 / 384 / 384 ids by default; ``limits=None`` keeps all.
    ``key`` names columns identifying a row, as for :func:`encode`.
    """
    ids = {"prompt_input_ids": "prompt", "chosen_input_ids": "chosen",
           "rejected_input_ids": "rejected"}
    caps = None if limits is None else {
        f"{field}_input_ids": n for field, n in limits.items()}
    return encode(df, ids, vocab, carry=list(carry), limits=caps, key=key, method=method)
