"""Reproducible order: dense positions, seeded shuffle, caps and preview.

Positions are computed without moving all rows to one task. Rows are
range-partitioned on the sort key (Spark samples the key to pick balanced
boundaries), sorted inside each partition, and numbered there; a table of one
row count per partition (as many rows as partitions, so its size is bounded
by configuration, not by the data) is turned into running offsets and
broadcast back. Spark samples new boundaries whenever it plans such an
exchange, so the partitioned rows are stored once, and both the counts and the
result are read from there. A row's position is its partition's offset plus its index in
the partition, which equals its rank in the global order whatever the
partition boundaries turn out to be.

Rows with equal sort keys (re-delivered copies of one record, say) get a
per-row tiebreaker before the range exchange, so even a group holding a large
share of all rows is spread over many range partitions instead of landing in
one task. Those rows are identical in the sort key, so which of them takes
which of their adjacent positions is immaterial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prefspark.functions.hashing import shuffle_key
from prefspark.session import ensure_checkpoint_dir

#: Leading hex digits of the shuffle key by which rows are counted for a cap.
_PREFIX = 4
#: Largest sample that one task sorts.
TOP_ROWS = 10_000

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _hashable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _hashable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_hashable(f.dataType) for f in dtype.fields)
    return True


def _row_hash(df: DataFrame) -> Column:
    """A hash of every column Spark can hash (maps and variants cannot be)."""
    cols = [F.col(f"`{f.name}`") for f in df.schema.fields if _hashable(f.dataType)]
    return F.xxhash64(*cols) if cols else F.lit(0)


def with_positions(df: DataFrame, order_by: Sequence[Column | str],
                   position: str = "position",
                   num_partitions: int | None = None,
                   unique_keys: bool = False,
                   stable_input: bool = False) -> DataFrame:
    """Add ``position``: the 0-based rank of each row under ``order_by`` (ascending).

    Positions are dense and unique. Rows whose keys tie are placed next to
    each other in an arbitrary order.

    The partitioned rows are written to the session's checkpoint folder, which
    must be shared storage, as ``spark.checkpoint.dir`` names it.

    The tiebreaker is a row number, so a retried task must see its rows in
    the same order. Input read from files or storage with row-wise steps only
    does (say so with ``stable_input``); otherwise each input partition is first sorted by the
    keys and a hash of the whole row (as Spark does before a round-robin
    repartition), so rows that still tie are identical and interchangeable.
    With ``unique_keys`` (the caller knows no two rows share their keys) no
    tiebreaker is needed at all.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(order_by)
    tie, part, idx, offset, count = "__tie", "__part", "__idx", "__offset", "__rows"
    if unique_keys:
        ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    else:
        if not stable_input:
            df = df.sortWithinPartitions(*keys, _row_hash(df))
        ranged = (df.withColumn(tie, F.monotonically_increasing_id())
                  .repartitionByRange(parts, *keys, F.col(tie))
                  .sortWithinPartitions(*keys, F.col(tie)))
    ordered = materialized(
        ranged
        .withColumn(part, F.spark_partition_id())
        .withColumn(idx, F.monotonically_increasing_id()
                    .bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
        .drop(tie)
    )
    # One row per partition: at most `parts` rows, so the window below and the
    # broadcast are bounded by configuration.
    per_part = ordered.groupBy(part).agg(F.count(F.lit(1)).alias(count))
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        part, F.coalesce(F.sum(count).over(running), F.lit(0)).cast("bigint").alias(offset))
    return (ordered.join(F.broadcast(offsets), part)
            .withColumn(position, (F.col(offset) + F.col(idx)).cast("bigint"))
            .drop(part, idx, offset))


def seeded_shuffle(df: DataFrame, id_col: str | Sequence[str], seed: int = 42,
                   position: str = "position",
                   key_parts: Sequence[Column | str] | None = None,
                   stable_input: bool = False) -> DataFrame:
    """Add a reproducible shuffled ``position``, independent of partitioning.

    Rows are ordered by the hex MD5 of ``"<seed>:shuffle:<key parts>"``, then
    by the id columns. ``key_parts`` defaults to the id columns.
    ``stable_input`` is as for :func:`with_positions`.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    parts = list(key_parts) if key_parts is not None else ids
    key = "__shuffle_key"
    keyed = df.withColumn(key, shuffle_key(seed, *parts))
    return with_positions(keyed, [key, *ids], position=position,
                          stable_input=stable_input).drop(key)


def check_cap(cap: int | None) -> int | None:
    """Normalise a sample cap: None or 0 mean no cap; negative caps are an error."""
    if cap is None:
        return None
    if not isinstance(cap, int) or isinstance(cap, bool):
        raise TypeError(f"cap must be an integer or None, got {cap!r}")
    if cap < 0:
        raise ValueError(f"cap must not be negative, got {cap}")
    return cap or None


def cap_positions(df: DataFrame, cap: int | None, position: str = "position") -> DataFrame:
    """Keep rows with ``position < cap``: the first ``min(cap, rows)`` rows."""
    limit = check_cap(cap)
    if limit is None:
        return df
    return df.where(F.col(position) < F.lit(limit))


def shuffled_sample(df: DataFrame, id_col: str | Sequence[str], cap: int | None,
                    seed: int = 42, position: str = "position") -> DataFrame:
    """The first ``cap`` rows of :func:`seeded_shuffle`, with their positions.

    An exact-size sample without replacement; a smaller cap is always a prefix
    of a larger one. For up to :data:`TOP_ROWS` rows, each task keeps its first
    ``cap`` rows and one task merges them, in one pass over the table. For more,
    rows are first counted by the leading digits of their shuffle keys, and only
    those whose digits the cap can reach are numbered.
    """
    limit = check_cap(cap)
    if limit is None:
        return seeded_shuffle(df, id_col, seed, position)
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    if limit <= TOP_ROWS:
        key = "__shuffle_key"
        first = df.withColumn(key, shuffle_key(seed, *ids)).orderBy(key, *ids).limit(limit)
        return first.withColumn(position, (F.row_number().over(Window.orderBy(key, *ids)) - 1).cast("bigint")).drop(key)
    prefix = F.substring(shuffle_key(seed, *ids), 1, _PREFIX)
    # At most 16 ** _PREFIX rows, whatever the table's size.
    counts = df.groupBy(prefix.alias("prefix")).count().orderBy("prefix").collect()
    covered, last = 0, ""
    for row in counts:
        covered, last = covered + row["count"], row["prefix"]
        if covered >= limit:
            break
    return cap_positions(seeded_shuffle(df.where(prefix <= last), id_col, seed, position), limit,
                         position)


def preview(df: DataFrame, position: str = "position") -> DataFrame:
    """The row at position 0, for a person to inspect; empty input gives no row."""
    return df.where(F.col(position) == 0)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there.

    For results that are both reported (counted, previewed) and returned, so
    the plan runs once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def report(df: DataFrame, label: str, position: str | None = "position",
           printer=print) -> int:
    """Print the row count and (when a position column exists) the first row.

    One aggregation finds both: the count and the row with the smallest
    position (0 for dense positions), each task passing on one partial count
    and one candidate row. Returns the count.
    """
    if not (position and position in df.columns):
        rows = df.count()
        printer(f"{label}: {rows} rows")
        return rows
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    found = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.min_by(whole, F.col(position)).alias("first")).first()
    rows = found["rows"]
    printer(f"{label}: {rows} rows")
    if found["first"] is not None:
        printer(f"{label}: first row {found['first'].asDict()}")
    return rows


def cap_samples(df: DataFrame, id_col: str | Sequence[str], cap: int | None,
                seed: int = 42) -> DataFrame:
    """The first ``min(rows, cap)`` rows of the seeded shuffle, all columns kept.

    None or 0 keep every row; a negative cap is an error.
    """
    return shuffled_sample(df, id_col, cap, seed)
