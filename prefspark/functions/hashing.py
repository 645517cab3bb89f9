"""Seeded, partitioning-independent hashes used for shuffling and draws.

A row's shuffle key is the lower-case hex MD5 of ``"<seed>:shuffle:<id>"``
(several id parts are joined with ``:``). Ordering by that key, then by the
id, gives a permutation that depends only on the seed and the ids, never on
how the data is partitioned or on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shuffle_key(seed: int, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``"<seed>:shuffle:" + parts joined by ':'``."""
    pieces: list[Column] = [F.lit(f"{seed}:shuffle:")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(_as_col(part).cast("string"))
    return F.md5(F.concat(*pieces))


def pick_hash(seed: int, row_id: Column | str) -> Column:
    """Integer value of the first 15 hex digits of MD5 of ``"<seed>:pick:<id>"``.

    Fifteen hex digits are 60 bits, so the value always fits a signed bigint.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:pick:"), _as_col(row_id).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
