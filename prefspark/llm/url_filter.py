"""Allow and block rules for page addresses, all matched at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: States of one row times rows that a task holds at once, in 64-bit words.
_CELLS = 2_000_000


@dataclass(frozen=True)
class UrlRule:
    """A glob over ``.host/path`` and the verdict for addresses that it fits.

    ``*`` stands for any characters but ``/``, ``**`` for any at all and ``?``
    for one that isn't ``/``. Of all rules that fit an address, the longest
    ``name`` wins, and of equally long ones the first.
    """

    name: str
    glob: str
    verdict: str

    @classmethod
    def under(cls, host: str, path: str, verdict: str) -> UrlRule:
        """A rule for a host with all its subdomains, and paths that begin with ``path``."""
        return cls(host + path, f"*.{host}{path}**", verdict)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _url_part(url, 2)


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


class GlobMatcher:
    """Shift-And over the UTF-8 bytes of many texts, for all globs together.

    Each glob takes one start bit and one bit for each literal; the bits of all
    globs lie in a row of 64-bit words. ``_step[c]`` holds the bits that may be
    entered with byte ``c``, ``_stay[c]`` those that keep their state under it:
    the bits before a wildcard.
    """

    def __init__(self, globs: Sequence[str]):
        step, stay, start, last, bit = [0] * 256, [0] * 256, 0, [], 0
        slash = ord("/")
        for glob in globs:
            start |= 1 << bit
            raw, i = glob.encode("utf-8", "surrogatepass"), 0
            while i < len(raw):
                if raw[i] == ord("*"):
                    deep = raw[i:i + 2] == b"**"
                    for c in range(256):
                        stay[c] |= (deep or c != slash) << bit
                    i += 1 + deep
                    continue
                bit += 1
                if raw[i] == ord("?"):
                    for c in range(256):
                        # One character: a first byte, then its continuation bytes.
                        continues = 0x80 <= c < 0xC0
                        step[c] |= (c != slash and not continues) << bit
                        stay[c] |= continues << bit
                else:
                    step[raw[i]] |= 1 << bit
                i += 1
            last.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self._step, self._stay = self._packed(step), self._packed(stay)
        self._start = self._packed([start])[0]
        self._last = np.array(last, np.int64)

    def _packed(self, masks: list[int]) -> np.ndarray:
        raw = b"".join(mask.to_bytes(8 * self.words, "little") for mask in masks)
        return np.frombuffer(raw, "<u8").reshape(len(masks), self.words)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each text (row) and glob (column), whether the glob fits the whole text."""
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        sizes = np.array([len(r) for r in raw], np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.frombuffer(b"".join(raw[i] for i in order), np.uint8)
        sizes = sizes[order]
        first = np.cumsum(sizes) - sizes
        state = np.tile(self._start, (len(raw), 1))
        # Longest texts first, so those that still have a byte are always the top rows.
        active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for place, n in enumerate(active):
            byte, now = flat[first[:n] + place], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self._step[byte]) | (now & self._stay[byte])
        found = np.empty((len(raw), len(self._last)), bool)
        found[order] = state[:, self._last >> 6] >> (self._last & 63).astype(np.uint64) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], keep: Sequence[str] = ("page_id",),
               url: str = "url", default: str = ALLOW) -> DataFrame:
    """Host, path, deciding rule and verdict of every row's address.

    Returns the ``keep`` columns, then ``host``, ``path``, ``rule`` (the name of
    the longest rule that fits, else null) and ``verdict`` (that rule's, else
    ``default``). Rules are tried on ``.host/path``, without scheme, query and
    fragment. A null address, or one without ``://``, has an empty host and path
    and gets the default unless a rule fits the empty address. Repeated rows are
    judged one by one; other columns of ``pages``, whatever their names, are not
    read. The work is row by row, without a shuffle; the rules go to every task.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    globs = [rule.glob for rule in ranked]

    @F.pandas_udf("int")
    def winner(addresses: pd.Series) -> pd.Series:
        matcher = GlobMatcher(globs)
        rows = max(1, _CELLS // matcher.words)
        found = [np.empty(0, np.int32)]
        for i in range(0, len(addresses), rows):
            fits = matcher.matches(addresses.iloc[i:i + rows].tolist())
            found.append(np.where(fits.any(axis=1), fits.argmax(axis=1), -1).astype(np.int32))
        return pd.Series(np.concatenate(found))

    judged = pages.select(*[pages[c].alias(f"keep{i}") for i, c in enumerate(keep)],
                          url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    if not ranked:
        return judged.select(*[F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)], "host", "path",
                             F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    judged = judged.withColumn("winner", winner(F.concat(F.lit("."), "host", "path")))
    names, verdicts = (F.array(*[F.lit(getattr(rule, part)) for rule in ranked])
                       for part in ("name", "verdict"))
    return judged.select(
        *[F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)], "host", "path",
        F.get(names, F.col("winner")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("winner")), F.lit(default)).alias("verdict"))
