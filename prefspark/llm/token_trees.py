"""Token counts that follow edits without encoding the whole text again."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.llm.vocabulary import WordEncoder, encoder, send_vocabulary

#: Characters in a leaf, about; leaves end before white space.
LEAF = 256
#: Texts whose leaves are counted together.
TOGETHER = 500

_BREAK = re.compile(r"(?<=\S)(?=[ \n])")


class TokenTree:
    """Characters and tokens of a text's segments, summed up to the root.

    ``sums`` has two rows of ``2 * width`` entries. Entry ``i`` is the sum of
    entries ``2 * i`` and ``2 * i + 1``, and the second half are the leaves.
    A leaf ends where white space follows another character, so that no token
    reaches across and the counts add up to the whole text's.
    """

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def build(cls, text: str, words: WordEncoder) -> TokenTree:
        return cls.build_all([text], words)[0]

    @classmethod
    def build_all(cls, texts: Sequence[str], words: WordEncoder) -> list[TokenTree]:
        """One tree for each text; the leaves of all are counted together."""
        cuts, leaves, trees = [], [], []
        for text in texts:
            places, start = [0], 0
            while found := _BREAK.search(text, start + LEAF):
                start = found.start()
                places.append(start)
            places.append(len(text))
            cuts.append(places)
            leaves += [text[s:e] for s, e in pairwise(places)]
        counts, done = words.count_all(leaves), 0
        for places in cuts:
            n = len(places) - 1
            width = 1 << (n - 1).bit_length()
            sums = np.zeros((2, 2 * width), np.int64)
            sums[0, width:width + n] = np.diff(places)
            sums[1, width:width + n] = counts[done:done + n]
            done += n
            while width > 1:
                sums[:, width // 2:width] = sums[:, width:2 * width:2] + sums[:, width + 1:2 * width:2]
                width //= 2
            trees.append(cls(sums))
        return trees

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before, half = 1, 0, self.sums.shape[1] // 2
        while node < half:
            node *= 2
            if place >= before + self.sums[0, node] and self.sums[0, node + 1]:
                before += int(self.sums[0, node])
                node += 1
        return node, before

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.sums[:, leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self.sums[:, leaf] = self.sums[:, 2 * leaf] + self.sums[:, 2 * leaf + 1]

    def edit(self, text: str, start: int, end: int, new: str, words: WordEncoder) -> tuple[str, int]:
        """Replace ``text[start:end]`` and recount the leaves it touches.

        Where the edit leaves a boundary that a token could reach across, the
        next leaf is encoded with it. Returns the new text and the number of
        characters encoded.
        """
        first, begin = self.leaf_at(max(0, start - 1))
        last, before = self.leaf_at(max(start, end))
        stop = before + int(self.sums[0, last])
        changed = text[:start] + new + text[end:]
        grown = len(new) - (end - start)
        while stop < len(text) and not _BREAK.match(changed, stop + grown):
            last, before = self.leaf_at(stop)
            stop = before + int(self.sums[0, last])
        region = changed[begin:stop + grown]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        self._set(first, len(region), len(words.encode(region)) // 4)
        return changed, len(region)


def recount_after_edits(docs: DataFrame, edits: Column, vocabulary: str, carry: Sequence[str],
                        text: str = "text") -> DataFrame:
    """Token counts of documents before and after edits to their texts.

    ``edits`` is an array of ``start``, ``end`` (characters of the original
    text, not overlapping) and ``new``. A null or empty text has one empty leaf;
    null edits are none. Rows are handled one by one. Returns the columns in
    ``carry``, ``tokens_before``, ``tokens_after``, ``n_edits``, ``encoded_chars``
    (characters encoded again) and ``leaf_tokens``, the counts by segment.
    """
    sent = send_vocabulary(docs.sparkSession, vocabulary)
    schema = ("tokens_before long, tokens_after long, n_edits long, encoded_chars long, "
              "leaf_tokens array<long>")

    @F.pandas_udf(schema)
    def recount(texts: pd.Series, changes: pd.Series) -> pd.DataFrame:
        words, out = encoder(sent), []
        bodies = [body or "" for body in texts]
        trees = (tree for i in range(0, len(bodies), TOGETHER)
                 for tree in TokenTree.build_all(bodies[i:i + TOGETHER], words))
        for body, tree, wanted in zip(bodies, trees, changes, strict=True):
            before, encoded = tree.tokens, 0
            wanted = [] if wanted is None else sorted(wanted, key=lambda e: -e["start"])
            for change in wanted:
                body, chars = tree.edit(body, change["start"], change["end"], change["new"], words)
                encoded += chars
            leaves = tree.sums[1, tree.sums.shape[1] // 2:]
            out.append((before, tree.tokens, len(wanted), encoded, leaves[leaves > 0]))
        return pd.DataFrame(out, columns=["tokens_before", "tokens_after", "n_edits", "encoded_chars",
                                          "leaf_tokens"])

    return docs.select(F.struct(*[docs[c] for c in carry]).alias("row"),
                       recount(docs[text], edits).alias("found")).select("row.*", "found.*")


def masking_edits(text: Column) -> Column:
    """Edits that replace e-mail addresses and long digit groups by a placeholder."""
    kind = "array<struct<start: long, end: long, new: string>>"
    number = r"\+?\d[\d ()./-]{6,}\d"
    numbers, personal = re.compile(number), re.compile(rf"[\w.+-]+@[\w-]+(?:\.[\w-]+)+|{number}")

    def matches(body: str) -> Iterator[re.Match]:
        return (personal if "@" in body else numbers).finditer(body)

    @F.pandas_udf(kind)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": m.start(), "end": m.end(), "new": "<masked>"}
                           for m in matches(body or "")] for body in texts], dtype=object)

    return find(text)
