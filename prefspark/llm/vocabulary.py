"""Token ids of whole texts from a public vocabulary file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Pieces a Python worker remembers before it starts anew, and pieces encoded as one string.
REMEMBERED, CALL = 500_000, 200
#: Characters of the texts that are cut into pieces at once.
TOGETHER = 4_000_000

#: Unicode white space, which no word of these vocabularies has inside.
_SPACE = (r"\t-\r \x85\xa0"
          r"\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
#: Pieces that can be told apart when a sign between them joins them; others are encoded alone.
_PLAIN = re.compile(f" ?[^{_SPACE}²]+")

#: What a byte of a text is; those of other scripts and control characters are OTHER.
OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, BLANK, BREAK = range(7)
_KINDS = np.full(256, OTHER, np.uint8)
_KINDS[33:127] = SIGN
_KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
_KINDS[48:58] = DIGIT
_KINDS[[39, 32]] = APOSTROPHE, BLANK
_KINDS[9:14] = BREAK
#: Kinds next to each other between which a token always ends, as ``8 * first + second``.
_ENDS = np.zeros(64, bool)
for _first in (LETTER, DIGIT, SIGN, APOSTROPHE):
    for _second in (LETTER, DIGIT, SIGN, APOSTROPHE, BLANK, BREAK):
        _ENDS[8 * _first + _second] = _first != _second and (_first, _second) not in (
            (SIGN, APOSTROPHE), (APOSTROPHE, SIGN), (APOSTROPHE, LETTER))
#: Bytes that surely begin a character other than white space.
_SOLID = np.zeros(256, bool)
_SOLID[33:127] = _SOLID[0xC3:0xF5] = True
_SOLID[0xE1:0xE4] = False

_encoders: dict[int, WordEncoder] = {}


def cut_places(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts that lie end to end can be cut without changing their tokens.

    ``ends`` are the places where texts end. A cut lies where the kind of
    character changes, before a space that belongs to the word behind it, and
    behind a single line break; never inside a run of white space or between an
    apostrophe and a letter.
    """
    kinds = _KINDS[raw]
    cut = np.zeros(len(raw), bool)
    cut[1:] = _ENDS[kinds[:-1] << 3 | kinds[1:]]
    leads = np.zeros(len(raw), bool)
    leads[:-1] = _SOLID[raw[1:]]
    leads[ends[ends > 0] - 1] = False
    cut |= leads & (kinds == BLANK)
    solid = (kinds >= LETTER) & (kinds <= APOSTROPHE)
    cut[2:] |= solid[:-2] & (kinds[1:-1] == BREAK) & solid[2:]
    cut[ends[ends < len(raw)]] = True
    cut[:1] = True
    return np.flatnonzero(cut)


def _joined(ids: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint32), *ids])


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, piece by piece.

    Texts are cut only where a token always ends, so a text's ids are its
    pieces' ids in a row. The library encodes each piece once; its ids are
    remembered.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        bare, spaced = self._ids(["b", " b"])
        drops_space = np.array_equal(bare, spaced)
        self._mark = " ² " if drops_space else "\n"
        self._begins = None if drops_space else self._tokens_with_space()
        self._mark_id = self._ids([f"a{self._mark}"])[0][-1]
        self._forget()

    def _tokens_with_space(self) -> np.ndarray:
        """Which ids begin with a space."""
        names, space = self._tokenizer.get_vocab(), self._tokenizer.id_to_token(self._ids([" "])[0].item())
        begins = np.zeros(max(names.values()) + 1, bool)
        begins[[number for name, number in names.items() if name.startswith(space)]] = True
        return begins

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known = np.empty(0, np.uint32)
        self._starts = self._counts = np.empty(0, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        # Few at a time, as the library's results take far more memory than their ids.
        return [np.array(found.ids, np.uint32) for i in range(0, len(texts), 50)
                for found in self._tokenizer.encode_batch_fast(texts[i:i + 50], add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many in one string."""
        spaced, plain, odd = [], [], []
        for piece in pieces:
            if not _PLAIN.fullmatch(piece):
                odd.append(piece)
            elif self._begins is not None and piece[0] == " ":
                spaced.append(piece)
            else:
                plain.append(piece)
        # Words whose first token holds the space before them need no mark between them.
        first = _joined(self._ids(["".join(spaced[i:i + CALL]) for i in range(0, len(spaced), CALL)]))
        begins = np.flatnonzero(self._begins[first]) if spaced else np.empty(0, np.int64)
        marked = _joined(self._ids([self._mark.join(plain[i:i + CALL]) + self._mark
                                    for i in range(0, len(plain), CALL)]))
        ends = np.flatnonzero(marked == self._mark_id)
        starts = np.concatenate(([0], ends + 1))[:-1]
        alone = self._ids(odd)
        sizes = np.array([len(i) for i in alone], np.int64)
        self._numbers.update(zip(spaced + plain + odd, range(len(self._numbers), len(self._numbers) + len(pieces)),
                                 strict=True))
        before = len(self._known)
        self._starts = np.concatenate((self._starts, before + begins, before + len(first) + starts,
                                       before + len(first) + len(marked) + np.cumsum(sizes) - sizes))
        self._counts = np.concatenate((self._counts, np.diff(begins, append=len(first)), ends - starts, sizes))
        self._known = np.concatenate((self._known, first, marked, *alone))

    def _numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece of the texts in a row, and how many pieces lie before each text's end."""
        column = pa.array(texts, pa.large_string())
        _, places, content = column.buffers()
        ends = np.frombuffer(places, np.int64)[1:len(texts) + 1]
        raw = np.frombuffer(content, np.uint8)[:ends[-1]]
        starts = cut_places(raw, ends)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(raw)).astype(np.int64)), content]).dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_string()).to_pylist()
        numbers = np.fromiter(map(self._numbers.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(self._numbers) + len(new) > REMEMBERED:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            unknown = [distinct[i] for i in new.tolist()]
            self._learn(unknown)
            numbers[new] = [self._numbers[piece] for piece in unknown]
        return numbers[pieces.indices.to_numpy()], np.searchsorted(starts, ends)

    def _groups(self, texts: Sequence[str | None]) -> Iterator[list[str]]:
        """The distinct texts that aren't empty, some at a time."""
        group, held = [], 0
        for text in dict.fromkeys(texts):
            if text:
                group.append(text)
                held += len(text)
            if held > TOGETHER:
                yield group
                group, held = [], 0
        if group:
            yield group

    def count_all(self, texts: Sequence[str | None]) -> list[int]:
        """Number of ids of each whole text."""
        found: dict[str | None, int] = {}
        for group in self._groups(texts):
            numbers, ends = self._numbered(group)
            sums = np.concatenate(([0], np.cumsum(self._counts[numbers])))[ends]
            found.update(zip(group, np.diff(sums, prepend=0).tolist(), strict=True))
        return [found.get(text, 0) for text in texts]

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each whole text; null and empty texts have none."""
        found: dict[str | None, bytes] = {}
        for group in self._groups(texts):
            numbers, ends = self._numbered(group)
            counts = self._counts[numbers]
            sums = np.concatenate(([0], np.cumsum(counts)))
            places = np.repeat(self._starts[numbers] - sums[:-1], counts)
            places += np.arange(len(places))
            raw = self._known[places].astype("<u4", copy=False).tobytes()
            stops = (4 * sums[ends]).tolist()
            found.update(zip(group, [raw[s:e] for s, e in zip([0, *stops], stops, strict=False)], strict=True))
        return [found.get(text, b"") for text in texts]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text."""
        return self.encode_all([text])[0]


def send_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's content, a few MB, for :func:`encoder` in every task."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encoder(vocabulary: Broadcast) -> WordEncoder:
    """This worker's encoder for a vocabulary; later tasks reuse what it remembers.

    A task has one core, so the library starts no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(vocabulary.value)
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary.value)
    return _encoders[key]
