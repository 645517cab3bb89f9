"""Text helpers: file names, blank lines and whitespace tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator of the word-level tokenizer: runs of space, tab, CR and LF.
TOKEN_SEPARATOR = "[ \t\r\n]+"
_TOKEN = "[^ \t\r\n]+"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_as_col(path), r"([^/]*)$", 1)


def dataset_name(path: Column | str) -> Column:
    """Last path segment less its final extension: ``a/b.v2.jsonl`` gives ``b.v2``.

    As with a file stem, a leading dot does not start an extension
    (``.hidden`` stays ``.hidden``), and a trailing dot is removed.
    """
    base = last_segment(path)
    return F.regexp_replace(base, r"^(.*[^.].*)(\.[^.]*)$", "$1")


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of (Unicode) white space."""
    return F.coalesce(_as_col(line).rlike(r"(?U)^\s*$"), F.lit(True))


def token_pieces(text: Column | str) -> Column:
    """Whitespace pieces of ``text`` (empty pieces dropped); null stays null."""
    col = _as_col(text)
    return F.filter(F.split(col, TOKEN_SEPARATOR), lambda p: p != F.lit(""))


def token_count(text: Column | str, null_as_zero: bool = True) -> Column:
    """Number of whitespace pieces, counted without building the piece array."""
    count = F.regexp_count(_as_col(text), F.lit(_TOKEN)).cast("bigint")
    return F.coalesce(count, F.lit(0).cast("bigint")) if null_as_zero else count
