"""Column expressions shared by the operators."""

from prefspark.functions.hashing import pick_hash, shuffle_key
from prefspark.functions.text import (
    dataset_name, is_blank, last_segment, token_count, token_pieces)
from prefspark.functions.topic import (
    DEFAULT_KEYWORDS, MATH_KEYWORDS, PROGRAMMING_KEYWORDS, SCIENCE_KEYWORDS,
    keyword_hits, topic_match)

__all__ = [
     "DEFAULT_KEYWORDS", "MATH_KEYWORDS",
    "PROGRAMMING_KEYWORDS", "SCIENCE_KEYWORDS", "dataset_name",
    "is_blank", "keyword_hits", "last_segment",
    "pick_hash", "shuffle_key", "token_count", "token_pieces", "topic_match",
]
