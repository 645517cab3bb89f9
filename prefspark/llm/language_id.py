"""Language identification from text, markup, address and host together."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.llm.scratch import Scratch

#: Slots that letter trigrams are hashed to; a model row holds one float each.
SLOTS = 1 << 13
#: Languages whose models are spread out or counted at once, and texts that are compared with them.
BLOCK, TEXTS = 200, 256
#: Chance that a declared language is the true one.
DECLARED_RIGHT = 0.9
#: Rows a host's, or its domain's, own counts need to weigh as much as the level above.
HOST_WEIGHT = 20.0
#: Trigrams overlap, so their evidence counts for less than independent draws.
TEXT_WEIGHT = 0.3

_MARKUP = re.compile(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;")
_LETTERS = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def trigram_slots(text: str | None, markup: bool = False) -> np.ndarray:
    """Hashed slot of each letter trigram of a text; markup is removed if asked."""
    if markup and text:
        text = _MARKUP.sub(" ", text)
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.empty(0, np.int64)
    raw = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.int64)
    if len(raw) < 3:
        return np.empty(0, np.int64)
    code = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (code * 2654435761 >> 15) % SLOTS


def declared_in_markup(html: Column) -> Column:
    """Primary language subtag that a page's html element declares, or null."""
    tag = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    return F.when(tag != "", tag)


def host_of(url: Column) -> Column:
    """Host of an address, or null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/:?#]+)", 1))
    return F.when(host != "", host)


def address_suffix(url: Column) -> Column:
    """What an address ends its host with and begins its path with: ``com/fr``, ``de/``."""
    found = F.concat_ws("/", F.regexp_extract(host_of(url), r"([a-z]+)$", 1),
                        F.lower(F.regexp_extract(url, r"://[^/]+/([A-Za-z]{2})(?:[/?#]|$)", 1)))
    return F.when(found != "/", found)


def _counts(rows: DataFrame, by: str) -> DataFrame:
    """The languages declared per value of ``by``, and the rows of each, as two arrays."""
    return rows.where(F.col(by).isNotNull()).groupBy(by, "declared").agg(F.sum("n").cast("double").alias("n")).groupBy(
        by).agg(F.collect_list(F.struct("declared", "n")).alias("found")).select(
        by, F.col("found.declared").alias(f"{by}_codes"), F.col("found.n").alias(f"{by}_counts"))


def identify_languages(docs: DataFrame, carry: Sequence[str], text: str = "text",
                       declared: Column | None = None, suffix: Column | None = None,
                       host: Column | None = None, markup: bool = False) -> DataFrame:
    """The most probable language of every row, by Bayes' rule.

    Four kinds of evidence are multiplied: letter trigrams of the whole text
    under a model per language, the declared language, the address suffix, and
    the languages that the host's other rows declare. A host with few rows
    leans on its domain, and the domain on the whole table. Models and counts
    come from all rows that declare a language, by grouped sums; a row's own
    declaration is left out of its own priors. Every declared language has a
    model. Tasks get the trigrams that each language was seen with, and spread
    them out for ``BLOCK`` languages at a time.

    Returns the columns in ``carry``, then ``language``, ``confidence`` (its
    posterior probability) and ``text_language`` (by the text alone). The last
    and ``language`` are null, with confidence 0, if the text is null or has no
    letters, or no row declares a language. Equal scores go to the first code.
    """
    null = F.lit(None).cast("string")
    host = null if host is None else host
    rows = docs.select(F.struct(*[docs[c] for c in carry]).alias("row"), docs[text].alias("text"),
                       F.lower(null if declared is None else declared).alias("declared"),
                       (null if suffix is None else suffix).alias("suffix"), host.alias("host"),
                       F.when(host.rlike(r"\..+\."), F.regexp_replace(host, r"^[^.]+\.", "")).otherwise(
                           host).alias("domain"))
    scratch, place = Scratch(docs.sparkSession), ["suffix", "host", "domain"]
    places = scratch.keep(rows.groupBy("declared", *place).agg(F.count("*").alias("n")), "places")
    seen = places.where("declared IS NOT NULL")
    totals = dict(map(tuple, seen.groupBy("declared").agg(F.sum("n")).collect()))
    languages = sorted(totals)
    at = {code: i for i, code in enumerate(languages)}
    overall = np.array([totals[code] for code in languages], float)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> pd.DataFrame:
            used = [np.flatnonzero(n) for n in sums.values()]
            return pd.DataFrame({"language": np.repeat([at[code] for code in sums], [len(u) for u in used]),
                                 "slot": np.concatenate(used),
                                 "n": np.concatenate([n[u] for n, u in zip(sums.values(), used, strict=True)])})

        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for code, body in zip(batch["declared"], batch["text"], strict=True):
                if code not in sums:
                    if len(sums) == BLOCK:
                        yield found()
                        sums.clear()
                    sums[code] = np.zeros(SLOTS, np.int64)
                sums[code] += np.bincount(trigram_slots(body, markup), minlength=SLOTS)
        if sums:
            yield found()

    table = rows.select("declared", "text").where("declared IS NOT NULL").mapInPandas(
        count, "language int, slot int, n long").groupBy("language", "slot").agg(
        F.sum("n").alias("n")).toArrow().sort_by("language")
    of, slot, n = (table[c].to_numpy() for c in ("language", "slot", "n"))
    sizes = np.bincount(of, n, len(languages)) + 0.5 * SLOTS
    models = docs.sparkSession.sparkContext.broadcast((
        of, slot, np.log((n + 0.5) / sizes[of]).astype(np.float32), np.log(0.5 / sizes).astype(np.float32)))

    def likelihoods(slots: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each text's trigrams in every language."""
        of, slot, seen, unseen = models.value
        texts = np.stack([np.bincount(s, minlength=SLOTS).astype(np.float32) for s in slots])
        told = np.empty((len(slots), len(languages)), np.float32)
        for low in range(0, len(languages), BLOCK):
            some = slice(*np.searchsorted(of, (low, low + BLOCK)))
            model = np.repeat(unseen[low:low + BLOCK, None], SLOTS, axis=1)
            model[of[some] - low, slot[some]] = seen[some]
            told[:, low:low + BLOCK] = texts @ model.T
        return told

    schema = "language string, confidence double, text_language string"

    def spread(codes: np.ndarray | None, counts: np.ndarray | None) -> np.ndarray | None:
        if codes is None:
            return None
        level = np.zeros(len(languages))
        level[[at[code] for code in codes]] = counts
        return level

    @F.pandas_udf(schema)
    def decide(texts: pd.Series, said: pd.Series, suffix_codes: pd.Series, suffix_counts: pd.Series,
               host_codes: pd.Series, host_counts: pd.Series, domain_codes: pd.Series,
               domain_counts: pd.Series) -> pd.DataFrame:
        if not languages:
            return pd.DataFrame({"language": [None] * len(texts), "confidence": 0.0, "text_language": None})
        none = np.zeros(len(languages))
        share = (overall + 1) / (overall + 1).sum()
        told_of = (told for i in range(0, len(texts), TEXTS) for told in likelihoods(
            [trigram_slots(body, markup) for body in texts.iloc[i:i + TEXTS]]))
        out = []
        for told, code, *levels in zip(told_of, said, suffix_codes, suffix_counts, host_codes, host_counts,
                                       domain_codes, domain_counts, strict=True):
            if not told.any():
                out.append((None, 0.0, None))
                continue
            ends, own, wide = (spread(*levels[i:i + 2]) for i in (0, 2, 4))
            self_ = none.copy()
            score = TEXT_WEIGHT * told.astype(float)
            if code in at:
                self_[at[code]] = 1
                wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
                score += np.log(np.where(self_ > 0, DECLARED_RIGHT, max(wrong, 1e-9)))
            if ends is not None:
                score += np.log((np.maximum(ends - self_, 0) + share) / (overall + 1))
            prior = share
            for level in (wide, own):
                if level is not None:
                    others = np.maximum(level - self_, 0)
                    prior = (others + HOST_WEIGHT * prior) / (others.sum() + HOST_WEIGHT)
            score += np.log(prior)
            best = int(np.argmax(score))
            out.append((languages[best], float(1 / np.exp(score - score[best]).sum()),
                        languages[int(np.argmax(told))]))
        return pd.DataFrame(out, columns=["language", "confidence", "text_language"])

    # The counts are brought together by place first, and stored, so that their size is known:
    # the texts stay where they are if it is small, and move once, not for each kind, if not.
    known = places.select(*place).distinct()
    for by in place:
        known = known.join(_counts(seen, by), by, "left")
    levels = [f"{by}_{kind}" for by in place for kind in ("codes", "counts")]
    known = scratch.keep(known.select(*[F.col(c).alias(f"at_{c}") for c in place], *levels), "counts")
    scratch.drop("places")
    found = rows.join(known, [F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in place], "left").select(
        "row", decide("text", "declared", *levels).alias("found"))
    return found.select("row.*", "found.*")


def keep_identified(docs: DataFrame, text: str = "text", declared: str = "lang",
                    host: str = "source") -> DataFrame:
    """Documents whose language can be told, with all their columns.

    Those without a single letter, null texts among them, are rejected. If no
    row declares a language there is nothing to tell them apart by, and every
    document with a letter stays.
    """
    if docs.where(docs[declared].isNotNull()).isEmpty():
        return docs.where(docs[text].rlike(r"[A-Za-z]|[^\x00-\x7F]"))
    found = identify_languages(docs, docs.columns, text, docs[declared], host=docs[host])
    names = [f"_{i}" for i in range(len(docs.columns))]
    return found.toDF(*names, "language", "confidence", "text_language").where(
        "language IS NOT NULL").select(*[F.col(n).alias(c) for n, c in zip(
            names, docs.columns, strict=True)])
