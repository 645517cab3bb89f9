"""The corpus operators against brute force and exact round trips, on made-up texts."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from prefspark.llm.decontamination import contaminated_passages
from prefspark.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from prefspark.llm.html_text import main_text
from prefspark.llm.jobs import target_likeness, vocabulary_file
from prefspark.llm.language_id import identify_languages, keep_identified
from prefspark.llm.lm_scoring import cross_entropy_difference
from prefspark.llm.packing import pack_documents
from prefspark.llm.simhash_dedup import drop_near_duplicates, near_duplicates, simhash, tree_links
from prefspark.llm.substring_dedup import repeated_passages
from prefspark.llm.token_files import compress, expand, read_token_files, write_token_files
from prefspark.llm.token_trees import TokenTree
from prefspark.llm.vocabulary import WordEncoder

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


PASSAGE = prose(60)
ITEM = prose(40)
TEXTS = [None, "", " \t\n", "one", prose(200), prose(200), f"{prose(90)} {PASSAGE} {prose(30)}",
         f"{prose(40)}\n{PASSAGE} {prose(80)}", f"{prose(50)} {ITEM}, {prose(20)}", "12 34 !!", prose(30_000)]
TEXTS += [TEXTS[4], TEXTS[4].replace(" ", "  "), "Größe 漢字 \x85   x  y <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and very long texts, copies, and columns named like internal ones."""
    rows = [(i, t, "en" if i % 5 else None, "s0", i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long, id string")


def test_exact_duplicates(docs):
    found = {r["doc_id"]: r for r in exact_duplicates(docs).collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(TEXTS)}
    for i, text in bare.items():
        group = [j for j in bare if bare[j] == text]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (keep, len(group), i == keep)
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(docs):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: simhash(t) for i, t in enumerate(TEXTS)}
    near = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2} for i in prints}
    for i in prints:
        reach = {i}
        while (more := set().union(*(near[j] for j in reach))) != reach:
            reach = more
        assert found[i]["component_id"] == min(reach)


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_one_row_stays_of_repeated_rows_and_null_keys(spark, drop):
    """Made-up deliveries: row 1 comes twice, and rows without a key copy it and each other."""
    a, b, c = TEXTS[4], TEXTS[5], TEXTS[6]
    frame = spark.createDataFrame([(1, a), (1, a), (None, a), (None, b), (None, b), (2, c)], "doc_id int, text string")
    found = drop(frame).collect()
    assert len(found) == 3 and set(found) == {(1, a), (None, b), (2, c)}


def test_tree_links_join_all_near_values():
    base = RNG.getrandbits(64)
    values = list({base ^ (1 << RNG.randrange(64)) ^ (1 << RNG.randrange(64)) for _ in range(200)})
    linked = tree_links(values, 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in linked) and len(linked) == len(values) - 1


def test_contaminated_passages(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short"), (4, prose(25))], "item_id int, text string")
    found = contaminated_passages(docs, items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(8, 1)] and found[0]["similarity"] > 0.9


def test_repeated_passages(docs):
    found = {r["doc_id"]: r for r in repeated_passages(docs).collect()}
    assert set(found) == {4, 6, 7, 11, 12}
    assert found[6]["removed_words"] == 0 < found[7]["removed_words"]


def test_languages(spark, docs):
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(TEXTS))) - {0, 1, 2, 9}
    unlabelled = keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"] for r in unlabelled.collect()} == set(range(len(TEXTS))) - {0, 1, 2, 9}
    said = [("de", "der die und nicht"), ("en", "the of and with")]
    rows = [(i, code, " ".join(RNG.choices(text.split(), k=20))) for i in range(60) for code, text in said]
    frame = spark.createDataFrame(rows, "id int, code string, text string")
    known = frame.withColumn("told", F.when(F.col("id") < 40, F.col("code")))
    found = identify_languages(known, ["id", "code"], "text", known["told"]).where("id >= 40").collect()
    assert len(found) == 40 and all(r["language"] == r["code"] for r in found)


def test_every_declared_language_has_a_model(spark):
    """450 made-up languages, each with its own words; the last ones are declared least often."""
    codes = [a + b for a in "abcdefghijklmnopqr" for b in "abcdefghijklmnopqrstuvwxy"]
    texts = {code: " ".join("".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)) for code in codes}
    rows = [(code, text, code) for i, (code, text) in enumerate(texts.items()) for _ in range(2 - i // 225)]
    frame = spark.createDataFrame([*rows, *[(code, text, None) for code, text in texts.items()]],
                                  "code string, text string, told string")
    found = identify_languages(frame, ["code", "told"], "text", frame["told"]).where("told IS NULL").collect()
    assert len(found) == 450 and all(r["language"] == r["text_language"] == r["code"] for r in found)


def test_language_counts_move_texts_once_at_most(spark, capsys):
    """Made-up pages of two sites, with tables too large to send to every task."""
    rows = [(i, text, code if i % 3 else None, f"{'ab'[i % 2]}.{site}.com", f"com/{code}" if i % 4 else None)
            for i in range(40) for code, text, site in (("de", "der die und nicht", "x"), ("en", "the of and with", "y"))]
    frame = spark.createDataFrame(rows, "id int, text string, told string, host string, suffix string")
    found = []
    for limit in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            pages = identify_languages(frame, ["id", "host"], "text", frame["told"], frame["suffix"], frame["host"])
            pages.explain()
            found.append((capsys.readouterr().out.count("Exchange hashpartitioning"), sorted(pages.drop("confidence").collect())))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    (none, small), (moved, large) = found
    assert none == 0 and moved == 2 and small == large
    assert all(r["language"] == ("de" if ".x." in r["host"] else "en") for r in small)


def test_scores_rank_unseen_target_texts_first(spark):
    """Two made-up styles; only some of the first style's documents are shown as the target."""
    rows = [(i, " ".join(RNG.choices(WORDS[:200] if i % 2 else WORDS[100:400], k=80))) for i in range(200)]
    frame = spark.createDataFrame([*rows, (200, None)], "doc_id int, text string")
    found = {r["doc_id"]: r["score"] for r in cross_entropy_difference(
        frame, frame.where("doc_id % 2 = 1 AND doc_id < 100")).collect()}
    unseen = [(found[i], found[i + 1]) for i in range(100, 200, 2)]
    assert found[200] is None and sum(other > like for other, like in unseen) >= 48


@pytest.mark.parametrize("order", [1, 2])
def test_scores_count_every_ngram_but_the_documents_own(spark, order):
    """60,000 made-up words, each in two documents, and one in all, against counts in plain Python."""
    texts = [["the"] * 50 + [f"w{(i * 500 + j) % 60_000}" for j in range(1000)] for i in range(120)]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r["doc_id"]: r for r in cross_entropy_difference(
        frame, frame.where("doc_id < 30"), order=order).collect()}
    grams = [Counter(zip(["", *t], t, strict=False) if order == 2 else t) for t in texts]
    size = len(set().union(*grams))
    for column, some, scale in (("target_loss", range(30), 1), ("background_loss", range(120), 0.25)):
        total = sum((grams[i] for i in some), Counter())
        for i in (0, 29, 30, 77):
            own = grams[i] if i in some else Counter()
            everything = (total.total() - own.total()) * scale + 5 * size
            loss = [-n * math.log(((total[g] - own[g]) * scale + 5) / everything) for g, n in grams[i].items()]
            assert found[i][column] == pytest.approx(sum(loss) / 1050)


def test_target_likeness_tells_texts_of_the_same_words_apart(spark, scratch_dir):
    """Made-up texts: the good ones count up, the others count the same words down."""
    up = [f"w{i}" for i in range(40)]
    texts = [" ".join((up[k % 40:] + up[:k % 40])[::1 if k % 2 else -1]) for k in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    found = {r["doc_id"]: r["score"] for r in target_likeness(spark, scratch_dir).collect()}
    assert max(found[k] for k in range(31, 60, 2)) < min(found[k] for k in range(30, 60, 2)) - 0.1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library(name):
    with open(vocabulary_file(name), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    library = Tokenizer.from_file(vocabulary_file(name))
    library.encode_special_tokens = True
    for text in TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert words.encode(text) == np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cut_texts_have_the_ids_of_whole_ones(name):
    """Made-up texts of white space, signs and letters in any order, many at once."""
    parts = ["a", "The", "'s", "'", "'T", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "漢", "42", "²", ",", "!?", "\xa0",
             "\u2003", "\u3000", "\x00", "\x1c", "Σ", "\u0300", "“", "ấ", "_", "\x85", "<|endoftext|>"]
    texts = ["".join(RNG.choices(parts, k=RNG.randrange(20))) for _ in range(5000)]
    with open(vocabulary_file(name), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    library = Tokenizer.from_file(vocabulary_file(name))
    library.encode_special_tokens = True
    ids = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert words.encode_all(texts) == [np.array(i, "<u4").tobytes() for i in ids]
    assert words.count_all([None, *texts]) == [0, *map(len, ids)]


def encoded_strings(texts, name="byte_bpe_50k.json"):
    """What the library is given to encode some texts."""
    with open(vocabulary_file(name), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    library, seen = words._tokenizer, []

    class Listening:
        def encode_batch_fast(self, texts, **settings):
            seen.extend(texts)
            return library.encode_batch_fast(texts, **settings)

        def encode(self, text, **settings):
            seen.append(text)
            return library.encode(text, **settings)

    words._tokenizer = Listening()
    words.encode_all(texts)
    return seen


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_word_is_encoded_once_whatever_follows_it(name):
    """Made-up texts that repeat ten long words before other signs."""
    seen = encoded_strings([" ".join(f" {c * 30}{sign}" for c in "abcdefghij") for sign in ",.;:!?\n-"], name)
    assert sum(map(len, seen)) < 600


def test_words_behind_a_space_are_encoded_without_marks():
    assert sorted("".join(encoded_strings([" one two three", " two four"])).split(" ")) == [
        "", "four", "one", "three", "two"]


def test_packing_and_token_files(spark, docs, scratch_dir):
    pieces = pack_documents(docs, vocabulary_file("word_bpe_49k.json"), 2).collect()
    for i in range(len(TEXTS)):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == own[0]["doc_tokens"]
    assert max(p["offset"] + p["length"] for p in pieces) <= 4096
    path = os.path.join(scratch_dir, "ids")
    write_token_files(docs, path, vocabulary_file("byte_bpe_50k.json"), 0)
    library, start = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json")), 0
    library.encode_special_tokens = True
    for r in sorted(read_token_files(spark, path).collect()):
        ids = library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(r["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_grammar_round_trip_and_random_access():
    ids = np.random.default_rng(1).zipf(1.3, 50_000) % 50_000
    for some in (ids, ids[:1], np.zeros(1001, int), np.tile(ids[:40], 300), ids + 70_000):
        grammar = compress(some)
        assert (expand(*grammar) == some).all() and (expand(*grammar, 10, 700) == some[10:700]).all()


def test_edited_counts_equal_whole_counts():
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        words = WordEncoder(file.read())
    for _ in range(300):
        text = "".join(RNG.choices(["the", " ", "  ", "\n", "é", "42", ". ", "\t", "!!"], k=RNG.randrange(600)))
        tree = TokenTree.build(text, words)
        for _ in range(3):
            start = RNG.randint(0, len(text))
            end = min(len(text), start + RNG.choice([0, 1, 5, 300]))
            text, _ = tree.edit(text, start, end, RNG.choice(["", " ", "x", " new words "]), words)
            assert tree.tokens == len(words.encode(text)) // 4


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='sidebar'>Side</div>"
            "<div id=story><h1>A &amp; B</h1><p>First  <b>bold</b><br>line.<p>Second line of the story.</div>"
            "<div class=comments><p>A reader's long comment on the story above.</p></div><footer>&copy;</footer>")
    assert main_text(page) == "A & B\n\nFirst bold line.\n\nSecond line of the story."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_without_article_is_the_densest_part():
    """Made-up pages whose menu has a class name that says nothing."""
    menu = "<div class=left><ul>" + "".join(f"<li>Entry {i}" for i in range(12)) + "</ul></div>"
    story = [prose(60) for _ in range(5)]
    for split in (5, 3):
        parts = "".join(f"<div>{''.join(f'<p>{p}</p>' for p in some)}</div>" for some in (story[:split], story[split:]))
        for page in (f"<div class=page>{menu}{parts}</div>", f"<div>{menu}<div><div>{parts}</div></div></div>"):
            assert main_text(f"<body>{page}</body>") == "\n\n".join(story)


def test_main_text_survives_names_around_it():
    """Made-up pages whose wrappers are named like what surrounds an article."""
    story = [prose(50) for _ in range(3)]
    body = "".join(f"<p>{p}</p>" for p in story)
    side = f"<div class=sidebar>{prose(20)}</div><div class=comments><p>{prose(300)}</div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div id=page-with-menu>", "</div>"),
                       ("<form>", "</form>"), ("<div class=modal><aside>", "</aside></div>")):
        assert main_text(f"<body>{start}<article>{body}</article>{side}{end}") == "\n\n".join(story)
        assert main_text(f"<body>{start}<div>{body}</div>{end}<nav>{prose(9)}</nav>") == "\n\n".join(story)
    titled = f"<article><div class=entry-header><h1>Title</h1></div>{body}</article>"
    assert main_text(titled) == "\n\n".join(["Title", *story])


def test_pipeline_keeps_clean_documents(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {3, 5, 6, 7, 10, 12, 13}
