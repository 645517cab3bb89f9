"""Edge cases of the row-level operators, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prefspark.functions.text import dataset_name, is_blank, token_count
from prefspark.functions.topic import (
    DEFAULT_KEYWORDS, MATH_KEYWORDS, PROGRAMMING_KEYWORDS, SCIENCE_KEYWORDS, topic_match)
from prefspark.operators import filters, ordering, pairs
from prefspark.operators.budget import fit_token_budget
from prefspark.operators.ordering import (
    cap_positions, check_cap, preview, seeded_shuffle, shuffled_sample, with_positions)

NAN = float("nan")


def test_keyword_lists():
    assert len(PROGRAMMING_KEYWORDS) == 31
    assert len(MATH_KEYWORDS) == 20
    assert len(SCIENCE_KEYWORDS) == 22
    assert len(DEFAULT_KEYWORDS) == 72


def _topic(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(topic_match("t")).collect()]


def test_topic_substrings(spark):
    assert _topic(spark, ["Write PYTHON", "in C++", "a good day", "an orange"]) == [True] * 4


def test_topic_non_matches(spark):
    # 'LİMİT' has a dotted capital I; it lower-cases to i plus a combining dot.
    assert _topic(spark, ["", "cat", "hash-map", "LİMİT", None]) == [False] * 5


def test_every_keyword_matches_upper_cased(spark):
    assert all(_topic(spark, [k.upper() for k in DEFAULT_KEYWORDS]))


def test_custom_keywords_are_not_lower_cased(spark):
    df = spark.createDataFrame([("Loop here",)], "t string")
    assert df.select(topic_match("t", ["LOOP"])).first()[0] is False
    assert df.select(topic_match("t", [])).first()[0] is False


RATED = "prompt string, chosen string, rejected string, rating double, rejected_rating double"


def _rated(spark, ratings):
    rows = [("solve this", "c", "r", a, b) for a, b in ratings]
    return spark.createDataFrame(rows, RATED)


def test_rated_bounds_are_inclusive(spark):
    assert filters.filter_rated_pairs(_rated(spark, [(4.0, 3.5)])).count() == 1


def test_rated_drops(spark):
    cases = [(3.9, 1.0), (5.0, 4.75), (4.1, 3.6), (NAN, 1.0), (5.0, NAN), (5.0, None),
             (None, 1.0)]
    assert filters.filter_rated_pairs(_rated(spark, cases)).count() == 0


def test_rated_absent_columns(spark):
    df = spark.createDataFrame([("solve it", 4.0)], "prompt string, rating double")
    assert filters.filter_rated_pairs(df).count() == 1
    df = spark.createDataFrame([("solve it",)], "prompt string")
    assert filters.filter_rated_pairs(df).count() == 0


def test_raising_a_threshold_never_adds_rows(spark):
    df = _rated(spark, [(a / 4, b / 4) for a in range(12, 21) for b in range(4, 21)])
    counts = [filters.filter_rated_pairs(df, min_rating=r, min_gap=g).count()
              for r, g in [(3.0, 0.0), (4.0, 0.0), (4.0, 0.5), (4.5, 0.5), (4.5, 1.0)]]
    assert counts == sorted(counts, reverse=True)


ANSWERS = "question_id bigint, question string, answers array<struct<answer_id:bigint,text:string,pm_score:double>>"


def _qa(spark, lists):
    rows = [(i, "a function question", [(j, t, s) for j, (t, s) in enumerate(lst)])
            for i, lst in enumerate(lists)]
    return spark.createDataFrame(rows, ANSWERS)


def test_answered_filter(spark):
    df = _qa(spark, [[], [("a", 3.0)], [("a", 3.0), ("b", None)], [("a", 0.0), ("b", -1.0)],
                     [("a", 2.0), ("b", 2.0)], [("a", NAN), ("b", 1.0)]])
    kept = sorted(r[0] for r in filters.filter_answered_questions(df).collect())
    assert kept == [3, 4]


def test_answers_pick(spark):
    df = _qa(spark, [[("b", 5.0), ("a", 5.0)], [("a", 3.0), ("n", None), ("b", 1.0)]])
    out = {r["prompt"] and r["chosen"]: r["rejected"] for r in
           pairs.pairs_from_answers(df, keep="question_id").collect()}
    assert out == {"b": "a", "a": "b"}


def test_answers_pick_never_top_and_spreads(spark):
    rows = [(i, "q", [(j, f"t{j}", float(10 - j)) for j in range(4)]) for i in range(3000)]
    df = spark.createDataFrame(rows, ANSWERS)
    picks = [r[0] for r in pairs.pairs_from_answers(df).select("rejected").collect()]
    assert "t0" not in picks
    for t in ("t1", "t2", "t3"):
        assert 850 < picks.count(t) < 1150


def test_answers_pick_needs_two(spark):
    with pytest.raises(Exception, match="fewer than two"):
        pairs.pairs_from_answers(_qa(spark, [[("a", 1.0)]])).collect()


CHAT = "prompt string, chosen array<struct<content:string,role:string>>, rejected array<struct<content:string,role:string>>"


def test_chat_takes_second_message(spark):
    # Made-up chat turns for the test.
    rows = [("p", [("p", "user"), ("yes", "assistant"), ("later", "user")],
             [("p", "user"), ("no", "assistant")])]
    out = pairs.pairs_from_chat(spark.createDataFrame(rows, CHAT)).first()
    assert (out.chosen, out.rejected) == ("yes", "no")


def test_chat_short_list_fails_even_when_counted(spark):
    rows = [("p", [("p", "user")], [("p", "user"), ("no", "assistant")])]
    df = pairs.pairs_from_chat(spark.createDataFrame(rows, CHAT))
    with pytest.raises(Exception, match="shorter than 2"):
        df.count()
    lenient = pairs.pairs_from_chat(spark.createDataFrame(rows, CHAT), strict=False)
    assert lenient.count() == 0


def test_label_rule(spark):
    rows = [("h", "A", "B", lab) for lab in (1, 0, 2, None)]
    df = spark.createDataFrame(rows, "history string, human_ref_A string, human_ref_B string, labels bigint")
    assert [r.chosen for r in pairs.pairs_from_label(df).collect()] == ["B", "A", "A", "A"]
    flipped = pairs.pairs_from_label(df, b_label=0).collect()
    assert [r.chosen for r in flipped] == ["A", "B", "A", "A"]


SCORED = "question struct<full_text:string>, answer_0 string, answer_1 string, score_0 double, score_1 double"


def test_score_rule(spark):
    rows = [(("q",), "a0", "a1", s0, s1) for s0, s1 in [(1.0, -1.0), (-1.0, 1.0), (0.0, 0.0),
                                                          (NAN, 0.0), (0.0, NAN)]]
    out = pairs.pairs_from_scores(spark.createDataFrame(rows, SCORED)).collect()
    assert [r.chosen for r in out] == ["a0", "a1", "a1", "a1", "a1"]
    assert all({r.chosen, r.rejected} == {"a0", "a1"} for r in out)


def test_score_null_fails_or_is_dropped(spark):
    rows = [(("q",), "a0", "a1", 1.0, None), (None, "a0", "a1", 1.0, 0.0)]
    df = spark.createDataFrame(rows, SCORED)
    with pytest.raises(Exception, match="null score"):
        pairs.pairs_from_scores(df).count()
    lenient = pairs.pairs_from_scores(df, strict=False).collect()
    assert [(r.prompt, r.chosen) for r in lenient] == [(None, "a0")]
    kept = pairs.annotate_score_pairs(df, strict=False)
    assert "score_0" in kept.columns and kept.count() == 1


def test_plain_keeps_triple_only(spark):
    df = spark.createDataFrame([("p", "c", "r", "src")],
                               "prompt string, chosen string, rejected string, source string")
    assert pairs.pairs_from_plain(df).columns == ["prompt", "chosen", "rejected"]
    bad = spark.createDataFrame([("p", 1, "r")], "prompt string, chosen int, rejected string")
    with pytest.raises(TypeError):
        pairs.pairs_from_plain(bad)


def test_shuffle_ignores_partitioning(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "row_id")
    one = {r.row_id: r.position for r in seeded_shuffle(df.coalesce(1), "row_id").collect()}
    seven = {r.row_id: r.position
             for r in seeded_shuffle(df.repartition(7), "row_id").collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(500))


def test_shuffle_spreads_one_hot_group_of_copies(spark):
    # A third of the rows are copies of one record.
    df = spark.range(0, 900).select(
        F.when(F.col("id") % 3 == 0, F.lit(-7)).otherwise(F.col("id")).alias("row_id"))
    out = seeded_shuffle(df, "row_id").collect()
    assert sorted(r.position for r in out) == list(range(900))
    copies = sorted(r.position for r in out if r.row_id == -7)
    assert copies == list(range(copies[0], copies[0] + 300))


def test_positions_after_a_shuffle_are_repeatable(spark):
    """Ties among rows that come out of an exchange still get the same positions
    on every run of the plan, and rows with unique keys keep theirs."""
    base = spark.range(0, 600).select(
        (F.col("id") % 40).alias("k"), (F.col("id") % 7).alias("v"), F.col("id").alias("rid"))
    shuffled = base.repartition(5, "v").select("k", "v")
    first = sorted(map(tuple, with_positions(shuffled, ["k"]).collect()))
    again = sorted(map(tuple, with_positions(shuffled, ["k"]).collect()))
    assert first == again
    assert sorted(p for _, _, p in first) == list(range(600))
    by_k = {}
    for k, _, p in first:
        by_k.setdefault(k, []).append(p)
    assert all(max(ps) - min(ps) == len(ps) - 1 for ps in by_k.values())
    unique = with_positions(base.repartition(3), ["rid"], unique_keys=True)
    assert {r.rid: r.position for r in unique.collect()} == {i: i for i in range(600)}


def test_caps(spark):
    df = spark.range(0, 5).withColumnRenamed("id", "row_id")
    sizes = [shuffled_sample(df, "row_id", cap).count() for cap in (None, 0, 3, 99)]
    assert sizes == [5, 5, 3, 5]
    with pytest.raises(ValueError):
        check_cap(-1)
    small = [r.row_id for r in shuffled_sample(df, "row_id", 2).orderBy("position").collect()]
    big = [r.row_id for r in shuffled_sample(df, "row_id", 4).orderBy("position").collect()]
    assert big[:2] == small
    full = cap_positions(seeded_shuffle(df, "row_id"), 3)
    assert sorted(r.row_id for r in full.collect()) == sorted(
        r.row_id for r in shuffled_sample(df, "row_id", 3).collect())


def test_preview_of_empty_is_empty(spark):
    df = spark.createDataFrame([], "row_id bigint")
    assert preview(seeded_shuffle(df, "row_id")).count() == 0


IDS = "prompt_input_ids array<int>, chosen_input_ids array<int>, rejected_input_ids array<int>"


def test_budget(spark):
    def ids(n):
        return list(range(n))
    rows = [(ids(200), ids(500), ids(10)), (ids(10), ids(600), ids(20)), (ids(10), ids(20), ids(5)),
            (None, ids(600), None)]
    out = fit_token_budget(spark.createDataFrame(rows, IDS)).collect()
    lengths = [(len(r[0]) if r[0] is not None else None, len(r[1]),
                len(r[2]) if r[2] is not None else None, r[3]) for r in out]
    assert lengths == [(128, 384, 10, True), (10, 502, 20, True), (10, 20, 5, False),
                       (None, 512, None, True)]
    assert out[0][0] == list(range(72, 200))


def test_text_helpers(spark):
    df = spark.createDataFrame([("dir/a.v1.jsonl",), ("org/name",), (".hidden",), ("x/a..b",)],
                               "p string")
    assert [r[0] for r in df.select(dataset_name("p")).collect()] == ["a.v1", "name", ".hidden",
                                                                     "a."]
    lines = spark.createDataFrame([("",), ("  \t",), ("x",)], "l string")
    assert [r[0] for r in lines.select(is_blank("l")).collect()] == [True, True, False]
    texts = spark.createDataFrame([("a  b\tc\r\nd",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(token_count("t")).collect()] == [4, 0, 0]


def test_label_baseline_beats_majority(spark):
    from prefspark.jobs.baseline import length_preference_baseline
    from tests.conftest import data_dir
    tables = data_dir("sf0.1")
    pred = length_preference_baseline(spark, tables)
    labels = spark.read.parquet(f"{tables}/labelled_pairs.parquet").select("comparison_id", "labels")
    r = pred.join(labels, "comparison_id").agg(
        F.avg((F.col("predicted") == F.col("labels")).cast("double")).alias("acc"),
        F.avg(F.col("labels").cast("double")).alias("share")).first()
    assert r.acc >= max(r.share, 1 - r.share) - 0.02
    assert pred.where((F.col("p_b") < 0) | (F.col("p_b") > 1)).count() == 0


def test_quarantine_holds_offending_rows_unchanged(spark):
    from prefspark.jobs.common import out_path
    from prefspark.jobs.reports import quarantine_unusable_rows
    from tests.conftest import data_dir
    tables = data_dir("odd")
    listed = quarantine_unusable_rows(spark, tables).collect()
    for source in ("chat_prefs", "scored_comparisons", "qa_threads"):
        original = spark.read.parquet(f"{tables}/{source}.parquet")
        stored = spark.read.parquet(out_path(spark, "quarantine", source))
        assert stored.columns == original.columns
        ids = {r.row_id for r in listed if r.source == source}
        key = original.columns[0]
        assert {r[key] for r in stored.select(key).collect()} == ids
        # Each stored row is an input row as it was.
        assert stored.exceptAll(original.select(*stored.columns)).count() == 0


def test_report_prints_count_and_position_zero(spark):
    from prefspark.operators.ordering import report
    df = spark.range(0, 50).select(
        ((F.col("id") * 7) % 50).alias("position"), F.col("id").alias("row_id")).repartition(4)
    printed = []
    assert report(df, "t", printer=printed.append) == 50
    assert printed == ["t: 50 rows", "t: first row {'position': 0, 'row_id': 0}"]
    empty = []
    assert report(df.limit(0), "e", printer=empty.append) == 0
    assert empty == ["e: 0 rows"]


@pytest.mark.parametrize("partitions", ["4", "16", "64"])
def test_positions_stay_dense_beyond_the_range_sample(spark, partitions):
    """Enough rows that range boundaries are sampled, a third of them copies of one row."""
    rows = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("id"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = ordering.seeded_shuffle(rows, "id").agg(
            F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(found) == (200_000, 0, 199_999)
        assert ordering.shuffled_sample(rows, "id", 150_000).count() == 150_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
