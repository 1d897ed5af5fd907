"""Word statistics: small cases and agreement with SQL over the corpus table."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from cirrus.operators import text as ops
from cirrus.plans import text as jobs
from cirrus.sources import delimited
from cirrus.sources.text import read_lines

from conftest import assert_same_rows, oracle


def lines_df(spark, values):
    return spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(values)], "line_id long, path string, line_no int, value string")


def test_tokenize_small_cases(spark):
    df = lines_df(spark, ["Don't stop_me, 42x!", "Größe café", "  --  ", "", "İstanbul", None])
    got = [(r.line_id, r.word) for r in ops.tokenize(df).collect()]
    assert got == [(0, "don"), (0, "t"), (0, "stop_me"), (0, "42x"), (1, "gr"), (1, "e"), (1, "caf"), (4, "i"), (4, "stanbul")]


def test_word_count_sums_to_tokens(spark):
    df = lines_df(spark, ["a b a", "A a", "", "b_c b-c"])
    counts = {r.word: r.cnt for r in ops.word_count(df).collect()}
    assert counts == {"a": 4, "b": 2, "b_c": 1, "c": 1}
    vocab = ops.vocabulary_size(df).first()
    assert (vocab.words, vocab.tokens, vocab.lines, vocab.empty_lines) == (4, 8, 4, 1)


def test_top_words_keeps_ties(spark):
    df = lines_df(spark, ["a a a b b c c d"])
    got = sorted((r.word, r.cnt, r.rank) for r in ops.top_words(ops.word_count(df), k=2).collect())
    assert got == [("a", 3, 1), ("b", 2, 2), ("c", 2, 2)]


def test_read_lines_requires_path(spark):
    with pytest.raises(ValueError):
        read_lines(spark, None)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.word_count, jobs.WORD_COUNT_SQL),
        (jobs.read_lines, jobs.READ_LINES_SQL),
        (jobs.tokenize, jobs.WORD_TOKENS_SQL),
        (jobs.sum_by_key, jobs.SUM_BY_KEY_SQL),
        (jobs.word_count_by_path, jobs.WORD_COUNT_BY_PATH_SQL),
        (jobs.top_words, jobs.TOP_WORDS_SQL),
        (jobs.vocabulary_size, jobs.VOCABULARY_SIZE_SQL),
        (jobs.format_lines, jobs.FORMAT_LINES_SQL),
        (jobs.write_csv, jobs.WORD_COUNT_SQL),
    ],
)
def test_text_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir).collect(), oracle(mid_dir, sql))


def test_approx_words_within_bounds(spark, mid_dir):
    exact = oracle(mid_dir, jobs.VOCABULARY_SIZE_SQL)[0]
    approx = jobs.approx_distinct_words(spark, mid_dir).first()
    assert abs(approx.approx_words - exact[0]) <= 0.05 * exact[0]
    assert approx.tokens == exact[1]
    counts = dict(oracle(mid_dir, jobs.WORD_COUNT_SQL))
    total = sum(counts.values())
    got = {r.word: r.cnt for r in jobs.approx_top_words(spark, mid_dir).collect()}
    for word, cnt in counts.items():
        if cnt >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= 0.0009 * total
        assert abs(est - counts[word]) <= 0.0001 * total


def test_approx_top_words_small_summary(spark):
    # Few counters force the summary to prune; the bounds must still hold.
    values = ["alpha " * 50 + "beta " * 30 + " ".join(f"w{i}" for i in range(200))] * 3
    df = lines_df(spark, values).repartition(3)
    got = {r.word: r.cnt for r in ops.approx_top_words(df, share=0.05, counters=50).collect()}
    total = 3 * 280
    assert set(got) >= {"alpha", "beta"}
    assert abs(got["alpha"] - 150) <= total / 51


def test_tokenizer_matches_brute_force(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Random text over ASCII, punctuation, blanks, accented and non-Latin letters and case-folding edge cases.
    alphabet = st.sampled_from(list("aZ09_ -,.'!\t") + ["é", "ß", "İ", "K", "Ω", "ж", "Ä", "ﬁ"])
    lines = st.lists(st.text(alphabet=alphabet, max_size=30), min_size=1, max_size=20)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(values):
        df = lines_df(spark, values)
        got = sorted((r.line_id, r.word) for r in ops.tokenize(df).collect())
        want = sorted((i, w) for i, v in enumerate(values) for w in re.findall(r"[a-z0-9_]+", v.lower()))
        assert got == want

    check()


def test_read_lines_from_text_files(spark, tmp_path):
    # Made-up text file: a carriage return before a newline, an empty line, no final newline.
    (tmp_path / "a.txt").write_bytes(b"First line\r\nsecond\n\nlast")
    got = [r.value for r in read_lines(spark, str(tmp_path / "a.txt")).collect()]
    assert got == ["First line\r", "second", "", "last"]
    counts = {r.word: r.cnt for r in ops.word_count(read_lines(spark, str(tmp_path))).collect()}
    assert counts == {"first": 1, "line": 1, "second": 1, "last": 1}


def test_write_csv_single_and_parallel(spark, tmp_path):
    from cirrus.sources import delimited

    counts = ops.word_count(lines_df(spark, ["a b c d e f g h", "a b"])).repartition(4)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    delimited.write_csv(counts, one, single_file=True)
    delimited.write_csv(counts, many)
    assert len(delimited.data_files(spark, one)) == 1
    assert len(delimited.data_files(spark, many)) > 1
    for folder in (one, many):
        back = delimited.read_csv(spark, folder, jobs.WORD_COUNT_SCHEMA)
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())
    first = open(delimited.data_files(spark, one)[0].removeprefix("file:")).readline()
    assert first.count(",") == 1 and not first.startswith("word")


def test_one_file_is_written_by_all_tasks(spark, tmp_path):
    rows = spark.range(0, 10_000, 1, 6).selectExpr("id", "concat('row ', id) AS name")
    spark.sparkContext.setJobGroup("one file", "one file")
    delimited.write_csv(rows, str(tmp_path / "one"), single_file=True)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("one file") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tracker.getStageInfo(s).numTasks for s in stages} == {6}
    assert len(delimited.data_files(spark, str(tmp_path / "one"))) == 1
    found = delimited.read_csv(spark, str(tmp_path / "one"), rows.schema).collect()
    assert sorted(found) == rows.collect()
