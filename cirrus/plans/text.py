"""Text jobs over a table of lines (``corpus_lines``: line_id, path, line_no, value).

Each job takes the session and the folder holding the tables, and returns its
result as a DataFrame. Jobs that publish a file write it into a fresh folder of
the session's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.operators import text as ops
from cirrus.session import table_path, workspace
from cirrus.sources import delimited
from cirrus.sources.text import read_lines as read_text_lines

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "corpus_lines"))


def word_count_file(spark: SparkSession, input_path: str | None, output_path: str, single_file: bool = False) -> DataFrame:
    """Count words of the lines at ``input_path`` and write word,cnt as headerless CSV.

    Fails with a usage message when no input is given. Returns the written rows read back.
    """
    lines = read_text_lines(spark, input_path)
    delimited.write_csv(ops.word_count(lines), output_path, single_file=single_file)
    return delimited.read_csv(spark, output_path, WORD_COUNT_SCHEMA)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word histogram of the whole corpus, published as headerless CSV files written in parallel."""
    out = workspace(spark, "word_count")
    return word_count_file(spark, table_path(tables_dir, "corpus_lines"), out)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as a text source: one ``value`` row per line, unchanged."""
    return read_text_lines(spark, table_path(tables_dir, "corpus_lines"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (line_id, word) row per word occurrence of the corpus."""
    return ops.tokenize(_corpus(spark, tables_dir), keep=("line_id",))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per source file, as a grouped sum of per-line counts."""
    return ops.tokens_per_key(_corpus(spark, tables_dir), key="path")


def word_count_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word histogram per source file."""
    return ops.word_count_by_path(_corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words with ties at the boundary kept."""
    return ops.top_words(ops.word_count(_corpus(spark, tables_dir)), k=100)


def distinctive_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each source file apart from the others."""
    return ops.distinctive_words(ops.word_count_by_path(_corpus(spark, tables_dir)), k=10)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred word pairs that stand side by side far more often than chance."""
    return ops.common_phrases(_corpus(spark, tables_dir), k=100, least=5)


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words, tokens, lines and word-less lines of the corpus."""
    return ops.vocabulary_size(_corpus(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words (within about 1%) and the exact token count."""
    return ops.approx_distinct_words(_corpus(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, found with bounded per-task summaries."""
    return ops.approx_top_words(_corpus(spark, tables_dir), share=0.001, counters=20000)


def format_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable '(word,cnt)' lines of the word histogram."""
    return ops.format_tuples(ops.word_count(_corpus(spark, tables_dir)), ["word", "cnt"])


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word histogram as one headerless CSV file and read it back."""
    out = workspace(spark, "write_csv")
    result = word_count_file(spark, table_path(tables_dir, "corpus_lines"), out, single_file=True)
    files = delimited.data_files(spark, out)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {out}, found {len(files)}")
    return result


# Oracle statements over views named after the tables (DuckDB dialect).
WORD_TOKENS_SQL = "SELECT line_id, unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM corpus_lines"
WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({WORD_TOKENS_SQL}) GROUP BY word"
READ_LINES_SQL = "SELECT value FROM corpus_lines"
SUM_BY_KEY_SQL = (
    "SELECT path, sum(len(regexp_extract_all(lower(value), '[a-z0-9_]+')))::BIGINT AS total "
    "FROM corpus_lines GROUP BY path"
)
WORD_COUNT_BY_PATH_SQL = (
    "SELECT path, word, count(*)::BIGINT AS cnt FROM (SELECT path, "
    "unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word FROM corpus_lines) GROUP BY path, word"
)
TOP_WORDS_SQL = (
    f"SELECT word, cnt, rank FROM (SELECT word, cnt, (rank() OVER (ORDER BY cnt DESC))::INT AS rank "
    f"FROM ({WORD_COUNT_SQL})) WHERE rank <= 100"
)
DISTINCTIVE_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_PATH_SQL}),
w AS (SELECT word, (SELECT count(DISTINCT path) FROM c) AS paths, count(*) AS held FROM c GROUP BY word),
s AS (SELECT path, word, cnt, round(cnt * ln(paths / held), 6) AS score FROM c JOIN w USING (word) WHERE held < paths)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY score DESC, word))::INT AS rank, word, cnt, score
FROM s QUALIFY rank <= 10
"""
VOCABULARY_SIZE_SQL = (
    "SELECT (SELECT count(DISTINCT word) FROM (" + WORD_TOKENS_SQL + "))::BIGINT AS words, "
    "(SELECT count(*) FROM (" + WORD_TOKENS_SQL + "))::BIGINT AS tokens, "
    "(SELECT count(*) FROM corpus_lines)::BIGINT AS lines, "
    "(SELECT count(*) FROM corpus_lines WHERE len(regexp_extract_all(lower(value), '[a-z0-9_]+')) = 0)::BIGINT AS empty_lines"
)
FORMAT_LINES_SQL = f"SELECT '(' || word || ',' || cnt::VARCHAR || ')' AS line FROM ({WORD_COUNT_SQL})"
_CELL = "CASE WHEN {0} > 0 THEN ({0}) * ln(({0}) / ({1})) ELSE 0 END"
COMMON_PHRASES_SQL = f"""
WITH w AS (SELECT regexp_extract_all(lower(value), '[a-z0-9_]+') AS w FROM corpus_lines),
p AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM w WHERE len(w) > 1),
c AS (SELECT p[1] AS word_a, p[2] AS word_b, count(*)::DOUBLE AS c FROM p GROUP BY ALL),
t AS (SELECT word_a, word_b, c, sum(c) OVER (PARTITION BY word_a) AS a, sum(c) OVER (PARTITION BY word_b) AS b, sum(c) OVER () AS n FROM c),
s AS (SELECT word_a, word_b, c::BIGINT AS cnt, round(2 * ({_CELL.format("c", "a * b / n")} + {_CELL.format("a - c", "a * (n - b) / n")}
      + {_CELL.format("b - c", "(n - a) * b / n")} + {_CELL.format("n - a - b + c", "(n - a) * (n - b) / n")}), 3) AS score
      FROM t WHERE c >= 5 AND c > a * b / n)
SELECT (row_number() OVER (ORDER BY score DESC, word_a, word_b))::INT AS rank, * FROM s QUALIFY rank <= 100
"""
