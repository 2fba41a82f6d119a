"""Text jobs over ``text_lines`` (one row per line of a text file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import python_tuple_repr
from tablewright.operators.profile import word_count as count_words
from tablewright.session import read_table, work_dir
from tablewright.sources.files import write_lines


def word_count(spark: SparkSession, tables_dir: str, min_count: int = 3, out_dir: str | None = None) -> DataFrame:
    """Tokens split at each single space and newline, counted exactly over all lines;
    those seen at least ``min_count`` times are kept and written one per line as
    ``('word', n)``."""
    lines = read_table(spark, tables_dir, "text_lines")
    counts = count_words(lines, "value", min_count)
    write_lines(counts, out_dir or work_dir(spark, "word_count"), python_tuple_repr(F.col("word"), F.col("n")))
    return counts


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split_regex(value, '[ \\n]')) AS word FROM text_lines)
GROUP BY word HAVING count(*) >= 3
"""
