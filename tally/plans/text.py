"""Jobs over ``text_files`` (one row per file) and folders of text files.

Lines end at LF, CR or CRLF. Words are maximal runs of characters other than
space, tab, CR and LF, compared exactly (no case or Unicode folding), so
punctuation, a byte-order mark and non-breaking or zero-width spaces stay
inside words. Copies of a file under another path count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tally.functions.text import lines_of
from tally.operators.changelog import latest_per_key
from tally.operators.counts import word_counts
from tally.operators.keywords import key_words
from tally.operators.ranking import top_k
from tally.sources.tables import read_table
from tally.sources.text import read_text_folder, stream_text_folder
from tally.streaming.batches import read_batches, run_until_done
from tally.streaming.text import start_word_count_stream

TABLE = "text_files"

_WORD_COUNTS = StructType([StructField("word", StringType()), StructField("n", LongType())])


def text_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file cut into lines; how often each whole line occurs."""
    files = read_table(spark, tables_dir, TABLE)
    lines = files.select(F.explode(lines_of(F.col("content"))).alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


TEXT_LINE_COUNTS_SQL = """
SELECT line, count(*) AS n FROM (
  SELECT unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END) AS line
  FROM (SELECT regexp_split_to_array(content, '\\r\\n|\\r|\\n') AS parts FROM text_files))
GROUP BY line
"""


def word_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the ``content`` of every stored file."""
    return word_counts(read_table(spark, tables_dir, TABLE), "content")


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(content, '[ \\t\\r\\n]+')) AS word FROM text_files)
WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent words over all files (ties by word)."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return top_k(word_count_table(spark, tables_dir), order, 100).select("rank", "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 100
"""


def file_key_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored file is about: its ten words that are frequent in it but rare in the other files."""
    return key_words(read_table(spark, tables_dir, TABLE), "path", "content")


FILE_KEY_WORDS_SQL = """
WITH counts AS (
  SELECT path, word, count(*) AS n
  FROM (SELECT path, unnest(regexp_split_to_array(content, '[ \\t\\r\\n]+')) AS word FROM text_files)
  WHERE word <> '' GROUP BY path, word),
scored AS (
  SELECT path, word, n, round(n * ln((SELECT count(*) FROM text_files) / count(*) OVER (PARTITION BY word)), 6) AS score FROM counts)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score
FROM scored QUALIFY rank <= 10
"""


def word_count_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over every file of a folder, read as text."""
    return word_counts(read_text_folder(spark, folder), "value")


def word_count_stream(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """Consume the files now in ``folder`` into the running word counts kept
    under ``run_dir``, and return the current counts.

    Calling it again after more files land resumes from the checkpoint and
    adds only the new files.
    """
    query = start_word_count_stream(
        stream_text_folder(spark, folder), sink=f"{run_dir}/changes", checkpoint=f"{run_dir}/checkpoint"
    )
    run_until_done(query)
    changes = read_batches(spark, f"{run_dir}/changes", _WORD_COUNTS)
    return latest_per_key(changes, ["word"], ["n"])
