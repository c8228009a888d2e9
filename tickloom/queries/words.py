"""Word counts for text files and document collections."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.words import count_words
from tickloom.operators.words import get_top_words_by_language, estimate_frequent_words
from tickloom.sources.tables import read_for_parsing
from tickloom.storage import create_scratch_folder
from tickloom.streaming.aggregates import start_word_totals, get_word_table
from tickloom.streaming.replay import TableReplay

WORD = r"'[^\t-\r\x1c-\x1f\x{85}\pZ]+'"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the text files and write the totals as text.

    Text is tokenized on any Unicode whitespace; case and punctuation are preserved. Returns the
    totals as stored in the output files.
    """
    lines = read_for_parsing(spark, data_dir, "text_lines")
    return count_words(lines, create_scratch_folder(spark, "words"))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, {WORD})) AS word FROM text_lines)
GROUP BY 1"""


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word counts incrementally from a text stream.

    Each micro-batch writes only the counts that changed. The final result matches ``word_count``.
    """
    job = TableReplay(spark, data_dir, "text_lines", in_order=False).through(
        start_word_totals
    )
    return get_word_table(job).read()


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 most frequent words per language.

    Documents without a language form a separate group.
    """
    return get_top_words_by_language(read_for_parsing(spark, data_dir, "documents"))


TOP_WORDS_SQL = f"""
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word))::INT AS word_rank,
       word, count(*) AS n
FROM (SELECT lang, unnest(regexp_extract_all(text, {WORD})) AS word FROM documents)
GROUP BY lang, word
QUALIFY word_rank <= 20"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the documents without keeping a count for every word.

    Reports every word with a frequency of at least 0.1%, and none below 0.05%.
    """
    return estimate_frequent_words(read_for_parsing(spark, data_dir, "documents"))
