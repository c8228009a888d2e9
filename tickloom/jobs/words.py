"""The word count job."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.words import word_counts
from tickloom.sinks.console import print_lines
from tickloom.sinks.files import format_tuple_lines, new_run_folder, write_lines
from tickloom.sources.text_files import create_lines_df, read_lines
from tickloom.storage import Folder

# Default input when no path is given, so an installation can be smoke-tested without any data.
SAMPLE_TEXT = (
    "The bid is the price that a buyer will pay,",
    "the ask is the price that a seller will take,",
    "and the spread is the gap between the two.",
    "Every tick moves a level, and every level is part of the book.",
)


def read_input_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read lines from the files at ``path``, or from the sample text if no path is given."""
    return read_lines(spark, path) if path else create_lines_df(spark, SAMPLE_TEXT)


def count_words(lines: DataFrame, output: Folder | None = None) -> DataFrame:
    """Write one ``(word,n)`` line per word to a new folder in ``output``, or print them if unset.

    Returns the counts, read back from the output files if any were written.
    """
    counts = word_counts(lines)
    if output is None:
        print_lines(format_tuple_lines(counts))
        return counts
    run_folder = new_run_folder(output)
    write_lines(format_tuple_lines(counts), run_folder)
    return read_counts(run_folder)


def read_counts(folder: Folder) -> DataFrame:
    """Read one run's counts, splitting on the last comma because words may contain commas."""
    return (
        read_lines(folder.spark, folder.path)
        .selectExpr("line", "substring_index(line, ',', -1) AS tail")
        .selectExpr(
            "substr(line, 2, length(line) - length(tail) - 2) AS word",
            "bigint(replace(tail, ')')) AS n",
        )
    )
