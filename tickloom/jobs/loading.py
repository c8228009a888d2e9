"""Batch ingestion jobs that load text files into tables and quarantine malformed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.feed import decode_messages
from tickloom.operators.result_log import RUN_MODES
from tickloom.operators.screening import rejected, screened
from tickloom.operators.tick_lines import decode_typed_lines
from tickloom.sinks.files import (
    LINE_KEYS,
    append_new_lines,
    new_run_folder,
    write_table,
)
from tickloom.sources.tables import get_table_folder
from tickloom.sources.text_files import (
    RAW_LINE_COLUMNS,
    number_lines,
    read_lines,
    read_result_logs,
)
from tickloom.storage import Folder

TICK_FIELDS = ["msg_type", "product_id", "side", "price", "level_size", "ts"]
RECORDABLE_TABLES = ("ticks", "tick_lines", "result_lines", "bar_lines", "text_lines")


def load_ticks(
    lines: DataFrame, table: Folder, quarantine: Folder, strict: bool = False
) -> DataFrame:
    """Append tick lines to a typed table partitioned by ``tick_date`` and return the full table.

    Lines are keyed by file and position, so reloading is idempotent. Lines that do not match the
    schema are written to ``quarantine``. If ``strict`` is set, the first invalid line fails the
    load before anything is written.
    """
    columns = [*LINE_KEYS, *TICK_FIELDS]
    with screened(decode_typed_lines(lines), columns, RAW_LINE_COLUMNS) as (
        ticks,
        invalid_lines,
    ):
        if strict and (bad_row := invalid_lines.orderBy(*LINE_KEYS).first()):
            raise ValueError(
                f"{bad_row.file_name}, line {bad_row.line_id}: {bad_row.reason} in {bad_row.line!r}"
            )
        append_new_lines(invalid_lines, quarantine)
        ticks_with_date = ticks.withColumn("tick_date", F.expr("date(ts)"))
        return append_new_lines(ticks_with_date, table, partition_by=["tick_date"])


def record_table(name: str, source: Folder, data_dir: str) -> None:
    """Create the capture table ``name`` from text files, preserving their order.

    Raw line tables store every line unchanged. For ``ticks``, lines that do not match the schema
    are written to the capture's ``quarantine`` folder.
    """
    if name not in RECORDABLE_TABLES:
        raise ValueError(
            f"the table must be one of {', '.join(RECORDABLE_TABLES)}, not {name!r}"
        )
    spark = source.spark
    table = get_table_folder(spark, data_dir, name)
    if name == "result_lines":
        lines = read_result_logs(source, RUN_MODES, numbered=True)
    else:
        lines = number_lines(read_lines(spark, source.path))
    if name != "ticks":
        write_table(lines, table)
        return
    columns = ["line_id AS seq", *TICK_FIELDS]
    with screened(decode_typed_lines(lines), columns, RAW_LINE_COLUMNS) as (
        ticks,
        invalid_lines,
    ):
        write_table(
            invalid_lines, new_run_folder(Folder(spark, data_dir) / "quarantine")
        )
        write_table(ticks, table)


def quarantine_messages(messages: DataFrame, quarantine: Folder) -> DataFrame:
    """Quarantine and return invalid feed messages, each with its rejection ``reason``."""
    invalid_messages = rejected(
        decode_messages(messages).select("seq", "reason", "payload")
    )
    return write_table(invalid_messages, new_run_folder(quarantine))
