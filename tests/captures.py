"""Helpers for writing small test captures and reading captures as plain Python rows."""

import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
NOON = datetime(2024, 3, 9, 12)

Tick = namedtuple("Tick", "seq msg_type product_id side price level_size ts")


def make_tick(seq, price, second=0, product="AAA-USD", side="buy", size=1.0) -> Tick:
    """Build a tick with an exchange timestamp ``second`` seconds after ``NOON``."""
    return Tick(
        seq, "l2update", product, side, price, size, NOON + timedelta(seconds=second)
    )


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_ticks_df(spark: SparkSession, ticks: Sequence[Tick]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table("ticks", ticks), SCHEMAS["ticks"])


def write_capture(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every capture table as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_priced_ticks(data_dir: str) -> list[Tick]:
    """Return ticks with a non-null product and a finite price, in arrival order."""
    ticks = sorted(Tick(**row) for row in read_rows(data_dir, "ticks"))
    non_null_ticks = (
        t for t in ticks if t.product_id is not None and t.price is not None
    )
    return [t for t in non_null_ticks if math.isfinite(t.price)]


def category_of(row: Tick) -> str:
    return f"{row.product_id}-{row.side}"


def read_ticks_by_category(data_dir: str) -> dict[str, list[Tick]]:
    return group_by(
        (t for t in read_priced_ticks(data_dir) if t.side is not None), category_of
    )


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)
