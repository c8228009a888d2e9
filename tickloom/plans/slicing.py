"""Range-partition skewed keys that are too large for one task into consecutive slices.

Slice boundaries are sampled and then embedded in the plan as literals. Slice assignment is
therefore deterministic across later passes and task retries, and requires no join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.plans.reuse import stored

SLICE_COLUMN = "_slice"

KEY_BUCKETS = 4096
SLICES_PER_CORE = 8
MIN_SLICE_ROWS = 1024
MAX_SLICE_ROWS = 1_000_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
# A key is split only if it would fill more slices than this.
KEY_SPLIT_THRESHOLD_SLICES = 4

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the skewed keys of an input with ``n_rows`` rows.

    ``cuts`` holds the lower bound of every slice except each key's first, as JSON-encoded
    (key hash, order columns) in ascending order. There are at most about ``MAX_SLICES`` boundaries,
    regardless of input size. Every slice except a key's last has at least ``lookback`` rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    lookback: int
    n_rows: int
    cuts: Sequence[str] = ()
    cut_keys: frozenset[int] = frozenset()
    task_rows: int = MAX_SLICE_ROWS

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
        task_rows: int = MAX_SLICE_ROWS,
    ) -> Slicing:
        """Count rows per key hash bucket, and sample slice boundaries only for skewed buckets.

        Slice and task sizes grow with the input, up to about ``task_rows`` rows.
        """
        bucket_sql = f"pmod({_key_hash_sql(keys)}, {KEY_BUCKETS})"
        bucket_counts = dict(df.groupBy(F.expr(bucket_sql)).count().collect())
        n_rows = sum(bucket_counts.values())
        slice_rows = _choose_slice_size(df.sparkSession, n_rows, lookback, task_rows)
        skewed_buckets = [
            str(bucket)
            for bucket, count in bucket_counts.items()
            if count > KEY_SPLIT_THRESHOLD_SLICES * slice_rows
        ]
        if not skewed_buckets:
            return cls(keys, order, lookback, n_rows, task_rows=task_rows)

        # Samples are input rows, so boundaries `stride` samples apart span at least that many rows.
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        row_number = F.row_number().over(Window.partitionBy("_key").orderBy(*order))
        boundaries = sorted(
            df.sample(min(1.0, stride / slice_rows), seed=0)
            .filter(f"{bucket_sql} IN ({', '.join(skewed_buckets)})")
            .selectExpr(f"{_key_hash_sql(keys)} AS _key", *order)
            .withColumn("_earlier", row_number - 1)
            .filter(f"_earlier > 0 AND pmod(_earlier, {stride}) = 0")
            .select(
                "_key", "_earlier", F.to_json(F.struct("_key", *order), _JSON_OPTIONS)
            )
            .collect()
        )

        def build_slicing(boundary_rows: Sequence[Row]) -> Slicing:
            cuts = [position for _, _, position in boundary_rows]
            cut_keys = frozenset(key for key, _, _ in boundary_rows)
            return cls(keys, order, lookback, n_rows, cuts, cut_keys, task_rows)

        if boundaries and lookback > stride:
            boundaries = build_slicing(boundaries)._far_enough_apart(df, boundaries)
        return build_slicing(boundaries)

    def _far_enough_apart(self, df: DataFrame, boundaries: Sequence[Row]) -> list[Row]:
        """Count rows per slice and drop boundaries that end a slice shorter than ``lookback``."""
        by_slice = self.assign(self.of_cut_keys(df)).groupBy(
            F.expr(_key_hash_sql(self.keys)), SLICE_COLUMN
        )
        slice_sizes = {
            (key, slice_id): size for key, slice_id, size in by_slice.count().collect()
        }
        valid_boundaries, pending_counts = [], Counter()
        for slice_id, boundary in enumerate(boundaries):
            pending_counts[boundary["_key"]] += slice_sizes.get(
                (boundary["_key"], slice_id), 0
            )
            if pending_counts[boundary["_key"]] >= self.lookback:
                valid_boundaries.append(boundary)
                del pending_counts[boundary["_key"]]
        return valid_boundaries

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of boundaries at or before the row.

        The binary search is unrolled, one projection per level, to stay in generated code.
        """
        if not self.keys and not self.cuts:
            # Always 0. Avoids Spark's warning about a constant key; this input is known to be small.
            return df.withColumn(SLICE_COLUMN, F.pmod(F.hash(*self.order), F.lit(1)))
        df = df.withColumn(SLICE_COLUMN, F.lit(0))
        if not self.cuts:
            return df
        position_sql = (
            f"struct({_key_hash_sql(self.keys)} AS _key, {', '.join(self.order)})"
        )
        df = df.withColumn("_position", F.expr(position_sql))
        schema = f"array<{df.schema['_position'].dataType.simpleString()}>"
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots_json = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots_json}]"), schema, _JSON_OPTIONS),
                SLICE_COLUMN,
            )
            branch_bit = F.when(pivot <= F.col("_position"), 1).otherwise(0)
            df = df.withColumn(
                SLICE_COLUMN, F.shiftleft(SLICE_COLUMN, 1).bitwiseOR(branch_bit)
            )
        return df.drop("_position")

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose key is split into multiple slices."""
        key_hashes = ", ".join(f"{key}L" for key in sorted(self.cut_keys))
        return df.filter(f"{_key_hash_sql(self.keys)} IN ({key_hashes})")

    def spread(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Repartition explicitly if the session settings could produce oversized partitions.

        By default, Spark coalesces partitions by compressed size, down to one per core.
        """
        spark = df.sparkSession
        n_tasks = min(self.n_rows // self.task_rows, MAX_SLICES)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if n_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism):
            return df.repartition(max(n_tasks, shuffle_partitions), *columns)
        return df

    def ready(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if a scan will read it more than once."""
        return stored(df) if self.cuts else df


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _choose_slice_size(
    spark: SparkSession, n_rows: int, lookback: int, task_rows: int
) -> int:
    """Choose a slice size small enough to use every core but large relative to the lookback."""
    balanced_size = n_rows // (SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    target_size = settings.SLICE_ROWS.get(spark) or max(
        min(balanced_size, task_rows), MIN_SLICE_ROWS, 4 * lookback
    )
    return max(target_size, n_rows // MAX_SLICES + 1)
