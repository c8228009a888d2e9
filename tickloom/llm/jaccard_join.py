"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Under a global shingle order, two sets that meet the threshold must share a prefix shingle.

1. Compute each distinct text's set size and prefix. Prune shingles that occur in only one prefix.
2. Group texts with the same size and pruned prefix, which also groups most near-duplicates.
3. Pair groups on their first shared shingle, then filter the pairs by size, position and number of
   pruned shingles.
4. For each shingle, expand the candidate groups into their members to compare the full sets.
   Coalesce shingle buckets with mostly the same members so that these are compared only once.
5. Partition each bucket into bounded blocks. Each task verifies two blocks at a time.

Candidate pairs are never shuffled. For connected components, all blocks are first verified against
a single block, and then only members that are not yet connected are compared, so the cost of a large
near-duplicate cluster is roughly linear in its size. Similar texts below the threshold still need
an all-pairs comparison. This runs in passes of bounded size, so disk usage grows at most linearly
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import shingles
from tickloom.llm.arrays import (
    list_array,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import digest, unique_column_name, text_or_empty
from tickloom.llm.steps import lookup_join, run_with_temp_tables, materialize
from tickloom.llm.tasks import map_groups, make_text_udf

# Number of preceding shingles checked to decide whether a shared shingle is a pair's first.
# Missing an earlier one only causes redundant verification.
LOOK_BACK = 4

# Each pass shuffles about half the corpus size or this many full blocks, whichever is larger.
LEAST_PASS_BLOCKS = 64

# Estimated size of a shuffled row: the text plus its digest and partition keys.
_ROW_BYTES = "(n_bytes + 64L)"


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is tokenized on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null, empty and blank texts have no shingles and
    never match. Long texts are not truncated, and the threshold is inclusive. Rows with null or
    duplicate ids are processed normally, and repeated rows count as exact duplicates. Empty input
    produces empty output. ``block_texts`` and ``block_bytes`` are approximate per-block limits that
    bound task memory and do not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    block_texts: int = 128
    block_bytes: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        Each connected component of the similarity graph is identified by its minimum non-null
        ``doc_id``.
        """
        labeled = self._classed(docs)
        return labeled.select("doc_id", "n_shingles", "component_id", "component_size")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

        Rows with the same id and text are deduplicated, even if the text is empty.
        """
        join_key = unique_column_name(docs, "row_key")
        id_bytes = F.concat_ws("", F.col("doc_id")).cast("binary")
        canonical_rows = self._classed(docs).filter("is_first")
        canonical_keys = canonical_rows.select(
            F.concat("digest", id_bytes).alias(join_key)
        )
        keyed_docs = docs.withColumn(
            join_key, F.concat(digest(text_or_empty()), id_bytes)
        )
        return (
            keyed_docs.dropDuplicates([join_key])
            .join(canonical_keys.distinct(), join_key, "semi")
            .drop(join_key)
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similarity edges between distinct texts, and a document-to-text mapping.

        Edges have ``text_id``, ``other_id`` and ``similarity``, with one row per pair. The mapping
        has ``doc_id`` and ``text_id``, the minimum id among rows with the same text. Unlike
        components, the edge list grows quadratically with the number of near-duplicates.
        """
        candidates = _Candidates.find(self, docs)
        all_pairs_blocks = _assign_blocks(
            candidates.members.withColumn("leads", F.lit(True)), self
        )
        edges = materialize(
            candidates.verify(all_pairs_blocks, spanning=False).distinct()
        )
        text_ids = candidates.rows.groupBy("digest").agg(
            F.min("doc_id").alias("text_id")
        )
        edges_with_ids = edges.join(text_ids.toDF("a", "x"), "a").join(
            text_ids.toDF("b", "y"), "b"
        )
        return (
            edges_with_ids.selectExpr(
                "least(x, y) AS text_id", "greatest(x, y) AS other_id", "similarity"
            ),
            candidates.rows.join(text_ids, "digest").select("doc_id", "text_id"),
        )

    def suffices(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts columns or arrays."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the most unshared shingles a match allows, plus one."""
        max_distance = 1 - Fraction(self.similarity).limit_denominator(10**6)
        return np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1, sizes
        )

    def _classed(self, docs: DataFrame) -> DataFrame:
        def assign_components() -> DataFrame:
            candidates = _Candidates.find(self, docs)
            singleton_root = F.when(
                F.col("size") == 0, F.col("row").cast("string").cast("binary")
            )
            rows = lookup_join(
                candidates.rows.drop("prefix"), candidates.roots(), ["digest"], "left"
            )
            rows = rows.withColumn("root", F.coalesce(singleton_root, "root", "digest"))
            sort_key = F.struct(
                F.isnull("doc_id").alias("nameless"), "doc_id", "digest"
            )
            components = rows.groupBy("root").agg(
                F.min(sort_key).alias("first"), F.expr("count(*) n")
            )
            canonical_key = F.coalesce("first", sort_key)
            return lookup_join(
                rows, components.filter("n > 1"), ["root"], "left"
            ).select(
                "doc_id",
                "digest",
                F.col("size").alias("n_shingles"),
                canonical_key["doc_id"].alias("component_id"),
                F.expr("nvl(n, 1) AS component_size"),
                (sort_key == canonical_key).alias("is_first"),
            )

        return run_with_temp_tables(docs.sparkSession, assign_components)


@dataclass(frozen=True)
class _Candidates:
    """Join candidates: all input ``rows``, each shingle bucket's ``members`` and their ``texts``."""

    join: JaccardJoin
    shingler: Broadcast
    rows: DataFrame
    members: DataFrame
    texts: DataFrame
    pass_bytes: int

    @classmethod
    def find(cls, join: JaccardJoin, docs: DataFrame) -> _Candidates:
        spark = docs.sparkSession
        local_shingler = shingles.Shingler.for_corpus(docs, join.shingle_words)
        shingler = spark.sparkContext.broadcast(local_shingler)

        def compute_prefixes(texts: pa.Array) -> pa.Array:
            sets, offsets = shingler.value.sets(texts)
            lengths = join.prefix_lengths(np.diff(offsets))
            prefix = list_array(
                lengths_to_offsets(lengths), sets[concat_ranges(offsets[:-1], lengths)]
            )
            return pa.StructArray.from_arrays(
                [np.diff(offsets), prefix], ["size", "prefix"]
            )

        prefix_udf = make_text_udf(
            spark,
            compute_prefixes,
            "struct<size: bigint, prefix: array<bigint>>",
            shingles.BLOCK_BYTES,
        )
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        texts = texts.withColumn("digest", digest(F.col("text")))
        rows = materialize(
            texts.withColumn("set", prefix_udf(F.col("text"))).select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                "digest",
                F.octet_length("text").alias("n_bytes"),
                "set.*",
            )
        )
        grouped = _group_by_prefix_shingles(rows)
        expanded = grouped.join(_find_candidate_groups(grouped, join), "group")
        members = _coalesce_shingle_buckets(
            materialize(expanded.select("shingle", "digest", "n_bytes")), join
        )
        candidate_texts = lookup_join(
            texts.drop("doc_id"), members.select("digest").distinct(), ["digest"]
        )
        candidate_texts = materialize(candidate_texts.dropDuplicates(["digest"]))
        pass_bytes = max(_total_bytes(rows) // 2, LEAST_PASS_BLOCKS * join.block_bytes)
        return cls(join, shingler, rows, members, candidate_texts, pass_bytes)

    def roots(self) -> DataFrame:
        """Map each non-root ``digest`` to the ``root`` of its connected component."""
        blocks = materialize(
            _assign_blocks(self.members.withColumn("leads", F.lit(False)), self.join)
        )
        edges = self.verify(blocks.withColumn("n_leading", F.lit(1)), spanning=True)
        roots = connected_components(edges.select("a", "b")).toDF("digest", "root")

        # Buckets with up to two blocks are done. In the rest, the largest component needs no self-join.
        pending = blocks.filter("n_blocks > 2").select("shingle", "digest", "n_bytes")
        if pending.isEmpty():
            return roots
        with_roots = materialize(
            lookup_join(pending, roots, ["digest"], "left").withColumn(
                "root", F.coalesce("root", "digest")
            )
        )
        top_roots = with_roots.groupBy("shingle", "root").count().groupBy("shingle")
        top_roots = top_roots.agg(
            F.max(F.struct("count", "root"))["root"].alias("commonest")
        )
        flagged = lookup_join(with_roots, top_roots, ["shingle"])
        flagged = flagged.withColumn("leads", F.col("root") != F.col("commonest"))
        new_edges = self.verify(
            materialize(_assign_blocks(flagged, self.join)), spanning=True, node="root"
        )
        if new_edges.isEmpty():
            return roots
        return connected_components(roots.union(new_edges.select("a", "b"))).toDF(
            "digest", "root"
        )

    def verify(
        self, blocks: DataFrame, spanning: bool, node: str = "digest"
    ) -> DataFrame:
        """Compare each of a bucket's first ``n_leading`` blocks with itself and all other blocks.

        Returns edges between distinct values ``a`` and ``b`` of the ``node`` column. If ``spanning``
        is set, returns only enough edges to preserve connectivity. Each pass frees its shuffle files.
        """
        join, shingler = self.join, self.shingler

        def verify_batch(
            members: pa.RecordBatch, group_offsets: np.ndarray
        ) -> pa.RecordBatch:
            sets, offsets = shingler.value.sets(members["text"])
            edges = [
                (start + a, start + b, similarity)
                for start, stop in pairwise(group_offsets.tolist())
                for a, b, similarity in _find_similar_pairs(
                    sets, offsets[start : stop + 1], join, spanning
                )
            ]
            a, b, similarity = np.array(edges).reshape(-1, 3).T
            endpoints = [
                members["node"].take(indices.astype(np.int64)) for indices in (a, b)
            ]
            return pa.record_batch([*endpoints, similarity], ["a", "b", "similarity"])

        other_blocks_sql = "array_remove(sequence(0, if(block < n_leading, n_blocks, n_leading) - 1), block)"
        tile_sql = "struct(shingle, least(block, other) AS low, greatest(block, other) AS high)"
        tile_assignments = (
            blocks.filter("n_leading > 0")
            .withColumn(
                "other",
                F.explode(
                    F.expr(f"if(n_blocks = 1, array(block), {other_blocks_sql})")
                ),
            )
            .selectExpr("digest", "n_bytes", f"{node} AS node", f"{tile_sql} AS tile")
        )
        n_passes = _total_bytes(tile_assignments) // self.pass_bytes + 1

        def run_pass(pass_id: int) -> DataFrame:
            pass_tiles = tile_assignments.filter(
                f"pmod(xxhash64(tile), {n_passes}) = {pass_id}"
            )
            pass_tiles = pass_tiles.groupBy("digest", "node").agg(
                F.collect_list("tile").alias("tiles")
            )
            tile_texts = lookup_join(self.texts, pass_tiles, ["digest"]).select(
                "node", "text", F.inline("tiles")
            )
            keys = ["shingle", "low", "high"]
            schema = "a binary, b binary, similarity double"
            edges = map_groups(
                tile_texts, keys, verify_batch, schema, shingles.BLOCK_BYTES
            ).filter("a != b")
            return materialize(
                edges.selectExpr("least(a, b) a", "greatest(a, b) b", "similarity")
            )

        return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _total_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"nvl(sum({_ROW_BYTES}), 0)").first()[0]


def _group_by_prefix_shingles(df: DataFrame) -> DataFrame:
    """Return the distinct texts that share a prefix shingle, with their pruned prefix and ``group``.

    ``reach`` is the last shingle of the unpruned prefix, and ``unblanked`` is the set size minus
    the number of pruned shingles.
    """
    group_cols = "digest", "n_bytes", "size", F.expr("size(prefix) n_prefix")
    texts = materialize(
        df.groupBy(*group_cols, F.array_max("prefix").alias("reach")).agg(
            F.min("row").alias("row")
        )
    )
    postings = lookup_join(df, texts.select("row"), ["row"]).select(
        "row", F.posexplode("prefix").alias("position", "shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    return materialize(
        postings.join(shared_shingles, "shingle", "semi")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "shingle"))).alias(
                "prefix"
            )
        )
        .join(texts, "row")
        .withColumn("group", F.xxhash64("size", "prefix"))
        .withColumn("unblanked", F.expr("size - n_prefix + size(prefix)"))
    )


def _find_candidate_groups(grouped: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each ``group`` with the first ``shingle`` it shares with each candidate match.

    Overlap is bounded by the number of shingles remaining in either set from that shingle onward.
    In addition, shingles pruned from the prefix that ends first cannot occur anywhere in the other
    set. A group with multiple members is paired with itself. For each shingle, groups with the same
    size and preceding shingles are aggregated and tested once, using their loosest bounds.
    """
    groups = materialize(
        grouped.groupBy("group", "size", "unblanked", "prefix").agg(
            *map(
                F.expr,
                ("count(*) count", "min(reach) least_reach", "max(reach) most_reach"),
            )
        )
    )
    # Among shingles in exactly the same groups, only the smallest can be a pair's first shared one.
    first_shingles = (
        groups.select("group", F.explode("prefix.shingle").alias("shingle"))
        .groupBy("shingle")
        .agg(F.bit_xor("group").alias("groups"), F.count("*").alias("n_groups"))
        .groupBy("groups", "n_groups")
        .agg(F.min("shingle").alias("shingle"))
    )
    lookback_sql = (
        f"transform(sequence(n - {LOOK_BACK}, n - 1), i -> get(prefix, i).shingle)"
    )
    entry_sql = f"struct(e.shingle shingle, size - e.position rest, array_compact({lookback_sql}) earlier)"
    explode_sql = f"inline(transform(prefix, (e, n) -> {entry_sql}))"
    entries = groups.selectExpr("* EXCEPT (prefix)", explode_sql)
    postings = materialize(
        lookup_join(entries, first_shingles.select("shingle"), ["shingle"])
    )
    candidate_bounds = postings.groupBy("shingle", "size", "earlier").agg(
        *(F.max(name).alias(name) for name in ("rest", "unblanked", "most_reach")),
        *(F.min(name).alias(name) for name in ("group", "least_reach")),
        F.sum("count").alias("count"),
    )

    def meets_threshold(overlap: Column) -> Column:
        return join.suffices(overlap, F.col("own.size"), F.col("other.size"))

    def passes_prefix_filter(a: str, b: str) -> Column:
        return F.expr(f"{a}.least_reach <= {b}.most_reach") & meets_threshold(
            F.col(f"{a}.unblanked")
        )

    join_condition = (
        F.expr(
            "own.shingle = other.shingle AND (own.group != other.group OR other.count > 1)"
        )
        & meets_threshold(F.least("own.rest", "other.rest"))
        & (passes_prefix_filter("own", "other") | passes_prefix_filter("other", "own"))
        & ~F.arrays_overlap("own.earlier", "other.earlier")
    )
    candidates = postings.alias("own").join(
        candidate_bounds.alias("other"), join_condition, "semi"
    )
    return candidates.select("group", "shingle")


def _coalesce_shingle_buckets(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Merge shingle buckets wherever doing so reduces shuffle volume.

    Near-duplicates share dozens of buckets and would otherwise be compared in each one. A text's
    ``home`` is its largest bucket, and buckets are pooled by the most frequent ``home`` among their
    members. Buckets are never split, so no match is lost.
    """
    bucket_sizes = members.groupBy("shingle").agg(F.count("*").alias("crowd"))
    with_largest_bucket = lookup_join(members, bucket_sizes, ["shingle"]).withColumn(
        "home", F.expr("max(struct(crowd, shingle)) OVER (PARTITION BY digest)")
    )
    target_counts = (
        with_largest_bucket.groupBy("shingle", "home").count().groupBy("shingle")
    )
    merge_targets = target_counts.agg(
        F.expr("min_by(home.shingle, struct(-count, home)) AS pool")
    )
    assignments = materialize(lookup_join(members, merge_targets, ["shingle"]))

    shuffle_bytes = F.expr(
        f"double(sum({_ROW_BYTES})) * greatest({_block_count_sql(join)} - 1, 1)"
    )
    unmerged_cost = (
        assignments.groupBy("pool", "shingle")
        .agg(shuffle_bytes.alias("apart"))
        .groupBy("pool")
    )
    unmerged_cost = unmerged_cost.agg(
        F.sum("apart").alias("apart"), F.min("shingle").alias("first")
    )
    merged_cost = (
        assignments.drop("shingle")
        .distinct()
        .groupBy("pool")
        .agg(shuffle_bytes.alias("together"))
    )
    pools_to_merge = (
        unmerged_cost.join(merged_cost, "pool")
        .filter("together < apart")
        .select("pool", "first")
    )
    merged = lookup_join(assignments, pools_to_merge, ["pool"], "left")
    return materialize(
        merged.selectExpr("nvl(first, shingle) shingle", "digest", "n_bytes").distinct()
    )


def _block_count_sql(join: JaccardJoin, condition: str = "true") -> str:
    """Build a SQL aggregate counting the blocks needed for the members matching ``condition``."""
    block_fraction = (
        f"least(greatest(1D / {join.block_texts}, n_bytes / {join.block_bytes}), 1)"
    )
    return f"CAST(ceil(sum(if({condition}, ceil({block_fraction} * {2**20}), 0)) / {2**20}) AS INT)"


def _assign_blocks(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Hash-partition each bucket into ``n_blocks``, with ``leads`` rows in the first ``n_leading``."""
    block_counts = members.groupBy("shingle").agg(
        F.expr(f"{_block_count_sql(join, 'leads')} AS n_leading"),
        F.expr(f"{_block_count_sql(join, 'NOT leads')} AS n_other"),
    )
    block_sql = "if(leads, pmod(hash(digest), n_leading), n_leading + pmod(hash(digest), n_other))"
    return lookup_join(members, block_counts, ["shingle"]).selectExpr(
        *members.columns,
        f"{block_sql} AS block",
        "n_leading",
        "n_leading + n_other AS n_blocks",
    )


def _find_similar_pairs(
    sets: np.ndarray, offsets: np.ndarray, join: JaccardJoin, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the matching pairs among the sets delimited by ``offsets``, or their spanning forest."""
    sizes = np.diff(offsets)
    overlaps = _intersection_sizes(sets[offsets[0] : offsets[-1]], offsets - offsets[0])
    adjacency = join.suffices(overlaps, sizes[:, None], sizes)
    for a, b in (
        _spanning_forest(adjacency) if spanning else np.argwhere(np.triu(adjacency, 1))
    ):
        yield a, b, overlaps[a, b] / (sizes[a] + sizes[b] - overlaps[a, b])


def _intersection_sizes(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets using incidence matrix multiplication."""
    n_sets = len(offsets) - 1
    order = sets.argsort(kind="stable")
    equals_prev = np.append(False, sets[order[1:]] == sets[order[:-1]])
    is_shared = equals_prev | np.roll(equals_prev, -1)
    row = sequence_indices(offsets, order[is_shared])
    column = np.cumsum(~equals_prev[is_shared]) - 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    n_columns = column.max(initial=-1) + 1
    chunk_size = 2**21 // n_sets
    for chunk_start in range(0, n_columns, chunk_size):
        start, stop = column.searchsorted([chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (n_sets, min(chunk_size, n_columns - chunk_start)), np.float32
        )
        incidence[row[start:stop], column[start:stop] - chunk_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            queue += neighbours
            yield from ((node, neighbour) for neighbour in neighbours)
