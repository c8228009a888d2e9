"""Order MinHash signatures for estimating the edit similarity of two texts.

Standard MinHash treats a text as a set, so it is insensitive to repeated or reordered passages.
Order MinHash tags each word k-mer with its occurrence index so that repeats are distinct. Each
signature entry selects the smallest few tagged k-mers under a random permutation, sorts them by
text position, and hashes the resulting tuple. Two texts match on an entry only if they contain
those k-mers in the same relative order.

The k-mers are hashed onto a ring once, and each entry's permutation starts at a different point on
the ring, so each text needs two sorts regardless of signature length. The implementation uses only
native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import count_below, let, search_steps

# Each k-mer is packed into a bigint: hash in the high 32 bits, position in the low 32 bits.
_POSITION_BITS = 32


def fingerprint_documents(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id`` and ``signature`` for each row, passing ``options`` to ``order_minhash``.

    Rows are processed independently with no shuffle, so null and duplicate ids pass through and
    empty input produces empty output. Other columns are ignored.
    """
    return docs.select(
        "doc_id", order_minhash(F.col("text"), **options).alias("signature")
    )


def order_minhash(
    text: Column, k: int = 2, tuple_size: int = 2, entries: int = 64
) -> Column:
    """Compute the signature of the full text as an array of ``entries`` integers.

    Text is tokenized on whitespace. A text with fewer than ``k`` words forms a single k-mer, so
    null, empty and blank texts have the same signature. If there are fewer than ``tuple_size``
    k-mers, they are repeated to fill the tuple. Hash ties are broken by text position.
    """
    if min(k, tuple_size, entries) < 1:
        raise ValueError("k, tuple_size and entries must be positive")
    words = F.regexp_extract_all(
        F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+"), 0
    )

    def build_signature(kmers: Column, steps: Column) -> Column:
        ring = F.sort_array(_rehash_repeated_kmers(kmers, steps))
        return let(
            ring,
            lambda bound: _select_minhash_tuples(bound, steps, tuple_size, entries),
        )

    return let(
        F.sort_array(let(words, lambda bound: _hash_kmers(bound, k))),
        lambda kmers: let(
            search_steps(kmers), lambda steps: build_signature(kmers, steps)
        ),
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1."""
    matches = F.array_remove(F.zip_with(signature, other, lambda a, b: a == b), False)
    return F.size(matches) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    digits = F.transform(signature, lambda entry: F.hex(entry.cast("bigint") + 2**31))
    return F.lower(
        F.array_join(F.transform(digits, lambda entry: F.lpad(entry, 8, "0")), "")
    )


def _hash_kmers(words: Column, k: int) -> Column:
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
    return F.transform(
        positions,
        lambda i: _pack_kmer(
            F.hash(*(F.get(words, i + n if n else i) for n in range(k))), i
        ),
    )


def _rehash_repeated_kmers(kmers: Column, steps: Column) -> Column:
    """Rehash repeats with their occurrence index. ``kmers`` must be sorted by (hash, position)."""

    def rehash_if_repeated(kmer: Column, i: Column) -> Column:
        hash_bits = kmer.bitwiseAND(-(2**_POSITION_BITS))
        occurrence = i - count_below(kmers, hash_bits, steps)
        rehashed = _pack_kmer(F.hash(hash_bits, occurrence), _unpack_position(kmer))
        return F.when(F.get(kmers, i - 1) >= hash_bits, rehashed).otherwise(kmer)

    return F.transform(kmers, rehash_if_repeated)


def _select_minhash_tuples(
    ring: Column, steps: Column, tuple_size: int, entries: int
) -> Column:
    def hash_ordered_tuple(start: Column) -> Column:
        kmers = [ring[(start + n) % F.size(ring)] for n in range(tuple_size)]
        pairs = [
            F.struct(
                _unpack_position(kmer), F.shiftright(kmer, _POSITION_BITS).alias("id")
            )
            for kmer in kmers
        ]
        return F.hash(F.sort_array(F.array(*pairs))["id"])

    ring_points = ", ".join(
        f"{(2 * n + 1) * 2**63 // entries - 2**63}L" for n in range(entries)
    )
    starts = F.transform(
        F.expr(f"array({ring_points})"), lambda point: count_below(ring, point, steps)
    )
    return F.transform(starts, hash_ordered_tuple)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return F.shiftleft(kmer_hash.cast("bigint"), _POSITION_BITS).bitwiseOR(
        position.cast("bigint")
    )


def _unpack_position(kmer: Column) -> Column:
    return kmer.bitwiseAND(2**_POSITION_BITS - 1)
