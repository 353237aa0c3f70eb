"""Near-duplicate groups from 64-bit SimHash fingerprints, by multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in at most ``max_bits``
bits, then in some segment they differ in at most ``max_bits // segments`` bits. So
fingerprints look up, segment by segment, the values within that small distance, and
every match found is verified on the whole fingerprint.

Most lookups find nothing, and all are shuffled. Those at an odd distance are therefore left
to one of the two sides: of two values that differ in an odd number of bits, exactly one
has an odd number of bits set, and it looks up the other.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropsignal.llm.components import connected_components
from dropsignal.llm.tables import stored
from dropsignal.workers import ship_package

SEED = 42
# For each byte value, which of its bits are set.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text: bit i is set if it is set in over half of the
    XXH64 values of the text's shingles, repeats included. A text with fewer words than a
    shingle has one shingle; a null text or one without words has fingerprint 0."""
    words = (text or b"").lower().split()  # on bytes, both act on ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    values = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    by_byte = values.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256)
    majority = 2 * (counts @ _BITS) > len(values)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column, as a long (two's complement)."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return run(text)


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` of them set."""
    return [sum(1 << i for i in at) for k in range(radius + 1) for at in combinations(range(width), k)]


def _segment(fingerprint: Column, i: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, i * width).bitwiseAND(F.lit((1 << width) - 1))


def _segment_keys(fingerprint: Column, width: int) -> Column:
    """Every segment with its number above its bits, one row each."""
    return F.explode(F.array(*(_segment(fingerprint, i, width).bitwiseOR(F.lit(i << width)) for i in range(64 // width))))


def _is_odd(bits: Column) -> Column:
    """Whether an odd number of bits is set."""
    return F.bit_count(bits) % 2 == 1


def lookups(prints: DataFrame, radius: int, width: int) -> DataFrame:
    """The ``key`` of each segment value that a fingerprint ``a`` looks up, at most ``radius`` bits away."""
    near = _ball(width, radius)
    every, even = (F.array(*map(F.lit, masks)) for masks in (near, [m for m in near if m.bit_count() % 2 == 0]))
    masks = F.when(_is_odd(_segment(F.col("own"), 0, width)), every).otherwise(even)
    return prints.select(F.col("print").alias("a"), _segment_keys(F.col("print"), width).alias("own")).select(
        "a", F.explode(F.transform(masks, lambda m: F.col("own").bitwiseXOR(m))).alias("key")
    )


def close_pairs(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """All pairs (``a``, ``b``), a < b, of the distinct longs in column ``print`` that
    differ in at most ``max_bits`` bits.

    A wide segment keeps the lookup tables selective for very many fingerprints; two
    segments of 32 bits suit billions. The number of partners of one fingerprint is
    bounded by the number of values within ``max_bits``, however large a group of copies
    is, since equal fingerprints occur once here.
    """
    width = 64 // segments
    if width * segments != 64 or width > 56:
        raise ValueError("segments must divide 64 and be at least 2")
    table = prints.select(F.col("print").alias("b"), _segment_keys(F.col("print"), width).alias("key"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    in_segment = F.get(F.array(*(_segment(differing, i, width) for i in range(segments))), F.shiftright("key", width).cast("int"))
    # At an even distance both find each other.
    once = (F.col("a") < F.col("b")) | _is_odd(in_segment)
    return (
        lookups(prints, max_bits // segments, width)
        .join(table, "key")
        .where((F.bit_count(differing) <= max_bits) & once)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``print`` (long) and ``component_id`` for every row of ``docs``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. Texts without
    words, null texts among them, all share fingerprint 0 and link like any other. A row
    with a null id joins its component but never names it; the component is null if no
    row in it has an id. Repeated rows each give a row. Only the columns ``doc_id`` and
    ``text`` are read.
    """
    ship_package(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "simhash")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(close_pairs(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(smallest, "root").select("print", "component_id"), "simhash")
    return rows.join(classes, "print").select("doc_id", "print", "component_id")
