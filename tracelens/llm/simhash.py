"""Near-duplicate texts by SimHash fingerprints.

Fingerprints that differ in at most ``radius`` of 64 bits are linked. Cut into ``radius + 2`` parts,
two such fingerprints agree in at least two whole parts, so every pair of parts is a key under which
candidates meet. There they are compared bit-sliced: a bit plane holds one bit of 64 fingerprints,
carry-save counters add up the differences of 64 fingerprints at once, and a word is abandoned as
soon as all its fingerprints are out of reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.components import component_labels
from tracelens.session import ensure_rdd_checkpoint_dir, fresh_work_dir
from tracelens.tables import read_table

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
COUNTED_SHINGLES = 1 << 16
#: A key with more fingerprints than this is dealt out as pairs of blocks of about this size.
BLOCK = 4096
#: Bit planes added between two looks at which words are still in reach.
PLANES_A_LOOK = 8
#: Rows compared at a time, which bounds a task's memory.
ROWS_AT_A_TIME = 1 << 16

ONE = np.uint64(1)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; zero without words.

    A-Z are lower-cased and words end at ASCII white space. Shorter texts are one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[words - 1:] if len(found) >= words else ends[-1:]
    first = (ends - lengths)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED_SHINGLES):
        part = hashes[i:i + COUNTED_SHINGLES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ``fingerprint`` long) for every row; a null text has no words and so fingerprint zero."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(value.as_py(), words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of words; bit i of word w in row b is bit b of fingerprint 64 w + i."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def lanes_within(planes: np.ndarray, prints: np.ndarray, word: np.ndarray, lanes: np.ndarray,
                 radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``lanes`` of ``planes[:, word[i]]`` differ from ``prints[i]`` in at most ``radius`` (under 8) bits.

    Returns the rows i that have any, and their lanes.
    """
    row = np.arange(len(prints))
    ones, twos, fours = (np.zeros(len(prints), np.uint64) for _ in range(3))
    for plane in range(0, BITS, 2):
        # two planes go into the lowest counter in one carry-save step
        x, y = (planes[b, word] ^ (np.uint64(0) - (prints >> np.uint64(b) & ONE)) for b in (plane, plane + 1))
        half = ones ^ x
        carry = ones & x | half & y
        ones = half ^ y
        carry, twos = twos & carry, twos ^ carry
        eights, fours = fours & carry, fours ^ carry
        lanes = lanes & ~eights
        if (plane + 2) % PLANES_A_LOOK == 0:
            lanes = lanes & ~_above(ones, twos, fours, radius)
            live = np.flatnonzero(lanes)
            if len(live) < len(lanes):
                row, prints, word, lanes, ones, twos, fours = (
                    x[live] for x in (row, prints, word, lanes, ones, twos, fours))
    return row, lanes


def _above(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """The lanes whose three-bit count is greater than ``radius``."""
    above, equal = np.zeros_like(ones), np.full_like(ones, ALL)
    for counter, bit in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & bit:
            equal = equal & counter
        else:
            above, equal = above | equal & counter, equal & ~counter
    return above


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in ``root``, which holds each row's smallest member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]


def links_in_runs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each run of equal keys: fewer than there are rows."""
    n = len(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.zeros(0, np.int64)
    end = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))
    planes, root = bit_planes(prints), np.arange(n)
    for at in range(0, n, ROWS_AT_A_TIME):
        row = np.arange(at, min(n, at + ROWS_AT_A_TIME))
        row = row[row + 1 < end[row]]
        word = (row + 1) // BITS
        while len(row):
            low = np.maximum(row + 1 - word * BITS, 0).astype(np.uint64)
            high = np.minimum(end[row] - word * BITS, BITS).astype(np.uint64)
            lanes = (ALL << low) & (ALL >> (np.uint64(BITS) - high))
            near, near_lanes = lanes_within(planes, prints[row], word, lanes, radius)
            if len(near):
                bits = np.unpackbits(near_lanes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                i, lane = np.nonzero(bits)
                _merge(root, row[near[i]], word[near[i]] * BITS + lane)
            word = word + 1
            more = word * BITS < end[row]
            row, word = row[more], word[more]
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the different ``fingerprint`` values within ``radius`` bits.

    The links span what is near under each key instead of listing all pairs. A key shared by very
    many fingerprints is dealt out as pairs of blocks, each a group of its own, so that none is
    gathered in one task and no pair is missed.
    """
    if not 0 <= radius <= 6:
        raise ValueError("the radius must be 0 to 6")
    edges = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    parts = [sum(1 << bit for bit in range(i, j)) for i, j in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(parts, 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                     for i, mask in enumerate(signed)])
    keyed = prints.select(F.explode(keys).alias("key"), "fingerprint")
    large = (keyed.groupBy("key").count().where(F.col("count") > BLOCK)
             .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    dealt = keyed.join(large, "key", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(cells)).alias("key"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy()]
            prints = np.r_[prints, batch.column(1).to_numpy().view(np.uint64)]
            if len(keys) and (whole := int(np.searchsorted(keys, keys[-1]))):
                yield _links(*links_in_runs(keys[:whole], prints[:whole], radius))
                keys, prints = keys[whole:], prints[whole:]
        yield _links(*links_in_runs(keys, prints, radius))

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])


def near_duplicates(docs: DataFrame, *, words: int = 4, radius: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, ``fingerprint`` long, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links, the row's own included.
    Texts without words (null, empty) share fingerprint zero and are linked like any others; repeated
    rows stay; an empty table gives none. Equal fingerprints are compared once, whatever their number.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, words, key=key, text=text).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    labels = component_labels(near_links(firsts.select("fingerprint"), radius))
    labelled = (firsts.join(labels, firsts["fingerprint"] == labels["node"], "left")
                .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")))
    components = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = labelled.join(components, "label").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicate documents, with all its columns.

    It is the one with the smallest id, and the first of those that repeat it. Documents without an id come last.
    The rows are stored with a number, which tells them apart whatever their ids.
    """
    stored = fresh_work_dir(spark, "one_of_each_group")
    docs.withColumn("stored_row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "stored_row")
    copies = (near_duplicates(rows.select(place.alias("place"), "text"), key="place")
              .where(F.col("place.stored_row") != F.col("component_id.stored_row")).select("place.stored_row"))
    return rows.join(copies, "stored_row", "left_anti").drop("stored_row")


def near_duplicate_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and its group of near duplicates."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
