"""Compressing vectors to one byte per part, with codebooks fitted on all vectors.

Vectors are stored as whole numbers through dictionaries: a block of vectors keeps, for each dimension, its
different values once and a short code per vector. To compare the vectors with a codebook, the squared
differences of every value in a dictionary to all entries are tabulated; the distance of a part is then a
sum of rows taken from these tables by the codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Consecutive parts of a vector, entries in each part's codebook, and rounds of fitting them.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vectors that share dictionaries, and vectors compared with all entries at once.
BLOCK, SLICE = 8_192, 1_024
#: Whole numbers beyond this are refused: their squared distances might not fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(``id``, ``label``, ``values``) of the rows whose vector is whole and finite, rounded to whole numbers."""
    value = F.col(vector).cast("array<double>")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), value.alias("parts"),
                           broken.alias("broken")).where("parts IS NOT NULL AND NOT broken")
            .select("id", "label", F.transform("parts", lambda x: F.floor(x * SCALE)).alias("values")))


def packed_blocks(rows: DataFrame, length: int) -> DataFrame:
    """Blocks of up to BLOCK vectors: ``ids``, ``labels``, and for every dimension ``words`` and ``codes`` into them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                ids, labels, values = batch.slice(start, BLOCK).columns
                numbers = values.flatten().to_numpy().reshape(-1, length)
                if np.abs(numbers).max() > LARGEST:
                    raise ValueError(f"a component is beyond {LARGEST // SCALE}")
                columns = [np.unique(column, return_inverse=True) for column in numbers.T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(ids.type)), pa.array([labels.to_pylist()], pa.list_(labels.type)),
                     pa.array([[words.astype("<i4").tobytes() for words, _ in columns]], pa.list_(pa.binary())),
                     pa.array([[codes.astype("<u2").tobytes() for _, codes in columns]], pa.list_(pa.binary()))],
                    ["ids", "labels", "words", "codes"])

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(pack, f"ids array<long>, labels array<{kind}>, words array<binary>, codes array<binary>")


def nearest_entries(words: list[bytes], codes: list[bytes], codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for each vector of a block, in one part; the codebook has a row per entry."""
    width = np.int32 if codebook.shape[1] * (max(map(_reach, [*words, codebook.astype("<i4").tobytes()])) * 2) ** 2 < 1 << 31 \
        else np.int64
    tables = [((np.frombuffer(own, "<i4").astype(np.int64)[:, None] - entry) ** 2).astype(width)
              for own, entry in zip(words, codebook.T)]
    places = [np.frombuffer(own, "<u2") for own in codes]
    entries, distances = [], []
    for start in range(0, len(places[0]), SLICE):
        own = [place[start:start + SLICE] for place in places]
        total = tables[0][own[0]]
        for table, place in zip(tables[1:], own[1:]):
            total += table[place]
        entries.append(total.argmin(axis=1))
        distances.append(total.min(axis=1).astype(np.int64))
    return np.concatenate(entries), np.concatenate(distances)


def _reach(words: bytes) -> int:
    return int(np.abs(np.frombuffer(words, "<i4").astype(np.int64)).max())


def _parts(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, int, list, list, np.ndarray, np.ndarray]]:
    """(block, part, words, codes, entries, distances) for every part of every block in a batch."""
    width = codebooks.shape[2]
    for block, (words, codes) in enumerate(zip(batch.column("words").to_pylist(), batch.column("codes").to_pylist())):
        for part, codebook in enumerate(codebooks):
            own = slice(part * width, (part + 1) * width)
            yield block, part, words[own], codes[own], *nearest_entries(words[own], codes[own], codebook)


def refit(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the rounded-down mean of the parts nearest to it."""
    width = codebooks.shape[2]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, part, words, codes, entries, _ in _parts(batch, codebooks):
                counts[part] += np.bincount(entries, minlength=len(counts[part]))
                for i, (own, place) in enumerate(zip(words, codes)):
                    values = np.frombuffer(own, "<i4").astype(np.int64)[np.frombuffer(place, "<u2")]
                    np.add.at(sums[part, :, i], entries, values)
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0].astype(np.int32)), pa.array(used[:, 1].astype(np.int32)), pa.array(counts[tuple(used.T)]),
             pa.array(sums[tuple(used.T)].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    added = (blocks.mapInArrow(add_up, "part int, entry int, n long, sums array<long>").groupBy("part", "entry")
             .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")))
    out = codebooks.copy()
    for row in added.collect():  # one row per entry at most
        out[row["part"], row["entry"]] = [total // row["n"] for total in row["sums"]]
    return out


def coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(``id``, ``label``, ``code``, ``error``): the nearest entries as one byte per part, and their squared distance."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("ids"), batch.column("labels")
            codes = [np.empty((len(own), len(codebooks)), np.uint8) for own in ids]
            errors = [np.zeros(len(own), np.int64) for own in ids]
            for block, part, _, _, entries, distances in _parts(batch, codebooks):
                codes[block][:, part] = entries
                errors[block] += distances
            for block, (code, error) in enumerate(zip(codes, errors)):
                yield pa.RecordBatch.from_arrays(
                    [ids[block].values, labels[block].values, pa.array([row.tobytes() for row in code], pa.binary()),
                     pa.array(error)], ["id", "label", "code", "error"])

    kind = blocks.schema["labels"].dataType.elementType.simpleString()
    return blocks.mapInArrow(encode, f"id long, label {kind}, code binary, error long")


def compress_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                     label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The codes (key, ``label``, ``code``, ``error``) of all usable vectors, and the codebooks (part, entry, position).

    The codebooks start as the parts of the ENTRIES vectors with the smallest keys (rows that repeat a key in
    the order of their values, null keys last) and are fitted in ROUNDS rounds on all vectors. Ties go to the
    first entry, and entries that no part is nearest to stay. Null vectors and those with null, NaN or infinite
    parts are left out, and so are vectors of another length than the most common one, which PARTS must divide.
    With fewer vectors than ENTRIES the codebooks are smaller; without any, both results are empty.
    """
    ensure_rdd_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, key, vector, label)
    lengths = rows.groupBy(F.size("values").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else PARTS
    if length % PARTS or not length:
        raise ValueError(f"vectors of length {length} can't be cut into {PARTS} equal parts")
    rows = rows.where(F.size("values") == length)
    blocks = packed_blocks(rows, length).checkpoint()
    # cut to size by a task, before anything is sent to the driver
    first = (rows.orderBy(F.col("id").asc_nulls_last(), "values").limit(ENTRIES)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("id").isNull().alias("unnamed"), "id", "values")))).first()[0])
    codebooks = np.array([row["values"] for row in first], np.int64).reshape(-1, PARTS, length // PARTS).swapaxes(0, 1)
    if first:
        for _ in range(ROUNDS):
            codebooks = refit(blocks, codebooks)
    return coded(blocks, codebooks).withColumnRenamed("id", key), codebooks


def compressed_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its code in hexadecimal digits, its error, that of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
