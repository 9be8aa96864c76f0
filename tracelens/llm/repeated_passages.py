"""Removing long passages that occur earlier in the corpus, by sparse suffix arrays.

A passage counts as repeated if a byte string of ``LEAST`` bytes also starts earlier: in a document
with a smaller key, or earlier in the same one. Suffixes are sampled so that every such string holds
exactly one sampled position, the same one wherever the string occurs. Sampled positions with equal
surroundings are settled by their order alone. Where surroundings differ, at the ends of repeats, the
texts around the position are brought together, and an enhanced suffix array of them gives every
maximal repeat with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: Bytes that a repeat must have.
LEAST = 100
#: Bytes of the string whose hash picks a sampled position; every repeat holds LEAST - GRAM + 1 of them.
GRAM = 32
GRAMS = LEAST - GRAM + 1
#: Texts are sampled in pieces of about this many bytes, which bounds a task's memory.
PIECE = 1 << 18
#: One in so many documents is looked at to find strings so common that their positions must be spread.
LOOKED_AT = 64
#: A string is common if so many, and one in so many, of those documents hold it; at most
#: documents' mean number of sampled positions times the latter can be.
COMMON_DOCUMENTS, COMMON_SHARE = 16, 1000
#: A start is kept as a number: a mark of the text above these bits, so that rows with one key but
#: different texts stay apart, and the byte offset below them.
OFFSET_BITS = 40
#: Surroundings that go into one suffix array, beyond which a new one is begun with the next group.
SURROUNDINGS = 4096
#: Stands for a missing key; such documents come first.
NO_KEY = -(1 << 63)

STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(32)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes of ``data``, for a power of two, by joining halves."""
    hashes, factor, length = _mixed(data.astype(np.uint64) + np.uint64(1)), int(STEP), 1
    while length < size:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        factor, length = factor * factor % (1 << 64), length * 2
    return _mixed(hashes)


def least_positions(values: np.ndarray, size: int) -> np.ndarray:
    """For every ``size`` neighbours, the position of the smallest value, the first of equal ones."""
    at, length = np.arange(len(values)), 1

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while length * 2 <= size:
        at, length = join(at[:-length], at[length:]), length * 2
    rest = size - length
    return join(at[:-rest], at[rest:]) if rest else at


def string_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the LEAST bytes at ``starts``, from those of the grams that cover them."""
    total = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, GRAMS, GRAM), GRAMS - 1):
        total = (total + grams[starts + offset]) * STEP
    return _mixed(total)


def sampled_spans(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Sampled positions of ``texts``: (text, first start, number of starts, gram hash, span hash).

    The LEAST-byte strings that share a sampled position start at neighbouring bytes; the span hash
    covers them all.
    """
    block: list[tuple[int, int, bytes]] = []
    parts, size = [[np.zeros(0, kind) for kind in (int, int, int, np.uint64, np.uint64)]], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - LEAST + 1, PIECE):
            block.append((number, offset, text[offset:offset + PIECE + LEAST - 1]))
            size += len(block[-1][2])
            if size >= PIECE:
                parts.append(_spans(block))
                block, size = [], 0
    if block:
        parts.append(_spans(block))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _spans(block: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
    data = np.frombuffer(b"".join(piece for _, _, piece in block), np.uint8)
    lengths = np.array([len(piece) for _, _, piece in block])
    begins = np.cumsum(lengths) - lengths
    grams = rolling_hashes(data, GRAM)
    least = least_positions(grams, GRAMS)
    piece = np.repeat(np.arange(len(block)), lengths)[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + LEAST <= (begins + lengths)[piece])
    least, piece = least[starts], piece[starts]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (piece[1:] != piece[:-1])])
    count = np.diff(np.r_[first, len(starts)])
    begin = starts[first]
    # the strings at both ends of a span cover it, since it has fewer than twice LEAST bytes
    span = _mixed((string_hashes(grams, begin) * STEP + string_hashes(grams, begin + count - 1)) * STEP
                  + count.astype(np.uint64))
    number, offset = (np.array([row[i] for row in block])[piece[first]] for i in (0, 1))
    return [number, begin - begins[piece[first]] + offset, count, grams[least[first]], span]


def common_grams(rows: DataFrame) -> np.ndarray:
    """Hashes of strings that very many documents hold, from one in LOOKED_AT of them.

    They only decide how work is spread, never what is found.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, _, _, gram, _ = sampled_spans(batch.column(1).to_pylist())
            order = np.lexsort((gram, number))
            number, gram = number[order], gram[order]
            new = np.r_[True, (number[1:] != number[:-1]) | (gram[1:] != gram[:-1])][:len(gram)]
            yield pa.RecordBatch.from_arrays([pa.array(gram[new].view(np.int64))], ["gram"])

    looked_at = rows.where(F.pmod(F.xxhash64("doc"), F.lit(LOOKED_AT)) == 0)
    least = max(COMMON_DOCUMENTS, looked_at.select("doc").count() // COMMON_SHARE)
    common = (looked_at.select("doc", "text").mapInArrow(grams, "gram long").groupBy("gram").count()
              .where(F.col("count") >= least).select("gram").collect())
    return np.sort(np.array([row["gram"] for row in common], np.int64)).view(np.uint64)


def _batch(doc: np.ndarray, at: np.ndarray, size: np.ndarray, key: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc.astype(np.int64)), pa.array(at.astype(np.int64)), pa.array(size.astype(np.int32)),
         pa.array(key.view(np.int64)), pa.array(span.view(np.int64))], ["doc", "at", "size", "key", "span"])


SAMPLES = "doc long, at long, size int, key long, span long"


def sample(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """Sampled positions as (``doc``, ``at``, ``size``, ``key``, ``span``); ``size`` counts starts.

    Within a batch, of equal spans only the earliest goes on. The others are repeats for certain and
    are given as such: with a negative ``size``, their bytes. Starts at a common string go on one by
    one under a hash of their own LEAST bytes, so that no key holds all places of a common string.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, docs = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            marks = batch.column(2).to_numpy().astype(np.int64) << OFFSET_BITS
            number, begin, count, gram, span = sampled_spans(texts)
            first, again = _occurrences(span, docs[number], marks[number] + begin)
            yield _repeats(docs[number[again]], marks[number[again]] + begin[again], count[again] + LEAST - 1)
            spread = first & np.isin(gram, common)
            plain = first & ~spread
            yield _batch(docs[number[plain]], marks[number[plain]] + begin[plain], count[plain], gram[plain], span[plain])
            if not spread.any():
                continue
            number, begin, count = number[spread], begin[spread], count[spread]
            around = b"".join(texts[i][j:j + n + LEAST - 1]
                              for i, j, n in zip(number.tolist(), begin.tolist(), count.tolist()))
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            skipped = np.repeat(np.arange(len(count)) * (LEAST - 1), count)
            own = string_hashes(rolling_hashes(np.frombuffer(around, np.uint8), GRAM),
                                np.arange(len(step)) + skipped)
            doc, at = np.repeat(docs[number], count), np.repeat(marks[number] + begin, count) + step
            first, again = _occurrences(own, doc, at)
            yield _repeats(doc[again], at[again], np.full(again.sum(), LEAST))
            yield _batch(doc[first], at[first], np.ones(first.sum()), own[first], own[first])

    return rows.select("doc", "text", "mark").mapInArrow(sampled, SAMPLES)


def _occurrences(string: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places are the earliest of their string, and which are later; a place given twice counts once."""
    order = np.lexsort((at, doc, string))
    new = np.r_[True, string[order[1:]] != string[order[:-1]]][:len(order)]
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    first, again = np.zeros(len(order), bool), np.zeros(len(order), bool)
    first[order[new]] = True
    again[order] = (doc[order] != doc[earliest]) | (at[order] != at[earliest])
    return first, again


def _repeats(doc: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    """Certain repeats in the form of :func:`sample`, with overlapping ones of a document joined."""
    order = np.lexsort((at, doc))
    doc, at, end = doc[order], at[order], (at + size)[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > end[:-1])][:len(doc)])
    last = np.r_[new[1:], len(doc)][:len(new)] - 1
    key = _mixed(doc[new].astype(np.uint64) ^ at[new].astype(np.uint64))
    return _batch(doc[new], at[new], at[new] - end[last], key, key)


def settle(samples: DataFrame) -> DataFrame:
    """Repeats (``key`` null, ``size`` in bytes) and open positions (``key``, ``size`` in starts).

    Of equal spans all but the earliest are repeats. The earliest ones stay open if other spans share
    their key.
    """

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, at, size, key, span in _whole_keys(batches, 3):
            done = size < 0
            new_key = np.r_[True, key[1:] != key[:-1]]
            new = new_key | np.r_[True, span[1:] != span[:-1]]
            earliest = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
            repeat = done | (doc != doc[earliest]) | (at != at[earliest])
            first, group = new & ~done, np.cumsum(new_key) - 1
            shared = first & (np.bincount(group, first)[group] > 1)
            size = np.where(done, -size, np.where(repeat, size + LEAST - 1, size))
            take = repeat | shared
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[take]), pa.array(at[take]), pa.array(size[take].astype(np.int32)),
                 pa.array(key[take], mask=~shared[take])], ["doc", "at", "size", "key"])

    return (samples.repartition("key").sortWithinPartitions("key", "span", "doc", "at")
            .mapInArrow(settled, "doc long, at long, size int, key long"))


def _whole_keys(batches: Iterator[pa.RecordBatch], key: int, least: int = 1) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches as arrays that end where column ``key`` changes, of ``least`` rows or more."""
    held: list[list[np.ndarray]] = []
    rows = 0
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows += batch.num_rows
        if rows >= least and batch.num_rows:
            columns = [np.concatenate(x) for x in zip(*held)]
            whole = int(np.searchsorted(columns[key], columns[key][-1]))
            if whole:
                yield [x[:whole] for x in columns]
            held, rows = [[x[whole:] for x in columns]], rows - whole
    if rows:
        yield [np.concatenate(x) for x in zip(*held)]


def maximal_repeats(texts: list[bytes], least: int = LEAST) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Every maximal repeat of ``least`` bytes or more: its length, and the text and start of each occurrence.

    Only starts whose first ``least`` bytes occur twice enter the suffix array. A scan of neighbours'
    common prefixes with a stack gives the tree of intervals. An interval is maximal if the bytes before
    its occurrences differ; a text's begin differs from all.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts], np.int64)
    begins, starts = np.cumsum(lengths) - lengths, np.maximum(lengths - least + 1, 0)
    text = np.repeat(np.arange(len(texts)), starts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    if not len(text):
        return []
    half = 1 << (least.bit_length() - 1)
    hashes, at = rolling_hashes(data, half), begins[text] + start
    whole = _mixed(hashes[at] * STEP + hashes[at + least - half])
    _, which, counts = np.unique(whole, return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    text, start, at = text[twice], start[twice], at[twice]
    if not len(text):
        return []
    left = (lengths[text] - start).astype(np.int64)
    width = -(-int(left.max()) // 8) * 8
    padded = np.r_[data, np.zeros(width, np.uint8)]
    suffixes = np.where(np.arange(width) < left[:, None], padded[at[:, None] + np.arange(width)], 0).astype(np.uint8)
    order = np.lexsort((left, *suffixes.view(">u8").astype(np.uint64).T[::-1]))
    text, start, at, left, suffixes = text[order], start[order], at[order], left[order], suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    before = np.where(start > 0, data[at - 1], -1 - np.arange(len(at))).tolist()

    found = []
    stack: list[list[int | None]] = []  # length, first row, byte before all occurrences or None
    for row, prefix in enumerate([*common.tolist(), 0]):
        first, byte = row, before[row]
        while stack and stack[-1][0] > prefix:
            length, first, own = stack.pop()
            byte = own if own == byte else None
            if byte is None:
                found.append((length, text[first:row + 1], start[first:row + 1]))
        if prefix >= least:
            if stack and stack[-1][0] == prefix:
                stack[-1][2] = byte if stack[-1][2] == byte else None
            else:
                stack.append([prefix, first, byte])
    return found


def repeats_at_ends(surroundings: DataFrame) -> DataFrame:
    """Repeats (``doc``, ``at``, ``size``) among the texts of (``doc``, ``at``, ``key``, ``text``) with equal keys."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, at, key, texts in _whole_keys(batches, 2, SURROUNDINGS):
            new = np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] != at[:-1]) | (key[1:] != key[:-1])]
            doc, at, texts = doc[new], at[new], texts[new]
            docs, ats, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for length, text, start in maximal_repeats(texts.tolist()):
                places = at[text] + start
                later = np.ones(len(text), bool)
                later[np.lexsort((places, doc[text]))[0]] = False
                docs.append(doc[text][later])
                ats.append(places[later])
                sizes.append(np.full(len(text) - 1, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(docs)), pa.array(np.concatenate(ats)),
                 pa.array(np.concatenate(sizes).astype(np.int32))], ["doc", "at", "size"])

    return (surroundings.select("doc", "at", "key", "text").repartition("key").sortWithinPartitions("key", "doc", "at")
            .mapInArrow(search, "doc long, at long, size int"))


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", carried: list[Column] = (),
                   whole_characters: bool = False) -> DataFrame:
    """(key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and, if asked for, ``carried``) for every row.

    ``kept`` holds the text's bytes without repeats; with ``whole_characters``, also without the rest of
    a character that was cut in two. ``carried`` is a struct of the columns given so. Keys are whole
    numbers. Null texts count as empty; null keys come before all others. Rows that repeat a key and
    its text are one document and get the same result; with another text they are documents of their
    own. Texts under LEAST bytes stay whole.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    extra = ["carried"] if carried else []
    others = [F.struct(*carried).alias("carried")] if carried else []
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"),
                       F.crc32(body).bitwiseAND(F.lit(0xFFFF)).cast("int").alias("mark"), body.alias("text"), *others)
    place = [F.shiftright("at", OFFSET_BITS).cast("int").alias("mark"),
             F.col("at").bitwiseAND(F.lit((1 << OFFSET_BITS) - 1)).alias("start")]
    found = settle(sample(rows, common_grams(rows))).checkpoint()

    # both joins use the same columns, so that the texts are shuffled once if nothing else is carried
    around = rows.join(found.where("key IS NOT NULL").select("doc", "at", "size", "key", *place), ["doc", "mark"]).select(
        "doc", "at", "key", F.substring("text", (F.col("start") + 1).cast("int"), F.col("size") + (LEAST - 1)).alias("text"))
    repeats = found.where("key IS NULL").select("doc", "at", "size").unionByName(repeats_at_ends(around))
    by_doc = (repeats.select("doc", "size", *place).groupBy("doc", "mark")
              .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("repeats")))
    joined = rows.join(by_doc, ["doc", "mark"], "left").select(
        "doc", "text", F.col("repeats.start").alias("starts"), F.col("repeats.size").alias("sizes"), *extra)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_cut(*row) for row in zip(*(column.to_pylist() for column in batch.columns[1:4]))]
            lengths, removed, spans, kept = (list(x) for x in zip(*out)) if out else ([], [], [], [])
            if whole_characters:
                kept = [x.decode("utf-8", "ignore").encode() for x in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, pa.int64()) for x in (lengths, removed, spans)],
                 pa.array(kept, pa.binary()), *batch.columns[4:]],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept", *extra])

    kind = f", carried {rows.schema['carried'].dataType.simpleString()}" if extra else ""
    return (joined.mapInArrow(cut, f"doc long, n_bytes long, n_removed long, n_spans long, kept binary{kind}")
            .withColumn("doc", F.nullif("doc", F.lit(NO_KEY))).withColumnRenamed("doc", key))


def _cut(text: bytes, starts: list[int] | None, sizes: list[int] | None) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, removed runs and what is left of a text; starts are in order."""
    kept, end, spans, removed = [], 0, 0, 0
    for start, size in zip(starts or (), sizes or ()):
        if start > end or not spans:
            kept.append(text[end:start])
            spans, end = spans + 1, start
        removed += max(0, start + size - end)
        end = max(end, start + size)
    return len(text), removed, spans, b"".join(kept) + text[end:]


def documents_without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with repeated passages cut out of their texts, and ``n_chars`` brought in line.

    A text of which nothing is left becomes empty; null texts stay null.
    """
    # the text goes through once, as the bytes to cut; of the column itself only whether it is null is carried
    carried = [F.col(c).isNotNull().alias(c) if c == "text" else F.col(c) for c in docs.columns]
    cut = remove_repeats(docs, carried=carried, whole_characters=True)
    text = F.when(F.col("carried.text"), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length(text).cast("long"))
           .otherwise(F.col("carried.n_chars"))}
    return cut.select(*[new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def documents_without_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, the repeated bytes and runs removed, and the digest of what is left."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
