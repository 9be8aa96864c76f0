"""Finding and removing benchmark passages in training texts with an FM-index per shard of the texts.

Every task turns its texts into one long sequence of word numbers, in which all words that no benchmark
item has are one separator, and indexes it: a suffix array, the words before each suffix in a wavelet
matrix, and a sample of the suffixes' places. All benchmark phrases are then searched together, from their
last word to their first; where they occur follows by walking back to the next sampled place.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir
from tracelens.tables import read_table

#: A phrase is so many consecutive words of an item; shorter items are one phrase.
PHRASE = 10
#: Words are runs of letters and digits; all characters after ASCII count as letters.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
TO_WORDS = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else b + 32 if chr(b).isupper() else 32
                 for b in range(256))
#: Words indexed together; longer stretches are cut, with an overlap of one phrase.
SHARD = 1 << 20
#: One in so many places of the sequence is kept; a walk back takes fewer steps than this.
KEPT = 16
#: Items are searched in blocks with so many bytes at most (or one item), since a block goes along with the tasks.
BLOCK_BYTES = 32_000_000


class Phrases:
    """The phrases of a block of items, as rows of word numbers from 1, and the items that hold each."""

    def __init__(self, items: list[tuple[int, str]]):
        holders: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for item, text in items:
            words = words_of(text.encode())
            for start in range(max(min(len(words), 1), len(words) - PHRASE + 1)):
                holders[tuple(words[start:start + PHRASE])].add(item)
        self.numbers = {word: i for i, word in enumerate(sorted({word for phrase in holders for word in phrase}), 1)}
        self.sizes = np.array([len(phrase) for phrase in holders], np.int64)
        self.words = np.zeros((len(holders), PHRASE), np.int64)  # from the last word back
        for row, phrase in zip(self.words, holders):
            row[:len(phrase)] = [self.numbers[word] for word in reversed(phrase)]
        self.items = [sorted(held) for held in holders.values()]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def sorted_suffixes(sequence: np.ndarray) -> np.ndarray:
    """The suffix array of word numbers that end with a separator (0).

    Every separator counts as a word of its own, in order of place, so suffixes differ at their first
    separator at the latest. The sorted length doubles each time, for suffixes that are still tied.
    """
    n, bits = len(sequence), int(sequence.max()).bit_length() or 1
    depth = min(62 // bits, 8, n)
    ends = np.zeros(n, bool)
    keys = np.zeros(n, np.int64)
    for i in range(depth):
        ahead = np.zeros(n, np.int64)
        ahead[:n - i] = sequence[i:]
        ahead[ends] = 0
        ends |= ahead == 0
        keys = keys << bits | ahead
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, (keys[order[1:]] != keys[order[:-1]]) | ends[order[1:]]]
    rank = np.empty(n, np.int64)
    while True:
        group = np.flatnonzero(new)
        rank[order] = np.repeat(group, np.diff(np.r_[group, n]))
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])  # places in the order that are not settled
        if not len(tied):
            return order
        own = order[tied]
        keys = rank[own] * n + rank[own + depth]
        resorted = np.argsort(keys, kind="stable")
        order[tied], keys = own[resorted], keys[resorted]
        new[tied] = np.r_[True, keys[1:] != keys[:-1]]
        depth *= 2


class Index:
    """An FM-index of a sequence of word numbers in which 0 separates stretches and comes last."""

    def __init__(self, sequence: np.ndarray):
        suffixes = sorted_suffixes(sequence)
        before = sequence[suffixes - 1]  # the last word, a separator, comes before the first
        self.bits = int(sequence.max()).bit_length()
        self.starts = np.r_[0, np.cumsum(np.bincount(sequence, minlength=1 << self.bits))]
        # places after a separator are kept too, so that no walk crosses one
        kept = (suffixes % KEPT == 0) | (before == 0)
        self.kept, self.places = np.r_[0, np.cumsum(kept)], suffixes[kept]
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            high = before >> bit & 1
            self.ones.append(np.r_[0, np.cumsum(high, dtype=np.int32)].astype(np.int32))
            self.zeros.append(len(before) - int(self.ones[-1][-1]))
            before = np.concatenate([before[high == 0], before[high == 1]])

    def ranks(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each word comes before the suffixes in front of each end."""
        begins = np.zeros_like(ends)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            high = (words >> bit & 1).astype(bool)
            begins, ends = (np.where(high, zeros + ones[at], at - ones[at]) for at in (begins, ends))
        return ends - begins

    def back(self, rows: np.ndarray) -> np.ndarray:
        """The suffixes that are one word longer."""
        words, at = np.zeros_like(rows), rows
        for ones, zeros in zip(self.ones, self.zeros):
            high = ones[at + 1] - ones[at]
            words = words << 1 | high
            at = np.where(high == 1, zeros + ones[at], at - ones[at])
        return self.starts[words] + self.ranks(words, rows)

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of every occurrence."""
        alive = np.flatnonzero(phrases.words[:, 0] < 1 << self.bits)
        begins, ends = np.zeros(len(alive), np.int64), np.full(len(alive), self.starts[-1])
        found = []
        for step in range(PHRASE + 1):
            whole = phrases.sizes[alive] == step
            found.append((alive[whole], begins[whole], ends[whole]))
            alive, begins, ends = alive[~whole], begins[~whole], ends[~whole]
            if step == PHRASE or not len(alive):
                break
            words = phrases.words[alive, step]
            words = np.where(words < 1 << self.bits, words, 0)
            begins, ends = (self.starts[words] + self.ranks(words, at) for at in (begins, ends))
            some = (begins < ends) & (words > 0)
            alive, begins, ends = alive[some], begins[some], ends[some]
        phrase, begins, ends = (np.concatenate(x) for x in zip(*found))
        counts = ends - begins
        rows = np.arange(counts.sum()) + np.repeat(begins - np.r_[0, np.cumsum(counts)[:-1]], counts)
        return np.repeat(phrase, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place of each suffix in the sequence."""
        places, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            known = self.kept[rows + 1] > self.kept[rows]
            places[walking[known]] = self.places[self.kept[rows[known]]] + steps
            walking, rows, steps = walking[~known], self.back(rows[~known]), steps + 1
        return places


def occurrences(sequence: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrase, place) of the phrases in a sequence of word numbers, shard by shard.

    Only stretches without a foreign word (0) that are as long as the shortest phrase are indexed.
    An occurrence may be told twice if it lies in the overlap of two shards.
    """
    if not len(phrases.sizes):
        return
    edges = np.flatnonzero(np.diff(np.r_[0, sequence != 0, 0]))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= phrases.sizes.min()
    inside = np.zeros(len(sequence) + 1, np.int64)
    inside[begins[long]] += 1
    inside[np.minimum(ends[long] + 1, len(sequence))] -= 1  # with the separator behind it
    places = np.flatnonzero(np.cumsum(inside[:-1]))
    for start in range(0, len(places), SHARD):
        own = places[start:start + SHARD + PHRASE - 1]
        phrase, at = Index(np.r_[sequence[own], 0]).find(phrases)
        yield phrase, own[at]


def spans_of(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """The stretches of a text, in bytes, that its hit words cover together with what stands between them."""
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0])).tolist()
    words = [match.span() for match in WORDS.finditer(text.lower())]
    return [{"start": words[i][0], "size": words[j - 1][1] - words[i][0]} for i, j in zip(edges[::2], edges[1::2])]


def _search(docs: DataFrame, phrases: Phrases, last: bool) -> DataFrame:
    """Merge what the phrases hit into the columns of ``docs``; the last search drops the texts."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, numbers, lengths = batch.column("body"), [], []
            for text in texts:
                words = words_of(text.as_py() or b"")
                numbers += [np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
                lengths.append(len(words) + 1)
            begins = np.r_[0, np.cumsum(lengths)]
            change = np.zeros(begins[-1] + 1, np.int64)
            items: dict[int, set[int]] = defaultdict(set)
            for phrase, place in occurrences(np.concatenate(numbers), phrases):
                np.add.at(change, place, 1)
                np.add.at(change, place + phrases.sizes[phrase], -1)
                holders = np.searchsorted(begins, place, side="right") - 1
                for doc, own in np.unique(np.stack([holders, phrase]), axis=1).T.tolist():
                    items[doc].update(phrases.items[own])
            hit = np.cumsum(change[:-1]) > 0
            out = {name: batch.column(name).to_pylist() for name in ("hits", "n_hit", "items", "spans")}
            for doc, own in items.items():
                now = hit[begins[doc]:begins[doc + 1] - 1]
                if out["hits"][doc]:
                    now = now | np.frombuffer(out["hits"][doc], bool)
                out["hits"][doc], out["n_hit"][doc] = now.tobytes(), int(now.sum())
                out["items"][doc] = sorted(own.union(out["items"][doc]))
                out["spans"][doc] = spans_of(texts[doc].as_py(), now)
            new = {name: pa.array(own, batch.schema.field(name).type) for name, own in out.items()}
            new["n_words"] = pa.array(np.array(lengths, np.int64) - 1)
            if last:
                new["body"] = pa.nulls(len(batch), texts.type)
            yield pa.RecordBatch.from_arrays(
                [new.get(name, column) for name, column in zip(batch.schema.names, batch.columns)], batch.schema.names)

    return docs.mapInArrow(search, docs.schema)


def benchmark_passages(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, ``n_words``, ``n_hit``, ``items``, ``spans``) for every row of ``docs``.

    A word is hit if it lies in an occurrence of PHRASE consecutive words of an item, or of a whole item
    that is shorter. ``items`` lists the ids (whole numbers) of the items found, in order; ``spans`` are the
    stretches to remove, as ``start`` and ``size`` in bytes of the UTF-8 text. Only A-Z are lower-cased.

    Null texts and items have no words, items without an id take no part, and an id that repeats
    stands for all its texts. Repeated documents stay, each with its own result. The texts are read in one
    narrow pass for each block of items; with more than one block, every pass is checkpointed.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    asked = items.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).cast("string").alias("text")).dropna()
    size = asked.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string").cast("binary").alias("body")).selectExpr(
        "*", "0L AS n_words", "0L AS n_hit", "CAST(array() AS array<long>) AS items",
        "CAST(array() AS array<struct<start: long, size: long>>) AS spans", "CAST('' AS binary) AS hits")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        found = _search(found, Phrases([(row["id"], row["text"]) for row in own]), block == blocks - 1)
        if blocks > 1:
            found = found.checkpoint()
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "items", "spans")


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that benchmark phrases cover and a digest of the items found."""
    found = benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
