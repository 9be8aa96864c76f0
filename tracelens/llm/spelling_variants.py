"""Grouping the spelling variants of words: typing errors hang on the frequent form they stem from.

One inserted, deleted or replaced letter changes how often each letter occurs in a word by very little:
one count goes up, one goes down, or both. Words of one length are therefore kept in k-d trees over
their letter counts, and a search for a word's neighbours only enters the boxes that can be reached by
such a change. What is met there is compared letter by letter.

The upper levels of the trees deal the words to cells, which Spark's tasks search by themselves; the
lower levels are built within a cell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.session import ensure_rdd_checkpoint_dir

#: Words have so many letters at least, and occur so often.
LETTERS, OCCURRENCES = 7, 2
#: A variant's form is so many times as frequent as the variant.
TIMES = 10
#: Runs of Latin letters after A-Z are lower-cased; every letter is one byte in Latin-1.
RUNS = re.compile(f"[a-zÀ-ÿ]{{{LETTERS},}}")
#: Counts are kept for a to z one by one, and for the other letters in six groups.
COUNTED = 32
#: About so many words are searched together as one cell, and compared one by one as one leaf.
CELL, LEAF = 16_384, 48
#: The upper levels are laid out by about so many words at most, picked by their hash.
SAMPLED = 65_536
#: A change that is still open, and one that isn't allowed.
FREE, SPENT = -1, -2


def word_counts(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """(``word``, ``n``): the words of at least LETTERS letters that occur OCCURRENCES times or more.

    Words are maximal runs of Latin letters, with only A-Z lower-cased. Null texts have no words.
    Occurrences are added up within a batch before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for body in batch.column(0):
                total.update(RUNS.findall(body.as_py().lower().decode()))  # lower() of bytes changes A-Z only
            yield pa.RecordBatch.from_arrays(
                [pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    rows = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("string").cast("binary").alias("text"))
    return (rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= OCCURRENCES))


class Split(NamedTuple):
    """A node: words with at most ``most`` of a letter are under ``fewer``, the others under ``more``."""

    letter: int
    most: int
    fewer: "Split | np.ndarray | int"
    more: "Split | np.ndarray | int"


def spelling(words: list[str]) -> np.ndarray:
    """One row per word, one byte per letter; the words have one length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter (or group of letters) occurs in each row of :func:`spelling`."""
    place = np.where(letters < 128, letters - ord("a"), 26 + letters % 6).astype(np.int64)
    place += np.arange(len(letters))[:, None] * COUNTED
    return np.bincount(place.ravel(), minlength=len(letters) * COUNTED).reshape(-1, COUNTED).astype(np.int16)


def grow(counts: np.ndarray, rows: np.ndarray, size: int) -> Split | np.ndarray:
    """The k-d tree of some rows: each split halves them as well as a letter can, down to ``size`` rows.

    Rows with equal counts can't be split and stay together, however many they are.
    """
    if len(rows) <= size:
        return rows
    own = counts[rows]
    middle = np.sort(own, axis=0)[len(rows) // 2]
    choices = [(abs(int((own[:, letter] <= most).sum()) * 2 - len(rows)), letter, most)
               for letter in np.flatnonzero(own.min(axis=0) < own.max(axis=0)).tolist()
               for most in (int(middle[letter]) - 1, int(middle[letter]))]
    uneven, letter, most = min(choices, default=(len(rows), 0, 0))
    if uneven == len(rows):
        return rows
    fewer = own[:, letter] <= most
    return Split(letter, most, grow(counts, rows[fewer], size), grow(counts, rows[~fewer], size))


def reached(tree: Split | np.ndarray | int, counts: np.ndarray, fewer: bool) -> Iterator[tuple[np.ndarray | int, np.ndarray]]:
    """(leaf, rows): the rows of ``counts`` whose neighbours may lie in the leaf.

    Neighbours have one more of a letter and, if ``fewer``, also one less of another. A leaf is entered
    only if its box can be reached by these changes; every row goes down the tree along with the others.
    """
    rows = np.arange(len(counts))
    todo = [(tree, rows, np.full(len(rows), FREE, np.int8), np.full(len(rows), FREE if fewer else SPENT, np.int8))]
    while todo:
        node, rows, gained, lost = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        own = counts[rows, node.letter] + (gained == node.letter) - (lost == node.letter)
        drop = (own == node.most + 1) & (lost == FREE) & (gained != node.letter)
        rise = (own == node.most) & (gained == FREE) & (lost != node.letter)
        for child, stays, changes, spent in ((node.fewer, own <= node.most, drop, 1), (node.more, own > node.most, rise, 0)):
            enter = stays | changes
            now = [gained[enter], lost[enter]]
            now[spent] = np.where(changes[enter], np.int8(node.letter), now[spent])
            todo.append((child, rows[enter], *now))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b``, both of one length, whether exactly one letter differs."""
    differ = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, b.T):
        differ += x[:, None] != y
        np.minimum(differ, 2, out=differ)
    return differ == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b``, which is one letter longer, whether ``b`` is ``a`` with a letter put in."""
    before, after = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), bool)
    for i, x in enumerate(a.T):
        after = (before | after) & (x[:, None] == b[:, i + 1])
        before &= x[:, None] == b[:, i]
    return before | after


def upper_levels(words: DataFrame) -> tuple[dict[int, Split | int], int]:
    """The dealing tree of each word length, whose leaves are numbered cells, and the number of cells.

    Laid out by a sample of bounded size. Where the splits fall decides how evenly the work is dealt,
    never what is found. Lengths that the sample lacks share one cell each, numbered from the length.
    """
    total = words.count()
    picked = F.pmod(F.xxhash64("word"), F.lit(total // SAMPLED + 1)) == 0
    sample = [row["word"] for row in words.where(picked).select("word").collect()]
    lengths = np.array([len(word) for word in sample], np.int64)
    cells = 0

    def number(node: Split | np.ndarray) -> Split | int:
        nonlocal cells
        if isinstance(node, Split):
            return node._replace(fewer=number(node.fewer), more=number(node.more))
        cells += 1
        return cells - 1

    trees = {}
    for length in np.unique(lengths).tolist():
        counts = letter_counts(spelling([word for word in sample if len(word) == length]))
        trees[length] = number(grow(counts, np.arange(len(counts)), max(1, CELL * len(sample) // total)))
    return trees, cells


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``n``) for every two words one inserted, deleted or replaced letter apart, both ways.

    ``words`` holds distinct (``word``, ``n``); ``n`` in the result is that of ``near``. Every word lies in
    one cell and is looked up in the cells that its neighbours of equal and of greater length may lie in;
    the shorter neighbours find it. A cell holds its words in memory, and reads those looked up in batches.
    """
    trees, cells = upper_levels(words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            n = batch.column(1).to_numpy()
            lengths = np.array([len(text) for text in texts], np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                counts = letter_counts(spelling(texts[own].tolist()))
                cell = np.full(len(own), cells + length)
                for leaf, rows in reached_exactly(trees.get(length, cells + length), counts):
                    cell[rows] = leaf
                dealt = [(0, cell, np.arange(len(own)))]
                for longer in (0, 1):
                    tree = trees.get(length + longer, cells + length + longer)
                    dealt += [(1 + longer, np.full(len(rows), leaf), rows) for leaf, rows in reached(tree, counts, not longer)]
                for asks, cell, rows in dealt:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell, pa.int64()), pa.array(np.full(len(rows), asks, np.int8)),
                         pa.array(texts[own[rows]].tolist(), pa.string()), pa.array(n[own[rows]])], ["cell", "asks", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = found_in = None
        for batch in batches:
            cell, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts, n = np.array(batch.column(2).to_pylist(), object), batch.column(3).to_numpy()
            edges = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (asks[1:] != asks[:-1])][:len(cell)])
            for i, j in zip(edges, np.r_[edges[1:], len(cell)]):
                if cell[i] != current:
                    held, found_in, current = [], None, cell[i]
                if asks[i] == 0:
                    held.append((texts[i:j], n[i:j]))
                elif held:
                    found_in = found_in or Cell(*map(np.concatenate, zip(*held)))
                    yield from found_in.near(texts[i:j], n[i:j], asks[i] == 2)

    dealt = words.select("word", "n").mapInArrow(deal, "cell long, asks byte, word string, n long")
    return (dealt.repartition("cell").sortWithinPartitions("cell", "asks")
            .mapInArrow(search, "word string, near string, n long"))


def reached_exactly(tree: Split | int, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows): the rows of ``counts`` that lie in the leaf."""
    todo = [(tree, np.arange(len(counts)))]
    while todo:
        node, rows = todo.pop()
        if isinstance(node, Split):
            fewer = counts[rows, node.letter] <= node.most
            todo += [(node.fewer, rows[fewer]), (node.more, rows[~fewer])]
        else:
            yield node, rows


class Cell:
    """The words of one cell, all of one length, with the lower levels of their k-d tree."""

    def __init__(self, words: np.ndarray, n: np.ndarray):
        self.words, self.n, self.letters = words, n, spelling(words.tolist())
        counts = letter_counts(self.letters)
        self.tree = grow(counts, np.arange(len(words)), LEAF)

    def near(self, words: np.ndarray, n: np.ndarray, shorter: bool) -> Iterator[pa.RecordBatch]:
        """(word, near, n) for the given words, of equal length or one letter shorter; those also the other way round."""
        letters = spelling(words.tolist())
        compare = one_inserted if shorter else one_replaced
        pairs = [np.zeros((2, 0), np.int64)]
        for leaf, rows in reached(self.tree, letter_counts(letters), not shorter):
            for part in np.array_split(leaf, len(leaf) // (2 * LEAF) + 1):
                asked, met = np.nonzero(compare(letters[rows], self.letters[part]))
                if len(asked):
                    pairs.append(np.stack([rows[asked], part[met]]))
        asked, met = np.concatenate(pairs, axis=1)
        for a, b, times in [(words[asked], self.words[met], self.n[met]), (self.words[met], words[asked], n[asked])][:1 + shorter]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.tolist(), pa.string()), pa.array(b.tolist(), pa.string()), pa.array(times)], ["word", "near", "n"])


def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for every row of (``word``, ``form``): the last word that following the forms leads to.

    Every pass doubles the steps taken. Forms are TIMES as frequent at each step, so few passes are needed.
    """
    ensure_rdd_checkpoint_dir(forms.sparkSession)
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = now.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return now


def spelling_variants(words: DataFrame) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) for every row of distinct (``word``, ``n``).

    A word's form is its most frequent near word, if that is at least TIMES as frequent as the word (ties:
    the first in code-point order); else it is null. ``root`` is where the forms lead in the end, the word
    itself if it has none; ``n_near`` counts the near words. An empty table gives no rows.
    """
    ensure_rdd_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    if words.isEmpty():
        return words.selectExpr("word", "word AS form", "word AS root", "n", "n AS n_near", "n AS form_n")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn(
        "form_n", F.when(-F.col("best.rank") >= TIMES * F.col("n"), -F.col("best.rank"))).select(
        "word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n").checkpoint()
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
