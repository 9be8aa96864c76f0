import random
import re

import pytest

from tracelens.llm import benchmark_passages


def brute_force(text, items):
    """Words, hit words and items found, by comparing every stretch of words with every phrase."""
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", text.lower())
    hit, found = set(), set()
    for item, own in items:
        own = re.findall("[0-9a-z\x80-\U0010ffff]+", own.lower())
        size = min(len(own), benchmark_passages.PHRASE)
        phrases = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in phrases:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1_000_000, 700])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_passages, "SHARD", 50)
    monkeypatch.setattr(benchmark_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    known = ["né", "b2", "c", "d"]  # so few words that phrases overlap and repeat
    items = [(i, " ".join(rng.choices(known, k=size))) for i, size in enumerate([0, 1, 3, 9, 10, 11, 25, 25, 40])]
    items[1] = (1, "rare")
    texts = ["", "rare", "Rare, rarest", "c " * 300, items[8][1].upper().replace("É", "é") * 2]
    texts += [", ".join(rng.choices([*known, "foreign"], [6, 6, 6, 6, 1], k=rng.randrange(400))) for _ in range(40)]
    texts += [f"foreign {items[i][1]}. {items[i - 1][1]}-{items[i][1]}" for i in range(1, 9)] + [items[6][1]] * 20
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, items int")
    got = benchmark_passages.benchmark_passages(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    for row in got.collect():
        text = texts[row["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["items"]) == brute_force(text, items), text
        covered = [text.encode()[s["start"]:s["start"] + s["size"]].decode() for s in row["spans"]]
        assert sum(brute_force(span, [])[0] for span in covered) == row["n_hit"]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, None), (1, "one two"), (1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "two"), (2, None), (None, "two"), (3, "...")], "item_id long, text string")
    got = benchmark_passages.benchmark_passages(docs, items).collect()
    assert sorted((row["doc_id"] or 0, row["n_words"], row["n_hit"], row["items"]) for row in got) == [
        (0, 2, 2, [1]), (1, 0, 0, []), (1, 2, 2, [1]), (1, 2, 2, [1])]
    assert {row["n_hit"] for row in benchmark_passages.benchmark_passages(docs, items.limit(0)).collect()} == {0}
    assert benchmark_passages.benchmark_passages(docs.limit(0), items).count() == 0
