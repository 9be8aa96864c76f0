import random

from tracelens.llm import spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    """The expected rows, by comparing every two words."""
    near = {a: [b for b in counts if one_apart(a, b)] for a in counts}
    form = {}
    for a, own in near.items():
        best = min(own, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= spelling_variants.TIMES * counts[a] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(a, form[a], root(a), counts[a], len(near[a]), counts[form[a]] if form[a] else None) for a in counts}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "CELL", 60)
    monkeypatch.setattr(spelling_variants, "LEAF", 5)
    rng = random.Random(3)
    words = {"".join(rng.choices("abéÿ÷", k=rng.randrange(7, 10))) for _ in range(500)}
    words |= {"abcdefg"[:i] + x + "abcdefg"[i:] for i in range(8) for x in "abcdefgxyzàéîõü"}
    words |= {"".join(rng.sample("abcdefg", 7)) for _ in range(200)}  # equal letter counts can't be split
    counts = {word: rng.choice([2, 3, 20, 30, 300, 4000]) for word in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    got = [tuple(row) for row in spelling_variants.spelling_variants(table).collect()]
    assert len(got) == len(counts) and set(got) == brute_force(counts)


def test_words_are_whole_runs(spark):
    docs = spark.createDataFrame([("Letters1LETTERS letter",), ("ÉCOLIÈRE Écolière ÉcoliÈre",), (None,), ("",), ("onlyonce",)], "text string")
    got = sorted(tuple(row) for row in spelling_variants.word_counts(docs).collect())
    assert got == [("letters", 2), ("ÉcoliÈre", 2)]
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(docs.limit(0))).count() == 0
