import numpy as np
import xxhash

from tracelens.llm import simhash


def brute_print(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(i) for i in range(n)]


def test_links_in_runs_connect_what_brute_force_connects():
    rng = np.random.default_rng(1)
    for radius in range(7):
        n = 400
        prints = rng.integers(0, 1 << 63, 5, dtype=np.uint64)[rng.integers(0, 5, n)]
        for _ in range(5):
            prints = prints ^ np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
        keys = np.sort(rng.integers(0, 4, n))
        links = [(i, j) for i in range(n) for j in range(i + 1, n)
                 if keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= radius]
        want = roots(n, links)
        a, b = simhash.links_in_runs(keys, prints, radius)
        assert sorted(zip(a.tolist(), b.tolist())) == sorted(
            (int(prints[i]), int(prints[r])) for i, r in enumerate(want) if i != r)


def test_groups_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)  # so that keys are dealt out as pairs of blocks
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[:50 + i] + [f"v{i}"] + base[50 + i:])) for i in range(12)]
    rows += [(20, "An unrelated text of a few words"), (21, "AN  unrelated\ntext of a few words"), (22, None), (23, " "), (24, "short")]
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = [brute_print(text) for _, text in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = {rows[i][0]: (prints[i], rows[r][0]) for i, r in enumerate(roots(len(rows), links))}
    assert got == want


def test_one_row_of_each_group_is_kept(spark, documents):
    story, other = "one story that is told again and again", "a text without any copy at all"
    docs = documents([(None, story), (7, story), (3, story), (3, story), (None, other), (None, other), (9, "short")])
    kept = simhash.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.text, r.doc_id) for r in kept.collect()} == {(other, None), (story, 3), ("short", 9)} and kept.count() == 3


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([(1, "a")]).limit(0)).count() == 0
