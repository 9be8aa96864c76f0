import random

import pytest

from tracelens.llm import repeated_passages as rp


def cut(rows, least=100):
    """Every string of the least length, in order; later ones are removed."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - least + 1):
            if body[i:i + least] in seen:
                gone[i:i + least] = b"\1" * least
            seen.add(body[i:i + least])
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(body)))
        out[key] = (len(body), sum(gone), spans, bytes(x for x, g in zip(body, gone) if not g))
    return out


def texts(seed, n):
    """Made-up documents that share passages, with copies, periodic text and odd rows."""
    rng = random.Random(seed)

    def word():
        return "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))

    passages = [" ".join(word() for _ in range(rng.randint(10, 60))) for _ in range(6)]
    rows = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(30)) for _ in range(4)]
        rows.append((i, " ".join(parts)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "a" * 500), (n + 3, "ab, " * 90), (n + 4, rows[0][1]), (n + 5, "a" * 99)]


@pytest.mark.parametrize("common", [16, 2])
def test_equals_brute_force(documents, monkeypatch, common):
    if common == 2:  # nearly every string counts as common, so positions are spread
        monkeypatch.setattr(rp, "COMMON_DOCUMENTS", 2)
        monkeypatch.setattr(rp, "LOOKED_AT", 1)
    rows = texts(common, 60)
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in rp.remove_repeats(documents(rows)).collect()}
    assert got == cut(rows)


def test_repeated_rows_and_null_keys(documents):
    long = " ".join(map(str, range(60)))
    rows = rp.remove_repeats(documents([(None, long), (1, long), (1, long), (2, "x" + long)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, len(long)), (1, len(long)), (2, len(long))]


def test_empty_table_and_stage_columns(spark, documents):
    docs = documents([(1, "é" * 80), (2, "b" + "é" * 80)])
    assert rp.remove_repeats(docs.limit(0)).count() == 0
    stage = rp.documents_without_repeats(spark, docs, "")
    assert stage.columns == docs.columns
    assert {r.doc_id: r.text for r in stage.collect()}[2] == "b"


def test_maximal_repeats_lists_every_occurrence():
    found = rp.maximal_repeats([b"xabcdefy", b"zabcdefy", b"wabcdeq"], least=4)
    groups = {(length, tuple(sorted(zip(text.tolist(), start.tolist())))) for length, text, start in found}
    assert groups == {(7, ((0, 1), (1, 1))), (5, ((0, 1), (1, 1), (2, 1)))}
