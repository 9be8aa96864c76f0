"""All stages of corpus preparation one after the other, on a small made-up corpus with known answers."""

import random

import corpus_pipeline
from tracelens.llm import quality_classifier


def made_up_corpus():
    """Clean texts, junk, a copy, a shared passage, and rows without id, text or source."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(i, " ".join(w.upper() + "!!" for w in text.split()) if i % 5 == 0 else text, f"src{i % 3}")
            for i, text in enumerate(texts)]
    rows += [(1000, texts[1], "src1"), (1001, f"{texts[2]} {passage}", "src1"), (1002, f"{texts[3][::-1]} {passage}", "src1"),
             (None, " ".join(rng.choices(words, k=50)), "src1"), (1, texts[0].upper().replace(" ", "!! "), "src1"), (1003, None, None)]
    return [(key, text, "en", source, len(text or "")) for key, text, source in rows], passage


def test_known_answers(spark, scratch):
    rows, passage = made_up_corpus()
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = corpus_pipeline.run(spark, scratch).collect()
    kept = {row["doc_id"]: row["text"] for row in docs}
    assert not any(i in kept for i in range(0, 300, 5))  # junk, labelled or not
    assert 1 in kept and 1000 not in kept  # one of two copies; the junk row with the same id goes alone
    assert sum(passage[1:-1] in text for text in kept.values()) == 1
    assert len([i for i in range(300) if i in kept]) == 240 and None in kept
    assert all(len(row["token_ids"]) == 4 * row["n_tokens"] > 0 for row in docs)


def test_rows_are_judged_by_themselves(spark, scratch):
    """A rejected row takes no other row of its id along, and goes also without an id."""
    rows, _ = made_up_corpus()
    rows.append((None, rows[0][1], "en", "src1", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = quality_classifier.wanted_documents(spark, docs, scratch).collect()
    assert [row["text"] for row in kept if row["doc_id"] == 1] == [rows[1][1]]
    assert len([row for row in kept if row["doc_id"] is None]) == 1 and len(kept) == 245
