import random

from tracelens.llm import quality_classifier


def test_unwanted_texts_go_and_clean_ones_stay(spark):
    """Made-up texts: a third are shouted or carry an insult; half of all have labels."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioubdgklmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=60)
        junk, toxic = i % 6 == 0, i % 6 == 1
        text = [w.upper() + "!!" for w in text] if junk else text
        if toxic:
            text[rng.randrange(60)] = "blockhead"
        rows.append((i, " ".join(text), f"src{i % 7}", "en", 1.0))
        if i < 450:
            labels.append((i, int(not junk), int(toxic)))
    rows += [(1000, None, None, None, 1.0), (1001, "", "src1", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, rate double")
    known = spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_classifier.classify(docs, known).collect()}
    held_out = range(450, 900)
    assert not any(kept[i] for i in held_out if i % 6 < 2)
    assert sum(kept[i] for i in held_out if i % 6 > 1) >= 0.98 * 300
    assert kept[1000] and kept[1001]
    assert all(r.kept for r in quality_classifier.classify(docs, known.limit(0)).collect())
    assert quality_classifier.classify(docs.limit(0), known).count() == 0
