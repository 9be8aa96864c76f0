import pytest

from tracelens.llm import mixing


@pytest.fixture()
def corpus(spark):
    """Made-up sources: one large, two middling, one small, each text ten words long."""
    sizes = {("en", "web1"): 800, ("en", "book1"): 100, ("en", "book2"): 100, ("de", "web1"): 20, (None, None): 10}
    rows = [(f"{lang}{source}{i}", "ten words " * 5, lang, source, 1)
            for (lang, source), n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows + [("empty", " ", "en", "web1", 1), ("null", None, "en", "web1", 1)],
                                 "doc_id string, text string, lang string, source string, tokens int")


def test_weights_hold_and_shortages_go_to_siblings(corpus):
    weights = {"domain": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    used = mixing.mix(corpus.where("source IS NOT NULL"), weights=weights, epochs=2).toPandas()
    tokens = (used["tokens"] * used["copies"]).groupby([used["domain"], used["lang"]]).sum()
    # books can give 4,000 of their 5,100 tokens, German pages 400; what they lack goes to the nearest relatives
    assert tokens["book", "en"] == 4000 and tokens["web", "de"] == 400
    assert abs(tokens["web", "en"] - (10200 - 4400)) <= 10


def test_seeded_and_whole(corpus):
    first, again = (sorted(map(tuple, mixing.mix(corpus, share=0.5).collect()), key=str) for _ in range(2))
    assert first == again
    assert {r[0] for r in first}.isdisjoint({"empty", "null"})
    assert mixing.mix(corpus.limit(0)).count() == 0


def test_stage_repeats_rows_by_their_epochs(spark, corpus):
    copies = mixing.mix(corpus).selectExpr("sum(copies)").first()[0]
    stage = mixing.mixed_documents(spark, corpus, "")
    assert stage.count() == copies and stage.columns == corpus.columns
