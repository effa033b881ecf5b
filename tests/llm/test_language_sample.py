"""The sample that languages are learned from; all texts are made up."""

from __future__ import annotations

from marquee.llm import language


def test_rare_languages_are_learned_from_large_tables(spark):
    common = [(i, "the house and the garden", "en") for i in range(20_000)]
    rare = [(20_000 + i, "zyx qwv jkq xzz", "xx") for i in range(20)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.vocabulary_model(), max_learned=100)
    right = found.where("held_out").join(docs, "doc_id").where("lang_pred = lang").groupBy("lang").count().collect()
    assert {r.lang for r in right} == {"en", "xx"}


def test_signs_are_no_letters():
    assert language.words_of("½ 10² ① kg½ é") == ["kg½", "é"]
