import numpy as np
import pytest
from pyspark.sql.functions import regexp_extract

from ledgerwind.llm import queries
from ledgerwind.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    train_language_model,
)
from ledgerwind.llm.samples import held_out
from ledgerwind.llm.tables import read_corpus_table
from ledgerwind.operators import joins
from ledgerwind.values import create_dataframe
from tests.llm.corpus import collect_records, with_conflicting_columns

# Synthetic texts. "taxi" is equally frequent in both languages, so it cannot distinguish between them.
ENGLISH = "the quick brown fox jumps"
GERMAN = "für zwölf große uhr kommt"
BOTH = "taxi"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (f"{ENGLISH} {BOTH}", "en-GB"),
        (f"{GERMAN} {BOTH}", "DE"),
        ("unlabelled", None),
        (None, "fr"),
        ("1", "es"),
    ]
    return train_language_model(
        create_dataframe(spark, rows, "text string, lang string").coalesce(2)
    )


def make_crawl_df(spark, rows):
    schema = "doc_id int, text string, url string, declared string"
    return create_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    ).coalesce(2)


def collect_language_predictions(spark, model, rows):
    pages = with_conflicting_columns(
        make_crawl_df(spark, rows), "language", "host", "vote"
    )
    return collect_records(
        identify_language(pages, model, address="url", declared="declared")
    )


def test_training_ignores_labels_without_alphabetic_text(spark, model):
    assert model.classes == ("und", "de", "en")
    assert (
        train_language_model(make_crawl_df(spark, []), label="declared").languages == ()
    )


@pytest.mark.parametrize("broadcast_rows", [1000, -1], ids=["broadcast", "shuffled"])
def test_url_priors_and_declared_language_resolve_ambiguous_text(
    spark, model, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    cases = {
        (BOTH, "http://lonely.example/", None): "en",
        (BOTH, "http://quiet.example/", "de-AT"): "de",
        (BOTH, "HTTPS://user@New.Example.DE.:8080/a.html", "klingon"): "de",
        (BOTH, "http://wiki.mixed.test/x", None): "de",
        (BOTH, "http://shop.mixed.test?y", None): "en",
        (BOTH, "new.zeitung.example", None): "de",
        (ENGLISH, "http://www.zeitung.example/", "de"): "en",
    }
    background_rows = [
        (GERMAN, "http://wiki.mixed.test/", None),
        (GERMAN, "http://www.zeitung.example/", None),
    ] * 10
    background_rows += [
        (ENGLISH, "http://shop.mixed.test/", None),
        (ENGLISH, "http://news.example/", None),
    ] * 30
    predictions = collect_language_predictions(spark, model, [*cases, *background_rows])
    assert [row["language"] for row in predictions[: len(cases)]] == list(
        cases.values()
    )


def test_vowel_signs_distinguish_languages_with_same_script(spark):
    # Synthetic Devanagari words that share the same consonants.
    texts = {"aa": "काला माना ताला", "ii": "कीली मीनी तीली"}
    df = create_dataframe(spark, texts.items(), "lang string, text string").coalesce(1)
    predictions = identify_language(df, train_language_model(df))
    assert {row.lang: row.language for row in predictions.collect()} == {
        "aa": "aa",
        "ii": "ii",
    }


def test_posterior_matches_manual_calculation(spark, model):
    ambiguous, *_ = collect_language_predictions(
        spark, model, [(f"{BOTH} " * 9, "host", "en"), *[(GERMAN, "host", None)] * 2]
    )
    # Votes for (und, de, en) are 0, 2.5 and 0.5, giving corpus priors of 1/6, 3.5/6 and 1.5/6. The host adds two German
    # votes to five pseudo-counts from that prior. The declared language multiplies English odds by 1 + 3 * 0.9 / 0.1.
    german_score = 2 + 5 * 3.5 / 6
    english_score = 5 * 1.5 / 6 * 28
    assert (ambiguous["language"], ambiguous["confidence"]) == (
        "en",
        pytest.approx(english_score / (english_score + german_score)),
    )


def test_identify_language_handles_edge_cases(spark, model):
    texts = [
        None,
        "",
        "123 !!!",
        "совсем другой язык",
        GERMAN,
        GERMAN,
        f"{ENGLISH} " * 9 + f"{GERMAN} " * 50_000,
    ]
    predictions = collect_language_predictions(
        spark,
        model,
        [(text, url, "de") for text in texts for url in (None, "::not a url")],
    )
    assert [row["language"] for row in predictions] == ["und"] * 8 + ["de"] * 6
    assert [row["confidence"] for row in predictions] == pytest.approx(
        [0] * 6 + [1] * 8, abs=1e-6
    )
    assert predictions[0]["host"] == predictions[0]["a.b"] == "mine"
    assert collect_language_predictions(spark, model, []) == []


def test_filter_by_language_preserves_matching_rows(spark, model):
    texts = [ENGLISH, GERMAN, None, ENGLISH, "другой"]
    pages = with_conflicting_columns(
        make_crawl_df(spark, [(text, None, None) for text in texts]),
        "digest",
        "language",
    )
    assert collect_records(
        filter_by_language(pages, model, ["en"], address="url")
    ) == collect_records(pages.filter("doc_id IN (0, 3)"))


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    documents, pages = (
        read_corpus_table(spark, sample_tables, name) for name in ("documents", "pages")
    )
    report = queries.corpus_languages(spark, sample_tables)
    assert report.count() == documents.count() + pages.count()
    held_out_df = report.join(documents.filter(held_out("doc_id")), "doc_id")
    url_labelled_df = report.join(
        pages.withColumn("lang", regexp_extract("url", "//[^/]+/([a-z]{2})/", 1)),
        "page_id",
    )
    for df in (held_out_df, url_labelled_df):
        assert (
            np.mean(
                [
                    row.lang == row.language
                    for row in df.select("lang", "language").collect()
                ]
            )
            > 0.98
        )
