"""Test language identification from text, markup, TLD and host signals on synthetic pages."""

from __future__ import annotations

import pytest
from pyspark.sql import Row, SparkSession

from tests.llm.corpus import create_test_df
from tillhouse.llm.language import UNDETERMINED, TextModel, identify_languages

PAGES = "page_id long, url string, html string"
LABELLED = "lang string, text string"
TEXTS = {
    "de": "der schnelle zug fährt nicht durch die schöne stadt und über die brücke",
    "en": "the quick train goes through the lovely town and over the bridge with us",
    "fr": "le train rapide traverse la jolie ville et passe sur le pont avec nous",
}


def page(text: str, declared_lang: str | None = None) -> str:
    lang_attr = f' lang="{declared_lang}"' if declared_lang else ""
    return f"<html{lang_attr}><script>{TEXTS['en'] * 9}</script><body><p>{text}</p></body></html>"


CASES = {
    "text": ("http://german.example.com/", page(TEXTS["fr"] * 3, "en")),
    "markup": ("http://new.example.org/", page("2024", "FR-ca")),
    "suffix": ("http://example.at:8080/", page("")),
    "host": ("http://german.example.com/", page("")),
    "domain": ("http://shop.french.test/", None),
    "distrusted markup": ("http://www.french.test/", page("", "en")),
    "long": (
        "http://example.net/",
        page("1 " * 300_000 + TEXTS["de"]) + "<script" * 20_000,
    ),
    "nothing": (None, None),
}


@pytest.fixture(scope="module")
def identified(spark: SparkSession) -> list[Row]:
    model = TextModel.fit(
        create_test_df(spark, LABELLED, [*TEXTS.items(), (None, "x"), ("en", None)])
    )
    crawl = [(f"http://site{n}.com/", page(TEXTS["en"], "en")) for n in range(300)]
    crawl += [("http://german.example.com/", page(TEXTS["de"], "de"))] * 220
    crawl += [("http://www.french.test/", page(TEXTS["fr"], "en"))] * 60
    rows = [(n, *case) for n, case in enumerate(CASES.values())] + [
        (None, *row) for row in crawl
    ]
    predictions = identify_languages(
        create_test_df(spark, PAGES, rows), model
    ).collect()
    assert len(predictions) == len(rows)
    return sorted(row for row in predictions if row.page_id is not None)


@pytest.mark.parametrize(
    ("case", "language"),
    list(zip(CASES, ["fr", "fr", "de", "de", "fr", "fr", "de", "en"])),
)
def test_strongest_signal_determines_language(
    identified: list[Row], case: str, language: str
) -> None:
    prediction = identified[list(CASES).index(case)]
    assert prediction.language == language
    assert 1 / 3 < prediction.confidence <= 1


def test_breaks_ties_alphabetically(spark: SparkSession) -> None:
    model = TextModel.fit(
        create_test_df(spark, LABELLED, [("nb", "hei"), ("da", "hei")])
    )
    (prediction,) = identify_languages(
        create_test_df(spark, PAGES, [(1, "", "hei")]), model
    ).collect()
    assert (prediction.language, prediction.confidence) == ("da", 0.5)


def test_handles_empty_input(spark: SparkSession) -> None:
    model = TextModel.fit(create_test_df(spark, LABELLED, []))
    assert model.languages == [UNDETERMINED]
    assert identify_languages(create_test_df(spark, PAGES, []), model).collect() == []
