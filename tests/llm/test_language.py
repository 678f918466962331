"""Test language profiles against reference n-gram counts and on held-out documents."""

import re
import zlib
from collections import Counter

import pytest

from tests.comparison import sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    prose,
)
from tillbook.llm import jobs
from tillbook.llm.language import (
    count_ngrams,
    filter_known_languages,
    fit_profiles,
    with_language,
)

LABELLED_SCHEMA = "lang STRING, text STRING"
SAMPLES = [(lang, prose(seed, 300, lang)) for lang in SYLLABLES for seed in range(5)]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_profiles(
        documents(
            spark,
            [*SAMPLES, (None, "zzz"), ("mute", None), ("mute", "12")],
            LABELLED_SCHEMA,
        ),
        100,
    )


def get_top_ngrams(text: str, limit: int = 100) -> list[int]:
    return [
        ngram
        for ngram, _ in sorted(
            zip(*count_ngrams(text, 3)), key=lambda pair: (-pair[1], pair[0])
        )[:limit]
    ]


@pytest.mark.parametrize("longest", [1, 2, 3, 5])
@pytest.mark.parametrize("text", ["", "a", "Ab ab, 12 ÉCOLE école a b", prose(1)])
def test_ngrams_stay_within_padded_words(text, longest):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, longest + 1)
        for i in range(len(word) - n + 1)
    )
    del ngrams[" "]
    assert sorted(count_ngrams(text, longest)[1]) == sorted(ngrams.values())


def test_score_uses_out_of_place_distance_to_aggregated_profile(profiles):
    assert profiles.languages == sorted(SYLLABLES)
    for lang in SYLLABLES:
        text, profile = prose(50, 40, lang), get_top_ngrams(
            " ".join(sample for label, sample in SAMPLES if label == lang)
        )
        distances = [
            abs(profile.index(ngram) - rank) if ngram in profile else 100
            for rank, ngram in enumerate(get_top_ngrams(text))
        ]
        assert profiles.identify(text) == (
            lang,
            pytest.approx(1 - sum(distances) / (100 * len(distances))),
        )


def test_identification_uses_full_text(profiles):
    assert (
        profiles.identify(f"{prose(1, 2000, 'east')} {prose(2, 20_000, 'south')}")[0]
        == "south"
    )


def test_handles_edge_case_rows(spark, profiles):
    predictions = (
        with_language(make_edge_case_documents(spark), profiles)
        .select("text", "lang_pred", "score", "name")
        .collect()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, predicted, score, extra in predictions:
        assert (
            predicted in SYLLABLES
            if (text or "").strip()
            else (predicted, score) == ("und", 0)
        )
        assert 0 <= score <= 1 and extra == "extra"


def test_filter_drops_only_texts_with_no_letters_or_unknown_language(spark, profiles):
    docs = documents(
        spark, enumerate([prose(1), "ing", None, "12 + 3", "Совсем другой язык"])
    )
    assert sorted_tuples(filter_known_languages(docs, profiles).select("doc_id")) == [
        (0,),
        (1,),
    ]
    empty_profiles = fit_profiles(documents(spark, [], LABELLED_SCHEMA))
    assert empty_profiles.identify("word") == ("und", 0)
    assert sorted_tuples(
        filter_known_languages(docs, empty_profiles).select("doc_id")
    ) == [(0,), (1,), (4,)]
    assert with_language(documents(spark, []), profiles).collect() == []


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    same_text_df = documents(
        spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA
    )
    assert fit_profiles(same_text_df).identify("same text") == ("a", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_profiles(same_text_df, max_languages=1)


def test_held_out_accuracy(spark, typical):
    predictions = (
        jobs.language_id(spark, typical)
        .join(jobs.read_table(spark, typical, "documents"), "doc_id")
        .toPandas()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
