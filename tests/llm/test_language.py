"""Test language identification against a reference implementation and on held-out documents."""

import zlib
from collections import Counter

import pytest
import regex

from petalworks.functions.literals import create_literal_df
from petalworks.llm import jobs
from petalworks.llm.language import (
    filter_identified_languages,
    fit_language_profiles,
    predict_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    with_doc_ids,
    edge_case_rows,
    generate_text,
    make_text_df,
)
from tests.support import assert_rows_equal

LABELLED_ROWS = [
    (generate_text(300, seed, lang), lang) for lang in SYLLABLES for seed in range(3)
]


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string")


def reference_profile(text, profile_size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text):
        padded = " " + "".join(letter.lower()[0] for letter in word) + " "
        counts.update(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def reference_prediction(text, profiles, profile_size):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = reference_profile(text, 50)
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(g) - i) if g in lang_profile else profile_size
                for i, g in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (profile_size * len(doc_profile))


def test_predictions_match_reference_out_of_place_distance(spark):
    invalid_rows = [
        (None, "en"),
        ("", "xx"),
        ("123", "yy"),
        (generate_text(500, 5, "de"), None),
    ]
    profiles = fit_language_profiles(
        make_labelled_df(spark, LABELLED_ROWS + invalid_rows), profile_size=120
    )
    expected_profiles = {
        lang: reference_profile(
            " ".join(text for text, label in LABELLED_ROWS if label == lang), 120
        )
        for lang in SYLLABLES
    }
    rows = edge_case_rows(
        generate_text(num_words, 9, lang)
        for lang in SYLLABLES
        for num_words in (1, 5, 200)
    )
    prediction = predict_language(profiles, document_grams=50)
    assert profiles.languages == sorted(SYLLABLES)
    assert_rows_equal(
        make_text_df(spark, rows).select(
            "doc_id", prediction["lang"], prediction["score"]
        ),
        [
            (doc_id, *reference_prediction(text, expected_profiles, 120))
            for doc_id, text in rows
        ],
    )


def test_prediction_uses_full_text_and_breaks_ties_by_language_name(spark):
    relabelled_rows = [(text, "zz") for text, lang in LABELLED_ROWS if lang == "de"]
    profiles = fit_language_profiles(
        make_labelled_df(spark, relabelled_rows + LABELLED_ROWS)
    )
    docs = make_text_df(
        spark,
        [(0, generate_text(12_000, 1, "en") + " " + generate_text(60_000, 1, "de"))],
    )
    assert docs.select(predict_language(profiles)["lang"]).first()[0] == "de"


def test_filter_drops_unknown_languages_and_keeps_rows_unchanged(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, LABELLED_ROWS))
    texts = [
        generate_text(4, 1),
        generate_text(90, 2, "fr").upper(),
        None,
        "",
        "404",
        "другой язык",
    ]
    docs = make_text_df(spark, with_doc_ids(texts) * 2)
    assert_rows_equal(
        filter_identified_languages(docs, profiles).collect(),
        docs.filter("doc_id < 2").collect(),
    )


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, []))
    docs = make_text_df(spark, with_doc_ids(["words", "42", None]))
    assert {
        tuple(row[0]) for row in docs.select(predict_language(profiles)).collect()
    } == {("und", 0.0)}
    assert_rows_equal(
        filter_identified_languages(docs, profiles).select("doc_id"), [(0,)]
    )


def test_empty_table(spark):
    profiles = fit_language_profiles(make_labelled_df(spark, LABELLED_ROWS))
    assert (
        filter_identified_languages(make_text_df(spark, []), profiles).collect() == []
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_profiles(
            make_labelled_df(spark, LABELLED_ROWS), profile_size=10, max_languages=2
        )


def test_job_is_accurate_on_held_out_documents(spark, typical_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    result = jobs.language_id(spark, typical_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert all(0 <= row.score <= 1 for row in result)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
