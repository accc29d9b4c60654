"""Tests for language identification on synthetic languages."""

import random

import pytest

from tests.helpers import collect_tuples
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from topicloom.llm.language_id import fit_language_profiles, identify_languages

SYLLABLES = {
    "ka": ["ka", "ri", "mo", "tu"],
    "ak": ["ak", "ir", "om", "ut"],
    "ж": ["жа", "ри", "мо", "ту"],
}


def make_sentence(lang: str, seed: int, syllables_per_word: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=syllables_per_word)) for _ in range(8)
    )


def make_labelled_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (make_sentence(lang, seed, 3), lang) for lang in SYLLABLES for seed in range(30)
    ]
    rows += [("karikarikari", "ak"), (None, "ka"), ("", "ka"), ("unlabelled", None)]
    return fit_language_profiles(make_labelled_df(spark, rows))


def predict_languages(spark, profiles, texts):
    predictions_df = identify_languages(
        documents(spark, list(enumerate(texts))), profiles
    )
    return [row[1:] for row in predictions_df.orderBy("doc_id").collect()]


def test_unseen_words_back_off_to_shorter_ngrams(spark, profiles):
    texts = [
        make_sentence("ka", 1, 5),
        make_sentence("ak", 2, 5),
        f"«{make_sentence('ж', 3, 5).upper()}»—42",
        "zzжzz",
    ]
    predictions = predict_languages(spark, profiles, texts)
    assert [lang for lang, _ in predictions] == ["ka", "ak", "ж", "ж"]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_known_word_takes_precedence_over_ngrams(spark, profiles):
    assert [
        lang
        for lang, _ in predict_languages(
            spark, profiles, ["karikarikari", "karikarikarika"]
        )
    ] == ["ak", "ka"]


def test_scores_full_text_and_breaks_ties_by_most_frequent_language(spark, profiles):
    mixed_text = (
        f"{make_sentence('ka', 1, 3)} " * 5_000
        + f"{make_sentence('ak', 1, 3)} " * 9_000
    )
    assert predict_languages(spark, profiles, [mixed_text, "語"]) == [
        ("ak", 1.0),
        ("ka", pytest.approx(1 / 3)),
    ]


def test_rare_word_in_large_corpus_takes_precedence_over_ngrams(spark):
    rows = [("om " * 60_000, "ak")] * 100 + [
        ("karikarikari", "ak"),
        ("karikari karikarika", "ka"),
    ]
    [(lang, score)] = predict_languages(
        spark, fit_language_profiles(make_labelled_df(spark, rows)), ["karikarikari"]
    )
    assert (lang, score) == ("ak", pytest.approx(10 / 11))


@pytest.mark.usefixtures("each_join_strategy")
def test_join_lookup_matches_in_memory_lookup(spark):
    train_df = make_labelled_df(
        spark,
        [
            (make_sentence(lang, seed, 3), lang)
            for lang in SYLLABLES
            for seed in range(30)
        ],
    )
    texts = [
        make_sentence(lang, 40, n_syllables)[:14]
        for lang in SYLLABLES
        for n_syllables in (1, 3, 5)
    ]
    texts += ["zzжzz", "karimo akirom akirom", "語", "12", "", None]
    in_memory, joined = (
        predict_languages(
            spark, fit_language_profiles(train_df, min_frequency=threshold), texts
        )
        for threshold in (0, 0.02)
    )
    assert joined == [
        (lang, pytest.approx(score, abs=1e-12)) for lang, score in in_memory
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert (
        predict_languages(spark, profiles, [None, "", "12 ... € ́ \U0001f600"])
        == [("und", 0.0)] * 3
    )
    predictions = identify_languages(
        documents(spark, EDGE_CASE_DOCUMENTS), profiles
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert [row.lang_pred != "und" for row in predictions] == [
        bool((text or "").strip()) for _, text in EDGE_CASE_DOCUMENTS
    ]


def test_empty_tables(spark, profiles):
    assert collect_tuples(identify_languages(documents(spark, []), profiles)) == []
    assert predict_languages(
        spark, fit_language_profiles(make_labelled_df(spark, [])), ["word"]
    ) == [("und", 0.0)]
    assert predict_languages(
        spark, fit_language_profiles(make_labelled_df(spark, [("1", "ka")])), ["word"]
    ) == [("ka", 1.0)]


def test_rejects_profiles_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="entries"):
        fit_language_profiles(
            make_labelled_df(spark, [("several words", "ka")]), max_entries=5
        )
