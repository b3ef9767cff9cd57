"""Language identification tests using synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import collect_multiset
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text
from tradeloom.llm import language_id
from tradeloom.llm.language_id import (
    LanguageModel,
    build_codewords,
    decoding_losses,
    fit_language_model,
    identify_languages,
)

SYLLABLES = [consonant + vowel for consonant in "ktmrsñж" for vowel in "aeiouü"]
LANGUAGES = {
    f"l{number}": " ".join(random.Random(number).sample(SYLLABLES, 12))
    for number in range(9)
}


def texts(seeds, length):
    return [
        Doc(n, generate_text(f"{lang}{n}", length, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        Doc(1, None, "xx"),
        Doc(2, "12 !!", "xx"),
        Doc(3, "unlabelled words", None),
    ]
    majority_class_docs = [
        Doc(seed, generate_text(seed, 300, LANGUAGES["l0"]), "l0") for seed in range(50)
    ]
    return fit_language_model(
        documents(spark, texts(range(10), 60) + majority_class_docs + invalid_docs)
    )


def test_predicts_held_out_languages_from_text_only(spark, model):
    held_out = texts(range(100, 120), 20)
    mislabeled_docs = [
        Doc(doc_id, doc.text.upper() + " 42!!", "wrong")
        for doc_id, doc in enumerate(held_out)
    ]
    predictions = identify_languages(documents(spark, mislabeled_docs), model).collect()
    assert model.languages == list(LANGUAGES)
    assert (
        sum(
            row.lang_pred == held_out[row.doc_id].lang and not row.ambiguous
            for row in predictions
        )
        >= 178
    )


def test_scores_full_text_and_flags_even_mixture_as_ambiguous(spark, model):
    l1_text = generate_text(1, 5000, LANGUAGES["l1"])
    l2_text = generate_text(2, 5000, LANGUAGES["l2"])
    docs = [
        Doc(0, f"{l1_text} {l2_text}"),
        Doc(1, f"{l1_text} {l2_text} {l2_text} {l2_text} {l2_text}"),
    ]
    even_mix, mostly_l2 = (
        identify_languages(documents(spark, docs), model).orderBy("doc_id").collect()
    )
    assert even_mix.ambiguous and {even_mix.lang_pred, even_mix.runner_up} == {
        "l1",
        "l2",
    }
    assert mostly_l2.lang_pred == "l2" and mostly_l2.score > even_mix.score


def test_scores_are_independent_of_chunk_boundaries(spark, model, monkeypatch):
    docs = documents(spark, [*texts([200], 300), *EDGE_CASE_DOCS])
    expected = collect_multiset(identify_languages(docs, model))
    monkeypatch.setattr(language_id, "BATCH_BYTES", 37)
    assert collect_multiset(identify_languages(docs, model)) == expected


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, [*EDGE_CASE_DOCS, Doc(7, "12 € 😀 ²")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -1,
        -2,
        -3,
        None,
        7,
    }


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors_below_half_the_code_distance(languages):
    codewords = build_codewords(languages)
    min_distance = min(
        (left != right).sum() for left, right in combinations(codewords, 2)
    )
    model = LanguageModel([], codewords, np.zeros(0), np.ones(codewords.shape))
    assert min_distance >= 4
    for index, codeword in enumerate(codewords):
        margins = codeword.astype(float)
        margins[
            random.Random(index).sample(range(len(codeword)), (min_distance - 1) // 2)
        ] *= -1
        assert decoding_losses(model, margins).argmin() == index


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([Doc(1, "only one")], ("en", 1.0))]
)
def test_model_with_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(documents(spark, examples))
    predictions = identify_languages(documents(spark, [Doc(1, "word")]), model)
    assert predictions.select("lang_pred", "score").collect() == [expected]


def test_tie_resolves_to_first_language_and_empty_input_returns_no_rows(spark):
    same_text_docs = documents(
        spark, [Doc(1, "same words", "b"), Doc(2, "same words", "a")]
    )
    model = fit_language_model(same_text_docs)
    assert collect_multiset(
        identify_languages(same_text_docs, model).select("lang_pred", "ambiguous")
    ) == {("a", True): 2}
    assert identify_languages(documents(spark, []), model).isEmpty()
