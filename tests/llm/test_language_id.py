"""Test the language identifier's gradients and its accuracy on synthetic languages."""

import random

import numpy as np
import pytest

from firmlake.llm.byte_network import ByteNetwork
from firmlake.llm.language_id import fit_language_identifier, identify_languages
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id LONG, text STRING, lang STRING"
# The first two languages share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ki": ["ki", "to", "ma"],
    "ru": ["да", "не", "по"],
}


def random_text(rng, language, word_count):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=300)
    rows = [
        (n, random_text(rng, lang, rng.randint(1, 300)), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "x", "ka"),
        (300, None, "xx"),
        (301, "12", "yy"),
        (302, "zzz", None),
    ]
    return with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def identifier(training):
    return fit_language_identifier(training, max_examples=100, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, rng)
    network.kernels = [kernel.astype(float) for kernel in network.kernels]
    windows = rng.integers(1, 9, (6, 10), np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    gradients = network.gradients(windows, labels)
    for param, gradient in zip(network.parameters, gradients, strict=True):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient.flat[index], rel=0.02
        )
        param.flat[index] -= 1e-4


def test_classifies_held_out_texts_without_shuffle(spark, identifier):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 20
    texts = [random_text(rng, lang, rng.randint(4, 60)).upper() for lang in languages]
    predictions_df = identify_languages(documents(spark, texts), identifier)
    assert identifier.languages == ("ka", "ki", "ru")
    assert collect_by_doc_id(predictions_df, "lang_pred") == languages
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_prediction_uses_full_text_of_long_document(spark, identifier):
    rng = random.Random(2)
    text = random_text(rng, "ka", 100_000) + " " + random_text(rng, "ki", 200_000)
    (row,) = identify_languages(documents(spark, [text]), identifier).collect()
    assert (row.lang_pred, row.score) == ("ki", pytest.approx(2 / 3, abs=0.02))


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ 😀 ?")]
    predictions_df = identify_languages(make_df(spark, rows), identifier)
    assert_rows_equal(predictions_df, [(doc_id, "und", 0.0) for doc_id, _ in rows])


def test_training_does_not_depend_on_partitioning(training, identifier):
    retrained = fit_language_identifier(
        training.repartition(3), max_examples=100, steps=60
    )
    predictions_df = identify_languages(training.repartition(5), retrained)
    assert_tables_equal(predictions_df, identify_languages(training, identifier))


def test_handles_empty_input(spark, identifier):
    untrained = fit_language_identifier(make_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(documents(spark, ["kati"]), untrained), [(0, "und", 0.0)]
    )
    assert identify_languages(documents(spark, []), identifier).count() == 0
