"""Test domain posteriors and the least-squares optimality of sampling rates."""

import random

import numpy as np
import pytest

from firmlake.llm.domain_classifier import (
    DomainMemberships,
    predict_domain_memberships,
    fit_domain_classifier,
)
from firmlake.llm.mixing import apply_mixture, fit_mixture, apply_temperature_scaling
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    make_df,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id LONG, domain STRING"


@pytest.fixture(scope="module")
def soft(spark):
    """Return soft domain memberships and each row's expected token count per domain."""
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([1.2, 0.4, 0.3], 300)
    token_counts = rng.integers(1, 900, 300)
    rows = [(n, n, 1, int(token_counts[n]), posteriors[n].tolist()) for n in range(300)]
    schema = "doc_id LONG, text_key LONG, n_rows LONG, n_tokens LONG, posteriors ARRAY<DOUBLE>"
    return (
        DomainMemberships(("a", "b", "c"), make_df(spark, rows, schema)),
        posteriors * token_counts[:, None],
    )


def test_feasible_targets_are_met(soft):
    memberships, domain_tokens = soft
    mixture = fit_mixture(memberships, {"a": 2, "b": 2, "c": 1}, budget=50_000)
    rates = np.array(collect_by_doc_id(mixture.rates, "rate"))
    assert mixture.converged and rates.min() >= 0 and rates.max() <= 4
    assert rates @ domain_tokens == pytest.approx([20_000, 20_000, 10_000], rel=0.01)
    assert rates @ domain_tokens == pytest.approx(
        list(mixture.expected.values()), rel=1e-4
    )
    assert (np.abs(collect_by_doc_id(mixture.rates, "copies") - rates) < 1).all()


def test_rare_domain_is_upsampled_to_target(spark):
    rows = [(n, n, 1, 100, [float(n > 0), float(n == 0)]) for n in range(100)]
    schema = "doc_id LONG, text_key LONG, n_rows LONG, n_tokens LONG, posteriors ARRAY<DOUBLE>"
    targets = apply_temperature_scaling({"common": 9900, "rare": 100})
    mixture = fit_mixture(
        DomainMemberships(("common", "rare"), make_df(spark, rows, schema)), targets
    )
    assert mixture.converged and mixture.expected == pytest.approx(targets, rel=1e-3)
    assert collect_by_doc_id(mixture.rates, "copies")[0] in (9, 10)


def test_infeasible_targets_converge_to_least_squares_optimum(soft):
    memberships, domain_tokens = soft
    mixture = fit_mixture(memberships, {"c": 1}, max_rate=2)
    available = domain_tokens.sum(axis=0)
    targets = np.array([0, 0, domain_tokens.sum()])
    optimum = np.ones(len(domain_tokens))
    for _ in range(5000):
        optimum = (
            optimum
            + domain_tokens
            @ ((targets - optimum @ domain_tokens) / available)
            / domain_tokens.sum(1)
        ).clip(0, 2)
    rates = np.array(collect_by_doc_id(mixture.rates, "rate"))
    assert mixture.converged and (rates.min(), rates.max()) == (0, 2)
    assert rates @ domain_tokens == pytest.approx(optimum @ domain_tokens, rel=0.01)


def test_warns_on_non_convergence_and_rejects_unknown_domains(soft):
    with pytest.warns(UserWarning, match="not converged"):
        assert not fit_mixture(soft[0], {"b": 1, "c": 1}, max_steps=1).converged
    with pytest.raises(ValueError, match="domains"):
        fit_mixture(soft[0], {"unknown": 1})


def test_mixes_corpus_from_labels_end_to_end(spark):
    rng = random.Random(0)
    law_vocab = random_words(rng, 50)
    sport_vocab = random_words(rng, 50)
    texts = [
        " ".join(rng.choices(sport_vocab if n % 5 == 0 else law_vocab, k=40))
        for n in range(1000)
    ]
    rows = [
        *enumerate(texts),
        (1000, "\n".join(law_vocab + sport_vocab)),
        (1001, None),
        (1002, " \t"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows + [rows[1]]))
    labels = [(n, "sport" if n % 5 == 0 else "law") for n in range(200) if n % 5 < 2]
    classifier = fit_domain_classifier(
        docs_df, make_df(spark, [*labels, (None, "x"), (7, None)], LABELS_SCHEMA)
    )
    memberships = predict_domain_memberships(docs_df, classifier)

    law_posteriors = [
        posteriors[0]
        for posteriors in collect_by_doc_id(memberships.rows, "posteriors")
    ]
    assert memberships.domains == ("law", "sport")
    assert law_posteriors[:1000] == pytest.approx(
        [float(n % 5 > 0) for n in range(1000)], abs=0.01
    )
    assert law_posteriors[1000:] == pytest.approx([0.5] * 3, abs=0.15)
    assert collect_by_doc_id(memberships.rows, "n_tokens") == [40] * 1000 + [100, 0, 0]
    assert collect_by_doc_id(memberships.rows, "n_rows")[:3] == [1, 2, 1]

    mixed_df = apply_mixture(docs_df, fit_mixture(memberships, {"law": 1, "sport": 1}))
    assert set(mixed_df.columns) == {*docs_df.columns, "copy"}
    assert dict(
        mixed_df.groupBy("domain").agg({"*": "count"}).collect()
    ) == pytest.approx({"law": 500, "sport": 500}, rel=0.08)
    assert_rows_equal(
        mixed_df.filter("doc_id > 1000").select("doc_id", "rate"),
        [(1001, 1.0), (1002, 1.0)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, "word " * 300_000)]], ids=["none", "odd"]
)
def test_unlabelled_corpus_is_not_resampled(spark, rows):
    docs_df = make_df(spark, rows)
    memberships = predict_domain_memberships(
        docs_df, fit_domain_classifier(docs_df, make_df(spark, [], LABELS_SCHEMA))
    )
    mixed_df = apply_mixture(docs_df, fit_mixture(memberships, {"unlabelled": 1}))
    assert_rows_equal(mixed_df, [(*row, "unlabelled", 1.0, 0) for row in rows])


def test_temperature_scaling_preserves_total():
    assert apply_temperature_scaling({"a": 900, "b": 100, "c": 0}) == pytest.approx(
        {"a": 750, "b": 250, "c": 0}
    )
