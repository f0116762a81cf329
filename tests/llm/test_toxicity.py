"""Folding, matching and learning. The abusive texts are made up for the tests."""

import pickle
import random

import pytest

from firmlake.llm.folding import TextNormaliser
from firmlake.llm.lexicon import Lexicon
from firmlake.llm.toxicity import drop_toxic, fit_lexicon, score_toxicity
from tests.compare import assert_tables_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    random_words,
    get_physical_plan,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id LONG, toxic LONG"
DEFAULT_FOLDING = TextNormaliser()


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("  You\t1D10T!!! ", "you idiot"),
        ("ѕtuріd ＭＯＲＯＮ 𝐬𝐜𝐮𝐦", "stupid moron scum"),
        ("lo\u200bs\u00ader", "loser"),
        ("$cum, tr@sh and worthle$$ id!ot", "scum trash and worthless idiot"),
        ("stupid$$$ 455 for $5 | a|", "stupid 455 for 5 a"),
        ("An\u0303o schön", "año schön"),
        ("?!\0", ""),
    ],
)
def test_text_normalisation(text, folded):
    assert DEFAULT_FOLDING(text) == folded


def test_normaliser_is_pickled_without_lookup_table():
    assert DEFAULT_FOLDING("Ｗ0rd") == "word"
    pickled = pickle.dumps(DEFAULT_FOLDING)
    assert len(pickled) < 1000
    assert pickle.loads(pickled)("Ｗ0rd") == "word"


def test_matcher_agrees_with_brute_force_scan():
    weights = {"aa": 1.0, "ab*": 0.5, "abb": 0.75, "b ba": 2.0, "b": 0.25}
    match = Lexicon(weights, exceptions=("aa b", "bb ab*")).matcher(DEFAULT_FOLDING)

    def matches_at(term, words, pos):
        candidate = " ".join(words[pos : pos + len(term.split())])
        return (
            candidate.startswith(term[:-1]) if term.endswith("*") else candidate == term
        )

    rng = random.Random(0)
    for _ in range(500):
        words = rng.choices(
            ["aa", "aaa", "ab", "abb", "bab", "b", "ba", "bb"], k=rng.randrange(12)
        )
        positions = range(len(words))
        exception_starts = [
            pos
            for pos in positions
            if matches_at("aa b", words, pos) or matches_at("bb ab*", words, pos)
        ]
        hits = {}
        for pos in range(len(words)):
            for term, weight in weights.items():
                in_exception = any(
                    start <= pos <= start + 2 - len(term.split())
                    for start in exception_starts
                )
                if matches_at(term, words, pos) and not in_exception:
                    hits[pos] = max(weight, hits.get(pos, 0))
        density = 100 * sum(hits.values()) / (len(words) + 100)
        assert match(" ".join(words)) == (len(hits), pytest.approx(density))


def test_scores_reflect_hit_density_and_exceptions(spark):
    texts = [None, "", "Put it in the trash can.", "You 1d10t, you ѕcum!"]
    texts += ["calm " * 300_000 + "idiot"]
    scores = score_toxicity(documents(spark, texts), Lexicon())
    assert collect_by_doc_id(scores, "n_hits") == [0, 0, 0, 2, 1]
    assert collect_by_doc_id(scores, "predicted") == [0, 0, 0, 1, 0]
    null, empty, exempt, abusive, low_density = collect_by_doc_id(scores, "score")
    assert 0 < null == empty == exempt < low_density < abusive < 1
    assert "Exchange" not in get_physical_plan(scores)


def test_drop_toxic_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "fine"), (1, "fine"), (None, None), (2, "stupid moron")])
    )
    assert_tables_equal(drop_toxic(docs, Lexicon()), docs.filter("NOT doc_id <=> 2"))


def test_fit_learns_new_stems_and_reweights_seed_terms(spark):
    rng = random.Random(0)
    vocabulary = [*random_words(rng, 400), "idiot", "idiot"]
    texts = []
    for doc_id in range(600):
        toxic_words = [
            f"grobl{suffix}" for suffix in random_words(rng, 3 * (doc_id % 7 == 0))
        ]
        texts.append(" ".join(rng.choices(vocabulary, k=120) + toxic_words))
    true_labels = [int(doc_id % 7 == 0) for doc_id in range(600)]
    docs = documents(spark, texts)
    labels = make_df(
        spark,
        [*enumerate(true_labels[:400]), (None, 1), (450, None), (0, 1)],
        LABELS_SCHEMA,
    )
    lexicon = fit_lexicon(docs, labels)
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"grobl*"}
    assert lexicon.weights["grobl*"] > 0.9 and lexicon.weights["idiot*"] < 0.25
    assert (
        collect_by_doc_id(score_toxicity(docs, lexicon), "predicted")[400:]
        == true_labels[400:]
    )


def test_fit_is_unaffected_by_near_duplicates_and_page_size(spark):
    rng = random.Random(1)
    vocabulary = random_words(rng, 300)
    insults = ["grobl", "snarf", "vrunk"]
    texts = [
        " ".join(rng.choices(vocabulary, k=60) + insults[n % 15 :][:1])
        for n in range(300)
    ]
    true_labels = [int(n % 15 < 3) for n in range(300)]
    base_text = " ".join(random_words(rng, 2000))
    near_duplicates = [f"{base_text} {word}" for word in random_words(rng, 200)]
    docs = documents(spark, texts + near_duplicates)
    baseline = fit_lexicon(
        docs, make_df(spark, enumerate(true_labels + [1]), LABELS_SCHEMA), max_terms=2
    )
    with_duplicates = fit_lexicon(
        docs, make_df(spark, enumerate(true_labels + [1] * 200), LABELS_SCHEMA)
    )
    assert with_duplicates.weights.keys() - Lexicon().weights.keys() == set(insults)
    assert with_duplicates.weights == pytest.approx(baseline.weights)
    assert (with_duplicates.intercept, with_duplicates.slope) == pytest.approx(
        (baseline.intercept, baseline.slope)
    )
    assert (
        collect_by_doc_id(score_toxicity(docs, with_duplicates), "predicted")[:300]
        == true_labels
    )


@pytest.mark.parametrize("texts", [[], ["only", "clean", None]])
def test_fit_returns_default_lexicon_without_both_classes(spark, texts):
    docs = documents(spark, texts)
    assert (
        fit_lexicon(docs, make_df(spark, [(0, 0), (2, 0)], LABELS_SCHEMA)) == Lexicon()
    )
    assert score_toxicity(docs, Lexicon({}, ())).count() == len(texts)
