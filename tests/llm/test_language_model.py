"""Test automaton-based n-gram scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlake.llm.language_model import score_documents
from tests.llm.corpora import ascii_words, collect_by_doc_id, documents, make_df


def brute_force_scores(texts, train_mask, order, prior):
    sequences = [["<start>", *ascii_words(text), " end"] for text in texts]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (
        tokens
        for tokens, is_train in zip(sequences, train_mask, strict=True)
        if is_train
    ):
        for end in range(1, len(tokens)):
            for start in range(max(end + 1 - order, 0), end + 1):
                ngram_counts[tuple(tokens[start : end + 1])] += 1
                context_counts[tuple(tokens[start:end])] += 1
    unigram_denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def compute_prob(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / unigram_denominator
        return (ngram_counts[ngram] + prior * compute_prob(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    def score_tokens(tokens, ngram_size):
        ends = range(2, len(tokens) + 1)
        return sum(
            math.log10(compute_prob(tuple(tokens[max(end - ngram_size, 0) : end])))
            for end in ends
        )

    return {
        "held_out": [not is_train for is_train in train_mask],
        "n_tokens": [len(tokens) - 1 for tokens in sequences],
        "n_known": [
            sum(ngram_counts[word,] > 0 for word in tokens[1:]) for tokens in sequences
        ],
        "train_tokens": [context_counts[()]] * len(texts),
        "base_score": [score_tokens(tokens, 1) for tokens in sequences],
        "score": [score_tokens(tokens, order) for tokens in sequences],
    }


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 5000), (2, 1 << 20), (3, 700), (5, 3000)]
)
def test_matches_brute_force(spark, order, block_bytes):
    rng = random.Random(order)
    vocabulary = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "x\u00a0y",
        *(f"w{n}" for n in range(300)),
    ]
    weights = [1 / rank**1.3 for rank in range(1, len(vocabulary) + 1)]
    lengths = [0, 1, 2, 255, 256, 30_000, *(rng.randrange(60) for _ in range(80))]
    texts = [
        None,
        None,
        " \n",
        *(" ".join(rng.choices(vocabulary, weights, k=n)) for n in lengths),
    ]
    texts += texts[-5:]
    docs_df = documents(spark, texts)
    scores_df = score_documents(
        docs_df, F.expr("doc_id % 3 > 0"), order, 5, block_bytes
    )
    train_mask = [doc_id % 3 > 0 for doc_id in range(len(texts))]
    for column, expected in brute_force_scores(texts, train_mask, order, 5).items():
        assert collect_by_doc_id(scores_df, column) == pytest.approx(
            expected, rel=1e-9
        ), column


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    texts = [
        "the cat sat on the mat",
        "mat the on sat cat the",
        *["the cat sat on the mat"] * 500,
    ]
    scores_df = score_documents(documents(spark, texts), F.expr("doc_id > 1"))
    fluent, reordered = scores_df.orderBy("doc_id").take(2)
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert fluent.score > fluent.base_score > reordered.score
    assert fluent.perplexity == pytest.approx(10 ** (-fluent.score / 7))


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    docs_df = make_df(spark, [(None, "a b"), (1, None), (1, None)])
    scores = score_documents(docs_df, F.expr("doc_id > 5")).orderBy("doc_id").collect()
    assert scores == [
        (None, True, 3, 0, 0, 0, 0, 1),
        *[(1, True, 1, 0, 0, 0, 0, 1)] * 2,
    ]


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0
