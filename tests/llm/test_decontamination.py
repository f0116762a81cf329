"""Test q-gram search against brute-force edit distance, and detection of injected leaks."""

import random

import numpy as np
import pytest
from pyspark import cloudpickle

from firmlake.llm import qgram_index
from firmlake.llm.decontamination import (
    MatchConfig,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    random_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id LONG, text STRING"
QUESTION = "Which of the following planets has the shortest day and the most moons in our system"


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def guard_passage_collect(original_collect):
    def guarded_collect(df):
        assert "passage" not in df.columns
        return original_collect(df)

    return guarded_collect


@pytest.mark.parametrize(("q", "hits_at_once"), [(3, 1 << 20), (4, 50), (6, 1 << 20)])
def test_qgram_filter_has_no_false_negatives(monkeypatch, q, hits_at_once):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [rng.choices([1, 2, 3], k=rng.randint(12, 40)) for _ in range(5)] + [
        [1] * 20
    ]
    index = qgram_index.QGramIndex(
        [np.array(passage, np.uint32) for passage in passages], 0.2, q
    )
    for _ in range(150):
        mutated = list(rng.choice(passages))
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randrange(2)] = rng.choices(
                [1, 2, 3], k=rng.randrange(2)
            )
        text = (
            rng.choices([1, 2], k=rng.choice([0, 17]))
            + mutated
            + [2] * rng.choice([0, 9])
        )
        min_edits = {}
        for passage_id, start, end, edits in index.search(np.array(text, np.uint32)):
            assert min_edit_distance(passages[passage_id], text[start:end]) <= edits
            min_edits[passage_id] = min(edits, min_edits.get(passage_id, edits))
        assert min_edits == {
            passage_id: edits
            for passage_id, passage in enumerate(passages)
            if (edits := min_edit_distance(passage, text))
            <= qgram_index.edit_budget(len(passage), 0.2, q)
        }


@pytest.mark.parametrize("hits_at_once", [20, 1 << 20])
def test_sliding_window_search_matches_brute_force(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    passages = [rng.choices([1, 2, 3, 4], k=40) for _ in range(3)]
    spans = np.array(
        [(start, length) for length in (16, 25) for start in range(41 - length)]
    )
    index = qgram_index.QGramIndex(
        list(np.array(passages, np.uint32)), 0.2, 3, lambda _: spans
    )
    for _ in range(80):
        text = rng.choice(passages)[rng.randrange(25) :][: rng.randint(12, 30)]
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(2)] = rng.choices(
                [1, 2, 3], k=rng.randrange(4)
            )
        text = rng.choices([1, 2], k=rng.randrange(9)) + text
        matches = index.search(np.array(text, np.uint32))
        for passage_id, passage in enumerate(passages):
            expected = [
                edits
                for start, length in spans
                if (edits := min_edit_distance(passage[start : start + length], text))
                <= qgram_index.edit_budget(length, 0.2, 3)
            ]
            assert min(matches[matches[:, 0] == passage_id, 3], default=-1) == min(
                expected, default=-1
            )


def test_detects_excerpts_at_every_offset(spark):
    rng = random.Random(0)
    words = random_words(rng, 60) + [word[:2] for word in random_words(rng, 20)]
    unspaced = "".join(random_words(rng, 2000))
    excerpts = [(0, " ".join(words[pos : pos + 13])) for pos in range(len(words) - 12)]
    offsets = [*range(120), *range(9_900, 10_120), len(unspaced) - 75]
    excerpts += [(1, unspaced[pos : pos + 75]) for pos in offsets]
    # Add synthetically corrupted excerpts.
    excerpts += [
        (item_id, text[:9] + "00" + text[10:25] + text[26:])
        for item_id, text in excerpts
    ]
    excerpts += [
        (1, unspaced[pos:][:45] + "0" * 10 + unspaced[pos:][55:100])
        for pos in range(60)
    ]
    excerpts += [(None, " ".join(words[pos : pos + 6])) for pos in range(len(words))]
    docs_df = documents(spark, [f"Before: {text}, after." for _, text in excerpts])
    report_df = flag_contamination(
        docs_df, make_df(spark, enumerate([" ".join(words), unspaced]), ITEMS_SCHEMA)
    )
    assert collect_by_doc_id(report_df, "item_id") == [
        item_id for item_id, _ in excerpts
    ]


def test_flags_all_adjacent_documents_with_successive_excerpts(spark):
    item = "".join(random_words(random.Random(0), 100))
    docs_df = documents(spark, [item[pos : pos + 80] for pos in (0, 91, 182)]).coalesce(
        1
    )
    assert collect_by_doc_id(
        flag_contamination(docs_df, make_df(spark, [(1, item)], ITEMS_SCHEMA)), "edits"
    ) == [0, 0, 0]


def test_leak_offsets_refer_to_original_text(spark):
    punctuated_upper = "!! ".join(QUESTION.upper().split())
    misspelt = QUESTION.replace("planets", "planits").replace("shortest", "shortst")
    texts = [
        f"😀 é,   {QUESTION}? Jupiter.",
        punctuated_upper,
        misspelt,
        "filler " * 200_000 + QUESTION,
    ]
    texts += [QUESTION[:42], QUESTION[42:], None, "", "yes"]
    items = [(9, f" {QUESTION}?"), (9, QUESTION), (1, None), (2, ""), (3, "yes")]
    assert_rows_equal(
        find_leaks(
            documents(spark, texts).coalesce(1),
            with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA)),
        ),
        [
            (0, 9, 7, 7 + len(QUESTION), 0),
            (1, 9, 0, len(punctuated_upper), 0),
            (2, 9, 0, len(misspelt), 2),
            (3, 9, 1_400_000, 1_400_000 + len(QUESTION), 0),
        ],
    )


def test_detects_long_item_excerpts_regardless_of_benchmark_sharding(spark):
    rng = random.Random(0)
    items = [" ".join(random_words(rng, 150)) for _ in range(6)]
    texts = [f"before {item[37 * i :][:150]} after" for i, item in enumerate(items)]
    docs_df = documents(spark, [*texts, " ".join(random_words(rng, 5000))])
    benchmark_df = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    unsharded_df = flag_contamination(docs_df, benchmark_df)
    assert collect_by_doc_id(unsharded_df, "item_id") == [0, 1, 2, 3, 4, 5, None]
    assert_tables_equal(
        flag_contamination(docs_df, benchmark_df, MatchConfig(index_passages=40)),
        unsharded_df,
    )


def test_sharded_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    rng = random.Random(0)
    items = [" ".join(random_words(rng, 30)) for _ in range(12)]
    rows = [*enumerate(items[:3]), (None, items[3]), (7, None), (8, " ".join(items))]
    docs_df = make_df(spark, rows * 2)
    benchmark_df = make_df(spark, enumerate(items), ITEMS_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df), "collect", guard_passage_collect(type(docs_df).collect)
        )
        sharded_df = find_leaks(docs_df, benchmark_df, MatchConfig(index_passages=5))
        assert (
            find_leaks(
                make_df(spark, []), benchmark_df, MatchConfig(index_passages=5)
            ).count()
            == 0
        )
    assert sharded_df.count() == 16
    assert_tables_equal(sharded_df, find_leaks(docs_df, benchmark_df))


def test_handles_duplicate_rows_null_ids_and_ties(spark):
    rows = [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None)]
    docs_df = with_conflicting_columns(make_df(spark, rows * 2))
    benchmark_df = make_df(spark, [(8, QUESTION), (5, QUESTION)], ITEMS_SCHEMA)
    report_df = flag_contamination(docs_df, benchmark_df).select(
        "doc_id", "contaminated", "n_items", "item_id"
    )
    assert_rows_equal(
        report_df, [(1, True, 2, 5)] * 4 + [(None, True, 2, 5), (2, False, 0, None)] * 2
    )
    assert_tables_equal(
        drop_contaminated(docs_df, benchmark_df), docs_df.filter("doc_id = 2")
    )


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    clean_rows = [(1, "harmless"), (1, None), (None, "harmless"), (None, "harmless")]
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, QUESTION), (None, QUESTION), *clean_rows])
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, [(8, QUESTION)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_serialized_closure_is_small_for_small_benchmark(spark, monkeypatch):
    docs_df = documents(spark, [QUESTION.upper()])
    original_map_in_arrow = type(docs_df).mapInArrow
    closure_sizes = []

    def spy_map_in_arrow(df, func, schema):
        closure_sizes.append(len(cloudpickle.dumps(func)))
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    leaks_df = find_leaks(docs_df, make_df(spark, [(8, QUESTION)], ITEMS_SCHEMA))
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "edits"), [(0, 8, 0)])
    assert max(closure_sizes) < 200_000


def test_handles_empty_input(spark):
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), make_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        flag_contamination(
            documents(spark, []), make_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
