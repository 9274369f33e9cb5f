import random
import re

import pytest

from quayside.llm.decontamination import drop_contaminated, with_benchmark_passages
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, create_docs_df
from tests.support import collect_multiset, get_physical_plan, table

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items, ngram_size):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        for item_start in range(len(item_words) - size + 1 if item_words else 0):
            for doc_start in range(len(words) - size + 1):
                if (
                    words[doc_start : doc_start + size]
                    == item_words[item_start : item_start + size]
                ):
                    matched_positions.update(range(doc_start, doc_start + size))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_automaton_bytes", [2**28, 10_000])
def test_overlap_matches_brute_force_with_single_or_split_automaton(
    spark, max_automaton_bytes
):
    rng = random.Random(1)

    def generate_text(num_words):
        vocabulary = ["a", "A", "ab", "b", "é", "É", "7"]
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n"])
            for word in rng.choices(vocabulary, k=num_words)
        )

    items = [(item_id, generate_text(rng.randrange(2, 9))) for item_id in range(14)]
    items += [
        items[0],
        (20, items[1][1]),
        (None, "b b b"),
        (21, None),
        (22, "?!"),
        (23, "X"),
    ]
    texts = [generate_text(rng.randrange(40)) for _ in range(80)] + EDGE_CASE_TEXTS[:-1]
    docs_df = create_docs_df(spark, texts)
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    actual = with_benchmark_passages(
        docs_df, benchmark_df, 4, max_automaton_bytes=max_automaton_bytes
    ).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in actual} == {
        doc_id: brute_force_overlap(text, items, 4) for doc_id, text in enumerate(texts)
    }


def test_passage_offsets_refer_to_original_text(spark):
    # Synthetic benchmark item.
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "Où est le café?", "At 9 Main")],
    )
    text = (
        "😀 漢字 " * 50_000
        + "OÙ? Où  est -- le CAFé... is it at 9, Main? Not at 9 Mainz."
    )
    scanned_df = with_benchmark_passages(
        create_docs_df(spark, [text]), benchmark_df, item_fields=["question", "answer"]
    )
    row = scanned_df.first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Où  est -- le CAFé",
        "at 9, Main",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])
    assert get_physical_plan(scanned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(scanned_df)


def test_empty_benchmark_produces_no_matches(spark):
    scanned_df = with_benchmark_passages(
        create_docs_df(spark, ["a b", None]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_multiset(scanned_df, "n_words", "n_hit") == {(2, 0): 1, (0, 0): 1}


def test_preserves_clean_rows_with_conflicting_column_names(spark):
    rows = [
        (1, "clean", "a", "b"),
        (1, "clean", "a", "b"),
        (None, None, None, None),
        (2, "a leak!", "c", "d"),
    ]
    docs_df = table(
        spark, "doc_id long, text string, passages string, row string", rows
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, [(0, "Leak")])
    assert collect_multiset(drop_contaminated(docs_df, benchmark_df)) == {
        rows[0]: 2,
        rows[2]: 1,
    }
    assert collect_by_doc_id(
        with_benchmark_passages(docs_df, benchmark_df), "n_hit"
    ) == {1: 0, None: 0, 2: 1}
