from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftset.llm.fingerprints import (
    compare_texts,
    parse_phrases,
    build_phrase_table,
    with_fingerprint,
)
from tests.llm.corpora import (
    LONG_TEXT,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import explain_plan, collect_sorted, table

TEXTS = st.text("aab é\U0001f600\x00", max_size=200)


def parse_levels(text: str) -> list[list[int]]:
    return [level.names.tolist() for level in parse_phrases([text.encode()])]


def reference_phrase_boundaries(text: str) -> list[int]:
    """Compute the start offsets of the level 1 phrases, one symbol at a time."""
    runs = [(ord(char) + 1, len(list(group))) for char, group in groupby(text)]
    labels = [(symbol + (n - 1) * 0x9E3779B97F4A7C15) % 2**64 for symbol, n in runs]
    for _ in range(4):
        pairs = zip([labels[0] ^ 1, *labels], labels)
        bit_indices = [
            next(k for k in range(64) if (previous ^ current) >> k & 1)
            for previous, current in pairs
        ]
        labels = [2 * k + (current >> k & 1) for k, current in zip(bit_indices, labels)]
    minima = [
        i for i in range(1, len(runs) - 1) if labels[i - 1] > labels[i] < labels[i + 1]
    ]
    return [sum(n for _, n in runs[:i]) for i in (0, *minima)]


@given(TEXTS.filter(len))
@settings(deadline=None)
def test_phrase_boundaries_are_local_minima_after_deterministic_coin_tossing(text):
    assert next(
        parse_phrases([text.encode()])
    ).starts.tolist() == reference_phrase_boundaries(text)
    assert len(parse_levels(text)[-1]) == 1


@given(st.lists(TEXTS, min_size=1, max_size=6))
@settings(deadline=None)
def test_batched_parsing_matches_individual_parsing(texts):
    batched_levels = [[] for _ in texts]
    for level in parse_phrases([text.encode() for text in texts]):
        for index, phrase_hashes in zip(
            level.texts, np.split(level.names, level.firsts[1:])
        ):
            batched_levels[index].append(phrase_hashes.tolist())
    assert batched_levels == [parse_levels(text) for text in texts]


def test_interior_phrases_are_shift_invariant(spark):
    passage = prose("passage", 800)
    prefixes = ["", "x", prose(1, 7), prose(2, 300)]
    texts = [f"{prefix}{passage}{prose(prefix)}" for prefix in prefixes]
    interior_phrases = [set() for _ in texts]
    for doc_id, level, start, end, phrase_hash in build_phrase_table(
        make_numbered_documents(spark, texts), 1
    ).collect():
        shift = len(prefixes[doc_id])
        margin = 8 * 3**level
        if margin <= start - shift and end - shift <= len(passage) - margin:
            interior_phrases[doc_id].add(
                (level, start - shift, end - shift, phrase_hash)
            )
    assert (
        interior_phrases[1:] == interior_phrases[:-1]
        and max(interior_phrases[0])[0] >= 4
    )


def test_similarity_approximates_text_overlap(spark):
    words = prose("text", 1_000).split()
    variants = [
        " ".join(prose(n, 1_000 - n).split() + words[:n]) for n in (0, 500, 900, 1_000)
    ]
    pairs = [
        *((" ".join(words), variant) for variant in variants),
        (None, ""),
        ("a", "b"),
        ("a", ""),
    ]
    pairs_df = table(
        spark,
        "n int, text string, other string",
        [(n, *p) for n, p in enumerate(pairs)],
    )
    similarities = [
        value
        for _, value in collect_sorted(
            compare_texts(pairs_df, {"x": "other"}), "n", "near_x"
        )
    ]
    assert similarities[:3] == pytest.approx([0, 1 / 3, 9 / 11], abs=0.17)
    assert similarities[3:] == [1, 1, 0, 0]


def test_fingerprints_match_only_for_identical_texts_of_any_length(spark, capsys):
    input_df = make_edge_case_documents(spark)
    long_texts_df = make_numbered_documents(
        spark, [LONG_TEXT[:-1] + "!", "a" * 999, "a" * 1_000, "ab" * 5_000]
    )
    result_df = with_fingerprint(
        input_df.unionByName(long_texts_df, allowMissingColumns=True)
    )
    assert result_df.columns == input_df.columns and "Exchange" not in explain_plan(
        result_df, capsys
    )
    pairs = collect_sorted(result_df, "md5(coalesce(text, ''))", "fingerprint")
    assert len(pairs) == 16
    assert (
        len(set(pairs))
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert (
        with_fingerprint(input_df.limit(0)).isEmpty()
        and build_phrase_table(input_df.limit(0)).isEmpty()
    )
