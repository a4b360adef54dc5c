import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftset.llm import packing_plan, queries, tokens
from driftset.llm.packing import assemble_sequences, pack_pieces
from driftset.llm.tokens import (
    CachingEncoder,
    default_tokenizer_path,
    tokenize_documents,
)
from driftset.runtime import configured
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, read_rows
from tests.support import table

EDGE_CASE_FRAGMENTS = [
    *"aZéßİΣдñ5'.,!? \n\t\x1c\x85\xa0́東",
    "'s",
    "'LL",
    "<|endoftext|>",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def token_ids_to_bytes(token_ids) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def sequence_token_counts(pieces, window: int) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous from 0 and fit."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    totals = []
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        *starts, total = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total <= window
        totals.append(total)
    return totals


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    tokenizer_json = (
        default_tokenizer_path().with_name(name).read_text(encoding="utf-8")
    )
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(0)
    alphabets = [EDGE_CASE_FRAGMENTS, [*map(chr, range(0x600)), *" ." * 100]]
    for text in (
        "".join(rng.choices(rng.choice(alphabets), k=12)) for _ in range(5_000)
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == token_ids_to_bytes(expected), text


def test_integer_partitions_enumerates_all_combinations_up_to_max_parts():
    expected = {
        parts[::-1]
        for parts in combinations_with_replacement(range(13), 3)
        if sum(parts) == 12
    }
    assert sorted(packing_plan.integer_partitions(12, 3, 12)) == sorted(expected)


def test_nnls_solution_satisfies_kkt_conditions():
    combinations = np.array(list(packing_plan.integer_partitions(40, 3, 40)))
    demand = np.random.default_rng(0).integers(0, 500, 41) * 1.0
    weights = np.arange(41) / 40
    repeats = packing_plan.non_negative_least_squares(combinations, demand, weights)
    weighted_counts = (
        np.array([np.bincount(parts, minlength=41) for parts in combinations]).T
        * weights[:, None]
    )
    gradient = weighted_counts.T @ (weighted_counts @ repeats - weights * demand)
    assert repeats.min() >= 0 and gradient.min() > -1e-5
    assert gradient[repeats > 0] == pytest.approx(0, abs=1e-5)


def test_nnls_plan_uses_fewer_sequences_than_greedy_packing():
    histogram = {6: 1_000_000, 5: 2_000_000}
    assert packing_plan.plan_layouts(histogram, 16) == [({6: 1, 5: 2}, 1_000_000)]
    greedy_layouts = packing_plan.build_greedy_layouts(
        packing_plan.RemainingPieces(histogram), 16
    )
    assert sum(layout.repeats for layout in greedy_layouts) > 1_150_000


def test_plan_packs_frequent_complementary_lengths_efficiently_among_rare_lengths():
    histogram = Counter(range(1, 65)) + Counter({24: 100_000, 20: 200_000})
    num_sequences = sum(
        layout.repeats for layout in packing_plan.plan_layouts(histogram, 64)
    )
    assert sum(histogram.elements()) > 0.999 * 64 * num_sequences


@given(st.sampled_from([1, 7, 64, 1031]), st.data())
@settings(deadline=None, max_examples=40)
def test_plan_assigns_every_piece_exactly_once(window, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**10))
    )
    assigned_counts = Counter()
    for pieces, repeats in packing_plan.plan_layouts(histogram, window):
        assert sum(pieces.elements()) <= window and repeats > 0
        assigned_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert assigned_counts == histogram


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, ids_of):
    pieces = sorted(queries.packed_pieces(spark, str(data_dir / "sf0.01")).collect())
    expected = []
    for row in read_rows(data_dir / "sf0.01", "documents"):
        token_ids = ids_of(row["text"])
        for start in range(0, len(token_ids), 4096):
            piece_tokens = token_ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    start,
                    len(piece_tokens),
                    zlib.crc32(token_ids_to_bytes(piece_tokens)),
                    len(token_ids),
                )
            )
    assert [piece[:5] for piece in pieces] == sorted(expected)
    assert np.mean(sequence_token_counts(pieces, 4096)) > 0.99 * 4096


def test_edge_case_documents_round_trip_through_packed_sequences(spark, ids_of):
    packed_df = pack_pieces(
        tokenize_documents(make_edge_case_documents(spark), window=256), window=256
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df, window=256, pad_id=9).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == (
            sequence.tokens if sequence.tokens.bit_count() == 1 else 256
        )
        assert set(token_ids[sequence.tokens :]) <= {9}
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, tuple(token_ids[offset : offset + length])] += 1
    assert actual == Counter(
        (doc_id, start, tuple(token_ids[start : start + 256]))
        for doc_id, token_ids in ((row[0], ids_of(row[1])) for row in EDGE_CASE_ROWS)
        for start in range(0, len(token_ids), 256)
    )


def test_packing_skewed_lengths_is_independent_of_partition_count(spark):
    length_expr = "if(id % 3 = 0, 20, 1 + id % 64) as length"
    pieces_df = spark.range(9_000).selectExpr(
        "id as doc_id", "0 as start", length_expr, "'x' as offset"
    )
    packed_rows = sorted(pack_pieces(pieces_df, window=64).collect())
    assert (
        len(packed_rows) == 9_000
        and np.mean(sequence_token_counts(packed_rows, 64)) > 0.97 * 64
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            sorted(pack_pieces(pieces_df.repartition(3), window=64).collect())
            == packed_rows
        )


def test_pack_pieces_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(
            tokenize_documents(make_edge_case_documents(spark).limit(0))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            table(spark, "doc_id int, start int, length int", [(1, 0, 9)]), window=8
        )
