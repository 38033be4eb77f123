import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_test_df,
    edge_case_rows,
    random_text,
    sample_data_dir,
)
from zonewise.llm.corpus import read_table
from zonewise.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    add_copy_numbers,
    pack_documents,
    get_tokenizer_path,
)
from zonewise.llm.queries import packed_pieces
from zonewise.llm.tokenizing import BatchTokenizer

FRAGMENTS = st.sampled_from(
    [*"a1.' \n\t\x1f\x85\xa0 　éßà😀", " ", "'s", " the", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    actual = [
        token_ids.tolist()
        for token_ids in batch_tokenizer.encode(
            pa.array([text.encode() for text in texts])
        )
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_each_placement_minimizes_sum_of_squares():
    sizes = random.Random(0).choices(range(1, 21), k=400)
    fill_levels = []
    for size in sizes:
        candidates = []
        for i, level in enumerate([*fill_levels, 0]):
            if level + size <= 20:
                new_levels = [*fill_levels[:i], level + size, *fill_levels[i + 1 :]]
                candidates.append(
                    (
                        sum(
                            n**2
                            for fill_level, n in Counter(new_levels).items()
                            if fill_level < 20
                        ),
                        -level,
                        new_levels,
                    )
                )
        fill_levels = min(candidates)[2]
    sequences = SumOfSquaresPacker(20).pack(
        (Piece(0, size, 0, np.zeros(size)) for size in sizes), top_up=False
    )
    assert sorted(
        sum(len(piece.ids) for piece in sequence) for sequence in sequences
    ) == sorted(fill_levels)


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = edge_case_rows() + [(100 + i, random_text(i, 3 * i)) for i in range(200)]
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        expected.update(
            (doc_id, len(token_ids), *indexed_token)
            for indexed_token in enumerate(token_ids)
        )

    pieces = pack_documents(create_test_df(spark, rows), get_tokenizer_path()).collect()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(token_ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(sequence_lengths.values()) == 1024
    assert sum(length < 1024 for length in sequence_lengths.values()) <= 3


@pytest.mark.parametrize("most_open", [1, 4096])
def test_documents_over_half_sequence_length_leave_no_padding_at_open_sequence_limit(
    most_open,
):
    sizes = random.Random(0).choices(range(520, 701), k=20_000)
    tokens_consumed = [0]
    sequence_lengths = []

    def generate_documents():
        for doc_id, size in enumerate(sizes):
            tokens_consumed[0] += size
            yield Piece(doc_id, size, 0, np.zeros(size, np.uint32))

    for sequence in SumOfSquaresPacker(1024, most_open).pack(
        generate_documents(), top_up=True
    ):
        sequence_lengths.append(sum(len(piece.ids) for piece in sequence))
        assert tokens_consumed[0] <= 1024 * (len(sequence_lengths) + most_open)
    assert set(sequence_lengths[:-1]) == {1024} and sum(sequence_lengths) == sum(sizes)


def test_copies_have_unique_keys_and_rarely_share_a_sequence(spark):
    rows = [(doc_id, random_text(doc_id, 40)) for doc_id in range(2000)] * 2 + [
        (None, None)
    ] * 3
    pieces = pack_documents(
        add_copy_numbers(create_test_df(spark, rows)), get_tokenizer_path(), copy="copy"
    ).collect()
    assert len({piece[:3] for piece in pieces}) == len(pieces)
    assert Counter(piece.copy for piece in pieces if piece.start == 0) == {
        0: 2001,
        1: 2001,
        2: 1,
    }
    first_piece_placements = [
        (piece.doc_id, piece.sequence_id) for piece in pieces if piece.start == 0
    ]
    assert len(set(first_piece_placements)) > 0.99 * len(first_piece_placements)
    assert (
        pack_documents(
            add_copy_numbers(create_test_df(spark, [])),
            get_tokenizer_path(),
            copy="copy",
        ).collect()
        == []
    )


def test_packed_pieces_reports_checksum_for_every_piece(spark):
    reference_tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    documents = read_table(spark, sample_data_dir("sf0.001"), "documents").collect()
    remaining_tokens = {
        row.doc_id: [
            *reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            0,
        ]
        for row in documents
    }
    for piece in sorted(packed_pieces(spark, sample_data_dir("sf0.001")).collect()):
        token_ids = remaining_tokens[piece.doc_id]
        assert piece.start + len(token_ids) == piece.doc_tokens
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[: piece.length], "<u4").tobytes()
        )
        del token_ids[: piece.length]
    assert not any(remaining_tokens.values())
