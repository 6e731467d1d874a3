"""Tests for per-word tokenization and token files against full-text tokenization."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from bandfunnel.llm import queries, tokens
from bandfunnel.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from bandfunnel.llm.tokens import Encoder, get_tokenizer_path
from tests.llm import corpora

TEXT_FRAGMENTS = [
    *"aZ9.,'s \t\n\r\x0b\x1c\x00\x85\xa0é́Σ   　日😀",
    "<|endoftext|>",
    "  ",
    "'ll",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 10_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    word_encoder = Encoder(get_tokenizer_path(name), 7)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        encoded = word_encoder.encode(pa.array(texts))
        actual = [ids.tolist() for ids in np.split(encoded.ids, encoded.borders[1:-1])]
        assert actual == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]

    assert_encodings_match()


def test_rejects_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(f"{tmp_path}/stripping.json")
    with pytest.raises(ValueError, match="word by word"):
        Encoder(f"{tmp_path}/stripping.json", 0)


def test_token_files_contain_all_documents_sorted_by_id(result_of, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encoded = [
        (doc_id, [*tokenizer.encode(text).ids, 0])
        for doc_id, text in corpora.read_document_texts(corpus)
    ]
    rows = sorted(
        result_of(queries.token_file_contents, corpus), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, len(ids), crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    )
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(0, pa.uint16()), (70_000, pa.uint32())]
)
def test_sequences_support_zero_copy_random_access_across_files(
    spark, tmp_path, end_id, id_type
):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    output_dir = tmp_path / "token files"
    texts = [
        corpora.prose(seed, word_count)
        for seed, word_count in enumerate([5, 3000, 0, 700, 40] * 3)
    ]
    write_token_files(
        corpora.create_documents_df(spark, texts),
        str(output_dir),
        tokenizer_path,
        end_id,
        8,
        block_bytes=30_000,
    )
    expected_ids = Encoder(tokenizer_path, end_id).encode(pa.array(texts)).ids

    files = sorted(output_dir.glob("*.arrows"))
    assert len(files) > 1 and pa.ipc.open_stream(files[0]).schema.field(
        "input_ids"
    ).type == pa.list_(id_type, 8)
    assert (
        b"".join(
            row.token_ids
            for row in sorted(read_token_files(spark, str(output_dir)).collect())
        )
        == expected_ids.tobytes()
    )
    sequences = TokenSequences(str(output_dir))
    assert np.array_equal(
        np.concatenate([ids[np.array(mask)] for ids, mask in sequences]), expected_ids
    )

    allocated_before = pa.total_allocated_bytes()
    samples = [sequences[i] for i in (300, 0, -1)]
    assert pa.total_allocated_bytes() <= allocated_before and [
        len(ids) for ids, _ in samples
    ] == [8, 8, 8]
    with pytest.raises(FileExistsError):
        write_token_files(
            corpora.create_documents_df(spark, texts),
            str(output_dir),
            tokenizer_path,
            end_id,
        )
