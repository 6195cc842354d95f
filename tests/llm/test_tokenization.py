"""Test encoding and decoding against the SentencePiece library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haulcast.llm import jobs
from haulcast.llm.corpus import read_documents
from haulcast.llm.piece_codec import PieceCodec
from haulcast.llm.piece_model import NORMAL, PieceModel
from haulcast.llm.tokenization import DEFAULT_MODEL, Tokenizer
from tests.llm.corpora import create_empty_documents_df, create_edge_case_documents_df
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aet .\n\t▁=-é😀漢\x00",
    " " * 15,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
    "=" * 9,
]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def codec(content):
    return PieceCodec(PieceModel.parse(content))


@settings(max_examples=1_000, deadline=None)
@given(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
)
def test_encode_matches_sentencepiece(codec, library, text):
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encode_matches_sentencepiece_on_repeated_characters(codec, library):
    texts = [
        char * n + suffix
        for char in " a=-"
        for n in [*range(70), 5_000]
        for suffix in ("", "the")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 265)
        | st.sampled_from([1, 2, 35, 28_705])
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(-4, 0)),
    st.text("abc", min_size=1, max_size=40),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary(scores, word):
    scores = {"a": 0, "b": 0, "ab": -1, **scores}
    codec = PieceCodec(
        PieceModel(tuple(scores), tuple(scores.values()), (NORMAL,) * len(scores))
    )
    assert codec.backtrack(word) == codec.merge(word)


def test_rejects_non_bpe_model(content):
    unigram_model = content.replace(b"tok_v0\x18\x02", b"tok_v0\x18\x01")
    with pytest.raises(ValueError, match="BPE"):
        PieceModel.parse(unigram_model)


def test_sample_corpus_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, small_dir), "doc_id", "text")
    )
    assert collect_sorted_rows(jobs.token_digests(spark, small_dir)) == [
        (
            doc_id,
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for doc_id, ids in zip(doc_ids, library.encode(list(texts)))
    ]


def test_handles_edge_case_rows(spark, library):
    tokenizer = Tokenizer(spark)
    edge_case_df = create_edge_case_documents_df(spark)
    decoded_df = tokenizer.decode(tokenizer.encode(edge_case_df))
    assert decoded_df.columns == [*edge_case_df.columns, "token_ids", "decoded"]
    assert collect_sorted_rows(
        tokenizer.round_trip(edge_case_df)
    ) == collect_sorted_rows(decoded_df)
    for row in decoded_df.collect():
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert (
        tokenizer.decode(tokenizer.encode(create_empty_documents_df(spark))).collect()
        == []
    )
    assert (
        tokenizer.decode(spark.sql("SELECT NULL::array<int> AS token_ids"))
        .first()
        .decoded
        == ""
    )
