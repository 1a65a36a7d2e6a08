"""Compare token counts against two reference unigram tokenizers that materialize their tokens."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.errors import InvalidSettingError
from tsrisk.llm.queries import TOKENIZER_FILE, document_token_counts
from tsrisk.llm.token_counts import UnigramCounter, count_tokens

# Appending these bytes to a model file sets the trainer spec's model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def true_count(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(n), model.get_score(n))
        for n in range(model.get_piece_size())
    ]
    tokenizer = Unigram(pieces, model.unk_id(), byte_fallback=True)
    return lambda text: len(tokenizer.tokenize(model.normalize(text))) if text else 0


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.from_regex(r" {0,2}[abé]{1,3}| {1,2}", fullmatch=True),
        st.integers(-4, -1),
        min_size=1,
    ),
    st.lists(st.text("aabé😀 ", max_size=16), min_size=1, max_size=4),
    st.booleans(),
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    scores = {" ": -2} | scores
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Unigram(
        [*special_tokens, *((piece, float(score)) for piece, score in scores.items())],
        0,
        byte_fallback,
    )
    counts = UnigramCounter(scores, byte_fallback).count_texts(pa.array(texts))
    assert counts.tolist() == [len(tokenizer.tokenize(text)) for text in texts]


def test_counts_match_sentencepiece(model_path, small_data, tmp_path):
    # SentencePiece sums in float32, where this model's score for a single space would round away all other scores.
    patched_bytes = (
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    )
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(patched_bytes + UNIGRAM_TRAINER_SPEC)
    model = SentencePieceProcessor(model_file=str(model_path))
    texts = [row["text"] for row in read_parquet_rows(small_data, "benchmark")] + [
        "<s> is plain text",
        "日本語 😀\n\tTab",
    ]
    counts = UnigramCounter.from_sentencepiece(model_path).count_texts(pa.array(texts))
    assert counts.tolist() == [len(ids) for ids in model.encode(texts)]


def test_handles_edge_case_texts_and_empty_table(spark, model_path, true_count):
    counter = UnigramCounter.from_sentencepiece(model_path)
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "a   b ▁c  "] * 2]
        )
    )
    rows = count_tokens(docs_df, counter).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    assert [row.n_tokens for row in rows] == [true_count(row.text) for row in rows]
    assert_conflicting_columns_preserved(rows)
    assert count_tokens(make_docs_df(spark, []), counter).collect() == []


def test_rejects_pieces_that_span_word_boundaries():
    with pytest.raises(InvalidSettingError):
        UnigramCounter({"of the": -1.0}, byte_fallback=False)


def test_job_matches_reference_tokenizer(spark, medium_data, true_count):
    expected = sorted(
        (row["doc_id"], true_count(row["text"]))
        for row in read_parquet_rows(medium_data, "documents")
    )
    assert (
        collect_sorted_tuples(
            document_token_counts(spark, medium_data), "doc_id", "n_tokens"
        )
        == expected
    )
