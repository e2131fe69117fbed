import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from nudgeworks.errors import MissingModelError
from nudgeworks.llm.token_counts import (
    DEFAULT_MODEL,
    ENCODED,
    VITERBI,
    TokenCounter,
    count_tokens,
)
from tests.llm.support import (
    make_df,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)

# Protobuf fields that enable unigram decoding and byte fallback when appended to a model file.
UNIGRAM_SPEC = b"\x12\x02\x18\x01"
BYTE_FALLBACK_SPEC = b"\x12\x03\x98\x02\x01"
ORDINARY, UNKNOWN, BYTE = 1, 2, 6


def make_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Build a serialized SentencePiece unigram model from piece scores."""
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, ORDINARY) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    model_proto = b""
    for piece, score, piece_type in pieces:
        piece_bytes = piece.encode()
        entry = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        model_proto += b"\x0a%c%b" % (len(entry), entry)
    return model_proto + UNIGRAM_SPEC + BYTE_FALLBACK_SPEC * byte_fallback


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    model = make_unigram_model(
        {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1, "b": -9}, False
    )
    assert SentencePieceProcessor(model_proto=model).encode("abc", out_type=str) == [
        "▁",
        "a",
        "bc",
    ]
    assert TokenCounter(model)(pa.array(["abc"]))[0].tolist() == [3]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.lists(st.text("aab é😀\n", max_size=20), min_size=1, max_size=8),
    st.booleans(),
)
def test_counts_match_tokenizer_with_tied_scores_and_unknown_characters(
    scores, texts, byte_fallback
):
    within_word_scores = {"▁": -1} | {
        k: v for k, v in scores.items() if "▁" not in k.lstrip("▁")
    }
    for model in (
        make_unigram_model(scores, byte_fallback),
        make_unigram_model(within_word_scores, byte_fallback),
    ):
        expected = map(
            len, map(SentencePieceProcessor(model_proto=model).encode, texts)
        )
        assert TokenCounter(model)(pa.array(texts))[0].tolist() == list(expected)


def test_edge_case_counts_match_pretrained_tokenizer(spark):
    model = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "  two   spaces ",
        "<s> <0x41> <unk>",
        "a\n\tb\0",
        "日本語 😀 𝔘 ▁x",
        "x",
    ]
    texts += [
        "x",
        random_text(rng, 30_000),
        "ab" * 50_000,
        *(random_text(rng, 20) for _ in range(50)),
    ]
    rows = [(None if i == 3 else i // 2, text) for i, text in enumerate(texts)]
    docs = with_conflicting_columns(make_df(spark, rows), "n_tokens")
    result = count_tokens(docs, counts=[VITERBI, ENCODED]).collect()
    counts, texts = [row.n_tokens for row in result], [text or "" for text in texts]
    bpe_tokenizer = SentencePieceProcessor(model_proto=model)
    unigram_tokenizer = SentencePieceProcessor(model_proto=model + UNIGRAM_SPEC)
    assert [row.n_encoded for row in result] == list(
        map(len, bpe_tokenizer.encode(texts))
    )
    # SentencePiece sums scores in float32, which loses precision on this model's scores of -1e9.
    assert counts[:9] == [len(unigram_tokenizer.encode(text)) for text in texts[:9]]
    assert sum(counts) == pytest.approx(
        sum(map(len, unigram_tokenizer.encode(texts))), rel=1e-3
    )
    pieces = [
        (unigram_tokenizer.id_to_piece(i), unigram_tokenizer.get_score(i))
        for i in range(len(unigram_tokenizer))
    ]
    float64_tokenizer = Unigram(pieces, unk_id=0, byte_fallback=True)
    assert counts[5:] == [
        len(float64_tokenizer.tokenize(unigram_tokenizer.normalize(text)))
        for text in texts[5:]
    ]
    assert all(map(has_clashing_columns, result))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT string(x'61ff62') AS text UNION ALL SELECT 'a�b'")
    assert count_tokens(docs).select("n_tokens").distinct().count() == 1


def test_missing_model_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingModelError, match="absent.model"):
        count_tokens(make_df(spark, []), str(tmp_path / "absent.model"))
