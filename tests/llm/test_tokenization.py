from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringledger.llm import tasks, tokenization
from ringledger.llm.tokenization import (
    ByteLevelEncoder,
    Encoder,
    Vocabulary,
    build_encoder,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
    tokenizer_path,
)

TOKENIZER_JSON = Path(tokenizer_path()).read_text(encoding="utf-8")
FRAGMENTS = (*" \n\r\t\u00a0\u2028\x1c'.!éя×7a", "  ", "'s", "<|endoftext|>")
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=4,
)


def _assert_matches_reference_tokenizer(encoder: Encoder, texts) -> None:
    texts = pa.array(texts, pa.string())
    reference = Encoder(plain_tokenizer())
    assert all(map(np.array_equal, encoder.encode(texts), reference.encode(texts)))
    assert all(map(np.array_equal, encoder.spans(texts), reference.spans(texts)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY)
def test_word_splitting_preserves_ids_and_spans(texts):
    _assert_matches_reference_tokenizer(build_encoder(TOKENIZER_JSON), texts)


def test_low_code_points_before_word_boundary_match_reference():
    _assert_matches_reference_tokenizer(
        build_encoder(TOKENIZER_JSON),
        [f"a{chr(code)}.{chr(code)}  b" for code in range(0x900)],
    )


def test_full_word_cache_preserves_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 10)
    encoder = ByteLevelEncoder(plain_tokenizer())
    for texts in (
        [generate_text(1, 50)],
        [generate_text(2, 5000)],
        EDGE_CASE_TEXTS,
        [generate_text(2, 5000)],
    ):
        _assert_matches_reference_tokenizer(encoder, texts)


def test_other_tokenizer_types_fall_back_to_base_encoder():
    assert (
        type(
            build_encoder(
                Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
            )
        )
        is Encoder
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    ids, _ = build_encoder(TOKENIZER_JSON, True).encode(pa.array(["<|endoftext|>"]))
    assert (
        reference_token_ids("<|endoftext|>") == [50256]
        and 50256 not in ids
        and len(ids) > 1
    )


def test_missing_vocabulary_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Vocabulary(spark)


def test_slices_cover_each_text_once_without_splitting_it():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dd"])
    batches = [texts[row_slice].to_pylist() for row_slice in tasks.slices(texts, 4)]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()
