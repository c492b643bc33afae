"""Tokenization of full texts with a public vocabulary, using the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ringledger.llm.tasks import to_utf8_buffer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODING_CHUNK_BYTES = 2 << 20

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 2048


def _build_char_lookup(size: int, predicate) -> np.ndarray:
    return np.array([predicate(chr(code_point)) for code_point in range(size)])


_IS_WHITESPACE = _build_char_lookup(256, lambda char: char in " \n")
_IS_PUNCTUATION = _build_char_lookup(256, lambda char: char in "!#$%&*,.:;?")
# These cover one- and two-byte UTF-8 characters. Longer ones map to code point 0, so no split is made after them.
_IS_LETTER = _build_char_lookup(0x800, str.isalpha)
_IS_VISIBLE = _build_char_lookup(
    0x800, lambda char: char.isprintable() and not char.isspace()
)


class Encoder:
    """Generic encoder that applies any tokenizer to each text. Null texts are treated as empty."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the boundary offsets between texts."""
        encodings = self.tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.cumsum([0, *map(len, encodings)])

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, in code points of the concatenated texts, and the token offsets between texts.

        If a multi-byte character is split across tokens, each of those tokens spans the whole character.
        """
        texts = texts.fill_null("").to_pylist()
        encodings = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        token_counts = [len(encoding) for encoding in encodings]
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        ).reshape(-1, 2)
        spans += np.repeat(np.cumsum([0, *map(len, texts)])[:-1], token_counts)[:, None]
        return spans[:, 0], spans[:, 1], np.cumsum([0, *token_counts])


class ByteLevelEncoder(Encoder):
    """Produces the same ids as :class:`Encoder`, but uses a cache to tokenize each distinct word only once.

    The byte-level pre-tokenizer regex never merges a visible character with following whitespace, or a
    letter with following punctuation. Texts are split at those points and each word is looked up in the cache.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        token_bytes = _get_token_bytes(tokenizer)
        self._bytes = np.array([len(token) for token in token_bytes], np.int32)
        self._characters = np.array(
            [sum(byte >> 6 != 2 for byte in token) for token in token_bytes], np.int32
        )
        self._widths = self._characters + [
            bool(token) and token[0] >> 6 == 2 for token in token_bytes
        ]
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @staticmethod
    def suits(definition: dict) -> bool:
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        model = definition["model"]
        return (
            (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not (
                pre_tokenizer.get("add_prefix_space")
                or definition.get("normalizer")
                or model.get("dropout")
            )
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and _build_byte_alphabet().keys() <= model["vocab"].keys()
            and all(
                re.fullmatch(r"[\w<|>/\[\]]+", token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in definition.get("added_tokens", ())
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffer(texts)
        if not len(data):
            return np.empty(0, np.uint32), offsets
        word_offsets = _find_safe_split_points(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = self.encode(texts)
        ends = np.cumsum(self._characters[ids], dtype=np.int64)
        return ends - self._widths[ids], ends, offsets

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing any cache misses.

        A full cache stops growing and never evicts, because the words seen first tend to be the most frequent.
        """
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        all_ids = pa.concat_arrays([self._ids, self._ask(new_words)])
        if len(self._words) < _REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
        return all_ids.take(cache_idx)

    def _ask(self, words: pa.Array) -> pa.Array:
        word_list, id_list = words.to_pylist(), []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = [word_list[start : start + _WORDS_PER_CALL]]
            id_list += self.tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(id_list, np.uint32)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), word_ends, side="right")
        return pa.LargeListArray.from_arrays(np.append(0, ends), ids)


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _get_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id."""
    alphabet = _build_byte_alphabet()
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            token.encode()
            if token_id in added_tokens
            else bytes(map(alphabet.__getitem__, token))
        )
    return token_bytes


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sorted byte positions that no token can span, including the text boundaries."""
    candidates = np.flatnonzero((_IS_WHITESPACE | _IS_PUNCTUATION)[data[2:]]) + 2
    prev_byte = data[candidates - 1].astype(np.int32)
    lead_byte = data[candidates - 2].astype(np.int32)
    prev_char = np.where(
        prev_byte < 0x80,
        prev_byte,
        np.where(lead_byte >> 5 == 6, (lead_byte & 0x1F) << 6 | prev_byte & 0x3F, 0),
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = (
        _IS_LETTER[prev_char]
        | _IS_VISIBLE[prev_char] & _IS_WHITESPACE[data[candidates]]
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


@lru_cache(maxsize=2)
def build_encoder(definition: str, specials_as_text: bool = False) -> Encoder:
    """Build an encoder from a tokenizer's JSON definition. Each Python worker caches it across tasks."""
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = specials_as_text
    return (
        ByteLevelEncoder if ByteLevelEncoder.suits(json.loads(definition)) else Encoder
    )(tokenizer)


class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need a local copy of the file.

    ``path`` defaults to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory. With
    ``specials_as_text``, special-token strings that appear in a text are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        specials_as_text: bool = False,
    ) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a tokenizer file, or set TOKENIZER_DIR to the folder with {DEFAULT_VOCABULARY}"
            )
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._specials_as_text = specials_as_text

    def encoder(self) -> Encoder:
        return build_encoder(self._definition.value, self._specials_as_text)
