"""Encode texts as token ids using a ``tokenizers`` file."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trug.llm.arrays import lengths_to_offsets, concat_ranges
from trug.llm.memo import BatchCache
from trug.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# A plain word is a run of these letters followed by a run of these punctuation characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?)"#$%&*'

# Word-by-word encoding of this text yields different ids if the tokenizer is sensitive to
# whitespace, case or attached punctuation.
_PROBE_TEXT = " It's  ONE\tof the\r\nFew, 12 34\x0bÉté\x0c... in a\n\nrow " + " ".join(
    f"Word{punct} UP{punct * 3}" for punct in _PUNCTUATION
)


class Encoder:
    """Encodes full texts without adding special tokens, truncating or padding.

    If the tokenizer ignores whitespace and case and splits punctuation from letters, each distinct
    word is encoded once and cached, which produces the same ids many times faster. Only the
    contents of the tokenizer file are sent to executors.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> Encoded:
        if self._works_by_word:
            return self._encode_by_word(texts)
        return _encode_and_concat(self._encode_each, texts)

    def _encode_by_word(self, texts: pa.Array) -> Encoded:
        words = TokenizedTexts.split(texts)
        parts = TokenizedTexts.split(_normalize_words(words.vocabulary))
        return _expand_word_encodings(
            words,
            _expand_word_encodings(
                parts, _encode_and_concat(self._remembered, parts.vocabulary)
            ),
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, skipping normalization and pre-tokenization for those with only a-z."""
        tokenize = self._tokenizer.model.tokenize
        fallback_words = [word for word in words if word.strip(ascii_lowercase)]
        encoded = dict(zip(fallback_words, self._encode_each(fallback_words)))
        return [
            (
                encoded[word]
                if word in encoded
                else array("I", [t.id for t in tokenize(word)]).tobytes()
            )
            for word in words
        ]

    @cached_property
    def _remembered(self) -> BatchCache:
        return BatchCache(self._encode_words)

    @cached_property
    def _works_by_word(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(f"{token} x{token}, {token.upper()}" for token in added_tokens),
            ]
        )
        return np.array_equal(
            self._encode_by_word(probe)[0],
            _encode_and_concat(self._encode_each, probe)[0],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation, in plain words only."""
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(letters), punctuation, pa.scalar(" ", words.type)
    )
    is_plain = pc.equal(
        pc.binary_length(normalized), pc.add(pc.binary_length(words), 1)
    )
    return pc.if_else(is_plain, normalized, words)


def _encode_and_concat(
    encode_batch: Callable[[list[str]], list[bytes]], texts: pa.Array
) -> Encoded:
    encoded = encode_batch(texts.to_numpy(zero_copy_only=False).tolist())
    ids = np.frombuffer(b"".join(encoded), np.uint32).astype(ID_TYPE, copy=False)
    return ids, np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize


def _expand_word_encodings(words: TokenizedTexts, vocab_encodings: Encoded) -> Encoded:
    ids, lengths = vocab_encodings
    tokens_per_word = lengths[words.codes]
    return ids[
        concat_ranges(lengths_to_offsets(lengths)[words.codes], tokens_per_word)
    ], words.totals(tokens_per_word)
