"""Encode batches of text as token ids using a ``tokenizers`` file. Runs on the executors."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viatica.llm.words import split_words
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_BYTES = 4

# Preprocessing steps of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters plus trailing punctuation. The steps above only lowercase such a word and split off the punctuation.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?)\"#$%&*]*)$"
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points starting at U+0100.
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_WORD_LENGTH = 64


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode`` without added special tokens, truncation or padding.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached. This is
    several times faster and produces the same ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._treats_words_alone = (
            _get_preprocessing_steps(self._tokenizer) == _WORD_STEPS
        )
        self._letters: dict[str, bytes] = {}
        self._others: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the token ids of each text, serialized with ``ids_to_bytes``."""
        if not self._treats_words_alone:
            return map(self._encode_text, texts.to_pylist())
        words, offsets = split_words(texts)
        matches = pc.extract_regex(words.dictionary, _PLAIN_WORD_PATTERN)
        letters = pc.utf8_lower(pc.struct_field(matches, "letters").fill_null(""))
        remainders = pc.coalesce(pc.struct_field(matches, "marks"), words.dictionary)
        separator = pa.scalar(b"", pa.large_binary())
        ids_by_word = pc.binary_join_element_wise(
            _encode_with_cache(letters, self._encode_letters, self._letters),
            _encode_with_cache(remainders, self._encode_text, self._others),
            separator,
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, ids_by_word.take(words.indices)
        )
        return (ids.as_py() for ids in pc.binary_join(ids_by_text, separator))

    def _encode_text(self, text: str) -> bytes:
        return ids_to_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_letters(self, letters: str) -> bytes:
        byte_chars = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return ids_to_bytes([token.id for token in self._model.tokenize(byte_chars)])


def _get_preprocessing_steps(tokenizer: Tokenizer) -> list[dict] | None:
    """Return the tokenizer's normalizer and pre-tokenizer steps.

    Returns None if either stage is missing, or if an added token could split a plain word or span two words.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not all(
        token.startswith("<") and len(token.split()) == 1 for token in added_tokens
    ):
        return None
    stages = {
        "normalizers": tokenizer.normalizer,
        "pretokenizers": tokenizer.pre_tokenizer,
    }
    if None in stages.values():
        return None
    return [
        step
        for name, stage in stages.items()
        for step in json.loads(stage.__getstate__()).get(name, [])
    ]


def _encode_with_cache(
    words: pa.Array, encode: Callable[[str], bytes], cache: dict[str, bytes]
) -> pa.Array:
    if len(cache) > _MAX_CACHE_ENTRIES:
        cache.clear()
    words = words.dictionary_encode()
    encoded = []
    for word in words.dictionary.to_numpy(zero_copy_only=False):
        ids = cache.get(word)
        if ids is None:
            ids = encode(word)
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = ids
        encoded.append(ids)
    return pa.array(encoded, pa.large_binary()).take(words.indices)
