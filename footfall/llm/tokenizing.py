"""Encode text into token ids with the ``tokenizers`` and ``sentencepiece`` libraries.

No BOS, EOS or other special tokens are added, and nothing is truncated or padded. Special token
strings inside a text follow the library's default behaviour.
"""

import functools
import hashlib
import itertools
import json
import os
import string
from array import array
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from footfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 1 << 21

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 2_000

_BLANKS = b" \n"
_PUNCTUATION = b".,;:!?"
# The possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file's contents, serialised with tasks so executors do not need the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a ``.json`` or ``.model`` file from ``folder``, by default ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file contents and library version, which together determine the ids."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    @property
    def id_limit(self) -> int:
        """The maximum token id plus one."""
        return _get_encoder(self).id_limit

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets, appending ``end_id`` to each text if given."""
        ids, offsets = _get_encoder(self).encode(texts.fill_null(""))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.id_limit = self._model.vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(self._model.encode(texts.to_pylist(), num_threads=1))


class _FullTextEncoder:
    def __init__(self, content: bytes):
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    @property
    def id_limit(self) -> int:
        return max(self._model.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(self._id_lists(texts.to_pylist()))

    def _id_lists(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _CachedWordEncoder(_FullTextEncoder):
    """Byte-level BPE encoder that caches the token ids of each distinct word.

    The byte-level pre-tokenizer regex always splits before the last space or newline preceding a
    non-whitespace character, and between a letter and a punctuation mark. Merges never cross these
    boundaries, so splitting the text there produces the same ids. Whitespace before an added token
    is not a safe split point, since the library extracts added tokens first.
    """

    def __init__(self, content: bytes, added_tokens: list[bytes]):
        super().__init__(content)
        self._known: dict[bytes, bytes] = {}
        self._blank = _build_byte_mask(_BLANKS)
        self._stop = _build_byte_mask(_PUNCTUATION)
        self._letter = _build_byte_mask(string.ascii_letters.encode())
        self._unsafe = _build_byte_mask(
            _WHITESPACE_LEAD_BYTES + b"".join(token[:1] for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._word_bounds(data.tobytes(), text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed, packed_offsets = flatten_bytes(self._packed_ids(distinct_words))
        word_indices = words.indices.to_numpy()
        id_offsets = packed_offsets // ID_TYPE.itemsize
        counts = np.diff(id_offsets)[word_indices]
        ids = packed.view(ID_TYPE)[concat_ranges(id_offsets[word_indices], counts)]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _word_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        is_blank, is_unsafe, is_letter, is_punctuation = (
            np.frombuffer(data.translate(table), bool)
            for table in (self._blank, self._unsafe, self._letter, self._stop)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_blank[:-1] & ~is_unsafe[1:]
        is_boundary[text_offsets - 1] = (
            False  # The lookahead must not cross into the next text.
        )
        is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                indices, self._id_lists([words[i].decode() for i in indices])
            ):
                packed[index] = array("I", ids).tobytes()
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[index]] = packed[index]
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since words first seen late tend to be the rarest.
            while len(self._known) > 0.9 * _WORD_CACHE_SIZE:
                self._known.popitem()
        return pa.array(packed, pa.large_binary())


@functools.lru_cache(maxsize=1)
def _get_encoder(tokenizer: Tokenizer) -> _SentencePieceEncoder | _FullTextEncoder:
    if tokenizer.library == "sentencepiece":
        return _SentencePieceEncoder(tokenizer.content)
    config = json.loads(tokenizer.content)
    if not _splits_into_words(config):
        return _FullTextEncoder(tokenizer.content)
    added_tokens = [
        token["content"].encode() for token in config.get("added_tokens", [])
    ]
    return _CachedWordEncoder(tokenizer.content, added_tokens)


def _splits_into_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(_BLANKS + _PUNCTUATION)
            for token in config.get("added_tokens", [])
        )
    )


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


def _flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets([len(ids) for ids in id_lists])
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE, offsets[-1]),
        offsets,
    )
