"""Pretrained tokenizers loaded from Hugging Face `tokenizers` `.json` files or SentencePiece `.model` files.

Texts are encoded without truncation, padding, or adding BOS, EOS or other special tokens. Special token strings within
a text follow each library's default handling.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from stridelake.errors import MissingInputError
from stridelake.llm import arrays

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
_CACHED_WORDS = 1_500_000
_TEXTS_PER_CALL = 4096

# The last two UTF-8 bytes of every multi-byte whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# The concatenated token ids of all texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def _flatten(id_lists: list[list[int]]) -> Encoded:
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), np.uint32, lengths.sum()),
        lengths,
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and line feeds that follow a non-whitespace character."""
    offsets = (
        np.flatnonzero(((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20))
        + 1
    )
    return offsets[
        ~np.isin(
            data[offsets - 2].astype(np.uint16) << 8 | data[offsets - 1],
            _UNICODE_SPACE_SUFFIXES,
            kind="table",
        )
    ]


class JsonTokenizer:
    """Wrapper around a Hugging Face tokenizer.

    A byte-level pre-tokenizer never merges a word with its trailing whitespace, so the segments between word ends are
    encoded independently. In that case, each distinct word is encoded once and its token ids are cached.
    """

    def __init__(self, content: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.n_ids = max(self._library.get_vocab().values()) + 1
        self.splittable = self._splits_at_word_ends(json.loads(content))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    @staticmethod
    def _splits_at_word_ends(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens_splittable = all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        return (
            uses_byte_level_regex
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and added_tokens_splittable
        )

    def _ask_library(self, texts: pa.Array) -> Encoded:
        id_lists = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            id_lists += [
                encoding.ids
                for encoding in self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return _flatten(id_lists)

    def _ids_of_words(self, distinct: pa.Array) -> pa.Array:
        if len(self._words) > _CACHED_WORDS:
            retained_indices = np.sort(
                np.argsort(self._uses, kind="stable")[-_CACHED_WORDS // 2 :]
            )
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices]
        input_indices = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        self._uses[cache_hits] += 1
        cache_indices = np.full(len(distinct), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = arrays.list_array(*self._ask_library(new_words))
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Encoded:
        """Return the token ids and counts that the underlying tokenizer produces for each full text."""
        if not self.splittable:
            return self._ask_library(arrays.to_contiguous_array(texts))
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[_find_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, distinct = arrays.factorize(arrays.binary_array(data, boundaries))
        ids_per_word = self._ids_of_words(distinct).take(codes)
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return ids_per_word.values.to_numpy(), np.diff(token_offsets).astype(np.int64)

    def stable_boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Find the stable boundaries at word ends. See `SentencePieceTokenizer.stable_boundaries`."""
        starts = np.array(
            self._library.encode(text, add_special_tokens=False).offsets, np.int64
        ).reshape(-1, 2)[:, 0]
        data = np.frombuffer(text.encode(), np.uint8)
        word_ends = arrays.lengths_to_offsets(data & 0xC0 != 0x80)[
            _find_word_ends(data)
        ]
        tokens_before = np.flatnonzero(
            np.isin(starts, word_ends) & arrays.mark_run_starts(starts)
        )
        return len(starts), starts[tokens_before], tokens_before


def _character_pairs(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return code_points[:-1] << 32 | code_points[1:]


class SentencePieceTokenizer:
    """Wrapper around a SentencePiece model."""

    def __init__(self, content: bytes):
        self._library = model = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        self.n_ids = model.get_piece_size()
        pieces = {
            token_id: model.id_to_piece(token_id) for token_id in range(self.n_ids)
        }
        byte_tokens = {
            token_id: int(piece[1:-1], 16)
            for token_id, piece in pieces.items()
            if model.is_byte(token_id)
        }
        # When an out-of-vocabulary character falls back to bytes, only the leading byte counts as a character.
        widths = {token_id: len(piece) for token_id, piece in pieces.items()}
        widths.update(
            {
                token_id: int(byte & 0xC0 != 0x80)
                for token_id, byte in byte_tokens.items()
            }
        )
        self._widths = np.array(list(widths.values()))
        text_pieces = [
            piece for token_id, piece in pieces.items() if token_id not in byte_tokens
        ]
        self._joinable = np.unique(
            np.concatenate([_character_pairs(piece) for piece in text_pieces])
        )
        self.splittable = bool(byte_tokens) and self._keeps(" \ufb01  a\n")

    def _keeps(self, text: str) -> bool:
        """Check that normalisation leaves the text unchanged, apart from escaping spaces and adding a prefix space."""
        return self._library.normalize(text) == f" {text}".replace(" ", _SPACE_MARK)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Encoded:
        """Return the token ids and counts that the underlying tokenizer produces for each full text."""
        return _flatten([self._library.encode(text) for text in texts.to_pylist()])

    def stable_boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the token count, the character offsets of stable boundaries, and the token count before each boundary.

        A boundary is stable if the tokens on each side are independent of the text on the other. This is guaranteed
        when no vocabulary piece contains the character pair around the boundary, since no token can then span it.
        """
        widths = self._widths[np.array(self._library.encode(text), np.int64)]
        starts = arrays.lengths_to_offsets(widths) - 1
        offsets_valid = starts[-1] == len(text) and self._keeps(text)
        tokens_before = np.flatnonzero((starts[:-1] > 0) & (widths > 0) & offsets_valid)
        boundary_pairs = _character_pairs(text.replace(" ", _SPACE_MARK))[
            starts[tokens_before] - 1
        ]
        tokens_before = tokens_before[
            self._joinable.take(
                np.searchsorted(self._joinable, boundary_pairs), mode="clip"
            )
            != boundary_pairs
        ]
        return len(widths), starts[tokens_before], tokens_before


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents (a few megabytes), serialized with tasks so executors need no access to the file path."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read `name`, either an absolute path or relative to `folder` (default: the `TOKENIZER_DIR` env variable)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"a tokenizer file ends in .json or .model: {path}")
        if not path.is_file():
            raise MissingInputError(f"tokenizer not found: {path}")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> JsonTokenizer | SentencePieceTokenizer:
        """Load the tokenizer, cached per worker process for reuse across tasks."""
        return _load_tokenizer(self)


@functools.lru_cache(maxsize=2)
def _load_tokenizer(file: TokenizerFile) -> JsonTokenizer | SentencePieceTokenizer:
    return (
        JsonTokenizer(file.content)
        if file.suffix == ".json"
        else SentencePieceTokenizer(file.content)
    )
