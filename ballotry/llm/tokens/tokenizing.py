"""Encode texts as token ids with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ballotry.llm.common.arrays import binary_array, flat_bytes, lengths_to_offsets

# Printable ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.array(
    [
        0x20 < byte < 0x7F or (byte > 0xC2 and not 0xE1 <= byte <= 0xE3)
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PIECES_PER_CALL = 64


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for the tokenizer at ``path``.

    For a plain byte-level BPE, texts are split into words at boundaries that no token can span, and the ids of
    these pieces are cached, up to ``memory_bytes``. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, path: str, memory_bytes: int = 64 << 20):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._memory_bytes = memory_bytes
        config = json.loads(self._definition)
        self._by_pieces = _is_plain_byte_bpe(config)
        # Added tokens are extracted first, so whitespace before one is treated as trailing whitespace.
        self._begins_word = _IS_VISIBLE_LEAD_BYTE.copy()
        self._begins_word[
            [token["content"].encode()[0] for token in config["added_tokens"]]
        ] = False
        self.id_limit = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.dtype = np.dtype("<u2" if self.id_limit <= 1 << 16 else "<u4")
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self._by_pieces:
            return self._ask(texts.to_pylist())
        data, text_starts = flat_bytes(texts)
        is_boundary = _safe_split_mask(data, text_starts, self._begins_word)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flat_bytes(self._recall(pieces.dictionary).take(pieces.indices))
        return (
            ids.view(self.dtype),
            offsets[np.searchsorted(boundaries, text_starts)] // self.dtype.itemsize,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``pieces`` as bytes, encoding only the cache misses."""
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids = pa.concat_arrays([self._ids, self._learn(new_pieces)])
        if self._pieces.nbytes + self._ids.nbytes < self._memory_bytes:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode multiple pieces per tokenizer call, then split the ids by piece using each token's byte length."""
        data, starts = flat_bytes(pieces)
        can_concat = _safe_split_mask(data, starts, self._begins_word)[starts[:-1]]
        can_concat[::_PIECES_PER_CALL] = False
        buffer = data.tobytes()
        call_offsets = [*starts[:-1][~can_concat].tolist(), len(data)]
        ids, _ = self._ask(
            [buffer[start:end].decode() for start, end in pairwise(call_offsets)]
        )
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
        )

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), self.dtype
        ), lengths_to_offsets(np.array([*map(len, id_lists)], np.int64))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.id_limit)
            ]
        )


def _safe_split_mask(
    data: np.ndarray, starts: np.ndarray, begins_word: np.ndarray
) -> np.ndarray:
    """Return a mask of positions where the texts beginning at ``starts`` can be split without changing their ids.

    The pre-tokenizer regex ends a whitespace run one character early if a word follows in the same text. A final
    space then joins that word, and a final newline is its own piece. A letter is split from a following period or comma.
    """
    is_boundary, is_start = np.zeros((2, len(data) + 1), bool)
    is_start[starts] = True
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    spaces = spaces[begins_word[data[spaces + 1]] & ~is_start[spaces + 1]]
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        np.concatenate(
            [
                spaces,
                spaces[data[spaces] == ord("\n")] + 1,
                punctuation[_IS_LETTER[data[punctuation - 1]]],
            ]
        )
    ] = True
    return is_boundary


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            all("!" <= char <= "~" and char not in ".," for char in token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )
