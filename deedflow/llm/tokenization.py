"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import codecs
import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedflow.llm.batches import flatten, lists, lengths_to_offsets

_REMEMBERED_BYTES = 16 * 2**20
_PIECES_PER_CALL = 1_000

# Matches pieces that the standard pre-tokenizer does not split. These ranges cover common scripts and are classified
# as letters in every Unicode version since 5.1.
_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁḀ-ỹぁ-んァ-ヶ一-龥가-힣]+$"

# Byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to consecutive code points from U+0100.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(256 + _HIDDEN_BYTES.index(byte) if byte in _HIDDEN_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. Once broadcast, each worker caches its encoder until it runs unrelated tasks."""

    definition: str
    specials_as_text: bool

    @cached_property
    def encoder(self) -> "Encoder":
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder_cls = (
            PieceEncoder
            if _supports_piece_encoding(json.loads(self.definition))
            else Encoder
        )
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return encoder_cls(tokenizer)


class Encoder:
    """Encodes whole texts without adding special tokens. Invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in decoded
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def prefix(self, text: str, max_tokens: int) -> str:
        """Truncate to at most ``max_tokens`` tokens, rechecking because truncated text may tokenize differently."""
        while (
            len(encoding := self._tokenizer.encode(text, add_special_tokens=False))
            > max_tokens
        ):
            text = text[: min(encoding.token_to_chars(max_tokens)[0], len(text) - 1)]
        return text


class PieceEncoder(Encoder):
    """Produces the same ids several times faster for byte-level BPE, where no token spans a word and the space or
    punctuation after it. Texts are split into pieces at those boundaries, and only uncached pieces are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._opens, self._closed_by = _build_split_tables(
            set(string.punctuation) - set(added_token_chars)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(_to_valid_utf8(texts))
        piece_offsets = self._cuts(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths())[
                piece_offsets.searchsorted(text_offsets)
            ],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        delimiter_flags = np.frombuffer(
            data.tobytes().translate(self._opens), np.uint8
        )[2:]
        candidates = np.flatnonzero(delimiter_flags != 0)
        preceding_bytes = data.take(candidates).astype(np.uint16) << 8 | data[1:].take(
            candidates
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:][candidates] = self._closed_by.take(
            preceding_bytes
        ) & delimiter_flags.take(candidates)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(unique_pieces.take(misses), _WORD).to_numpy(
            zero_copy_only=False
        )
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        words = unique_pieces.take(misses[is_word])
        non_words = unique_pieces.take(misses[~is_word])
        encoded = [
            *self._tokenize(words, self._merge),
            *self._tokenize(non_words, self._split_and_merge),
        ]
        self._pieces = pa.concat_arrays([self._pieces, words, non_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _tokenize(
        self, pieces: pa.Array, encode: Callable[[list[str]], list[int]]
    ) -> Iterator[pa.ListArray]:
        """Encode pieces in batches. Tokens cover every byte, so their lengths recover the piece boundaries."""
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces.slice(start, _PIECES_PER_CALL)
            ids = np.array(
                encode(batch.to_numpy(zero_copy_only=False).tolist()), np.int32
            )
            yield lists(
                lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                    lengths_to_offsets(pc.binary_length(batch))
                ),
                ids,
            )

    def _split_and_merge(self, pieces: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _merge(self, words: list[str]) -> list[int]:
        """Apply the BPE model directly. These words need no pre-tokenization, which costs more than the merges."""
        symbols, _ = codecs.charmap_decode(
            "\0".join(words).encode(), "strict", _BYTE_SYMBOLS
        )
        word_tokens = map(
            self._tokenizer.model.tokenize, symbols.split(_BYTE_SYMBOLS[0])
        )
        return [token.id for tokens in word_tokens for token in tokens]


def _supports_piece_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE with the standard pre-tokenizer, all 256 bytes and no token spanning a space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not token["content"].isalpha()
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _to_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()],
            pa.large_string(),
        )


def _build_split_tables(marks: set[str]) -> tuple[bytes, np.ndarray]:
    """Build lookup tables for splitting at a space after non-whitespace, or at punctuation after a letter or digit.

    The first table maps each byte to its delimiter type. The second maps the two preceding bytes to the delimiter
    types allowed to split there. If those bytes are ambiguous, no split is made, which is always safe.
    """
    space_flag, punct_flag = 1, 2
    delimiter_flags = bytes(
        space_flag * (character in " \n") + punct_flag * (character in marks)
        for character in map(chr, range(256))
    )
    allowed_splits = np.full((256, 256), space_flag, np.uint8)
    for character in map(chr, range(0x3001)):
        *leading_bytes, last_byte = character.encode()
        if character.isspace() or (character.isalnum() and character < "\u0500"):
            allowed_splits[
                leading_bytes[-1] if leading_bytes else slice(None), last_byte
            ] = (0 if character.isspace() else space_flag | punct_flag)
    return delimiter_flags, allowed_splits.ravel()
