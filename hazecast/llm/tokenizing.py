"""Batch tokenization using a vocabulary file from the ``tokenizers`` library.

Produces the same token IDs as the library while avoiding repeated work. A byte-level tokenizer pre-tokenizes text into
words and never merges across word boundaries. Texts are therefore split at guaranteed boundaries, each distinct segment
is encoded once, and segments known to be a single word skip pre-tokenization. Other tokenizers receive whole texts.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hazecast.llm.text import (
    dictionary_encode_slices,
    lengths_to_offsets,
    to_utf8_bytes,
)

# Latin, Greek, Cyrillic, Hebrew, Arabic and Hangul characters that are letters in every Unicode version.
_SINGLE_WORD_PATTERN = (
    r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{217}\x{3A3}-\x{3CE}\x{410}-\x{44F}\x{5D0}-\x{5EA}\x{621}-\x{63A}"
    r"\x{641}-\x{64A}\x{AC00}-\x{D7A3}]+$"
)
# UTF-8 lead bytes of non-ASCII whitespace, and the byte-level vocabulary's token for the NUL byte.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SEPARATOR = "Ā"
_RUN_BYTES = 1 << 20
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and, for byte-level tokenizers, the bytes guaranteed to start or end a word."""

    definition: str
    beginning_bytes: frozenset[int] = frozenset()
    ending_bytes: frozenset[int] = frozenset()

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            return cls(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        start_bytes = frozenset(range(0x21, 0x100)) - {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(tok[0] for tok in added_tokens),
        }
        return cls(
            definition,
            start_bytes,
            frozenset(range(0x80)) - {*ascii_letters.encode(), *b"".join(added_tokens)},
        )


class BatchEncoder:
    """Tokenizes texts in batches. Each distinct word is encoded once per batch, so larger batches save more work."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token IDs and per-text offsets for each chunk of about 1 MB of text.

        No special tokens are added, and nulls are treated as empty strings.
        """
        data, text_offsets = to_utf8_bytes(texts, ending=b"")
        chunk_starts = np.flatnonzero(
            np.diff(text_offsets[:-1] // _RUN_BYTES, prepend=-1)
        )
        chunks = [
            text_offsets[low : high + 1]
            for low, high in pairwise([*chunk_starts, len(texts)])
        ]
        segment_starts = (
            chunk[0] + self._cuts(data[chunk[0] : chunk[-1]], chunk - chunk[0])[:-1]
            for chunk in chunks
        )
        segment_offsets = np.concatenate([*segment_starts, [len(data)]])
        segments = dictionary_encode_slices(data, segment_offsets)
        ids_by_segment = self._encode_distinct(
            segments.dictionary.cast(pa.large_string())
        )
        for chunk in chunks:
            bounds = np.searchsorted(segment_offsets, chunk)
            encoded = ids_by_segment.take(segments.indices[bounds[0] : bounds[-1]])
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[
                bounds - bounds[0]
            ]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where ``data`` can be split without changing its tokenization.

        Splits occur before a word's leading space, after a single newline that precedes a word, after a word, and
        between texts.
        """

        def byte_mask(values: Iterable[int]) -> np.ndarray:
            return np.frombuffer(
                data.tobytes().translate(np.isin(np.arange(256), list(values))), bool
            )

        is_word_start = byte_mask(self._vocabulary.beginning_bytes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & is_word_start[1:]
        # A trailing space does not belong to the first word of the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[2:-1] |= (
            (data[:-2].view(np.int8) > 0x20) & (data[1:-1] == 0x0A) & is_word_start[2:]
        )
        is_boundary[1:-1] |= (
            byte_mask(ascii_letters.encode())[:-1]
            & byte_mask(self._vocabulary.ending_bytes)[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_distinct(self, segments: pa.Array) -> pa.LargeListArray:
        if not self._vocabulary.beginning_bytes:
            return _encode_individually(self._tokenizer, segments.to_pylist())
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        non_word_ids = _encode_individually(
            self._tokenizer, segments.filter(~is_word).to_pylist()
        )
        indices = (
            np.where(
                is_word, len(non_word_ids) + np.cumsum(is_word), np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays(
            [non_word_ids, self._encode_words(segments.filter(is_word))]
        ).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in groups without regex splitting, terminating each with a NUL byte that never merges."""
        word_tokenizer = Tokenizer(self._tokenizer.model)
        word_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        groups = pa.LargeListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
        )
        joined = pc.binary_join(groups, pa.scalar("\0", words.type)).to_pylist()
        ids = _encode_individually(
            word_tokenizer, (f"{text}\0" for text in joined)
        ).values.to_numpy()
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )


def _encode_individually(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> pa.LargeListArray:
    ids, lengths = [np.zeros(0, np.uint32)], []
    for batch in batched(texts, _TEXTS_PER_CALL):
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        lengths.extend(map(len, batch_ids))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), np.concatenate(ids)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(map(model.get, unsupported))
        )
        and [token for token in model["vocab"] if _SEPARATOR in token] == [_SEPARATOR]
        and all(_is_standalone_token(token) for token in config["added_tokens"])
    )


def _is_standalone_token(added_token: dict) -> bool:
    content = added_token["content"]
    return content.split() == [content] and not any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
