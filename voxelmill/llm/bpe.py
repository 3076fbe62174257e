"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, that is, BPE
would leave those two tokens unchanged. Each prefix therefore has exactly one valid last token. An Aho-Corasick
automaton enumerates the candidates ending at that position via its suffix links, and the valid one is compatible
with the last token of the preceding prefix. Backtracking from the end yields the encoding in linear time.

Each batch of texts is pre-tokenized into pieces, which are deduplicated and encoded with one vectorized step per byte.
"""

import json
import math
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from voxelmill.llm.memo import MemoCache
from voxelmill.llm.pieces import PreTokenizer
from voxelmill.llm.texts import map_batches, document_id, document_text

# This byte never occurs in valid UTF-8, so it is a safe terminator for each text in a batch.
_END_OF_TEXT = b"\xff"
# Longer pieces are too rare to benefit from vectorization.
_MAX_BATCHED_PIECE_LENGTH = 128


def default_tokenizer_file() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tokenizer:
    """Byte-level BPE tokenizer that loads a `tokenizers` JSON file and produces the same IDs as that library.

    The file is read on the driver, and the lookup tables are serialized to the executors with the job.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        )
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._end = max([*vocab.values(), *added.values()]) + 1
        self._marks = added | {_END_OF_TEXT: self._end}
        self._splitter = PreTokenizer(list(self._marks))

        token_bytes = {
            i: bytes(map(char_to_byte.get, text))
            for text, i in vocab.items()
            if text.encode() not in added
        }
        token_bytes |= {token: content for content, token in self._marks.items()}
        self._lengths = np.array(
            [len(token_bytes.get(token, b"")) for token in range(self._end + 1)]
        )
        self._spellings = pa.array(
            [*(token_bytes.get(token, b"") for token in range(self._end)), b""]
        )

        self._merge_rank: dict[int, int] = {}
        # Map each token that BPE can produce to the merge that creates it: (rank, left token, right token).
        self._origin = {vocab[symbol]: (-1, -1, -1) for symbol in char_to_byte}
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = vocab[first], vocab[second]
            if (
                left in self._origin
                and right in self._origin
                and self._is_compatible(left << 32 | right)
            ):
                self._origin[vocab[first + second]] = (rank, left, right)
            self._merge_rank[left << 32 | right] = rank
        self._automaton = _Automaton(
            {token_bytes[token]: token for token in self._origin}
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token IDs. Added tokens, such as end-of-text, are recognized but never inserted."""
        pieces = self._splitter.split(
            _END_OF_TEXT.join([*texts, b""])
        ).dictionary_encode()
        ids = (
            self._encode_pieces(pieces.dictionary)
            .take(pieces.indices)
            .flatten()
            .to_numpy()
        )
        ends = np.flatnonzero(ids == self._end)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), ids[ids != self._end]
        )

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < self._end), ids, self._end)
        )
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )
        return [
            None if text is None else text.decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        offsets = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)
        data = np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        starts = offsets[:-1]
        ends = offsets[1:]
        last_ids = np.empty(len(data), np.int64)
        special_idx = (
            pc.index_in(pieces, pa.array(list(self._marks), pieces.type))
            .fill_null(-1)
            .to_numpy()
        )
        last_ids[ends[special_idx >= 0] - 1] = np.array(list(self._marks.values()))[
            special_idx[special_idx >= 0]
        ]
        is_short = ends - starts <= _MAX_BATCHED_PIECE_LENGTH
        self._fill_together(
            data,
            last_ids,
            starts[(special_idx < 0) & is_short],
            ends[(special_idx < 0) & is_short],
        )
        for start, end in zip(
            starts[(special_idx < 0) & ~is_short], ends[(special_idx < 0) & ~is_short]
        ):
            last_ids[start:end] = self._last_tokens(data[start:end].tobytes())

        emitted = np.zeros(len(data), bool)
        positions = ends - 1
        while len(positions):
            emitted[positions] = True
            positions = positions - self._lengths[last_ids[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(emitted))[offsets],
            last_ids[emitted].astype(np.int32),
        )

    def _last_tokens(self, piece: bytes) -> list[int]:
        """Return the last token ID for every prefix of a single piece."""
        automaton = self._automaton
        last_ids = []
        state = 0
        for byte in piece:
            state = automaton.steps[state << 8 | byte]
            token = automaton.longest.item(state)
            while (length := self._lengths.item(token)) <= len(last_ids):
                if self._compatible[last_ids[-length] << 32 | token]:
                    break
                token = automaton.shorter.item(token)
            last_ids.append(token)
        return last_ids

    def _fill_together(
        self,
        data: np.ndarray,
        last_ids: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Run a vectorized `_last_tokens` over pieces of `data`, writing to the same offsets in `last_ids`."""
        automaton = self._automaton
        states = np.zeros(len(positions), np.int64)
        offset = 0
        while len(positions):
            states = automaton.steps.of_all(states << 8 | data[positions])
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                last_ids[pending] = tokens
                has_previous = self._lengths[tokens] <= offset
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                incompatible = (
                    self._compatible.of_all(
                        last_ids[pending - self._lengths[tokens]] << 32 | tokens
                    )
                    == 0
                )
                pending = pending[incompatible]
                tokens = automaton.shorter[tokens[incompatible]]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = states[has_next]
            offset = offset + 1

    @cached_property
    def _compatible(self) -> MemoCache:
        return MemoCache(self._is_compatible)

    def _is_compatible(self, pair: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no cross-boundary merge takes priority."""
        left, right = divmod(pair, 1 << 32)
        rank_limit = math.inf
        while self._merge_rank.get(left << 32 | right, math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents without truncation, returning `doc_id` and `ids` for every row, including duplicates.

    Null or empty text yields no IDs. Rank ties go to the leftmost merge. Other columns are ignored regardless of
    their names. Empty input returns an empty DataFrame.
    """

    def encode_batch(texts: pa.Array) -> list:
        return [tokenizer.encode(texts.to_pylist())]

    return map_batches(
        docs,
        [document_id()],
        [document_text().cast("binary")],
        encode_batch,
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the `ids` column with the decoded `text`. A null list decodes to null."""
    other_cols = encoded_df.colRegex("`(?!(ids|text)$).*`")
    return map_batches(
        encoded_df,
        [other_cols],
        ["ids"],
        lambda id_lists: [tokenizer.decode(id_lists)],
        "text string",
    )


class _Automaton:
    """Aho-Corasick automaton whose state is the longest suffix of the input so far that is a token prefix.

    State 0 is the empty prefix. `steps[state << 8 | byte]` is the next state, `longest[state]` is the longest token
    ending at that state, and `shorter[token]` is the next longest match.
    """

    def __init__(self, tokens: dict[bytes, int]):
        self._prefixes = sorted(
            {
                token_bytes[:end]
                for token_bytes in tokens
                for end in range(len(token_bytes) + 1)
            }
        )
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        token_lookup = tokens | {b"": -1}
        self.longest = np.array(
            [_longest_suffix(prefix, token_lookup) for prefix in self._prefixes]
        )
        self.shorter = np.full(max(tokens.values()) + 1, -1)
        self.shorter[list(tokens.values())] = [
            _longest_suffix(token_bytes[1:], token_lookup) for token_bytes in tokens
        ]

    @cached_property
    def steps(self) -> MemoCache:
        return MemoCache(
            lambda key: _longest_suffix(
                self._prefixes[key >> 8] + bytes([key & 0xFF]), self._states
            )
        )


def _longest_suffix(data: bytes, lookup: dict[bytes, int]) -> int:
    while data not in lookup:
        data = data[1:]
    return lookup[data]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code points; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normaliser, dropout, affixes or stripping"
        )
