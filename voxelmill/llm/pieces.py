"""Pre-tokenise UTF-8 text for byte-level BPE. Merges never cross pre-token boundaries.

A pre-token is an English contraction, a run of whitespace, or a run of letters, numbers or other characters
with an optional leading space.
"""

import re

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from voxelmill.llm.memo import MemoCache

_LETTER, _NUMBER, _OTHER, _SPACE, _MARK = range(5)
_CONTRACTION = re.compile(rb"'(?:[stmd]|re|ve|ll)")


class PreTokenizer:
    """Splits a text buffer. Each of `special_tokens` becomes its own pre-token and need not be valid UTF-8."""

    def __init__(self, special_tokens: list[bytes]):
        self._marks = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        self._kinds = MemoCache(_classify_code_point)
        self._ascii_kinds = bytes(map(_classify_code_point, range(128))).ljust(
            256, bytes([_OTHER])
        )

    def split(self, text: bytes) -> pa.Array:
        """Return the pre-tokens of `text` in order."""
        data = np.frombuffer(text, np.uint8)
        char_classes = np.frombuffer(text.translate(self._ascii_kinds), np.uint8).copy()
        is_boundary = np.zeros(len(data) + 1, bool)
        for match in self._marks.finditer(text):
            char_classes[match.start() : match.end()], is_boundary[match.start()] = (
                _MARK,
                True,
            )
        self._classify_wide_characters(data, char_classes)

        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_boundary[[0, -1]] = True
        # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE) & (char_classes[1:] < _SPACE)
        )
        is_boundary[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True
        for contraction in _CONTRACTION.finditer(text):
            start, end = contraction.span()
            if is_boundary[start] and char_classes[start:end].max() < _MARK:
                is_boundary[start + 1], is_boundary[end] = False, True

        offsets = np.flatnonzero(is_boundary)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, text))],
        )

    def _classify_wide_characters(
        self, data: np.ndarray, char_classes: np.ndarray
    ) -> None:
        non_ascii = np.flatnonzero((data > 127) & (char_classes != _MARK))
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds.of_all(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]


def _classify_code_point(code_point: int) -> int:
    """Return the character class according to `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, probe_char in ((_LETTER, "x"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(probe_char + chr(code_point))) == 1:
            return char_class
    return _SPACE
