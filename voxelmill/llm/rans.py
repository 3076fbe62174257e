"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) for a block of token ids.

Ids are assigned round-robin to interleaved coders that share one stream of 32-bit words (Giesen, 2014), so each step
can be vectorized with NumPy. At fixed intervals, a checkpoint records the coder states, the stream position and a
checksum of the ids up to the next checkpoint. Decoding can start at any checkpoint.

An encoded block consists of a header of three 32-bit integers (id count, coder count, steps between checkpoints),
the checkpoints and the word stream, all little-endian.
"""

import math
import struct
import zlib
from functools import cached_property

import numpy as np

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS
_MAX_CODERS = 512
_CHECKPOINT_STEPS = 512


class CorruptBlockError(ValueError):
    """Raised when decoded ids fail checksum validation or the word stream ends early."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to frequencies that sum to a power of two. Every observed id gets a frequency of at least 1."""
    if not counts.any():
        return np.ones(1, np.uint32)
    seen = counts > 0
    # With 32 slots per id, rounding up the frequencies of rare ids has a negligible effect on the others.
    total = 1 << min(max(16, int(seen.sum()).bit_length() + 5), 31)
    frequencies = seen + np.floor(counts / counts.sum() * (total - seen.sum())).astype(
        np.int64
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies.astype(np.uint32)


class RansCoder:
    """Encodes and decodes blocks using a fixed table of `scaled_frequencies`, indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype("<u4")
        self.checksum = zlib.crc32(self.frequencies)
        self._scale_bits = int(self.frequencies.sum()).bit_length() - 1

    def encode(
        self, ids: np.ndarray, checkpoint_steps: int = _CHECKPOINT_STEPS
    ) -> bytes:
        """Encode `ids` as one block. Every id must have a nonzero frequency."""
        if len(ids) and (
            ids.max() >= len(self.frequencies) or not self.frequencies.take(ids).all()
        ):
            raise ValueError("An id is not in the frequency table")
        n_coders = min(_MAX_CODERS, len(ids) // checkpoint_steps + 1)
        padding = np.full(-len(ids) % n_coders, self.frequencies.argmax(), np.uint32)
        ids_by_step = np.concatenate([ids, padding]).reshape(-1, n_coders)

        checkpoints = np.zeros(
            math.ceil(len(ids_by_step) / checkpoint_steps), _checkpoint_dtype(n_coders)
        )
        states = np.full(n_coders, _MIN_STATE, np.uint64)
        segments = []
        for index in reversed(range(len(checkpoints))):
            start = index * checkpoint_steps
            end = (index + 1) * checkpoint_steps
            states, words = self._encode_steps(ids_by_step[start:end], states)
            segments.append(words)
            checkpoints[index] = (
                len(words),
                zlib.crc32(ids[start * n_coders : end * n_coders].astype("<u4")),
                states,
            )
        header = struct.pack(_HEADER_FORMAT, len(ids), n_coders, checkpoint_steps)
        return b"".join([header, checkpoints.tobytes(), *segments[::-1]])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids in `[start, end)`, starting from the nearest preceding checkpoint, and verify checksums."""
        n_ids, n_coders, checkpoint_steps = struct.unpack_from(_HEADER_FORMAT, block)
        segment_size = n_coders * checkpoint_steps
        end = n_ids if end is None else min(end, n_ids)
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(n_coders),
            math.ceil(n_ids / segment_size),
            _HEADER_BYTES,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)
        segments = np.split(words, np.cumsum(checkpoints["words"], dtype=np.int64))

        decoded = [np.zeros(0, "<u4")]
        for index in range(start // segment_size, math.ceil(end / segment_size)):
            length = min(segment_size, n_ids - index * segment_size)
            ids = self._decode_steps(
                math.ceil(length / n_coders),
                checkpoints["states"][index],
                segments[index],
            )
            if zlib.crc32(ids[:length]) != checkpoints["checksum"][index]:
                raise CorruptBlockError(
                    f"The ids after checkpoint {index} do not match their checksum"
                )
            decoded.append(
                ids[max(0, start - index * segment_size) : end - index * segment_size]
            )
        return np.concatenate(decoded)

    def _encode_steps(
        self, ids_by_step: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode steps in reverse so the decoder can process both the steps and their words in forward order."""
        freqs, cum_freqs = (table.take(ids_by_step) for table in self._slots)
        emitted = []
        for freq, cum_freq in zip(freqs[::-1], cum_freqs[::-1]):
            (renorm_indices,) = (
                states >> (2 * _WORD_BITS - self._scale_bits) >= freq
            ).nonzero()
            emitted.append(states[renorm_indices])
            states[renorm_indices] = emitted[-1] >> _WORD_BITS
            quotient, remainder = np.divmod(states, freq)
            states = (quotient << self._scale_bits) + remainder + cum_freq
        return states, np.concatenate(emitted[::-1]).astype("<u4")

    def _decode_steps(
        self, n_steps: int, states: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        (freqs, cum_freqs), ids, offset = (
            self._slots,
            np.empty((n_steps, len(states)), "<u4"),
            0,
        )
        for step in range(n_steps):
            slot = states & ((1 << self._scale_bits) - 1)
            ids[step] = step_ids = self._id_of_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            states = freqs.take(step_ids) * (states >> self._scale_bits) + (
                slot - cum_freqs.take(step_ids)
            )
            (renorm_indices,) = (states < _MIN_STATE).nonzero()
            if offset + len(renorm_indices) > len(words):
                raise CorruptBlockError("The stream ends too early")
            states[renorm_indices] = (
                states[renorm_indices] << _WORD_BITS
                | words[offset : offset + len(renorm_indices)]
            )
            offset += len(renorm_indices)
        return ids.ravel()

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The frequency (slot count) and cumulative frequency (first slot) of each id."""
        freqs = self.frequencies.astype(np.uint64)
        return freqs, np.cumsum(freqs) - freqs

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)


def _checkpoint_dtype(n_coders: int) -> np.dtype:
    return np.dtype(
        [("words", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_coders,))]
    )
