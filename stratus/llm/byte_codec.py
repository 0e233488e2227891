"""Variable-length codes for whole numbers, with the lengths kept apart.

Each number takes one to four bytes.  Its length goes, as two bits, into a
separate control byte shared by four numbers.  A decoder looks the lengths of
four numbers up at once and then fetches all bytes without a branch.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
#: Lengths of the four numbers of every control byte.
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3).astype(np.int64) + 1
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """``(control bytes, data bytes)`` of numbers below 2**32."""
    values = np.ascontiguousarray(values, "<u4")
    extra = ((values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = extra
    control = np.bitwise_or.reduce(padded.reshape(-1, 4) << _SHIFTS, axis=1).astype(np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers packed in two byte strings."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    # The four bytes from every place on, as a number; those that belong to the
    # next one are masked out.
    padded = bytes(data) + b"\0\0\0"
    words = np.ndarray((len(padded) - 3,), "<u4", padded, strides=(1,))
    return words[np.cumsum(lengths) - lengths] & _MASKS[lengths]
