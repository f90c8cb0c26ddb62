"""Stream VByte encoding of unsigned 32-bit integers (Lemire et al., 2018).

Each value is stored as one to four little-endian data bytes, with its length in a separate control
stream. A control byte packs four 2-bit length codes (length minus one), lowest bits first. Every
list starts on a new control byte, so it can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from crankwatch.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    spread,
)

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# Mask of a value's stored bytes for each length code, packed as four flags in a 32-bit word.
_BYTE_MASK_BY_CODE = (np.arange(4) <= np.arange(4)[:, None]).view(np.uint32).ravel()
# Byte masks for the four values described by each control byte.
_BYTE_MASK_BY_CONTROL = _BYTE_MASK_BY_CODE[np.arange(256)[:, None] >> _SHIFTS & 3]


def encode(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode each list delimited by ``offsets`` into control bytes and data bytes."""
    values = values.astype("<u4", copy=False)
    codes = sum((values >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    data = values.view(np.uint8)[_BYTE_MASK_BY_CODE[codes].view(bool)]
    is_used, control_offsets = _control_slots(np.diff(offsets))
    padded_codes = np.zeros(len(is_used), np.uint8)
    padded_codes[is_used] = codes
    control = sum(padded_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return to_binary_array(control, control_offsets), to_binary_array(
        data, lengths_to_offsets(codes + 1)[offsets]
    )


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all lists into one flat array. Raise ValueError if the inputs are inconsistent."""
    is_used, expected_offsets = _control_slots(counts)
    control_bytes, control_offsets = flatten_bytes(control)
    if not np.array_equal(control_offsets, expected_offsets):
        raise ValueError("the control bytes do not match the counts of values")
    is_stored = _BYTE_MASK_BY_CONTROL[control_bytes].ravel()[is_used].view(bool)
    data_bytes, _ = flatten_bytes(data)
    if np.count_nonzero(is_stored) != len(data_bytes):
        raise ValueError("the data bytes do not match the control bytes")
    values = np.zeros(len(is_stored), np.uint8)
    values[is_stored] = data_bytes
    return values.view("<u4")


def _control_slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-padding 2-bit slots and each list's control byte offset."""
    offsets = lengths_to_offsets(-(-counts // 4))
    is_used = np.ones(4 * offsets[-1], bool)
    is_used[spread(4 * offsets[:-1] + counts, -counts % 4)] = False
    return is_used, offsets
