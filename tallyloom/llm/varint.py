"""Stream VByte encoding: byte-aligned varints with their lengths in separate control bytes.

Each integer takes one to four little-endian data bytes. A control byte stores ``length - 1`` for
four integers in two bits each, least significant bits first. Every list is zero-padded to a
multiple of four integers, so lists can be decoded individually or concatenated.
"""

import numpy as np

from tallyloom.llm.batches import RaggedArray, lengths_to_offsets, concat_ranges

# Lookup tables indexed by control byte, each describing that byte's four integers.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_TOTALS = _LENGTHS.sum(axis=1)
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = (256**_LENGTHS - 1).astype("<u4")
_USED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's control byte offset and a mask of the non-padding values."""
    control_offsets = lengths_to_offsets((lengths + 3) // 4)
    valid_mask = np.ones(4 * control_offsets[-1], bool)
    valid_mask[concat_ranges(4 * control_offsets[:-1] + lengths, -lengths % 4)] = False
    return control_offsets, valid_mask


def encode(numbers: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Encode each list of unsigned 32-bit integers as control bytes and data bytes."""
    control_offsets, valid_mask = _layout(numbers.lengths)
    padded = np.zeros(len(valid_mask), "<u4")
    padded[valid_mask] = numbers.values
    codes = sum((padded >= 256**n).view(np.uint8) for n in (1, 2, 3))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    return RaggedArray(control, control_offsets), RaggedArray(
        data, lengths_to_offsets(_TOTALS.take(control))[control_offsets]
    )


def decode(control: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Decode control and data bytes into lists of the given lengths, using lookup tables."""
    data_offsets = lengths_to_offsets(_TOTALS.take(control))
    control_offsets, valid_mask = _layout(lengths)
    if data_offsets[-1] != len(data) or control_offsets[-1] != len(control):
        raise ValueError("Control bytes, data bytes and lengths do not belong together")
    # An overlapping strided view that reads a 32-bit word at any byte offset.
    words = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=1
    )
    numbers = words[data_offsets[:-1, None] + _STARTS.take(control, axis=0)]
    numbers &= _MASKS.take(control, axis=0)
    return RaggedArray(numbers.ravel()[valid_mask], lengths_to_offsets(lengths))
