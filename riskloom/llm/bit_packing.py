"""Fixed-width bit packing: ID ``i`` starts at bit ``i * width`` of a little-endian bit string."""

import numpy as np

MAX_BIT_WIDTH = 32


def required_bit_width(max_id: int) -> int:
    """Return the minimum number of bits needed to represent IDs from 0 to ``max_id``."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack IDs contiguously at ``width`` bits each, zero-padding the last byte."""
    if (
        not 1 <= width <= MAX_BIT_WIDTH
        or len(ids)
        and not 0 <= ids.min() <= int(ids.max()) < 2**width
    ):
        raise ValueError(
            f"The ids do not fit into {width} of at most {MAX_BIT_WIDTH} bits."
        )
    as_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return as_bytes[:, : width // 8].view(f"V{width // 8}").tobytes()
    bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` IDs from index ``start``, reading only the bytes that contain them."""
    byte_offset, shift = divmod(start * width, 8)
    num_bytes = (shift + count * width + 7) // 8
    if start < 0 or count < 0 or byte_offset + num_bytes > len(payload):
        raise IndexError(f"Ids {start} to {start + count} lie outside the payload.")
    padded = bytes(payload[byte_offset : byte_offset + num_bytes]) + bytes(8)
    # View the buffer as overlapping 64-bit words, one per byte, so each ID needs a single read.
    words = np.ndarray(num_bytes, "<i8", padded, strides=1)
    bit_offsets = np.arange(shift, shift + count * width, width)
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & 2**width - 1).astype("<u4")
