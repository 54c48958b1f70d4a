"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor)."""

import math
import struct

import numpy as np

# Header fields: the value count and the number of remainder bits.
_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode the deltas of a non-empty, ascending array of non-negative integers. Duplicates are allowed.

    All remainders are stored first, then all quotients in unary, so both encoding and decoding can be vectorized.
    Uniformly distributed values take about ``log2(mean delta) + 1.5`` bits each.
    """
    deltas = np.diff(values, prepend=0)
    width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    remainders = np.unpackbits(
        deltas.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :width]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        struct.pack(_HEADER, len(values), width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(payload: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` into the original integers."""
    count, width = struct.unpack_from(_HEADER, payload)
    bits = np.unpackbits(
        np.frombuffer(payload, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, :width] = bits[: count * width].reshape(count, width)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(
        quotients << width | np.packbits(remainders, bitorder="little").view("<i8")
    )
