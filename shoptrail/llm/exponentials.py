"""Fast float32 exp2, including on platforms where NumPy's exponential is not vectorised."""

import math
import platform

import numpy as np

# Adding this constant rounds a float32 to an integer, stored in the low mantissa bits.
_ROUNDER = np.float32(3 << 22)

# On [-0.5, 0.5], (x*x + B*x + A) / (x*x - B*x + A) approximates 2**x within 1e-6 relative error.
_A = np.float32(25.0389963)
_B = np.float32(8.67780089)

# All results are scaled by this factor, which saves a pass over the array and cancels in a softmax.
FACTOR = 1 / (2 * _B)

# Exponents of larger magnitude risk overflow or underflow in the results or their sums.
MAX_EXPONENT = 100

_CACHE_CHUNK_SIZE = 1 << 15


def scaled_powers(exponents: np.ndarray) -> np.ndarray:
    """Compute ``FACTOR * 2**exponents`` in place.

    The array must be contiguous, with magnitudes no greater than ``MAX_EXPONENT``.
    """
    # On x86, NumPy's own exponential is vectorised.
    if exponents.dtype == np.float32 and platform.machine().lower() not in (
        "x86_64",
        "amd64",
    ):
        return rational_powers(exponents)
    exponents *= math.log(2)
    return np.multiply(np.exp(exponents, out=exponents), FACTOR, out=exponents)


def rational_powers(exponents: np.ndarray) -> np.ndarray:
    """Compute ``scaled_powers`` for float32 input using a rational approximation."""
    flat = exponents.reshape(-1)
    buffers = np.empty((2, _CACHE_CHUNK_SIZE), np.float32)
    for start in range(0, len(flat), _CACHE_CHUNK_SIZE):
        chunk = flat[start : start + _CACHE_CHUNK_SIZE]
        rounded = buffers[0, : len(chunk)]
        scratch = buffers[1, : len(chunk)]
        np.add(chunk, _ROUNDER, out=rounded)
        chunk -= np.subtract(rounded, _ROUNDER, out=scratch)
        np.subtract(chunk, _B, out=scratch)
        scratch *= chunk
        scratch += _A
        chunk /= scratch
        chunk += FACTOR
        # Add the rounded integer directly to the float's exponent bits.
        bits = chunk.view(np.uint32)
        exponent_bits = rounded.view(np.uint32)
        exponent_bits <<= np.uint32(23)
        bits += exponent_bits
    return exponents
