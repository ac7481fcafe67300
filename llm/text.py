"""Character n-grams of whole texts as numpy arrays."""

from __future__ import annotations

import numpy as np


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def gram_cells(text: str, orders, bits: int) -> np.ndarray:
    """The hash cell, below 2 ** bits, of every character n-gram of the given orders."""
    codes, found = code_points(text).astype(np.uint32), []
    rolled = np.zeros(len(codes), np.uint32)
    for n in range(1, max(orders) + 1):
        rolled = rolled[:len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1:] if len(codes) >= n else codes[:0]
        if n in orders:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
            found.append(mixed >> np.uint32(32 - bits))
    return np.concatenate(found)
