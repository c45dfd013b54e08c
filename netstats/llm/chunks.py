"""Content-defined chunks: cuts that depend only on the text around them.

A cut falls where a hash of the last eight bytes meets a condition, so two
documents that share a passage are cut at the same places inside it, wherever
the passage stands.
"""

from __future__ import annotations

import numpy as np

WINDOW = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio, spreads the window's bits


def cut_points(data: bytes, average: int = 2048, smallest: int = 256,
               largest: int = 16384) -> list[int]:
    """Ends of the chunks of UTF-8 ``data``, the last one being its length.

    Chunks hold ``smallest`` to ``largest`` bytes (the last may be shorter)
    and never split a character. ``average`` must be a power of two.
    """
    n = len(data)
    cuts: list[int] = []
    last = 0

    def force(until: int) -> None:
        nonlocal last
        while until - last > largest:
            last += largest
            while data[last] & 0xC0 == 0x80:
                last -= 1
            cuts.append(last)

    if n > WINDOW:
        windows = np.ndarray((n - WINDOW,), np.dtype("<u8"), data, strides=(1,))
        shift = np.uint64(65 - average.bit_length())
        for hit in np.flatnonzero((windows * MULTIPLIER) >> shift == 0).tolist():
            end = hit + WINDOW
            if data[end] & 0xC0 == 0x80 or end - last < smallest:
                continue
            force(end)
            if end - last >= smallest:
                cuts.append(end)
                last = end
    force(n)
    if n > last:
        cuts.append(n)
    return cuts


def split_chunks(data: bytes, **sizes: int) -> list[bytes]:
    """The chunks of ``data`` in order; joined, they give ``data`` again."""
    start, out = 0, []
    for end in cut_points(data, **sizes):
        out.append(data[start:end])
        start = end
    return out
