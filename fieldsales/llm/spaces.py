"""Cutting texts into spaced words that tokenizers treat independently of each other."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spaced_words(texts: pa.Array, front: bytes = b" ") -> tuple[pa.Array, np.ndarray]:
    """Words of UTF-8 texts, each with the space before it, and the number of the first word of each text.

    A text that is not empty gets ``front`` before it.  Cuts lie before a space that
    follows a visible character, so the words of a text joined give the text again, with
    its runs of white space whole.  Where the character before might be white space or U+2581, there is no cut.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(
        pa.scalar(front, pa.large_binary()), texts, pa.scalar(b"", pa.large_binary())))
    _, offsets, data = spaced.buffers()
    ends = np.frombuffer(offsets or bytes(8), np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    cuts = safe_cuts(data)
    starts = np.union1d(cuts, ends[:-1][np.diff(ends) > 0])
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(starts, ends)


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Places of the spaces in UTF-8 bytes that follow a visible character."""
    at = np.flatnonzero(data[1:] == 0x20) + 1
    last, second, third = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    # White space beyond ASCII ends in these bytes: U+0085, U+00A0, U+1680, U+2000 to U+205F, U+3000.
    blank = (second == 0xC2) & np.isin(last, [0x85, 0xA0]) | np.isin(third, [0xE1, 0xE2, 0xE3]) & np.isin(second, [0x80, 0x81, 0x96, 0x9A])
    return at[(last > 0x20) & (last != 0x7F) & ~((last >= 0x80) & blank)]


def slices(texts: pa.Array, most_bytes: int) -> list[pa.Array]:
    """The array in parts of about ``most_bytes`` of text, a longer text alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // most_bytes
    stops = [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip([0, *stops], stops) if b > a]
