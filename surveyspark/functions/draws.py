"""The draws of `key_uniform` for arrays of keys: many draws per key cost a small part of what column expressions take."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_PLACES = ((1, 0), (5, 1), (3, 5), (7, 0))
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
LONGEST = 55


def _first_word(message: Sequence[np.ndarray | np.uint32], size: int) -> np.ndarray:
    """The first 32 bits of the md5 digests of `size` one-block messages, given as 16 words (arrays, or a number if all agree)."""
    a, b, c, d = (np.full(size, x, np.uint32) for x in _START)
    mixed, high = np.empty(size, np.uint32), np.empty(size, np.uint32)
    # The digest's first word is settled by step 61 of 64.
    for i in range(61):
        part = i // 16
        if part == 0:
            np.bitwise_xor(c, d, out=mixed)
            np.bitwise_and(mixed, b, out=mixed)
            np.bitwise_xor(mixed, d, out=mixed)
        elif part == 1:
            np.bitwise_xor(b, c, out=mixed)
            np.bitwise_and(mixed, d, out=mixed)
            np.bitwise_xor(mixed, c, out=mixed)
        elif part == 2:
            np.bitwise_xor(b, c, out=mixed)
            np.bitwise_xor(mixed, d, out=mixed)
        else:
            np.invert(d, out=mixed)
            np.bitwise_or(mixed, b, out=mixed)
            np.bitwise_xor(mixed, c, out=mixed)
        step, first = _PLACES[part]
        word, sine = message[(step * i + first) % 16], _SINES[i]
        if isinstance(word, np.ndarray):
            np.add(a, word, out=a)
        else:
            sine = (sine + int(word)) % 2**32
        np.add(a, np.uint32(sine), out=a)
        np.add(a, mixed, out=a)
        turn = _TURNS[part][i % 4]
        np.right_shift(a, np.uint32(32 - turn), out=high)
        np.left_shift(a, np.uint32(turn), out=a)
        np.bitwise_or(a, high, out=a)
        np.add(a, b, out=a)
        a, b, c, d = d, a, b, c
    return (b + np.uint32(_START[0])).byteswap()


def uniforms(salts: Sequence[str], keys: np.ndarray) -> Iterator[np.ndarray]:
    """Per salt, the uniform numbers in (0, 1) that `key_uniform` gives the whole-number `keys`."""
    texts = keys.astype("S20")
    lengths = np.char.str_len(texts)
    groups = [np.flatnonzero(lengths == n) for n in np.unique(lengths)]
    layouts: dict[int, list] = {}
    for salt in salts:
        start = f"{salt}:".encode()
        if len(start) not in layouts:
            layouts[len(start)] = [_layout(texts[at], len(start)) for at in groups]
        front = np.frombuffer(start.ljust(64, b"\0"), "<u4")
        out = np.empty(len(keys))
        for at, words in zip(groups, layouts[len(start)]):
            message = [word | begun for word, begun in zip(words, front)]
            out[at] = (_first_word(message, len(at)) + 0.5) / 2.0**32
        yield out


def _layout(texts: np.ndarray, start: int) -> list[np.ndarray | np.uint32]:
    """The 16 words of messages whose first `start` bytes are still to be filled in, followed by `texts` of one length."""
    length = len(texts[0])
    if start + length > LONGEST:
        raise ValueError(f"salt and key take more than {LONGEST} bytes")
    block = np.zeros((len(texts), 64), np.uint8)
    block[:, start : start + length] = texts.astype(f"S{length}").view(np.uint8).reshape(len(texts), length)
    block[:, start + length] = 0x80
    block[:, 56] = 8 * (start + length) % 256
    block[:, 57] = 8 * (start + length) // 256
    words = np.ascontiguousarray(block.view("<u4").T)
    return [w[0] if (w == w[0]).all() else w for w in words]
