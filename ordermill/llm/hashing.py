"""Hashes of words and byte runs for many texts at once, as array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BYTE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * U(2) + U(1)
PIECE = 1 << 20  # bytes of text handled at once, so that temporary arrays stay small


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_INVERSE = U(pow(int(_BASE), -1, 1 << 64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run data[start:end]; equal runs have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def pieces(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about PIECE bytes, each with the index of its first text."""
    first, size, group = 0, 0, []
    for i, text in enumerate(texts):
        if group and size + len(text) > PIECE:
            yield first, group
            first, size, group = i, 0, []
        group.append(text)
        size += len(text) + 1
    if group:
        yield first, group


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``texts`` in order: the index of each word's text, and its hash.

    Words are runs of bytes other than the space and the bytes 9 to 13.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.array([len(t) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    return owner[starts], run_hashes(data, starts, ends)
