"""Bounds that decide which pairs of lines are compared in full."""

from __future__ import annotations

import numpy as np
import pytest

from motorlot.llm.line_dedup import COARSE, _outline, _parity, _sketch


def _apart(x: np.ndarray, y: np.ndarray) -> int:
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


@pytest.mark.parametrize(("shared", "own", "other"), [(1, 0, 0), (30, 3, 0), (500, 20, 5), (510, 1, 9), (1020, 0, 40), (5000, 600, 300)])
def test_sketches_never_overstate_a_difference(shared, own, other):
    hashes = np.random.default_rng(shared).integers(0, 2**63, shared + own + other, dtype=np.uint64) * np.uint64(2)
    a, b = np.unique(hashes[: shared + own]), np.unique(np.concatenate([hashes[:shared], hashes[shared + own :]]))
    difference = len(np.setxor1d(a, b))
    assert _apart(_parity(a), _parity(b)) <= difference
    x, y = _sketch(a), _sketch(b)
    size = min(len(x), len(y))
    level = slice((size - COARSE) // 2, size)
    assert _apart(x[:COARSE], y[:COARSE]) <= _apart(x[level], y[level]) <= difference
    # The finest common level is fine enough to see most of the difference.
    assert _apart(x[level], y[level]) >= 0.6 * difference


@pytest.mark.parametrize("size", [200, 400, 560])
def test_outlines_tell_near_copies_from_similar_lines(size):
    """Lines that share 0.72 of their runs are told from those that share 0.8, without their texts."""
    hashes = np.random.default_rng(size).integers(0, 2**64, 2 * size, dtype=np.uint64)
    changed = round(size * 0.28 / 1.72)
    a, b = np.unique(hashes[:size]), np.unique(hashes[changed : size + changed])
    assert 180 * _apart(_outline(a), _outline(b)) > 20 * (len(a) + len(b))
