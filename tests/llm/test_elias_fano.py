from __future__ import annotations

import numpy as np
import pytest

from payrisk.llm.elias_fano import EliasFano


@pytest.mark.parametrize("top", [1, 5, 1000, 1 << 40, 1 << 62])
@pytest.mark.parametrize("n", [1, 2, 63, 1000])
def test_access_and_successor(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
    ef = EliasFano.of(values)
    assert (ef[np.arange(n)] == values).all()
    x = np.concatenate([values, rng.integers(0, top + top // 3 + 1, 500, dtype=np.uint64)])
    start = rng.integers(0, n + 1, len(x))
    stop = np.minimum(n, start + rng.integers(0, n + 1, len(x)))
    want = [a + int(np.searchsorted(values[a:b], v)) for v, a, b in zip(x, start, stop)]
    assert ef.successor(x, start, stop).tolist() == want
