"""Ranks over many rows stay in small buckets."""

from __future__ import annotations

import pytest

from payrisk.functions.ordering import prefix_digits


@pytest.mark.parametrize("rows", [150_000, 660_000, 6_600_000, 40_000_000])
def test_a_bucket_of_hashes_fits_easily_in_a_task(rows):
    assert rows / 16 ** prefix_digits(rows) <= 100_000
