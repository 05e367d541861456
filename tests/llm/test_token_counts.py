from __future__ import annotations

import random

import numpy as np
import pytest

from payrisk.llm import token_counts


@pytest.mark.parametrize("width", [2, 4])
def test_round_trip_over_small_blocks(spark, monkeypatch, tmp_path, width):
    monkeypatch.setattr(token_counts, "BLOCK", 7)
    rng = random.Random(width)
    want = set()
    for k in range(6):
        lengths = [rng.choice((0, 0, 1, 3, 20)) for _ in range(k * 5)]
        ids, start = [], 0
        for i, n in enumerate(lengths):
            open_end = i == len(lengths) - 1 and k % 2 and n
            ids += [rng.randrange(9) for _ in range(n)] + ([] if open_end else [9])
            want.add((f"{k}.bin", i, start, n))
            start = len(ids)
        (tmp_path / f"{k}.bin").write_bytes(np.array(ids, f"<u{width}").tobytes() + b"\x09" * (k == 4))
    got = token_counts.document_lengths(spark, str(tmp_path), 9, width).collect()
    assert {(r.path.rsplit("/", 1)[1], r.document, r.start, r.n_tokens) for r in got} == want and len(got) == len(want)


def test_the_scan_over_a_file_leaves_the_separators_in_their_blocks(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([1, 9, 2, 9], "<u2").tobytes())

    def nodes(plan):
        yield plan
        for i in range(plan.children().size()):
            yield from nodes(plan.children().apply(i))

    plan = token_counts.document_lengths(spark, str(tmp_path), 9)._jdf.queryExecution().optimizedPlan()
    windows = [n.output().mkString(",") for n in nodes(plan) if n.nodeName() == "Window"]
    assert windows and not any("ends#" in columns for columns in windows)
