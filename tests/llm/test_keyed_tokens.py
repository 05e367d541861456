"""Keyed token files: exact round trips, and the hash that numbers the keys."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import keyed_tokens, tokens
from payrisk.llm.perfect_hash import PerfectHash


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("n", [0, 1, 2, 65, 30_000])
def test_keys_get_all_numbers_once(n):
    keys = tokens.mix(np.arange(n, dtype=np.uint64) * np.uint64(3))
    index = PerfectHash.of(keys)
    assert sorted(index.number(keys).tolist()) == list(range(n))
    assert index.number(np.arange(99, dtype=np.uint64)).max(initial=-1) < max(n, 1)
    assert len(index.words) * 64 <= 5 * n + 2000


def made_up():
    """Texts with what tokenizers treat apart: contractions, marks, end tokens, letters of many scripts."""
    rng = random.Random(5)
    parts = ["don't", "IT'S.", 'said,"', "a.b", "3.14%", "…", "<|endoftext|>", "x<|startoftext|>.", "É", "é", ".́", "日本語", " ", "Σ.", "&&&a", "''s", "\x00", "!?'", "word", "\U0001f600."]
    return [(i, "".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t "]) for _ in range(rng.randrange(40)))) for i in range(300)]


def test_ids_equal_those_of_whole_texts(spark, monkeypatch, tmp_path, tokenizer):
    from tokenizers import Tokenizer

    for name, value in (("SHARD_BYTES", 3000), ("BUCKET_KEYS", 40), ("READ", 50), ("ENCODED", 500)):
        monkeypatch.setattr(keyed_tokens, name, value)
    whole = Tokenizer.from_str(tokenizer)
    docs = [(i * 7 - 300, t) for i, t in made_up()] + [(9999, None), (None, "no key")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("clash"))
    folder = f"file://{tmp_path}/a"
    keyed_tokens.write_tokens(df, folder, tokenizer)
    got = {r.doc_id: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in keyed_tokens.read_tokens(df, folder).collect()}
    start = 0
    for key, text in sorted(docs, key=lambda r: (r[0] is not None, r[0])):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert got.pop(key) == (start, len(ids), ids), text
        start += len(ids)
    assert not got
    some = spark.createDataFrame([(9999,), (9999,), (5,), (-300,)], "doc_id long")
    assert sorted(r.doc_id for r in keyed_tokens.read_tokens(some, folder).collect()) == [-300, 9999]


def test_odd_tables(spark, tmp_path, tokenizer):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None), (2, "c")], "doc_id long, text string")
    keyed_tokens.write_tokens(df, f"file://{tmp_path}/a", tokenizer)
    rows = sorted((r.doc_id, r.start, r.n_tokens) for r in keyed_tokens.read_tokens(df, f"file://{tmp_path}/a").collect())
    assert rows == [(1, 0, 7), (2, 7, 2)]
    keyed_tokens.write_tokens(df.limit(0), f"file://{tmp_path}/b", tokenizer)
    assert keyed_tokens.read_tokens(df, f"file://{tmp_path}/b").count() == 0


def test_memory_does_not_grow_with_the_number_of_encoders(tokenizer):
    def used():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    # Words made up for the test, so that every encoder has thousands of distinct pieces to learn.
    rng = random.Random(3)
    data = np.frombuffer(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20_000)).encode(), np.uint8)
    sizes = []
    for _ in range(20):
        keyed_tokens.Encoder(tokenizer, 2).encode(data, np.array([0, len(data)]), 1)
        sizes.append(used())
    assert sizes[-1] - sizes[4] < 30
