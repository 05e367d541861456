"""Documents as token ids in flat files, with an index that finds any of them by its key.

A folder holds

- ``ids/<shard>.bin``: nothing but little-endian token ids, documents in ascending order of
  their keys, shard after shard;
- ``index/<bucket>.npz``: for the keys of one hash bucket, a minimal perfect hash that numbers
  them, and by that number a fingerprint of the key, the document's first id and its length;
- ``layout.json``: bytes per id, number of buckets, first id of each shard. Written last.

Finding a document costs one look-up in one index file and one read, however large the corpus is.
"""

from __future__ import annotations

import io
import json
import sys
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import perfect_hash, tokens
from payrisk.llm.perfect_hash import PerfectHash
from payrisk.llm.staging import read, stage
from payrisk.session import ship_by_value, work_dir

#: Bytes of text in a shard, and keys in an index file.
SHARD_BYTES = 64 << 20
BUCKET_KEYS = 250_000
#: Bytes of text that are encoded at a time.
ENCODED = 1 << 20
#: Ids that one read takes at most, beyond a single longer document.
READ = 4 << 20
NO_KEY = -1 << 63
ENTRIES = "key long, shard int, at long, n long"
PRINT = np.uint64(0x94D049BB133111EB)
#: Between a letter or digit and one of these, the tokenizer always cuts.
CLOSING = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
ALPHANUMERIC = np.array([bytes([b]).isalnum() for b in range(256)])


def _store(folder: str):
    return fs.FileSystem.from_uri(folder)


def _save(folder: str, name: str, data: bytes) -> None:
    """Write under a name of its own first, so that a repeated task never leaves half a file."""
    store, root = _store(folder)
    own = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(data)
    store.move(own, f"{root}/{name}")


def _load(folder: str, name: str) -> bytes:
    store, root = _store(folder)
    with store.open_input_file(f"{root}/{name}") as f:
        return f.read()


class Encoder:
    """Token ids of texts, each distinct piece of a text being encoded once.

    It suits tokenizers that drop white space and part letters and digits from punctuation.
    """

    def __init__(self, tokenizer: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer), f"<u{width}"
        # Pieces are kept here, so the model's own cache saves nothing; it would outlive its tokenizer, one for each shard.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.known = np.empty(0, np.uint64)
        self.first, self.size, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.kind)

    def _learn(self, data: np.ndarray, pieces: tokens.Words) -> np.ndarray:
        """The place of each piece among those known, after adding the new ones."""
        found, where, back = np.unique(pieces.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, found)
        new = np.ones(len(found), bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != found[at < len(self.known)]
        if new.any():
            size, ids, where = [], [self.ids], where[new]
            # The library's own results are large; a few thousand pieces at a time keep them small.
            for k in range(0, len(where), 5000):
                texts = [data[a:b].tobytes().decode() for a, b in zip(pieces.starts[where[k:k + 5000]], pieces.ends[where[k:k + 5000]])]
                lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                size += map(len, lists)
                ids.append(np.fromiter(chain.from_iterable(lists), self.kind))
            size = np.array(size)
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.concatenate(ids)
            self.known, self.first, self.size = (np.insert(a, at[new], b) for a, b in (
                (self.known, found[new]), (self.first, first), (self.size, size)))
            at = np.searchsorted(self.known, found)
        return at[back]

    def encode(self, data: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end`` after each, and how many each text has."""
        cuts = np.flatnonzero(ALPHANUMERIC[data[:-1]] & CLOSING[data[1:]]) + 1
        pieces = tokens.Words(data, np.union1d(bounds, cuts), lower=True)
        at = self._learn(data, pieces)
        size = self.size[at]
        # Each id's place among the known ones: steps of one, with a jump at each piece.
        step = np.ones(size.sum(), np.int64)
        filled = np.flatnonzero(size)
        if len(filled):
            start, n = self.first[at[filled]], size[filled]
            step[0] = start[0]
            step[np.cumsum(n)[:-1]] = start[1:] - start[:-1] - n[:-1] + 1
        ids = self.ids[np.cumsum(step)]
        ends = np.append(0, np.cumsum(size))[np.searchsorted(pieces.starts, bounds)]
        return np.insert(ids, ends[1:], end), np.diff(ends) + 1


def _write(folder: str, tokenizer: str, width: int, end: int):
    """Each partition becomes a shard; yields where each document stands in it."""
    def run(batches):
        from pyspark import TaskContext

        shard, at, encoder = TaskContext.get().partitionId(), 0, None
        store, root = _store(f"{folder}/ids")
        own = f"{root}/{shard:06d}.bin.{uuid.uuid4().hex}"
        with store.open_output_stream(own) as out:
            for batch in batches:
                encoder = encoder or Encoder(tokenizer, width)
                for part, data, bounds in tokens.chunks(batch, size=ENCODED):
                    ids, n = encoder.encode(data, bounds, end)
                    out.write(ids.tobytes())
                    yield pa.RecordBatch.from_pydict({"key": part.column("key"), "shard": pa.array(np.full(len(n), shard, np.int32)),
                                                      "at": at + np.cumsum(n) - n, "n": n.astype(np.int64)})
                    at += int(n.sum())
        store.move(own, f"{root}/{shard:06d}.bin")
    return run


def _with_bucket(buckets: int):
    def run(batches):
        for batch in batches:
            yield batch.append_column("bucket", pa.array(tokens.bucket(tokens.mix(np.asarray(batch.column("key")).view(np.uint64)), buckets)))
    return run


def _index(folder: str):
    """Number the keys of a bucket and store what belongs to each number."""
    def run(key, table):
        keys, start, n = (np.asarray(table.column(c)) for c in ("key", "start", "n"))
        keys = keys.view(np.uint64)
        numbers = PerfectHash.of(keys)
        order = np.argsort(numbers.number(keys))
        out = io.BytesIO()
        np.savez(out, words=numbers.words, sizes=numbers.sizes, start=start[order], n=n[order],
                 prints=(tokens.mix(keys[order] ^ PRINT) >> np.uint64(32)).astype("<u4"))
        _save(f"{folder}/index", f"{key[0].as_py():06d}.npz", out.getvalue())
        return pa.table({"keys": [len(keys)]})
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 1) -> None:
    """Write every text of ``docs`` (doc_id, text) to ``folder`` as token ids, ``end`` after each.

    ``folder`` is a new one that all executors reach; ``tokenizer`` is the JSON text of a tokenizer.
    A null text has no ids but the end. Rows with equal doc_id are one document, its parts in the
    order of their hashes; a null doc_id is a key like any other and comes first. An empty
    table gives an index without keys.
    """
    from tokenizers import Tokenizer

    for module in (tokens, perfect_hash, sys.modules[__name__]):
        ship_by_value(module)
    spark = docs.sparkSession
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards, buckets = (size or 0) // SHARD_BYTES + 1, rows // BUCKET_KEYS + 1
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"), "text")
    store, root = _store(folder)
    for part in ("ids", "index"):
        store.create_dir(f"{root}/{part}")
    ordered = keyed.repartitionByRange(shards, "key").sortWithinPartitions("key", F.xxhash64("text"))
    entries = stage(ordered.mapInArrow(_write(folder, tokenizer, width, end), ENTRIES), "entries")
    firsts, total = [], 0
    for shard, n in sorted(map(tuple, entries.groupBy("shard").agg(F.sum("n")).collect())):
        firsts.append((shard, total))
        total += n
    first = spark.createDataFrame(firsts, "shard int, first long")
    whole = entries.join(first, "shard").groupBy("key").agg(F.min(F.col("first") + F.col("at")).alias("start"), F.sum("n").alias("n"))
    dealt = whole.mapInArrow(_with_bucket(buckets), "key long, start long, n long, bucket int")
    dealt.groupBy("bucket").applyInArrow(_index(folder), "keys long").agg(F.sum("keys")).collect()
    _save(folder, "layout.json", json.dumps({"width": width, "buckets": buckets, "shards": firsts}).encode())


def _find(folder: str):
    """Where the documents with these keys stand; keys that the folder does not have are left out."""
    def run(key, table):
        keys = np.asarray(table.column("key"))
        name = f"{key[0].as_py():06d}.npz"
        store, root = _store(f"{folder}/index")
        out = {c: np.empty(0, np.int64) for c in ("key", "start", "n")}
        if store.get_file_info(f"{root}/{name}").type == fs.FileType.File:
            with np.load(io.BytesIO(_load(f"{folder}/index", name))) as f:
                hashed = keys.view(np.uint64)
                number = PerfectHash(f["words"], f["sizes"]).number(hashed)
                same = (number >= 0) & (f["prints"][number] == tokens.mix(hashed ^ PRINT) >> np.uint64(32))
                out = {"key": keys[same], "start": f["start"][number[same]], "n": f["n"][number[same]]}
        return pa.table(out)
    return run


def _fetch(folder: str, width: int, shards: list):
    """Reads the ids of documents that come sorted by their place, neighbours with one read."""
    numbers, firsts = np.array(shards, np.int64).reshape(-1, 2).T

    def run(batches):
        store, root = _store(f"{folder}/ids")
        for batch in batches:
            start, n = (np.asarray(batch.column(c)) for c in ("start", "n"))
            shard = np.searchsorted(firsts, start, side="right") - 1
            a = 0
            while a < len(start):
                fits = (shard[a:] == shard[a]) & (start[a:] + n[a:] - start[a] <= max(READ, n[a]))
                b = a + (len(fits) if fits.all() else int(fits.argmin()))
                with store.open_input_file(f"{root}/{numbers[shard[a]]:06d}.bin") as f:
                    f.seek(int(start[a] - firsts[shard[a]]) * width)
                    ids = np.frombuffer(f.read(int(start[b - 1] + n[b - 1] - start[a]) * width), f"<u{width}").astype("<u4")
                own = [ids[i:i + k].tobytes() for i, k in zip(start[a:b] - start[a], n[a:b])]
                yield batch.slice(a, b - a).append_column("ids", pa.array(own, pa.binary()))
                a = b
    return run


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """The documents of ``folder`` whose doc_id is among ``keys``, each once.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids, as
    little-endian 32-bit numbers. Keys that are not there give no row; one in four
    billion of them may be taken for another.
    """
    for module in (tokens, perfect_hash, sys.modules[__name__]):
        ship_by_value(module)
    layout = json.loads(_load(folder, "layout.json"))
    wanted = keys.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key")).distinct()
    dealt = wanted.mapInArrow(_with_bucket(layout["buckets"]), "key long, bucket int")
    found = dealt.groupBy("bucket").applyInArrow(_find(folder), "key long, start long, n long")
    near = found.repartition(F.floor(F.col("start") / READ)).sortWithinPartitions("start")
    out = near.mapInArrow(_fetch(folder, layout["width"], layout["shards"]), "key long, start long, n long, ids binary")
    return out.select(F.when(F.col("key") != NO_KEY, F.col("key")).alias("doc_id"), "start", F.col("n").alias("n_tokens"), "ids")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, look each up by its key, and sum up what the files hold of it."""
    import os

    docs = read(spark, data_dir, "documents", "doc_id", "text")
    folder = work_dir(spark, "llm", f"keyed-tokens-{uuid.uuid4().hex}")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        write_tokens(docs, folder, f.read())
    return read_tokens(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
