"""Remove passages that already stand in a document with a smaller id.

Every window of WINDOW words gets a Rabin-Karp hash. Spark brings equal hashes
together and counts who has them; a window is removed where a document with a smaller
id has it too, and removed windows that touch merge into maximal intervals.

A chunk of a few thousand texts settles its own repeats first and sends each hash
once, packed, so a passage that a third of all documents share stays small on its
way. Hashes keep 56 bits; from 256 buckets on, the bucket tells the other eight. Buckets
grow in number with the input.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import tokens
from payrisk.llm.staging import read
from payrisk.session import ship_by_value

WINDOW = 13
#: Bytes of each hash that are sent beside its bucket.
SENT = 7
#: Bytes of text whose windows one bucket holds.
BUCKET_BYTES = 12 << 20
LAST = (1 << 63) - 1


def _pack(hashes: np.ndarray, order: np.ndarray, at: np.ndarray) -> bytes:
    """The low bytes of each hash as they are; text numbers and positions in compressed byte planes."""
    small = np.concatenate([np.diff(order, prepend=0), np.diff(at, prepend=0)]).astype("<i4")
    planes = pa.compress(np.ascontiguousarray(small.view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT].tobytes() + planes


def _unpack(blob: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes = np.zeros((n, 8), np.uint8)
    hashes[:, :SENT] = np.frombuffer(blob, np.uint8, SENT * n).reshape(n, SENT)
    planes = pa.decompress(blob[SENT * n:], 8 * n, "zstd", asbytes=True)
    small = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()
    return hashes.view("<u8").ravel(), np.cumsum(small[:n]), np.cumsum(small[n:])


def _later(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries have a hash that an entry with a smaller id has too."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
    smallest = np.repeat(d[first], np.diff(np.append(first, len(h))))
    out = np.empty(len(h), bool)
    out[order] = d > smallest
    return out


BLOCKS = "bucket int, n int, ids binary, versions binary, data binary"
PARTS = "part int, ids binary, versions binary, at binary"
MARKS = "id long, version long, marks binary"


def _send(buckets: int):
    """Each chunk's windows by bucket; those it can settle itself go below bucket 0, as they are."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    names = [x.split()[0] for x in BLOCKS.split(", ")]

    def run(batches):
        for batch in batches:
            for part, data, bounds in tokens.chunks(batch):
                words = tokens.Words(data, bounds)
                hashes, at = words.windows(WINDOW)
                if not len(at):
                    continue
                ids, versions = (np.asarray(part.column(c)) for c in ("id", "version"))
                text = words.text[at]
                where = at - words.first[text]
                settled = _later(hashes, ids[text])
                bucket = tokens.bucket(hashes, buckets)
                bucket[settled] = -1 - int(hashes[0] % np.uint64(buckets))
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-buckets - 9))
                rows = []
                for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                    x = order[a:b]
                    used, number = np.unique(text[x], return_inverse=True)
                    rows.append((int(bucket[x[0]]), b - a, ids[used].tobytes(), versions[used].tobytes(), _pack(hashes[x], number, where[x])))
                yield pa.RecordBatch.from_arrays([
                    pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names)

    return run


def _settle(parts: int):
    """The windows of one bucket that go, from all chunks' entries, packed by document."""
    def run(key, table):
        hashes, ids, versions, at = [], [], [], []
        for r in table.to_pylist():
            h, number, where = _unpack(r["data"], r["n"])
            hashes.append(h)
            ids.append(np.frombuffer(r["ids"], np.int64)[number])
            versions.append(np.frombuffer(r["versions"], np.int64)[number])
            at.append(where)
        hashes, ids, versions, at = map(np.concatenate, (hashes, ids, versions, at))
        if key[0].as_py() >= 0:
            x = _later(hashes, ids)
            ids, versions, at = ids[x], versions[x], at[x]
        part = (tokens.mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((at, versions, ids, part))
        part, ids, versions, at = part[order], ids[order], versions[order], at[order].astype("<i4")
        cuts = _runs(part)
        rows = [(part[a], ids[a:b].tobytes(), versions[a:b].tobytes(), at[a:b].tobytes()) for a, b in cuts]
        columns = zip(*rows) if rows else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                        ["part", "ids", "versions", "at"])
    return run


def _runs(*keys):
    """(start, end) of each run of equal values in sorted arrays."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    cuts = np.flatnonzero(new)
    return list(zip(cuts, np.append(cuts[1:], len(new))))


def _gather(key, table):
    """One row per document with the first words of all its windows that go."""
    ids, versions, at = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", "<i8"), ("versions", "<i8"), ("at", "<i4")))
    order = np.lexsort((at, versions, ids))
    ids, versions, at = ids[order], versions[order], at[order]
    cuts = _runs(ids, versions)
    first = np.array([a for a, _ in cuts], int)
    return pa.table({"id": ids[first], "version": versions[first], "marks": pa.array([at[a:b].tobytes() for a, b in cuts], pa.binary())})


def _cut(batches):
    """Adds n_words and n_removed, and takes the removed words out of the text."""
    for batch in batches:
        n_words, n_removed, texts = [], [], []
        for part, data, bounds in tokens.chunks(batch):
            words = tokens.Words(data, bounds)
            for i, marks in enumerate(part.column("marks").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                gone = np.zeros(b - a + 1, np.int32)
                if marks:
                    at = np.frombuffer(marks, "<i4")
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + WINDOW, -1)
                gone = np.cumsum(gone[:-1]) > 0
                n_words.append(b - a)
                n_removed.append(int(gone.sum()))
                text = data[bounds[i]:bounds[i + 1]].tobytes()
                if n_removed[-1]:
                    # An interval reaches from its first word to the next word that stays.
                    starts = np.append(words.starts[a:b] - bounds[i], len(text))
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    stay = np.concatenate([[0], starts[edge], [len(text)]]).reshape(-1, 2)
                    text = b"".join(text[x:y] for x, y in stay)
                texts.append(text.decode())
        out = batch.drop_columns(["text", "marks"])
        for name, values, kind in (("text", texts, pa.string()), ("n_words", n_words, pa.int64()), ("n_removed", n_removed, pa.int64())):
            out = out.append_column(name, pa.array(values, kind))
        yield out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from its text, and n_words and n_removed added.

    n_words counts the words before. A text keeps its white space where nothing is cut.
    Null texts become empty. A null doc_id counts as the largest. Rows with equal ids do
    not take from each other. Columns named n_words or n_removed are replaced. An empty
    table stays empty.
    """
    ship_by_value(tokens)
    ship_by_value(sys.modules[__name__])
    docs = docs.drop("n_words", "n_removed")
    key = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("id"),
                      F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(-(-total // BUCKET_BYTES) or 1)
    sent = key.mapInArrow(_send(buckets), BLOCKS)
    marks = sent.groupBy("bucket").applyInArrow(_settle(buckets), PARTS).groupBy("part").applyInArrow(_gather, MARKS)
    rest = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*rest).alias("row"), "text", F.coalesce("doc_id", F.lit(LAST)).alias("id"),
                         F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"))
    joined = packed.join(marks, ["id", "version"], "left").select("row", "text", "marks")
    schema = joined.select("row", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(_cut, schema).select(*[f"row.`{c}`" if c != "text" else c for c in docs.columns], "n_words", "n_removed")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of the words that stay."""
    cut = remove_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    kept = F.array_join(F.array_remove(F.split("text", r"[ \t-\r]+"), ""), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
