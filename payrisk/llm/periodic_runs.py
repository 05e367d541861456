"""Find stretches of text that repeat themselves with a fixed period, and keep one round of each.

A run is a stretch of words that are equal ``period`` words apart and that no neighbouring
word extends. Short periods are compared directly. Longer ones are looked for at
dyadic scales t = 4, 8, 16, ..., each in charge of periods from 3t to 6t. There a string
synchronising set picks about one position in every t/2 words by the hashes of the t words from it
on, so equal contexts are picked alike wherever they stand; two picked positions with
equal contexts propose their distance as a period, which is then extended word by word.

Where the text has a period of t/3 or less nothing is picked. Such regions are runs found at
a smaller scale; two of them that touch supply the periods which place one on the other.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm import tokens
from payrisk.session import ship_by_value

#: Periods up to this one are compared directly; the first scale takes over from there.
SHORT = 11
#: Fewer words than these are no run, whatever their period.
LEAST = 12
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
ROLL = np.uint64(0xA0761D6478BD642F)


def _equal(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on, ``step`` by step, are pairwise equal; at most ``most``."""
    n, left, width = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 8
    while len(left):
        k = n[left, None] + np.arange(width)
        i, j = (np.clip(x[left, None] + step * k, 0, len(words) - 1) for x in (a, b))
        same = (words[i] == words[j]) & (k < most[left, None])
        whole = same.all(axis=1)
        n[left] += np.where(whole, width, same.argmin(axis=1))
        left = left[whole]
        width = min(2 * width, max(8, (1 << 20) // max(len(left), 1)))
    return n


def _smallest(runs: np.ndarray) -> np.ndarray:
    """Sorted runs, each once: a stretch also has the multiples of its period, the last column."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :-1] != runs[:-1, :-1]).any(axis=1)])[:len(runs)]]


def _short(words: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) with periods up to SHORT."""
    out = []
    for q in range(1, SHORT + 1):
        edge = np.flatnonzero(np.diff(np.concatenate([[False], words[q:] == words[:-q], [False]]).view(np.int8)))
        start, size = edge[::2], edge[1::2] - edge[::2]
        long = size >= q
        out.append(np.stack([start[long], size[long] + q, np.full(long.sum(), q)], axis=1))
    return np.concatenate(out)


def _picked(ids: np.ndarray, t: int, regions: np.ndarray) -> np.ndarray:
    """The synchronising set: positions whose t + 1 next ids have their least at either end."""
    flat = np.zeros(len(ids) + 1, np.int32)
    np.add.at(flat, regions[:, 0], 1)
    np.add.at(flat, regions[:, 0] + regions[:, 1] - t + 1, -1)
    ids = np.where(np.cumsum(flat[:-1]) > 0, TOP, ids)
    least, k = ids, 1
    while k < t:
        least = np.minimum(least[:-k], least[k:])
        k *= 2
    first, last = ids[:-t], ids[t:]
    least = np.minimum(least[:len(last)], last)
    return np.flatnonzero((least < TOP) & ((least == first) | (least == last)))


def _proposed(at: np.ndarray, context: np.ndarray, t: int) -> np.ndarray:
    """(period, position) of picked positions with equal contexts, 3t to 6t words apart.

    A picked context has no period of t/3 or less, so fewer than 19 equal ones start within 6t words.
    """
    order = np.argsort(context[at], kind="stable")
    at, same = at[order], context[at][order]
    out, k = [np.empty((0, 2), np.int64)], 1
    while k < len(at):
        apart = at[k:] - at[:-k]
        near = (same[k:] == same[:-k]) & (apart < 6 * t)
        if not near.any():
            break
        near &= apart >= 3 * t
        out.append(np.stack([apart[near], at[:-k][near]], axis=1))
        k += 1
    return np.concatenate(out)


def _supplied(regions: np.ndarray, ids: np.ndarray, context: np.ndarray, t: int) -> np.ndarray:
    """(period, position) from regions of one small period d that touch: periods d apart place one on the other."""
    regions = _smallest(regions[regions[:, 1] >= 3 * t])
    out = [np.empty((0, 2), np.int64)]
    ends = regions[:, 0] + regions[:, 1]
    touch = (regions[1:, 0] <= ends[:-1]) & (regions[1:, 2] == regions[:-1, 2])
    for i in np.flatnonzero(touch):
        (start, _, d), end, second = regions[i], ends[i], regions[i + 1, 0]
        inside = end - t - np.arange(d)
        shift = second - inside[ids[inside] == ids[second]]
        if len(shift):
            period = np.arange(3 * t + (shift[0] - 3 * t) % d, 6 * t, d)
            out.append(np.stack([period, end - period], axis=1)[end - period >= start])
    pairs = np.concatenate(out)
    pairs = pairs[pairs.sum(axis=1) < len(context)]
    return pairs[context[pairs[:, 1]] == context[pairs.sum(axis=1)]]


def _extended(words: np.ndarray, pairs: np.ndarray, t: int) -> np.ndarray:
    """The runs around (period, position) pairs whose next 2t words are known to be equal."""
    period, at = np.unique(pairs, axis=0).T
    # Pairs of one period whose known words overlap are one stretch.
    new = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (at[1:] - at[:-1] > 2 * t)]))
    period, first, end = period[new], at[new], at[np.append(new[1:], len(at)) - 1] + 2 * t
    more = np.append(period[1:] == period[:-1], False)
    most = np.where(more, np.append(first[1:], 0), len(words) - period) - end
    on = _equal(words, end, end + period, 1, most)
    new = np.flatnonzero(np.concatenate([[True], ~(more & (on == most))[:-1]]))
    end = (end + on)[np.append(new[1:], len(end)) - 1]
    period, first = period[new], first[new]
    start = first - _equal(words, first - 1, first - 1 + period, -1, first)
    size = end - start + period
    return np.stack([start, size, period], axis=1)[size >= 2 * period]


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts: the text of each, and (start in the text, length, period).

    ``words`` are the texts' word hashes, one text after the other; ``first`` has each text's
    first word and the end of the last. Sorted by text, start and period.
    """
    size = np.diff(first)
    # A number of its own after each text keeps runs from reaching into the next.
    now = np.insert(words, first[1:], np.arange(len(size), dtype=np.uint64))
    texts, starts = np.arange(len(size)), first[:-1] + np.arange(len(size))
    found = []

    def keep(runs):
        text = np.searchsorted(starts, runs[:, 0], side="right") - 1
        found.append(np.column_stack([texts[text], runs[:, 0] - starts[text], runs[:, 1:]]))

    keep(_short(now))
    t, ids = 1, now
    while t < 1 << 62:
        if t >= 4:
            long = size[texts] >= 6 * t
            if not long.any():
                break
            if not long.all():
                words_of = np.repeat(long, size[texts] + 1)
                now, ids, texts = now[words_of], ids[words_of[:len(ids)]], texts[long]
                starts = np.concatenate([[0], np.cumsum(size[texts] + 1)[:-1]])
        context = tokens.mix(ids[:-t] * ROLL + ids[t:])
        if t >= 4:
            known = np.concatenate(found)
            known = known[(known[:, 3] <= t // 3) & (known[:, 2] >= t)]
            place = np.searchsorted(texts, known[:, 0])
            here = (place < len(texts)) & (texts[np.minimum(place, len(texts) - 1)] == known[:, 0])
            regions = np.column_stack([known[here, 1] + starts[place[here]], known[here, 2:]])
            at = _picked(ids, t, regions)
            pairs = np.concatenate([_proposed(at[at < len(context)], context, t), _supplied(regions, ids, context, t)])
            if len(pairs):
                keep(_extended(now, pairs, t))
        t, ids = 2 * t, context
    runs = _smallest(np.concatenate(found))
    runs = runs[runs[:, 2] >= LEAST]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return runs[:, 0], runs[:, 1:]


def _collapse(batches):
    """Adds the runs of each text and takes every word after a run's first period out of it."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        lists, texts = [], []
        for part, data, bounds in tokens.chunks(batch):
            words = tokens.Words(data, bounds)
            text, runs = runs_of(words.hashes, words.first)
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1))
            lists.append(pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(kind.value_type))))
            own = part.column("text").fill_null("").to_pylist()
            for i in np.flatnonzero(np.diff(offsets)):
                mine = runs[offsets[i]:offsets[i + 1]]
                gone = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int32)
                np.add.at(gone, mine[:, 0] + mine[:, 2], 1)
                np.add.at(gone, mine[:, 0] + mine[:, 1], -1)
                # What is cut reaches from its first word to the next word that stays.
                places = np.append(words.starts[words.first[i]:words.first[i + 1]], bounds[i + 1])
                edge = places[np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(gone[:-1]) > 0, [0]])))]
                stay = np.concatenate([[bounds[i]], edge, [bounds[i + 1]]]).reshape(-1, 2)
                own[i] = b"".join(data[a:b].tobytes() for a, b in stay).decode()
            texts += own
        at = batch.schema.get_field_index("text")
        out = batch.set_column(at, "text", pa.array(texts, pa.string()))
        yield out.append_column("runs", pa.concat_arrays(lists) if lists else pa.array([], kind))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in its text cut down to one period, and ``runs`` added.

    ``runs`` lists start (word number from 0), length and smallest period of every run of
    LEAST words and two periods or more, by start and period, as they were before the cut.
    Texts without runs are unchanged, null texts become empty. Each row is judged alone, so
    repeated rows give repeated results. A column named runs is replaced. An empty table
    stays empty.
    """
    ship_by_value(tokens)
    ship_by_value(sys.modules[__name__])
    docs = docs.drop("runs")
    rest = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *[f"`{c}`" for c in rest]).alias("row"), "text")
    runs = F.lit(None).cast("array<struct<start: bigint, length: bigint, period: bigint>>").alias("runs")
    out = packed.mapInArrow(_collapse, packed.select("row", "text", runs).schema)
    return out.select(*[F.col(f"row.`{c}`") if c != "text" else "text" for c in docs.columns], "runs")
