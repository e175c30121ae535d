"""Periodic runs of words in each text, found through Lyndon words.

A run is a stretch that repeats its first words over and over and cannot be extended. Every
run holds a Lyndon word of its period's length, and that word is the longest one starting
at its place, in the order of the words or in the reverse order. The first phase of Baier's
suffix sorter groups suffixes by just these longest Lyndon words, so it yields them for all
places in one pass per order. Each one is then extended to both sides as far as the text
repeats itself.

Most text repeats nothing. A run of several periods repeats each of its three-word sequences
at a distance of at most the period, so only stretches made of such sequences are sorted;
they are found for many texts at once, and no run lies partly outside.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.words import Words, buffers, mix

#: A run has at least so many periods and at least so many words.
PERIODS, LEAST_WORDS = 4, 6


def lyndon_lengths(letters: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``letters``.

    Groups of suffixes lie side by side, in order, each named by the place where it begins.
    From the last group to the first, the members of a group are appended to the nearest
    suffix before them that belongs to a lower group, which thereby moves up.
    """
    size = len(letters)
    members: dict[int, list[int]] = {}
    group, ends, starts = [0] * size, {}, {}
    places = defaultdict(list)
    for i, letter in enumerate(letters):
        places[letter].append(i)
    begin = 0
    for letter in sorted(places):
        members[begin] = places[letter]
        for i in places[letter]:
            group[i] = begin
        ends[begin] = end = begin + len(places[letter])
        starts[end] = begin
        begin = end
    context = dict.fromkeys(members, 1)
    before, lengths, end = [-1] * size, [0] * size, size
    while end:
        begin = starts[end]
        word, calls = context[begin], {}
        for i in sorted(i for i in members[begin] if group[i] == begin):
            lengths[i] = word
            at = i - 1
            while at >= 0 and group[at] >= begin:
                at = before[at]
            before[i] = at
            if at >= 0:
                calls[at] = calls.get(at, 0) + 1
        moves = defaultdict(list)
        for at, times in calls.items():
            moves[-times, group[at]].append(at)
        for (times, old), moved in sorted(moves.items()):
            top = ends[old]
            new = top - len(moved)
            if new > old:
                ends[old], starts[new] = new, old
            ends[new], starts[top] = top, new
            members[new], context[new] = moved, context[old] - times * word
            for at in moved:
                group[at] = new
        end = begin
    return lengths


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    size, at, step = min(len(a), len(b)), 0, 16
    while at < size:
        differ = np.flatnonzero(a[at : min(at + step, size)] != b[at : min(at + step, size)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return size


def runs_of(words: Sequence, periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least ``periods`` periods (three or more) and ``least`` words."""
    numbers: dict = {}
    letters = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    back, found = letters[::-1], set()
    for order in (letters, -letters):
        roots = np.array(lyndon_lengths(order.tolist()), np.int64)
        places = np.flatnonzero(np.arange(len(letters)) + 2 * roots <= len(letters))
        again = roots[places]
        twice = (letters[places] == letters[places + again]) & (letters[places + again - 1] == letters[places + 2 * again - 1])
        known: dict[int, int] = {}
        for i in places[twice].tolist():
            period = int(roots[i])
            if i + period <= known.get(period, -1):
                continue
            end = i + period + _equal_ahead(letters[i:], letters[i + period :])
            start = i - _equal_ahead(back[len(back) - i :], back[len(back) - i - period :])
            if end - start >= 2 * period:
                known[period] = end
                if end - start >= max(least, periods * period):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(scan: Words, periods: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches (first word, end), over all texts of a scan, outside which no run lies."""
    size, hashes = 3, scan.hashes()
    count = len(hashes) - size + 1
    if count < 1:
        return
    text = np.repeat(np.arange(len(scan.offsets) - 1), np.diff(scan.offsets))
    keys = mix(mix(hashes[:count] * np.uint64(3) + hashes[1 : count + 1]) * np.uint64(3) + hashes[2:])
    keys = mix(keys + text[:count].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    gaps = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), count)
    near = np.empty(count, np.int64)
    near[order] = np.minimum(np.concatenate(([count], gaps)), np.concatenate((gaps, [count])))
    near[text[:count] != text[size - 1 :]] = count
    places = np.flatnonzero(near < count)
    while len(places):
        cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(text[places]) != 0)) + 1
        edges = np.concatenate(([0], cuts, [len(places)]))
        words = np.diff(edges) + size - 1
        keep = (near[places] * periods <= np.repeat(words, np.diff(edges))) & np.repeat(words >= least, np.diff(edges))
        if keep.all():
            for begin, length in zip(places[edges[:-1]].tolist(), words.tolist(), strict=True):
                yield begin, begin + length
            return
        places = places[keep]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())])


def find_runs(documents: DataFrame, periods: int = PERIODS, least: int = LEAST_WORDS) -> DataFrame:
    """Each document with its periodic runs and its text without the repetitions: doc_id, runs, text.

    Words are runs of characters other than ASCII white space, compared as they are and
    numbered from 0. A run is a stretch of words with smallest period ``period`` that no
    neighbouring word extends; it has at least ``periods`` periods, three or more, and ``least``
    words, six or more. ``runs`` lists them as (start, length, period), by start, then period.
    In ``text`` each run keeps its first period, and single spaces join the words.

    A null or empty text has no runs and becomes an empty one. Repeated rows give repeated
    results, an id may be null, and no rows give an empty result; other columns are ignored.
    """
    if periods < 3 or least < 6:
        raise ValueError("a run has three periods and six words or more")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in buffers(text.as_py() for text in batch.column(1)):
                scan = Words(texts, fold=False)
                words = [(text or "").encode("utf-8").split() for text in texts]
                runs: list[list[dict]] = [[] for _ in texts]
                dropped: dict[int, np.ndarray] = {}
                for begin, end in _stretches(scan, periods, least):
                    i = int(np.searchsorted(scan.offsets, begin, side="right")) - 1
                    begin, end = begin - int(scan.offsets[i]), end - int(scan.offsets[i])
                    for start, length, period in runs_of(words[i][begin:end], periods, least):
                        runs[i].append({"start": begin + start, "length": length, "period": period})
                        gone = dropped.setdefault(i, np.zeros(len(words[i]), bool))
                        gone[begin + start + period : begin + start + length] = True
                for i, gone in dropped.items():
                    words[i] = [words[i][at] for at in np.flatnonzero(~gone)]
                left = pa.array([b" ".join(kept).decode("utf-8") for kept in words], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(runs, pa.list_(RUN)), left], schema=FOUND)

    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the text left.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    ``exponent_milli`` is a thousandth of a period, rounded down. Without runs these are null.
    """
    best = F.expr("aggregate(runs, runs[0], (a, b) -> IF(b.length * a.period > a.length * b.period, b, a))")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return find_runs(documents).withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
