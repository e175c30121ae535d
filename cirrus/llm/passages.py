"""Removing passages that repeat anywhere in a corpus, found with suffix automata.

A window is a fixed number of consecutive words. Every window picks one of the short word
runs inside it as its anchor: the rarest, by counts over the whole corpus, and among equals
the one with the smallest hash. Equal windows pick the same anchor, wherever they stand. The
neighbouring windows of a document that pick the same run form a stretch, which is at most
two windows long, and all copies of a window lie in stretches with one anchor.

So the corpus falls into reference shards, one for each anchor. A shard that holds a single
text, however often, needs no search: all of it repeats or none does. For each other shard a
suffix automaton is built over its distinct stretches, and the stretches are matched against
it: for each word, the longest match that ends there and occurs twice. Where that match is as
long as a window, its words go. An automaton of the whole corpus would have to be sent to
every task; here each one stays as small as the texts that surround one anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.llm.words import Words, buffers, mix
from cirrus.runtime import run_folder

#: Words of a window.
WINDOW = 35
#: Words of an anchor in windows of at least that length; a power of two.
ANCHOR = 8
#: Anchors are counted in 2**COUNT_BITS cells; a task reports its fullest cells only.
COUNT_BITS, REPORTED_CELLS, KEPT_CELLS = 20, 4096, 65536
#: Bits of a place in the map of anchors: 16 MB however many anchors there are.
MAP_BITS = 27
#: Distinct stretches that a task remembers, so as not to send their text twice.
REMEMBERED = 1 << 18
_POSITION = np.uint64((1 << 28) - 1)


def _anchor_words(window: int) -> int:
    return min(ANCHOR, 1 << (window.bit_length() - 1))


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; the last words have none."""
    span = 1
    while span < length and len(hashes):
        hashes = mix(hashes[:-span] * np.uint64(3) + hashes[span:])
        span *= 2
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span : width - span + count])


def _frequency_classes(documents: DataFrame, length: int) -> np.ndarray:
    """How frequent the word runs of each cell are, from 0 (rare) to 255.

    The classes only say which runs to prefer as anchors. Any order finds the same passages,
    so it does not matter that tasks leave out cells they rarely see.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, run in buffers(text.as_py() for text in batch.column(0)):
                runs = _runs(Words(run, fold=False).hashes(), length)
                cells += np.bincount((runs >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(cells))
        top = np.argpartition(cells, -REPORTED_CELLS)[-REPORTED_CELLS:]
        top = top[cells[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(cells[top])], ["cell", "n"])

    cells = documents.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(1 << COUNT_BITS, np.uint8)
    for cell, n in cells.orderBy(F.desc("n"), "cell").limit(KEPT_CELLS).collect():
        out[cell] = min(255, int(4 * math.log2(n)))
    return out


class Stretches:
    """The stretches of several texts: runs of windows that share an anchor.

    ``first`` and ``length`` are in words, ``first`` counted over all texts; ``text`` is the
    index of the stretch's text and ``content`` a hash of what it says.
    """

    def __init__(self, texts: list[str | None], window: int, classes: np.ndarray):
        self.words = words = Words(texts, fold=False)
        size = _anchor_words(window)
        runs = _runs(words.hashes(), size)
        self.first = self.length = self.text = np.zeros(0, np.int64)
        self.anchor = self.content = np.zeros(0, np.uint64)
        if len(words.starts) < window:
            return
        rank = classes[(runs >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
        rank |= runs >> np.uint64(8) & ~_POSITION
        chosen = _smallest(rank | np.arange(len(runs), dtype=np.uint64), window - size + 1) & _POSITION
        text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        starts = np.flatnonzero(np.arange(len(chosen)) + window <= text_ends[: len(chosen)])
        if not len(starts):
            return
        chosen = chosen[starts].astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(starts) != 1))))
        self.first = starts[new]
        self.length = starts[np.concatenate((new[1:], [len(starts)])) - 1] - self.first + window
        self.text = np.searchsorted(words.offsets, self.first, side="right") - 1
        self.anchor = runs[chosen[new]]
        self.content = words.span_hashes(words.starts[self.first], words.ends[self.first + self.length - 1])

    def said(self, i: int) -> bytes:
        """The text of stretch ``i``."""
        last = self.first[i] + self.length[i] - 1
        return self.words.buffer[self.words.starts[self.first[i]] : self.words.ends[last]].tobytes()


def _anchor_map(anchors: DataFrame) -> np.ndarray:
    """Which leading bits the anchors have, as a map of fixed size."""
    cell = F.shiftrightunsigned("anchor", 64 - MAP_BITS) + 1
    maps = anchors.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for bucket, bits in maps.toLocalIterator():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _in_map(anchors: np.ndarray, cells: np.ndarray) -> np.ndarray:
    place = anchors >> np.uint64(64 - MAP_BITS)
    return cells[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _repeated_anchors(documents: DataFrame, window: int, classes: np.ndarray) -> DataFrame:
    """Anchors of more than one stretch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in buffers(text.as_py() for text in batch.column(0)):
                anchors, n = np.unique(Stretches(run, window, classes).anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counts = documents.select("text").mapInArrow(count, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    return counts.filter("n > 1")


def _stretch_rows(documents: DataFrame, window: int, classes: np.ndarray, repeated: np.ndarray) -> DataFrame:
    """The stretches of each document whose anchors may repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, run in buffers(text.as_py() for text in batch.column(2)):
                found = Stretches(run, window, classes)
                taken = np.flatnonzero(_in_map(found.anchor, repeated))
                rows = pa.array(found.text[taken] + begin)
                columns = [
                    batch.column(0).take(rows), batch.column(1).take(rows),
                    pa.array((found.first - found.words.offsets[found.text])[taken].astype(np.int32)),
                    pa.array(found.length[taken].astype(np.int32)),
                    pa.array(found.anchor[taken].view(np.int64)), pa.array(found.content[taken].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "first", "length", "anchor", "content"])

    schema = "doc_id bigint, text_key bigint, first int, length int, anchor bigint, content bigint"
    return documents.mapInArrow(find, schema)


def _stretch_texts(documents: DataFrame, window: int, classes: np.ndarray, mixed: np.ndarray) -> DataFrame:
    """What the stretches around the mapped anchors say, once per task."""

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[tuple[int, int]] = set()
        for batch in batches:
            for _, run in buffers(text.as_py() for text in batch.column(0)):
                found = Stretches(run, window, classes)
                rows = []
                for i in np.flatnonzero(_in_map(found.anchor, mixed)):
                    key = int(found.anchor[i].view(np.int64)), int(found.content[i].view(np.int64))
                    if key not in told:
                        told.add(key)
                        rows.append((*key, found.said(i)))
                if len(told) > REMEMBERED:
                    told.clear()
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                kinds = (pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "content", "said"])

    return documents.select("text").mapInArrow(tell, "anchor bigint, content bigint, said binary")


def longest_repeats(texts: list[list], copies: list[int]) -> list[list[int]]:
    """For each word of each text, the length of the longest match ending there that occurs twice.

    ``copies`` says how often each text occurs. One suffix automaton holds all texts, parted
    by separators that occur once.
    """
    after: list[dict] = [{}]
    link, length, seen, ends = [-1], [0], [0], []
    last = 0
    for number, (text, n) in enumerate(zip(texts, copies, strict=True)):
        for word in (*text, number):
            state = len(after)
            after.append({})
            length.append(length[last] + 1)
            seen.append(n)
            link.append(0)
            at = last
            while at >= 0 and word not in after[at]:
                after[at][word] = state
                at = link[at]
            if at >= 0:
                target = after[at][word]
                if length[target] != length[at] + 1:
                    copy = len(after)
                    after.append(after[target].copy())
                    length.append(length[at] + 1)
                    seen.append(0)
                    link.append(link[target])
                    link[target] = copy
                    while at >= 0 and after[at].get(word) == target:
                        after[at][word] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            last = state
            ends.append(state)
    order = sorted(range(1, len(after)), key=length.__getitem__)
    for state in reversed(order):
        seen[link[state]] += seen[state]
    repeat = [0] * len(after)
    for state in order:
        repeat[state] = length[state] if seen[state] > 1 else repeat[link[state]]
    out, at = [], 0
    for text in texts:
        out.append([min(repeat[state], i + 1) for i, state in enumerate(ends[at : at + len(text)])])
        at += len(text) + 1
    return out


def _shard_spans(rows: dict[int, list], window: int) -> Iterator[tuple[int, int, int]]:
    """Of one anchor's stretches (content: copies, text), the part of each that repeats: content, begin, end."""
    known = [(content, n, said.split()) for content, (n, said) in rows.items() if n and said is not None]
    if not known:
        return
    repeats = longest_repeats([words for _, _, words in known], [n for _, n, _ in known])
    for (content, _, _), found in zip(known, repeats, strict=True):
        ends = [i + 1 for i, length in enumerate(found) if length >= window]
        if ends:
            yield content, ends[0] - found[ends[0] - 1], ends[-1]


def _match_shards(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Build the automaton of each anchor and match its stretches; rows come ordered by anchor."""
    names = ["anchor", "content", "begin", "end"]
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())

    def packed(spans: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*spans, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    current, rows, spans = None, {}, []
    for batch in batches:
        for anchor, content, n, said in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if anchor != current:
                spans += ((current, *span) for span in _shard_spans(rows, window))
                current, rows = anchor, {}
            row = rows.setdefault(content, [0, None])
            row[0] += n
            row[1] = said if row[1] is None else row[1]
        yield packed(spans)
        spans = []
    yield packed([(current, *span) for span in _shard_spans(rows, window)])


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The repeated parts of each document: doc_id, text_key, spans.

    ``text_key`` is Spark's ``xxhash64`` of the text; ``spans`` lists (begin, end) in words,
    which may overlap. Documents without repeated passages have no row.
    """
    if window < 2:
        raise ValueError(f"a window has two words or more, got {window}")
    spark = documents.sparkSession
    folder = run_folder(spark, "passages")
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    classes = _frequency_classes(documents, _anchor_words(window))
    repeated = _anchor_map(_repeated_anchors(documents, window, classes))
    _stretch_rows(keyed, window, classes, repeated).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")

    stretches.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")
    shards = contents.groupBy("anchor").agg(F.min("content").alias("low"), F.max("content").alias("high"), F.max("n").alias("n"))
    mixed = shards.filter("low != high").select("anchor")
    texts = _stretch_texts(documents, window, classes, _anchor_map(mixed))
    copies = contents.join(mixed, "anchor", "left_semi").select("anchor", "content", "n", F.lit(None).cast("binary").alias("said"))
    rows = copies.unionByName(texts.select("anchor", "content", F.lit(0).cast("bigint").alias("n"), "said"))
    matched = rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _match_shards(batches, window), "anchor bigint, content bigint, begin int, end int"
    )
    copied = shards.filter("low = high and n > 1").select("anchor", F.col("low").alias("content"), F.lit(0).alias("begin"), F.lit(None).cast("int").alias("end"))
    spans = copied.unionByName(matched)
    found = stretches.join(spans, ["anchor", "content"]).select(
        "doc_id", "text_key", (F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.coalesce("end", "length")).alias("end")
    )
    return found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or "").encode("utf-8").split()
            depth = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                ends = spans.values.flatten()
                np.add.at(depth, ends[0].to_numpy(), 1)
                np.add.at(depth, ends[1].to_numpy(), -1)
            keep = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            kept = words if len(keep) == len(words) else [words[i] for i in keep]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        arrays = [pa.array(column, field.type) for column, field in zip(columns, list(KEPT)[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], schema=KEPT)


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without its repeated passages: doc_id, n_words, n_removed, text.

    Words are runs of characters other than ASCII white space, compared as they are. A word
    goes when some window of ``window`` consecutive words covers it and the same words also
    start anywhere else, in another document or in the same one; all copies go. What stays is
    joined by single spaces.

    A null, empty or short text loses nothing. Rows that repeat an id or a text are documents of
    their own, so their passages repeat. An id may be null. No rows give an empty result; other
    columns are ignored.
    """
    spans = repeated_spans(documents, window).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return keyed.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
