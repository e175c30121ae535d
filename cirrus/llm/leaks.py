"""Benchmark passages inside documents, paraphrased ones included.

Benchmark passages are weighted by how rare their words are in the corpus (TF-IDF over
hashed words) and projected onto their leading singular vectors, found by a distributed
randomised decomposition. Windows of every document are projected alike. What a window
says besides a benchmark passage mostly vanishes in that projection, so the cosine finds
passages within longer texts. Runs of words shared with a passage are candidates as well, so
a copy is found whatever stands around it. Candidates are then compared word by word: the
longest common subsequence must cover most of the item and, where it has one, its answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from cirrus.llm.columns import free_names
from cirrus.llm.words import Words, buffers

#: Hashed words, singular vectors kept, and spare ones that make the random projection accurate.
WORD_BITS, RANK, SPARE = 16, 64, 16
#: Words of a benchmark passage; a longer item is several. Items are compared in blocks.
PASSAGE_WORDS, BLOCK_PASSAGES = 64, 2048
#: Windows are sums of blocks of BLOCK_WORDS words; WINDOWS are their lengths in blocks.
BLOCK_WORDS, WINDOWS = 8, (2, 4, 8)
CANDIDATE_COSINE = 0.55
#: A candidate window also carries this share of the passage's latent weight, in its direction.
CANDIDATE_WEIGHT = 0.6
#: This many words in a row, shared with a passage, make a candidate whatever its cosine.
RUN_WORDS = 5
#: Shares of a passage, and of its answer, that the common subsequence must cover.
COVERED, ANSWERED = 0.7, 0.5
#: All ASCII characters but letters and digits, by byte: items may differ in their numbers only.
BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _words(texts: Sequence[str | None]) -> Words:
    """Words of the texts in one case; the hashes alone would fold only A-Z."""
    return Words([text and text.casefold() for text in texts], BETWEEN_WORDS)


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash of the RUN_WORDS words that start at each word; none for the last few."""
    total = np.zeros(max(len(hashes) - RUN_WORDS + 1, 0), np.uint64)
    for i in range(RUN_WORDS if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(total) + i]
    return total


def rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros((1 << WORD_BITS) + 1, np.int64), 0
        for batch in batches:
            for _, run in buffers(text.as_py() for text in batch.column(0)):
                words = _words(run)
                cells = _cells(words.hashes())
                for start, end in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                    seen[np.unique(cells[start:end])] += 1
                texts += len(run)
        seen[-1] = texts
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["cell", "n"])

    counts = np.zeros((1 << WORD_BITS) + 1)
    for cell, n in documents.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.01)


def _passages(benchmark: DataFrame) -> DataFrame:
    """item_id, words (hashes, in order) and answer (how many of the last are the answer) of each passage."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, answers = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            rows = []
            for item, text, answer in zip(batch.column(0).to_pylist(), texts, answers, strict=True):
                scan = _words([text, answer])
                hashes = scan.hashes().view(np.int64)
                last = len(hashes) - scan.offsets[1]
                pieces = -(-len(hashes) // PASSAGE_WORDS)
                for piece, words in enumerate(np.array_split(hashes, pieces) if pieces else ()):
                    rows.append((item, words, min(last, len(words)) if piece == pieces - 1 else 0))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item_id", "words", "answer"])

    rows = benchmark.select("item_id", "text", answer.alias("answer"))
    return rows.mapInArrow(cut, "item_id bigint, words array<bigint>, answer bigint")


def _summed(passages: DataFrame, part, rows: int, columns: int) -> np.ndarray:
    """The sum over tasks of a rows x columns matrix that ``part`` makes from a list of passages' cells.

    Each task sends the rows that are not zero; Spark adds them up by row.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            part(total, [_cells(np.array(words, np.int64).view(np.uint64)) for words in batch.column(0).to_pylist()])
        found = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total[found]), pa.list_(pa.float64()))], ["row", "x"])

    parts = passages.select("words").mapInArrow(partial, "row bigint, x array<double>")
    sums = parts.groupBy("row").agg(*(F.sum(F.col("x")[i]).alias(f"x{i}") for i in range(columns))).toArrow()
    out = np.zeros((rows, columns))
    out[sums["row"].to_numpy()] = np.stack([sums[f"x{i}"].to_numpy() for i in range(columns)], 1)
    return out


def latent_words(passages: DataFrame, weight: np.ndarray, rank: int = RANK) -> np.ndarray:
    """A vector per hashed word: its weight times its place among the leading singular vectors.

    Randomised decomposition in two distributed passes over the passages A: the range of
    A'A is probed with random vectors and made orthogonal, then A is decomposed within it.
    """
    size, width = 1 << WORD_BITS, rank + SPARE

    def probe(total: np.ndarray, passages: list[np.ndarray]) -> None:
        random = np.random.Generator(np.random.PCG64(7)).standard_normal((size, width), np.float32)
        for cells in passages:
            seen = (random[cells] * weight[cells, None]).sum(0)
            np.add.at(total, cells, weight[cells, None] * seen)

    basis = np.linalg.qr(_summed(passages, probe, size, width))[0]

    def project(total: np.ndarray, passages: list[np.ndarray]) -> None:
        for cells in passages:
            seen = (basis[cells] * weight[cells, None]).sum(0)
            total += np.outer(seen, seen)

    turn = np.linalg.eigh(_summed(passages, project, width, width))[1][:, ::-1][:, :rank]
    return (basis @ turn * weight[:, None]).astype(np.float32)


@dataclass(frozen=True)
class Passage:
    """One benchmark passage: its item, its words, and how many of the last ones are the answer."""

    item: int | None
    words: list[int]
    answer: int


def common_subsequence(wanted: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one bit per wanted word."""
    places: dict[int, int] = {}
    for i, word in enumerate(wanted):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(wanted)) - 1
    free = full
    for word in text:
        if met := free & places.get(word, 0):
            free = ((free + met) | (free - met)) & full
    return len(wanted) - free.bit_count()


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(rows, axis=1), 1e-6)


def _windows(words: Words, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of all windows of the texts, with each window's first and last word."""
    cells, counts = _cells(words.hashes()), np.diff(words.offsets)
    inside = np.arange(len(cells)) - np.repeat(words.offsets[:-1], counts)
    blocks = np.flatnonzero(inside % BLOCK_WORDS == 0)
    bounds = np.append(blocks, len(cells))
    own = np.zeros((len(blocks), vectors.shape[1]), vectors.dtype)
    for i in range(BLOCK_WORDS):  # word by word of all blocks: much faster than np.add.reduceat
        word = vectors[cells[np.minimum(blocks + i, len(cells) - 1)]]
        word[np.diff(bounds) <= i] = 0
        own += word
    sums = np.zeros((len(blocks) + 1, vectors.shape[1]))
    np.cumsum(own, axis=0, out=sums[1:])
    text_end = np.repeat(words.offsets[1:], counts)[blocks]  # one past the last word of the block's text
    last_block = np.searchsorted(blocks, text_end)
    found, starts, ends = [], [], []
    for length in WINDOWS:
        step = max(length // 2, 1) * BLOCK_WORDS
        first = np.flatnonzero(inside[blocks] % step == 0)
        last = np.minimum(first + length, last_block[first])
        found.append(sums[last] - sums[first])
        starts.append(blocks[first])
        ends.append(np.minimum(bounds[last], text_end[first]))
    return np.concatenate(found).astype(np.float32), np.concatenate(starts), np.concatenate(ends)


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_cosine: float = CANDIDATE_COSINE) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, cosine and covered, one row per pair.

    ``benchmark`` has item_id, text and perhaps answer. A document must hold the answer too
    where an item has one. ``covered`` is the share of the passage found in order. Words are
    runs of letters and digits in any case, so punctuation and layout do not matter.
    ``least_cosine`` bounds the search by meaning; word-for-word copies of five words or more
    are found without it.

    Null, empty and wordless texts hold nothing, on either side. Repeated rows give repeated
    results; an empty table on either side gives none. Other columns are ignored.
    """
    passages = _passages(benchmark)
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("item_id", LongType()), StructField("cosine", DoubleType()), StructField("covered", DoubleType())]
    )
    vectors = latent_words(passages, rarity(documents))
    out = documents.sparkSession.createDataFrame([], schema)
    block: list[Passage] = []
    for row in passages.toLocalIterator():
        block.append(Passage(row.item_id, row.words, row.answer))
        if len(block) == BLOCK_PASSAGES:
            out, block = out.unionByName(_search(documents, block, vectors, least_cosine, schema)), []
    return out.unionByName(_search(documents, block, vectors, least_cosine, schema)) if block else out


def _search(documents: DataFrame, block: list[Passage], vectors: np.ndarray, least_cosine: float, schema: StructType) -> DataFrame:
    """Search all documents for a block of passages."""
    cells = [_cells(np.array(passage.words, np.int64).view(np.uint64)) for passage in block]
    wanted = np.stack([vectors[own].sum(0) for own in cells])
    weights = _lengths(wanted)
    wanted = (wanted / weights[:, None]).T
    runs = [_runs(np.array(passage.words, np.int64).view(np.uint64)) for passage in block]
    run_keys = np.concatenate(runs)
    run_places = np.array([(number, at) for number, own in enumerate(runs) for at in range(len(own))], np.int64).reshape(-1, 2)
    order = np.argsort(run_keys, kind="stable")
    run_keys, run_places = run_keys[order], run_places[order]

    def copies(hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """Text, passage and the passage's first word there, for every run of words that they share."""
        if not len(run_keys):
            return set()
        own = _runs(hashes)
        first = np.searchsorted(run_keys, own)
        shared = np.flatnonzero(run_keys[np.minimum(first, len(run_keys) - 1)] == own)
        last = np.searchsorted(run_keys, own[shared], side="right")
        texts = np.searchsorted(offsets, shared, side="right") - 1
        found = zip(texts.tolist(), shared.tolist(), first[shared].tolist(), last.tolist(), strict=True)
        return {(text, passage, word - at) for text, word, low, high in found for passage, at in run_places[low:high].tolist()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), []
            for first, run in buffers(text.as_py() for text in batch.column(1)):
                words = _words(run)
                if not len(words.starts):
                    continue
                hashes, best = words.hashes(), {}

                def compare(text: int, passage: int, start: int, end: int, cosine: float) -> None:
                    covered = _covered(block[passage], hashes.view(np.int64), words.offsets[text : text + 2], start, end)
                    if covered:
                        key = (text, block[passage].item)
                        best[key] = max(best.get(key, (0.0, 0.0)), (covered, cosine))

                for text, passage, start in copies(hashes, words.offsets):
                    end = min(start + len(block[passage].words), words.offsets[text + 1])
                    own = vectors[_cells(hashes[max(start, words.offsets[text]) : end])].sum(0)
                    compare(text, passage, start, end, float(own @ wanted[:, passage] / _lengths(own[None])[0]))
                found, starts, ends = _windows(words, vectors)
                for at in range(0, len(found), 8192):
                    along = found[at : at + 8192] @ wanted  # cosine times the window's own length
                    lengths = _lengths(found[at : at + 8192])
                    near = (along >= CANDIDATE_WEIGHT * weights) & (along >= least_cosine * lengths[:, None])
                    for window, passage in zip(*np.nonzero(near), strict=True):
                        text = int(np.searchsorted(words.offsets, starts[at + window], side="right")) - 1
                        compare(text, passage, starts[at + window], ends[at + window], float(along[window, passage] / lengths[window]))
                rows += [(ids[first + text].as_py(), item, cosine, covered) for (text, item), (covered, cosine) in best.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names)

    return documents.select("doc_id", "text").mapInArrow(search, schema)


def _covered(passage: Passage, hashes: np.ndarray, text: np.ndarray, start: int, end: int) -> float:
    """Share of the passage found in order around a window, or 0 if too little of it or of its answer is."""
    size = len(passage.words)
    around = hashes[max(text[0], min(start, end - size) - size // 2) : min(text[1], max(end, start + size) + size // 2)].tolist()
    share = common_subsequence(passage.words, around) / size
    if share < COVERED:
        return 0.0
    answer = passage.words[size - passage.answer :] if passage.answer else []
    return share if not answer or common_subsequence(answer, around) >= ANSWERED * len(answer) else 0.0


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns.

    Each row is judged by its own text, so a missing or repeated id does not matter. Columns
    may have any names.
    """
    (found,) = free_names(documents, "leaked")
    digest = F.xxhash64("text")
    leaked = find_leaks(documents.select(digest.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(found)).distinct()
    return documents.join(leaked, digest == F.col(found), "left_anti")
