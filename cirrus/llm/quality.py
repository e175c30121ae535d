"""Document quality by gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cirrus.llm.boosting import Trees, fit_trees
from cirrus.llm.labelled import labelled_sample
from cirrus.llm.words import Words, buffers

#: Labelled documents of each class that the trees are fitted on.
SAMPLE_ROWS = 10_000
KEEP_FROM = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".?",
    "shout": b"!",
    "comma": b",;:",
    "bar": b"|",
    "symbol": b"#$%&*+<=>@\\^_`{}~[]",
    "quote": b"'\"()-/",
    "line": b"\n",
    "other": bytes(range(128, 256)),
}
_BY_BYTE = np.zeros((256, len(_CLASSES)))
for _column, _bytes in enumerate(_CLASSES.values()):
    _BY_BYTE[list(_bytes), _column] = 1
STATISTICS = (*_CLASSES, "bytes", "words", "word_bytes", "longest_word", "distinct_words", "repeated_next", "distinct_pairs", "distinct_lines")


def text_statistics(texts: Sequence[str | None]) -> np.ndarray:
    """A row of ``STATISTICS`` per text: shares of character classes, sizes and repetition."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, run in buffers(texts):
        words = Words(run)
        hashes, lengths = words.hashes(), words.ends - words.starts
        for i, text in enumerate(run):
            if not text:
                continue
            encoded = text.encode("utf-8", "replace")
            own = hashes[words.offsets[i] : words.offsets[i + 1]]
            sizes = lengths[words.offsets[i] : words.offsets[i + 1]]
            lines = [line for line in text.split("\n") if line]
            n = max(len(own), 1)
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[first + i] = (
                *(np.bincount(np.frombuffer(encoded, np.uint8), minlength=256) @ _BY_BYTE / len(encoded)),
                np.log1p(len(encoded)),
                np.log1p(len(own)),
                sizes.mean() if len(own) else 0,
                sizes.max() if len(own) else 0,
                len(np.unique(own)) / n,
                np.count_nonzero(own[1:] == own[:-1]) / n,
                len(np.unique(pairs)) / max(len(pairs), 1),
                len(set(lines)) / max(len(lines), 1),
            )
    return out


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> Trees:
    """Trees for the 0/1 column ``label`` of ``labels``, fitted on up to ``rows`` documents of each class.

    Statistics are computed where the documents lie; the sample's numbers reach the driver.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics = text_statistics(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(statistics), pa.list_(pa.float64())), *batch.columns[1:]], ["x", "label", "weight"])

    sample = labelled_sample(documents, labels, label, rows).select("text", F.col("label").cast("double"), "weight")
    found = sample.mapInArrow(measured, "x array<double>, label double, weight double").toArrow()
    matrix = np.array(found["x"].to_pylist()).reshape(-1, len(STATISTICS))
    order = np.lexsort((found["label"].to_numpy(), *matrix.T))  # rows arrive in any order; sums must not depend on it
    return fit_trees(matrix[order], found["label"].to_numpy()[order], found["weight"].to_numpy()[order])


def score_quality(documents: DataFrame, trees: Trees, keep: Sequence[str] = ("doc_id",), score: str = "score") -> DataFrame:
    """The columns ``keep`` of ``documents`` and a probability (0 to 1) that their label is 1.

    Only the text counts. Null and empty texts get the score of a text without characters.
    Repeated rows give repeated results; no rows give an empty result.
    """
    kept = documents.select(*keep)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = trees.probabilities(text_statistics(batch.column(len(keep)).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(chances)], [*keep, score])

    schema = StructType([*kept.schema.fields, StructField(score, DoubleType())])
    return documents.select(*keep, F.col("text").alias("_scored_text")).mapInArrow(scored, schema)


def keep_good(documents: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose score is at least ``keep_from``, with their own columns."""
    scored = score_quality(documents, fit_quality(documents, labels), documents.columns, "_quality_score")
    return scored.filter(F.col("_quality_score") >= keep_from).select(*documents.columns)
