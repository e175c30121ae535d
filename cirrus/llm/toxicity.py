"""Toxic passages found by a conditional random field over words.

Labels say only whether a whole document is toxic. Words and word beginnings that toxic
documents share and others lack mark the training tokens; the field learns from those which
words, and which runs of words, are toxic. Its marginals give the offending offsets, and
their sum and maximum give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cirrus.llm.labelled import labelled_sample
from cirrus.llm.sequences import FEATURE_BITS, SpanTagger, fit_tagger
from cirrus.llm.words import NOT_LETTERS, Words, buffers, mix

#: Labelled documents of each class, and characters of the longest, that the model is fitted on.
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 20_000
#: Bytes of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: How much likelier (in nats) a feature's documents are if it goes with toxic ones.
EVIDENCE = 10.0
#: Marginal from which a word counts as offending.
SPAN_FROM = 0.5

_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """The tagger, and the weights of a constant, the largest marginal and the log of their sum."""

    tagger: SpanTagger
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.weights, -30, 30)))


def _features(words: Words) -> np.ndarray:
    """Feature numbers by kind and word."""
    kinds = [words.hashes(), *(words.hashes(length) for length in BEGINNINGS)]
    shift = np.uint64(64 - FEATURE_BITS)
    return np.stack([(mix(kind + np.uint64(i)) >> shift).astype(np.int64) for i, kind in enumerate(kinds)])


def _sentences(words: Words) -> np.ndarray:
    """The first word of each sentence. A new text begins a new one."""
    passed = np.cumsum(_SENTENCE_END[words.buffer])[words.starts]
    return np.flatnonzero(np.diff(passed, prepend=-1))


def _gathered(words: Words, chances: np.ndarray) -> np.ndarray:
    """For each text a constant, its largest marginal and the log of one plus their sum."""
    out = np.zeros((len(words.offsets) - 1, 3))
    out[:, 0] = 1
    filled = np.flatnonzero(np.diff(words.offsets))
    if len(filled):
        at = words.offsets[filled]
        out[filled, 1] = np.maximum.reduceat(chances, at)
        out[filled, 2] = np.log1p(np.add.reduceat(chances, at))
    return out


def _fit_scores(found: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly held back from certainty."""
    fitted = np.zeros(found.shape[1])
    weights = weights / max(weights.mean(), 1e-9) if len(weights) else weights
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(found @ fitted, -30, 30)))
        slope = found.T @ (weights * (labels - chance)) - 0.1 * fitted
        bend = (found.T * (weights * chance * (1 - chance))) @ found + 0.1 * np.eye(len(fitted))
        fitted = fitted + np.linalg.solve(bend, slope)
    return fitted


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on up to ``rows`` documents of each class that are at most ``SAMPLE_CHARS`` long.

    That sample, texts included, reaches the driver. Without toxic examples every document
    gets a low score.
    """
    found = labelled_sample(documents, labels, label, rows, SAMPLE_CHARS).toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    toxic, weights = found["label"].to_numpy().astype(float), found["weight"].to_numpy().astype(float)
    scans = [(first, Words(run, NOT_LETTERS)) for first, run in buffers(found["text"].to_pylist())]
    features = [_features(words) for _, words in scans]
    size = 1 << FEATURE_BITS
    with_toxic, with_any = np.zeros(size), np.zeros(size)
    for (first, words), kinds in zip(scans, features, strict=True):
        for i in range(len(words.offsets) - 1):
            own = np.unique(kinds[:, words.offsets[i] : words.offsets[i + 1]])
            with_any[own] += 1
            with_toxic[own] += toxic[first + i]
    share = toxic.mean() if len(toxic) else 0.5
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = np.where(with_toxic > 0, with_toxic * np.log(with_toxic / (with_any * share)), 0)
        clean = with_any - with_toxic
        evidence += np.where(clean > 0, clean * np.log(clean / (with_any * (1 - share))), 0)
    marks = (evidence >= EVIDENCE) & (with_toxic > 0.8 * with_any)
    # Sentences with a marked word, and every tenth of the others, teach the field.
    columns, chains, tags, tokens = [], [], [], 0
    for (first, words), kinds in zip(scans, features, strict=True):
        text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
        tag = marks[kinds].any(0) & (toxic[first + text] > 0)
        starts = _sentences(words)
        if not len(starts):
            continue
        lengths = np.diff(np.append(starts, len(tag)))
        taken = np.logical_or.reduceat(marks[kinds].any(0), starts) | (np.arange(len(starts)) % 10 == 0)
        columns.append(kinds[:, np.repeat(taken, lengths)])
        tags.append(tag[np.repeat(taken, lengths)])
        own = np.concatenate(([0], np.cumsum(lengths[taken])))
        chains.append(tokens + own[:-1])
        tokens += own[-1]
    empty = np.zeros((1 + len(BEGINNINGS), 0), np.int64)
    tagger = fit_tagger(
        np.concatenate([empty, *columns], 1),
        np.concatenate([np.zeros(0, np.int64), *chains]).astype(np.int64),
        np.concatenate([np.zeros(0), *tags]),
    )
    gathered = [
        _gathered(words, tagger.marginals(kinds, _sentences(words))[0]) for (_, words), kinds in zip(scans, features, strict=True)
    ]
    return ToxicityModel(tagger, _fit_scores(np.concatenate([np.zeros((0, 3)), *gathered]), toxic, weights))


def _spans(words: Words, chances: np.ndarray) -> list[list[dict]]:
    """Character offsets of offending words by text; neighbours in a sentence form one span."""
    out: list[list[dict]] = [[] for _ in range(len(words.offsets) - 1)]
    at = np.flatnonzero(chances >= SPAN_FROM)
    if not len(at):
        return out
    characters = np.concatenate(([0], np.cumsum((words.buffer & 0xC0) != 0x80)))
    texts = np.searchsorted(words.offsets, at, side="right") - 1
    base = characters[words.text_starts[texts]]
    starts, ends = characters[words.starts[at]] - base, characters[words.ends[at]] - base
    sentences = np.searchsorted(_sentences(words), at, side="right")
    last = (-2, -1)
    for word, text, sentence, start, end in zip(at.tolist(), texts.tolist(), sentences.tolist(), starts.tolist(), ends.tolist(), strict=True):
        if last == (word - 1, sentence):
            out[text][-1]["end"] = end
        else:
            out[text].append({"start": start, "end": end})
        last = (word, sentence)
    return out


SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``documents``, a toxicity score (0 to 1) and the offending spans.

    Spans are character offsets (end exclusive) into the whole text. Null, empty and
    wordless texts have no spans and the lowest score. Repeated rows give repeated results;
    no rows give an empty result.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in buffers(text.as_py() for text in batch.column(len(keep))):
                words = Words(run, NOT_LETTERS)
                chances = model.tagger.marginals(_features(words), _sentences(words))[0]
                columns = [column.slice(first, len(run)) for column in batch.columns[: len(keep)]]
                columns += [pa.array(model.scores(_gathered(words, chances))), pa.array(_spans(words, chances), _SPANS)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "score", "spans"])

    schema = StructType([*documents.select(*keep).schema.fields, StructField("score", DoubleType()), StructField("spans", SPANS)])
    return documents.select(*keep, F.col("text").alias("_scored_text")).mapInArrow(scored, schema)
