"""Secrets in texts: a wide pattern finds candidates, a random forest removes the false ones.

Keys and tokens look like long runs of letters and digits, and so do checksums, file names
and compound words. The forest, trained from labelled findings, tells them apart by the
candidate's length and character transitions, by how much of it dictionary words cover, and
by its path and neighbouring words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A candidate is what is assigned to a name such as ``password`` or ``api_key``, from 6
#: characters on, or else any run of at least 20 key characters.
CANDIDATE = re.compile(
    r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|auth|private)[_\-]?key)[\w\-]{0,20}"
    r"[\"']?\s{0,4}[:=]{1,2}\s{0,4}[\"']?(?P<named>[^\s\"'<>]{6,})"
    r"|(?P<long>[A-Za-z0-9+/_\-]{20,}={0,2})"
)
#: Characters before and after a candidate in which its neighbouring words are sought.
NEAR = 40
#: Labelled findings that the forest is trained on, and its trees.
SAMPLE_ROWS, TREES = 20_000, 30
#: The dictionary holds the most frequent words of 2 to 8 letters.
DICTIONARY_WORDS, LONGEST_WORD = 2_000, 8
#: Neighbouring words and parts of the path are hashed to this many columns each.
NAME_CELLS = 16
SECRET_FROM = 0.5

FINDINGS = pa.schema(
    [("doc_id", pa.int64()), ("path", pa.string()), ("start", pa.int64()), ("candidate", pa.string()), ("before", pa.string()), ("after", pa.string())]
)


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Everything that may be a secret: doc_id, path, start (character), candidate, and the text before and after.

    Null and empty texts have none; a null path stays null. Repeated rows give repeated
    candidates.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = []
                for doc_id, where, text in zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns), strict=True):
                    for found in CANDIDATE.finditer(text or ""):
                        start, end = found.span(found.lastgroup)
                        rows.append((doc_id, where, start, text[start:end], text[max(start - NEAR, 0) : start], text[end : end + NEAR]))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, FINDINGS.types, strict=True)], schema=FINDINGS)

    schema = "doc_id bigint, path string, start bigint, candidate string, before string, after string"
    return documents.select("doc_id", F.col(path).cast("string"), "text").mapInArrow(find, schema)


def frequent_words(documents: DataFrame, count: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The dictionary: the words of 2 to 8 letters that occur most often in all documents."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counted = words.filter(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()
    return frozenset(row.word for row in counted.orderBy(F.desc("count"), "word").limit(count).collect())


def _covered(candidate: str, dictionary: frozenset[str]) -> float:
    """Share of the candidate that dictionary words cover, longest first from the left."""
    at = covered = 0
    while at < len(candidate) - 1:
        length = next((n for n in range(min(LONGEST_WORD, len(candidate) - at), 1, -1) if candidate[at : at + n] in dictionary), 0)
        covered += length
        at += length or 1
    return covered / max(len(candidate), 1)


def _cells(names: list[str]) -> np.ndarray:
    out = np.zeros(NAME_CELLS)
    for name in names:
        out[zlib.crc32(name.encode("utf-8", "replace")) % NAME_CELLS] = 1
    return out


def describe(path: str | None, candidate: str | None, before: str | None, after: str | None, dictionary: frozenset[str]) -> list[float]:
    """What the forest knows of a candidate."""
    candidate, before = candidate or "", before or ""
    codes = np.frombuffer(candidate.encode("utf-8", "replace"), np.uint8)
    kinds = np.select([(codes >= 48) & (codes < 58), (codes >= 65) & (codes < 91), (codes >= 97) & (codes < 123)], [1, 2, 3], 0)
    share = np.bincount(kinds, minlength=4) / max(len(codes), 1)
    shares = np.unique(codes, return_counts=True)[1] / max(len(codes), 1)
    words = re.findall(r"[^\W\d_]+", before.lower())[-2:] + re.findall(r"[^\W\d_]+", (after or "").lower())[:1]
    return [
        len(candidate),
        *share,
        np.count_nonzero(np.diff(kinds)) / max(len(codes), 1),
        float(-(shares * np.log2(shares)).sum()) if len(codes) else 0.0,
        _covered(candidate.lower(), dictionary),
        float(bool(re.search(r"[=:]\s*[\"']?$", before))),
        float(before.endswith(('"', "'"))),
        *_cells(words),
        *_cells(re.findall(r"\w+", (path or "").lower())),
    ]


def _described(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """``findings`` with their features as a vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("path", "candidate", "before", "after")), strict=True)
            features = [describe(*row, dictionary) for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(features, pa.list_(pa.float64()))], [*batch.schema.names, "x"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in findings.dtypes)
    described = findings.mapInArrow(add, f"{fields}, x array<double>")
    return described.withColumn("features", array_to_vector("x")).drop("x")


def fit_findings(labelled: DataFrame, dictionary: frozenset[str], rows: int = SAMPLE_ROWS) -> RandomForestClassificationModel | None:
    """A forest from labelled findings: path, candidate, before, after and is_secret (0 or 1).

    Up to ``rows`` of them are used, chosen by a hash of their content. Rows without a label
    are skipped. Unless both labels occur there is nothing to learn, and no forest.
    """
    known = labelled.select("path", "candidate", "before", "after", F.col("is_secret").cast("double").alias("label"))
    sample = known.filter("label is not null").orderBy(F.xxhash64("candidate", "before", "after", "path"), "label").limit(rows).persist()
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=8, featureSubsetStrategy="sqrt", seed=3, minInstancesPerNode=2)
    return forest.fit(_described(sample, dictionary))


def judge_findings(findings: DataFrame, forest: RandomForestClassificationModel | None, dictionary: frozenset[str]) -> DataFrame:
    """``findings`` with score (0 to 1) and is_secret; false positives stay, marked as such.

    Without a forest nothing is ruled out: every finding counts as a secret, with a null score.
    """
    if forest is None:
        return findings.select("*", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    scored = forest.transform(_described(findings, dictionary))
    score = vector_to_array("probability")[1]
    return scored.select(*findings.columns, score.alias("score"), (score >= SECRET_FROM).alias("is_secret"))
