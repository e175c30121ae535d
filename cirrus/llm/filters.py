"""What each text filter of a corpus removes, in every order in which the filters can run.

Filters overlap: a short page may also be full of symbols. So a filter's count of removed
documents depends on which filters ran before it. The audit judges each document once by all
filters, counts documents by the set of filters they fail, and derives every order from
these few counts.

The filter for repeated texts needs all texts at once. Texts are dealt out by ranges of
their first characters, cut where texts lie dense, and each range is read into a compressed
radix trie: whole texts as paths, the smallest id at each end. A document whose text ends at
a smaller id repeats it. Copies that a task meets together are settled there by a small trie,
and only one of them travels on, so a text with very many copies doesn't fill its range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.runtime import run_folder

#: Filters by letter, with what makes a document fail.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3% of the characters are capital letters A-Z",
    "D": "holds one of the symbols # $ % & * |",
    "E": "another document with a smaller id has the same text",
}
LEAST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 200, 50, 3
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: First characters by which texts are dealt out, and bytes of text in one range.
PREFIX, RANGE_BYTES = 64, 64 << 20
#: Stands for a missing id: above all ids.
NO_ID = 1 << 63


class RadixTrie:
    """A compressed trie of whole texts with the smallest id at the end of each."""

    class Node:
        __slots__ = ("children", "label", "smallest")

        def __init__(self, label: str):
            self.label, self.children, self.smallest = label, {}, None

    def __init__(self) -> None:
        self.root = self.Node("")

    def insert(self, text: str, number: int) -> RadixTrie.Node:
        """Add a text; the node returned tells the smallest id of its copies, later ones included."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = self.Node(text[at:])
            elif not text.startswith(child.label, at):
                child = self._split(node, child, text, at)
            node, at = child, at + len(child.label)
        if node.smallest is None or number < node.smallest:
            node.smallest = number
        return node

    def _split(self, parent: RadixTrie.Node, child: RadixTrie.Node, text: str, at: int) -> RadixTrie.Node:
        """Cut an edge where the text leaves it and return the upper part."""
        low, high = 1, len(child.label)
        while high - low > 1:
            middle = (low + high) // 2
            if text.startswith(child.label[low:middle], at + low):
                low = middle
            else:
                high = middle
        upper = parent.children[text[at]] = self.Node(child.label[:low])
        child.label = child.label[low:]
        upper.children[child.label[0]] = child
        return upper


def failed_filters(text: str) -> str:
    """Letters of the filters A to D that a text fails."""
    raw = text.encode("utf-8")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        ("A" if len(words) < LEAST_WORDS else "")
        + ("B" if 100 * len(set(words)) < DISTINCT_PERCENT * len(words) else "")
        + ("C" if 100 * capitals > CAPITAL_PERCENT * len(text) else "")
        + ("D" if len(raw.translate(None, SYMBOLS)) < len(raw) else "")
    )


JUDGED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.string()), ("bytes", pa.int64()), ("text", pa.string())])


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters each document fails; its text only if no copy in the batch has a smaller id."""
    for batch in batches:
        ids, parts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        texts = [text or "" for text in batch.column(2).to_pylist()]
        trie = RadixTrie()
        numbers = [NO_ID if i is None else i for i in ids]
        ends = [trie.insert(text, number) for text, number in zip(texts, numbers, strict=True)]
        known: dict[int, str] = {}
        rows = []
        for doc_id, number, part, text, end in zip(ids, numbers, parts, texts, ends, strict=True):
            failed = known.get(id(end))
            if failed is None:
                failed = known[id(end)] = failed_filters(text)
            copy = number > end.smallest
            rows.append((doc_id, part, failed + "E" * copy, 0 if copy else len(text), None if copy else text))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, JUDGED, strict=True)], schema=JUDGED)


def _flag_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read one range of texts into a trie, then mark the documents whose text has a smaller id."""
    trie, rows = RadixTrie(), []
    for batch in batches:
        for doc_id, part, failed, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            number = NO_ID if doc_id is None else doc_id
            rows.append((doc_id, part, failed, number, trie.insert(text, number)))
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
        pa.array([row[2] + "E" * (row[3] > row[4].smallest) for row in rows], pa.string()),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed"])


def judge_documents(documents: DataFrame, part: str = "lang") -> DataFrame:
    """Each document with the filters it fails: doc_id, part, failed (letters in order, or empty).

    Texts are whole and compared exactly; a null text counts as empty, a null ``part`` as an
    empty string. A document without an id repeats any equal text that has one; rows that
    share both id and text do not repeat each other. No rows give an empty result; columns
    other than doc_id, text and ``part`` are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "filters")
    rows = documents.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), "text")
    rows.mapInArrow(_judge, "doc_id bigint, part string, failed string, bytes bigint, text string").write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    size = judged.agg(F.sum("bytes")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    open_texts = judged.filter("text is not null").select("doc_id", "part", "failed", "text")
    # Borders come from a sample of these keys; behind a prefix that very many texts share, the hash goes on.
    dealt = open_texts.repartitionByRange(ranges, F.substring("text", 1, PREFIX), F.xxhash64("text"))
    flagged = dealt.mapInArrow(_flag_copies, "doc_id bigint, part string, failed string")
    return judged.filter("text is null").select("doc_id", "part", "failed").unionByName(flagged)


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order, within each part of the corpus.

    Returns part, filter_order (letters of ``FILTERS``, run from left to right), step (from 1)
    and counts of documents: kept after the step, removed by it, redundant (failing its filter
    but removed before), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed by it though labelled good, or labelled toxic) and shapley (what its filter removes,
    summed over all orders). A part has a row for every step of every order, zeros included.

    ``labels`` has doc_id, quality and toxic; where an id repeats there, one label of 1 is
    enough. See :func:`judge_documents` for nulls and copies.
    """
    counted = judge_documents(documents, part).groupBy("doc_id", "part", "failed").agg(F.count(F.lit(1)).alias("n"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    n = F.col("n")
    masks = counted.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce(n * F.col("good"), F.lit(0))).alias("good"), F.sum(F.coalesce(n * F.col("bad"), F.lit(0))).alias("bad")
    )
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = masks.select("*", F.explode(F.lit(orders)).alias("filter_order")).select("*", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))).alias("step"))
    own = F.expr("substring(filter_order, step, 1)")
    fails, gone = F.contains("failed", own), F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")
    removed = fails & ~gone

    def total(condition: F.Column, of: F.Column = n) -> F.Column:
        return F.sum(F.when(condition, of).otherwise(0)).cast("bigint")

    # Of the filters a document fails, each comes first in equally many orders.
    share = n * factorial(len(FILTERS)) / F.greatest(F.length("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(removed).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"),
        total(removed, F.col("bad")).alias("toxic_lost"),
        total(fails, share.cast("bigint")).alias("shapley"),
    )
