"""Exact Jaccard join of documents on word shingles, by size-aware heavy and light parts.

Two sets of given sizes are similar exactly when they share a certain number of shingles.
Small sets list all their subsets of that size: an equal subset is a link, and nothing is
left to verify. Large sets have too many subsets. They are found through inverted lists: in
any common order of shingles, two similar sets share one among the first few. The boundary
lies where listing subsets starts to cost more than scanning lists and verifying.

Equal sets are joined first and go on as one. Within an inverted list, sets are first
compared with the list's head; only sets that this leaves in different components are then
compared with each other. So a group of near copies costs a number of comparisons in
proportion to its size, while every link that joins two components is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cirrus.llm.columns import free_names
from cirrus.llm.components import connected_components
from cirrus.llm.words import Words, buffers, mix, shingle_hashes
from cirrus.runtime import run_folder

SHINGLE_WORDS = 5
#: Two documents link from this Jaccard similarity, in percent.
PERCENT = 80
#: What finding and verifying a set through inverted lists costs, in rows, beside its own list entries.
VERIFY_ROWS = 8
#: Fewest bits of a set's signature, and bits of a place in the map of documents whose sets are wanted.
SIGNATURE_BITS, WANTED_BITS = 1024, 24
#: Shingles are counted in 2**COUNT_BITS cells; a task reports its fullest cells only.
COUNT_BITS, REPORTED_CELLS, KEPT_CELLS = 20, 4096, 65536


def _least_partner(size: int, percent: int) -> int:
    """Shingles of the smallest set that can link with a set of this size."""
    return -(-percent * size // 100)


def _needed(size: int, other: int, percent: int) -> int:
    """Common shingles from which sets of these sizes link."""
    return -(-percent * (size + other) // (100 + percent))


def _partners(size: int, percent: int) -> range:
    return range(_least_partner(size, percent), 100 * size // percent + 1)


def subset_limit(percent: int) -> int:
    """Largest size whose sets list subsets: up to there no size costs more than its inverted lists would."""
    size = 1
    while sum(comb(size, _needed(size, other, percent)) for other in _partners(size, percent)) <= (
        size - _least_partner(size, percent) + 1 + VERIFY_ROWS
    ):
        size += 1
    return size - 1


def _subset_keys(shingles: np.ndarray, percent: int, limit: int) -> tuple[list[int], list[bool]]:
    """A key for each pair of sizes and subset, and whether the set is the larger of its pair."""
    keys, larger = [], []
    size = len(shingles)
    for other in _partners(size, percent):
        if other > limit:
            continue
        sizes = np.uint64(min(size, other) * 1000 + max(size, other))
        for subset in combinations(shingles, _needed(size, other, percent)):
            key = sizes
            for shingle in subset:
                key = mix(key * np.uint64(3) + shingle)
            keys.append(int(np.int64(key.view(np.int64))))
            larger.append(size > other)
    return keys, larger


def _frequent_cells(documents: DataFrame, words: int) -> np.ndarray:
    """How often the shingles of each frequent cell occur in all documents; 0 for other cells.

    The counts only order shingles, rare ones first. Any order gives the same links, so it
    does not matter that tasks leave out cells they rarely see.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, run in buffers(text.as_py() for text in batch.column(0)):
                hashes = Words(run).hashes()
                if len(hashes) >= words:
                    cells += np.bincount(_runs(hashes, words) >> np.uint64(64 - COUNT_BITS), minlength=len(cells))
        top = np.argpartition(cells, -REPORTED_CELLS)[-REPORTED_CELLS:]
        top = top[cells[top] > 1]
        yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(cells[top])], ["cell", "n"])

    cells = documents.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(1 << COUNT_BITS, np.float32)
    for cell, n in cells.orderBy(F.desc("n"), "cell").limit(KEPT_CELLS).collect():
        out[cell] = n
    return out


def _runs(hashes: np.ndarray, words: int) -> np.ndarray:
    total = np.full(len(hashes) - words + 1, words, np.uint64)
    for i in range(words):
        total = mix(total * np.uint64(3) + hashes[i : len(hashes) - words + 1 + i])
    return total


PRINTS = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.int64()), ("heads", pa.list_(pa.int64())),
        ("subsets", pa.list_(pa.int64())), ("larger", pa.list_(pa.bool_())), ("signature", pa.binary()),
    ]
)


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set; equal sets have equal keys."""
    with np.errstate(over="ignore"):
        return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> bytes:
    """A bit for each remainder that a shingle of the set has; two or more bits per shingle, a power of two."""
    bits = np.zeros(max(SIGNATURE_BITS, 1 << (2 * len(shingles) - 1).bit_length()), bool)
    bits[(shingles & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two signatures differ, the longer one folded to the length of the other."""
    short, long = (np.frombuffer(x, np.uint64) for x in sorted((a, b), key=len))
    return int(np.bitwise_count(short ^ np.bitwise_or.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def _prints(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """One row per document: size and key of its set, the shingles it is listed under, its subsets."""
    counts, limit = _frequent_cells(documents, words), subset_limit(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, run in buffers(text.as_py() for text in batch.column(1)):
                scan = Words(run)
                hashes, rows = scan.hashes(), []
                for i in range(len(run)):
                    shingles = shingle_hashes(hashes[scan.offsets[i] : scan.offsets[i + 1]], words)
                    size = len(shingles)
                    if not size:
                        rows.append((0, None, None, None, None, None))
                        continue
                    heads = None
                    if 100 * size // percent > limit:
                        order = np.argsort(counts[shingles >> np.uint64(64 - COUNT_BITS)], kind="stable")
                        heads = shingles[order[: size - _least_partner(size, percent) + 1]].view(np.int64)
                    subsets, larger = _subset_keys(shingles, percent, limit) if size <= limit else (None, None)
                    rows.append((size, _set_key(shingles), heads, subsets, larger, _signature(shingles)))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), PRINTS.types[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(run)), *columns], schema=PRINTS)

    schema = "doc_id bigint, n_shingles bigint, set_key bigint, heads array<bigint>, subsets array<bigint>, larger array<boolean>, signature binary"
    return documents.select("doc_id", "text").mapInArrow(describe, schema)


def _subset_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) of small sets: each set with the smallest one of the other side that has its subset."""
    rows = sets.filter("subsets is not null").select("set_key", F.explode(F.arrays_zip("subsets", "larger")).alias("s"))
    rows = rows.select("set_key", F.col("s.subsets").alias("subset"), F.col("s.larger").alias("larger"))
    firsts = rows.groupBy("subset").agg(
        F.min(F.when(~F.col("larger"), F.col("set_key"))).alias("smaller"), F.min(F.when(F.col("larger"), F.col("set_key"))).alias("bigger"),
        F.count(F.lit(1)).alias("n"),
    ).filter("n > 1")
    return rows.join(firsts, "subset")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures allow them to be similar.

    Each bit in which two signatures differ stands for a shingle that only one set has, so
    no similar pair is lost.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            differing = np.array([_differing_bits(a.as_py(), b.as_py()) for a, b in zip(*batch.columns[4:], strict=True)])
            needed = -(-percent * sizes // (100 + percent))
            keep = differing <= sizes - 2 * needed
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep))

    a, b = (sets.select(*(F.col(c).alias(f"{side}{c}") for c in ("set_key", "n_shingles", "signature"))) for side in ("a_", "b_"))
    both = pairs.join(a, F.col("a") == F.col("a_set_key")).join(b, F.col("b") == F.col("b_set_key"))
    return both.select("a", "b", "a_n_shingles", "b_n_shingles", "a_signature", "b_signature").mapInArrow(check, "a bigint, b bigint")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("a_shingles"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("b_shingles"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_shingles", "b_shingles")
    return both.mapInArrow(check, "a bigint, b bigint")


def _wanted_cell(doc_id: F.Column) -> F.Column:
    """The document's place in the map of wanted documents, from 1 as Spark's bitmaps count."""
    return F.pmod(F.coalesce(doc_id, F.lit(-1)), F.lit(1 << WANTED_BITS)) + 1


def _wanted_map(ids: DataFrame) -> np.ndarray:
    """Which remainders the wanted ids have: 2 MB at most, whatever their number."""
    cell = _wanted_cell(F.col("first_id"))
    maps = ids.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros(1 << WANTED_BITS, bool)
    for bucket, bits in maps.collect():
        own = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        out[(bucket - 1) * len(own) : bucket * len(own)] = own
    return np.packbits(out)


def _shingle_sets(documents: DataFrame, wanted: np.ndarray, words: int) -> DataFrame:
    """set_key and shingles (ascending 64-bit hashes as bytes) of the wanted documents.

    Documents that merely share a wanted one's place in the map are described too; nothing
    looks for their sets.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array([-1 if i is None else i for i in batch.column(0).to_pylist()], np.int64) % (1 << WANTED_BITS)
            taken = batch.filter(pa.array((wanted[ids >> 3] >> (7 - (ids & 7)).astype(np.uint8) & 1).astype(bool)))
            for _, run in buffers(text.as_py() for text in taken.column(1)):
                scan = Words(run)
                hashes = scan.hashes()
                sets = [shingle_hashes(hashes[start:end], words) for start, end in zip(scan.offsets[:-1], scan.offsets[1:], strict=True)]
                found = [(_set_key(shingles), shingles.tobytes()) for shingles in sets if len(shingles)]
                columns = list(zip(*found, strict=True)) or [(), ()]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary())], ["set_key", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(build, "set_key bigint, shingles binary")


def _possible(a: str, b: str, percent: int) -> F.Column:
    """Whether two entries of a list can link, by their sizes and by what lies behind the shared shingle."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    rest = F.least(size_a - F.col(f"{a}position"), size_b - F.col(f"{b}position"))
    return rest * (100 + percent) >= percent * (size_a + size_b)


def similar_groups(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document with its group: doc_id, n_shingles, component_id.

    A document's set holds its distinct runs of ``words`` words (lower-cased A-Z, parted by
    ASCII white space); a shorter text gives its whole sequence as one. Two documents link
    when 100 times their common shingles reach ``percent`` times all their shingles. The
    component is the smallest id reachable through links, the document's own included.

    Null, empty and wordless texts have no shingles and link with nothing. Repeated rows give
    repeated results. A document without an id takes its component from the others of its
    group. No rows give an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similar")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        left = written(_plausible(pairs, sets, percent), f"{name}-plausible")
        ends = left.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = _wanted_map(ends.join(first, "set_key"))
        return _verified(left, written(_shingle_sets(documents, wanted, words), f"{name}-sets"), percent)

    prints = written(_prints(documents, words, percent), "prints")
    first = prints.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = prints.join(first, "set_key").filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    entries = sets.filter("heads is not null").select(
        "set_key", F.col("n_shingles").cast("int").alias("size"), F.posexplode("heads").alias("position", "shingle")
    )
    alike = Window.partitionBy("shingle")
    head = F.min(F.struct("position", "size", "set_key")).over(alike)
    sets = written(sets.select("set_key", "n_shingles", "signature", "subsets", "larger"), "distinct")
    lists = written(
        entries.select("*", F.count(F.lit(1)).over(alike).alias("n"), head.alias("head")).filter("n > 1").select(
            "shingle", "set_key", "size", "position", F.col("head.set_key").alias("head_key"),
            F.col("head.size").alias("head_size"), F.col("head.position").alias("head_position"),
        ),
        "lists",
    )
    with_head = lists.filter((F.col("set_key") != F.col("head_key")) & _possible("", "head_", percent))
    tried = written(with_head.select(F.col("head_key").alias("a"), F.col("set_key").alias("b")).distinct(), "tried")
    small = _subset_links(sets)
    links = written(
        similar(tried, "tried")
        .unionByName(small.filter("not larger or smaller is not null").select(F.col("set_key").alias("a"), F.when(F.col("larger"), F.col("smaller")).otherwise(F.coalesce("bigger", "smaller")).alias("b"))),
        "links",
    )
    parts = written(connected_components(links), "parts")
    placed = lists.join(parts, lists.set_key == parts.node, "left").select(
        "shingle", "set_key", "size", "position", F.coalesce("component", "set_key").alias("part")
    )
    spread = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    open_lists = written(placed.join(spread, "shingle", "left_semi"), "open")
    a, b = (open_lists.select(*(F.col(c).alias(c if c == "shingle" else f"{side}_{c}") for c in open_lists.columns)) for side in "ab")
    apart = (F.col("a_part") < F.col("b_part")) & _possible("a_", "b_", percent)
    across = a.join(b, "shingle").filter(apart).select(F.col("a_set_key").alias("a"), F.col("b_set_key").alias("b")).distinct()
    more = similar(written(across, "across"), "across")
    groups = connected_components(links.unionByName(more))

    keyed = first.join(groups, first.set_key == groups.node, "left").select(
        F.col("set_key").alias("_key"), "first_id", F.coalesce("component", "set_key").alias("group")
    )
    keyed = written(keyed, "groups")
    smallest = keyed.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = keyed.join(smallest, "group").select("_key", "component_id")
    return prints.join(named, prints.set_key == named._key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows are told apart by id and text together, so a row is never dropped for another that
    shares its id, and of near copies without an id one stays. Rows that repeat both stay or go
    together. Columns may have any names.
    """
    (dropped,) = free_names(documents, "dropped")
    row_key = F.xxhash64("doc_id", "text")
    rows = documents.select(row_key.alias("doc_id"), "text")
    groups = similar_groups(rows, words, percent).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    ids = documents.select(row_key.alias("key"), F.col("doc_id").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    firsts = groups.distinct().join(ids, "key").groupBy("group").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    others = groups.distinct().join(firsts, "group").filter("key != first.key").select(F.col("key").alias(dropped))
    return documents.join(others, row_key == F.col(dropped), "left_anti")
