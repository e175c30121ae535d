"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each delivery of documents is digested,
reduced to one row per distinct text, anti-joined with the index on the digest and appended.
Both sides of that join lie in the same buckets, so the index is never shuffled. A second
table of the same layout counts the rows that each delivery had of each text. Digests are
SHA-256 over the text with each run of ASCII white space as one space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.columns import free_names
from cirrus.runtime import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Buckets of a new index. A bucket is one task's share of the merge join, so an index of
#: billions of digests (about 50 bytes each) wants thousands.
INDEX_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with white space runs made one space; null counts as empty."""
    normal = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(normal.cast("binary"), 256))


def _distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, smallest id and number of rows."""
    return (
        documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )


def _append(rows: DataFrame, table: str, buckets: int) -> None:
    """Append to a bucketed table, each bucket as one file.

    Rows are dealt by the number of their bucket, so a bucket is written by one task however
    many partitions there are; four partitions for each bucket seldom give a task two of them.
    """
    dealt = rows.repartition(4 * buckets, F.pmod(F.hash("digest"), F.lit(buckets)))
    dealt.write.format("parquet").mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)


def create_index(spark: SparkSession, index: str, buckets: int = INDEX_BUCKETS) -> None:
    """An empty digest index as a catalog table with its files in the shared folder, unless it exists."""
    for table, columns in ((index, "digest binary, keep_id bigint"), (f"{index}_rows", "digest binary, n bigint, delivery string")):
        if not spark.catalog.tableExists(table):
            new = spark.createDataFrame([], columns).write.format("parquet").option("path", run_folder(spark, table))
            new.bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)


def append_new(documents: DataFrame, index: str, delivery: str = "", buckets: int = INDEX_BUCKETS) -> None:
    """Add the texts of one delivery that the index does not hold yet, and count all its rows.

    An entry keeps the id of the delivery that brought the text first. A delivery appended again
    under its name, as after a stop, adds and counts nothing twice.
    """
    spark = documents.sparkSession
    texts, rows = _distinct_texts(documents), f"{index}_rows"
    _append(texts.join(spark.table(index), "digest", "left_anti").select("digest", "keep_id"), index, buckets)
    if spark.table(rows).filter(F.col("delivery") == delivery).isEmpty():
        _append(texts.select("digest", F.col("group_size").alias("n"), F.lit(delivery).alias("delivery")), rows, buckets)


def new_index_name() -> str:
    """A table name no other run uses."""
    return f"text_digests_{uuid.uuid4().hex[:12]}"


def _new_index(documents: DataFrame) -> str:
    index = new_index_name()
    create_index(documents.sparkSession, index)
    append_new(documents, index)
    return index


def duplicate_report(documents: DataFrame, index: str | None = None) -> DataFrame:
    """Each document with the document that stands for its text.

    Returns doc_id, keep_id (smallest id of equal texts), group_size, kept and text_sha256.
    ``index`` must hold the documents; without it they start a new one. A text known from an
    earlier delivery keeps the earlier id, so no new row of it is kept, and ``group_size``
    counts the rows of all deliveries.

    Null text counts as empty. Where several rows repeat the same id and text, one of them
    is kept. A null id is kept only if no row of the text has an id. No input rows give an
    empty result. Other columns are ignored.
    """
    spark, index = documents.sparkSession, index or _new_index(documents)
    digests = documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
    rows = digests.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    sizes = spark.table(f"{index}_rows").groupBy("digest").agg(F.sum("n").alias("group_size"))
    return (
        rows.join(spark.table(index).join(sizes, "digest"), "digest")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(documents: DataFrame, index: str | None = None) -> DataFrame:
    """The documents whose text is new, one row per text, with all their columns.

    Of equal texts the row with the smallest id stays. Rows that repeat both id and text
    are reduced to one of them; only those rows are shuffled with their texts. ``index`` must
    hold the documents; without it they start a new one. Columns may have any names.
    """
    spark, index = documents.sparkSession, index or _new_index(documents)
    own_id, digest, copies, own_digest = free_names(documents, "id", "digest", "copies", "own_digest")
    digests = documents.select("doc_id", text_digest(F.col("text")).alias("digest"))
    rows = digests.groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("copies"))
    first = (
        rows.join(spark.table(index), "digest")
        .filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select(F.col("doc_id").alias(own_id), F.col("digest").alias(digest), F.col("copies").alias(copies))
    )
    columns = [F.col(f"`{name}`") for name in documents.columns]
    kept = documents.withColumn(own_digest, text_digest(F.col("text"))).join(
        first, F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(own_digest) == F.col(digest))
    )
    single = kept.filter(F.col(copies) == 1).select(*columns)
    repeated = kept.filter(F.col(copies) > 1).dropDuplicates([own_digest]).select(*columns)
    return single.unionByName(repeated)
