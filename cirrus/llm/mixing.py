"""Mix sources to target weights by hash thresholds.

Every document has a fixed place on a line, the hash of its id. A source's share of the mix
is what lies below a threshold on that line. Thresholds come from histograms: words are
summed by source and hash bucket, the bucket where the running sum passes the target is cut
into finer buckets, and only its documents are summed again. No document is sorted, a
source's size does not matter to any single task, and a larger budget's mix contains the
smaller one's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.runtime import run_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a document may be used.
BUDGET = 1.5
MOST_REPEATS = 2
#: A bucket is cut into 2**BITS at each of LEVELS levels: 2**36 places in all.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS
) -> DataFrame:
    """Target words per source, from one row (source, source_size) per source.

    The budget is shared by weight. A source's target stops at ``most`` times its size and
    the rest is shared again by weight. That settles at one level: the largest budget per
    unit of weight found with the sources, in order of size per weight, filled up so far.
    """
    by_code_point = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weighed = sizes.withColumn("_rank", F.row_number().over(by_code_point) - 1).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    )
    filling = Window.orderBy(F.col("source_size") / F.col("_weight"), "_rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = budget * F.sum("source_size").over(everywhere) - F.coalesce(
        most * F.sum("source_size").over(before), F.lit(0.0)
    )
    return (
        weighed.withColumn("_level", left / F.sum("_weight").over(onwards))
        .withColumn("_level", F.max("_level").over(everywhere))
        .select(
            "source",
            "source_size",
            F.least(most * F.col("source_size"), F.col("_level") * F.col("_weight")).alias("target"),
        )
    )


def _bucket(level: int) -> Column:
    """The document's bucket at a level: the next BITS bits of its place."""
    return F.shiftrightunsigned("_place", BITS * (LEVELS - 1 - level)).bitwiseAND((1 << BITS) - 1)


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, source, size (words), source_size, target (of the source) and taken: the
    size times the number of times the document is used. All of a source's documents are
    used as often as its target holds them whole, and those below its threshold once more.
    The document on the threshold joins if that brings the source nearer to its target.

    The choice depends on ids only, so reruns agree. Rows that share an id are taken
    together. Documents without words (null or empty text) take nothing. A null source is a
    source of its own. No rows give an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mix")
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id")), 64 - BITS * LEVELS)
    documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("_place")).write.parquet(
        f"{folder}/sizes"
    )
    sized = spark.read.parquet(f"{folder}/sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    source_targets(sizes, weights, budget, most).withColumn("_whole", F.least(repeats, F.lit(most))).withColumns(
        {
            "_rest": F.col("target") - F.col("_whole") * F.col("source_size"),
            "_prefix": F.lit(0).cast("long"),
        }
    ).write.parquet(f"{folder}/level0")
    for level in range(LEVELS):
        cut = _cut(sized, spark.read.parquet(f"{folder}/level{level}"), level)
        cut.write.parquet(f"{folder}/level{level + 1}")
    cuts = spark.read.parquet(f"{folder}/level{LEVELS}").withColumnRenamed("source", "_source")
    below = F.col("_place") < F.col("_prefix")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("_whole") + below.cast("long"))).cast("long").alias("taken"),
    )


def _cut(sized: DataFrame, cuts: DataFrame, level: int) -> DataFrame:
    """Refine every source's threshold by one level.

    ``_prefix`` holds the bits found so far and ``_rest`` the words still to take from the
    bucket they name. At the last level the prefix becomes the threshold itself.
    """
    known = cuts.select(F.col("source").alias("_source"), "_prefix")
    inside = F.shiftrightunsigned("_place", BITS * (LEVELS - level)) == F.col("_prefix")
    sums = (
        sized.join(known, F.col("source").eqNullSafe(F.col("_source")) & inside)
        .groupBy("source", _bucket(level).alias("_bucket"))
        .agg(F.sum("size").alias("_words"))
    )
    running = Window.partitionBy("source").orderBy("_bucket")
    passed = sums.withColumn("_upto", F.sum("_words").over(running)).select(
        F.col("source").alias("_source"), "_bucket", "_words", "_upto"
    )
    crossing = (
        passed.join(cuts.select("source", "_rest"), F.col("_source").eqNullSafe(F.col("source")))
        .filter(F.col("_upto") > F.col("_rest"))
        .groupBy("_source")
        .agg(F.min(F.struct("_bucket", "_words", "_upto")).alias("_at"))
    )
    bucket = F.coalesce(F.col("_at._bucket"), F.lit((1 << BITS) - 1))
    rest = F.col("_rest") - F.coalesce(F.col("_at._upto") - F.col("_at._words"), F.lit(0))
    prefix = F.shiftleft("_prefix", BITS) + bucket
    if level == LEVELS - 1:  # take the last bucket whole if more than half of it is wanted
        prefix = prefix + F.coalesce((2 * rest > F.col("_at._words")).cast("long"), F.lit(1))
    return cuts.join(crossing, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", "_whole", rest.alias("_rest"), prefix.alias("_prefix")
    )
