"""Documents dealt into shards of near-equal bytes, tokens and rows.

Vector bin packing: every group of documents is a vector (bytes, tokens, rows),
every shard has a residual capacity in each of the three, and the next group
goes where the dot product of the two is highest.  Groups are the documents of
one text, so copies stay together.

Packing looks at a bounded number of items whatever the size of the corpus:

* a text whose copies hold more than ``1 / BUNDLES`` of all bytes, tokens or
  rows is an item of its own (there can be at most ``3 * BUNDLES`` of them);
* all other texts are bundled by text length and by hash, which gives at most
  ``BUNDLES`` items of similar size;
* a text whose copies exceed what one shard should hold is cut into pieces.

Every document then finds its shard by joining with that small table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuslake.llm.quality_rules import NOT_BLANK
from campuslake.llm.storage import stored

BUNDLES = 4096
LENGTH_CLASSES = 16
PIECES = 64
CELLS = 256


def pack(items: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each item; ``items`` has one row of sizes per item.

    Sizes are measured as shares of their column's total, so the three weigh
    the same.  Items are placed from the largest to the smallest.  Only shards
    with room left for the item are compared; if none has, the one that would
    be the least overfull takes it.
    """
    total = np.maximum(items.sum(axis=0, dtype=np.float64), 1.0)
    share = items / total
    room = np.full((n_shards, items.shape[1]), 1.0 / n_shards)
    shard = np.zeros(len(items), dtype=np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (room >= share[i]).all(axis=1)
        best = (np.argmax(np.where(fits, room @ share[i], -np.inf)) if fits.any()
                else np.argmax((room - share[i]).min(axis=1)))
        shard[i] = best
        room[best] -= share[i]
    return shard


def _size_class(size: Column) -> Column:
    return F.least(F.lit(LENGTH_CLASSES - 1), F.floor(F.log2(size.cast("double")))).cast("int")


def assign_shards(documents: DataFrame, n_shards: int = 8, text: str = "text",
                  key: str = "doc_id", tokens: str = "n_tokens") -> DataFrame:
    """Return (key, size, text_crc32, n_words, n_tokens, shard, slot), one row per document.

    ``size`` is the text's UTF-8 bytes plus 1, ``n_tokens`` the column
    ``tokens`` of the input (none if missing).  ``slot`` counts the documents of a
    shard from 0 without gaps.  A missing text has size 1 and no words, and forms
    one group with empty texts.  Rows that
    repeat a key or lack one are placed like any other.  Other columns are dropped; join
    them back by ``key``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(documents.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.regexp_count(body, F.lit(NOT_BLANK + "+")).cast("long").alias("n_words"),
        F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("n_tokens"),
        F.xxhash64(body).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
    ), "shard-sizes")
    sums = [F.sum("size").alias("size"), F.sum("n_tokens").alias("n_tokens"),
            F.count(F.lit(1)).alias("n_rows")]
    total = rows.agg(*sums).first()
    totals = {c: max(total[c] or 0, 1) for c in ("size", "n_tokens", "n_rows")}

    large = F.lit(False)
    pieces = F.lit(1)
    for column, n in totals.items():
        large = large | (F.col(column) * BUNDLES > n)
        # a text with more than a shard's share is cut into pieces of an eighth of one
        pieces = F.when(F.col(column) * n_shards > n, F.lit(PIECES)).otherwise(pieces)
    copies = rows.groupBy("text_hash").agg(*sums)
    own = stored(copies.filter(large).select("text_hash", pieces.alias("pieces")), "shard-texts")

    # bounded by 3 * BUNDLES rows, see above
    named = rows.join(F.broadcast(own), "text_hash", "left").select(
        "key", "size", "text_crc32", "n_words", "n_tokens", "row",
        F.when(F.col("pieces").isNotNull(), F.col("text_hash")).alias("own_text"),
        F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64("row", F.lit(1)), "pieces"))
        .otherwise(_size_class(F.col("size")) * (BUNDLES // LENGTH_CLASSES)
                   + F.pmod("text_hash", F.lit(BUNDLES // LENGTH_CLASSES))).cast("int").alias("part"))
    # bounded: BUNDLES bundles, 3 * BUNDLES texts, PIECES pieces of at most 3 * n_shards of them
    items = named.groupBy("own_text", "part").agg(*sums).orderBy("own_text", "part").collect()
    shards = pack(np.array([(i.size, i.n_tokens, i.n_rows) for i in items], dtype=np.float64)
                  .reshape(-1, 3), n_shards)
    places = documents.sparkSession.createDataFrame(
        [(i.own_text, i.part, int(shard)) for i, shard in zip(items, shards)],
        "own_text long, part int, shard int")
    placed = (named.alias("n").join(
        F.broadcast(places.alias("p")),
        F.col("n.own_text").eqNullSafe(F.col("p.own_text")) & (F.col("n.part") == F.col("p.part")))
        .select("key", "size", "text_crc32", "n_words", "n_tokens", "shard",
                F.pmod(F.xxhash64("row"), F.lit(CELLS)).cast("int").alias("cell")))
    return number_slots(placed).withColumnRenamed("key", key)


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each shard, without sorting a shard in one task.

    Rows are numbered within (shard, cell); the cells' row counts, at most
    CELLS per shard, give each cell's first slot.
    """
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "cell").orderBy("key", "text_crc32", "size")
    return (placed.withColumn("at", F.row_number().over(within) - 1)
            .join(first, ["shard", "cell"])
            .withColumn("slot", F.col("first") + F.col("at"))
            .drop("cell", "at", "first"))
