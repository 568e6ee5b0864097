"""Documents packed into training sequences of several permitted lengths.

Best-fit decreasing with variable capacities: pieces are placed from the longest
to the shortest, each into the open sequence it fills best.  If none has room, a
new sequence is opened with the length that costs least per token expected in
it; at the end every sequence shrinks to the shortest length that holds its
contents.

Documents are dealt into groups by a hash of their row's number, and each group is packed by itself.  A
group holds thousands of sequences, so what its last sequences leave empty is
small against the whole.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.llm.storage import stored

LENGTHS = (512, 1024, 2048, 4096)
#: Fixed cost of a sequence, in tokens: padding to hardware tiles, attention set-up.
SEQUENCE_COST = 16
GROUP_TOKENS = 8_000_000


def _length_to_open(size: int, left: np.ndarray, lengths: tuple[int, ...]) -> int:
    """The length of least cost per token for a new sequence that starts with ``size`` tokens.

    ``left[g]`` is the number of tokens in unplaced pieces of at most ``g`` tokens.
    """
    def cost(length: int) -> float:
        gap = length - size
        return (length + SEQUENCE_COST) / (size + min(gap, int(left[gap])))
    return min((c for c in lengths if c >= size), key=cost)


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, ...]:
    """Pack positive ``sizes`` of at most the greatest length.

    Returns for each piece its sequence, its first token's place there, and the
    sequence's final length.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    order = np.argsort(-sizes, kind="stable")
    tokens_by_size = np.bincount(sizes, minlength=longest + 1) * np.arange(longest + 1)
    unplaced = np.cumsum(tokens_by_size)
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []        # (free tokens, sequence), ascending
    used: list[int] = []
    for i in order.tolist():
        size = int(sizes[i])
        unplaced[size:] -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, s = room.pop(at)
        else:
            free, s = _length_to_open(size, unplaced, lengths), len(used)
            used.append(0)
        sequence[i], place[i] = s, used[s]
        used[s] += size
        if free > size:
            insort(room, (free - size, s))
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)
    return sequence, place, final[sequence] if used else np.empty(0, np.int64)


def pack_sequences(documents: DataFrame, size: str = "n_tokens", key: str = "doc_id",
                   lengths: tuple[int, ...] = LENGTHS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece: key, start, n_tokens, pack_group, sequence, place, sequence_length.

    A document longer than the greatest length is cut into pieces of that
    length and a rest; ``start`` is the piece's first token in the document,
    ``place`` its first token in the sequence.  (pack_group, sequence) names a
    sequence.  Documents without tokens keep one row, with no sequence.  Rows
    that repeat a key or lack one are packed one by one.  Other columns are dropped.
    """
    longest = max(lengths)
    # sizes may be costly to compute and are needed twice
    sized = stored(documents.select(
        F.col(key).alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row")), "pack-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    groups = total // group_tokens + 1
    pieces = sized.select(
        "key", "size", "row",
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)),
                             F.lit(longest).cast("long"))).alias("start")).select(
        "key", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("n_tokens"),
        F.pmod(F.xxhash64("row", "start"), F.lit(groups)).alias("pack_group"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "start", "n_tokens"], ignore_index=True)
        full = group["n_tokens"].to_numpy() > 0
        for name, values in zip(("sequence", "place", "sequence_length"),
                                best_fit(group["n_tokens"].to_numpy()[full], lengths)):
            column = pd.Series(pd.NA, index=group.index, dtype="Int64")
            column[full] = values
            group[name] = column
        return group

    key_type = sized.schema["key"].dataType.simpleString()
    return (pieces.groupBy("pack_group").applyInPandas(
        pack, f"key {key_type}, start long, n_tokens long, pack_group long, sequence long, "
              "place long, sequence_length long").withColumnRenamed("key", key))
