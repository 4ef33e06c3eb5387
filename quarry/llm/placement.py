"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns; each claims the first slot of its order that is
still free, until none is.  A document's key hash names a slot and the slot
names the shard.  Shares differ by at most one slot, and when a shard is
added or removed few of the other slots change hands.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, so that any step walks over every slot; also the bound of the broadcast.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the owning shard for each slot.  ``slots`` must be prime."""
    if not shards or len(shards) > slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at most one for each slot")
    first = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = np.full(slots, -1, np.int32)
    left = slots
    while left:
        for shard in range(len(shards)):
            slot = first[shard]
            while owner[slot] >= 0:
                slot = (slot + step[shard]) % slots
            owner[slot] = shard
            first[shard] = (slot + step[shard]) % slots
            left -= 1
            if not left:
                break
    return owner


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of those names.

    Rows of equal key share a shard, whatever else they hold; null is a key
    like any other.  The broadcast table has ``slots`` rows at any input size.
    """
    owner = lookup_table(shards, slots)
    table = docs.sparkSession.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(*[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard")
