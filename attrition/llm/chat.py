"""Chat logs to training texts: snapshots of one conversation are collapsed to the longest before rendering.

A chat service logs a conversation again after every turn, so most logged
conversations begin a longer one.  A rolling hash over the turns gives each
prefix one value.  A conversation whose whole hash is a proper prefix of
another one goes, and of equal conversations the smallest id stays.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.session import materialize

#: How a turn is written, given its role and text.
TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def prefix_hashes(turns: list[dict]) -> list[int]:
    """A 64-bit hash of the first turn, the first two, and so on.  Null roles and texts differ from empty ones."""
    state, out = hashlib.blake2b(digest_size=8), []
    for turn in turns:
        for part in (turn["role"], turn["text"]):
            raw = b"" if part is None else part.encode("utf-8", "surrogatepass")
            state.update(f"{'-' if part is None else len(raw)}:".encode() + raw)
        out.append(int.from_bytes(state.digest(), "little", signed=True))
    return out


def rendered_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, turns, snapshots, text) of every conversation that is no prefix of a longer one.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are ordered by number, nulls first; repeated rows count once, and
    different rows of one number follow each other by role and text.  Rows
    with a null conv_id belong to no conversation and go.  Null roles and
    texts are rendered empty.  ``snapshots`` is the number of logged
    conversations equal to this one, itself included.  A conversation becomes
    one text, so its turns are gathered in one row.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def hashed(batches):
        for batch in batches:
            hashes = [prefix_hashes(t) for t in batch.column(1).to_pylist()]
            texts = ["".join(template.format(role=x["role"] or "", text=x["text"] or "") for x in t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int64())), pa.array(texts)],
                                             ["conv_id", "hashes", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    logs = materialize(gathered.mapInArrow(hashed, f"conv_id {kind}, hashes array<long>, text string"), "conversations")
    size = F.size("hashes")
    whole = logs.select("conv_id", size.alias("turns"), F.element_at("hashes", -1).alias("hash"))
    kept = whole.groupBy("turns", "hash").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots"))
    begun = (logs.select(F.posexplode(F.slice("hashes", F.lit(1), size - 1)).alias("at", "hash"))
             .select((F.col("at") + 1).alias("turns"), "hash").distinct())
    kept = kept.join(begun, ["turns", "hash"], "left_anti")
    return kept.join(logs.select("conv_id", "text"), "conv_id").select("conv_id", "turns", "snapshots", "text")
