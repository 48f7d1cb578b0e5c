"""Document fingerprints: one-permutation MinHash with optimal densification and packed low-order bits.

Every shingle of a text is hashed once.  The hash's top bits choose a bin and
each bin keeps its smallest hash.  An empty bin copies the first filled one in
an order of its own that is fixed for all texts.  Four bits per bin are kept,
and the likeness of two fingerprints corrects for bits that agree by chance.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.operators.ordered import BUCKET, with_order_buckets

BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Low-order bits kept per bin; sixteen bins fill one 64-bit integer.
KEPT_BITS = 4
PACKED = BINS * KEPT_BITS // 64
#: Bins that an empty bin tries one by one before it ranks all filled ones.
PROBES = 8

_SHIFT = 64 - BIN_BITS
_NO_HASH = (1 << _SHIFT) - 1


def with_fingerprint(df: DataFrame, text_col: str, name: str, words: int = 5) -> DataFrame:
    """Add ``name``: the packed fingerprint of a text as an array of 64-bit integers.

    Shingles are runs of ``words`` lower-cased words; a text with fewer words
    has one shingle.  A null text or one without words has an empty array.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c != name]
    tokens = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    step = df.select(*columns, F.transform(tokens, lambda w: F.xxhash64(w)).alias("__words"))
    # Each bin's largest possible hash stands for "empty", so every bin has a smallest hash.
    empty = F.array(*[F.lit((i << _SHIFT) | _NO_HASH) for i in range(-BINS // 2, BINS // 2)])
    starts = F.sequence(F.lit(0), F.greatest(F.size("__words") - words, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(words)]))
    shingles = F.when(F.size("__words") > 0, shingles).otherwise(F.array().cast("array<bigint>"))
    step = step.select(*columns, F.sort_array(F.concat(shingles, empty)).alias("__hashes"))
    bin_of = lambda x: F.shiftright(x, _SHIFT)
    first = F.filter("__hashes", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("__hashes", i - 1))))
    step = step.select(*columns, first.alias("__bins"))
    has_hash = lambda x: x.bitwiseAND(F.lit(_NO_HASH)) != _NO_HASH
    step = step.select(*columns, "__bins", F.filter("__bins", has_hash).alias("__full"))

    def filled(x: Column, i: Column) -> Column:
        tries = [F.get("__bins", F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        ranked = F.array_min(F.transform("__full", lambda y: F.struct(F.xxhash64(i, bin_of(y)).alias("order"), y.alias("hash"))))
        kept = F.when(has_hash(x), x).otherwise(F.coalesce(*[F.when(has_hash(y), y) for y in tries], ranked["hash"]))
        # Hashed with the bin, so that bins with copies of one hash agree by chance one by one.
        return F.xxhash64(kept, i)

    step = step.select(*columns, F.when(F.size("__full") > 0, F.transform("__bins", filled)).alias("__bins"))
    # Written out word by word: a column that is used once inside a lambda would be computed anew for each element.
    pack = lambda i: F.aggregate(F.sequence(F.lit(16 * i), F.lit(16 * i + 15)), F.lit(0).cast("long"),
                                 lambda bits, k: F.shiftleft(bits, KEPT_BITS).bitwiseOR(F.get("__bins", k).bitwiseAND(F.lit((1 << KEPT_BITS) - 1))))
    packed = F.array(*[pack(i) for i in range(PACKED)])
    return step.select(*columns, F.when(F.col("__bins").isNotNull(), packed).otherwise(F.array().cast("array<bigint>")).alias(name))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, one per bin; empty for a text without words."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1.  Two texts without words are alike; one is unlike any other text."""
    differing = F.lit(0)
    for i in range(PACKED):
        bits = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        for shift in (1, 2):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        differing = differing + F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / (1 << KEPT_BITS)
    estimate = (1 - differing / BINS - chance) / (1 - chance)
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate))))


def with_next(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the struct of ``columns`` of the row with the next smaller id; the last row gets the first one's.

    Rows are cut into buckets of neighbouring ids.  The first row of each
    bucket is also added to the end of the one before.  Null ids come last;
    rows with equal ids are ordered by ``columns``.
    """
    spark = df.sparkSession
    rows = df.count()
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_order_buckets(df, id_col, max(1, rows // buckets), rows)
    heads = dealt.groupBy(BUCKET).agg(F.max(id_col).alias("__head"))
    order = Window.orderBy(F.desc(BUCKET))  # one row per bucket
    before = heads.select("__head", F.lag(BUCKET).over(order).alias("__before"), F.min(BUCKET).over(Window.partitionBy()).alias("__last"))
    # At most as many heads as buckets, so texts are not shuffled to find them.
    ends = (df.join(F.broadcast(before), F.col(id_col).eqNullSafe(F.col("__head")))
            .withColumn(BUCKET, F.coalesce("__before", "__last")).drop("__head", "__before", "__last"))
    both = dealt.withColumn("__added", F.lit(False)).unionByName(ends.withColumn("__added", F.lit(True)))
    follow = Window.partitionBy(BUCKET).orderBy("__added", F.col(id_col).desc_nulls_last(), *columns)
    return (both.withColumn("next", F.lead(F.struct(*columns)).over(follow)).where(~F.col("__added")).drop("__added", BUCKET))
