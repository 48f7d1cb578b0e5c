"""Exact set-similarity join of texts on word n-grams, with PartEnum signatures.

Texts link when the Jaccard similarity of their word-shingle sets reaches a
percentage.  Set sizes are cut into bands.  Within a band two similar sets
differ in at most ``k`` elements, so if the element domain is split into
``(k + 1) / 2`` parts, some part holds at most one difference; cut that part
into three and two of the thirds agree.  Every (part, pair of thirds) becomes
one signature, and similar sets are certain to share one.

Two thirds without any element would make a signature that unrelated sets
share.  There are a few parts more than differences need, so a set does
without such signatures as long as no more of its parts can cause them.

Sharing a signature only nominates a pair.  Pairs are then sifted with a
parity bitmap, whose differing bits never exceed the true set difference, and
verified on the whole sets.  Groups are not expanded into pairs: members are
compared with one leader, and only those still apart afterwards are compared
with each other, in blocks of bounded size that pass on likely pairs alone.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.text import lists, mix, slices, word_shingles
from attrition.session import materialize

#: 64-bit words of the parity bitmap of a set.
BITMAP_WORDS = 64
#: Members of a group are first compared on the bitmap folded to this many words.
FOLDED_WORDS = 16
#: Pairs that a task remembers, so as to pass them on once.
REMEMBERED_PAIRS = 100_000
#: Bytes that count the elements of a large set, for which the folded bitmap is too full.
COUNTERS = 512
#: Members of a group are compared in blocks of about this many.
BLOCK_MEMBERS = 500


def size_bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last set size of each band, up to ``largest``.

    A band is wide enough that similar sets lie in one band or in two
    neighbouring ones.
    """
    first, last, at = [], [], 1
    while at <= largest:
        first.append(at)
        last.append(max(at, at * 100 ** 2 // percent ** 2))
        at = last[-1] + 1
    return np.array(first or [1]), np.array(last or [1])


def spare_parts(needed: np.ndarray) -> np.ndarray:
    """How many parts are added to those that differences need: the number of parts that a set may leave nearly empty."""
    return np.where(needed > 1, needed // 5 + 2, 0)


def _band_signatures(hashes: np.ndarray, ends: np.ndarray, band: np.ndarray, largest: np.ndarray,
                     percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets (hashes ascend within a set), each as a member of ``band``."""
    sizes = np.diff(ends)
    differences = (100 - percent) * 2 * largest // (100 + percent)
    needed = np.maximum(1, (differences + 2) // 2)
    spare = spare_parts(needed)
    parts = needed + spare
    base = np.concatenate([[0], np.cumsum(parts)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    high, low = hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)
    part = ((high * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    third = (low * np.uint64(3)) >> np.uint64(32)
    cell_ends = np.concatenate([[0], np.cumsum(np.bincount(base[owner] + part, minlength=base[-1]))])
    value = mix(hashes)
    filled = np.bincount((base[owner] + part) * 3 + third.astype(np.int64), minlength=3 * base[-1]).reshape(-1, 3) > 0
    sums = []
    for i in range(3):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(third == i, value, np.uint64(0)))])
        sums.append(running[cell_ends[1:]] - running[cell_ends[:-1]])
    whole = sums[0] + sums[1] + sums[2]
    cell_set = np.repeat(np.arange(len(sizes)), parts)
    seed = mix((band[cell_set].astype(np.uint64) << np.uint64(32)) + (np.arange(base[-1]) - base[cell_set]).astype(np.uint64))
    # Without differences the whole set is the signature; otherwise each third is left out once.
    exact = differences[cell_set] == 0
    out = np.stack([np.where(exact, whole, whole - sums[i]) + np.uint64(i) for i in range(3)], axis=1)
    out = mix(out ^ seed[:, None])
    # At least one part more than the spare ones has one difference at most.  If all its elements lie in one third, what
    # agrees may be two empty thirds; a set with no more such parts than spare ones agrees in something else as well.
    single = filled.sum(axis=1) <= 1
    certain = np.bincount(cell_set, single & ~exact, minlength=len(sizes)) <= spare
    empty = np.stack([~filled[:, (i + 1) % 3] & ~filled[:, (i + 2) % 3] for i in range(3)], axis=1)
    used = ~(empty & certain[cell_set][:, None])
    used[exact] = [True, False, False]
    return out[used], np.concatenate([[0], np.cumsum(used.sum(1))])[base]


def _select(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = np.repeat(chosen, np.diff(ends))
    return values[keep], np.concatenate([[0], np.cumsum(np.diff(ends)[chosen])])


def signatures(hashes: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each set: (values, end offsets).  Empty sets have none."""
    sizes = np.diff(ends)
    first, last = size_bands(int(sizes.max(initial=1)) * 100 // percent + 1, percent)
    band = np.searchsorted(first, np.maximum(sizes, 1), "right") - 1
    own, own_ends = _band_signatures(hashes, ends, band, last[band], percent)
    # A set near the top of its band may be similar to sets of the next one.
    above = np.minimum(band + 1, len(first) - 1)
    near = (sizes > 0) & (above > band) & (sizes * 100 >= percent * first[above])
    some, some_ends = _select(hashes, ends, near)
    more, more_ends = _band_signatures(some, some_ends, above[near], last[above[near]], percent)
    counts = np.where(sizes > 0, np.diff(own_ends), 0)
    own, _ = _select(own, own_ends, sizes > 0)
    extra = np.zeros(len(sizes), np.int64)
    extra[near] = np.diff(more_ends)
    row = np.concatenate([np.repeat(np.arange(len(sizes)), counts), np.repeat(np.arange(len(sizes)), extra)])
    order = np.argsort(row, kind="stable")
    return np.concatenate([own, more])[order], np.concatenate([[0], np.cumsum(counts + extra)])


def _bitmaps(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Parity bitmap of each set: bit ``h mod 4096`` flips with every element ``h``."""
    bits = BITMAP_WORDS * 64
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    at = owner * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=(len(ends) - 1) * bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _counted_from(percent: int) -> int:
    """The set size from which counters are kept.  Folded bitmaps of unrelated sets differ in half their bits, which must be too many."""
    return FOLDED_WORDS * 64 // 2 * (100 + percent) // (200 - 2 * percent) * 3 // 4 * percent // 100


def _counters(hashes: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """For each chosen set, how many elements have each hash modulo ``COUNTERS``, at most 255; null for the others."""
    values, own = _select(hashes, ends, chosen)
    owner = np.repeat(np.arange(len(own) - 1), np.diff(own))
    counts = np.bincount(owner * COUNTERS + (values % np.uint64(COUNTERS)).astype(np.int64), minlength=(len(own) - 1) * COUNTERS)
    flat = np.minimum(counts, 255).astype(np.uint8).tobytes()
    out = np.full(len(chosen), None, object)
    out[chosen] = [flat[i:i + COUNTERS] for i in range(0, len(flat), COUNTERS)]
    return pa.array(out, pa.binary())


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of each text."""
    def sets(batches):
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                hashes, ends = word_shingles(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], lists(hashes, ends)],
                                                 ["id", "shingles"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sets, "id long, shingles array<long>")


def _set_hashes(hashes: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(seed)))])
    return (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, 128-bit set hash, parity bitmap and, of large sets, counters."""
    def profile(batches):
        for batch in batches:
            for first, last, data, offsets in slices(batch.column(1)):
                hashes, ends = word_shingles(data, offsets, words)
                whole = [pa.array(_set_hashes(hashes, ends, i)) for i in (1, 2)]
                step = np.arange(last - first + 1) * BITMAP_WORDS
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(np.diff(ends)), *whole, lists(_bitmaps(hashes, ends), step),
                     _counters(hashes, ends, np.diff(ends) >= _counted_from(percent))],
                    ["id", "n_shingles", "set_a", "set_b", "bitmap", "counters"])

    return docs.mapInArrow(profile, "id long, n_shingles long, set_a long, set_b long, bitmap array<long>, counters binary")


def _emitted(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, set_a) of the texts' sets; equal sets of one task emit once."""
    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                hashes, ends = word_shingles(data, offsets, words)
                sets = _set_hashes(hashes, ends, 1)
                fresh = np.zeros(len(sets), bool)
                for i, key in enumerate(sets.tolist()):
                    fresh[i] = key not in seen
                    seen.add(key)
                values, rows = signatures(*_select(hashes, ends, fresh), percent)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.repeat(sets[fresh], np.diff(rows)))],
                                                 ["signature", "set_a"])

    return docs.select("text").mapInArrow(emit, "signature long, set_a long")


def _folded(profiles: DataFrame, words: int, *more: str) -> DataFrame:
    """The profiles with bitmaps of ``words`` words: exclusive-or of the parts of a parity bitmap is the parity bitmap over fewer bits."""
    fold = lambda i: reduce(Column.bitwiseXOR, [F.col("bitmap")[k] for k in range(i, BITMAP_WORDS, words)])
    return profiles.select("id", "n_shingles", F.array(*[fold(i) for i in range(words)]).alias("bitmap"), *more)


def _sifted(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """(a, b, n_a, n_b): the pairs whose bitmaps allow the similarity.  Short bitmaps are tried first; they rule out most small sets."""
    for words in (FOLDED_WORDS, BITMAP_WORDS):
        short = _folded(profiles, words)
        side = lambda x: short.select(F.col("id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bitmap").alias(f"bits_{x}"))
        flipped = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(words)), F.lit(0))
        possible = (F.col("n_a") + F.col("n_b")) * (100 - percent)
        pairs = materialize(pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                            .where(flipped * (100 + percent) <= possible).select("a", "b", "n_a", "n_b"), "similar-pairs")
    return pairs


def _verified(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""
    sifted = _sifted(pairs, profiles, percent)
    # Written first, so that its size is known when the join is planned: texts are not shuffled for a few ids.
    needed = materialize(sifted.select(F.col("a").alias("id")).union(sifted.select("b")).distinct(), "similar-ids")
    sets = materialize(shingle_sets(texts.join(needed, "id", "left_semi"), "id", "text", words), "shingle-sets")
    both = (sifted.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (both.select("a", "b", "n_a", "n_b", common.alias("common"))
            .where(F.col("common") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


def _compared(members: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one signature but different components whose bitmaps and counters allow the similarity.

    ``members`` has signature, id, component and ``left``, the members of the
    group.  A group is dealt into blocks, and each pair of blocks is one row.
    """
    blocks = F.ceil(F.col("left") / BLOCK_MEMBERS)
    dealt = (members.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .join(_folded(profiles, FOLDED_WORDS, "counters"), "id"))
    cells = (dealt.groupBy("signature", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
             .agg(F.collect_list(F.struct("id", "component", "n_shingles", "block", "bitmap", "counters")).alias("members")))

    def compare(batches):
        passed_on: set[tuple[int, int]] = set()  # likely pairs share many signatures
        for batch in batches:
            x, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for i, cell in enumerate(batch.column(2)):
                ids, component, size, block = (cell.values.field(k).to_numpy() for k in range(4))
                bits = cell.values.field(4).flatten().to_numpy().reshape(-1, FOLDED_WORDS)
                one, two = np.flatnonzero(block == x[i]), np.flatnonzero(block == y[i])
                flipped = np.zeros((len(one), len(two)), np.int64)
                for k in range(FOLDED_WORDS):
                    flipped += np.bitwise_count((bits[one, k, None] ^ bits[None, two, k]).view(np.uint64))
                likely = flipped * (100 + percent) <= (size[one, None] + size[None, two]) * (100 - percent)
                a, b = np.nonzero(likely & (component[one, None] != component[None, two]))
                a, b = one[a], two[b]
                # Sets of one element more differ in one count by one, so counts never differ by more than the sets do.
                counters = cell.values.field(5)
                counted = counters.is_valid().to_numpy(zero_copy_only=False)
                counts = np.frombuffer(b"".join(counters.drop_null().to_pylist()), np.uint8).reshape(-1, COUNTERS).astype(np.int16)
                place = np.cumsum(counted) - 1
                both = np.flatnonzero(counted[a] & counted[b])
                for some in np.array_split(both, len(both) // 4096 + 1):
                    apart = np.abs(counts[place[a[some]]] - counts[place[b[some]]]).sum(axis=1)
                    a[some[apart * (100 + percent) > (size[a[some]] + size[b[some]]) * (100 - percent)]] = -1
                a, b = ids[a[a >= 0]], ids[b[a >= 0]]
                pairs = set(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist())) - passed_on
                if len(passed_on) > REMEMBERED_PAIRS:
                    passed_on.clear()
                passed_on |= pairs
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    return cells.select("x", "y", "members").mapInArrow(compare, "a long, b long")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``: the group of texts that it is linked with.

    Two texts link when 100 * |A and B| >= ``percent`` * |A or B| over their
    distinct shingles of ``words`` words (A-Z read as a-z).  A text of fewer
    words has one shingle.  component_id is the smallest id that links reach.
    Ids should be unique integers; rows with a null id, a null text or a text
    without words link with nothing, and keep their own id as component_id.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = materialize(_profiles(texts, words, percent), "set-profiles")
    filled = profiles.where("n_shingles > 0 and id is not null")
    # Equal sets are one set from here on, known by its smallest id.
    classes = materialize(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n")),
                          "set-classes")
    unique = filled.join(classes.select("id"), "id", "left_semi").select("id", "n_shingles", "bitmap", "counters")
    # One exchange serves both the search for shared signatures and their members; a window spills where a group is large.
    alike = Window.partitionBy("signature")
    members = (_emitted(texts.where("id is not null"), words, percent)
               .select("signature", "set_a", F.min("set_a").over(alike).alias("low"), F.max("set_a").over(alike).alias("high"))
               .where("low <> high").select("signature", "set_a").distinct())
    groups = materialize(members.join(classes.select("set_a", "id", "n"), "set_a").select("signature", "id", "n"), "signature-groups")
    # Similar sets share many signatures; groups of the same members are one group from here on.
    kinds = groups.groupBy("signature").agg(F.count(F.lit(1)).alias("members"), F.expr("bit_xor(xxhash64(id))").alias("who"))
    kinds = kinds.groupBy("members", "who").agg(F.min("signature").alias("signature"), F.count(F.lit(1)).alias("times"))
    groups = materialize(groups.join(kinds.drop("who"), "signature"), "distinct-groups")

    # The member with most company is compared first: copies of one text gather around it.
    weights = groups.groupBy("id").agg(F.sum(F.col("members") * F.col("times")).alias("weight"))
    leaders = (groups.join(weights, "id").groupBy("signature")
               .agg(F.max_by(F.struct(F.col("id").alias("a"), F.col("n").alias("n_a")), F.struct("weight", -F.col("id"))).alias("leader"))
               .select("signature", "leader.*"))
    of_like_size = F.least("n", "n_a") * 100 >= F.greatest("n", "n_a") * percent
    pairs = groups.join(leaders, "signature").where(of_like_size).where("a <> id").select("a", F.col("id").alias("b")).distinct()
    links = materialize(_verified(pairs, unique, texts, words, percent), "set-links")
    found = connected_components(links)
    # Members that their leader did not bring together are compared with each other.
    others = (groups.join(leaders, "signature").where("a <> id").select("signature", "id")
              .join(found.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    apart = (others.groupBy("signature")
             .agg(F.count(F.lit(1)).alias("left"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("signature", "left"))
    pairs = _compared(others.join(apart, "signature"), unique, percent).distinct()
    more = materialize(_verified(pairs, unique, texts, words, percent), "set-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    found = found.withColumnRenamed("node", "id")
    classes = classes.join(found, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    return (profiles.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component"))
                    .otherwise(F.col("id")).alias("component_id")))
