"""Near-duplicate documents by a MinHash LSH forest, confirmed on the full word shingles.

Every distinct shingle set gets a MinHash signature, cut into several trees. Each tree is
one sorted order of its signature part, so the neighbours of a set are the ones that share
the longest prefix with it: deep where many sets are alike, shallow where few are. Neighbours
that share at least ``MIN_DEPTH`` values become candidates; their full sets decide.

Where many sets share those values, a set has more relatives than neighbours. If such sets are
still in different groups after that, all of them are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.components import connected_components
from panelforge.llm.repeats import LAST_ID
from panelforge.llm.words import mix, multipliers, slices, word_hashes

WORDS = 5
TREES = 16
DEPTH = 6
MIN_DEPTH = 2
NEIGHBOURS = 2
# Many sets with one prefix are compared in blocks of about so many shingles.
BLOCK_SHINGLES = 1 << 17
# Text whose shingles are held at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 21
# Bits that say which texts are wanted (4 MB), in parts of the size that Spark's bitmap functions have.
WANTED_BITS = 1 << 25
PART_BITS = 1 << 15


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    hashes, rows = word_hashes(texts)
    factors = multipliers(words, 11)
    n = max(0, len(hashes) - words + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(words):
        runs += hashes[k : k + n] * factors[k]
    runs = mix(runs)
    for begin, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if end - begin >= words:
            yield np.unique(runs[begin : end - words + 1])
        elif end > begin:
            short = (hashes[begin:end] * factors[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            yield mix(short).reshape(1)
        else:
            yield np.zeros(0, np.uint64)


def _signatures(words: int, trees: int, depth: int):
    factors = multipliers(trees * depth, 13)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                sizes, keys, parts = [], [], []
                for shingles in shingle_sets(batch.column("text"), words):
                    sizes.append(len(shingles))
                    if len(shingles) == 0:
                        keys.append(None)
                        parts.append(None)
                        continue
                    powers = _places(max(12, len(shingles).bit_length()))[: len(shingles)]
                    keys.append(int(mix((shingles * powers).sum(dtype=np.uint64)).view(np.int64)))
                    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                    for i in range(0, len(shingles), 4096):
                        part = shingles[i : i + 4096, None]
                        np.minimum(low, (part * factors).min(axis=0), out=low)
                    parts.append(mix(low).astype(">u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("text_key"),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "signature"],
                )

    return run


@lru_cache(maxsize=4)
def _places(bits: int) -> np.ndarray:
    return multipliers(1 << bits, 17)


def _tree_neighbours(min_depth: int, neighbours: int):
    """Pairs of rows next to each other in a tree's order that share a long enough prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tree = batch.column("tree").to_numpy()
            head = batch.column("head").to_numpy()
            key = batch.column("set_key").to_numpy()
            if tail is not None:
                tree, head, key = (np.concatenate(x) for x in zip(tail, (tree, head, key)))
            # The task's outer rows may have all their company elsewhere, so they are named by themselves.
            left, right = [key[-1:]], [key[-1:]]
            if tail is None:
                left, right = [key[:1], key[-1:]], [key[:1], key[-1:]]
            for k in range(1, min(neighbours, len(key) - 1) + 1):
                near = (tree[k:] == tree[:-k]) & (head[k:] == head[:-k])
                left.append(key[:-k][near])
                right.append(key[k:][near])
            tail = (tree[-neighbours:], head[-neighbours:], key[-neighbours:])
            a, b = np.concatenate(left), np.concatenate(right)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                sets = [x.tobytes() for x in shingle_sets(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "shingles"]
                )

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common = int((b[at] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _bridges(percent: int):
    """Links between components among the sets of one cell, enough to join all that belong together."""

    def run(cell: pa.Table) -> pa.Table:
        component = cell.column("component").to_numpy().copy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in cell.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Sets of widespread shingles go first: an original joins all its copies in one step.
        spread = np.add.reduceat(times[code], starts) / sizes
        mine, found = np.zeros(len(times), np.uint8), []
        for i in np.argsort(-spread, kind="stable"):
            other = component != component[i]
            if not other.any():
                break
            own = code[starts[i] : ends[i]]
            mine[own] = 1
            common = np.add.reduceat(mine[code], starts, dtype=np.int64)
            mine[own] = 0
            near = np.unique(component[other & (100 * common >= percent * (sizes + sizes[i] - common))])
            found += [(component[i], x) for x in near]
            component[np.isin(component, near)] = component[i]
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def _maybe_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text_key`` is in ``wanted``, and a few others whose keys share a bit with one.

    The bits have a fixed size and are sent to every task, so other rows go before any text is moved.
    """
    part = F.expr(f"(text_key & {WANTED_BITS - 1}L) div {PART_BITS}")
    bit = F.expr(f"text_key & {PART_BITS - 1}L")
    bits = (
        wanted.select(part.alias("part"), bit.alias("bit"))
        .repartition("part")
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = F.substring("bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return docs.join(F.broadcast(bits), (part == F.col("part")) & is_set, "left_semi")


def _crowds(sets: DataFrame, trees: int, depth: int) -> DataFrame:
    """``prefix, low, high, set_key, component, n_shingles``: cells of sets to compare, for prefixes with more sets than neighbours.

    Only prefixes whose sets are in different components count. Each block of a prefix meets
    every other block in a cell of its own, so a common prefix is spread over many tasks.
    Both uses of ``prefixes`` need the same columns, so Spark moves the signatures once for both.
    """
    prefix = F.expr(f"xxhash64(tree, substring(signature, {4 * depth} * tree + 1, {4 * MIN_DEPTH}))")
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    prefixes = sets.select("*", tree).select(prefix.alias("prefix"), "set_key", "component", "n_shingles")
    crowded = (
        prefixes.groupBy("prefix")
        .agg(
            F.count("*").alias("n"),
            F.min("component").alias("first"),
            F.max("component").alias("last"),
            F.sum("n_shingles").alias("size"),
        )
        .where(f"n > {NEIGHBOURS + 1} and first < last")
        .select("prefix", F.expr(f"least(n, ceil(size / {BLOCK_SHINGLES}))").alias("blocks"))
    )
    return (
        prefixes.join(crowded, "prefix")
        .withColumn("own", F.expr("pmod(set_key, blocks)"))
        .withColumn("met", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .where("own <> met or blocks = 1")
        .select(
            "prefix",
            F.least("own", "met").alias("low"),
            F.greatest("own", "met").alias("high"),
            "set_key",
            "component",
            "n_shingles",
        )
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = WORDS, percent: int = 75, trees: int = TREES, depth: int = DEPTH
) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id, kept`` for every row of ``docs``.

    Two texts are linked when their shingle sets share at least ``percent`` percent of their
    union. ``component`` names the connected group, ``component_id`` is its smallest
    ``doc_id`` and ``kept`` marks the row that carries it. Texts that are null, empty or only
    white space link with nothing and are always kept. Rows with a null ``doc_id`` take part;
    they are kept only in groups without any id. Repeated rows fall into one group. Other
    columns of ``docs`` are ignored; ``text_key`` is ``xxhash64`` of the text.
    """
    spark = docs.sparkSession
    store.checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    signed = docs.mapInArrow(
        _signatures(words, trees, depth),
        "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, signature binary",
    ).checkpoint()
    one = (
        signed.where("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("one"),
            F.first("signature").alias("signature"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    part = F.expr(f"substring(signature, {4 * depth} * tree + 1, {4 * depth})")
    order = (
        one.select("set_key", "signature", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
        .select("tree", part.alias("path"), "set_key")
        .repartitionByRange("tree", "path")
        .sortWithinPartitions("tree", "path", "set_key")
        .select("tree", F.xxhash64(F.expr(f"substring(path, 1, {4 * MIN_DEPTH})")).alias("head"), "set_key")
    )
    pairs = order.mapInArrow(_tree_neighbours(MIN_DEPTH, NEIGHBOURS), "a bigint, b bigint")
    pairs = pairs.distinct().checkpoint()
    wanted = (
        pairs.select(F.explode(F.array("a", "b")).alias("set_key"))
        .distinct()
        .join(one, "set_key")
        .select("set_key", F.coalesce("one.doc_id", F.lit(LAST_ID)).alias("id"), F.col("one.text_key").alias("text_key"))
        .checkpoint()
    )
    keys = ["text_key", "id"]
    texts = (
        _maybe_wanted(docs, wanted)
        .select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_key", "text")
        .join(wanted, keys)
        # The join leaves rows dealt and sorted by the keys, so dropping repeated rows moves nothing.
        .dropDuplicates(keys)
        .select("set_key", "text")
    )
    full = texts.mapInArrow(_full_sets(words), "set_key bigint, shingles binary").checkpoint()
    links = (
        pairs.where("a <> b")
        .join(full.select(F.col("set_key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(full.select(F.col("set_key").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(_confirmed(percent), "a bigint, b bigint")
    )
    roots = connected_components(links)
    joined = one.join(roots, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("root", "set_key"))
    crowds = _crowds(joined.select("set_key", "component", "n_shingles", "signature"), trees, depth)
    bridges = (
        crowds.join(full, "set_key")
        .groupBy("prefix", "low", "high")
        .applyInArrow(_bridges(percent), "a bigint, b bigint")
    )
    merged = connected_components(bridges).select(F.col("node").alias("component"), F.col("root").alias("whole"))
    named = joined.join(merged, "component", "left").select(
        "set_key", F.coalesce("whole", "component").alias("component"), F.col("one.doc_id").alias("first")
    )
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(lowest, "component").select("set_key", "component", "component_id")
    return (
        signed.drop("signature")
        .join(groups, "set_key", "left")
        .select(
            "doc_id",
            "text_key",
            "n_shingles",
            "component",
            F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
