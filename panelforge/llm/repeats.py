"""Remove every passage that already occurred earlier in the corpus, byte by byte.

This is suffix sorting with induction, cut down to what a fixed passage length needs. A
window of ``WINDOW`` bytes is named by its anchor, the smallest ``ANCHOR``-byte string in it,
so equal windows have equal anchors. Only anchors are sorted across the corpus, on disk where
they exceed memory. Windows follow from the anchor they share: the ones whose anchor occurs
once are unique, and the others are sorted next to their anchor's other occurrences, where all
but the first of equal windows repeat something earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.words import BASE, BASE_INVERSE, BYTES, mix, powers, slices, utf8

WINDOW = 100
ANCHOR = 24
# Hashes are computed over so many bytes at a time.
BLOCK = 1 << 18
# Text whose windows are held at a time; they take some 70 times its size. A longer text is taken alone.
SLICE_BYTES = 1 << 20
LAST_ID = (1 << 63) - 1
# Anchors travel as 48-bit numbers. Two that collide only cost a comparison of their passages.
SHORT = np.uint64(16)
# Tells texts under one id apart; never null, so no filter on it splits the exchange in two.
TEXT_KEY = "xxhash64(text)"
NO_KEY = "coalesce(pmod(xxhash64(text), 1), 0L)"


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``data[i : i + length]`` for every ``i``, from running sums."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTES[data] * powers(BASE, BLOCK + 256)[:n], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(BASE_INVERSE, BLOCK + 256)[: n - length + 1])


def _in_blocks(data: np.ndarray, length: int, hashes) -> np.ndarray:
    """``hashes`` of every window of ``length`` bytes, computed over blocks that overlap."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    blocks = [hashes(data[i : min(i + BLOCK, count) + length - 1]) for i in range(0, count, BLOCK)]
    return np.concatenate(blocks, axis=-1)


def _anchors(data: np.ndarray, window: int) -> np.ndarray:
    """The smallest anchor hash inside each window, and below it the hash the window starts with."""
    low = first = _substring_hashes(data, ANCHOR)
    wanted, width = window - ANCHOR + 1, 1
    while 2 * width <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = wanted - width
    low = np.minimum(low[:-rest], low[rest:]) if rest else low
    return np.stack([low, first[: len(low)]])


def _find_anchors(window: int):
    """Runs of windows with one anchor: ``anchor``, document, first window and number of windows.

    A window that starts with its anchor is the last of its run, so every run has its own
    occurrence of the anchor even where a text repeats within a few bytes. ``state`` is 0 for
    an anchor that is alone in the task's batch, else 1 for its first run and 2 for the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                data, rows = utf8(batch.column("text"))
                if len(data) < window:
                    continue
                anchors, first = _in_blocks(data, window, lambda part: _anchors(part, window))
                doc = np.repeat(np.arange(batch.num_rows), np.diff(rows))[: len(anchors)]
                inside = np.arange(len(anchors)) + window <= rows[doc + 1]
                new = inside.copy()
                new[1:] &= (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]) | (first[:-1] == anchors[:-1])
                starts = np.flatnonzero(new)
                if len(starts) == 0:
                    continue
                _, lead, same, times = np.unique(anchors[starts], return_index=True, return_inverse=True, return_counts=True)
                state = np.minimum(times[same] - 1, 1)
                state[lead[same] != np.arange(len(starts))] = 2
                doc = doc[starts]
                ends = np.minimum(np.append(starts[1:], len(anchors)), rows[doc + 1] - window + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((anchors[starts] >> SHORT).view(np.int64)),
                        batch.column("id").take(pa.array(doc)),
                        batch.column("text_key").take(pa.array(doc)),
                        pa.array(starts - rows[doc], pa.int32()),
                        pa.array(ends - starts, pa.int32()),
                        pa.array(state, pa.int32()),
                    ],
                    ["anchor", "id", "text_key", "start", "n", "state"],
                )

    return run


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by anchor, whose anchor another row has too.

    Rows in state 2 are known to have company, so they may be anywhere and are not compared.
    """
    held, before = None, None
    for whole in batches:
        known = whole.column("state").to_numpy() == 2
        yield whole.filter(pa.array(known))
        batch = whole.filter(pa.array(~known))
        if batch.num_rows == 0:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor = batch.column("anchor").to_numpy()
        same = anchor[1:] == anchor[:-1]
        again = batch.column("state").to_numpy() == 1
        again[1:] |= same
        again[:-1] |= same
        again[0] |= before is not None and before == anchor[0]
        before = anchor[-2] if len(anchor) > 1 else before
        held = batch.slice(batch.num_rows - 1)
        # The last row waits for its neighbour in the next batch.
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(again[:-1]))
        last_again = bool(again[-1])
    if held is not None and last_again:
        yield held


def _cut_passages(window: int):
    """The text of every recurring run. Runs with a text this task already sent repeat it and need none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        before = None
        for batch in batches:
            anchors, passages, doc, first, count = [], [], [], [], []
            keys = zip(batch.column("id").to_pylist(), batch.column("text_key").to_pylist())
            for i, (key, text, runs) in enumerate(zip(keys, batch.column("text"), batch.column("runs"))):
                if key == before:
                    continue
                before = key
                data, values = text.as_buffer(), runs.values
                columns = [values.field(k).to_numpy().tolist() for k in ("start", "n", "anchor")]
                for start, n, anchor in sorted(zip(*columns)):
                    passage = data[start : start + n + window - 1].to_pybytes()
                    name = hash(passage)
                    if name in sent:
                        if passages and passages[-1] is None and doc[-1] == i and first[-1] + count[-1] == start:
                            count[-1] += n
                            continue
                        # Needs no comparison, so it may go to any task.
                        passage, anchor = None, (hash((key, start)) & LAST_ID) >> int(SHORT)
                    sent.add(name)
                    anchors.append(anchor)
                    passages.append(passage)
                    doc.append(i)
                    first.append(start)
                    count.append(n)
            doc = pa.array(doc, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors, pa.int64()),
                    batch.column("id").take(doc),
                    batch.column("text_key").take(doc),
                    pa.array(first, pa.int32()),
                    pa.array(count, pa.int32()),
                    pa.array(passages, pa.binary()),
                ],
                ["anchor", "id", "text_key", "start", "n", "passage"],
            )

    return run


def _find_repeats(window: int):
    """Byte spans whose windows occurred earlier; rows come sorted by anchor, document and start."""

    def spans(batch: pa.RecordBatch, row: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        start = batch.column("start").to_numpy()[row]
        row = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(row),
                batch.column("text_key").take(row),
                pa.array(start + begin, pa.int32()),
                pa.array(start + end + window - 1, pa.int32()),
            ],
            ["id", "text_key", "begin", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, current = np.zeros(0, np.uint64), None
        for whole in batches:
            known = np.flatnonzero(whole.column("passage").is_null().to_numpy(zero_copy_only=False))
            if len(known):
                yield spans(whole, known, np.zeros(len(known), np.int64), whole.column("n").to_numpy()[known])
            fresh = whole.filter(whole.column("passage").is_valid())
            for batch in slices(fresh, "passage", SLICE_BYTES):
                data, rows = utf8(batch.column("passage"))
                hashes = _in_blocks(data, window, lambda part: _substring_hashes(part, window))
                n = batch.column("n").to_numpy()
                row = np.repeat(np.arange(len(n)), n)
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                hashes = hashes[rows[row] + at]
                order = np.argsort(hashes, kind="stable")
                again = np.zeros(len(hashes), bool)
                again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
                anchor = batch.column("anchor").to_numpy()
                if anchor[0] == current:
                    same = int(np.searchsorted(row, np.argmax(anchor != current))) if anchor[-1] != current else len(row)
                    again[:same] |= np.isin(hashes[:same], seen)
                else:
                    seen = seen[:0]
                if anchor[-1] != current:
                    seen, current = seen[:0], anchor[-1]
                tail = int(np.searchsorted(row, np.argmax(anchor == current)))
                seen = np.union1d(seen, hashes[tail:])
                edge = np.flatnonzero(again)
                if len(edge):
                    new = np.append(True, (np.diff(edge) > 1) | (np.diff(row[edge]) > 0))
                    begin, end = edge[new], edge[np.append(new[1:], True)]
                    yield spans(batch, row[begin], at[begin], at[end] + 1)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("_text"), batch.column("_spans")):
            data = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
            if not spans.is_valid:
                kept.append(data.to_pybytes())
                removed.append(0)
                runs.append(0)
                continue
            edges = [spans.values.field(k).to_numpy().tolist() for k in ("begin", "end")]
            parts, at, gone, n = [], 0, 0, 0
            for begin, end in sorted(zip(*edges)):
                if begin > at or n == 0:
                    parts.append(data[at:begin].to_pybytes())
                    n += 1
                    gone += end - begin
                elif end > at:
                    gone += end - at
                at = max(at, end)
            parts.append(data[at:].to_pybytes())
            kept.append(b"".join(parts))
            removed.append(gone)
            runs.append(n)
        others = [c for c in batch.schema.names if c not in ("_text", "_spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in others), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            [*others, "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes left of it.

    A byte goes if a string of ``window`` bytes (at least 24) that covers it also starts
    earlier: in a document with a smaller ``doc_id``, or further left in the same one. Strings
    are judged on the input, never cross documents, and may overlap. A cut may fall inside a
    character. Null and shorter texts stay as they are (null gives no bytes). Rows with a null
    ``doc_id`` come last; different texts under one id come in the order of their hashes, and
    rows that repeat both id and text count as one document and get the same result. Columns of
    ``docs`` with the three new names are replaced.
    """
    store.checkpoint_root(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_removed", "n_spans", "kept")]
    # Without repeated ids there is nothing to tell apart, and a key that is always 0 takes no room
    # in the exchanges. A literal would be folded into the joins and keep them from sharing one.
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    text_key = F.expr(TEXT_KEY if repeated else NO_KEY)
    # The same exchange of the texts serves both joins below.
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("_id"),
        text_key.alias("_text_key"),
        F.col("text").alias("_text"),
        *others,
    ).repartition("_id", "_text_key")
    long = texts.select(F.col("_id").alias("id"), F.col("_text_key").alias("text_key"), F.col("_text").alias("text"))
    place = "anchor bigint, id bigint, text_key bigint, start int, n int"
    runs = (
        docs.select(
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("id"),
            text_key.alias("text_key"),
            "text",
        )
        .where(F.octet_length("text") >= window)
        .mapInArrow(_find_anchors(window), place + ", state int")
        .repartition(F.when(F.col("state") == 2, F.xxhash64("id", "start")).otherwise(F.col("anchor")))
        .sortWithinPartitions("anchor")
        .mapInArrow(_recurring, place + ", state int")
        .groupBy("id", "text_key")
        .agg(F.collect_set(F.struct("start", "n", "anchor")).alias("runs"))
    )
    spans = (
        long.join(runs, ["id", "text_key"])
        .sortWithinPartitions("id", "text_key")
        .mapInArrow(_cut_passages(window), place + ", passage binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "text_key", "start")
        .mapInArrow(_find_repeats(window), "id bigint, text_key bigint, begin int, end int")
        .groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"))
        .agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    )
    joined = texts.join(spans, ["_id", "_text_key"], "left").select("_id", "_text", "_spans", *others)
    schema = joined.drop("_text", "_spans").schema.add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    cleaned = joined.mapInArrow(_remove, schema)
    return cleaned.select(F.nullif("_id", F.lit(LAST_ID)).alias("doc_id"), *others, "n_removed", "n_spans", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    cleaned = remove_repeats(docs)
    n_bytes = F.octet_length("kept") + F.col("n_removed")
    return cleaned.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
