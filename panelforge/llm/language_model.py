"""A hierarchical Pitman-Yor language model of the corpus, and every document's probability under it.

The previous word of a token picks a context restaurant, where the next words sit as dishes.
All contexts share one parent restaurant of single words, and that one a uniform base. A
customer who opens a table in a context also enters the parent. Context tables are sampled by
Gibbs: each sweep takes all customers of a dish from a restaurant and seats them again, given where
everyone else sits. Probabilities are averaged over the sampled seatings.

Tokens are dealt by word, so a task holds every context of its words and their place in the
parent. What tasks tell each other is small: totals per context (previous words are hashed to
``CONTEXTS`` restaurants) and for the few words so common that several tasks share them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import store
from panelforge.llm.words import mix, slices, word_hashes

CONTEXTS = 1 << 16
SWEEPS = 2
TASK_TOKENS = 3_000_000
COMMON_SHARE = 1 / 256
ONE_BY_ONE = 48
END = np.uint64(0x9E3779B97F4A7C15)


def _narrow(n: int) -> type:
    """The smallest type used for numbers below ``n``."""
    return np.uint16 if n <= 1 << 16 else np.uint32


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, and the row offsets."""
    words, rows = word_hashes(texts)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _frequent(share: float):
    """Words with at least ``share`` of the tokens somewhere, and under word 0 the number of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                tokens, _ = _tokens(batch.column("text"))
                words, n = np.unique(tokens, return_counts=True)
                often = n >= share * len(tokens)
                names = np.append(words[often], np.uint64(0)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.append(n[often], len(tokens)))], ["word", "n"]
                )

    return run


_DEALT = "task int, row bigint, ids binary, held_out binary, sizes binary, words binary, codes binary, contexts binary"


def _deal(tasks: int, contexts: int, common: np.ndarray, folds: int, held_fold: int):
    """Send each token, with its context, to the task of its word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for whole in batches:
            for batch in slices(whole, "text", 1 << 24):
                tokens, rows = _tokens(batch.column("text"))
                before = np.empty_like(tokens)
                before[1:], before[0] = tokens[:-1], END
                place = (mix(before) % np.uint64(contexts)).astype(_narrow(contexts))
                words, code = np.unique(tokens, return_inverse=True)
                to = (mix(words + np.uint64(1)) % np.uint64(tasks)).astype(np.int32)[code]
                shared = np.isin(words, common)[code]
                to[shared] = (mix(tokens[shared] + place[shared]) % np.uint64(tasks)).astype(np.int32)
                doc = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(rows))
                order = np.argsort(to.astype(_narrow(tasks)), kind="stable")
                cuts = np.searchsorted(to[order], np.arange(tasks + 1))
                ids = batch.column("doc_id").to_pylist()
                fold = [i is not None and zlib.crc32(str(i).encode()) % folds == held_fold for i in ids]
                named = batch.column("doc_id").fill_null(0).to_numpy()
                missing = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                flags = np.array(fold, np.uint8) | missing.astype(np.uint8) << 1
                for task in range(tasks):
                    mine = order[cuts[task] : cuts[task + 1]]
                    if len(mine) == 0:
                        continue
                    own, own_code = np.unique(code[mine], return_inverse=True)
                    sizes = np.bincount(doc[mine], minlength=len(ids)).astype(np.int32)
                    own_code = own_code.astype(_narrow(len(own)))
                    columns = [named, flags, sizes, words[own], own_code, place[mine]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([task], pa.int32()),
                            pa.array([row], pa.int64()),
                            *(pa.array([squeeze(np.ascontiguousarray(c).tobytes())], pa.binary()) for c in columns),
                        ],
                        ["task", "row", "ids", "held_out", "sizes", "words", "codes", "contexts"],
                    )
                row += batch.num_rows

    return run


@dataclass
class Totals:
    """What all tasks know of a seating, besides their own words."""

    tables: np.ndarray  # per context
    customers: np.ndarray  # per context
    common: dict[int, tuple[int, int]] = field(default_factory=dict)  # word: training tokens, tables
    tokens: int = 0
    types: int = 0
    discount: float = 0.5
    strength: float = 1.0
    parent_discount: float = 0.5


def seat(
    customers: np.ndarray, others: np.ndarray, base: np.ndarray, discount: float, strength: float, draw: np.random.Generator
) -> np.ndarray:
    """Tables that each dish's customers take when they are seated again, one after the other.

    ``others`` counts the restaurant's tables with other dishes and ``base`` is the dish's
    probability in the parent. After ``ONE_BY_ONE`` customers the next arrive in groups of a
    twentieth of those already there, with one binomial draw per group.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, rows = 1, np.flatnonzero(customers > 1)
    while len(rows):
        group = 1 if seated < ONE_BY_ONE else seated // 20
        new = (strength + discount * (others[rows] + tables[rows])) * base[rows]
        chance = new / (new + np.maximum(seated - discount * tables[rows], 1e-9))
        if group == 1:
            tables[rows] += draw.random(len(rows)) < chance
        else:
            tables[rows] += draw.binomial(np.minimum(group, customers[rows] - seated), chance)
        seated += group
        rows = rows[customers[rows] > seated]
    return tables


class _Task:
    """One task's tokens as counts of (word, context) pairs, seated as the sweeps so far say."""

    def __init__(self, rows: list[dict], contexts: int, common: np.ndarray):
        open_up = zstandard.ZstdDecompressor().decompress
        parts = sorted(rows, key=lambda r: r["row"])

        def read(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(open_up(r[name]), kind) for r in parts]

        self.ids, flags, sizes = read("ids", np.int64), read("held_out", np.uint8), read("sizes", np.int32)
        self.batches = [(r["row"], len(i)) for r, i in zip(parts, self.ids)]
        self.ids, self.flags, self.sizes = np.concatenate(self.ids), np.concatenate(flags), np.concatenate(sizes)
        words = read("words", np.uint64)
        self.words, code = np.unique(np.concatenate(words), return_inverse=True)
        at = np.cumsum([0, *map(len, words)])
        codes = [np.frombuffer(open_up(r["codes"]), _narrow(len(own))) for r, own in zip(parts, words)]
        tokens = [code[start + own] for own, start in zip(codes, at)]
        place = np.concatenate(read("contexts", _narrow(contexts)))
        self.training = np.repeat(self.flags & 1 == 0, self.sizes)
        pairs, self.pair = np.unique(np.concatenate(tokens) * contexts + place, return_inverse=True)
        self.word, self.context = pairs // contexts, pairs % contexts
        self.customers = np.bincount(self.pair[self.training], minlength=len(pairs))
        self.tables = np.minimum(self.customers, 1)
        self.count = np.bincount(self.word, self.customers, len(self.words)).astype(np.int64)
        self.shared = np.isin(self.words, common)

    def dishes(self, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Training tokens and context tables of every word, those of shared words from all tasks."""
        count, entered = self.count.copy(), np.bincount(self.word, self.tables, len(self.words))
        for i in np.flatnonzero(self.shared):
            count[i], entered[i] = totals.common.get(int(self.words[i].view(np.int64)), (0, 0))
        return count, entered

    def parent(self, totals: Totals) -> np.ndarray:
        """Every word's probability in the parent restaurant, where each word has one table."""
        _, entered = self.dishes(totals)
        left = entered - totals.parent_discount * (entered > 0)
        return (left + (1 + totals.parent_discount * totals.types) / (totals.types + 1)) / (1 + totals.tables.sum())

    def sweep(self, totals: Totals, seed: int) -> None:
        base = self.parent(totals)
        others = np.maximum(totals.tables[self.context] - self.tables, 0)
        draw = np.random.default_rng(seed)
        self.tables = seat(self.customers, others, base[self.word], totals.discount, totals.strength, draw).astype(np.int64)

    def predictive(self, totals: Totals) -> np.ndarray:
        """Probability of each pair's word after its context."""
        fresh = totals.strength + totals.discount * totals.tables[self.context]
        own = self.customers - totals.discount * self.tables
        return (own + fresh * self.parent(totals)[self.word]) / (totals.strength + totals.customers[self.context])


def _replayed(batches: Iterator[pa.RecordBatch], contexts: int, common: np.ndarray, history: list[Totals]):
    """The task's words after one sweep per entry of ``history``, seated as in every earlier pass."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    groups: dict[int, list[dict]] = {}
    for row in rows:
        groups.setdefault(row["task"], []).append(row)
    for name in sorted(groups):
        yield name, _Task(groups.pop(name), contexts, common), history


def _count(contexts: int, common: np.ndarray, history: list[Totals]):
    """Totals of the seating after the sweeps of ``history``, as ``kind, name, a, b`` to be summed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, task, past in _replayed(batches, contexts, common, history):
            for k, totals in enumerate(past):
                task.sweep(totals, 1000 * name + k)
            own = ~task.shared
            entered = np.bincount(task.word, task.tables, len(task.words)).astype(np.int64)
            tables = np.bincount(task.context, task.tables, contexts).astype(np.int64)
            customers = np.bincount(task.context, task.customers, contexts).astype(np.int64)
            used = np.flatnonzero(customers)
            shared = np.flatnonzero(task.shared)
            facts = [
                (0, int(task.count.sum()), int((task.count[own] > 0).sum())),
                (1, int((task.customers == 1).sum()), int((task.customers == 2).sum())),
                (2, int((entered[own] == 1).sum()), int((entered[own] == 2).sum())),
            ]
            kinds = np.concatenate([np.zeros(len(used)), np.ones(len(shared)), np.full(len(facts), 2)]).astype(np.int32)
            names = np.concatenate([used, task.words[shared].view(np.int64), [f[0] for f in facts]]).astype(np.int64)
            a = np.concatenate([tables[used], task.count[shared], [f[1] for f in facts]]).astype(np.int64)
            b = np.concatenate([customers[used], entered[shared], [f[2] for f in facts]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, names, a, b)], ["kind", "name", "a", "b"])

    return run


def _score(contexts: int, common: np.ndarray, history: list[Totals]):
    """Each document's sums over the task's tokens; probabilities are averaged over all seatings but the first.

    The sums of documents that were dealt together travel in one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, task, past in _replayed(batches, contexts, common, history):
            average = np.zeros(len(task.word))
            for k, (totals, after) in enumerate(zip(past, past[1:])):
                task.sweep(totals, 1000 * name + k)
                average += task.predictive(after) / (len(past) - 1)
            count, _ = task.dishes(past[-1])
            doc = np.repeat(np.arange(len(task.ids)), task.sizes)
            word = task.word[task.pair]
            counts = np.stack([task.sizes, np.bincount(doc, count[word] > 0, len(task.ids))]).astype(np.int32)
            logs = [np.log10(count + 0.5)[word], np.log10(average)[task.pair]]
            logs = np.stack([np.bincount(doc, x, len(task.ids)) for x in logs])
            squeeze, at = zstandard.ZstdCompressor(level=1).compress, 0
            for row, n in task.batches:
                own = slice(at, at + n)
                at += n
                columns = [task.ids[own], task.flags[own], counts[:, own], logs[:, own]]
                blobs = [pa.array([squeeze(np.ascontiguousarray(c).tobytes())], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), *blobs], ["row", "ids", "flags", "counts", "logs"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum what all tasks found for the same documents; rows come sorted by ``row``."""
    open_up = zstandard.ZstdDecompressor().decompress

    def documents(first: dict, counts: np.ndarray, logs: np.ndarray) -> pa.RecordBatch:
        flags = np.frombuffer(open_up(first["flags"]), np.uint8)
        ids = pa.array(np.frombuffer(open_up(first["ids"]), np.int64), mask=(flags & 2) > 0)
        columns = [ids, pa.array((flags & 1) > 0), *map(pa.array, counts), *map(pa.array, logs)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"])

    first = None
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            own_counts = np.frombuffer(open_up(row["counts"]), np.int32).reshape(2, -1).astype(np.int64)
            own_logs = np.frombuffer(open_up(row["logs"])).reshape(2, -1)
            if first is not None and first["row"] == row["row"]:
                counts += own_counts
                logs += own_logs
                continue
            if first is not None:
                yield documents(first, counts, logs)
            first, counts, logs = row, own_counts, own_logs.copy()
    if first is not None:
        yield documents(first, counts, logs)


def _totals(sums: DataFrame, contexts: int, before: Totals | None) -> Totals:
    """Read the totals (a row per context and common word at most) and fit discounts and strength to them."""
    out = Totals(np.zeros(contexts), np.zeros(contexts))
    for kind, name, a, b in sums.groupBy("kind", "name").agg(F.sum("a"), F.sum("b")).collect():
        if kind == 0:
            out.tables[name], out.customers[name] = a, b
        elif kind == 1:
            out.common[name] = (a, b)
            out.types += a > 0
        elif name == 0:
            out.tokens, out.types = a, out.types + b
        elif name == 1:
            out.discount = min(0.95, max(0.05, a / max(1, a + 2 * b)))
        else:
            out.parent_discount = min(0.95, max(0.05, a / max(1, a + 2 * b)))
    # Strength by the auxiliary variables of its Gibbs step, at their expected values.
    strength, tables, customers = before.strength if before else 1.0, *(x[out.customers > 0] for x in (out.tables, out.customers))
    for _ in range(20):
        ratio = strength / out.discount
        opened = 1 + ratio * np.log((ratio + tables) / (ratio + 1))
        waited = np.log((strength + customers) / (strength + 0.5))
        strength = float((1 + opened.sum()) / (1 + waited.sum())) if len(tables) else 1.0
    out.strength = strength
    return out


def score_documents(
    docs: DataFrame, contexts: int = CONTEXTS, sweeps: int = SWEEPS, folds: int = 5, held_fold: int = 1
) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows whose ``crc32(doc_id) mod folds`` is not ``held_fold`` and
    scores all of them. ``score`` is the log10 probability of the words of ``text`` and the end
    that follows; ``base_score`` is that of a smoothed count of single words. Null and empty
    texts are just the end. Rows with a null id are learned from; repeated rows count each
    time. Without rows to learn from all words are equally likely. Other columns are ignored.
    """
    store.checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    often = docs.select("text").mapInArrow(_frequent(COMMON_SHARE), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # Shares of one whole: at most a word per batch and 1 / COMMON_SHARE of them after the sum.
    counts = {r.word: r.n for r in often.orderBy(F.col("n").desc()).limit(int(1 / COMMON_SHARE) + 1).collect()}
    n = counts.pop(0, 0)
    common = np.array([w for w, c in counts.items() if c >= COMMON_SHARE * n], np.int64).view(np.uint64)
    tasks = max(12, -(-n // TASK_TOKENS))
    dealt = docs.mapInArrow(_deal(tasks, contexts, common, folds, held_fold), _DEALT)
    dealt = dealt.repartitionById(tasks, F.col("task")).checkpoint()
    history: list[Totals] = []
    for _ in range(sweeps + 1):
        sums = dealt.mapInArrow(_count(contexts, common, history), "kind int, name bigint, a bigint, b bigint")
        history.append(_totals(sums, contexts, history[-1] if history else None))
    parts = dealt.mapInArrow(
        _score(contexts, common, history), "row bigint, ids binary, flags binary, counts binary, logs binary"
    )
    last = history[-1]
    whole = float(np.log10(last.tokens + 0.5 * (last.types + 1)))
    return (
        parts.repartition("row")
        .sortWithinPartitions("row")
        .mapInArrow(
            _add_up, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(last.tokens).cast("bigint").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * whole).alias("base_score"),
            "score",
        )
    )


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The model's and the baseline's log10 probability of every document."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
