"""Tell the language of texts with a small recurrent network that reads their bytes in both directions.

A text is read in windows. Two gated recurrent layers pass over each window, one from either end, and every byte
gets a probability for every language from the two states at its place. A document's probabilities are the means
over all its bytes. The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelforge.llm.words import slices, utf8

WINDOW = 128
UNITS = 8
# Training reads at most this many documents a language, and this many windows of each.
TRAINING_DOCUMENTS = 500
TRAINING_WINDOWS = 4
PASSES = 4
BATCH = 128
RATE = 0.01
UNKNOWN = "und"

SLICE_BYTES = 1 << 20
WINDOWS_AT_ONCE = 1024
# Fills the last window of a text.
PAD = 256


def windows(texts: pa.Array, width: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, cut into rows of ``width``, and the text of each row; empty texts have none."""
    data, offsets = utf8(texts)
    rows = -(-np.diff(offsets) // width)
    first = (np.cumsum(rows) - rows) * width
    codes = np.full(int(rows.sum()) * width, PAD, np.int16)
    for at, start, end in zip(first.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        codes[at : at + end - start] = data[start:end]
    return codes.reshape(-1, width), np.repeat(np.arange(len(rows)), rows)


@dataclass
class Network:
    """Two gated recurrent layers (index 0 reads forwards, 1 backwards) and a softmax over languages.

    ``inputs`` holds what every byte adds to the update gate, reset gate and candidate; ``states`` what the state
    before adds. Gates are ``tanh`` with halved arguments, which equals the logistic function.
    """

    languages: list[str]
    inputs: np.ndarray  # 2, 257, 3 * units
    states: np.ndarray  # 2, units, 3 * units
    outputs: np.ndarray  # 2, units, languages
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], units: int, draw: np.random.Generator) -> Network:
        def small(*shape: int) -> np.ndarray:
            return (draw.normal(size=shape) / np.sqrt(units)).astype(np.float32)

        shapes = (2, PAD + 1, 3 * units), (2, units, 3 * units), (2, units, len(languages))
        return cls(languages, *(small(*shape) for shape in shapes), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    def _step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Read one byte of every window in both directions: gates, candidate, its recurrent part, new state."""
        units = state.shape[2]
        own = np.stack([self.inputs[0].take(codes[0], 0), self.inputs[1].take(codes[1], 0)])
        recurrent = state @ self.states
        own[..., : 2 * units] += recurrent[..., : 2 * units]
        gates = np.tanh(own[..., : 2 * units])
        gates += 1
        gates *= 0.5
        candidate = own[..., 2 * units :]
        candidate += gates[..., units:] * recurrent[..., 2 * units :]
        np.tanh(candidate, out=candidate)
        fresh = state - candidate
        fresh *= gates[..., :units]
        fresh += candidate
        return gates, candidate, recurrent[..., 2 * units :], fresh

    def _probabilities(self, scores: np.ndarray) -> np.ndarray:
        scores -= scores.max(-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def read(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of every language at every byte: width, windows, languages."""
        width = rows.shape[1]
        columns = np.ascontiguousarray(rows.T, np.intp)
        scores = np.tile(self.bias, (width, len(rows), 1))
        state = np.zeros((2, len(rows), self.states.shape[1]), np.float32)
        for t in range(width):
            *_, state = self._step((columns[t], columns[-1 - t]), state)
            heard = state @ self.outputs
            scores[t] += heard[0]
            scores[width - 1 - t] += heard[1]
        return self._probabilities(scores)

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        width, n, units = rows.shape[1], len(rows), self.states.shape[1]
        columns = np.ascontiguousarray(rows.T)
        codes = np.stack([columns, columns[::-1]], 1)
        states, kept = [np.zeros((2, n, units), np.float32)], []
        for t in range(width):
            *parts, state = self._step(codes[t], states[-1])
            kept.append(parts)
            states.append(state)
        seen = np.stack(states[1:])  # width, 2, windows, units; direction 1 in its own reading order
        both = np.stack([seen[:, 0], seen[::-1, 1]])
        errors = self._probabilities(np.einsum("dtnu,dul->tnl", both, self.outputs) + self.bias)
        errors[:, np.arange(n), labels] -= 1
        errors *= (columns != PAD)[..., None] / max(1, (columns != PAD).sum())
        out = np.einsum("dtnu,tnl->dul", both, errors)
        back = np.stack([errors, errors[::-1]], 1) @ self.outputs.transpose(0, 2, 1)

        into = np.empty((width, 2, n, 3 * units), np.float32)
        recurrent = np.zeros_like(self.states)
        later = np.zeros((2, n, units), np.float32)
        for t in range(width - 1, -1, -1):
            (gates, candidate, heard), before = kept[t], states[t]
            update, reset = gates[..., :units], gates[..., units:]
            later = later + back[t]
            inner = later * (1 - update) * (1 - candidate**2)
            step = into[t]
            step[..., :units] = later * (before - candidate) * update * (1 - update) * 2
            step[..., units : 2 * units] = inner * heard * reset * (1 - reset) * 2
            step[..., 2 * units :] = inner
            through = step.copy()
            through[..., 2 * units :] *= reset
            recurrent += before.transpose(0, 2, 1) @ through
            later = later * update + through @ self.states.transpose(0, 2, 1)
        inputs = np.zeros_like(self.inputs)
        for d in range(2):
            read = codes[:, d].ravel()
            order = np.argsort(read, kind="stable")
            found, first = np.unique(read[order], return_index=True)
            inputs[d, found] = np.add.reduceat(into[:, d].reshape(len(read), -1)[order], first)
        return [inputs, recurrent, out, errors.sum((0, 1))]


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], units: int = UNITS, passes: int = PASSES) -> Network:
    """A network fitted to windows and the number of each one's language, with Adam and a falling rate."""
    draw = np.random.default_rng(1)
    network = Network.new(languages, units, draw)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    steps, done = passes * -(-len(rows) // BATCH), 0
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for i in range(0, len(rows), BATCH):
            some, done = order[i : i + BATCH], done + 1
            rate = RATE * (1 - (done - 1) / steps) * np.sqrt(1 - 0.999**done) / (1 - 0.9**done)
            for weight, slope, (mean, square) in zip(network.weights(), network.gradients(rows[some], labels[some]), moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return network


def has_letter(text: str) -> Column:
    """Whether a text holds a letter of any script."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def training_sample(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``limit`` rows of ``text`` and ``lang`` for every language, the first by a hash."""
    known = docs.where(F.col("lang").isNotNull() & has_letter("text")).select("text", "lang", F.xxhash64("text").alias("draw"))
    # Most rows are left out by their share alone, so that few texts are ranked.
    share = known.groupBy("lang").agg((F.lit(2.0 * limit) / F.count("*")).alias("share"))
    # One row for each language, as the network has an output for each.
    some = known.join(F.broadcast(share), "lang").where(F.expr(f"pmod(draw, {1 << 52}L) / {1 << 52}L < share"))
    first = Window.partitionBy("lang").orderBy(F.expr(f"pmod(draw, {1 << 52}L)"), "text")
    return some.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= limit).select("text", "lang")


def train_languages(docs: DataFrame, limit: int = TRAINING_DOCUMENTS, passes: int = PASSES) -> Network | None:
    """The network learned from ``text`` and ``lang`` of at most ``limit`` documents a language.

    Rows without a language or without a letter are left out; without any other row there is no network. One task
    trains on the sample, whose size depends on the number of languages alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, names = [], []
        for whole in batches:
            for batch in slices(whole, "text"):
                rows, text = windows(batch.column("text"))
                nth = np.arange(len(text)) - np.searchsorted(text, text)
                # Windows spread over the whole text, however long it is.
                apart = np.maximum(1, np.bincount(text, minlength=batch.num_rows)[text] // TRAINING_WINDOWS)
                used = (nth % apart == apart // 2) & (nth // apart < TRAINING_WINDOWS)
                cut.append(rows[used])
                names.extend(batch.column("lang").take(pa.array(text[used])).to_pylist())
        if not names:
            return
        languages = sorted(set(names))
        labels = np.searchsorted(np.array(languages, object), np.array(names, object))
        network = train(np.concatenate(cut), labels, languages, passes=passes)
        columns = [pa.array([languages]), *(pa.array([w.tobytes()], pa.binary()) for w in network.weights())]
        yield pa.RecordBatch.from_arrays(columns, ["languages", "inputs", "states", "outputs", "bias"])

    schema = "languages array<string>, inputs binary, states binary, outputs binary, bias binary"
    # Rows arrive in any order, and the order in which they are learned changes the weights.
    sample = training_sample(docs, limit).repartition(1).sortWithinPartitions("lang", "text")
    learned = sample.mapInArrow(run, schema).first()
    if learned is None:
        return None
    shapes = [(2, PAD + 1, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS, len(learned.languages)), (len(learned.languages),)]
    return Network(learned.languages, *(np.frombuffer(w, np.float32).reshape(s) for w, s in zip(learned[1:], shapes)))


def detect_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and its ``score``, the mean probability over all bytes.

    Texts that are null or have no letter get ``und`` and 0, and so do all texts without a network. Repeated rows
    are read one by one, and columns of ``docs`` with the two names are replaced.
    """
    results = ["lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                rows, text = windows(batch.column("text"))
                total = np.zeros((batch.num_rows, len(network.languages) if network else 1))
                for i in range(0, len(rows) if network else 0, WINDOWS_AT_ONCE):
                    some = rows[i : i + WINDOWS_AT_ONCE]
                    inside = (some.T != PAD)[..., None]
                    np.add.at(total, text[i : i + WINDOWS_AT_ONCE], (network.read(some) * inside).sum(0))
                size = total.sum(1)
                best = total.argmax(1)
                names = np.array(network.languages if network else [UNKNOWN], object)[best]
                score = total.max(1) / np.maximum(size, 1e-9)
                names[size == 0] = UNKNOWN
                columns = [batch.column("row"), pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))]
                yield pa.RecordBatch.from_arrays(columns, ["row", *results])

    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("text", *results)]).alias("row")
    rows = docs.select(own, F.when(has_letter("text"), F.col("text")).alias("text"))
    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema).select("row.*", *results)


def held_out(column: str = "doc_id") -> Column:
    """Whether an id belongs to the third of the documents whose language is never learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = train_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out()).select("text", "lang"))
    return detect_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), network)
