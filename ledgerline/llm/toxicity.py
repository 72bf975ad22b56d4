"""Toxicity scores from a small recurrent network over words and their characters.

A text is read in overlapping windows. In each window a gated recurrent network
runs over the words in both directions, attention weighs its states, and a
logistic unit scores the result. A document is as toxic as its worst window,
in training too: there the worst window alone is corrected. A word is the sum
of an embedding of its own, if three training texts have it, and the mean of its
character trigrams' embeddings, so that new spellings still have a meaning.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import broadcast_if_small
from ledgerline.llm.labels import fold, training_rows
from ledgerline.session import write_and_reread
from ledgerline.sources.tables import read_table

# Labelled documents of each class that training takes at most.
TRAINING_ROWS = 2_000
WINDOW, STRIDE = 32, 24
TRIGRAMS, WIDTH, HIDDEN = 1 << 12, 8, 8
# Windows scored at once.
BATCH = 4096


class WordTable(dict):
    """Numbers of words in order of appearance, with what their embeddings need.

    Number 0 is the padding after short texts.
    """

    def __init__(self) -> None:
        super().__init__()
        self.words: list[bytes] = [b""]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.words)
        self.words.append(word)
        return n

    def read(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().encode("utf-8", "surrogatepass").split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def rows(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From word ``start`` on: hashes, trigram rows, and where each word's trigrams begin."""
        words = self.words[start:]
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w.strip(b".,;:!?\"'()")) for w in words), np.uint64, len(words))
        data = np.frombuffer(b"".join(b"<" + w + b"> " for w in words), np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 3
        trigrams = (data + np.roll(data, -1) * 961 + np.roll(data, -2) * 923521) * 2654435761 % 2**32 >> 20
        return hashes, trigrams, np.cumsum(sizes) - sizes


def windows(words: np.ndarray) -> np.ndarray:
    """All windows of a text; the last one ends with it, and short texts are padded with 0."""
    if len(words) <= WINDOW:
        return np.pad(words, (0, WINDOW - len(words)))[None]
    starts = np.append(np.arange(0, len(words) - WINDOW, STRIDE), len(words) - WINDOW)
    return words[starts[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Weights, and the passes forward and backward.

    ``vocabulary`` holds the sorted hashes of the words that have an embedding.
    """

    def __init__(self, vocabulary: np.ndarray, seed: int = 11) -> None:
        self.vocabulary = np.append(vocabulary, np.uint64(2**64 - 1))
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.p = {"words": np.zeros((len(vocabulary) + 1, WIDTH), np.float32), "trigrams": normal(TRIGRAMS, WIDTH, scale=0.05), "attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            self.p |= {f"w{d}": normal(WIDTH, 3 * HIDDEN, scale=0.4), f"u{d}": normal(HIDDEN, 3 * HIDDEN, scale=0.3), f"c{d}": np.zeros(3 * HIDDEN, np.float32)}

    def own(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of words; those beyond the vocabulary share the last one."""
        at = np.searchsorted(self.vocabulary, hashes)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary) - 1)

    def embed(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        own, trigrams, starts = rows
        sizes = np.diff(np.append(starts, len(trigrams)))
        return self.p["words"][own] + np.add.reduceat(self.p["trigrams"][trigrams], starts) / sizes[:, None].astype(np.float32)

    def embed_words(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Embeddings of what ``WordTable.rows`` returns."""
        return self.embed((self.own(rows[0]), *rows[1:]))

    def forward(self, inputs: np.ndarray, there: np.ndarray, trace: bool = False) -> tuple[np.ndarray, dict]:
        """Scores before the logistic function. ``inputs``: gate inputs (time, window, 2 * 3 * HIDDEN); ``there``: which words are real."""
        steps, n, _ = inputs.shape
        states = np.empty((steps, n, 2 * HIDDEN), np.float32)
        seen: dict = {"f": [], "b": []}
        for d, order, at in (("f", range(steps), 0), ("b", range(steps - 1, -1, -1), HIDDEN)):
            h, u = np.zeros((n, HIDDEN), np.float32), self.p[f"u{d}"]
            for t in order:
                x, r = inputs[t, :, 3 * at : 3 * at + 3 * HIDDEN], h @ u
                gates = _sigmoid(x[:, : 2 * HIDDEN] + r[:, : 2 * HIDDEN])
                z, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * r[:, 2 * HIDDEN :])
                keep = 1 - (1 - z) * there[t, :, None]
                if trace:
                    seen[d].append((t, h, z, reset, new, r[:, 2 * HIDDEN :], keep))
                h = new + keep * (h - new)
                states[t, :, at : at + HIDDEN] = h
        weight = np.exp(np.clip(states @ self.p["attend"], -20, 20)) * np.maximum(there, 1e-6)
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        return pooled @ self.p["out"] + self.p["bias"][0], {"states": states, "weight": weight, "pooled": pooled, "seen": seen}

    def backward(self, error: np.ndarray, x: np.ndarray, there: np.ndarray, kept: dict) -> tuple[dict, np.ndarray]:
        """Gradients of the weights, and of the word inputs ``x`` (time, window, WIDTH)."""
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        g = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = weight * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        g["attend"] = np.einsum("tn,tnh->h", d_weight, states)
        d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for d, at in (("f", 0), ("b", HIDDEN)):
            w, u = self.p[f"w{d}"], self.p[f"u{d}"]
            gw, gu, gc, dh = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * HIDDEN, np.float32), 0
            for t, h, z, reset, new, r, keep in reversed(kept["seen"][d]):
                dh = dh + d_states[t, :, at : at + HIDDEN]
                live = there[t, :, None]
                d_new = dh * (1 - keep) * (1 - new**2)
                d_z = dh * (h - new) * live * z * (1 - z)
                d_reset = d_new * r * reset * (1 - reset)
                d_gates, d_rec = np.concatenate([d_z, d_reset, d_new], 1), np.concatenate([d_z, d_reset, d_new * reset], 1)
                gw += x[t].T @ d_gates
                gu += h.T @ d_rec
                gc += d_gates.sum(axis=0)
                d_x[t] += d_gates @ w.T
                dh = dh * keep + d_rec @ u.T
            g |= {f"w{d}": gw, f"u{d}": gu, f"c{d}": gc}
        return g, d_x

    def gates(self, embedded: np.ndarray) -> np.ndarray:
        """What words add to the gates of both directions."""
        return np.concatenate([embedded @ self.p["wf"] + self.p["cf"], embedded @ self.p["wb"] + self.p["cb"]], axis=-1)

    def score(self, gates: np.ndarray, every: np.ndarray) -> np.ndarray:
        """Scores of all windows, given what each word adds to the gates."""
        parts = (every[i : i + BATCH].T for i in range(0, len(every), BATCH))
        return np.concatenate([self.forward(gates[part], (part != 0).astype(np.float32))[0] for part in parts])


def _worst(scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Index of the highest score of each owner; ``owner`` is ascending."""
    order = np.lexsort((scores, owner))
    return order[np.append(np.diff(owner[order]) > 0, True)]


def train(texts: list[str | None], labels: np.ndarray, rounds: int = 4, epochs: int = 4, size: int = 128, seed: int = 3) -> Network:
    """Learn from whole texts.

    Each round finds the worst window of every text, then corrects the scores
    of these windows in batches of ``size``.
    """
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        net = Network(np.empty(0, np.uint64))
        net.p["out"][:], net.p["bias"][0] = 0, 3.0 if counts[1] else -3.0
        return net
    table, random = WordTable(), np.random.default_rng(seed)
    read = [table.read(t) for t in texts]
    hashes, trigrams, starts = table.rows(0)
    lengths = np.diff(np.append(starts, len(trigrams)))
    distinct, number = np.unique(hashes, return_inverse=True)
    has = np.zeros((2, len(distinct)))
    for words, label in zip(read, labels, strict=True):
        has[label, np.unique(number[words])] += 1
    common = has.sum(axis=0) >= 3
    net = Network(distinct[common])
    own = net.own(hashes)
    # Words start with how much more often toxic texts have them; few texts prove little.
    odds = np.log((has[1] + 3) / (counts[1] + 3)) - np.log((has[0] + 3) / (counts[0] + 3))
    net.p["words"][:-1, 0] = odds[common]
    cut = [windows(w) for w in read]
    every, owner = np.concatenate(cut), np.repeat(np.arange(len(cut)), list(map(len, cut)))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    scores, step, steps = net.p["words"][own, 0][every].max(axis=1), 0, rounds * epochs * -(-len(texts) // size)
    for turn in range(rounds):
        if turn:
            scores = net.score(net.gates(net.embed((own, trigrams, starts))), every)
        worst = every[_worst(scores, owner)]
        for chosen in (part for _ in range(epochs) for part in np.array_split(random.permutation(len(texts)), -(-len(texts) // size))):
            step += 1
            batch = worst[chosen]
            words, place = np.unique(batch.T, return_inverse=True)
            place = place.reshape(WINDOW, -1)
            ends = np.cumsum(lengths[words])
            flat = trigrams[np.repeat(starts[words] - ends + lengths[words], lengths[words]) + np.arange(ends[-1])]
            embedded = net.embed((own[words], flat, ends - lengths[words]))
            x, live = embedded[place], (batch.T != 0).astype(np.float32)
            score, kept = net.forward(net.gates(x), live, trace=True)
            g, d_x = net.backward(((_sigmoid(score) - labels[chosen]) / len(chosen)).astype(np.float32), x, live, kept)
            d_words = np.zeros_like(embedded)
            np.add.at(d_words, place, d_x * live[:, :, None])
            g["words"], g["trigrams"] = np.zeros_like(net.p["words"]), np.zeros_like(net.p["trigrams"])
            np.add.at(g["words"], own[words], d_words)
            np.add.at(g["trigrams"], flat, np.repeat(d_words / lengths[words][:, None], lengths[words], axis=0))
            rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
            for k, v in g.items():
                m, v2 = moments[k]
                m += 0.1 * (v - m)
                v2 += 0.001 * (v * v - v2)
                # Embeddings move little: each is seen in few texts, and would learn them by heart.
                net.p[k] -= (rate * (0.03 if k in ("words", "trigrams") else 1) * (m / (1 - 0.9**step)) / (np.sqrt(v2 / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def score_texts(net: Network, batches: Iterator[list[str | None]]) -> Iterator[np.ndarray]:
    """The score of every text: the logistic function of its worst window."""
    table, gates = WordTable(), np.empty((0, 6 * HIDDEN), np.float32)
    for texts in batches:
        if len(table.words) > 1_000_000:
            table, gates = WordTable(), gates[:0]
        cut = [windows(table.read(t)) for t in texts]
        if len(table.words) > len(gates):
            gates = np.concatenate([gates, net.gates(net.embed_words(table.rows(len(gates)))).astype(np.float32)])
        scores = net.score(gates, np.concatenate(cut))
        yield _sigmoid(np.maximum.reduceat(scores, np.cumsum([0, *map(len, cut[:-1])])).astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, with_text_key: bool = False) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, learned from ``labels`` (doc_id, toxic).

    ``with_text_key`` adds text_key, the hash of the text.

    Documents of the held-out fold are never learned from. NULL and empty texts
    are scored as a window without words.
    """
    rows = training_rows(docs.select("doc_id", "text"), labels, "toxic", folds, held_out, TRAINING_ROWS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])).sort_by("doc_id")
        net = train(table["text"].to_pylist(), table["label"].to_numpy().astype(int))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net)])], ["network"])

    # One task holds the bounded sample and trains; the driver sees the weights alone.
    sample = rows.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
    learned = sample.repartition(1).mapInArrow(learn, "network binary").first()
    net = docs.sparkSession.sparkContext.broadcast(pickle.loads(learned["network"]) if learned else train([], np.empty(0, int)))

    keys = {"doc_id": F.col("doc_id").cast("long")} | ({"text_key": F.xxhash64("text")} if with_text_key else {})

    names = list(keys)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def texts() -> Iterator[list[str | None]]:
            for batch in batches:
                for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                    ids.append(part.columns[:-1])
                    yield part.columns[-1].to_pylist()

        for scores in score_texts(net.value, texts()):
            yield pa.RecordBatch.from_arrays([*ids.pop(), pa.array(scores)], [*names, "score"])

    return docs.select(*[c.alias(name) for name, c in keys.items()], "text").mapInArrow(score, "".join(f"{name} long, " for name in names) + "score double")


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, whether they have a doc_id or share one."""
    found = score_toxicity(docs, labels, with_text_key=True).where("score >= 0.5").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).distinct()
    found = write_and_reread(found, "toxic_documents")
    same = (F.xxhash64(docs["text"]) == found["_text"]) & docs["doc_id"].cast("long").eqNullSafe(found["_doc"])
    return docs.join(broadcast_if_small(found), same, "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out."""
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
