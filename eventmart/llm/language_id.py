"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions and gives
every byte position a probability for each language. A document's probabilities
are the mean over all its positions. It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.token_counts import in_pieces

#: Bytes of a window; the state starts anew in each, in training and prediction alike.
WINDOW = 64

#: Units of each direction.
UNITS = 12

#: Stands for the bytes after a text's end; its gate leaves the state as it is.
PAD = 256

#: Windows read at once.
BLOCK = 1024

UNKNOWN = "und"

#: Label of the texts that stand for all languages a network doesn't learn.
FOREIGN = "\0"


@dataclass
class Network:
    """Weights; axis 0 of the first three is the direction.

    Features lie in rows and windows in columns, so that every gate is one
    contiguous block: update, reset, candidate.
    """

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    @staticmethod
    def start(languages: list[str], seed: int) -> Network:
        random = np.random.default_rng(seed)

        def normal(scale: float, *shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        return Network(
            languages,
            normal(0.3, 2, 3 * UNITS, PAD + 1),
            normal(UNITS**-0.5, 2, 3 * UNITS, UNITS),
            normal(UNITS**-0.5, 2, len(languages), UNITS),
            np.zeros((len(languages), 1), np.float32),
        )


def run(inputs: np.ndarray, states: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after every step of one direction; ``steps`` holds one row of bytes for each step."""
    inputs = inputs.copy()
    inputs[:, PAD] = 0
    inputs[:UNITS, PAD] = 40  # an open update gate keeps the state
    # Half the sum goes into the gates, as sigmoid(x) is (1 + tanh(x / 2)) / 2.
    inputs[: 2 * UNITS] *= 0.5
    states = states.copy()
    states[: 2 * UNITS] *= 0.5
    size = steps.shape[1]
    state = np.zeros((UNITS, size), np.float32)
    out = np.empty((len(steps), UNITS, size), np.float32)
    given, own = np.empty((2, 3 * UNITS, size), np.float32)
    for i, step in enumerate(steps):
        if trace is not None:
            given, own = np.empty((2, 3 * UNITS, size), np.float32)
        np.take(inputs, step, axis=1, out=given, mode="clip")
        np.matmul(states, state, out=own)
        gates, candidate = given[: 2 * UNITS], given[2 * UNITS :]
        gates += own[: 2 * UNITS]
        np.tanh(gates, out=gates)
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        update, reset = gates[:UNITS], gates[UNITS:]
        candidate += reset * own[2 * UNITS :]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((state, update, reset, candidate, own[2 * UNITS :]))
        np.subtract(state, candidate, out=out[i])
        out[i] *= update
        out[i] += candidate
        state = out[i]
    return out


def position_probabilities(network: Network, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Language probabilities (steps, languages, windows) from the states of both directions."""
    scores = network.outputs[0] @ forward
    scores += network.outputs[1] @ backward
    scores += network.bias
    np.minimum(scores, 60, out=scores)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def windows(data: bytes) -> np.ndarray:
    """The bytes in rows of WINDOW, the last one padded."""
    rows = np.full(-(-len(data) // WINDOW) * WINDOW, PAD, np.int16)
    rows[: len(data)] = np.frombuffer(data, np.uint8)
    return rows.reshape(-1, WINDOW)


def gradients(network: Network, rows: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all positions and its gradient for every weight, by backpropagation through time."""
    steps = np.ascontiguousarray(rows.T.astype(np.intp))
    traces = [[], []]
    forward = run(network.inputs[0], network.states[0], steps, traces[0])
    backward = run(network.inputs[1], network.states[1], steps[::-1], traces[1])
    wrong = position_probabilities(network, forward, backward[::-1])
    real = (steps != PAD)[:, None]
    share = np.float32(1 / max(1, real.sum()))
    target = np.arange(len(network.languages))[:, None] == truth
    loss = float(-(np.log((wrong * target).sum(1, keepdims=True) + 1e-9) * real).sum() * share)
    wrong = (wrong - target.astype(np.float32)) * (real * share)
    found = [np.zeros_like(w) for w in network.weights()]
    found[3] = wrong.sum((0, 2))[:, None]
    for way, (read, states) in enumerate(((steps, forward), (steps[::-1], backward))):
        error = wrong if way == 0 else wrong[::-1]
        found[2][way] = (error @ states.transpose(0, 2, 1)).sum(0)
        above = network.outputs[way].T @ error
        later, given = np.zeros_like(states[0]), np.empty((len(read), 3 * UNITS, read.shape[1]), np.float32)
        for i in range(len(read) - 1, -1, -1):
            state, update, reset, candidate, own = traces[way][i]
            later = later + above[i]
            inner = later * (1 - update) * (1 - candidate**2)
            opened = later * (state - candidate) * update * (1 - update)
            closed = inner * own * reset * (1 - reset)
            back = np.concatenate([opened, closed, inner * reset])
            given[i] = np.concatenate([opened, closed, inner])
            found[1][way] += back @ state.T
            later = later * update + network.states[way].T @ back
        flat = read.ravel()
        for row in range(3 * UNITS):
            found[0][way][row] = np.bincount(flat, given[:, row].ravel(), PAD + 1)
    return loss, found


def fit(texts: list[str], languages: list[str], rounds: int = 300, size: int = 256, seed: int = 7) -> Network:
    """Train a network on short texts with their languages, by Adam on random windows."""
    names = sorted(set(languages))
    network, random = Network.start(names, seed), np.random.default_rng(seed)
    parts = [windows(text.encode()) for text in texts]
    rows = np.concatenate(parts)
    truth = np.repeat([names.index(x) for x in languages], [len(p) for p in parts])
    weights = network.weights()
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    # Windows are drawn so that every language comes up equally often.
    odds = 1 / np.bincount(truth, minlength=len(names))[truth]
    odds /= odds.sum()
    for n in range(1, rounds + 1):
        drawn = random.choice(len(rows), size, p=odds)
        _, found = gradients(network, rows[drawn], truth[drawn])
        rate = 0.02 * (1 - n / (rounds + 1)) + 0.001
        for weight, slope, m, s in zip(weights, found, mean, square, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            weight -= rate * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
    return network


def pooled(network: Network, texts: list[str]) -> np.ndarray:
    """Mean language probabilities over all byte positions of each text; zeros for an empty one."""
    data = [text.encode() for text in texts]
    totals = np.zeros((len(texts), len(network.languages)))
    parts = [windows(d) for d in data]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    rows = np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.int16)
    for at in range(0, len(rows), BLOCK):
        steps = np.ascontiguousarray(rows[at : at + BLOCK].T.astype(np.intp))
        forward = run(network.inputs[0], network.states[0], steps)
        backward = run(network.inputs[1], network.states[1], steps[::-1])
        probabilities = position_probabilities(network, forward, backward[::-1])
        probabilities *= (steps != PAD)[:, None]
        np.add.at(totals, owner[at : at + BLOCK], probabilities.sum(0).T)
    return totals / np.maximum(1, [len(d) for d in data])[:, None]


def disfigured(text: str, random: Random) -> str:
    """The text with the letters of every word in random order: it looks like its language, but is in none."""
    return re.sub(r"[^\W\d_]+", lambda word: "".join(random.sample(word[0], len(word[0]))), text)


def train(labelled: DataFrame, per_language: int = 500, passage: int = 256, seed: int = 7, foreign: bool = False) -> Network | None:
    """Train on about ``per_language`` labelled rows of each language, drawn at random.

    Of each drawn row ``passage`` characters from a random place are used, so
    that what reaches the driver is bounded. ``labelled`` has columns text and
    lang; rows without either are ignored. Without any labelled text there is
    no network. With ``foreign``, the network also learns to tell the
    languages from texts in none of them, by disfigured copies of its passages.
    """
    labelled = labelled.select("text", "lang").filter("length(text) > 0 and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    drawn = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed)
    place = 1 + F.floor(F.rand(seed) * F.greatest(F.length("text") - (passage - 1), F.lit(1)))
    rows = drawn.select(F.substring("text", place.cast("int"), F.lit(passage)).alias("text"), "lang").collect()
    texts, known = [r["text"] for r in rows], [r["lang"] for r in rows]
    if foreign:
        random = Random(seed)
        texts += [disfigured(text, random) for text in texts]
        known += [FOREIGN] * len(rows)
    return fit(texts, known, seed=seed) if rows else None


def language_of(text: Column, network: Network | None, spark: SparkSession) -> Column:
    """Struct of lang_pred, score and known for a text column.

    The first two are described at ``languages``; known is the probability of
    all learned languages together, which is 1 unless the network was also
    trained on foreign texts, and 0 where lang_pred is ``und``.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    if network is None:
        return none
    sent = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double, known double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = sent.value
        learned = [i for i, name in enumerate(own.languages) if name != FOREIGN]
        names = np.array(own.languages, object)[learned]
        for texts in batches:
            shares = np.concatenate([np.zeros((0, len(own.languages))), *(pooled(own, run) for run in in_pieces(texts))])[:, learned]
            best = shares.argmax(1)
            score = np.minimum(1.0, shares[np.arange(len(best)), best])
            yield pd.DataFrame({"lang_pred": names[best], "score": score, "known": np.minimum(1.0, shares.sum(1))})

    lettered = text.isNotNull() & text.rlike(r"\p{L}")
    return F.when(lettered, predicted(F.when(lettered, text).otherwise(""))).otherwise(none)


def languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """The predicted language of every whole text.

    Returns doc_id, lang_pred and score (the language's probability, pooled over
    all positions), one row for each input row. A text that is null or has no
    letter gets ``und`` with score 0, as does every text without a network.
    Only the text is read.
    """
    found = language_of(F.col("text"), network, docs.sparkSession)
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")


def in_known_language(docs: DataFrame, network: Network | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the network knows, all columns kept.

    Texts without a letter go, and those for which the learned languages
    together don't reach ``least``. The network must be trained with ``foreign``.
    """
    return docs.filter(language_of(docs["text"], network, docs.sparkSession)["known"] >= least)
