"""A small gated recurrent language model, trained and applied by Spark tasks in numpy.

The output softmax is factored: first a class of words, then a word of that class. Words
beyond the model's vocabulary share one symbol and split its probability by their counts
in all training documents, so every text has a probability. The model starts as the
unigram distribution and learns by truncated backpropagation; the tasks of a round learn
apart, and the mean of their parameters begins the next round. Scoring carries the state
from the first word of a document to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metalstream.llm.words import pieces, split_words, word_hashes
from metalstream.session import work_root
from metalstream.sources.tables import read_table

HIDDEN = 16
CLASSES, CLASS_WORDS = 32, 64
VOCABULARY = CLASSES * CLASS_WORDS
RARE = VOCABULARY - 1  # the symbol of all words beyond the vocabulary
COMMON = 1 << 18  # words whose counts every task holds; the rest are joined
WINDOW, WINDOWS = 16, 4  # tokens per backpropagation, and how many windows share a state
ROUNDS = 2  # each learns every ROUNDS-th run of windows, so together they learn all tokens once
BATCH = 128
RATE = 0.01
GROUPS = 64
END_WORD = np.uint64(0)

Parameters = list[np.ndarray]  # input, recurrent, class, class bias, word, word bias


class Counts(NamedTuple):
    """Hashes of the common words, ascending, with their counts and symbols; tokens and words
    of the training documents; tokens and words among them that have the symbol RARE."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and counts of ``tokens``; the count is -1 for words that aren't common."""
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        return np.where(known, self.symbols[at], RARE), np.where(known, self.counts[at], -1)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by END_WORD, and where each begins."""
    out, sizes = [], []
    for piece in pieces(batch, "text"):
        words = split_words(piece["text"])
        count = np.diff(words.first)
        own = np.full(len(words.starts) + len(count), END_WORD)
        own[np.arange(len(words.starts)) + np.repeat(np.arange(len(count)), count)] = word_hashes(words, lower=True)
        out.append(own)
        sizes.append(count + 1)
    return np.concatenate(out), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, counts = np.unique(_tokens(batch)[0], return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def common_words(counted: DataFrame) -> Counts:
    """What every task must know of ``counted`` (``word, n``, one row per distinct word)."""
    shape = counted.groupBy("n").count().orderBy(F.desc("n"))  # few distinct counts
    total = counted.agg(F.sum("n"), F.count("*")).first()
    least, held = None, 0
    for r in shape.toLocalIterator():
        if held + r["count"] > COMMON:
            break
        least, held = r["n"], held + r["count"]
    end = F.col("word") == int(END_WORD)
    rows = counted.where(end if least is None else end | (F.col("n") >= least)).collect()  # at most COMMON + 1
    words = np.array([r["word"] for r in rows] or [0], np.int64).view(np.uint64)
    counts = np.array([r["n"] for r in rows] or [0], np.int64)
    order = np.lexsort((words, -counts, words != END_WORD))  # the end is always a symbol
    symbols = np.full(len(words), RARE, np.int32)
    symbols[order[:RARE]] = np.arange(min(len(words), RARE))
    own = counts[symbols != RARE]
    tokens, distinct = total[0] or 0, total[1]
    by_hash = np.argsort(words)
    return Counts(words[by_hash], counts[by_hash], symbols[by_hash], tokens, distinct, tokens - int(own.sum()), max(distinct - len(own), 0))


def unigram(common: Counts) -> Parameters:
    """Parameters that give every symbol its share of the training tokens."""
    share = np.full(VOCABULARY, 1e-9)
    own = common.symbols != RARE
    share[common.symbols[own]] += common.counts[own]
    share[RARE] += common.rare_tokens + 1
    share = np.log(share / share.sum()).reshape(CLASSES, CLASS_WORDS)
    classes = np.logaddexp.reduce(share, axis=1)
    random = np.random.default_rng(1)
    draw = lambda *shape: random.standard_normal(shape) * 0.1
    parameters = [draw(VOCABULARY, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), np.zeros((HIDDEN, CLASSES)), classes, np.zeros((VOCABULARY, HIDDEN)), share.ravel()]
    return [p.astype(np.float32) for p in parameters]


def _step(p: Parameters, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what backpropagation needs: both gates, the candidate and its input."""
    given, carried = p[0][symbols], state @ p[1]
    gates = 1 / (1 + np.exp(-(given[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])))
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(given[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
    return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN :]


def _softmax(logits: np.ndarray, target: np.ndarray, sloped: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the targets, and if ``sloped`` the gradient of minus their sum. ``logits``
    has a row per choice and a column per token."""
    logits = logits - logits.max(axis=0)
    odds = np.exp(logits)
    total = odds.sum(axis=0)
    own = target, np.arange(len(target))
    found = logits[own] - np.log(total)
    if not sloped:
        return found, None
    odds /= total
    odds[own] -= 1
    return found, odds


def _output(p: Parameters, states: np.ndarray, symbols: np.ndarray, grads: Parameters | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of ``symbols`` after ``states``, and with ``grads``, to which the gradients
    are added, the gradient at the states."""
    order = np.argsort((symbols // CLASS_WORDS).astype(np.uint8), kind="stable")
    states, (classes, word) = states[order], np.divmod(symbols[order], CLASS_WORDS)
    found, slope = _softmax(p[2].T @ states.T + p[3][:, None], classes, grads is not None)
    back = states
    if grads:
        grads[2] += (slope @ states).T
        grads[3] += slope.sum(axis=1)
        back = slope.T @ p[2].T
    cuts = np.searchsorted(classes, np.arange(CLASSES + 1))
    used = np.flatnonzero(np.diff(cuts))
    spans = [(slice(cuts[c], cuts[c + 1]), slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS)) for c in used]
    logits = np.empty((CLASS_WORDS, len(order)), found.dtype)
    for at, own in spans:
        logits[:, at] = p[4][own] @ states[at].T + p[5][own, None]
    inside, slope = _softmax(logits, word, grads is not None)
    found += inside
    if grads:
        grads[5].reshape(CLASSES, CLASS_WORDS)[used] += np.add.reduceat(slope, cuts[used], axis=1).T
        for at, own in spans:
            grads[4][own] += slope[:, at] @ states[at]
            back[at] += slope[:, at].T @ p[4][own]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return found[place], back[place]


def gradients(p: Parameters, symbols: np.ndarray, state: np.ndarray) -> tuple[Parameters, np.ndarray, float]:
    """Gradients of the mean loss over one window, the state after it, and the loss. ``symbols``
    has a row per text and a column per token, after one for the token before the window."""
    states, steps = [state], []
    for t in range(symbols.shape[1] - 1):
        after, *rest = _step(p, symbols[:, t], states[-1])
        states.append(after)
        steps.append(rest)
    grads = [np.zeros_like(x) for x in p]
    found, back = _output(p, np.concatenate(states[1:]), symbols[:, 1:].T.ravel(), grads)
    back = back.reshape(len(steps), *state.shape)
    later, given = np.zeros_like(state), []
    for t in reversed(range(len(steps))):
        (keep, reset, new, carried), before = steps[t], states[t]
        slope = back[t] + later
        at_new = slope * (1 - keep) * (1 - new**2)
        at_gates = np.concatenate([slope * (before - new) * keep * (1 - keep), at_new * carried * reset * (1 - reset)], axis=1)
        at_state = np.concatenate([at_gates, at_new * reset], axis=1)
        grads[1] += before.T @ at_state
        given.append(np.concatenate([at_gates, at_new], axis=1))
        later = slope * keep + at_state @ p[1].T
    read = symbols[:, -2::-1].T.reshape(-1, 1) * (3 * HIDDEN) + np.arange(3 * HIDDEN)
    sums = np.bincount(read.ravel(), np.concatenate(given).ravel(), p[0].size)
    grads[0] = sums.astype(p[0].dtype).reshape(p[0].shape)
    return [g / len(found) for g in grads], states[-1], -float(found.mean())


def runs_of_round(symbols: np.ndarray, number: int) -> np.ndarray:
    """The runs of windows that round ``number`` learns, one per row, each after the symbol before
    it. The last run is filled up with ends."""
    length = WINDOW * WINDOWS
    padded = np.zeros(1 + -(-len(symbols) // length) * length, np.int32)
    padded[1 : len(symbols) + 1] = symbols
    return padded[np.arange(number * length, len(padded) - 1, ROUNDS * length)[:, None] + np.arange(length + 1)]


def _learn(p: Parameters, runs: np.ndarray) -> int:
    """Adapt ``p`` to runs of windows (rows of symbols) by Adam; returns the number of steps."""
    moments, count = [[np.zeros_like(x) for x in p] for _ in range(2)], 0
    for begin in range(0, len(runs), BATCH):
        batch = runs[begin : begin + BATCH]
        state = np.zeros((len(batch), HIDDEN), np.float32)
        for w in range(WINDOWS):
            grads, state, _ = gradients(p, batch[:, w * WINDOW : (w + 1) * WINDOW + 1], state)
            count += 1
            for x, g, mean, square in zip(p, grads, *moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                x -= RATE * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-6)
    return count


def _symbols(batch: pa.RecordBatch) -> np.ndarray:
    """The symbols of all texts in ``batch``, one after the other."""
    return np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16).astype(np.int32)


def train(texts: DataFrame, common: Counts) -> Parameters:
    """A model of ``texts``, whose column ``symbols`` holds two bytes per token. Texts shorter than a
    run of windows are read together with those that follow them."""
    parameters = unigram(common)
    for number in range(ROUNDS):
        start = parameters

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, steps = [x.copy() for x in start], 0
            for batch in batches:
                if batch.num_rows:
                    steps += _learn(own, runs_of_round(_symbols(batch), number))
            flat = np.concatenate([x.ravel() for x in own]) * np.float32(steps)
            group = int.from_bytes(flat[:8].tobytes()[:4], "little") % GROUPS
            if steps:
                yield pa.record_batch([pa.array([group]), pa.array([steps]), pa.array([flat.tobytes()])], ["group", "steps", "parameters"])

        def add(table: pa.Table) -> pa.Table:
            total = np.sum([np.frombuffer(x.as_py(), np.float32) for x in table["parameters"]], axis=0, dtype=np.float64)
            return pa.table({"steps": [sum(table["steps"].to_pylist())], "parameters": [total.tobytes()]})

        sums = texts.select("symbols").mapInArrow(learn, "group long, steps long, parameters binary")
        sums = sums.groupBy("group").applyInArrow(add, "steps long, parameters binary").collect()  # at most GROUPS rows
        steps = sum(r["steps"] for r in sums)
        if steps:
            mean = np.sum([np.frombuffer(r["parameters"]) for r in sums], axis=0) / steps
            cuts = np.cumsum([x.size for x in start])[:-1]
            parameters = [x.reshape(y.shape).astype(np.float32) for x, y in zip(np.split(mean, cuts), start)]
    return parameters


def log_likelihood(p: Parameters, symbols: np.ndarray, first: np.ndarray, steps: int = 32) -> np.ndarray:
    """Natural log-probability of each text ``symbols[first[i]:first[i + 1]]``, read to its end."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    lengths, starts = sizes[order], first[:-1][order]
    total = np.zeros(len(sizes))
    state, before = np.zeros((len(sizes), HIDDEN), np.float32), np.zeros(len(sizes), np.int64)
    for begin in range(0, int(lengths[0]) if len(lengths) else 0, steps):
        states, targets, counts = [], [], []
        for t in range(begin, min(begin + steps, int(lengths[0]))):
            n = int(np.searchsorted(-lengths, -t))  # texts with a token at t
            state = _step(p, before[:n], state[:n])[0]
            before = symbols[starts[:n] + t]
            states.append(state)
            targets.append(before)
            counts.append(n)
        found = _output(p, np.concatenate(states), np.concatenate(targets))[0]
        for part in np.split(found, np.cumsum(counts)[:-1]):
            total[: len(part)] += part
    out = np.empty(len(sizes))
    out[order] = total
    return out


def score(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with scores by a model of the rows for which ``training`` holds.

    Added are ``n_tokens`` (words and one end), ``n_known`` (of them, seen in training),
    ``train_tokens``, ``base_score`` (unigram, add-one) and ``score``, both log10 probabilities of the
    whole text. A-Z count as a-z; a null text is empty and has only its end. Columns of these
    names in ``docs`` are replaced. Without training rows every word is unknown.
    """
    work_root(docs.sparkSession)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    training = F.coalesce(training, F.lit(False))
    docs = docs.drop(*added)
    learned = docs.where(training).select(F.col(text_col).alias("text"))
    counted = learned.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    common = common_words(counted)
    base_total = np.log10(common.tokens + common.distinct + 1)
    rare_total = np.log10(common.rare_tokens + common.rare_distinct + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, first = _tokens(batch)
            symbols, counts = common.look_up(tokens)
            # Sums of log(count + 1) over common words; the others' counts are joined later.
            logs = np.log10(np.maximum(counts, 0) + 1)
            rare = symbols == RARE
            sums = [np.add.reduceat(x, first[:-1]) for x in (logs, np.where(rare, logs - rare_total, 0.0), (counts > 0).astype(np.int64))]
            absent = counts < 0
            words = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(absent)])[first], pa.int32()), pa.array(tokens[absent].view(np.int64)))
            sizes, flat = np.diff(first), symbols.astype(np.uint16)
            packed = pa.array([flat[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.record_batch([batch["row"], batch["learned"], pa.array(sizes), pa.array(sums[2]), pa.array(sums[0] - sizes * base_total), pa.array(sums[1]), words, packed],
                                  ["row", "learned", "n_tokens", "n_known", "base_score", "rare_score", "words", "symbols"])

    # A number of its own for each row, so that rows with equal ids stay apart.
    kept = [c for c in docs.columns if c != text_col]
    row = F.struct(F.monotonically_increasing_id().alias("number"), *kept).alias("row")
    numbered = docs.select(row, training.alias("learned"), F.col(text_col).alias("text"))
    kind = numbered.schema["row"].dataType.simpleString()
    sums = "n_tokens long, n_known long, base_score double, rare_score double"
    # Texts are split once here; both rounds of training and the scoring read their symbols.
    texts = numbered.mapInArrow(read, f"row {kind}, learned boolean, {sums}, words array<long>, symbols binary").checkpoint()
    model = train(texts.where("learned"), common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                first = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
                scores = log_likelihood(model, _symbols(batch), first) / np.log(10) + batch["rare_score"].to_numpy()
                yield pa.record_batch([*batch.columns[:4], pa.array(scores)], ["row", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.select("row", "n_tokens", "n_known", "base_score", "rare_score", "symbols")
    scored = scored.mapInArrow(run, f"row {kind}, n_tokens long, n_known long, base_score double, score double").checkpoint()
    words = texts.select(F.col("row.number").alias("number"), F.explode("words").alias("word")).groupBy("word", "number").agg(F.count("*").alias("times"))
    seen = words.join(counted, "word").groupBy("number").agg(F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    joined = scored.withColumn("number", F.col("row.number")).join(seen, "number", "left")
    more = F.coalesce("more", F.lit(0.0))
    return joined.select(
        *[F.col("row")[c].alias(c) for c in kept], "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(common.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; those that the model hasn't seen are ``held_out``."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score(docs, ~F.col("held_out"))
