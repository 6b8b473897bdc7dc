"""Language identification by a linear-chain conditional random field over words.

Every word of a text gets a language, so text that switches between languages is labelled
piece by piece; the document's language is the one with most of its words. A word scores by
its affixes and inner byte n-grams and by a lexicon of frequent words. Learned transitions
say how readily the language changes from one word to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.shingles import CHUNK_BYTES, WordHasher, text_chunks

#: Different texts that training takes of each language at most, chosen by a hash of their text.
SAMPLE = 400
UNKNOWN = "und"

NGRAMS = (2, 3, 4)
TABLE_BITS = 16
LEXICON = 20_000
#: Words whose posteriors are computed together.
GROUP_WORDS = 200_000
#: A longer text is labelled in windows of so many words, each by itself.
WINDOW_WORDS = 2000

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[list(_SEPARATORS)] = 0


@dataclass
class Words:
    """The words of consecutive texts, with the weights that each one looks up."""

    grams: list[np.ndarray]  # per n-gram length, the table row of the n-gram ending at a byte
    starts: np.ndarray       # first byte of each word
    ends: np.ndarray         # the separator after it
    hashes: np.ndarray
    begins: np.ndarray       # index of each text's first word, then the number of words


def read_words(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> Words:
    """Find the words of texts given as bytes; row 0 of the weights stands for no n-gram."""
    letters = np.insert(_LETTERS[data], offsets, 0)  # a separator around each text
    offsets = offsets + np.arange(len(offsets))
    hashes, begins = hasher(letters, offsets)
    inside = letters != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    grams, code, whole = [], letters.astype(np.uint32), np.ones(len(letters), dtype=bool)
    for n in range(2, max(NGRAMS) + 1):
        if n > 2:  # only the first and last byte may be a separator
            whole[n - 2:] &= inside[1:len(inside) - n + 3]
            whole[:n - 2] = False
        code = code.copy()
        code[n - 1:] += letters[:len(letters) - n + 1].astype(np.uint32) << np.uint32(8 * (n - 1))
        rows = (code * np.uint32(2_654_435_761) + np.uint32(n)) >> np.uint32(32 - TABLE_BITS)
        grams.append(np.where(whole, np.maximum(rows, 1), 0))
    return Words(grams, starts, ends, hashes, begins)


@dataclass
class Model:
    """Log weights of n-grams, of frequent words (row 0: any other word) and of transitions."""

    languages: list[str]
    grams: np.ndarray        # n-gram length x table row x language
    lexicon: np.ndarray      # sorted word hashes
    words: np.ndarray
    transitions: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
        return np.where(self.lexicon[place] == hashes, place + 1, 0)

    def scores(self, words: Words) -> np.ndarray:
        """Word x language: how well each word fits each language by itself."""
        total = self.words[self.entries(words.hashes)]
        if len(words.starts):
            spans = np.column_stack((words.starts, words.ends + 1)).ravel()
            spans[-1] = min(spans[-1], len(words.grams[0]))
            by_byte = self.grams[0][words.grams[0]]
            for table, rows in zip(self.grams[1:], words.grams[1:], strict=True):
                by_byte += table[rows]
            by_byte = np.vstack((by_byte, np.zeros((1, by_byte.shape[1]), by_byte.dtype)))
            total = total + np.add.reduceat(by_byte, spans, axis=0)[::2]
        return total


def posteriors(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over all texts at once: each word's probability of each language."""
    fit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    lengths = np.diff(begins)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = begins[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    forward = np.empty_like(fit)
    state = None
    for step, count in enumerate(active.tolist()):
        at = first[:count] + step
        state = fit[at] if state is None else (state[:count] @ move) * fit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, fit.shape[1]), dtype=fit.dtype)
    for step in range(len(active) - 1, -1, -1):
        count = int(active[step])
        at = first[:count] + step
        fresh = np.ones((count - len(state), fit.shape[1]), dtype=fit.dtype)
        state = np.concatenate((state, fresh))
        forward[at] *= state
        state = (state * fit[at]) @ move.T
        state /= state.sum(axis=1, keepdims=True)
    return forward / forward.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], rounds: int = 300, seed: int = 5) -> Model:
    """Fit the field to sequences spliced from runs of words of labelled texts.

    Texts of one language each teach the words. Splicing runs of several languages together
    teaches the transitions. Steps follow the likelihood's gradient, scaled by Adagrad.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    offsets = np.cumsum([0] + [len(text.encode()) for text in texts])
    words = read_words(data, offsets, WordHasher(_SEPARATORS))
    hashes, counts = np.unique(words.hashes, return_counts=True)
    frequent = np.argsort(-counts, kind="stable")[:LEXICON]
    lexicon = np.sort(hashes[frequent[counts[frequent] > 2]])
    if not len(lexicon):
        lexicon = np.zeros(1, dtype=np.uint64)
    size = len(languages)
    model = Model(languages, np.zeros((len(NGRAMS), 1 << TABLE_BITS, size), np.float32), lexicon,
                  np.zeros((len(lexicon) + 1, size), np.float32),
                  np.zeros((size, size), np.float32))
    tables = [*model.grams, model.words]
    squares = [np.full(table.shape, 1e-2, np.float32) for table in tables]
    move_squares = np.full((size, size), 1e-2, np.float32)
    entries = model.entries(words.hashes)
    spans = words.ends + 1 - words.starts
    by_language = [[k for k, label in enumerate(labels) if label == language
                    and words.begins[k + 1] > words.begins[k]] for language in languages]
    taught = [k for k, own in enumerate(by_language) if own]
    length, batch = 48, 64
    for _ in range(rounds if taught else 0):
        chosen, answer = [], []
        while len(chosen) < length * batch:
            language = taught[rng.integers(len(taught))]
            text = by_language[language][rng.integers(len(by_language[language]))]
            begin, end = words.begins[text], words.begins[text + 1]
            start = rng.integers(begin, end)
            run = range(start, min(end, start + rng.geometric(1 / 16)))
            chosen += run
            answer += [language] * len(run)
        chosen, answer = np.array(chosen[:length * batch]), np.array(answer[:length * batch])
        repeats = spans[chosen]
        word = np.repeat(np.arange(len(chosen)), repeats)
        byte = (np.arange(len(word)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                + np.repeat(words.starts[chosen], repeats))
        looked_up = [(rows[byte], word) for rows in words.grams] + [
            (entries[chosen], np.arange(len(chosen)))]
        scores = np.zeros((len(chosen), size), np.float32)
        for table, (rows, owner) in zip(tables, looked_up, strict=True):
            np.add.at(scores, owner, table[rows])
        given = posteriors(scores, np.arange(0, len(chosen) + 1, length), model.transitions)
        error = np.eye(size, dtype=np.float32)[answer] - given
        for table, square, (rows, owner) in zip(tables, squares, looked_up, strict=True):
            used, place = np.unique(rows, return_inverse=True)
            step = np.zeros((len(used), size), np.float32)
            np.add.at(step, place, error[owner])
            square[used] += step ** 2
            table[used] += 0.1 * step / np.sqrt(square[used])
        for table in model.grams:
            table[0] = 0
        inner = np.arange(len(chosen)).reshape(batch, length)
        left, right = inner[:, :-1].ravel(), inner[:, 1:].ravel()
        seen = np.zeros((size, size), np.float32)
        np.add.at(seen, (answer[left], answer[right]), 1)
        step = seen - _expected_moves(scores, given, model.transitions, left, right)
        move_squares += step ** 2
        model.transitions += 0.1 * step / np.sqrt(move_squares)
    return model


def _expected_moves(scores: np.ndarray, given: np.ndarray, transitions: np.ndarray,
                    left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Expected language changes between neighbours, from their posteriors.

    The joint probability of two neighbours is scaled to agree with both of their posteriors.
    """
    pair = np.broadcast_to(np.exp(transitions), (len(left), *transitions.shape)).copy()
    for _ in range(3):
        pair *= (given[left] / pair.sum(axis=2).clip(1e-30))[:, :, None]
        pair *= (given[right] / pair.sum(axis=1).clip(1e-30))[:, None, :]
    return pair.sum(axis=0)


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on up to ``sample`` different texts of each language out of ``text`` and ``lang``.

    Rows without a language or text don't count, and copies count once. The sample has the
    smallest hashes of each language, and is the only data that reaches the driver.
    """
    labelled = (labelled.select("text", "lang", F.xxhash64("text").alias("text_hash"))
                .where("lang is not null and text is not null"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("text_hash"))
    chosen = (labelled.select("lang", "text_hash").distinct().withColumn("place", place)
              .where(F.col("place") <= sample).drop("place"))
    rows = (labelled.join(F.broadcast(chosen), ["lang", "text_hash"])
            .select("text", "lang").distinct().collect())
    return train([row.text for row in sorted(rows)], [row.lang for row in sorted(rows)])


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets and text numbers of consecutive texts; a long text comes in several pieces."""
    at = 0
    for data, offsets in text_chunks(texts):
        owners = np.arange(at, at + len(offsets) - 1)
        at += len(owners)
        while len(data) > CHUNK_BYTES:  # then it is one text
            after = _LETTERS[data[CHUNK_BYTES:]] == 0
            cut = CHUNK_BYTES + int(np.argmax(after)) if after.any() else len(data)
            yield data[:cut], np.array([0, cut]), owners
            data = data[cut:]
            offsets = np.array([0, len(data)])
        yield data, offsets, owners


def _shares(texts: pa.Array, model: Model, hasher: WordHasher) -> np.ndarray:
    """Text x language: the mean probability of each language over the words of each text."""
    sums = np.zeros((len(texts), len(model.languages)))
    scores, begins, owners, waiting = [], [], [], 0
    for data, offsets, numbers in _pieces(texts):
        words = read_words(data, offsets, hasher)
        scores.append(model.scores(words))
        for owner, begin, end in zip(numbers, words.begins[:-1], words.begins[1:], strict=True):
            windows = range(waiting + begin, waiting + end, WINDOW_WORDS)
            begins += windows
            owners += [owner] * len(windows)
        waiting += len(scores[-1])
        if waiting >= GROUP_WORDS or numbers[-1] == len(texts) - 1:
            if waiting:
                given = posteriors(np.concatenate(scores), np.append(begins, waiting), model.transitions)
                np.add.at(sums, owners, np.add.reduceat(given, begins, axis=0, dtype=np.float64))
            scores, begins, owners, waiting = [], [], [], 0
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def language_of(text: Column, model: Model) -> Column:
    """The language of each whole text: a struct of ``lang_pred`` and ``score``.

    The score is the language's mean probability over all words. Null texts and texts without a
    letter get ``und`` and score 0, as all do if the model was given no labelled text. Only
    the texts go through Python, in batches whose results need little memory.
    """

    def label(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(_SEPARATORS)
        for texts in columns:
            languages, top = [], []
            for start in range(0, len(texts), 2000) if model.languages else ():
                shares = _shares(texts[start:start + 2000], model, hasher)
                languages += [model.languages[k] for k in shares.argmax(axis=1)]
                top += np.minimum(shares.max(axis=1), 1.0).tolist()
            languages, top = languages or [UNKNOWN] * len(texts), top or [0.0] * len(texts)
            ascii_letters = pc.match_substring_regex(texts, "[A-Za-z]")
            for k, plain in enumerate(ascii_letters.to_pylist()):
                if not plain and not any(map(str.isalpha, texts[k].as_py() or "")):
                    languages[k], top[k] = UNKNOWN, 0.0
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(top, pa.float64())], ["lang_pred", "score"])

    # Not deterministic for the optimizer, so that a filter on the result doesn't label twice.
    return F.arrow_udf(label, "lang_pred string, score double").asNondeterministic()(text)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every document by its whole text (see ``language_of``).

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``lang_pred`` and ``score``. Repeated rows get equal results. An empty table
    gives an empty result.
    """
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "found.*")
