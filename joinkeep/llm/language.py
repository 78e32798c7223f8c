"""Language identification by a linear-chain conditional random field over words.

Each word is scored for every language from its affixes, character trigrams and
a lexicon of words seen in training; learned transitions say how often running
text changes language.  Forward-backward turns both into a probability per word,
so a text that switches between languages is labelled word by word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinkeep.llm.ngrams import groups_of_texts, joined, mixed, words

BUCKET_BITS = 16
WORDS_IN_CHAIN = 64
UNDETERMINED = "und"
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)]) & (np.arange(256) != 0)
_LOWER = np.where(_LETTER, [ord(chr(b).lower()) if b < 128 else b for b in range(256)], 32).astype(np.uint8)


class Words(NamedTuple):
    """The words of some texts in order, with their features."""

    trigrams: np.ndarray
    first_trigram: np.ndarray
    affixes: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


class Model(NamedTuple):
    """Scores per language (rows) of hashed features and of lexicon words, and transitions."""

    languages: list[str]
    hashed: np.ndarray
    lexicon: np.ndarray
    known: np.ndarray
    moves: np.ndarray


def read_words(texts: list[bytes]) -> Words:
    """Runs of letters, lower-cased; bytes beyond ASCII count as letters.

    Affixes reach two bytes beyond a one-letter word, so two line breaks close each text.
    """
    data, starts, ends = joined([b"", *(text + b"\n" for text in texts)])
    data = _LOWER[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    inside = data != 32
    word, at = words(data, starts[1:], ends[1:], inside)
    codes = data.astype(np.uint64)
    letters = np.flatnonzero(inside)
    trigrams = codes[letters - 1] | codes[letters] << np.uint64(8) | codes[letters + 1] << np.uint64(16)
    first = np.searchsorted(letters, at)
    final = letters[np.append(first[1:], len(letters)) - 1] if len(at) else at
    reach = np.arange(-1, 3)
    heads = codes[at[:, None] + reach]
    tails = codes[np.maximum(final[:, None] - reach, 0)]
    shifts = np.arange(4, dtype=np.uint64) * np.uint64(8)
    affixes = np.stack([mixed((x << shifts).sum(axis=1, dtype=np.uint64), family, BUCKET_BITS)
                        for family, x in ((1, heads), (2, tails))])
    return Words(mixed(trigrams, 0, BUCKET_BITS), first, affixes, word.hashes, word.first, word.last)


def _in_lexicon(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Each word's row of the lexicon, or the row after the last for an unknown word."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    place = np.searchsorted(lexicon, hashes)
    place[place == len(lexicon)] = 0
    return np.where(lexicon[place] == hashes, place, len(lexicon))


def word_scores(found: Words, model: Model) -> np.ndarray:
    """Score of every word (rows) for every language (columns)."""
    known = _in_lexicon(found.hashes, model.lexicon)
    scores = np.zeros((len(found.hashes), len(model.languages)), np.float32)
    if len(scores):
        for k, (hashed, lexicon) in enumerate(zip(model.hashed, model.known)):
            scores[:, k] = (np.add.reduceat(hashed[found.trigrams], found.first_trigram)
                            + hashed[found.affixes].sum(axis=0) + lexicon[known])
    return scores


def chains(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each text's words into chains: word numbers, and which of them are real.

    Both have one column per chain.  A text longer than a chain continues in the next.
    """
    pieces = -(-(last - first) // WORDS_IN_CHAIN)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(first, pieces) + number * WORDS_IN_CHAIN
    place = start + np.arange(WORDS_IN_CHAIN)[:, None]
    end = np.repeat(last, pieces)
    return np.minimum(place, end - 1), place < end


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray):
    """Probability of every label at every place, and expected transitions per pair of labels.

    ``scores`` is (place, chain, label).  Places that are not real follow the end of a chain.
    """
    weight = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max()).astype(weight.dtype)
    before = np.empty_like(weight)
    after = np.ones_like(weight)
    before[0] = weight[0] / weight[0].sum(axis=1, keepdims=True)
    for t in range(1, len(weight)):
        reached = (before[t - 1] @ step) * weight[t]
        before[t] = reached / reached.sum(axis=1, keepdims=True)
    for t in range(len(weight) - 1, 0, -1):
        left = (after[t] * weight[t]) @ step.T
        after[t - 1] = np.where(real[t][:, None], left / left.sum(axis=1, keepdims=True), 1)
    chance = before * after
    chance /= chance.sum(axis=2, keepdims=True)

    def transitions() -> np.ndarray:
        left, right = before[:-1][real[1:]], (weight[1:] * after[1:])[real[1:]]
        left = left / ((left @ step) * right).sum(axis=1, keepdims=True)
        return step * (left.T @ right)

    return chance, transitions


def train(languages: list[str], texts: list[bytes], labels: np.ndarray, epochs: int = 6,
          rate: float = 0.3, seen_at_least: int = 3, seed: int = 7) -> Model:
    """Fit by stochastic gradient steps on chains spliced from fragments in random order.

    ``labels`` has each text's language number.  Neighbouring fragments differ in
    language often enough for transitions to be learned.
    """
    rng = np.random.default_rng(seed)
    cut = [(b" ".join(part[k:k + 12]), label) for text, label in zip(texts, labels)
           for part in [text.split()] for k in range(0, len(part), 12)]
    cut = [cut[k] for k in rng.permutation(len(cut))]
    found = read_words([text for text, _ in cut])
    label = np.repeat([x for _, x in cut], found.last - found.first).astype(np.int64)
    distinct, count = np.unique(found.hashes, return_counts=True)
    lexicon = distinct[count >= seen_at_least]
    known = _in_lexicon(found.hashes, lexicon)
    n = len(languages)
    model = Model(languages, np.zeros((n, 1 << BUCKET_BITS), np.float32), lexicon,
                  np.zeros((n, len(lexicon) + 1), np.float32), np.zeros((n, n), np.float32))
    squares = [np.full_like(x, 1e-6) for x in (model.hashed, model.known, model.moves)]
    total = len(label)
    batch = WORDS_IN_CHAIN * 64
    trigram_word = np.repeat(np.arange(total), np.diff(found.first_trigram, append=len(found.trigrams)))
    for start in [s for _ in range(epochs) for s in range(0, total, batch)]:
        stop = min(start + batch, total)
        a, b = np.searchsorted(trigram_word, [start, stop])
        part = Words(found.trigrams[a:b], found.first_trigram[start:stop] - a,
                     found.affixes[:, start:stop], found.hashes[start:stop], None, None)
        place, real = chains(np.array([0]), np.array([stop - start]))
        scores = word_scores(part, model)
        chance, transitions = forward_backward(scores[place], real, model.moves)
        gold = np.eye(n, dtype=np.float32)[label[start:stop]]
        error = gold - chance[real][np.argsort(place[real])]
        gradients = [np.zeros_like(x) for x in squares]
        for k in range(n):
            wrong = error[:, k]
            gradients[0][k] = (np.bincount(part.trigrams, wrong[trigram_word[a:b] - start], 1 << BUCKET_BITS)
                               + sum(np.bincount(x, wrong, 1 << BUCKET_BITS) for x in part.affixes))
            gradients[1][k] = np.bincount(known[start:stop], wrong, len(lexicon) + 1)
        follows = place[1:][real[1:]]
        np.add.at(gradients[2], (label[start:stop][follows - 1], label[start:stop][follows]), 1)
        gradients[2] -= transitions()
        for value, square, gradient in zip((model.hashed, model.known, model.moves), squares, gradients):
            square += gradient ** 2
            value += rate * gradient / np.sqrt(square)
    model.known[:, -1] = 0
    return model


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        per_language: int = 1000, words_each: int = 60, most_documents: int = 20_000) -> Model:
    """Learn from about ``per_language`` documents of each language, however many languages there are.

    Beyond ``most_documents`` in all, every language gets an equal share of that number (at
    least 20).  The documents are drawn by the hash of their id, and each gives a run of
    ``words_each`` words from a place that its id decides: that bounds what the
    driver receives.  Documents without a language are passed over.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    counts = labelled.groupBy(F.col(lang_col).alias("language")).count()
    share = F.greatest(F.lit(20), F.least(F.lit(per_language), F.floor(
        F.lit(most_documents) / F.count("*").over(Window.partitionBy()))))
    # One row per language, which the model holds anyway.
    counts = counts.withColumn("share", share)
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    split = F.split(F.trim(F.coalesce(text_col, F.lit(""))), r"\s+")
    start = F.pmod(F.xxhash64(F.col("id"), F.lit(1)), F.greatest(F.size("words") - words_each, F.lit(0)) + 1)
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("language"), text_col,
                            draw.alias("draw"))
            .join(F.broadcast(counts), "language").where(F.col("draw") * F.col("count") < F.col("share"))
            .select("id", "language", split.alias("words"))
            .select("id", "language", F.array_join(F.slice("words", start.cast("int") + 1, words_each), " ")
                    .alias("run")).toArrow().to_pylist())
    rows.sort(key=lambda r: (r["id"], r["language"], r["run"]))
    languages = sorted({r["language"] for r in rows})
    if not languages:
        return Model([], *[np.zeros((0, 0), np.float32)] * 4)
    return train(languages, [r["run"].encode() for r in rows],
                 np.array([languages.index(r["language"]) for r in rows], np.int64))


def identify(text: Column, model: Model) -> Column:
    """A struct (lang_pred, score): the language that most words speak for.

    ``score`` is that language's mean probability over the text's words.  A null
    text, one without any letter, or a model without languages gives ``und`` and 0.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        # With many languages a word takes more room, so fewer texts are labelled at once.
        for group in groups_of_texts(texts, (1 << 24) // max(len(model.languages), 16)):
            found = read_words(group)
            chance = np.zeros((len(found.hashes) + 1, len(model.languages)))
            if len(found.hashes):
                place, real = chains(found.first, found.last)
                chance[1 + place[real]] = forward_backward(
                    word_scores(found, model)[place], real, model.moves)[0][real]
            total = np.cumsum(chance, axis=0)
            mean = (total[found.last] - total[found.first]) / np.maximum(found.last - found.first, 1)[:, None]
            names += [model.languages[k] for k in mean.argmax(axis=1)]
            scores.append(mean.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()),
             pa.array(np.clip(np.concatenate(scores or [[]]), 0, 1), pa.float64())],
            ["lang_pred", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), language(text.cast("binary"))).otherwise(none)
