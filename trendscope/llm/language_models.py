"""Identify the language of texts with Kneser-Ney character models.

For each language an interpolated Kneser-Ney model gives the probability of a
letter after the three letters before it in its word. Everything a model needs
is in sorted hash arrays: one for each length of letter sequence, with a column
per language. A text gets the language with the lowest cross-entropy per
letter. It is rejected if even that is closer to what texts in other languages
show under the model than to what the language's own texts do, and also far
above the latter for its length.

The models are fitted on a bounded sample of labelled texts; every text is
scored whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.columns import without
from trendscope.llm.words import mix

ORDER = 4
#: Labelled texts per language to learn from, and how much of each is used: the sample's size bound.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 20_000
#: Standard deviations above a language's usual cross-entropy at which a text is rejected.
REJECT_DEVIATIONS = 6.0
#: And how far it must be on the way from there to the cross-entropy of other languages' texts.
REJECT_FROM = 0.8
REMEMBERED_WORDS = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")
_CHARACTERS = 1 << 16  # the alphabet that unseen letters share evenly


def letter_words(text: str | None) -> list[str]:
    """The runs of letters of a text in lower case."""
    words = _LETTERS.findall(text.lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    # Superscripts, fractions and numerals in circles match as word characters but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all windows of ``ORDER`` in padded words, and the windows per word.

    A word is preceded by ``ORDER - 1`` start marks and followed by an end mark.
    """
    text = "".join(["\0" * (ORDER - 1) + w + "\1" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    counts = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    starts = np.repeat(np.cumsum(counts + ORDER - 1) - counts - ORDER + 1, counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return codes[(starts + within)[:, None] + np.arange(ORDER)], counts


def _hashes(windows: np.ndarray) -> np.ndarray:
    """One hash for each row of character codes."""
    out = np.full(len(windows), windows.shape[1], np.uint64)
    for k in range(windows.shape[1]):
        out = mix(out ^ (windows[:, k] + np.uint64(1)))
    return out


@dataclass
class LanguageModels:
    """Models of all languages, and how each rejects.

    ``levels[n]`` is ``(hashes of n + 1 letters, their share, hashes of n
    letters, what is left for shorter sequences)``; ``full`` holds the finished
    log probabilities of all windows seen in training.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    full: tuple[np.ndarray, np.ndarray]
    usual: np.ndarray  # per language: median cross-entropy, its variance, further variance per letter, other languages' texts
    sharpness: float

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each window's last letter; a column per language."""
        keys, values = self.full
        hashed = _hashes(windows)
        out, found = _look_up(keys, values, hashed, 0.0)
        if not found.all():
            new, back = np.unique(hashed[~found], return_index=True)
            fresh = np.log(self._interpolate(windows[~found][back]))
            out[~found] = fresh[np.searchsorted(new, hashed[~found])]
        return out

    def _interpolate(self, windows: np.ndarray) -> np.ndarray:
        p = np.full((len(windows), len(self.languages)), 1 / _CHARACTERS)
        for n, (grams, share, contexts, rest) in enumerate(self.levels):
            tail = windows[:, ORDER - 1 - n :]
            seen, _ = _look_up(grams, share, _hashes(tail), 0.0)
            left, _ = _look_up(contexts, rest, _hashes(tail[:, :-1]), 1.0)
            p = seen + left * p
        return p


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), default), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found[:, None], values[at], default), found


def _level(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Discounted shares of sequences after their contexts, and the rest of each context; absent contexts leave all."""
    ones, twos = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
    discount = np.where(ones > 0, ones / np.maximum(ones + 2 * twos, 1), 0.5).clip(0.1, 0.9)
    contexts, first, group = np.unique(_hashes(grams[:, :-1]), return_index=True, return_inverse=True)
    total = np.zeros((len(contexts), counts.shape[1]))
    kinds = np.zeros_like(total)
    np.add.at(total, group, counts)
    np.add.at(kinds, group, counts > 0)
    share = np.maximum(counts - discount, 0) / np.maximum(total[group], 1)
    rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    keys = _hashes(grams)
    order = np.argsort(keys)
    return keys[order], share[order], contexts, rest


def fit(words: dict[str, Counter]) -> LanguageModels:
    """Fit one model per language on its word counts."""
    languages = sorted(lang for lang, found in words.items() if found)
    if not languages:
        return LanguageModels([], [], (np.zeros(0, np.uint64), np.zeros((0, 0))), np.zeros((0, 4)), 1.0)
    vocabulary = sorted(set().union(*words.values()))
    times = np.array([[words[lang][w] for lang in languages] for w in vocabulary], np.float64)
    windows, lengths = _windows(vocabulary)
    counts = np.repeat(times, lengths, axis=0)
    levels = []
    grams = windows
    for n in range(ORDER, 0, -1):
        _, first, group = np.unique(_hashes(grams), return_index=True, return_inverse=True)
        summed = np.zeros((len(first), len(languages)))
        np.add.at(summed, group, counts)
        grams = grams[first]
        if n == ORDER:
            seen = grams
        levels.insert(0, _level(grams, summed))
        # Shorter sequences count the different letters before them, not their occurrences.
        counts, grams = (summed > 0).astype(np.float64), grams[:, 1:]
    models = LanguageModels(languages, levels, (np.zeros(0, np.uint64), np.zeros((0, len(languages)))), np.zeros((len(languages), 4)), 1.0)
    keys = _hashes(seen)
    order = np.argsort(keys)
    models.full = keys[order], np.log(models._interpolate(seen[order])).astype(np.float32)
    return models


class Scorer:
    """Cross-entropies of texts; the scores of recent words are remembered."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.models.languages)))
        self.lengths = np.zeros(0, np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text under each language, and its letters with word ends."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        entropies = np.zeros((len(texts), len(self.models.languages)))
        letters = np.zeros(len(texts), np.int64)
        known = self.known
        for i, text in enumerate(texts):
            words = letter_words(text)
            if not words:
                continue
            new = [w for w in set(words) if w not in known]
            if new:
                self._learn(new)
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            letters[i] = self.lengths[at].sum()
            entropies[i] = -self.scores[at].sum(axis=0) / letters[i]
        return entropies, letters

    def _learn(self, words: list[str]) -> None:
        windows, lengths = _windows(words)
        scores = np.add.reduceat(self.models.log_probabilities(windows), np.cumsum(lengths) - lengths)
        size = len(self.known)
        if size + len(words) > len(self.lengths):
            more = max(len(words), len(self.lengths), 1024)
            self.scores = np.concatenate([self.scores, np.zeros((more, scores.shape[1]))])
            self.lengths = np.concatenate([self.lengths, np.zeros(more, np.int64)])
        self.scores[size : size + len(words)] = scores
        self.lengths[size : size + len(words)] = lengths
        self.known.update(zip(words, range(size, size + len(words)), strict=True))


def _calibrate(models: LanguageModels, entropies: np.ndarray, letters: np.ndarray, truth: np.ndarray) -> None:
    """Set each language's usual cross-entropy and the sharpness of scores from texts not fitted on."""
    known = np.bincount(truth, minlength=len(models.languages)) > 1
    for k in np.flatnonzero(known):
        own = truth == k
        e, n, others = entropies[own, k], letters[own], entropies[~own, k]
        mean = np.median(e)
        off = (e - mean) ** 2
        per_letter = np.median(off * n) / 0.45  # the median of a squared deviation is 0.45 of its mean
        models.usual[k] = mean, off.mean(), per_letter, np.median(others) if len(others) else 2 * mean
    for k in np.flatnonzero(~known):
        # Too few own texts: accept what is no further off than texts in other languages, or all if there are none.
        most = entropies[truth != k, k].max() if known.any() else np.inf
        models.usual[k] = most, 0, np.median(models.usual[known, 2]) if known.any() else 0, most
    margins = entropies - entropies.min(axis=1, keepdims=True) if len(truth) else np.zeros((0, 1))

    def loss(s: float) -> float:
        return float((s * margins[np.arange(len(truth)), truth] + np.log(np.exp(-s * margins).sum(axis=1))).mean())

    models.sharpness = min((1.0, 3.0, 10.0, 30.0), key=loss) if len(truth) else 1.0


def train(labelled: DataFrame) -> LanguageModels:
    """Fit and calibrate models on a sample of labelled texts (``doc_id``, ``text``, ``lang``).

    At most about ``SAMPLE_TEXTS`` texts per language are used, chosen by the
    hash of their id, and the first ``SAMPLE_CHARS`` characters of each; every
    fifth of a language calibrates, the others are fitted on. Rows with a null language,
    id or text are not used. The number of languages must fit the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return fit({})
    spread = 1 << 30
    most = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(spread, spread * SAMPLE_TEXTS // n))])
    # No language may send much more than its share, even where ids repeat.
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < most[F.col("lang")]).limit(2 * SAMPLE_TEXTS * len(counts))
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in sample.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"), "lang").collect()]
    rows.sort(key=lambda r: (r[2], str(r[0]), r[1]))
    words: dict[str, Counter] = {}
    met: Counter = Counter()
    held = []
    for _, text, lang in rows:
        met[lang] += 1
        if met[lang] % 5:
            words.setdefault(lang, Counter()).update(letter_words(text))
        else:
            held.append((text, lang))
    models = fit(words)
    place = {lang: k for k, lang in enumerate(models.languages)}
    held = [(text, lang) for text, lang in held if lang in place and letter_words(text)]
    entropies, letters = Scorer(models)([text for text, _ in held])
    _calibrate(models, entropies, letters, np.array([place[lang] for _, lang in held], np.int64))
    return models


def _predict(models: LanguageModels) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(models)
        names = np.array([*models.languages, "und"], dtype=object)
        for batch in batches:
            entropies, letters = scorer(batch.column("text").to_pylist())
            if models.languages:
                best = entropies.argmin(axis=1)
                low = entropies[np.arange(len(best)), best]
                score = 1 / np.exp(-models.sharpness * (entropies - low[:, None])).sum(axis=1)
                usual, variance, per_letter, others = models.usual[best].T
                spread = REJECT_DEVIATIONS * np.sqrt(variance + per_letter / np.maximum(letters, 1))
                apart = np.subtract(others, usual, out=np.zeros(len(usual)), where=np.isfinite(usual))
                accepted = (letters > 0) & (low <= usual + np.maximum(spread, REJECT_FROM * apart))
            else:
                best, low, score = np.zeros(len(letters), np.int64), np.zeros(len(letters)), np.zeros(len(letters))
                accepted = np.zeros(len(letters), bool)
            best = np.where(letters > 0, best, len(models.languages)) if models.languages else best
            extra = [pa.array(names[best], pa.string()), pa.array(np.where(letters > 0, score, 0.0)), pa.array(low), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, *RESULTS])

    return run


RESULTS = ["lang_pred", "score", "cross_entropy", "accepted"]


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the language of each whole ``text``.

    ``lang_pred`` is the learned language with the lowest ``cross_entropy`` per
    letter, or ``und`` for a null text and one without letters. ``score`` is
    the language's share of probability, 0 to 1. ``accepted`` is false for
    ``und`` and for texts unlike any learned language. Only ``text`` is read;
    input columns with the names of results are replaced.
    """
    docs = without(docs, RESULTS)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_predict(models), f"{schema}, lang_pred string, score double, cross_entropy double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five by the checksum of its id; a null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
