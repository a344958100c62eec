"""Reference language span detection: word-level Viterbi that stores a full path per language."""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np

from skyloom.llm.arrays import update_hashes


def tokenize_by_script(text: str) -> Iterator[tuple[int, str, str]]:
    """Yield the start offset, lowercased text and script of each word."""
    start = 0
    for script, chars in groupby(
        text.lower(), lambda c: c.isalpha() and unicodedata.name(c)[:3]
    ):
        word = "".join(chars)
        if script:
            yield start, word, script
        start += len(word)


@cache
def cell(gram: str) -> int:
    digest = np.zeros(1, np.uint64)
    for character in gram:
        digest = update_hashes(digest, np.uint64(ord(character)))
    return int(digest[0]) >> 48


def ngram_buckets(word: str) -> list[int]:
    padded = f" {word} "
    return [
        cell(padded[i : i + n]) for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    ]


class ReferenceLanguageModel:
    def __init__(self, labelled_texts: Iterable[tuple[str, str]]):
        self.grams = defaultdict(Counter)
        self.letters = defaultdict(Counter)
        for lang, text in sorted(labelled_texts):
            for _, word, script in tokenize_by_script(text):
                self.grams[lang].update(ngram_buckets(word))
                self.letters[lang][script] += len(word)

    def scores(self, word: str, script: str) -> dict[str, float]:
        """Score each language relative to the best, in units of 1/16 nat, clipped at -6 nats."""
        log_probs = {}
        for lang, ngram_counts in self.grams.items():
            if self.letters[lang][script] >= 0.05 * self.letters[lang].total():
                weight = 0.99 / ngram_counts.total()
                log_probs[lang] = sum(
                    math.log(weight * ngram_counts[b] + 0.01 / 2**16)
                    for b in ngram_buckets(word)
                )
        best = max(log_probs.values(), default=0)
        relative_scores = {
            lang: max(round((log_prob - best) * 16 / 3), -96)
            for lang, log_prob in log_probs.items()
        }
        return (
            dict.fromkeys(self.grams, -math.inf if log_probs else 0) | relative_scores
        )

    def judge(self, text: str, switch_penalty: float) -> tuple[str, float, list[tuple]]:
        """Return the dominant language, its letter share and all spans. Text must have letters."""
        words = list(tokenize_by_script(text))
        paths = {lang: (0, []) for lang in self.grams}
        word_scores = [self.scores(word, script) for _, word, script in words]
        for scores in word_scores:
            best_score, best_path = max(paths.values(), key=lambda path: path[0])
            for lang, (total, path) in paths.items():
                if total < best_score - 16 * switch_penalty:
                    total, path = best_score - 16 * switch_penalty, best_path
                paths[lang] = total + scores[lang], [*path, lang]
        path = max(paths.values(), key=lambda path: path[0])[1]

        letter_counts = dict.fromkeys(self.grams, 0)
        for lang, (_, word, script) in zip(path, words):
            letter_counts[lang] += len(word) * any(
                script in scripts for scripts in self.letters.values()
            )
        dominant_lang = max(letter_counts, key=letter_counts.get)
        switches = [n for n in range(1, len(path)) if path[n] != path[n - 1]]
        boundaries = [0, *(words[n][0] for n in switches), len(text)]
        spans = list(zip([path[n] for n in (0, *switches)], boundaries, boundaries[1:]))
        return (
            dominant_lang,
            letter_counts[dominant_lang] / sum(len(word) for _, word, _ in words),
            spans,
        )
