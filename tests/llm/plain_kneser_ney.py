"""Pure-Python reference implementation of the toxic and non-toxic Kneser-Ney language models."""

import math
import re
from collections import defaultdict


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words and append an empty string as the end-of-text token."""
    return [*re.findall(r"[^\W_]+", text.lower()), ""]


def get_stem(word: str | bytes) -> bytes:
    """Return the first five bytes of a word.

    A ``bytes`` input represents all unseen words with that stem and is returned unchanged.
    """
    return word if isinstance(word, bytes) else word.encode()[:5]


class BackoffLevel:
    """Per-class distributions, estimated from the toxic fraction of each outcome's observations."""

    def __init__(self, counts, prior, discount, smoothing, base_rate):
        self.counts = counts
        self.discount = discount
        self.overall = base_rate
        odds_ratios = [
            (1, 1),
            *smoothing.leanings,
            *((1 / r, p) for r, p in smoothing.leanings),
        ]
        self.shares = {}
        for outcome, fractions in counts.items():
            weight = smoothing.max_evidence / (smoothing.max_evidence + len(fractions))
            toxic, non_toxic = weight * sum(fractions), weight * (
                len(fractions) - sum(fractions)
            )
            odds = prior(outcome) / (1 - prior(outcome))
            shares = [(r * odds / (1 + r * odds), prob) for r, prob in odds_ratios]
            posterior = [
                (s, prob * s**toxic * (1 - s) ** non_toxic) for s, prob in shares
            ]
            self.shares[outcome] = sum(s * p for s, p in posterior) / sum(
                p for _, p in posterior
            )
        self.totals = [
            sum(self.kept(outcome, toxic) for outcome in counts) for toxic in (0, 1)
        ]

    def kept(self, outcome, toxic):
        if outcome not in self.counts:
            return 0
        share = self.shares[outcome]
        return (len(self.counts[outcome]) - self.discount) * (
            share if toxic else 1 - share
        )

    def probability(self, outcome, toxic, lower_prob):
        backoff = (
            self.discount
            * len(self.counts)
            * (self.overall if toxic else 1 - self.overall)
        )
        return (self.kept(outcome, toxic) + backoff * lower_prob) / (
            self.totals[toxic] + backoff
        )


class ReferenceModels:
    def __init__(self, examples, smoothing):
        trigrams = set()
        for text, toxic in examples:
            words = ["", "", *tokenize(text)]
            trigrams |= {
                (*trigram, toxic) for trigram in zip(words, words[1:], words[2:])
            }
        bigrams = defaultdict(lambda: defaultdict(list))
        words, stems = defaultdict(list), defaultdict(list)
        for _, history, word, toxic in trigrams:
            bigrams[history][word].append(toxic)
        for word, fractions in (
            entry for counts in bigrams.values() for entry in counts.items()
        ):
            words[word].append(sum(fractions) / len(fractions))
        for word, fractions in words.items():
            stems[get_stem(word)].append(sum(fractions) / len(fractions))
        base_rate = (sum(map(sum, words.values())) + 0.5) / (
            sum(map(len, words.values())) + 1
        )

        def build_level(counts, prior, discount=smoothing.discount):
            return BackoffLevel(counts, prior, discount, smoothing, base_rate)

        self.stems = build_level(stems, lambda _: base_rate)
        self.words = build_level(words, lambda word: self.stems.shares[get_stem(word)])
        self.pairs = {
            history: build_level(counts, self.words.shares.get, smoothing.pair_discount)
            for history, counts in bigrams.items()
        }

    def outcomes(self):
        return [*self.words.counts, *self.stems.counts, b"any unseen stem"]

    def word(self, word, toxic):
        stem, counts = get_stem(word), self.stems.counts
        stem_prob = self.stems.probability(stem, toxic, 1 / (len(counts) + 1))
        return self.words.probability(
            word, toxic, stem_prob / (len(counts.get(stem, ())) + 1)
        )

    def pair(self, history, word, toxic):
        if history not in self.pairs:
            return self.word(word, toxic)
        return self.pairs[history].probability(word, toxic, self.word(word, toxic))

    def log_ratio(self, text):
        bigrams = list(zip(["", *tokenize(text)], tokenize(text)))
        ratios = (self.pair(*bigram, 1) / self.pair(*bigram, 0) for bigram in bigrams)
        return sum(map(math.log, ratios)) / len(bigrams)
