"""A linear-chain conditional random field with two tags, in numpy.

Each token is in a wanted span (tag 1) or not (tag 0). Tokens carry hashed features whose
weights add up to the tag's score; two more weights say how readily spans begin and go on.
Chains of a batch are run side by side, longest first, so a step costs one array operation
for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Feature hashes are cut to this many bits.
FEATURE_BITS = 18


@dataclass(frozen=True)
class SpanTagger:
    """``weights`` by feature; ``bias`` of tag 1; ``enter``, ``stay``: scores of 0 to 1 and 1 to 1."""

    weights: np.ndarray
    bias: float
    enter: float
    stay: float

    def marginals(self, features: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of tag 1 for each token, and of it and the token before being both 1.

        ``features`` has a row of feature numbers per kind and a column per token; ``chains``
        has the first token of each chain, in order.
        """
        score = self.weights[features].sum(0) + self.bias
        return forward_backward(np.clip(score, -30, 30), chains, self.enter, self.stay)


def forward_backward(score: np.ndarray, chains: np.ndarray, enter: float, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Marginals from the tag-1 scores of all tokens.

    With two tags it is enough to pass on the ratio of tag 1 to tag 0, in both directions.
    """
    odds = np.exp(score)
    into, on = np.exp(enter), np.exp(stay)
    lengths = np.diff(np.append(chains, len(score)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = chains[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    ahead = np.empty_like(odds)  # forward ratio, the token's own score included
    back = np.empty_like(odds)  # backward ratio, without it
    ratio = odds[first]
    ahead[first] = ratio
    for step in range(1, longest):
        at = first[: active[step]] + step
        ratio = ratio[: active[step]]
        ratio = odds[at] * (into + on * ratio) / (1 + ratio)
        ahead[at] = ratio
    last = first + lengths - 1
    back[last] = ratio = np.ones(len(first))
    for step in range(1, longest):
        at = last[: active[step]] - step
        onward = odds[at + 1] * ratio[: active[step]]
        ratio = (1 + on * onward) / (1 + into * onward)
        back[at] = ratio
    both = ahead * back
    chance = both / (1 + both)
    pair = np.zeros_like(odds)
    inner = np.ones(len(odds), bool)
    inner[chains] = False
    at = np.flatnonzero(inner)
    onward, before = odds[at] * back[at], ahead[at - 1]
    pair[at] = on * before * onward / (1 + before + into * onward + on * before * onward)
    return chance, pair


def fit_tagger(features: np.ndarray, chains: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.5, ridge: float = 1e-3) -> SpanTagger:
    """Maximise the likelihood of the tags by adaptive gradient steps over all chains."""
    size = 1 << FEATURE_BITS
    weights, squares = np.zeros(size), np.full(size, 1e-2)
    shared, shared_squares = np.array([-4.0, 0.0, 0.0]), np.full(3, 1e-2)
    inner = np.ones(len(tags), bool)
    inner[chains] = False
    before = np.concatenate(([0], tags[:-1])) * inner
    scale = 1 / max(tags.sum(), 1)
    for _ in range(steps if len(tags) else 0):
        chance, pair = SpanTagger(weights, *shared).marginals(features, chains)
        missing = tags - chance
        slope = sum(np.bincount(row, missing, size) for row in features) * scale - ridge * weights
        entered = inner * (tags * (1 - before) - (chance - pair))
        shared_slope = np.array([missing.sum(), entered.sum(), (inner * (tags * before - pair)).sum()]) * scale
        squares += slope**2
        shared_squares += shared_slope**2
        weights = weights + rate * slope / np.sqrt(squares)
        shared = shared + rate * shared_slope / np.sqrt(shared_squares)
    return SpanTagger(weights.astype(np.float32), *map(float, shared))
