"""Shared utilities for byte-pair encoding (BPE) tokenizers: token compatibility checks and caching.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of that
pair's text. See Berglund and van der Merwe, "Formalizing BPE tokenization" (2023). Encoders can therefore
search for compatible adjacent tokens instead of applying merges to the whole text.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable
from functools import partial
from typing import Any

_PAIR_CACHE_SIZE = 2**20


def tokenizer_path(name: str) -> str:
    """Return the path of file ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_bpe_merges(
    symbols: list[str], rank: Callable[[str, str], float]
) -> list[str]:
    """Repeatedly merge the adjacent pair with the lowest ``rank``, leftmost first, until all ranks are infinite."""
    symbols = list(symbols)
    ranks = list(map(rank, symbols, symbols[1:]))
    while ranks and (min_rank := min(ranks)) < math.inf:
        idx = ranks.index(min_rank)
        symbols[idx] += symbols.pop(idx + 1)
        del ranks[idx]
        if idx:
            ranks[idx - 1] = rank(symbols[idx - 1], symbols[idx])
        if idx < len(ranks):
            ranks[idx] = rank(symbols[idx], symbols[idx + 1])
    return symbols


class BoundedCache(dict):
    """Memoizes ``compute``. A miss clears the cache if the total ``weight`` of its keys exceeds ``capacity``."""

    def __init__(
        self, compute: Callable[[Any], Any], capacity: int, weight: Callable[[Any], int]
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._weight = weight
        self._held = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._held > self._capacity:
            self.clear()
            self._held = 0
        self._held += self._weight(key)
        result = self[key] = self._compute(key)
        return result


def create_word_cache(compute: Callable[[bytes], Any]) -> BoundedCache:
    """Create a cache keyed by word and limited to about 80 MB, regardless of word length."""
    return BoundedCache(compute, 80 * 2**20, lambda word: 130 + 3 * len(word))


class TokenCompatibility(dict):
    """Cached lookup where ``self[left][right]`` is true if re-encoding the pair yields the same two tokens.

    ``split_token`` returns a token's base symbols. An empty left token represents the start of a text.
    """

    def __init__(
        self, split_token: Callable[[str], list[str]], rank: Callable[[str, str], float]
    ) -> None:
        super().__init__()
        self._spell = split_token
        self._rank = rank
        self._pairs = 0

    def __missing__(self, left: str) -> BoundedCache:
        right_cache = self[left] = BoundedCache(
            partial(self._survive, left), _PAIR_CACHE_SIZE, lambda right: 1
        )
        return right_cache

    def _survive(self, left: str, right: str) -> bool:
        self._pairs += 1
        if self._pairs % _PAIR_CACHE_SIZE == 0:
            self.clear()
        return apply_bpe_merges(self._spell(left) + self._spell(right), self._rank) == (
            [left, right] if left else [right]
        )
