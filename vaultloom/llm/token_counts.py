"""Exact token counts for texts and all their prefixes, computed by dynamic programming.

Exactly one token can end the encoding of a prefix: the one compatible with the last token of the preceding
text. A single left-to-right pass therefore builds a table of token counts for every prefix, which turns
truncation and token budget queries into lookups. Words with a common prefix reuse the same table rows.

Supports ``tokenizers`` files for byte-level BPE that use an end-of-word suffix and drop whitespace. The library
normalises and pre-tokenizes each distinct word, so that its Unicode tables apply, but is never used to encode.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultloom.llm.merges import TokenCompatibility, create_word_cache
from vaultloom.llm.texts import (
    NOT_WHITESPACE,
    TokenizedBatch,
    as_list,
    lengths_to_offsets,
    text_bytes,
    true_runs,
    with_computed_columns,
)

_BATCH_BYTES = 8 * 2**20
_WHITESPACE = re.compile(rb"(\s+)")
_GRAPHEME = regex.compile(r"\X")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_bytes`` for the whole ``text``.

    ``fitting_bytes`` is the UTF-8 length of the longest prefix with at most ``limit`` tokens, among those allowed by
    ``with_prefix_token_counts``. No BOS or EOS token is added, and a special token's string counts as one token.

    Null and empty texts have no tokens. Rows are counted independently, so ids, ties and duplicates have no effect,
    and empty input returns no rows. Time and memory are linear in text length. No shuffle is required.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_validated_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        counter = _get_token_counter(definition.value)
        words = TokenizedBatch.of(texts, lower=False)
        token_offsets = lengths_to_offsets(counter.totals(words.vocabulary)[words.ids])
        n_tokens = np.diff(token_offsets[words.bounds])
        n_bytes = pc.binary_length(texts).to_numpy()
        cutoffs = n_bytes.copy()
        for row in np.flatnonzero(n_tokens > limit):
            row_offsets = token_offsets[words.bounds[row] : words.bounds[row + 1] + 1]
            cutoffs[row] = counter.fitting_bytes(
                texts[row].as_py(), row_offsets - row_offsets[0], limit
            )
        return {
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
            "fitting_bytes": cutoffs,
        }

    schema = "n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long"
    return with_computed_columns(docs, text_bytes(), count_batch, schema, _BATCH_BYTES)


def with_prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` (zero-based) is the token count of the first ``n`` characters.

    An element is null where truncating would split a special token or separate a character from its combining marks.
    Null and empty texts get ``[0]``; other edge cases are handled as in ``count_tokens``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_validated_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> dict[str, list]:
        count_prefixes = lru_cache(maxsize=None)(
            _get_token_counter(definition.value).prefixes
        )
        batch_counts = []
        for text in as_list(texts):
            counts = [0]
            for i, part in enumerate(_WHITESPACE.split(text)):
                base = counts[-1]
                counts += (
                    [base] * len(part)
                    if i % 2
                    else [c if c is None else base + c for c in count_prefixes(part)]
                )
            batch_counts.append(counts)
        return {"prefix_tokens": batch_counts}

    return with_computed_columns(
        docs, text_bytes(), count_batch, "prefix_tokens array<int>"
    )


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens, using precomputed ``prefix_tokens``."""
    return F.left(
        text,
        F.array_max(
            F.transform(prefix_tokens, lambda count, n: F.when(count <= budget, n))
        ),
    )


class _PrefixTable:
    """DP table of the last token and token count for every prefix of a piece (a string of byte-level symbols)."""

    def __init__(self, model: dict) -> None:
        self._word_end = eow_suffix = model["end_of_word_suffix"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._fits = TokenCompatibility(
            self._spell, lambda left, right: ranks.get((left, right), math.inf)
        )

        inner = {
            token: token for token in model["vocab"] if not token.endswith(eow_suffix)
        }
        final = {
            token.removesuffix(eow_suffix): token
            for token in model["vocab"]
            if token.endswith(eow_suffix)
        }
        # As in an Aho-Corasick automaton, a state is the longest suffix of the input that is a prefix of some token.
        states = {
            text[:n] for text in (*inner, *final) for n in range(1, len(text) + 1)
        }
        self._inner = _suffix_tokens_by_state(states, inner)
        self._final = _suffix_tokens_by_state(states, final)
        self._piece = ""
        self._rows = [("", "", 0)]

    def fill(self, piece: str) -> None:
        """Rebuild the table for ``piece``, reusing the rows for its common prefix with the previous piece."""
        common_prefix_len = 0
        for old, new in zip(self._piece, piece):
            if old != new:
                break
            common_prefix_len += 1
        rows = self._rows
        tokens_by_state = self._inner
        is_compatible = self._fits
        del rows[common_prefix_len + 1 :]
        self._piece, state = piece, rows[-1][0]
        for symbol in piece[common_prefix_len:]:
            state += symbol
            while state not in tokens_by_state:
                state = state[1:]
            for token, token_len in tokens_by_state[state]:
                _, prev_token, count = rows[-token_len]
                if is_compatible[prev_token][token]:
                    rows.append((state, token, count + 1))
                    break

    def count(self, length: int) -> int:
        """Return the token count of the first ``length`` symbols, treated as a complete word."""
        for token, token_len in self._final[self._rows[length][0]]:
            _, prev_token, count = self._rows[length - token_len]
            if self._fits[prev_token][token]:
                return count + 1
        raise ValueError(f"no token ends the word {self._piece[:length]!r}")

    def _spell(self, token: str) -> list[str]:
        symbols = list(token.removesuffix(self._word_end))
        if len(symbols) < len(token):
            symbols[-1] += self._word_end
        return symbols


def _suffix_tokens_by_state(
    states: Iterable[str], tokens: dict[str, str]
) -> dict[str, tuple[tuple[str, int], ...]]:
    """Map each state to the (token, length) pairs that match one of its suffixes, longest first."""
    lookup = {text: (token, len(text)) for text, token in tokens.items()}
    matches = {
        state: tuple(
            lookup[state[n:]] for n in range(len(state)) if state[n:] in lookup
        )
        for state in states
    }
    return matches | {"": ()}


class _TokenCounter:
    """Token counter for words delimited by ASCII whitespace. Each worker builds one instance."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._table = _PrefixTable(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        no_vocab_config = config | {
            "added_tokens": [],
            "model": config["model"] | {"vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(no_vocab_config))
        self._normalise = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._totals = create_word_cache(
            lambda word: self._total(word.decode(errors="replace"))
        )

    def totals(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count. Words are processed in sorted order so adjacent ones reuse table rows."""
        order = pc.sort_indices(words).to_numpy()
        totals = np.empty(len(words), np.int64)
        totals[order] = list(map(self._totals.__getitem__, as_list(words.take(order))))
        return totals

    def fitting_bytes(self, text: bytes, token_offsets: np.ndarray, limit: int) -> int:
        """Return the byte length of the longest prefix with at most ``limit`` tokens.

        ``text`` must exceed the limit. ``token_offsets`` holds the number of tokens before each word.
        """
        word_idx = np.searchsorted(token_offsets, limit, "right") - 1
        start, end = (
            edges[word_idx]
            for edges in true_runs(NOT_WHITESPACE[np.frombuffer(text, np.uint8)])
        )
        remaining = limit - token_offsets[word_idx]
        word = text[start:end]
        lengths = [
            n
            for n, count in enumerate(self.prefixes(word), 1)
            if count is not None and count <= remaining
        ]
        return start + len(
            word.decode(errors="replace")[: max(lengths, default=0)].encode()
        )

    def prefixes(self, word: bytes) -> list[int | None]:
        """Return the token count after each character of ``word``, or None where truncation is not allowed."""
        counts: list[int | None] = [0]
        for i, part in enumerate(self._special.split(word.decode(errors="replace"))):
            base = counts[-1]
            part_counts = (
                [*[None] * (len(part) - 1), 1] if i % 2 else self._plain_prefixes(part)
            )
            counts += [
                count if count is None else base + count for count in part_counts
            ]
        return counts[1:]

    def _total(self, word: str) -> int:
        parts = self._special.split(word)
        total = len(parts) // 2
        for part in parts[::2]:
            for piece, _ in self._split(self._normalise(part)):
                self._table.fill(piece)
                total += self._table.count(len(piece))
        return total

    def _plain_prefixes(self, text: str) -> list[int | None]:
        """Map the prefix counts of the normalised text back to grapheme boundaries in the original ``text``."""
        normalised = self._normalise(text)
        normalised_counts = self._normalised_prefixes(normalised)
        graphemes = _GRAPHEME.findall(text)
        forms = [self._normalise(grapheme) for grapheme in graphemes]
        # Normalisation collapses consecutive whitespace into a single space.
        forms = [
            "" if form == prev_form == " " else form
            for prev_form, form in zip(["", *forms], forms)
        ]
        if "".join(forms) != normalised:
            graphemes, forms = [text], [normalised]
        counts: list[int | None] = []
        for grapheme, end in zip(graphemes, accumulate(map(len, forms))):
            counts += [*[None] * (len(grapheme) - 1), normalised_counts[end]]
        return counts

    def _normalised_prefixes(self, text: str) -> list[int]:
        counts = [0]
        for piece, (start, end) in self._split(text):
            base = counts[-1]
            self._table.fill(piece)
            piece_counts = [
                self._table.count(n)
                for n in accumulate(len(char.encode()) for char in text[start:end])
            ]
            # The first two characters of a contraction such as 'll are not a contraction and split into two pieces.
            if len(piece_counts) > 2 and len(self._split(text[start : start + 2])) > 1:
                piece_counts[1] = self._total(text[start : start + 2])
            counts += [base] * (start + 1 - len(counts)) + [
                base + count for count in piece_counts
            ]
        return counts + [counts[-1]] * (len(text) + 1 - len(counts))


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)


def _read_validated_tokenizer(tokenizer_path: str) -> str:
    """Read the tokenizer JSON and validate that this module can count its tokens exactly."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    eow_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    has_preprocessors = (
        tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
    )
    if not (
        eow_suffix and has_preprocessors
    ) or tokenizer.pre_tokenizer.pre_tokenize_str(" é\t") != [("Ã©", (1, 2))]:
        raise ValueError(
            f"{tokenizer_path} must be a byte-level BPE that marks word ends and drops white space"
        )
    return definition
