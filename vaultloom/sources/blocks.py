"""Assemble multiline records from large quoted files within the tasks that read them.

A task that starts mid-file does not know whether it is inside a quoted field. It tracks both quote states
until a line ends a record under both, which normally happens at the first quote. Record boundaries are
unambiguous from that sync point on. Only the lines up to the sync point and those of the trailing incomplete
record remain unresolved (``loose``). These boundary lines are shuffled and reassembled with those of adjacent
blocks in file order.

Lines arrive as Arrow batches with ``file``, ``block``, ``text``, ``if_closed`` and ``if_open`` columns. The last
two indicate whether a quote is open after the line, given that it was closed or open before the line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def number_lines(batches: Batches) -> Batches:
    """Add a ``place`` column with each line's zero-based index within its block."""
    for _, block_batches in _group_consecutive_rows(batches, "file", "block"):
        offset = 0
        for lines in block_batches:
            yield lines.append_column(
                "place", pa.array(np.arange(offset, offset + len(lines)))
            )
            offset += len(lines)


def split_blocks(batches: Batches, *, loose: bool, max_record_bytes: int) -> Batches:
    """Yield each block's complete records, or its boundary lines if ``loose`` is set.

    Each record inherits the ``place`` index of its first line.
    """
    for (file, block_start), block_batches in _group_consecutive_rows(
        number_lines(batches), "file", "block"
    ):
        prefix = _BlockPrefix(max_record_bytes, is_over=block_start == 0)
        assembler = _RecordAssembler(file, max_record_bytes)
        for lines in block_batches:
            prefix_length = prefix.take(lines)
            records = assembler.feed(lines[prefix_length:])
            yield from filter(len, [lines[:prefix_length] if loose else records])
        if loose:
            yield from filter(len, assembler.unfinished)


def join_loose_lines(batches: Batches, *, max_record_bytes: int) -> Batches:
    """Assemble records from boundary lines, which must be sorted by ``file``, ``block`` and ``place``."""
    for (file,), file_batches in _group_consecutive_rows(batches, "file"):
        assembler = _RecordAssembler(file, max_record_bytes)
        yield from filter(len, map(assembler.feed, file_batches))
        if any(map(len, assembler.unfinished)):
            raise ValueError(f"a quote is never closed in {file}")


class _BlockPrefix:
    """Tracks a block's leading lines, through the first that ends a record regardless of the initial quote state."""

    def __init__(self, max_record_bytes: int, *, is_over: bool) -> None:
        self._room = max_record_bytes
        self._is_over = is_over
        self._states = (False, True)
        self._never_closed = True

    def take(self, lines: pa.RecordBatch) -> int:
        """Consume the next batch and return how many of its ``lines`` belong to the block prefix."""
        if self._is_over:
            return 0
        from_closed, from_open = (
            _quote_open_after(lines, state) for state in self._states
        )
        never_closed = self._never_closed & np.logical_and.accumulate(from_open)
        remaining_bytes = self._room - np.cumsum(_line_sizes(lines))
        # A quote left open beyond max_record_bytes would fail the load anyway, so that state can be ruled out.
        sync_points = np.flatnonzero(
            ~from_closed & (~from_open | never_closed & (remaining_bytes < 0))
        )
        self._states, self._never_closed = (
            from_closed[-1],
            from_open[-1],
        ), never_closed[-1]
        self._room, self._is_over = remaining_bytes[-1], len(sync_points) > 0
        return int(sync_points[0]) + 1 if self._is_over else len(lines)


class _RecordAssembler:
    """Assembles consecutive lines into records. The input must start at a record boundary."""

    def __init__(self, file: str, max_record_bytes: int) -> None:
        self._file = file
        self._max_record_bytes = max_record_bytes
        self.unfinished: list[pa.RecordBatch] = []

    def feed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = pa.concat_batches([*self.unfinished, batch])
        is_open = _quote_open_after(lines, False)
        record_offsets = np.append(0, np.flatnonzero(~is_open) + 1)
        open_bytes = np.append(0, np.cumsum(_line_sizes(lines) * is_open))
        if (
            np.diff(open_bytes[record_offsets], append=open_bytes[-1]).max()
            > self._max_record_bytes
        ):
            raise ValueError(
                f"a quote is never closed in {self._file}, or not within {self._max_record_bytes} bytes"
            )
        self.unfinished = [lines[record_offsets[-1] :]]
        record_texts = pc.binary_join(
            pa.ListArray.from_arrays(record_offsets, lines["text"]), "\n"
        )
        return lines.take(record_offsets[:-1]).set_column(
            lines.column_names.index("text"), "text", record_texts
        )


def _quote_open_after(lines: pa.RecordBatch, starts_open: bool) -> np.ndarray:
    """Return whether a quote is open after each line.

    Each line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
    """
    if_closed, if_open = (
        lines[column].to_numpy(zero_copy_only=False)
        for column in ("if_closed", "if_open")
    )
    toggle_parity = np.logical_xor.accumulate(if_closed & ~if_open)
    last_reset_index = np.maximum.accumulate(
        np.where(if_closed == if_open, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index >= 0,
            (if_open ^ toggle_parity)[last_reset_index],
            starts_open,
        )
        ^ toggle_parity
    )


def _line_sizes(lines: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(lines["text"]).to_numpy().astype(np.int64) + 1


def _group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows with equal values in ``columns``, without materializing a group in memory."""

    def iter_slices() -> Batches:
        for batch in filter(len, batches):
            key_changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(False)
                for name in columns
            ]
            boundaries = [
                0,
                *np.flatnonzero(np.any(key_changes, axis=0)) + 1,
                len(batch),
            ]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    return groupby(
        iter_slices(),
        lambda batch_slice: tuple(batch_slice[name][0].as_py() for name in columns),
    )
