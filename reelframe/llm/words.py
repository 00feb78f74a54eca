"""Words of many texts as arrays: where they lie, and hashes of runs of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in their order, about ``size`` bytes of its column
    ``text`` at a time, so that a worker holds little beside the batch."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right"))
        end = max(end, at + 1)
        yield batch.slice(at, end - at)
        at = end


class Words:
    """The words of some texts, joined by single spaces, with a hash of each."""

    def __init__(self, texts: list[bytes], seed: int = 0):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        space = _SPACE[raw]
        after_space = np.concatenate([[True], space[:-1]])
        begins = np.flatnonzero(~space & after_space)
        ends_of_text = np.cumsum([len(t) + 1 for t in texts])
        #: The text that each word belongs to.
        self.text_of = np.searchsorted(ends_of_text, begins, side="right")
        joined = raw[~space | ~after_space]
        self.ends = np.flatnonzero(_SPACE[joined])
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        joined[self.ends] = 0x20
        self.joined = joined.tobytes()
        self.hashes = self._hashes(seed)

    def _hashes(self, seed: int) -> np.ndarray:
        padded = self.joined + bytes(8)
        eight = np.ndarray((len(padded) - 7,), "<u8", padded, 0, (1,))  # the eight bytes from each place on
        left = self.ends - self.starts
        hashes = mixed(left.astype("<u8") + np.uint64(seed) * _STEP)
        at, todo = self.starts, np.arange(len(left))
        while len(todo):
            unused = np.uint64(8) * np.clip(8 - left, 0, 7).astype("<u8")
            hashes[todo] = mixed(hashes[todo] * _STEP ^ ((eight[at] << unused) >> unused))
            more = left > 8
            at, left, todo = at[more] + 8, left[more] - 8, todo[more]
        return hashes

    def runs(self, n: int) -> np.ndarray:
        """A hash of the n words from each word on, where there are as many."""
        size, power, part = 1, _STEP, self.hashes
        total, covered = None, 0
        while True:
            if n & size:
                if total is None:
                    total = part
                else:
                    keep = len(self.hashes) - covered - size + 1
                    total = total[:max(keep, 0)] * power + part[covered:covered + max(keep, 0)]
                covered += size
            if covered == n:
                return mixed(total)
            part = part[:-size] * power + part[size:] if len(part) > size else part[:0]
            with np.errstate(over="ignore"):
                size, power = size * 2, power * power

    def same_text(self, n: int) -> np.ndarray:
        """Whether the n words from each word on belong to one text."""
        return self.text_of[:max(0, len(self.text_of) - n + 1)] == self.text_of[n - 1:]

    def text(self, first: int, last: int) -> bytes:
        return self.joined[self.starts[first]:self.ends[last]]
