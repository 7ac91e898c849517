"""Terms of texts: runs of letters, digits and characters beyond ASCII."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from couplet.llm.text import RangeHash, SECTION, byte_items, flat_text, lower_ascii, words

_IN_TERM = np.zeros(256, dtype=bool)
for _run in (range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100)):
    _IN_TERM[_run.start:_run.stop] = True


class Terms:
    """The terms of a column of texts, A-Z in lower case; null is empty.

    ``hashes`` names each term by 64 bits, ``start`` and ``end`` are its bytes in
    ``data``, ``text`` is the row it stands in and ``rows`` has the first term of
    each row.  Texts of any length are hashed in short sections."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = flat_text(column)
        self.start, self.end, self.rows = words(
            np.where(_IN_TERM[self.data], np.uint8(97), np.uint8(32)), self.offsets)
        self.sizes = np.diff(self.rows)
        self.text = np.repeat(np.arange(len(column)), self.sizes)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        found = np.zeros(len(self.start), dtype=np.uint64)
        at = 0
        while at < len(found):
            first = self.start[at]
            stop = max(at + 1, int(np.searchsorted(self.end, first + SECTION, side="right")))
            part = lower_ascii(self.data[first:self.end[stop - 1]])
            if len(part) > SECTION:
                found[at] = int.from_bytes(blake2b(part.tobytes(), digest_size=8).digest(), "little")
            else:
                found[at:stop] = RangeHash(byte_items(part)).between(
                    self.start[at:stop] - first, self.end[at:stop] - first)
            at = stop
        return found

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, hash and count of every distinct term of each row."""
        order = np.lexsort((self.hashes, self.text))
        text, hashes = self.text[order], self.hashes[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
        at = np.flatnonzero(new)
        return text[at], hashes[at], np.diff(at, append=len(order))
