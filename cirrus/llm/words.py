"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return), with A-Z lower-cased. Texts are joined into one UTF-8
buffer and hashed together, so the cost per word is a few array operations instead of
Python objects, and memory is bounded by the buffer. Hashes depend only on the word's
bytes: they agree between executors and between runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

#: Bytes of text hashed together; one longer text makes a buffer of its own.
BUFFER_BYTES = 1 << 20

#: ASCII white space, by byte.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters, by byte; other characters count as letters.
NOT_LETTERS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The odd factor has an inverse modulo 2**64.
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, length: int) -> np.ndarray:
    """Powers 0 to length - 1 of an odd base modulo 2**64, kept for the next buffer."""
    known = _powers.get(name)
    if known is None or len(known) < length:
        factors = np.full(max(length, BUFFER_BYTES + 1024), base, np.uint64)
        factors[0] = 1
        known = _powers[name] = np.multiply.accumulate(factors)
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Words:
    """The words of several texts.

    ``starts`` and ``ends`` are byte positions in ``buffer``, the lower-cased texts one after
    the other. Text ``i`` begins at byte ``text_starts[i]`` and has the words ``offsets[i]``
    to ``offsets[i + 1]``. A null text has no words. ``separators`` says which bytes part words.
    With ``fold`` off, letters keep their case.
    """

    def __init__(self, texts: Sequence[str | None], separators: np.ndarray = SPACE, fold: bool = True):
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        lengths = np.fromiter((len(text) + 1 for text in encoded), np.int64, len(encoded))
        joined = b"\n".join(encoded) + b"\n"
        self.buffer = buffer = np.frombuffer(joined.lower() if fold else joined, np.uint8)
        apart = separators[buffer]
        inside = ~apart
        self.starts = np.flatnonzero(inside & np.concatenate(([True], apart[:-1])))
        self.ends = np.flatnonzero(apart & np.concatenate(([False], inside[:-1])))
        self.text_starts = np.concatenate(([0], np.cumsum(lengths)))
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[buffer] * _power("up", _FACTOR, len(buffer)), out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``length`` bytes."""
        return self.span_hashes(self.starts, self.ends if length is None else np.minimum(self.ends, self.starts + length))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start up to its end."""
        down = _power("down", _INVERSE, len(self.buffer))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def buffers(texts: Iterable[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a column of texts into runs of about ``BUFFER_BYTES``, with each run's first position."""
    run: list[str | None] = []
    first = size = 0
    for position, text in enumerate(texts):
        run.append(text)
        size += len(text) if text else 0
        if size >= BUFFER_BYTES:
            yield first, run
            run, first, size = [], position + 1, 0
    if run:
        yield first, run


def shingle_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """Distinct hashes, in ascending order, of runs of ``words`` words of one text.

    A shorter text that has any word gives the hash of its whole sequence; one without
    words gives nothing.
    """
    if not len(hashes):
        return hashes
    taken = min(words, len(hashes))
    total = np.full(len(hashes) - taken + 1, taken, np.uint64)
    for i in range(taken):
        total = mix(total * np.uint64(3) + hashes[i : len(hashes) - taken + 1 + i])
    return np.unique(total)
