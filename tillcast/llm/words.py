"""Tokenize a batch of texts into flat arrays and hash their words and word n-grams."""

import numpy as np

from tillcast.llm.documents import WHITE_SPACE

# bytes.translate table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
ASCII_FOLD = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across texts.

    ``owner[i]`` is the index of the text containing word ``i``, and ``first[t]`` is the index of
    the first word of text ``t``.
    """

    def __init__(self, texts: list[bytes]):
        # Pad the buffer so that 8-byte reads of the last word stay in bounds.
        self._data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(self._data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self._starts, text_starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def run(self, start: int, length: int) -> list[bytes]:
        """Return ``length`` consecutive words starting at word index ``start``."""
        return self._data[self._starts[start] : self._ends[start + length - 1]].split()

    def within_one_text(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the n-grams of ``length`` words that do not cross a text boundary."""
        return self.owner[starts] == self.owner[starts + length - 1]

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a position-independent 64-bit content hash of each n-gram of ``length`` words."""
        word_hashes = self._word_hashes()
        ngram_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            ngram_hashes = (
                ngram_hashes * _GOLDEN
                + word_hashes[offset : offset + len(ngram_hashes)]
            )
        return mix64(ngram_hashes)

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunk hashes, salted by distance to the word end."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        n_chunks = (self._ends - self._starts + 7) >> 3
        first_chunk = np.cumsum(n_chunks) - n_chunks
        offsets = (self._starts - 8 * first_chunk).repeat(n_chunks) + 8 * np.arange(
            n_chunks.sum()
        )
        bytes_left = self._ends.repeat(n_chunks) - offsets
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        return np.add.reduceat(
            mix64(chunks + bytes_left.view(np.uint64) * _GOLDEN), first_chunk
        )
