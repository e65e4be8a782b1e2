"""Vectorized text processing on flat NumPy arrays of characters and tokens, avoiding per-word Python loops."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions import ColumnOrName
from spokewise.llm.arrays import (
    SpanHashes,
    combine_hashes,
    batch_slices,
    ragged_indices,
    start_offsets,
)
from spokewise.llm.columns import null_to_empty

BATCH_BYTES = 512 << 10

# Character kinds, as bit flags that are ORed together across a token's characters.
SPACE = 0
LOWER = 1
UPPER = 2
DIGIT = 4
UNCASED = 8
SYMBOL = 16


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], result_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` receives whole texts in batches of about ``BATCH_BYTES``, so its memory use depends on the longest text
    rather than Spark's batch size. Nulls become empty strings, and invalid UTF-8 becomes replacement characters.
    """

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy() + 1
            yield pa.concat_arrays(
                [
                    func(batch[rows].to_pylist())
                    for rows in batch_slices(sizes, BATCH_BYTES)
                ]
            )

    return text_udf(F.make_valid_utf8(null_to_empty(text)))


def to_list_array(
    count: int, rows: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group ``values`` into one list for each of ``count`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), values
    )


def character_kind(character: str) -> int:
    """Classify as ``SPACE``, ``LOWER``, ``UPPER``, ``DIGIT``, ``UNCASED`` (other letters and marks) or ``SYMBOL``."""
    if character.isspace():
        return SPACE
    category = unicodedata.category(character)
    if category[0] in "LM":
        return {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}.get(category, UNCASED)
    return DIGIT if category[0] == "N" else SYMBOL


class CharacterBatch:
    """A batch of newline-terminated texts as a flat array of code ``points``, with their offsets in ``starts``."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\n".join([*texts, ""])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.starts = start_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._present = np.zeros(self.points.max(initial=0) + 1, bool)
        self._present[self.points] = True

    def translate(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it once per distinct character."""
        lookup = np.zeros(len(self._present), dtype)
        lookup[self._present] = [
            func(chr(code_point)) for code_point in np.flatnonzero(self._present)
        ]
        return lookup.take(self.points)


class TokenBatch:
    """Texts tokenized into alphanumeric runs and symbol runs, or on whitespace only if ``split_symbols`` is false.

    ``start`` and ``end`` are offsets into ``characters``, ``row`` is the index of each token's text, ``counts`` is the
    number of tokens per text, and ``hash`` is each token's case-insensitive hash.
    """

    def __init__(self, texts: Sequence[str], split_symbols: bool = True):
        self.characters = CharacterBatch(texts)
        self._kinds = self.characters.translate(character_kind, np.uint8)
        non_space = self._kinds != SPACE
        run_type = (
            non_space.view(np.uint8) + (self._kinds == SYMBOL)
            if split_symbols
            else non_space
        )
        boundary = run_type != np.roll(run_type, 1)
        self.start = np.flatnonzero(boundary & non_space)
        self.end = np.flatnonzero(boundary & np.roll(non_space, 1))
        self.counts = np.diff(
            np.searchsorted(self.start, self.characters.starts), append=len(self.start)
        )
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self._spans = SpanHashes(
            self.characters.translate(
                lambda character: ord(character.lower()[0]) + 1, np.uint32
            )
        )
        self.hash = self._spans.of(self.start, self.end)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the hash of the first ``length`` characters of each word longer than that."""
        long_words = np.flatnonzero((self.end - self.start > length) & self.is_word())
        return self.row[long_words], ~self._spans.of(
            self.start[long_words], self.start[long_words] + length
        )

    def is_word(self) -> np.ndarray:
        """Return a mask of the tokens that start with a letter or digit."""
        return self._kinds[self.start] != SYMBOL

    def shapes(self) -> np.ndarray:
        """Encode each token's shape as an integer below 1024: its first character's kind and the kinds of the rest."""
        tail_kinds = self._kinds.copy()
        tail_kinds[self.start] = SPACE
        return self._kinds[self.start].astype(np.intp) * 32 + np.bitwise_or.reduceat(
            tail_kinds, self.start
        )


def hash_shingles(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle of ``width`` whitespace-separated words.

    A shorter text is a single shingle. Texts are processed in batches, since their characters need far more memory
    than their shingles.
    """
    results = []
    for batch_slice in batch_slices(
        np.array([len(text) + 1 for text in texts]), BATCH_BYTES
    ):
        words = TokenBatch(texts[batch_slice], split_symbols=False)
        rows, positions = ragged_indices(np.maximum(words.counts - width + 1, 1))
        starts = start_offsets(words.counts)[rows] + positions
        hashes = SpanHashes(words.hash).of(
            starts, starts + np.minimum(words.counts, width)[rows]
        )
        results.append((rows + batch_slice.start, hashes))
    return tuple(map(np.concatenate, zip(*results)))


def pairs(
    rows: np.ndarray, hashes: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every pair of tokens ``distance`` positions apart in the same text."""
    same_row = rows[distance:] == rows[:-distance]
    return (
        rows[distance:][same_row],
        combine_hashes(hashes[:-distance] + np.uint64(distance), hashes[distance:])[
            same_row
        ],
    )
