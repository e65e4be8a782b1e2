"""Exact token counts from a tokenizer compiled to a finite-state transducer, without materializing tokens."""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from spokewise.llm.arrays import start_offsets
from spokewise.llm.texts import CharacterBatch, apply_text_udf
from spokewise.llm.transducer import CountingTransducer, Vocabulary

# Suffixes that the byte-level pre-tokenizer keeps attached to an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _OTHER, _SPACE, _END = range(5)


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would, given the JSON file of a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token appearing in a text counts as one token. Unsupported tokenizers
    raise ``ValueError``.
    """

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_tokenizer(config)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        byte_mapping = _build_byte_mapping()
        merges = [
            tuple(part.translate(byte_mapping).encode("latin-1") for part in merge)
            for merge in merges
        ]
        self.transducer = CountingTransducer(Vocabulary(merges))
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self.classes: dict[str, int] = {}

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of tokens in each text. Requires at least one text."""
        segments = [self.special.split(text) for text in texts]
        characters = CharacterBatch(
            [segment for text_segments in segments for segment in text_segments]
        )
        piece_starts = np.flatnonzero(self._starts_piece(characters))
        utf8_bytes = np.frombuffer(characters.joined.encode(), np.uint8)
        character_starts = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        counts = self.transducer.count(utf8_bytes, character_starts[piece_starts])
        # The newline after each segment counts as one token. It represents a special token, except at the end of a text.
        text_starts = characters.starts[
            start_offsets(np.array([len(text_segments) for text_segments in segments]))
        ]
        return np.add.reduceat(counts, np.searchsorted(piece_starts, text_starts)) - 1

    def _starts_piece(self, characters: CharacterBatch) -> np.ndarray:
        """Return a mask of pre-token starts, where the transducer resets. These depend only on nearby characters."""
        code_points = characters.points
        classes = characters.translate(self._class_of, np.uint8)
        classes[characters.starts - 1] = _END
        non_space = classes < _SPACE
        is_start = (classes != np.roll(classes, 1)) & ~(
            non_space & np.roll(code_points == ord(" "), 1)
        )
        is_start |= (classes == _SPACE) & np.roll(non_space, -1) | (classes == _END)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _class_of(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, since its Unicode tables differ from Python's."""
        if character not in self.classes:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                kind
                for kind, example in examples.items()
                if len(pre_tokenize(example + character)) == 1
            )
            self.classes[character] = next(matches, _SPACE)
        return self.classes[character]


def with_token_counts(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of ``text``, without a shuffle.

    Null and empty texts have 0 tokens, texts are never truncated, and duplicate rows are counted independently.
    """
    counter = TokenCounter(tokenizer_file)
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(lambda texts: pa.array(counter.count(texts)), "long", "text"),
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "another split": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("use_regex") is False,
        "a prefix space": pre_tokenizer.get("add_prefix_space"),
        "word markers": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "merges that may be skipped": model.get("dropout")
        or model.get("ignore_merges"),
        "special tokens that depend on their surroundings": any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot compile a tokenizer with {', '.join(violations)}")


def _build_byte_mapping() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode in vocabulary files: space and non-printable Latin-1."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))
