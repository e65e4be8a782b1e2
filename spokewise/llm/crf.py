"""A linear-chain conditional random field over word shapes (Lafferty, McCallum and Pereira 2001).

Each line of a text is one token sequence. Tags use BIO encoding: 0 is O, and span label ``k`` has B tag ``2k + 1``
and I tag ``2k + 2``. Computation is vectorized across all lines in a batch, one NumPy step per token position.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from spokewise.llm.arrays import (
    HashIndex,
    combine_hashes,
    hash64,
    ragged_indices,
    start_offsets,
    value_counts,
)
from spokewise.llm.texts import TokenBatch
from spokewise.llm.training import minimize

Span = tuple[str, int, int]

_WORD, _SHAPE, _SIZED_SHAPE = range(3)
# Each template is an attribute and a token offset relative to the token being tagged.
FEATURE_TEMPLATES = (
    *[(_WORD, offset) for offset in (-2, -1, 0, 1, 2)],
    *[(_SHAPE, offset) for offset in (-2, -1, 0, 1, 2)],
    *[(_SIZED_SHAPE, offset) for offset in (-2, -1, 0, 1, 2)],
)
# Minimum document frequency. Rarer words would make the model overfit to the examples that contain them.
MIN_EXAMPLES = 3

_LENGTH_BUCKETS = np.array([1, 2, 3, 4, 5, 8, 11, 15, 23])
_INVALID_TRANSITION_SCORE = -1e4


class Crf(NamedTuple):
    """A fitted CRF: span labels, a vocabulary per attribute, a weight table per template, and transition weights.

    Row 0 of each table is for out-of-vocabulary values and row 1 is for positions outside the line.
    """

    kinds: tuple[str, ...]
    known: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    transitions: np.ndarray


class _PackedSequences:
    """Tokens in time-major order: each line's first token, longest line first, then each second token, and so on."""

    def __init__(self, tokens: TokenBatch):
        self.line = np.searchsorted(
            np.flatnonzero(tokens.characters.points == ord("\n")), tokens.start
        )
        _, lengths = value_counts(self.line)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step, seq_idx = ragged_indices(batch_sizes)
        self.order = (
            start_offsets(lengths)[np.argsort(-lengths, kind="stable")][seq_idx] + step
        )
        self.first = slice(0, len(lengths))
        starts, batch_sizes = start_offsets(batch_sizes).tolist(), batch_sizes.tolist()
        # Slices of the previous and current tokens for each time step after the first.
        self.steps = [
            (slice(prev, prev + batch_size), slice(curr, curr + batch_size))
            for prev, curr, batch_size in zip(starts, starts[1:], batch_sizes[1:])
        ]


def fit(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], l2: float, steps: int
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized likelihood of each text's labelled spans."""
    tokens = TokenBatch(texts)
    lines = _PackedSequences(tokens)
    labels = tuple(
        sorted({label for text_spans in spans for label, _, _ in text_spans})
    )
    attributes = _extract_attributes(tokens)
    vocabs = tuple(_get_frequent_values(values, tokens.row) for values in attributes)
    n_tags = 2 * len(labels) + 1
    sizes = np.array(
        [*(len(vocabs[attribute]) + 2 for attribute, _ in FEATURE_TEMPLATES), n_tags]
    )
    features = (
        np.stack(list(_iter_feature_indices(attributes, vocabs, lines)))
        + start_offsets(sizes)[:-1, None]
    )
    gold = _spans_to_tags(tokens, spans, labels)[lines.order]
    feature_order = np.argsort(features, axis=None, kind="stable")
    active_features, feature_starts = np.unique(
        features.ravel()[feature_order], return_index=True
    )
    feature_order %= max(len(gold), 1)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters.reshape(-1, n_tags)
        scores = sum(weights.take(feature_ids, axis=0) for feature_ids in features)
        loss, score_grad, transition_grad = _compute_loss_and_gradients(
            scores, weights[-n_tags:] + _build_transition_penalties(n_tags), gold, lines
        )
        gradient = l2 * weights
        for tag, tag_grad in enumerate(score_grad.T.copy()):
            gradient[active_features, tag] += np.add.reduceat(
                tag_grad.take(feature_order), feature_starts
            )
        gradient[-n_tags:] += transition_grad
        return loss + l2 / 2 * parameters @ parameters, gradient.ravel()

    flat_weights = np.zeros(sizes.sum() * n_tags)
    if gold.any():
        flat_weights = minimize(objective, flat_weights, steps)
    *tables, transitions = np.split(
        flat_weights.reshape(-1, n_tags), np.cumsum(sizes)[:-1]
    )
    # Make weights relative to the O tag so path scores stay small enough for float32 on lines of any length.
    tables = tuple((table - table[:, :1]).astype(np.float32) for table in tables)
    return Crf(
        labels,
        vocabs,
        tables,
        (transitions - transitions[0, 0] + _build_transition_penalties(n_tags)).astype(
            np.float32
        ),
    )


def decode(model: Crf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans of the most likely tag sequence for each text."""
    tokens = TokenBatch(texts)
    lines = _PackedSequences(tokens)
    scores = np.zeros((len(tokens.start), len(model.transitions)), np.float32)
    for table, feature_ids in zip(
        model.tables,
        _iter_feature_indices(_extract_attributes(tokens), model.known, lines),
    ):
        scores += table.take(feature_ids, axis=0)
    tags = np.empty(len(scores), np.intp)
    tags[lines.order] = _viterbi_decode(scores, model.transitions, lines)

    next_is_inside = np.append((tags[1:] > 0) & (tags[1:] % 2 == 0), False)[: len(tags)]
    spans: list[list[Span]] = [[] for _ in texts]
    for first, last in zip(
        np.flatnonzero(tags % 2), np.flatnonzero((tags > 0) & ~next_is_inside)
    ):
        row = tokens.row[first]
        text_start = tokens.characters.starts[row]
        start = int(tokens.start[first] - text_start)
        end = int(tokens.end[last] - text_start)
        spans[row].append((model.kinds[tags[first] // 2], start, end))
    return spans


def _extract_attributes(tokens: TokenBatch) -> tuple[np.ndarray, ...]:
    """Return hashes of each token's word, its shape with surrounding spacing, and that shape with its length bucket."""
    adjoins_prev = np.append(False, tokens.start[1:] == tokens.end[:-1])[
        : len(tokens.start)
    ]
    symbol = np.where(tokens.is_word(), 0, tokens.characters.points[tokens.start])
    shape = hash64(
        ((symbol * 1024 + tokens.shapes()) * 2 + adjoins_prev) * 2
        + np.roll(adjoins_prev, -1)
    )
    return (
        tokens.hash,
        shape,
        combine_hashes(
            shape, np.searchsorted(_LENGTH_BUCKETS, tokens.end - tokens.start)
        ),
    )


def _get_frequent_values(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    _, dedup_idx = np.unique(combine_hashes(values, rows), return_index=True)
    distinct, doc_freq = value_counts(values[dedup_idx])
    return distinct[doc_freq >= MIN_EXAMPLES]


def _iter_feature_indices(
    attributes: Sequence[np.ndarray],
    vocabs: Sequence[np.ndarray],
    lines: _PackedSequences,
) -> Iterator[np.ndarray]:
    """For each template, yield every token's row index in the weight table, in time-major order."""
    ids = np.zeros((len(attributes), len(lines.line)), np.intp)
    for attribute_ids, values, vocab in zip(ids, attributes, vocabs):
        token_idx, vocab_idx = HashIndex(vocab).match(values)
        attribute_ids[token_idx] = vocab_idx + 2
    padding = max(abs(offset) for _, offset in FEATURE_TEMPLATES)
    line_ids = np.pad(lines.line, padding, constant_values=-1)
    ids = np.pad(ids, [(0, 0), (padding, padding)])
    for attribute, offset in FEATURE_TEMPLATES:
        shifted = slice(padding + offset, padding + offset + len(lines.line))
        yield np.where(
            line_ids[shifted] == lines.line, ids[attribute, shifted], 1
        ).take(lines.order)


def _spans_to_tags(
    tokens: TokenBatch, spans: Sequence[Sequence[Span]], labels: Sequence[str]
) -> np.ndarray:
    """Assign BIO tags to the tokens each span overlaps. If spans overlap, only the first one listed is used."""
    tags = np.zeros(len(tokens.start), np.intp)
    code_points = tokens.characters.points
    text_ends = np.append(tokens.characters.starts[1:], len(code_points))
    for text_start, text_end, text_spans in zip(
        tokens.characters.starts, text_ends, spans
    ):
        for label, start, end in text_spans:
            first = np.searchsorted(tokens.end, text_start + max(start, 0), "right")
            stop = np.searchsorted(tokens.start, min(text_start + end, text_end))
            if not tags[first:stop].any():
                for i in range(first, stop):
                    is_inside = (
                        i > first
                        and ord("\n")
                        not in code_points[tokens.end[i - 1] : tokens.start[i]]
                    )
                    tags[i] = 2 * labels.index(label) + 1 + is_inside
    return tags


def _build_transition_penalties(n_tags: int) -> np.ndarray:
    """Build a penalty matrix for invalid transitions: an I tag must follow a B or I tag of the same label."""
    prev_tag, tag = np.indices((n_tags, n_tags))
    is_inside = (tag > 0) & (tag % 2 == 0)
    return np.where(
        is_inside & (prev_tag != tag) & (prev_tag != tag - 1),
        _INVALID_TRANSITION_SCORE,
        0.0,
    )


def _compute_loss_and_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    gold: np.ndarray,
    lines: _PackedSequences,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log likelihood and its gradients with the scaled forward-backward algorithm.

    Each line starts with an implicit transition from the O tag.
    """
    scores = scores - scores.max(axis=1, keepdims=True)
    emissions = np.exp(scores)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    scale = np.empty((len(emissions), 1))
    prev_gold = np.zeros_like(gold)
    for prev, curr in [(None, lines.first), *lines.steps]:
        forward[curr] *= (
            exp_transitions[0] if prev is None else forward[prev] @ exp_transitions
        )
        scale[curr] = forward[curr].sum(axis=1, keepdims=True)
        forward[curr] /= scale[curr]
    transition_grad = np.zeros_like(exp_transitions)
    for prev, curr in reversed(lines.steps):
        message = emissions[curr] * backward[curr] / scale[curr]
        backward[prev] = message @ exp_transitions.T
        transition_grad += forward[prev].T @ message * exp_transitions
        prev_gold[curr] = gold[prev]
    score_grad = forward * backward
    transition_grad[0] += score_grad[lines.first].sum(axis=0)

    token_idx = np.arange(len(gold))
    score_grad[token_idx, gold] -= 1
    np.subtract.at(transition_grad, (prev_gold, gold), 1)
    loss = (
        np.log(scale).sum()
        - scores[token_idx, gold].sum()
        - transitions[prev_gold, gold].sum()
    )
    return loss, score_grad, transition_grad


def _viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, lines: _PackedSequences
) -> np.ndarray:
    """Return the highest-scoring tag sequence. Backpointers are recomputed during backtracking rather than stored."""
    path_scores = np.ascontiguousarray(scores.T)
    path_scores[:, lines.first] += transitions[0, :, None]
    for prev, curr in lines.steps:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    tags = path_scores.argmax(axis=0)
    for prev, curr in reversed(lines.steps):
        tags[prev] = (path_scores[:, prev] + transitions[:, tags[curr]]).argmax(axis=0)
    return tags
