"""Count byte-pair encoding (BPE) tokens with a deterministic finite-state transducer.

The encoding of a text is the encoding of a shorter prefix plus one final token, and exactly one token that ends the
text is compatible with the last token of the preceding prefix (Berglund, Martens and van der Merwe 2024, "Constructing
a BPE Tokenization DFA"). The input read so far can therefore be summarized as a set of hypotheses about where the
current token starts. Each hypothesis holds the trie node reached from that position, the previous token, and the token
count at that position relative to the current count. A state is a set of hypotheses, and a transition emits the change
in token count, which is zero or negative when a byte triggers merges with earlier tokens.

A real vocabulary has far too many states to enumerate, so transitions are compiled on first use, as in the lazy DFAs
of regular expression engines.
"""

from collections.abc import Sequence

import numpy as np

from spokewise.llm.arrays import GOLDEN_RATIO_64, find_sorted, hash64, ragged_indices

# Prime, so that chunks of a long repeating pattern start at every offset within its period.
CHUNK_BYTES = 23
MAX_STATES = 600_000

_START_STATE = 0
_NO_TOKEN = -1
_TABLE_BITS = 21


class Vocabulary:
    """Array-backed merge rules of a byte-level tokenizer. Token IDs are assigned by byte value, then by merge rank."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        token_bytes = [bytes([byte]) for byte in range(256)] + [
            left + right for left, right in merges
        ]
        token_ids = {value: token_id for token_id, value in enumerate(token_bytes)}
        parts = np.array(
            [
                [token_ids.get(part, len(token_bytes)) for part in merge]
                for merge in merges
            ],
            np.int64,
        )
        parts, merged_ids = parts.reshape(-1, 2), np.arange(256, len(token_bytes))
        if len(token_ids) < len(token_bytes) or (parts >= merged_ids[:, None]).any():
            raise ValueError(
                "every token must come from one merge, which ranks after the merges of its parts"
            )
        self.left, self.right = (
            np.concatenate([np.arange(256), side]) for side in parts.T
        )
        keys = parts[:, 0] << 32 | parts[:, 1]
        self.pairs = np.sort(keys)
        self.pair_tokens = np.append(merged_ids[np.argsort(keys)], len(token_bytes))

        # A token is reachable only if both its parts are and no earlier merge crosses the boundary between them.
        reachable = set(range(256))
        for token in merged_ids[
            self.stay_apart(parts[:, 0], parts[:, 1], merged_ids)
        ].tolist():
            if self.left[token] in reachable and self.right[token] in reachable:
                reachable.add(token)
        edges: dict[int, int] = {}
        terminals = {}
        for token in reachable:
            node = 0
            for byte in token_bytes[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminals[node] = token
        self.edges, self.edge_nodes = np.array(sorted(edges.items())).T.copy()
        self.node_tokens = np.full(len(edges) + 1, _NO_TOKEN)
        self.node_tokens[list(terminals)] = list(terminals.values())
        self.has_children = np.isin(np.arange(len(edges) + 1), self.edges >> 8)

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked before ``rank_limit``.

        Repeatedly undoes the later merge at the boundary and checks that the two newly adjacent tokens have no merge
        that would have been applied first. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self.left)) if rank_limit is None else rank_limit
        )
        while len(pending):
            is_merged = (
                self.pair_tokens[find_sorted(self.pairs, left << 32 | right)]
                < rank_limit
            )
            is_compatible[pending[is_merged]] = False
            unresolved = ~is_merged & (np.maximum(left, right) > 255)
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
        return is_compatible


class CountingTransducer:
    """Vectorized token counter. The state cache is reset once it holds more than ``max_states`` states."""

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES):
        self.vocabulary = vocabulary
        self.max_states = max_states
        self.states: dict[int, int] = {}

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the token count of each piece of the byte array ``data``, split at the offsets in ``starts``.

        Pieces are divided into chunks, which are scanned in parallel. Each chunk has a state map from entry state to
        exit state and token count. The map is computed for the start state, then for every exit state of the previous
        chunk, until no new state appears. This converges in a few passes because states mostly depend on recent input.
        """
        if not 0 < len(self.states) <= self.max_states:
            self._reset()
        lengths = np.diff(starts, append=len(data))
        piece, part = ragged_indices(-(-lengths // CHUNK_BYTES))
        offsets = starts[piece] + part * CHUNK_BYTES
        remaining = lengths[piece] - part * CHUNK_BYTES

        # A state map key packs the chunk index into the high bits and the entry state into the low bits.
        pending = np.arange(len(piece)) << 32 | _START_STATE
        keys, counts, successors, seen = [], [], [], set()
        while len(pending):
            chunk = pending >> 32
            exits, emitted = self._read(
                data,
                offsets[chunk],
                remaining[chunk].clip(max=CHUNK_BYTES),
                pending & 0xFFFFFFFF,
            )
            next_keys = np.where(
                remaining[chunk] > CHUNK_BYTES, (chunk + 1) << 32 | exits, -1
            )
            keys.append(pending)
            counts.append(emitted)
            successors.append(next_keys)
            new_keys = set(next_keys[next_keys >= 0].tolist()) - seen
            seen |= new_keys
            pending = np.fromiter(new_keys, np.int64, len(new_keys))
        return _compose_state_maps(*map(np.concatenate, (keys, counts, successors)))[
            np.flatnonzero(part == 0)
        ]

    def _reset(self) -> None:
        self.guesses = np.array([[0, _NO_TOKEN, 0]], np.int32)
        self.bounds = np.array([0, 1])
        self.states = {_hash_hypotheses(self.guesses)[0].item(): _START_STATE}
        # Each row caches (state, byte) -> (target state, count). A hash collision only causes a recompile.
        self.table = np.full((1 << _TABLE_BITS, 2), -1)

    def _read(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        entry_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan each chunk and return its exit state and emitted token count."""
        longest_first = np.argsort(-lengths.astype(np.int16), kind="stable")
        offsets, states, counts = (
            offsets[longest_first],
            entry_states[longest_first],
            np.zeros(len(offsets), np.int64),
        )
        for step, num_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            transitions = self._transitions(
                states[:num_active] << 8 | data[offsets[:num_active] + step]
            )
            states[:num_active] = transitions >> 16
            counts[:num_active] += transitions.astype(np.int16)
        inverse_order = np.empty_like(longest_first)
        inverse_order[longest_first] = np.arange(len(inverse_order))
        return states[inverse_order], counts[inverse_order]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the transition for each (state, byte) key: target state in the high bits, count in the low 16."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _TABLE_BITS)).view(
            np.int64
        )
        cached_keys, transitions = self.table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            unique_keys, first_idx, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = self._compile(unique_keys >> 8, unique_keys & 255)
            transitions[misses] = compiled[inverse]
            self.table[slots[misses[first_idx]]] = np.column_stack(
                [unique_keys, compiled]
            )
        return transitions

    def _compile(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        vocabulary = self.vocabulary
        idx, offset = ragged_indices(self.bounds[states + 1] - self.bounds[states])
        node, prev_token, delta = (
            self.guesses[self.bounds[states][idx] + offset].astype(np.int64).T
        )
        edge = find_sorted(vocabulary.edges, node << 8 | input_bytes[idx])
        found = edge >= 0
        idx = idx[found]
        node = vocabulary.edge_nodes[edge[found]]
        prev_token = prev_token[found]
        delta = delta[found]

        token = vocabulary.node_tokens[node]
        is_valid = token != _NO_TOKEN
        to_check = np.flatnonzero(is_valid & (prev_token != _NO_TOKEN))
        is_valid[to_check] = vocabulary.stay_apart(
            prev_token[to_check], token[to_check]
        )
        emitted = delta[is_valid] + 1

        can_extend = vocabulary.has_children[node]
        extended = np.column_stack([node, prev_token, delta - emitted[idx]])[can_extend]
        new_hypotheses = np.column_stack(
            [np.zeros_like(emitted), token[is_valid], np.zeros_like(emitted)]
        )
        idx = np.concatenate([idx[can_extend], np.arange(len(states))])
        order = np.argsort(idx, kind="stable")
        return (
            self._number(idx[order], np.concatenate([extended, new_hypotheses])[order])
            << 16
            | emitted & 0xFFFF
        )

    def _number(self, group_ids: np.ndarray, hypotheses: np.ndarray) -> np.ndarray:
        """Return the state ID of each hypothesis set, registering any new states."""
        sizes = np.bincount(group_ids)
        num_states = len(self.states)
        digests = np.add.reduceat(
            _hash_hypotheses(hypotheses), np.cumsum(sizes) - sizes
        )
        state_ids = np.array(
            [
                self.states.setdefault(digest, len(self.states))
                for digest in digests.tolist()
            ]
        )
        is_new = (
            np.diff(
                np.maximum.accumulate(state_ids).clip(min=num_states - 1),
                prepend=num_states - 1,
            )
            > 0
        )
        offset = self.bounds[num_states]
        self.guesses = _write_to_buffer(
            self.guesses, offset, hypotheses[is_new[group_ids]]
        )
        self.bounds = _write_to_buffer(
            self.bounds, num_states + 1, offset + np.cumsum(sizes[is_new])
        )
        return state_ids


def _hash_hypotheses(hypotheses: np.ndarray) -> np.ndarray:
    node, prev_token, delta = hypotheses.astype(np.int64).T
    return hash64((node << 40) + (prev_token << 16) + delta)


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the buffer, grown to twice the required size if it was too small."""
    if offset + len(values) > len(buffer):
        buffer = np.resize(buffer, (2 * (offset + len(values)), *buffer.shape[1:]))
    buffer[offset : offset + len(values)] = values
    return buffer


def _compose_state_maps(
    keys: np.ndarray, counts: np.ndarray, successors: np.ndarray
) -> np.ndarray:
    """Return the token count from each state map entry to the end of its piece.

    Uses a parallel prefix scan (Hillis and Steele 1986): each pass composes every state map with its successor,
    doubling the number of chunks it covers.
    """
    pending = np.flatnonzero(successors >= 0)
    order = np.argsort(keys, kind="stable")
    successors[pending] = order[np.searchsorted(keys[order], successors[pending])]
    while len(pending):
        counts[pending] += counts[successors[pending]]
        successors[pending] = successors[successors[pending]]
        pending = pending[successors[pending] >= 0]
    return counts
