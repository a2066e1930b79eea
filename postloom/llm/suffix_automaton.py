"""Build the suffix automaton of a sample and greedily parse batches of texts against it.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postloom.llm.arrays import row_sums, stretches, translate_bytes

LANE_BYTES = 1024
# Two parses of a text that start at different offsets nearly always converge in this many bytes.
WARMUP_BYTES = 128


def automaton_edges(sample: bytes) -> np.ndarray:
    """Return (state, byte, next state) rows, at most three per input byte. State 0 is the start."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], state_link: int, state_depth: int) -> int:
        transitions.append(outgoing)
        suffix_link.append(state_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if depth[target] > depth[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], depth[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


class Lanes:
    """Texts split into chunks (lanes), stored as the columns of `matrix` for vectorized parsing.

    Columns are sorted by descending length. `column` maps each lane, in text order, to its column.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        starts, self.lengths, self.by_text = stretches(bounds, LANE_BYTES)
        order = np.argsort(-self.lengths)
        padded = np.pad(data, (0, LANE_BYTES))
        self.matrix = sliding_window_view(padded, LANE_BYTES)[starts[order]].T.copy()
        self.column = np.argsort(order)
        # Number of active lanes at each row.
        self.running = np.searchsorted(-self.lengths[order], -np.arange(LANE_BYTES))
        self.continues = np.ones(len(starts) + 1, bool)
        self.continues[self.by_text] = False


class CrossParser:
    """Greedy parser that splits texts into phrases, each the longest match in the sample.

    A byte missing from the sample forms its own phrase. The automaton is stored as a dense
    transition table with a column for each known byte and one for all others. The first rows, one
    per column, are the states for a phrase that just started with that byte, and every missing
    transition leads to one of them.
    """

    def __init__(self, edges: np.ndarray):
        states, symbols, targets = edges.T
        self.alphabet = bytes(sorted(symbols[states == 0].tolist()))
        self._columns = bytes(self.alphabet.find(byte) + 1 for byte in range(256))
        columns = np.frombuffer(self._columns, np.uint8)[symbols]
        width = len(self.alphabet) + 1
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + targets.max() + 1, 1)
        )
        table[width + states, columns] = (width + targets) * width
        table[1:width] = table[table[width, 1:] // width]
        self._table = table.ravel()
        self._just_begun = width * width

    def phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in the greedy parse of each full text.

        Each lane must start in the final state of the previous one. That state is predicted by a
        warm-up pass over the trailing bytes, so all lanes can be parsed at once. After a
        misprediction, lanes are reparsed from the correct state until the parses converge.
        """
        matrix = translate_bytes(lanes.matrix, self._columns)
        continuations = np.flatnonzero(lanes.continues)
        start_states = np.zeros(len(lanes.lengths), np.int32)
        predicted, _ = self._read(
            matrix[-WARMUP_BYTES:], lanes.running[-WARMUP_BYTES:], start_states
        )
        start_states[lanes.column[continuations]] = predicted[
            lanes.column[continuations - 1]
        ]
        end_states, counts = self._read(matrix, lanes.running, start_states)
        start_states, end_states, counts = (
            values[lanes.column] for values in (start_states, end_states, counts)
        )

        table = memoryview(self._table)
        for lane in continuations[
            start_states[continuations] != end_states[continuations - 1]
        ]:
            while lanes.continues[lane] and start_states[lane] != end_states[lane - 1]:
                state = start_states[lane] = int(end_states[lane - 1])
                text = matrix[: lanes.lengths[lane], lanes.column[lane]].tobytes()
                is_phrase_start = [
                    (state := table[state + byte]) < self._just_begun for byte in text
                ]
                end_states[lane], counts[lane] = state, sum(is_phrase_start)
                lane += 1
        return row_sums(counts, lanes.by_text)

    def _read(
        self, matrix: np.ndarray, active_counts: np.ndarray, start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each column's final state and the number of phrases that start in it."""
        states = start_states.copy()
        counts = np.zeros_like(start_states)
        for symbols, num_active in zip(matrix, active_counts):
            states[:num_active] = self._table.take(
                states[:num_active] + symbols[:num_active]
            )
            counts[:num_active] += states[:num_active] < self._just_begun
        return states, counts
