"""A trie of terms, intersected with a Levenshtein automaton to match misspelled words.

A term is a word, or a wildcard stem such as ``idiot*``, which matches its inflected forms.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from riskdesk.llm.words import WordBatch, lengths_to_offsets, concat_ranges

# The stem wildcard and the longest suffix it matches. In the trie, each wildcard node matches any
# single character.
SUFFIX_WILDCARD = "*"
MAX_SUFFIX_LENGTH = 4

_CHARACTERS_PER_EDIT = 4

# An NFA state is a (trie node, edit count) pair, bit-packed into one integer.
_EDIT_BITS = 2
_MAX_EDITS = (1 << _EDIT_BITS) - 1

_UNKNOWN, _DEAD, _START = range(3)
_NO_MATCH = np.iinfo(np.int64).max
_WORDS_PER_RUN = 1 << 14
_STATES_PER_STEP = 1 << 15


def allowed_edits(term: str, max_edits: int) -> int:
    """Return the edit distance allowed for a term, capped at ``max_edits``.

    Terms of up to four characters allow 0, up to eight allow 1, and so on. Stems always allow 0.
    """
    return (
        0
        if term.endswith(SUFFIX_WILDCARD)
        else min(max_edits, (len(term) - 1) // _CHARACTERS_PER_EDIT)
    )


def _path(term: str) -> list[str]:
    """Return a term's trie prefixes. Those at least as long as the term are terminal nodes."""
    expanded = (
        term + SUFFIX_WILDCARD * (MAX_SUFFIX_LENGTH - 1)
        if term.endswith(SUFFIX_WILDCARD)
        else term
    )
    return [expanded[:end] for end in range(len(expanded) + 1)]


class Lexicon:
    """A trie of distinct lowercase terms, indexed breadth-first so that siblings are contiguous.

    Each node stores its incoming ``letter``, as an index into ``alphabet``; the index of the
    ``term`` that ends there, or -1; that term's edit limit (``own_edits``); and the highest edit
    limit of any term at or below the node (``edits_below``).
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 2) -> None:
        if not 0 <= max_edits <= _MAX_EDITS or not all(terms):
            raise ValueError(
                f"no term may be empty, and max_edits is from 0 to {_MAX_EDITS}"
            )
        self.terms = list(terms)
        paths = [_path(term) for term in terms]
        prefixes = sorted({""}.union(*paths), key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.intp
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._children)[:-1] + 1
        code_points = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self.alphabet, self.letter = np.unique(code_points, return_inverse=True)
        self.is_literal = np.array(code_points) != ord(SUFFIX_WILDCARD)
        self.term = np.full(len(prefixes), -1)
        self.own_edits, self.edits_below = np.full((2, len(prefixes)), -1)
        self.edits_below[0] = 0
        for term_id, (term, path) in enumerate(zip(terms, paths)):
            nodes = [prefix_to_node[prefix] for prefix in path]
            edits = allowed_edits(term, max_edits)
            terminal_nodes = nodes[len(term) :]
            self.term[terminal_nodes], self.own_edits[terminal_nodes] = term_id, edits
            self.edits_below[nodes] = np.maximum(self.edits_below[nodes], edits)

    def descend(self, nodes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        """Return the children of ``nodes``, with each parent's ``values`` repeated per child."""
        fanout = self._children[nodes]
        return [
            concat_ranges(self._first_child[nodes], fanout),
            *(np.repeat(array, fanout) for array in values),
        ]


class FuzzyMatcher:
    """A lazily built DFA for the intersection of a lexicon with the Levenshtein automaton.

    Each set of NFA states reached by a word prefix gets a DFA state ID and a row in the transition
    table, so matching costs one lookup per character once the cache is warm. The table is reset
    when it exceeds ``max_transitions``.
    """

    def __init__(self, lexicon: Lexicon, max_transitions: int = 1 << 22) -> None:
        self._lexicon = lexicon
        self._max_transitions = max_transitions
        self._letter_of = np.zeros(lexicon.alphabet[-1] + 2, np.intp)
        self._letter_of[lexicon.alphabet] = np.arange(len(lexicon.alphabet))
        self._reset()

    def nearest(self, words: WordBatch, word_indices: np.ndarray) -> np.ndarray:
        """Return (term index, edit distance) of the closest term for each selected word.

        Ties go to the lowest term index. The index is -1 if no term matches.
        """
        matches = np.empty(len(word_indices), np.int64)
        for start in range(0, len(word_indices), _WORDS_PER_RUN):
            chunk = slice(start, start + _WORDS_PER_RUN)
            matches[chunk] = self._run(words, word_indices[chunk])
        return np.stack([matches & 0xFFFFFFFF, matches >> 32], axis=1).astype(np.int32)

    def _reset(self) -> None:
        self._sets, self._numbers = [b""] * _START, {b"": _DEAD}
        self._next = np.zeros((_START, len(self._lexicon.alphabet)), np.int32)
        self._match = np.full(_START, _NO_MATCH)
        self._number(*np.zeros((3, 1), np.int64), 1)

    def _run(self, words: WordBatch, word_indices: np.ndarray) -> np.ndarray:
        """Return each word's best match: edit distance in the high 32 bits, term index in the low."""
        alphabet_size = self._next.shape[1]
        if len(self._sets) * alphabet_size > self._max_transitions:
            self._reset()
        states = np.full(len(word_indices), _START)
        active = np.arange(len(word_indices))
        positions = words.starts[word_indices]
        ends = words.ends[word_indices]
        while active.size:
            transitions = states[active] * alphabet_size + self._letter_of.take(
                words.folded[positions], mode="clip"
            )
            if (is_unknown := self._next.take(transitions) == _UNKNOWN).any():
                self._explore(np.unique(transitions[is_unknown]))
            states[active] = next_states = self._next.take(transitions)
            still_active = (next_states != _DEAD) & (positions + 1 < ends[active])
            active = active[still_active]
            positions = positions[still_active] + 1
        return self._match[states]

    def _explore(self, transitions: np.ndarray) -> None:
        """Compute and cache transitions, trying each letter as an insertion, match or substitution."""
        sources, letters = np.divmod(transitions, self._next.shape[1])
        state_sets = [self._sets[source] for source in sources.tolist()]
        sizes = np.array(list(map(len, state_sets))) // 4
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _STATES_PER_STEP)) + 1
        for chunk in np.split(np.arange(len(transitions)), split_points):
            states = np.frombuffer(
                b"".join(state_sets[chunk[0] : chunk[-1] + 1]), np.int32
            )
            nodes = states >> _EDIT_BITS
            edits = states & _MAX_EDITS
            set_indices = np.repeat(np.arange(len(chunk)), sizes[chunk])
            children, child_edits, child_set_indices = self._lexicon.descend(
                nodes, edits, set_indices
            )
            is_mismatch = (
                self._lexicon.letter[children] != letters[chunk][child_set_indices]
            )
            child_edits += is_mismatch & self._lexicon.is_literal[children]
            successors = (
                (nodes, children),
                (edits + 1, child_edits),
                (set_indices, child_set_indices),
            )
            targets = self._number(*map(np.concatenate, successors), len(chunk))
            self._next[sources[chunk], letters[chunk]] = targets

    def _number(
        self,
        nodes: np.ndarray,
        edits: np.ndarray,
        set_indices: np.ndarray,
        num_sets: int,
    ) -> list:
        """Return a DFA state ID for each NFA state set, after taking its closure under deletions."""
        lexicon, closure = self._lexicon, []
        while nodes.size:
            edits_left = lexicon.edits_below[nodes] - edits
            closure.append(
                (set_indices << 32 | nodes << _EDIT_BITS | edits)[edits_left >= 0]
            )
            nodes, edits, set_indices = lexicon.descend(
                *(a[edits_left > 0] for a in (nodes, edits + 1, set_indices))
            )
        keys = np.sort(np.concatenate(closure))
        keys = keys[np.diff(keys >> _EDIT_BITS, prepend=-1) != 0]
        set_indices, states = keys >> 32, keys.astype(np.int32)

        state_ids, packed = [], states.tobytes()
        for start, end in pairwise(
            (4 * np.searchsorted(set_indices, np.arange(num_sets + 1))).tolist()
        ):
            state_ids.append(
                self._numbers.setdefault(
                    state_set := packed[start:end], len(self._sets)
                )
            )
            if state_ids[-1] == len(self._sets):
                self._sets.append(state_set)
        if (extra_capacity := len(self._sets) - len(self._match)) > 0:
            extra_capacity += len(self._match) // 2
            self._next = np.pad(self._next, ((0, extra_capacity), (0, 0)))
            self._match = np.pad(
                self._match, (0, extra_capacity), constant_values=_NO_MATCH
            )

        nodes, edits = states >> _EDIT_BITS, keys & _MAX_EDITS
        is_accepting = edits <= lexicon.own_edits[nodes]
        matches = edits[is_accepting] << 32 | lexicon.term[nodes[is_accepting]]
        np.minimum.at(
            self._match, np.array(state_ids)[set_indices[is_accepting]], matches
        )
        return state_ids
