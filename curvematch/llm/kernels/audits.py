"""Find the minimum-cost edits that make roles alternate, using dynamic programming with shared edit prefixes.

Each DP cell stores only the last node of a persistent `Trail` rather than a full edit string. Cost ties are broken
by finding the longest common prefix of the two paths, using binary lifting and rolling hashes.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

# A signature has one symbol per row: its role's initial or OTHER (uppercase if the row is truncated), or UNUSABLE.
OTHER, UNUSABLE, OPENING, CLOSING = "ox^$"

# Finite automaton for (s?(ua)+)?. Each state is named after the last role initial consumed.
ALLOWED_NEXT_ROLES = {OPENING: "us", "s": "u", "u": "a", "a": "u"}
ACCEPTING_STATES = (OPENING, "a")

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Transition(NamedTuple):
    """An edit string (`audit`) that takes the automaton from `source` to `target` over a row or segment of rows."""

    audit: str
    source: str
    target: str
    cost: int


class Trail:
    """A persistent sequence of integers that shares all but its last element with its parent.

    `ancestors[k]` is 2**k steps back. It is stored only if 2**k divides the length, so nodes average two pointers.
    """

    __slots__ = ("ancestors", "hash", "last", "length")

    def __init__(self, parent: "Trail | None" = None, last: int = 0):
        self.last = last
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + last) % HASH_MODULUS
            self.ancestors.append(parent)
            while self.length % (1 << len(self.ancestors)) == 0:
                self.ancestors.append(self.ancestors[-1].ancestors[-1])

    def numbers(self) -> list[int]:
        reversed_values, node = [], self
        while node.length:
            reversed_values.append(node.last)
            node = node.ancestors[0]
        return reversed_values[::-1]


def are_equal(one: Trail, other: Trail) -> bool:
    """Compare equal-length paths with the same root. Hash matches are verified back to the lowest common ancestor."""
    while one is not other:
        if one.hash != other.hash or one.last != other.last:
            return False
        one, other = one.ancestors[0], other.ancestors[0]
    return True


def path_precedes(one: Trail, other: Trail) -> bool:
    """Return whether `one` sorts lexicographically before `other`. Both must have the same length and root."""
    while True:
        ancestor_pairs = zip(
            reversed(one.ancestors), reversed(other.ancestors), strict=True
        )
        differing_pair = next(
            (pair for pair in ancestor_pairs if not are_equal(*pair)), None
        )
        if differing_pair is None:
            return one.last < other.last
        one, other = differing_pair


def find_min_cost_paths(
    steps: Iterable[Sequence[Transition]], start: str
) -> dict[str, tuple[int, Trail]]:
    """Return the minimum cost and path to each state reachable by taking one transition per step.

    Ties go to the lexicographically smallest path.
    """
    best = {start: (0, Trail())}
    for transitions in steps:
        next_best = {}
        for index, transition in enumerate(transitions):
            if transition.source not in best:
                continue
            path_cost, path = best[transition.source]
            cost, (best_cost, best_path) = path_cost + transition.cost, next_best.get(
                transition.target, (None, None)
            )
            if (
                best_path is None
                or cost < best_cost
                or (cost == best_cost and path_precedes(Trail(path, index), best_path))
            ):
                next_best[transition.target] = cost, Trail(path, index)
        best = next_best
    return best


def best_segment_transitions(signature: str) -> list[Transition]:
    """Return a segment's minimum-cost transition between each reachable pair of states, sorted by edit string."""
    steps = [TRANSITIONS[symbol] for symbol in signature.removeprefix(OPENING)]
    best_transitions = []
    for source in [OPENING] if signature.startswith(OPENING) else ALLOWED_NEXT_ROLES:
        for target, (cost, path) in find_min_cost_paths(steps, source).items():
            edits = "".join(
                transitions[index].audit
                for transitions, index in zip(steps, path.numbers(), strict=True)
            )
            best_transitions.append(Transition(edits, source, target, cost))
    return sorted(best_transitions)


def list_moves(signatures: pa.Array) -> pa.ListArray:
    """Return `best_segment_transitions` for each signature.

    Most signatures are short and frequent, so each distinct one is solved only once.
    """
    encoded = signatures.dictionary_encode()
    transition_type = pa.struct(
        [
            (name, pa.int64() if name == "cost" else pa.string())
            for name in Transition._fields
        ]
    )
    transitions = pa.array(
        [
            best_segment_transitions(signature)
            for signature in encoded.dictionary.to_pylist()
        ],
        pa.list_(transition_type),
    )
    return transitions.take(encoded.indices)


def choose_moves(conversations: pa.Array) -> pa.ListArray:
    """Return the index of the optimal transition for each segment of each conversation.

    The input transitions omit their edit strings. No edit string from a given state is a prefix of another, so the
    order within segments determines the order of the full edit strings.
    """
    selected_indices = []
    for segments in conversations.to_pylist():
        steps = [
            [Transition("", **transition) for transition in transitions]
            for transitions in segments
        ]
        selected_indices.append(
            find_min_cost_paths(steps, OPENING)[CLOSING][1].numbers()
        )
    return pa.array(selected_indices, pa.list_(pa.int32()))


def _expected_role(state: str) -> str:
    """Return the role initial required for a turn that is inserted or reassigned in `state`."""
    return ALLOWED_NEXT_ROLES[state][0]


def _generate_transitions(symbol: str, state: str) -> Iterator[Transition]:
    """Yield the candidate transitions from `state` on `symbol`.

    Two cases are pruned: two insertions before a row never help, and an insertion before a deletion sorts earlier
    when moved after it.
    """
    if symbol == CLOSING:
        n_missing = (
            0
            if state in ACCEPTING_STATES
            else 1 if _expected_role(state) in ACCEPTING_STATES else 2
        )
        yield Transition(
            INSERT * n_missing, state, CLOSING, EDIT_COSTS[INSERT] * n_missing
        )
        return
    yield Transition(DELETE, state, state, EDIT_COSTS[DELETE])
    if symbol == UNUSABLE:
        return
    for inserted, prev_state in (("", state), (INSERT, _expected_role(state))):
        cost = EDIT_COSTS[INSERT] * len(inserted) + TRUNCATION_COST * symbol.isupper()
        yield Transition(
            inserted + REROLE,
            state,
            _expected_role(prev_state),
            cost + EDIT_COSTS[REROLE],
        )
        if symbol.lower() in ALLOWED_NEXT_ROLES[prev_state]:
            yield Transition(
                inserted + KEEP, state, symbol.lower(), cost + EDIT_COSTS[KEEP]
            )


TRANSITIONS = {
    symbol: sorted(
        transition
        for state in ALLOWED_NEXT_ROLES
        for transition in _generate_transitions(symbol, state)
    )
    for symbol in (*"suaSUA", OTHER, OTHER.upper(), UNUSABLE, CLOSING)
}
