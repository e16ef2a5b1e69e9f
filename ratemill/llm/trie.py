"""A double-array trie over bytes (Aoe, IEEE TSE 1989)."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

ROOT = 0
NO_STATE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which `state` transitions to `base[state] + byte` if `check` at that index equals `state`.

    The index is always in bounds.
    """

    base: list[int]
    check: list[int]

    @classmethod
    def of(cls, keys: Iterable[bytes]) -> "DoubleArrayTrie":
        """Build the trie with a state for every prefix of the keys."""
        labels_by_prefix: dict[bytes, list[int]] = defaultdict(list)
        for prefix in sorted(
            {key[:end] for key in keys for end in range(1, len(key) + 1)}
        ):
            labels_by_prefix[prefix[:-1]].append(prefix[-1])
        bases = _assign_base_offsets(labels_by_prefix)

        size = max(bases.values(), default=0) + 256
        trie = cls([0] * size, [NO_STATE] * size)
        states = {b"": ROOT}
        for prefix, labels in labels_by_prefix.items():
            trie.base[states[prefix]] = bases[prefix]
            for byte in labels:
                trie.check[bases[prefix] + byte] = states[prefix]
                states[prefix + bytes([byte])] = bases[prefix] + byte
        return trie

    def child(self, state: int, byte: int) -> int:
        """Return the child state for `byte`, or `NO_STATE` if there is no such transition."""
        slot = self.base[state] + byte
        return slot if self.check[slot] == state else NO_STATE

    def state_of(self, key: bytes) -> int:
        """Return the state reached by traversing `key` from the root, or `NO_STATE` if there is no such path."""
        state = ROOT
        for byte in key:
            if (state := self.child(state, byte)) == NO_STATE:
                break
        return state


def _assign_base_offsets(labels_by_prefix: dict[bytes, list[int]]) -> dict[bytes, int]:
    """Assign each node a base offset that maps its children to free slots.

    Branching nodes are placed first, then single-child nodes fill the gaps.
    """
    bases, occupied = {}, bytearray(1024)
    for is_branching in (True, False):
        slot = 256
        for prefix, labels in labels_by_prefix.items():
            if (len(labels) > 1) != is_branching:
                continue
            while any(occupied[slot - labels[0] + byte] for byte in labels):
                slot = occupied.find(0, slot + 1)
            bases[prefix] = slot - labels[0]
            for byte in labels:
                occupied[bases[prefix] + byte] = 1
            occupied.extend(bytes(max(slot + 768 - len(occupied), 0)))
    return bases
