"""Byte-pair encoding (BPE) of a word by longest match and backtracking instead of merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding their concatenated text yields the same two tokens. The encoder therefore takes the
longest matching token that is compatible with the previous one, and backtracks if there is none.
Dead-end positions are never revisited, so the running time is linear in the length of the word.
"""

from array import array
from collections.abc import Mapping, Sequence

import ahocorasick

NONE = -1
_COMPATIBILITY_CACHE_SLOTS = 1_000_003


class BacktrackingEncoder:
    """BPE encoder that requires every input character to be a token in the vocabulary."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]):
        """``merges`` must be in priority order, each joining two previously defined tokens."""
        self._size = vocab_size = max(ids.values()) + 1
        self._never = len(merges)
        self._length = [1] * vocab_size
        self._made_at = [NONE] * vocab_size
        self._left = [NONE] * vocab_size
        self._right = [NONE] * vocab_size
        self._merged_at: dict[int, int] = {}
        self._compatibility = array("q", [NONE]) * _COMPATIBILITY_CACHE_SLOTS
        reachable = {text: token for text, token in ids.items() if len(text) == 1}
        defined = set(reachable)
        for rank, (left_text, right_text) in enumerate(merges):
            text = left_text + right_text
            if left_text not in defined or right_text not in defined or text in defined:
                raise ValueError(
                    f"merge {rank} must join two earlier tokens into a new one"
                )
            defined.add(text)
            token, left, right = ids[text], ids[left_text], ids[right_text]
            if (
                left_text in reachable
                and right_text in reachable
                and self._stay_apart(left, right)
            ):
                reachable[text] = token
            self._made_at[token], self._left[token], self._right[token] = (
                rank,
                left,
                right,
            )
            self._length[token] = len(text)
            self._merged_at[left * vocab_size + right] = rank
        self._shorter = [NONE] * vocab_size
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), NONE
            )
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token IDs that applying all merges to ``word`` would produce."""
        lengths = self._length
        longest_prefix = self._shorter
        is_compatible = self._compatible
        # Matches are ordered by end position, so the last one for each start is the longest.
        longest_match = [NONE] * (len(word) + 1)
        for match_end, token in self._matcher.iter(word):
            longest_match[match_end + 1 - lengths[token]] = token
        tokens: list[int] = []
        dead_ends: set[int] = set()
        pos, end, token = 0, len(word), longest_match[0]
        while pos < end:
            if token == NONE:
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif (
                pos + lengths[token] in dead_ends
                or tokens
                and not is_compatible(tokens[-1], token)
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                pos += lengths[token]
                token = longest_match[pos]
        return tokens

    def _compatible(self, left: int, right: int) -> int:
        """Check whether a token pair is compatible, using a lazily populated cache."""
        pair_key = left * self._size + right
        slot = pair_key % _COMPATIBILITY_CACHE_SLOTS
        entry = self._compatibility[slot]
        if entry >> 1 != pair_key:
            entry = self._compatibility[slot] = pair_key << 1 | self._stay_apart(
                left, right
            )
        return entry & 1

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the boundary of the two tokens would take priority.

        Undoes the merges of both tokens, latest first, checking the boundary pair at each step.
        """
        merge_ranks = self._made_at
        rank_limit = self._never
        while self._merged_at.get(left * self._size + right, rank_limit) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit = merge_ranks[left]
                left = self._right[left]
            elif merge_ranks[right] != NONE:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = merge_ranks[right] + 1
                right = self._left[right]
            else:
                return True
        return False
