"""Exact set membership over a known universe, implemented as a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). The first level stores the included keys, the second
stores the first level's false positives, the third stores the second level's false positives, and
so on until a level has none. A key in the universe is a member if it passes an odd number of
consecutive levels. Levels are built and probed with built-in SQL functions only.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import DataFrame

from ledgermatch.functions.expressions import aggregate
from ledgermatch.llm.rows import large_array_literal
from ledgermatch.sources.workspace import stage

MAX_LEVEL_BYTES = 64 << 20
MIN_HASHES = 6


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter with `hashes` hash functions and a bitmap stored as 64-bit words."""

    depth: int
    hashes: int
    words: Sequence[int]

    def passes(self, key: str) -> str:
        """Return a SQL predicate that checks whether all bits for `key` are set."""
        is_set = f"getbit({large_array_literal(self.words)}[int(bit DIV 64)], int(bit % 64)) = 1"
        return f"forall({_bit_positions(key, self.depth, self.hashes, len(self.words))}, bit -> {is_set})"


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels, outermost first. Size scales with the included keys, not the universe."""

    levels: Sequence[BloomLevel]

    def contains(self, key: str) -> str:
        """Return a SQL membership predicate for a string. Exact only for keys in the universe."""
        predicate = "false"
        for level in reversed(self.levels):
            predicate = f"({level.passes(key)} AND NOT {predicate})"
        return predicate


def build_cascade(included: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that separates the `key` values in `included` from the rest of `universe`.

    Either input may be empty or contain duplicates; null keys are ignored. The universe is scanned
    once, and only keys that pass the first level are shuffled. That level is sized to produce about
    as many false positives as there are included keys. Raises `ValueError` if a level would exceed
    `MAX_LEVEL_BYTES`, which happens at roughly twenty million included keys.
    """
    members = stage(included.select("key").dropna().distinct())
    probe_keys = universe.select("key").dropna()
    member_count = members.count()
    probe_count = probe_keys.count()
    levels = []
    while member_count:
        level = _encode(members, len(levels), member_count, probe_count)
        false_positives = probe_keys.filter(level.passes("key"))
        if not levels:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        levels.append(level)
        members, probe_keys = stage(false_positives), members
        member_count, probe_count = members.count(), member_count
    return BloomCascade(levels)


def _encode(
    members: DataFrame, depth: int, member_count: int, probe_count: int
) -> BloomLevel:
    num_hashes = max(MIN_HASHES, ceil(log2(max(probe_count, 1) / member_count)))
    num_words = ceil(member_count * num_hashes / log(2) / 64)
    if 8 * num_words > MAX_LEVEL_BYTES:
        raise ValueError(
            f"{member_count} keys need a level of over {MAX_LEVEL_BYTES} bytes"
        )
    bits = members.selectExpr(
        f"explode({_bit_positions('key', depth, num_hashes, num_words)}) AS bit"
    )
    bitmap = aggregate(bits, ["bit DIV 64"], "bit_or(shiftleft(1L, int(bit % 64)))")
    words = [0] * num_words
    for index, word in bitmap.collect():
        words[index] = word
    return BloomLevel(depth, num_hashes, words)


def _bit_positions(key: str, depth: int, num_hashes: int, num_words: int) -> str:
    position = f"pmod(xxhash64({depth}, seed, {key}), {64 * num_words}L)"
    return f"transform(sequence(1, {num_hashes}), seed -> {position})"
