"""A Bloom filter in plain SQL, used to drop non-matching rows before a join or aggregation shuffles them.

Spark's built-in runtime filters test one join column at a time, and only when the other side is filtered and small.
This filter tests any 64-bit hash, such as the hash of a key and a time bucket. It is a blocked Bloom filter (Putze,
Sanders and Singler, 2007): all bits of a member are in one word, so a lookup is one array access in generated code.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    collect_list,
    expr,
    flatten,
    get,
    sort_array,
    struct,
)

from anchorline.sources.scratch import materialize

# Limit the filter to 32 MB, since every task that applies it gets a copy.
MAX_WORDS = 1 << 22
# The false positive rate is 1 in 200 at four members per word, and 1 in 6 at sixteen, which is still worthwhile.
MEMBERS_PER_WORD = 4
CAPACITY = 16 * MAX_WORDS

_PAGE_WORDS = 4096
# The low bits of a hash select four bits within a word, and the remaining bits select the word index.
_BIT_SHIFTS, _PLACE_SHIFT = (0, 6, 12, 18), 24
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, INT(shiftright(_hash, {shift}) & 63))" for shift in _BIT_SHIFTS
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` 64-bit words, stored as a single array value in the materialized table ``words``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, member: str, expected_items: int) -> "BloomFilter":
        """Build a filter from the hash expression ``member`` of each row, sized for ``expected_items`` distinct hashes.

        Exceeding ``expected_items`` or ``CAPACITY`` raises the false positive rate but never causes false negatives.
        """
        size = min(expected_items // MEMBERS_PER_WORD + 1, MAX_WORDS)
        masks_df = rows.selectExpr(f"{member} AS _hash").selectExpr(
            f"{_place(size)} AS place", f"{_BIT_MASK_EXPR} AS bits"
        )
        zeros_df = rows.sparkSession.range(
            size, numPartitions=size // 2**18 + 1
        ).selectExpr("INT(id)", "0L")
        words_df = (
            masks_df.union(zeros_df).groupBy("place").agg(bit_or("bits").alias("bits"))
        )
        ordered_bits = sort_array(collect_list(struct("place", "bits")))["bits"]
        pages_df = (
            words_df.groupBy(expr(f"place DIV {_PAGE_WORDS}"))
            .agg(ordered_bits)
            .toDF("place", "bits")
        )
        return cls(
            materialize(
                pages_df.agg(flatten(ordered_bits).alias("words")), "bloom-filter"
            ),
            size,
        )

    def keep(
        self, rows: DataFrame, member: str, bypass_condition: str = "FALSE"
    ) -> DataFrame:
        """Keep rows that meet ``bypass_condition`` or whose hash ``member`` is in the filter, plus false positives."""
        return (
            _add_hash_column(rows, member)
            .where(expr(bypass_condition) | self._has_hash())
            .drop("_hash")
        )

    def drop(self, rows: DataFrame, member: str) -> DataFrame:
        """Return the complement of :meth:`keep`: rows whose hash ``member`` is definitely not in the filter."""
        return _add_hash_column(rows, member).where(~self._has_hash()).drop("_hash")

    def for_arrays(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a membership test for NumPy hash arrays, as a closure that ships the filter to each task."""
        words = self.words.toArrow()["words"][0].values.to_numpy().view(np.uint64)

        def might_contain(hashes: np.ndarray) -> np.ndarray:
            hashes = hashes.view(np.uint64)
            word = words[(hashes >> _PLACE_SHIFT) % len(words)]
            return np.all(
                [(word >> ((hashes >> shift) & 63)) & 1 for shift in _BIT_SHIFTS],
                axis=0,
            )

        return might_contain

    def _has_hash(self) -> Column:
        word = get(self.words.scalar(), expr(_place(self.size)))
        return bitwise_not(word).bitwiseAND(expr(_BIT_MASK_EXPR)) == 0


def _add_hash_column(rows: DataFrame, member: str) -> DataFrame:
    # Use a generator because Spark would inline a projection into the filter condition and compute the hash five times.
    return rows.selectExpr("*", f"explode(array({member})) AS _hash")


def _place(size: int) -> str:
    return f"INT(shiftrightunsigned(_hash, {_PLACE_SHIFT}) % {size})"
