"""Indexable skip lists (Pugh 1990) over the units of many texts, stored in flat arrays.

The bottom level has one node per unit. About one in eight nodes is promoted to the next level, and
each forward link stores the number of units and code points it spans. To find where a text's first
``rank`` units end, advance along each level while the unit count stays within the rank, then
descend. The result is the sum of the code point widths of the links traversed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pricelens.llm.batches import lengths_to_bounds

_PROMOTION_ONE_IN = 8


@dataclass(frozen=True)
class SkipListLevel:
    """One level's nodes for all texts, stored in order so that each node links to the next.

    A text runs from its node in ``heads`` to its sentinel in ``tails``, which has no link and zero
    widths. ``down`` holds each node's index in the level below, and is None for the bottom level.
    """

    unit_widths: np.ndarray
    code_point_widths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    down: np.ndarray | None = None

    def express(self, rng: np.random.Generator) -> SkipListLevel:
        """Build the next level by promoting all heads and tails and a random sample of nodes."""
        is_promoted = (
            rng.integers(_PROMOTION_ONE_IN, size=len(self.unit_widths), dtype=np.uint8)
            == 0
        )
        is_promoted[self.heads] = is_promoted[self.tails] = True
        down = np.flatnonzero(is_promoted)
        return SkipListLevel(
            np.add.reduceat(self.unit_widths, down, dtype=np.int32),
            np.add.reduceat(self.code_point_widths, down, dtype=np.int32),
            np.searchsorted(down, self.heads),
            np.searchsorted(down, self.tails),
            down,
        )


class SkipLists:
    """One skip list per text.

    ``unit_lengths`` holds each unit's length in code points, concatenated across texts. Random
    promotion affects the cost of a search but never its result.
    """

    def __init__(self, unit_lengths: np.ndarray, units_per_text: np.ndarray):
        ends = lengths_to_bounds(units_per_text)[1:]
        bounds = lengths_to_bounds(units_per_text + 1)
        lengths = np.insert(unit_lengths.astype(np.int32, copy=False), ends, 0)
        self.lanes = [
            SkipListLevel(np.minimum(lengths, 1), lengths, bounds[:-1], bounds[1:] - 1)
        ]
        rng = np.random.default_rng(0)
        while np.any(self.lanes[-1].tails - self.lanes[-1].heads > _PROMOTION_ONE_IN):
            self.lanes.append(self.lanes[-1].express(rng))

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Count the code points in each text's first ``rank`` units in one vectorized search."""
        nodes = self.lanes[-1].heads.copy()
        units, code_points = np.zeros((2, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(active):
                widths = level.unit_widths[nodes[active]]
                active = active[
                    (widths > 0) & (units[active] + widths <= ranks[active])
                ]
                units[active] += level.unit_widths[nodes[active]]
                code_points[active] += level.code_point_widths[nodes[active]]
                nodes[active] += 1
            if level.down is not None:
                nodes = level.down[nodes]
        return code_points
