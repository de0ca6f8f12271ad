"""Spanning links inside a block of linked items."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def spanning_links(size: int, neighbours: Iterable[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """The links that join items 0 to ``size`` - 1 into the same groups as all of ``neighbours`` do.

    A block where everything is linked yields one link per item instead of one per pair.
    """
    group, links = np.arange(size), []
    for item, others in neighbours:
        found, first = np.unique(group[others], return_index=True)
        new = found != group[item]
        if new.any():
            links += [(item, int(others[i])) for i in first[new]]
            group[np.isin(group, found[new])] = group[item]
    return links
