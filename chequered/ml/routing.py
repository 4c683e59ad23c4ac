"""Route a block of examples to tree nodes. Membership is stored as bitmasks, so a split handles 64 rows at a time."""

from __future__ import annotations

import numpy as np

from chequered.ml.binning import Bins


class SplitMaskCache:
    """Bitmasks of the examples in a block above each split threshold, computed lazily and shared by all trees."""

    def __init__(self, bins: Bins, codes: np.ndarray):
        self.bins = bins
        self.codes = codes
        self.size = codes.shape[1]
        self.words = -(-self.size // 64)
        self._found: dict[int, bytes] = {}

    def above(self, split_ids: list[int]) -> np.ndarray:
        """Return one bitmask per split, where a split ID is ``feature index * bins.width + last left-hand bin``."""
        bins, cache = self.bins, self._found
        for split_id in set(split_ids).difference(cache):
            feature, last_bin = divmod(split_id, bins.width)
            mask = (
                self.codes[bins.bundle[feature]] & int(bins.mask[feature])
            ) > last_bin << int(bins.shift[feature])
            cache[split_id] = np.packbits(mask).tobytes().ljust(8 * self.words, b"\0")
        return np.frombuffer(b"".join(map(cache.get, split_ids)), np.uint64).reshape(
            len(split_ids), self.words
        )


class Route:
    """The splits leading from a tree's root to the nodes in ``targets``. No target may be a descendant of another."""

    def __init__(self, bins: Bins, nodes: np.ndarray, targets: np.ndarray):
        self.n_nodes, self.levels = len(nodes), []
        visited = targets
        for depth in range(nodes["depth"][targets].max(), 0, -1):
            parents = np.unique(
                nodes["parent"][visited[nodes["depth"][visited] == depth]]
            )
            split_ids = nodes["input"][parents] * bins.width + nodes["bin"][parents]
            self.levels.insert(
                0,
                (
                    parents,
                    split_ids.tolist(),
                    nodes["left"][parents],
                    nodes["left"][parents] + 1,
                ),
            )
            visited = np.append(visited, parents)
        indices = np.arange(1, len(targets) + 1)
        self.digits = [
            targets[(indices >> bit) & 1 > 0]
            for bit in reversed(range(len(targets).bit_length()))
        ]
        self.place_type = np.min_scalar_type(len(targets))

    def places(self, masks: SplitMaskCache) -> np.ndarray:
        """Return the 1-based index of each example's target node, or 0 if it reaches none of the targets."""
        members = np.empty((self.n_nodes, masks.words), np.uint64)
        members[0] = ~np.uint64(0)
        for parents, split_ids, left, right in self.levels:
            parent_members = members.take(parents, axis=0)
            members[right] = right_members = parent_members & masks.above(split_ids)
            members[left] = np.bitwise_xor(
                parent_members, right_members, out=parent_members
            )
        indices = np.zeros(masks.size, self.place_type)
        for nodes in self.digits:
            indices += indices
            indices += np.unpackbits(
                np.bitwise_or.reduce(members.take(nodes, axis=0)).view(np.uint8),
                count=masks.size,
            )
        return indices
