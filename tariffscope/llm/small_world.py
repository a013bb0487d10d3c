"""A hierarchical navigable small-world graph, built and searched for many vectors at a time."""

from __future__ import annotations

import numpy as np

#: Neighbours that a vector chooses, and as many places for vectors that choose it.
CHOSEN = 12
CHUNK = 1024
#: One in so many vectors of a layer is in the next one, too.
THINNING = 16


class SmallWorld:
    """Layers of neighbour lists over unit vectors; the upper ones lead a search near its goal."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, beam: int = 32):
        self.vectors = vectors.astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > CHUNK:
            sizes.append(-(-sizes[-1] // THINNING))
        self.layers = layers or [np.full((n, 2 * CHOSEN), -1, np.int32) for n in sizes]
        if layers is None:  # rows come in random order, so the first ones are a random sample
            for depth in range(len(sizes) - 1, -1, -1):
                for first in range(0, sizes[depth], CHUNK):
                    self._insert(depth, first, min(first + CHUNK, sizes[depth]), beam)

    def _insert(self, depth: int, first: int, end: int, beam: int) -> None:
        new = self.vectors[first:end]
        among = new @ new.T
        np.fill_diagonal(among, -2)
        near = np.argsort(-among, axis=1)[:, :beam]
        found, score = near + first, np.take_along_axis(among, near, 1)
        if first:
            old, old_score = self._descend(new, depth, beam)
            found, score = np.hstack([found, old]), np.hstack([score, old_score])
        order = np.argsort(-score, axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        found[np.take_along_axis(score, order, 1) <= -2] = -1
        # Half are the nearest; the others are spread over what the search saw, as ways out of dense groups.
        width, half = found.shape[1], CHOSEN // 2
        ranks = np.unique(np.concatenate([np.arange(min(half, width)), np.linspace(0, width - 1, CHOSEN).astype(int)]))[:CHOSEN]
        lists = self.layers[depth]
        lists[first:end, :len(ranks)] = found[:, ranks]
        source, target = np.repeat(np.arange(first, end), len(ranks)), found[:, ranks].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        lists[target, CHOSEN + (place + source % CHOSEN) % CHOSEN] = source

    def _descend(self, queries: np.ndarray, depth: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), np.int64)
        for layer in range(len(self.layers) - 1, depth, -1):
            entry = self._walk(queries, entry, layer, 8)[0][:, :4]
        return self._walk(queries, np.maximum(entry, 0), depth, beam)

    def _walk(self, queries: np.ndarray, entry: np.ndarray, layer: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for all queries at once; the best ``beam`` found, -1 where there are fewer."""
        n, lists = len(queries), self.layers[layer]
        rows = np.arange(n)[:, None]
        seen = np.zeros((n, len(lists) + 1), bool)
        seen[:, -1] = True  # where -1 points
        found = np.full((n, beam), -1, np.int64)
        score = np.full((n, beam), -2, np.float32)
        open_ = np.zeros((n, beam), bool)
        fresh, active = np.where(entry < len(lists), entry, -1), np.arange(n)
        while len(active):
            fresh.sort(axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[active[:, None], fresh]] = -1
            seen[active[:, None], fresh] = True
            value = np.einsum("qkd,qd->qk", self.vectors[fresh], queries[active], optimize=False)
            value[fresh < 0] = -2
            all_found, all_score = np.hstack([found[active], fresh]), np.hstack([score[active], value])
            all_open = np.hstack([open_[active], fresh >= 0])
            best = np.argpartition(-all_score, beam - 1, axis=1)[:, :beam]
            found[active], score[active] = np.take_along_axis(all_found, best, 1), np.take_along_axis(all_score, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
            active = active[open_[active].any(axis=1)]
            waiting = np.where(open_[active], score[active], -3)
            step = np.argpartition(-waiting, 3, axis=1)[:, :4]
            usable = np.take_along_axis(waiting, step, 1) > -3
            open_[active[:, None], step] = False
            fresh = np.where(usable[:, :, None], lists[np.take_along_axis(found[active], step, 1)], -1).reshape(len(active), 8 * CHOSEN).astype(np.int64)
        order = np.argsort(-score, axis=1, kind="stable")
        return found[rows, order], score[rows, order]

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) whose cosine is at least ``least``; full beams are widened until they reach beyond it."""
        queries, size = queries.astype(np.float32), len(self.vectors)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        todo = np.arange(len(queries))
        while len(todo):
            beam, again = min(max(beam, 8), max(size, 8)), []
            chunk = max(16, min(CHUNK, (1 << 26) // (size + 1), (1 << 22) // beam))
            for i in range(0, len(todo), chunk):
                part = todo[i: i + chunk]
                found, score = self._descend(queries[part], 0, beam)
                full = (score[:, -1] >= least) & (beam < size)
                again.append(part[full])
                row, column = np.nonzero((score >= least) & ~full[:, None])
                left.append(part[row])
                right.append(found[row, column])
            todo, beam = np.concatenate(again), beam * 4
        return np.concatenate(left), np.concatenate(right)
