"""A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 16
LAYER_SHARE = 16
TOP_NODES = 256
BUILD_BEAM = 48
BATCH = 1024
EXPANDED_AT_ONCE = 4


@dataclass
class SmallWorld:
    """``nodes`` holds unit vectors; layer ``i`` of ``links`` covers the first ``len(links[i])`` nodes.

    Nodes are in random order, so each layer above the lowest is a random sample.  The
    highest is small and scanned whole.
    """

    nodes: np.ndarray
    links: list[np.ndarray]
    top: int

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and similarities of up to ``beam`` near nodes for each query (-1: none)."""
        sims = queries @ self.nodes[: self.top].T
        width = min(beam, self.top)
        ids = np.argpartition(-sims, width - 1, axis=1)[:, :width]
        found = ids, np.take_along_axis(sims, ids, 1)
        for links in self.links:
            found = self._walk(links, queries, *found, beam)
        return found

    def _walk(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, sims: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        pad = max(0, beam - ids.shape[1])
        ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1).astype(np.int64)
        sims = np.pad(sims, ((0, 0), (0, pad)), constant_values=-2).astype(np.float32)
        done = ids < 0
        seen = np.zeros((n, len(links) + 1), bool)
        np.put_along_axis(seen, ids, True, 1)  # -1 marks the spare last column
        active = np.arange(n)
        while len(active):
            waiting = np.where(done[active], -2, sims[active])
            best = np.argpartition(-waiting, EXPANDED_AT_ONCE - 1, axis=1)[:, :EXPANDED_AT_ONCE]
            open_ = np.take_along_axis(waiting, best, 1) > -2
            more = open_.any(1)
            active, best, open_ = active[more], best[more], open_[more]
            if not len(active):
                break
            rows = active[:, None]
            start = np.where(open_, ids[rows, best], -1)
            done[rows, best] = True
            near = np.where(start[:, :, None] >= 0, links[start], -1).reshape(len(active), -1)
            near = np.sort(near, axis=1)
            fresh = ~seen[rows, near] & (near >= 0)
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows, near] = True
            a, b = np.nonzero(fresh)
            new = np.full(near.shape, -2, np.float32)
            new[a, b] = np.einsum("ij,ij->i", self.nodes[near[a, b]], queries[active[a]])
            all_sims = np.concatenate([sims[active], new], axis=1)
            keep = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            sims[active] = np.take_along_axis(all_sims, keep, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1), keep, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), keep, 1)
        return ids, sims


def _join(links: np.ndarray, strength: np.ndarray, a: np.ndarray, b: np.ndarray, sims: np.ndarray) -> None:
    """Add links from ``a`` to ``b``; nodes keep their most similar neighbours."""
    order = np.lexsort((-sims, a))
    a, b, sims = a[order], b[order], sims[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    width = links.shape[1]
    for at in range(0, int(place.max(initial=-1)) + 1, width):
        some = (place >= at) & (place < at + width)
        nodes, row = np.unique(a[some], return_inverse=True)
        ids = np.full((len(nodes), width), -1)
        near = np.full((len(nodes), width), -2, np.float32)
        ids[row, place[some] - at], near[row, place[some] - at] = b[some], sims[some]
        ids, near = np.concatenate([links[nodes], ids], axis=1), np.concatenate([strength[nodes], near], axis=1)
        keep = np.argpartition(-near, width - 1, axis=1)[:, :width]
        links[nodes], strength[nodes] = np.take_along_axis(ids, keep, 1), np.take_along_axis(near, keep, 1)


def build(unit: np.ndarray, alike: float) -> tuple[SmallWorld, np.ndarray, np.ndarray]:
    """A graph over unit vectors that stands for groups of nearly equal ones by one node each.

    A vector whose similarity to a node is at least ``alike`` joins that node's group.
    Returns the graph, the row of each node's vector, and the node of each row.
    """
    n = len(unit)
    order = np.random.default_rng(n).permutation(n)
    x = unit[order].astype(np.float32)
    width = 2 * NEIGHBOURS
    nodes, rows, member = np.zeros_like(x), np.zeros(n, np.int64), np.zeros(n, np.int64)
    count, graph = 0, SmallWorld(nodes, [], 0)
    strengths: list[np.ndarray] = []
    # Nodes beyond each of these counts live in one layer more.
    borders = [TOP_NODES * LAYER_SHARE**i for i in range(12) if TOP_NODES * LAYER_SHARE**i < n]

    def so_far(count: int) -> SmallWorld:
        covered = [*borders[1 : len(graph.links)], n]
        return SmallWorld(nodes[:count], [k[: min(count, c)] for k, c in zip(graph.links, covered)], graph.top)

    at = 0
    while at < n:
        layer = sum(count >= b for b in borders)
        room = borders[layer] - count if layer < len(borders) else n
        size = min(BATCH, max(TOP_NODES // 4, count // 4), n - at, room)
        batch = x[at : at + size]
        near_ids = np.full((size, 1), -1)
        near = np.full((size, 1), -2, np.float32)
        if count:
            near_ids, near = so_far(count).search(batch, BUILD_BEAM)
        own = batch @ batch.T
        best = near.argmax(1)
        joins = np.where(near[np.arange(size), best] >= alike, near_ids[np.arange(size), best], -1)
        leader = np.zeros(size, bool)
        close = np.triu(own >= alike, 1)
        lonely = ~(close | close.T).any(1)
        leader[lonely] = joins[lonely] < 0
        number = np.full(size, -1)
        for i in np.flatnonzero(~lonely & (joins < 0)):
            if number[i] < 0:
                leader[i] = True
                others = np.flatnonzero(close[i] & (number < 0) & (joins < 0) & ~leader)
                number[others] = i
        new = np.flatnonzero(leader)
        ids = np.full(size, -1)
        ids[new] = count + np.arange(len(new))
        member[order[at : at + size]] = np.where(joins >= 0, joins, np.where(leader, ids, ids[number]))
        nodes[count : count + len(new)], rows[count : count + len(new)] = batch[new], order[at + new]
        if layer == 0:
            graph.top = count + len(new)
        else:
            while len(graph.links) < layer:
                graph.links.append(np.full((n, width), -1))
                strengths.append(np.full((n, width), -2, np.float32))
                # Nodes of the layers above take part in the new one.
                every = nodes[:count] @ nodes[:count].T if count <= 8 * TOP_NODES else None
                if every is not None:
                    np.fill_diagonal(every, -2)
                    k = min(NEIGHBOURS, count - 1)
                    b = np.argpartition(-every, k - 1, axis=1)[:, :k]
                    _join(graph.links[-1], strengths[-1], np.repeat(np.arange(count), k), b.ravel(), np.take_along_axis(every, b, 1).ravel())
                else:
                    graph.links[-1][:count], strengths[-1][:count] = graph.links[-2][:count], strengths[-2][:count]
            among = own[np.ix_(new, new)]
            np.fill_diagonal(among, -2)
            all_ids = np.concatenate([near_ids[new], np.broadcast_to(ids[new], among.shape)], axis=1)
            all_sims = np.concatenate([near[new], among], axis=1)
            k = min(NEIGHBOURS, all_sims.shape[1])
            pick = np.argpartition(-all_sims, k - 1, axis=1)[:, :k] if len(new) else np.zeros((0, k), int)
            a, b, s = np.repeat(ids[new], k), np.take_along_axis(all_ids, pick, 1).ravel(), np.take_along_axis(all_sims, pick, 1).ravel()
            real = (b >= 0) & (s > -2)
            a, b, s = a[real], b[real], s[real]
            _join(graph.links[-1], strengths[-1], np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([s, s]))
        count, at = count + len(new), at + size
    return so_far(count), rows[:count], member
