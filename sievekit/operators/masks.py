"""Set algebra on run-length masks, for many masks at once.

Masks come as run lengths down each column, left to right, starting with a
background run.  A batch is laid out on one line of whole numbers: every mask has a
stretch of its own, with an empty row below each column and empty columns on both
sides.  A mask is then a sorted list of intervals that never cross a column, and
neighbouring columns lie one ``stride`` apart, so that touching, intersecting and
eroding are comparisons of interval ends.  No mask is ever expanded into pixels.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Runs(NamedTuple):
    """Disjoint intervals ``[start, end)`` in ascending order, each inside one column of mask ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(self.owner[chosen], self.start[chosen], self.end[chosen])

    def pixels(self, n: int) -> np.ndarray:
        """Pixels of each of ``n`` masks."""
        return np.bincount(self.owner, self.end - self.start, n).astype(np.int64)


class Layout:
    """The stretch of the line that each mask of a batch takes, given heights, widths and empty columns on each side."""

    def __init__(self, height: np.ndarray, width: np.ndarray, margin: np.ndarray | int = 1):
        self.height, self.width = height.astype(np.int64), width.astype(np.int64)
        self.stride = self.height + 1
        taken = (self.width + 2 * margin) * self.stride
        self.first = np.cumsum(taken) - taken + margin * self.stride

    def __len__(self) -> int:
        return len(self.height)

    def runs(self, counts: pa.ListArray) -> tuple[Runs, np.ndarray]:
        """All runs cut at column ends, background included, and whether each is foreground."""
        lengths = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        per_mask = counts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(per_mask)), per_mask)
        place = np.arange(len(lengths)) - np.repeat(np.cumsum(per_mask) - per_mask, per_mask)
        ends = np.cumsum(lengths) - np.repeat(np.cumsum(self.height * self.width) - self.height * self.width, per_mask)
        used = lengths > 0
        owner, foreground, end, start = owner[used], place[used] % 2 == 1, ends[used], (ends - lengths)[used]
        height = self.height[owner]
        pieces = (end - 1) // height - start // height + 1
        which = np.repeat(np.arange(len(owner)), pieces)
        column = (start // height)[which] + np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        owner, height = owner[which], height[which]
        top, bottom = np.maximum(start[which], column * height), np.minimum(end[which], (column + 1) * height)
        shift = self.first[owner] + column
        return Runs(owner, top + shift, bottom + shift), foreground[which]

    def rows_and_columns(self, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First row, last row and column of each run."""
        column, top = np.divmod(runs.start - self.first[runs.owner], self.stride[runs.owner])
        return top, top + runs.end - runs.start - 1, column

    def boxes(self, runs: Runs) -> np.ndarray:
        """First and last column and row of each mask, as x1, y1, x2, y2; every mask needs a run."""
        top, bottom, column = self.rows_and_columns(runs)
        starts = np.searchsorted(runs.owner, np.arange(len(self)))
        return np.stack([np.minimum.reduceat(column, starts), np.minimum.reduceat(top, starts), np.maximum.reduceat(column, starts), np.maximum.reduceat(bottom, starts)])

    def counts(self, runs: Runs) -> list[np.ndarray]:
        """Run lengths of the masks, as few as possible."""
        top, bottom, column = self.rows_and_columns(runs)
        start = column * self.height[runs.owner] + top
        end = start + bottom - top + 1
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (start[1:] != end[:-1]) | (runs.owner[1:] != runs.owner[:-1])
        edges = np.stack([start[new[:-1]], end[new[1:]]], axis=1).ravel()
        bounds = 2 * np.searchsorted(runs.owner[new[:-1]], np.arange(len(self) + 1))
        found = []
        for k, size in enumerate((self.height * self.width).tolist()):
            inner = edges[bounds[k] : bounds[k + 1]]
            whole = np.concatenate(([0], inner, [size] if not len(inner) or inner[-1] < size else []))
            found.append(np.diff(whole).astype(np.int32))
        return found


def merge(runs: Runs) -> Runs:
    """The same pixels with runs that meet inside a column made one."""
    new = np.ones(len(runs.start) + 1, bool)
    new[1:-1] = runs.start[1:] != runs.end[:-1]
    return Runs(runs.owner[new[:-1]], runs.start[new[:-1]], runs.end[new[1:]])


def regions(runs: Runs, layout: Layout) -> np.ndarray:
    """The region of each run: the smallest index among the runs that it is connected with, corners included."""
    stride = layout.stride[runs.owner]
    first = np.searchsorted(runs.end, runs.start + stride, "left")
    after = np.searchsorted(runs.start, runs.end + stride, "right")
    touching = np.maximum(after - first, 0)
    left = np.repeat(np.arange(len(first)), touching)
    right = np.repeat(first - np.cumsum(touching) + touching, touching) + np.arange(len(left))
    label = np.arange(len(first))
    while True:
        lower = np.minimum(label[left], label[right])
        higher = np.maximum(label[left], label[right])
        if np.array_equal(lower, higher):
            return label
        np.minimum.at(label, higher, lower)
        while not np.array_equal(label, label[label]):
            label = label[label]


def remove_specks(counts: pa.ListArray, layout: Layout, min_pixels: int) -> tuple[Runs, np.ndarray]:
    """Masks with small holes filled and then small islands removed, and whether each mask was altered.

    Holes are background regions, islands foreground regions, both of fewer than ``min_pixels``.  A mask
    of small islands alone keeps the largest; among equals, the one that begins highest, then leftmost.
    """
    runs, foreground = layout.runs(counts)
    altered = np.zeros(len(layout), bool)
    background = runs.where(~foreground)
    region = regions(background, layout)
    small = np.bincount(region, background.end - background.start, len(region))[region] < min_pixels
    altered[background.owner[small]] = True
    foreground[np.flatnonzero(~foreground)[small]] = True

    filled = merge(runs.where(foreground))
    region = regions(filled, layout)
    pixels = np.bincount(region, filled.end - filled.start, len(region))
    top, _, column = layout.rows_and_columns(filled)
    begins = np.full(len(region), np.iinfo(np.int64).max)
    np.minimum.at(begins, region, top * layout.width[filled.owner] + column)
    heads = np.flatnonzero(region == np.arange(len(region)))
    heads = heads[np.lexsort((begins[heads], -pixels[heads], filled.owner[heads]))]
    best = np.zeros(len(region), bool)
    best[heads[np.unique(filled.owner[heads], return_index=True)[1]]] = True
    stays = ((pixels >= min_pixels) | best)[region]
    altered[filled.owner[~stays]] = True
    return filled.where(stays), altered


def intersect(one: Runs, other: Runs) -> Runs:
    """The pixels that are in both sets of masks, laid out alike."""
    events = np.concatenate((one.start, other.start, one.end, other.end))
    step = np.repeat([1, -1], len(events) // 2)
    owner = np.concatenate((one.owner, other.owner, one.owner, other.owner))
    order = np.argsort(events, kind="stable")
    events, owner = events[order], owner[order]
    both = np.flatnonzero((np.cumsum(step[order])[:-1] == 2) & (events[1:] > events[:-1]))
    return Runs(owner[both], events[both], events[both + 1])


def erode(runs: Runs, layout: Layout, reach: np.ndarray) -> Runs:
    """The pixels whose neighbours up to ``reach`` rows and columns away are all inside the mask and the image.

    The layout needs a margin of at least ``2 * reach`` columns.
    """
    away = reach[runs.owner]
    inner = Runs(runs.owner, runs.start + away, runs.end - away)
    inner = inner.where(inner.start < inner.end)
    covered, wanted = np.ones_like(reach), 2 * reach + 1
    while (covered < wanted).any():
        step = np.minimum(covered, wanted - covered)
        shift = (step * layout.stride)[inner.owner]
        inner = intersect(inner, Runs(inner.owner, inner.start - shift, inner.end - shift))
        covered = covered + step
    back = (reach * layout.stride)[inner.owner]
    return Runs(inner.owner, inner.start + back, inner.end + back)


def draw_polygons(polygons: pa.ListArray, layout: Layout) -> Runs:
    """The pixels whose centre lies inside at least one of a mask's polygons, by the even-odd rule.

    ``polygons`` holds a list for each mask; a polygon is a flat list ``x, y, x, y, ...`` of three points or more.
    """
    points = polygons.flatten()
    corners = points.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) // 2
    x, y = points.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    polygon = np.repeat(np.arange(len(corners)), corners)
    following = np.arange(1, len(x) + 1)
    following[np.cumsum(corners) - 1] -= corners
    other_x, other_y = x[following], y[following]
    owner = np.repeat(np.arange(len(polygons)), polygons.value_lengths().to_numpy(zero_copy_only=False))[polygon]

    # every edge crosses the middle line of some columns
    first = np.clip(np.ceil(np.minimum(x, other_x) - 0.5), 0, layout.width[owner]).astype(np.int64)
    after = np.clip(np.ceil(np.maximum(x, other_x) - 0.5), 0, layout.width[owner]).astype(np.int64)
    crossed = after - first
    edge = np.repeat(np.arange(len(x)), crossed)
    column = first[edge] + np.arange(len(edge)) - np.repeat(np.cumsum(crossed) - crossed, crossed)
    height = y[edge] + (column + 0.5 - x[edge]) * ((other_y - y)[edge] / (other_x - x)[edge])
    order = np.lexsort((height, column, polygon[edge]))
    owner, column = owner[edge][order][::2], column[order][::2]
    rows = np.clip(np.ceil(height[order] - 0.5), 0, np.repeat(layout.height[owner], 2)).astype(np.int64).reshape(-1, 2)

    place = layout.first[owner] + column * layout.stride[owner]
    start, end = place + rows[:, 0], place + rows[:, 1]
    order = np.argsort(start, kind="stable")
    order = order[(start < end)[order]]
    owner, start, end = owner[order], start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = start[1:] > end[:-1]
    return Runs(owner[new[:-1]], start[new[:-1]], end[new[1:]])
