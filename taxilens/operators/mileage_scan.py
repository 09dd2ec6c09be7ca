"""The resetting running total behind the mileage blocks, on numpy arrays.

Amounts are integers in hundredths.  A block closes at the first trip where
the open miles total reaches the threshold ``T``; both totals then reset to
0 and the overshoot is not carried.

Trips arrive as runs: one row per distinct trip with its number of
identical copies.  A stretch of single trips is scanned with prefix sums
and ``searchsorted`` (Python steps once per closed block, not per trip); a
run of k copies of the same trip is solved arithmetically, since after its
first close it closes every ceil(T / miles) copies.  So a trip repeated a
billion times costs as much as one.
"""

from __future__ import annotations

import numpy as np

_EMPTY = np.empty(0, dtype=np.int64)


def _ceil_div(a: int, b: int) -> int:
    return -(-a // b)


def next_close(prefix: np.ndarray, threshold: int) -> np.ndarray:
    """For each row i, the first row j > i where a block opened after i closes."""
    return np.searchsorted(prefix, prefix + threshold, side="left")


def scan(miles: np.ndarray, fares: np.ndarray, open_m: int, open_f: int, threshold: int):
    """Run the blocks over a stretch of single trips, from open totals.

    Returns (close_rows, block_miles, block_fares, open_m, open_f).
    """
    n = len(miles)
    if n == 0:
        return _EMPTY, _EMPTY, _EMPTY, open_m, open_f
    if miles.min() < 0:
        return _scan_loop(miles, fares, open_m, open_f, threshold)
    prefix = np.cumsum(miles)
    fare_prefix = np.cumsum(fares)
    first = int(np.searchsorted(prefix, threshold - open_m, side="left"))
    if first >= n:
        return _EMPTY, _EMPTY, _EMPTY, open_m + int(prefix[-1]), open_f + int(fare_prefix[-1])
    nxt = next_close(prefix, threshold)
    closes = []
    j = first
    while j < n:
        closes.append(j)
        j = int(nxt[j])
    rows = np.asarray(closes, dtype=np.int64)
    block_miles = np.diff(prefix[rows], prepend=0)
    block_fares = np.diff(fare_prefix[rows], prepend=0)
    block_miles[0] += open_m
    block_fares[0] += open_f
    last = rows[-1]
    return (rows, block_miles, block_fares,
            int(prefix[-1] - prefix[last]), int(fare_prefix[-1] - fare_prefix[last]))


def _scan_loop(miles, fares, open_m, open_f, threshold):
    """Trip-by-trip scan, exact for any sign of miles."""
    rows, bm, bf = [], [], []
    m, f = open_m, open_f
    for i, (mi, fi) in enumerate(zip(miles.tolist(), fares.tolist())):
        m += mi
        f += fi
        if m >= threshold:
            rows.append(i)
            bm.append(m)
            bf.append(f)
            m, f = 0, 0
    return (np.asarray(rows, dtype=np.int64), np.asarray(bm, dtype=np.int64),
            np.asarray(bf, dtype=np.int64), m, f)


def scan_copies(miles: int, fare: int, copies: int, open_m: int, open_f: int, threshold: int):
    """A run of identical trips entered with open totals (open_m < threshold).

    Returns (first, period, closes, first_block, repeat_block, open_m, open_f):
    the first close is at copy ``first`` (1-based), then one every
    ``period`` copies; ``closes`` in all.  The first block has the incoming
    totals in it; every later one is ``repeat_block``.
    """
    if miles <= 0:
        return None, None, 0, None, None, open_m + copies * miles, open_f + copies * fare
    first = _ceil_div(threshold - open_m, miles)
    if first > copies:
        return None, None, 0, None, None, open_m + copies * miles, open_f + copies * fare
    period = _ceil_div(threshold, miles)
    rest = copies - first
    closes = 1 + rest // period
    left = rest % period
    return (first, period, closes, (open_m + first * miles, open_f + first * fare),
            (period * miles, period * fare), left * miles, left * fare)


def scan_runs(miles: np.ndarray, fares: np.ndarray, copies: np.ndarray,
              open_m: int, open_f: int, threshold: int):
    """Scan runs of trips in order; returns (segments, open_m, open_f).

    Segments come in input order and are either
    ``("rows", start, stop, close_rows, block_miles, block_fares)`` for a
    stretch of single trips (close_rows are input positions) or
    ``("run", i, copies, first, period, closes, first_block, repeat_block)``
    for row i holding several copies.
    """
    segments = []
    n = len(miles)
    start = 0
    for b in np.flatnonzero(copies != 1).tolist() + [n]:
        if b > start:
            rows, bm, bf, open_m, open_f = scan(miles[start:b], fares[start:b],
                                                open_m, open_f, threshold)
            segments.append(("rows", start, b, rows + start, bm, bf))
        if b < n:
            first, period, closes, block0, block, open_m, open_f = scan_copies(
                int(miles[b]), int(fares[b]), int(copies[b]), open_m, open_f, threshold)
            segments.append(("run", b, int(copies[b]), first, period, closes, block0, block))
            start = b + 1
    return segments, open_m, open_f


class _Group:
    """Entry states whose open totals have become equal, so they share the future.

    Each member is [lo, hi, closes, first_m, first_f, last]; ``extra`` closes
    (and ``last``, once they happened) apply to every member.
    """

    __slots__ = ("m", "f", "extra", "last", "members")

    def __init__(self, m: int, f: int):
        self.m, self.f = m, f
        self.extra, self.last = 0, None
        self.members: list[list] = []

    def settle(self) -> None:
        if self.extra:
            for member in self.members:
                member[2] += self.extra
                member[5] = self.last
            self.extra, self.last = 0, None

    def advance(self, closes: int, last) -> None:
        if closes:
            self.extra += closes
            self.last = last


class Summary:
    """How an ordered chunk maps its incoming open totals to its effect, as a fold.

    Incoming open miles s lie in [lowest, threshold); ``lowest`` is below 0
    only where trips may have negative miles.
    While no block has closed, the open totals are s + carry; a close fixes
    the path, and entry states whose paths reach equal totals are grouped.
    The result rows are (lo, hi, closes, first_m, first_f, exit_m, exit_f,
    last_m, last_f): for lo <= s < hi the chunk closes ``closes`` blocks;
    the first has s + first_m miles and incoming fare + first_f; afterwards
    the open totals are (exit_m, exit_f), or with no close the incoming
    totals plus (exit_m, exit_f).  last_* is the last block when it does
    not depend on s (closes >= 2), else null.
    """

    def __init__(self, threshold: int, lowest: int = 0):
        self.t = threshold
        self.carry = [lowest, threshold, 0, 0]
        self.groups: dict[tuple[int, int], _Group] = {}

    def _join(self, m: int, f: int, member: list) -> None:
        group = self.groups.get((m, f))
        if group is None:
            group = self.groups[(m, f)] = _Group(m, f)
        group.settle()
        group.members.append(member)

    def _regroup(self) -> None:
        merged: dict[tuple[int, int], _Group] = {}
        for group in self.groups.values():
            key = (group.m, group.f)
            if key in merged:
                group.settle()
                merged[key].settle()
                merged[key].members.extend(group.members)
            else:
                merged[key] = group
        self.groups = merged

    def add_rows(self, miles: np.ndarray, fares: np.ndarray) -> None:
        """Fold a stretch of single trips; one with negative miles is a stretch of its own."""
        below = np.flatnonzero(miles < 0)
        cuts = np.unique(np.concatenate([[0], below, below + 1, [len(miles)]])).tolist()
        for a, b in zip(cuts, cuts[1:]):
            self._add_stretch(miles[a:b], fares[a:b])

    def _add_stretch(self, miles: np.ndarray, fares: np.ndarray) -> None:
        for group in self.groups.values():
            rows, bm, bf, group.m, group.f = scan(miles, fares, group.m, group.f, self.t)
            group.advance(len(rows), (int(bm[-1]), int(bf[-1])) if len(rows) else None)
        self._regroup()
        if self.carry is not None:
            self._carry_rows(miles, fares)

    def _carry_rows(self, miles: np.ndarray, fares: np.ndarray) -> None:
        lo, hi, dm, df = self.carry
        t, n = self.t, len(miles)
        prefix = np.cumsum(miles)
        fare_prefix = np.cumsum(fares)
        k_lo = int(np.searchsorted(prefix, t - dm - (hi - 1), side="left"))
        k_hi = min(int(np.searchsorted(prefix, t - dm - lo, side="left")), n - 1)
        nxt = next_close(prefix, t) if k_lo < n else None
        ends: dict[int, tuple] = {}
        for k in range(k_lo, k_hi + 1):
            before = int(prefix[k - 1]) if k > 0 else 0
            s_lo, s_hi = max(lo, t - dm - int(prefix[k])), min(hi, t - dm - before)
            if s_lo >= s_hi:
                continue
            path = []
            j = k
            while j < n and j not in ends:
                path.append(j)
                j = int(nxt[j])
            tail = ends[j] if j < n else (0, None, None)
            for row in reversed(path):
                count, last, prev = tail
                tail = (count + 1, row if last is None else last,
                        prev if last is not None and prev is not None else
                        (row if last is not None else None))
                ends[row] = tail
            closes, last, prev = ends[k]
            last_block = None
            if prev is not None:
                last_block = (int(prefix[last] - prefix[prev]),
                              int(fare_prefix[last] - fare_prefix[prev]))
            member = [s_lo, s_hi, closes, dm + int(prefix[k]), df + int(fare_prefix[k]),
                      last_block]
            self._join(int(prefix[-1] - prefix[last]), int(fare_prefix[-1] - fare_prefix[last]),
                       member)
        new_hi = min(hi, t - dm - int(prefix[-1]))
        self.carry = (None if new_hi <= lo else
                      [lo, new_hi, dm + int(prefix[-1]), df + int(fare_prefix[-1])])

    def add_copies(self, miles: int, fare: int, copies: int) -> None:
        """Fold a run of identical trips."""
        for group in self.groups.values():
            _, _, closes, block0, block, group.m, group.f = scan_copies(
                miles, fare, copies, group.m, group.f, self.t)
            group.advance(closes, block if closes >= 2 else block0)
        self._regroup()
        if self.carry is None:
            return
        lo, hi, dm, df = self.carry
        t = self.t
        if miles <= 0:
            self.carry = [lo, hi, dm + copies * miles, df + copies * fare]
            return
        period = _ceil_div(t, miles)
        first_lo = max(1, _ceil_div(t - dm - (hi - 1), miles))
        first_hi = min(copies, _ceil_div(t - dm - lo, miles))
        for first in range(first_lo, first_hi + 1):
            s_lo = max(lo, t - dm - first * miles)
            s_hi = min(hi, t - dm - (first - 1) * miles)
            if s_lo >= s_hi:
                continue
            rest = copies - first
            closes = 1 + rest // period
            last = (period * miles, period * fare) if closes >= 2 else None
            left = rest % period
            self._join(left * miles, left * fare,
                       [s_lo, s_hi, closes, dm + first * miles, df + first * fare, last])
        new_hi = min(hi, t - dm - copies * miles)
        self.carry = (None if new_hi <= lo else
                      [lo, new_hi, dm + copies * miles, df + copies * fare])

    def add(self, miles: np.ndarray, fares: np.ndarray, copies: np.ndarray) -> None:
        """Fold rows in order, each holding ``copies`` identical trips."""
        n = len(miles)
        start = 0
        for b in np.flatnonzero(copies != 1).tolist() + [n]:
            self.add_rows(miles[start:b], fares[start:b])
            if b < n:
                self.add_copies(int(miles[b]), int(fares[b]), int(copies[b]))
                start = b + 1

    def rows(self) -> list[tuple]:
        out = []
        if self.carry is not None:
            lo, hi, dm, df = self.carry
            out.append((lo, hi, 0, 0, 0, dm, df, None, None))
        for group in self.groups.values():
            group.settle()
            for lo, hi, closes, fm, ff, last in group.members:
                out.append((lo, hi, closes, fm, ff, group.m, group.f,
                            None if last is None else last[0],
                            None if last is None else last[1]))
        return sorted(out)


def summarize(miles: np.ndarray, fares: np.ndarray, copies: np.ndarray,
              threshold: int) -> list[tuple]:
    """The chunk summary (see :class:`Summary`) of runs of trips in order."""
    summary = Summary(threshold)
    summary.add(miles, fares, copies)
    return summary.rows()
