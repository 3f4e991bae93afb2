"""Brute-force row-pattern matchers in plain Python, written from the
definitions, used to check the window-function implementations."""

from __future__ import annotations

from collections import defaultdict

WITHIN = 120.0


def _series(rows):
    """rows: iterable of (symbol, id, price, t_seconds) -> {symbol: sorted list}."""
    by = defaultdict(list)
    for sym, i, p, t in rows:
        by[sym].append((t, i, p))
    return {s: sorted(v) for s, v in by.items()}


def skip_next_row(rows, to_first=False):
    out = []
    for sym, s in _series(rows).items():
        n = len(s)
        for i in range(n):
            if not s[i][2] < 19:
                continue
            if to_first and i == 0:
                continue
            j = i
            while j < n and s[j][2] < 19:
                j += 1
            if j == n:
                continue
            anchor = s[i - 1][0] if to_first else s[i][0]
            if s[j][0] - anchor < WITHIN:
                prices = [x[2] for x in s[i:j]]
                row = (sym, s[i][1], sum(prices) / len(prices), s[i][0])
                row += ((s[j - 1][0],) if to_first else ()) + (s[j][0],)
                out.append(row)
    return out


def skip_runs(rows, to_last=False):
    out = []
    for sym, s in _series(rows).items():
        n = len(s)
        a = 0
        while a < n:
            if not s[a][2] < 19:
                a += 1
                continue
            b = a
            while b + 1 < n and s[b + 1][2] < 19:
                b += 1
            if b + 1 < n:
                end = s[b + 1][0]
                start = None
                for k in range(a, b + 1):
                    if to_last:
                        ok = k > 0 and end - s[k - 1][0] < WITHIN
                    else:
                        ok = end - s[k][0] < WITHIN
                    if ok:
                        start = k
                        break
                if start is not None:
                    prices = [x[2] for x in s[start : b + 1]]
                    out.append((sym, s[b][1], sum(prices) / len(prices), s[start][0], s[b][0], end))
            a = b + 1
    return out


def optional_middle(rows):
    out = []
    for sym, s in _series(rows).items():
        n = len(s)
        for i in range(n):
            if s[i][2] != 25:
                continue
            j = i + 1
            while j < n and 10 < s[j][2] < 19:
                j += 1
            if j < n and s[j][2] == 19 and s[j][0] - s[i][0] < WITHIN:
                out.append((sym, s[i][1], 25, s[i][0], s[j][0]))
    return out
