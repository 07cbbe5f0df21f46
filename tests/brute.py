"""Brute-force simulation for multi-pass jobs: plain Python sets, one board at a time."""

from __future__ import annotations

OFFSETS = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)]


def one_pass(cells: set, bounds: tuple, keep: tuple, fill: tuple | None) -> set:
    """Every in-bounds coordinate recomputed from its eight neighbours in ``cells``."""
    r_min, r_max, c_min, c_max = bounds
    out = set()
    for r in range(r_min, r_max + 1):
        for c in range(c_min, c_max + 1):
            n = sum((r + dr, c + dc) in cells for dr, dc in OFFSETS)
            if (r, c) in cells:
                if keep[0] <= n <= keep[1]:
                    out.add((r, c))
            elif fill is not None and fill[0] <= n <= fill[1]:
                out.add((r, c))
    return out


def run(cells: set, bounds: tuple, keep: tuple, fill: tuple | None, passes: int) -> list[set]:
    """States after 0..passes passes, starting from the clipped cells."""
    r_min, r_max, c_min, c_max = bounds
    state = {(r, c) for r, c in cells if r_min <= r <= r_max and c_min <= c <= c_max}
    states = [state]
    for _ in range(passes):
        state = one_pass(state, bounds, keep, fill)
        states.append(state)
    return states


def first_repeat(states: list[set]) -> tuple:
    """(first_repeat, period, active) over states 0..N, or (None, None, |S_N|)."""
    seen: dict[frozenset, int] = {}
    for p, s in enumerate(states):
        key = frozenset(s)
        if key in seen:
            return p, p - seen[key], len(s)
        seen[key] = p
    return None, None, len(states[-1])
