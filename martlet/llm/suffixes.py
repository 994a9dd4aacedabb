"""Sorting the suffixes of a byte string in linear time by grouping.

Suffixes start out grouped by their first byte. Groups are processed from the highest to the lowest. Each
suffix of the group at hand extends the nearest smaller suffix before it; suffixes extended equally often
leave their group for a new one right above it. When all groups are done, each holds the suffixes with one
longest Lyndon prefix. The order within groups then follows from the suffixes already placed, walking the
same pointers, without ranking anything anew.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    if not text:
        return []
    n = len(text)
    letters = sorted(set(text))
    number = {c: g for g, c in enumerate(letters)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    below, above = [g - 1 for g in range(len(letters))], [*range(1, len(letters)), -1]
    done, smaller = [False] * len(letters), [-1] * n

    at = len(letters) - 1
    while at >= 0:
        done[at] = True
        extended: dict[int, int] = {}
        for i in members[at]:
            if group[i] == at:
                p = i - 1
                while p >= 0 and done[group[p]]:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    extended[p] = extended.get(p, 0) + 1
        if extended:
            moves: dict[tuple[int, int], list[int]] = {}
            for p, times in extended.items():
                moves.setdefault((times, group[p]), []).append(p)
            # More repetitions rank higher, so they are put in first, and fewer below them.
            for (_, g), who in sorted(moves.items(), key=lambda move: -move[0][0]):
                new, up = len(members), above[g]
                members.append(who)
                below.append(g)
                above.append(up)
                done.append(False)
                above[g] = new
                below[up] = new
                for p in who:
                    group[p] = new
        at = below[at]

    slot, start, at = [0] * len(members), 0, 0
    while at >= 0:
        slot[at] = start
        start += sum(1 for i in members[at] if group[i] == at)
        at = above[at]
    order, placed = [-1] * n, [False] * n
    for rank in range(-1, n):
        p = (order[rank] if rank >= 0 else n) - 1
        while p >= 0 and not placed[p]:
            placed[p] = True
            order[slot[group[p]]] = p
            slot[group[p]] += 1
            p = smaller[p]
    return order
