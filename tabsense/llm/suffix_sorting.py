"""Sorting all suffixes of a sequence by groups, in linear time.

A suffix starts with its Lyndon prefix: the part up to the next suffix that is
smaller. Suffixes are first grouped by symbol. Groups are then taken from the
largest to the smallest. Each member points to the nearest suffix before it from a
smaller group, and extends that one's prefix by its own; what is extended by
more copies is larger. So groups split until each stands for one prefix.
Members of a group differ only in the suffix that follows their prefix, which is
smaller, so one pass from the smallest suffix up puts each in its place.
"""

from __future__ import annotations

from itertools import groupby


def _lyndon_groups(symbols: list[int]) -> tuple[list[list[int]], list[int]]:
    """The members of all groups from largest to smallest, and each suffix's previous smaller one (-1: none)."""
    number = {symbol: n for n, symbol in enumerate(sorted(set(symbols)))}
    group_of = [number[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in number]
    for place, group in enumerate(group_of):
        members[group].append(place)
    size = [len(own) for own in members]
    below = list(range(-1, len(size) - 1))
    above = [*range(1, len(size)), -1]
    done = [False] * len(symbols)
    smaller = [-1] * len(symbols)
    ordered = []
    group = len(size) - 1
    while group >= 0:
        own = members[group]
        if len(own) > size[group]:
            own = [place for place in own if group_of[place] == group]  # the others have moved up
        ordered.append(own)
        for place in own:
            done[place] = True
        extended = []
        for place in own:
            before = place - 1
            while before >= 0 and done[before]:
                before = smaller[before]
            smaller[place] = before
            if before >= 0 and size[group_of[before]] > 1:  # a group of one has its final place
                extended.append(before)
        if extended:
            # Members are in order, and so are the suffixes that they point to.
            moving = sorted((-len(list(copies)), group_of[place], place) for place, copies in groupby(extended))
            for (_, old), moved in groupby(moving, lambda m: m[:2]):
                places = [place for *_, place in moved]
                if len(places) == size[old]:
                    continue
                # A new group goes right above the old one, below those with more copies.
                new = len(size)
                for place in places:
                    group_of[place] = new
                size[old] -= len(places)
                members.append(places)
                size.append(len(places))
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
        group = below[group]
    return ordered, smaller


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes of ``symbols``, from the smallest suffix to the largest."""
    groups, smaller = _lyndon_groups(symbols)
    next_place, group_of, place = [], [0] * len(symbols), 0
    for n, own in enumerate(reversed(groups)):
        next_place.append(place)
        place += len(own)
        for suffix in own:
            group_of[suffix] = n
    found = [-1] * len(symbols)
    placed = [False] * len(symbols)
    for at in range(-1, len(symbols)):
        before = (found[at] if at >= 0 else len(symbols)) - 1
        while before >= 0 and not placed[before]:  # the suffix at hand is the next smaller one of these
            group = group_of[before]
            found[next_place[group]] = before
            next_place[group] += 1
            placed[before] = True
            before = smaller[before]
    return found


def common_prefixes(symbols: list[int], suffixes: list[int]) -> list[int]:
    """How many symbols each suffix, in sorted order, shares with the one before it."""
    rank = [0] * len(symbols)
    for n, place in enumerate(suffixes):
        rank[place] = n
    shared = [0] * len(symbols)
    length, end = 0, len(symbols)
    for place, n in enumerate(rank):
        if n:
            other = suffixes[n - 1]
            most = end - max(place, other)
            while length < most and symbols[place + length] == symbols[other + length]:
                length += 1
            shared[n] = length
            length = max(length - 1, 0)
        else:
            length = 0
    return shared
