"""Suffix sorting by a difference cover, and what equal prefixes in a set of short texts tell.

The suffixes that start at positions not divisible by three are sorted first: their triples of characters
get names in sorted order, and where names repeat the shorter text of names is sorted the same way. The
remaining suffixes are then sorted by their first character and the rank of what follows, and merged in.
"""

from __future__ import annotations

import numpy as np

MAX_TEXT = 1 << 20


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``codes`` in sorted order.

    ``codes`` holds positive integers, fewer than ``MAX_TEXT`` of them and none above ``MAX_TEXT``, so
    that three of them fit into one number.
    """
    n = len(codes)
    if n < 2:
        return np.arange(n)
    text = np.concatenate((codes.astype(np.int64), [0, 0, 0]))
    base = int(text.max()) + 1
    # With n % 3 == 1 the empty suffix is sampled too, which ends the first part of the named text.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate((ones, twos))
    triples = (text[sampled] * base + text[sampled + 1]) * base + text[sampled + 2]
    order = np.argsort(triples)
    new = np.concatenate(([True], np.diff(triples[order]) != 0))
    if not new.all():
        names = np.empty(len(sampled), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_array(names)
    by_sample = sampled[order]
    rank = np.zeros(n + 3, np.int64)
    rank[by_sample] = np.arange(1, len(by_sample) + 1)
    by_sample = by_sample[by_sample < n]
    rest = np.arange(0, n, 3)
    span = len(sampled) + 1
    rest = rest[np.argsort(text[rest] * span + rank[rest + 1])]
    # A remaining suffix compares with a sampled one by one or two characters and the ranks behind them.
    before = np.empty(len(by_sample), np.int64)
    one = by_sample % 3 == 1
    short = lambda at: text[at] * span + rank[at + 1]
    long = lambda at: (text[at] * base + text[at + 1]) * span + rank[at + 2]
    before[one] = np.searchsorted(short(rest), short(by_sample[one]))
    before[~one] = np.searchsorted(long(rest), long(by_sample[~one]))
    merged = np.full(n, -1, np.int64)
    merged[np.arange(len(by_sample)) + before] = by_sample
    merged[merged < 0] = rest
    return merged


def smallest_owners(data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """For every string of ``width`` bytes in a set of texts, the smallest owner of a text that has it.

    ``data`` holds the texts one after another, each of ``lengths`` (at least ``width``) bytes and with an
    owner. The result has a number per string, in the order of their places. All suffixes are sorted, and
    neighbours that agree in ``width`` bytes belong together.
    """
    n_strings = lengths - width + 1
    if len(data) + len(lengths) >= MAX_TEXT:
        return _in_parts(data, lengths, owners, width)
    # A zero after each text keeps strings from running into the next one.
    text = np.insert(data.astype(np.int64) + 1, np.cumsum(lengths), 0) + 1
    starts = np.cumsum(lengths + 1) - lengths - 1
    text_of = np.repeat(np.arange(len(lengths)), n_strings)
    places = starts[text_of] + np.arange(len(text_of)) - (np.cumsum(n_strings) - n_strings)[text_of]
    string_at = np.full(len(text), -1, np.int64)
    string_at[places] = np.arange(len(places))
    sorted_strings = string_at[suffix_array(text)]
    sorted_strings = sorted_strings[sorted_strings >= 0]
    prefixes = np.lib.stride_tricks.sliding_window_view(np.insert(data, np.cumsum(lengths), 0), width)
    new = np.ones(len(sorted_strings), bool)
    for a in range(0, len(new) - 1, 1 << 17):
        some = prefixes[places[sorted_strings[a : a + (1 << 17) + 1]]]
        new[a + 1 : a + len(some)] = (some[1:] != some[:-1]).any(axis=1)
    smallest = np.minimum.reduceat(owners[text_of][sorted_strings], np.flatnonzero(new))
    found = np.empty(len(places), np.int64)
    found[sorted_strings] = smallest[np.cumsum(new) - 1]
    return found


def _in_parts(data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """The same for texts too long to sort at once.

    Strings are ordered by a checksum. Those that share one and are indeed equal are reduced to one with
    the smallest owner, and what is left is sorted part by part.
    """
    n_strings = lengths - width + 1
    text_of = np.repeat(np.arange(len(lengths)), n_strings)
    places = (np.cumsum(lengths) - lengths)[text_of] + np.arange(len(text_of)) - (np.cumsum(n_strings) - n_strings)[text_of]
    sums = np.zeros(len(data) - width + 1, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(0x100000001B3) + data[i : i + len(sums)]
    sums = sums[places]
    order = np.argsort(sums)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(sums[order]) != 0)))
    sizes = np.diff(np.append(starts, len(order)))
    group = np.repeat(np.arange(len(starts)), sizes)
    strings = np.lib.stride_tricks.sliding_window_view(data, width)
    mixed = np.zeros(len(starts), bool)
    for a in range(0, len(order), 1 << 17):
        some = slice(a, a + (1 << 17))
        differs = (strings[places[order[some]]] != strings[places[order[starts[group[some]]]]]).any(axis=1)
        mixed[group[some][differs]] = True
    smallest = np.minimum.reduceat(owners[text_of][order], starts)
    kept = mixed[group]
    kept[starts] = True
    owner = np.where(mixed[group], owners[text_of][order], smallest[group])[kept]
    kept_places, step = places[order[kept]], MAX_TEXT // (width + 1) - 1
    results = [
        smallest_owners(strings[part].ravel(), np.full(len(part), width), owner[a : a + step], width)
        for a in range(0, len(kept_places), step) if len(part := kept_places[a : a + step])
    ]
    found = np.empty(len(places), np.int64)
    found[order] = np.concatenate(results)[np.cumsum(kept) - 1]
    return found
