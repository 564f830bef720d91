"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key, with no false negatives.

Each key has one slot in each of three neighbouring segments. Its 8-bit
print is the exclusive-or of the three slots, so about one foreign key in
256 looks like a member. Layout after Graf and Lemire, "Binary Fuse Filters".
"""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> list[np.ndarray]:
    first = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    return [((first + np.uint64(k)) * np.uint64(segment) + ((h >> np.uint64(shift)) & inside)).astype(np.int64)
            for k, shift in enumerate((0, 13, 26))]


def _print_of(h: np.ndarray) -> np.ndarray:
    return ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """Filter over 64-bit keys; repeats do not matter."""
    keys = np.unique(keys.view(np.uint64))
    n = max(2, len(keys))
    segment = min(1 << 13, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    slots = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))) + segment
    segments = max(1, -(-slots // segment))
    seed = 0
    while True:
        seed += 1
        if seed % 20 == 0:
            segments += 1 + segments // 10
        h = _mix(keys, seed)
        places = np.stack(_slots(h, segment, segments))
        size = (segments + 2) * segment
        count = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)
        np.bitwise_xor.at(owner, places.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds, left = [], len(keys)
        single = np.flatnonzero(count == 1)
        while len(single):
            # Keys alone in one of their slots; each is taken out once, by the first such slot.
            key, at = np.unique(owner[single], return_index=True)
            rounds.append((key, single[at]))
            left -= len(key)
            gone = places[:, key].ravel()
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(owner, gone, np.tile(key, 3))
            touched = np.unique(gone)
            single = touched[count[touched] == 1]
        if not left:
            break
    table, prints = np.zeros(size, dtype=np.uint8), _print_of(h)
    for key, slot in reversed(rounds):
        a, b, c = places[:, key]
        table[slot] = prints[key] ^ table[a] ^ table[b] ^ table[c] ^ table[slot]
    return np.array([(seed, segment, segments)], dtype=HEADER).tobytes() + table.tobytes()


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be a member."""
    seed, segment, segments = np.frombuffer(filter_bytes, dtype=HEADER, count=1)[0].tolist()
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=HEADER.itemsize)
    h = _mix(keys.view(np.uint64), seed)
    a, b, c = _slots(h, segment, segments)
    return (table[a] ^ table[b] ^ table[c]) == _print_of(h)
