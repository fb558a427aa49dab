"""Bloom filters of hashes that occur once and of those that occur again.

Both have a fixed size, whatever the input. Tasks fill filters with the hashes
of their own rows, and equal parts of these filters are merged: a hash that two
of them hold has been seen twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidystats.llm.texts import map_slices

_PART_BITS = 1 << 16  # filters are merged and sent in parts of so many bits


def _cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two cells of each 64-bit hash in a filter of ``bits`` bits."""
    again = (hashes >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    return np.stack([hashes % np.uint64(bits), again % np.uint64(bits)], axis=1).astype(np.int64)


def _fill(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    cells, counts = np.unique(_cells(hashes, bits), return_counts=True)
    parts, starts = np.unique(cells // _PART_BITS, return_index=True)
    places = np.split((cells % _PART_BITS).astype("<u2"), starts[1:])[:len(parts)]
    again = np.split(counts > 1, starts[1:])[:len(parts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts, pa.int64()), pa.array([p.tobytes() for p in places], pa.binary()),
         pa.array([p[twice].tobytes() for p, twice in zip(places, again, strict=True)], pa.binary())],
        ["part", "once", "twice"])


def _merge(batches):
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, first, second in zip(*(batch[i].to_pylist() for i in range(3)), strict=True):
            seen = once.setdefault(part, np.zeros(_PART_BITS, bool))
            again = twice.setdefault(part, np.zeros(_PART_BITS, bool))
            places = np.frombuffer(first, "<u2")
            again[places[seen[places]]] = True
            again[np.frombuffer(second, "<u2")] = True
            seen[places] = True
    found = [(part, np.packbits(again).tobytes()) for part, again in twice.items() if again.any()]
    yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in found], pa.int64()),
                                      pa.array([held for _, held in found], pa.binary())], ["part", "bits"])


def twice_seen(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """The filter of hashes that occur at least twice, eight bits in a byte.

    ``hashes_of`` gives the 64-bit hashes of a batch of rows. ``bits`` is a power
    of two of at least 65,536. The driver receives one filter, ``bits / 8`` bytes
    at most.
    """
    filled = map_slices(rows, lambda part: _fill(hashes_of(part), bits), "part long, once binary, twice binary")
    merged = filled.repartition("part").mapInArrow(_merge, "part long, bits binary")
    whole = np.zeros((bits // _PART_BITS, _PART_BITS // 8), np.uint8)
    for row in merged.collect():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def suspects(seen_twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold. It holds every one that it was given twice."""
    cells = _cells(hashes, len(seen_twice) * 8)
    return ((seen_twice[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=1)
