"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

The low bits of a hash select a shard, which is one Arrow file. Within a shard, the high bits index a directory of
sorted key ranges, and only the bits that follow are stored. Count rows are dictionary-encoded because most are
duplicates. An entry takes under six bytes, and a worker reads only the pages that its lookups touch.

Memory mapping requires a mounted file system. On an object store or HDFS, a worker fetches whole shards and caches up
to `FETCHED_BYTES` in memory. Larger tables give the same results, but shards are repeatedly evicted and refetched.
"""

import functools
import random
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from rateio import storage
from rateio.llm.arrays import combine, lengths_to_offsets, find_run_starts

FETCHED_BYTES = 512 << 20

_fetched: dict[str, tuple[np.ndarray, ...]] = {}


def group_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, the non-empty shard ids, and their offsets in that order."""
    shards = (keys % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    shards = shards[order]
    starts = find_run_starts(shards)
    return order, shards[starts].astype(np.int32), np.append(starts, len(keys))


def write_shard(
    folder: str,
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
    key_type: type = np.uint32,
) -> None:
    """Write distinct ascending `keys`, each with a row of `counts`. The write is idempotent across task retries.

    The lookup false positive rate is about 1 in 300 million with 32-bit keys, and zero with 64-bit keys.
    """
    prefix_bits = max(len(keys).bit_length() - 4, 1)
    buckets, remainders = _split_keys(keys, prefix_bits, key_type)
    codes, unique_hashes = pd.factorize(
        functools.reduce(combine, counts.T.astype(np.uint64))
    )
    rows = np.empty((len(unique_hashes), counts.shape[1]), np.int64)
    rows[codes] = counts
    arrays = {
        "directory": lengths_to_offsets(
            np.bincount(buckets, minlength=1 << prefix_bits)
        ).astype(np.uint32),
        "keys": remainders,
        "codes": codes.astype(np.min_scalar_type(len(rows))),
        "rows": rows.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with storage.create_file(folder, f"{shard}.arrow") as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


@dataclass(frozen=True)
class HashArrays:
    """A sharded lookup table with `width` counts per hash. Shards listed in `empty` have no file."""

    folder: str
    n_shards: int
    width: int
    empty: frozenset[int]

    @classmethod
    def open(cls, folder: str, n_shards: int, width: int = 1) -> "HashArrays":
        """Open the table in `folder`, which must not be modified afterwards."""
        file_names = {item.base_name for item in storage.list_folder(folder)}
        return cls(
            folder,
            n_shards,
            width,
            frozenset(n for n in range(n_shards) if f"{n}.arrow" not in file_names),
        )

    def look_up(
        self, keys: np.ndarray, shard_keys: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a row of counts per hash, or zeros if missing. Pass `shard_keys` if sharded by a different hash."""
        order, shards, offsets = group_by_shard(
            keys if shard_keys is None else shard_keys, self.n_shards
        )
        counts = np.zeros((len(keys), self.width), np.int64)
        for shard, (start, end) in zip(shards.tolist(), pairwise(offsets.tolist())):
            if shard not in self.empty:
                directory, stored_keys, codes, rows = _load_shard(
                    f"{self.folder}/{shard}.arrow"
                )
                key_idx = order[start:end]
                match_idx, positions = _binary_search(
                    directory, stored_keys, keys[key_idx]
                )
                counts[key_idx[match_idx]] = rows.reshape(-1, self.width).take(
                    codes.take(positions), axis=0
                )
        return counts

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct count rows of a non-empty shard and the number of hashes with each row."""
        _, _, codes, rows = _load_shard(f"{self.folder}/{shard}.arrow")
        return rows.reshape(-1, self.width), np.bincount(codes)


def _split_keys(
    keys: np.ndarray, prefix_bits: int, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    remainders = (
        keys << np.uint64(prefix_bits) >> np.uint64(64 - np.iinfo(key_type).bits)
    )
    return (keys >> np.uint64(64 - prefix_bits)).view(np.int64), remainders.astype(
        key_type
    )


def _binary_search(
    directory: np.ndarray, stored_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search, and return the indices of matched `keys` and their positions in `stored_keys`."""
    buckets, targets = _split_keys(
        keys, (len(directory) - 1).bit_length() - 1, stored_keys.dtype
    )
    positions = directory.take(buckets).astype(np.int64)
    ends = directory.take(buckets + 1).astype(np.int64)
    last_positions = ends - 1
    for power in reversed(
        range(int((last_positions - positions).max(initial=0)).bit_length())
    ):
        probe = np.minimum(positions + (1 << power), last_positions)
        positions = np.maximum(positions, probe * (stored_keys.take(probe) <= targets))
    match_idx = np.flatnonzero(
        (positions < ends) & (stored_keys.take(positions, mode="clip") == targets)
    )
    return match_idx, positions[match_idx]


def _load_shard(uri: str) -> tuple[np.ndarray, ...]:
    file_system, path = storage.locate(uri)
    return (
        _memory_map_shard(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else _fetched.get(uri) or _fetch_shard(uri)
    )


@functools.lru_cache(maxsize=1 << 14)
def _memory_map_shard(path: str) -> tuple[np.ndarray, ...]:
    with pa.memory_map(path) as file:
        return _deserialize_arrays(file.read_buffer())


def _fetch_shard(uri: str) -> tuple[np.ndarray, ...]:
    with storage.open_file(uri) as file:
        _fetched[uri] = arrays = _deserialize_arrays(file.read_buffer())
    # Evict at random: lookups cycle through the shards, so evicting the oldest would always drop the one needed next.
    while (
        sum(array.nbytes for shard in _fetched.values() for array in shard)
        > FETCHED_BYTES
    ):
        del _fetched[random.choice(list(_fetched))]
    return arrays


def _deserialize_arrays(buffer: pa.Buffer) -> tuple[np.ndarray, ...]:
    return tuple(
        column.values.to_numpy()
        for column in pa.ipc.open_file(buffer).get_batch(0).columns
    )
