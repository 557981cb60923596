"""Shuffle large numbers of small NumPy records as compressed blocks instead of individual rows.

Records are keyed by their `group` field. With many groups, a task would have only a record or two
per group, so the shuffle runs in several rounds (hops), each partitioning on more bits of the key.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.arrays import run_offsets
from postpulse.llm.tasks import Columns, map_groups

RECORD_BLOCK_SCHEMA = "address bigint, count int, content binary"

_BUFFER_RECORDS = 1 << 19


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles records of `dtype` by their `group` field, which must be less than `groups`."""

    dtype: np.dtype
    groups: int
    bits_per_hop: int = 10

    def send(self, records: Iterable[np.ndarray]) -> Iterator[Columns]:
        """Serialise record arrays into batches with `RECORD_BLOCK_SCHEMA`. Call inside a task."""
        return self._pack(self._shifts()[0], records)

    def receive(
        self,
        blocks_df: DataFrame,
        func: Callable[[Iterator[np.ndarray]], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and pass the records to `func`, one complete group at a time."""
        for shift in self._shifts()[1:]:
            blocks_df = self._hop(
                blocks_df, partial(self._pack, shift), RECORD_BLOCK_SCHEMA, whole=False
            )
        return self._hop(blocks_df, func, schema, whole=True)

    def _shifts(self) -> range:
        return range(0, max(self.groups - 1, 1).bit_length(), self.bits_per_hop)[::-1]

    def _hop(
        self, blocks_df: DataFrame, func: Callable, schema: str, whole: bool
    ) -> DataFrame:
        def unpack_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
            return func(self._unpack(batches))

        return map_groups(
            blocks_df, "address", unpack_and_apply, schema, whole=whole, numbered=True
        )

    def _pack(self, shift: int, arrays: Iterable[np.ndarray]) -> Iterator[Columns]:
        codec = pa.Codec("zstd", 1)
        for records in _buffer_arrays(arrays):
            shuffle_keys = records["group"] >> shift
            downcast_keys = shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max()))
            order = np.argsort(downcast_keys, kind="stable")
            record_bytes = (
                records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
            )
            bounds = run_offsets(downcast_keys[order])
            # Transpose the records into byte planes, most of which compress extremely well.
            planes = (
                block.T.tobytes() for block in np.split(record_bytes, bounds[1:-1])
            )
            payloads = [codec.compress(plane, asbytes=True) for plane in planes]
            yield shuffle_keys[order[bounds[:-1]]], np.diff(bounds), payloads

    def _unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        codec = pa.Codec("zstd")
        itemsize = self.dtype.itemsize
        for batch in batches:
            planes = [
                np.frombuffer(
                    codec.decompress(payload, count * itemsize), np.uint8
                ).reshape(itemsize, -1)
                for count, payload in zip(
                    batch["count"].to_pylist(), batch["content"].to_pylist()
                )
            ]
            bounds = run_offsets(np.asarray(batch["address"]))
            for group_slice in map(slice, bounds, bounds[1:]):
                yield np.hstack(planes[group_slice]).T.flatten().view(self.dtype)


def _buffer_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records)
        if (count := count + len(records)) >= _BUFFER_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
