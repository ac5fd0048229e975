"""Pack many small records into a few rows to reduce shuffle overhead.

A packet is a row with a destination `address` and list columns, including `key`, which has one
value per record. Using one row per record would cost several times as much as the record itself,
in both shuffle bytes and time.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import from_lists, slices_by_size, run_offsets, to_list_array

Records = dict[str, np.ndarray]

RECORDS_PER_BATCH = 2**19


def take_records(records: Records, indices: np.ndarray) -> Records:
    """Return the records at the given indices."""
    return {
        # `take` is faster than indexing, but would first copy a non-contiguous view in full.
        name: (
            values.take(indices, axis=0)
            if values.flags.c_contiguous
            else values[indices]
        )
        for name, values in records.items()
    }


def as_lists(records: Records, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Convert records to Arrow list columns, using `offsets` as the row boundaries."""
    return {name: to_list_array(values, offsets) for name, values in records.items()}


def to_packets(
    records: Records, addresses: np.ndarray, pack: Callable = as_lists
) -> pa.RecordBatch:
    """Group records into one packet per address, preserving their order within each packet."""
    downcast_addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    order = np.argsort(downcast_addresses, kind="stable")
    offsets = run_offsets(downcast_addresses[order])
    list_columns = pack(take_records(records, order), offsets)
    return pa.record_batch(
        {
            "address": downcast_addresses[order[offsets[:-1]]].astype(np.int64),
            **list_columns,
        }
    )


def read_packets(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Unpack packets and yield their records in chunks of bounded size."""
    for batch in batches:
        list_columns = [
            name for name in batch.column_names if pa.types.is_list(batch[name].type)
        ]
        for chunk in slices_by_size(
            pc.list_value_length(batch["key"]).to_numpy(), RECORDS_PER_BATCH
        ):
            yield {name: from_lists(batch[name][chunk])[0] for name in list_columns}


def sum_records_by_key(
    chunks: Iterable[Records], limit: float = math.inf
) -> Iterator[Records]:
    """Sum records by key, in key order, flushing partial sums when a merge exceeds `limit` keys.

    Memory usage depends on the number of distinct keys, not on how often they occur.
    """
    buffer, pending_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        pending_count += len(chunk["key"])
        if pending_count >= RECORDS_PER_BATCH:
            buffer = [_merge_records(buffer)]
            pending_count = 0
            if len(buffer[0]["key"]) > limit:
                yield buffer.pop()
    if buffer:
        yield _merge_records(buffer)


def sum_adjacent_by_key(records: Records) -> Records:
    """Sum consecutive records with the same key, keeping the first `words` value if present."""
    starts = run_offsets(records["key"])[:-1]
    return {
        name: (
            values[starts]
            if name in ("key", "words")
            else np.add.reduceat(values, starts)
        )
        for name, values in records.items()
    }


def _merge_records(chunks: list[Records]) -> Records:
    records = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    return sum_adjacent_by_key(take_records(records, np.argsort(records["key"])))
