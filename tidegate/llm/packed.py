"""Shuffle large numbers of small records by packing them into one row per bucket and batch.

A corpus has about as many hashes as words. Storing each as a Spark row would take several times its
size, so tasks exchange them as NumPy arrays. The bucket count scales with the record count, which
bounds the memory used by each call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_RECORDS = 1 << 19
BUCKET_RECORDS = 1 << 18

Producer = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
Partitioner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
Consumer = Callable[[int, bytes], dict]


def shuffle_records(
    df: DataFrame,
    producer: Producer,
    partitioner: Partitioner,
    consumer: Consumer,
    schema: str,
) -> DataFrame:
    """Convert rows to records, partition them into buckets, and convert each bucket to rows.

    ``partitioner`` returns both bucket ids and the records to send, so it can pre-aggregate.
    ``consumer`` receives a bucket id and its serialized records, and returns a dict of columns.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_records(
            array for batch in batches for array in producer(batch)
        ):
            buckets, records = partitioner(chunk)
            order = np.argsort(buckets)
            bucket_ids, bucket_starts = np.unique(
                buckets[order].astype(np.int64), return_index=True
            )
            payloads = [
                part.tobytes()
                for part in np.split(records.take(order), bucket_starts[1:])
            ]
            yield pa.record_batch({"bucket": bucket_ids, "records": payloads})

    def unpack(table: pa.Table) -> pa.Table:
        return pa.table(
            consumer(table["bucket"][0].as_py(), b"".join(table["records"].to_pylist()))
        )

    packed_df = df.mapInArrow(pack, "bucket long, records binary")
    return packed_df.groupBy("bucket").applyInArrow(unpack, schema)


def rebatch_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup records into non-empty arrays of about ``BATCH_RECORDS`` each."""
    buffer, count = [], 0
    for array in filter(len, arrays):
        buffer.append(array)
        count += len(array)
        if count >= BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def find_duplicate_records(
    df: DataFrame,
    producer: Producer,
    record_dtype: np.dtype,
    key: list[str],
    estimated_count: int,
    with_first: bool = False,
) -> DataFrame:
    """Return records with a duplicate ``key``, omitting the smallest per key unless ``with_first``.

    ``record_dtype`` has signed integer fields, with the key fields first, starting with a hash.
    Records that are equal in all fields count as one, but may be returned more than once.
    ``estimated_count`` is the approximate total number of records. ``df`` must yield rows in the
    same order when a task is retried, as a materialized table does.

    Each batch sends only its smallest record per key to that key's bucket. The rest are known
    duplicates and are salted across separate buckets, so a hot key does not cause skew.
    """
    bucket_count = estimated_count // BUCKET_RECORDS + 1

    def assign_buckets(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_records, duplicates = _split_first_and_duplicates(
            records, key, with_first
        )
        salts = sum(duplicates[name].astype(np.int64) for name in record_dtype.names)
        buckets = [first_records[key[0]] % bucket_count, -1 - salts % bucket_count]
        return np.concatenate(buckets), np.concatenate([first_records, duplicates])

    def extract_duplicates(bucket: int, payload: bytes) -> dict:
        records = np.frombuffer(payload, record_dtype)
        duplicates = (
            records
            if bucket < 0
            else _split_first_and_duplicates(records, key, with_first)[1]
        )
        return {name: duplicates[name] for name in record_dtype.names}

    spark_types = {4: "int", 8: "long"}
    schema = ", ".join(
        f"`{name}` {spark_types[record_dtype[name].itemsize]}"
        for name in record_dtype.names
    )
    return shuffle_records(df, producer, assign_buckets, extract_duplicates, schema)


def _split_first_and_duplicates(
    records: np.ndarray, key: list[str], with_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    # Most hashes are unique. Only repeated hashes need the expensive sort on all fields.
    records = records.take(np.argsort(np.ascontiguousarray(records[key[0]])))
    is_new_hash = _differs_from_previous(records, key[:1])
    is_unique = is_new_hash & np.roll(is_new_hash, -1)
    candidates = records.compress(~is_unique)
    candidates = candidates.take(
        np.lexsort([candidates[name] for name in reversed(candidates.dtype.names)])
    )
    candidates = candidates.compress(
        _differs_from_previous(candidates, candidates.dtype.names)
    )
    is_first = _differs_from_previous(candidates, key)
    is_duplicate = ~(is_first & np.roll(is_first, -1)) if with_first else ~is_first
    first_records = np.concatenate(
        [records.compress(is_unique), candidates.compress(is_first)]
    )
    return first_records, candidates.compress(is_duplicate)


def _differs_from_previous(records: np.ndarray, fields: Iterable[str]) -> np.ndarray:
    differs = np.arange(len(records)) == 0
    for name in fields:
        differs[1:] |= records[name][1:] != records[name][:-1]
    return differs
