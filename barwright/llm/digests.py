"""SHA-256 digests of per-group id lists, for groups of any size."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.llm.memory import releasing

_BATCH_ROWS = 10_000


def compute_id_list_digests(
    members: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return the ``digest`` of the ascending, comma-joined ids for each binary ``group_col`` key.

    Ranges of a group's ids are sorted and serialized in parallel. Hashing is sequential, so the
    last step streams a group's chunks through a single task, keeping few in memory at a time.
    """

    @releasing
    def serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(0, pc.run_end_encode(batch[group_col]).run_ends)
            ids = pa.LargeListArray.from_arrays(
                offsets, batch[id_col].cast(pa.string())
            )
            yield batch.take(offsets[:-1]).append_column(
                "ids", pc.binary_join(ids, ",")
            )

    @releasing
    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        groups = groupby(chunks, itemgetter(group_col))
        digests = (
            {group_col: key, "digest": _hash_joined_chunks(group)}
            for key, group in groups
        )
        yield from map(pa.RecordBatch.from_pylist, batched(digests, _BATCH_ROWS))

    ordered = members.select(group_col, id_col).orderBy(group_col, id_col)
    return (
        ordered.mapInArrow(
            serialize_ids, f"{group_col} binary, {id_col} long, ids string"
        )
        .repartition(group_col)
        .sortWithinPartitions(group_col, id_col)
        .mapInArrow(hash_groups, f"{group_col} binary, digest string")
    )


def _hash_joined_chunks(chunks: Iterator[dict]) -> str:
    hasher = sha256(next(chunks)["ids"].encode())
    for chunk in chunks:
        hasher.update(f",{chunk['ids']}".encode())
    return hasher.hexdigest()
