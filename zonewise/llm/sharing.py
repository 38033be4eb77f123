"""Find hashed items that occur more than once in a large corpus.

Most shingles and passages are unique and cannot be part of a match. This prefilter shuffles only
a few bytes per item, so the exact searches only need to process the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonewise.llm.corpus import Corpus, compute_num_groups, split_batches

_ITEMS_PER_BUCKET = 1_000_000
_BATCH_BYTES = 2**22


def find_duplicate_items(
    corpus: Corpus,
    extract_items: Callable[[bytes], Sequence[np.ndarray]],
    bytes_per_item: float,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id, key, *fields`` for every item whose hash occurs more than once in the corpus.

    ``extract_items`` returns a text's 64-bit hashes, followed by one integer array per entry in ``fields``.
    ``bytes_per_item`` estimates the text size per item and is used to size the buckets. ``key`` is a
    truncated hash, so about one in 4,000 unique items is a false positive; there are no false negatives.
    """
    num_buckets = compute_num_groups(
        corpus.rows.sparkSession, corpus.text_bytes / bytes_per_item, _ITEMS_PER_BUCKET
    )
    record_dtype = np.dtype(
        [("doc_id", "i8"), ("key", "u4"), *((field, "i4") for field in fields)]
    )

    def bucket_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            items_per_doc = [extract_items(text) for text in batch["text"].to_pylist()]
            hashes, *field_values = map(np.concatenate, zip(*items_per_doc))
            hashes = hashes.view(np.uint64)
            doc_ids = batch["doc_id"].to_numpy()
            item_doc_ids = np.repeat(
                doc_ids, [len(columns[0]) for columns in items_per_doc]
            )
            records = np.rec.fromarrays(
                [item_doc_ids, hashes // num_buckets, *field_values], dtype=record_dtype
            )
            bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
            # Two occurrences are enough to detect a duplicate. Mark any further ones as "settled" and
            # salt their group per batch, so that a hot key does not skew its bucket.
            is_excess = pd.Series(hashes).duplicated().to_numpy(copy=True)
            is_excess[is_excess] = pd.Series(hashes[is_excess]).duplicated()
            salt = int(pd.util.hash_array(doc_ids[:1])[0] % num_buckets)
            for is_known_duplicate, shift in ((False, 0), (True, salt)):
                buckets, blocks = _serialize_buckets(
                    records, bucket_ids, np.flatnonzero(is_excess == is_known_duplicate)
                )
                columns = [
                    (buckets + shift) % num_buckets,
                    buckets,
                    np.full(len(buckets), is_known_duplicate),
                    blocks,
                ]
                yield pa.record_batch(
                    columns, names=["group", "bucket", "settled", "records"]
                )

    def select_duplicates(blocks: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(blocks["records"].to_pylist()), record_dtype)
        record_counts = (
            pc.binary_length(blocks["records"]).to_numpy() // record_dtype.itemsize
        )
        keys = (
            np.repeat(blocks["bucket"].to_numpy(), record_counts) << 32 | records["key"]
        )
        is_duplicate = np.repeat(blocks["settled"].to_numpy(), record_counts)
        is_duplicate[~is_duplicate] = pd.Series(keys[~is_duplicate]).duplicated(
            keep=False
        )
        return pa.table(
            {
                name: (keys if name == "key" else records[name])[is_duplicate]
                for name in record_dtype.names
            }
        )

    # Sort so that batches are deterministic across task retries.
    bucketed_df = corpus.texts.sortWithinPartitions("doc_id").mapInArrow(
        bucket_items, "group long, bucket long, settled boolean, records binary"
    )
    schema = ", ".join(
        ["doc_id long", "key long", *(f"{field} int" for field in fields)]
    )
    return bucketed_df.groupBy("group").applyInArrow(select_duplicates, schema)


def _serialize_buckets(
    records: np.ndarray, bucket_ids: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group the records at ``indices`` by bucket and return the bucket ids and one binary value per bucket."""
    indices = indices[np.argsort(bucket_ids[indices], kind="stable")]
    buckets, counts = np.unique(bucket_ids[indices], return_counts=True)
    offsets = (np.append(0, np.cumsum(counts)) * records.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.take(indices).tobytes()),
    ]
    return buckets.astype(np.int64), pa.Array.from_buffers(
        pa.binary(), len(buckets), buffers
    )
