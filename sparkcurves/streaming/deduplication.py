"""Deduplicate a stream, regardless of how often or how late rows are redelivered."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row for each ID. Seen IDs are held in state that persists across restarts.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate of a key to one
    task. Each Arrow batch is therefore deduplicated first, so bursts of duplicates are dropped
    before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
