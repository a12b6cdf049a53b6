"""Point lookups in large sorted Parquet files.

Spark's reader prunes row groups only for a few keys that are known in advance, so a join with a batch's keys
requires a full scan. Here each task opens the files containing the lookup keys and reads only the row groups whose
range covers one. Keys are processed in order, one batch at a time, so memory use doesn't grow with the key count.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.workspace import repartition_for_fanout

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_rows(
    keys_df: DataFrame, key_columns: list[str], schema: StructType
) -> DataFrame:
    """Fetch the rows matching the distinct keys in ``keys_df``.

    Each key's ``file`` column holds the URI of its Parquet file, which is sorted by ``key_columns``.
    """
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def open_dataset(uri: str) -> ds.Dataset:
            file_system, path = resolve_file_system(uri)
            return ds.dataset(path, arrow_schema, "parquet", file_system)

        for batch in batches:
            for uri in batch["file"].unique():
                keys = pa.table(
                    batch.select(key_columns).filter(pc.equal(batch["file"], uri))
                )
                leading_key_filter = ds.field(key_columns[0]).isin(
                    keys[key_columns[0]].unique()
                )
                rows = open_dataset(uri.as_py()).to_table(
                    filter=leading_key_filter, use_threads=False
                )
                rows = (
                    rows.join(
                        keys, key_columns, join_type="left semi", use_threads=False
                    )
                    if key_columns[1:]
                    else rows
                )
                yield from rows.combine_chunks().to_batches()

    return (
        repartition_for_fanout(keys_df.select("file", *key_columns), "file")
        .sortWithinPartitions("file", *key_columns)
        .mapInArrow(fetch_partition, schema)
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
