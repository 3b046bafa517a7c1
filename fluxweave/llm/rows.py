"""Row conventions shared by the operators: document keys, word splitting, passthrough columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

# Words are delimited by these characters, the same ones that ``bytes.split`` splits on.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents are identified and sorted by id, then by a hash of the text.
DOCUMENT_KEY = ("doc", "variant")

_MAX_ID = 2**63 - 1


class PassthroughColumns:
    """Renames all but a table's ``required`` columns to temporary aliases.

    Operators can work on ``rows`` without name collisions; ``result`` restores the original names.
    """

    def __init__(self, table: DataFrame, *required: str) -> None:
        if missing := [name for name in required if name not in table.columns]:
            raise ValueError(
                f"the table lacks the columns {missing}; it has {table.columns}"
            )
        self._names = {
            name if name in required else f"_carried{index}": name
            for index, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._names)

    def result(self, df: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
        """Select the original columns still in ``df``, then the ``kept`` and ``computed`` ones."""
        added_cols = {name: col(name) for name in kept} | computed
        original_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if alias in df.columns and name.lower() not in added_cols
        ]
        return df.select(
            *original_cols, *(column.alias(name) for name, column in added_cols.items())
        )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Cast ``text_or_empty`` to binary, so that even invalid UTF-8 can be passed to Python."""
    return text_or_empty(name).cast("binary")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the ``DOCUMENT_KEY`` columns, which are never null. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return docs.withColumns({"doc": doc_id, "variant": xxhash64(text_or_empty())})


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a binary array into slices of about ``target_bytes`` bytes, keeping values intact."""
    return slice_by_total_size(pc.binary_length(values).to_numpy(), target_bytes)


def slice_by_total_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split ``sizes`` into contiguous slices that each sum to about ``target_size``."""
    ends = sizes.cumsum(dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return (
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    )


def each(values: pa.Array) -> Iterator:
    """Lazily convert the elements of an Arrow array to Python values."""
    return (value.as_py() for value in values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
