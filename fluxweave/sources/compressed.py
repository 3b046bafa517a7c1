"""Read lines from compressed text files and detect corruption in a single streaming pass.

Spark's text reader can skip corrupt data but does not report its location. Here, a task
decompresses a file in chunks, emits the complete lines, and marks where decompression failed.
"""

import bz2
import gzip
import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 2**20


def _decompress_gzip(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(partial(gzip.open(stream).read1, _CHUNK_BYTES), b"")


def _decompress_bzip2(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(partial(bz2.open(stream).read1, _CHUNK_BYTES), b"")


def _decompress_zstd(stream: pa.NativeFile) -> Iterator[bytes]:
    return iter(
        partial(pa.CompressedInputStream(stream, "zstd").read, _CHUNK_BYTES // 16), b""
    )


def _decompress_deflate(stream: pa.NativeFile) -> Iterator[bytes]:
    pending = stream.read(_CHUNK_BYTES)
    while pending:
        decompressor = zlib.decompressobj()
        while not decompressor.eof:
            chunk = decompressor.decompress(pending, _CHUNK_BYTES)
            if not (chunk or pending or decompressor.eof):
                raise EOFError("the compressed data end early")
            yield chunk
            pending = (
                decompressor.unused_data
                or decompressor.unconsumed_tail
                or stream.read(_CHUNK_BYTES)
            )


# Maps each file extension to a function that yields decompressed chunks.
DECOMPRESSORS = {
    "gz": _decompress_gzip,
    "gzip": _decompress_gzip,
    "bz2": _decompress_bzip2,
    "deflate": _decompress_deflate,
    "zst": _decompress_zstd,
    "zstd": _decompress_zstd,
}

# These formats have no end-of-stream marker, so truncation cannot be detected.
UNVERIFIABLE_CODECS = ("lz4", "snappy")


def can_stream(uri: str) -> bool:
    """Return whether tasks can open the files under ``uri`` directly with PyArrow."""
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def stream_lines(files_df: DataFrame) -> DataFrame:
    """Expand each row into one row per ``line`` of its ``file_name`` URI, with a 0-based ``serial``.

    Lines are bytes. A corrupt file yields a null line after its last complete line. File system
    errors are not treated as corruption and fail the task.
    """

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            line_offset = 0
            for lines in iter_line_batches(file_row["file_name"][0].as_py()):
                output_batch = file_row.take(np.zeros(len(lines), np.int64))
                output_batch = output_batch.append_column(
                    "serial", pa.array(line_offset + np.arange(len(lines)))
                )
                yield output_batch.append_column("line", pa.array(lines, pa.binary()))
                line_offset += len(lines)

    return files_df.mapInArrow(
        read_lines, f"{files_df.schema.toDDL()}, serial bigint, line binary"
    )


def iter_line_batches(uri: str) -> Iterator[list[bytes | None]]:
    """Yield a file's lines in batches. Memory use is bounded by one chunk plus the longest line."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    decompress = DECOMPRESSORS[path.rpartition(".")[2].lower()]
    line_buffer = []
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        try:
            for chunk in decompress(stream):
                *lines, remainder = chunk.split(b"\n")
                if lines:
                    lines[0], line_buffer = b"".join([*line_buffer, lines[0]]), []
                    yield lines
                line_buffer.append(remainder)
        except (EOFError, OSError, zlib.error) as error:
            if getattr(error, "errno", None):
                raise
            yield [None]
        else:
            if any(line_buffer):
                yield [b"".join(line_buffer)]
