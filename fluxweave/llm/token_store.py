"""On-disk token ID store, compressed per document so that any document takes a single read.

Short documents compress poorly on their own, so all documents share one Zstandard dictionary,
trained on a sample of their serialized token IDs. A store is a directory containing:

``manifest.json``
    Written last. Records the directory holding the other files, the token ID dtype, the
    end-of-document ID, and the SHA-256 of the dictionary and of the tokenizer.
``dictionary``
    The compression dictionary. Empty if the sample was too small to train one.
``frames/<shard>-<attempt>.bin``
    ``MAGIC`` and the dictionary's SHA-256, then one checksummed frame per document, ordered by
    document ID. Token IDs are little-endian uint16 if the vocabulary fits, otherwise uint32.
``index``, ``shards``
    Parquet tables with each frame's location in its shard and each shard's global token offset.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from fluxweave import schemas
from fluxweave.functions.draws import random_uniform
from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    PassthroughColumns,
    each,
    slice_by_total_size,
    text_or_empty,
    with_document_key,
)
from fluxweave.llm.tokens import encoder_for, cache_per_worker
from fluxweave.operators.ordering import running_total
from fluxweave.session import default_partition_count
from fluxweave.sources.filesystem import Folder
from fluxweave.workspace import materialize, short_lived_scratch

MAGIC = b"FWTOKEN1"

_MANIFEST_FILE = "manifest.json"
_LOCATION_COLUMNS = ("start", "n_tokens", "shard", "file", "offset", "n_bytes")

# A dictionary mainly helps at the start of a frame, so only document prefixes are sampled.
_SAMPLE_BYTES = 4096
_TOKENS_PER_BATCH = 1_000_000


class TokenStore:
    """Reader for ``write_token_store`` output. Raises on a dictionary checksum mismatch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.manifest = json.loads(Folder(spark, path).read_text(_MANIFEST_FILE))
        self._folder = Folder(spark, f"{path}/{self.manifest['folder']}")
        filesystem, base_path = fs.FileSystem.from_uri(self._folder.uri())
        with filesystem.open_input_stream(f"{base_path}/dictionary") as stream:
            self.dictionary: bytes = stream.read()
        if sha256(self.dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {path} is not the one that its manifest names"
            )

    def index(self) -> DataFrame:
        """Return each document's columns, except its text, and the location of its token IDs.

        ``start`` is the document's global token offset and ``n_tokens`` is its token count. Its
        frame occupies ``n_bytes`` starting at ``offset`` in the ``file`` of its ``shard``.
        """
        passthrough = PassthroughColumns(
            self._spark.read.parquet(f"{self._folder.path}/index"), *_LOCATION_COLUMNS
        )
        shards_df = self._spark.read.parquet(f"{self._folder.path}/shards")
        global_start = col("before") + col("start")
        return passthrough.result(
            passthrough.rows.join(shards_df, "shard"), start=global_start
        )

    def read(
        self, index_df: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Add ``ids`` to the given ``index`` rows (all by default), reading only their frames.

        The IDs are an array or, if ``packed``, a binary value of little-endian uint32 numbers.
        """
        passthrough = PassthroughColumns(
            self.index() if index_df is None else index_df, *_LOCATION_COLUMNS
        )
        partitioned_df = passthrough.rows.repartitionById(
            self.manifest["n_shards"], "shard"
        )
        uri = self._folder.uri()
        output_type = schemas.BYTES if packed else ArrayType(schemas.INT)
        decode = partial(
            _decode_frames, uri, self.dictionary, self.manifest["id_type"], packed
        )
        schema = schemas.extend_schema(partitioned_df.schema, ids=output_type)
        decoded_df = partitioned_df.sortWithinPartitions("offset").mapInArrow(
            decode, schema
        )
        return passthrough.result(decoded_df, "ids")


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 2**16,
    sample_rows: int = 4_000,
    shard_bytes: int = 2**28,
    level: int = 3,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token IDs in ``doc_id`` order.

    The store is published atomically, and ``path`` must not already contain one. The dictionary is
    trained on the prefixes of about ``sample_rows`` documents, which affects compressed sizes but
    not the token IDs. Other columns are preserved in the index.

    A null or empty text yields only ``end_id``, and a long text is still a single frame. Null
    document IDs sort last. Rows with duplicate document IDs are all stored, ordered by text hash.
    An empty DataFrame produces an empty store.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    root = Folder(spark, path)
    attempt_id = uuid.uuid4().hex
    if _MANIFEST_FILE in root.names():
        raise FileExistsError(f"{path} already holds a token store")
    passthrough = PassthroughColumns(docs_df.drop("ids"), "doc_id", "text")
    driver_encoder = encoder_for(definition)
    if not 0 <= end_id < driver_encoder.vocabulary_size:
        raise ValueError(f"the end id {end_id} is not an id of the tokenizer")
    get_encoder = cache_per_worker(spark, encoder_for, definition)
    end_token = driver_encoder.dtype.type(end_id)

    def tokenize(texts: pa.Array) -> Iterator[np.ndarray]:
        return (np.append(ids, end_token) for ids in get_encoder().encode(texts))

    @arrow_udf("binary")
    def encode_prefixes(texts: pa.Array) -> pa.Array:
        return pa.array(
            (ids.tobytes()[:_SAMPLE_BYTES] for ids in tokenize(texts)), pa.binary()
        )

    keyed_df = with_document_key(passthrough.rows)
    text = make_valid_utf8(text_or_empty()).cast("binary")
    dictionary = _train_dictionary(
        _sample_distinct_values(keyed_df, encode_prefixes(text), sample_rows),
        dictionary_bytes,
        level,
    )

    @arrow_udf("frame binary, n_tokens bigint")
    def encode_frames(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        frames = ((compressor.compress(ids), len(ids)) for ids in tokenize(texts))
        return pa.array(
            frames, pa.struct({"frame": pa.binary(), "n_tokens": pa.int64()})
        )

    folder = Folder(spark, f"{root.path}/{attempt_id}")
    filesystem, base_path = fs.FileSystem.from_uri(folder.uri())
    filesystem.create_dir(f"{base_path}/frames")
    with filesystem.open_output_stream(f"{base_path}/dictionary") as stream:
        stream.write(dictionary)

    with short_lived_scratch():
        frames_df = (
            keyed_df.withColumn("framed", encode_frames(text))
            .drop("text")
            .select("*", "framed.*")
        )
        index_df, n_shards = _write_sharded_frames(
            frames_df.drop("framed"), folder, dictionary, shard_bytes
        )
        passthrough.result(index_df, *_LOCATION_COLUMNS).write.parquet(
            f"{folder.path}/index"
        )
        _read_shard_offsets(spark, folder).write.parquet(f"{folder.path}/shards")
    manifest = {
        "folder": attempt_id,
        "n_shards": n_shards,
        "id_type": driver_encoder.dtype.str,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(definition.encode()).hexdigest(),
    }
    root.publish_text(_MANIFEST_FILE, json.dumps(manifest, indent=2))
    return TokenStore(spark, root.path)


def _sample_distinct_values(
    df: DataFrame, column: Column, sample_rows: int
) -> list[bytes]:
    """Collect distinct values from about ``sample_rows`` rows, independent of partitioning."""
    sample_df = df.where(
        random_uniform(0, "dictionary", *DOCUMENT_KEY) * df.count() < sample_rows
    )
    return sorted(each(sample_df.select(column).distinct().toArrow().column(0)))


def _train_dictionary(samples: list[bytes], dictionary_bytes: int, level: int) -> bytes:
    """Train a dictionary, or return empty bytes if the samples are not several times its size."""
    if sum(map(len, samples)) < 4 * max(dictionary_bytes, 2 * _SAMPLE_BYTES):
        return b""
    return zstandard.train_dictionary(dictionary_bytes, samples, level=level).as_bytes()


def _write_sharded_frames(
    frames_df: DataFrame, folder: Folder, dictionary: bytes, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return an index DataFrame that writes the shard files when evaluated, and the shard count.

    Only compressed frames are sorted. They are materialized first to avoid encoding texts twice.
    """
    # The serial is a tiebreaker that lets range partitioning split a large group of duplicates.
    extra_columns = {
        "n_bytes": length("frame").cast("bigint"),
        "serial": monotonically_increasing_id(),
    }
    frames_df = materialize(frames_df.withColumns(extra_columns), "frames")
    sort_keys = [*DOCUMENT_KEY, "serial"]
    (total_bytes,) = frames_df.agg(F.sum("n_bytes")).first()
    n_shards = max(
        default_partition_count(frames_df.sparkSession),
        math.ceil((total_bytes or 0) / shard_bytes),
    )
    sorted_df = frames_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df = sorted_df.drop(*sort_keys).withColumn("shard", spark_partition_id())
    location_fields = {
        "file": schemas.TEXT,
        "offset": schemas.LONG,
        "start": schemas.LONG,
    }
    schema = schemas.extend_schema(sorted_df.drop("frame").schema, **location_fields)
    return (
        sorted_df.mapInArrow(partial(_write_shard, folder.uri(), dictionary), schema),
        n_shards,
    )


def _read_shard_offsets(spark: SparkSession, folder: Folder) -> DataFrame:
    index_df = spark.read.parquet(f"{folder.path}/index")
    shards_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shards_df = running_total(shards_df, ["shard"], col("n_tokens"), "end")
    return shards_df.select("shard", (col("end") - col("n_tokens")).alias("before"))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _write_shard(
    uri: str, dictionary: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's frames and yield their index entries, with a shard-relative ``start``.

    Each task attempt writes its own file, and the index references the successful attempt's file.
    """
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    file_name = (
        f"frames/{first_batch['shard'][0].as_py():06}-{uuid.uuid4().hex[:12]}.bin"
    )
    with filesystem.open_output_stream(f"{base_path}/{file_name}") as stream:
        byte_offset, token_offset = stream.write(_build_header(dictionary)), 0
        for batch in chain([first_batch], batches):
            frame_sizes, token_counts = (
                batch["n_bytes"].to_numpy(),
                batch["n_tokens"].to_numpy(),
            )
            entries = batch.drop_columns("frame").append_column(
                "file", pa.repeat(file_name, len(batch))
            )
            entries = entries.append_column(
                "offset", pa.array(byte_offset + frame_sizes.cumsum() - frame_sizes)
            )
            yield entries.append_column(
                "start", pa.array(token_offset + token_counts.cumsum() - token_counts)
            )
            byte_offset += stream.write(b"".join(each(batch["frame"])))
            token_offset += token_counts.sum()


def _decode_frames(
    uri: str,
    dictionary: bytes,
    id_type: str,
    packed: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add decoded ``ids`` to index entries, yielding batches with a bounded token count."""
    filesystem, base_path = fs.FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)

    def read_frames(entries: pa.RecordBatch) -> Iterator[pa.Buffer]:
        file_runs = pc.run_end_encode(entries["file"])
        run_ends = file_runs.run_ends.to_pylist()
        for file_name, start, end in zip(
            each(file_runs.values), [0, *run_ends], run_ends
        ):
            with filesystem.open_input_file(f"{base_path}/{file_name}") as file:
                if file.read(len(header)) != header:
                    raise ValueError(
                        f"{file_name} was not written with this store's dictionary"
                    )
                yield from _read_file_frames(file, entries[start:end])

    for batch in batches:
        for chunk in slice_by_total_size(
            batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            payloads = map(decompressor.decompress, read_frames(batch[chunk]))
            id_arrays = [np.frombuffer(payload, id_type) for payload in payloads]
            if packed:
                ids = pa.array(
                    (doc_tokens.astype("<u4").tobytes() for doc_tokens in id_arrays),
                    pa.binary(),
                )
            else:
                ids = pa.array(
                    (doc_tokens.astype(np.int32) for doc_tokens in id_arrays),
                    pa.list_(pa.int32()),
                )
            yield batch[chunk].append_column("ids", ids)


def _read_file_frames(
    file: pa.NativeFile, entries: pa.RecordBatch
) -> Iterator[pa.Buffer]:
    """Yield the frames for one file's index entries, coalescing contiguous frames into one read."""
    starts = entries["offset"].to_numpy()
    ends = starts + entries["n_bytes"].to_numpy()
    split_indices = np.flatnonzero(starts[1:] != ends[:-1]) + 1
    for run_starts, run_ends in zip(
        np.split(starts, split_indices), np.split(ends, split_indices)
    ):
        data = pa.py_buffer(file.read_at(run_ends[-1] - run_starts[0], run_starts[0]))
        yield from (
            data[start:end]
            for start, end in zip(run_starts - run_starts[0], run_ends - run_starts[0])
        )
