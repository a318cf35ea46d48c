"""Write files with names derived from the data, which Spark's built-in writers do not support."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.functions.names import stored_name
from spokeflow.session import preferring, stored
from spokeflow.sources.listing import qualify_path
from spokeflow.sources.stores import Store

_MAX_NAME_BYTES = 255
_OUTCOMES_PER_BATCH = 1_000
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}
_OUTCOME_SCHEMA = pa.schema(
    {"folder": pa.string(), "file_name": pa.string(), "outcome": pa.string()}
)


def write_named_files(chunks_df: DataFrame, root: str) -> DataFrame:
    """Write ``text`` as UTF-8 to ``root/folder/file_name``; see ``stored_name`` for name encoding.

    Tasks write in parallel. Consecutive rows in a partition with the same folder and file name
    are concatenated into one file. Each file is written to a temporary path and renamed when
    complete, and an existing file with identical content is left untouched, so task retries and
    reruns are idempotent. A task holds only one small batch of text in memory at a time,
    regardless of how many files it writes.

    Returns ``folder, file_name, outcome``, where ``outcome`` is ``created``, ``replaced`` or
    ``unchanged``, or ``no_text`` or ``name_too_long`` for a skipped file.
    """
    root = qualify_path(chunks_df.sparkSession, root)
    destination = Store.of(chunks_df.sparkSession, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str]]:
        file_system, base_path = destination.open(root)
        make_folder = lru_cache(file_system.create_dir)
        for file_key, group in groupby(_pieces(batches), lambda chunk: chunk[:2]):
            folder, file_name = map(stored_name, file_key)
            chunks = (text for _, _, text in group)
            if (first_chunk := next(chunks)) is None:
                outcome = "no_text"
            elif max(len(folder.encode()), len(file_name.encode())) > _MAX_NAME_BYTES:
                outcome = "name_too_long"
            else:
                make_folder(f"{base_path}/{folder}")
                outcome = _write_file(
                    file_system,
                    f"{base_path}/{folder}",
                    file_name,
                    chain([first_chunk], chunks),
                )
            yield dict(zip(_OUTCOME_SCHEMA.names, (*file_key, outcome)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes = write_files(batches)
        while outcome_batch := list(islice(outcomes, _OUTCOMES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(outcome_batch, _OUTCOME_SCHEMA)

    files_df = chunks_df.select("folder", "file_name", "text")
    with preferring(chunks_df.sparkSession, _SMALL_BATCH_SETTINGS):
        return stored(
            files_df.mapInArrow(write_partition, from_arrow_schema(_OUTCOME_SCHEMA))
        )


def _pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, str, pa.Buffer | None]]:
    """Yield each row's folder, file name and text. The text is a zero-copy view of its batch."""
    for batch in batches:
        buffers = (
            text.as_buffer() if text.is_valid else None for text in batch["text"]
        )
        yield from zip(
            batch["folder"].to_pylist(), batch["file_name"].to_pylist(), buffers
        )


def _write_file(
    file_system: fs.FileSystem, folder: str, file_name: str, chunks: Iterable[pa.Buffer]
) -> str:
    target_path = f"{folder}/{file_name}"
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    target_existed = file_system.get_file_info(target_path).is_file
    if target_existed and _file_sha256(file_system, target_path) == _file_sha256(
        file_system, temp_path
    ):
        file_system.delete_file(temp_path)
        return "unchanged"
    file_system.move(temp_path, target_path)
    return "replaced" if target_existed else "created"


def _file_sha256(file_system: fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").digest()
