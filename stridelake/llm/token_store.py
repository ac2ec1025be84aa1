"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by document id.

A store is a directory containing the files below. All binary values are little-endian.

* `shard-*.ids`: only the token ids of consecutive documents, as unsigned integers of two or four bytes.
* `shard-*.keys`: the 64-bit ids of those documents, in ascending order.
* `index-*.mph`: the perfect hash pilots for one index partition, followed by one `SLOT_DTYPE` record per key.
* `manifest.json`: the names and sizes of those files. It is written last and acts as the commit marker.

Every task attempt writes to unique file names, and the manifest lists only files from attempts that Spark committed.
A failed or speculative task can therefore leave an orphaned file, but cannot corrupt one that is in use.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stridelake.errors import MissingInputError, StrideLakeError
from stridelake.llm import arrays, perfect_hash
from stridelake.llm.corpus import select_texts
from stridelake.llm.perfect_hash import PILOT_DTYPE
from stridelake.llm.tasks import Columns, rebatch_by_bytes, map_groups, map_partitions
from stridelake.llm.tokenizer_files import TokenizerFile
from stridelake.llm.workspace import workspace
from stridelake.sources import files

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)

_MANIFEST = "manifest.json"
_LOCATIONS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_READ = 1 << 20
_MAX_COALESCED_GAP = 1 << 14


def _resolve_path(folder: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = (
        quote(f"{folder.rstrip('/')}/{name}", safe=":/@")
        if ":/" in folder
        else f"{folder}/{name}"
    )
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_output_stream(path)


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


def _parts_of(doc_ids: np.ndarray, n_parts: int) -> np.ndarray:
    return (perfect_hash.compute_fingerprints(doc_ids) % n_parts).astype(np.int64)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed token store.

    `shards` maps each shard number to its name and the token count of all preceding shards. `parts` maps each index
    partition number to its file name and key count. Both hold one entry per file, not per document.
    """

    folder: str
    id_type: str
    n_parts: int
    shards: dict[int, tuple[str, int]]
    parts: dict[int, tuple[str, int]]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open the store at an absolute path or URI. Neither this method nor `get` requires Spark."""
        try:
            with _open(folder, _MANIFEST) as file:
                manifest = json.loads(file.read())
        except FileNotFoundError as error:
            raise MissingInputError(f"token store not found: {folder}") from error
        listings = [
            {int(key): tuple(entry) for key, entry in manifest[name].items()}
            for name in ("shards", "parts")
        ]
        return cls(folder, manifest["id_type"], manifest["n_parts"], *listings)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three reads: the pilot, the slot and the ids."""
        key = np.array([doc_id], np.int64)
        name, n_keys = self.parts.get(int(_parts_of(key, self.n_parts)[0]), (None, 0))
        if not n_keys:
            return None
        fingerprints = perfect_hash.compute_fingerprints(key)
        with _open(self.folder, name) as index_file:
            bucket = int(perfect_hash.compute_buckets(fingerprints, n_keys)[0])
            pilot = np.frombuffer(
                index_file.read_at(PILOT_DTYPE.itemsize, bucket * PILOT_DTYPE.itemsize),
                PILOT_DTYPE,
            )
            slot_index = int(perfect_hash.compute_slots(fingerprints, pilot, n_keys)[0])
            byte_offset = (
                perfect_hash.bucket_count(n_keys) * PILOT_DTYPE.itemsize
                + slot_index * SLOT_DTYPE.itemsize
            )
            fingerprint, offset, n_tokens, shard = np.frombuffer(
                index_file.read_at(SLOT_DTYPE.itemsize, byte_offset), SLOT_DTYPE
            ).item()
        return (
            self._read_ids(shard, offset, n_tokens)
            if fingerprint == fingerprints[0]
            else None
        )

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        item_size = np.dtype(self.id_type).itemsize
        with _open(self.folder, f"{self.shards[shard][0]}.ids") as file:
            return np.frombuffer(
                file.read_at(count * item_size, offset * item_size), self.id_type, count
            )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        broadcast_store = spark.sparkContext.broadcast(self)
        shard_ids_df = spark.range(max(self.shards, default=-1) + 1)
        return map_partitions(
            shard_ids_df,
            lambda batches: broadcast_store.value._read_keys(batches),
            "doc_id long",
        )

    def _read_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            if shard in self.shards:
                with _open(self.folder, f"{self.shards[shard][0]}.keys") as file:
                    yield {"doc_id": np.frombuffer(file.read(), "<i8")}

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents in bulk by `doc_id` using the index, ignoring null, unknown and duplicate keys.

        Returns `doc_id`, `start` (the global token offset), `n_tokens` and `ids` (little-endian unsigned 32-bit
        integers). Each index file is read by one task, and reads of nearby documents are coalesced.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)
        lookup_keys_df = _with_index_partition(
            keys.select(col("doc_id").cast("long")).dropna().distinct(), self.n_parts
        )
        locations_df = map_groups(
            lookup_keys_df,
            ["part"],
            lambda group: broadcast_store.value._locate(group),
            _LOCATIONS_SCHEMA,
        )
        sorted_df = locations_df.repartition(
            max(1, len(self.shards)), "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_partitions(
            sorted_df,
            lambda batches: broadcast_store.value._read_documents(batches),
            schema,
        )

    def _locate(self, lookup_keys: pa.Table) -> Columns:
        doc_ids, candidates = lookup_keys["doc_id"].to_numpy(), np.zeros(
            len(lookup_keys), SLOT_DTYPE
        )
        fingerprints = perfect_hash.compute_fingerprints(doc_ids)
        name, n_keys = self.parts.get(lookup_keys["part"][0].as_py(), (None, 0))
        if n_keys:
            with _open(self.folder, name) as index_file:
                pilots = np.frombuffer(
                    index_file.read(
                        perfect_hash.bucket_count(n_keys) * PILOT_DTYPE.itemsize
                    ),
                    PILOT_DTYPE,
                )
                slots = np.frombuffer(index_file.read(), SLOT_DTYPE)
            candidates = slots[
                perfect_hash.compute_slots(
                    fingerprints,
                    pilots[perfect_hash.compute_buckets(fingerprints, n_keys)],
                    n_keys,
                )
            ]
        is_match = (candidates["fingerprint"] == fingerprints) & (n_keys > 0)
        return {
            "doc_id": doc_ids[is_match],
            **{field: candidates[field][is_match] for field in SLOT_DTYPE.names},
        }

    def _read_documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in batch.columns
            )
            exceeds_max_gap = (
                offsets - np.roll(offsets + lengths, 1) > _MAX_COALESCED_GAP
            )
            is_read_start = (
                exceeds_max_gap
                | arrays.mark_run_starts(shards)
                | arrays.mark_run_starts(offsets // _TOKENS_PER_READ)
            )
            for first_row, count in zip(*arrays.find_runs(is_read_start)):
                rows = slice(first_row, first_row + count)
                shard = int(shards[first_row])
                starts = offsets[rows] - offsets[first_row]
                block = self._read_ids(
                    shard, int(offsets[first_row]), int((starts + lengths[rows]).max())
                )
                ids = block[arrays.concat_ranges(starts, lengths[rows])].astype("<u4")
                yield {
                    "doc_id": doc_ids[rows],
                    "start": self.shards[shard][1] + offsets[rows],
                    "n_tokens": lengths[rows],
                    "ids": arrays.binary_array(
                        ids.view(np.uint8), 4 * arrays.lengths_to_offsets(lengths[rows])
                    ),
                }


def _with_index_partition(df: DataFrame, n_parts: int) -> DataFrame:
    def add_partition_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parts = _parts_of(batch["doc_id"].to_numpy(), n_parts)
            yield {**dict(zip(batch.column_names, batch.columns)), "part": parts}

    return map_partitions(
        df, add_partition_column, ", ".join([*map(" ".join, df.dtypes), "part long"])
    )


def _write_shard(
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Stream a partition's documents into one shard and yield their locations."""
    text_batches = rebatch_by_bytes(batches, _TEXT_BYTES_PER_BATCH)
    if (first_batch := next(text_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
    with _open_output_stream(folder, f"{name}.ids") as id_file, _open_output_stream(
        folder, f"{name}.keys"
    ) as key_file:
        for texts in chain([first_batch], text_batches):
            ids, lengths = tokenizer.load().encode(texts["text"])
            id_file.write(
                np.insert(ids, np.cumsum(lengths), end_id).astype(id_type).tobytes()
            )
            key_file.write(texts["doc_id"].to_numpy().astype("<i8").tobytes())
            offsets = tokens_written + arrays.lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            yield {
                "doc_id": texts["doc_id"],
                "shard": np.full(len(texts), shard),
                "offset": offsets[:-1],
                "n_tokens": lengths + 1,
                "name": [name] * len(texts),
            }


def _write_index(folder: str, places: pa.Table) -> Columns:
    part = places["part"][0].as_py()
    n_keys = len(places)
    fingerprints = perfect_hash.compute_fingerprints(places["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    slot_indices = perfect_hash.compute_slots(
        fingerprints, pilots[perfect_hash.compute_buckets(fingerprints, n_keys)], n_keys
    )
    slots = np.zeros(n_keys, SLOT_DTYPE)
    for field in SLOT_DTYPE.names:
        slots[field][slot_indices] = (
            fingerprints if field == "fingerprint" else places[field].to_numpy()
        )
    name = f"index-{part:06d}-{uuid.uuid4().hex[:12]}.mph"
    with _open_output_stream(folder, name) as file:
        file.write(pilots.tobytes() + slots.tobytes())
    return {"part": [part], "name": [name], "n_keys": [n_keys]}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int = 0,
    n_shards: int | None = None,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each full text, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    Tasks write the files through Arrow, so `folder` must be on a shared mount, HDFS, S3 or GCS. If `n_shards` is
    omitted, Spark sizes the shards like any other shuffle partitions.

    A null or empty text is stored as just `end_id`, and empty input produces a store with no shards. See `corpus` for
    the handling of missing ids, duplicate ids and extra columns.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit 32 unsigned bits")
    if files.count_children(spark, folder):
        raise StrideLakeError(f"a token store needs a new or empty folder: {folder}")
    files.make_folder(spark, folder)
    folder = files.qualified_path(spark, folder)
    id_type = "<u2" if max(tokenizer.load().n_ids - 1, end_id) < 1 << 16 else "<u4"

    with workspace(spark) as ws:
        texts = select_texts(docs)
        partitioned_df = (
            texts.repartitionByRange(n_shards, "doc_id")
            if n_shards
            else texts.repartitionByRange("doc_id")
        )
        write_shard = partial(_write_shard, folder, tokenizer, end_id, id_type)
        locations_df = ws.table(
            map_partitions(
                partitioned_df.sortWithinPartitions("doc_id"),
                write_shard,
                f"{_LOCATIONS_SCHEMA}, name string",
            )
        )
        shards = sorted(
            locations_df.groupBy("shard", "name")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        n_parts = max(
            1, math.ceil(sum(n_keys for *_, n_keys in shards) / keys_per_part)
        )
        index_entries_df = _with_index_partition(locations_df.drop("name"), n_parts)
        index_files_df = map_groups(
            index_entries_df,
            ["part"],
            partial(_write_index, folder),
            "part long, name string, n_keys long",
        )
        parts = index_files_df.collect()

    shard_offsets = accumulate((n_tokens for _, _, n_tokens, _ in shards), initial=0)
    shard_metadata = {
        shard: (name, start) for (shard, name, *_), start in zip(shards, shard_offsets)
    }
    store = TokenStore(
        folder,
        id_type,
        n_parts,
        shard_metadata,
        {part: (name, n_keys) for part, name, n_keys in parts},
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "folder"
    }
    files.write_bytes(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest).encode())
    return store
