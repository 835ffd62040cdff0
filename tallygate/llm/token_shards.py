"""Store a tokenised corpus as shard files, each holding a compressed wavelet matrix.

A shard file consists of a header (``TGWM``, then the plane, document and token counts) and one
checksummed Zstandard frame. The frame contains the document ids, per-document token counts, a null
mask for the ids, and the bit planes. All numbers are little-endian. A Parquet manifest stored with
the shards records each shard's offset in the corpus.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.literals import typed_literal
from tallygate.llm.columns import text_or_empty
from tallygate.llm.files import TaskDirectory, read_manifest, write_manifest
from tallygate.llm.tasks import Columns, map_partitions, iter_batch_slices
from tallygate.llm.tokens import ID_TYPE, Encoding
from tallygate.llm.wavelet import BitPlane, WaveletMatrix
from tallygate.llm.words import sizes_to_offsets
from tallygate.storage import SharedPath, Workspace

SHARD_TOKENS = 2**22
_MAGIC = b"TGWM"
_HEADER = struct.Struct("<4sIQQ")
_SHARD_METADATA_SCHEMA = (
    "file string, file_bytes bigint, partition int, start bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Shard:
    """A shard of whole documents. Document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        parts = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            *(plane.blocks for plane in self.tokens.planes),
        ]
        body = b"".join(part.tobytes() for part in parts)
        header = _HEADER.pack(
            _MAGIC, len(self.tokens.planes), len(self.doc_ids), len(self.tokens)
        )
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialise a shard. Raise ``ValueError`` if the data is corrupt or in another format."""
        try:
            magic, n_planes, n_documents, n_tokens = _HEADER.unpack_from(content)
            body = zstandard.decompress(content[_HEADER.size :])
        except (struct.error, zstandard.ZstdError) as error:
            raise ValueError(f"damaged token shard: {error}") from error
        plane_bytes = BitPlane.byte_size(n_tokens)
        if magic != _MAGIC or len(body) != 17 * n_documents + n_planes * plane_bytes:
            raise ValueError(
                "damaged token shard: its header does not describe its content"
            )
        read = io.BytesIO(body).read
        doc_ids, sizes = np.frombuffer(read(16 * n_documents), "<i8").reshape(2, -1)
        is_null = np.frombuffer(read(n_documents), bool)
        planes = [
            BitPlane.from_bytes(read(plane_bytes), n_tokens) for _ in range(n_planes)
        ]
        return cls(
            pa.array(doc_ids, mask=is_null),
            sizes_to_offsets(sizes),
            WaveletMatrix(planes),
        )


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards. Positions are zero-based token offsets into the whole corpus."""

    folder: SharedPath

    def write(
        self, documents: DataFrame, encoding: Encoding, shard_tokens: int = SHARD_TOKENS
    ) -> TokenShards:
        """Tokenise all documents and write them in ascending ``doc_id`` order.

        A new shard starts once the current one reaches ``shard_tokens`` tokens; documents are
        never split. Null or empty text encodes to just the end token. Every row is written,
        including duplicates: null ids sort last, and ties are broken by a hash of the text. Empty
        input produces no shards. Extra columns are ignored.
        """
        target = TaskDirectory(self.folder.uri)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            start = 0
            for shard in _split_into_shards(batches, encoding, shard_tokens):
                name, stream = target.create(".tgwm")
                with stream:
                    size = stream.write(shard.to_bytes())
                yield {
                    "file": [name],
                    "file_bytes": [size],
                    "partition": [TaskContext.get().partitionId()],
                    "start": [start],
                    "n_tokens": [len(shard.tokens)],
                }
                start += len(shard.tokens)

        df = documents.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        with Workspace(documents.sparkSession, "token-shards") as workspace:
            manifest = workspace.store(
                map_partitions(df, write_shards, _SHARD_METADATA_SCHEMA)
            )
            manifest = manifest.withColumn(
                "start", F.col("start") + _partition_offset(manifest)
            )
            write_manifest(manifest.drop("partition"), self.folder)
        return self

    def documents(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and 32-bit ``ids``."""

        def decode_documents(shard: Shard, start: int) -> Columns:
            ids = shard.tokens.decode().astype(ID_TYPE)
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": [
                    ids[first:stop].tobytes() for first, stop in pairwise(shard.bounds)
                ],
            }

        return self._ask(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_between(self, first: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the range ``[first, stop)``.

        Only shards that overlap the range are read.
        """

        def read_range(shard: Shard, start: int) -> Columns:
            positions = np.arange(
                max(first - start, 0), min(stop - start, len(shard.tokens))
            )
            return {
                "position": start + positions,
                "token_id": shard.tokens.access(positions),
            }

        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > first
        )
        return self._ask(read_range, "position bigint, token_id bigint", overlaps)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` without decoding any shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, start: int) -> Columns:
            return {
                "token_id": unique_ids,
                "found": [shard.tokens.count(id_) for id_ in unique_ids],
            }

        shard_counts = self._ask(count_tokens, "token_id bigint, found bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``doc_id`` and ``position`` of every occurrence of a token."""

        def find_occurrences(shard: Shard, start: int) -> Columns:
            positions = shard.tokens.occurrences(token_id)
            doc_idx = shard.bounds.searchsorted(positions, "right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_idx),
                "position": start + positions,
            }

        return self._ask(find_occurrences, "doc_id bigint, position bigint")

    def _ask(
        self,
        query: Callable[[Shard, int], Columns],
        schema: str,
        predicate: Column | str = "true",
    ) -> DataFrame:
        source = TaskDirectory(self.folder.uri)

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with source.open(entry["file"]) as stream:
                    yield query(Shard.from_bytes(stream.read()), entry["start"])

        return map_partitions(
            read_manifest(self.folder).filter(predicate), query_shards, schema
        )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        bounds = sizes_to_offsets([len(ids) for ids in documents])
        tokens = WaveletMatrix.build(np.concatenate(documents))
        return Shard(pa.array(doc_ids, pa.int64()), bounds, tokens)

    doc_ids, documents, n_tokens = [], [], 0
    for rows in (
        batch[part] for batch in batches for part in iter_batch_slices(batch["text"])
    ):
        ids, bounds = encoding.encode(rows["text"])
        for doc_id, (start, stop) in zip(
            rows["doc_id"].to_pylist(), pairwise(bounds.tolist())
        ):
            doc_ids.append(doc_id)
            documents.append(ids[start:stop])
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield build_shard()


def _partition_offset(manifest: DataFrame) -> Column:
    """Return the token count of all preceding partitions, computed from per-partition totals."""
    totals = dict(manifest.groupBy("partition").sum("n_tokens").collect())
    sizes = [totals.get(partition, 0) for partition in range(max(totals, default=0))]
    return typed_literal(sizes_to_offsets(sizes).tolist(), "array<bigint>")[
        F.col("partition")
    ]
