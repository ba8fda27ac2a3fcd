"""Write a corpus as sorted token files that share one Huffman code, and read them back.

Texts are tokenized in their input partitions, token ids are counted across the corpus, and documents are
encoded before the global sort. The only shuffle therefore moves less than half the bytes of the raw text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from ballotry.llm.common.arrays import binary_array, flat_bytes, lengths_to_offsets
from ballotry.llm.common.files import FileSet, repartition_by_file
from ballotry.llm.common.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    slice_batches,
)
from ballotry.llm.tokens.file_format import (
    Frame,
    read_frames,
    read_header,
    write_frame,
    write_header,
)
from ballotry.llm.tokens.huffman import HuffmanCode, limited_code_lengths
from ballotry.llm.tokens.tokenizing import TextEncoder
from ballotry.session import get_shuffle_partitions
from ballotry.storage.scratch import materialize

_MAX_RANK = (1 << 63) - 1
# These columns form a unique sort key, so even duplicate rows can be split across files.
_SORT_COLUMNS = ["rank", "doc_id", "text_hash", "row"]
# Larger slices have more repeated words, which only need to be tokenized once.
_TOKENIZE_SLICE_BYTES = 6 << 20
_SAMPLES_PER_FILE = 32
_MIN_FILE_TOKENS = 1 << 19


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    order: Column | None = None,
    max_code_bits: int = 20,
    block_tokens: int = 512,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``eos_id`` to each and write to the new directory ``path``.

    Documents are written in ascending ``order``, a long that defaults to ``doc_id``, in files of up to about
    ``file_tokens`` tokens. Returns the manifest: ``file``, ``n_documents``, ``n_tokens`` and ``n_bytes``.

    A null or empty text produces only the EOS token. Rows that tie on ``order``, including duplicates, are all
    written, sorted by ``doc_id`` and then by text hash, and may span multiple files. A null ``order`` sorts last.
    Empty input produces no files.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(tokenizer_file)
    files = FileSet.create(spark, path)
    vocab_size = max(encoder.id_limit, eos_id + 1)
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(eos_id))
    rank = coalesce(
        (col("doc_id") if order is None else order).cast("long"), lit(_MAX_RANK)
    )
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    tokenized_df = map_partitions(
        select_id_and_text(documents, rank.alias("rank")).withColumn(
            "text_hash", xxhash64("text")
        ),
        lambda batches: _tokenize(batches, broadcast_encoder.value, eos_id, dtype),
        "rank long, doc_id long, text_hash long, n_tokens long, ids binary",
    )
    tokenized_df = materialize(
        tokenized_df.withColumn("row", monotonically_increasing_id()),
        "tokens",
        compression="zstd",
    )

    counts = _count_token_ids(tokenized_df, vocab_size, dtype)
    code = HuffmanCode(limited_code_lengths(counts, max_code_bits), block_tokens)
    tokens_per_partition = max(
        int(counts.sum()) // get_shuffle_partitions(spark), _MIN_FILE_TOKENS
    )
    first_keys = _sample_file_boundaries(
        tokenized_df, min(file_tokens, tokens_per_partition)
    )
    encoded_df = map_partitions(
        tokenized_df,
        partial(_encode_partition, code=code, dtype=dtype, first_keys=first_keys),
        "shard int, rank long, doc_id long, text_hash long, row long, n_tokens long, checkpoints binary, data binary",
    )
    sorted_df = encoded_df.repartitionById(
        len(first_keys) + 1, "shard"
    ).sortWithinPartitions(*_SORT_COLUMNS)
    schema = "file string, n_documents long, n_tokens long, n_bytes long"
    return files.commit(
        map_partitions(
            sorted_df, partial(_write_partition, files=files, code=code), schema
        )
    )


def read_token_files(spark: SparkSession, path: str, from_token: int = 0) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian uint32 bytes).

    To resume training, ``from_token`` skips documents that end before it. Fully skipped files are not opened.
    """
    files = FileSet.at(spark, path)
    # File names follow the sort order, and the manifest has one row per file.
    manifest_df = files.manifest(spark).withColumn(
        "end", F.sum("n_tokens").over(Window.orderBy("file"))
    )
    remaining_files_df = manifest_df.where(col("end") > from_token).select(
        "file", "n_tokens", "end"
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    documents = map_partitions(
        repartition_by_file(remaining_files_df), partial(_read, files=files), schema
    )
    return documents.where(col("start") + col("n_tokens") > from_token)


def _tokenize(
    batches: Batches, encoder: TextEncoder, eos_id: int, dtype: np.dtype
) -> Iterator[Columns]:
    for batch in slice_batches(batches, size=_TOKENIZE_SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids.astype(dtype, copy=False), offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        yield batch["rank"], batch["doc_id"], batch["text_hash"], np.diff(
            offsets
        ), binary_array(ids_with_eos, offsets)


def _count_token_ids(
    tokenized_df: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            partial_counts += np.bincount(
                flat_bytes(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    totals = (
        map_partitions(tokenized_df.select("ids"), count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _sample_file_boundaries(tokenized_df: DataFrame, file_tokens: int) -> np.ndarray:
    """Return the starting sort key of every file but the first, from a sample weighted by token count."""
    sample_hash = pmod(
        xxhash64(*_SORT_COLUMNS), lit(max(file_tokens // _SAMPLES_PER_FILE, 1))
    )
    sample = (
        tokenized_df.where(sample_hash < col("n_tokens"))
        .select(*_SORT_COLUMNS)
        .toArrow()
    )
    return np.sort(_sort_keys(sample))[_SAMPLES_PER_FILE::_SAMPLES_PER_FILE]


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Build NumPy sort keys that match Spark's ordering of ``rows``, with null ids first."""
    return np.rec.fromarrays(
        [rows[name].fill_null(-_MAX_RANK - 1).to_numpy() for name in _SORT_COLUMNS]
    )


def _encode_partition(
    batches: Batches, code: HuffmanCode, dtype: np.dtype, first_keys: np.ndarray
) -> Iterator[Columns]:
    for batch in slice_batches(batches, "ids", 1 << 18):
        token_counts = batch["n_tokens"].to_numpy()
        data, byte_counts, checkpoints = code.encode(
            flat_bytes(batch["ids"])[0].view(dtype), token_counts
        )
        yield (
            np.searchsorted(first_keys, _sort_keys(batch), side="right"),
            *batch.select([*_SORT_COLUMNS, "n_tokens"]).columns,
            binary_array(checkpoints, lengths_to_offsets(code.blocks(token_counts))),
            binary_array(data, lengths_to_offsets(byte_counts)),
        )


def _write_partition(
    batches: Batches, files: FileSet, code: HuffmanCode
) -> Iterator[Columns]:
    frames = map(_build_frame, slice_batches(batches, "data"))
    if (first_frame := next(frames, None)) is None:
        return
    file_name, stream = files.new_file(0, ".tokens")
    num_docs = num_tokens = 0
    with stream:
        write_header(stream, code)
        for frame in chain([first_frame], frames):
            write_frame(stream, frame)
            num_docs += len(frame.doc_ids)
            num_tokens += int(frame.token_counts.sum())
        num_bytes = stream.tell()
    yield [file_name], [num_docs], [num_tokens], [num_bytes]


def _build_frame(rows: pa.RecordBatch) -> Frame:
    data, offsets = flat_bytes(rows["data"])
    return Frame(
        doc_ids=rows["doc_id"].fill_null(0).to_numpy(),
        token_counts=rows["n_tokens"].to_numpy(),
        byte_counts=np.diff(offsets),
        checkpoints=flat_bytes(rows["checkpoints"])[0].view(np.int64),
        id_is_null=rows["doc_id"].is_null().to_numpy(zero_copy_only=False),
        data=data,
    )


def _read(batches: Batches, files: FileSet) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["end"] - entry["n_tokens"]
        with files.open(entry["file"]) as stream:
            code = read_header(stream)
            for frame in read_frames(stream):
                ids = code.decode(
                    frame.data, frame.byte_counts, frame.checkpoints, frame.token_counts
                )
                offsets = lengths_to_offsets(frame.token_counts)
                doc_ids = pa.array(frame.doc_ids, mask=frame.id_is_null)
                yield doc_ids, start + offsets[:-1], frame.token_counts, binary_array(
                    ids.astype("<u4"), offsets
                )
                start += int(offsets[-1])
        if start != entry["end"]:
            raise ValueError(
                f"{entry['file']} does not hold the ids that the manifest lists"
            )
