"""Binary layout of a token file. All integers are little-endian, and 64 bits wide unless noted as single bytes.

header   "TOKHUFF1", tokens per block, vocabulary size, one byte of code length per token id
frames   repeated until the end of the file, each containing:
         document, checkpoint and encoded byte counts; CRC-32 of the rest of the frame
         per document: id; token count; encoded byte count (three arrays)
         checkpoints: the bit offset of each block within its document
         null mask: one byte per document, 1 if its id is null
         the encoded bytes
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from ballotry.llm.tokens.huffman import HuffmanCode

_MAGIC = b"TOKHUFF1"
_HEADER = struct.Struct("<8sqq")
_FRAME_HEADER = struct.Struct("<qqqq")


class Frame(NamedTuple):
    """A batch of consecutive documents in encoded form."""

    doc_ids: np.ndarray
    token_counts: np.ndarray
    byte_counts: np.ndarray
    checkpoints: np.ndarray
    id_is_null: np.ndarray
    data: np.ndarray


def write_header(stream: BinaryIO, code: HuffmanCode) -> None:
    stream.write(
        _HEADER.pack(_MAGIC, code.block_tokens, len(code.lengths))
        + code.lengths.tobytes()
    )


def read_header(stream: BinaryIO) -> HuffmanCode:
    magic, block_tokens, vocab_size = _HEADER.unpack(stream.read(_HEADER.size))
    if magic != _MAGIC:
        raise ValueError("Not a token file")
    return HuffmanCode(np.frombuffer(stream.read(vocab_size), np.uint8), block_tokens)


def write_frame(stream: BinaryIO, frame: Frame) -> None:
    metadata = np.concatenate(
        [frame.doc_ids, frame.token_counts, frame.byte_counts, frame.checkpoints]
    )
    body = b"".join(
        part.tobytes()
        for part in (metadata.astype("<i8"), frame.id_is_null, frame.data)
    )
    stream.write(
        _FRAME_HEADER.pack(
            len(frame.doc_ids),
            len(frame.checkpoints),
            len(frame.data),
            zlib.crc32(body),
        )
    )
    stream.write(body)


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield the frames that follow the header. Raises an error if a frame is truncated or corrupt."""
    while header := stream.read(_FRAME_HEADER.size):
        num_docs, num_checkpoints, data_size, checksum = _FRAME_HEADER.unpack(header)
        num_ints = 3 * num_docs + num_checkpoints
        body = stream.read(8 * num_ints + num_docs + data_size)
        if zlib.crc32(body) != checksum:
            raise ValueError("A frame of the token file is damaged")
        metadata = np.split(
            np.frombuffer(body, "<i8", num_ints), [num_docs, 2 * num_docs, 3 * num_docs]
        )
        id_is_null, data = np.split(
            np.frombuffer(body, np.uint8, offset=8 * num_ints), [num_docs]
        )
        yield Frame(*metadata, id_is_null.view(bool), data)
