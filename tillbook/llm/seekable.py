"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame, frame, ...   each document's token ids, as little-endian unsigned integers
    directory           a skippable frame: the bytes per token id, then each document's id and a non-null flag
    seek table          a skippable frame: each earlier frame's compressed size, original size and checksum; a footer

Any Zstandard tool can decompress the file to the raw token ids. `Reader` starts from the footer and reads only the
requested frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants of the seekable format. A checksum is the low 32 bits of the XXH64 of a frame's uncompressed bytes.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
SEEK_ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

DIRECTORY_MAGIC = 0x184D2A50
DIRECTORY_ENTRY = struct.Struct("<q?")
CHECKSUM = struct.Struct("<I")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class Writer:
    """Appends documents to a stream. The file is valid once `finish` has been called."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self._stream = stream
        self._width = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor()
        self._directory = bytearray([id_bytes])
        self._seek_table = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._width).tobytes()
        self._add_frame(self._compressor.compress(content), content)
        self._directory += DIRECTORY_ENTRY.pack(doc_id or 0, doc_id is not None)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        self._add_frame(
            _pack_skippable_frame(
                DIRECTORY_MAGIC,
                self._directory + CHECKSUM.pack(checksum(self._directory)),
            ),
            b"",
        )
        footer = FOOTER.pack(self.n_documents + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, self._seek_table + footer)
        )

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._seek_table += SEEK_ENTRY.pack(len(frame), len(content), checksum(content))


class Reader:
    """Reads documents by index. Document `i` has id `doc_ids[i]` and begins at token offset `starts[i]`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_start = stream.seek(0, 2) - FOOTER.size
        num_frames, flags, magic = FOOTER.unpack(self._read(footer_start, FOOTER.size))
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not num_frames:
            raise CorruptFileError("the file does not end in a seek table")
        table_start = footer_start - num_frames * SEEK_ENTRY.size
        seek_table = np.frombuffer(
            self._read(table_start, num_frames * SEEK_ENTRY.size), "<u4"
        ).astype(np.int64)
        self._stored_sizes, sizes, self._checksums = seek_table.reshape(-1, 3).T
        if self._stored_sizes.sum() != table_start - SKIPPABLE_HEADER.size:
            raise CorruptFileError("the seek table does not match the size of the file")
        self._offsets = np.cumsum(self._stored_sizes) - self._stored_sizes

        directory_frame = self._frame(num_frames - 1)
        directory = directory_frame[SKIPPABLE_HEADER.size : -CHECKSUM.size]
        if CHECKSUM.pack(checksum(directory)) != directory_frame[-CHECKSUM.size :]:
            raise CorruptFileError("the directory does not match its checksum")
        self.width = np.dtype(f"<u{directory[0]}")
        self.doc_ids = [
            doc_id if has_id else None
            for doc_id, has_id in DIRECTORY_ENTRY.iter_unpack(directory[1:])
        ]
        self.starts = (np.cumsum(sizes) - sizes) // self.width.itemsize

    def read(self, index: int) -> bytes:
        """Return one document's token ids as the raw bytes of an array with dtype `width`."""
        try:
            content = (
                zstandard.ZstdDecompressor()
                .decompressobj()
                .decompress(self._frame(index))
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        expected_size = (
            self.starts[index + 1] - self.starts[index]
        ) * self.width.itemsize
        if (len(content), checksum(content)) != (expected_size, self._checksums[index]):
            raise CorruptFileError(
                f"frame {index} does not match its size and checksum"
            )
        return content

    def _frame(self, index: int) -> bytes:
        return self._read(int(self._offsets[index]), int(self._stored_sizes[index]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content
