"""Open log files on executors and decompress them in chunks, supporting every codec that Spark reads."""

from __future__ import annotations

import bz2
import re
import sys
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import quote as url_quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_CHUNK_BYTES = 2**20
READ_ERRORS = (OSError, EOFError, zlib.error, pa.ArrowException)


def split_store(file: str) -> tuple[str, str]:
    """Split a fully qualified path into its scheme-and-authority prefix and the remaining path."""
    return re.fullmatch(r"(?s)(\w[\w+.-]*:(?://[^/]*)?)(.*)", file).groups()


def reach(file: str) -> tuple[FileSystem, str] | None:
    """Resolve a Hadoop path to a PyArrow file system and path, or return None if PyArrow cannot access the storage."""
    uri_prefix, path = split_store(file)
    try:
        return FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri_prefix) + url_quote(path)
        )
    except READ_ERRORS:
        return None


def is_archive(path: str) -> bool:
    return PurePosixPath(path).suffix.lower() in DECOMPRESSORS


def read_decompressed(
    filesystem: FileSystem, path: str, step: int = READ_CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield a file's decompressed bytes in bounded chunks. A corrupt file raises one of ``READ_ERRORS``."""
    decompress = DECOMPRESSORS.get(PurePosixPath(path).suffix.lower(), _iter_chunks)
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from decompress(stream, step)


def _iter_chunks(stream: BinaryIO, step: int) -> Iterator[bytes]:
    return iter(partial(stream.read, step), b"")


def _decompress_zlib(stored: BinaryIO, step: int, wbits: int) -> Iterator[bytes]:
    compressed = stored.read(step)
    while compressed:
        decoder = zlib.decompressobj(wbits)
        while not decoder.eof:
            chunk = decoder.decompress(compressed, step)
            if not (chunk or compressed):
                raise EOFError("The archive ends before its end mark.")
            yield chunk
            compressed = (
                decoder.unused_data if decoder.eof else decoder.unconsumed_tail
            ) or stored.read(step)


def _decompress_hadoop_blocks(
    stored: BinaryIO, step: int, codec: str, chunk_bytes: int
) -> Iterator[bytes]:
    """Decompress Hadoop blocks: an uncompressed size, then length-prefixed chunks holding up to ``chunk_bytes``."""

    def read_exactly(size: int) -> bytes:
        if size > 2 * chunk_bytes or len(content := stored.read(size)) < size:
            raise EOFError("The archive has an incomplete block.")
        return content

    while first_byte := stored.read(1):
        for remaining in range(
            int.from_bytes(first_byte + read_exactly(3)), 0, -chunk_bytes
        ):
            yield pa.decompress(
                read_exactly(int.from_bytes(read_exactly(4))),
                min(remaining, chunk_bytes),
                codec,
                asbytes=True,
            )


# The file extensions that Spark decompresses. Chunk sizes correspond to Hadoop's default buffer size.
DECOMPRESSORS = {
    **dict.fromkeys(
        [".gz", ".gzip"], partial(_decompress_zlib, wbits=16 + zlib.MAX_WBITS)
    ),
    **dict.fromkeys(
        [".zst", ".zstd"],
        lambda stored, step: _iter_chunks(
            pa.CompressedInputStream(stored, "zstd"), step
        ),
    ),
    ".deflate": partial(_decompress_zlib, wbits=zlib.MAX_WBITS),
    ".bz2": lambda stored, step: _iter_chunks(bz2.open(stored), step),
    ".snappy": partial(_decompress_hadoop_blocks, codec="snappy", chunk_bytes=218_422),
    ".lz4": partial(_decompress_hadoop_blocks, codec="lz4_raw", chunk_bytes=261_100),
}
