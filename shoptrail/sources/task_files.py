"""Byte-level file access from inside tasks, through Arrow's file systems."""

import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType

CHUNK_BYTES = 8 << 20
# Hadoop's URI schemes that Arrow knows under another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileReadError(OSError):
    """A file could not be read, as opposed to written."""


class TextStats:
    """The size, lines, hash and first line of the bytes that have passed through ``watch``."""

    def __init__(self):
        self.first_line = b""
        self._size_bytes = self._line_feeds = 0
        self._open_line = False
        self._digest = hashlib.sha256()

    def watch(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        """Pass non-empty chunks on unchanged."""
        for chunk in chunks:
            self.add(chunk)
            yield chunk

    def add(self, chunk: bytes) -> None:
        """Take in the next non-empty chunk."""
        if not self._line_feeds:
            self.first_line += chunk.partition(b"\n")[0]
        self._size_bytes += len(chunk)
        self._line_feeds += chunk.count(b"\n")
        self._open_line = not chunk.endswith(b"\n")
        self._digest.update(chunk)

    def measures(self) -> dict:
        """``line_count``, ``size_bytes`` and ``sha256``; a last line without a line feed counts."""
        return {
            "line_count": self._line_feeds + self._open_line,
            "size_bytes": self._size_bytes,
            "sha256": self._digest.hexdigest(),
        }


def _resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def get_modification_stamp(location: str) -> str | None:
    """A text that changes whenever the file at a qualified path is written; None without a file."""
    file_system, path = _resolve_arrow_path(location)
    info = file_system.get_file_info(path)
    return (
        f"{location} {info.size} {info.mtime_ns}"
        if info.type == FileType.File
        else None
    )


def measure(location: str) -> dict:
    """The ``TextTally.measures`` of a whole file."""
    tally = TextStats()
    for chunk in read_chunks(location):
        tally.add(chunk)
    return tally.measures()


def read_chunks(
    location: str, start: int = 0, end: int | None = None
) -> Iterator[bytes]:
    """The whole lines that begin in the byte range, so adjoining ranges share a file exactly."""
    try:
        yield from _read_lines(location, start, end)
    except OSError as error:
        raise FileReadError(f"Could not read {location}: {error}") from error


def _read_lines(location: str, start: int, end: int | None) -> Iterator[bytes]:
    file_system, path = _resolve_arrow_path(location)
    with file_system.open_input_file(path) as file:
        size = file.size()

        def line_start(offset: int) -> int:
            while 0 < offset < size:
                ahead = file.read_at(1 << 16, offset - 1)
                if b"\n" in ahead:
                    return offset + ahead.index(b"\n")
                offset += len(ahead)
            return min(offset, size)

        stop = line_start(size if end is None else end)
        for offset in range(line_start(start), stop, CHUNK_BYTES):
            yield file.read_at(min(CHUNK_BYTES, stop - offset), offset)


def write_chunks(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file under a hidden name and then rename it, so a lost task leaves no half file."""
    file_system, path = _resolve_arrow_path(location)
    folder = path.rpartition("/")[0]
    staged = f"{folder}/.staged-{uuid4().hex}"
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(staged, compression=None) as file:
            for chunk in chunks:
                file.write(chunk)
        file_system.move(staged, path)
    except OSError:
        if file_system.get_file_info(staged).type == FileType.File:
            file_system.delete_file(staged)
        raise
