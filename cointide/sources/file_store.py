"""Executor-side file I/O: list directories, read a file's first lines, and read lines by byte range."""

import codecs
import gzip
import io
import math
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

BLOCK_BYTES = 1 << 20
GZIP_MAGIC = b"\x1f\x8b"
N_HEAD_LINES = 2

# Non-retryable file errors. Any other error may be transient, so it fails the task and Spark retries.
UNREADABLE = (
    FileNotFoundError,
    PermissionError,
    gzip.BadGzipFile,
    EOFError,
    zlib.error,
)


class FileStore:
    """Access to the files under a root URI on any file system Arrow supports: local, HDFS, S3, GCS or Azure."""

    def __init__(self, root_uri: str):
        self.files, base = fs.FileSystem.from_uri(
            root_uri.replace("s3a://", "s3://", 1)
        )
        self.prefix = base.rstrip("/") + "/"

    def walk(
        self, folder: str, max_pending: float = math.inf
    ) -> Iterator[tuple[str, bool]]:
        """Traverse ``folder`` breadth first, yielding ``(path, is_folder)`` pairs.

        Traversal stops once ``max_pending`` folders are queued. Those folders are yielded for other tasks to list.
        """
        pending = deque([folder])
        while 0 < len(pending) < max_pending:
            selector = fs.FileSelector(
                self.prefix + pending.popleft(), allow_not_found=True
            )
            for entry in self.files.get_file_info(selector):
                if entry.type == fs.FileType.Directory:
                    pending.append(entry.path.removeprefix(self.prefix))
                elif entry.is_file:
                    yield entry.path.removeprefix(self.prefix), False
        yield from ((path, True) for path in pending)

    def head(self, path: str) -> dict:
        """Return a file's size, its first two non-empty lines, and the byte offsets after 0, 1 and 2 of those lines.

        Gzip is detected by magic bytes, not by extension. Gzip files are read in full so that a corrupt file produces
        no lines rather than partial data. The result for an unreadable file has no ``body``.
        """
        metadata = {"file_path": path, "n_bytes": 0}
        try:
            with self._open(path) as (file, metadata["n_bytes"]):
                is_gzip = isinstance(file, gzip.GzipFile)
                lines, offsets = _read_head_lines(file)
                while is_gzip and file.read(BLOCK_BYTES):
                    pass
                stop = file.tell() if is_gzip else metadata["n_bytes"]
        except UNREADABLE:
            return metadata
        body = {"starts": offsets, "stop": stop, "can_split": not is_gzip}
        return (
            metadata | dict(zip(["first_line", "second_line"], lines)) | {"body": body}
        )

    def blocks(
        self, path: str, start: int, stop: int, starts_line: bool
    ) -> Iterator[bytes]:
        """Yield the complete lines that start in the byte range ``[start, stop)``, in blocks of about a megabyte."""
        with self._open(path) as (file, _):
            file.seek(start if starts_line else start - 1)
            if not starts_line:
                file.readline()
            while file.tell() < stop and (
                block := file.read(min(BLOCK_BYTES, stop - file.tell()))
            ):
                yield block if block.endswith(b"\n") else block + file.readline()

    @contextmanager
    def _open(self, path: str) -> Iterator[tuple[BinaryIO, int]]:
        with self.files.open_input_file(self.prefix + path) as raw_file:
            file = io.BufferedReader(raw_file)
            yield (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(GZIP_MAGIC)
                else file
            ), raw_file.size()


def _read_head_lines(file: BinaryIO) -> tuple[list[str], list[int]]:
    if file.peek(3).startswith(codecs.BOM_UTF8):
        file.read(3)
    lines, offsets = [], [file.tell()]
    while len(lines) < N_HEAD_LINES and (line := file.readline()):
        if text := line[:-2] if line.endswith(b"\r\n") else line.removesuffix(b"\n"):
            lines.append(text.decode(errors="replace"))
            offsets.append(file.tell())
    return lines, offsets
