"""Executor-side file I/O for mounted shares, HDFS and object stores."""

from __future__ import annotations

import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

CHUNK_BYTES = 4 << 20


def open_folder(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path such as ``file:/data`` to a file system and plain path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", qualified_path
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path.rstrip("/")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}://{authority}{quote(path.rstrip('/'))}")


def safe_join(root: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    if ".." in relative_path.split("/"):
        raise ValueError(f"Path leads out of its folder: {relative_path}")
    return f"{root}/{relative_path.lstrip('/')}"


@contextmanager
def whole_file(files: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Yield an output stream to a temporary file, which is moved to ``path`` on success."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    files.create_dir(folder)
    try:
        with files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        files.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            files.delete_file(temp_path)
        raise


def read_chunks(files: FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def store(
    files: FileSystem, path: str, chunks: Callable[[], Iterable[bytes]]
) -> tuple[int, str]:
    """Write the bytes from ``chunks()`` to ``path`` and return their size and SHA-256 digest.

    A file with identical content is not rewritten, so a restart skips completed copies.
    """
    if isinstance(files, LocalFileSystem) and not os.access(path.encode(), os.F_OK):
        return _write_new_file(files, path, chunks())
    if files.get_file_info(path).is_file:
        existing = _compute_size_and_digest(read_chunks(files, path))
        if existing == _compute_size_and_digest(chunks()):
            return existing
    with whole_file(files, path) as stream:
        return _compute_size_and_digest(chunks(), stream)


def _write_new_file(
    files: LocalFileSystem, path: str, chunks: Iterable[bytes]
) -> tuple[int, str]:
    """Like ``whole_file`` for a mounted share, using direct system calls to suit small files."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{os.urandom(16).hex()}.partial".encode()
    if not os.access(folder.encode(), os.F_OK):
        files.create_dir(folder)
    try:
        with open(temp_path, "xb", io.DEFAULT_BUFFER_SIZE) as stream:
            size_and_digest = _compute_size_and_digest(chunks, stream)
        os.replace(temp_path, path.encode())
    except BaseException:
        with suppress(OSError):
            os.remove(temp_path)
        raise
    return size_and_digest


def _compute_size_and_digest(
    chunks: Iterable[bytes], copy_to: BinaryIO | None = None
) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return size, digest.hexdigest()


def walk(files: FileSystem, root: str, start: str, budget: int) -> Iterator[dict]:
    """Recursively list ``root + start`` until ``budget`` entries have been visited.

    Yields the files found and the directories not yet listed, with paths relative to ``root``.
    """
    pending = [{"path": start, "is_folder": True}]
    num_visited = 0
    while pending and num_visited < budget:
        for path, metadata in _entries(files, root + pending.pop()["path"]):
            num_visited += 1
            entry = {"path": path[len(root) :], **metadata}
            if entry["is_folder"] and num_visited < budget:
                pending.append(entry)
            else:
                yield entry
    yield from pending


def _entries(files: FileSystem, folder: str) -> Iterator[tuple[str, dict]]:
    """Yield each entry's path and metadata, including modification time and size for files.

    A mounted directory is scanned lazily, and its subdirectories are identified without a ``stat``
    call each. Their ``inode``, truncated to fit a signed long, approximates their disk location.
    """
    if not isinstance(files, LocalFileSystem):
        for entry in files.get_file_info(FileSelector(folder, allow_not_found=True)):
            yield from _iter_entry_metadata(entry)
        return
    with suppress(FileNotFoundError), os.scandir(folder.encode()) as entries:
        for entry in entries:
            if entry.is_dir(follow_symlinks=False):
                yield entry.path.decode(), {
                    "is_folder": True,
                    "inode": entry.inode() % (1 << 63),
                }
            else:
                yield from _iter_entry_metadata(
                    files.get_file_info(entry.path.decode())
                )


def _iter_entry_metadata(entry: FileInfo) -> Iterator[tuple[str, dict]]:
    if entry.is_file:
        metadata = {"modified_at": entry.mtime_ns // 1000, "size_bytes": entry.size}
        yield entry.path, {"is_folder": False, **metadata}
    elif entry.type == FileType.Directory:
        yield entry.path, {"is_folder": True}
