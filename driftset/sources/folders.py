"""Directories accessible to Spark and Python tasks on a shared mount, HDFS or an object store."""

from __future__ import annotations

import os
import posixpath
import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

from pyarrow import NativeFile, fs

_LOCAL_STORE = "file://"
_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")
# Stores where uploads are atomic and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs")
_CHUNK_BYTES = 8 << 20
# An interruption cannot tear a single write of up to this size.
_PAGE_BYTES = 4096
_PARTIAL_PREFIX = ".partial"
_PARTIAL_NAME_PATTERN = re.compile(re.escape(_PARTIAL_PREFIX) + "-[0-9a-f]{32}")
_INVALID_PATH_COMPONENTS = frozenset(["", ".", ".."])


@cache
def _connect(store: str) -> tuple[fs.FileSystem, str]:
    filesystem, prefix = fs.FileSystem.from_uri(store.replace("s3a://", "s3://") + "/")
    return filesystem, prefix.rstrip("/")


def _random_name(prefix: str) -> str:
    return f"{prefix}-{secrets.token_hex(16)}"


def _hard_link(source_path: str, link_path: str) -> bool:
    try:
        try:
            os.link(source_path, link_path)
        except FileNotFoundError:
            os.makedirs(os.path.dirname(link_path), exist_ok=True)
            os.link(source_path, link_path)
    except OSError:
        return False
    return True


def _write_mounted(temp_path: str, path: str, content: bytes) -> None:
    """Write a temporary file, then commit it with a hard link, falling back to a rename.

    A cross-directory rename takes a filesystem-wide lock, which would serialise all tasks.
    A hard link locks only the destination directory.
    """
    fd = os.open(temp_path, os.O_WRONLY | os.O_CREAT | os.O_EXCL, 0o666)
    n_written = 0
    try:
        while n_written < len(content):
            n_written += os.write(fd, content[n_written:])
    finally:
        os.close(fd)
    if _hard_link(temp_path, path):
        os.unlink(temp_path)
    else:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        os.replace(temp_path, path)


def is_safe_relative_path(relative_path: str) -> bool:
    """Check that a path stays inside its root: no empty, ``.`` or ``..`` components."""
    return _INVALID_PATH_COMPONENTS.isdisjoint(relative_path.split("/"))


class Folder:
    """A root directory whose files are addressed by relative path.

    The root is normalised (``~``, ``..``, trailing slashes, ``file:``), and relative paths that
    would escape it are rejected. A location without a scheme is treated as a mounted path, which
    on a cluster must be mounted on every executor.
    """

    def __init__(self, location: str | os.PathLike[str]) -> None:
        location = os.fspath(location)
        if uri := _URI.fullmatch(location):
            self._store = f"{uri['scheme']}://{uri['host'] or ''}"
            path = posixpath.normpath(uri["path"] or "/")
        else:
            self._store = _LOCAL_STORE
            path = os.path.abspath(os.path.expanduser(location))
        self.path = path.rstrip("/")

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.uri!r})"

    def __truediv__(self, relative_path: str) -> Folder:
        return Folder(f"{self.uri}/{self._contained(relative_path)}")

    @property
    def uri(self) -> str:
        """The directory URI for Spark writers."""
        return self._store + self.path

    @property
    def pattern(self) -> str:
        """The glob-escaped URI for Spark readers, which treat paths as glob patterns."""
        return self._store + _GLOB_CHARACTER.sub(r"\\\1", self.path)

    @property
    def is_mounted(self) -> bool:
        return self._store == _LOCAL_STORE

    def exists(self) -> bool:
        filesystem, path = self._locate()
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def entries(self) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_folder)`` for each direct child.

        A missing directory yields nothing. Symlinks are not followed, and temporary files left by
        an interrupted :meth:`write` are excluded.
        """
        if not self.exists():
            return
        if self.is_mounted:
            children = (
                (e.name, e.is_dir(follow_symlinks=False)) for e in os.scandir(self.path)
            )
        else:
            filesystem, path = self._locate()
            infos = filesystem.get_file_info(fs.FileSelector(path))
            children = (
                (info.base_name, info.type == fs.FileType.Directory) for info in infos
            )
        yield from (
            entry for entry in children if not _PARTIAL_NAME_PATTERN.fullmatch(entry[0])
        )

    def length(self, relative_path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        filesystem, path = self._locate(relative_path)
        info = filesystem.get_file_info(path)
        return info.size if info.is_file else None

    def open(self, relative_path: str) -> NativeFile:
        filesystem, path = self._locate(relative_path)
        return filesystem.open_input_file(path)

    def read(self, relative_path: str) -> bytes | None:
        """Return the file content, or ``None`` if the file does not exist."""
        try:
            with self.open(relative_path) as file:
                return file.read()
        except OSError:
            if self.length(relative_path) is None:
                return None
            raise

    def pieces(self, relative_path: str) -> Iterator[bytes]:
        """Yield the content in chunks, for files that may not fit in memory."""
        with self.open(relative_path) as file:
            for remaining in range(file.size(), 0, -_CHUNK_BYTES):
                yield file.read(min(remaining, _CHUNK_BYTES))

    def write(
        self, relative_path: str, content: bytes, staging: Folder | None = None
    ) -> None:
        """Write a file atomically, so partial content is never visible at the final path."""
        filesystem, path = self._locate(relative_path)
        if self.is_mounted and staging:
            _write_mounted(
                f"{staging.path}/{_random_name(_PARTIAL_PREFIX)}", path, content
            )
            return
        if filesystem.type_name in _OBJECT_STORES:
            stream = filesystem.open_output_stream(path, compression=None)
        else:
            stream = self.creating(relative_path, staging)
        with stream as file:
            file.write(content)

    def overwrite(self, relative_path: str, content: bytes) -> bool:
        """Overwrite an existing file in place with small content and return whether it succeeded.

        This is many times faster than deleting and recreating the file. The content is written
        atomically, but an interruption may leave trailing bytes, so use this only in jobs that
        redo unfinished work. Files with multiple hard links are never modified.
        """
        if not self.is_mounted or len(content) > _PAGE_BYTES:
            return False
        try:
            fd = os.open(self._locate(relative_path)[1], os.O_WRONLY | os.O_NOFOLLOW)
        except OSError:
            return False
        try:
            file_stat = os.fstat(fd)
            size_changed = file_stat.st_size != len(content)
            # A partial write to an uncached page blocks while the rest is read from disk.
            page = content.ljust(_PAGE_BYTES, b"\0") if size_changed else content
            if file_stat.st_nlink != 1 or os.write(fd, page) < len(page):
                return False
            if size_changed:
                os.ftruncate(fd, len(content))
        finally:
            os.close(fd)
        return True

    @contextmanager
    def creating(
        self, relative_path: str, staging: Folder | None = None
    ) -> Iterator[NativeFile]:
        """Open a temporary file that is moved to its final path when the block completes.

        This lets concurrent attempts of the same task safely write the same file.

        Args:
            staging: Directory for the temporary file. Defaults to the destination directory.
        """
        filesystem, path = self._locate(relative_path)
        parent = path.rpartition("/")[0]
        temp_path = f"{staging._locate()[1] if staging else parent}/{_random_name(_PARTIAL_PREFIX)}"
        if staging is None:
            filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            yield file
        try:
            filesystem.move(temp_path, path)
        except OSError:
            filesystem.create_dir(parent)
            filesystem.move(temp_path, path)

    def link(self, relative_path: str, source: Folder, source_path: str) -> bool:
        """Hard-link a file from ``source``, using no extra space, and return whether it succeeded.

        The destination must be an unused path on the same mount. Writing to either path through
        this class creates a new file and leaves the other unchanged.
        """
        (_, existing_path), (_, link_path) = source._locate(source_path), self._locate(
            relative_path
        )
        both_mounted = self.is_mounted and source.is_mounted
        return (
            both_mounted
            and not os.path.islink(existing_path)
            and _hard_link(existing_path, link_path)
        )

    def staging_near(self, relative_path: str) -> RunFolder:
        """Create a hidden staging directory next to a file, to hold one task's temporary files.

        Creating a file holds the directory lock much longer than renaming one. Tasks that created
        files directly in a majority class's directory would mostly be waiting on that lock.
        """
        parent = self._contained(relative_path).rpartition("/")[0]
        return RunFolder(self / parent if parent else self, _PARTIAL_PREFIX)

    def _contained(self, relative_path: str) -> str:
        if not is_safe_relative_path(relative_path):
            raise ValueError(f"{relative_path!r} is not a plain path inside {self.uri}")
        return relative_path

    def _locate(self, relative_path: str | None = None) -> tuple[fs.FileSystem, str]:
        filesystem, prefix = _connect(self._store)
        suffix = "" if relative_path is None else "/" + self._contained(relative_path)
        return filesystem, prefix + self.path + suffix


class RunFolder(Folder):
    """A new, empty, randomly named directory owned by the current run.

    It cannot point at an existing path, so it contains only this run's files. For that reason it
    is the only kind of directory the library deletes from. When used as a context manager, it is
    deleted on exit unless a nested block has already deleted it.
    """

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__((parent / _random_name(prefix)).uri)
        filesystem, path = self._locate()
        filesystem.create_dir(path)

    def __enter__(self) -> RunFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        filesystem, path = self._locate()
        with suppress(FileNotFoundError):
            filesystem.delete_dir(path)

    def hand_over(self, relative_path: str, target: Folder) -> None:
        """Move a subdirectory of files to ``target``, an unused path on the same store."""
        filesystem, source_path = self._locate(relative_path)
        _, target_path = target._locate()
        if filesystem.type_name in _OBJECT_STORES:
            for name, _ in (self / relative_path).entries():
                filesystem.move(f"{source_path}/{name}", f"{target_path}/{name}")
        else:
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(source_path, target_path)

    def remove(self, relative_path: str) -> None:
        """Delete one of this run's files, ignoring a missing file (e.g. after a task retry)."""
        filesystem, path = self._locate(relative_path)
        with suppress(FileNotFoundError):
            filesystem.delete_file(path)
