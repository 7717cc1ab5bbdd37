"""File access for Python tasks through PyArrow, using the fully qualified paths from Spark's file systems."""

import re
import sys
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnsupportedFileSystemError(OSError):
    """Raised when Arrow has no file system client for a path's URI scheme."""


def resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified path to its Arrow file system and the path within that file system."""
    scheme, authority, fs_path = re.fullmatch(
        r"([^:/]+):(//[^/]*)?(.*)", path, re.DOTALL
    ).groups("//")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), fs_path or "/"
    try:
        fs, root = pyarrow.fs.FileSystem.from_uri(
            f"{re.sub('^s3[an]$', 's3', scheme)}:{authority}/"
        )
    except (OSError, pa.ArrowException) as error:
        raise UnsupportedFileSystemError(
            f"Arrow cannot open {path}: {error}"
        ) from error
    return fs, root.rstrip("/") + fs_path


def entries_of(system: pyarrow.fs.FileSystem, folder: str) -> list[pyarrow.fs.FileInfo]:
    """List a directory non-recursively, excluding the checksum files that Hadoop writes next to local files."""
    entries = system.get_file_info(
        pyarrow.fs.FileSelector(folder, allow_not_found=True)
    )
    checksum_names = {f".{entry.base_name}.crc" for entry in entries}
    return [entry for entry in entries if entry.base_name not in checksum_names]


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def mapped(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped on a local or mounted file system and read into memory otherwise."""
    fs, fs_path = resolve_filesystem(path)
    with (
        pa.memory_map(fs_path)
        if fs.type_name == "local"
        else fs.open_input_file(fs_path)
    ) as file:
        return file.read_buffer()


def write_if_absent(path: str, content: bytes | memoryview) -> None:
    """Write a file atomically, unless it already exists, for example from another attempt of the same task."""
    fs, fs_path = resolve_filesystem(path)
    if fs.get_file_info(fs_path).is_file:
        return
    fs.create_dir(fs_path.rpartition("/")[0])
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, fs_path)
