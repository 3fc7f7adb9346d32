"""File utilities for accessing shared storage from both the driver and executors."""

import functools
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Matches the path suffix of a temporary file that `create_file` has not yet committed.
TEMP_FILE_PATTERN = "/_drafts/_[0-9a-f]{32}$"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default scheme and authority so tasks do not resolve it against local disk."""
    file_system, hadoop_path = hadoop_location(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters for Spark readers; file names such as 'VA [08-2024].xlsx' are common."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def hadoop_location(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to an Arrow file system and a path within it."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    file_system, root = _get_filesystem(
        _ARROW_SCHEMES.get(scheme, scheme), authority or ""
    )
    return file_system, root.rstrip("/") + path


@functools.cache
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def list_folder(uri: str, recursive: bool = False) -> list[fs.FileInfo]:
    """List a folder's contents, or return an empty list if it does not exist."""
    file_system, path = locate(uri)
    return file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = locate(uri)
    file_system.create_dir(path)


def get_file_info(uri: str) -> fs.FileInfo:
    """Return the metadata for a path, with type `NotFound` if it does not exist."""
    file_system, path = locate(uri)
    return file_system.get_file_info(path)


def is_folder(file_info: fs.FileInfo) -> bool:
    """Return whether `file_info` describes a folder."""
    return file_info.type == fs.FileType.Directory


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    return get_file_info(uri).type != fs.FileType.NotFound


def file_size(uri: str) -> int | None:
    """Return the size of a file in bytes, or None if it does not exist."""
    return get_file_info(uri).size


def move_file(source: str, target: str) -> None:
    """Move a file within the same file system."""
    make_folder(posixpath.dirname(target))
    file_system, path = locate(source)
    file_system.move(path, locate(target)[1])


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet. Uses Hadoop because Arrow cannot do this on object stores."""
    (file_system, source_path), (_, target_path) = hadoop_location(
        spark, source
    ), hadoop_location(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, path = locate(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Open an output stream that writes `folder/name` atomically.

    Data is written to a temporary file under `folder/_drafts` and renamed on close. A lost executor therefore
    leaves no partial file at the target path, and a retried task can safely overwrite it.
    """
    file_system, root = locate(folder)
    temp_path = f"{root}/_drafts/_{uuid.uuid4().hex}"
    target = f"{root}/{name}"
    for path in (temp_path, target):
        file_system.create_dir(posixpath.dirname(path))
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            yield stream
        file_system.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def write_file(folder: str, name: str, content: bytes) -> str:
    """Atomically write `content` to `folder/name` and return that path."""
    with create_file(folder, name) as stream:
        stream.write(content)
    return f"{folder}/{name}"
