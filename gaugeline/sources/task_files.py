"""Reading and writing shared files from inside tasks."""

import io
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Hadoop qualifies it, and the path within that system."""
    scheme, authority, rest = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{authority}{quote(rest)}")


def read_range(path: str, offset: int, size: int) -> bytes:
    """Exactly ``size`` bytes of a file, from ``offset`` on."""
    system, location = _resolve_path(path)
    with system.open_input_file(location) as source:
        data = source.read_at(size, offset)
    if len(data) != size:
        raise EOFError(f"{path} ends before byte {offset + size}")
    return data


def read_lines(path: str) -> Iterator[str]:
    """The lines of a UTF-8 file, without their endings."""
    system, location = _resolve_path(path)
    with system.open_input_stream(location, compression=None) as source:
        for line in io.TextIOWrapper(source, "utf-8-sig", errors="replace"):
            yield line.removesuffix("\n")


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, making its folder if need be."""
    system, location = _resolve_path(path)
    system.create_dir(posixpath.dirname(location))
    return system.open_output_stream(location, compression=None)
