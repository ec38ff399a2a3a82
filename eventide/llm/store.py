"""Numpy arrays in the job's shared folder, written by tasks and memory-mapped by workers.

A task may run twice (lost executor, speculation): each attempt writes a file of its own
and then renames it to the final name, so readers see one whole file whichever attempt won.
"""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, given as Spark names it: a URI or a plain path."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, array: np.ndarray) -> None:
    """Save ``array`` as ``folder/name.npy``; the folder may be any URI pyarrow can open."""
    files, path = located(folder)
    files.create_dir(path, recursive=True)
    attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(attempt) as out:
        np.save(out, np.ascontiguousarray(array))
    files.move(attempt, f"{path}/{name}.npy")


def mapped(path: str) -> np.ndarray:
    with pa.memory_map(path) as file:
        data = file.read_buffer()
    header = io.BytesIO(data[:1024].to_pybytes())
    np.lib.format.read_magic(header)
    shape, _, dtype = np.lib.format.read_array_header_1_0(header)
    return np.frombuffer(data, dtype, offset=header.tell()).reshape(shape)


class OpenArrays(dict):
    """Arrays of one folder by name, mapped when first asked for; the system allows only so many at once."""

    def __init__(self, folder: str, most: int = 16_384):
        self.folder, self.most = folder, most

    def __missing__(self, name: str) -> np.ndarray:
        if len(self) >= self.most:
            self.clear()
        self[name] = open_array(self.folder, name)
        return self[name]


def open_array(folder: str, name: str) -> np.ndarray:
    """Memory-map ``folder/name.npy``.

    A folder mounted on the machine is mapped in place. Otherwise the file is copied to
    the worker's own disk first and unlinked once mapped, so nothing is left behind. A mapped
    array keeps no file open, so a worker can hold more of them than it may open files.
    """
    files, path = located(folder)
    if isinstance(files, fs.LocalFileSystem):
        return mapped(f"{path}/{name}.npy")
    handle, copy = tempfile.mkstemp(suffix=".npy")
    os.close(handle)
    try:
        fs.copy_files(f"{path}/{name}.npy", copy, source_filesystem=files, destination_filesystem=fs.LocalFileSystem())
        return mapped(copy)
    finally:
        with contextlib.suppress(OSError):
            os.unlink(copy)


def shard_bits(texts: DataFrame, bytes_each: int = 32 << 20) -> int:
    """How many leading hash bits to shard by, so that a shard covers about ``bytes_each`` of ``text``.

    The size sets only how finely the work is cut, never what a job returns.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(20, max(5, (size // bytes_each).bit_length()))


def shard_slices(sorted_hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """(shard, start, end) of each shard present in an ascending array of uint64 hashes."""
    edges = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    cuts = [0, *np.searchsorted(sorted_hashes, edges).tolist(), len(sorted_hashes)]
    return [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the ascending array ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1, np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
