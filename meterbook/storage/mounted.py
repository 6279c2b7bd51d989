"""Atomic file writes on a mounted file system, so readers never see a partial file.

Attempts of the same task can run concurrently, so each writes its own temporary file.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark import cloudpickle

BLOCK_BYTES = 2**20

# Pickle this small module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write(path: str, contents: Iterable[bytes]) -> None:
    """Atomically write ``contents`` to ``path``."""
    temp_path = f"{_ensure_folder(path)}/.{uuid4().hex}"
    with open(temp_path, "xb") as file:
        file.writelines(contents)
    os.rename(temp_path, path)


def blocks(path: str) -> Iterator[bytes]:
    """Yield a file's contents in blocks of at most ``BLOCK_BYTES``."""
    with open(path, "rb") as file:
        while block := file.read(BLOCK_BYTES):
            yield block


def link_or_copy(source: str, target: str) -> None:
    """Create ``target`` as a hard link to the newly written ``source``, falling back to a copy.

    A linked file is made read-only, since editing it through one path would also change the other.
    """
    _ensure_folder(target)
    try:
        os.link(source, target)
        os.chmod(target, os.stat(target).st_mode & 0o555)
    except OSError:
        write(target, blocks(source))


def _ensure_folder(path: str) -> str:
    parent_dir = os.path.dirname(path)
    if not os.path.isdir(parent_dir):
        os.makedirs(parent_dir, exist_ok=True)
    return parent_dir
