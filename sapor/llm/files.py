"""Files that tasks write to, and read from, the shared work folder.

Every attempt of a task writes under a name of its own and returns that name,
so a repeated attempt can't damage a file that another one has finished.
"""

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or local path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def new_file(folder: str, ending: str) -> str:
    """A name in ``folder`` that no other task attempt uses; the folder is made if it is missing."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def create(uri: str):
    system, path = locate(uri)
    return system.open_output_stream(path, compression=None)


def read(uri: str):
    system, path = locate(uri)
    return system.open_input_file(path)
