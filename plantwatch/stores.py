"""Writing of binary files from Spark tasks, in any store that pyarrow can open."""

import uuid

import pyarrow.fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


class NewFile:
    """A file that appears under its name only once it is complete, so a lost or repeated task leaves no torn file."""

    def __init__(self, folder: str, name: str):
        self.store, self.folder = open_store(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.path, self.name = f"{folder}/{name}", name
        self.draft = f"{self.folder}/.{name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.draft)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def finish(self) -> str:
        self.out.close()
        self.store.move(self.draft, f"{self.folder}/{self.name}")
        return self.path
