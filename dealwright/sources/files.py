"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._to_path(path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._entry(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        entries = self._fs.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files that end in ``old_suffix`` to end in ``new_suffix``."""
        for path in (entry.getPath() for entry in self._fs.listStatus(self._location)):
            if (name := path.getName()).endswith(old_suffix):
                self._fs.rename(
                    path, self._entry(name.removesuffix(old_suffix) + new_suffix)
                )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        target = self._entry(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _entry(self, name: str):
        return self._to_path(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``, deleted when the application exits.

    These are the only folders that this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/dealwright-{uuid4().hex}")
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
