"""File utilities built on the Hadoop FileSystem API, so they work with any storage configured for Spark."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Name prefix for temporary files that are still being written.
UNFINISHED = ".unfinished-"


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI, separated by single slashes."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield a directory's entry names so callers can stop early. Yield nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def walk_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the relative paths of all files under a directory, depth first."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if entry.isDirectory():
                yield from (
                    f"{name}/{path}" for path in walk_files(spark, join(folder, name))
                )
            else:
                yield name


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = True
) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write.

    If ``replace`` is false and the file exists, leave it unchanged and raise :class:`FileExistsError`.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    temp_path = hadoop.Path(hadoop_path.getParent(), f"{UNFINISHED}{uuid4().hex}")
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    try:
        with closing(fs.create(temp_path)) as stream:
            stream.write(text.encode("utf-8"))
        hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )
    except Exception as error:
        fs.delete(temp_path, False)
        if not replace and fs.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


class TemporaryFolder:
    """A randomly named temporary directory. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = join(parent, f"{label}-{uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
