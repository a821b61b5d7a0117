"""Where written tables live, and the small file-system steps that publish them.

Tables are written below the shared folder the cluster names in
``spark.checkpoint.dir``, never below a machine-local temporary folder.  Each
source folder gets its own namespace so that builds over different inputs do
not overwrite each other.

Publishing uses two rules that make a version switch atomic for readers:

* a written table counts as complete only when Spark's job commit left its
  ``_SUCCESS`` marker;
* pointer files name versions; the greatest one is current, and a switch adds
  a new pointer file, so readers never see a missing or half-written pointer.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "distinctstar"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def namespace(spark: SparkSession, source_dir: str) -> str:
    """Folder for everything built from the tables in ``source_dir``."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{digest}"


class FileSystem:
    """Thin access to the Hadoop file system behind a path, for markers and pointers."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def is_committed(self, table_path: str) -> bool:
        """True when a Spark write to ``table_path`` finished its job commit."""
        return self.exists(f"{table_path.rstrip('/')}/_SUCCESS")

    def read_text(self, path: str) -> str | None:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_new(self, path: str, text: str) -> None:
        """Create ``path`` with ``text``; it appears complete or not at all."""
        fs, jpath = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, jpath):
            raise RuntimeError(f"could not publish {path}")

    def publish_pointer(self, pointer_dir: str, version: str) -> None:
        """Make ``version`` current by adding a new, greater pointer file.

        Pointer files are never rewritten, so a reader sees either the previous
        greatest file or the new one, never a missing or half-written pointer.
        """
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.write_text_new(f"{pointer_dir.rstrip('/')}/{name}", version)

    def current_pointer(self, pointer_dir: str) -> str | None:
        fs, jpath = self._fs(pointer_dir)
        if not fs.exists(jpath):
            return None
        names = sorted(
            status.getPath().getName()
            for status in fs.listStatus(jpath)
            if status.isFile() and not status.getPath().getName().endswith(".tmp")
        )
        if not names:
            return None
        return self.read_text(f"{pointer_dir.rstrip('/')}/{names[-1]}")

    def list_dirs(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()
        )

    def names(self, path: str) -> list[str]:
        """The visible files and folders directly below ``path``."""
        fs, jpath = self._fs(path)
        found = fs.listStatus(jpath) if fs.exists(jpath) else []
        return sorted(n for n in (status.getPath().getName() for status in found) if not n.startswith(("_", ".")))

    def data_files(self, paths: list[str]) -> list[str]:
        """All data files at or below ``paths``, each as its path, size and modification time."""
        parts = []
        for path in sorted(paths):
            fs, jpath = self._fs(path)
            files = fs.listFiles(jpath, True)
            while files.hasNext():
                status = files.next()
                if not status.getPath().getName().startswith(("_", ".")):
                    parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        return sorted(parts)

    def fingerprint(self, paths: list[str]) -> str:
        """Digest of the sizes and modification times of all data files at or below ``paths``."""
        return hashlib.sha1("\n".join(self.data_files(paths)).encode("utf-8")).hexdigest()[:16]

    def is_folder(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.getFileStatus(jpath).isDirectory())
