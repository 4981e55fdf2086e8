"""Session-level helpers: the shared work folder, lineage cuts and small files."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Sinks, stream checkpoints and lineage cuts all live below it. When the setting is
    absent on a local-mode session (tests, a laptop), a fresh scratch folder is taken and
    recorded in the session; on a cluster the setting is required, because a folder local
    to the driver is not visible to executors and does not survive their loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; point it at a folder shared by the whole cluster"
            )
        root = tempfile.mkdtemp(prefix="run-")
        log.warning("%s is unset; using local scratch folder %s", _CONF_KEY, root)
        spark.conf.set(_CONF_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/bronzeflow/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from there.

    Used where a plan reuses an expensive intermediate (Python decoding, a global sort)
    so that a lost executor recomputes from the checkpoint, not from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small marker file through the cluster file system, or None if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file through the cluster file system."""
    write_bytes_file(spark, path, text.encode("utf-8"))


def write_bytes_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file through the cluster file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    When bronzeflow is installed on every node this does nothing. When it runs from a
    source checkout, the package is zipped in memory once per application, written below
    the shared checkpoint root and added with ``addPyFile`` (the programmatic form of
    ``--py-files``), so Arrow UDFs and grouped functions defined here can be unpickled on
    the executors.
    """
    import io
    import os
    import zipfile

    import bronzeflow

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(bronzeflow.__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        _SHIPPED.add(app)
        return
    buf = io.BytesIO()
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{run_folder(spark, 'code')}/bronzeflow.zip"
    write_bytes_file(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)
