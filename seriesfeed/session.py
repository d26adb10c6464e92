"""Session settings and the shared working folder used for tables a job writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "seriesfeed", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC wall clock, AQE, Arrow, no UI.

    Streaming state (every open hour of every series, for the whole lag) goes to RocksDB with
    changelog checkpoints unless the cluster already names a state store: it lives on local disk
    instead of the executor heap, and each micro-batch uploads only its changes. A checkpoint keeps
    the provider it was started with.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (builder
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.execution.arrow.pyspark.enabled", "true")
             .config("spark.ui.enabled", "false")
             .getOrCreate())
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables, receipts and streaming checkpoints below it. Only a local-mode session
    without the setting gets a fresh temporary folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="seriesfeed-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/seriesfeed/{job}/{uuid.uuid4().hex}"


_SHIPPED_TO: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers that do not have it installed.

    Code that runs Python on the executors (the batch sender, the transports) is pickled by
    reference, so the workers import ``seriesfeed``. The package is zipped once per session into
    the shared folder and added with ``addPyFile``; a cluster that installs the package anyway
    loses nothing.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED_TO:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{new_work_dir(spark, 'pylib')}/seriesfeed.zip"
    filesystem, path = arrow_filesystem(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED_TO.add(app)


def arrow_filesystem(path: str):
    """A pyarrow filesystem and plain path for a Hadoop-style path (``file:``, ``hdfs://``, ``s3://``...)."""
    from pyarrow import fs

    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return fs.LocalFileSystem(), rest
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
