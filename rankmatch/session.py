"""Session construction and the shared working folder for written tables and checkpoints."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC timestamps, adaptive execution with
# runtime skew splitting for joins, and a columnar state store for streams.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rankmatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs
    never fall back to a machine-local temporary folder: on a cluster only the
    shared folder survives the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        # A single-machine session has no cluster folder: use a fresh local one,
        # registered on the context so every later job of the session shares it.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankmatch-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared folder.

    The same job over the same inputs always gets the same folder, so a rerun
    resumes from its checkpoint instead of starting over.
    """
    from . import __version__
    digest = hashlib.sha1("|".join(os.path.abspath(i) if "://" not in i else i
                                   for i in inputs).encode()).hexdigest()[:12]
    # The package version is part of the folder: a release that changes a job's
    # sinks or state starts from its own checkpoint instead of an older layout.
    return f"{shared_dir(spark)}/rankmatch-{__version__}/{job}-{digest}"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job, under the job's folder: a run never
    replaces files another run wrote."""
    import uuid
    return f"{job_dir(spark, job, *inputs)}/run-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    For an input that several branches of one job read (for instance decoded
    requests, which positions read twice): the costly upstream work (JSON
    parsing, deduplication, the history join) runs once, and a lost executor
    re-reads the written table instead of recomputing it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python code on executors (the skill sweep, user
    strategies, text corpora) need it there; this zips the package's sources
    and adds the archive with ``addPyFile``, as ``spark-submit --py-files`` would.
    Harmless when the package is already installed on the workers.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg)
    archive = os.path.join(tempfile.mkdtemp(prefix="rankmatch-code-"), "rankmatch.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
