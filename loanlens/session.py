"""Where a job keeps what it writes: fitted models, feature tables, stream state.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loanlens jobs")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="loanlens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a directory, and return the root."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def data_tag(data_dir: str) -> str:
    """A short stable name for a data folder, so artefacts of different inputs never mix."""
    path = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    return hashlib.sha1(path.encode()).hexdigest()[:12]


# Bumped whenever the layout or meaning of stored artefacts changes, so a new
# release never reads artefacts written by an older one.
ARTEFACT_VERSION = "v3"


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A path for artefacts derived from ``data_dir``."""
    return "/".join([checkpoint_root(spark), "loanlens", ARTEFACT_VERSION, data_tag(data_dir), *parts])


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new path at every call, so a result that was returned stays readable after the next run."""
    return f"{work_path(spark, data_dir, *parts)}-{uuid.uuid4().hex}"


def new_path(spark: SparkSession, name: str) -> str:
    """A new path for an artefact that belongs to no data folder."""
    return f"{checkpoint_root(spark)}/loanlens/{ARTEFACT_VERSION}/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the loanlens package importable in Python workers (once per application).

    Stages that run Python on executors (pandas functions) refer to loanlens
    functions by module, so the package is zipped and added to the job's
    Python path, as ``--py-files`` would do.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    target_dir = local_root if "://" not in local_root and os.path.isdir(os.path.dirname(local_root) or "/") \
        else tempfile.mkdtemp(prefix="loanlens-pkg-")
    os.makedirs(os.path.join(target_dir, "loanlens-pkg"), exist_ok=True)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("loanlens", os.path.relpath(full, pkg_dir)))
    digest = hashlib.sha1(buf.getvalue()).hexdigest()[:12]
    path = os.path.join(target_dir, "loanlens-pkg", f"loanlens-{digest}.zip")
    if not os.path.exists(path):
        with open(path, "wb") as fh:
            fh.write(buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)
