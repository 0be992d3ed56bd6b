"""Session helpers: building a session for command-line runs and locating the
shared folders that jobs write to.

Jobs never invent machine-local scratch paths.  Lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``
and curated tables go under the session's warehouse folder, both of which a
cluster points at shared storage.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "panelforge.output.dir"


def build_session(master: str | None = None, app_name: str = "panelforge",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, UTC time and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_dir(spark: SparkSession) -> str:
    """Folder for curated tables: ``panelforge.output.dir``, else a folder in
    ``spark.checkpoint.dir``.  A session on one machine may have neither and uses its
    warehouse; on a cluster that is an error, as machines may not share it."""
    out = spark.conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    master = spark.sparkContext.master
    if not shared and (not master.startswith("local") or master.startswith("local-cluster")):
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} to a folder that all machines share")
    return (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/panelforge"


def ship_package(spark: SparkSession, extra_packages: tuple[str, ...] = ()) -> str:
    """Zip this package (and any ``extra_packages`` directories) and add it to
    the session with ``addPyFile``, so Python workers on every executor can
    import it whatever their working directory.  Returns the zip's path; the
    zip is made once per process."""
    import importlib
    import os
    import tempfile
    import zipfile

    cached = getattr(ship_package, "_shipped", {})
    key = (id(spark.sparkContext), extra_packages)
    if key in cached:
        return cached[key]
    here = os.path.dirname(os.path.abspath(__file__))
    roots = [here] + [os.path.abspath(p) for p in extra_packages]
    folder = tempfile.mkdtemp(prefix="panelforge-ship-")
    path = os.path.join(folder, "panelforge_bundle.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root in roots:
            base = os.path.dirname(root)
            for dirpath, _, files in os.walk(root):
                if "__pycache__" in dirpath:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(dirpath, name)
                        zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(path)
    importlib.invalidate_caches()
    cached[key] = path
    ship_package._shipped = cached
    return path
