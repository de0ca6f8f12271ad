"""Files that Python tasks write and read themselves, in folders that the driver and all executors reach."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

#: A file by which a task knows the folder that the driver made.
MARKER = "_shared"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path there."""
    return fs.FileSystem.from_uri(uri)


def shared_folder(spark: SparkSession, folder: str) -> str:
    """Make ``folder`` and return its URI for tasks.

    A folder without a scheme lies on the cluster's default file system, as everywhere in Spark.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    uri = arrow_uri(full)
    store, root = opened(uri)
    store.create_dir(root, recursive=True)
    store.open_output_stream(f"{root}/{MARKER}").close()
    return uri


def arrow_uri(full: str) -> str:
    """A Hadoop URI as pyarrow writes it."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", full))


def opened_shared(uri: str) -> tuple[fs.FileSystem, str]:
    """As ``opened``, for a folder that ``shared_folder`` made; an error if this machine sees another one."""
    store, root = opened(uri)
    if store.get_file_info(f"{root}/{MARKER}").type != fs.FileType.File:
        raise FileNotFoundError(f"{uri} is not shared by driver and executors; set spark.checkpoint.dir to a folder that is")
    return store, root
