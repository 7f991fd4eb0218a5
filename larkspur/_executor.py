"""Make functions that run on executors travel with their tasks.

Executors may not have this package installed, so modules whose functions run inside
``mapInArrow`` are pickled by value instead of by reference.
"""

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of module ``module_name`` by value when they are sent to executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_with_tasks(__name__)


def arrow_filesystem(uri: str):
    """``pyarrow.fs`` filesystem and path for a Hadoop-style URI (s3a:// and s3n:// map to
    s3://; local paths and file:// pass through)."""
    import re

    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
