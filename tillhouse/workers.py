"""Setup for Python code on the executors: package distribution, Arrow batch size limits and file system access."""

from __future__ import annotations

import io
import re
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse import files
from tillhouse.session import create_scratch_folder

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Vectorised code uses tens of times its batch size in memory, outside the memory that Spark manages.
_MAX_ARROW_BATCH_BYTES = 2 << 20

_URI_PATTERN = re.compile(
    r"(?P<scheme>\w+):(//(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
# Maps Hadoop file system schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and cap the Arrow batch size unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(_MAX_ARROW_BATCH_BYTES))
    if spark.sparkContext not in _prepared_contexts:
        path = files.qualify_path(
            spark, f"{create_scratch_folder(spark, 'code')}/tillhouse-workers.zip"
        )
        files.create_file(spark, path, _zip_package())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``files.qualify_path`` to an Arrow file system and the path within it."""
    uri_match = _URI_PATTERN.fullmatch(qualified_path)
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_match["path"]


def _zip_package() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
