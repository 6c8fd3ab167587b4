"""Set up Python workers by shipping this package to executors and limiting Arrow batch size."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from bondsieve.storage.files import Folder
from bondsieve.storage.scratch import create_scratch_dir

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 << 20

_PACKAGE = "bondsieve"
_ARCHIVE = f"{_PACKAGE}-sources.zip"
_UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and limit Arrow batch size unless already configured.

    The operators' working memory is a small multiple of one batch, or of one row if it is larger.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    with _UPLOAD_LOCK:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            _upload_sources(spark)


def _upload_sources(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files(_PACKAGE), _PACKAGE)
    folder = Folder(spark, create_scratch_dir(spark, "sources"))
    folder.write_bytes(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(_ARCHIVE))


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
