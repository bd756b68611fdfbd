"""Folders that pass from one state to the next as a whole.

The state of a folder is a list of names, such as the valid parts of a table or
the published document.  Each state is a small numbered file; the newest one
holds.  It appears by a rename once all that it names is complete, so readers
find the old state or the new one, and a writer that stops half way changes
nothing.  A folder has one writer at a time.  What the newest state does not
name can be deleted once no reader uses it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _file(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/_states/{number:012d}.json"


def _newest(spark: SparkSession, folder: str) -> int:
    """The last number in use, 0 for none.  Numbers have no gaps, so it is found
    by halving, however many there are."""
    def used(number: int) -> bool:
        where, files = _hadoop(spark, _file(folder, number))
        return files.exists(where)

    high = 1
    while used(high):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if used(middle) else (low, middle)
    return low


def current_state(spark: SparkSession, folder: str) -> list[str]:
    """The names that hold now; none before the first switch."""
    number = _newest(spark, folder)
    if not number:
        return []
    where, files = _hadoop(spark, _file(folder, number))
    stream = files.open(where)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch_state(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make ``names`` the folder's state."""
    target, files = _hadoop(spark, _file(folder, _newest(spark, folder) + 1))
    draft, _ = _hadoop(spark, f"{folder.rstrip('/')}/_states/.draft-{uuid.uuid4().hex}")
    stream = files.create(draft)
    try:
        stream.write(bytearray(json.dumps(names).encode()))
    finally:
        stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"{folder} was switched by another writer")


def new_name(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"
