"""Tables that micro-batches update, safely across restarts.

Each micro-batch writes its own rows into a folder named by its batch id;
readers merge the newest compacted snapshot with the batch folders after
it.  A batch that is replayed after a restart finds its folder complete and
leaves it alone, so no batch is applied twice, and a batch that stopped
half-way is written again, so none is lost.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from taxilens.plans.reports import publish
from taxilens.session import is_complete, path_exists

_BATCH = re.compile(r"^batch=(\d+)$")
_EPOCH = re.compile(r"^epoch=(\d+)$")
# Delta folders are grouped by this many batches, so that a read lists only
# the groups after the latest snapshot, however long the stream has run.
EPOCH_BATCHES = 1000


def _list_status(spark: SparkSession, path: str) -> list:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)


def _children(spark: SparkSession, path: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    """(number, name) of the sub-folders of ``path`` whose names match ``pattern``."""
    if not path_exists(path):
        return []
    names = [s.getPath().getName() for s in _list_status(spark, path)]
    return sorted((int(m.group(1)), n) for n in names if (m := pattern.match(n)))


def _complete_children(spark: SparkSession, path: str, pattern: re.Pattern) -> list[int]:
    """Numbers of the complete sub-folders of ``path`` whose names match ``pattern``."""
    return [num for num, name in _children(spark, path, pattern)
            if is_complete(f"{path}/{name}")]


class MergeOnReadTable:
    """A large table that micro-batches upsert without rewriting it.

    Each batch writes only its own rows to ``delta/batch=<id>``; reading
    merges the newest snapshot with the deltas after it using ``merge``
    (for example, newest version per key).  Every ``compact_every`` batches
    the merged result is written as ``snapshot/batch=<id>``, so reads stay
    bounded while each batch costs only its own size.  Replayed batches find
    their folders complete and change nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema, merge,
                 compact_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every

    def _folder(self, kind: str, batch_id: int) -> str:
        if kind == "delta":
            return (f"{self.path}/delta/epoch={batch_id // EPOCH_BATCHES:08d}"
                    f"/batch={batch_id:012d}")
        return f"{self.path}/{kind}/batch={batch_id:012d}"

    def _deltas_after(self, base: int) -> list[int]:
        found = []
        for epoch, name in _children(self.spark, f"{self.path}/delta", _EPOCH):
            if (epoch + 1) * EPOCH_BATCHES > base + 1:
                found += _complete_children(self.spark, f"{self.path}/delta/{name}", _BATCH)
        return [i for i in found if i > base]

    def _merged(self, upto: int | None = None) -> DataFrame:
        def within(ids):
            return [i for i in ids if upto is None or i <= upto]
        snapshots = within(_complete_children(self.spark, f"{self.path}/snapshot", _BATCH))
        base = snapshots[-1] if snapshots else -1
        deltas = within(self._deltas_after(base))
        paths = ([self._folder("snapshot", base)] if snapshots else []) + [
            self._folder("delta", i) for i in deltas]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def append(self, batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(*self.schema.names), self._folder("delta", batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            publish(self._merged(batch_id), self._folder("snapshot", batch_id))

    def read(self, upto: int | None = None) -> DataFrame:
        """The table now, or as it was after batch ``upto``."""
        return self._merged(upto)
