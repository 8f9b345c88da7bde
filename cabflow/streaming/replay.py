"""Replay historical data through a streaming job in arrival order."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame

from cabflow.sources.filesystem import Folder
from cabflow.streaming.runner import Output, StreamOptions, running


class Replay:
    """Replays a table into ``stream`` by partition, in lexicographic order of partition values.

    ``lot`` is the partition expression, usually the arrival date. The table is staged under the
    new folder ``path`` in one parallel write. Partitions are then moved into the source folder
    with one rename per batch, so a batch can contain any number of files, and batch boundaries
    do not depend on file sizes or the cluster.
    """

    def __init__(self, rows: DataFrame, lot: Column, path: str):
        self._rows = rows
        spark = rows.sparkSession
        self._root = Folder(spark, path)
        self._staged = self._root / "staged"
        staging_df = rows.withColumn("replay_lot", lot)
        staging_df.write.partitionBy("replay_lot").parquet(self._staged.path)
        self._feed = (self._root / "feed").create()
        self.stream = spark.readStream.schema(rows.schema).parquet(
            self._feed.path, recursiveFileLookup=True
        )

    def batches(self, partitions_per_batch: int = 1) -> list[Sequence[str]]:
        """Group the staged partitions into batches, or return one empty batch if none remain."""
        return list(batched(self._staged.names(), partitions_per_batch)) or [()]

    def release(self, partitions: Sequence[str]) -> None:
        """Atomically publish partitions to the stream, or an empty batch if none are given."""
        batch_name = f"{len(self._feed.names()):06d}"
        batch_dir = self._root / batch_name
        if not partitions:
            self._rows.limit(0).write.parquet(batch_dir.path)
        for partition in partitions:
            (self._staged / partition).move_to(batch_dir.create() / partition)
        batch_dir.move_to(self._feed / batch_name)

    def play(
        self,
        outputs: Iterable[Output],
        batches: Sequence[Sequence[str]],
        checkpoint_root: str,
    ) -> None:
        """Start the outputs, run exactly one micro-batch per entry in ``batches``, and stop them.

        An output that writes a shared log must precede its consumers. Spark finalizes a window one
        batch after the watermark passes it, so end with an empty batch to emit the last windows.
        """
        # No-data micro-batches would advance the watermark nondeterministically.
        options = StreamOptions(checkpoint_root, "0 seconds", idle_batches=False)
        with running(outputs, options) as queries:
            for partitions in batches:
                self.release(partitions)
                for query in queries:
                    query.processAllAvailable()
