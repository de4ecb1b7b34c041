"""Tables stored as directories of numbered, immutable batches written by Spark.

Plain Parquet has no transactions and no ``UPDATE``. Jobs need three guarantees from a table:
writes are atomic, retried micro-batches are idempotent, and a failed overwrite leaves the previous
data readable. Committing ``batch=N`` directories by rename provides all three.
Each table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.sources.folders import Folder, parse_name_numbers
from candlewick.sources.tables import stream_parquet

COMPACTION_INTERVAL = 10

_BATCH_COL = "batch"
# An empty marker file next to the batch directories records that a batch supersedes all earlier
# batches from a given ID onward. It is created before its batch is committed and is ignored until then.
_COMPACTION_MARKER_TEMPLATE = "_batch_{}_replaces_from_{}"


def format_batch_name(batch_id: int | str) -> str:
    """Return the directory name for a batch ID."""
    return f"{_BATCH_COL}={batch_id}"


class Table:
    """A table that supports appends and full overwrites, with optional tiered compaction.

    With ``fold_every=10``, every 10th batch compacts the previous 9, every 100th the previous 99,
    and so on. This keeps the number of batches to scan small while rarely rewriting old rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        fold_every: int | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.fold_every = fold_every
        self.sort_by = list(sort_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID ``before``."""
        return self._scan(self._live_batches(before)).drop(_BATCH_COL)

    def read_partitions_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but prune the scan to the partition values present in ``df``."""
        return self._scan(self._live_batches(before), partitions_of=df).drop(_BATCH_COL)

    def stream(self) -> DataFrame:
        """Stream rows appended to an unpartitioned Parquet table. Compaction re-emits rows."""
        self.folder.create()
        return stream_parquet(self.spark, self.folder.uri, self.schema.toDDL())

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, filling missing columns with null. Skip batch IDs already committed."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        compaction_span = 1
        while (
            self.fold_every
            and (batch_id + 1) % (compaction_span * self.fold_every) == 0
        ):
            compaction_span *= self.fold_every
        if compaction_span == 1:
            self._write(df, batch_id, replaces_from=None)
            return
        start_id = batch_id + 1 - compaction_span
        ids_to_compact = [
            prior_id
            for prior_id in self._live_batches(batch_id)
            if prior_id >= start_id
        ]
        versions_df = self._scan(ids_to_compact).union(
            df.to(self.schema).withColumn(_BATCH_COL, F.lit(batch_id))
        )
        compacted_df = self._current(versions_df, len(ids_to_compact) + 1)
        # Extend the range to cover anything the compacted batches had already superseded.
        start_id_by_batch = self._batches()
        start_id = min(
            [start_id, *(start_id_by_batch[prior_id] for prior_id in ids_to_compact)]
        )
        self._write(
            compacted_df.hint("rebalance", *self.partition_by),
            batch_id,
            replaces_from=start_id,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, self.next_batch(), replaces_from=0)

    def clear(self) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._write(None, self.next_batch(), replaces_from=0)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self.folder.has(format_batch_name(batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID, above all committed batches and attempted replacements."""
        names = self.folder.names()
        used_ids = parse_name_numbers(
            names, format_batch_name("{}")
        ) + parse_name_numbers(names, _COMPACTION_MARKER_TEMPLATE)
        return max(used_ids, default=[-1])[0] + 1

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._scan([batch_id]).drop(_BATCH_COL)

    def current_folders(self) -> list[str]:
        """Return the active batch directories, newest first, for readers outside Spark."""
        return [
            self.folder.child(format_batch_name(batch_id))
            for batch_id in self._live_batches(None)
        ]

    def superseded(self) -> list[str]:
        """Return the superseded batch directories, which a retention policy can expire."""
        superseded_ids = sorted(set(self._batches()) - set(self._live_batches(None)))
        return [
            self.folder.child(format_batch_name(batch_id))
            for batch_id in superseded_ids
        ]

    def _batches(self) -> dict[int, int]:
        """Map each batch ID, ascending, to the earliest ID it covers. Lists the directory once."""
        names = self.folder.names()
        start_id_by_batch = dict(parse_name_numbers(names, _COMPACTION_MARKER_TEMPLATE))
        return {
            n: start_id_by_batch.get(n, n)
            for (n,) in parse_name_numbers(names, format_batch_name("{}"))
        }

    def _live_batches(self, before: int | None) -> list[int]:
        active_ids = []
        for batch_id, start_id in reversed(self._batches().items()):
            if before is None or batch_id < before:
                active_ids.append(batch_id)
                before = start_id
        return active_ids

    def _current(self, df: DataFrame, num_batches: int) -> DataFrame:
        """Resolve rows from ``num_batches`` batches to their current state. Keeps all by default."""
        return df.drop(_BATCH_COL)

    def _scan(
        self, batch_ids: list[int], partitions_of: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add(_BATCH_COL, "long")
        if not batch_ids:
            return self.spark.range(0).limit(0).select().to(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        paths = [
            self.folder.child(format_batch_name(batch_id)) for batch_id in batch_ids
        ]
        df = reader.load(paths, self.file_format)
        if partitions_of is not None and self.partition_by:
            partition_values = partitions_of.agg(
                *map(F.collect_set, self.partition_by)
            ).first()
            for name, values in zip(self.partition_by, partition_values, strict=True):
                df = df.filter(F.col(name).isin(values))
        return df.select(*schema.names) if self.partition_by else df

    def _write(
        self, df: DataFrame | None, batch_id: int, replaces_from: int | None
    ) -> None:
        if self.has_batch(batch_id):
            return
        with self.folder.publishing(format_batch_name(batch_id)) as staging_dir:
            if df is None:
                self.folder.touch(f"{staging_dir}/_EMPTY")
            else:
                df = df.to(self.schema)
                if self.sort_by:
                    df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
                writer = df.write.partitionBy(*self.partition_by)
                writer.save(self.folder.child(staging_dir), self.file_format)
            if replaces_from is not None:
                self.folder.touch(
                    _COMPACTION_MARKER_TEMPLATE.format(batch_id, replaces_from)
                )


class KeyedTable(Table):
    """A merge-on-read table that returns the row from the latest batch for each key.

    Partition columns must be derivable from the key, e.g. a date from a timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, schema, partition_by, fold_every=fold_every)
        self.key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._live_batches(before)
        return self._current(self._scan(batch_ids), len(batch_ids))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each given key, scanning only the matching partitions."""
        batch_ids = self._live_batches(before)
        df = self._scan(batch_ids, partitions_of=keys_df)
        return self._current(df.join(keys_df, self.key, "left_semi"), len(batch_ids))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones. ``df`` must have one row per key."""
        self.append(df, batch_id)

    def _current(self, df: DataFrame, num_batches: int) -> DataFrame:
        if num_batches > 1:
            group_cols = [*self.key, *self.partition_by]
            value_struct = F.struct(
                *(name for name in self.schema.names if name not in group_cols)
            )
            latest_df = df.groupBy(*group_cols).agg(
                F.max_by(value_struct, _BATCH_COL).alias("row")
            )
            df = latest_df.select(*group_cols, "row.*")
        return df.select(*self.schema.names)
