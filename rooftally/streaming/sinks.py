"""A Parquet streaming sink with exactly-once appends and upserts."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rooftally.runtime import create_small_df
from rooftally.sources.folders import CommitLog, Folder

_BUCKET_COUNT = 64
# Compaction opens every active change file, which is not worth the cost for fewer buckets.
_MIN_BUCKETS_TO_COMPACT = 4
_LAYOUT_FILE = "layout.json"


@dataclass
class _CommitRange:
    """Commits `first` through `last`, whose rows are valid for the buckets in the half-open range [`low`, `high`)."""

    kind: str
    first: int
    last: int
    low: int
    high: int
    bucket_bytes: float = 0


@dataclass
class _Layout:
    """Table metadata carried between commits. Bucket positions do not wrap around, so `cursor` only increases."""

    cursor: int = 0
    changed_bytes: int = 0
    runs: list[_CommitRange] = field(default_factory=list)

    def add_changes(self, batch_id: int, n_bytes: int) -> None:
        if not self.runs or self.runs[-1].kind != "changes":
            self.runs.append(
                _CommitRange(
                    "changes",
                    batch_id,
                    batch_id,
                    self.cursor,
                    self.cursor + _BUCKET_COUNT,
                )
            )
        self.runs[-1].last = batch_id
        self.runs[-1].bucket_bytes += n_bytes / _BUCKET_COUNT
        self.changed_bytes += n_bytes

    def add_snapshot(self, batch_id: int, n_bytes: int, n_buckets: int) -> None:
        low = self.cursor + _BUCKET_COUNT
        self.cursor, self.changed_bytes = self.cursor + n_buckets, 0
        self.runs = [run for run in self.runs if run.high > self.cursor]
        for run in self.runs:
            run.low = max(run.low, self.cursor)
        self.runs.append(
            _CommitRange(
                "snapshot",
                batch_id,
                batch_id,
                low,
                low + n_buckets,
                n_bytes / n_buckets,
            )
        )


class BatchTable:
    """A table with idempotent writes: each batch id is committed once, so batches replayed on restart are skipped.

    Passing `merge` enables merge-on-read upserts on `key` (the first column by default). It must reduce rows to one
    per key and give the same result however they are batched. Each upsert writes only the batch's `changes`.
    Every `snapshot_every` batches, the next hash buckets in round-robin order are compacted into a `snapshot`.
    The compaction budget is the larger of `small_bytes` and the bytes changed since the last snapshot, so only
    small tables are ever fully rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        key: str | None = None,
        snapshot_every: int = 32,
        small_bytes: int = 64 * 2**20,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._key = key or schema.split()[0]
        self._snapshot_every = snapshot_every
        self._small_bytes = small_bytes
        self._commits = CommitLog(spark, location)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        layout = self._latest_layout()
        df = self._scan(layout, _BUCKET_COUNT)
        return (
            self._merge(df)
            if self._merge and any(run.kind == "changes" for run in layout.runs)
            else df
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append or upsert a batch."""
        if self._skips_replay(df, batch_id):
            return
        layout = self._layout_before(batch_id)
        n_to_compact = (
            self._buckets_due(layout)
            if self._merge and batch_id % self._snapshot_every == 0
            else 0
        )
        if n_to_compact == _BUCKET_COUNT:
            self.replace(
                self._merge(self._scan(layout, n_to_compact).unionByName(df)), batch_id
            )
            return
        with self._commits.commit(batch_id) as folder:
            if n_to_compact:
                n_bytes = self._save(
                    self._merge(self._scan(layout, n_to_compact)), f"{folder}/snapshot"
                )
                layout.add_snapshot(batch_id, n_bytes, n_to_compact)
            layout.add_changes(
                batch_id,
                self._save(self._merge(df) if self._merge else df, f"{folder}/changes"),
            )
            Folder(self._spark, folder).write_json(_LAYOUT_FILE, asdict(layout))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with `rows`."""
        if self._skips_replay(rows, batch_id):
            return
        with self._commits.commit(batch_id) as folder:
            layout = _Layout()
            layout.add_snapshot(
                batch_id, self._save(rows, f"{folder}/snapshot"), _BUCKET_COUNT
            )
            Folder(self._spark, folder).write_json(_LAYOUT_FILE, asdict(layout))

    def _skips_replay(self, rows: DataFrame, batch_id: int) -> bool:
        if is_replay := self._commits.find(batch_id) is not None:
            # Force evaluation: a stateful query only commits its state when the batch is consumed.
            rows.write.format("noop").mode("append").save()
        return is_replay

    def _buckets_due(self, layout: _Layout) -> int:
        table_bytes = sum(
            run.bucket_bytes * (run.high - run.low) for run in layout.runs
        )
        budget_bytes = max(self._small_bytes, layout.changed_bytes)
        n_to_compact = (
            _BUCKET_COUNT
            if table_bytes <= budget_bytes
            else int(_BUCKET_COUNT * budget_bytes / table_bytes)
        )
        return n_to_compact if n_to_compact >= _MIN_BUCKETS_TO_COMPACT else 0

    def _save(self, rows: DataFrame, path: str) -> int:
        """Write `rows` and return the size in bytes. Keyed rows are sorted by bucket to enable data skipping."""
        if self._merge:
            bucket = pmod(xxhash64(self._key), lit(_BUCKET_COUNT))
            rows = rows.withColumn("_bucket", bucket).sortWithinPartitions("_bucket")
        rows.write.parquet(path)
        return Folder(self._spark, path).n_bytes()

    def _scan(self, layout: _Layout, n_buckets: int) -> DataFrame:
        """Read the active snapshot and change rows for `n_buckets` buckets, starting at the cursor."""
        dfs = []
        for run in layout.runs:
            buckets = [
                bucket % _BUCKET_COUNT
                for bucket in range(run.low, min(run.high, layout.cursor + n_buckets))
            ]
            if buckets:
                folders = filter(
                    None, map(self._commits.find, range(run.first, run.last + 1))
                )
                reader = self._spark.read.schema(f"{self._schema}, _bucket bigint")
                df = reader.parquet(*(f"{folder}/{run.kind}" for folder in folders))
                dfs.append(
                    df
                    if len(buckets) == _BUCKET_COUNT
                    else df.where(col("_bucket").isin(buckets))
                )
        return (
            reduce(DataFrame.union, dfs).drop("_bucket")
            if dfs
            else create_small_df(self._spark, [], self._schema)
        )

    def _layout_before(self, batch_id: int) -> _Layout:
        previous_path = self._commits.find(batch_id - 1)
        return (
            self._layout_in(previous_path) if previous_path else self._latest_layout()
        )

    def _latest_layout(self) -> _Layout:
        commit_paths = self._commits.paths()
        return (
            self._layout_in(commit_paths[max(commit_paths)])
            if commit_paths
            else _Layout()
        )

    def _layout_in(self, folder: str) -> _Layout:
        metadata = Folder(self._spark, folder).read_json(_LAYOUT_FILE)
        return _Layout(
            metadata["cursor"],
            metadata["changed_bytes"],
            [_CommitRange(**run) for run in metadata["runs"]],
        )
