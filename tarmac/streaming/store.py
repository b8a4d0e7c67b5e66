"""Stored tables written by micro-batches, safe against retries and lost executors.

A streaming ``foreachBatch`` may run the same batch id again after a failure.
Each table therefore writes a batch's output into a folder named by the batch
id, computed only from what earlier batches committed. A retry rewrites the
same folder with the same rows, and readers only see folders whose write
finished (Spark's ``_SUCCESS`` marker). Nothing is overwritten in place.

``AppendTable`` keeps every committed batch: the table is their union.
``SnapshotTable`` keeps versions of hash buckets of a keyed table: the table
is the newest version of every bucket. Both double their number of buckets as
they grow; what is stored stays where it is.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources import fs

_WIDTH = 12


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark knows to be empty, so that joins with it cost nothing."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


# Buckets of a keyed table double in number when they hold more than this on average.
BUCKET_BYTES = 256 << 20


def _name(prefix: str, batch_id: int) -> str:
    return f"{prefix}={batch_id:0{_WIDTH}d}"


class _BatchFolders:
    prefix = "batch"

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def committed(self) -> list[int]:
        """Batch ids whose write finished, ascending."""
        ids = []
        for name in fs.list_dirs(self.path):
            if name.startswith(self.prefix + "=") and fs.exists_path(f"{self.path}/{name}/_SUCCESS"):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{_name(self.prefix, batch_id)}"

    def _read(self, spark: SparkSession, ids: list[int]) -> DataFrame:
        if not ids:
            return no_rows(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*[self.folder(i) for i in ids])

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.folder(batch_id))


class _Bucketed(_BatchFolders):
    """A table split into hash buckets of its key.

    The number of buckets is taken from the file ``_buckets`` beside the
    batches once a batch was written, whatever a later run is set to. It
    doubles when buckets get larger than ``bucket_bytes``. A bucket's folder
    name tells of how many it is one, such as ``3of8``: after doubling, its keys
    belong to buckets 3 and 11 of 16. Columns can't be named like the folders:
    ``bucket``, ``batch`` or ``v``.
    """

    def __init__(self, path: str, schema: T.StructType, keys: list[str] | None, buckets: int, bucket_bytes: int = BUCKET_BYTES):
        super().__init__(path, schema)
        self.keys = list(keys) if keys else None
        self.bucket_bytes = bucket_bytes
        self._wanted = buckets
        self._settled: int | None = None

    @property
    def buckets(self) -> int:
        if self._settled is None:
            text = fs.read_text(f"{self.path}/_buckets")
            self._settled = int(text) if text else None
        return self._settled or self._wanted

    def _settle(self, count: int) -> None:
        if self._settled != count:
            fs.write_text(f"{self.path}/_buckets", str(count))
            self._settled = count

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def read_keys_before(self, rows: DataFrame, batch_id: int) -> DataFrame | None:
        """What earlier batches stored in the buckets that the keys of ``rows`` fall in; None if there are no ``rows``.

        Only a table that holds something needs to know these buckets, which takes a pass over ``rows``.
        """
        if not any(i < batch_id for i in self.committed()):
            return None if rows.isEmpty() else no_rows(rows.sparkSession, self.schema)
        touched = self.touched(rows)
        return self.read_before(rows.sparkSession, batch_id, touched) if touched != [] else None

    def _write_buckets(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch by bucket, in files that follow the data's size, and double the buckets if they got too large."""
        count = self.buckets
        self._settle(count)
        name = F.concat(self.bucket_of().cast("string"), F.lit(f"of{count}"))
        out = rows.select(*[f.name for f in self.schema.fields]).withColumn("bucket", name)
        out = out.hint("rebalance", F.col("bucket"))
        out.write.mode("overwrite").partitionBy("bucket").parquet(self.folder(batch_id))
        size = self._bucket_size(batch_id)
        while size > self.bucket_bytes:
            size /= 2
            count *= 2
        self._settle(count)

    def _bucket_size(self, batch_id: int) -> float:
        """Bytes of an average bucket after a batch was written."""
        raise NotImplementedError


class AppendTable(_Bucketed):
    """Rows appended by batch; a stored row is never changed.

    With ``keys`` the rows of each batch are also split into hash buckets of
    the key, so that a batch checking its keys against the table reads only
    the buckets those keys fall in (Spark prunes the other ``bucket=``
    folders).
    """

    prefix = "batch"

    def __init__(self, path: str, schema: T.StructType, keys: list[str] | None = None, buckets: int = 64, **limits: int):
        super().__init__(path, schema, keys, buckets, **limits)

    def touched(self, rows: DataFrame) -> list[int] | None:
        """Buckets holding the keys of ``rows`` (None when the table is not bucketed)."""
        if not self.keys:
            return None
        return sorted(r[0] for r in rows.select(self.bucket_of().alias("b")).distinct().collect())

    def _read_ids(self, spark: SparkSession, ids: list[int], buckets: list[int] | None = None) -> DataFrame:
        if not self.keys:
            return self._read(spark, ids)
        if not ids or buckets == []:
            return no_rows(spark, self.schema)
        with_parts = T.StructType(list(self.schema.fields) + [T.StructField(self.prefix, T.LongType(), True),
                                                              T.StructField("bucket", T.StringType(), True)])
        df = spark.read.schema(with_parts).option("basePath", self.path).parquet(*[self.folder(i) for i in ids])
        if buckets is not None:
            # earlier batches may have been written when there were half as many buckets, or a quarter
            counts = [self.buckets]
            while counts[-1] % 2 == 0:
                counts.append(counts[-1] // 2)
            df = df.where(F.col("bucket").isin(sorted({f"{b % n}of{n}" for b in buckets for n in counts})))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_ids(spark, self.committed())

    def read_before(self, spark: SparkSession, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """What batches before ``batch_id`` committed (in ``buckets`` when given); batch ``batch_id``'s input."""
        return self._read_ids(spark, [i for i in self.committed() if i < batch_id], buckets)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._read_ids(spark, [i for i in self.committed() if i == batch_id])

    def append(self, df: DataFrame, batch_id: int) -> None:
        if not self.keys:
            self._write(df, batch_id)
            return
        self._write_buckets(df, batch_id)

    def _bucket_size(self, batch_id: int) -> float:
        return fs.size(self.path) / self.buckets


class SnapshotTable(_Bucketed):
    """A keyed table upserted per batch, rewriting only the key buckets the batch touches.

    Rows are spread over ``buckets`` folders by a hash of the key. A batch
    writes, under its own version folder, the new content of each bucket its
    changes fall in; the table is, per bucket, its newest committed version.
    A batch's cost is therefore the size of the buckets it touches, not of
    the table; and since a version is computed only from earlier ones, a
    retried batch id rewrites the same folder with the same rows.
    """

    prefix = "v"

    def __init__(self, path: str, schema: T.StructType, keys: list[str], buckets: int = 64, **limits: int):
        super().__init__(path, schema, keys, buckets, **limits)

    def touched(self, changes: DataFrame) -> list[int]:
        """Buckets holding the keys of ``changes`` (at most ``buckets`` values reach the driver)."""
        return sorted(r[0] for r in changes.select(self.bucket_of().alias("b")).distinct().collect())

    def _latest(self, before: int | None) -> dict[int, tuple[int, str]]:
        """The version and folder with the newest rows of every bucket; several share one stored before buckets doubled."""
        latest: dict[int, tuple[int, str]] = {}
        for v in self.committed():
            if before is not None and v >= before:
                break
            for name in fs.list_dirs(self.folder(v)):
                if name.startswith("bucket="):
                    bucket, of = map(int, name.split("=", 1)[1].split("of"))
                    latest |= {b: (v, name) for b in range(bucket, self.buckets, of)}
        return latest

    def _read_buckets(self, spark: SparkSession, latest: dict[int, tuple[int, str]]) -> DataFrame:
        """The rows of these buckets; of a folder that holds others as well only theirs."""
        if not latest:
            return no_rows(spark, self.schema)
        held = Counter(latest.values())
        paths = sorted(f"{self.folder(v)}/{name}" for v, name in held)
        if all(n * int(name.rsplit("of", 1)[1]) == self.buckets for (_, name), n in held.items()):
            return spark.read.schema(self.schema).parquet(*paths)
        stored = T.StructType([*self.schema.fields, T.StructField(self.prefix, T.LongType()), T.StructField("bucket", T.StringType())])
        rows = spark.read.schema(stored).option("basePath", self.path).parquet(*paths)
        newest = F.array(*[F.lit(latest.get(b, (-1, ""))[0]).cast("long") for b in range(self.buckets)])
        return rows.where(newest[self.bucket_of()] == F.col(self.prefix)).select(*self.schema.names)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read_buckets(spark, self._latest(None))

    def read_before(self, spark: SparkSession, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """The table as earlier batches left it, restricted to ``buckets`` when given."""
        latest = self._latest(batch_id)
        return self._read_buckets(spark, latest if buckets is None else {b: p for b, p in latest.items() if b in set(buckets)})

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the new content of the buckets they fall in."""
        self._write_buckets(rows, batch_id)

    def _bucket_size(self, batch_id: int) -> float:
        written = [name for name in fs.list_dirs(self.folder(batch_id)) if name.startswith("bucket=")]
        return fs.size(self.folder(batch_id)) / max(len(written), 1)
