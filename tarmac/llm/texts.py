"""Running a function over every whole text of a table, in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 256


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator needs, so that other columns can't clash with its own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def map_texts(
    rows: DataFrame, columns: str, prepare: Callable[[], Callable[[str | None], tuple]], text_col: str = "text"
) -> DataFrame:
    """``rows`` with ``text_col`` replaced by the ``columns`` (a DDL string) computed from it.

    ``prepare`` runs once per task and returns the function of one text (None for null) giving a tuple of values.
    Every row gives exactly one row. Texts are handled a few hundred at a time, so memory follows the longest texts.
    """
    others = [f for f in rows.schema.fields if f.name != text_col]
    schema = T.StructType([*others, *T.StructType.fromDDL(columns).fields])
    arrow, width = to_arrow_schema(schema), len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                values = zip(*map(compute, part.column(width).to_pylist()), strict=True)
                made = [pa.array(list(v), type=f.type) for v, f in zip(values, list(arrow)[width:], strict=True)]
                kept = [c.cast(f.type) for c, f in zip(part.columns[:width], arrow, strict=False)]
                yield pa.RecordBatch.from_arrays([*kept, *made], schema=arrow)

    return rows.select(*[f.name for f in others], text_col).mapInArrow(run, schema)
