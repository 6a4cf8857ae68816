"""Reading tables and running Python over Arrow batches, shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deckhand.session import shared_dir

# Texts that a worker holds as Python strings at once.
SLICE_TEXTS = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``, a file or a folder of part files.

    In a local session, Python workers also get this package's folder on their path, in
    case the session was started elsewhere.  On a cluster, ship the package with the job.
    """
    context = spark.sparkContext
    if context.master.startswith("local["):
        paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
        home = str(Path(__file__).resolve().parents[2])
        if home not in paths:
            context.environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])
    return spark.read.parquet(f"{root}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """The rows as written to the cluster's shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``SLICE_TEXTS`` at a time, also if the session's batches are larger."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(first, SLICE_TEXTS)


def in_slices(df: DataFrame) -> DataFrame:
    """The same rows, which Python will get at most ``SLICE_TEXTS`` at a time.

    Lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` if it is greater.
    By default it is 10,000, and so many texts can take more memory than an executor has.
    """
    name, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if not 0 < int(conf.get(name)) <= SLICE_TEXTS:
        conf.set(name, SLICE_TEXTS)
    return df


def by_place(df: DataFrame) -> DataFrame:
    """The same columns named by their places, since ``mapInArrow`` takes no dots or repeats in names."""
    return in_slices(df.toDF(*(f"c{i}" for i in range(len(df.columns)))))


def add_columns(df: DataFrame, text_col: str, fields: str,
                compute: Callable[[list[str | None]], Sequence], keep: Sequence[str] | None = None) -> DataFrame:
    """Append columns that ``compute`` derives from the texts of each Arrow batch.

    ``fields`` is the DDL of the new columns; ``compute`` returns one sequence for each.
    ``keep`` names the input columns to return (default: all).  An input column that has
    the name of a new one is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in new.names}
    kept = [f for f in df.schema.fields
            if f.name.lower() not in taken and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new.fields])
    types = [f.type for f in to_arrow_schema(new)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = compute(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:],
                 *(pa.array(values, type=kind) for values, kind in zip(made, types, strict=True))],
                names=schema.names)

    return by_place(df.select(f"`{text_col}`", *(f"`{name}`" for name in names))).mapInArrow(run, schema)


def sample_groups(df: DataFrame, group: str, key: str, rows: dict | int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of each group, or all of a smaller one, drawn by a hash of ``key``.

    With ``total``, all groups together give about so many at most.  For groups that are few,
    such as labels and languages: their counts go to the driver.  Rows without a group are
    left out.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    counts = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    drawn = F.lit(False)
    for value, count in counts:
        wanted = rows if isinstance(rows, int) else rows[value]
        if total is not None:
            wanted = min(wanted, max(total // len(counts), 1))
        drawn |= (F.col(group) == F.lit(value)) & (draw < wanted / count)
    return df.where(drawn)


def excerpts(text: Column, most: int, parts: int = 10) -> Column:
    """Texts of up to ``most`` characters whole; of longer ones, parts that are spread over all of it.

    For samples that a model or an estimate is made from, not for results.
    """
    size = most // parts
    step = (F.length(text) - size) / (parts - 1)
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                      lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= most, text).otherwise(F.array_join(cut, " "))


def is_held_out(key: str) -> Column:
    """Whether a row is for testing only: a quarter of all, by the checksum of its id."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2
