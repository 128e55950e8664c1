"""Running array code over the texts of a DataFrame, and splitting labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stratalink.llm.texts import slices

TASK_BYTES = 4 << 20


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, whatever their case: an operator's
    own columns replace columns of the same name in its input."""
    taken = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in taken])


def remainder(column: str, by: int) -> Column:
    """crc32 of the value as text, modulo ``by``: a fixed fold of the rows. A null
    value counts as the empty text."""
    return F.crc32(F.coalesce(quoted(column).cast("string"), F.lit("")).cast("binary")) % by


def in_share(column: str, share: float) -> Column:
    """True for about this share of the rows, always the same ones, spread by hash."""
    return (F.xxhash64(quoted(column), F.lit("share")).bitwiseAND(F.lit((1 << 40) - 1)) < F.lit(int(share * (1 << 40))))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with their label as columns ``text`` and ``label`` (0 or 1).

    Rows without a label drop out and repeated rows count once.  ``most`` bounds
    the number of labelled documents read, on average: beyond it a hash-chosen
    share is used.
    """
    marks = labels.select("doc_id", quoted(label).cast("int").alias("label")).filter("label in (0, 1) and doc_id is not null")
    marks = marks.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, most / max(1, marks.count()))
    marks = marks.filter(in_share("doc_id", share))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if share < 1:
        texts = texts.filter(in_share("doc_id", share))
    return texts.join(marks, "doc_id").select("doc_id", "text", "label")


def add_columns(
    df: DataFrame,
    new: str,
    compute: Callable[[pa.Array], list],
    text: str = "text",
    keep: list[str] | None = None,
    most_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Columns ``keep`` (default: all) plus those that ``compute`` makes of the text.

    ``new`` declares them as a DDL schema; ``compute`` gets the texts of some
    rows, a few megabytes at a time, and returns one array or sequence per new
    column.  Input columns of the same names are replaced.
    """
    added = StructType.fromDDL(new)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[quoted(c) for c in kept], *([] if text in kept else [quoted(text)]))
    at = len(kept) if text not in kept else kept.index(text)
    schema = StructType([source.schema[i] for i in range(len(kept))] + added.fields)
    kinds = [to_arrow_type(f.dataType) for f in added]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, most_bytes):
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=k) for v, k in zip(compute(part.column(at)), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *made], names=names)

    return source.mapInArrow(run, schema)
