r"""Text dumps of a relational catalog database: one file, or folder of files, ``<table>.txt`` per table.

Columns stand in catalog order with tabs between them, and each row ends with a line feed. Null is ``\N``; a backslash, tab
or line feed within text has a backslash before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig import schemas
from cratedig.session import Materializer, ensure_importable, new_work_dir

# While a row is split, a mark and a letter stand for each escaped character, and for the mark itself.
MARK = "\x01"
ESCAPED = ((MARK, MARK + "m"), ("\\\\", MARK + "b"), ("\\\t", MARK + "t"), ("\\\n", MARK + "n"))
MEANT = ((MARK + "n", "\n"), (MARK + "t", "\t"), (MARK + "b", "\\"), (MARK + "m", MARK))


def _replace(text: Column, pairs) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def _goes_on(line: str) -> bool:
    """Whether the line feed after ``line`` is escaped, and so belongs to a text."""
    return (len(line) - len(line.rstrip("\\"))) % 2 == 1


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole rows of a dump from its lines. What stands at either end of a file's block may belong to the next one: ``edge``."""
    names = ["file", "block", "place", "row", "edge", "open"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    at, place, parts = None, 0, []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)

    for batch in batches:
        files, blocks, lines = (batch.column(i) for i in range(3))
        one_block = batch.num_rows and at == (files[0].as_py(), blocks[0].as_py()) == (files[-1].as_py(), blocks[-1].as_py())
        if one_block and place and not parts and not pc.any(pc.ends_with(lines, "\\")).as_py():
            n = batch.num_rows  # every line is a row
            yield pa.record_batch([files, blocks, pa.array(range(place, place + n)), lines, pa.repeat(False, n), pa.repeat(False, n)], names=names)
            place += n
            continue
        rows = []
        for file, block, line in zip(files.to_pylist(), blocks.to_pylist(), lines.to_pylist()):
            if (file, block) != at:
                if parts:
                    rows.append((*at, place, "\n".join(parts), True, True))
                at, place, parts = (file, block), 0, []
            parts.append(line)
            if not _goes_on(line):
                rows.append((file, block, place, "\n".join(parts), place == 0, False))
                place, parts = place + 1, []
        yield batch_of(rows)
    if parts:
        yield batch_of([(*at, place, "\n".join(parts), True, True)])


def dump_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table's dump as text, one per ``row``. Large files are read in blocks by many tasks.

    A text with line feeds may cross from one block to the next. Only the first and last row of each block are looked at
    again for that.
    """
    ensure_importable(spark)
    lines = spark.read.text(path, lineSep="\n").select("_metadata.file_path", "_metadata.file_block_start", "value")
    found = Materializer(spark, "dump")(lines.mapInArrow(_join_lines, "file string, block long, place long, row string, edge boolean, open boolean"))
    in_file = Window.partitionBy("file").orderBy("block", "place")
    edges = found.where("edge").withColumn("starts", (~F.coalesce(F.lag("open").over(in_file), F.lit(False))).cast("int"))
    edges = edges.withColumn("number", F.sum("starts").over(in_file)).groupBy("file", "number")
    joined = edges.agg(F.array_sort(F.collect_list(F.struct("block", "place", "row"))).alias("parts"))
    return found.where("NOT edge").select("row").unionByName(joined.select(F.array_join("parts.row", "\n").alias("row")))


def read_dump(spark: SparkSession, dump_dir: str, table: str) -> DataFrame:
    """One catalog table from a dump, with its declared columns and types. A value that doesn't fit its type is an error."""
    fields = F.split(_replace(F.col("row"), ESCAPED), "\t")
    rows = dump_rows(spark, f"{dump_dir.rstrip('/')}/{table}.txt").select(fields.alias("fields"))

    def value(i: int) -> Column:
        raw = F.element_at("fields", i + 1)
        return F.when(raw != "\\N", _replace(raw, MEANT))

    return rows.select(*[value(i).cast(f.dataType).alias(f.name) for i, f in enumerate(schemas.CATALOG[table][0].fields)])


def write_dump(rows: DataFrame, dump_dir: str, table: str) -> None:
    """Writes a catalog table as a dump that ``read_dump``, or a database, can load."""
    special = (("\\", "\\\\"), ("\t", "\\\t"), ("\n", "\\\n"))
    fields = [F.coalesce(_replace(F.col(c).cast("string"), special), F.lit("\\N")) for c in schemas.CATALOG[table][0].names]
    rows.select(F.concat_ws("\t", *fields)).write.mode("errorifexists").text(f"{dump_dir.rstrip('/')}/{table}.txt", lineSep="\n")


def describe_columns(rows: DataFrame, table: str) -> DataFrame:
    """Per column of ``rows``: its type, the number of rows, of nulls, and of different values."""
    counts = [F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.count_distinct(c).alias("distinct_values")).alias(c) for c in rows.columns]
    columns = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f.name)["nulls"].alias("nulls"), F.col(f.name)["distinct_values"].alias("distinct_values"),
        )
        for f in rows.schema
    ]
    return rows.agg(F.count(F.lit(1)).alias("_rows"), *counts).select(F.lit(table).alias("table_name"), F.inline(F.array(*columns)))


def import_database(spark: SparkSession, dump_dir: str, out_dir: str) -> DataFrame:
    """Writes all fifteen catalog tables from a database's dump to ``<out_dir>/<table>`` and describes their columns."""
    found = []
    for table, (schema, _, _) in schemas.CATALOG.items():
        path = f"{out_dir.rstrip('/')}/{table}"
        read_dump(spark, dump_dir, table).write.mode("errorifexists").parquet(path)
        found.append(describe_columns(spark.read.schema(schema).parquet(path), table))
    return reduce(DataFrame.unionByName, found)


def import_database_query(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The tables of a database's dump, written as a catalog of this run."""
    return import_database(spark, dump_dir, new_work_dir(spark, "imported"))
