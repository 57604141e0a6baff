"""File sources.

Parquet is the default input: its scan takes pushed filters and reads only the projected columns.
CSV readers always accept a declared schema so that no inference pass runs over the data; a
declared schema binds by position, and a field that does not parse as its type becomes NULL while
the row stays (Spark's PERMISSIVE mode).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


_NULL_TOKEN = "\u0000"


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``source_dir``.

    Passing ``columns`` states the projection up front; Catalyst would prune unused columns
    anyway, this only keeps the plan easy to read.
    """
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def table_source(source_dir: str, name: str) -> str:
    """What a stream reads for the table ``name``: its one file, or the part files in its folder.

    The last letter stands in brackets because a stream lists single files only for patterns.
    """
    return f"{source_dir}/{name}.parque[t]"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    infer: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read headered CSV, with a declared schema when one is given (inference otherwise).

    Without ``infer``, fields that no schema declares stay text under the names of the header.

    An empty unquoted field is NULL and a quoted empty field is the empty string, so text padding
    and blanks survive a write and read round trip.  Leading and trailing white space is kept.
    """
    reader = (
        spark.read.option("header", header)
        # The parser reports an unquoted empty field as the null token and a quoted empty field
        # as the empty value; a NUL token that never occurs in text keeps the two apart.
        .option("nullValue", _NULL_TOKEN)
        .option("emptyValue", "")
        # A quote inside a quoted value is doubled; a backslash is an ordinary character.
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, header lines included, column ``value``.

    The scan is split across tasks like any other file source; nothing is collected.
    """
    return spark.read.text(path)
