"""Read delimited source files of unknown schema: vocabulary releases, code maps and master lists.

The first line of a file is its header. The delimiter is tab if the header contains one, else comma.
Lines with the wrong field count or an unclosed quote are *malformed*; the rest are its *rows*.
Only headers are collected to the driver. All other lines stay distributed, regardless of file size.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

from chartloom.functions.amounts import null_to_zero
from chartloom.functions.delimited import (
    comma_fields,
    split_tsv_line,
    strip_carriage_return,
)
from chartloom.functions.escaping import escape, unescape
from chartloom.functions.parsing import null_if_empty
from chartloom.operators.frames import with_columns_evaluated_once, create_literal_df
from chartloom.runtime.filesystem import SharedPath
from chartloom.runtime.scratch import materialize, new_temporary_folder
from chartloom.sources.formats import LINES

BYTE_ORDER_MARK = "\ufeff"

log = logging.getLogger(__name__)


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as (``file_name``, ``line_no``, ``line_text``) rows.

    Large files are read in splits. A line's number is its position within its split plus the
    line count of the file's preceding splits.
    """
    reader = spark.read.options(recursiveFileLookup="true", **LINES.options)
    lines = materialize(
        reader.text(folder).select(
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_split"),
            monotonically_increasing_id().alias("_row"),
            col("value").alias("line_text"),
        )
    )
    root = SharedPath(spark, folder).qualified().rstrip("/")
    encoded_path = regexp_replace("_file", r"^[^/]*(//[^/]*)?", "")
    path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    preceding_window = (
        Window.partitionBy("_file")
        .orderBy("_split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = (
        lines.groupBy("_file", "_split")
        .agg(F.min("_row").alias("_first_row"), count("*").alias("_lines"))
        .withColumn(
            "_lines_before", null_to_zero(F.sum("_lines").over(preceding_window))
        )
        .withColumn("file_name", substr(path, lit(len(root) + 2)))
    )
    line_no = col("_lines_before") + col("_row") - col("_first_row") + 1
    return lines.join(splits, ["_file", "_split"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _parse_records(
    lines: DataFrame, header_line: Column, is_tsv: Column, width: Column
) -> DataFrame:
    """Parse the non-empty lines after the header, adding ``fields`` and ``well_formed`` columns."""
    raw_text = col("line_text")
    text = strip_carriage_return(raw_text)
    records = lines.filter(
        (col("line_no") > header_line) & ~raw_text.isin("", "\r")
    ).withColumn(
        "fields", when(is_tsv, split_tsv_line(text)).otherwise(comma_fields(text))
    )
    is_well_formed = array_size("fields").eqNullSafe(width)
    return with_columns_evaluated_once(records, "fields").withColumn(
        "well_formed", is_well_formed
    )


@dataclass(frozen=True)
class SourceFile:
    """A delimited file's header metadata and its ``lines`` as (``line_no``, ``line_text``)."""

    name: str
    header_line: int
    tabbed: bool
    headings: tuple[str, ...]
    lines: DataFrame

    @property
    def slug(self) -> str:
        """A unique identifier for this file that is safe to use as a table or folder name."""
        sanitized_name = re.sub(r"[^a-z0-9]+", "_", self.name.lower())[-80:]
        return f"file_{sanitized_name}_{hashlib.sha256(self.name.encode()).hexdigest()[:12]}"

    @property
    def column_names(self) -> list[str]:
        """The header names, with blanks named by position and duplicates given a numeric suffix."""
        name_counts: Counter[str] = Counter()
        names = []
        for position, header_name in enumerate(self.headings, start=1):
            name = header_name or f"COL_{position}"
            name_counts[name.lower()] += 1
            names.append(
                name
                if name_counts[name.lower()] == 1
                else f"{name}_{name_counts[name.lower()]}"
            )
        return names

    def field(self, header_name: str) -> Column:
        """Return the named field's raw value in ``rows``, or null if it is empty or missing."""
        if header_name not in self.headings:
            return lit(None).cast("string")
        return null_if_empty(get("fields", self.headings.index(header_name)))

    def all_fields(self) -> list[Column]:
        """Return every field of ``rows`` as a raw string column, uniquely named for storage."""
        used_names: set[str] = set()
        columns = []
        for index, name in enumerate(self.column_names):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns.append(null_if_empty(get("fields", index)).alias(name))
        return columns

    def rows(self) -> DataFrame:
        """Return well-formed lines as (``line_no``, ``fields``). Use ``field`` to select values."""
        layout = map(lit, (self.header_line, self.tabbed, len(self.headings)))
        return (
            _parse_records(self.lines, *layout)
            .filter("well_formed")
            .select("line_no", "fields")
        )

    def as_text_table(self) -> DataFrame:
        return self.rows().select(*self.all_fields())


class SourceFileSet:
    """A set of files, given as one row per line: (``file_name``, ``line_no``, ``line_text``)."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @classmethod
    def of_files(cls, lines: DataFrame, names: Iterable[str]) -> SourceFileSet:
        """Create a set filtered to the named files, so that no other file is scanned."""
        return cls(lines.filter(col("file_name").isin(*names)))

    @classmethod
    def one_file(cls, lines: DataFrame, name: str) -> SourceFile:
        return cls.of_files(lines, [name]).file(name)

    @cached_property
    def files(self) -> dict[str, SourceFile]:
        """The files keyed by name. Header detection reads only the text of each first line."""
        first_lines = dict(
            self.lines.groupBy("file_name").agg(F.min("line_no")).collect()
        )
        text = strip_carriage_return(
            regexp_replace("line_text", f"^{BYTE_ORDER_MARK}", "")
        )
        is_tsv = text.contains("\t")
        header_fields = coalesce(
            when(is_tsv, split_tsv_line(text)), comma_fields(text), split(text, ",")
        )
        header_keys = [
            {"file_name": name, "line_no": line_no}
            for name, line_no in first_lines.items()
        ]
        headers = (
            self.lines.filter(col("line_no").isin(*set(first_lines.values())))
            .join(
                create_literal_df(
                    self.lines.sparkSession,
                    header_keys,
                    "file_name string, line_no bigint",
                ),
                ["file_name", "line_no"],
            )
            .select("file_name", "line_no", is_tsv, header_fields)
        )
        return {
            name: SourceFile(
                name,
                line_no,
                has_tab,
                tuple(header_name.strip(" ") for header_name in header_names),
                self.lines.filter(col("file_name") == name),
            )
            for name, line_no, has_tab, header_names in sorted(headers.collect())
        }

    def file(self, name: str, default_header: tuple[str, ...] = ("",)) -> SourceFile:
        """Return the named file, or an empty file with ``default_header`` if it is missing."""
        if name in self.files:
            return self.files[name]
        log.warning("No file was delivered as %s; it reads as empty", name)
        return SourceFile(name, 0, False, default_header, self.lines.limit(0))

    def records(self) -> DataFrame:
        """Parse the data lines of all files in one scan, adding ``fields`` and ``well_formed``."""
        layouts = [
            {
                "file_name": file.name,
                "_header": file.header_line,
                "_tabbed": file.tabbed,
                "_width": len(file.headings),
            }
            for file in self.files.values()
        ]
        schema = "file_name string, _header bigint, _tabbed boolean, _width int"
        lines = self.lines.join(
            create_literal_df(self.lines.sparkSession, layouts, schema), "file_name"
        )
        records = _parse_records(lines, col("_header"), col("_tabbed"), col("_width"))
        return records.drop("_header", "_tabbed", "_width")

    def malformed_lines(self) -> DataFrame:
        malformed = self.records().filter(~col("well_formed"))
        return malformed.select("file_name", "line_no", "line_text")

    def unpacked(self) -> SourceFileSet:
        """Stage the lines as text partitioned by source file and return a set that reads them back.

        Partition pruning then lets a job on one file scan only that file's data. Each line is
        prefixed with its line number, so reads and writes run in parallel without a sort, and
        errors can report line numbers.
        """
        if not self.files:
            return self
        spark = self.lines.sparkSession
        slugs = create_literal_df(
            spark,
            [
                {"file_name": name, "file": file.slug}
                for name, file in self.files.items()
            ],
            "file_name string, file string",
        )
        numbered_line = concat_ws("\t", "line_no", escape("line_text", "\n")).alias(
            "value"
        )
        folder = new_temporary_folder(spark, "delivery")
        LINES.write(
            self.lines.join(slugs, "file_name").select(numbered_line, "file"),
            folder,
            ["file"],
        )

        line_no_prefix = substring_index("value", "\t", 1)
        lines = LINES.read(spark, [folder], "value string, file string").select(
            "file",
            line_no_prefix.cast("bigint").alias("line_no"),
            unescape(substr("value", length(line_no_prefix) + 2)).alias("line_text"),
        )
        staged = SourceFileSet(lines.join(slugs, "file").drop("file"))
        staged.files = {
            name: replace(file, lines=lines.filter(col("file") == file.slug))
            for name, file in staged.files.items()
        }
        return staged
