"""CSV exports of the post and profile tables.

A table is exported either as a single `<table>.csv` file, for spreadsheets and scripts, or as part
files under `<table>/` ordered by file name, which scales to any size. In both modes the records are
sorted and written in parallel to a hidden staging directory. The previous export's files are only
overwritten by complete files, and unrelated files are left untouched.
"""

import csv
import io
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from crowdlens.files import Location, NewLocation
from crowdlens.functions.columns import ColumnOrName, joined, or_blank, null_to_zero
from crowdlens.functions.json_text import format_json_object
from crowdlens.functions.times import format_timestamp
from crowdlens.operators.posts import with_defaults
from crowdlens.operators.signals import STANDARD_SIGNALS, with_parsed_signals
from crowdlens.schemas import POST, TEXT
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE, Store

EXPORTED_BODY_LENGTH = 2000

_PROFILE_TIMESTAMP_COLUMNS = ("first_seen", "last_seen", "updated_at")
# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Export:
    """A completed export: its file or directory path, schema and record count."""

    path: str
    schema: StructType
    records: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported records, using one task per file."""
        reader = spark.read.schema(self.schema).options(
            header=True, multiLine=True, **_CSV_OPTIONS
        )
        return self._with_blanks(reader.csv(self.path, mode="FAILFAST"))

    def read_numbered(self, spark: SparkSession) -> DataFrame:
        """Read a single-file export in parallel, adding a 1-based `record_no`.

        Spark's CSV reader cannot split a file with quoted newlines, so the file is read as text
        instead. A line starts a new record if an even number of quotes precedes it.
        """
        lines_df = _with_record_numbers(
            spark.read.text(self.path, lineSep="\n")
        ).filter("record_no > 0")
        sorted_lines = sort_array(collect_list(struct("split", "line", "value")))[
            "value"
        ]
        multiline_df = (
            lines_df.filter(~col("whole"))
            .groupBy("record_no")
            .agg(array_join(sorted_lines, "\n"))
        )
        raw_records_df = (
            lines_df.filter("whole").select("record_no", "value").union(multiline_df)
        )
        options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
            "mode": "FAILFAST"
        }
        parsed_record = from_csv("value", self.schema.toDDL(), options)
        return self._with_blanks(
            raw_records_df.select("record_no", inline(array(parsed_record)))
        )

    def _with_blanks(self, df: DataFrame) -> DataFrame:
        # The CSV reader parses empty strings as null, but only timestamps are exported as null.
        string_columns = (
            f.name
            for f in self.schema
            if f.dataType == TEXT and f.name not in _PROFILE_TIMESTAMP_COLUMNS
        )
        return df.withColumns(
            {name: or_blank(df[f"`{name}`"]) for name in string_columns}
        )


def _with_record_numbers(text_df: DataFrame) -> DataFrame:
    """Add a 0-based `record_no` to each CSV line, and flag single-line records as `whole`.

    Lines are counted within each input split. The quote state and record offset at the start of a
    split come from a one-row-per-split aggregate, which is computed without shuffling the text.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    running_window = (
        Window.partitionBy("split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines_df = text_df.select(
        "value",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        (quote_count % 2).alias("odd"),
    ).withColumn("parity", F.sum("odd").over(running_window) % 2)

    # A line ends a record when its parity is 1 if the split starts inside quotes, or 0 otherwise.
    prior_splits_window = Window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    record_end_count = when(col("quoted") == 1, col("ones")).otherwise(
        col("lines") - col("ones")
    )
    split_offsets_df = (
        lines_df.groupBy("split")
        .agg(
            F.sum("odd").alias("odd"),
            F.sum("parity").alias("ones"),
            count("*").alias("lines"),
        )
        .withColumn("quoted", null_to_zero(F.sum("odd").over(prior_splits_window)) % 2)
        .select(
            "split",
            "quoted",
            null_to_zero(F.sum(record_end_count).over(prior_splits_window)).alias(
                "earlier"
            ),
        )
    )
    is_record_end = col("parity") == col("quoted")
    return lines_df.join(broadcast(split_offsets_df), "split").withColumns(
        {
            "record_no": col("earlier")
            + F.sum(is_record_end.cast("int")).over(running_window)
            - is_record_end.cast("int"),
            "whole": is_record_end & (col("odd") == 0),
        }
    )


def format_fixed_point(column: ColumnOrName, decimals: int) -> Column:
    """Format a double to `decimals` places, rounding half away from zero. Null becomes zero.

    The value is first rounded to 15 significant digits, so that 0.00205 is treated as that decimal
    rather than as its slightly smaller floating-point representation.
    """
    scientific = format_string("%.14e", coalesce(column, lit(0.0)))
    return coalesce(
        scientific.try_cast(f"decimal(38,{decimals})").cast("string"), scientific
    )


def to_post_records(posts_df: DataFrame) -> DataFrame:
    """Flatten posts into records without nulls, most recently fetched first."""
    flattened_df = with_defaults(posts_df).withColumns(
        {
            "body": substring("body", 1, EXPORTED_BODY_LENGTH),
            "tags": joined("tags"),
            "created_at": format_timestamp("created_at"),
        }
    )
    # Sort by id as well, so that rows with the same timestamp can be split across partitions.
    sorted_df = flattened_df.orderBy(desc("fetched_at"), "id")
    return sorted_df.withColumn("fetched_at", format_timestamp("fetched_at")).select(
        *POST.names
    )


def to_profile_records(
    profiles_df: DataFrame, signals: Sequence[str] = STANDARD_SIGNALS
) -> DataFrame:
    """Flatten profiles into records with one column per signal, highest influence score first."""
    scores = col("signals")
    return (
        with_parsed_signals(profiles_df)
        .orderBy(scores["influence_score"].desc_nulls_last(), "username", "source")
        .select(
            "username",
            "source",
            null_to_zero("post_count").alias("post_count"),
            format_fixed_point("avg_score", 2).alias("avg_score"),
            null_to_zero("total_engagement").alias("total_engagement"),
            joined("top_keywords").alias("top_keywords"),
            format_json_object("active_hours").alias("active_hours"),
            format_json_object("top_subreddits").alias("top_subreddits"),
            *(format_fixed_point(scores[name], 4).alias(name) for name in signals),
            *(
                format_timestamp(name).alias(name)
                for name in _PROFILE_TIMESTAMP_COLUMNS
            ),
        )
    )


def export_posts(
    posts_df: DataFrame, output_dir: str, single_file: bool = False
) -> Export:
    """Export the post table to `output_dir`, creating the directory if needed."""
    [export] = _export_tables(
        {POST_TABLE: to_post_records(posts_df)}, output_dir, single_file
    )
    return export


def export_profiles(
    profiles_df: DataFrame,
    output_dir: str,
    signals: Sequence[str] = STANDARD_SIGNALS,
    single_file: bool = False,
) -> Export:
    """Export the profile table to `output_dir`, creating the directory if needed."""
    [export] = _export_tables(
        {PROFILE_TABLE: to_profile_records(profiles_df, signals)},
        output_dir,
        single_file,
    )
    return export


def export_store(
    store: Store,
    output_dir: str,
    signals: Sequence[str] = STANDARD_SIGNALS,
    single_file: bool = True,
) -> list[Export]:
    """Export a store's posts and profiles. If either write fails, neither export is replaced."""
    tables = {
        POST_TABLE: to_post_records(store.posts()),
        PROFILE_TABLE: to_profile_records(store.profiles(), signals),
    }
    return _export_tables(tables, output_dir, single_file)


def _export_tables(
    tables: Mapping[str, DataFrame], output_dir: str, single_file: bool
) -> list[Export]:
    spark = next(iter(tables.values())).sparkSession
    stage_fn = _stage_file if single_file else _stage_folder
    staging = NewLocation(spark, f"{output_dir}/_export")
    staged_files = {}
    exports = []
    try:
        for table_name, records in tables.items():
            target = (
                f"{output_dir}/{table_name}.csv"
                if single_file
                else f"{output_dir}/{table_name}"
            )
            observation = Observation()
            observed_df = records.observe(observation, count("*").alias("records"))
            staged_files |= stage_fn(
                observed_df, NewLocation(spark, f"{staging.path}/{table_name}"), target
            )
            exports.append(Export(target, records.schema, observation.get["records"]))
        for target, staged_file in staged_files.items():
            staged_file.publish_as(Location(spark, target))
    finally:
        staging.remove()
    for export in exports:
        _log.info("exported %d records to %s", export.records, export.path)
    return exports


def _write_parts(
    records: DataFrame, staging: NewLocation, header: bool
) -> list[NewLocation]:
    """Write the records in parallel and return the part files in partition order."""
    records.write.csv(staging.path, header=header, **_CSV_OPTIONS)
    part_names = (name for name in staging.names() if name.startswith("part-"))
    return [
        staging.entry(name)
        for name in sorted(part_names, key=lambda name: (len(name), name))
    ]


def _concat_with_header(
    records: DataFrame, staging: NewLocation, parts: Sequence[Location]
) -> NewLocation:
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(records.columns)
    output_file = NewLocation(records.sparkSession, f"{staging.path}/joined")
    output_file.concatenate(header.getvalue().encode(), parts)
    return output_file


def _stage_file(
    records: DataFrame, staging: NewLocation, target: str
) -> dict[str, NewLocation]:
    return {
        target: _concat_with_header(
            records, staging, _write_parts(records, staging, header=False)
        )
    }


def _stage_folder(
    records: DataFrame, staging: NewLocation, target: str
) -> dict[str, NewLocation]:
    """Stage the part files, plus header-only files to replace the previous export's extra parts."""
    table_name = target.rpartition("/")[2]
    existing_names = Location(records.sparkSession, target).names()
    parts = _write_parts(records, staging, header=True)
    staged_files = {
        f"{table_name}-{index:06d}.csv": part for index, part in enumerate(parts)
    }
    for name in existing_names:
        if (
            re.fullmatch(rf"{table_name}-\d{{6}}\.csv", name)
            and name not in staged_files
        ):
            staged_files[name] = _concat_with_header(records, staging, [])
    return {f"{target}/{name}": file for name, file in staged_files.items()}
