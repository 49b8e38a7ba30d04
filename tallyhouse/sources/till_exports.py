"""Parse point-of-sale (till) CSV exports with varying column order and malformed records.

Spark's CSV reader applies one header to all files and is permissive about malformed quoting. These
files are therefore read as text, and each line is validated and mapped using its own file's header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.ranking import rank_all
from tallyhouse.runtime import materialize
from tallyhouse.sources.csv_records import (
    BAD_HEADER,
    BAD_QUOTES,
    BYTE_ORDER_MARK,
    TOO_MANY_FIELDS,
    split_fields,
    unquote,
)
from tallyhouse.sources.schemas import SALES, SEQUENCE
from tallyhouse.sources.tables import nullify_missing

ACCEPTED = "ok"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of till exports as ``(ingest_seq, file_name, line_text)``, numbered from 1.

    Generated ids are consecutive within a file split. Subtracting the split's first id and adding
    the row counts of preceding splits gives sequence numbers that are the same on any cluster.
    """
    lines_df = materialize(
        spark.read.text(input_dir).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS id",
            "value AS line_text",
        )
    )
    split_keys = ["file_name", "start"]
    sizes_df = lines_df.groupBy(*split_keys).agg(
        F.expr("min(id) AS first_id"), F.expr("count(*) AS size")
    )
    offsets_df = rank_all(sizes_df, split_keys, ["size"]).selectExpr(
        *split_keys, "size_running - size - first_id + 1 AS shift"
    )
    joined_df = lines_df.join(broadcast_if_small(offsets_df), split_keys)
    return joined_df.selectExpr(f"id + shift AS {SEQUENCE}", "file_name", "line_text")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each record a ``line_status`` and parse ``ok`` records into the raw sales columns.

    The error statuses are ``bad_header``, ``bad_quotes`` and ``too_many_fields``. Records with too
    few fields are accepted and padded with nulls. Empty lines and header lines are dropped.
    """
    non_empty_df = lines_df.filter("line_text != ''")
    records_df = lookup_join(
        non_empty_df,
        materialize(_parse_headers(non_empty_df)),
        "file_name",
        row_id=SEQUENCE,
    )
    status = (
        F.when(F.col("positions").isNull(), BAD_HEADER)
        .when(F.col("fields").isNull(), BAD_QUOTES)
        .when(F.size("fields") > F.col("width"), TOO_MANY_FIELDS)
        .otherwise(ACCEPTED)
    )
    field_exprs = {
        name: F.expr(
            f"if(line_status = '{ACCEPTED}', get(fields, positions[{index}]), NULL)"
        )
        for index, name in enumerate(SALES.columns)
    }
    parsed_df = (
        records_df.filter(f"{SEQUENCE} > header_seq")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("line_status", status)
        .withColumns(field_exprs)
        .withColumns({name: unquote(F.col(name)) for name in SALES.columns})
    )
    return nullify_missing(parsed_df, SALES).selectExpr(
        SEQUENCE, "file_name", "line_status", "line_text", *SALES.columns
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header sequence number, field count and sales column positions.

    ``positions`` is null unless every expected header appears exactly once.
    """
    header = F.regexp_replace(
        F.min_by("line_text", SEQUENCE), f"^{BYTE_ORDER_MARK}", ""
    )
    is_valid_header = " AND ".join(
        f"size(array_remove(names, '{name}')) = size(names) - 1"
        for name in SALES.headers
    )
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in SALES.headers
    )
    return (
        lines_df.groupBy("file_name")
        .agg(F.min(SEQUENCE).alias("header_seq"), header.alias("header"))
        .withColumn("names", F.transform(split_fields(F.col("header")), unquote))
        .selectExpr(
            "file_name",
            "header_seq",
            "size(names) AS width",
            f"if({is_valid_header}, array({positions}), NULL) AS positions",
        )
    )
