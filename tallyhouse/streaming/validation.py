"""Validate the sales stream and append each record to the kept or excluded table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.cleaning import sales
from tallyhouse.operators.frames import create_local_frame, union_all
from tallyhouse.sources.schemas import SALES, SEQUENCE
from tallyhouse.streaming.plumbing import writer

KEPT, EXCLUDED = "kept", "excluded"


def start(
    sales_stream: DataFrame, output_dir: str, as_of: date, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one query per table. Shipping costs are not imputed, as the median needs all sales.

    Spark's file sink logs the files of each committed batch, so readers see each sale exactly once.
    """
    tables = {
        KEPT: sales.kept(sales_stream, as_of),
        EXCLUDED: sales.excluded(sales_stream, as_of),
    }
    return [
        writer(df, f"{output_dir}/_checkpoint/{name}", interval).start(
            f"{output_dir}/{name}", "parquet"
        )
        for name, df in tables.items()
    ]


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the union of the kept and excluded tables, labelled by a ``disposition`` column."""
    schema = sales.typed(create_local_frame(spark, [], SALES.schema)).schema
    return union_all(
        spark.read.schema(schema)
        .parquet(f"{output_dir}/{name}")
        .selectExpr(SEQUENCE, f"'{name}' AS disposition", *SALES.columns)
        for name in (KEPT, EXCLUDED)
    )
