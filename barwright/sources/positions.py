"""Number rows by their position in the source files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id


def with_file_positions(
    scan_df: DataFrame, col_name: str, per_file: bool = False
) -> DataFrame:
    """Prepend a 1-based row number column to a file scan, with files ordered by name.

    Each file split is read sequentially by one task, so its rows get consecutive ids. A first pass
    computes each split's last id and row count, which avoids shuffling the rows. The broadcast has
    one row per split, comparable to the split list Spark already holds to plan the scan. If the two
    passes split the files differently, evaluation fails rather than dropping or misnumbering rows.
    """
    split_cols = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
        "_length": col("_metadata.file_block_length"),
    }
    df = scan_df.withColumns(split_cols | {"_id": monotonically_increasing_id()})
    window = Window.partitionBy(["_file"] if per_file else []).orderBy(*split_cols)
    split_stats = (
        df.groupBy(*split_cols)
        .agg(count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .withColumn("_last", F.sum("_size").over(window))
    )
    position = f"""if(
        _last_id - _id between 0 and _size - 1,
        _last - (_last_id - _id),
        raise_error('the files were split differently in two scans')) as {col_name}"""
    numbered = df.join(broadcast(split_stats), list(split_cols), "left").selectExpr(
        position, "*"
    )
    return numbered.drop(*split_stats.columns, "_id")
