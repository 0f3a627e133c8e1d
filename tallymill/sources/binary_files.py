"""List a scan's input files and read binary files as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.errors import MissingInputError
from tallymill.sources.filesystem import HadoopPath


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if the path or glob pattern matches no file or directory."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError(f"no such file or folder: {path}")


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each input file of a scan, including empty files.

    IDs use the same format as ``_metadata.file_path``. The listing never leaves the JVM.
    """
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        paths, spark._jvm.Encoders.STRING()
    ).toDF()
    return DataFrame(paths_jdf, spark).selectExpr(
        "regexp_replace(value, ':///', ':/') AS file_id"
    )


def count_input_files(scan_df: DataFrame) -> int:
    """Count the files that :func:`list_input_files` would return."""
    return len(scan_df._jdf.inputFiles())


def read_files(spark: SparkSession, path: str, name_pattern: str = "*") -> DataFrame:
    """Read each file at ``path`` into a row with ``file_id`` (its path) and ``content``.

    Spark skips zero-byte files when scanning, so they are added back for reporting.
    """
    require_path(spark, path)
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", name_pattern)
        .load(path)
    )
    files_df = scan_df.selectExpr("_metadata.file_path AS file_id", "content")
    empty_files_df = list_input_files(scan_df).join(files_df, "file_id", "left_anti")
    return files_df.union(empty_files_df.select("file_id", lit(b"")))
