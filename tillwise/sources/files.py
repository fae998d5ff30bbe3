"""Path utilities built on the Hadoop FileSystem API, so they work on HDFS, object stores and local disks."""

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether at least one path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Search a glob pattern's matches recursively and return the first file name, skipping Spark's marker files."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    for status in fs.globStatus(hadoop_path) or ():
        listing = fs.listFiles(status.getPath(), True)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files. The paths never pass through Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("path")
