"""Partitioned plain-text exports, ``<column>=<value>/part-...``, that any tool can read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, substring_index

from logweir.sources.folders import Folder
from logweir.sources.log_files import read_numbered_lines
from logweir.sources.scratch import lookup_table


class TextExport:
    """A text export that is replaced as a whole, so files from different exports never mix.

    An export from an earlier run is never deleted. It is kept if it contains the same lines;
    otherwise the write fails and changes nothing.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, name: str, partition_by: str
    ):
        self.spark = spark
        self.parent = Folder(spark, work_dir)
        self.root = self.parent / name
        self.partition_by = partition_by

    def replace(self, df: DataFrame, max_lines_per_file: int = 0) -> None:
        """Write the ``line`` column, preserving row order across each partition's part files."""
        staging = self.parent.new_child("_pending")
        writer = df.select("line", self.partition_by).write.partitionBy(
            self.partition_by
        )
        try:
            writer.option("maxRecordsPerFile", max_lines_per_file).text(staging.path)
            if self.root.is_own():
                self.root.remove()
            if not self.root.exists():
                staging.rename(self.root)
            elif self._checksum(self.root) != self._checksum(staging):
                raise FileExistsError(
                    f"{self.root.path} holds a different export from an earlier run; "
                    "remove it or choose another work folder"
                )
        finally:
            if staging.is_own():
                staging.remove()

    def read(self) -> DataFrame:
        """Read each ``line`` with its partition value (a string) and per-partition ``line_number``.

        Lines are numbered within each part file, then offset by the line count of preceding files.
        """
        lines = read_numbered_lines(self.spark, self.root.path, "part-*")
        line_counts = self._lines(self.root).groupBy("file_path").count()
        partition = regexp_extract("file_path", "=([^/]*)/", 1)
        task_id, file_index = (
            regexp_extract("file_path", pattern, 1).cast("int")
            for pattern in ("/part-([0-9]+)", r"c([0-9]+)\.txt\z")
        )
        running_total = F.sum("count").over(
            Window.partitionBy(partition).orderBy(task_id, file_index)
        )
        offsets = lookup_table(
            line_counts.withColumns(
                {self.partition_by: partition, "so_far": running_total}
            )
        )
        return lines.join(offsets, "file_path").selectExpr(
            self.partition_by,
            "so_far - count + line_number AS line_number",
            "string(line_bytes) AS line",
        )

    def _lines(self, folder: Folder) -> DataFrame:
        text = self.spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)
        return text.withColumn(
            "file_path", substring_index("_metadata.file_path", "/", -2)
        )

    def _checksum(self, folder: Folder) -> tuple:
        line_hash = "CAST(xxhash64(substring_index(file_path, '/', 1), value) AS DECIMAL(38, 0))"
        return tuple(
            self._lines(folder).selectExpr("count(*)", f"sum({line_hash})").first()
        )
