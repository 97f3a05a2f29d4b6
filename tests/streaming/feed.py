"""File-backed topics that tests publish to one batch at a time."""

from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from logweir.schemas import MESSAGE_SCHEMA
from logweir.sources.topics import ArchivedTopics
from tests.rows import write_rows


class MessageFileProducer(ArchivedTopics):
    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, str(folder))
        folder.mkdir()
        self.folder = folder
        self.numbers = count()

    def send(self, messages: list[dict]) -> None:
        staging_path = self.folder / "_arriving"
        write_rows(staging_path, messages, MESSAGE_SCHEMA)
        staging_path.rename(self.folder / f"{next(self.numbers)}.parquet")
