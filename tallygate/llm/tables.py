"""Parquet input tables for the corpus jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory with one ``<table>.parquet`` file or dataset per table."""

    spark: SparkSession
    data_dir: str

    @property
    def documents(self) -> DataFrame:
        """Training documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``doc_id``, ``quality``, ``toxic``."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training: ``item_id``, ``text``."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled web pages: ``page_id``, ``url``, ``html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table}.parquet")
