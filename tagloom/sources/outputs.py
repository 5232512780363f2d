"""Writers for job outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagloom.runtime import files
from tagloom.sources.text_files import ordered_text_writer


@dataclass(frozen=True)
class OutputFolder:
    """A directory with one subdirectory per output.

    Writes overwrite the previous output of the same name, so reruns add no duplicates. Each output
    is registered with a marker, and writing to an existing path that has no marker fails.
    """

    root: str

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def _claim(self, spark: SparkSession, name: str) -> str:
        marker_path = self.path(f"_results/{name}")
        if not files.exists(spark, marker_path):
            if files.exists(spark, self.path(name)):
                raise FileExistsError(
                    f"{self.path(name)} exists and is not an earlier result"
                )
            files.make_folder(spark, marker_path)
        return self.path(name)

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write a Parquet table and return a scan of it to avoid recomputation downstream."""
        path = self._claim(df.sparkSession, name)
        writer = df.write.options(**options or {})
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Write rejected records to the quarantine directory for inspection."""
        df.write.parquet(
            self._claim(df.sparkSession, f"quarantine/{name}"), mode="overwrite"
        )

    def text(
        self,
        name: str,
        df: DataFrame,
        column: str,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write ``column`` as UTF-8 files, sorted by ``order_by`` when read in file name order."""
        path = self._claim(df.sparkSession, name)
        ordered_text_writer(df, column, order_by, partition_by).mode("overwrite").text(
            path
        )
