"""Reader for the source tables, exported to one folder as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from billwarden import schemas
from billwarden.scaling.partitions import repartition_small_scan
from billwarden.sources.handoffs import read_vendor_snapshot
from billwarden.sources.storage import escape_glob


@dataclass(frozen=True)
class TableReader:
    """Reads tables from a data folder with their declared schemas, without deduplicating."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(
            escape_glob(self._path(name))
        )

    def fields(self) -> DataFrame:
        """Read the name, phone, email and bank account extracted from each invoice."""
        return self.read("invoice_fields")

    def texts(self) -> DataFrame:
        """Read the invoice texts, repartitioned to parallelize downstream regex matching."""
        return repartition_small_scan(self.read("invoice_texts"))

    def vendors(self) -> DataFrame:
        """Read the vendor master, checking that it has the columns required for validation."""
        return read_vendor_snapshot(self.spark, self._path("vendor_master"))

    def ocr_logs(self) -> tuple[DataFrame, DataFrame]:
        """Read the OCR service's submission and poll logs."""
        return self.read("ocr_submissions"), self.read("ocr_polls")

    def history(self) -> DataFrame:
        """Read the validation history, including costs."""
        return self.read("validation_history")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
