"""A snapshot of the source tables, one ``<table>.parquet`` each, and their extraction times."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderstrata import schemas
from orderstrata.operators import curation
from orderstrata.plans import bootstrap
from orderstrata.sources.environments import Environment, Warehouse

PRIOR_EXTRACT_TIME = datetime(2025, 6, 24, 2, tzinfo=timezone.utc)
EXTRACT_TIME = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)
CHANGE_LOG_TIME = datetime(2025, 8, 15, 2, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Snapshot:
    """The source tables in ``folder``. Any order column may be null, and IDs may be duplicated."""

    spark: SparkSession
    folder: str

    @property
    def extract(self) -> DataFrame:
        """The current full extract of orders, taken at ``EXTRACT_TIME``."""
        return self._read("orders_raw", schemas.BRONZE)

    @property
    def prior_extract(self) -> DataFrame:
        """The prior full extract of orders, taken at ``PRIOR_EXTRACT_TIME``."""
        return self._read("orders_raw_prior", schemas.BRONZE)

    @property
    def silver(self) -> DataFrame:
        """Silver rows derived from ``extract``, without writing a table."""
        return curation.curate_orders(self.extract, EXTRACT_TIME)

    @property
    def prior_silver(self) -> DataFrame:
        """Silver rows derived from ``prior_extract``, without writing a table."""
        return curation.curate_orders(self.prior_extract, PRIOR_EXTRACT_TIME)

    @property
    def changes(self) -> DataFrame:
        """CDC records that arrived between ``EXTRACT_TIME`` and ``CHANGE_LOG_TIME``."""
        return self._read("order_changes", schemas.CHANGES)

    @property
    def feed(self) -> DataFrame:
        """Orders from another channel, read without enforcing a schema."""
        return self.spark.read.parquet(f"{self.folder}/order_feed.parquet")

    @property
    def csv_lines(self) -> DataFrame:
        """The archived lines of landed CSV files."""
        return self._read("order_csv_lines", schemas.LINES)

    @property
    def json_lines(self) -> DataFrame:
        """The archived lines of landed JSON Lines files."""
        return self._read("order_json_lines", schemas.LINES)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def create_temporary_environment(
    spark: SparkSession, by_month: bool = False
) -> Environment:
    """Create and bootstrap a dev environment that is isolated from all other queries."""
    environment = Warehouse.temporary(spark, by_month).environment()
    bootstrap.raise_on_failure(bootstrap.bootstrap_environment(environment))
    return environment
