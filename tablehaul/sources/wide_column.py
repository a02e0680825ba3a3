"""Tables in a live wide-column cluster. The connector JAR must be supplied at job submission."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablehaul.sources.pacing import Rescan, WriteTuning
from tablehaul.sources.tables import PlainTable

# The connector's data source name, option names, and defaults that a job can override.
CONNECTOR_FORMAT = "org.apache.spark.sql.cassandra"
CONNECTION_OPTIONS = {
    "host": "spark.cassandra.connection.host",
    "port": "spark.cassandra.connection.port",
    "user": "spark.cassandra.auth.username",
    "password": "spark.cassandra.auth.password",
}
TUNING_OPTIONS = {
    "consistency": "spark.cassandra.output.consistency.level",
    "batch_rows": "spark.cassandra.output.batch.size.rows",
    "batch_bytes": "spark.cassandra.output.batch.size.bytes",
    "concurrent_writes": "spark.cassandra.output.concurrent.writes",
}
DEFAULT_OPTIONS = {
    "spark.cassandra.connection.timeoutMS": "30000",
    "spark.cassandra.input.consistency.level": "QUORUM",
}
CONSISTENCY_LEVELS = (
    "ANY",
    "ONE",
    "TWO",
    "THREE",
    "QUORUM",
    "ALL",
    "LOCAL_ONE",
    "LOCAL_QUORUM",
    "EACH_QUORUM",
)


class WideColumnTable(PlainTable):
    """A table that natively upserts by primary key and preserves columns omitted from a write.

    Connection and tuning settings are passed as options on each read and write, so one session can
    access two clusters and each table can have its own settings.
    """

    upserts = True

    def __init__(
        self, spark: SparkSession, keyspace: str, table: str, options: Mapping[str, str]
    ):
        super().__init__(
            spark,
            CONNECTOR_FORMAT,
            {**DEFAULT_OPTIONS, **options, "keyspace": keyspace, "table": table},
        )

    def write(
        self,
        df: DataFrame,
        tuning: WriteTuning | None = None,
        label: str = "",
        rescan: Rescan | None = None,
    ) -> None:
        self._append_paced(df, tuning or WriteTuning(), rescan)

    def _tuning_options(self, tuning: WriteTuning) -> dict[str, object]:
        return {
            option: getattr(tuning, name) for name, option in TUNING_OPTIONS.items()
        }
