"""JDBC access to a SQL database."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, TimestampType

from billwarden.sources.storage import make_folder, new_run_folder

SCRATCH_DATABASE_SETTING = "spark.billwarden.scratchDatabase.url"

# Microsecond-precision timestamp types for databases that differ from standard ``TIMESTAMP(6)``.
_TIME_TYPES = {
    "sqlserver": "DATETIME2(6)",
    "mysql": "DATETIME(6)",
    "mariadb": "DATETIME(6)",
    "derby": "TIMESTAMP",
}
# Fallback SQL names for Spark types, used when the JDBC dialect defines no mapping.
_COMMON_TYPES = {"string": "TEXT", "double": "DOUBLE PRECISION"}
# These databases report a timestamp's display width, with 20 characters before the fraction.
_TIME_SCALE_IN_PRECISION = ("mysql", "mariadb")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits the number of concurrent database tasks.

    With ``staging``, new rows are loaded through a staging table for exactly-once writes. Disable
    it for accounts without permission to create tables. Large loads are committed in chunks of
    about ``chunk_rows`` rows.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    staging: bool = True
    chunk_rows: int = 5_000_000

    @property
    def product(self) -> str:
        """The database product name, parsed from the JDBC URL."""
        return self.url.split(":")[1].lower()

    def read(self, spark: SparkSession, **options: object) -> DataFrame:
        """Read the table or query specified by the Spark JDBC ``options``."""
        return spark.read.load(format="jdbc", **(self._options() | options))

    def insert(self, df: DataFrame, table: str) -> None:
        """Insert rows into an existing table, in one transaction per task."""
        options = {"dbtable": table, "numPartitions": self.connections}
        df.write.save(format="jdbc", mode="append", **(self._options() | options))

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements on the database in a single transaction."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def create_statement(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> str:
        """Build a ``CREATE TABLE`` with microsecond timestamps, which Spark does not guarantee."""
        columns = (
            f"{self.quoted(spark, c.name)} {self._type(spark, c.dataType)}"
            for c in schema
        )
        return f"CREATE TABLE {table} ({', '.join(columns)})"

    def fraction_digits(self, spark: SparkSession, table: str) -> dict[str, int] | None:
        """Return each column's scale by lowercase name, or ``None`` if the table is missing."""
        with self._connect(spark) as connection:
            statement = connection.createStatement()
            try:
                result_set = statement.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return None
            metadata, scales = result_set.getMetaData(), {}
            for index in range(1, metadata.getColumnCount() + 1):
                scale = metadata.getScale(index)
                if self.product in _TIME_SCALE_IN_PRECISION:
                    scale = scale or metadata.getPrecision(index) - 20
                scales[metadata.getColumnLabel(index).lower()] = scale
            return scales

    def quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    def _type(self, spark: SparkSession, data_type: DataType) -> str:
        if isinstance(data_type, TimestampType):
            return _TIME_TYPES.get(self.product, "TIMESTAMP(6)")
        jvm_type = spark._jvm.org.apache.spark.sql.types.DataType.fromJson(
            data_type.json()
        )
        if (jdbc_type := self._dialect(spark).getJDBCType(jvm_type)).isDefined():
            return jdbc_type.get().databaseTypeDefinition()
        return _COMMON_TYPES.get(
            data_type.simpleString(), data_type.simpleString().upper()
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.properties)
        if driver_class := self.properties.get("driver"):
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(driver_class)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    def _options(self) -> dict[str, object]:
        return {
            "fetchsize": 10_000,
            "batchsize": 10_000,
            **self.properties,
            "url": self.url,
        }


def get_scratch_database(spark: SparkSession) -> Database:
    """Return the configured scratch database for trial runs, or a new embedded one if unset.

    The embedded database is Spark's bundled Derby. It opens no port and is only accessible
    in-process, so it only supports local sessions.
    """
    if url := spark.conf.get(SCRATCH_DATABASE_SETTING, None):
        return Database(url)
    folder = new_run_folder(spark, "database")
    if not (spark._jsc.isLocal() and folder.startswith("file:")):
        raise ValueError(
            f"set {SCRATCH_DATABASE_SETTING} to a database that executors can reach"
        )
    make_folder(spark, folder)
    path = folder.removeprefix("file:")
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return Database(f"jdbc:derby:{path}/office;create=true", connections=4)
