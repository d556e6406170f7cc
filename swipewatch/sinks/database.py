"""JDBC reads and writes for SQL database tables."""

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.amounts import ALL_AMOUNTS
from swipewatch.functions.numbers import finite
from swipewatch.operators.frames import conform_to_schema, create_empty_df
from swipewatch.operators.panels import TimeRange
from swipewatch.schemas import MESSAGE_ID, SCORED_PAYMENT
from swipewatch.sinks.scored_table import as_scored_payments
from swipewatch.workspace import materialize

SETTING_PREFIX = "spark.swipewatch.database"
PASSWORD_VARIABLE = "SWIPEWATCH_DATABASE_PASSWORD"
_JDBC_BATCH_SIZE = 10_000
_IS_FLAGGED = '"fraud_prediction" = 1'
_UNFLAGGED_COUNT = {"inserted_at": "timestamp", "bar": "int", "transactions": "bigint"}


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table and its connection settings.

    ``connections`` limits Spark's concurrent connections. ``create_options`` is appended to ``CREATE TABLE``.
    ``driver`` is the JDBC driver class name, required only if it cannot be resolved from the URL.
    """

    url: str
    table: str = "scored_payments"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    create_options: str = ""
    driver: str | None = None

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None
    ) -> "DatabaseTable":
        """Build a table from the Spark config under ``SETTING_PREFIX``, reading the password from the environment.

        A local session without a URL falls back to a new embedded in-memory database.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"{SETTING_PREFIX}.{name}", None)

        return cls(
            url=url or get_setting("url") or _in_memory_database_url(spark),
            table=get_setting("table") or cls.table,
            user=get_setting("user"),
            password=os.environ.get(PASSWORD_VARIABLE),
            connections=int(get_setting("connections") or cls.connections),
            create_options=get_setting("createOptions") or cls.create_options,
            driver=get_setting("driver"),
        )

    def append(self, df: DataFrame) -> None:
        """Insert rows by column name, creating the table if needed. NaN and infinite values are stored as null."""
        _require_fixed_offset_timezone(df.sparkSession)
        sanitized_df = df.withColumns(
            {name: finite(name) for name, sql_type in df.dtypes if sql_type == "double"}
        )
        sanitized_df.write.format("jdbc").mode("append").options(
            **self._login(),
            dbtable=self.table,
            createTableOptions=self.create_options,
            numPartitions=self.connections,
            batchsize=_JDBC_BATCH_SIZE,
        ).save()

    def read(
        self,
        spark: SparkSession,
        time_range: TimeRange | None = None,
        only_flagged: bool = False,
    ) -> DataFrame:
        """Read the table in parallel, partitioned by ``idx``, pushing the optional filters down to the database."""
        conditions = [_time_range_predicate(spark, time_range)] if time_range else []
        predicate = " AND ".join(
            [*conditions, _IS_FLAGGED if only_flagged else "1 = 1"]
        )
        bounds_query = f'SELECT MIN("idx") low, MAX("idx") high FROM {self.table} WHERE {predicate}'
        min_idx, max_idx = self._load(spark, query=bounds_query).first()
        partition_options = {
            "partitionColumn": "idx",
            "lowerBound": min_idx or 0,
            "upperBound": max_idx or 0,
        }
        subquery = f"(SELECT * FROM {self.table} WHERE {predicate}) wanted"
        return self._load(
            spark, dbtable=subquery, numPartitions=self.connections, **partition_options
        )

    def count_unflagged(self, spark: SparkSession, time_range: TimeRange) -> DataFrame:
        """Count unflagged transactions in the time range by ``inserted_at`` and amount bin, in the database."""
        bin_cases = " ".join(
            f'WHEN "amt" < {edge} THEN {index}'
            for index, edge in enumerate(ALL_AMOUNTS.edges)
        )
        count_query = f"""
            SELECT stored_at, bar, COUNT(*) transactions FROM (
                SELECT "inserted_at" stored_at, CASE {bin_cases} ELSE {len(ALL_AMOUNTS.edges)} END bar
                FROM {self.table}
                WHERE {_time_range_predicate(spark, time_range)} AND CASE WHEN {_IS_FLAGGED} THEN 1 ELSE 0 END = 0
            ) unflagged
            GROUP BY stored_at, bar
        """
        return conform_to_schema(
            self._load(spark, query=count_query).toDF(*_UNFLAGGED_COUNT),
            _UNFLAGGED_COUNT,
        )

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self._login(), fetchsize=_JDBC_BATCH_SIZE, **options)
            .load()
        )

    def _login(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.driver,
        }
        return {name: value for name, value in options.items() if value is not None}


class DatabaseScores:
    """A ``ScoreStore`` backed by a database table. Rows carry a ``write_key`` so a partial append can be resumed."""

    def __init__(self, spark: SparkSession, table: DatabaseTable):
        self._spark = spark
        self._table = table
        self._may_be_a_retry = True
        table.append(create_empty_df(spark, SCORED_PAYMENT | {"write_key": "bigint"}))

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append scored payments. Only the first append after startup or a failure checks for existing rows."""
        write_key = F.xxhash64(F.lit(write_id))
        new_df = as_scored_payments(df).withColumn("write_key", write_key)
        if self._may_be_a_retry:
            existing_ids_df = (
                self.read().filter(F.col("write_key") == write_key).select(*MESSAGE_ID)
            )
            new_df = new_df.join(
                materialize(existing_ids_df), list(MESSAGE_ID), "left_anti"
            )
        self._may_be_a_retry = True
        self._table.append(new_df)
        self._may_be_a_retry = False

    def read(self) -> DataFrame:
        return self._table.read(self._spark)


def _time_range_predicate(spark: SparkSession, time_range: TimeRange) -> str:
    """Build a SQL predicate for the range, with bounds in the JVM time zone that JDBC used to store timestamps."""
    java = spark._jvm.java
    start, end = (
        java.sql.Timestamp.valueOf(
            java.time.LocalDateTime.ofInstant(instant, java.time.ZoneId.systemDefault())
        )
        for instant in map(
            java.time.Instant.parse,
            (time_range.start.isoformat(), time_range.end.isoformat()),
        )
    )
    return f"\"inserted_at\" BETWEEN '{start}' AND '{end}'"


def _require_fixed_offset_timezone(spark: SparkSession) -> None:
    """Raise if the JVM time zone observes DST: JDBC sends local timestamps, which are ambiguous when DST ends."""
    zone = spark._jvm.java.util.TimeZone.getDefault()
    if zone.observesDaylightTime():
        raise RuntimeError(
            f"Times would change in the zone {zone.getID()}; start the JVMs with -Duser.timezone=UTC."
        )


def _in_memory_database_url(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SETTING_PREFIX}.url: executors cannot reach a database inside this process."
        )
    # Derby, which ships with Spark, would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:swipewatch_{uuid.uuid4().hex};create=true"
