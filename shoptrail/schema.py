"""Definitions of the two event logs and their staging and report tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
)

# Session ids are not unique on their own: clients reuse them, even across users.
SESSION_KEY = ["user_id", "session_id"]

# Every stored row records the timestamp of the run that wrote it.
CREATED_ON_COLUMN = "created_on"

NAME = VarcharType(50)

_ARCHIVE_COLUMNS = {
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
    "delivered_at": TimestampType(),
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Columns are non-nullable by default; strings may have length limits."""

    name: str
    columns: dict[str, DataType]
    nullable: bool = False

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with varchar columns mapped to unbounded strings."""
        schema = StructType()
        for name, dtype in self.columns.items():
            schema.add(
                name,
                StringType() if isinstance(dtype, VarcharType) else dtype,
                self.nullable,
            )
        return schema

    def with_columns(self, **columns: DataType) -> "Table":
        """Return a copy of this definition with columns added or their types replaced."""
        return Table(self.name, self.columns | columns, self.nullable)


def _timestamped_table(name: str, **columns: DataType) -> Table:
    return Table(name, columns | {CREATED_ON_COLUMN: TimestampType()})


@dataclass(frozen=True, eq=False)
class EventLog:
    """An event log with a session key, an event time in epoch seconds and a detail column."""

    name: str
    time: str
    detail: str
    csv_header: tuple[str, ...]
    feed_name: str
    archive_name: str
    staging: Table

    @property
    def fields(self) -> list[str]:
        """The four columns that a client sends, in ``csv_header`` order."""
        return [*SESSION_KEY, self.time, self.detail]

    @property
    def traced_staging(self) -> Table:
        """The staging table for loaders that also record each row's source file."""
        return self.staging.with_columns(file_name=StringType())

    @property
    def rejected_lines(self) -> Table:
        """The table of CSV lines rejected during staging, with their invalid fields."""
        string_type = StringType()
        return _timestamped_table(
            f"rejected_{self.name}_lines",
            file_name=string_type,
            line_text=string_type,
            faults=string_type,
        )

    @property
    def archive(self) -> Table:
        """The table of raw lines from the log's delivered CSV files."""
        return Table(self.archive_name, _ARCHIVE_COLUMNS)

    @property
    def refused_files(self) -> Table:
        """The table of all lines from files rejected by a strict load."""
        return _timestamped_table(f"refused_{self.name}_files", **_ARCHIVE_COLUMNS)

    @property
    def feed(self) -> Table:
        """The table of the log's incoming typed rows, before validation."""
        fields = dict.fromkeys(self.fields, StringType()) | {self.time: LongType()}
        return Table(
            self.feed_name, fields | {"received_at": TimestampType()}, nullable=True
        )

    @property
    def rejected_rows(self) -> Table:
        """The table of feed rows rejected during staging, with their invalid fields."""
        columns = self.feed.columns | {
            "faults": StringType(),
            CREATED_ON_COLUMN: TimestampType(),
        }
        return Table(f"rejected_{self.name}", columns, nullable=True)


VIEWS = EventLog(
    name="views",
    time="timestamp_page",
    detail="page",
    csv_header=("user", "session_id", "timestamp", "page"),
    feed_name="view_feed",
    archive_name="view_lines",
    staging=_timestamped_table(
        "staged_views",
        user_id=NAME,
        session_id=NAME,
        timestamp_page=IntegerType(),
        page=NAME,
    ),
)
TRANS = EventLog(
    name="trans",
    time="timestamp_trans",
    detail="transaction_kind",
    csv_header=("user", "session_id", "timestamp", "transaction"),
    feed_name="trans_feed",
    archive_name="trans_lines",
    staging=_timestamped_table(
        "staged_trans",
        user_id=NAME,
        session_id=NAME,
        timestamp_trans=IntegerType(),
        transaction_kind=VarcharType(1),
    ),
)
LOGS = (VIEWS, TRANS)

# Published result tables. Dashboards depend on these names, including the misspelling "purchace".
PAGE_HITS = _timestamped_table(
    "page_hits", page=NAME, page_count=LongType(), rank=IntegerType()
)
PAGE_USERS = _timestamped_table("page_users", page=NAME, user_per_page_count=LongType())
PAGE_TRANS = _timestamped_table("page_trans", page=NAME, trans_per_page=LongType())
PURCHASE_TIME = _timestamped_table(
    "user_purchasing_time", user_id=NAME, purchace_time_per_user=DoubleType()
)
RESULT_TABLES = (PAGE_HITS, PAGE_USERS, PAGE_TRANS, PURCHASE_TIME)

DECIMAL_PURCHASE_TIME = PURCHASE_TIME.with_columns(
    purchace_time_per_user=DecimalType(10, 2)
)
