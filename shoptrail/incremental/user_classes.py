"""Daily traffic split into new users, known visitors and known buyers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, when

from shoptrail.functions.numbers import sum_columns
from shoptrail.incremental.batches import IncrementalReport
from shoptrail.incremental.tables import Ledger, Totals
from shoptrail.scratch import materialize
from shoptrail.sessions.events import union_events
from shoptrail.sources.files import Folder


class TrafficByUserClass(IncrementalReport):
    """Daily traffic by user class: ``buyer`` or ``visitor`` if in the history, otherwise ``new``.

    User classes are persisted when the report is first initialized. They are not updated by later
    batches or by restarting with additional history.
    """

    def __init__(self, folder: Folder, views: DataFrame, trans: DataFrame):
        self._totals = Totals(
            folder / "traffic_by_user_class",
            "event_date date, user_class string, view_count long, user_count long",
            ["event_date", "user_class"],
        )
        super().__init__(self._totals)
        user_class = when(bool_and("is_view"), "visitor").otherwise("buyer")
        user_classes = (
            union_events(views, trans)
            .groupBy("user_id")
            .agg(user_class.alias("user_class"))
        )
        self._class_schema = user_classes.schema
        self._classes = Ledger(folder / "user_classes", ["user_id"])
        self._classes.record(0, user_classes)

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch of ``event_date, user_id, is_view`` rows into the totals.

        Each row is either a page view or an active-user marker, emitted once per user per day.
        """
        daily_user_counts = materialize(
            batch_df.groupBy("event_date", "user_id").agg(
                count_if("is_view").alias("view_count"),
                count_if(~col("is_view")).alias("user_count"),
            )
        )
        known_users = self._classes.before(1, daily_user_counts, self._class_schema)
        deltas = (
            daily_user_counts.join(known_users, "user_id", "left")
            .fillna({"user_class": "new"})
            .groupBy("event_date", "user_class")
            .agg(*sum_columns("view_count", "user_count"))
        )
        self._totals.add(batch_id, deltas)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the totals as ``event_date, user_class, view_count, user_count``."""
        return self._totals.read(as_of)
