"""Card history features: each card's running payment count and the rolling mean of its last ten amounts.

A card's *state* summarizes a contiguous range of its history: ``tx_count``, ``last_amounts`` (oldest first,
with nulls preserved) and the timestamps ``first_at`` and ``last_at``. Computation can resume from a state
without rereading the underlying rows. This carries history across periods and micro-batches, and across
the chunks that a high-volume card is split into.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.numbers import finite
from swipewatch.operators.frames import union_by_name
from swipewatch.operators.pieces import compute_range_chunks
from swipewatch.operators.running import THROUGH_CURRENT
from swipewatch.schemas import MESSAGE, TRANSACTION

RECENT_PAYMENTS = 10

CARD_STATE = {
    "cc_num": "string",
    "tx_count": "bigint",
    "last_amounts": "array<double>",
    "first_at": "timestamp",
    "last_at": "timestamp",
}

_RECENT_WINDOW_FRAME = (1 - RECENT_PAYMENTS, Window.currentRow)


@dataclass(frozen=True)
class Ordering:
    """A total order over non-null columns: ``by`` starts with a timestamp, and ``row_id`` is the final tiebreaker."""

    by: tuple[str, ...]
    row_id: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.by + self.row_id

    def position(self) -> Column:
        """Return the sort key as a single struct, for use with functions such as ``min_by``."""
        return F.struct(*self.columns)


TABLE_ORDER = Ordering(("trans_date_trans_time",), ("idx",))
ARRIVAL_ORDER = Ordering(("sent_at",), ("partition_id", "msg_offset"))
MESSAGE_ORDER = Ordering(
    ("trans_date_trans_time", "idx", "sent_at"), ARRIVAL_ORDER.row_id
)

# The columns of a valid message that are required to compute card history.
HISTORY_INPUTS = {
    name: (MESSAGE | TRANSACTION)[name]
    for name in (*MESSAGE_ORDER.columns, "cc_num", "amt")
}


class CardHistory:
    """Compute history features and state per card. All null card numbers are treated as one card.

    History is tracked separately for each value of the ``scope`` columns, and resumes from the states in
    ``earlier`` if provided. ``payments`` is evaluated more than once and must be deterministic.
    """

    def __init__(
        self,
        payments: DataFrame,
        ordering: Ordering = TABLE_ORDER,
        scope: Sequence[str] = (),
        earlier: DataFrame | None = None,
    ):
        self._keys = [*scope, "cc_num"]
        self._order = ordering.columns
        self._pieces = compute_range_chunks(
            payments, self._keys, ordering.columns, ordering.row_id
        )
        self._payments = payments.withColumns(
            {"_piece": self._pieces.number, "_amount": finite("amt")}
        )
        # Treat the prior state as an extra chunk that sorts before all the others.
        self._earlier = (
            [] if earlier is None else [earlier.withColumn("_piece", F.lit(-1))]
        )

    def features(self, with_amounts_before: bool = False) -> DataFrame:
        """Return the payments with ``user_id``, ``tx_count_user`` and ``amt_mean_user`` added.

        The optional ``amounts_before`` column allows history to be resumed from just before any payment.
        """
        states = list(self._earlier)
        if self._pieces.is_split is not None:
            states.append(
                self._piece_states(self._payments.filter(self._pieces.is_split))
            )
        df = self._payments.withColumns(
            {"_stands_for": F.lit(1), "_lead_in": F.lit(None).cast("int")}
        )
        if states:
            df = union_by_name(df, self._lead_ins(union_by_name(*states)))

        window = Window.partitionBy(*self._keys, "_piece").orderBy(
            F.asc_nulls_last("_lead_in"), *self._order
        )
        history_cols = {
            "user_id": F.col("cc_num"),
            "tx_count_user": F.sum("_stands_for").over(
                window.rowsBetween(*THROUGH_CURRENT)
            )
            - 1,
            "amt_mean_user": F.avg("_amount").over(
                window.rowsBetween(*_RECENT_WINDOW_FRAME)
            ),
        }
        if with_amounts_before:
            lag_offsets = reversed(range(1, RECENT_PAYMENTS))
            history_cols["amounts_before"] = F.array(
                *(F.lag("_amount", offset).over(window) for offset in lag_offsets)
            )
        payments = df.withColumns(history_cols).filter(F.isnull("_lead_in"))
        return payments.drop("_piece", "_amount", "_stands_for", "_lead_in")

    def states(self) -> DataFrame:
        """Return each card's state after its last payment, including cards that appear only in ``earlier``."""
        return merge_states(
            union_by_name(self._piece_states(self._payments), *self._earlier),
            self._keys,
            "_piece",
        )

    def _piece_states(self, payments: DataFrame) -> DataFrame:
        chunk_keys = [*self._keys, "_piece"]
        time_col = self._order[0]
        desc_window = Window.partitionBy(*chunk_keys).orderBy(*map(F.desc, self._order))
        rank_cols = {
            "_age": F.row_number().over(desc_window),
            "_is_oldest": F.lead(time_col).over(desc_window).isNull(),
        }
        is_recent = F.col("_age") <= RECENT_PAYMENTS
        recent_amounts = F.collect_list(F.when(is_recent, F.struct("_age", "_amount")))
        return (
            payments.withColumns(rank_cols)
            .filter(is_recent | F.col("_is_oldest"))
            .groupBy(*chunk_keys)
            .agg(
                F.max("_age").cast("bigint").alias("tx_count"),
                F.sort_array(recent_amounts, asc=False)["_amount"].alias(
                    "last_amounts"
                ),
                F.min(time_col).alias("first_at"),
                F.max(time_col).alias("last_at"),
            )
        )

    def _lead_ins(self, states: DataFrame) -> DataFrame:
        """Build seed rows to prepend to each chunk: one per recent amount, the first holding the prior payment count."""
        window = Window.partitionBy(*self._keys).orderBy("_piece")
        cumulative_df = states.select(
            *self._keys,
            F.coalesce(F.lead("_piece").over(window), F.col("_piece") + 1).alias(
                "_piece"
            ),
            F.sum("tx_count")
            .over(window.rowsBetween(*THROUGH_CURRENT))
            .alias("tx_count"),
            F.flatten(
                F.collect_list("last_amounts").over(
                    window.rowsBetween(*_RECENT_WINDOW_FRAME)
                )
            ).alias("amounts"),
        )
        return (
            cumulative_df.select(
                "*",
                F.posexplode(_slice_recent_amounts(F.col("amounts"))).alias(
                    "_lead_in", "_amount"
                ),
            )
            .withColumn(
                "_stands_for",
                F.when(F.col("_lead_in") == 0, F.col("tx_count")).otherwise(0),
            )
            .drop("tx_count", "amounts")
        )


def merge_states(
    states: DataFrame, keys: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Merge consecutive partial states into one state per key, in ascending order of ``order_col``."""
    sorted_states = F.sort_array(F.collect_list(F.struct(order_col, "last_amounts")))
    return states.groupBy(*keys).agg(
        F.sum("tx_count").alias("tx_count"),
        _slice_recent_amounts(F.flatten(sorted_states["last_amounts"])).alias(
            "last_amounts"
        ),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *aggregates,
    )


def _slice_recent_amounts(amounts: Column) -> Column:
    start = F.greatest(F.size(amounts) - (RECENT_PAYMENTS - 1), F.lit(1))
    return F.slice(amounts, start, RECENT_PAYMENTS)
