"""Visits that are kept up to date while access-log records stream in.

Every batch adds its requests to a ledger, under the half-hour slot of their own time, however late
they are. Requests of one visitor and slot belong to one visit, so the ledger's rows can be added up
in any order, and readers put the slots together into visits: a late request starts, joins, extends
or merges them. A replayed batch finds its first attempt in place and changes nothing.

A visit is open until no request has come for half an hour. Then a row that closes it is written.
The state of the stream holds only the visits that are open, in a fixed number of groups, so that
it and the calls that update it don't grow with the number of visitors in the history.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coursepulse.operators import clickstream as C
from coursepulse.operators import visits as V
from coursepulse.operators.counters import write_batch, writer_id
from coursepulse.operators.ledger import compact, merged
from coursepulse.streaming.clickstream import distinct_stream
from coursepulse.streaming.runner import AVAILABLE_NOW, start_batches

#: Groups that visitors' half-hours are dealt to; each is updated by one call for each batch.
GROUPS = 256

#: Requests of a visitor to a course in one slot of time; requests up to ``closed`` belong to closed visits, unless later ones follow.
SLOT_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("slot", T.LongType()), T.StructField("course_id", T.IntegerType()),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("requests", T.LongType()),
    T.StructField("closed", T.LongType()),
])
_FOLLOWED = "ip string, at bigint, course_id int, requests bigint, open boolean"
_STATE = "ip array<string>, last array<bigint>"


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass requests on, marked as open if their visit may go on, and add a row without requests for each visit that closes."""
    now = state.getCurrentProcessingTimeMs()

    def may_go_on(at: pd.Series) -> pd.Series:
        return (at + V.BREAK_SECONDS) * 1000 >= now

    ips, lasts = state.get if state.exists else ([], [])
    latest = pd.Series(list(lasts), index=list(ips), dtype="int64")
    if not state.hasTimedOut:
        for batch in batches:
            still_open = may_go_on(batch["at"])
            if still_open.any():
                latest = pd.concat([latest, batch[still_open].set_index("ip")["at"]]).groupby(level=0).max()
            yield batch[["ip", "at", "course_id"]].assign(requests=1, open=still_open)
    still_open = may_go_on(latest)
    over, latest = latest[~still_open], latest[still_open]
    if len(over):
        yield pd.DataFrame({"ip": over.index, "at": over.to_numpy(), "course_id": 0, "requests": 0, "open": False})
    if len(latest):
        state.update((latest.index.tolist(), latest.tolist()))
        state.setTimeoutDuration((int(latest.min()) + V.BREAK_SECONDS) * 1000 - now + 1)
    elif state.exists:
        state.remove()


def keep_visits(records: DataFrame, out: str, checkpoint: str, dedup: bool = True, trigger: str | None = AVAILABLE_NOW,
                state_partitions: int | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start the query that keeps the visits of a stream of topic records under ``out``.

    ``dedup`` drops redelivered copies by the ids of all records seen; leave it out for records that are
    read from a topic, and use the RocksDB state store for long streams that need it.
    """
    parsed = C.parse_click_log(C.message_values(records)).where("well_formed")
    requests = parsed.select(*C.RECORD_KEY, "ip", V.line_seconds(F.col("time")).alias("at"), "course_id")
    distinct = distinct_stream(requests) if dedup else requests
    slot = F.floor(F.col("at") / V.BREAK_SECONDS)
    followed = distinct.select(F.pmod(F.hash("ip", slot), F.lit(GROUPS)).alias("group"), "ip", "at", "course_id").groupBy("group") \
        .applyInPandasWithState(_follow, _FOLLOWED, _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    slots = followed.select("ip", slot.alias("slot"), "course_id", F.col("at").alias("first"), F.col("at").alias("last"), "requests",
                            F.when(~F.col("open"), F.col("at")).alias("closed"))
    writer = writer_id(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, writer, batch_id)

    return start_batches(slots, handle, checkpoint, trigger, state_partitions=state_partitions, settings=settings)


def _by_slot(rows: DataFrame) -> DataFrame:
    """One row for each visitor, slot and course, with each visitor's rows of a day together."""
    return V.sorted_totals(V.by_visitor_day(rows), V.SLOT_COURSE, first=F.min("first"), last=F.max("last"),
                           requests=F.sum("requests"), closed=F.max("closed"))


def visits(spark: SparkSession, out: str, closed_only: bool = False) -> DataFrame:
    """The visits as they stand: ``ip, started_at, ended_at, requests, course_clicks, courses``; open ones too by default."""
    parts = merged(spark, out, SLOT_SCHEMA, _by_slot)
    found = V.sessions(parts.where("requests > 0"))  # not the rows that only close a visit
    if not closed_only:
        return found
    ends = V.with_visits(parts).groupBy("ip", "started").agg(F.max("last").alias("last"), F.max("closed").alias("closed"))
    still_open = ends.where("closed IS NULL OR closed < last").select("ip", F.timestamp_seconds("started").alias("started_at"))
    return found.join(still_open, ["ip", "started_at"], "left_anti")


def compact_visits(spark: SparkSession, out: str) -> int:
    """Roll the requests written so far into a snapshot with one row for each visitor, slot and course."""
    return compact(spark, out, SLOT_SCHEMA, lambda rows: _by_slot(rows).select(*SLOT_SCHEMA.fieldNames()))
