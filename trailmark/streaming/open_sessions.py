"""Open sessions of the early-firing stream, one state entry for each (user, product) that has any.

An entry holds the start, end and earliest click and checkout of the key's
open sessions, never raw events.  A micro-batch reads and writes only the
entries of the keys it holds.

Keys are handled in buckets.  Each call to the state store costs as much as
handling several events, so what can be is done once for a bucket: knowing that
nothing is stored yet, keeping time and removing what has closed.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StatefulProcessor

# Per-key maps and timers need RocksDB; with change logs a batch stores only what it has changed.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A stream's state belongs to its number of buckets: only new streams may change it.
BUCKETS = 1024
EVENT_COLUMNS = ["user_id", "product_id", "event_type", "event_id", "datetime_occured", "publish_micros"]
PANE_COLUMNS = ["checkout_id", "click_id", "user_id", "checkout_time", "click_time"]
PANE_SCHEMA = "checkout_id STRING, click_id STRING, user_id STRING, checkout_time STRING, click_time STRING"


@dataclass
class Session:
    """``end`` is the last event's time plus the gap; click and checkout are (time, id) or None."""

    start: int
    end: int
    click: tuple[str, str] | None = None
    checkout: tuple[str, str] | None = None
    touched: bool = False

    def take(self, other: Session) -> None:
        earliest = lambda a, b: min((x for x in (a, b) if x), default=None)
        self.start, self.end = min(self.start, other.start), max(self.end, other.end)
        self.click, self.checkout = earliest(self.click, other.click), earliest(self.checkout, other.checkout)
        self.touched |= other.touched


def add_events(sessions: list[Session], events: Iterable[Session]) -> None:
    """Add events, as sessions of their own, to a key's sessions in order of time; sessions that they connect merge."""
    for event in events:
        at = bisect(sessions, event.start, key=lambda s: s.start)
        if at and event.start < sessions[at - 1].end:
            at -= 1
            sessions[at].take(event)
        else:
            sessions.insert(at, event)
        while at + 1 < len(sessions) and sessions[at + 1].start < sessions[at].end:
            sessions[at].take(sessions.pop(at + 1))


class OpenSessions(StatefulProcessor):
    """Emits the answer so far of every session that a micro-batch touches.

    The grouping key is a bucket of (user, product) keys.  A bucket's ``clock``
    holds the watermark of its last batch, when its last session ends, and the
    watermark at its last clean-up.  Sessions that ended by the first are
    closed, whether or not they are still stored.
    """

    def __init__(self, gap_micros: int):
        self.gap = gap_micros

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getMapState("sessions", "user_id STRING, product_id STRING", "sessions ARRAY<STRUCT<start: BIGINT, end: BIGINT, click_t: STRING, click_id: STRING, checkout_t: STRING, checkout_id: STRING>>")
        self.clock = handle.getValueState("clock", "closed BIGINT, last_end BIGINT, cleaned BIGINT")

    def _sessions(self, stored: tuple | None, closed: int) -> list[Session]:
        """The sessions of a state entry that end after ``closed``, in order of time."""
        stamp = lambda t, i: None if i is None else (t, i)
        return [Session(s[0], s[1], stamp(*s[2:4]), stamp(*s[4:6])) for s in (stored[0] if stored else ()) if s[1] > closed]

    def _store(self, key: tuple[str, str], sessions: list[Session]) -> None:
        if sessions:
            self.open.updateValue(key, ([(s.start, s.end, *(s.click or (None, None)), *(s.checkout or (None, None))) for s in sessions],))
        else:
            self.open.removeKey(key)

    def _wake_after(self, watermark: int) -> None:
        self.handle.registerTimer(watermark // 1000 + 1)

    def _new_sessions(self, frames: Iterable[pd.DataFrame]) -> dict[tuple[str, str], list[Session]]:
        """Each key's events of this batch, merged into sessions."""
        found = defaultdict(list)
        for frame in frames:
            for user, product, kind, event, t, at in zip(*(frame[c].tolist() for c in EVENT_COLUMNS)):
                click = kind == "click"
                add_events(found[user, product], [Session(at, at + self.gap, (t, event) if click else None, None if click else (t, event), True)])
        return found

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        clock = self.clock.get()
        closed, last_end, cleaned = clock or (watermark, watermark, watermark)
        panes = []
        for (user, product), new in self._new_sessions(rows).items():
            stored = self.open.getValue((user, product)) if clock else None
            sessions = self._sessions(stored, closed)
            add_events(sessions, new)
            kept = [s for s in sessions if s.end > watermark]
            if kept or stored:
                self._store((user, product), kept)
            last_end = max([last_end, *(s.end for s in kept)])
            panes += [(s.checkout[1], s.click[1], user, s.checkout[0], s.click[0]) for s in kept if s.touched and s.click and s.checkout]
        self.clock.update((closed, last_end, cleaned))
        if not clock:
            self._wake_after(watermark)
        if panes:
            yield pd.DataFrame(panes, columns=PANE_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Runs once for each bucket that has sessions whenever the watermark has moved."""
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        _, last_end, cleaned = self.clock.get()
        if last_end <= watermark:
            self.open.clear()
            self.clock.clear()
            return iter(())
        if watermark - cleaned >= self.gap:
            # Once in a gap, so that a session is read for this only once or twice.
            ended = [(k, self._sessions(v, watermark)) for k, v in self.open.iterator() if any(s[1] <= watermark for s in v[0])]
            for k, rest in ended:
                self._store(k, rest)
            cleaned = watermark
        self.clock.update((watermark, last_end, cleaned))
        self._wake_after(watermark)
        return iter(())

    def close(self) -> None:
        pass


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Streams started inside keep their state as ``STATE_CONF`` says."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
