"""Attribution of checkouts to clicks within (user, product) sessions.

"Earliest" everywhere means the smallest ``datetime_occured`` compared as
text, ties broken by the smaller event id as text.  That is exactly the order
of ``struct(datetime_occured, event_id)``, so every "earliest" is a ``min`` of
such a struct: a mergeable aggregate that Spark partially combines before
the shuffle, instead of sorting each group.

A click precedes a checkout when its ``datetime_occured`` text is at or
before the checkout's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailmark.functions.timeparts import millis_between, payload_instant
from trailmark.operators.sessions import SessionSpec, session_rollup, sessionize
from trailmark.schemas import ATTRIBUTION_COLUMNS


def stamp(time_col: str = "datetime_occured", id_col: str = "event_id") -> Column:
    """Ordering struct ``(t, id)`` of an event; ``min``/``max`` of it picks earliest/latest."""
    return F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"))


def earliest_of(event_type: str) -> Column:
    """Earliest event of one type as ``(t, id, pt)``; ``pt`` is its earliest-published copy's time."""
    ordered = F.struct(F.col("datetime_occured").alias("t"), F.col("event_id").alias("id"),
                       F.col("publish_time").alias("pt"))
    return F.min(F.when(F.col("event_type") == event_type, ordered))


def session_firsts(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Per session: ``first_click`` and ``first_checkout`` as ``(t, id)`` structs, NULL if absent."""
    return session_rollup(
        events, spec,
        chunk_aggs=[earliest_of("click").alias("_fc"), earliest_of("checkout").alias("_fk")],
        session_aggs=[F.min("_fc").alias("first_click"), F.min("_fk").alias("first_checkout")],
    )


def with_user_names(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Left lookup of ``user_name`` by ``user_id``; a missing user keeps the row.

    Both sides are shuffled.  Spark would choose by the size of the files,
    and compressed user names take over ten times that in the driver's memory.
    """
    return rows.join(users.select("user_id", "user_name").hint("merge"), "user_id", "left")


def attribution_rows(pairs: DataFrame, checkout: str = "checkout", click: str = "click") -> DataFrame:
    """The five attribution columns from two ``(t, id)`` struct columns."""
    return pairs.select(
        F.col(f"{checkout}.id").alias("checkout_id"),
        F.col(f"{click}.id").alias("click_id"),
        "user_id",
        F.col(f"{checkout}.t").alias("checkout_time"),
        F.col(f"{click}.t").alias("click_time"),
    )


def first_click_attribution(events: DataFrame, users: DataFrame,
                            spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Each session's earliest checkout paired with its earliest click, with the user's name.

    ``events`` are valid clicks and checkouts (copies may remain; they change
    nothing here).  One row per session holding both a click and a checkout.
    """
    firsts = session_firsts(events, spec).filter(
        F.col("first_click").isNotNull() & F.col("first_checkout").isNotNull())
    rows = attribution_rows(firsts, "first_checkout", "first_click")
    return with_user_names(rows, users).select(*ATTRIBUTION_COLUMNS)


def first_click_sessions(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Attributed sessions with keys, session times and the two first-event structs."""
    return session_firsts(events, spec).filter(
        F.col("first_click").isNotNull() & F.col("first_checkout").isNotNull())


def _session_members(events: DataFrame, spec: SessionSpec) -> DataFrame:
    return sessionize(events, spec)


def _session_clicks(members: DataFrame, spec: SessionSpec) -> DataFrame:
    """Distinct clicks of each session: keys, session_start, click ``(t, id)``.

    Copies and retries of a click repeat its body, so its rows here are equal.
    """
    return (members.filter(F.col("event_type") == "click")
            .select(*spec.keys, "session_start", F.col("datetime_occured").alias("click_t"),
                    F.col("event_id").alias("click_id"))
            .distinct())


def preceding_click_choice(events: DataFrame, users: DataFrame, *, latest: bool,
                           spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Earliest checkout of each session paired with a click at or before it.

    ``latest`` picks the last such click (greatest time, then larger id),
    otherwise the earliest.  Sessions whose clicks all follow the checkout
    give no row.
    """
    members = _session_members(events, spec)
    keys = [*spec.keys, "session_start"]
    checkouts = (members.groupBy(*keys)
                 .agg(earliest_of("checkout").alias("first_checkout"))
                 .filter(F.col("first_checkout").isNotNull()))
    clicks = _session_clicks(members, spec)
    pick = F.max if latest else F.min
    chosen = (clicks.join(checkouts.hint("merge"), keys, "inner")
              .filter(F.col("click_t") <= F.col("first_checkout.t"))
              .groupBy(*keys, "first_checkout")
              .agg(pick(F.struct(F.col("click_t").alias("t"), F.col("click_id").alias("id"))).alias("click")))
    rows = attribution_rows(chosen, "first_checkout", "click")
    return with_user_names(rows, users).select(*ATTRIBUTION_COLUMNS)


def session_checkouts(members: DataFrame, spec: SessionSpec, extras: tuple[str, ...] = ()) -> DataFrame:
    """Distinct checkouts, each in the session of its earliest-published copy.

    The copy is picked with ``min(struct(publish_time, message_id, ...))``,
    which Spark pre-combines per task, so many retries of one checkout never
    pile up in a single task.
    """
    rest = [*spec.keys, "session_start", "session_end", F.col("datetime_occured").alias("checkout_t"),
            *[F.col(e) for e in extras]]
    first = F.min(F.struct("publish_time", "message_id", *rest)).alias("_r")
    return (members.filter(F.col("event_type") == "checkout")
            .groupBy(F.col("event_id").alias("checkout_id")).agg(first)
            .select("checkout_id", "_r.*"))


def all_checkouts_first_click(events: DataFrame, users: DataFrame,
                              spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Every distinct checkout of a session with a click, paired with the session's earliest click."""
    members = _session_members(events, spec)
    keys = [*spec.keys, "session_start"]
    first_clicks = (members.groupBy(*keys).agg(earliest_of("click").alias("click"))
                    .filter(F.col("click").isNotNull()))
    checkouts = session_checkouts(members, spec)
    pairs = checkouts.join(first_clicks.hint("merge"), keys, "inner").select(
        *keys, F.struct(F.col("checkout_t").alias("t"), F.col("checkout_id").alias("id")).alias("checkout"),
        "click")
    return with_user_names(attribution_rows(pairs), users).select(*ATTRIBUTION_COLUMNS)


def checkout_touches(events: DataFrame, spec: SessionSpec = SessionSpec()) -> DataFrame:
    """Per distinct checkout, the distinct clicks of its session at or before it.

    Columns: checkout_id, click_id, user_id, product_id, checkout_t, click_t,
    amount, touches, touch_rank (1 = earliest touch by time then id).
    """
    members = _session_members(events, spec)
    keys = [*spec.keys, "session_start"]
    checkouts = session_checkouts(members, spec, extras=("amount",))
    clicks = _session_clicks(members, spec)
    pairs = (checkouts.join(clicks.hint("merge"), keys, "inner")
             .filter(F.col("click_t") <= F.col("checkout_t")))
    per_checkout = Window.partitionBy("checkout_id")
    ordered = per_checkout.orderBy("click_t", "click_id")
    return pairs.select(
        "checkout_id", "click_id", "user_id", "product_id", "checkout_t", "click_t", "amount",
        F.count("*").over(per_checkout).cast("int").alias("touches"),
        F.row_number().over(ordered).alias("touch_rank"),
    )


def linear_weights(touches: DataFrame) -> DataFrame:
    """Equal credit to every preceding click."""
    return touches.select(
        "checkout_id", "click_id", "user_id", "product_id", "touches",
        (F.lit(1.0) / F.col("touches")).alias("weight"),
        (F.col("amount") / F.col("touches")).alias("credit"),
    )


def position_weights(touches: DataFrame, ends: float = 0.4) -> DataFrame:
    """``ends`` each to the first and last touch, the rest shared by those between."""
    n = F.col("touches")
    rank = F.col("touch_rank")
    middle = (F.lit(1.0) - F.lit(2 * ends)) / (n - F.lit(2))
    weight = (F.when(n == 1, F.lit(1.0))
              .when(n == 2, F.lit(0.5))
              .when((rank == 1) | (rank == n), F.lit(ends))
              .otherwise(middle))
    return touches.select(
        "checkout_id", "click_id", "user_id", "product_id", "touches",
        weight.alias("weight"), (weight * F.col("amount")).alias("credit"))


def time_decay_weights(touches: DataFrame, half_life_seconds: float = 1800.0) -> DataFrame:
    """Credit halving for every ``half_life_seconds`` between click and checkout."""
    age = (F.unix_micros(payload_instant(F.col("checkout_t")))
           - F.unix_micros(payload_instant(F.col("click_t")))) / F.lit(1e6)
    raw = F.pow(F.lit(2.0), -age / F.lit(float(half_life_seconds)))
    weight = F.col("_raw") / F.sum("_raw").over(Window.partitionBy("checkout_id"))
    return (touches.withColumn("_raw", raw)
            .select("checkout_id", "click_id", "user_id", "product_id", "touches",
                    weight.alias("weight"), "amount")
            .withColumn("credit", F.col("weight") * F.col("amount"))
            .drop("amount"))


def lookback_attribution(clicks: DataFrame, checkouts: DataFrame, lookback_seconds: float = 3600.0,
                         keys: tuple[str, ...] = ("user_id", "product_id"), pieces: int = 60) -> DataFrame:
    """Each distinct checkout paired with the earliest click published within the lookback before it.

    ``clicks`` and ``checkouts`` are parsed events; checkouts are taken at
    their earliest-published copy.  Candidates lie in ``[T - L, T]`` (both
    ends) for a checkout published at ``T``.  No click is ever paired with a
    checkout: time is cut into blocks of ``L / pieces``, so the range is the
    tail of one block, ``pieces - 1`` whole blocks and the head of another.

    * whole blocks: the minimum per (key, block), then a range-framed window
      over each key's block table gives the minimum over the ``pieces - 1``
      blocks before the checkout's block;
    * the head: a running minimum over the checkout's own block, in time order;
    * the tail: a running minimum over the block ``pieces`` blocks earlier,
      in reverse time order, from ``T - L`` on.

    Each part touches a click a fixed number of times, so a busy key costs
    time linear in its events and is spread over its blocks.
    """
    look = int(round(lookback_seconds * 1_000_000))
    if look % pieces:
        pieces = 1
    size = look // pieces

    def block(ts_micros: Column) -> Column:
        return ((ts_micros - F.pmod(ts_micros, F.lit(size))) / F.lit(size)).cast("long")

    k = (checkouts.groupBy("checkout_id")
         .agg(F.min(F.struct("publish_time", "message_id", *keys, "datetime_occured")).alias("_r"))
         .select("checkout_id", "_r.*")
         .withColumn("_at", F.unix_micros("publish_time"))
         .withColumn("_block", block(F.col("_at"))))
    c = clicks.select(*keys, F.unix_micros("publish_time").alias("_at"),
                      F.struct(F.col("datetime_occured").alias("t"), F.col("click_id").alias("id"),
                               F.unix_micros("publish_time").alias("pt")).alias("_c"))
    c = c.withColumn("_block", block(F.col("_at")))
    probe_cols = [*keys, "_block", "_at", "checkout_id"]

    def running(frame: DataFrame, descending: bool) -> DataFrame:
        order = [F.col("_at").desc(), F.col("_side")] if descending else [F.col("_at"), F.col("_side")]
        w = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return frame.withColumn("_best", F.min("_c").over(w)).filter(F.col("_side") == 1)

    none = F.lit(None).cast(c.schema["_c"].dataType)
    clicks_side = c.select(*keys, "_block", "_at", F.lit(None).cast("string").alias("checkout_id"), "_c",
                           F.lit(0).alias("_side"))
    head_probes = k.select(*probe_cols, none.alias("_c"), F.lit(1).alias("_side"))
    head = running(clicks_side.unionByName(head_probes), descending=False).select(
        "checkout_id", F.col("_best").alias("_head"))
    tail_probes = k.select(*keys, (F.col("_block") - pieces).alias("_block"),
                           (F.col("_at") - look).alias("_at"), "checkout_id", none.alias("_c"),
                           F.lit(1).alias("_side"))
    tail = running(clicks_side.unionByName(tail_probes), descending=True).select(
        "checkout_id", F.col("_best").alias("_tail"))
    if pieces > 1:
        per_block = c.groupBy(*keys, "_block").agg(F.min("_c").alias("_c"))
        block_probes = k.select(*keys, "_block", "checkout_id", none.alias("_c"))
        table = per_block.select(*keys, "_block", F.lit(None).cast("string").alias("checkout_id"), "_c")
        between = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-(pieces - 1), -1)
        middle = (table.unionByName(block_probes)
                  .withColumn("_best", F.min("_c").over(between))
                  .filter(F.col("checkout_id").isNotNull())
                  .select("checkout_id", F.col("_best").alias("_mid")))
    else:
        middle = k.select("checkout_id", none.alias("_mid"))
    best = (k.join(head, "checkout_id", "left").join(middle, "checkout_id", "left").join(tail, "checkout_id", "left")
            .withColumn("_choice", F.least("_head", "_mid", "_tail"))
            .filter(F.col("_choice").isNotNull()))
    return best.select(
        "checkout_id", F.col("_choice.id").alias("click_id"), *keys,
        F.col("datetime_occured").alias("checkout_time"), F.col("_choice.t").alias("click_time"),
        millis_between(F.col("publish_time"), F.timestamp_micros(F.col("_choice.pt"))).alias("lag_ms"))
