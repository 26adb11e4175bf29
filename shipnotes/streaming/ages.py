"""Age labels issued as soon as open PRs grow old, with or without new exports.

Each PR's exports are kept in Spark's state store, and a timer wakes it when the next age
limit falls due. Time is told by a clock, a stream of instants of its own, so labels
fall due while no export arrives. An export has no event time: it is never too late, and
one that shows that a PR was closed earlier takes back or moves labels already issued.

Every micro-batch writes the PRs whose due times changed to ``due/batch=<id>`` once, and
the latest row per PR counts, as for the PR snapshot.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shipnotes import config
from shipnotes.functions.dates import epoch_micros
from shipnotes.operators.release import planned
from shipnotes.sources.pr_exports import PR_KEY
from shipnotes.sources.tables import SCHEMAS, read_table
from shipnotes.streaming.paths import batch_dir, compact, read_latest, shared_dir, stream_path, write_batch

DAY_MICROS = 86_400_000_000
LIMITS = (365 * DAY_MICROS, 730 * DAY_MICROS)

# PRs of a repository whose numbers fall into one run of this length share a state and a
# timer, which spares most of the calls into Python.
NUMBERS_PER_STATE = 64
# In place of the creation time of a PR that is not open, or has none.
NOT_OPEN = -(2**63)

# Times are microseconds since the epoch. First all exports, then the PRs with due times that passed.
STATE = (
    "number array<bigint>, fetched array<bigint>, pr_id array<bigint>, created array<bigint>, "
    "due_number array<bigint>, one_year array<bigint>, two_years array<bigint>"
)
DUE = "repo string, number bigint, one_year bigint, two_years bigint"


def due_time(exports: list[tuple[int, int, int | None]], limit: int) -> int | None:
    """When an open PR first reaches an age of ``limit``.

    ``exports`` are its ``(fetched, pr_id, created)`` in order, one for each fetch time;
    each holds until the next one.
    """
    for i, (fetched, _, created) in enumerate(exports):
        if created is not None:
            due = max(fetched, created + limit)
            if i + 1 == len(exports) or due < exports[i + 1][0]:
                return due
    return None


def latest_exports(exports: Iterable[tuple[int, int, int | None]]) -> list[tuple[int, int, int | None]]:
    """One export for each fetch time, in order: the one with the greatest ``pr_id``."""
    by_time: dict[int, tuple] = {}
    for e in sorted(exports, key=lambda e: e[:2]):
        by_time[e[0]] = e
    return list(by_time.values())


def _follow(key: tuple, exports: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new exports of some neighbouring PRs, or the passing of time, and report due times that changed."""
    if key[0] is None:  # the clock
        return
    known: dict[int, list] = defaultdict(list)
    issued: dict[int, tuple] = {}
    if state.exists:
        number, fetched, pr_id, created, due_number, one_year, two_years = state.get
        for n, *export in zip(number, fetched, pr_id, created):
            known[n].append(tuple(export))
        issued = dict(zip(due_number, zip(one_year, two_years)))
    if not state.hasTimedOut:
        for rows in exports:
            for n, f, p, c in zip(*(rows[x].tolist() for x in ("number", "fetched", "pr_id", "created"))):
                known[n].append((f, p, None if c == NOT_OPEN else c))
        known = {n: latest_exports(found) for n, found in known.items()}

    now = state.getCurrentWatermarkMs()
    passed, coming = {}, []
    for n, found in known.items():
        due = [due_time(found, limit) for limit in LIMITS]
        passed[n] = tuple(d if d is not None and d < now * 1000 else None for d in due)
        # Timers fire once the clock is past their millisecond.
        coming += [d // 1000 for d, p in zip(due, passed[n]) if d is not None and p is None]
    flat = [(n, *export) for n, found in known.items() for export in found]
    labelled = [(n, *p) for n, p in passed.items() if p != (None, None)]
    state.update((*map(list, zip(*flat)), *(map(list, zip(*labelled)) if labelled else ([], [], []))))
    if coming:
        state.setTimeoutTimestamp(max(min(coming), now + 1))
    changed = [(key[0], n, *p) for n, p in passed.items() if p != issued.get(n, (None, None))]
    if changed:
        times = {"one_year": "Int64", "two_years": "Int64"}
        yield pd.DataFrame(changed, columns=["repo", "number", *times]).astype(times)


def due_times(details: DataFrame, clock: DataFrame) -> DataFrame:
    """A stream of the PRs whose age limits fell due, moved or no longer hold.

    ``details`` streams exported PR details, ``clock`` instants called ``now``.
    """
    is_open = F.col("state") == "open"
    exports = details.filter(F.expr("number is not null and repo is not null and fetched_at is not null")).select(
        *PR_KEY,
        epoch_micros("fetched_at").alias("fetched"),
        F.coalesce("pr_id", F.lit(0)).alias("pr_id"),
        F.coalesce(F.when(is_open, epoch_micros("created_at")), F.lit(NOT_OPEN)).alias("created"),
        F.floor(F.col("number") / NUMBERS_PER_STATE).alias("run"),
        F.lit(None).cast("timestamp").alias("now"),
    )
    rows = exports.unionByName(clock.select("now"), allowMissingColumns=True).withWatermark("now", "0 seconds")
    return rows.groupBy("repo", "run").applyInPandasWithState(_follow, DUE, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def start_age_stream(
    details: DataFrame, plans: DataFrame, clock: DataFrame, out: str, available_now: bool = True
) -> StreamingQuery:
    """Follow the PRs of planned repositories; state and results live in ``out``.

    A live job takes its ``clock`` from Spark's ``rate`` source. A stopped job goes on
    where it stopped when it is started again.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_dir(out, "due", batch_id))
        compact(batch.sparkSession, out, "due", PR_KEY, batch_id)

    writer = due_times(planned(details, plans), clock).writeStream.outputMode("update").foreachBatch(store)
    writer = writer.option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_age_actions(spark: SparkSession, out: str) -> DataFrame:
    """The label actions issued so far, each with the time it fell due.

    A PR that is two years old loses its one-year label. It never had one if it was two
    years old when it was first seen open.
    """
    due = read_latest(spark, out, "due", PR_KEY)

    def action(name: str, label: str, when: str) -> Column:
        return F.struct(F.lit(name).alias("action"), F.lit(label).alias("label"), F.timestamp_micros(when).alias("due_at"))

    second = F.col("two_years").isNotNull()
    first = F.col("one_year").isNotNull() & (~second | (F.col("one_year") < F.col("two_years")))
    actions = F.array(
        F.when(first, action("add", config.AGE_1Y_LABEL, "one_year")),
        F.when(second, action("add", config.AGE_2Y_LABEL, "two_years")),
        F.when(second, action("remove", config.AGE_1Y_LABEL, "two_years")),
    )
    return due.select(*PR_KEY, F.inline(F.array_compact(actions)))


def replay_age_actions(
    spark: SparkSession, details_path: str, plans: DataFrame, out: str, as_of: datetime, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all exports at ``details_path`` that ``out`` has not seen, let time pass until ``as_of`` and return the actions."""
    now = config.as_utc(as_of)
    write_batch(spark.createDataFrame([(now,)], "now timestamp"), f"{out.rstrip('/')}/clock/{now:%Y%m%dT%H%M%S%f}")
    details = spark.readStream.schema(SCHEMAS["pr_details"])
    if files_per_batch:
        details = details.option("maxFilesPerTrigger", files_per_batch)
    clock = spark.readStream.schema("now timestamp").option("recursiveFileLookup", "true").parquet(f"{out.rstrip('/')}/clock")
    start_age_stream(details.parquet(stream_path(details_path)), plans, clock, out).awaitTermination()
    return read_age_actions(spark, out)


def stream_age_actions(spark: SparkSession, root: str, as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Run the stream over the exports under ``root`` until ``as_of`` and return all issued actions.

    Its state goes to a new folder under the session's ``spark.checkpoint.dir``.
    """
    plans = read_table(spark, root, "release_plans")
    out = shared_dir(spark, f"age-actions-{uuid.uuid4().hex}")
    return replay_age_actions(spark, f"{root.rstrip('/')}/pr_details.parquet", plans, out, as_of)
