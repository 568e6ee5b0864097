"""Structured Streaming versions of the live reports.

Every job reads its table as a file stream (new Parquet files in a folder,
in any order and any batch split), keeps progress and operator state in a
checkpoint folder, and writes each micro-batch through ``foreachBatch`` into a folder
of its own (see ``changelog``), so a batch replayed after a restart rewrites its
output instead of adding to it.  Each job processes all available input (an
``availableNow`` trigger) and returns its current result; running it again with the
same checkpoint folder resumes where it stopped.

Counts and rankings are written whole after every batch: one row per event or day.
Readers need only the newest of these snapshots, and older ones may be deleted.

State: ticket streams deduplicate on ``registration_id`` across batches,
which keeps one state entry per ticket id (RocksDB-backed with the
recommended settings); per-key counts keep one entry per event or day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake import model
from campuslake.functions.columns import status_is
from campuslake.plans import quality, reports
from campuslake.session import ensure_checkpoint_dir
from campuslake.sources.tables import declared_schema, table_path
from campuslake.streaming import changelog

REGISTRATION_COUNTS_SCHEMA = "event_id bigint, tickets bigint, cancelled bigint"
DAILY_SCHEMA = "day date, tickets bigint, guests bigint"
RANKING_SCHEMA = ("Event_id bigint, EventName string, organizer_id bigint, OrganizerName string, "
                  "AverageRating int, TotalFeedbacks bigint, RateRank bigint")
VIOLATION_SCHEMA = "registration_id bigint, rule string"


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its outputs."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table's rows as a stream of the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*model.table(table).column_names)


def stored_table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of part files."""
    # as a pattern, which matches nothing but the table, the path may name a file or a folder
    return table_stream(spark, table_path(root, table)[:-1] + "[t]", table)


def _run(stream: DataFrame, folders: StreamFolders, handler, mode: str = "update") -> None:
    query = (stream.writeStream.outputMode(mode)
             .option("checkpointLocation", folders.checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- ticket counts
def registration_counts(spark: SparkSession, tickets: DataFrame,
                        folders: StreamFolders) -> DataFrame:
    """Live per-event ticket counts; a re-sent ticket is never counted twice."""
    counts = (tickets.dropDuplicates(["registration_id"])
              .groupBy("event_id").agg(
                  F.count(F.lit(1)).alias("tickets"),
                  F.count_if(status_is("ticket_status", "Cancelled")).alias("cancelled")))
    out = folders.output("counts")
    _run(counts, folders, lambda df, batch_id: changelog.write_batch(df, batch_id, out), mode="complete")
    return changelog.latest_snapshot(spark, out, REGISTRATION_COUNTS_SCHEMA)


# ---------------------------------------------------------------- daily counts
def daily_registrations(spark: SparkSession, tickets: DataFrame,
                        folders: StreamFolders) -> DataFrame:
    """Tickets per booking day; late tickets update their own (earlier) day.

    No watermark drops late rows: a day's count stays open for as long as its
    tickets may arrive, and the state holds one entry per day.
    """
    daily = (tickets.dropDuplicates(["registration_id"])
             .groupBy(F.col("registration_date").alias("day")).agg(
                 F.count(F.lit(1)).alias("tickets"),
                 F.count_if(F.col("student_id").isNull()).alias("guests")))
    out = folders.output("daily")
    _run(daily, folders, lambda df, batch_id: changelog.write_batch(df, batch_id, out), mode="complete")
    return changelog.latest_snapshot(spark, out, DAILY_SCHEMA)


# ---------------------------------------------------------------- live ranking
def event_ranking(spark: SparkSession, feedback: DataFrame, events: DataFrame,
                  organizers: DataFrame, folders: StreamFolders) -> DataFrame:
    """The event ranking, republished after every micro-batch of feedback.

    The stream keeps per-event rating sums and counts in its state; in
    complete mode each micro-batch hands over the current statistics of every
    event (one row per event), from which the whole ranking is written as a new
    snapshot of the ``ranking`` output, beside the one that readers may still use.  The work per batch follows the number of events,
    not the length of the stream's history.
    """
    stats = reports.rating_stats(feedback)
    published = folders.output("ranking")

    def publish(df: DataFrame, batch_id: int) -> None:
        ranking = reports.rank_scores(reports.scores_from_event_stats(df, events, organizers))
        changelog.write_batch(ranking, batch_id, published)

    _run(stats, folders, publish, mode="complete")
    return changelog.latest_snapshot(spark, published, RANKING_SCHEMA)


# ---------------------------------------------------------------- validation
def ticket_violations(batch: DataFrame, events: DataFrame, students: DataFrame) -> DataFrame:
    """(registration_id, rule) for every one-row rule a ticket breaks.

    Row rules of the ticket table plus its references to events and (when
    given) students; key rules need the whole table and are left to batch checks.
    """
    spec = model.table("registration")
    rules = quality.row_rules(spec)
    flags = [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags])
    rows = (batch.select("registration_id", F.explode(names).alias("rule"))
            .filter(F.col("rule").isNotNull()))
    parents = {"campus_event": events, "student": students}
    refs = [quality.orphans(batch, fk.column, parents[fk.parent], fk.parent_key)
            .select("registration_id",
                    F.lit(model.rule_name("foreign_key", fk.column)).alias("rule"))
            for fk in spec.foreign_keys]
    for r in refs:
        rows = rows.unionByName(r)
    return rows.distinct()


def ticket_validation(spark: SparkSession, tickets: DataFrame, events: DataFrame,
                      students: DataFrame, folders: StreamFolders) -> DataFrame:
    """Split arriving tickets into clean rows and quarantined (ticket, rule) rows."""
    clean_out, bad_out = folders.output("clean"), folders.output("quarantine")
    ensure_checkpoint_dir(spark)

    def split(df: DataFrame, batch_id: int) -> None:
        batch = df.checkpoint()   # validated rows and written rows are the same rows
        bad = ticket_violations(batch, events, students)
        changelog.write_batch(bad.join(batch, "registration_id", "left").select(
            "registration_id", "rule", *[c for c in batch.columns if c != "registration_id"]),
            batch_id, bad_out)
        # a ticket without an id already broke not_null:registration_id
        clean = (batch.filter(F.col("registration_id").isNotNull())
                 .join(bad.select("registration_id").distinct(), "registration_id", "left_anti"))
        changelog.write_batch(clean, batch_id, clean_out)

    _run(tickets, folders, split, mode="append")
    return changelog.all_rows(spark, bad_out, VIOLATION_SCHEMA).select(
        "registration_id", "rule").distinct()


# Reference SQL (DuckDB dialect): the final results once the whole table has arrived.
REGISTRATION_COUNTS_SQL = """
SELECT event_id, count(*) AS tickets,
       count_if(lower(rtrim(ticket_status)) = 'cancelled') AS cancelled
FROM (SELECT DISTINCT * FROM registration) GROUP BY event_id
"""

DAILY_REGISTRATIONS_SQL = """
SELECT registration_date AS day, count(*) AS tickets, count_if(student_id IS NULL) AS guests
FROM (SELECT DISTINCT * FROM registration) GROUP BY registration_date
"""

TICKET_VIOLATIONS_SQL = (
    "SELECT DISTINCT CAST(row_key AS BIGINT) AS registration_id, rule FROM (\n"
    + quality.check_sql(quality.ROW_KINDS + quality.REFERENCE_KINDS, ["registration"]) + "\n)")
