"""Loading related tables: typed batches, defaults, repeats, appends and refreshes.

* ``conform_text_batch``  text columns to declared types, by column name
* ``apply_defaults``      fill omitted columns (load date, 'Pending', 0.00)
* ``drop_repeated_rows``  remove exact repeats of re-sent rows
* ``validated_append``    append a batch only when every row passes every rule
* ``full_refresh``        rebuild all tables, parents first, all-or-nothing per table
* ``resume_refresh``      finish an interrupted refresh with the same outcome

Plain Parquet has no transactions.  A table's data is committed by Spark's
output committer; a small log entry written after that commit marks the table
complete for the current refresh run, so an interrupted run can be resumed
table by table.  One writer per output location is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake import model
from campuslake.plans import quality
from campuslake.session import stored
from campuslake.sources.tables import declared_schema, spark_type, table_path

REFRESH_COLUMNS = "table_name string, rows_read bigint, violations bigint, written boolean, " \
                  "rows_written bigint"
LOG_FOLDER = "_refresh_log"


# ---------------------------------------------------------------- batches
def conform_text_batch(df: DataFrame, table_name: str) -> DataFrame:
    """Declared columns in table order, converted from text by column name.

    A value that does not convert becomes NULL (the validation jobs then
    report it); no row is dropped.
    """
    spec = model.table(table_name)
    return df.select(*[F.col(c.name).try_cast(spark_type(c.dtype)).alias(c.name)
                       for c in spec.columns])


def with_defaults(df: DataFrame, table_name: str, load_date: dt.date | None = None) -> DataFrame:
    """Add every omitted declared column to ``df``: its default if it has one, else NULL."""
    spec, out = model.table(table_name), {}
    for c in spec.columns:
        if c.name in df.columns:
            continue
        default = spec.defaults.get(c.name)
        value = F.lit(default)
        if default == "load_date":
            value = F.lit(load_date) if load_date else F.current_date()
        out[c.name] = value.cast(spark_type(c.dtype))
    return df.withColumns(out)


def apply_defaults(df: DataFrame, table_name: str, load_date: dt.date | None = None) -> DataFrame:
    """The declared columns in table order, omitted ones filled with their default or NULL.

    Only omitted columns are filled; a column present with NULL values stays
    NULL and is rejected by the not-null rule.  ``load_date`` defaults to the
    current date of the session.
    """
    spec = model.table(table_name)
    return with_defaults(df, table_name, load_date).select(
        *[F.col(c.name).cast(spark_type(c.dtype)) for c in spec.columns])


def as_stored(df: DataFrame, table_name: str) -> DataFrame:
    """The table's columns as they are stored: decimals rounded half away from zero to their width.

    Only for rows that passed the type rules; other values may not fit.
    """
    return df.select(*[
        F.round(c.name, c.stored_decimal[1]).cast("decimal({},{})".format(*c.stored_decimal)).alias(c.name)
        if c.stored_decimal else F.col(c.name) for c in model.table(table_name).columns])


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, text compares exactly.

    Repeats are combined map-side, so even a row re-sent a great many times is
    reduced before the shuffle.
    """
    return df.distinct()


# ---------------------------------------------------------------- appends
def _registration_batch_violations(batch: DataFrame, tickets: DataFrame,
                                   parents: dict[str, DataFrame]) -> DataFrame:
    spec = model.table("registration")
    parts = [quality.row_violations(batch, spec, quality.ROW_KINDS + quality.REFERENCE_KINDS, parents)]
    # key uniqueness within the batch and against the stored rows
    parts += quality.key_violations(batch, spec, ("primary_key",))
    clash = batch.join(tickets.select("registration_id"), "registration_id", "left_semi")
    parts.append(clash.select(F.lit(spec.name).alias("table_name"),
                              F.lit(model.rule_name("primary_key", "registration_id")).alias("rule"),
                              quality.row_key(spec).alias("row_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def validated_append(batch: DataFrame, stored_path: str, events: DataFrame,
                     students: DataFrame) -> DataFrame:
    """Append ``batch`` to the ticket table at ``stored_path`` only if it is clean.

    Returns one row: batch_rows, violations (distinct rule and row key pairs),
    appended, rows_after.  A rejected batch leaves the stored files untouched.
    """
    spark = batch.sparkSession
    tickets = spark.read.schema(declared_schema("registration")).parquet(stored_path)
    # checked and written rows are the same, whatever the batch is computed from
    batch = stored(batch.select(*model.table("registration").column_names), "append")
    bad = _registration_batch_violations(batch, tickets,
                                         {"campus_event": events, "student": students})
    violations = bad.count()
    batch_rows = batch.count()
    stored_rows = tickets.count()
    appended = violations == 0
    if appended:
        batch.write.mode("append").parquet(stored_path)
    return spark.createDataFrame(
        [(batch_rows, violations, appended, stored_rows + (batch_rows if appended else 0))],
        "batch_rows bigint, violations bigint, appended boolean, rows_after bigint")


# ---------------------------------------------------------------- refreshes
def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is stored there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing folder fails here
        return df
    except AnalysisException:
        return None


def _empty(spark: SparkSession, name: str) -> DataFrame:
    """A declared table with no rows: the parent of a child whose parent batch is absent."""
    return spark.createDataFrame([], declared_schema(name))


def _log_path(out_root: str, name: str) -> str:
    return f"{out_root.rstrip('/')}/{LOG_FOLDER}/{name}"


def _completed(spark: SparkSession, out_root: str, name: str, run_id: str):
    log = read_or_none(spark, _log_path(out_root, name))
    if log is None:
        return None
    rows = log.collect()   # one row per table
    if len(rows) != 1 or rows[0]["run_id"] != run_id:
        return None
    return rows[0]


def _refresh(spark: SparkSession, batches: dict[str, DataFrame], out_root: str,
             resume: bool, stop_before: str | None = None) -> DataFrame:
    run_path = _log_path(out_root, "_run")
    run_id = None
    if resume:
        run = read_or_none(spark, run_path)
        run_id = run.first()["run_id"] if run is not None else None
    if run_id is None:
        resume = False
        run_id = uuid.uuid4().hex
        spark.createDataFrame([(run_id,)], "run_id string").write.mode("overwrite").parquet(run_path)

    names = model.load_order(batches)
    if stop_before in names:
        names = names[:names.index(stop_before)]
    done: dict[str, dict] = {}
    written: dict[str, DataFrame] = {}

    def load_one(name: str) -> dict:
        if resume:
            logged = _completed(spark, out_root, name, run_id)
            if logged is not None:
                return {k: logged[k] for k in ("table_name", "rows_read", "violations",
                                               "written", "rows_written")}
        batch = batches[name].select(*model.table(name).column_names)
        parents = {p: written.get(p, _empty(spark, p)) for p in quality.PARENTS_OF.get(name, [])}
        rows_read, violations = batch.count(), quality.count_violations(batch, model.table(name), parents)
        accepted = violations == 0
        out = batch if accepted else batch.limit(0)
        as_stored(out, name).write.mode("overwrite").parquet(table_path(out_root, name))
        row = {"table_name": name, "rows_read": rows_read, "violations": violations,
               "written": accepted, "rows_written": rows_read if accepted else 0}
        spark.createDataFrame(
            [(run_id, name, rows_read, violations, accepted, row["rows_written"])],
            "run_id string, " + REFRESH_COLUMNS,
        ).write.mode("overwrite").parquet(_log_path(out_root, name))
        return row

    # tables of one level do not refer to each other: their jobs run side by side
    for level in sorted({model.table(n).level for n in names}):
        current = [n for n in names if model.table(n).level == level]
        with ThreadPoolExecutor(max_workers=len(current)) as pool:
            for name, row in zip(current, pool.map(load_one, current)):
                done[name] = row
        for name in current:
            if name in quality.REFERRED_TO:
                written[name] = quality.known_ids(spark.read.schema(declared_schema(name, loaded=True)).parquet(
                    table_path(out_root, name)), name)
    results = [tuple(done[n][k] for k in ("table_name", "rows_read", "violations", "written",
                                           "rows_written")) for n in names]
    return spark.createDataFrame(results, REFRESH_COLUMNS)


def full_refresh(spark: SparkSession, batches: dict[str, DataFrame], out_root: str,
                 stop_before: str | None = None) -> DataFrame:
    """Rebuild every given table under ``out_root`` from its raw batch, parents first.

    Each batch is checked with every declared rule; references are checked
    against the parent rows written in this same refresh, so a rejected parent
    makes each referencing child row a violation.  A table is written only
    when it has no violation; a rejected table is stored empty.  Stored text
    is unchanged; decimals are rounded to their stored width.  Returns one row per table.

    Tables of one load level never refer to each other, so their validation
    and write jobs are submitted together from a small thread pool; a level
    starts only once every table of the level before it is committed.

    ``stop_before`` ends the run before that table (a refresh of the load
    order's prefix); ``resume_refresh`` can finish such a run later.
    """
    return _refresh(spark, batches, out_root, resume=False, stop_before=stop_before)


def resume_refresh(spark: SparkSession, batches: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Finish a refresh that stopped part way; same rows and tables as an uninterrupted run.

    Tables whose completion was logged by the interrupted run are kept as they
    are; the interrupted table's partial output is replaced; the remaining
    tables are built in load order.  Without a run to resume this is a full refresh.
    """
    return _refresh(spark, batches, out_root, resume=True)


# Reference SQL (DuckDB dialect) over tables registered under their own names.
ASSIGN_SURROGATE_KEYS_SQL = """
SELECT registration_id, row_number() OVER (ORDER BY registration_id) AS surrogate_key
FROM registration
"""

DROP_REPEATED_TICKETS_SQL = "SELECT DISTINCT * FROM registration"
