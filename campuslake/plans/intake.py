"""Taking in batches row by row or list by list, instead of whole tables.

* ``refresh_with_quarantine``  every valid row of all tables, the others set aside
* ``load_ticket_lists``        ticket lists as text, each stored whole or not at all
* ``apply_ticket_changes``     new and changed tickets merged into the stored ones

A row that is not taken keeps its values as received and lists every rule it
breaks.  Batches are stored once, before their valid rows are chosen; what is
checked and what is written are then the same rows.

Whether a row may stay can depend on earlier rows: of rows that share a key or a
unique value, the first valid one stays.  Only rows that share one with another
valid row take part in that selection.  In each round every row that comes first
among all open rows in each of its keys is taken, and the rows sharing a key with
it are dropped.  The result is that of inserting the rows one at a time.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuslake import model
from campuslake.functions.columns import normalized_status
from campuslake.operators import keys
from campuslake.plans import loading, quality
from campuslake.session import ensure_checkpoint_dir, stored
from campuslake.sources.tables import declared_schema, spark_type, table_path

REJECTED_FOLDER = "rejected"


def rejected_path(root: str, name: str) -> str:
    """Where the rows of a table that were not taken are stored."""
    return table_path(f"{root.rstrip('/')}/{REJECTED_FOLDER}", name)


# ---------------------------------------------------------------- one row at a time
def _key_sets(spec: model.Table) -> dict[str, list[Column]]:
    """Rule name and compared columns of the key and of every unique value."""
    same = lambda c: normalized_status(c) if spec.column(c).dtype == "string" else F.col(c)
    sets = {model.rule_name("primary_key", spec.key): [F.col(c) for c in spec.key]}
    return sets | {model.rule_name("unique", cols): [same(c) for c in cols] for cols in spec.unique}


def _later_repeats(rows: DataFrame, n_keys: int) -> DataFrame:
    """The rows that inserting ``rows`` one at a time would skip, as (_row).

    ``rows`` has _row, _order and one struct column _key0, _key1, ... for each key.
    """
    names = [f"_key{i}" for i in range(n_keys)]
    shared = [rows.join(rows.groupBy(k).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(k),
                        k, "left_semi").select(rows.columns) for k in names]
    contested = stored(reduce(DataFrame.union, shared).dropDuplicates(["_row"]), "contested")
    waiting, taken = contested, []
    while not waiting.isEmpty():
        first = waiting
        for k in names:
            lowest = waiting.groupBy(k).agg(F.min("_order").alias("_lowest"))
            first = first.join(lowest, k).filter("_order = _lowest").drop("_lowest")
        first = first.checkpoint()
        taken.append(first.select("_row"))
        for k in names:
            waiting = waiting.join(first.select(k), k, "left_anti")
        waiting = waiting.checkpoint()
    return reduce(lambda left, some: left.join(some, "_row", "left_anti"), taken, contested).select("_row")


def _take_valid_rows(batch: DataFrame, spec: model.Table, parents: dict[str, DataFrame],
                     out_root: str) -> tuple[str, int, int, int]:
    """Store the valid rows of one table and the rejected ones with their reasons."""
    spark, names, key_sets = batch.sparkSession, spec.column_names, _key_sets(spec)
    checked = quality.with_broken_rules(batch.select(*names), spec, parents, "broken_rules")
    valid = F.size("broken_rules") == 0
    # rows that agree in the first column may stay in any order; their content decides, for equal reruns
    order = [F.col(names[0]), F.xxhash64(*names)]
    if len(key_sets) == 1:
        # the first valid row of a key stays, and every later one breaks the key
        [(rule, key)] = key_sets.items()
        earlier = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        rows = stored(checked.withColumn("_taken", F.max(valid).over(earlier)).select(*names, F.when(
            F.col("_taken"), F.array_append("broken_rules", F.lit(rule))).otherwise(F.col("broken_rules"))
            .alias("broken_rules")), f"batch-{spec.name}")
        kept, rejected = rows.filter(valid), rows.filter(~valid)
    else:
        rows = stored(checked.withColumn("_row", F.monotonically_increasing_id()), f"batch-{spec.name}")
        keyed = rows.select("_row", valid.alias("_valid"), F.struct(*order, "_row").alias("_order"), *[
            F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).alias(f"_key{k}")
            for k, cols in enumerate(key_sets.values())])
        repeats = stored(_later_repeats(keyed.filter("_valid").drop("_valid"), len(key_sets)), f"repeats-{spec.name}")
        # a rejected row also breaks the keys that an earlier stored row has
        first = keyed.filter("_valid").join(repeats, "_row", "left_anti")
        left_out = keyed.filter("not _valid").union(keyed.join(repeats, "_row", "left_semi").select(keyed.columns))
        shared = [left_out.join(first.select(f"_key{k}", F.col("_order").alias("_owner")), f"_key{k}")
                  .filter("_owner < _order").select("_row", F.lit(rule).alias("rule")) for k, rule in enumerate(key_sets)]
        shared = stored(reduce(DataFrame.union, shared).groupBy("_row").agg(F.collect_set("rule").alias("_shared")),
                        f"shared-{spec.name}")
        kept = rows.filter(valid).join(repeats, "_row", "left_anti")
        rejected = rows.join(shared, "_row", "left").filter(~valid | F.col("_shared").isNotNull()).withColumn(
            "broken_rules", F.concat("broken_rules", F.coalesce("_shared", F.array().cast("array<string>"))))

    loading.as_stored(kept, spec.name).write.mode("overwrite").parquet(table_path(out_root, spec.name))
    rejected.select(*names, F.array_sort("broken_rules").alias("broken_rules")).write.mode("overwrite").parquet(
        rejected_path(out_root, spec.name))
    n_rows = rows.count()
    n_stored = spark.read.schema(declared_schema(spec.name, loaded=True)).parquet(table_path(out_root, spec.name)).count()
    return spec.name, n_rows, n_stored, n_rows - n_stored


def refresh_with_quarantine(spark: SparkSession, batches: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Rebuild every given table under ``out_root`` from its valid rows.

    The stored rows are those left after inserting the rows one at a time, parents
    first and by ascending first column within a table, skipping each row that breaks
    a rule against the rows stored so far.  Skipped rows go to ``out_root/rejected``
    with ``broken_rules``.  Returns (table_name, rows_read, rows_stored, rows_rejected).
    """
    ensure_checkpoint_dir(spark)
    names, results = model.load_order(batches), []
    loaded = lambda name: quality.known_ids(
        spark.read.schema(declared_schema(name, loaded=True)).parquet(table_path(out_root, name)), name)
    # tables of one level do not refer to each other: their jobs run side by side
    for level in sorted({model.table(n).level for n in names}):
        current = [n for n in names if model.table(n).level == level]
        parents = {p: loaded(p) if p in names else spark.createDataFrame([], declared_schema(p))
                   for p in dict.fromkeys(p for n in current for p in quality.PARENTS_OF.get(n, []))}
        with ThreadPoolExecutor(max_workers=len(current)) as pool:
            results += pool.map(lambda n: _take_valid_rows(batches[n], model.table(n), parents, out_root), current)
    return spark.createDataFrame(results, "table_name string, rows_read bigint, rows_stored bigint, rows_rejected bigint")


# ---------------------------------------------------------------- one list at a time
def load_ticket_lists(lists: DataFrame, target: str, events: DataFrame, students: DataFrame,
                      load_date: dt.date | None = None) -> DataFrame:
    """Append every ticket list without a bad row to the ticket table at ``target``.

    ``lists`` has ``list_id``, ``line`` and ticket columns as text, but no ticket ids.
    Omitted columns get their defaults.  A value that does not convert breaks a rule
    like any other, and one bad row keeps its whole list out.  Accepted tickets are
    numbered on from the highest stored id, in the order of lists and lines.
    Returns (list_id, list_rows, bad_rows, accepted, first_key, last_key), one row per list.
    """
    spark, spec = lists.sparkSession, model.REGISTRATION
    given = [c for c in spec.column_names if c in lists.columns and c != "registration_id"]
    typed = lists.select("list_id", "line", quality.unreadable_text(spec, given).alias("_unreadable"),
                         *[F.col(c).try_cast(spark_type(spec.column(c).dtype)).alias(c) for c in given])
    filled = loading.with_defaults(typed, spec.name, load_date).withColumns({
        "registration_id": F.lit(0).cast("long"), "_row": F.monotonically_increasing_id()})
    rows = stored(filled, "ticket-lists")
    orphans = quality.broken_references(rows, spec, {"campus_event": events, "student": students}, "_row")
    bad = (F.size("_unreadable") > 0) | (F.size(quality.broken_row_rules(spec)) > 0)
    bad_rows = rows.filter(bad).select("_row", "list_id").union(
        orphans.join(rows.select("_row", "list_id"), "_row").select("_row", "list_id")).distinct()
    found = rows.groupBy("list_id").agg(F.count(F.lit(1)).alias("list_rows")).join(
        bad_rows.groupBy("list_id").agg(F.count(F.lit(1)).alias("bad_rows")), "list_id", "left")
    found = stored(found.fillna(0, ["bad_rows"]).withColumn("accepted", F.col("bad_rows") == 0), "list-results")

    tickets = loading.read_or_none(spark, target, declared_schema(spec.name))
    start = 1 if tickets is None else keys.next_key_after(tickets, "registration_id")
    accepted = rows.join(found.filter("accepted").select("list_id"), "list_id", "left_semi").drop("registration_id")
    numbered = keys.assign_keys(accepted, ["list_id", "line"], "registration_id", start)
    numbered.select(*spec.column_names).write.mode("append").parquet(target)
    ends = numbered.groupBy("list_id").agg(F.min("registration_id").alias("first_key"),
                                           F.max("registration_id").alias("last_key"))
    return found.join(ends, "list_id", "left")


# ---------------------------------------------------------------- changes
def apply_ticket_changes(tickets: DataFrame, changes: DataFrame, events: DataFrame, students: DataFrame,
                         out_root: str) -> DataFrame:
    """Write ``tickets`` with the valid ``changes`` applied below ``out_root``.

    A change replaces the ticket of the same id, or is added.  Tickets outside the
    batch stay as they are and are not shuffled for a small batch.  Changes that break
    a rule go to ``out_root/rejected`` with ``broken_rules``.  Exact repeats count once;
    different changes of one ticket break its key.  Returns (event_id, inserted,
    updated, unchanged, rejected).
    """
    spec = model.REGISTRATION
    names = spec.column_names
    rows = stored(changes.select(*names).distinct().withColumn("_row", F.monotonically_increasing_id()), "changes")
    repeated = rows.groupBy("registration_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    broken = (rows.select("_row", F.explode(quality.broken_row_rules(spec)).alias("rule"))
              .union(quality.broken_references(rows, spec, {"campus_event": events, "student": students}, "_row"))
              .union(rows.join(repeated, "registration_id", "left_semi").select(
                  "_row", F.lit(model.rule_name("primary_key", spec.key)))))
    reasons = stored(broken.groupBy("_row").agg(F.array_sort(F.collect_set("rule")).alias("broken_rules")), "broken")
    valid = rows.join(reasons, "_row", "left_anti").select(*names)

    same = valid.withColumn("_new", F.struct(*names)).select("registration_id", "event_id", "_new")
    before = tickets.select("registration_id", F.struct(*names).alias("_old"))
    outcome = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_old").eqNullSafe(F.col("_new")), "unchanged")
               .otherwise("updated"))
    outcomes = same.join(before, "registration_id", "left").select("event_id", outcome.alias("outcome")).union(
        rows.join(reasons, "_row", "left_semi").select("event_id", F.lit("rejected")))
    counts = stored(outcomes.groupBy("event_id").agg(*[
        F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "updated", "unchanged", "rejected")]), "outcomes")

    kept = tickets.select(*names).join(valid.select("registration_id"), "registration_id", "left_anti").select(*names)
    kept.union(valid).write.mode("overwrite").parquet(table_path(out_root, spec.name))
    rows.join(reasons, "_row").select(*names, "broken_rules").write.mode("overwrite").parquet(
        rejected_path(out_root, spec.name))
    return counts
