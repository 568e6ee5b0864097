"""Integrity rules of the declared tables, run as set-based validation jobs.

Each check returns the violations as rows ``(table_name, rule, row_key)``;
no rows means the rule holds.  ``rule`` is ``KIND:COLUMN`` (several columns
joined by '+', in table order); ``row_key`` is the row's first column as
decimal text, or ``event_id:second_id`` for the two bridge tables.  Results are
sets: repeated input rows give one violation row.

How the work is distributed:

* Row rules (not_null, range, allowed, time_order, length, type_bounds) and
  references are evaluated together in one pass per table; only violating rows
  leave it.
* Key and uniqueness rules are partial aggregates on the key (a hot key is
  combined map-side), followed by a semi-join to list the offending rows.
* Parent ids are held as sets of bits, one number for each block of 64 ids, so
  that a reference is checked by looking up its block.  Sets of up to some
  hundred million ids are small enough for Spark to send to every task; then
  no row with valid references is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuslake import model
from campuslake.functions.columns import (fits_decimal, normalized_status, utf8_length,
                                          utf16_length)
from campuslake.session import stored

ROW_KINDS = ("not_null", "range", "allowed", "time_order", "length", "type_bounds")
KEY_KINDS = ("primary_key", "composite_key", "unique")
REFERENCE_KINDS = ("foreign_key", "optional_foreign_key")
ALL_KINDS = ROW_KINDS + KEY_KINDS + REFERENCE_KINDS

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def row_key(spec: model.Table) -> Column:
    cols = spec.row_key_columns
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat(*[F.col(cols[0]).cast("string"), F.lit(":"),
                      F.col(cols[1]).cast("string")])


def row_rules(spec: model.Table, kinds=ROW_KINDS) -> list[tuple[str, Column]]:
    """(rule name, condition true exactly when the row breaks the rule)."""
    rules: list[tuple[str, Column]] = []
    if "not_null" in kinds:
        rules += [(model.rule_name("not_null", c.name), F.col(c.name).isNull())
                  for c in spec.columns if c.required]
    if "range" in kinds:
        for r in spec.ranges:
            v = F.col(r.column)
            bad = F.lit(False)
            if r.minimum is not None:
                bad = bad | ((v <= r.minimum) if r.exclusive_minimum else (v < r.minimum))
            if r.maximum is not None:
                bad = bad | (v > r.maximum)
            rules.append((model.rule_name("range", r.column), bad))
    if "allowed" in kinds:
        for column, values in spec.allowed:
            rules.append((model.rule_name("allowed", column),
                          ~normalized_status(column).isin([v.lower() for v in values])))
    if "time_order" in kinds and spec.time_order:
        start, end = spec.time_order
        rules.append((model.rule_name("time_order", spec.time_order),
                      F.col(end) <= F.col(start)))
    if "length" in kinds:
        for c in spec.columns:
            # trailing spaces beyond the width are cut on store, not rejected
            if c.max_chars is not None:
                # UTF-16 units never exceed UTF-8 bytes, so the cheap byte count
                # screens out almost every value before any re-encoding
                trimmed = F.rtrim(F.col(c.name))
                rules.append((model.rule_name("length", c.name),
                              (utf8_length(trimmed) > c.max_chars)
                              & (utf16_length(trimmed) > c.max_chars)))
            elif c.max_bytes is not None:
                rules.append((model.rule_name("length", c.name),
                              utf8_length(F.rtrim(F.col(c.name))) > c.max_bytes))
    if "type_bounds" in kinds:
        for c in spec.columns:
            if c.stored_decimal is not None:
                p, s = c.stored_decimal
                rules.append((model.rule_name("type_bounds", c.name),
                              F.col(c.name).isNotNull() & ~fits_decimal(c.name, p, s)))
    return rules


def broken_row_rules(spec: model.Table, kinds=ROW_KINDS) -> Column:
    """Names of the row rules that a row breaks, as an array."""
    names = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in row_rules(spec, kinds)]
    return F.array_compact(F.array(*names)) if names else F.array().cast("array<string>")


def unreadable_text(spec: model.Table, columns: list[str]) -> Column:
    """Names of the type rules that a row of text breaks: values that do not convert."""
    names = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(spec.column(c).dtype).isNull(),
                    F.lit(model.rule_name("type_bounds", c))) for c in columns]
    return F.array_compact(F.array(*names))


ID_BLOCK = 64


def id_blocks(parent: DataFrame, key: str) -> DataFrame:
    """(_block, _ids): the ids of ``parent`` as one set of bits for each block of 64 numbers."""
    return parent.filter(F.col(key).isNotNull()).groupBy(F.floor(F.col(key) / ID_BLOCK).alias("_block")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(pmod({key}, {ID_BLOCK}) as int)))").alias("_ids"))


def known_ids(parent: DataFrame, name: str) -> DataFrame:
    """The ids of table ``name`` as stored blocks, to be given as a parent in place of the table.

    Spark knows the size of what is stored, so it sends small sets to every task
    instead of shuffling the rows that refer to them.
    """
    return stored(id_blocks(parent, model.table(name).key[0]), f"ids-{name}")


def _without_parents(df: DataFrame, spec: model.Table, foreign_keys: list[model.ForeignKey],
                     parents: dict[str, DataFrame], rules: str) -> DataFrame:
    """Add to the array ``rules`` the name of each reference rule that a row breaks."""
    for fk in foreign_keys:
        known = parents.get(fk.parent)
        name, ref = F.lit(model.rule_name("foreign_key", fk.column)), F.col(fk.column)
        broken = ref.isNotNull()
        if known is not None:
            # rows without a reference are spread out, should the join need a shuffle
            ids = known if "_ids" in known.columns else id_blocks(known, fk.parent_key)
            block = F.coalesce(F.floor(ref / ID_BLOCK), F.pmod(F.xxhash64(*spec.row_key_columns), F.lit(1 << 20)))
            df = df.withColumn("_of", block).join(ids, F.col("_of") == F.col("_block"), "left")
            found = F.expr(f"shiftrightunsigned(_ids, cast(pmod({fk.column}, {ID_BLOCK}) as int)) & 1")
            broken = broken & (F.coalesce(found, F.lit(0)) == 0)
        df = df.withColumn(rules, F.when(broken, F.array_append(rules, name)).otherwise(F.col(rules)))
        df = df.drop("_of", "_block", "_ids")
    return df


def with_broken_rules(df: DataFrame, spec: model.Table, parents: dict[str, DataFrame], name: str) -> DataFrame:
    """Add the array ``name`` of the row and reference rules that each row breaks."""
    return _without_parents(df.withColumn(name, broken_row_rules(spec)), spec, list(spec.foreign_keys), parents, name)


def broken_references(df: DataFrame, spec: model.Table, parents: dict[str, DataFrame], row: str) -> DataFrame:
    """(row, rule) for every reference of ``df`` that names no parent; ``row`` identifies its rows."""
    columns = dict.fromkeys([row, *spec.row_key_columns, *[fk.column for fk in spec.foreign_keys]])
    checked = _without_parents(df.select(*columns, F.array().cast("array<string>").alias("_rules")),
                               spec, list(spec.foreign_keys), parents, "_rules")
    return checked.filter(F.size("_rules") > 0).select(row, F.explode("_rules").alias("rule"))


def row_violations(df: DataFrame, spec: model.Table, kinds=ROW_KINDS,
                   parents: dict[str, DataFrame] | None = None) -> DataFrame | None:
    """Violations of the row and reference rules among ``kinds``, in one pass over ``df``."""
    rules = row_rules(spec, kinds)
    foreign_keys = [fk for fk in spec.foreign_keys
                    if ("optional_foreign_key" if fk.optional else "foreign_key") in kinds]
    if not rules and not foreign_keys:
        return None
    flags = [F.coalesce(cond, F.lit(False)) for _, cond in rules]
    # one code-generated predicate finds rows breaking some rule; the names of
    # the rules are produced for those few rows only
    nothing = F.array().cast("array<string>")
    broken = nothing
    if rules:
        names = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for (name, _), flag in zip(rules, flags)]))
        broken = F.when(reduce(lambda a, b: a | b, flags), names).otherwise(nothing)
    columns = dict.fromkeys([*spec.row_key_columns, *[fk.column for fk in foreign_keys]])
    checked = _without_parents(df.select(*columns, broken.alias("_rules")), spec, foreign_keys, parents or {}, "_rules")
    return checked.filter(F.size("_rules") > 0).select(
        F.lit(spec.name).alias("table_name"), F.explode("_rules").alias("rule"), row_key(spec).alias("row_key"))


def _as_violations(df: DataFrame, spec: model.Table, rule: str) -> DataFrame:
    return df.select(F.lit(spec.name).alias("table_name"), F.lit(rule).alias("rule"),
                     row_key(spec).alias("row_key"))


def key_violations(df: DataFrame, spec: model.Table, kinds=KEY_KINDS) -> list[DataFrame]:
    out = []
    composite = len(spec.key) > 1
    if ("primary_key" in kinds and not composite) or ("composite_key" in kinds and composite):
        keys = list(spec.key)
        present = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        repeated = (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                    .filter(F.col("_rows") >= 2))
        out.append(_as_violations(repeated, spec, model.rule_name("primary_key", spec.key)))
    if "unique" in kinds:
        for cols in spec.unique:
            # text compares ignoring case and trailing spaces; every row of a repeated group is listed
            norm = [(normalized_status(c) if spec.column(c).dtype == "string" else F.col(c))
                    .alias(f"_u{i}") for i, c in enumerate(cols)]
            names = [f"_u{i}" for i in range(len(cols))]
            keyed = df.select("*", *norm).filter(
                reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
            groups = (keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_rows"))
                      .filter(F.col("_rows") >= 2).select(*names))
            offending = keyed.join(groups, names, "left_semi")
            out.append(_as_violations(offending, spec, model.rule_name("unique", cols)))
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` names no ``parent_key`` of ``parent``."""
    refs = child.select(F.col(column).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias("_ref")), "_ref", "left_anti")
    return child.join(missing, child[column] == missing["_ref"], "left_semi")


def violations(tables: dict[str, DataFrame], kinds=ALL_KINDS,
               parents: dict[str, DataFrame] | None = None,
               names: list[str] | None = None) -> DataFrame:
    """All violations of the chosen rule kinds in the given tables, as a set.

    ``parents`` are the tables references are checked against (the tables
    themselves by default).
    """
    parents = tables if parents is None else parents
    parts: list[DataFrame] = []
    for name in model.load_order(names or tables):
        spec, df = model.table(name), tables[name]
        rows = row_violations(df, spec, [k for k in kinds if k not in KEY_KINDS], parents)
        if rows is not None:
            parts.append(rows)
        parts += key_violations(df, spec, [k for k in kinds if k in KEY_KINDS])
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, rule string, row_key string")
    return reduce(DataFrame.unionByName, parts).distinct()


def count_violations(df: DataFrame, spec: model.Table, parents: dict[str, DataFrame]) -> int:
    """How many distinct rules and row keys ``violations`` lists for one table.

    The rules that a key's rows break are combined as bits of one number, so a table
    whose every row breaks a rule is counted without listing names and keys as text.
    """
    keys = [F.col(c) for c in spec.row_key_columns]
    complete = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])    # other keys count as one
    names = [name for name, _ in row_rules(spec)] + [model.rule_name("foreign_key", fk.column) for fk in spec.foreign_keys]
    bits = reduce(lambda a, b: a.bitwiseOR(b), [
        F.when(F.array_contains("_rules", name), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, name in enumerate(names)])
    broken = with_broken_rules(df, spec, parents, "_rules").filter(F.size("_rules") > 0)
    per_key = (broken.select(*[F.when(complete, k).alias(f"_k{i}") for i, k in enumerate(keys)], bits.alias("_bits"))
               .groupBy(*[f"_k{i}" for i in range(len(keys))]).agg(F.bit_or("_bits").alias("_bits")))
    counts = [per_key.agg(F.sum(F.bit_count("_bits")).cast("long").alias("n"))]
    counts += [part.distinct().agg(F.count(F.lit(1)).alias("n")) for part in key_violations(df, spec)]
    return reduce(DataFrame.union, counts).agg(F.sum("n")).first()[0] or 0


def constraint_report(tables: dict[str, DataFrame],
                      parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violations per (table, rule) for every declared rule; rules that hold give no row."""
    return (violations(tables, ALL_KINDS, parents)
            .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations")))


# Which tables and rule kinds each published check covers.
CHECKS = {
    "check_not_null": (("not_null",), model.LOAD_ORDER),
    "check_range": (("range",), ["venue", "equipment", "event_equipment", "registration",
                                 "feedback"]),
    "check_allowed_values": (("allowed",), ["equipment", "registration"]),
    "check_time_order": (("time_order",), ["campus_event"]),
    "check_primary_key": (("primary_key",), ["event_category", "venue", "equipment", "organizer",
                                             "student", "campus_event", "registration",
                                             "feedback", "survey_response"]),
    "check_composite_key": (("composite_key",), ["event_volunteer", "event_equipment"]),
    "check_unique": (("unique",), ["event_category", "feedback"]),
    "check_foreign_key": (("foreign_key",), ["campus_event", "registration", "feedback",
                                             "survey_response", "event_volunteer",
                                             "event_equipment"]),
    "check_optional_foreign_key": (("optional_foreign_key",), ["registration"]),
    "check_string_length": (("length",), ["event_category", "venue", "equipment", "organizer",
                                          "student", "campus_event", "registration",
                                          "event_volunteer"]),
    "check_type_bounds": (("type_bounds",), ["event_volunteer", "registration"]),
}

PARENTS_OF = {
    "campus_event": ["event_category", "venue", "organizer"],
    "registration": ["campus_event", "student"],
    "feedback": ["campus_event", "student"],
    "survey_response": ["campus_event", "student"],
    "event_volunteer": ["campus_event", "student"],
    "event_equipment": ["campus_event", "equipment"],
    "event_coordinator": ["campus_event", "coordinator"],
}
REFERRED_TO = {parent for parents in PARENTS_OF.values() for parent in parents}


def tables_read_by(check: str) -> list[str]:
    kinds, names = CHECKS[check]
    needed = list(names)
    if set(kinds) & set(REFERENCE_KINDS):
        for n in names:
            needed += [p for p in PARENTS_OF.get(n, []) if p not in needed]
    return needed


def run_check(check: str, tables: dict[str, DataFrame]) -> DataFrame:
    kinds, names = CHECKS[check]
    return violations(tables, kinds, names=list(names))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for each check, written from the same specs.

def _sql_key(spec: model.Table, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    cols = spec.row_key_columns
    if len(cols) == 1:
        return f"CAST({p}{cols[0]} AS VARCHAR)"
    return f"CAST({p}{cols[0]} AS VARCHAR) || ':' || CAST({p}{cols[1]} AS VARCHAR)"


def _sql_utf16(expr: str) -> str:
    astral = f"regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')"
    return f"(length({expr}) + length({astral}))"


def _sql_row_rules(spec: model.Table, kinds) -> list[tuple[str, str]]:
    rules = []
    if "not_null" in kinds:
        rules += [(model.rule_name("not_null", c.name), f"{c.name} IS NULL")
                  for c in spec.columns if c.required]
    if "range" in kinds:
        for r in spec.ranges:
            parts = []
            if r.minimum is not None:
                parts.append(f"{r.column} {'<=' if r.exclusive_minimum else '<'} {r.minimum}")
            if r.maximum is not None:
                parts.append(f"{r.column} > {r.maximum}")
            rules.append((model.rule_name("range", r.column), " OR ".join(parts)))
    if "allowed" in kinds:
        for column, values in spec.allowed:
            listed = ", ".join(f"'{v.lower()}'" for v in values)
            rules.append((model.rule_name("allowed", column),
                          f"lower(rtrim({column})) NOT IN ({listed})"))
    if "time_order" in kinds and spec.time_order:
        start, end = spec.time_order
        rules.append((model.rule_name("time_order", spec.time_order), f"{end} <= {start}"))
    if "length" in kinds:
        for c in spec.columns:
            if c.max_chars is not None:
                rules.append((model.rule_name("length", c.name),
                              f"{_sql_utf16(f'rtrim({c.name})')} > {c.max_chars}"))
            elif c.max_bytes is not None:
                rules.append((model.rule_name("length", c.name),
                              f"strlen(rtrim({c.name})) > {c.max_bytes}"))
    if "type_bounds" in kinds:
        for c in spec.columns:
            if c.stored_decimal is not None:
                p, s = c.stored_decimal
                rules.append((model.rule_name("type_bounds", c.name),
                              f"abs(round({c.name}, {s})) >= {10 ** (p - s)}"))
    return rules


def check_sql(kinds, names) -> str:
    """A UNION (set semantics) of one SELECT per rule of the given kinds and tables."""
    selects = []
    for name in model.load_order(names):
        spec = model.table(name)
        for rule, cond in _sql_row_rules(spec, kinds):
            selects.append(f"SELECT '{name}' AS table_name, '{rule}' AS rule, "
                           f"{_sql_key(spec)} AS row_key FROM {name} WHERE {cond}")
        composite = len(spec.key) > 1
        if ("primary_key" in kinds and not composite) or ("composite_key" in kinds and composite):
            keys = ", ".join(spec.key)
            present = " AND ".join(f"{k} IS NOT NULL" for k in spec.key)
            selects.append(
                f"SELECT '{name}' AS table_name, '{model.rule_name('primary_key', spec.key)}' AS rule, "
                f"{_sql_key(spec)} AS row_key "
                f"FROM {name} WHERE {present} GROUP BY {keys} HAVING count(*) >= 2")
        if "unique" in kinds:
            for cols in spec.unique:
                norm = [f"lower(rtrim({c}))" if spec.column(c).dtype == "string" else c
                        for c in cols]
                g_cols = ", ".join(f"{e} AS u{i}" for i, e in enumerate(norm))
                present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
                match = " AND ".join(f"g.u{i} = {e.replace(cols[i], 't.' + cols[i])}"
                                     for i, e in enumerate(norm))
                selects.append(
                    f"SELECT '{name}' AS table_name, '{model.rule_name('unique', cols)}' AS rule, "
                    f"{_sql_key(spec, 't')} AS row_key "
                    f"FROM {name} t WHERE EXISTS (SELECT 1 FROM (SELECT {g_cols} FROM {name} "
                    f"WHERE {present} GROUP BY ALL HAVING count(*) >= 2) g WHERE {match})")
        for fk in spec.foreign_keys:
            wanted = "optional_foreign_key" if fk.optional else "foreign_key"
            if wanted in kinds:
                selects.append(
                    f"SELECT '{name}' AS table_name, '{model.rule_name('foreign_key', fk.column)}' AS rule, "
                    f"{_sql_key(spec, 'c')} AS row_key FROM {name} c WHERE c.{fk.column} IS NOT NULL AND "
                    f"NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_key} = c.{fk.column})")
    return "\nUNION\n".join(selects)


CHECK_SQL = {check: check_sql(kinds, names) for check, (kinds, names) in CHECKS.items()}

CONSTRAINT_REPORT_SQL = (
    "SELECT table_name, rule, count(*) AS violations FROM (\n"
    + check_sql(ALL_KINDS, model.LOAD_ORDER) + "\n) GROUP BY table_name, rule")
