"""Declared tables of the campus event system: columns, types and rules.

Every table is described once here; readers, validation jobs and loaders all
derive their work from these specs, so a rule is never written twice.

Types are Spark DDL strings.  Ids are 64-bit.  Timestamps are wall-clock values
without a zone (``timestamp_ntz``).  Text limits follow the declared widths:
``max_chars`` counts UTF-16 code units (Unicode text columns), ``max_bytes``
counts UTF-8 bytes (single-byte text columns).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    required: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    # (precision, scale) of the stored decimal when the batch may carry more digits
    stored_decimal: tuple[int, int] | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str
    optional: bool = False   # a NULL reference passes; only non-null values must exist


@dataclass(frozen=True)
class Range:
    column: str
    minimum: float | None = None
    exclusive_minimum: bool = False
    maximum: float | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    level: int
    foreign_keys: tuple[ForeignKey, ...] = ()
    ranges: tuple[Range, ...] = ()
    allowed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    # unique column groups compared ignoring case and trailing spaces
    unique: tuple[tuple[str, ...], ...] = ()
    time_order: tuple[str, str] | None = None
    defaults: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)

    @property
    def row_key_columns(self) -> tuple[str, ...]:
        """Columns that identify a row in a violation report.

        Keyed tables use their first column; the two-column bridge tables use
        both ids, rendered as ``first:second``.
        """
        return self.key if len(self.key) > 1 else (self.columns[0].name,)


def _c(name, dtype, required=False, **kw) -> Column:
    return Column(name, dtype, required, **kw)


# Allowed values, compared ignoring case and trailing spaces.
EQUIPMENT_STATUSES = ("Available", "In Use")
TICKET_STATUSES = ("Pending", "Confirmed", "Cancelled", "Attended")

# Defaults of omitted ticket columns: the load date, 'Pending' and a zero price.
TICKET_DEFAULT_STATUS = "Pending"
TICKET_DEFAULT_PRICE = "0.00"

EVENT_CATEGORY = Table(
    "event_category",
    (_c("category_id", "bigint", True), _c("category_name", "string", True, max_chars=50)),
    key=("category_id",), level=0, unique=(("category_name",),))

VENUE = Table(
    "venue",
    (_c("venue_id", "bigint", True), _c("name", "string", True, max_chars=100),
     _c("location", "string", True, max_chars=200), _c("capacity", "int", True)),
    key=("venue_id",), level=0, ranges=(Range("capacity", 0, exclusive_minimum=True),))

EQUIPMENT = Table(
    "equipment",
    (_c("equipment_id", "bigint", True), _c("name", "string", True, max_chars=100),
     _c("quantity", "int", True), _c("status", "string", True, max_bytes=20)),
    key=("equipment_id",), level=0, ranges=(Range("quantity", 0),),
    allowed=(("status", EQUIPMENT_STATUSES),))

ORGANIZER = Table(
    "organizer",
    (_c("organizer_id", "bigint", True), _c("org_type", "string", True, max_bytes=50),
     _c("name", "string", True, max_chars=100)),
    key=("organizer_id",), level=0)

STUDENT = Table(
    "student",
    (_c("student_id", "bigint", True), _c("name", "string", True, max_chars=100),
     _c("email", "string", True, max_bytes=100), _c("major", "string", max_chars=100),
     _c("year", "int")),
    key=("student_id",), level=0)

CAMPUS_EVENT = Table(
    "campus_event",
    (_c("event_id", "bigint", True), _c("title", "string", True, max_chars=200),
     _c("description", "string"), _c("category_id", "bigint", True),
     _c("venue_id", "bigint", True), _c("organizer_id", "bigint", True),
     _c("scheduled_start", "timestamp_ntz", True), _c("scheduled_end", "timestamp_ntz", True)),
    key=("event_id",), level=1,
    foreign_keys=(ForeignKey("category_id", "event_category", "category_id"),
                  ForeignKey("venue_id", "venue", "venue_id"),
                  ForeignKey("organizer_id", "organizer", "organizer_id")),
    time_order=("scheduled_start", "scheduled_end"))

REGISTRATION = Table(
    "registration",
    (_c("registration_id", "bigint", True), _c("event_id", "bigint", True),
     _c("student_id", "bigint"), _c("external_name", "string", max_chars=100),
     _c("external_email", "string", max_bytes=100), _c("registration_date", "date", True),
     _c("ticket_status", "string", True, max_bytes=20),
     _c("price", "decimal(10,2)", True, stored_decimal=(10, 2))),
    key=("registration_id",), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("student_id", "student", "student_id", optional=True)),
    ranges=(Range("price", 0),),
    allowed=(("ticket_status", TICKET_STATUSES),),
    defaults={"registration_date": "load_date", "ticket_status": TICKET_DEFAULT_STATUS,
              "price": TICKET_DEFAULT_PRICE})

FEEDBACK = Table(
    "feedback",
    (_c("feedback_id", "bigint", True), _c("event_id", "bigint", True),
     _c("student_id", "bigint", True), _c("rating", "int", True), _c("comment", "string")),
    key=("feedback_id",), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("student_id", "student", "student_id")),
    ranges=(Range("rating", 1, maximum=5),),
    unique=(("event_id", "student_id"),))

SURVEY_RESPONSE = Table(
    "survey_response",
    (_c("survey_id", "bigint", True), _c("event_id", "bigint", True),
     _c("student_id", "bigint", True), _c("answers", "string", True)),
    key=("survey_id",), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("student_id", "student", "student_id")))

EVENT_VOLUNTEER = Table(
    "event_volunteer",
    (_c("event_id", "bigint", True), _c("student_id", "bigint", True),
     _c("hours_worked", "decimal(7,3)", stored_decimal=(5, 2)),
     _c("role", "string", max_chars=100)),
    key=("event_id", "student_id"), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("student_id", "student", "student_id")))

EVENT_EQUIPMENT = Table(
    "event_equipment",
    (_c("event_id", "bigint", True), _c("equipment_id", "bigint", True),
     _c("quantity_assigned", "int", True)),
    key=("event_id", "equipment_id"), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("equipment_id", "equipment", "equipment_id")),
    ranges=(Range("quantity_assigned", 0, exclusive_minimum=True),))

# Staff: coordinators and their assignments to events.  A refresh loads them
# with the eleven above; the constraint report covers only those eleven.
COORDINATOR = Table(
    "coordinator",
    (_c("coordinator_id", "bigint", True), _c("name", "string", True, max_chars=100),
     _c("email", "string", True, max_bytes=100), _c("department", "string", max_chars=100),
     _c("role_title", "string", max_chars=100), _c("phone", "string", max_bytes=20)),
    key=("coordinator_id",), level=0)

EVENT_COORDINATOR = Table(
    "event_coordinator",
    (_c("event_id", "bigint", True), _c("coordinator_id", "bigint", True),
     _c("role_description", "string", max_chars=200)),
    key=("event_id", "coordinator_id"), level=2,
    foreign_keys=(ForeignKey("event_id", "campus_event", "event_id"),
                  ForeignKey("coordinator_id", "coordinator", "coordinator_id")))

# Load order: lookups and students, then events, then everything that refers to events.
TABLES: dict[str, Table] = {t.name: t for t in (
    EVENT_CATEGORY, VENUE, EQUIPMENT, ORGANIZER, STUDENT, CAMPUS_EVENT,
    REGISTRATION, FEEDBACK, SURVEY_RESPONSE, EVENT_VOLUNTEER, EVENT_EQUIPMENT)}

STAFF_TABLES: dict[str, Table] = {t.name: t for t in (COORDINATOR, EVENT_COORDINATOR)}

ALL_TABLES: dict[str, Table] = {**TABLES, **STAFF_TABLES}

LOAD_ORDER: list[str] = sorted(TABLES, key=lambda n: TABLES[n].level)


def load_order(names) -> list[str]:
    """The given declared tables, parents before children (ties in declaration order)."""
    order = list(ALL_TABLES)
    return sorted((n for n in order if n in set(names)),
                  key=lambda n: (ALL_TABLES[n].level, order.index(n)))


def table(name: str) -> Table:
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(ALL_TABLES)}") from None


def rule_name(kind: str, columns: tuple[str, ...] | list[str] | str) -> str:
    """Rule names are ``KIND:COLUMN`` with several columns joined by '+' in table order."""
    if isinstance(columns, str):
        columns = (columns,)
    return f"{kind}:{'+'.join(columns)}"
