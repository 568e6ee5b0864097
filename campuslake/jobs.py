"""Every job of the package as a function of (spark, table_root).

``table_root`` is the folder holding ``<table>.parquet`` for each declared
table.  Each function reads the tables it needs with their declared schema and
returns the job's result as a DataFrame; nothing is collected to the driver.
Jobs that write (loading, streaming) put their output in a new folder below
the session's shared ``spark.checkpoint.dir`` unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake import model
from campuslake.operators import keys
from campuslake.plans import (computed, graphs, intake, loading, people, prediction, quality, ratings,
                              reports, sketches, students, surveys, tickets, venues)
from campuslake.session import fresh_folder
from campuslake.streaming import jobs as streams
from campuslake.sources.tables import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- reports
def event_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Rated events with organizer, truncated mean rating, feedback count and rank."""
    events, feedback, organizers = _t(spark, root, "campus_event", "feedback", "organizer")
    return reports.event_ranking(events, feedback, organizers)


def student_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every student with each ticket, its event and the student's feedback on it."""
    students, registrations, events, feedback = _t(
        spark, root, "student", "registration", "campus_event", "feedback")
    return reports.student_profile(students, registrations, events, feedback)


def query_named_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ranking and profile as SQL views; rows per view."""
    events, feedback, organizers, students, registrations = _t(
        spark, root, "campus_event", "feedback", "organizer", "student", "registration")
    return reports.register_report_views(spark, events, feedback, organizers, students,
                                         registrations)


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """The profile's student columns, selected and renamed."""
    (students,) = _t(spark, root, "student")
    return reports.profile_students(students)


def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Ratings joined to their event and the event's organizer (inner joins)."""
    events, feedback, organizers = _t(spark, root, "campus_event", "feedback", "organizer")
    return reports.rated_event_rows(events, feedback, organizers)


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every student with their tickets; students without tickets kept, guests dropped."""
    students, registrations = _t(spark, root, "student", "registration")
    return reports.students_with_tickets(students, reports.student_tickets(registrations))


def join_left_chained(spark: SparkSession, root: str) -> DataFrame:
    """Students' tickets with each ticket's event looked up."""
    students, registrations, events = _t(spark, root, "student", "registration", "campus_event")
    return reports.students_with_tickets(
        students, reports.with_ticket_events(reports.student_tickets(registrations), events))


def join_left_composite(spark: SparkSession, root: str) -> DataFrame:
    """Students' tickets and events with the student's feedback matched on both keys."""
    students, registrations, events, feedback = _t(
        spark, root, "student", "registration", "campus_event", "feedback")
    tickets_of_events = reports.with_ticket_events(reports.student_tickets(registrations), events)
    return reports.students_with_tickets(students, reports.with_ticket_feedback(tickets_of_events, feedback))


def group_by_multi_key(spark: SparkSession, root: str) -> DataFrame:
    """Ratings grouped by event, title, organizer and organizer name."""
    events, feedback, organizers = _t(spark, root, "campus_event", "feedback", "organizer")
    return reports.grouped_by_event_and_organizer(events, feedback, organizers)


def avg_integer(spark: SparkSession, root: str) -> DataFrame:
    """Truncated mean rating per rated event."""
    events, feedback = _t(spark, root, "campus_event", "feedback")
    return reports.truncated_average_rating(events, feedback)


def count_non_null(spark: SparkSession, root: str) -> DataFrame:
    """Feedback rows per rated event."""
    events, feedback = _t(spark, root, "campus_event", "feedback")
    return reports.feedback_count(events, feedback)


def rank_over_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Rated events ranked by truncated mean rating."""
    events, feedback = _t(spark, root, "campus_event", "feedback")
    return reports.ranked_average_rating(events, feedback)


def scan_table(spark: SparkSession, root: str, name: str = "campus_event") -> DataFrame:
    """One declared table read with its declared schema (campus_event by default)."""
    return read_table(spark, root, name)


# ---------------------------------------------------------------- computed columns
def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each event's length in minute boundaries crossed."""
    (events,) = _t(spark, root, "campus_event")
    return computed.duration_minutes(events)


def total_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows per event, 0 for events without tickets."""
    events, registrations = _t(spark, root, "campus_event", "registration")
    return computed.total_registrations(events, registrations)


def event_with_computed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Events with their duration and ticket-count columns."""
    events, registrations = _t(spark, root, "campus_event", "registration")
    return computed.with_computed_columns(events, registrations)


def registrations_for_event(spark: SparkSession, root: str, event_id: int | None = 7) -> DataFrame:
    """The ticket count of one event (7 by default) as exactly one row."""
    (registrations,) = _t(spark, root, "registration")
    return computed.registrations_for_event(registrations, event_id)


def filter_by_event(spark: SparkSession, root: str, event_id: int | None = 7) -> DataFrame:
    """The ticket rows of one event."""
    (registrations,) = _t(spark, root, "registration")
    return computed.tickets_of_event(registrations, event_id)


def count_filtered(spark: SparkSession, root: str, event_id: int | None = 7) -> DataFrame:
    """One row with the number of tickets of one event, 0 when it has none."""
    (registrations,) = _t(spark, root, "registration")
    return computed.registrations_for_event(registrations, event_id)


def null_to_default(spark: SparkSession, root: str) -> DataFrame:
    """Per-event ticket counts where a missing count becomes 0 rather than NULL."""
    events, registrations = _t(spark, root, "campus_event", "registration")
    return computed.total_registrations(events, registrations)


def sql_udf_total_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Per-event ticket counts through the SQL function total_registrations."""
    events, registrations = _t(spark, root, "campus_event", "registration")
    return computed.ticket_counts_by_sql_function(spark, events, registrations)


# ---------------------------------------------------------------- validation
def _check(spark: SparkSession, root: str, check: str) -> DataFrame:
    tables = {n: read_table(spark, root, n) for n in quality.tables_read_by(check)}
    return quality.run_check(check, tables)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows missing a required value, in all eleven tables."""
    return _check(spark, root, "check_not_null")


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Capacities, stock, assigned quantities, prices and ratings out of bounds."""
    return _check(spark, root, "check_range")


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Equipment and ticket statuses outside their allowed lists."""
    return _check(spark, root, "check_allowed_values")


def check_time_order(spark: SparkSession, root: str) -> DataFrame:
    """Events whose end is not after their start."""
    return _check(spark, root, "check_time_order")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Single-column key values held by more than one row."""
    return _check(spark, root, "check_primary_key")


def check_composite_key(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (event, second id) pairs in the two bridge tables."""
    return _check(spark, root, "check_composite_key")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate category names and repeated feedback per event and student."""
    return _check(spark, root, "check_unique")


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose required reference names no parent row."""
    return _check(spark, root, "check_foreign_key")


def check_optional_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Tickets naming a student that does not exist (guests pass)."""
    return _check(spark, root, "check_optional_foreign_key")


def check_string_length(spark: SparkSession, root: str) -> DataFrame:
    """Text longer than its declared width (UTF-16 units or UTF-8 bytes)."""
    return _check(spark, root, "check_string_length")


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Volunteer hours and prices that do not fit their stored decimals."""
    return _check(spark, root, "check_type_bounds")


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and rule over every declared rule."""
    return quality.constraint_report({n: read_table(spark, root, n) for n in model.LOAD_ORDER})


# ---------------------------------------------------------------- loading
def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Identity numbering 1..N of all ticket rows in registration_id order."""
    (registrations,) = _t(spark, root, "registration")
    return keys.assign_keys(registrations.select("registration_id"), "registration_id")


def drop_repeated_rows(spark: SparkSession, root: str, table: str = "registration") -> DataFrame:
    """The distinct rows of a table (tickets by default)."""
    (df,) = _t(spark, root, table)
    return loading.drop_repeated_rows(df)


def full_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild every table from its raw batch, writing only tables that break no rule.

    Output goes to ``out_root``, a new folder below the shared checkpoint
    folder by default.
    """
    batches = {n: read_table(spark, root, n) for n in model.load_order(model.ALL_TABLES)}
    return loading.full_refresh(spark, batches, out_root or fresh_folder(spark, "refresh"))


def refresh_with_quarantine(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rebuild every table from its valid rows and set the others aside with their reasons."""
    batches = {n: read_table(spark, root, n) for n in model.load_order(model.ALL_TABLES)}
    return intake.refresh_with_quarantine(spark, batches, out_root or fresh_folder(spark, "quarantine"))


def load_ticket_file(spark: SparkSession, root: str, batch: str, target: str) -> DataFrame:
    """Append the ticket lists in the file ``batch`` to the ticket folder ``target``, each whole or not at all.

    ``batch`` is Parquet, or CSV with column names in its first line.  Without a column
    ``list_id`` the file is one list, without ``line`` its rows keep their order.
    Events and students are looked up in the tables below ``root``.
    """
    rows = (spark.read.parquet(batch) if batch.rstrip("/").endswith(".parquet")
            else spark.read.csv(batch, header=True, escape='"'))
    rows = rows.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in rows.columns if c != "line"],
                       *[F.col("line").cast("long") for c in rows.columns if c == "line"])
    if "list_id" not in rows.columns:
        rows = rows.withColumn("list_id", F.lit("1"))
    if "line" not in rows.columns:
        rows = rows.withColumn("line", F.monotonically_increasing_id())
    return intake.load_ticket_lists(rows, target, read_table(spark, root, "campus_event"),
                                    read_table(spark, root, "student"))


def erase_former_students(spark: SparkSession, root: str, out_root: str | None = None, year: int = 2025) -> DataFrame:
    """Write the student tables without the personal data of students who graduated before ``year``."""
    names = ("student", "registration", *people.ABOUT_STUDENTS)
    return people.erase_former_students({n: read_table(spark, root, n) for n in names},
                                        out_root or fresh_folder(spark, "erased"), year)


# ---------------------------------------------------------------- staff and contacts
def coordinator_workload(spark: SparkSession, root: str) -> DataFrame:
    """Events, scheduled hours and overlapping events of each coordinator."""
    return people.coordinator_workload(*_t(spark, root, "coordinator", "event_coordinator", "campus_event"))


def event_contact_list(spark: SparkSession, root: str) -> DataFrame:
    """Every address to notify about an event, with its roles."""
    return people.event_contact_list(*_t(spark, root, "campus_event", "registration", "student", "event_volunteer",
                                         "event_coordinator", "coordinator"))


# ---------------------------------------------------------------- tickets
def seat_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Every active ticket's place in its event's queue, seated or waiting."""
    return tickets.seat_allocation(*_t(spark, root, "registration", "campus_event", "venue"))


def attendance_retention(spark: SparkSession, root: str) -> DataFrame:
    """Students coming back in the months after the first event they attended."""
    return tickets.attendance_retention(*_t(spark, root, "registration", "campus_event"))


def turnout_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected attendance of events from what is known a week before they start."""
    return prediction.turnout_forecast(*_t(spark, root, "campus_event", "registration"))


def event_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Paid tickets and exact revenue per event from confirmed and attended tickets."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return tickets.event_revenue(regs, events)


def attendance_rate_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Attended versus no-show tickets per past event."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return tickets.attendance_rate_by_event(regs, events)


def no_show_students(spark: SparkSession, root: str) -> DataFrame:
    """Students with confirmed tickets for past events they did not attend."""
    regs, events, studs = _t(spark, root, "registration", "campus_event", "student")
    return tickets.no_show_students(regs, events, studs)


def venue_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Active tickets against venue capacity per event, with overbooking flag."""
    events, venue, regs = _t(spark, root, "campus_event", "venue", "registration")
    return tickets.venue_utilization(events, venue, regs)


def repeat_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Students holding several tickets for the same event."""
    (regs,) = _t(spark, root, "registration")
    return tickets.repeat_registrations(regs)


def guest_share_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Share of each event's tickets held by external guests."""
    (regs,) = _t(spark, root, "registration")
    return tickets.guest_share_by_event(regs)


def guest_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Guest contacts by normalised email with their ticket history."""
    (regs,) = _t(spark, root, "registration")
    return tickets.guest_contacts(regs)


def registration_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Booking lead days per category: mean, lower median and late bookings."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return tickets.registration_lead_time(regs, events)


def monthly_registration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Tickets and students per booking month with a running total."""
    (regs,) = _t(spark, root, "registration")
    return tickets.monthly_registration_trend(regs)


def student_running_attendance(spark: SparkSession, root: str) -> DataFrame:
    """For each attended ticket, the student's attendances so far."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return tickets.student_running_attendance(regs, events)


def major_top_attendees(spark: SparkSession, root: str) -> DataFrame:
    """The three students of each major who attended the most events."""
    studs, regs = _t(spark, root, "student", "registration")
    return tickets.major_top_attendees(studs, regs)


def cancellation_rate_by_organizer(spark: SparkSession, root: str) -> DataFrame:
    """Share of each organizer's tickets that were cancelled."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return tickets.cancellation_rate_by_organizer(regs, events)


def top_events_by_registrations(spark: SparkSession, root: str) -> DataFrame:
    """The ten events with the most tickets."""
    events, regs = _t(spark, root, "campus_event", "registration")
    return tickets.top_events_by_registrations(events, regs)


def ticket_status_mix_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickets per event by status (pending, confirmed, attended, cancelled, other)."""
    (regs,) = _t(spark, root, "registration")
    return tickets.ticket_status_mix_by_event(regs)


# ---------------------------------------------------------------- venues and equipment
def venue_double_booking(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of events overlapping in time at the same venue."""
    (events,) = _t(spark, root, "campus_event")
    return venues.venue_double_booking(events)


def peak_concurrent_events(spark: SparkSession, root: str) -> DataFrame:
    """Most events running at once per venue and when it first happens."""
    (events,) = _t(spark, root, "campus_event")
    return venues.peak_concurrent_events(events)


def equipment_overallocation(spark: SparkSession, root: str) -> DataFrame:
    """Days on which assigned equipment exceeds the stock."""
    ee, eq, events = _t(spark, root, "event_equipment", "equipment", "campus_event")
    return venues.equipment_overallocation(ee, eq, events)


def equipment_demand_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, total and largest quantity per equipment item."""
    ee, eq = _t(spark, root, "event_equipment", "equipment")
    return venues.equipment_demand_by_item(ee, eq)


# ---------------------------------------------------------------- students
def student_participation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, events, attendance, ratings, volunteering and spend per student."""
    studs, regs, fb, vol = _t(spark, root, "student", "registration", "feedback",
                              "event_volunteer")
    return students.student_participation_summary(studs, regs, fb, vol)


def inactive_students(spark: SparkSession, root: str) -> DataFrame:
    """Students with no ticket, feedback, survey response or volunteer shift."""
    studs, regs, fb, sv, vol = _t(spark, root, "student", "registration", "feedback",
                                  "survey_response", "event_volunteer")
    return students.inactive_students(studs, regs, fb, sv, vol)


def duplicate_student_emails(spark: SparkSession, root: str) -> DataFrame:
    """Normalised emails shared by several students."""
    (studs,) = _t(spark, root, "student")
    return students.duplicate_student_emails(studs)


def volunteer_hours_by_student(spark: SparkSession, root: str) -> DataFrame:
    """Logged volunteer hours and volunteered events per student."""
    vol, studs = _t(spark, root, "event_volunteer", "student")
    return students.volunteer_hours_by_student(vol, studs)


def volunteer_attendee_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Volunteers per event and how many of them also hold a ticket."""
    vol, regs = _t(spark, root, "event_volunteer", "registration")
    return students.volunteer_attendee_overlap(vol, regs)


# ---------------------------------------------------------------- feedback and ratings
def feedback_without_registration(spark: SparkSession, root: str) -> DataFrame:
    """Feedback from students who hold no ticket for the event."""
    fb, regs = _t(spark, root, "feedback", "registration")
    return ratings.feedback_without_registration(fb, regs)


def feedback_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each event's attendees who left a valid rating."""
    regs, fb = _t(spark, root, "registration", "feedback")
    return ratings.feedback_coverage(regs, fb)


def rating_distribution_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of ratings 1 to 5 per category."""
    fb, events = _t(spark, root, "feedback", "campus_event")
    return ratings.rating_distribution_by_category(fb, events)


def organizer_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean rating per organizer and its change."""
    fb, events = _t(spark, root, "feedback", "campus_event")
    return ratings.organizer_rating_trend(fb, events)


def organizer_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Organizers ranked by mean valid rating."""
    events, fb, orgs = _t(spark, root, "campus_event", "feedback", "organizer")
    return ratings.organizer_ranking(events, fb, orgs)


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Events, tickets, ratings and mean rating per category."""
    events, cats, regs, fb = _t(spark, root, "campus_event", "event_category", "registration",
                                "feedback")
    return ratings.category_ranking(events, cats, regs, fb)


def organizer_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Events, categories, tickets, attended share and mean rating per organizer."""
    orgs, events, regs, fb = _t(spark, root, "organizer", "campus_event", "registration",
                                "feedback")
    return ratings.organizer_portfolio(orgs, events, regs, fb)


def comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies across feedback comments."""
    (fb,) = _t(spark, root, "feedback")
    return ratings.comment_word_counts(fb)


def sample_feedback_by_event(spark: SparkSession, root: str, fraction: float = 0.1,
                             seed: int = 17) -> DataFrame:
    """A repeatable ten percent sample of feedback rows."""
    (fb,) = _t(spark, root, "feedback")
    return ratings.sample_feedback_by_event(fb, fraction, seed)


# ---------------------------------------------------------------- surveys
def survey_answers_flat(spark: SparkSession, root: str) -> DataFrame:
    """Survey answers as four typed columns."""
    (sv,) = _t(spark, root, "survey_response")
    return surveys.survey_answers_flat(sv)


def survey_answer_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each answer is given to each question."""
    (sv,) = _t(spark, root, "survey_response")
    return surveys.survey_answer_counts(sv)


def survey_invalid_answers(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses whose answers cannot be read, with the reason."""
    (sv,) = _t(spark, root, "survey_response")
    return surveys.survey_invalid_answers(sv)


def survey_response_rate_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Share of each event's attendees who answered its survey."""
    regs, sv = _t(spark, root, "registration", "survey_response")
    return surveys.survey_response_rate_by_event(regs, sv)


# ---------------------------------------------------------------- sketches
def approx_distinct_attendees_by_organizer(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct students reached per organizer."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return sketches.approx_distinct_attendees_by_organizer(regs, events)


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile price per category."""
    regs, events = _t(spark, root, "registration", "campus_event")
    return sketches.approx_price_quantiles_by_category(regs, events)


def approx_top_events(spark: SparkSession, root: str) -> DataFrame:
    """Events holding at least one percent of all tickets."""
    (regs,) = _t(spark, root, "registration")
    return sketches.approx_top_events(regs)


# ---------------------------------------------------------------- graphs
def attendee_communities(spark: SparkSession, root: str) -> DataFrame:
    """Students grouped into communities by shared attended events."""
    (regs,) = _t(spark, root, "registration")
    return graphs.attendee_communities(regs)


def event_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Events scored by centrality in the shared-attendee graph."""
    (regs,) = _t(spark, root, "registration")
    return graphs.event_influence_rank(regs)


def event_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of events attended by at least five common students."""
    (regs,) = _t(spark, root, "registration")
    return graphs.event_cooccurrence(regs)


# ---------------------------------------------------------------- prediction
def attendance_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that held-out confirmed tickets end in attendance."""
    regs, events, studs = _t(spark, root, "registration", "campus_event", "student")
    return prediction.attendance_prediction(regs, events, studs)


def rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted ratings of held-out feedback rows."""
    fb, regs, events, studs = _t(spark, root, "feedback", "registration", "campus_event",
                                 "student")
    return prediction.rating_prediction(fb, regs, events, studs)


def event_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Upcoming events recommended to each student."""
    regs, fb, events = _t(spark, root, "registration", "feedback", "campus_event")
    return prediction.event_recommendations(regs, fb, events)


# ---------------------------------------------------------------- streaming
def _stream_folders(spark: SparkSession, out_root: str | None, name: str) -> streams.StreamFolders:
    return streams.StreamFolders(out_root or fresh_folder(spark, name))


def stream_registration_counts(spark: SparkSession, root: str,
                               out_root: str | None = None) -> DataFrame:
    """Live ticket counts per event, fed by the ticket files arriving at ``root``."""
    tickets = streams.stored_table_stream(spark, root, "registration")
    return streams.registration_counts(spark, tickets, _stream_folders(spark, out_root, "counts"))


def stream_daily_registrations(spark: SparkSession, root: str,
                               out_root: str | None = None) -> DataFrame:
    """Daily ticket and guest counts maintained over a ticket stream."""
    tickets = streams.stored_table_stream(spark, root, "registration")
    return streams.daily_registrations(spark, tickets, _stream_folders(spark, out_root, "daily"))


def stream_event_ranking(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The event ranking maintained over a feedback stream."""
    events, organizers = _t(spark, root, "campus_event", "organizer")
    fb = streams.stored_table_stream(spark, root, "feedback")
    return streams.event_ranking(spark, fb, events, organizers,
                                 _stream_folders(spark, out_root, "ranking"))


def stream_ticket_validation(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Tickets validated as they stream in; bad ones quarantined."""
    events, studs = _t(spark, root, "campus_event", "student")
    tickets = streams.stored_table_stream(spark, root, "registration")
    return streams.ticket_validation(spark, tickets, events, studs,
                                     _stream_folders(spark, out_root, "validation"))
