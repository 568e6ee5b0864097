"""Survey answers: typed answer columns, answer frequencies and unreadable answers.

``answers`` is JSON text.  It is usable when the whole text is one JSON object
in strict JSON: no single quotes and nothing after the closing brace; fields ``q1`` to ``q4`` are matched exactly ('Q1' is another field).  All of
it runs on Spark's built-in JSON functions inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUESTIONS = ("q1", "q2", "q3", "q4")

# A number outside strings, after what lies between it and the number before.
JSON_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _keys(answers: str = "answers") -> Column:
    """Top-level keys of a JSON object; NULL for anything that is not one.

    Spark's JSON functions stop reading after the first value.  Text that still
    parses inside an array and as a field of an object is a single value: what
    could follow it in one of them is an error in the other.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), answers, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), answers, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.json_object_keys(answers))


def survey_answers_flat(surveys: DataFrame) -> DataFrame:
    """One row per usable response: strings as they are, numbers as written, NULL if absent."""
    kind = ", ".join(f"{q} string" for q in QUESTIONS)
    plain = F.from_json("answers", kind)
    # Spark's reader rewrites numbers (1.50 as 1.5); in quotes they keep their text
    quoted = F.from_json(F.regexp_replace("answers", JSON_NUMBER, '$1"$2"'), kind)
    return surveys.filter(_keys().isNotNull()).select(
        "survey_id", "event_id", "student_id",
        *[F.when(plain[q].rlike(r"^[{\[]"), plain[q]).otherwise(quoted[q]).alias(q) for q in QUESTIONS])


def survey_answer_counts(surveys: DataFrame) -> DataFrame:
    flat = survey_answers_flat(surveys)
    pairs = flat.select(F.explode(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in QUESTIONS]))
        .alias("qa")).select("qa.question", "qa.answer").filter(F.col("answer").isNotNull())
    counts = pairs.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("responses"))
    # four rows, one per question: a proven bound, safe to send to every task
    totals = F.broadcast(counts.groupBy("question").agg(F.sum("responses").alias("_answered")))
    return (counts.join(totals, "question")
            .select("question", "answer", "responses",
                    (F.col("responses") / F.col("_answered")).alias("share")))


def survey_response_rate_by_event(registrations: DataFrame, surveys: DataFrame) -> DataFrame:
    """Share of each event's attendees who answered its survey (any answer text)."""
    attended = F.lower(F.rtrim("ticket_status")) == "attended"
    attendees = (registrations.filter(F.col("student_id").isNotNull() & attended)
                 .select("event_id", "student_id").distinct())
    answered = (surveys.select("event_id", "student_id").distinct()
                .withColumn("_answered", F.lit(1)))
    return (attendees.join(answered, ["event_id", "student_id"], "left")
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("attendees"),
                                     F.count("_answered").alias("respondents"))
            .withColumn("response_rate", F.col("respondents") / F.col("attendees")))


def _field_kind(parsed: Column, question: str) -> Column:
    """JSON type of a field as Spark's variant reader sees it ('STRING', 'VOID', ...)."""
    return F.schema_of_variant(F.variant_get(parsed, f"$.{question}", "variant"))


def survey_invalid_answers(surveys: DataFrame) -> DataFrame:
    """Responses whose answers are not a four-question object of strings, with the first reason.

    The answer text is parsed once per row into a variant; the four field
    checks read that value.
    """
    parsed = surveys.select("survey_id", "answers", _keys().alias("_keys"),
                            F.try_parse_json("answers").alias("_v"))
    keys, v = F.col("_keys"), F.col("_v")
    missing = F.lit(False)
    not_string = F.lit(False)
    for q in QUESTIONS:
        missing = missing | ~F.array_contains(keys, q)
        not_string = not_string | F.coalesce(_field_kind(v, q) != F.lit("STRING"), F.lit(True))
    reason = (F.when(F.col("answers").isNull(), F.lit("null"))
              .when(keys.isNull(), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(not_string, F.lit("not_string")))
    return (parsed.select("survey_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
# ``ja`` is the answer text when it is valid JSON, else NULL, so the JSON
# functions below never see malformed input.
_J = """j AS (SELECT *, CASE WHEN json_valid(answers) THEN answers END AS ja FROM survey_response),
o AS (SELECT * FROM j WHERE json_type(ja) = 'OBJECT')"""

SURVEY_ANSWERS_FLAT_SQL = f"""
WITH {_J}
SELECT survey_id, event_id, student_id,
       ja ->> '$.q1' AS q1, ja ->> '$.q2' AS q2, ja ->> '$.q3' AS q3, ja ->> '$.q4' AS q4
FROM o
"""

SURVEY_ANSWER_COUNTS_SQL = f"""
WITH f AS ({SURVEY_ANSWERS_FLAT_SQL}),
p AS (SELECT 'q1' AS question, q1 AS answer FROM f UNION ALL SELECT 'q2', q2 FROM f
      UNION ALL SELECT 'q3', q3 FROM f UNION ALL SELECT 'q4', q4 FROM f)
SELECT question, answer, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY question) AS share
FROM p WHERE answer IS NOT NULL GROUP BY question, answer
"""

SURVEY_INVALID_ANSWERS_SQL = f"""
WITH {_J},
k AS (SELECT survey_id, answers, ja,
             CASE WHEN json_type(ja) = 'OBJECT' THEN ja END AS obj FROM j),
c AS (SELECT survey_id,
             CASE WHEN answers IS NULL THEN 'null'
                  WHEN obj IS NULL THEN 'not_json'
                  WHEN NOT list_has_all(json_keys(obj), ['q1', 'q2', 'q3', 'q4']) THEN 'missing_field'
                  WHEN list_bool_or([coalesce(json_type(obj, '$.' || q), 'NULL') <> 'VARCHAR'
                                     FOR q IN ['q1', 'q2', 'q3', 'q4']]) THEN 'not_string'
             END AS reason
      FROM k)
SELECT survey_id, reason FROM c WHERE reason IS NOT NULL
"""

SURVEY_RESPONSE_RATE_BY_EVENT_SQL = """
WITH a AS (SELECT DISTINCT event_id, student_id FROM registration
           WHERE student_id IS NOT NULL AND lower(rtrim(ticket_status)) = 'attended'),
s AS (SELECT DISTINCT event_id, student_id FROM survey_response)
SELECT a.event_id, count(*) AS attendees, count(s.student_id) AS respondents,
       count(s.student_id) / count(*) AS response_rate
FROM a LEFT JOIN s ON s.event_id = a.event_id AND s.student_id = a.student_id
GROUP BY a.event_id
"""
