"""Survey answers on rows made up for the test, with results worked out by hand."""

from __future__ import annotations

from campuslake.plans import surveys

REST = '"q2": "b", "q3": "c", "q4": "d"}'
GOOD = '{"q1": "a", ' + REST
ANSWERS = {
    1: GOOD,
    2: GOOD + " and more",
    3: GOOD + "}",
    4: GOOD + "," + GOOD,
    5: GOOD + "],[" + GOOD,
    6: GOOD.replace('"', "'"),
    7: '{"q1": 1.50, ' + REST,
    8: '{"q1": 1e2, ' + REST,
    9: '{"q1": null, ' + REST,
    10: '{"Q1": "a", ' + REST,
    11: "[1]",
    12: "",
    13: None,
    14: " " + GOOD + "\n",
    15: '{"q1": true, ' + REST,
    16: '{"q1": "room 5, \\"1.50\\"", "q2": "7"}',
    17: '{"q1": {"a": 1}, "q2": -2}',
}


def _rows(spark):
    return spark.createDataFrame([(k, 1, k, v) for k, v in ANSWERS.items()],
                                 "survey_id int, event_id int, student_id int, answers string")


def test_only_whole_objects_are_read_and_numbers_keep_their_text(spark):
    found = {r.survey_id: r.q1 for r in surveys.survey_answers_flat(_rows(spark)).collect()}
    assert found == {1: "a", 7: "1.50", 8: "1e2", 9: None, 10: None, 14: "a", 15: "true",
                     16: 'room 5, "1.50"', 17: '{"a":1}'}


def test_unusable_answers_are_reported_with_their_reason(spark):
    found = {r.survey_id: r.reason for r in surveys.survey_invalid_answers(_rows(spark)).collect()}
    assert found == {**dict.fromkeys((2, 3, 4, 5, 6, 11, 12), "not_json"), 13: "null",
                     **dict.fromkeys((10, 16, 17), "missing_field"),
                     **dict.fromkeys((7, 8, 9, 15), "not_string")}
