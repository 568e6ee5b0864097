"""The command-line entry point."""

from __future__ import annotations

import pytest

from campuslake.__main__ import job_names, main
from campuslake.sources.tables import read_table


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(job_names()) > 60
    assert all(len(line.split(None, 1)) == 2 for line in printed)


def test_runs_a_job_to_parquet(spark, sf0001, scratch):
    assert main(["event_ranking", sf0001, "--out", scratch]) == 0
    assert spark.read.parquet(scratch).columns[0] == "Event_id"


def test_loads_a_ticket_file(spark, sf0001, tmp_path):
    # the names and the unreadable price are made up for this test
    event = read_table(spark, sf0001, "campus_event").agg({"event_id": "min"}).first()[0]
    lines = ["price,external_name,event_id,list_id", f'12.50,"Guest, One",{event},a', f"0.00,Guest Two,{event},a",
             f"free,Guest Three,{event},b"]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    target = f"{tmp_path}/tickets.parquet"
    args = ["load_ticket_file", sf0001, "--batch", f"{tmp_path}/new.csv"]
    with pytest.raises(SystemExit):
        main(args)
    assert main([*args, "--target", target]) == 0
    stored = spark.read.parquet(target).orderBy("registration_id").collect()
    assert [(r.registration_id, r.event_id, str(r.price), r.ticket_status) for r in stored] == [
        (1, event, "12.50", "Pending"), (2, event, "0.00", "Pending")]
