"""Prepared inputs hold only the ticket columns that a job asks for."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridpulse import jobs
from gridpulse.plans import contracts
from gridpulse.plans.prepare import INDEX_TICKET_COLUMNS


def test_the_index_parses_and_writes_no_place_texts(spark, tiny_dir):
    tickets = jobs._prepared(spark, tiny_dir).tickets
    assert set(tickets.columns) == {*INDEX_TICKET_COLUMNS, "distance"}


def test_only_rows_of_repeated_tickets_are_shuffled_whole(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c"), (3, None)]
    once = contracts.one_row_per_ticket(spark.createDataFrame(rows, "event_id long, place_text string"))
    assert sorted(once.collect(), key=str) == sorted({(1, "a"), (2, "b"), (None, "c"), (3, None)}, key=str)


def test_ticket_ids_are_counted_in_as_many_parts_as_the_session_shuffles_into(spark, monkeypatch):
    written = []
    monkeypatch.setattr(contracts, "cut_lineage", lambda df: written.append(df) or df)
    contracts.one_row_per_ticket(spark.range(9).withColumnRenamed("id", "event_id"))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_the_index_writes_counts_instead_of_tickets(spark, tiny_dir):
    counted, tickets = jobs._counted(spark, tiny_dir).tickets, jobs._prepared(spark, tiny_dir).tickets
    assert "event_id" not in counted.columns and counted.count() < tickets.count()
    per_month = ["region_code", "grid_code", F.year("enforced_at"), F.month("enforced_at")]
    summed = counted.groupBy(*per_month).agg(F.sum("tickets"))
    assert sorted(summed.collect(), key=str) == sorted(tickets.groupBy(*per_month).count().collect(), key=str)
