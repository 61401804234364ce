"""Tests that ledger streams write each micro-batch without caching it."""

from ledgerwatch.streaming import queries
from ledgerwatch.streaming.ledgers import PassThroughStream
from tests.support import make_pass_through_postings, collect_sorted_rows


def test_micro_batch_postings_are_not_cached(spark, feeds_of, monkeypatch):
    cached_flags = []
    original_on_trigger = PassThroughStream.on_trigger

    def spy_on_trigger(job, batch_df, trigger_id):
        cached_flags.append(batch_df.is_cached)
        original_on_trigger(job, batch_df, trigger_id)

    monkeypatch.setattr(PassThroughStream, "on_trigger", spy_on_trigger)
    alerts = queries.pass_through_stream(
        spark, feeds_of(ledger=make_pass_through_postings("new")).folder, deliveries=1
    )
    assert collect_sorted_rows(alerts, "act_no") == [("new",)] and cached_flags == [
        False
    ]
