"""Test that the streaming suppression journal avoids writing many small files."""

from ledgerwatch.streaming.suppression import SuppressionStream
from tests.support import day, list_data_files

NUM_DATES = 10


def test_trigger_does_not_write_one_file_per_date_per_partition(
    spark, warehouse, configure
):
    # Spark disables adaptive query execution for stateful streaming queries.
    configure({"spark.sql.adaptive.enabled": "false"})
    entries_df = spark.range(0, 3000, numPartitions=30).selectExpr(
        "'candidate' AS entry",
        f"DATE'{day()}' - int(id % {NUM_DATES}) AS table_date",
        "string(id) AS act_no",
    )
    job = SuppressionStream(warehouse)
    job.on_trigger(entries_df, 0)
    assert (
        len(list_data_files(job.journal.location.path))
        <= NUM_DATES + spark.sparkContext.defaultParallelism
    )
    assert job.journal.read().count() == 3000
