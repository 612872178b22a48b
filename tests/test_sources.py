"""Tests for input readers, lossless CSV round trips and the store's read guarantees."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskscope.operators.tickets.dashboard import apply_filters
from deskscope.plans.ab_tests.jobs import ab_achieved_power
from deskscope.plans.etl import jobs as etl
from deskscope.plans.inputs import read_clean_tickets
from deskscope.session import checkpoint_dataframe, get_checkpoint_dir
from deskscope.sources.csv_export import read_csv, write_csv
from deskscope.sources.files import MissingInputError
from deskscope.sources.store import Store
from deskscope.sources.tables import read_table
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_single_row,
    get_query_plan,
    collect_rows,
    read_table_rows,
)


def test_csv_round_trip_is_lossless(spark, data_dir, tmp_path):
    write_csv(read_table(spark, data_dir, "helpdesk_tickets"), str(tmp_path / "csv"))
    actual = collect_rows(read_csv(spark, str(tmp_path / "csv"), "helpdesk_tickets"))
    assert_same_rows(actual, read_table_rows(data_dir, "helpdesk_tickets"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_headers_are_matched_by_name_and_invalid_values_become_null(
    spark, tmp_path, line_end
):
    (tmp_path / "helpdesk_tickets.csv").write_text(
        "Customer Satisfaction Rating,Ticket-ID,Ticket Priority,Shoe Size,Ticket Created At\n"
        "five,7,High,41,2024-03-10 02:30:00\n",
        newline=line_end,
    )
    ticket = collect_single_row(read_table(spark, str(tmp_path), "helpdesk_tickets"))
    assert_close(
        ticket,
        {
            "csat_score": None,
            "ticket_id": 7,
            "priority": "High",
            "shoe_size": "41",
            "channel": None,
        },
    )
    assert ticket["ticket_created_at"] == datetime(2024, 3, 10, 2, 30)


def test_missing_columns_are_treated_as_null(spark, tmp_path):
    pq.write_table(pa.table({"ticket_id": [1]}), tmp_path / "helpdesk_tickets.parquet")
    ticket = collect_single_row(etl.etl_clean_tickets(spark, str(tmp_path)))
    assert_close(
        ticket,
        {
            "priority": "Medium",
            "csat_score": 3.0,
            "wait_time_min": 30.0,
            "created_date": None,
        },
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="helpdesk_tickets"):
        etl.etl_publish_tables(spark, str(tmp_path))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(ab_achieved_power(spark, awkward_dir))
    assert "In(experiment_group, [control,variant])" in plan
    assert (
        "ReadSchema: struct<experiment_id:bigint,experiment_group:string,solved:int>"
        in plan
    )


def test_dashboard_filter_is_pushed_down_through_cleaning(spark, awkward_dir):
    chats_df = apply_filters(
        read_clean_tickets(spark, awkward_dir), channel="Chat", priority=None
    )
    assert "EqualTo(channel,Chat)" in get_query_plan(chats_df)
    assert chats_df.count() == sum(
        row["channel"] == "Chat"
        for row in read_table_rows(awkward_dir, "helpdesk_tickets")
    )


def test_readers_see_previous_version_until_publish_completes(spark, tmp_path):
    store = Store(spark, tmp_path)
    initial_df = store.publish("numbers", spark.range(1))
    with pytest.raises(RuntimeError), store.publishing("numbers") as version:
        version.write("numbers", spark.range(2))
        raise RuntimeError("stopped halfway")
    assert store.read("numbers").count() == 1
    store.publish("numbers", spark.range(3))
    assert (
        initial_df.count(),
        store.read("numbers").count(),
        len(store.superseded("numbers")),
    ) == (1, 3, 2)


def test_store_deletes_only_versions_it_published(spark, tmp_path):
    previous_store = Store(spark, tmp_path)
    current_store = Store(spark, tmp_path)
    version_dirs = []
    for store in (previous_store, current_store, current_store):
        with store.publishing("report") as version:
            version_dirs.append(Path(version.folder))
    current_store.discard_own_versions("report", keep=1)
    assert [path.exists() for path in version_dirs] == [True, False, True]


def test_date_filter_on_cleaned_tickets_uses_partition_pruning(
    spark, awkward_dir, tmp_path
):
    etl.etl_publish_tables(spark, awkward_dir, str(tmp_path))
    tickets_df = Store(spark, tmp_path).current("processed").read("tickets_cleaned")
    filtered_df = tickets_df.filter(F.col("created_date") >= date(2024, 4, 1))
    assert "PartitionFilters: [isnotnull(created_date" in get_query_plan(filtered_df)
    assert "ticket_text" in tickets_df.columns


@pytest.mark.parametrize(
    ("day", "files_per_day"),
    [("id DIV 24", 2), ("id % 12", 1)],
    ids=["clustered", "scattered"],
)
def test_partitioned_write_shuffles_only_unclustered_input(
    spark, tmp_path, monkeypatch, day, files_per_day
):
    monkeypatch.setattr("deskscope.sources.store.fills_cluster", lambda _df: True)
    with Store(spark, tmp_path).publishing("days") as version:
        version.write(
            "days",
            spark.range(144, numPartitions=12).withColumn("day", F.expr(day)),
            partition_by=["day"],
        )
    assert version.read("days").count() == 144
    assert {
        len(list(day_dir.glob("part-*")))
        for day_dir in Path(version.path("days")).glob("day=*")
    } == {files_per_day}


def test_partitioned_write_avoids_full_rescan_of_unclustered_input(spark, tmp_path):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    unclustered_df = spark.range(
        10_000 * num_partitions, numPartitions=num_partitions
    ).mapInArrow(count_rows, "id long")
    with Store(spark, tmp_path).publishing("days") as version:
        version.write(
            "days",
            unclustered_df.withColumn("day", F.col("id") % 12),
            partition_by=["day"],
        )
    assert version.read("days").count() == 10_000 * num_partitions
    assert 10_000 * num_partitions <= rows_read.value <= 10_000 * (num_partitions + 1)
    assert len(list(Path(version.path("days")).glob("day=*/part-*"))) == 12


def test_checkpoints_and_default_store_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint_dataframe(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - paths_before
        and checkpointed_df.count() == 3
    )
    assert str(checkpoint_dir) in Store(spark).root


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
