from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from millrace.operators.resume import with_start_offset
from millrace.operators.subscriptions import select_partitions
from millrace.streaming.archiver import ArchiveSettings
from tests.building import create_df, collect_sorted_rows

# The log contains offsets 3 to 49. Each case lists the received offset, the processed offset,
# and the expected start offsets under the rewind/latest and next/earliest policies.
CASES = [
    (None, None, 3, 3),
    (10, None, 10, 3),
    (10, 6, 6, 7),
    (10, 10, 10, 11),
    (6, 10, 6, 11),
    (None, 10, 3, 11),
    (1, 1, 50, 3),
    (2, 2, 50, 3),
    (50, 49, 49, 50),
    (50, 50, 50, 3),
    (1_000_000, 1_000_000, 50, 3),
]


@pytest.fixture
def readers(spark):
    schema = "received_offset bigint, processed_offset bigint, rewound bigint, continued bigint"
    log_bounds_exprs = [
        "'t' AS topic",
        "0L AS partition_id",
        "3L AS earliest_offset",
        "50L AS log_end",
    ]
    return create_df(spark, schema, CASES).selectExpr("*", *log_bounds_exprs)


@pytest.mark.parametrize(
    ("rules", "expected"),
    [(("rewind", "latest"), "rewound"), (("next", "earliest"), "continued")],
)
def test_start_offsets(readers, rules, expected):
    assert (
        collect_sorted_rows(
            with_start_offset(readers, *rules).filter(
                f"NOT start_offset <=> {expected}"
            )
        )
        == []
    )


def test_out_of_range_start_offset_raises_by_default(readers):
    assert collect_sorted_rows(
        with_start_offset(readers.filter("processed_offset IN (2, 49)")), "start_offset"
    ) == [(3,), (50,)]
    with pytest.raises(
        SparkRuntimeException, match="offset 2 is outside t, partition 0"
    ):
        with_start_offset(readers.filter("processed_offset = 1")).collect()


@pytest.mark.parametrize(
    ("topics", "partition_count"), [("", 2), (",,", None), ([], 1), ("view-event", 0)]
)
def test_empty_partition_assignment_is_rejected(readers, topics, partition_count):
    with pytest.raises(ValueError):
        select_partitions(readers, topics, partition_count)


def test_invalid_archive_settings_are_rejected_on_construction():
    with pytest.raises(ValueError, match="resume must be one of next, rewind"):
        ArchiveSettings("archive", "state", resume="latest")
    with pytest.raises(ValueError, match="at least 1"):
        ArchiveSettings("archive", "state", partition_count=0)
