"""Test dashboard totals when the session's partition count would exceed the rows-per-task limit."""

import re

import pytest

from tests.comparing import assert_matches_sql
from tests.made_up import DAY_MS, SEPTEMBER, make_hit, write_data_dir
from touchtrail.plans.clients import channel_rollup
from touchtrail.settings import ROWS_PER_TASK


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("shared", [0, 200], ids=["even", "shared cookie"])
def test_client_aggregation_sizes_partitions_by_rows_per_task(
    spark, tmp_path, configure, capsys, shared
):
    client_ids = ["shared"] * shared + [str(n % 97) for n in range(600 - shared)]
    hits = [
        make_hit(
            client_id,
            SEPTEMBER + n % 50 * DAY_MS,
            "abc"[n % 3],
            goal=None if n % 7 else 5,
        )
        for n, client_id in enumerate(client_ids)
    ]
    data_dir = write_data_dir(tmp_path, hits_current=hits)
    configure(ROWS_PER_TASK.name, 50)
    totals_df = channel_rollup(spark, data_dir)
    totals_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(clientid.*?, (\d+)\)", capsys.readouterr().out
    )
    assert set(partition_counts) == {"12"}
    assert_matches_sql(totals_df, channel_rollup, data_dir)
