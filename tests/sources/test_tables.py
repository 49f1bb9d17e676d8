"""Tests for reading a table stored as a single file, a directory or a partitioned directory."""

import pytest

from tallyframe.plans.inputs import load_lines
from tallyframe.plans.streams import STREAM_DELIVERY_AUDIT_SQL, stream_delivery_audit
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize("partition_by", [[], ["loaded_on"]])
def test_directory_batch_and_stream_reads_match_single_file(
    spark, odd_dir, tmp_path, partition_by
):
    lines_df = load_lines(spark, odd_dir)
    writer = lines_df.repartition(2).write.partitionBy(*partition_by)
    writer.parquet(f"{tmp_path}/invoice_lines.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/another_table.parquet")
    assert_rows_equal(load_lines(spark, str(tmp_path)), lines_df)
    audit_df = stream_delivery_audit(spark, str(tmp_path))
    assert_matches_sql(audit_df, STREAM_DELIVERY_AUDIT_SQL, odd_dir)
