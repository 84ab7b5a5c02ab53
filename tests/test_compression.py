"""Tests that partition estimates account for the compression of files written by loads."""

from chartloom.operators import hot_keys


def test_partition_estimate_accounts_for_compression(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(hot_keys, "BYTES_PER_TASK", 10_000)
    spark.range(500_000).write.parquet(
        path := str(tmp_path / "ids"), compression="zstd"
    )
    ids_df = spark.read.parquet(path)
    assert (
        hot_keys.estimate_num_partitions(ids_df)
        > 2 * hot_keys.estimate_size_bytes(ids_df) // 10_000
    )
