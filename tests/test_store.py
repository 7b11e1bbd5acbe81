import pytest
from pyspark.sql import functions as F

from gradestar import scratch
from gradestar.sinks.store import TableStore, overwrite_by_key
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "published tables"))


def test_failed_release_leaves_store_unchanged(spark, store):
    store.publish("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.release() as release:
        release.replace("a", spark.range(5))
        release.replace("b", spark.range(5))
        raise KeyboardInterrupt
    assert store.read("a").count() == 1
    with pytest.raises(LookupError, match="no table 'b'"):
        store.read("b")


def test_replace_does_not_affect_existing_readers_or_other_tables(spark, store):
    snapshot_df = store.publish("a", spark.range(1))
    store.publish("b", spark.range(2))
    store.publish("a", spark.range(3))
    assert [df.count() for df in (snapshot_df, store.read("b"), store.read("a"))] == [
        1,
        2,
        3,
    ]


def test_concurrent_write_is_detected(spark, store):
    with pytest.raises(FileExistsError), store.release():
        store.publish("a", spark.range(1))
    assert store.read("a").count() == 1


def test_batch_is_applied_exactly_once(spark, store):
    def append_row(release):
        release.append("a", spark.range(1))

    applied = [
        store.apply_once("job", batch_no, append_row) for batch_no in (0, 0, 1, 0)
    ]
    assert applied == [True, False, True, False]
    assert store.read("a").count() == 2


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def upsert(ids, value):
        with store.release() as release:
            updates_df = spark.createDataFrame(
                [(i, value) for i in ids], "id int, value string"
            )
            release.upsert(
                "a", updates_df, F.col("id"), overwrite_by_key("id"), part_rows=10
            )
        return set(store.current().folders("a"))

    dirs_before = upsert(range(99), "old")
    dirs_after = upsert([98, 99], "new")
    assert (
        len(dirs_before) == 10
        and len(dirs_before - dirs_after) <= 2
        and upsert([], "none") == dirs_after
    )
    assert_same_rows(
        store.read("a"), [(i, "old" if i < 98 else "new") for i in range(100)]
    )


def test_upsert_merges_only_existing_rows_with_matching_keys(spark, store):
    merged_row_counts = []

    def merge_spy(existing_df, updates_df):
        merged_row_counts.append(existing_df.count())
        return overwrite_by_key("id")(existing_df, updates_df)

    for step, value in ((1, "old"), (20, "new")):
        with store.release() as release:
            updates_df = spark.range(0, 2_000, step).withColumn("value", F.lit(value))
            release.upsert("a", updates_df, F.col("id"), merge_spy, part_rows=500)
    assert merged_row_counts == [100]
    assert_same_rows(
        store.read("a"), [(i, "old" if i % 20 else "new") for i in range(2_000)]
    )


def test_repeated_upserts_limit_files_per_partition(spark, store, monkeypatch):
    monkeypatch.setattr("gradestar.sinks.store._FILES_PER_PART", 2)
    for start, end in ((0, 300), (0, 20), (20, 40), (40, 60)):
        with store.release() as release:
            release.upsert(
                "a",
                spark.range(start, end),
                F.col("id"),
                overwrite_by_key("id"),
                part_rows=200,
            )
        assert len(store.read("a").inputFiles()) <= 2 * len(release.folders("a"))
    assert_same_rows(store.read("a"), [(i,) for i in range(300)])


def test_upsert_repartitions_when_table_size_doubles(spark, store):
    store.publish("a", spark.range(50))
    for start, end, expected_partitions in ((49, 70, 2), (69, 140, 2), (139, 210, 5)):
        with store.release() as release:
            release.upsert(
                "a",
                spark.range(start, end),
                F.col("id"),
                overwrite_by_key("id"),
                part_rows=50,
            )
        assert len(release.folders("a")) == expected_partitions
        assert_same_rows(store.read("a"), [(i,) for i in range(end)])


def test_read_and_take_use_only_selected_partitions(spark, store):
    with store.release() as release:
        for _ in range(2):
            release.append("a", spark.range(6), part=F.col("id") % 3)
        assert all("part=1" in path for path in release.read("a", [1]).inputFiles())
        assert_same_rows(release.take("a", [0, 1, 7]), [(0,), (1,), (3,), (4,)] * 2)
    assert_same_rows(store.read("a"), [(2,), (5,)] * 2)


def test_scratch_path_is_under_session_checkpoint_dir(spark, monkeypatch):
    scratch.get_scratch_root(spark)
    monkeypatch.setattr(
        spark.conf, "get", {scratch.CHECKPOINT_DIR_KEY: "hdfs://shared/work/"}.get
    )
    assert scratch.new_scratch_path(spark, "trial").startswith(
        "hdfs://shared/work/gradestar/trial-"
    )


def test_scratch_root_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(spark)
