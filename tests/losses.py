"""Simulate the loss of one in three executors on a single machine."""


def assert_recovers_from_shuffle_loss(spark, build_df):
    """Collect a DataFrame, drop a third of its shuffle map outputs, and assert that recovery yields the same rows."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    first_shuffle_id = sc.newShuffleId()
    result_df = build_df()
    expected = sorted(map(repr, result_df.collect()))

    optional_statuses = {
        shuffle_id: tracker.shuffleStatuses().get(shuffle_id)
        for shuffle_id in range(first_shuffle_id, sc.newShuffleId())
    }
    shuffle_statuses = {
        shuffle_id: status.get()
        for shuffle_id, status in optional_statuses.items()
        if status.isDefined()
    }
    for shuffle_id, status in shuffle_statuses.items():
        n_tasks = len(status.mapStatuses())
        for map_index in range(shuffle_id % 3 if n_tasks >= 3 else 0, n_tasks, 3):
            status.removeMapOutput(map_index, shuffle_server_id)
    tracker.incrementEpoch()
    n_remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in shuffle_statuses.values()
    )

    assert expected and sorted(map(repr, result_df.collect())) == expected
    assert (
        sum(status.numAvailableMapOutputs() for status in shuffle_statuses.values())
        > n_remaining_outputs
    )
