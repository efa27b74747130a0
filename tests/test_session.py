from airlens.session import new_output_folder, read_table, shared_folder


def test_shared_folder_is_set_and_stable(spark):
    first = shared_folder(spark)
    assert first and shared_folder(spark) == first
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == first


def test_new_output_folders_are_fresh(spark):
    a, b = new_output_folder(spark, "x"), new_output_folder(spark, "x")
    assert a != b and a.startswith(shared_folder(spark))


def test_read_table(spark, sf001):
    assert read_table(spark, sf001 + "/", "forest_runs").count() > 0
