"""Where jobs keep their tables: the shared folder the session names."""

from spokewise.session import new_run_dir, shared_dir


def test_shared_dir_is_the_configured_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir()
    assert new_run_dir(spark, "job").startswith(folder + "/spokewise/job/")
    assert new_run_dir(spark, "job") != new_run_dir(spark, "job")
