"""Session helpers: scratch folders live under the session's checkpoint folder and never repeat."""

from logloom.session import checkpoint_root, scratch_path


def test_scratch_paths_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"
