"""Tests for materializing intermediate results in the shared directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tallymill.errors import ConfigurationError
from tallymill.operators.components import connected_components
from tallymill.workspace import (
    SHARED_DIR_CONF_KEY,
    materialize,
    materialized,
    release,
    get_shared_dir,
    temporary_tables,
)


@pytest.fixture
def new_tables(spark):
    """Return a function that lists the labels of tables materialized since the test started."""
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONF_KEY))
    initial_paths = set(shared_dir.iterdir())
    return lambda: sorted(
        path.name.split("-")[1] for path in set(shared_dir.iterdir()) - initial_paths
    )


def test_materialized_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONF_KEY))
    with materialized(spark.range(5), "numbers") as df:
        part_file = Path(urlsplit(df.inputFiles()[0]).path)
        assert part_file.is_relative_to(shared_dir)
        assert df.count() == 5
    assert shared_dir.exists()
    assert not part_file.exists()


def test_temporary_tables_are_released_on_exit_unless_retained(spark, new_tables):
    with temporary_tables() as retain_outer:
        with temporary_tables() as retain_inner:
            inner_df = retain_inner(materialize(spark.range(5), "step"), "inner")
        assert new_tables() == ["inner"]
        outer_df = retain_outer(inner_df, "outer")
    release(outer_df.select("id"))
    assert new_tables() == ["outer"] and outer_df.count() == 5
    release(outer_df)
    assert new_tables() == []


def test_connected_components_cleans_up_intermediate_tables(spark, new_tables):
    edges_df = spark.range(30).selectExpr("id AS node", "id + 1 AS other")
    assert connected_components(edges_df).select("component").distinct().count() == 1
    assert new_tables() == ["components"]


def test_shared_dir_config_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_dir(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(ConfigurationError, match=SHARED_DIR_CONF_KEY):
        get_shared_dir(make_fake_session("yarn"))
