"""End-to-end CLI tests using synthetic log and song data."""

import json
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.registry import QUERIES
from playmart.schema import SONGPLAYS, SONGS, STAGING_EVENTS
from playmart.sources.formats import LOG_FORMAT
from tests.support import write_files

PLAY = {
    "page": "NextSong",
    "song": "Hit",
    "artist": "Star",
    "userId": "1",
    "ts": 0,
    "client": {"name": "Mobile"},
}
SONG = {
    "song_id": "S1",
    "title": "Hit",
    "duration": 200.0,
    "artist_id": "A1",
    "artist_name": "Star",
}


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.location])


@pytest.fixture
def sources(tmp_path):
    events = [PLAY, {**PLAY, "userId": "2"}, {"page": "CloseAccount", "userId": "2"}]
    log = "\n".join(map(json.dumps, events))
    write_files(
        tmp_path, {"logs/2025/02/a.json": log, "songs/A/a.json": json.dumps(SONG)}
    )
    return "--logs", tmp_path / "logs", "--songs", tmp_path / "songs"


def test_build_query_check_erase_compact_and_reset(
    run, sources, warehouse, tmp_path, capsys
):
    paths = [
        "$.client.name" if path == "$.userAgent" else path for path in LOG_FORMAT.paths
    ]
    write_files(tmp_path, {"paths.json": json.dumps({"jsonpaths": paths})})
    assert (
        run("build", *sources, "--log-paths", tmp_path / "paths.json")
        == run("resume", *sources)
        == 0
    )
    assert run("load-new", *sources) == 0

    query = "SELECT user_agent, count(*) AS plays FROM songplays JOIN time USING (start_time) GROUP BY 1"
    assert run("sql", query, "--output", tmp_path / "agents") == 0
    assert pq.read_table(tmp_path / "agents").to_pylist() == [
        {"user_agent": "Mobile", "plays": 2}
    ]
    assert run("check") == 0 and "foreign_key" in capsys.readouterr().out

    assert run("export", "--output", tmp_path / "flat") == 0
    assert pq.read_table(tmp_path / "flat")["title"].to_pylist() == ["Hit", "Hit"]

    assert run("erase") == 1 and "users_erased" in capsys.readouterr().out
    assert run("retired") == 0
    for folder in capsys.readouterr().out.split():
        shutil.rmtree(tmp_path / Path(folder).relative_to(tmp_path))
    assert (
        run("erase")
        == run("compact", "songplays")
        == run("compact", "staging_events")
        == 0
    )
    assert (
        warehouse[SONGPLAYS].read().count()
        == warehouse[STAGING_EVENTS].read().count()
        == 1
    )
    assert run("reset") == 0 and warehouse[SONGPLAYS].read().isEmpty()


def test_failed_loads_exit_nonzero_and_preserve_tables(
    run, sources, warehouse, tmp_path
):
    assert run("load-new", *sources) == run("load-new", *sources) == 0
    write_files(tmp_path, {"logs/bad.json": "oops"})
    assert run("load", *sources, "--strict") == 1
    assert run("build", "--logs", tmp_path / "mistyped", *sources[2:]) == 1
    assert (
        warehouse[SONGPLAYS].read().count() == 2
        and warehouse[SONGS].read().count() == 1
    )


def test_streamed_logs_load_into_star_schema_and_can_be_reloaded(
    run, sources, warehouse, tmp_path
):
    assert run("stream", "log_ingest", "--input", sources[1]) == 0
    assert warehouse[STAGING_EVENTS].read().count() == 3
    assert run("load-new", *sources) == 0 and warehouse[SONGPLAYS].read().count() == 2
    write_files(tmp_path, {"logs/2025/02/a.json": json.dumps(PLAY)})
    assert run("reload", "--logs", tmp_path / "logs/2025/02") == 0
    assert (
        warehouse[STAGING_EVENTS].read().count()
        == warehouse[SONGPLAYS].read().count()
        == 1
    )


@pytest.mark.usefixtures("spark")
def test_lists_and_runs_registered_queries(tiny_dir, capsys):
    assert main(["list"]) == 0
    assert re.findall(r"^\w+", capsys.readouterr().out, re.MULTILINE) == list(QUERIES)
    assert (
        main(["query", "male_users", "--data", tiny_dir]) == 0
        and "male_users" in capsys.readouterr().out
    )
