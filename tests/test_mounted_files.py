"""Test that executor-side CSV I/O on mounted disks matches Spark's CSV writer and reader. All files are synthetic."""

from pathlib import Path

from snaplens.plans import working_store
from snaplens.plans.workspace import Workspace
from snaplens.sources.file_system import FileSystem
from tests.builders import day, delimited_bytes, raw_file, table
from tests.comparing import assert_rows
from tests.plan_guard import no_file_by_file_steps


def test_repair_writes_identical_files_on_mounted_and_remote_storage(
    spark, tmp_path, monkeypatch
):
    edge_cases = [
        ["Name", "", "Processor Generation"],
        [' "a",\r\n\\é😀 ', None, "AMD"],
        [None] * 3,
        ["#", "\\", "x"],
    ]
    sources = [
        ("a 1%=.csv", delimited_bytes(edge_cases)),
        ("b.csv", b"Name\nNA\nx"),
        ("c.csv", b"Name"),
    ]
    files_df = table(
        spark,
        "raw_files",
        [raw_file(file_id, *source) for file_id, source in enumerate(sources)],
    )
    day_offsets = {
        "csv/a 1%=.csv": 1,
        "cohort/a 1%=_amd.csv": 1,
        "csv/b.csv": -1,
        "csv/c.csv": 1,
        "cohort/c_amd.csv": 1,
    }
    inventory = [
        {"feed_id": 1, "output_path": path, "modified_at": day(offset)}
        for path, offset in day_offsets.items()
    ]

    def get_paths(release):
        folders = release.read("outputs").select("output_path", "csv_path").collect()
        return {
            name: path
            for name, folder in folders
            for (path,) in [Path(folder.removeprefix("file:")).iterdir()]
        }

    def run_repair(workspace):
        paths = get_paths(
            working_store.bootstrap_store(
                files_df, table(spark, "working_files", inventory), workspace
            )
        )
        paths["cohort/a 1%=_amd.csv"].unlink()
        paths["cohort/c_amd.csv"].write_bytes(b"")
        release = working_store.repair_outputs(files_df, workspace)
        expected = [
            (1, "csv/a 1%=.csv", "kept", 3, 5),
            (1, "cohort/a 1%=_amd.csv", "restored", 1, 2),
            (1, "csv/b.csv", "refreshed", 2, 1),
            (1, "cohort/b_amd.csv", "restored", 0, 0),
            (1, "csv/c.csv", "kept", 0, 0),
            (1, "cohort/c_amd.csv", "restored", 0, 0),
        ]
        assert_rows(working_store.compute_output_stats(release), expected)
        return {name: path.read_bytes() for name, path in get_paths(release).items()}

    with no_file_by_file_steps():
        mounted_outputs = run_repair(Workspace(spark, f"file:{tmp_path}/on disk"))
    monkeypatch.setattr(FileSystem, "mounted_path", lambda *_: None)
    assert run_repair(Workspace(spark, f"{tmp_path}/elsewhere")) == mounted_outputs
