"""Folders of text files compared file by file."""

from __future__ import annotations

from tablewise.plans.compare import diff_text_folders


def write(folder, files):
    for name, text in files.items():
        (folder / f"file_name={name}").mkdir(parents=True)
        (folder / f"file_name={name}" / "part.txt").write_bytes(text.encode())


def test_files_are_compared_by_exact_lines(spark, tmp_path):
    # Lines made up for the test: a carriage return, an empty line, a repeat.
    write(tmp_path / "old", {"2026-01-01": "a\r\nb\n\nb\n", "same": "x\ny\n", "gone": "z\n"})
    write(tmp_path / "new", {"2026-01-01": "a\nb\n\n", "same": "y\nx\n", "other": "q"})
    got = {tuple(r) for r in diff_text_folders(spark, f"{tmp_path}/old", f"{tmp_path}/new", f"{tmp_path}/out").collect()}
    assert got == {
        ("2026-01-01", 4, 3, 2, 1, "differs"),
        ("same", 2, 2, 0, 0, "equal"),
        ("gone", 1, 0, 1, 0, "left_only"),
        ("other", 0, 1, 0, 1, "right_only"),
    }
    unmatched = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/unmatched").where("file_name = '2026-01-01'").collect()}
    assert unmatched == {("2026-01-01", "a\r", "left", 1), ("2026-01-01", "b", "left", 1), ("2026-01-01", "a", "right", 1)}
