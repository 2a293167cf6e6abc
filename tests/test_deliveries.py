"""Test CSV ingestion against a pure-Python reference parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest

from cohortwise.errors import DataLoadError
from cohortwise.plans import deliveries
from cohortwise.sources.releases import Draft, Release
from tests import made_up
from tests.helpers import TARGET, assert_same_rows, collect_rows
from tests.made_up import HEADER, DEFAULT_PROFILE, START

VALID_CSV_LINE = ",".join(f"{value:g}" for value in DEFAULT_PROFILE.values())


def split_fields(line: str) -> list[str]:
    fields, rest = [], line + ","
    while rest:
        quoted = re.match(r'"([^"]*)",', rest)
        field, rest = (
            (quoted[1], rest[quoted.end() :]) if quoted else rest.split(",", 1)
        )
        fields.append(field)
    return fields


def read_cell(cell: str):
    cell = cell.strip(" ").lower()
    if cell in ("", "na", "n/a", "nan", "null"):
        return None
    is_number = re.fullmatch(
        r"[+-]?(inf|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)", cell
    )
    return float(cell) if is_number else cell


@dataclass
class ParsedFile:
    file_id: int
    name: str
    text: str | None

    def __post_init__(self):
        text = (self.text or "").removeprefix("\N{BYTE ORDER MARK}")
        lines = [split_fields(line) for line in re.split(r"\r?\n", text) if line]
        self.header, width = lines and lines[0], len(lines and lines[0])
        data = [row[:-1] if row[width:] == [""] else row for row in lines[1:]]
        self.rows = [
            dict(zip(self.header, map(read_cell, row + [""] * width))) for row in data
        ]
        self.cells = [cell for row in self.rows for cell in row.items()]
        self.missing = sum(value is None for _, value in self.cells)
        self.content = Counter(frozenset(row.items()) for row in self.rows)
        self.targets = Counter(
            row[TARGET] for row in self.rows if row.get(TARGET) is not None
        )
        error_checks = {
            "empty": not lines,
            "duplicate_header": len(set(self.header)) < width,
            "extra_fields": any(len(row) > width for row in data),
            "no_table": not data or width < 2,
            "non_numeric": any(isinstance(value, str) for _, value in self.cells),
        }
        self.status = next(
            (name for name, failed in error_checks.items() if failed), "loaded"
        )

    def report(self) -> dict:
        counts = dict(
            column_count=len(self.header),
            row_count=len(self.rows),
            missing_cells=self.missing,
        )
        reported_counts = counts if self.status == "loaded" else dict.fromkeys(counts)
        return {"status": self.status} | reported_counts


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_row_numbers_are_sequential_across_input_splits(spark, tmp_path, tiny_splits):
    lines = [VALID_CSV_LINE.replace("24", str(bmi)) for bmi in range(1, 121)]
    (tmp_path / "large.csv").write_bytes("\r\n\n".join(["", HEADER, *lines]).encode())
    records = deliveries.ingest_survey_records(
        spark, "", csv_folder=tmp_path / "large.csv"
    )
    expected = [dict(row_no=n, bmi=n) for n in range(1, 121)]
    assert_same_rows(records.select("row_no", "bmi"), expected)


def test_directory_is_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for expected_rows, name in enumerate(("first.csv", "second.csv"), 1):
        (input_dir / name).write_text(f"{HEADER}\n{VALID_CSV_LINE}")
        records = deliveries.ingest_survey_records(
            spark, "", tmp_path / "output", input_dir
        )
        assert records.count() == expected_rows


def test_missing_directory_raises_data_load_error(spark, tmp_path):
    with pytest.raises(DataLoadError, match="no file or folder"):
        deliveries.load_survey_files(spark, "", csv_folder=tmp_path / "nowhere")


def stop_before_publishing(*_, **__):
    raise InterruptedError


def test_reingestion_adds_only_new_file_names(spark, tmp_path, monkeypatch):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"

    def ingest_and_get_file_ids() -> list[int]:
        return sorted(row["file_id"] for row in collect_rows(run_ingestion()))

    def run_ingestion():
        return deliveries.ingest_survey_records(spark, str(data_dir), output_dir)

    text = f"{HEADER}\n{VALID_CSV_LINE}"
    made_up.write_part_file(
        data_dir, "survey_files", [(5, "a", 1, START, text), (6, "b", 1, START, "x")]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", stop_before_publishing)
        run_ingestion()
    assert ingest_and_get_file_ids() == ingest_and_get_file_ids() == [5]
    earlier = START - timedelta(1)
    made_up.write_part_file(
        data_dir, "survey_files", [(1, "a", 1, earlier, text), (7, "b", 1, START, text)]
    )
    assert ingest_and_get_file_ids() == [5, 7]
    quarantine = Release.find(spark, f"{output_dir}/records").table("quarantine")
    assert collect_rows(quarantine.select("file_id", "outcome")) == [
        dict(file_id=6, outcome="no_table")
    ]


def snapshot_raw_files(output_dir: Path) -> dict[str, tuple]:
    paths = (
        path for path in (output_dir / "raw" / "files").rglob("*") if path.is_file()
    )
    raw_dir = output_dir / "raw"
    return {
        str(p.relative_to(raw_dir)): (p.read_bytes(), p.stat().st_mtime_ns)
        for p in paths
    }


def test_late_arriving_file_does_not_overwrite_stored_file(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    made_up.write_part_file(data_dir, "survey_files", [(5, "a.csv", 1, START, "first")])
    deliveries.land_raw_files(spark, str(data_dir), output_dir)
    made_up.write_part_file(
        data_dir, "survey_files", [(1, "a.csv", 1, START - timedelta(1), "changed")]
    )
    outcomes = collect_rows(deliveries.land_raw_files(spark, str(data_dir), output_dir))
    assert {row["file_id"]: row["outcome"] for row in outcomes} == {
        5: "stored",
        1: "refused",
    }
    assert [content for content, _ in snapshot_raw_files(output_dir).values()] == [
        b"first"
    ]
