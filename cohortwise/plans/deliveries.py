"""Jobs that land, validate and compare delivered CSV files and load them into a typed raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.sql import project
from cohortwise.operators import deliveries
from cohortwise.operators.variants import RAW
from cohortwise.questionnaire import HEALTH_SURVEY
from cohortwise.sources import raw_folder, raw_table
from cohortwise.sources.csv_files import (
    FILE_COLUMNS,
    CsvFiles,
    DeliveredFiles,
    FolderFiles,
)
from cohortwise.sources.releases import Draft
from cohortwise.sources.tables import read_table
from cohortwise.workspace import resolve_output_dir


def _load_csv_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> CsvFiles:
    if csv_folder:
        return FolderFiles(spark, str(csv_folder))
    return DeliveredFiles(read_table(spark, data_dir, "survey_files"))


def land_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the first delivery of each file name byte for byte, and reject modified redeliveries.

    Each delivery is reported as ``stored``, ``unchanged``, ``refused`` or ``no_content``.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/raw"
    return raw_folder.land(read_table(spark, data_dir, "survey_files"), root).table(
        "deliveries"
    )


def load_survey_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Report whether each file parses as a numeric table, and quarantine failures with a reason.

    Reads the deliveries in ``data_dir``, or the files in ``csv_folder`` if given.
    Files in ``csv_folder`` may also have the status ``unreadable`` or ``not_utf8``.
    """
    draft = Draft(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/load_report",
        "load_survey_files",
    )
    report = draft.write(
        "files", deliveries.load_report(_load_csv_files(spark, data_dir, csv_folder))
    )
    rejected_df = report.filter(f"status != '{deliveries.LOADED}'")
    draft.write("quarantine", project(rejected_df, *FILE_COLUMNS, reason="status"))
    draft.publish()
    return report.select(
        "file_id", "status", "column_count", "row_count", "missing_cells"
    )


def ingest_survey_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Append the first accepted delivery of each file name to the raw table, and return the table.

    A delivery is accepted if it loads and has exactly the survey's columns, in any order. Every
    data line becomes a row, with null for missing cells. Invalid answers are kept and flagged by
    ``is_valid``.
    """
    root = f"{resolve_output_dir(spark, output_dir)}/records"
    release = raw_table.ingest(
        spark, _load_csv_files(spark, data_dir, csv_folder), HEALTH_SURVEY, root
    )
    return release.table(RAW).select(
        "file_id", "row_no", *HEALTH_SURVEY.answer_names, "is_valid"
    )


def validate_survey_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Validate each loadable file's schema and answers, and write the reports as JSON.

    Duplicate rows and a single-class target are reported as warnings and do not invalidate a file.
    """
    profiles = deliveries.file_profiles(
        _load_csv_files(spark, data_dir, csv_folder), HEALTH_SURVEY
    )
    root = f"{resolve_output_dir(spark, output_dir)}/file_validation"
    draft = Draft(spark, root, "validate_survey_files")
    report = draft.write(
        "reports", deliveries.validation_report(profiles, HEALTH_SURVEY), "json"
    )
    draft.publish()
    return report


def reference_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each redelivered file with its first version to distinguish re-exports from new data.

    Returns one row per loadable redelivery of a file name. It matches if its row, column, missing
    cell, duplicate and target counts equal the first version's; ``same_bytes`` is a stricter check.
    """
    file_versions = deliveries.with_repeated_names(
        read_table(spark, data_dir, "survey_files")
    )
    profiles = deliveries.file_profiles(DeliveredFiles(file_versions), HEALTH_SURVEY)
    digests = project(file_versions, "file_id", sha256="sha2(csv_text, 256)")
    return deliveries.redelivery_drift(profiles.join(digests, "file_id"))


def dataset_fingerprint(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Fingerprint each loadable file by its content, ignoring row order and layout.

    Files get the same fingerprint when they have the same column names and the same multiset of
    rows. ``first_equal_file_id`` is the lowest file ID with that fingerprint.
    """
    return deliveries.fingerprints(_load_csv_files(spark, data_dir, csv_folder))
