"""Validate an invoice export and quarantine malformed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tallyframe.jobs.delivery import write_reports
from tallyframe.sources.archive import is_record
from tallyframe.sources.invoice_csv import find_malformed_lines


def run_quarantine(
    lines: DataFrame, output_dir: str, timestamp_format: str = "any"
) -> dict[str, DataFrame]:
    """Validate the numbered lines of an invoice export and write two reports under `output_dir`.

    `quarantine` contains each malformed line with its location, raw text and rejection reason.
    `file_counts` has the `passed_count` and `quarantined_count` of every file, including empty ones.
    """
    reports = write_reports(
        {"quarantine": find_malformed_lines(lines, timestamp_format)}, output_dir
    )
    # Subtract the quarantined rows from the total record count to avoid parsing the export twice.
    file_columns = lines.drop("line_no", "raw_line").columns
    combined_df = lines.select(
        *file_columns, is_record().alias("is_record")
    ).unionByName(
        reports["quarantine"].select(*file_columns, "reason"), allowMissingColumns=True
    )
    file_counts = combined_df.groupBy(*file_columns).agg(
        (count_if("is_record") - count("reason")).alias("passed_count"),
        count("reason").alias("quarantined_count"),
    )
    return reports | write_reports({"file_counts": file_counts}, output_dir)
