"""Jobs that read CSV exports.

Exports are archived in the data directory as tables of raw lines, so these queries first restore
the CSV files to a scratch directory.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.jobs.quarantine import run_quarantine
from tallyframe.jobs.register_reports import run_hero_power_join, run_hero_profile
from tallyframe.jobs.retail_report import run_retail_report
from tallyframe.jobs.typed_tables import convert_export
from tallyframe.plans.baskets import GROWTH_CTE
from tallyframe.plans.customers import RECENCY_CTE
from tallyframe.plans.heroes import HEROES_WITH_POWERS_SQL
from tallyframe.plans.inputs import (
    REPORT_DATE,
    SALES_CTE,
    quantile_sql,
    weight_statistics_sql,
)
from tallyframe.sources import archive
from tallyframe.sources.csv_files import read_export
from tallyframe.sources.invoice_csv import FIELDS, stream_invoices
from tallyframe.sources.tables import HERO_COLUMNS, POWERS, POWER_COLUMNS, read_table
from tallyframe.storage.scratch import create_scratch_folder
from tallyframe.streaming.ingest import InvoiceIngestJob, SalesIngestJob

EXPORTS = ("invoice_csv", "hero_csv", "power_csv")
# The archived invoice export uses month-first timestamps; any other format is malformed.
TIMES = "month-first"


def records_sql(export: str) -> str:
    """Build a subquery that parses raw CSV lines into a field list `f` and an `is_record` flag."""
    return rf"""(
    SELECT
        *,
        line_no <> 1 AND NOT regexp_full_match(raw_line, '\s*') AS is_record,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM {export}
    )"""


def field_sql(position: int, pattern: str, sql_type: str) -> str:
    """Build SQL that casts a `records_sql` field to `sql_type`, or null if `pattern` fails."""
    return f"TRY_CAST(regexp_extract(f[{position}], '^(?:{pattern})$') AS {sql_type})"


DECIMAL_FORM = r"(\d+\.?\d*|\.\d+)"
NUMBER_FORM = rf"[+-]?{DECIMAL_FORM}([eE][+-]?\d+)?"

INVOICE_RECORDS_CTE = f"""
invoice_lines AS (
    SELECT
        file_id,
        f[1] AS invoice,
        f[2] AS stock_code,
        f[3] AS description,
        {field_sql(4, "-?[0-9]+", "INT")} AS quantity,
        try_strptime(
            regexp_extract(f[5], '^[0-9]+/[0-9]+/[0-9]{{4}} [0-9]+:[0-9]+$'), '%m/%d/%Y %H:%M'
        ) AS invoice_date,
        {field_sql(6, f"-?{DECIMAL_FORM}", "DOUBLE")} AS price,
        {field_sql(7, "[0-9]+([.]0)?", "BIGINT")} AS customer_id,
        f[8] AS country,
        line_no,
        raw_line,
        f
    FROM {records_sql("invoice_csv")}
    WHERE is_record
)"""

HERO_RECORDS_CTE = f"""
heroes AS (
    SELECT
        {field_sql(1, "[+-]?[0-9]+", "BIGINT")} AS hero_id,
        f[2] AS name,
        f[3] AS gender,
        f[4] AS eye_color,
        f[5] AS race,
        {field_sql(6, NUMBER_FORM, "DOUBLE")} AS height,
        f[7] AS publisher,
        f[8] AS alignment,
        {field_sql(9, NUMBER_FORM, "DOUBLE")} AS weight
    FROM {records_sql("hero_csv")}
    WHERE is_record
)"""

POWER_FLAGS_SQL = ", ".join(
    f"{field_sql(position, '(?i)true|false', 'BOOLEAN')} AS {power}"
    for position, power in enumerate(POWERS, start=2)
)

POWER_RECORDS_CTE = f"""
hero_powers AS (
    SELECT f[1] AS hero_names, {POWER_FLAGS_SQL} FROM {records_sql("power_csv")} WHERE is_record
)"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the three exports, returning one row per header field with its type.

    Inference scans every value, so a single non-numeric value makes a numeric column `string`.
    """
    schema_dfs = [
        archive.infer_schema(read_table(spark, data_dir, export)).select(
            lit(export).alias("feed"), "*"
        )
        for export in EXPORTS
    ]
    return reduce(DataFrame.unionByName, schema_dfs)


CSV_SCHEMA_INFERENCE_SQL = "UNION ALL".join(rf"""(
    WITH lines AS {records_sql(export)},
    header AS (
        SELECT generate_subscripts(f, 1)::INT AS field_no, coalesce(unnest(f), '') AS column_name
        FROM (SELECT f FROM lines WHERE line_no = 1 ORDER BY file_id LIMIT 1)
    ),
    cells AS (
        SELECT generate_subscripts(f, 1)::INT AS field_no, unnest(f) AS v FROM lines WHERE is_record
    ),
    forms AS (
        SELECT
            *,
            TRY_CAST(regexp_extract(v, '^[+-]?\d+$') AS BIGINT) AS whole,
            try_strptime(
                regexp_extract(v, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
            ) AS moment
        FROM cells
        WHERE v IS NOT NULL
    )
    SELECT
        '{export}' AS feed,
        field_no,
        column_name,
        CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count(*) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN count(TRY_CAST(whole AS INT)) THEN 'int'
            WHEN count(whole) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(v, '{NUMBER_FORM}')) THEN 'double'
            WHEN count(moment) THEN 'timestamp'
            ELSE 'string'
        END AS inferred_type,
        count(v) AS value_count
    FROM header
    LEFT JOIN forms USING (field_no)
    GROUP BY field_no, column_name
    )""" for export in EXPORTS)


def invoice_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice CSV files and return the typed table.

    Malformed fields become null and no records are dropped, so start here when tracing a value
    back to its source file.
    """
    job = InvoiceIngestJob(spark, create_scratch_folder(spark, "invoice-load"))
    job.catch_up(
        stream_invoices(spark, restore_export(spark, data_dir, "invoice_csv"), TIMES)
    )
    file_id = archive.restored_file_id(col("source_file"))
    return job.read().select(file_id.alias("file_id"), *FIELDS)


INVOICE_CSV_LOAD_SQL = f"""
WITH {INVOICE_RECORDS_CTE}
SELECT * EXCLUDE (line_no, raw_line, f) FROM invoice_lines
"""


def stream_csv_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the invoice CSV files in a streaming job and return the sales table.

    Use this for incremental loads; each file is ingested only once.
    """
    job = SalesIngestJob(spark, create_scratch_folder(spark, "sales-load"))
    job.catch_up(
        stream_invoices(spark, restore_export(spark, data_dir, "invoice_csv"), TIMES)
    )
    return job.read()


STREAM_CSV_CLEANING_SQL = f"""
WITH {INVOICE_RECORDS_CTE}, {SALES_CTE}
SELECT * EXCLUDE (file_id, invoice_date, line_no, raw_line, f) FROM sales
"""


def invoice_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from the invoice export, each with its quarantine reason.

    The file ID, line number and raw text are preserved so the data producer can correct them.
    """
    raw_df = read_table(spark, data_dir, "invoice_csv")
    return run_quarantine(raw_df, create_scratch_folder(spark, "quarantine"), TIMES)[
        "quarantine"
    ]


INVOICE_FAULTS_CTE = f"""{INVOICE_RECORDS_CTE},
faults AS (
    SELECT
        file_id,
        line_no,
        raw_line,
        CASE
            WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){{8}}')
                THEN 'field_count'
            WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
            WHEN f[6] IS NOT NULL AND price IS NULL THEN 'price'
            WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
        END AS reason
    FROM invoice_lines
)"""

INVOICE_CSV_QUARANTINE_SQL = f"""
WITH {INVOICE_FAULTS_CTE}
SELECT * FROM faults WHERE reason IS NOT NULL
"""


def invoice_csv_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per invoice file to detect entirely corrupt files."""
    raw_df = read_table(spark, data_dir, "invoice_csv")
    return run_quarantine(raw_df, create_scratch_folder(spark, "quarantine"), TIMES)[
        "file_counts"
    ]


INVOICE_CSV_FILE_COUNTS_SQL = f"""
WITH {INVOICE_FAULTS_CTE}
SELECT file_id, count(line_no) - count(reason) AS passed_count, count(reason) AS quarantined_count
FROM (SELECT DISTINCT file_id FROM invoice_csv)
LEFT JOIN faults USING (file_id)
GROUP BY file_id
"""


def retail_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all retail checks and reports on the CSV files and return key metrics per country.

    See `jobs.retail_report` for the reports the job writes.
    """
    input_dir = restore_export(spark, data_dir, "invoice_csv")
    output_dir = create_scratch_folder(spark, "retail-report")
    return run_retail_report(spark, input_dir, REPORT_DATE, output_dir, TIMES)[
        "headlines"
    ]


RETAIL_REPORT_RUN_SQL = f"""
WITH {INVOICE_RECORDS_CTE}, {SALES_CTE}, {GROWTH_CTE}, {RECENCY_CTE},
countries AS (
    SELECT
        country,
        sum(total_amount) FILTER (year(invoice_day) = 2010)
            / nullif(count(DISTINCT invoice) FILTER (year(invoice_day) = 2010), 0)
            AS basket_size_2010,
        count(DISTINCT customer_id) FILTER (invoice_day BETWEEN '2011-11-13' AND '2011-12-10')
            AS customers_4w,
        coalesce(sum(total_amount) FILTER (invoice_day BETWEEN '2011-01-01' AND '2011-12-10'), 0)
            AS sales_ytd
    FROM sales
    GROUP BY country
)
SELECT
    country,
    basket_size_2010,
    sales_growth,
    basket_size_growth,
    customers_4w,
    sales_ytd,
    (SELECT avg(recency) FROM recencies WHERE country IS NOT DISTINCT FROM countries.country)
        AS avg_days_since_last_visit
FROM countries
LEFT JOIN growth USING (country)
"""


def hero_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record of the hero export, inferring column names and types from the files."""
    return read_export(spark, restore_export(spark, data_dir, "hero_csv"))


def inferred_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each export to a typed table using schema inference and return the profiles.

    If a numeric column is stored as a string, check it for invalid values.
    """
    profile_dfs = [
        convert_export(
            spark,
            restore_export(spark, data_dir, export),
            create_scratch_folder(spark, "typed"),
        ).select(lit(export).alias("feed"), "*")
        for export in EXPORTS
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


def hero_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job on the hero CSV files and return a one-row summary.

    See `jobs.register_reports` for the reports the job writes.
    """
    input_dir = restore_export(spark, data_dir, "hero_csv")
    output_dir = create_scratch_folder(spark, "hero-profile")
    return run_hero_profile(spark, input_dir, output_dir, layout=HERO_COLUMNS)[
        "overview"
    ]


HERO_PROFILE_RUN_SQL = f"""
WITH {HERO_RECORDS_CTE}
SELECT
    count(*) AS row_count,
    count(DISTINCT race) AS distinct_races,
    count(*) FILTER (race = 'Cyborg') AS cyborg_count,
    count(*) - count(weight) AS null_weights,
    {weight_statistics_sql("weight")},
    {quantile_sql("weight", 1, 2)} AS median_weight,
    count(nullif(weight, -99)) AS valid_count,
    avg(nullif(weight, -99)) AS valid_mean_weight
FROM heroes
"""


def hero_power_join_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hero and power CSV exports and join them on hero name."""
    hero_dir, power_dir = (
        restore_export(spark, data_dir, e) for e in ("hero_csv", "power_csv")
    )
    return run_hero_power_join(spark, hero_dir, power_dir, HERO_COLUMNS, POWER_COLUMNS)


HERO_POWER_JOIN_RUN_SQL = (
    f"WITH {HERO_RECORDS_CTE}, {POWER_RECORDS_CTE} {HEROES_WITH_POWERS_SQL}"
)


def restore_export(spark: SparkSession, data_dir: str, export: str) -> str:
    """Restore an archived export to CSV files in a scratch directory and return its path."""
    output_dir = f"{create_scratch_folder(spark, export)}/files"
    archive.restore_files(read_table(spark, data_dir, export), output_dir)
    return output_dir
