"""Parse CSV history files uploaded by operators, each with its own header.

Spark's CSV reader applies one header to all files. This module instead parses each file's header first and attaches
the column indices to every line of that file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_each_once, evaluate_once
from tsrisk.functions.numbers import finite_or_null, parse_number
from tsrisk.functions.times import DATE_PATTERN, calendar, parse_time
from tsrisk.parallel import repartition_for_parsing

REQUIRED_COLUMNS = ("timestamp", "temp_f", "demand_mw")

_CSV_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def with_headers(uploads: DataFrame) -> DataFrame:
    """Add each file's parsed `header` and the required columns `missing` from it."""
    header = _split_csv_line(
        F.regexp_replace(F.substring_index("content", "\n", 1), r"\r\z", "")
    )
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "header")
    return (
        repartition_for_parsing(uploads)
        .withColumn("header", evaluate_once(header))
        .withColumn("missing", missing)
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse the data lines of files that have all required columns. `problem` holds any rejection reason."""
    column_indices = {
        f"{name}_at": F.array_position("header", name).cast("int") - 1
        for name in (*REQUIRED_COLUMNS, "hour")
    }
    lines = (
        files.where("size(missing) = 0")
        .select(
            "file_id",
            "location",
            "content",
            evaluate_each_once(width=F.size("header"), **column_indices),
        )
        .select(
            "*", F.posexplode(F.split("content", r"\r?\n")).alias("line_index", "line")
        )
        .drop("content")
        .where("line_index > 0")
        .withColumn("cells", evaluate_once(_split_csv_line(F.col("line"))))
    )

    def get_cell(name: str) -> Column:
        return F.get("cells", F.col(f"{name}_at"))

    parsed_df = lines.select(
        "*",
        evaluate_each_once(
            ts=parse_time(
                get_cell("timestamp"), rf"^({DATE_PATTERN} \d\d:\d\d:\d\d)\z"
            ),
            temp_f=parse_number(get_cell("temp_f")),
            demand_mw=parse_number(get_cell("demand_mw")),
            given_hour=get_cell("hour").try_cast("int"),
        ),
    )
    rejection_reason = (
        F.when(F.expr("size(cells) <> width"), "wrong number of cells")
        .when(F.col("ts").isNull(), "bad timestamp")
        .when(finite_or_null("temp_f").isNull(), "bad temp_f")
        .when(finite_or_null("demand_mw").isNull(), "bad demand_mw")
    )
    return parsed_df.withColumns(
        {"problem": rejection_reason, **calendar("ts", "day_of_week", "month")}
    ).selectExpr(
        "file_id",
        "line_index + 1 AS line_no",
        "location",
        "ts",
        "temp_f",
        "demand_mw",
        "IF(given_hour BETWEEN 0 AND 23, given_hour, hour(ts)) AS hour",
        "day_of_week",
        "month",
        "line",
        "problem",
    )


def _split_csv_line(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), unescaped).otherwise(cell)

    unquoted_cells = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)),
        unquote,
    )
    return F.when(line.contains('"'), unquoted_cells).otherwise(F.split(line, ","))
