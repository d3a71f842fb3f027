"""Test CSV ingestion against a character-by-character reference parser."""

import math
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import DoubleType

from riskloom.functions.csv_text import MISSING_TOKENS, cast_field
from riskloom.plans import loading
from riskloom.sources.outputs import OutputFolder
from tests.comparing import assert_same_rows, defined

LOADERS = {
    "purchases": loading.load_purchase_csv,
    "card": loading.load_card_csv,
    "ip_ranges": loading.load_ip_range_csv,
}


def read_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return None if state == "quoted" else fields


def parse_field(field: str, data_type: str):
    if data_type == "string":
        return None if field in MISSING_TOKENS else field
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field):
        return None
    if data_type == "double":
        return float(field) if math.isfinite(float(field)) else None
    number = Decimal(field)
    limit = 2**63 if data_type == "bigint" else 2**31
    return int(number) if number == int(number) and -limit <= number < limit else None


def read_lines(folder: str):
    """Yield (line, header, fields) for each non-empty line; fields is None for malformed lines."""
    lines = defined(folder, "export_lines").to_pandas()
    headers = (
        lines[lines.line_no == 1].set_index("file_name").line_text.map(read_fields)
    )
    for line in lines[lines.line_text != ""].itertuples():
        header = headers[line.file_name]
        fields = read_fields(line.line_text)
        yield line, header, fields if fields and len(fields) == len(header) else None


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("cramped")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("kind", LOADERS)
def test_every_line_is_loaded_or_quarantined(spark, folder, tmp_path, kind):
    loaded_df = LOADERS[kind](spark, folder, tmp_path)
    columns = [column for column in loaded_df.dtypes[2:] if column[0] != "usable"]
    expected, rejected = [], []
    for line, header, fields in read_lines(folder):
        if line.kind == kind and fields is None:
            rejected.append((line.file_name, line.line_no, line.line_text))
        elif line.kind == kind and line.line_no > 1:
            record = dict(zip(map(str.lower, header), fields))
            values = [
                parse_field(record.get(name, ""), data_type)
                for name, data_type in columns
            ]
            if kind == "ip_ranges":
                values.append(
                    None not in values[:2] and 0 <= values[0] <= values[1] < 2**32
                )
            expected.append((line.file_name, line.line_no, *values))

    assert sorted(loaded_df.collect()) == sorted(expected)
    reports = OutputFolder(spark, tmp_path / "reports" / f"{kind}_delivery")
    quarantine_df = reports.read("quarantine").select(
        "file_name", "line_no", "line_text"
    )
    assert sorted(quarantine_df.collect()) == sorted(rejected)
    counts = reports.read("rows_per_file").toPandas()
    assert (counts.rows_loaded.sum(), counts.rows_rejected.sum()) == (
        len(expected),
        len(rejected),
    )


def test_types_are_inferred_from_all_values(spark, folder):
    columns = {}
    for line, header, fields in read_lines(folder):
        for position, (name, field) in enumerate(zip(header, fields or []), start=1):
            values = columns.setdefault((line.file_name, position, name), [])
            values += [field] if line.line_no > 1 else []

    def profile_column(values: list[str]) -> tuple:
        non_null = [value for value in values if value not in MISSING_TOKENS]
        patterns = {"empty": "", "integer": r"[+-]?\d{1,18}"}
        patterns |= {"double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "string": ".*"}
        data_type = next(
            k for k, p in patterns.items() if all(re.fullmatch(p, v) for v in non_null)
        )
        return data_type, len(non_null), len(values) - len(non_null)

    expected = [column + profile_column(values) for column, values in columns.items()]
    assert sorted(loading.infer_csv_types(spark, folder).collect()) == sorted(expected)


def test_raw_files_and_line_table_load_identically(spark, awkward, tmp_path):
    lines = defined(awkward, "export_lines").to_pandas().sort_values("line_no")
    for (kind, name), texts in lines.groupby(["kind", "file_name"]).line_text:
        (tmp_path / kind).mkdir(exist_ok=True)
        (tmp_path / kind / name).write_text("".join(f"{text}\r\n" for text in texts))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")

    loaded_df = loading.load_purchase_csv(session, {"export_lines": str(tmp_path)})
    actual_df = loaded_df.withColumn("file_name", substring_index("file_name", "/", -1))
    assert_same_rows(
        actual_df.toArrow(), loading.load_purchase_csv(spark, awkward).toArrow()
    )


def test_positive_and_negative_double_overflow_cast_to_null(spark):
    fields_df = spark.sql("SELECT explode(array('1e999', '-1e999', '-1e308')) AS field")
    values = fields_df.select(cast_field("field", DoubleType())).collect()
    assert values == [(None,), (None,), (-1e308,)]
